"""Registry of built-in jobs, keyed by name."""

import inspect
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardwarden.errors import LoadError
from cardwarden.queries import (
    analysis,
    fraud,
    history,
    ingestion,
    models,
    quality,
    runs,
    storage,
    streams,
)
from cardwarden.queries.common import Source

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: job
    for module in (
        runs,
        ingestion,
        storage,
        history,
        quality,
        fraud,
        analysis,
        models,
        streams,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}


def accepts_warehouse(job: Callable) -> bool:
    """Return whether the job accepts a warehouse as an alternative to an archive directory."""
    return Source in inspect.get_annotations(job).values()


def bind_date_arguments(job: Callable, dates: Sequence[date]) -> dict:
    """Bind dates, given oldest first, to job parameters: all to a sequence parameter, otherwise one per parameter."""
    date_params = _get_date_parameters(job)
    if not date_params or Sequence[date] in date_params.values():
        return dict.fromkeys(date_params, dates)
    if len(dates) != len(date_params):
        raise LoadError(
            f"{job.__name__} takes {len(date_params)} dates: {', '.join(date_params)}"
        )
    return dict(zip(date_params, dates))


def describe(job: Callable) -> str:
    """Format a job's help text: name, an asterisk if it accepts a warehouse, date parameters and summary."""
    heading = " ".join(
        [
            job.__name__ + "*" * accepts_warehouse(job),
            *map(str.upper, _get_date_parameters(job)),
        ]
    )
    return f"{heading}\n    {inspect.getdoc(job).splitlines()[0]}"


def _get_date_parameters(job: Callable) -> dict:
    return {
        name: annotation
        for name, annotation in inspect.get_annotations(job).items()
        if annotation in (date, Sequence[date])
    }
