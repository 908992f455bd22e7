"""Point-in-time joins.

A timeline holds each key's validity periods, from the date `since` (inclusive) to `until` (exclusive),
where null means unbounded. Its periods cover all time: before a key's first snapshot its values are null.
Joining timelines to each other first means that the facts are joined only once.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cardwarden.functions.sql import literal, aliased_columns, over
from cardwarden.operators.history import differs_from_previous
from cardwarden.operators.lookup import lookup_join
from cardwarden.scratch import spill_unless_scan

CHANGES_PER_TIME_BUCKET = 8


def timeline(snapshots: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Build the timeline of `columns` from snapshots with one row per key and `batch_date`."""
    window = over([key], ["batch_date"])
    return (
        snapshots.selectExpr(
            key,
            "batch_date",
            *columns,
            f"{differs_from_previous(columns, window)} AS _changes",
        )
        .filter("_changes")
        .selectExpr(
            "*",
            f"lag(batch_date) {window} AS _previous",
            f"lead(batch_date) {window} AS _next",
        )
        .selectExpr(
            "*",
            "explode(IF(_previous IS NULL, array(false, true), array(true))) AS _known",
        )
        .selectExpr(
            key,
            *(f"IF(_known, {column}, NULL) AS {column}" for column in columns),
            "IF(_known, batch_date, NULL) AS since",
            "IF(_known, _next, batch_date) AS until",
        )
    )


def join_timelines(periods: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Left join the `parent` timeline on `key`, splitting periods where the parent's values change."""
    parent = parent.withColumnsRenamed({"since": "_since", "until": "_until"})
    joined = lookup_join(periods, parent, [key], "left", costly=True)
    value_columns = [
        column
        for column in joined.columns
        if column not in ("since", "until", "_since", "_until")
    ]
    overlaps = joined.selectExpr(
        *value_columns,
        "greatest(since, _since) AS since",
        "least(until, _until) AS until",
    )
    return overlaps.filter("coalesce(since < until, true)")


def point_in_time_join(
    facts: DataFrame,
    periods: DataFrame,
    key: str,
    date_col: str,
    how: str = "left",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join each fact to the values valid as of its `date_col`. Use 'inner' if periods have been filtered out.

    Time is split into buckets of `CHANGES_PER_TIME_BUCKET` distinct change dates, and the bucket is part
    of the join key. Each fact is therefore compared with only a few periods, however often its key changed.
    """
    periods = spill_unless_scan(periods)
    change_dates = sorted(
        row[0]
        for row in periods.filter("since IS NOT NULL")
        .select("since")
        .distinct()
        .collect()
    )
    bucket_starts = f"CAST(array({', '.join(map(literal, change_dates[CHANGES_PER_TIME_BUCKET::CHANGES_PER_TIME_BUCKET]))}) AS array<date>)"

    def bucket_expr(condition: str) -> str:
        return f"size(filter({bucket_starts}, _start -> {condition}))"

    period_buckets = f"explode(sequence({bucket_expr('_start <= since')}, {bucket_expr('coalesce(_start < until, true)')})) AS _era"
    fact_bucket = f"{bucket_expr(f'_start <= {date_col}')} AS _era"
    sample_source = (facts if like is None else like).selectExpr(key, fact_bucket)
    return (
        lookup_join(
            facts.selectExpr("*", fact_bucket),
            periods.selectExpr("*", period_buckets),
            [key, "_era"],
            how,
            sample_source,
        )
        .filter(
            f"coalesce(since <= {date_col}, true) AND coalesce({date_col} < until, true)"
        )
        .drop("since", "until", "_era")
    )


def merge_equal_periods(
    periods: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Project a timeline onto `columns`, merging adjacent periods with equal values."""
    window = over([key], ["since"])
    return (
        periods.selectExpr(
            key,
            *columns,
            "since",
            f"{differs_from_previous(columns, window)} AS _changes",
        )
        .filter("_changes")
        .select(key, *columns, "since", *aliased_columns(until=f"lead(since) {window}"))
    )
