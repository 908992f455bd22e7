"""Parsing and validation of business date arguments."""

import re
from collections.abc import Iterable
from datetime import date, datetime

DateLike = date | str


def as_date(value: DateLike | None) -> date:
    """Convert a date, datetime or yyyy-MM-dd string to a date. None means today; other input is rejected."""
    if value is None:
        return date.today()
    if isinstance(value, date):
        return value.date() if isinstance(value, datetime) else value
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value):
        raise ValueError(f"{value!r} is not a date of the form yyyy-MM-dd")
    try:
        return date.fromisoformat(value)
    except ValueError as error:
        raise ValueError(f"{value!r} is not a date: {error}") from None


def as_dates(values: Iterable[DateLike] | None) -> list[date]:
    """Return the distinct dates in ascending order, defaulting to today if none are given."""
    return sorted({as_date(value) for value in values or ()}) or [date.today()]
