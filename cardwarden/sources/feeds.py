"""Definitions and file naming conventions for the three daily feeds."""

import re
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from cardwarden.errors import FeedError
from cardwarden.functions.parsing import parse
from cardwarden.functions.sql import literal, struct
from cardwarden.schemas import BLACKLIST, TERMINALS, TRANSACTIONS

FEEDS = {
    "transactions": TRANSACTIONS,
    "terminals": TERMINALS,
    "passport_blacklist": BLACKLIST,
}

# File name templates and date format that branches use when uploading each feed.
DEFAULT_TEMPLATES = {
    "transactions": "transactions_{date}.txt",
    "terminals": "terminals_{date}.xlsx",
    "passport_blacklist": "passport_blacklist_{date}.xlsx",
}
DEFAULT_DATE_FORMAT = "%d%m%Y"

_DATE_PART_PATTERNS = {"%Y": "[0-9]{4}", "%m": "[0-9]{2}", "%d": "[0-9]{2}"}


class FeedContent(NamedTuple):
    """Parsed rows and per-file read status for a feed.

    `rows` contains the source columns of the readable files, plus `object_key`, `batch_date` and
    `row_id` (the line or sheet row number). `files` contains each file's object key, batch date and
    `problem`, which is null if the file is readable.
    """

    rows: DataFrame
    files: DataFrame


@dataclass(frozen=True)
class FeedNaming:
    """File name templates per feed and their `strftime` date format, which must use %d, %m and %Y.

    Files are stored in one folder per branch, or at the landing zone root if `per_branch` is false.
    """

    templates: Mapping[str, str] = field(default_factory=DEFAULT_TEMPLATES.copy)
    date_format: str = DEFAULT_DATE_FORMAT
    per_branch: bool = True

    def __post_init__(self):
        for feed, template in self.templates.items():
            if template.count("{date}") != 1:
                raise ValueError(
                    f"The name template {template!r} of {feed} needs one {{date}} placeholder"
                )
        if sorted(re.findall("%.?", self.date_format)) != sorted(_DATE_PART_PATTERNS):
            raise ValueError(
                f"The date format {self.date_format!r} needs each of %d, %m and %Y once"
            )

    def file_name(self, feed: str, batch_date: date) -> str:
        return self.templates[feed].replace(
            "{date}", batch_date.strftime(self.date_format)
        )

    def date_in(self, feed: str, file_name: str) -> str:
        """Build SQL that parses the date in `file_name`; null for a template mismatch or an invalid date."""
        pattern = re.escape(self.templates[feed].replace("{date}", self.date_format))

        def extract_date_part(target_directive: str) -> str:
            regex = pattern
            for directive, digits in _DATE_PART_PATTERNS.items():
                regex = regex.replace(
                    directive,
                    f"({digits})" if directive == target_directive else digits,
                )
            anchored_regex = literal(rf"\A{regex}\z")
            return f"regexp_extract({file_name}, {anchored_regex}, 1)"

        return parse(
            f"concat_ws('-', {', '.join(map(extract_date_part, _DATE_PART_PATTERNS))})",
            "date",
        )

    def date_in_key(self, feed: str, object_key: str) -> str:
        """Like `date_in`, but for a full object key; also null if the object is at the wrong folder depth."""
        file_name = f"substring_index({object_key}, '/', -1)"
        return f"IF({self.at_feed_depth(object_key)}, {self.date_in(feed, file_name)}, NULL)"

    def at_feed_depth(self, object_key: str) -> str:
        """Build a SQL predicate that checks whether an object is at the folder depth expected of feed files."""
        return f"size(split({object_key}, '/')) = {2 if self.per_branch else 1}"

    def glob(self, feed: str) -> str:
        """Return a glob matching the feed's file names for all dates. It may also match other names."""
        return re.sub(r"[^\w.*-]", "*", self.templates[feed].replace("{date}", "*"))

    def expected_files(
        self, objects: DataFrame, batch_dates: Iterable[date]
    ) -> DataFrame:
        """Return `folder`, `feed`, `batch_date` and `object_key` of each file expected in the folders of `objects`."""
        file_structs = ", ".join(
            struct(
                [
                    literal(feed),
                    literal(batch_date),
                    literal(self.file_name(feed, batch_date)),
                ]
            )
            for batch_date in batch_dates
            for feed in self.templates
        )
        if self.per_branch:
            folders = (
                objects.selectExpr(f"{get_folder_prefix('object_key')} AS folder")
                .filter("folder <> ''")
                .distinct()
            )
        else:
            folders = objects.sparkSession.sql("SELECT '' AS folder")
        files = folders.selectExpr(
            "folder", f"inline(array({file_structs})) AS (feed, batch_date, file_name)"
        )
        return files.selectExpr(
            "folder", "feed", "batch_date", "concat(folder, file_name) AS object_key"
        )


def get_folder_prefix(object_key: str) -> str:
    """Build SQL for the key's prefix up to and including the first slash; empty if there is no slash."""
    return f"left({object_key}, instr({object_key}, '/'))"


def apply_transforms(
    feeds: Mapping[str, DataFrame],
    transforms: Mapping[str, Callable[[DataFrame], DataFrame]],
) -> dict[str, DataFrame]:
    """Apply each feed's transformation, omitting feeds that have none.

    If a transformation raises or references a missing column, raise a `FeedError` naming the feed.
    """
    transformed = {}
    for feed, df in feeds.items():
        if feed in transforms:
            try:
                transformed[feed] = df.transform(transforms[feed])
            except Exception as error:
                raise FeedError(
                    f"The transformation of {feed} failed: {error}"
                ) from error
    return transformed
