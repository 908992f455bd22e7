"""Readers for the landing zone, the folder or bucket where feed files arrive."""

from collections.abc import Sequence
from datetime import date
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from cardwarden import folders
from cardwarden.operators.evaluation import with_columns_no_pushdown
from cardwarden.operators.lookup import lookup_join
from cardwarden.scratch import spill
from cardwarden.session import preferring
from cardwarden.sources import object_export, text_files
from cardwarden.sources.feeds import FEEDS, FeedContent, FeedNaming
from cardwarden.sources.workbooks import parse_workbooks

# Pickle the export module by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(object_export)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_LINE_COLUMNS = (
    "_metadata.file_path",
    "_metadata.file_block_start AS split_start",
    "value",
)

# Objects can be large, and each Arrow batch is copied several times on its way to the Python worker.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def read_object_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read a landing zone archive stored as one Parquet row per object."""
    return spark.read.schema(
        "object_key string, uploaded_at timestamp_ntz, file_bytes binary"
    ).parquet(path)


def restore_objects(objects: DataFrame, root: str) -> None:
    """Restore archived objects as files under `root`. Top-level objects belong to no branch and are skipped."""
    spark = objects.sparkSession
    folders.create(spark, root)
    write_partition = partial(
        object_export.write_objects, folders.qualify_path(spark, root)
    )
    branch_objects = objects.filter("contains(object_key, '/')").select(
        "object_key", "file_bytes"
    )
    repartitioned_df = branch_objects.repartition(
        spark.sparkContext.defaultParallelism, "object_key"
    )
    with preferring(spark, _SMALL_ARROW_BATCH_CONF):
        repartitioned_df.mapInArrow(write_partition, "object_key string").write.format(
            "noop"
        ).mode("append").save()


class LandingZone:
    """Reads feed files under `root`. An object's key is its path relative to `root`.

    With `by_header`, text file columns are matched by name, so any order and extra columns are allowed.
    Queries for specific dates probe the expected file names in each branch folder instead of listing it,
    so their cost is independent of the number of dates in the zone.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        naming: FeedNaming | None = None,
        by_header: bool = False,
    ):
        self.spark = spark
        self.root = folders.qualify_path(spark, root).rstrip("/")
        self.naming = naming or FeedNaming()
        self.by_header = by_header

    def read(self, feed: str, batch_dates: Sequence[date] | None = None) -> FeedContent:
        """Read a feed's files for the given batch dates, or for all dates by default."""
        with folders.tune_for_small_files(self.spark):
            if self.naming.templates[feed].endswith(".xlsx"):
                scan = self._scan(
                    self.spark.read.format("binaryFile").schema(_BINARY_FILE_SCHEMA),
                    feed,
                    batch_dates,
                )
                workbooks = scan.select("_metadata.file_path", "content")
                if batch_dates is None:
                    # Spark pushes this down to the file listing, so unrelated files with similar names are not opened.
                    batch_date = self.naming.date_in_key(
                        feed, self._relative("file_path")
                    )
                    workbooks = workbooks.filter(f"{batch_date} IS NOT NULL")
                content = parse_workbooks(self._identify(workbooks, feed), FEEDS[feed])
            else:
                scan = self._scan(
                    _configure_line_reader(self.spark.read), feed, batch_dates
                )
                content = self.parse_lines(scan.selectExpr(*_LINE_COLUMNS), feed)
        listing = self._identify(
            folders.listed_files(scan).toDF("file_path"), feed
        ).drop("file_path")
        status = content.files.selectExpr("object_key", "problem", "true AS is_read")
        problem = "IF(is_read, problem, 'is empty') AS problem"
        return FeedContent(
            content.rows,
            listing.join(status, "object_key", "left").selectExpr(
                *listing.columns, problem
            ),
        )

    def watch_lines(self, feed: str) -> DataFrame:
        """Stream lines from a text feed's new files. Each micro-batch can be passed to `parse_lines`."""
        reader = _configure_line_reader(self.spark.readStream).options(
            **folders.UNLIMITED_FILE_AGE_OPTIONS
        )
        if not (self.naming.per_branch and folders.exists(self.spark, self.root)):
            return self._scan(reader, feed, None).selectExpr(*_LINE_COLUMNS)
        # `pathGlobFilter` would apply only after the zone's full listing had been collected from the tasks.
        pattern = f"{folders.escape_glob(self.root)}/[^_.]*/{self.naming.glob(feed)}"
        with folders.tune_for_small_files(self.spark):
            return reader.load(pattern, recursiveFileLookup=True).selectExpr(
                *_LINE_COLUMNS
            )

    def parse_lines(self, scan: DataFrame, feed: str) -> FeedContent:
        """Parse a text feed's scanned lines. Empty files have no lines and are absent from the result."""
        return text_files.parse_lines(
            scan,
            FEEDS[feed],
            lambda splits: self._identify(splits, feed),
            self.by_header,
        )

    def unreadable(self, feed: str, content: FeedContent) -> DataFrame:
        """Return `feed`, `batch_date`, `object_key` and `problem` of the files that `read(feed)` skipped."""
        unreadable_files = content.files.filter("problem IS NOT NULL")
        return spill(
            unreadable_files.selectExpr(
                f"'{feed}' AS feed", "batch_date", "object_key", "problem"
            )
        )

    def owed(self, batch_dates: Sequence[date]) -> DataFrame:
        """Return `folder`, `feed`, `batch_date` and `object_key` of each branch's expected files for these dates."""
        names = (
            folders.list_subfolder_names(self.spark, self.root)
            if self.naming.per_branch
            else []
        )
        uris = [f"{self.root}/{quote(name)}/" for name in names]
        branches = self.spark.createDataFrame(
            pa.table({"path": pa.array(uris, pa.string())})
        )
        return self.naming.expected_files(self._with_key(branches, "path"), batch_dates)

    def faults(self, expected_df: DataFrame, files: DataFrame) -> DataFrame:
        """Return the expected objects that are missing, empty or unreadable, given the `files` found by `read`."""
        return spill(
            expected_df.join(
                files.selectExpr("object_key", "problem", "true AS is_found"),
                "object_key",
                "left",
            )
            .selectExpr(
                *expected_df.columns, "IF(is_found, problem, 'is missing') AS problem"
            )
            .filter("problem IS NOT NULL")
        )

    def inventory(self) -> DataFrame:
        """Return `object_key`, `size_bytes` and `uploaded_at` of every object. Empty objects have no upload time."""
        objects = self.spark.read.load(
            folders.escape_glob(self.root), "binaryFile", recursiveFileLookup=True
        )
        sizes = self._with_key(
            objects.select("_metadata.file_path", "length", "modificationTime"),
            "file_path",
        )
        metadata_df = self._with_key(folders.listed_files(objects), "path").join(
            sizes, "object_key", "left"
        )
        return metadata_df.selectExpr(
            "object_key",
            "coalesce(length, 0) AS size_bytes",
            "CAST(modificationTime AS timestamp_ntz) AS uploaded_at",
        )

    def _scan(
        self,
        reader: DataFrameReader | DataStreamReader,
        feed: str,
        batch_dates: Sequence[date] | None,
    ) -> DataFrame:
        root = folders.escape_glob(self.root)
        reader = reader.option("recursiveFileLookup", True)
        if batch_dates is None:
            return reader.load(root, pathGlobFilter=self.naming.glob(feed))
        folder = f"{root}/[^_.]*" if self.naming.per_branch else root
        patterns = [
            f"{folder}/{folders.escape_glob(self.naming.file_name(feed, day))}"
            for day in batch_dates
        ]
        try:
            return reader.load(patterns)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
        # Checking up front would cost an extra lookup per branch and date, and dates with no files are rare.
        return reader.load(
            [pattern for pattern in patterns if folders.has_match(self.spark, pattern)]
        )

    def _identify(self, files: DataFrame, feed: str) -> DataFrame:
        """Filter to the feed's files by `file_path`, and add `object_key` and `batch_date`."""
        paths_df = with_columns_no_pushdown(
            files, _relative=self._relative("file_path")
        )
        dated_df = with_columns_no_pushdown(
            paths_df, batch_date=self.naming.date_in_key(feed, "_relative")
        )
        keyed_df = self._with_key(
            dated_df.filter("batch_date IS NOT NULL"), "file_path"
        )
        return keyed_df.select(*files.columns, "object_key", "batch_date")

    def _relative(self, uri: str) -> str:
        """Build SQL for the relative path. Spark's URI format varies, so the root is stripped by segment count."""
        location = self.root.partition(":")[2]
        depth = location.count("/") - (2 if location.startswith("//") else 0)
        encoded_path = (
            f"regexp_replace({uri}, '^[^:]+:(?://[^/]*)?+(?:/[^/]+){{{depth}}}/', '')"
        )
        return f"url_decode(replace({encoded_path}, '+', '%2B'))"

    def _with_key(self, df: DataFrame, uri: str) -> DataFrame:
        """Add `object_key`: the relative path, recovering any names that `restore_objects` escaped or hashed."""
        is_escaped = f"name RLIKE '^{object_export.ESCAPE_MARK}(?:[0-9a-f]{{2}})*+$'"
        original_name = f"IF({is_escaped}, string(unhex(substr(name, 2))), name)"
        segments = f"split({self._relative(uri)}, '/')"
        resolved_df = df
        if folders.exists(
            self.spark, lookup_dir := f"{self.root}/{object_export.LONG_NAMES}"
        ):
            entries = self.spark.read.load(
                f"{folders.escape_glob(lookup_dir)}/{object_export.ESCAPE_MARK}*",
                "binaryFile",
            )
            for level in (0, 1):
                long_names = entries.selectExpr(
                    "_metadata.file_name AS stand_in",
                    f"string(content) AS name_{level}",
                )
                keyed_df = resolved_df.selectExpr(
                    "*", f"get({segments}, {level}) AS stand_in"
                )
                resolved_df = lookup_join(
                    keyed_df, long_names, ["stand_in"], "left"
                ).drop("stand_in")
            original_name = (
                f"coalesce(get(array(name_0, name_1), level), {original_name})"
            )
        key_expr = (
            f"array_join(transform({segments}, (name, level) -> {original_name}), '/')"
        )
        return resolved_df.selectExpr(*df.columns, f"{key_expr} AS object_key")


def _configure_line_reader(
    reader: DataFrameReader | DataStreamReader,
) -> DataFrameReader | DataStreamReader:
    return reader.format("text").schema("value string").option("lineSep", "\n")
