"""Tables stored as plain Parquet directories with a declared schema.

Data is modified only through Spark's built-in save modes, and only in directories created by this
library. Concurrent writers to the same table are not supported.
"""

import secrets
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import expr

from cardwarden import folders
from cardwarden.concurrency import map_concurrently
from cardwarden.errors import (
    ConstraintError,
    FolderOwnershipError,
    IncompleteWriteError,
)
from cardwarden.functions.sql import literal
from cardwarden.operators.guards import require_columns
from cardwarden.schemas import LOAD_TIME, Field
from cardwarden.scratch import spill
from cardwarden.warehouse.table_constraints import with_violation

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# UUIDs make up half of a fact row's bytes, and Spark's default codec cannot compress hex strings.
_CODEC = "zstd"


@dataclass(frozen=True)
class TableSpec:
    """A table definition. `cluster_by` is a SQL expression that splits large partitions by range into sorted files."""

    name: str
    fields: tuple[Field, ...]
    partition_by: tuple[str, ...] = ()
    cluster_by: str | None = None

    def __post_init__(self):
        if not self.name.isidentifier():
            raise ValueError(f"{self.name!r} is not a table name")

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"`{field.name}` {field.type}" for field in self.fields)


def infer_fields(df: DataFrame) -> tuple[Field, ...]:
    """Return an unconstrained field for each column of `df`."""
    return tuple(Field(name, data_type) for name, data_type in df.dtypes)


class Table:
    """A Parquet table stored at `<location>/<spec.name>`.

    Every write populates defaults and generated columns and enforces not-null and length constraints.
    Spark commits files only after all tasks succeed, so a failed append or partition overwrite leaves
    the table unchanged.
    """

    def __init__(
        self, spark: SparkSession, location: str, spec: TableSpec, load_time: datetime
    ):
        self.spark = spark
        self.spec = spec
        self.path = f"{location}/{spec.name}"
        self.load_time = load_time
        self._claim_mark = f"{location}/_tables/{spec.name}"

    def exists(self) -> bool:
        return any(folders.entries(self.spark, self.path))

    def create(self, df: DataFrame | None = None) -> None:
        """Create the table if it does not exist, either empty or seeded from `df` via `append_unchecked`."""
        if self.exists():
            return
        if df is None:
            # Write an empty file so external readers can infer the schema.
            self._write_empty(
                self._partition_path([_NULL_PARTITION] * len(self.spec.partition_by)),
                "append",
            )
        else:
            self.append_unchecked(df)

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame if the table does not exist."""
        if uncommitted := folders.glob_paths(
            self.spark, f"{self.path}/.spark-staging-*/_SUCCESS"
        ):
            raise IncompleteWriteError(
                f"The partitions beside {uncommitted[0]} have not all been published. If no load is running, "
                f"put them in the place of those in {self.path} and remove their folder."
            )
        if not self.exists():
            return self._no_rows()
        return self.spark.read.schema(self.spec.schema).parquet(self.path)

    def read_stream(self) -> DataFrame:
        """Read an append-only table as a stream."""
        return (
            self.spark.readStream.schema(self.spec.schema)
            .options(**folders.UNLIMITED_FILE_AGE_OPTIONS)
            .parquet(self.path)
        )

    def append(self, df: DataFrame, regroup: bool = True) -> None:
        """Append all rows, or none if any violates a constraint. `regroup` repartitions to avoid small files."""
        if any(field.allowed or field.unique for field in self.spec.fields):
            df = spill(df.selectExpr("*", "monotonically_increasing_id() AS _place"))
            validated_df = with_violation(df, self.read(), self.spec.fields, ["_place"])
            if row := validated_df.filter("violation IS NOT NULL").first():
                column, kind = row.violation
                raise ConstraintError(
                    f"{self.spec.name}.{column}: {row[column]!r} is {kind.replace('_', ' ')}"
                )
        self.append_unchecked(df, regroup)

    def append_unchecked(self, df: DataFrame, regroup: bool = True) -> None:
        """Append legacy or already validated rows, skipping the allowed-value and uniqueness checks."""
        self._writer(df, regroup).mode("append").parquet(self.path)

    def replace(self, df: DataFrame) -> None:
        """Overwrite all rows. Only partitioned tables can be rebuilt from their own data or survive a failed write."""
        if self.spec.partition_by:
            self._overwrite(df, self._stored_partitions(), regroup=True)
        else:
            self._writer(df, regroup=False).mode("overwrite").parquet(self.path)

    def replace_partitions(
        self, df: DataFrame, partitions: Iterable, regroup: bool | None = None
    ) -> None:
        """Overwrite the given partitions with `df`, truncating those that receive no rows.

        Each partition is a value or a tuple of values. Unlisted partitions that receive rows are also
        overwritten. By default, the data is repartitioned when more than one partition is listed.
        """
        paths = [
            self._partition_path(values if isinstance(values, tuple) else (values,))
            for values in partitions
        ]
        self._overwrite(
            df, paths, regroup=len(paths) > 1 if regroup is None else regroup
        )

    def truncate(self) -> None:
        """Remove all rows, preserving the schema."""
        self._empty(self._stored_partitions())

    def file_sizes(self) -> dict[str, list[int]]:
        """Return file sizes in bytes, keyed by the value of the last partition column."""
        paths = {path.rpartition("=")[2]: path for path in self._stored_partitions()}
        return {
            value: folders.file_sizes(self.spark, paths[value])
            for value in paths.keys() - {_NULL_PARTITION}
        }

    def _overwrite(self, df: DataFrame, paths: Sequence[str], regroup: bool) -> None:
        old_files = {
            path: next(folders.entries(self.spark, path), None) for path in paths
        }
        self._writer(df, regroup).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(self.path)
        # Dynamic partition overwrite skips partitions that receive no rows, so truncate them explicitly.
        self._empty(
            path
            for path, file in old_files.items()
            if file and folders.exists(self.spark, file)
        )

    def _empty(self, paths: Iterable[str]) -> None:
        map_concurrently(
            self.spark, paths, lambda path: self._write_empty(path, "overwrite")
        )

    def _claim(self) -> None:
        """Verify and record directory ownership so a mistyped location cannot overwrite unrelated files."""
        if folders.exists(self.spark, self.path) and not folders.exists(
            self.spark, self._claim_mark
        ):
            raise FolderOwnershipError(
                f"{self.path} exists but was not created as a table of this warehouse"
            )
        folders.create(self.spark, self._claim_mark)

    def _writer(self, df: DataFrame, regroup: bool) -> DataFrameWriter:
        required_fields = (
            field
            for field in self.spec.fields
            if field.required and not (field.default or field.generated)
        )
        require_columns(
            df,
            (field.name for field in required_fields),
            f"the rows for {self.spec.name}",
        )
        self._claim()
        input_columns = set(df.columns)
        conformed_df = df.selectExpr(
            *(
                self._given_or_default(field, input_columns)
                for field in self.spec.fields
            )
        )
        if regroup and self.spec.partition_by:
            conformed_df = self.regrouped(conformed_df)
        validated_df = conformed_df.selectExpr(*map(self._checked, self.spec.fields))
        if self.spec.cluster_by:
            validated_df = validated_df.sortWithinPartitions(
                *self.spec.partition_by, expr(self.spec.cluster_by)
            )
        return validated_df.write.partitionBy(*self.spec.partition_by).options(
            compression=_CODEC, **_commit_options()
        )

    def regrouped(self, df: DataFrame) -> DataFrame:
        """Repartition by range to avoid skew, since a daily load falls almost entirely in one table partition."""
        column_exprs = {
            field.name: field.generated or field.name for field in self.spec.fields
        }
        cluster_expr = (
            self.spec.cluster_by or f"xxhash64({', '.join(self.spec.columns)})"
        )
        return df.repartitionByRange(
            *(expr(column_exprs[name]) for name in self.spec.partition_by),
            expr(cluster_expr),
        )

    def _given_or_default(self, field: Field, input_columns: set[str]) -> str:
        default = (
            literal(self.load_time)
            if field.default == LOAD_TIME
            else field.default or "NULL"
        )
        value = f"`{field.name}`" if field.name in input_columns else default
        return f"CAST({value} AS {field.type}) AS `{field.name}`"

    def _checked(self, field: Field) -> str:
        value = checked_expr = field.generated or f"`{field.name}`"
        column = f"{self.spec.name}.{field.name}"
        if field.max_length:
            checked_expr = f"IF(length({value}) > {field.max_length}, raise_error('{column} is too long'), {checked_expr})"
        if field.required:
            checked_expr = (
                f"coalesce({checked_expr}, raise_error('{column} is required'))"
            )
        return f"{checked_expr} AS `{field.name}`"

    def _no_rows(self) -> DataFrame:
        null_exprs = (
            f"CAST(NULL AS {field.type}) AS `{field.name}`"
            for field in self.spec.fields
        )
        return self.spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")

    def _write_empty(self, path: str, mode: str) -> None:
        self._claim()
        self._no_rows().drop(*self.spec.partition_by).write.mode(mode).parquet(path)

    def _partition_path(self, values: Sequence) -> str:
        levels = zip(self.spec.partition_by, values, strict=True)
        return self.path + "".join(f"/{name}={value}" for name, value in levels)

    def _stored_partitions(self) -> list[str]:
        paths = [self.path]
        for _ in self.spec.partition_by:
            paths = [
                entry for path in paths for entry in folders.entries(self.spark, path)
            ]
        return paths


def _commit_options() -> dict[str, int]:
    """Return writer options that commit only this job's output, and only when the job completes.

    By default, all writes to a path share one temporary directory, so the next write would also commit
    the completed tasks of a killed process.
    """
    return {
        "mapreduce.fileoutputcommitter.algorithm.version": 1,
        "mapreduce.job.application.attempt.id": secrets.randbits(31),
    }
