"""Access to the six source tables at each cleaning stage, from raw rows to current records."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from cardwarden.dates import DateLike, as_date
from cardwarden.functions.sql import literal, aliased_columns, is_in
from cardwarden.functions.times import day_of
from cardwarden.operators.constraints import get_valid_rows
from cardwarden.operators.dedupe import first_per_key, split_duplicate_candidates
from cardwarden.operators.guards import require_columns
from cardwarden.operators.lookup import is_broadcastable
from cardwarden.records import Records
from cardwarden.schemas import BLACKLIST, TRANSACTIONS, DeliverySpec
from cardwarden.scratch import is_scan

DELIVERY_ORDER = ("batch_date", "row_id")


class Deliveries(Records):
    """Daily batches, which may contain invalid rows and duplicate keys within and across batch dates."""

    def __init__(self, spark: SparkSession, read: Callable[[DeliverySpec], DataFrame]):
        super().__init__(spark)
        self._read = read

    @classmethod
    def of(cls, tables: Mapping[DeliverySpec, DataFrame]) -> "Deliveries":
        """Create deliveries from existing DataFrames of raw rows."""
        return cls(next(iter(tables.values())).sparkSession, tables.__getitem__)

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str) -> "Deliveries":
        """Read deliveries from `<folder>/<table>.parquet`. Each table is opened lazily on first use."""

        @cache
        def read_table(spec: DeliverySpec) -> DataFrame:
            path = f"{folder}/{spec.name}.parquet"
            # With an explicit schema, a missing column would be read as nulls and written to history.
            require_columns(
                spark.read.parquet(path), [*DELIVERY_ORDER, *spec.source_columns], path
            )
            return spark.read.schema(spec.source_schema).parquet(path)

        return cls(spark, read_table)

    def on(self, batch_dates: Iterable[DateLike]) -> "Deliveries":
        """Filter to the given batch dates."""
        return self._where(is_in("batch_date", map(as_date, batch_dates)))

    def until(self, batch_date: DateLike) -> "Deliveries":
        """Filter to batches delivered on or before `batch_date`."""
        return self._where(f"batch_date <= {literal(as_date(batch_date))}")

    def without(self, batch_date: DateLike) -> "Deliveries":
        """Exclude the batch delivered on `batch_date`."""
        return self._where(f"batch_date <> {literal(as_date(batch_date))}")

    def _where(self, condition: str) -> "Deliveries":
        return Deliveries(self.spark, lambda spec: self._read(spec).filter(condition))

    def raw(self, spec: DeliverySpec) -> DataFrame:
        """Return all rows as delivered."""
        return self._read(spec)

    def valid(self, spec: DeliverySpec) -> DataFrame:
        """Return the rows that pass the row-level constraints, with columns trimmed, cast and renamed."""
        return get_valid_rows(self.raw(spec), spec)

    def kept(self, spec: DeliverySpec, keys: Sequence[str] = ()) -> DataFrame:
        """Deduplicate to the first valid row per key and batch date. `keys` defaults to the table's key."""
        return first_per_key(
            self.valid(spec), [*(keys or [spec.key]), "batch_date"], ["row_id"]
        )

    def first(self, spec: DeliverySpec) -> DataFrame:
        """Return the earliest valid row per key. Large transaction scans shuffle only duplicate candidates."""
        raw_df = self.raw(spec)
        # IDs that are still strings can represent the same number in several ways.
        has_typed_ids = (
            spec is TRANSACTIONS
            and (spec.key, spec.field(spec.key).type) in raw_df.dtypes
        )
        if (
            not has_typed_ids
            or raw_df.isStreaming
            or not is_scan(raw_df)
            or is_broadcastable(raw_df)
        ):
            return first_per_key(
                get_valid_rows(raw_df, spec), [spec.key], DELIVERY_ORDER
            )
        candidates_df, unique_df = (
            get_valid_rows(df, spec)
            for df in split_duplicate_candidates(raw_df, [spec.key])
        )
        return first_per_key(candidates_df, [spec.key], DELIVERY_ORDER).unionByName(
            unique_df
        )

    def current(self, spec: DeliverySpec) -> DataFrame:
        """Return the first valid row of each key's latest batch. Keys missing from later batches are retained."""
        return first_per_key(
            self.valid(spec), [spec.key], ["batch_date DESC", "row_id"]
        )

    def known(self, spec: DeliverySpec) -> DataFrame:
        return self.valid(spec).select(spec.key)

    def _all_operations(self) -> DataFrame:
        return self.first(TRANSACTIONS).selectExpr(
            "* EXCEPT (row_id, amount)",
            "CAST(amount AS decimal(12,2)) AS amount",
            f"{day_of('transaction_date')} AS transaction_day",
        )

    @property
    def blacklist(self) -> DataFrame:
        return self.first(BLACKLIST).selectExpr(
            "passport", "entry_date AS blacklist_date"
        )

    @property
    def traffic(self) -> DataFrame:
        return self.raw(TRANSACTIONS).selectExpr("card_num", "terminal AS terminal_id")

    def snapshots(self, spec: DeliverySpec) -> DataFrame:
        return self.kept(spec)


def get_batch_dates(df: DataFrame) -> list:
    """Return the distinct batch dates in `df` in ascending order."""
    return sorted(
        row.batch_date for row in df.select("batch_date").distinct().collect()
    )


def read_verdicts(spark: SparkSession, path: str) -> DataFrame:
    """Read one verdict per labeled transaction. `is_fraud` is true if any analyst labeled it as fraud."""
    labels = spark.read.schema("transaction_id bigint, is_fraud boolean").parquet(path)
    return (
        labels.filter("is_fraud IS NOT NULL")
        .groupBy("transaction_id")
        .agg(*aliased_columns(is_fraud="max(is_fraud)"))
    )
