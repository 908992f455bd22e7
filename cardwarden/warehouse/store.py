"""Access to the warehouse tables, and the `Records` view of them used by the rules."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from cardwarden.concurrency import map_concurrently
from cardwarden.functions.times import day_of
from cardwarden.operators.dedupe import first_per_key
from cardwarden.records import Records
from cardwarden.schemas import DELIVERED_TABLES, DeliverySpec
from cardwarden.warehouse.dimensions import Dimension
from cardwarden.warehouse.layout import (
    CORE_TABLES,
    DIMENSIONS,
    FACT_BLACKLIST,
    FACT_TRANSACTIONS,
    AUXILIARY_TABLES,
    STAGING,
    DimensionSpec,
)
from cardwarden.warehouse.tables import Table, TableSpec, infer_fields


class Warehouse:
    """The tables stored under `location`. Use one instance per run; all its writes share one load time.

    Staging tables can use a separate `staging_location`, and `table_names` overrides the default table names.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        load_time: datetime | None = None,
        staging_location: str | None = None,
        table_names: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.location = location.rstrip("/")
        self.load_time = load_time or datetime.now()
        self.staging_location = (staging_location or location).rstrip("/")
        default_names = {
            spec.name: spec.name for spec in (*CORE_TABLES, *AUXILIARY_TABLES)
        }
        self.table_names = {**default_names, **(table_names or {})}
        if unknown_names := self.table_names.keys() - default_names:
            raise ValueError(
                f"The warehouse has no table {', '.join(sorted(unknown_names))}"
            )
        if len(set(self.table_names.values())) < len(default_names):
            raise ValueError("Two tables cannot have the same name")

    def table(self, spec: TableSpec) -> Table:
        location = self.staging_location if spec in STAGING.values() else self.location
        name = self.table_names.get(spec.name, spec.name)
        return Table(self.spark, location, replace(spec, name=name), self.load_time)

    def dimension(self, spec: DimensionSpec) -> Dimension:
        return Dimension(self.table(spec.table), spec)

    def staged(self, spec: DeliverySpec) -> DataFrame:
        """Read the staging table for the given source table."""
        return self.table(STAGING[spec]).read()

    def records(self) -> "StoredRecords":
        """Return the warehouse data as input for rules and analyses."""
        return StoredRecords(self)

    def create_tables(self) -> None:
        """Create any of the thirteen core tables that are missing. Existing data is preserved."""
        map_concurrently(
            self.spark, CORE_TABLES, lambda spec: self.table(spec).create()
        )

    def clear_staging(self, specs: Sequence[DeliverySpec] = DELIVERED_TABLES) -> None:
        """Truncate the staging tables for the given source tables (all six by default)."""
        map_concurrently(
            self.spark, specs, lambda spec: self.table(STAGING[spec]).truncate()
        )

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Create a table from `df` unless it already exists, and return the table's contents."""
        table = self.table(TableSpec(name, infer_fields(df)))
        table.create(df)
        return self.spark.read.parquet(table.path)

    def register_views(self) -> None:
        """Register the current state of the core and auxiliary tables as temp views for `spark.sql`."""
        for spec in (*CORE_TABLES, *AUXILIARY_TABLES):
            self.table(spec).read().createOrReplaceTempView(self.table_names[spec.name])

    def row_counts(self) -> DataFrame:
        """Return `table_name` and `row_count` for each of the thirteen core tables."""
        count_dfs = (
            self.table(spec)
            .read()
            .selectExpr(f"'{spec.name}' AS table_name", "count(*) AS row_count")
            for spec in CORE_TABLES
        )
        return reduce(DataFrame.union, count_dfs)


class StoredRecords(Records):
    """Records backed by the stored facts and dimension versions. Call `latest` for a fresh view after a load."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse.spark)
        self._warehouse = warehouse

    def latest(self) -> "StoredRecords":
        return StoredRecords(self._warehouse)

    def _all_operations(self) -> DataFrame:
        return self._warehouse.table(FACT_TRANSACTIONS).read().drop("fact_id")

    @property
    def blacklist(self) -> DataFrame:
        return (
            self._warehouse.table(FACT_BLACKLIST)
            .read()
            .select("passport", "blacklist_date")
        )

    def current(self, spec: DeliverySpec) -> DataFrame:
        return self._warehouse.dimension(DIMENSIONS[spec]).current()

    def known(self, spec: DeliverySpec) -> DataFrame:
        return (
            self._warehouse.dimension(DIMENSIONS[spec]).open_versions().select(spec.key)
        )

    def snapshots(self, spec: DeliverySpec) -> DataFrame:
        """Return the latest version per key and day, with the date of `effective_from` as `batch_date`."""
        versions_df = (
            self._warehouse.dimension(DIMENSIONS[spec])
            .versions()
            .filter("effective_from IS NOT NULL")
        )
        dated_df = versions_df.selectExpr(
            "*", f"{day_of('effective_from')} AS batch_date"
        )
        return first_per_key(
            dated_df,
            [spec.key, "batch_date"],
            ["effective_from DESC", "version_id DESC"],
        )
