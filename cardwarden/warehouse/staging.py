"""Load deliveries into the staging tables. All validation completes before the first write."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial, reduce

from pyspark.sql import DataFrame

from cardwarden.concurrency import map_concurrently, run_concurrently
from cardwarden.dates import DateLike, as_dates
from cardwarden.errors import ConstraintError, FeedError
from cardwarden.functions.sql import aliased_columns, total
from cardwarden.operators.lookup import lookup_join
from cardwarden.schemas import (
    ACCOUNTS,
    BANK_TABLES,
    CARDS,
    CLIENTS,
    DELIVERED_TABLES,
    FEED_TABLES,
    DeliverySpec,
)
from cardwarden.scratch import materialize
from cardwarden.sources.deliveries import Deliveries
from cardwarden.sources.feeds import FEEDS, get_folder_prefix
from cardwarden.sources.landing import LandingZone
from cardwarden.warehouse import screening
from cardwarden.warehouse.layout import QUARANTINE, STAGING
from cardwarden.warehouse.quarantine import to_quarantine_rows, record_file_faults
from cardwarden.warehouse.screening import IS_STAGED, validate_rows
from cardwarden.warehouse.store import Warehouse

ValidatedDeliveries = Mapping[DeliverySpec, DataFrame]


class StagingLoader:
    """Overwrites staging tables with the deliveries for the given batch dates.

    Rejected rows are quarantined with a reason. In `strict` mode, any bad file or row fails the load
    instead. On failure, the affected staging tables are truncated.
    """

    def __init__(
        self, warehouse: Warehouse, days: Sequence[DateLike], strict: bool = False
    ):
        self.warehouse = warehouse
        self.days = as_dates(days)
        self.strict = strict

    def stage_feeds(self, landing: LandingZone) -> DataFrame:
        """Stage the feed files and return the row counts for each loaded file.

        A branch's files for a date are loaded only if all three are present and readable. Otherwise the
        missing or unreadable files are recorded.
        """
        with self._emptied_on_failure(FEED_TABLES):
            contents = map_concurrently(
                self.warehouse.spark, FEEDS, lambda feed: landing.read(feed, self.days)
            )
            expected_df = landing.owed(self.days)
            faults_df = landing.faults(
                expected_df,
                reduce(
                    DataFrame.union, (content.files for content in contents.values())
                ),
            )
            if self.strict and (fault := faults_df.first()):
                raise FeedError(
                    f"The {fault.feed} file {landing.root}/{fault.object_key} {fault.problem}"
                )

            loadable_dfs = {
                FEEDS[feed]: _exclude_faulty_folders(content.rows, faults_df)
                for feed, content in contents.items()
            }
            validated_dfs = self._store(
                {spec: validate_rows(df, spec) for spec, df in loadable_dfs.items()}
            )
            record_file_faults(self.warehouse, faults_df, self.days)
        return _count_rows_by_file(
            _exclude_faulty_folders(expected_df.drop("folder"), faults_df),
            validated_dfs,
        )

    def stage_bank_extract(self, deliveries: Deliveries) -> DataFrame:
        """Stage the extracted clients, accounts and cards, and return each row's `status`.

        In addition to the standard validation, passports must be unique across clients, and each card
        must reference an account staged from the same extract.
        """
        extract = deliveries.on(self.days)
        with self._emptied_on_failure(BANK_TABLES):
            validated_dfs = map_concurrently(
                self.warehouse.spark,
                BANK_TABLES,
                lambda spec: validate_rows(extract.raw(spec), spec),
            )
            validated_dfs[CLIENTS] = screening.reject_duplicate_passports(
                validated_dfs[CLIENTS], extract.kept(CLIENTS)
            )
            validated_dfs[CARDS] = screening.reject_unknown_accounts(
                validated_dfs[CARDS], extract.valid(ACCOUNTS)
            )
            validated_dfs = self._store(validated_dfs)
        status_dfs = (
            df.selectExpr(
                f"'{spec.name}' AS source_table",
                "row_id",
                f"{spec.key} AS natural_key",
                "status",
            )
            for spec, df in validated_dfs.items()
        )
        return reduce(DataFrame.union, status_dfs)

    def stage_archive(self, deliveries: Deliveries) -> None:
        """Stage all six archived tables, rejecting only invalid rows and duplicate keys."""
        batch = deliveries.on(self.days)
        with self._emptied_on_failure(DELIVERED_TABLES):
            self._store(
                map_concurrently(
                    self.warehouse.spark,
                    DELIVERED_TABLES,
                    lambda spec: validate_rows(batch.raw(spec), spec),
                )
            )

    def _store(self, validated_dfs: ValidatedDeliveries) -> ValidatedDeliveries:
        """Materialize row statuses, then overwrite the staging tables and these dates' quarantine partitions."""
        spark = self.warehouse.spark
        table = self.warehouse.table
        materialized_dfs = map_concurrently(
            spark, validated_dfs, lambda spec: materialize(validated_dfs[spec])
        )
        rejected_dfs = (
            to_quarantine_rows(df.filter(f"NOT {IS_STAGED}"), spec, "status")
            for spec, df in materialized_dfs.items()
        )
        quarantine_df = reduce(DataFrame.union, rejected_dfs)
        if self.strict and (rejected := quarantine_df.first()):
            source = rejected.object_key or rejected.source_table
            raise ConstraintError(
                f"Row {rejected.row_id} of {source} is refused: {rejected.faults or rejected.reason}"
            )

        partitions = [
            (spec.name, day) for spec in materialized_dfs for day in self.days
        ]
        run_concurrently(
            spark,
            partial(table(QUARANTINE).replace_partitions, quarantine_df, partitions),
            *(
                partial(table(STAGING[spec]).replace, df.filter(IS_STAGED))
                for spec, df in materialized_dfs.items()
            ),
        )
        return materialized_dfs

    @contextmanager
    def _emptied_on_failure(self, specs: Sequence[DeliverySpec]) -> Iterator[None]:
        """Truncate the staging tables on failure so downstream steps never read partial or stale data."""
        try:
            yield
        except Exception:
            self.warehouse.clear_staging(specs)
            raise


def _exclude_faulty_folders(df: DataFrame, faults_df: DataFrame) -> DataFrame:
    join_keys = ["folder", "batch_date"]
    with_folder_df = df.selectExpr("*", f"{get_folder_prefix('object_key')} AS folder")
    return lookup_join(
        with_folder_df, faults_df.select(*join_keys), join_keys, "left_anti"
    ).drop("folder")


def _count_rows_by_file(
    files_df: DataFrame, validated_dfs: ValidatedDeliveries
) -> DataFrame:
    status_dfs = (
        df.selectExpr(
            "object_key",
            "status",
            "amount" if "amount" in df.columns else "NULL AS amount",
        )
        for df in validated_dfs.values()
    )
    aggregations = aliased_columns(
        staged=f"count_if({IS_STAGED})",
        invalid=f"count_if(status = '{screening.INVALID}')",
        repeated=f"count_if(status = '{screening.DUPLICATE_KEY}')",
        amount=total("amount", IS_STAGED),
    )
    counts_df = (
        reduce(DataFrame.union, status_dfs).groupBy("object_key").agg(*aggregations)
    )
    return files_df.join(counts_df, "object_key", "left").selectExpr(
        "object_key",
        "feed",
        "coalesce(staged, 0) AS rows_staged",
        "coalesce(invalid, 0) AS rows_invalid",
        "coalesce(repeated, 0) AS rows_duplicate",
        "IF(feed = 'transactions', coalesce(amount, 0), NULL) AS amount_staged",
    )
