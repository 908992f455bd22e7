"""Streaming jobs that load fact and dimension tables."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cardwarden import folders
from cardwarden.concurrency import run_concurrently
from cardwarden.operators.dedupe import first_per_key
from cardwarden.records import Records
from cardwarden.schemas import CARDS, TRANSACTIONS, DeliverySpec
from cardwarden.scratch import spill
from cardwarden.sources.deliveries import Deliveries
from cardwarden.sources.landing import LandingZone
from cardwarden.streaming.admission import Admitted, TransactionJob
from cardwarden.streaming.jobs import StreamJob, by_arrival
from cardwarden.warehouse.facts import (
    get_fact_tables,
    load_transactions,
    mark_known_cards,
    filter_new_transactions,
    filter_unknown_cards,
)
from cardwarden.warehouse.layout import (
    DIMENSIONS,
    FACT_TRANSACTIONS,
    OPERATION_FIELDS,
    REJECT_FIELDS,
)
from cardwarden.warehouse.quarantine import to_quarantine_rows
from cardwarden.warehouse.screening import (
    INVALID,
    UNKNOWN_CARD,
    conform_with_raw_values,
)
from cardwarden.warehouse.store import Warehouse


class FactLoad(TransactionJob):
    """Appends admitted transactions with a currently known card to the fact table and stores the rest separately."""

    name = "fact_load"
    strangers = by_arrival("fact_load_unknown_cards", *OPERATION_FIELDS)

    def __init__(self, warehouse: Warehouse, records: Records):
        super().__init__(warehouse)
        self.records = records

    def consume(self, admitted: Admitted) -> None:
        cards = self.records.latest().known(CARDS)
        unknown_card_rows = filter_unknown_cards(admitted.operations, cards)
        run_concurrently(
            self.warehouse.spark,
            lambda: load_transactions(
                self.warehouse, admitted.operations, cards, allow_empty=True
            ),
            lambda: self._store(self.strangers, unknown_card_rows, admitted.arrival),
        )

    def result(self) -> DataFrame:
        return self.warehouse.records().operations


class FileIngest(StreamJob):
    """Loads new transaction files from a landing zone into the fact table, with no cutoff for late data.

    Valid rows with a known card are deduplicated by ID, keeping the first by file date, object key and
    line number. Rows that are invalid or reference an unknown card are stored with their rejection reason.
    """

    name = "file_ingest"
    feed = "transactions"
    rejects = by_arrival("file_ingest_rejects", *REJECT_FIELDS)

    def __init__(self, warehouse: Warehouse, records: Records, landing: LandingZone):
        super().__init__(warehouse)
        self.records = records
        self.landing = landing

    def watch(self) -> DataFrame:
        """Return the input stream for this job."""
        return self.landing.watch_lines(self.feed)

    def catch_up(self, stream: DataFrame) -> None:
        with folders.tune_for_small_files(stream.sparkSession):
            super().catch_up(stream)

    def start(
        self, stream: DataFrame, trigger_interval: str = "1 minute"
    ) -> list[StreamingQuery]:
        with folders.tune_for_small_files(stream.sparkSession):
            return super().start(stream, trigger_interval)

    def process(self, batch_df: DataFrame, arrival: int) -> None:
        parsed = self.landing.parse_lines(batch_df, self.feed)
        cards = self.records.latest().known(CARDS)
        validated = spill(
            mark_known_cards(conform_with_raw_values(parsed.rows, TRANSACTIONS), cards)
        )
        unreadable_files = parsed.files.filter("problem IS NOT NULL").selectExpr(
            "batch_date",
            "object_key",
            "0L AS row_id",
            "'unreadable_file' AS reason",
            "problem AS faults",
        )
        reason_expr = f"IF(is_valid, '{UNKNOWN_CARD}', '{INVALID}')"
        rejected = to_quarantine_rows(
            validated.filter("NOT (is_valid AND is_known)"), TRANSACTIONS, reason_expr
        )
        run_concurrently(
            self.warehouse.spark,
            lambda: self._store(
                self.rejects,
                rejected.unionByName(unreadable_files, allowMissingColumns=True),
                arrival,
            ),
            lambda: self._append(validated.filter("is_valid AND is_known")),
        )

    def _append(self, transactions: DataFrame) -> None:
        new_rows = filter_new_transactions(
            transactions, *get_fact_tables(self.warehouse)
        )
        deduplicated = first_per_key(
            new_rows, [TRANSACTIONS.key], ["batch_date", "object_key", "row_id"]
        )
        self.warehouse.table(FACT_TRANSACTIONS).append(deduplicated)

    def result(self) -> DataFrame:
        return self.warehouse.records().operations


class DimensionUpdates(StreamJob):
    """Merges incoming snapshots of a source table into its dimension."""

    def __init__(self, warehouse: Warehouse, spec: DeliverySpec):
        super().__init__(warehouse)
        self.spec = spec
        self.name = DIMENSIONS[spec].name
        self.dimension = warehouse.dimension(DIMENSIONS[spec])

    def process(self, batch_df: DataFrame, arrival: int) -> None:
        self.dimension.merge(Deliveries.of({self.spec: batch_df}).kept(self.spec))

    def result(self) -> DataFrame:
        return self.dimension.versions()
