"""Streaming fraud rules. Each micro-batch is evaluated against the latest records at processing time."""

from datetime import date

from pyspark.sql import DataFrame

from cardwarden.dates import as_date
from cardwarden.functions.sql import literal
from cardwarden.operators.lookup import lookup_join
from cardwarden.records import Records
from cardwarden.rules.cities import find_city_pairs, with_city, with_client
from cardwarden.rules.definitions import CITY_LIMIT_SECONDS, GUESSING_LIMIT_SECONDS
from cardwarden.rules.documents import find_flagged_cards
from cardwarden.rules.guessing import find_last_attempts
from cardwarden.schemas import BLACKLIST, Field
from cardwarden.scratch import materialize, spill
from cardwarden.sources.deliveries import Deliveries
from cardwarden.streaming.admission import Admitted, TransactionJob
from cardwarden.streaming.jobs import StreamJob, by_arrival
from cardwarden.warehouse.partial_refresh import EVENT_DAY, RefreshScope
from cardwarden.warehouse.store import Warehouse
from cardwarden.warehouse.tables import TableSpec

_TRANSACTION_ID = Field("transaction_id", "bigint", required=True)
_EVENT_DT = Field("event_dt", "timestamp_ntz", required=True)

DOCUMENT_ALERTS = by_arrival(
    "document_alerts",
    _TRANSACTION_ID,
    Field("event_type"),
    _EVENT_DT,
    Field("client_id"),
    Field("passport"),
    Field("phone"),
)
CITY_ALERTS = by_arrival(
    "city_alerts",
    _TRANSACTION_ID,
    Field("later_transaction_id", "bigint"),
    Field("client_id"),
    _EVENT_DT,
    Field("source_city"),
    Field("destination_city"),
)
GUESSING_HITS = TableSpec(
    "guessing_hits",
    (
        _TRANSACTION_ID,
        Field("card_num"),
        _EVENT_DT,
        Field("success_transaction_id", "bigint"),
        EVENT_DAY,
    ),
    partition_by=(EVENT_DAY.name,),
)
_BLACKLIST_ENTRY_FIELDS = (
    Field("passport"),
    Field("blacklist_date", "date"),
    Field("raised_on", "date"),
)
LISTED_PASSPORTS = by_arrival("listed_passports", *_BLACKLIST_ENTRY_FIELDS)
LOOKBACK_ALERTS = by_arrival(
    "lookback_alerts",
    _TRANSACTION_ID,
    _EVENT_DT,
    Field("client_id"),
    *_BLACKLIST_ENTRY_FIELDS,
)


class DocumentAlerts(TransactionJob):
    """Checks each incoming transaction against the passport and contract rules.

    Documents are evaluated as of `report_date`, which defaults to each micro-batch's processing date.
    """

    name = "document_alerts"

    def __init__(
        self, warehouse: Warehouse, records: Records, report_date: date | None = None
    ):
        super().__init__(warehouse)
        self.records = records
        self.report_date = report_date

    def consume(self, batch: Admitted) -> None:
        flagged_cards = find_flagged_cards(
            self.records.latest(), as_date(self.report_date)
        ).selectExpr(
            "card_num", "event_type", "client_id", "passport_num AS passport", "phone"
        )
        transactions = batch.operations.selectExpr(
            "transaction_id", "transaction_date AS event_dt", "card_num"
        )
        self._store(
            DOCUMENT_ALERTS,
            lookup_join(transactions, flagged_cards, ["card_num"]),
            batch.arrival,
        )

    def result(self) -> DataFrame:
        return self._stored(DOCUMENT_ALERTS)


class CityAlerts(TransactionJob):
    """Alerts on each cross-city transaction pair in the micro-batch that completes it, in either arrival order."""

    name = "city_alerts"

    def __init__(self, warehouse: Warehouse, records: Records):
        super().__init__(warehouse)
        self.records = records

    def consume(self, batch: Admitted) -> None:
        records = self.records.latest()
        scope = RefreshScope(
            with_client(batch.operations, records), "client_id", CITY_LIMIT_SECONDS
        )
        lookup_columns = ("card_num", "terminal_id", "transaction_day")
        ledger_df = self.ledger.read().filter(scope.context_days)
        ledger_df = ledger_df.select(
            "transaction_id", "transaction_date", "arrival", *lookup_columns
        )
        context_df = scope.held_context(ledger_df, records.holders)
        alerts = (
            find_city_pairs(
                with_city(
                    context_df.drop("card_num", "transaction_day"),
                    records,
                    like=ledger_df,
                ).drop("terminal_id")
            )
            .filter(f"greatest(arrival, later_arrival) = {batch.arrival}")
            .withColumnRenamed("transaction_date", "event_dt")
            .withColumnsRenamed(
                {
                    "terminal_city": "source_city",
                    "later_terminal_city": "destination_city",
                }
            )
        )
        self._store(CITY_ALERTS, alerts, batch.arrival)

    def result(self) -> DataFrame:
        return self._stored(CITY_ALERTS)


class GuessingHits(TransactionJob):
    """Incrementally updates amount-guessing hits. A late-arriving transaction can complete or invalidate a pattern."""

    name = "guessing_hits"

    def consume(self, batch: Admitted) -> None:
        scope = RefreshScope(batch.operations, "card_num", GUESSING_LIMIT_SECONDS)
        hits = find_last_attempts(scope.context(self.ledger.read())).withColumnRenamed(
            "transaction_date", "event_dt"
        )
        scope.replace(self.warehouse.table(GUESSING_HITS), materialize(hits))

    def result(self) -> DataFrame:
        return self.warehouse.table(GUESSING_HITS).read().drop(EVENT_DAY.name)


class BlacklistLookback(StreamJob):
    """When a passport is first blacklisted, alerts on its holders' transactions since the blacklist date."""

    name = "blacklist_lookback"

    def __init__(self, warehouse: Warehouse, records: Records):
        super().__init__(warehouse)
        self.records = records

    def process(self, batch_df: DataFrame, arrival: int) -> None:
        passport_table = self.warehouse.table(LISTED_PASSPORTS)
        deduplicated_df = Deliveries.of({BLACKLIST: batch_df}).first(BLACKLIST)
        entries = deduplicated_df.selectExpr(
            "passport", "entry_date AS blacklist_date", "batch_date AS raised_on"
        )
        existing_entries = passport_table.read().filter(f"arrival < {arrival}")
        self._store(
            LISTED_PASSPORTS,
            entries.join(existing_entries, "passport", "left_anti"),
            arrival,
        )
        new_entries = passport_table.read().filter(f"arrival = {arrival}")
        self._store(
            LOOKBACK_ALERTS,
            operations_since_listing(self.records.latest(), new_entries),
            arrival,
        )

    def result(self) -> DataFrame:
        return self._stored(LOOKBACK_ALERTS)


def operations_since_listing(records: Records, entries: DataFrame) -> DataFrame:
    """Return each listed holder's transactions on or after `blacklist_date`. Days before the earliest are pruned."""
    holders = records.holders.selectExpr(
        "card_num", "client_id", "passport_num AS passport"
    )
    cards = spill(lookup_join(holders, entries, ["passport"]))
    min_blacklist_date = cards.selectExpr("min(blacklist_date)").first()[0] or date.max
    transactions = records.operations.filter(
        f"transaction_day >= {literal(min_blacklist_date)}"
    ).selectExpr(
        "transaction_id", "transaction_date AS event_dt", "transaction_day", "card_num"
    )
    return lookup_join(transactions, cards, ["card_num"]).filter(
        "transaction_day >= blacklist_date"
    )
