"""The bank data interface used by fraud rules and analyses."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from copy import copy
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from cardwarden.concurrency import map_concurrently, run_concurrently
from cardwarden.operators.lookup import lookup_join
from cardwarden.operators.timelines import join_timelines, timeline
from cardwarden.schemas import ACCOUNTS, CARDS, CLIENTS, TERMINALS, DeliverySpec
from cardwarden.scratch import materialize, spill

CLIENT_DETAILS = (
    "last_name",
    "first_name",
    "patronymic",
    "passport_num",
    "passport_valid_to",
    "phone",
)

_HOLDER_COLUMNS = {
    CARDS: ("card_num", "account_id"),
    ACCOUNTS: ("account_id", "valid_to", "client_id"),
    CLIENTS: ("client_id", *CLIENT_DETAILS),
}


class Records(ABC):
    """Operations, the blacklist, and the current and historical state of cards, accounts, clients and terminals.

    `Deliveries` derives them from raw deliveries and `StoredRecords` reads them from a warehouse, so
    the same rule runs on either source.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @cached_property
    def operations(self) -> DataFrame:
        """Typed transactions, deduplicated to their first delivery, with `batch_date` and `transaction_day`."""
        return self._all_operations()

    def with_operations(self, operations: DataFrame) -> Self:
        """Return a copy with the given operations and the same holders, terminals and blacklist."""
        records = copy(self)
        records.operations = operations
        return records

    def latest(self) -> Self:
        """Return a current view of the records. Results it caches are not stored on this instance."""
        return copy(self)

    def with_fixed_holders(self) -> Self:
        """Return a copy with precomputed holders, so a stream does not recompute them for each micro-batch."""
        records = copy(self)
        records.holders = self.holders
        return records

    @property
    def traffic(self) -> DataFrame:
        """A plain scan of `card_num` and `terminal_id` for roughly all operations, used to detect hot join keys."""
        return self.operations.select("card_num", "terminal_id")

    @abstractmethod
    def _all_operations(self) -> DataFrame:
        """Return all operations from this source."""

    @property
    @abstractmethod
    def blacklist(self) -> DataFrame:
        """Every `passport` ever blacklisted, with the `blacklist_date` of its first entry."""

    @abstractmethod
    def current(self, spec: DeliverySpec) -> DataFrame:
        """Return the latest values for each key of a table."""

    @abstractmethod
    def known(self, spec: DeliverySpec) -> DataFrame:
        """Return the keys of a table, possibly with duplicates. Cheaper than `current`."""

    @abstractmethod
    def snapshots(self, spec: DeliverySpec) -> DataFrame:
        """Return the values effective from each `batch_date`, with one row per key and date."""

    @cached_property
    def holders(self) -> DataFrame:
        """Cards joined to their current account and client. Cards missing either are dropped."""
        dimensions = map_concurrently(
            self.spark,
            _HOLDER_COLUMNS,
            lambda spec: self.current(spec).select(*_HOLDER_COLUMNS[spec]),
        )
        card_accounts = lookup_join(
            dimensions[CARDS], dimensions[ACCOUNTS], ["account_id"], costly=True
        )
        return spill(
            lookup_join(card_accounts, dimensions[CLIENTS], ["client_id"], costly=True)
        )

    @property
    def terminals(self) -> DataFrame:
        """Each terminal with its current location."""
        return self.current(TERMINALS).selectExpr(*TERMINALS.columns)

    def timeline(self, spec: DeliverySpec, columns: Sequence[str]) -> DataFrame:
        """Return the history of `columns` for each key of a table as validity intervals."""
        return timeline(self.snapshots(spec), spec.key, columns)

    def account_timeline(self, account_columns: Sequence[str] = ()) -> DataFrame:
        """Return the history of each card's `account_id`, with that account's `client_id` and `account_columns`."""
        accounts = self.timeline(ACCOUNTS, ["client_id", *account_columns])
        return join_timelines(
            self.timeline(CARDS, ["account_id"]), accounts, "account_id"
        )

    def holder_timeline(
        self, account_columns: Sequence[str] = (), client_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Extend `account_timeline` with `client_columns` and `has_holder`, which is true once the client exists."""
        clients = self.snapshots(CLIENTS).selectExpr("*", "true AS has_holder")
        client_timeline = timeline(
            clients, "client_id", ["has_holder", *client_columns]
        )
        return join_timelines(
            self.account_timeline(account_columns), client_timeline, "client_id"
        )

    def prepared(self) -> Self:
        """Return a copy with operations and holders materialized, for jobs that read them repeatedly."""
        operations, _ = run_concurrently(
            self.spark, lambda: materialize(self.operations), lambda: self.holders
        )
        return self.with_operations(operations)
