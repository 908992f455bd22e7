"""Definitions of the thirteen core warehouse tables and the auxiliary tables that audit what a load excluded."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from cardwarden.functions.keys import surrogate_key
from cardwarden.functions.sql import literal
from cardwarden.functions.times import day_of
from cardwarden.operators.history import OPEN_END_DATE
from cardwarden.schemas import (
    ACCOUNTS,
    BANK_AUDIT_FIELDS,
    BLACKLIST,
    CARDS,
    CLIENTS,
    LOAD_TIME,
    TERMINALS,
    TRANSACTIONS,
    DeliverySpec,
    Field,
)
from cardwarden.warehouse.tables import TableSpec

BATCH_DATE = Field("batch_date", "date", required=True)

# Row-level lineage. The object key is null for rows that were not read from a feed file.
LINEAGE_FIELDS = (
    BATCH_DATE,
    Field("object_key"),
    Field("row_id", "bigint", required=True),
)

VALIDITY_FIELDS = (
    Field("effective_from", "timestamp_ntz", default=LOAD_TIME),
    Field("effective_to", "timestamp_ntz", default=literal(OPEN_END_DATE)),
    Field("deleted_flg", "int", default="0", allowed=(0, 1)),
)

# Dimensions keep open versions in one partition and partition the rest by closing month. Rules read
# only the open partition, and a merge never rewrites the history of earlier months.
OPEN_PARTITION = "open"
VERSION_PARTITION_EXPR = f"IF(deleted_flg = 0, '{OPEN_PARTITION}', coalesce(left(string(effective_to), 7), 'undated'))"


@dataclass(frozen=True)
class DimensionSpec:
    """A dimension's natural key and the tracked columns whose changes create a new version."""

    name: str
    key_fields: tuple[Field, ...]
    tracked_fields: tuple[Field, ...]

    @classmethod
    def of(
        cls,
        name: str,
        source: DeliverySpec,
        keys: Sequence[str] = (),
        tracked: Sequence[str] = (),
    ) -> "DimensionSpec":
        """Build a spec from a source table. By default, use its key and track all other non-audit columns.

        Length limits are enforced only in staging, so an oversized value in legacy history cannot block a load.
        """

        def resolve_fields(columns: Sequence[str]) -> tuple[Field, ...]:
            return tuple(
                replace(source.field(column), max_length=None) for column in columns
            )

        keys = keys or [source.key]
        default_tracked = [
            field.name
            for field in source.fields
            if field.name not in keys and field not in BANK_AUDIT_FIELDS
        ]
        return cls(
            name, resolve_fields(keys), resolve_fields(tracked or default_tracked)
        )

    @property
    def keys(self) -> list[str]:
        return [field.name for field in self.key_fields]

    @property
    def tracked(self) -> list[str]:
        return [field.name for field in self.tracked_fields]

    @property
    def table(self) -> TableSpec:
        version_id_expr = surrogate_key(
            literal(self.name), *self.keys, "effective_from"
        )
        fields = (
            Field(
                "version_id",
                required=True,
                generated=f"coalesce(version_id, {version_id_expr})",
            ),
            *self.key_fields,
            *self.tracked_fields,
            Field("source_row_id", "bigint"),
            *VALIDITY_FIELDS,
            Field("closed_in", generated=VERSION_PARTITION_EXPR),
        )
        return TableSpec(self.name, fields, partition_by=("closed_in",))


STAGING = {
    TRANSACTIONS: TableSpec("stg_transactions", LINEAGE_FIELDS + TRANSACTIONS.fields),
    TERMINALS: TableSpec("stg_terminals", LINEAGE_FIELDS + TERMINALS.fields),
    BLACKLIST: TableSpec("stg_passport_blacklist", LINEAGE_FIELDS + BLACKLIST.fields),
    CLIENTS: TableSpec("stg_clients", LINEAGE_FIELDS + CLIENTS.fields),
    ACCOUNTS: TableSpec("stg_accounts", LINEAGE_FIELDS + ACCOUNTS.fields),
    CARDS: TableSpec("stg_cards", LINEAGE_FIELDS + CARDS.fields),
}

DIMENSIONS = {
    TERMINALS: DimensionSpec.of("dim_terminals", TERMINALS),
    CLIENTS: DimensionSpec.of("dim_clients", CLIENTS),
    ACCOUNTS: DimensionSpec.of("dim_accounts", ACCOUNTS),
    CARDS: DimensionSpec.of("dim_cards", CARDS),
}

OPERATION_FIELDS = (
    *(
        replace(field, type="decimal(12,2)") if field.name == "amount" else field
        for field in TRANSACTIONS.fields
    ),
    BATCH_DATE,
)
TRANSACTION_DAY = Field("transaction_day", "date", generated=day_of("transaction_date"))

FACT_TRANSACTIONS = TableSpec(
    "fact_transactions",
    (
        Field("fact_id", generated=surrogate_key("'transaction'", "transaction_id")),
        *OPERATION_FIELDS,
        TRANSACTION_DAY,
    ),
    partition_by=("transaction_day",),
    cluster_by="transaction_id",
)

FACT_ARCHIVE = replace(FACT_TRANSACTIONS, name="fact_transactions_archive")

FACT_BLACKLIST = TableSpec(
    "fact_passport_blacklist",
    (
        Field("entry_id", generated=surrogate_key("'passport'", "passport")),
        Field("blacklist_date", "date", required=True),
        replace(BLACKLIST.field("passport"), unique=True),
    ),
)

# Passport, name and phone are nullable so that missing client data cannot suppress a fraud hit.
FRAUD_REPORT = TableSpec(
    "rep_fraud",
    (
        Field(
            "report_id",
            generated=surrogate_key(
                "report_dt",
                "event_type",
                "transaction_id",
                "coalesce(later_transaction_id, transaction_id)",
            ),
        ),
        Field("transaction_id", "bigint", required=True),
        Field("later_transaction_id", "bigint"),
        Field("event_dt", "timestamp_ntz", required=True),
        Field("passport"),
        Field("fio"),
        Field("phone"),
        Field("event_type", required=True),
        Field("report_dt", "date", required=True),
    ),
    partition_by=("report_dt",),
)

CORE_TABLES = (
    *STAGING.values(),
    *(dimension.table for dimension in DIMENSIONS.values()),
    FACT_TRANSACTIONS,
    FACT_BLACKLIST,
    FRAUD_REPORT,
)

# `raw_text` is the original input line, if any. `raw_values` holds the source columns as JSON.
REJECT_FIELDS = (
    *LINEAGE_FIELDS,
    Field("reason", required=True),
    Field("faults"),
    Field("raw_text"),
    Field("raw_values"),
)

QUARANTINE = TableSpec(
    "quarantine",
    (*REJECT_FIELDS, Field("source_table", required=True)),
    partition_by=("source_table", "batch_date"),
)

FILE_FAULTS = TableSpec(
    "file_faults",
    (
        Field("feed", required=True),
        Field("object_key", required=True),
        Field("problem", required=True),
        BATCH_DATE,
    ),
    partition_by=("batch_date",),
)

# Rows rejected by a warehouse table, stored as JSON with the violated constraint.
VIOLATIONS = TableSpec(
    "constraint_violations",
    (
        Field("column_name"),
        Field("kind"),
        Field("raw_values"),
        Field("table_name", required=True),
    ),
    partition_by=("table_name",),
)

# One row per finished load. Counts are null if the load failed before computing them.
LOAD_LOG = TableSpec(
    "load_log",
    (
        Field("loaded_at", "timestamp_ntz", default=LOAD_TIME),
        Field("report_dt", "date"),
        Field("outcome"),
        *(
            Field(f"transactions_{metric}", "bigint")
            for metric in ("staged", "repeated", "unknown_card", "loaded")
        ),
    ),
)

ADDED_FRAUD_HITS = replace(FRAUD_REPORT, name="rep_fraud_added")

AUXILIARY_TABLES = (
    QUARANTINE,
    FILE_FAULTS,
    VIOLATIONS,
    LOAD_LOG,
    ADDED_FRAUD_HITS,
    FACT_ARCHIVE,
)
