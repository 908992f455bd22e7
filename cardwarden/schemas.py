"""Schemas of the bank's six source tables: columns, types, constraints and keys."""

from dataclasses import dataclass

# Sentinel default for the load timestamp, which is fixed once per run.
LOAD_TIME = "<load time>"


@dataclass(frozen=True)
class Field:
    """A column definition and its warehouse constraints.

    `default` is a SQL expression used when a batch omits the column. `generated` is a SQL expression over
    the row's other columns, evaluated on every write. `allowed` and `unique` are checked when rows are
    appended to a stored table.
    """

    name: str
    type: str = "string"
    required: bool = False
    max_length: int | None = None
    stripped: bool = False
    delivered_name: str | None = None
    delivered_type: str | None = None
    default: str | None = None
    generated: str | None = None
    allowed: tuple = ()
    unique: bool = False

    @property
    def source(self) -> str:
        """The column's name in the source data."""
        return self.delivered_name or self.name


@dataclass(frozen=True)
class DeliverySpec:
    """The schema of a source table. Besides its fields, each row has a `batch_date` and a `row_id`.

    `key` and every column in `unique` should be unique within a batch date.
    """

    name: str
    key: str
    fields: tuple[Field, ...]
    unique: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def source_columns(self) -> list[str]:
        return [field.source for field in self.fields]

    @property
    def source_schema(self) -> str:
        columns = (
            f"{field.source} {field.delivered_type or field.type}"
            for field in self.fields
        )
        return f"row_id bigint, batch_date date, {', '.join(columns)}"

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]


# Only this exact value means the transaction succeeded. Any other value or spelling is a failure.
IS_SUCCESS = "(oper_result = 'SUCCESS')"

# Source audit timestamps. History tracking ignores them because they miss changes and also update spuriously.
BANK_AUDIT_FIELDS = (
    Field("create_dt", "timestamp_ntz", default=LOAD_TIME),
    Field("update_dt", "timestamp_ntz", default=LOAD_TIME),
)

TRANSACTIONS = DeliverySpec(
    "card_transactions",
    key="transaction_id",
    fields=(
        Field("transaction_id", "bigint", required=True),
        Field(
            "transaction_date", "timestamp_ntz", required=True, delivered_type="string"
        ),
        Field("amount", "decimal(10,2)", required=True, delivered_type="string"),
        Field("card_num", required=True, max_length=20),
        Field("oper_type", required=True, max_length=20),
        Field("oper_result", required=True, max_length=20),
        Field("terminal_id", required=True, max_length=20, delivered_name="terminal"),
    ),
)

TERMINALS = DeliverySpec(
    "terminal_snapshots",
    key="terminal_id",
    fields=(
        Field("terminal_id", required=True, max_length=20),
        Field("terminal_type", required=True, max_length=20),
        Field("terminal_city", required=True, max_length=50),
        Field("terminal_address", required=True, max_length=255),
    ),
)

BLACKLIST = DeliverySpec(
    "passport_blacklist",
    key="passport",
    fields=(
        Field("entry_date", "date", required=True),
        Field("passport", required=True, max_length=15),
    ),
)

CLIENTS = DeliverySpec(
    "bank_clients",
    key="client_id",
    unique=("passport_num",),
    fields=(
        Field("client_id", required=True, max_length=10),
        Field("last_name", max_length=20),
        Field("first_name", max_length=20),
        Field("patronymic", max_length=20),
        Field("date_of_birth", "date"),
        Field("passport_num", max_length=15, stripped=True),
        Field("passport_valid_to", "date"),
        Field("phone", max_length=16),
        *BANK_AUDIT_FIELDS,
    ),
)

ACCOUNTS = DeliverySpec(
    "bank_accounts",
    key="account_id",
    fields=(
        Field("account_id", required=True, max_length=20, delivered_name="account"),
        Field("valid_to", "date"),
        Field("client_id", required=True, max_length=10, delivered_name="client"),
        *BANK_AUDIT_FIELDS,
    ),
)

CARDS = DeliverySpec(
    "bank_cards",
    key="card_num",
    fields=(
        Field("card_num", required=True, max_length=20, stripped=True),
        Field("account_id", required=True, max_length=20, delivered_name="account"),
        *BANK_AUDIT_FIELDS,
    ),
)

FEED_TABLES = (TRANSACTIONS, TERMINALS, BLACKLIST)
BANK_TABLES = (CLIENTS, ACCOUNTS, CARDS)
DELIVERED_TABLES = FEED_TABLES + BANK_TABLES
