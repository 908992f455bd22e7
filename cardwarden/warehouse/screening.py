"""Validation of source rows before staging. Assigns each row a `status` without writing anything."""

from pyspark.sql import DataFrame

from cardwarden.functions.sql import aliased_columns, struct
from cardwarden.operators.constraints import conform
from cardwarden.operators.dedupe import flag_duplicates
from cardwarden.operators.guards import require_columns
from cardwarden.operators.lookup import lookup_join
from cardwarden.schemas import DeliverySpec

STAGED = "staged"
INVALID = "invalid"
DUPLICATE_KEY = "duplicate_key"
DUPLICATE_PASSPORT = "duplicate_passport"
UNKNOWN_ACCOUNT = "unknown_account"
UNKNOWN_CARD = "unknown_card"

IS_STAGED = f"status = '{STAGED}'"


def validate_rows(raw_df: DataFrame, spec: DeliverySpec) -> DataFrame:
    """Conform rows to `spec` and mark each as invalid, a duplicate key within its batch date, or staged."""
    order_by = [
        column for column in ("object_key", "row_id") if column in raw_df.columns
    ]
    flagged = flag_duplicates(
        conform_with_raw_values(raw_df, spec),
        [spec.key, "batch_date"],
        order_by,
        among="is_valid",
    )
    status_expr = f"CASE WHEN NOT is_valid THEN '{INVALID}' WHEN is_repeat THEN '{DUPLICATE_KEY}' ELSE '{STAGED}' END"
    return flagged.selectExpr(
        "* EXCEPT (is_valid, is_repeat)", f"{status_expr} AS status"
    )


def conform_with_raw_values(raw_df: DataFrame, spec: DeliverySpec) -> DataFrame:
    """Apply `conform`, preserving the original input of invalid rows in `raw_text` and `raw_values`."""
    require_columns(raw_df, spec.source_columns, spec.name)
    if "raw_text" not in raw_df.columns:
        raw_df = raw_df.selectExpr("*", "string(NULL) AS raw_text", "NULL AS problem")
    return conform(
        raw_df.selectExpr("*", f"{struct(spec.source_columns)} AS raw_values"), spec
    ).selectExpr(
        "* EXCEPT (raw_text, raw_values, problem, faults)",
        "coalesce(problem, faults) AS faults",
        "IF(is_valid, NULL, raw_text) AS raw_text",
        "IF(is_valid, NULL, raw_values) AS raw_values",
    )


def reject_duplicate_passports(
    clients: DataFrame, accepted_clients: DataFrame
) -> DataFrame:
    """Reject validated clients whose passport appears in an earlier accepted row with the same batch date."""
    join_keys = ["passport_num", "batch_date"]
    passport_counts = accepted_clients.groupBy(*join_keys).agg(
        *aliased_columns(_owner="min(row_id)", _claims="count(*)")
    )
    joined = lookup_join(
        clients,
        passport_counts.filter("_claims > 1").drop("_claims"),
        join_keys,
        "left",
    )
    return _reject_where(joined, "row_id > _owner", DUPLICATE_PASSPORT).drop("_owner")


def reject_unknown_accounts(cards: DataFrame, valid_accounts: DataFrame) -> DataFrame:
    """Reject validated cards that have no matching account with the same batch date."""
    join_keys = ["account_id", "batch_date"]
    known_accounts = valid_accounts.selectExpr(*join_keys, "true AS _known").distinct()
    return _reject_where(
        lookup_join(cards, known_accounts, join_keys, "left"),
        "_known IS NULL",
        UNKNOWN_ACCOUNT,
    ).drop("_known")


def _reject_where(df: DataFrame, condition: str, status: str) -> DataFrame:
    return df.selectExpr(
        "* EXCEPT (status)",
        f"IF({IS_STAGED} AND {condition}, '{status}', status) AS status",
    )
