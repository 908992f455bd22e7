"""Row-level validation of required values, lengths and types. None of these checks shuffle."""

from pyspark.sql import DataFrame

from cardwarden.functions.parsing import is_numeric_type, parse, is_well_formed
from cardwarden.functions.sql import struct
from cardwarden.functions.text import strip_or_null
from cardwarden.operators.evaluation import with_columns_no_pushdown
from cardwarden.operators.guards import require_columns
from cardwarden.schemas import DeliverySpec, Field

MISSING = "missing"
TOO_LONG = "too_long"
BAD_FORMAT = "bad_format"
OUT_OF_RANGE = "out_of_range"


def conform(raw_df: DataFrame, spec: DeliverySpec) -> DataFrame:
    """Trim, parse and rename the source columns, and validate each row.

    Adds `is_valid` and, for invalid rows, `faults` such as 'amount bad_format, card_num missing'. A
    value that cannot be parsed becomes null. Columns outside the spec pass through.
    """
    cleaned_df, value_columns = _add_cleaned_columns(raw_df, spec)
    reason_exprs = {
        field: _violation_reason_expr(field, column)
        for field, column in value_columns.items()
    }
    is_valid = " AND ".join(f"{reason} IS NULL" for reason in reason_exprs.values())
    messages_sql = ", ".join(
        f"concat('{field.source} ', {reason})" for field, reason in reason_exprs.items()
    )
    return cleaned_df.selectExpr(
        *(
            f"`{column}`"
            for column in raw_df.columns
            if column not in spec.source_columns
        ),
        *(f"{column} AS {field.name}" for field, column in value_columns.items()),
        f"{is_valid} AS is_valid",
        f"IF({is_valid}, NULL, concat_ws(', ', {messages_sql})) AS faults",
    )


def get_valid_rows(raw_df: DataFrame, spec: DeliverySpec) -> DataFrame:
    """Return the conformed rows that satisfy all row-level constraints."""
    return conform(raw_df, spec).filter("is_valid").drop("is_valid", "faults")


def find_violations(raw_df: DataFrame, spec: DeliverySpec) -> DataFrame:
    """Return one row per invalid value: `row_id`, the source `column_name`, `raw_value` and `reason`."""
    cleaned_df, value_columns = _add_cleaned_columns(raw_df, spec)
    reason_exprs = {
        field: _violation_reason_expr(field, column)
        for field, column in value_columns.items()
    }
    violations_sql = ", ".join(
        struct(
            [
                f"'{field.source}' AS column_name",
                f"string({field.source}) AS raw_value",
                f"{reason} AS reason",
            ]
        )
        for field, reason in reason_exprs.items()
    )
    return (
        cleaned_df.filter(
            " OR ".join(f"{reason} IS NOT NULL" for reason in reason_exprs.values())
        )
        .selectExpr("row_id", f"inline(array({violations_sql}))")
        .filter("reason IS NOT NULL")
    )


def _add_cleaned_columns(
    raw_df: DataFrame, spec: DeliverySpec
) -> tuple[DataFrame, dict[Field, str]]:
    """Return the input with cleaned columns added, and a mapping from each field to its value column."""
    require_columns(raw_df, spec.source_columns, spec.name)
    source_types = dict(raw_df.dtypes)
    value_columns, cleaned_exprs = {}, {}
    for field in spec.fields:
        value_expr = _cleaned_value_expr(field, source_types[field.source])
        value_columns[field] = (
            field.source if value_expr == field.source else f"_clean_{field.name}"
        )
        if value_expr != field.source:
            cleaned_exprs[value_columns[field]] = value_expr
    return with_columns_no_pushdown(raw_df, **cleaned_exprs), value_columns


def _cleaned_value_expr(field: Field, source_type: str) -> str:
    value_expr = (
        strip_or_null(f"string({field.source})") if field.stripped else field.source
    )
    if source_type == field.type:
        return value_expr
    return (
        parse(value_expr, field.type)
        if source_type == "string"
        else f"try_cast({value_expr} AS {field.type})"
    )


def _violation_reason_expr(field: Field, value_column: str) -> str:
    """Build an expression for the reason a value fails validation, which is null for valid values."""
    is_missing = f"{value_column if field.stripped else field.source} IS NULL"
    cases = [(is_missing, f"'{MISSING}'" if field.required else "string(NULL)")]
    if field.max_length:
        cases.append((f"length({value_column}) > {field.max_length}", f"'{TOO_LONG}'"))
    if value_column != field.source:
        if is_numeric_type(field.type):
            has_valid_format = is_well_formed(f"string({field.source})", field.type)
            cases.append(
                (f"{value_column} IS NULL AND {has_valid_format}", f"'{OUT_OF_RANGE}'")
            )
        cases.append((f"{value_column} IS NULL", f"'{BAD_FORMAT}'"))
    return f"CASE {' '.join(f'WHEN {condition} THEN {reason}' for condition, reason in cases)} END"
