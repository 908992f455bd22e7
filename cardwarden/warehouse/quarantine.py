"""Quarantine tables that record rejected rows and faulty files along with the reason."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from cardwarden.functions.sql import literal, struct
from cardwarden.schemas import DeliverySpec
from cardwarden.scratch import spill
from cardwarden.warehouse.layout import FILE_FAULTS, QUARANTINE, VIOLATIONS
from cardwarden.warehouse.screening import INVALID, conform_with_raw_values
from cardwarden.warehouse.store import Warehouse
from cardwarden.warehouse.table_constraints import with_violation
from cardwarden.warehouse.tables import TableSpec

log = logging.getLogger(__name__)

_MAX_LOGGED_FAULTS = 20


def to_quarantine_rows(
    df: DataFrame, spec: DeliverySpec, reason_expr: str = literal(INVALID)
) -> DataFrame:
    """Convert staged rows or `conform_with_raw_values` output to the quarantine schema. `reason_expr` is SQL."""

    def column_or_null(column: str) -> str:
        return column if column in df.columns else f"string(NULL) AS {column}"

    json_expr = f"to_json({struct(f'string({field.name}) AS {field.source}' for field in spec.fields)})"
    return df.selectExpr(
        f"'{spec.name}' AS source_table",
        "batch_date",
        "row_id",
        f"{reason_expr} AS reason",
        *map(column_or_null, ("object_key", "faults", "raw_text")),
        f"coalesce({'to_json(raw_values)' if 'raw_values' in df.columns else 'NULL'}, {json_expr}) AS raw_values",
    )


def append_or_quarantine(
    warehouse: Warehouse, spec: TableSpec, df: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Append rows that satisfy the table's constraints and quarantine the rest with the violated constraint.

    Returns all rows with a `violation` column, which is null for those appended to the table.
    """
    table = warehouse.table(spec)
    validated = spill(with_violation(spill(df), table.read(), spec.fields, order_by))
    rejected = validated.filter("violation IS NOT NULL").selectExpr(
        f"'{table.spec.name}' AS table_name",
        "violation.*",
        f"to_json({struct(df.columns)}) AS raw_values",
    )
    warehouse.table(VIOLATIONS).append(rejected)
    table.append_unchecked(validated.filter("violation IS NULL"))
    return validated


def quarantine_invalid(
    warehouse: Warehouse, raw_df: DataFrame, spec: DeliverySpec
) -> None:
    """Quarantine the invalid rows of a delivery that bypasses staging, overwriting the partitions for their dates."""
    invalid = conform_with_raw_values(raw_df, spec).filter("NOT is_valid")
    warehouse.table(QUARANTINE).replace_partitions(
        to_quarantine_rows(invalid, spec), (), regroup=True
    )


def record_file_faults(
    warehouse: Warehouse, faults: DataFrame, batch_dates: Sequence[date] = ()
) -> None:
    """Record each faulty file's feed, key and problem, overwriting the partitions for their dates and `batch_dates`."""
    table = warehouse.table(FILE_FAULTS)
    table.replace_partitions(faults, batch_dates, regroup=False)
    for fault in faults.take(_MAX_LOGGED_FAULTS):
        log.warning(
            "The %s file %s %s (all faults: %s)",
            fault.feed,
            fault.object_key,
            fault.problem,
            table.path,
        )
