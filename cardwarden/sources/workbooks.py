"""Distributed parsing of the terminal and blacklist workbooks."""

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame

from cardwarden.functions.parsing import parse
from cardwarden.schemas import DeliverySpec, Field
from cardwarden.scratch import materialize
from cardwarden.sources import xlsx
from cardwarden.sources.feeds import FeedContent

# Maps source column names to sheet headers where they differ.
HEADER_ALIASES = {"entry_date": "date"}

# Excel date serials count days from this epoch, up to 9999-12-31.
EXCEL_EPOCH = "DATE '1899-12-30'"
MAX_DATE_SERIAL = 2_958_465

# Pickle the XLSX parser by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(xlsx)


def parse_workbooks(scan: DataFrame, spec: DeliverySpec) -> FeedContent:
    """Read the spec's columns, matched by header, from the first sheet of each scanned workbook.

    `scan` must have `object_key`, `batch_date` and `content`. A corrupt workbook produces no rows and
    does not affect the others.
    """
    decode = partial(
        xlsx.decode_together,
        [HEADER_ALIASES.get(column, column) for column in spec.source_columns],
    )
    decoded_df = materialize(
        scan.select("object_key", "batch_date", "content").mapInArrow(
            decode, xlsx.DECODED_SCHEMA
        )
    )
    column_exprs = (
        f"{_cell_value_expr(f'cells[{index}]', field)} AS {field.source}"
        for index, field in enumerate(spec.fields)
    )
    return FeedContent(
        rows=decoded_df.filter("row_id > 0").selectExpr(
            "object_key", "batch_date", "row_id", *column_exprs
        ),
        files=decoded_df.filter("cells IS NULL").select(
            "object_key", "batch_date", "problem"
        ),
    )


def _cell_value_expr(cell: str, field: Field) -> str:
    """Build SQL for the cell's text. Date columns are parsed from an Excel serial or a yyyy-MM-dd string."""
    if field.type != "date":
        return f"{cell}.text"
    serial = f"try_cast({cell}.text AS double)"
    return f"""CASE WHEN NOT {cell}.is_number THEN {parse(f"{cell}.text", "date")}
                    WHEN {serial} >= 1 AND {serial} < {MAX_DATE_SERIAL + 1} THEN date_add({EXCEL_EPOCH}, int({serial}))
               END"""
