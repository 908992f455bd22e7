"""The reporting mart, which stores one fraud report per date."""

from datetime import date

from pyspark.sql import DataFrame

from cardwarden.functions.sql import literal
from cardwarden.warehouse.layout import FRAUD_REPORT
from cardwarden.warehouse.store import Warehouse

REPORT_COLUMNS = ("event_dt", "passport", "fio", "phone", "event_type", "report_dt")


def write_report(warehouse: Warehouse, hits: DataFrame, report_date: date) -> None:
    """Overwrite the `report_date` partition with `hits`, even if empty. Other partitions are left unchanged."""
    report = hits.drop("report_dt").selectExpr(
        "*", f"{literal(report_date)} AS report_dt"
    )
    warehouse.table(FRAUD_REPORT).replace_partitions(report, [report_date])


def read_reports(warehouse: Warehouse, report_date: date | None = None) -> DataFrame:
    """Read the report for `report_date`, or all reports if no date is given."""
    reports = warehouse.table(FRAUD_REPORT).read().selectExpr(*REPORT_COLUMNS)
    return (
        reports.filter(f"report_dt = {literal(report_date)}")
        if report_date
        else reports
    )
