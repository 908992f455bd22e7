"""Rule names, labels and settings, and the report row schema."""

from dataclasses import dataclass, field
from datetime import date
from enum import Enum

from pyspark.sql import DataFrame

from cardwarden.functions.sql import literal
from cardwarden.functions.text import full_name, short_name
from cardwarden.functions.times import HOUR, MINUTE

CITY_LIMIT_SECONDS = HOUR
GUESSING_LIMIT_SECONDS = 20 * MINUTE


class Rule(Enum):
    """The fraud rules. Each value is the rule's `event_type` in reports."""

    PASSPORT = "Заблокированный или просроченный паспорт"
    CONTRACT = "Недействующий договор"
    DIFFERENT_CITIES = "Операции в разных городах"
    AMOUNT_GUESSING = "Попытка подбора суммы"

    @property
    def flag(self) -> str:
        """The rule's name in columns and statistics, such as fraud_passport."""
        return f"fraud_{self.name.lower()}"

    @property
    def label(self) -> str:
        """The event type as a SQL literal."""
        return literal(self.value)


@dataclass(frozen=True)
class ReportSettings:
    """Fraud report settings. Documents are validated as of `report_date`, which also dates the report.

    A report covers all history unless `first_day` is set, which also prunes the fact table scan.
    If `require_failed` is false, amount guessing does not require the three attempts to have failed.
    """

    report_date: date = field(default_factory=date.today)
    rules: tuple[Rule, ...] = tuple(Rule)
    city_limit_seconds: int = CITY_LIMIT_SECONDS
    guessing_limit_seconds: int = GUESSING_LIMIT_SECONDS
    require_failed: bool = True
    first_day: date | None = None

    def __post_init__(self):
        if not self.rules:
            raise ValueError("A report needs at least one rule")


def to_report_rows(
    df: DataFrame, event_type_expr: str, report_date: date, *extra_columns: str
) -> DataFrame:
    """Project operations with holder details to the report schema. `event_type_expr` is a SQL expression.

    The passport rule omits the patronymic from the holder's name.
    """
    return df.selectExpr(
        "transaction_id",
        *(["later_transaction_id"] if "later_transaction_id" in df.columns else []),
        "transaction_date AS event_dt",
        "passport_num AS passport",
        f"IF({event_type_expr} = {Rule.PASSPORT.label}, {short_name()}, {full_name()}) AS fio",
        "phone",
        f"{event_type_expr} AS event_type",
        f"{literal(report_date)} AS report_dt",
        *extra_columns,
    )
