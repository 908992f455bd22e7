"""Amount guessing rule: detect retries with decreasing amounts until a transaction succeeds."""

from pyspark.sql import DataFrame

from cardwarden.functions.sql import aliased_columns
from cardwarden.functions.times import to_seconds
from cardwarden.operators.lanes import (
    drop_overlap_rows,
    bucket_window_clause,
    bucket_for_row_window,
    bucket_for_range_window,
)
from cardwarden.operators.lookup import is_broadcastable, lookup_join
from cardwarden.operators.sieve import split_by_key_filter
from cardwarden.records import Records
from cardwarden.rules.definitions import (
    GUESSING_LIMIT_SECONDS,
    ReportSettings,
    Rule,
    to_report_rows,
)
from cardwarden.schemas import IS_SUCCESS
from cardwarden.scratch import is_scan, spill

MIN_ATTEMPTS = 3

_CARD_KEY = ["card_num"]
_ORDER_COLUMNS = ["transaction_date", "transaction_id"]
_CARD_WINDOW = bucket_window_clause(_CARD_KEY, _ORDER_COLUMNS)
_ATTEMPT_COLUMNS = (
    "transaction_id",
    "card_num",
    "transaction_date",
    "amount",
    "oper_result",
)

_AMOUNT_DECREASES_TWICE = f"lag(amount, 2) {_CARD_WINDOW} > lag(amount) {_CARD_WINDOW} AND lag(amount) {_CARD_WINDOW} > amount"
_NEXT_IS_SUCCESS = f"lead(is_success) {_CARD_WINDOW}"
_THREE_CONSECUTIVE_FAILURES = f"NOT (is_success OR lag(is_success) {_CARD_WINDOW} OR lag(is_success, 2) {_CARD_WINDOW})"


def bucket_for_guessing(operations: DataFrame) -> DataFrame:
    """Bucket operations for a window of two preceding rows and one following row, regardless of the time limit."""
    return bucket_for_row_window(operations, _CARD_KEY, _ORDER_COLUMNS, back=2, ahead=1)


def mark_last_attempts(
    operations: DataFrame,
    limit_seconds: int = GUESSING_LIMIT_SECONDS,
    require_failed: bool = True,
) -> DataFrame:
    """Mark the last of three consecutive failures with decreasing amounts when a success follows.

    On marked rows, `success_transaction_id` identifies the success and `guessing_seconds` is the time from
    the first failure to it, at most `limit_seconds`. Both are null on all other rows. `oper_result` is
    replaced by `is_success`. If `require_failed` is false, the three attempts may have any result.

    For a large stored table, only the operations near repeated failures are shuffled.
    """
    if not require_failed or not is_scan(operations) or is_broadcastable(operations):
        return _mark_in_buckets(operations, limit_seconds, require_failed)
    candidates, non_candidates = _split_guessing_candidates(operations, limit_seconds)
    marked = _mark_in_buckets(candidates, limit_seconds, require_failed)
    return marked.unionByName(
        _as_attempts(non_candidates).drop("second"), allowMissingColumns=True
    )


def _split_guessing_candidates(
    operations: DataFrame, limit_seconds: int
) -> tuple[DataFrame, DataFrame]:
    """Split operations into those that may match the pattern and those that cannot.

    A match spans at most two adjacent time slots of `limit_seconds`. All of a card's rows in a slot land on
    the same side of the split, so no operation is missing between two candidates close enough to share a match.
    """
    with_slot = operations.selectExpr(
        "*", f"{to_seconds('transaction_date')} div {max(limit_seconds, 1)} AS _slot"
    )
    failures = with_slot.filter(f"NOT {IS_SUCCESS}").selectExpr(
        *_CARD_KEY, "explode(array(_slot - 1, _slot)) AS _first"
    )
    repeated_failures = (
        failures.groupBy(*_CARD_KEY, "_first")
        .count()
        .filter(f"count >= {MIN_ATTEMPTS}")
    )
    candidate_slots = spill(
        repeated_failures.selectExpr(
            *_CARD_KEY, "explode(array(_first, _first + 1)) AS _slot"
        )
    )
    candidates, non_candidates = split_by_key_filter(
        with_slot, candidate_slots, candidate_slots.columns
    )
    return candidates.drop("_slot"), non_candidates.drop("_slot")


def _mark_in_buckets(
    operations: DataFrame, limit_seconds: int, require_failed: bool
) -> DataFrame:
    attempts = _as_attempts(operations)
    duration = f"lead(second) {_CARD_WINDOW} - lag(second, 2) {_CARD_WINDOW}"
    matches_pattern = f"{_THREE_CONSECUTIVE_FAILURES if require_failed else 'true'} AND {_AMOUNT_DECREASES_TWICE} AND {_NEXT_IS_SUCCESS}"
    marked = bucket_for_guessing(attempts).selectExpr(
        "*",
        f"{matches_pattern} AND {duration} <= {limit_seconds} AS _is_hit",
        f"{duration} AS _duration",
        f"lead(transaction_id) {_CARD_WINDOW} AS _next_id",
    )
    return drop_overlap_rows(marked).selectExpr(
        "* EXCEPT (second, _is_hit, _duration, _next_id)",
        "IF(_is_hit, _duration, NULL) AS guessing_seconds",
        "IF(_is_hit, _next_id, NULL) AS success_transaction_id",
    )


def find_last_attempts(
    operations: DataFrame,
    limit_seconds: int = GUESSING_LIMIT_SECONDS,
    require_failed: bool = True,
) -> DataFrame:
    """Return only the operations marked by `mark_last_attempts`."""
    marked = mark_last_attempts(
        operations.selectExpr(*_ATTEMPT_COLUMNS), limit_seconds, require_failed
    )
    return marked.filter("guessing_seconds IS NOT NULL")


def find_guessing_hits(records: Records, settings: ReportSettings) -> DataFrame:
    """Return one hit per pattern match on a card with a holder, timestamped at the last failure."""
    attempts = find_last_attempts(
        records.operations, settings.guessing_limit_seconds, settings.require_failed
    )
    with_holder = lookup_join(
        attempts, records.holders, _CARD_KEY, like=records.traffic
    )
    return to_report_rows(with_holder, Rule.AMOUNT_GUESSING.label, settings.report_date)


def find_decreasing_amounts(operations: DataFrame) -> DataFrame:
    """Match a looser pattern: the last of three decreasing amounts before a success, with any results and no time limit."""
    attempts = _as_attempts(operations.selectExpr(*_ATTEMPT_COLUMNS)).drop("second")
    with_lags = bucket_for_guessing(attempts).selectExpr(
        "*",
        f"lag(amount) {_CARD_WINDOW} AS previous_amount",
        f"lag(amount, 2) {_CARD_WINDOW} AS second_previous_amount",
        f"lag(transaction_date) {_CARD_WINDOW} AS previous_date",
        f"{_AMOUNT_DECREASES_TWICE} AND {_NEXT_IS_SUCCESS} AS is_hit",
    )
    return drop_overlap_rows(with_lags).filter("is_hit").drop("is_hit", "is_success")


def find_guessing_episodes(
    operations: DataFrame, limit_seconds: int = GUESSING_LIMIT_SECONDS
) -> DataFrame:
    """Summarize each full run of failures with decreasing amounts that leads to a success within the time limit.

    The window is ordered latest first, so the operation that ends a run can be propagated to its failures.
    A failure belongs to an episode if that operation is a success within `limit_seconds`.
    """
    descending_order = [f"{column} DESC" for column in _ORDER_COLUMNS]
    reverse_window = bucket_window_clause(_CARD_KEY, descending_order)
    running_window = bucket_window_clause(
        _CARD_KEY, descending_order, "ROWS UNBOUNDED PRECEDING"
    )
    continues_run = f"NOT is_success AND (lag(is_success) {reverse_window} OR lag(amount) {reverse_window} < amount)"
    current_row = (
        "struct(transaction_id, transaction_date, amount, second, is_success, at_home)"
    )

    attempts = _as_attempts(operations.selectExpr(*_ATTEMPT_COLUMNS))
    failures = (
        bucket_for_range_window(attempts, _CARD_KEY, "second", back=limit_seconds)
        .selectExpr("*", f"{continues_run} AS goes_on")
        .selectExpr(
            "*",
            f"last(IF(goes_on, NULL, {current_row}), true) {running_window} AS ending",
        )
        .filter(
            f"goes_on AND ending.is_success AND ending.at_home AND ending.second - second <= {limit_seconds}"
        )
    )
    success_columns = aliased_columns(
        transaction_id="ending.transaction_id",
        card_num="card_num",
        success_dt="ending.transaction_date",
        amount_obtained="ending.amount",
    )
    return (
        failures.groupBy(*success_columns)
        .agg(
            *aliased_columns(
                attempts="count(*)",
                first_attempt_dt="min(transaction_date)",
                first_amount="max(amount)",
            )
        )
        .filter(f"attempts >= {MIN_ATTEMPTS}")
    )


def _as_attempts(operations: DataFrame) -> DataFrame:
    return operations.selectExpr(
        "* EXCEPT (oper_result)",
        f"{IS_SUCCESS} AS is_success",
        f"{to_seconds('transaction_date')} AS second",
    )
