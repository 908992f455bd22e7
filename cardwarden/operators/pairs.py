"""Time-range self-joins of rows with the same key but different labels, such as a client's visits to two cities."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cardwarden.functions.sql import aliased_columns, struct
from cardwarden.functions.times import to_seconds
from cardwarden.operators.lanes import (
    drop_overlap_rows,
    bucket_window_clause,
    range_sum,
    bucket_for_range_window,
)
from cardwarden.operators.lookup import lookup_join
from cardwarden.operators.sieve import split_by_key_filter
from cardwarden.scratch import spill_unless_scan, spill

ROWS_PER_BLOCK = 1000

# A bucket holds one row per slot and label, so it can be wide, which keeps replication low.
SLOTS_PER_BUCKET = 48


def find_cross_label_pairs(
    df: DataFrame,
    key: str,
    label: str,
    time_column: str,
    limit_seconds: int,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Pair each row with later rows within `limit_seconds` that have the same key and a different label.

    Returns the earlier row's columns, the later row's columns prefixed with `later_`, and
    `seconds_apart`, which is always positive.

    The row-level join produces only matching pairs. Time is divided into slots of `limit_seconds`, and
    rows are aggregated by key, slot and label into *label runs*. Only runs are compared. Rows found to
    have a match then go through an equi-join whose key implies the ordering and time-range conditions.
    """
    slot_seconds = max(limit_seconds, 1)
    events_df = df.filter(f"{label} IS NOT NULL AND {limit_seconds > 0}").selectExpr(
        "*", f"{to_seconds(time_column)} AS second"
    )
    events_df = spill_unless_scan(events_df).selectExpr(
        "*", f"second div {slot_seconds} AS slot"
    )
    run_keys = [key, "slot", label]
    matched_df = lookup_join(
        events_df,
        _match_label_runs(events_df, key, label, slot_seconds),
        run_keys,
        sparse=True,
    )
    cells_df = spill(
        _assign_join_cells(
            matched_df.filter("second BETWEEN lowest AND highest"),
            key,
            df.columns,
            slot_seconds,
        )
    )
    return _join_cells(cells_df, rows_per_block).selectExpr(
        *(f"earlier.{name}" for name in df.columns),
        *(f"later.{name} AS later_{name}" for name in df.columns if name != key),
        "later.second - earlier.second AS seconds_apart",
    )


def filter_pair_candidates(
    df: DataFrame, key: str, label: str, time_column: str, limit_seconds: int
) -> DataFrame:
    """Return the rows that `find_cross_label_pairs` would pair, plus a few false positives.

    The input is read twice, but the full rows are not shuffled.
    """
    slot_seconds = max(limit_seconds, 1)
    events_df = df.filter(f"{label} IS NOT NULL").selectExpr(
        "*", f"{to_seconds(time_column)} AS second"
    )
    events_df = events_df.selectExpr("*", f"second div {slot_seconds} AS slot")
    run_keys = [key, "slot", label]
    candidates_df, _ = split_by_key_filter(
        events_df,
        spill(_match_label_runs(events_df, key, label, slot_seconds).select(*run_keys)),
        run_keys,
    )
    return candidates_df.select(*df.columns)


def _match_label_runs(
    events_df: DataFrame, key: str, label: str, slot_seconds: int
) -> DataFrame:
    """Return both sides of each matching pair of label runs (`meeting`), with the time range in which rows match."""
    runs_df = events_df.groupBy(key, "slot", label).agg(
        *aliased_columns(first="min(second)", last="max(second)")
    )
    run_expr = f"struct(slot, {label} AS label, first, last)"
    nearby_runs_expr = f"collect_list({run_expr}) {bucket_window_clause([key], ['slot'], 'RANGE BETWEEN CURRENT ROW AND 1 FOLLOWING')} AS near"
    bucketed_df = bucket_for_range_window(
        runs_df, [key], "slot", ahead=1, min_width=SLOTS_PER_BUCKET
    )
    run_pairs_df = drop_overlap_rows(
        bucketed_df.selectExpr("*", nearby_runs_expr)
    ).selectExpr(key, f"{run_expr} AS a", "explode(near) AS b")
    sides_expr = f"""stack(2,
        true, a.slot, a.label, b.first - {slot_seconds}, b.last - 1,
        false, b.slot, b.label, a.first + 1, a.last + {slot_seconds}) AS (is_earlier, slot, {label}, lowest, highest)"""
    has_single_second_run = "a.first = a.last OR b.first = b.last AS is_brief"
    run_pair_expr = f"struct(a.slot, b.slot > a.slot AS crosses, a.label, b.label AS later_label, {has_single_second_run}) AS meeting"
    match_condition = f"a.label <> b.label AND a.first < b.last AND b.first <= a.last + {slot_seconds}"
    return run_pairs_df.filter(match_condition).selectExpr(
        key, run_pair_expr, sides_expr
    )


def _assign_join_cells(
    matched_df: DataFrame, key: str, columns: list[str], slot_seconds: int
) -> DataFrame:
    """Replicate each row to the equi-join keys (`cell`) that pair it with exactly its matching rows.

    Within a slot, the earlier row must have the lower offset. Across two slots, the later row's offset
    must not be higher. Both cases reduce to a strict inequality, which holds if the two numbers share a
    binary prefix followed by a 0 in the lower and a 1 in the higher. That bit position and prefix define a cell.

    If either run spans a single second, all matched rows on opposite sides pair up, so one cell is enough.
    """
    num_bits = slot_seconds.bit_length()
    exploded_df = matched_df.selectExpr(
        "*",
        f"second % {slot_seconds} + int(meeting.crosses AND is_earlier) AS place",
        f"explode(IF(meeting.is_brief, array({num_bits}), sequence(0, {num_bits - 1}))) AS bit",
    )
    return exploded_df.filter(
        "meeting.is_brief OR getbit(place, bit) = int(meeting.crosses = is_earlier)"
    ).selectExpr(
        f"struct({key}, meeting, bit, shiftright(place, bit + 1) AS above) AS cell",
        "is_earlier",
        f"{struct([*columns, 'second'])} AS whole",
    )


def _join_cells(cells_df: DataFrame, rows_per_block: int) -> DataFrame:
    """Join each cell's `earlier` rows to its `later` rows, salting skewed cells into blocks that join in parallel."""
    side_filters = {"earlier": "is_earlier", "later": "NOT is_earlier"}
    block_counts = aliased_columns(
        **{
            f"{side}_blocks": f"ceil(count_if({condition}) / {rows_per_block})"
            for side, condition in side_filters.items()
        }
    )
    skewed_cells_df = (
        cells_df.groupBy("cell")
        .agg(*block_counts)
        .filter("greatest(earlier_blocks, later_blocks) > 1")
    )
    with_blocks_df = lookup_join(cells_df, skewed_cells_df, ["cell"], "left")

    def salt_side(side: str, other_side: str) -> DataFrame:
        return with_blocks_df.filter(side_filters[side]).selectExpr(
            "cell",
            f"pmod(xxhash64(whole), coalesce({side}_blocks, 1)) AS {side}_block",
            f"explode(sequence(0, greatest({other_side}_blocks, 1) - 1)) AS {other_side}_block",
            f"whole AS {side}",
        )

    return salt_side("earlier", "later").join(
        salt_side("later", "earlier"), ["cell", "earlier_block", "later_block"]
    )


def count_cross_label_pairs(
    df: DataFrame,
    key: str,
    label: str,
    time_column: str,
    limits: Sequence[int],
    weight: str = "1",
) -> DataFrame:
    """Add `partners`: for each limit in seconds, the number of later rows `find_cross_label_pairs` would match.

    Pairs are never materialized. The count is all following rows in range minus those with the same
    label. Rows with a null label never match. If the input is pre-aggregated by key, label and second,
    which bounds the bucket size, `weight` gives the number of original rows each one represents.
    """

    def following_count_expr(keys: list[str], limit: int) -> str:
        return range_sum(f"IF({label} IS NULL, 0, {weight})", keys, "_second", 0, limit)

    count_exprs = (
        f"IF({label} IS NULL, 0, {following_count_expr([key], limit)} - {following_count_expr([key, label], limit)})"
        for limit in limits
    )
    bucketed_df = bucket_for_range_window(
        df.selectExpr("*", f"{to_seconds(time_column)} AS _second"),
        [key],
        "_second",
        ahead=max(limits),
    )
    return drop_overlap_rows(
        bucketed_df.selectExpr("*", f"array({', '.join(count_exprs)}) AS partners")
    ).drop("_second")
