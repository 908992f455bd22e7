"""Skew-resistant, time-ordered windows that avoid sending all rows of a key to one task.

Each key's timeline is split into overlapping buckets, identified by `lane`. A row has exactly one
primary bucket, flagged by `at_home`, and is replicated to other buckets whose window frames need it.
Partition the window by key and `lane`, then filter on `at_home`: the results equal those of a single
window over the whole key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cardwarden.functions.sql import over
from cardwarden.functions.times import MINUTE, to_seconds

# Bucket width as a multiple of the window frame's span, so about a third of the rows are replicated.
BUCKET_WIDTH_FACTOR = 3

_BOUNDARY_BUCKET = -1


def bucket_for_range_window(
    df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    *,
    back: int = 0,
    ahead: int = 0,
    min_width: int = 1,
) -> DataFrame:
    """Bucket rows for a range frame from `back` seconds preceding to `ahead` seconds following."""
    width = max(BUCKET_WIDTH_FACTOR * max(back + ahead, 1), min_width)
    buckets_expr = f"sequence(({time_column} - {ahead}) div {width}, ({time_column} + {back}) div {width})"
    return (
        df.selectExpr("*", f"explode({buckets_expr}) AS lane")
        # Without this, Spark would reuse an earlier partitioning by the key alone.
        .repartition(*keys, "lane").selectExpr(
            "*", f"lane = {time_column} div {width} AS at_home"
        )
    )


def bucket_for_row_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    back: int = 0,
    ahead: int = 0,
    slice_seconds: int = 10 * MINUTE,
) -> DataFrame:
    """Bucket rows for a frame of `back` preceding and `ahead` following rows, regardless of time gaps.

    `order_by` must start with a non-null timestamp and be unique within a key. Each time slice is the
    bucket for its interior rows. The few rows at either end of every slice go to one boundary bucket
    per key, whose size is bounded by the number of slices rather than the key's row count.
    """
    overlap = back + ahead
    slice_keys = [*keys, "_slice"]
    unbounded_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    buckets_expr = f"""CASE WHEN _size <= {overlap} THEN array({_BOUNDARY_BUCKET})
                     WHEN _place <= {overlap} OR _place > _size - {overlap} THEN array({_BOUNDARY_BUCKET}, _slice)
                     ELSE array(_slice) END"""
    return (
        df.selectExpr("*", f"{to_seconds(order_by[0])} div {slice_seconds} AS _slice")
        .repartition(*slice_keys)
        .selectExpr(
            "*",
            f"row_number() {over(slice_keys, order_by)} AS _place",
            f"count(*) {over(slice_keys, order_by, unbounded_frame)} AS _size",
        )
        .selectExpr("*", f"explode({buckets_expr}) AS lane")
        .selectExpr(
            "*",
            f"(lane = {_BOUNDARY_BUCKET}) = (_place <= {back} OR _place > _size - {ahead}) AS at_home",
        )
        .drop("_slice", "_place", "_size")
    )


def bucket_window_clause(
    keys: Sequence[str], order_by: Sequence[str], frame: str = ""
) -> str:
    """Build a window clause partitioned by `keys` and bucket."""
    return over([*keys, "lane"], order_by, frame)


def range_sum(
    value_expr: str,
    keys: Sequence[str],
    time_column: str,
    start_offset: int,
    end_offset: int,
) -> str:
    """Build a windowed sum of `value_expr` over bucketed rows in (`start_offset`, `end_offset`].

    Offsets are in seconds from the current row, negative for the past. Spark recomputes a sliding frame
    for every row, which is quadratic on a hot key; the difference of two running sums is linear.
    """

    def running_sum_expr(offset: int) -> str:
        frame_end = f"{abs(offset)} {'PRECEDING' if offset < 0 else 'FOLLOWING'}"
        return f"coalesce(sum({value_expr}) {bucket_window_clause(keys, [time_column], f'RANGE BETWEEN UNBOUNDED PRECEDING AND {frame_end}')}, 0)"

    return f"({running_sum_expr(end_offset)} - {running_sum_expr(start_offset)})"


def drop_overlap_rows(bucketed_df: DataFrame) -> DataFrame:
    """Drop the replicated rows and bucketing columns, leaving each input row once."""
    return bucketed_df.filter("at_home").drop("lane", "at_home")
