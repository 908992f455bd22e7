"""An exact edit-distance join that does not compare all pairs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cardwarden.operators.lookup import lookup_join
from cardwarden.scratch import spill


def fuzzy_match_texts(
    small_df: DataFrame,
    large_df: DataFrame,
    keys: Sequence[str],
    text_col: str,
    max_edits: int,
) -> DataFrame:
    """Return the distinct pairs of strings that have equal keys and are at most `max_edits` edits apart.

    Each row has the keys, `text_col` from `small_df`, `other_text` from `large_df` and the distance `edits`.

    Each string in `small_df` is split into `max_edits + 1` segments, so a match must contain one segment
    unchanged and near its original position (Li et al., "Pass-Join", 2011). Only strings that share such a
    segment are compared, which avoids a cross product on skewed keys. Both inputs are deduplicated.
    """
    num_segments = max_edits + 1

    def segment_expr(column: str, shift: str) -> str:
        start, end = (
            f"(text_length * {boundary} div {num_segments})"
            for boundary in ("piece", "(piece + 1)")
        )
        return f"IF({start} + {shift} < 0, NULL, substr({column}, int({start} + {shift}) + 1, int({end} - {start})))"

    # At least one unchanged segment has at most `segment_index` edits before it and the rest after it.
    probe_positions = ", ".join(
        f"struct({length_diff}, {segment_index}, {shift})"
        for length_diff in range(-max_edits, max_edits + 1)
        for segment_index in range(num_segments)
        for shift in range(-segment_index, segment_index + 1)
        if abs(length_diff - shift) <= max_edits - segment_index
    )
    inverted_index = (
        small_df.select(*keys, text_col)
        .distinct()
        .selectExpr(
            "*",
            f"length({text_col}) AS text_length",
            f"explode(sequence(0, {max_edits})) AS piece",
        )
        .selectExpr("*", f"{segment_expr(text_col, '0')} AS letters")
    )
    probes = (
        lookup_join(
            large_df.selectExpr(*keys, f"{text_col} AS other_text"),
            small_df.select(*keys).distinct(),
            keys,
            "left_semi",
        )
        .distinct()
        .selectExpr("*", f"inline(array({probe_positions})) AS (growth, piece, shift)")
        .selectExpr("*", "length(other_text) - growth AS text_length")
        .selectExpr(
            *keys,
            "other_text",
            "text_length",
            "piece",
            f"{segment_expr('other_text', 'shift')} AS letters",
        )
    )
    return (
        lookup_join(
            probes, spill(inverted_index), [*keys, "text_length", "piece", "letters"]
        )
        .selectExpr(
            *keys,
            text_col,
            "other_text",
            f"levenshtein({text_col}, other_text, {max_edits}) AS edits",
        )
        .filter("edits >= 0")
        .distinct()
    )
