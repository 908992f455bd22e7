"""Convert chat logs into training texts, dropping partial snapshots logged while a chat was still in progress.

A log has the columns `conv_id`, `turn`, `role` and `text`. Turns are ordered by turn number, with nulls last
and ties broken by a content hash. Rows are deduplicated, and rows with a null `conv_id` are dropped.
Only the relative order of turn numbers matters, so a snapshot is detected even if it was renumbered.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, spark_partition_id

from cardwarden.functions.sql import literal, aliased_columns, over
from cardwarden.llm.steps import stored
from cardwarden.operators.lookup import lookup_join
from cardwarden.scratch import spill

TURNS_PER_PART = 512


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: `opening`, role, `after_role`, text, `closing`, `after_turn`. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    after_turn: str = "\n"
    trained_role: str = "assistant"


def format_chats(
    log: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the maximal conversations as `conv_id`, `part`, `n_turns`, `copies`, `text` and `trained_spans`.

    `trained_spans` holds the `start` and `end` code point offsets of each message from the trained role,
    including its closing delimiter. To bound row size, conversations longer than `turns_per_part` turns are
    split into consecutive parts numbered from 0; all others have only part 0. A null text becomes an empty
    string and a null role becomes "unknown". Template delimiters inside a text or role are escaped by
    inserting a space, so that they cannot inject a fake turn.
    """
    prefixes = prefix_hashes(log)
    part_expr = f"explode(sequence(0, int((n_turns - 1) div {turns_per_part}))) AS part"
    parts = maximal_conversations(prefixes).selectExpr("conv_id", "copies", part_expr)
    overflow_turns = prefixes.filter(f"position > {turns_per_part}")
    overflow_turns = overflow_turns.selectExpr(
        "conv_id", "place", f"int((position - 1) div {turns_per_part}) AS part"
    )
    turns = lookup_join(
        _extract_turns(log), overflow_turns, ["conv_id", "place"], "left"
    ).fillna(0, ["part"])
    sorted_turns_expr = "sort_array(collect_set(struct(place, role, text)))"
    turns_by_part = (
        turns.join(parts, ["conv_id", "part"])
        .groupBy("conv_id", "part", "copies")
        .agg(*aliased_columns(turns=sorted_turns_expr))
    )
    return _render(turns_by_part, template)


@stored
def prefix_hashes(log: DataFrame) -> DataFrame:
    """Return each turn's `conv_id`, `place` (sort key), 1-based `position` and 128-bit `prefix` hash.

    The prefix hash covers all turns up to and including the current one. It is a running XOR of the hashes
    of each turn's content and position. Turns are range-partitioned evenly, so that a conversation of any
    length can be distributed across tasks.
    """
    turns = spill(_extract_turns(log).select("conv_id", "place").distinct())
    partitioned = spill(
        turns.repartitionByRange("conv_id", "place").withColumn(
            "range", spark_partition_id()
        )
    )
    numbered = _with_running_totals(partitioned, "sum", "+", position="1")
    hash_exprs = {half: f"xxhash64(place.{half}, position)" for half in ("high", "low")}
    hashed = _with_running_totals(numbered, "bit_xor", "^", **hash_exprs)
    return hashed.selectExpr(
        "conv_id", "place", "position", "struct(high, low) AS prefix"
    )


@stored
def maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """Return `conv_id`, `n_turns` and `copies` for conversations that are not a prefix of a longer one.

    Identical conversations are deduplicated, keeping the smallest id. Both sides of the anti-join are
    distinct, so even a prefix shared by a third of all chats is a single row and cannot skew the join.
    """
    lengths = prefixes.groupBy("conv_id").agg(*aliased_columns(n_turns="max(position)"))
    with_lengths = spill(lookup_join(prefixes.drop("place"), lengths, ["conv_id"]))
    dedup_aggs = aliased_columns(
        conv_id="min(conv_id)", n_turns="max(n_turns)", copies="count(*)"
    )
    conversations = (
        with_lengths.filter("position = n_turns").groupBy("prefix").agg(*dedup_aggs)
    )
    proper_prefixes = (
        with_lengths.filter("position < n_turns").select("prefix").distinct()
    )
    return conversations.join(proper_prefixes, "prefix", "left_anti").drop("prefix")


def _extract_turns(log: DataFrame) -> DataFrame:
    cleaned = log.filter("conv_id IS NOT NULL").selectExpr(
        "conv_id",
        "turn",
        "coalesce(role, 'unknown') AS role",
        "coalesce(text, '') AS text",
    )
    sort_key = "struct(turn IS NULL AS is_late, turn, xxhash64(role, text) AS high, xxhash64(1, role, text) AS low)"
    return cleaned.selectExpr("conv_id", f"{sort_key} AS place", "role", "text")


def _with_running_totals(
    turns: DataFrame, agg_func: str, operator: str, **value_exprs: str
) -> DataFrame:
    """Add running totals per conversation, combining each range partition's total with the carry from earlier ones.

    At most one conversation per partition continues from an earlier one, which bounds the broadcast size.
    """
    agg_exprs = {name: f"{agg_func}({expr})" for name, expr in value_exprs.items()}
    range_totals = turns.groupBy("conv_id", "range").agg(*aliased_columns(**agg_exprs))
    preceding_window = over(
        ["conv_id"], ["range"], "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    carry_fields = ", ".join(
        f"{agg_func}({name}) {preceding_window} AS {name}" for name in value_exprs
    )
    carries = range_totals.selectExpr(
        "conv_id",
        "range",
        f"struct({carry_fields}) AS carry",
        f"count(*) {preceding_window} AS ranges",
    )
    joined = turns.join(
        broadcast(spill(carries.filter("ranges > 0"))), ["conv_id", "range"], "left"
    )
    running_window = over(["conv_id", "range"], ["place"], "ROWS UNBOUNDED PRECEDING")
    running_exprs = (
        f"{expr} {running_window} {operator} coalesce(carry.{name}, 0) AS {name}"
        for name, expr in agg_exprs.items()
    )
    return joined.selectExpr(*turns.columns, *running_exprs)


def _render(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    def escape_delimiters(expr: str) -> str:
        for delimiter in (template.opening, template.closing):
            if len(delimiter) > 1:
                expr = f"replace({expr}, {literal(delimiter)}, {literal(f'{delimiter[0]} {delimiter[1:]}')})"
        return expr

    head_expr = f"concat({literal(template.opening)}, {escape_delimiters('turn.role')}, {literal(template.after_role)}) AS head"
    body_expr = (
        f"concat({escape_delimiters('turn.text')}, {literal(template.closing)}) AS body"
    )
    is_trained_expr = f"turn.role = {literal(template.trained_role)} AS is_trained"
    start = "seen.size + length(turn.head)"
    end = "seen.size + length(turn.head) + length(turn.body)"
    spans_expr = f"""aggregate(
        turns,
        named_struct('size', 0, 'spans', CAST(array() AS array<struct<start:int,end:int>>)),
        (seen, turn) -> named_struct(
            'size', {end} + {len(template.after_turn)},
            'spans', IF(turn.is_trained, array_append(seen.spans, struct({start} AS start, {end} AS end)), seen.spans)),
        seen -> seen.spans)"""
    text_expr = f"array_join(transform(turns, turn -> concat(turn.head, turn.body, {literal(template.after_turn)})), '')"
    formatted = parts.withColumn(
        "turns",
        F.expr(
            f"transform(turns, turn -> struct({head_expr}, {body_expr}, {is_trained_expr}))"
        ),
    )
    return formatted.selectExpr(
        "conv_id",
        "part",
        "size(turns) AS n_turns",
        "copies",
        f"{text_expr} AS text",
        f"{spans_expr} AS trained_spans",
    )
