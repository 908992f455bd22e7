"""Prefilter operations close in time to their holder's visit to another city, without shuffling the rest.

Time is divided into slots the length of the rule's limit, so a pair falls in one slot or two adjacent ones.
The slots in which a card was used in a city are encoded as one bitmap per range of slots (`stretch`), and
only these bitmaps are shuffled for the join to cardholders.
"""

from pyspark.sql import DataFrame

from cardwarden.functions.sql import aliased_columns
from cardwarden.functions.times import to_seconds
from cardwarden.operators.lookup import lookup_join
from cardwarden.operators.sieve import split_by_key_filter
from cardwarden.scratch import spill

# Of the 64 bits, one is reserved for the first slot of the next bitmap and the sign bit is unused.
SLOTS_PER_BITMAP = 62


def filter_city_pair_candidates(
    operations: DataFrame,
    holders: DataFrame,
    terminal_cities: DataFrame,
    limit_seconds: int,
    like: DataFrame | None = None,
) -> DataFrame:
    """Return every operation in a city pair, plus a few false positives. Scans `operations` twice.

    `holders` maps `card_num` to `client_id`, and `terminal_cities` maps `terminal_id` to `terminal_city`. Either
    may include all historical values of a key. As with hash collisions, this can only add false positives.
    """
    slot_expr = f"{to_seconds('transaction_date')} div {max(limit_seconds, 1)} AS _slot"
    with_slot = operations.selectExpr("*", "xxhash64(card_num) AS _card", slot_expr)
    hashed_holders = holders.selectExpr(
        "xxhash64(card_num) AS _card", "xxhash64(client_id) AS client"
    )
    # After aggregation, even a hot card has only one row per slot range and city.
    card_bitmaps = spill(
        _slots_by_city(with_slot, terminal_cities, like).join(hashed_holders, "_card")
    )
    matched_bitmaps = lookup_join(
        card_bitmaps,
        _find_shared_slots(card_bitmaps),
        ["client", "stretch"],
        sparse=True,
    )
    set_bits_expr = f"filter(sequence(0, {SLOTS_PER_BITMAP}), bit -> getbit(slots & shared, bit) = 1)"
    candidate_slots = matched_bitmaps.selectExpr(
        "_card", "stretch", f"explode({set_bits_expr}) AS bit"
    )
    candidate_slots = spill(
        candidate_slots.selectExpr(
            "_card", f"stretch * {SLOTS_PER_BITMAP} + bit AS _slot"
        )
    )
    return split_by_key_filter(with_slot, candidate_slots, candidate_slots.columns)[
        0
    ].drop(*candidate_slots.columns)


def _slots_by_city(
    operations: DataFrame, terminal_cities: DataFrame, like: DataFrame | None
) -> DataFrame:
    """Build a `slots` bitmap per card, `stretch` and `city`. The city is null for terminals with several cities."""
    unique_city_expr = (
        "IF(min(terminal_city) = max(terminal_city), min(terminal_city), NULL)"
    )
    city_lookup = terminal_cities.groupBy("terminal_id").agg(
        *aliased_columns(city=unique_city_expr)
    )
    visits = lookup_join(
        operations.select("terminal_id", "_card", "_slot"),
        city_lookup,
        ["terminal_id"],
        like=like,
    )
    bitmap_indexes_expr = (
        f"sequence((_slot - 1) div {SLOTS_PER_BITMAP}, _slot div {SLOTS_PER_BITMAP})"
    )
    return (
        visits.selectExpr("*", f"explode({bitmap_indexes_expr}) AS stretch")
        .groupBy("_card", "stretch", "city")
        .agg(
            *aliased_columns(
                slots=f"bit_or(shiftleft(1L, int(_slot - stretch * {SLOTS_PER_BITMAP})))"
            )
        )
    )


def _find_shared_slots(card_bitmaps: DataFrame) -> DataFrame:
    """Build a `shared` bitmap per client and `stretch` of slots that overlap or are adjacent to another city's."""

    def with_adjacent_slots(bitmap: str) -> str:
        return f"({bitmap} | shiftleft({bitmap}, 1) | shiftright({bitmap}, 1))"

    by_city = card_bitmaps.groupBy("client", "stretch", "city").agg(
        *aliased_columns(slots="bit_or(slots)")
    )
    by_client = by_city.groupBy("client", "stretch").agg(
        *aliased_columns(
            cities="collect_list(slots)", unsure="bit_or(IF(city IS NULL, slots, 0L))"
        )
    )
    shared_slots_expr = f"""aggregate(cities, struct(0L AS seen, unsure AS met), (so_far, slots) -> struct(
        so_far.seen | slots AS seen,
        so_far.met | (slots & {with_adjacent_slots("so_far.seen")}) | (so_far.seen & {with_adjacent_slots("slots")}) AS met)).met AS shared"""
    candidate_clients = by_client.filter("size(cities) > 1 OR unsure <> 0")
    return candidate_clients.selectExpr("client", "stretch", shared_slots_expr).filter(
        "shared <> 0"
    )
