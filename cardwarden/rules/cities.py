"""Impossible travel rule: detect a client transacting in two cities within an hour."""

from pyspark.sql import DataFrame

from cardwarden.operators.lookup import is_broadcastable, lookup_join
from cardwarden.operators.pairs import (
    count_cross_label_pairs,
    filter_pair_candidates,
    find_cross_label_pairs,
)
from cardwarden.operators.timelines import point_in_time_join
from cardwarden.records import CLIENT_DETAILS, Records
from cardwarden.rules.definitions import (
    CITY_LIMIT_SECONDS,
    ReportSettings,
    Rule,
    to_report_rows,
)
from cardwarden.rules.travel import filter_city_pair_candidates
from cardwarden.schemas import CLIENTS, TERMINALS
from cardwarden.scratch import spill_unless_scan, spill

# Identifies a visit: a client in a city at a given second, regardless of the number of operations.
VISIT_KEY = ("client_id", "terminal_city", "transaction_date")


def with_client(
    operations: DataFrame, records: Records, like: DataFrame | None = None
) -> DataFrame:
    """Add the holder's `client_id`, dropping operations that have no holder."""
    return lookup_join(
        operations,
        records.holders.select("card_num", "client_id"),
        ["card_num"],
        like=like,
    )


def with_city(
    operations: DataFrame,
    records: Records,
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Add the current `terminal_city`. A left join keeps operations at unknown terminals."""
    return lookup_join(
        operations,
        records.terminals.select("terminal_id", "terminal_city"),
        ["terminal_id"],
        how,
        like,
    )


def find_city_pairs(
    visits: DataFrame, limit_seconds: int = CITY_LIMIT_SECONDS
) -> DataFrame:
    """Pair each visit with the client's visits to other cities within the time limit, consecutive or not."""
    return find_cross_label_pairs(visits, *VISIT_KEY, limit_seconds)


def find_leading_visits(
    records: Records,
    limit_seconds: int = CITY_LIMIT_SECONDS,
    visits: DataFrame | None = None,
) -> DataFrame:
    """Return each distinct `VISIT_KEY` that is the first visit of a city pair.

    Pairs are counted without being generated, so task size does not grow with a client's volume.
    Pass `visits` if the operations have already been joined to their clients and cities.
    """
    if visits is None:
        operations = records.operations.select(
            "transaction_date", "card_num", "terminal_id"
        )
        visits = with_city(
            with_client(operations, records, like=records.traffic),
            records,
            like=records.traffic,
        )
    visit_keys = spill_unless_scan(
        visits.select(*VISIT_KEY).filter("client_id IS NOT NULL")
    )
    candidates = filter_pair_candidates(visit_keys, *VISIT_KEY, limit_seconds)
    pair_counts = count_cross_label_pairs(
        candidates.distinct(), *VISIT_KEY, [limit_seconds]
    )
    return pair_counts.filter("partners[0] > 0").drop("partners")


def find_city_hits(records: Records, settings: ReportSettings) -> DataFrame:
    """Return one hit per city pair, timestamped at its first operation, with both terminal addresses.

    Names and addresses are joined to the small set of resulting pairs to keep rows narrow during the search.
    """
    operations = records.operations.selectExpr(
        "transaction_id", "transaction_date", "card_num", "terminal_id"
    )
    terminal_cities = records.terminals.select("terminal_id", "terminal_city")
    terminal_addresses = records.terminals.select("terminal_id", "terminal_address")
    if not is_broadcastable(like := records.traffic):
        terminal_cities = spill(terminal_cities)
        terminal_addresses = spill(terminal_addresses)
        candidates = filter_city_pair_candidates(
            operations,
            records.holders,
            terminal_cities,
            settings.city_limit_seconds,
            like,
        )
        like = operations = spill(candidates)
    visits = lookup_join(
        with_client(operations, records, like).drop("card_num"),
        terminal_cities,
        ["terminal_id"],
        like=like,
    )
    base_pairs = pairs = spill(find_city_pairs(visits, settings.city_limit_seconds))
    address_columns = {
        "terminal_id": "source_terminal_address",
        "later_terminal_id": "destination_terminal_address",
    }
    for join_key, address_column in address_columns.items():
        pairs = lookup_join(
            pairs,
            terminal_addresses.toDF(join_key, address_column),
            [join_key],
            like=base_pairs,
        )
    pairs = lookup_join(
        pairs,
        records.current(CLIENTS).selectExpr("client_id", *CLIENT_DETAILS),
        ["client_id"],
        like=base_pairs,
    )
    return to_report_rows(
        pairs,
        Rule.DIFFERENT_CITIES.label,
        settings.report_date,
        *address_columns.values(),
    )


def find_point_in_time_city_pairs(
    records: Records, limit_seconds: int = CITY_LIMIT_SECONDS
) -> DataFrame:
    """Find pairs using holders and terminal cities as of the transaction day, so later changes raise no alerts."""
    operations = records.operations.selectExpr(
        "transaction_id",
        "transaction_date",
        "transaction_day",
        "card_num",
        "terminal_id",
    )
    holders = (
        records.holder_timeline()
        .filter("has_holder")
        .select("card_num", "client_id", "since", "until")
    )
    terminal_cities = records.timeline(TERMINALS, ["terminal_city"]).filter(
        "terminal_city IS NOT NULL"
    )
    if not is_broadcastable(records.traffic):
        holders = spill(holders)
        terminal_cities = spill(terminal_cities)
        all_time_holders = holders.select("card_num", "client_id").distinct()
        operations = spill(
            filter_city_pair_candidates(
                operations,
                all_time_holders,
                terminal_cities,
                limit_seconds,
                records.traffic,
            )
        )
    with_holder = point_in_time_join(
        operations, holders, "card_num", "transaction_day", "inner"
    )
    visits = point_in_time_join(
        with_holder,
        terminal_cities,
        "terminal_id",
        "transaction_day",
        "inner",
        like=operations,
    )
    return find_city_pairs(
        visits.drop("card_num", "terminal_id", "transaction_day"), limit_seconds
    ).selectExpr(
        "transaction_id",
        "later_transaction_id",
        "client_id",
        "terminal_city AS source_city",
        "later_terminal_city AS destination_city",
        "seconds_apart",
    )
