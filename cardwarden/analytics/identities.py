"""Entity resolution for clients, using shared passports, phones and accounts, and fuzzy name matching."""

from pyspark.sql import DataFrame

from cardwarden.functions.sql import aliased_columns
from cardwarden.functions.text import full_name
from cardwarden.operators.graphs import (
    connected_components,
    find_nearest_sources,
    with_component,
)
from cardwarden.operators.lookup import lookup_join
from cardwarden.operators.similarity import fuzzy_match_texts
from cardwarden.records import Records
from cardwarden.rules.documents import with_blacklist_date
from cardwarden.schemas import ACCOUNTS, CLIENTS
from cardwarden.scratch import spill
from cardwarden.sources.deliveries import Deliveries


def group_linked_clients(deliveries: Deliveries) -> DataFrame:
    """Assign each client to a connected component of linked clients, identified by its smallest client id."""
    clients_df, edges_df = _build_client_graph(deliveries)
    components_df = spill(
        with_component(
            clients_df.select("node").distinct(), connected_components(edges_df)
        )
    )
    sizes_df = components_df.groupBy("component").agg(
        *aliased_columns(group_size="count(*)")
    )
    return lookup_join(components_df, sizes_df, ["component"]).selectExpr(
        "node AS client_id", "component AS group_id", "group_size"
    )


def compute_blacklist_distance(deliveries: Deliveries) -> DataFrame:
    """Compute each client's hop count to the nearest client who ever had a blacklisted passport, if reachable."""
    clients_df, edges_df = _build_client_graph(deliveries)
    distances_df = find_nearest_sources(
        edges_df, with_blacklist_date(clients_df, deliveries.blacklist, "inner")
    )
    return distances_df.toDF("client_id", "distance", "source_client_id")


def find_fuzzy_blacklist_matches(records: Records, max_edits: int = 2) -> DataFrame:
    """Match blacklisted to non-blacklisted clients with the same birth date and names within `max_edits` edits."""
    complete_clients_df = records.current(CLIENTS).dropna(
        subset=["last_name", "first_name", "date_of_birth"]
    )
    clients_df = spill(
        with_blacklist_date(complete_clients_df, records.blacklist).selectExpr(
            "client_id",
            "date_of_birth",
            f"lower({full_name()}) AS name",
            "blacklist_date IS NOT NULL AS is_listed",
        )
    )
    blacklisted_df = clients_df.filter("is_listed")
    non_blacklisted_df = clients_df.filter("NOT is_listed")
    name_matches_df = fuzzy_match_texts(
        blacklisted_df, non_blacklisted_df, ["date_of_birth"], "name", max_edits
    )
    blacklist_matches_df = lookup_join(
        blacklisted_df, name_matches_df, ["date_of_birth", "name"]
    ).selectExpr(
        "client_id AS listed_client_id", "date_of_birth", "other_text AS name", "edits"
    )
    return lookup_join(
        non_blacklisted_df, blacklist_matches_df, ["date_of_birth", "name"]
    ).selectExpr(
        "listed_client_id",
        "client_id AS other_client_id",
        "date_of_birth",
        "edits AS name_distance",
    )


def _build_client_graph(deliveries: Deliveries) -> tuple[DataFrame, DataFrame]:
    """Return retained client rows and client-to-identifier edges from all batches. Empty values create no edges."""

    def build_link_expr(column: str) -> str:
        return f"concat('{column} ', nullif({column}, ''))"

    clients_df = spill(
        deliveries.kept(CLIENTS).selectExpr(
            "client_id AS node", "passport_num", "phone"
        )
    )
    identity_edges_df = clients_df.selectExpr(
        "node",
        f"explode(array({build_link_expr('passport_num')}, {build_link_expr('phone')})) AS link",
    )
    account_edges_df = deliveries.kept(ACCOUNTS).selectExpr(
        "client_id AS node", f"{build_link_expr('account_id')} AS link"
    )
    account_edges_df = lookup_join(
        account_edges_df, clients_df.select("node"), ["node"], "left_semi"
    )
    return clients_df, spill(
        identity_edges_df.union(account_edges_df).filter("link IS NOT NULL").distinct()
    )
