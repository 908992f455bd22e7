"""Connected components and shortest distances for nodes that share links, such as a phone number.

A graph is given as distinct (`node`, `link`) memberships, both strings. The members of a link are
never expanded into all pairs, so the cost of a high-degree link is linear in its member count.
"""

from functools import partial, reduce

from pyspark import cloudpickle
from pyspark.sql import DataFrame

from cardwarden.functions.sql import aliased_columns
from cardwarden.operators import graph_tasks
from cardwarden.operators.lookup import lookup_join
from cardwarden.scratch import spill
from cardwarden.session import get_shuffle_partitions

ROWS_PER_TASK = 250_000

# Searching this many BFS levels costs about as much as recomputing the connected components.
LEVELS_PER_SWEEP = 8

# Pickle these helpers by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(graph_tasks)


def connected_components(
    members: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Map each `node` to its `component`, identified by the smallest node. These root nodes are omitted.

    Each task first contracts its local edges. Components that span tasks are merged by alternating
    large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and Beyond",
    2014). The number of iterations grows only logarithmically with path length.
    """
    hubs = (
        members.groupBy("link")
        .agg(*aliased_columns(parent="min(node)", size="count(*)"))
        .filter("size > 1")
    )
    edges = (
        lookup_join(members, hubs, ["link"])
        .filter("node <> parent")
        .select("node", "parent")
    )
    contract_edges = partial(graph_tasks.contract_chunks, rows_per_task)
    edges = spill(
        edges.hint("rebalance").mapInArrow(contract_edges, "node string, parent string")
    )
    while not _is_star_forest(edges):
        edges = spill(_small_star(spill(_large_star(edges))))
    return edges.withColumnRenamed("parent", "component")


def with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Add the `component` of each row's `node`."""
    joined = lookup_join(rows, components, ["node"], "left")
    return joined.selectExpr(*rows.columns, "coalesce(component, node) AS component")


def find_nearest_sources(
    members: DataFrame, sources: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return each reachable `node` with its nearest `source` and `distance` in hops. Ties go to the smallest source.

    Components with up to `rows_per_task` memberships are searched within tasks, in a single pass
    regardless of diameter. Larger ones use a distributed BFS, one level at a time. After every
    `LEVELS_PER_SWEEP` levels, settled nodes are removed and the components are recomputed, so long
    paths attached to a dense core can also be searched within tasks.
    """
    frontier = spill(
        sources.selectExpr("node", "0 AS distance", "node AS source").distinct()
    )
    results = [frontier]
    while not frontier.isEmpty():
        distances, large_components = _search_small_components(
            members, frontier, rows_per_task
        )
        results.append(distances)
        if large_components is None:
            break
        *settled_levels, frontier = _search_by_levels(large_components, frontier)
        results += [*settled_levels[1:], frontier]
        members = spill(
            lookup_join(
                large_components,
                reduce(DataFrame.union, settled_levels),
                ["node"],
                "left_anti",
            )
        )
    return reduce(DataFrame.union, results)


def _search_small_components(
    members: DataFrame, frontier: DataFrame, rows_per_task: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return newly reached nodes in components that fit in a task, and the members of any larger reachable ones."""
    labelled = with_component(members, connected_components(members, rows_per_task))
    labelled = spill(lookup_join(labelled, frontier, ["node"], "left"))
    sizes = spill(
        labelled.groupBy("component")
        .agg(*aliased_columns(size="count(*)", starts="count(source)"))
        .filter("starts > 0")
    )
    total_rows, max_size = sizes.selectExpr(
        "coalesce(sum(size), 0)", "coalesce(max(size), 0)"
    ).first()

    def filter_components(condition: str) -> DataFrame:
        return lookup_join(
            labelled, sizes.filter(condition), ["component"], "left_semi"
        )

    num_buckets = max(
        total_rows // rows_per_task + 1, get_shuffle_partitions(members.sparkSession)
    )
    bucket_expr = f"pmod(xxhash64(component), {num_buckets}) AS piece"
    small_components = (
        filter_components(f"size <= {rows_per_task}")
        .selectExpr("*", bucket_expr)
        .groupBy("piece")
    )
    distances = small_components.applyInArrow(
        graph_tasks.search_from_sources, "node string, distance int, source string"
    )
    if max_size <= rows_per_task:
        return distances, None
    return distances, spill(
        filter_components(f"size > {rows_per_task}").select("node", "link")
    )


def _search_by_levels(members: DataFrame, frontier: DataFrame) -> list[DataFrame]:
    """Return the frontier and the next BFS levels. The graph is undirected, so only the last two can be revisited."""
    levels = [frontier]
    while len(levels) <= LEVELS_PER_SWEEP and not levels[-1].isEmpty():
        links = (
            lookup_join(members, levels[-1], ["node"])
            .groupBy("link", "distance")
            .agg(*aliased_columns(source="min(source)"))
        )
        nodes = (
            lookup_join(members, links, ["link"])
            .groupBy("node", "distance")
            .agg(*aliased_columns(source="min(source)"))
        )
        unvisited = nodes.join(
            reduce(DataFrame.union, levels[-2:]), "node", "left_anti"
        )
        levels.append(
            spill(unvisited.selectExpr("node", "distance + 1 AS distance", "source"))
        )
    return levels


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, node, true, parent, false) AS (id, is_leaf)")
    return (
        endpoints.groupBy("id")
        .agg(*aliased_columns(unsettled="max(is_leaf) AND count(*) > 1"))
        .filter("unsettled")
        .isEmpty()
    )


def _min_parent_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(*aliased_columns(smallest="min(parent)"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to its smallest parent."""
    grandparents = _min_parent_per_node(edges).withColumnRenamed("node", "parent")
    joined = lookup_join(edges, grandparents, ["parent"], "left")
    return joined.selectExpr("node", "coalesce(smallest, parent) AS parent").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and its other parents to its smallest parent."""
    joined = lookup_join(edges, _min_parent_per_node(edges), ["node"])
    return joined.selectExpr(
        "IF(parent = smallest, node, parent) AS node", "smallest AS parent"
    ).distinct()
