"""Find groups of near-duplicate embeddings."""

import logging
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
)

from cardwarden.functions.sql import aliased_columns
from cardwarden.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    get_component_minimums,
)
from cardwarden.llm.neighbour_descent import DescentSettings, search_neighbours
from cardwarden.llm.steps import stored
from cardwarden.llm.tasks import map_buckets
from cardwarden.llm.tiles import replicate_to_tiles
from cardwarden.llm.vector_tasks import (
    angles_to,
    directions,
    max_link_angle,
    tile_close_regions,
    tile_link_counts,
    is_within_half_angle,
)
from cardwarden.operators.lookup import lookup_join
from cardwarden.scratch import spill

log = logging.getLogger(__name__)

_IS_VALID_EMBEDDING = "forall(embedding, x -> coalesce(abs(double(x)) < double('inf'), false)) AND exists(embedding, x -> x <> 0)"


@stored
def near_duplicate_vectors(
    embeddings: DataFrame, settings: DescentSettings = DescentSettings()
) -> DataFrame:
    """Group near-duplicate vectors in a table of `vec_id` and `embedding`.

    Returns one row per input row: `vec_id`, `n_links`, `component_id`, `kept` and `audited_recall`.
    `n_links` counts the other rows found whose cosine similarity, in double precision, meets the threshold.
    `component_id` is the smallest id in the row's connected component, and `kept` flags the rows with that
    id. `audited_recall` compares `n_links` with a brute-force count on a sample: it is the mean recall of
    either the unsaturated or the saturated nodes, whichever is lower.

    Identical vectors are deduplicated before the search. Where neighbour lists are saturated, links within
    and between dense regions are counted exactly, without materialising the pairs. The cost of a tight
    cluster of near duplicates is linear in its size.

    Vectors that are null, empty or all zeros, or contain a null or non-finite value, have no links. Vectors
    of different dimensions are never linked. Duplicate rows are linked to each other. A row with a null id
    is linked like any other but is never kept.
    """
    digest_expr = f"IF({_IS_VALID_EMBEDDING}, struct(xxhash64(embedding), xxhash64(1, embedding)), NULL) AS digest"
    hashed = embeddings.selectExpr("bigint(vec_id) AS vec_id", digest_expr, "embedding")
    dedup_aggs = aliased_columns(
        vector="first(embedding)", copies="count(*)", first_id="min(vec_id)"
    )
    nodes = hashed.filter("digest IS NOT NULL").groupBy("digest").agg(*dedup_aggs)
    nodes = spill(nodes.withColumn("node", monotonically_increasing_id()))
    graph = search_neighbours(nodes, settings)

    saturated = spill(graph.saturated.withColumn("is_full", lit(True)))
    edges = lookup_join(graph.edges, saturated.toDF("a", "a_is_full"), ["a"], "left")
    edges = lookup_join(
        edges, saturated.toDF("b", "b_is_full"), ["b"], "left", like=graph.edges
    )
    self_loops = saturated.selectExpr("node AS a", "node AS b")
    regions = connected_components(
        edges.filter("a_is_full AND b_is_full").select("a", "b").union(self_loops)
    )
    unsaturated_links = edges.filter(
        "a_is_full IS NULL OR b_is_full IS NULL"
    ).selectExpr("stack(2, a, b, b, a) AS (node, other)")
    unsaturated_links = lookup_join(
        spill(unsaturated_links),
        nodes.selectExpr("node AS other", "copies AS links"),
        ["other"],
    )
    link_counts = unsaturated_links.select("node", "links")
    component_edges = graph.edges.select("a", "b")
    if not regions.isEmpty():
        members = get_region_members(regions, nodes, settings.threshold)
        link_counts = link_counts.union(_count_intra_region_links(members, settings))
        if (
            inter_region_links := _count_inter_region_links(members, settings)
        ) is not None:
            link_counts = link_counts.union(inter_region_links.select("node", "links"))
            component_edges = component_edges.union(
                inter_region_links.select("a", "b").distinct()
            )

    min_ids = get_component_minimums(
        nodes, connected_components(component_edges), "first_id"
    )
    link_totals = spill(
        link_counts.groupBy("node").agg(*aliased_columns(links="sum(links)"))
    )
    recall = _estimate_recall(link_totals, graph.truth, saturated)
    if recall < settings.min_recall:
        log.warning("The counts of links have an audited recall of only %.4f", recall)
    node_stats = (
        nodes.join(link_totals, "node", "left")
        .join(min_ids, "node", "left")
        .selectExpr(
            "digest",
            "coalesce(links, 0) + copies - 1 AS links",
            "coalesce(smallest, first_id) AS smallest",
        )
    )
    return lookup_join(
        hashed.drop("embedding"),
        spill(node_stats.filter("links > 0")),
        ["digest"],
        "left",
    ).selectExpr(
        "vec_id",
        "coalesce(links, 0) AS n_links",
        "coalesce(smallest, vec_id) AS component_id",
        "coalesce(vec_id = coalesce(smallest, vec_id), false) AS kept",
        f"{recall:.6f}D AS audited_recall",
    )


def get_region_members(
    regions: DataFrame, nodes: DataFrame, threshold: float
) -> DataFrame:
    """Return each region member's `node`, `vector`, `copies`, region id (`crowd`) and `in_core` flag.

    Core members lie within half the threshold angle of the region's mean direction, so by the triangle
    inequality they are all linked to each other. `angle` is each member's angle to that direction.
    `centre` holds the centroid, and is set only on the member whose node id is the region id.
    """

    def is_in_core(vectors: pa.Array, centroids: pa.Array) -> pa.Array:
        return is_within_half_angle(threshold, vectors, centroids)

    members = regions.selectExpr("node", "component AS crowd").join(
        nodes.select("node", "vector", "copies"), "node"
    )
    members = spill(members)
    direction = arrow_udf(directions, "array<double>")("vector")
    coordinates = members.select("crowd", posexplode(direction).alias("axis", "part"))
    axis_sums = coordinates.groupBy("crowd", "axis").agg(
        *aliased_columns(part="sum(part)")
    )
    centroids = spill(
        axis_sums.groupBy("crowd").agg(
            *aliased_columns(centre="sort_array(collect_list(struct(axis, part))).part")
        )
    )
    with_centroids = lookup_join(members, centroids, ["crowd"])
    with_centroids = with_centroids.withColumn(
        "in_core", arrow_udf(is_in_core, "boolean")("vector", "centre")
    )
    with_centroids = with_centroids.withColumn(
        "angle", arrow_udf(angles_to, "double")("vector", "centre")
    )
    return spill(
        with_centroids.withColumn("centre", expr("IF(node = crowd, centre, NULL)"))
    )


def _count_intra_region_links(
    members: DataFrame, settings: DescentSettings
) -> DataFrame:
    """Count the links within each region exactly, returning multiple partial counts per `node`.

    Link counts within the core are derived from its size. Only pairs with a non-core member are compared, in tiles.
    """
    size_aggs = aliased_columns(
        blocks=f"ceil(count_if(NOT in_core) / {settings.leaf_size})",
        core_blocks=f"ceil(count_if(in_core) / {settings.leaf_size})",
        core_copies="sum(IF(in_core, copies, 0))",
    )
    with_sizes = lookup_join(
        members, spill(members.groupBy("crowd").agg(*size_aggs)), ["crowd"]
    )
    tiles = replicate_to_tiles(
        with_sizes.filter("blocks > 0"), "in_core", "core_blocks"
    )
    link_counts = _compare_tiles(tiles, settings.threshold).select("node", "links")
    return link_counts.union(
        with_sizes.filter("in_core").selectExpr("node", "core_copies - copies")
    )


def _count_inter_region_links(
    members: DataFrame, settings: DescentSettings
) -> DataFrame | None:
    """Count the links between regions `a` and `b` exactly, returning multiple partial counts per `node`.

    The triangle inequality prunes region pairs first, then members that are too far from the other region.
    The remaining members are compared in tiles, with one region as the rows and the other as the columns.
    Returns None if all regions are too far apart to be linked.
    """
    extent_aggs = aliased_columns(centre="first(centre, true)", radius="max(angle)")
    extents = spill(
        members.groupBy("crowd").agg(*extent_aggs).toDF("partner", "centre", "radius")
    )
    region_pairs = spill(_find_candidate_region_pairs(extents, settings))
    if region_pairs.isEmpty():
        return None
    directed_pairs = spill(
        region_pairs.selectExpr("stack(2, a, b, b, a) AS (crowd, partner)")
    )
    candidates = members.select("crowd", "node", "vector", "copies")
    candidates = lookup_join(
        candidates, lookup_join(directed_pairs, extents, ["partner"]), ["crowd"]
    )
    angle_lower_bound = arrow_udf(angles_to, "double")("vector", "centre") - col(
        "radius"
    )
    candidates = spill(
        candidates.filter(angle_lower_bound <= max_link_angle(settings.threshold)).drop(
            "centre", "radius"
        )
    )

    pair_keys = ["crowd", "partner"]
    block_counts = spill(
        candidates.groupBy(*pair_keys).agg(
            *aliased_columns(blocks=f"ceil(count(*) / {settings.leaf_size})")
        )
    )
    with_counts = lookup_join(
        lookup_join(candidates, block_counts, pair_keys),
        block_counts.toDF("partner", "crowd", "other_blocks"),
        pair_keys,
        like=candidates,
    )
    other_block_expr = "explode(sequence(0L, other_blocks - 1)) AS other"
    replicated = with_counts.selectExpr(
        "*",
        "pmod(xxhash64(node), blocks) AS block",
        other_block_expr,
        "crowd < partner AS is_row",
    )
    bucket_expr = "IF(is_row, xxhash64(crowd, partner, block, other), xxhash64(partner, crowd, other, block)) AS bucket"
    return spill(
        _compare_tiles(
            replicated.selectExpr("*", bucket_expr, "NOT is_row AS is_column"),
            settings.threshold,
        )
    )


def _find_candidate_region_pairs(
    extents: DataFrame, settings: DescentSettings
) -> DataFrame:
    """Return region pairs (`a`, `b`) that may be linked, comparing all centroids of equal dimension in tiles."""
    centroids = extents.selectExpr(
        "partner AS node", "centre", "radius", "size(centre) AS crowd"
    )
    block_counts = centroids.groupBy("crowd").agg(
        *aliased_columns(blocks=f"ceil(count(*) / {settings.leaf_size})")
    )
    tiles = replicate_to_tiles(lookup_join(centroids, block_counts, ["crowd"]))
    return map_buckets(
        tiles, partial(tile_close_regions, settings.threshold), EDGE_SCHEMA
    )


def _compare_tiles(tiles: DataFrame, threshold: float) -> DataFrame:
    tiles = tiles.select(
        "bucket", "crowd", "node", "vector", "copies", "is_row", "is_column"
    )
    return map_buckets(
        tiles,
        partial(tile_link_counts, threshold),
        f"node bigint, links bigint, {EDGE_SCHEMA}",
    )


def _estimate_recall(
    link_totals: DataFrame, ground_truth: DataFrame, saturated: DataFrame
) -> float:
    """Return the mean link recall of the saturated or the unsaturated nodes, whichever is lower.

    `ground_truth` is empty only if every node was probed and no links were found.
    """
    audited = ground_truth.join(link_totals, "node", "left").join(
        saturated, "node", "left"
    )
    mean_recalls = audited.groupBy("is_full").agg(
        *aliased_columns(recall="avg(coalesce(links, 0) / expected_copies)")
    )
    return min((row.recall for row in mean_recalls.collect()), default=1.0)
