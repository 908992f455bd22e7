"""Find links (vector pairs that meet a cosine similarity threshold) with NN-descent (Dong et al., 2011).

Each node keeps a list of its nearest known neighbours. Lists are seeded from random projection leaves and
refined by comparing each node's forward and reverse neighbours with each other. A list that fills with
links doubles in capacity, up to a limit at which the node is *saturated*. After each round, recall is
estimated against a brute-force search for a sample of nodes, and low recall triggers reseeding with new
projections. The update rate and recall exclude saturated nodes, as one dense cluster would dominate both.
"""

import logging
import math
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lit, posexplode, xxhash64

from cardwarden.functions.sql import aliased_columns, over
from cardwarden.llm.neighbour_lists import (
    NEIGHBOUR_LIST_SCHEMA,
    merged_lists,
    thinned_offers,
)
from cardwarden.llm.steps import stored
from cardwarden.llm.tasks import map_buckets
from cardwarden.llm.vector_tasks import (
    PROBE_RESULT_SCHEMA,
    PROPOSAL_SCHEMA,
    SATURATED_FLOOR,
    NeighbourListSettings,
    leaf_proposals,
    local_join_proposals,
    probe_links,
    compute_lsh_codes,
)
from cardwarden.operators.lookup import salted_join
from cardwarden.scratch import spill

log = logging.getLogger(__name__)

# Limits the number of probes a task holds in memory at once, not the total sample size.
_DRAWS_PER_SCAN = 4


@dataclass(frozen=True)
class DescentSettings:
    """NN-descent settings. `threshold` is the minimum cosine for a link; the rest trade cost against recall.

    - `neighbours`, `max_neighbours`: initial and maximum list capacity. Each round samples up to
      `neighbours` entries per node in each direction, new entries first.
    - `tables`, `leaf_size`: each seeding round compares a vector with about `leaf_size` others, `tables` times.
    - `min_gain`: the search has converged when at most this fraction of unsaturated nodes' links is new in a round.
    - `audit_size`, `min_audited`: samples of about `audit_size` nodes are searched by brute force until
      `min_audited` have links but are unsaturated, or no nodes remain. Sparse graphs need more samples.
    - `min_recall`: the mean recall over unsaturated nodes required for a converged search to stop.
    - `max_rounds`: the number of rounds after which the search stops with a warning.
    - `wave_copies`, `min_wave_rows`: vectors are shuffled in waves of about `wave_copies` copies each to
      limit disk usage. Fewer than `min_wave_rows` rows do not justify a separate wave.
    """

    threshold: float = 0.9
    neighbours: int = 8
    max_neighbours: int = 64
    tables: int = 12
    leaf_size: int = 1024
    min_gain: float = 0.002
    audit_size: int = 2000
    min_recall: float = 0.98
    max_rounds: int = 30
    wave_copies: int = 3
    min_wave_rows: int = 100_000
    min_audited: int = 200

    @property
    def list_rules(self) -> NeighbourListSettings:
        return NeighbourListSettings(
            self.threshold, self.max_neighbours, self.neighbours
        )

    def waves(self, num_rows: int, nodes: int) -> int:
        """Return the number of waves needed to shuffle `num_rows` vector copies, given the node count `nodes`."""
        return max(
            1,
            math.ceil(num_rows / max(self.wave_copies * nodes, self.min_wave_rows, 1)),
        )


class NeighbourGraph(NamedTuple):
    """The result of a neighbour search.

    `edges` has one row per link, with `a` < `b` and their `cosine`. Links between two `saturated` nodes may
    be missing; for those the search encountered, edges with a null cosine preserve connectivity. `recall` is
    the final estimate for unsaturated nodes. `truth` has each probed `node` with at least one link, its true
    link count (`expected`), and the total copies of its linked neighbours (`expected_copies`).
    """

    edges: DataFrame
    saturated: DataFrame
    recall: float
    truth: DataFrame


def search_neighbours(
    nodes: DataFrame, settings: DescentSettings = DescentSettings()
) -> NeighbourGraph:
    """Run NN-descent on a materialized table with a unique `node`, a finite, non-zero `vector` and optional `copies`."""
    with_copies = nodes.selectExpr(
        "node", "vector", "copies" if "copies" in nodes.columns else "1L AS copies"
    )
    nodes, size = nodes.select("node", "vector"), nodes.count()
    ground_truth = _sample_ground_truth(with_copies, size, settings)
    rounds = [_run_round(nodes, size, None, 0, True, settings)]
    recall = _estimate_recall(_extract_neighbour_lists(rounds[-1]), ground_truth)
    has_converged = False
    for number in range(1, settings.max_rounds + 1):
        rounds.append(
            _run_round(
                nodes,
                size,
                _extract_neighbour_lists(rounds[-1]),
                number,
                has_converged,
                settings,
            )
        )
        update_rate = _compute_update_rate(
            _extract_neighbour_lists(rounds[-1]), _extract_neighbour_lists(rounds[-2])
        )
        recall = _estimate_recall(_extract_neighbour_lists(rounds[-1]), ground_truth)
        log.info(
            "Round %d: the gain in links is %.4f, and the audited recall is %.4f",
            number,
            update_rate,
            recall,
        )
        has_converged = not has_converged and update_rate <= settings.min_gain
        if has_converged and recall >= settings.min_recall:
            break
    else:
        log.warning(
            "The neighbour search ended unsettled, with an audited recall of %.4f",
            recall,
        )
    all_edges = (
        reduce(DataFrame.union, rounds).filter("edge.a < edge.b").select("edge.*")
    )
    edges = spill(
        all_edges.groupBy("a", "b").agg(*aliased_columns(cosine="max(cosine)"))
    )
    return NeighbourGraph(
        edges,
        _get_saturated_nodes(_extract_neighbour_lists(rounds[-1])),
        recall,
        ground_truth,
    )


@stored
def _run_round(
    nodes: DataFrame,
    size: int,
    lists: DataFrame | None,
    number: int,
    is_seeding: bool,
    settings: DescentSettings,
) -> DataFrame:
    """Run one round, returning a row per `node` with its updated list and a row per proposed `edge`."""
    if is_seeding:
        proposals = _propose_from_projections(nodes, size, number, settings)
    else:
        proposals = _propose_from_neighbours(nodes, size, lists, number, settings)
    merged = _merge_proposals(
        lists, 0 if is_seeding else settings.neighbours, proposals, number, settings
    )
    edge_expr = "struct(least(node, neighbour) AS a, greatest(node, neighbour) AS b, cosine) AS edge"
    edges = proposals.filter(
        f"cosine IS NULL OR cosine >= {settings.threshold}D"
    ).selectExpr(edge_expr)
    return merged.unionByName(edges, allowMissingColumns=True)


def _extract_neighbour_lists(round_result: DataFrame) -> DataFrame:
    return round_result.filter("node IS NOT NULL").drop("edge")


def _get_saturated_nodes(lists: DataFrame) -> DataFrame:
    return lists.filter(f"floor = {SATURATED_FLOOR}D").select("node")


def _propose_from_projections(
    nodes: DataFrame, size: int, number: int, settings: DescentSettings
) -> DataFrame:
    """Propose neighbours from the leaves of random projections not used in any earlier seeding round."""
    tables = range(number * settings.tables, (number + 1) * settings.tables)
    num_waves = settings.waves(len(tables) * size, size)
    return reduce(
        DataFrame.union,
        (
            _search_leaves(nodes, tables[wave::num_waves], settings)
            for wave in range(num_waves)
        ),
    )


def _search_leaves(
    nodes: DataFrame, tables: range, settings: DescentSettings
) -> DataFrame:
    """Propose neighbours within each leaf.

    Sorting by LSH code, rather than grouping by it, keeps leaf sizes balanced even when the vectors are skewed.
    """

    def compute_codes(vectors: pa.Array) -> pa.Array:
        return compute_lsh_codes(tables, vectors)

    with_codes = nodes.select(
        "*",
        posexplode(arrow_udf(compute_codes, "array<bigint>")("vector")).alias(
            "table", "code"
        ),
    )
    sort_keys = [
        "table",
        F.size("vector"),
        "code",
        xxhash64("node", "table", lit(tables.start)),
    ]
    list_settings = NeighbourListSettings(
        settings.threshold,
        settings.max_neighbours,
        math.ceil(3 * settings.neighbours / settings.tables),
    )
    leaves = with_codes.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return spill(
        leaves.mapInArrow(
            partial(leaf_proposals, list_settings, settings.leaf_size), PROPOSAL_SCHEMA
        )
    )


def _propose_from_neighbours(
    nodes: DataFrame,
    size: int,
    lists: DataFrame,
    number: int,
    settings: DescentSettings,
) -> DataFrame:
    """Run the local join: propose neighbours by comparing the members of each neighbourhood pairwise."""
    neighbourhoods = spill(_build_neighbourhoods(lists, number, settings.neighbours))
    members = neighbourhoods.selectExpr(
        "bucket", "new", "posexplode(array_append(members, bucket)) AS (place, node)"
    )
    members = members.selectExpr("bucket", "node", "place < new AS is_new")
    nodes_with_floor = nodes.join(lists.select("node", "floor"), "node")
    compare = partial(local_join_proposals, settings.list_rules)
    prune = partial(thinned_offers, settings.list_rules)
    num_waves = settings.waves(members.count(), size)
    proposals = []
    for wave in range(num_waves):
        with_vectors = salted_join(
            members.filter(f"pmod(xxhash64(bucket), {num_waves}) = {wave}"),
            nodes_with_floor,
            ["node"],
        )
        proposals.append(
            spill(map_buckets(with_vectors, compare, PROPOSAL_SCHEMA, prune))
        )
    return reduce(DataFrame.union, proposals)


def _build_neighbourhoods(lists: DataFrame, number: int, sample_size: int) -> DataFrame:
    """Return each node with a new neighbour as a `bucket` with its `members`, of which the first `new` are new.

    Reverse neighbours are capped before the shuffle, so high-degree nodes cost no more than others.
    """
    reverse_edges = lists.selectExpr("node AS other", "inline(entries)").selectExpr(
        "neighbour AS node", "other", "is_new"
    )
    window = over(["node"], ["is_new DESC", f"xxhash64(node, other, {number})"])
    reverse_sample = reverse_edges.selectExpr(
        "*", f"row_number() {window} AS turn"
    ).filter(f"turn <= {sample_size}")
    reverse_aggs = aliased_columns(
        others="collect_list(other)", new_others="collect_list(IF(is_new, other, NULL))"
    )
    forward_expr = f"slice(entries, 1, {sample_size})"
    neighbourhoods = lists.join(
        reverse_sample.groupBy("node").agg(*reverse_aggs), "node", "left"
    ).selectExpr(
        "node AS bucket",
        f"concat({forward_expr}.neighbour, coalesce(others, array())) AS everyone",
        f"array_union(filter({forward_expr}, entry -> entry.is_new).neighbour, coalesce(new_others, array())) AS fresh",
    )
    changed = neighbourhoods.filter("size(fresh) > 0")
    return changed.selectExpr(
        "bucket", "array_union(fresh, everyone) AS members", "size(fresh) AS new"
    )


def _merge_proposals(
    lists: DataFrame | None,
    num_sampled: int,
    proposals: DataFrame,
    number: int,
    settings: DescentSettings,
) -> DataFrame:
    """Merge the best proposals into the neighbour lists.

    The first `num_sampled` entries of each list have been through the local join and are marked as old.
    """
    entries = proposals.filter("cosine IS NOT NULL").withColumn("is_new", lit(True))
    saturated = proposals.filter("cosine IS NULL").select("node").distinct()
    if lists is not None:
        existing = lists.selectExpr("node", "posexplode(entries) AS (place, entry)")
        existing = existing.selectExpr(
            "node",
            "entry.neighbour",
            "entry.cosine",
            f"entry.is_new AND place >= {num_sampled}",
        )
        entries = entries.union(existing)
        saturated = saturated.union(_get_saturated_nodes(lists))
    sentinels = saturated.selectExpr(
        "node", "node AS neighbour", f"{SATURATED_FLOOR}D", "false"
    )
    sorted_entries = (
        entries.union(sentinels).repartition("node").sortWithinPartitions("node")
    )
    return sorted_entries.mapInArrow(
        partial(merged_lists, settings.list_rules, number), NEIGHBOUR_LIST_SCHEMA
    )


@stored
def _sample_ground_truth(
    nodes: DataFrame, size: int, settings: DescentSettings
) -> DataFrame:
    """Count links by brute force for a sample of nodes.

    Return each probed `node` that has links, its link count (`expected`), and the total copies of its
    linked neighbours (`expected_copies`).
    """
    num_draws = max(1, math.ceil(size / settings.audit_size))
    aggs = aliased_columns(expected="sum(links)", expected_copies="sum(copies)")
    next_draw, num_audited, results = 0, 0, []
    while next_draw < num_draws and num_audited < max(settings.min_audited, 1):
        first_draw = next_draw
        next_draw = next_draw + min(max(next_draw, 1), _DRAWS_PER_SCAN)
        probes = nodes.filter(
            f"pmod(xxhash64(vector), {num_draws}) BETWEEN {first_draw} AND {next_draw - 1}"
        ).toArrow()
        probes = pa.record_batch(
            [column.combine_chunks() for column in probes.columns], probes.column_names
        )
        counts = nodes.mapInArrow(
            partial(probe_links, settings.threshold, probes), PROBE_RESULT_SCHEMA
        )
        results.append(spill(counts.groupBy("node").agg(*aggs)))
        num_audited += (
            results[-1].filter(f"expected < {settings.max_neighbours}").count()
        )
    return reduce(DataFrame.union, results)


def _compute_update_rate(lists: DataFrame, prev_lists: DataFrame) -> float:
    """Return the fraction of unsaturated nodes' links that were added since `prev_lists`."""
    joined = lists.filter(f"floor <> {SATURATED_FLOOR}D").join(
        prev_lists.selectExpr("node", "links AS before"), "node", "left"
    )
    num_links, prev_num_links = joined.selectExpr(
        "coalesce(sum(links), 0)", "coalesce(sum(before), 0)"
    ).first()
    return (num_links - prev_num_links) / max(num_links, 1)


def _estimate_recall(lists: DataFrame, ground_truth: DataFrame) -> float:
    """Return the mean recall over the unsaturated nodes in the ground truth sample, or 1 if there are none.

    There are none only after every node has been probed, which proves the unsaturated lists are complete.
    """
    audited = ground_truth.join(lists, "node", "left").filter(
        f"floor IS DISTINCT FROM {SATURATED_FLOOR}D"
    )
    return audited.selectExpr(
        "coalesce(avg(least(coalesce(links, 0) / expected, 1D)), 1D)"
    ).first()[0]
