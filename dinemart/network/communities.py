"""Community detection by parallel modularity optimization, as in the local-moving phase of the Louvain method."""

import math
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, log, max_by, struct, zeroifnull

from dinemart.network.graph import compute_degrees
from dinemart.operators.joins import (
    symmetrize_pairs,
    explode_salts,
    lookup_join,
    hash_salt,
)
from dinemart.sources.scratch import (
    BucketSpec,
    materialize,
    materialize_with_metric,
    release,
)

# Prevents oscillation: if all nodes moved at once, neighbours would keep swapping communities.
MOVE_PROBABILITY = 0.85
# Breaks ties between communities with equal gain. Too small to outweigh an edge.
TIE_BREAK = 1e-6
# A hub's neighbours are salted into slices of about this size to avoid task skew.
SLICE_SIZE = 10_000
# Approximate maximum number of adjacency rows per bucket. Each task processes one bucket.
BUCKET_SIZE = 2_000_000


def detect_communities(edges: DataFrame) -> DataFrame:
    """Return the ``degree`` and community ``label`` of every ``node`` in the edge list.

    Labels propagate only along edges, so disconnected nodes never share one. Iterates until
    modularity stops improving and returns the best assignment found.

    The adjacency and state tables stay bucketed throughout. Each iteration shuffles only the edges of
    active nodes, so the many late iterations, in which few nodes move, add little cost.
    """
    edges = materialize(edges)
    nodes, total_degree = materialize_with_metric(
        compute_degrees(edges), zeroifnull(F.sum("degree"))
    )
    parallelism = min(
        edges.sparkSession.sparkContext.defaultParallelism, total_degree // SLICE_SIZE
    )
    buckets = BucketSpec(
        max(2, parallelism, math.ceil(total_degree / BUCKET_SIZE)), ["node", "slice"]
    )
    neighbours = materialize(buckets.spread(_build_adjacency(edges, nodes)), buckets)
    release(edges, nodes)

    initial_state = _replicate_across_slices(
        _seed_from_local_hubs(neighbours, total_degree)
    )
    initial_state = initial_state.selectExpr(
        "*", "nullif(label, label) AS former", "0L AS ties", "0L AS lead"
    )
    state = materialize(buckets.spread(initial_state), buckets)
    best_state = None
    best_score = -math.inf
    volumes, (sum_squares, max_volume) = _compute_volumes(
        state.filter("slice = 0").selectExpr("label", "degree AS volume")
    )
    for iteration in count():
        # Computing the next moves also yields the internal degree needed for the current state's modularity.
        next_state = _move(
            neighbours, state, volumes, max_volume, total_degree, iteration, buckets
        )
        next_state, internal_degree = materialize_with_metric(
            next_state, expr("sum(if(slice = 0, ties, 0))"), buckets
        )
        score = internal_degree - sum_squares / total_degree if total_degree else 0
        if score <= best_score + TIE_BREAK:
            release(neighbours, state, next_state, volumes)
            return best_state.filter("slice = 0").select("node", "degree", "label")
        stale_dfs = [volumes, *([best_state] if iteration else [])]
        moved_nodes = next_state.filter("slice = 0 AND former IS NOT NULL")
        volume_deltas = moved_nodes.selectExpr(
            "stack(2, label, degree, former, -degree) AS (label, volume)"
        )
        volumes, (sum_squares, max_volume) = _compute_volumes(
            volumes.unionByName(volume_deltas)
        )
        release(*stale_dfs)
        state, best_state, best_score = next_state, state, score


def _build_adjacency(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Build one row per ``node`` and ``neighbour``, with the node's ``degree`` and each endpoint's slice."""
    nodes = _with_slices(nodes).select(
        "node", struct("node", "degree", "slices").alias("end")
    )
    for endpoint in ("src", "dst"):
        edges = (
            lookup_join(edges, nodes.toDF(endpoint, "end"), endpoint)
            .withColumn(endpoint, col("end"))
            .drop("end")
        )
    # Add self-loops so that a single join fetches both a node's own label and those of its neighbours.
    directed_edges = symmetrize_pairs(edges, "src", "dst").unionByName(
        nodes.selectExpr("end AS src", "end AS dst")
    )
    return directed_edges.select(
        "src.node",
        "src.degree",
        hash_salt("dst.node", "src.slices").alias("slice"),
        col("dst.node").alias("neighbour"),
        hash_salt("src.node", "dst.slices").alias("neighbour_slice"),
    )


def _seed_from_local_hubs(neighbours: DataFrame, total_degree: int) -> DataFrame:
    """Initialize each node in the community of a high-degree neighbour to skip the slowest early iterations.

    A candidate is penalized by the expected number of edges between two nodes of its degree in a
    random graph, since nodes of very high degree span many communities.
    """
    hub_score = (
        log("degree")
        - col("degree") ** 2 / total_degree
        + TIE_BREAK * expr(_deterministic_random_sql("node"))
    )
    return neighbours.groupBy(col("neighbour").alias("node")).agg(
        (F.count("*") - 1).alias("degree"), max_by("node", hub_score).alias("label")
    )


def _compute_volumes(partial_volumes: DataFrame) -> tuple[DataFrame, list[float]]:
    """Return the materialized total ``volume`` per ``label``, with the volumes' sum of squares and maximum."""
    volumes = (
        partial_volumes.groupBy("label")
        .agg(expr("sum(volume) AS volume"))
        .filter("volume > 0")
    )
    return materialize_with_metric(
        volumes, expr("array(sum(pow(volume, 2)), zeroifnull(max(volume)))")
    )


def _move(
    neighbours: DataFrame,
    state: DataFrame,
    volumes: DataFrame,
    max_volume: float,
    total_degree: int,
    iteration: int,
    buckets: BucketSpec,
) -> DataFrame:
    """Run one local-moving iteration and return the new state. Nodes that cannot move keep their existing row.

    If nothing in a node's neighbourhood has moved, its ``ties`` and ``lead`` are still valid and only
    volumes have changed. It is then skipped if its lead exceeds the worst-case penalty from ``max_volume``.
    Hubs are always re-evaluated, since one slice cannot see changes in the others.
    """
    affected_nodes = buckets.join(
        neighbours, state.filter("former IS NOT NULL"), "semi"
    )
    affected_nodes = affected_nodes.selectExpr(
        "neighbour AS node", "neighbour_slice AS slice", "true AS stirred"
    )
    active_nodes = buckets.join(
        state, buckets.spread(affected_nodes).distinct(), "left"
    ).filter(
        f"stirred OR lead <= degree / {total_degree} * {max_volume}D + {TIE_BREAK}D OR degree > {SLICE_SIZE}"
    )
    labels = state.selectExpr(
        "node AS neighbour", "slice AS neighbour_slice", "label"
    ).hint("shuffle_hash")
    neighbour_labels = buckets.join(neighbours, active_nodes, "semi").join(
        labels, ["neighbour", "neighbour_slice"]
    )

    assignment_sql = "struct(label, former, ties, lead)"
    updates = _replicate_across_slices(
        _reassign_nodes(neighbour_labels, volumes, total_degree, iteration)
    ).selectExpr("node", "slice", f"{assignment_sql} AS chosen")
    joined = buckets.join(state, updates, "left")
    return joined.selectExpr(
        "node", "slice", "degree", f"inline(array(coalesce(chosen, {assignment_sql})))"
    )


def _reassign_nodes(
    neighbour_labels: DataFrame, volumes: DataFrame, total_degree: int, iteration: int
) -> DataFrame:
    """Move nodes to their highest-gain community with ``MOVE_PROBABILITY``, recording the ``former`` label if changed.

    ``ties`` counts a node's edges into its own community, and ``lead`` is its margin over the most
    edges into any other. Both are measured before the move.
    """
    candidates = neighbour_labels.groupBy("node", "degree", "label").agg(
        expr("count_if(node <> neighbour) AS ties"),
        expr("bool_or(node = neighbour) AS home"),
    )
    # Exclude the node's own degree from its current community's volume so that it does not penalize staying.
    gain_sql = f"ties - degree / {total_degree} * volume + if(home, degree / {total_degree} * degree, 0)"
    best_candidates = (
        lookup_join(candidates, volumes, "label", "left")
        .groupBy("node", "degree")
        .agg(
            expr(
                f"max_by(label, {gain_sql} + {TIE_BREAK}D * {_deterministic_random_sql('label')}) AS best"
            ),
            expr("max(label) FILTER (WHERE home) AS own"),
            expr("max(ties) FILTER (WHERE home) AS ties"),
            expr("max(if(home, 0, ties)) AS rival"),
        )
    )
    should_move = f"best <> own AND {_deterministic_random_sql('node', iteration)} < {MOVE_PROBABILITY}D"
    label_exprs = (
        f"if({should_move}, best, own) AS label",
        f"if({should_move}, own, NULL) AS former",
    )
    return best_candidates.selectExpr(
        "node", "degree", *label_exprs, "ties", "ties - rival AS lead"
    )


def _with_slices(nodes: DataFrame) -> DataFrame:
    return nodes.selectExpr("*", f"ceil(degree / {SLICE_SIZE}) AS slices")


def _replicate_across_slices(nodes: DataFrame) -> DataFrame:
    return (
        _with_slices(nodes).withColumn("slice", explode_salts("slices")).drop("slices")
    )


def _deterministic_random_sql(column: str, seed: int = 0) -> str:
    """Return SQL for a hash-based pseudorandom number from 0 to 1 that is stable across task retries."""
    return f"(xxhash64({column}, {seed}) / {2.0**64}D + 0.5D)"
