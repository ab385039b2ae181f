"""PageRank with a guaranteed per-node error bound.

Scores are proportional to the solution of ``value = 1 + DAMPING * received``. Redistributing the rank
of dangling nodes only scales that solution, so the final normalisation accounts for it and no
iteration needs a global sum.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    isnotnull,
    lit,
    struct,
    zeroifnull,
)

from dinemart.operators.joins import lookup_join
from dinemart.sources.scratch import materialize, materialize_with_metric, release

DAMPING = 0.85
STEPS_PER_CHECK = 5
# Splitting a node's edges across tasks adds a second shuffle per iteration, which only pays off above this out-degree.
HUB_ARCS = 10_000

# Extrapolating by this factor (second-order Richardson iteration) more than halves the number of
# iterations on graphs whose edges are mostly mutual.
_MOMENTUM = 2 / (1 + math.sqrt(1 - DAMPING**2))


def pagerank(nodes: DataFrame, edges: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Compute the ``score`` and ``in_degree`` of each ``node``. Each score has a relative error of at most ``tolerance``."""
    unweighted = materialize(edges)
    out_degrees, max_out_degree = materialize_with_metric(
        unweighted.groupBy("src").count(), zeroifnull(F.max("count"))
    )
    weighted = lookup_join(unweighted, out_degrees, "src").select(
        "src", "dst", (DAMPING / col("count")).alias("share")
    )
    # Zero-weight self-loops carry each node's own values through an iteration without a second join.
    self_loops = nodes.selectExpr("node AS src", "node AS dst", "0D AS share")
    edges, node_count = materialize_with_metric(
        weighted.unionByName(self_loops), count_if(expr("src = dst"))
    )
    # Spark infers this filter for all but the last iteration in a plan. Applying it to all lets them reuse one edge shuffle.
    edges = edges.filter(isnotnull("dst"))

    initial_value = lit(1 / (1 - DAMPING))
    state = nodes.select(
        "node", initial_value.alias("value"), initial_value.alias("previous")
    )
    residual_limit = _residual_tolerance(F.abs("previous"), node_count, tolerance)
    metrics = struct(
        zeroifnull(F.max(col("miss") / residual_limit)).alias("miss"),
        F.sum("target").alias("total"),
    )
    momentum = _MOMENTUM
    previous_residual = math.inf
    superseded = [unweighted, out_degrees]
    while True:
        for _ in range(STEPS_PER_CHECK):
            state = _run_iteration(
                edges, state, momentum, split_hubs=max_out_degree > HUB_ARCS
            )
        state, (residual, total) = materialize_with_metric(state, metrics)
        release(*superseded)
        superseded = [state]
        if residual <= 1:
            return state.select(
                "node", "in_degree", (col("target") / total).alias("score")
            )
        if residual > previous_residual * DAMPING**STEPS_PER_CHECK:
            # Directed cycles can make extrapolation diverge, whereas plain iteration always converges.
            momentum = 1.0
        previous_residual = residual


def _residual_tolerance(value: Column, node_count: int, tolerance: float) -> Column:
    """Return the per-node residual limit that keeps every score within ``tolerance``.

    A fixed residual at every node bounds the relative error of each value, and of their total, by that
    amount. On its own, this would require nine-digit precision for a hub with a value in the millions,
    so a small relative term is also allowed. That term compounds once per edge of a walk, and all walks
    longer than a cutoff together contribute a negligible amount to any value, since values are at least 1.
    """
    absolute_budget, relative_budget, truncation_budget = (
        fraction * tolerance for fraction in (0.4, 0.1, 0.05)
    )
    max_walk_length = math.log(
        truncation_budget * (1 - DAMPING) / max(node_count, 1), DAMPING
    )
    return absolute_budget + value * relative_budget / max_walk_length


def _run_iteration(
    edges: DataFrame, state: DataFrame, momentum: float, split_hubs: bool
) -> DataFrame:
    """Compute each node's next ``value``, its update before extrapolation (``target``) and its residual (``miss``)."""
    values = state.selectExpr("node AS src", "value", "previous")
    contributions = (
        lookup_join(edges, values, "src", "left")
        if split_hubs
        else edges.join(values, "src", "left")
    )
    aggregated = contributions.groupBy("dst").agg(
        expr("1 + sum(share * value) AS target"),
        expr("max(value) FILTER (WHERE src = dst) AS current"),
        expr("max(previous) FILTER (WHERE src = dst) AS earlier"),
        expr("count(*) - 1 AS in_degree"),
    )
    return aggregated.selectExpr(
        "dst AS node",
        f"earlier + {momentum}D * (target - earlier) AS value",
        "current AS previous",
        "target",
        "abs(target - current) AS miss",
        "in_degree",
    )
