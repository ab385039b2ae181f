"""Connected components by iterative graph contraction, as in Boruvka's algorithm with random weights."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, least, lit, min_by, xxhash64

from dinemart.network.graph import links
from dinemart.operators.joins import symmetrize_pairs, lookup_join
from dinemart.sources.scratch import materialize, materialize_with_count, release

# Number of parent pointers followed per iteration. Longer chains are rare and merge in the next iteration.
POINTER_JUMPS = 4


def label_connected_components(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` a ``label`` such that two nodes share a label if and only if they are connected.

    Each iteration merges every node with its first neighbour in a random ordering, then rewrites the
    edges to connect the merged nodes. A hub and its leaves merge in one iteration, and even a long
    path needs only a logarithmic number of iterations over a shrinking dataset.
    """
    edges, edge_count = materialize_with_count(edges)
    label_mappings = []
    while edge_count or not label_mappings:
        label_mappings.append(_find_merge_targets(edges, seed=len(label_mappings)))
        contracted, edge_count = materialize_with_count(
            _contract_edges(edges, label_mappings[-1])
        )
        release(edges)
        edges = contracted
    return reduce(
        lambda acc, mapping: _remap_labels(mapping, acc), reversed(label_mappings)
    )


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Return a materialized mapping from each node to the ``label`` of the node it merges into.

    Every chain of parent pointers ends at two nodes that point to each other, and merges into the smaller one.
    """
    first_neighbour = min_by("dst", xxhash64("dst", lit(seed)))
    parents = materialize(
        symmetrize_pairs(edges, "src", "dst")
        .groupBy("src")
        .agg(first_neighbour)
        .toDF("node", "label")
    )
    ancestors = reduce(_remap_labels, [parents] * POINTER_JUMPS)
    root_candidates = lookup_join(
        ancestors, parents.toDF("label", "partner"), "label", "left"
    )
    targets = materialize(
        root_candidates.select("node", least("label", "partner").alias("label"))
    )
    release(parents)
    return targets


def _remap_labels(labels: DataFrame, further: DataFrame) -> DataFrame:
    """Map each label through ``further``, leaving unmatched labels unchanged."""
    joined = lookup_join(labels, further.toDF("label", "next"), "label", "left")
    return joined.select("node", coalesce("next", "label").alias("label"))


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace edge endpoints with their labels, dropping self-loops and duplicate edges."""
    for endpoint in ("src", "dst"):
        labelled = lookup_join(edges, labels.toDF(endpoint, "label"), endpoint, "left")
        edges = labelled.withColumn(endpoint, col("label")).drop("label")
    return links(edges)
