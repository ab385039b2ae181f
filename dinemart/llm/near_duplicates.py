"""Cluster exact and near-duplicate documents with DartMinHash.

Each text is represented as a set of word shingles weighted by frequency. Two texts share an edge if
their weighted Jaccard similarity meets a threshold, and each connected component is a cluster.

1. Identical texts are deduplicated into one node, so exact duplicates add no cost after the first shuffle.
2. Nodes whose signatures match in an LSH band share a bucket. Buckets with the same minimum node ID
   form a *cell*, so a text is shuffled once per cell rather than once per band or candidate pair.
3. Exact similarity is computed within each cell (see :mod:`dinemart.llm.copy_links`).
4. The edges are contracted into connected components, each identified by its minimum key.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
)

from dinemart.llm.arrays import sizes_to_offsets, to_list_array
from dinemart.llm.batches import with_kernel_columns
from dinemart.llm.copy_links import find_edges_within_cells, with_blocks
from dinemart.llm.dart_minhash import compute_band_keys, compute_signatures
from dinemart.llm.frames import (
    text_digest,
    sanitize_text,
    with_findings,
    temp_column_name,
)
from dinemart.llm.shingles import SimilarityConfig, build_shingle_sets
from dinemart.network.components import label_connected_components
from dinemart.operators.joins import lookup_join
from dinemart.sources.scratch import materialize


def near_duplicate_classes(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add ``class_id`` (the minimum key in the row's duplicate cluster) and ``class_size`` (its row count).

    Identical texts always share a cluster, as do all null and empty texts. Other texts without words match
    only their exact duplicates. Duplicate rows each count. ``class_id`` is null if all the cluster's keys are.
    """
    temp_col = temp_column_name()
    clustered = with_findings(
        docs,
        text_digest(text),
        _find_duplicate_clusters(docs, config, key, text),
        temp_col,
    )
    columns = {
        "class_id": coalesce(f"{temp_col}.class_id", key),
        "class_size": coalesce(f"{temp_col}.rows", lit(1)),
    }
    return clustered.withColumns(columns).drop(temp_col)


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per duplicate cluster: the one with the smallest key, nulls last.

    Ties on the key are broken by text digest. If both are equal, an arbitrary row is kept.
    """
    temp_col = temp_column_name()
    clustered = with_findings(
        docs,
        text_digest(text),
        _find_duplicate_clusters(docs, config, key, text),
        temp_col,
    )
    canonical = clustered.filter(
        col(f"{temp_col}.leads") & col(key).eqNullSafe(col(f"{temp_col}.class_id"))
    )
    return (
        clustered.filter(isnull(temp_col))
        .union(canonical.dropDuplicates([temp_col]))
        .drop(temp_col)
    )


def _find_duplicate_clusters(
    docs: DataFrame, config: SimilarityConfig, key: str, text: str
) -> DataFrame:
    """Return ``label``, ``class_id``, ``rows`` and ``leads`` (is canonical) per ``digest`` in a multi-row cluster."""
    texts = docs.select(
        col(key).alias("key"),
        text_digest(text).alias("digest"),
        sanitize_text(text).alias("text"),
    )
    hashed = with_kernel_columns(
        texts,
        partial(_compute_lsh_keys, config),
        "shingles long, buckets array<long>",
        col("text"),
    )
    nodes = hashed.groupBy("digest", "shingles", "buckets").agg(
        F.min("key").alias("key"), count("*").alias("copies")
    )
    nodes = materialize(nodes.withColumn("node", monotonically_increasing_id()))

    members = with_findings(
        texts.select("text"), text_digest("text"), _assign_cells(nodes), "found"
    )
    members = (
        members.filter(isnotnull("found"))
        .distinct()
        .select("text", inline("found.cells"))
    )
    labels = label_connected_components(find_edges_within_cells(members, config))

    labelled = nodes.join(labels, "node", "left").filter(
        "label IS NOT NULL OR copies > 1"
    )
    labelled = materialize(
        labelled.select(
            "digest", "key", "copies", coalesce("label", "node").alias("label")
        )
    )
    canonical = F.min(struct(isnull("key"), "key", "digest")).alias("leader")
    clusters = labelled.groupBy("label").agg(canonical, F.sum("copies").alias("rows"))
    return lookup_join(labelled, clusters, "label").selectExpr(
        "digest",
        "label",
        "leader.key AS class_id",
        "rows",
        "digest = leader.digest AS leads",
    )


def _compute_lsh_keys(config: SimilarityConfig, strings: pa.Array) -> tuple:
    shingle_sets = build_shingle_sets(strings, config.shingle_words)
    keys = compute_band_keys(
        compute_signatures(shingle_sets, config.bands * config.band_rows), config.bands
    )
    n_shingles = shingle_sets.totals().astype(np.int64)
    return n_shingles, to_list_array(
        keys[n_shingles > 0].ravel(), sizes_to_offsets((n_shingles > 0) * config.bands)
    )


def _assign_cells(nodes: DataFrame) -> DataFrame:
    """Return the cell and block assignments (``cells``, at most one per band) of each ``digest`` sharing a bucket."""
    buckets = nodes.select("node", explode("buckets").alias("bucket"))
    bucket_bounds = buckets.groupBy("bucket").agg(
        F.min("node").alias("cell"), F.max("node").alias("last")
    )
    members = (
        lookup_join(buckets, bucket_bounds.filter("cell < last"), "bucket")
        .select("cell", "node")
        .distinct()
    )
    members = materialize(members)
    # Merge overlapping cells: a cell's minimum node often belongs to another cell with mostly the same nodes.
    cell_mapping = members.groupBy("node").agg(F.min("cell")).toDF("cell", "merged")
    members = (
        lookup_join(members, cell_mapping, "cell")
        .selectExpr("merged AS cell", "node")
        .distinct()
    )
    members = with_blocks(
        materialize(members.join(nodes.select("node", "digest", "shingles"), "node"))
    )
    assignment = struct("cell", "node", "shingles", "blocks", "envoy")
    return members.groupBy("digest").agg(collect_list(assignment).alias("cells"))
