"""Exact linking of similar texts within candidate buckets (*cells*), using tasks of bounded size.

Each task compares its texts and emits a few edges per text rather than all pairs. Nearly every cell
fits in one task. Oversized cells are processed in three steps, each reducing the work for the next:

1. Split the cell into blocks and replicate a few sampled texts (``envoy``) to every block. This links
   a near-duplicate cluster of any size in linear time. The largest such cluster is the cell's ``core``.
2. Count the shingles that are exclusive to one text in the cell. They bound that text's overlap with
   any other, and hence the maximum size of a similar text: its ``reach``. A text is an *outlier* if its
   reach is below its own size. Two outliers are never similar, which prunes, again in linear time,
   large groups of texts that share only a template.
3. Compare the remaining candidates block by block: non-outliers outside the core against all
   non-outliers, and outliers against the non-outliers that are small enough.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from dinemart.llm.arrays import to_list_array
from dinemart.llm.shingles import (
    SimilarityConfig,
    connected_components,
    expand_occurrences,
    build_shingle_sets,
    build_similarity_matrix,
)
from dinemart.network.graph import links
from dinemart.operators.joins import lookup_join, hash_salt, union_all
from dinemart.sources.scratch import materialize, materialize_with_metric

# Approximate limits on the shingles and texts per block. A task processes one or two blocks.
SHINGLES_PER_BLOCK = 1 << 18
BLOCK_TEXTS = 1 << 8
ENVOYS = 16

_MULTIPLE_OWNERS = -1


def with_blocks(members: DataFrame) -> DataFrame:
    """Add the block count ``blocks`` and replication flag ``envoy`` to rows of ``cell``, ``node`` and ``shingles``."""
    cell_sizes = members.groupBy("cell").agg(
        count("*").alias("texts"), _block_count(lit(True)).alias("blocks")
    )
    is_replicated = (col("blocks") > 1) & (
        pmod(xxhash64("node", "cell"), col("texts")) < ENVOYS
    )
    return (
        lookup_join(members, cell_sizes, "cell")
        .withColumn("envoy", is_replicated)
        .drop("texts")
    )


def find_edges_within_cells(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return edges spanning each cluster of similar texts, given the output of :func:`with_blocks` plus ``text``."""
    members, max_blocks = materialize_with_metric(members, F.max("blocks"))
    assigned_blocks = when(col("envoy"), _index_sequence("blocks")).otherwise(
        array(hash_salt("node", "blocks"))
    )
    edges = _compare(members.withColumn("task", explode(assigned_blocks)), config)
    if (max_blocks or 0) > 1:
        edges = materialize(edges)
        oversized_cells = members.filter("blocks > 1")
        plan = _plan_remaining_comparisons(
            materialize(_with_core_and_reach(oversized_cells, edges, config))
        )
        tasks = oversized_cells.join(plan, ["cell", "node"]).withColumn(
            "other", explode(_index_sequence("others"))
        )
        # Task ids count up from 0 for comparisons of kind 0, and down from -1 for kind 1.
        pair_index = expr("if(seeks, block * sought + other, other * sought + block)")
        task_id = when(col("kind") == 0, pair_index).otherwise(-1 - pair_index)
        edges = edges.union(_compare(tasks.withColumn("task", task_id), config))
    return links(edges.selectExpr("node AS src", "head AS dst"))


def _compare(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Link each ``node`` to a representative (``head``) of its component in a task, or up to three replicated ones."""

    def link_components(table: pa.Table) -> pa.Table:
        table = table.sort_by([("envoy", "descending"), ("node", "ascending")])
        nodes = table["node"].to_numpy()
        is_replicated = table["envoy"].to_numpy()
        shingle_sets = build_shingle_sets(
            table["text"].combine_chunks(), config.shingle_words
        )
        sources = [nodes[:0]]
        representatives = [nodes[:0]]
        for component in connected_components(
            build_similarity_matrix(shingle_sets, config.threshold)
        ):
            for representative in component[
                : np.clip(is_replicated[component].sum(), 1, 3)
            ]:
                sources.append(nodes[component])
                representatives.append(np.full(len(component), nodes[representative]))
        return _build_cell_table(
            table, node=np.concatenate(sources), head=np.concatenate(representatives)
        )

    tasks = _group_round_robin(
        members.select("cell", "task", "node", "envoy", "text"), "task"
    )
    return tasks.applyInArrow(link_components, "cell long, node long, head long")


def _group_round_robin(rows: DataFrame, number: str) -> GroupedData:
    """Group by ``cell`` and the index column ``number``, assigning consecutive indices to consecutive partitions.

    Hash partitioning would give some partitions several full blocks and most of them none. Partitions
    should not be coalesced by byte size either, since near-duplicates compress to almost nothing.
    """
    conf = rows.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    num_partitions = int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))
    partition_id = pmod(
        F.hash("cell") + col(number).cast("long"), lit(num_partitions)
    ).cast("int")
    return (
        rows.withColumn("turn", partition_id)
        .repartitionById(num_partitions, "turn")
        .groupBy("turn", "cell", number)
    )


def _with_core_and_reach(
    members: DataFrame, edges: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return each member's ``shingles``, ``reach`` and ``core`` (whether it links to the cell's most linked head)."""
    head_degrees = edges.groupBy("cell", "head").count()
    core_heads = head_degrees.groupBy("cell").agg(
        F.max(struct("count", "head"))["head"].alias("head")
    )
    core_edges = lookup_join(edges, core_heads, ["cell", "head"], "semi")
    stats = union_all(
        [
            members.select("cell", "node", "shingles"),
            core_edges,
            _count_exclusive_shingles(members, config),
        ]
    )
    # At threshold t, similar texts share at least t / (1 + t) of their combined size. The 0.5 absorbs rounding error.
    size = F.max("shingles")
    max_match_size = (
        (size - zeroifnull(F.sum("private"))) * (1 + 1 / config.threshold) - size + 0.5
    )
    stats = stats.groupBy("cell", "node").agg(
        size.alias("shingles"),
        max_match_size.alias("reach"),
        F.max("head").alias("head"),
    )
    return (
        stats.filter(isnotnull("shingles"))
        .withColumn("core", isnotnull("head"))
        .drop("head")
    )


def _count_exclusive_shingles(
    members: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return partial counts of the shingle occurrences that are exclusive to each ``node`` within its cell.

    Each block partitions its distinct occurrences, tagged with their sole owner if they have one, into
    as many shards as the cell has blocks. Shingles common to all duplicates are thus shuffled once per block.
    """

    def shard_shingles(block: pa.Table) -> pa.Table:
        owners, keys = expand_occurrences(
            build_shingle_sets(block["text"].combine_chunks(), config.shingle_words)
        )
        keys, first_idx, owner_counts = np.unique(
            keys, return_index=True, return_counts=True
        )
        nodes = np.where(
            owner_counts == 1,
            block["node"].to_numpy()[owners[first_idx]],
            _MULTIPLE_OWNERS,
        )
        shards, starts = np.unique(
            (keys // (2**64 // block["blocks"][0].as_py())).view(np.int64),
            return_index=True,
        )
        offsets = np.append(starts, len(keys))
        return _build_cell_table(
            block,
            shard=shards,
            keys=to_list_array(keys.view(np.int64), offsets),
            nodes=to_list_array(nodes, offsets),
        )

    def count_exclusive(shard: pa.Table) -> pa.Table:
        keys, nodes = (
            shard[column].combine_chunks().flatten().to_numpy()
            for column in ("keys", "nodes")
        )
        _, first_idx, block_counts = np.unique(
            keys, return_index=True, return_counts=True
        )
        owners, counts = np.unique(
            nodes[first_idx[block_counts == 1]], return_counts=True
        )
        return _build_cell_table(shard, node=owners, private=counts)

    blocks = members.select(
        "cell", hash_salt("node", "blocks").alias("block"), "blocks", "node", "text"
    )
    schema = "cell long, shard long, keys array<long>, nodes array<long>"
    sharded = _group_round_robin(blocks, "block").applyInArrow(shard_shingles, schema)
    return _group_round_robin(sharded, "shard").applyInArrow(
        count_exclusive, "cell long, node long, private long"
    )


def _plan_remaining_comparisons(members: DataFrame) -> DataFrame:
    """Return one row for each side (query or candidate) that a member is on in each comparison ``kind``.

    ``seeks`` marks the query side, ``block`` is the member's block on its side, ``others`` is the
    number of blocks on the opposite side, and ``sought`` is the number of candidate blocks.
    """
    size = col("shingles")
    max_match_size = col("reach")
    is_outlier = max_match_size < size

    def size_bounds(condition: Column) -> Column:
        return struct(
            F.min(when(condition, size)).alias("size"),
            F.max(when(condition, max_match_size)).alias("reach"),
        )

    def may_match(bounds_col: str) -> Column:
        return (col(f"{bounds_col}.size") <= max_match_size) & (
            size <= col(f"{bounds_col}.reach")
        )

    cell_bounds = members.groupBy("cell").agg(
        size_bounds(is_outlier).alias("remotes"), size_bounds(~is_outlier).alias("rest")
    )
    # The query and candidate conditions for kind 0, followed by those for kind 1.
    sides = array(
        ~is_outlier & ~col("core"),
        ~is_outlier,
        is_outlier & may_match("rest"),
        ~is_outlier & may_match("remotes"),
    )
    plan = (
        lookup_join(members, cell_bounds, "cell")
        .select("*", posexplode(sides).alias("side", "taken"))
        .filter("taken")
    )
    plan = materialize(
        plan.selectExpr(
            "cell", "node", "shingles", "side DIV 2 AS kind", "side % 2 = 0 AS seeks"
        )
    )

    is_query = col("seeks")
    block_counts = plan.groupBy("cell", "kind").agg(
        _block_count(is_query).alias("seekers"), _block_count(~is_query).alias("sought")
    )
    plan = lookup_join(
        plan, block_counts.filter("seekers > 0 AND sought > 0"), ["cell", "kind"]
    )
    plan = plan.selectExpr(
        "*", "if(seeks, seekers, sought) AS own", "if(seeks, sought, seekers) AS others"
    )
    return plan.select(
        "cell",
        "node",
        "kind",
        "seeks",
        hash_salt("node", "own").alias("block"),
        "others",
        "sought",
    )


def _block_count(condition: Column) -> Column:
    """Return the number of blocks needed for the members of a cell that satisfy ``condition``."""
    block_fraction = least(
        lit(1.0), greatest(col("shingles") / SHINGLES_PER_BLOCK, lit(1 / BLOCK_TEXTS))
    )
    return ceil(F.sum(when(condition, block_fraction).otherwise(0)))


def _index_sequence(count_col: str) -> Column:
    return sequence(lit(0), col(count_col) - 1)


def _build_cell_table(group: pa.Table, **columns: np.ndarray | pa.Array) -> pa.Table:
    table = pa.table(columns)
    return table.add_column(0, "cell", pa.repeat(group["cell"][0], len(table)))
