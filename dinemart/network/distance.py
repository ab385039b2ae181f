"""Distance to the nearest source, computed by multi-source breadth-first search (BFS)."""

from itertools import count
from posixpath import join

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, every, isnotnull, zeroifnull

from dinemart.operators.joins import symmetrize_pairs, lookup_join, union_all
from dinemart.sources.scratch import (
    materialize_with_count,
    new_scratch_path,
    release,
    write_with_metric,
)


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with the ``hops`` to its nearest ``source``. Ties go to the smallest source.

    Each iteration expands only the current frontier. Edges are undirected, so any visited neighbour
    is in one of the last two BFS layers and older layers do not need to be checked.

    Once most materialized edges have been traversed, the remainder is materialized again. These rewrites
    together cost less than the initial write, and let the many small final iterations read very little data.
    """
    spark = edges.sparkSession
    directed_edges, edge_count = materialize_with_count(
        symmetrize_pairs(edges, "src", "dst")
    )
    layers_path = new_scratch_path(spark, "layers")
    traversed_count = 0
    reached = sources.selectExpr(
        "node", "node AS source", "0L AS offers", "true AS new"
    )
    reader = spark.read.schema(reached.schema)

    def read_layer(hops: int) -> DataFrame:
        return (
            reader.parquet(join(layers_path, f"hops={hops}"))
            .filter("new")
            .select("node", "source")
        )

    for hops in count():
        metrics = array(count_if("new"), zeroifnull(F.sum("offers")))
        new_node_count, message_count = write_with_metric(
            reached, join(layers_path, f"hops={hops}"), metrics
        )
        if not new_node_count:
            release(directed_edges)
            return (
                reader.parquet(layers_path)
                .filter("new")
                .select("node", "hops", "source")
            )
        traversed_count += message_count
        if 8 * traversed_count > 7 * edge_count:
            expanded = (
                reader.parquet(layers_path)
                .filter(col("new") & (col("hops") < hops))
                .selectExpr("node AS src")
            )
            previous_edges = directed_edges
            traversed_count = 0
            directed_edges, edge_count = materialize_with_count(
                lookup_join(previous_edges, expanded, "src", "anti")
            )
            release(previous_edges)

        frontier = read_layer(hops)
        messages = lookup_join(
            directed_edges, frontier.toDF("src", "source"), "src"
        ).selectExpr("dst AS node", "source")
        visited = [
            frontier.select("node"),
            *([read_layer(hops - 1).select("node")] if hops else []),
        ]
        reached = (
            union_all([messages, *visited])
            .groupBy("node")
            .agg(
                F.min("source").alias("source"),
                F.count("source").alias("offers"),
                every(isnotnull("source")).alias("new"),
            )
        )
