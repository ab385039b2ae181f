"""Edge tables built from friend lists, each with the columns ``src`` and ``dst``.

A *directed edge* (arc) points from a user to an entry in their friend list. An *undirected edge* is
stored once, with the smaller endpoint as ``src``. *Links* are undirected edges where either user
lists the other, and *mutual edges* are those where both do.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, greatest, least

from dinemart.functions.lists import entries
from dinemart.operators.joins import lookup_join
from dinemart.operators.numbering import Numbering


def build_directed_edges(users: DataFrame) -> DataFrame:
    """Return one directed edge per distinct friend list entry, without checking that the entry is a known user."""
    return users.select(
        col("user_id").alias("src"), explode(entries("friends")).alias("dst")
    )


def links(directed_edges: DataFrame) -> DataFrame:
    """Convert directed edges to distinct undirected edges, dropping self-loops."""
    return (
        directed_edges.filter("src <> dst").select(_canonical_edge_columns()).distinct()
    )


def find_mutual_edges(directed_edges: DataFrame) -> DataFrame:
    """Return the undirected edges that occur in both directions. The input must be deduplicated.

    Both endpoints have a friend list, so both are known users.
    """
    return (
        directed_edges.groupBy(_canonical_edge_columns())
        .count()
        .filter("count = 2")
        .drop("count")
    )


def compute_degrees(edges: DataFrame) -> DataFrame:
    """Return the ``degree`` of each ``node`` in an undirected edge table."""
    return (
        edges.select(explode(array("src", "dst")).alias("node"))
        .groupBy("node")
        .count()
        .toDF("node", "degree")
    )


@dataclass(frozen=True)
class FriendGraph:
    """Directed friend graph with numeric node ids.

    Attributes:
        numbering: Mapping between user ids and node ids.
        arcs: Distinct directed edges from each user to the other known users in their friend list.
    """

    numbering: Numbering
    arcs: DataFrame

    @classmethod
    def of(cls, users: DataFrame) -> "FriendGraph":
        """Build the graph from a user dump."""
        numbering = Numbering.of(users, "user_id")
        edges = numbering.to_numbers(
            build_directed_edges(numbering.to_numbers(users, "user_id")), "dst"
        )
        return cls(numbering, edges.filter("src <> dst"))

    @property
    def members(self) -> DataFrame:
        """The mapping from each ``user_id`` to its ``node``."""
        return self.numbering.table.toDF("user_id", "node")

    def name_groups(self, labels: DataFrame, output_column: str) -> DataFrame:
        """Return each user with their group, identified by its smallest user id, and the group size as ``members``.

        Each ``label`` in ``labels`` must be the id of a connected node. Unlabelled nodes form singleton groups.
        """
        labelled = self.members.join(labels, "node", "left").withColumn(
            "label", coalesce("label", "node")
        )
        groups = labelled.groupBy("label").agg(
            F.min("user_id").alias(output_column), count("*").alias("members")
        )
        return lookup_join(labelled, groups, "label").drop("node", "label")


def _canonical_edge_columns() -> list[Column]:
    return [least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")]
