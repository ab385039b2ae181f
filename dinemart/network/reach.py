"""Iterative graph algorithms applied to the friend graph."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, zeroifnull

from dinemart.network.communities import detect_communities
from dinemart.network.components import label_connected_components
from dinemart.network.distance import find_nearest_sources
from dinemart.network.graph import FriendGraph, links
from dinemart.network.pagerank import pagerank

_ELITE_YEAR_PATTERN = r"(?:^|,) *+\d++ *+(?:,|\z)"


def find_user_components(users: DataFrame) -> DataFrame:
    """Return each user with their connected component, identified by its smallest user id, and its size."""
    graph = FriendGraph.of(users)
    return graph.name_groups(label_connected_components(links(graph.arcs)), "component")


def find_user_communities(users: DataFrame) -> DataFrame:
    """Return each user with their degree and their community, identified by its smallest user id."""
    graph = FriendGraph.of(users)
    communities = graph.name_groups(detect_communities(links(graph.arcs)), "community")
    return communities.select(
        "user_id", zeroifnull("degree").alias("links"), "community"
    )


def compute_user_influence(users: DataFrame) -> DataFrame:
    """Return each user's in-degree (``listed_by``) and PageRank score."""
    graph = FriendGraph.of(users)
    ranked = graph.members.join(pagerank(graph.members, graph.arcs), "node")
    return ranked.select("user_id", col("in_degree").alias("listed_by"), "score")


def distance_to_elite(users: DataFrame) -> DataFrame:
    """Return each user's nearest current or former elite user and the hop count, or nulls if none is reachable."""
    graph = FriendGraph.of(users)
    elite_nodes = graph.members.join(
        users.filter(col("elite").rlike(_ELITE_YEAR_PATTERN)), "user_id", "semi"
    )
    distances = find_nearest_sources(links(graph.arcs), elite_nodes).withColumnRenamed(
        "source", "nearest_elite"
    )
    return graph.numbering.to_ids(
        graph.members.join(distances, "node", "left"), "nearest_elite"
    ).drop("node")
