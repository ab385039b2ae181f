"""Non-iterative analytics on the mutual friendship graph.

Edges are always expanded from their lower-weight endpoint to avoid a quadratic blow-up for users
with thousands of friends or reviews.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    count,
    datediff,
    explode,
    expr,
    when,
    zeroifnull,
)

from dinemart.network.graph import (
    FriendGraph,
    compute_degrees,
    find_mutual_edges,
    build_directed_edges,
)
from dinemart.operators.activity import with_day
from dinemart.operators.joins import symmetrize_pairs, lookup_join, union_all
from dinemart.operators.listing import join_restaurants
from dinemart.operators.overlap import find_top_overlaps
from dinemart.sources.scratch import materialize

INFLUENCE_WINDOW_DAYS = 30


def suggest_friends(users: DataFrame, top_k: int = 3) -> DataFrame:
    """Return each user's ``top_k`` non-friends by number of common friends, requiring at least two in common."""
    graph = FriendGraph.of(users)
    edges = materialize(symmetrize_pairs(find_mutual_edges(graph.arcs), "src", "dst"))
    top_overlaps = find_top_overlaps(
        edges.toDF("item", "group"),
        top_k,
        jaccard=False,
        excluded=edges.toDF("item", "other"),
    )
    suggestions = graph.numbering.to_ids(top_overlaps, "item", "other")
    return suggestions.selectExpr(
        "item AS user_id",
        "other AS suggested_id",
        "position",
        "shared AS common_friends",
    )


def triangles(users: DataFrame) -> DataFrame:
    """Compute each user's friend count, triangle count and local clustering coefficient.

    Edges are oriented from lower to higher degree. With ``m`` edges, this bounds each adjacency
    array at ``sqrt(2m)`` entries, and every triangle is found exactly once.
    """
    graph = FriendGraph.of(users)
    edges = materialize(find_mutual_edges(graph.arcs))
    degrees = materialize(compute_degrees(edges))
    adjacency = (
        _orient_edges_by_weight(edges, degrees)
        .groupBy("light")
        .agg(collect_list("heavy").alias("above"))
    )
    adjacency = materialize(adjacency)
    triangle_nodes = (
        lookup_join(
            adjacency.withColumn("heavy", explode("above")),
            adjacency.toDF("heavy", "further"),
            "heavy",
        )
        .select(
            "light",
            "heavy",
            explode(array_intersect("above", "further")).alias("third"),
        )
        .select(explode(array("light", "heavy", "third")).alias("node"))
    )
    return (
        graph.members.join(degrees, "node", "left")
        .join(triangle_nodes.groupBy("node").count(), "node", "left")
        .select(
            "user_id",
            zeroifnull("degree").alias("friend_count"),
            zeroifnull("count").alias("triangles"),
        )
        .withColumn(
            "clustering",
            expr("try_divide(triangles, friend_count / 2 * (friend_count - 1))"),
        )
    )


def count_influenced_reviewers(
    business: DataFrame, review: DataFrame, users: DataFrame
) -> DataFrame:
    """Count each restaurant's reviewers, and those whose first review came 1 to 30 days after a friend's first."""
    dated_reviews = with_day(review).dropna(subset=["user_id", "day"])
    grouped_reviews = join_restaurants(dated_reviews, business).groupBy(
        "user_id", "business_id"
    )
    first_reviews = materialize(grouped_reviews.agg(F.min("day").alias("day")))

    edges = _orient_edges_by_weight(
        find_mutual_edges(build_directed_edges(users)),
        first_reviews.groupBy("user_id").count(),
    )
    co_reviews = lookup_join(
        edges, first_reviews.toDF("light", "business_id", "light_day"), "light"
    )
    co_reviews = lookup_join(
        co_reviews,
        first_reviews.toDF("heavy", "business_id", "heavy_day"),
        ["heavy", "business_id"],
    )
    lag_days = datediff("light_day", "heavy_day")
    influenced = co_reviews.filter(
        F.abs(lag_days).between(1, INFLUENCE_WINDOW_DAYS)
    ).select(
        "business_id",
        when(lag_days > 0, col("light")).otherwise(col("heavy")).alias("follower"),
    )
    per_restaurant = union_all([first_reviews, influenced.distinct()]).groupBy(
        "business_id"
    )
    return per_restaurant.agg(
        count("user_id").alias("reviewers"), count("follower").alias("led_reviewers")
    )


def _orient_edges_by_weight(edges: DataFrame, weights: DataFrame) -> DataFrame:
    """Orient edges from ``light`` to ``heavy``, breaking ties by id. Drop edges with an unweighted endpoint."""
    for endpoint in ("src", "dst"):
        edges = lookup_join(
            edges, weights.toDF(endpoint, f"{endpoint}_weight"), endpoint
        )
    return edges.selectExpr(
        "if(src_weight <= dst_weight, src, dst) AS light",
        "if(src_weight <= dst_weight, dst, src) AS heavy",
    )
