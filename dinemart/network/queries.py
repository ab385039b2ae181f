"""Friend network queries that run against a snapshot."""

from pyspark.sql import DataFrame, SparkSession

from dinemart.network import circles, reach
from dinemart.sources.snapshot import read_table, read_tables


def friend_suggestions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Suggest up to three new friends for each user, ranked by the number of mutual friends in common."""
    return circles.suggest_friends(read_table(spark, sf_dir, "users"))


def friend_triangles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each user's local clustering in the mutual friend graph."""
    return circles.triangles(read_table(spark, sf_dir, "users"))


def friend_led_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each restaurant's reviewers who reviewed it within 30 days after a friend did."""
    return circles.count_influenced_reviewers(
        *read_tables(spark, sf_dir, "business", "review", "users")
    )


def friend_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the weakly connected components of the friend graph."""
    return reach.find_user_components(read_table(spark, sf_dir, "users"))


def friend_communities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Partition the friend graph into densely connected communities."""
    return reach.find_user_communities(read_table(spark, sf_dir, "users"))


def friend_influence_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each user's PageRank in the directed friend graph, to within 1%."""
    return reach.compute_user_influence(read_table(spark, sf_dir, "users"))


def elite_distance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the number of hops from each user to the nearest elite user."""
    return reach.distance_to_elite(read_table(spark, sf_dir, "users"))
