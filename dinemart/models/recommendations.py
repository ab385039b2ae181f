"""Restaurant recommendations based on a user's city affinity and local popularity."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    isnotnull,
    least,
    lit,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from dinemart.models import TRAINING_CUTOFF
from dinemart.operators.activity import with_day
from dinemart.operators.joins import lookup_join, union_all
from dinemart.operators.listing import restaurants
from dinemart.operators.ranking import rank_all, top_per_group
from dinemart.sources.scratch import materialize, materialize_with_count

# Pseudo-count that smooths each user's visit distribution towards the global distribution.
PRIOR_VISITS = 2

# Very active users need many candidate positions, which are split into chunks of this size to limit skew.
POSITIONS_PER_CHUNK = 1_000

_ANYWHERE = 0


def recommend(
    business: DataFrame,
    review: DataFrame,
    top_k: int = 5,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Rank the ``top_k`` most likely next restaurants for each user who reviewed one before ``cutoff``.

    The probability of a visit is the probability that the user visits the restaurant's city, times
    the restaurant's share of that city's reviewers. No user-restaurant cross join is needed: if a
    user has reviewed ``n`` restaurants in a city, their best unvisited ones are in its top
    ``n + top_k``. The same bound on the global ranking covers cities they have not visited.
    """
    cities = restaurants(business).select(
        "business_id", xxhash64(to_json(struct("state", "city"))).alias("city")
    )
    train_df = with_day(review).filter((col("day") < cutoff) & isnotnull("user_id"))
    visits, total = materialize_with_count(
        lookup_join(train_df, cities, "business_id")
        .select("user_id", "business_id", "city")
        .distinct()
    )
    area_visits = visits.withColumn("area", explode(array("city", lit(_ANYWHERE))))
    popularity = area_visits.groupBy("area", "business_id").agg(
        count("*").alias("reviewers")
    )
    ranking = materialize(rank_all(popularity, "area", "reviewers", "business_id"))

    area_totals = ranking.groupBy("area").agg(F.sum("reviewers").alias("area_visits"))
    user_area_counts = lookup_join(
        area_visits.groupBy("user_id", "area").count(), area_totals, "area"
    )
    city_affinity = when(
        col("area") != _ANYWHERE, col("count") / col("area_visits")
    ).otherwise(0)
    affinities = user_area_counts.withColumns(
        {
            "pull": city_affinity + PRIOR_VISITS / max(total, 1),
            "depth": col("count") + top_k,
        }
    )
    candidates = lookup_join(
        _explode_positions(affinities), ranking, ["area", "position"]
    )
    candidates = candidates.selectExpr(
        "user_id", "business_id", "pull * reviewers AS score"
    )
    unvisited = (
        union_all([candidates, visits])
        .groupBy("user_id", "business_id")
        .agg(F.max("score").alias("score"), count("city").alias("visits"))
        .filter("visits = 0")
    )
    recommendations = top_per_group(
        unvisited, ["user_id"], [desc("score"), "business_id"], top_k
    )
    return recommendations.select("user_id", "position", "business_id")


def _explode_positions(df: DataFrame) -> DataFrame:
    """Repeat each row for every ``position`` from 1 to its ``depth``, repartitioning by chunk to limit skew."""
    return (
        df.withColumn(
            "start", explode(sequence(lit(1), "depth", lit(POSITIONS_PER_CHUNK)))
        )
        .repartition("user_id", "area", "start")
        .withColumn(
            "position",
            explode(
                sequence(
                    "start", least(col("start") + POSITIONS_PER_CHUNK - 1, "depth")
                )
            ),
        )
    )
