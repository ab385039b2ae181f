"""Models of restaurant offerings: frequent itemsets, clustering, and regression of check-ins on services."""

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    avg,
    col,
    concat,
    count,
    lit,
    log1p,
    size,
    sort_array,
    when,
)

from dinemart.functions.lists import labels
from dinemart.operators.activity import checkin_counts, with_totals
from dinemart.operators.listing import (
    service_flags_by_value,
    restaurants,
    with_ambience_flags,
    with_service_flags,
)
from dinemart.schemas import AMBIENCES, SERVICES
from dinemart.sources.scratch import materialize_with_count


def find_frequent_itemsets(business: DataFrame, min_percent: int = 5) -> DataFrame:
    """Find all itemsets of categories and offered services shared by at least ``min_percent`` of restaurants."""
    services = array(
        *(
            when(is_offered, name)
            for name, is_offered in service_flags_by_value(business).items()
        )
    )
    items = concat(labels("categories"), array_compact(services))
    baskets, total = materialize_with_count(
        restaurants(business).select(items.alias("items"))
    )
    # Subtract 0.5 from the minimum count so that floating-point rounding cannot shift the threshold.
    min_count = -(-total * min_percent // 100)
    min_support = (min_count - 0.5) / total if total else 1.0
    return (
        FPGrowth(
            minSupport=min_support,
            numPartitions=business.sparkSession.sparkContext.defaultParallelism,
        )
        .fit(baskets)
        .freqItemsets.select(
            array_join(sort_array("items"), ",").alias("items"),
            size("items").alias("size"),
            col("freq").alias("restaurants"),
        )
    )


def cluster_restaurants(
    business: DataFrame, num_clusters: int = 6, seed: int = 0
) -> DataFrame:
    """Assign each restaurant a k-means ``segment`` based on its offered services and ambience.

    The 17 flags allow at most 131,072 distinct points. The model is fitted on these, weighted by
    restaurant count, so the cost per iteration is bounded regardless of the number of restaurants.
    """
    feature_cols = [*SERVICES, *AMBIENCES]
    features_df = with_ambience_flags(
        with_service_flags(restaurants(business), by_value=True)
    )
    points, num_points = materialize_with_count(
        features_df.groupBy(feature_cols).count().orderBy(feature_cols)
    )
    if num_points < 2:
        return features_df.select("business_id", lit(0).alias("segment"))
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
    k_means = KMeans(
        k=min(num_clusters, num_points),
        weightCol="count",
        predictionCol="segment",
        seed=seed,
    )
    model = k_means.fit(assembler.transform(points))
    return model.transform(assembler.transform(features_df)).select(
        "business_id", "segment"
    )


def fit_service_effects(business: DataFrame, checkin: DataFrame) -> DataFrame:
    """Fit a least-squares regression of ``ln(1 + check-ins)`` on an intercept and the offered services.

    Restaurants that offer the same services differ only in their response, so the exact fit needs
    only the count and mean response of each service combination (at most 256).
    """
    features_df = with_totals(
        with_service_flags(restaurants(business), by_value=True),
        checkin_counts(checkin),
    )
    combinations = (
        features_df.groupBy(*SERVICES).agg(count("*"), avg(log1p("nbchekin"))).collect()
    )

    table = np.array([(1, *row) for row in combinations], dtype=float).reshape(
        -1, len(SERVICES) + 3
    )
    design = table[:, :-2]
    sizes = table[:, -2]
    response = table[:, -1]
    coefficients = np.linalg.lstsq(
        design * np.sqrt(sizes)[:, None], response * np.sqrt(sizes)
    )[0]
    restaurant_counts = (sizes @ design).astype("int64")
    summary = {
        "term": ["intercept", *SERVICES],
        "coefficient": coefficients,
        "restaurants": restaurant_counts,
    }
    return business.sparkSession.createDataFrame(pa.table(summary))
