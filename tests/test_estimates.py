"""Tests comparing sketch estimates with exact results, on inputs large enough to force approximation."""

from collections import Counter

import numpy as np
from pyspark.sql.functions import col

from dinemart.reports.estimates import (
    QUANTILES,
    estimate_checkin_quantiles,
    estimate_most_reviewed,
    estimate_reviewers_by_place,
)
from tests.support import assert_rows, make_df


def test_distinct_reviewer_estimates_are_within_tolerance_at_every_rollup_level(spark):
    locations = [
        ("a", "XA", "Alder"),
        ("b", "XA", None),
        ("c", None, None),
        ("d", "XB", "Alder"),
    ]
    business = [
        dict(zip(("business_id", "state", "city"), location), categories="Restaurants")
        for location in locations
    ]
    review = spark.range(200_000).selectExpr(
        "CASE WHEN id < 3 THEN 'c' WHEN id < 90000 THEN 'a' WHEN id < 150000 THEN 'b' ELSE 'other' END AS business_id",
        "if(id = 0, NULL, string(id % 100000)) AS user_id",
    )
    exact_counts = {
        ("city", "XA", "Alder"): (89_997, 89_997),
        ("city", "XA", None): (60_000, 60_000),
        ("city", None, None): (2, 2),
        ("state", "XA", None): (149_997, 100_000),
        ("state", None, None): (2, 2),
        ("total", None, None): (149_999, 100_000),
    }
    actual = {
        row[:3]: row[3:]
        for row in estimate_reviewers_by_place(
            make_df(spark, "business", business), review
        ).collect()
    }
    assert actual.keys() == exact_counts.keys()
    for group_key, (row_count, reviewer_count) in exact_counts.items():
        assert (
            actual[group_key][0] == row_count
            and abs(actual[group_key][1] - reviewer_count) <= 0.05 * reviewer_count
        )


def test_quantile_rank_error_is_within_tolerance(spark):
    ids_df = spark.range(0, 120_000, numPartitions=6).withColumn(
        "business_id", col("id").cast("string")
    )
    business = ids_df.selectExpr(
        "business_id", "'Restaurants' AS categories", "if(id < 3, NULL, 'XA') AS state"
    )
    checkin = ids_df.filter("id > 1").selectExpr(
        "business_id", "repeat(',', id % 997) AS date"
    )
    checkin_counts = np.sort([i % 997 + 1 for i in range(3, 120_000)])

    actual = {
        row.state: row
        for row in estimate_checkin_quantiles(business, checkin).collect()
    }
    assert actual[None][1:] == (3, 0, 3, 3) and actual["XA"].restaurants == len(
        checkin_counts
    )
    for name, quantile in QUANTILES.items():
        low, high = (
            checkin_counts[int((quantile + error) * len(checkin_counts))]
            for error in (-0.001, 0.001)
        )
        assert low <= actual["XA"][name] <= high


def test_most_reviewed_detects_heavy_hitters_in_long_tailed_data(spark):
    frequencies = {"hot": 0.33, "just heavy": 0.002, "just light": 0.00099, None: 0.1}
    total = 300_000
    keys = [
        key
        for key, frequency in frequencies.items()
        for _ in range(int(frequency * total))
    ]
    keys += [
        f"rare {i % 60_000}"
        for i in range(total - sum(key is not None for key in keys))
    ]
    np.random.default_rng(0).shuffle(keys)

    actual = estimate_most_reviewed(
        make_df(spark, "business_id string", zip(keys)).repartition(5)
    )
    assert_rows(
        actual.select("business_id", "total_rows"),
        [("hot", total), ("just heavy", total)],
    )
    assert all(
        abs(row.review_rows - Counter(keys)[row.business_id]) <= 0.001 * total
        for row in actual.collect()
    )
