"""Compare operators that avoid all-pairs work with brute force. Low thresholds force their complex code paths."""

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import combinations, groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, explode, lit

from dinemart.operators import overlap
from dinemart.operators.bursts import (
    find_bursts,
    split_runs_by_week,
    aggregate_time_slots,
)
from dinemart.operators.edit_distance import (
    LARGE_BLOCK_THRESHOLD,
    split_large_buckets,
    find_similar_name_pairs,
)
from dinemart.operators.joins import update_by_key, lookup_join, null_safe_anti_join
from dinemart.operators.numbering import assign_sequential_ids
from dinemart.operators.overlap import find_top_overlaps
from dinemart.operators.proximity import EARTH_RADIUS_METRES, count_neighbours_within
from tests.support import assert_rows, make_df, physical_plan, session_config


@pytest.mark.parametrize(
    "how, nulls_match, expected",
    [
        ("inner", False, [("a", 1, "x")]),
        ("inner", True, [("a", 1, "x"), (None, 3, "y")]),
        ("left", False, [("a", 1, "x"), ("b", 2, None), (None, 3, None)]),
        ("semi", False, [("a", 1)]),
        ("anti", False, [("b", 2), (None, 3)]),
    ],
)
def test_lookup_join_is_null_safe_only_when_requested(
    spark, how, nulls_match, expected
):
    df = make_df(spark, "key string, n int", [("a", 1), ("b", 2), (None, 3)])
    lookup_df = make_df(spark, "key string, label string", [("a", "x"), (None, "y")])
    assert_rows(
        lookup_join(df, lookup_df, "key", how, nulls_match=nulls_match), expected
    )


def test_lookup_join_splits_skewed_key_between_aggregations_on_join_key(spark):
    df = spark.range(0, 300_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key", "rand(0) AS x"
    )
    lookup_df = spark.range(2_000).groupBy((col("id") % 1000).alias("key")).count()
    config = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
    }
    with session_config(spark, config):
        joined_df = (
            lookup_join(df, lookup_df, "key")
            .groupBy("key")
            .agg(F.sum(col("x") * col("count")))
        )
        assert len(joined_df.collect()) == 1000
        assert "skew=true" in physical_plan(joined_df)


def test_lookup_join_does_not_broadcast_skewed_side_despite_small_size_estimate(spark):
    df = spark.range(10).select(explode(array_repeat("id", 1000)).alias("key"))
    lookup_df = spark.range(10**8).selectExpr("id AS key", "-id AS value")
    assert "Broadcast" in physical_plan(df.join(lookup_df, "key"))
    assert "Broadcast" not in physical_plan(lookup_join(df, lookup_df, "key"))


def test_update_by_key_preserves_unmatched_rows(spark):
    df = make_df(
        spark,
        "key string, a int, b int",
        [("x", 1, 1), ("x", 2, 2), ("y", 3, 3), (None, 4, 4)],
    )
    updates_df = make_df(
        spark,
        "key string, a int, b int",
        [("x", 9, None), ("z", 9, 9), (None, 9, 9), (None, 8, 8)],
    )
    assert_rows(
        update_by_key(df, updates_df, "key"),
        [("x", 9, 1), ("x", 9, 2), ("y", 3, 3), (None, 4, 4)],
    )


def test_null_safe_anti_join_treats_nulls_as_equal(spark):
    df = make_df(spark, "a int, b string", [(1, None), (1, "x"), (None, None)])
    existing_df = make_df(spark, "a int, b string", [(1, None), (1, "X"), (None, None)])
    assert_rows(null_safe_anti_join(df, existing_df), [(1, "x")])


def test_sequential_ids_are_contiguous_despite_empty_partitions(spark):
    result_df, count = assign_sequential_ids(
        spark.range(0, 100, numPartitions=10).filter("id % 7 = 0 AND id > 30"), "number"
    )
    assert count == 10
    assert_rows(result_df.select("number"), [(number,) for number in range(10)])


def edits(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


@pytest.mark.parametrize("crowded_block", [1, 1000])
def test_similar_names_match_brute_force(spark, crowded_block):
    rng = random.Random(1)
    names = ["".join(rng.choices("ab🍕", k=rng.randint(1, 7))) for _ in range(150)] + [
        "ab"
    ] * 20
    names += [f"{'long name ' * 8}{suffix}" for suffix in ("", "a", "ab", "abc", "xbc")]
    rows = [(row_id, rng.choice("xxy"), name) for row_id, name in enumerate(names)] + [
        (999, "alone", "ab")
    ]
    pairs = [
        (a[0], b[0], edits(a[2], b[2]))
        for a, b in combinations(rows, 2)
        if a[1] == b[1]
    ]
    result_df = find_similar_name_pairs(
        make_df(spark, "id int, block string, name string", rows),
        crowded_block,
        slice_size=4,
    )
    assert_rows(result_df, [pair for pair in pairs if pair[2] <= 2])


def test_long_names_in_large_block_have_bounded_bucket_count_and_size(spark):
    rng = random.Random(5)

    def make_string(length: int) -> str:
        return "".join(rng.choices("abcdefgh", k=length))

    base = make_string(1_000)
    prefix = make_string(600)
    suffix = make_string(380)
    names = [
        base,
        base[1:500] + "x" + base[500:],
        base[:333] + "x" + base[334:],
        *(make_string(30) for _ in range(100)),
    ]
    names += [prefix + make_string(20) + suffix for _ in range(200)]
    names.append(names[-1][:610] + names[-1][612:])
    df = make_df(spark, "id int, name string", enumerate(names)).withColumn(
        "block", lit("mall")
    )
    assert_rows(find_similar_name_pairs(df), [(0, 1, 2), (0, 2, 1), (302, 303, 2)])

    buckets = split_large_buckets(
        df.selectExpr("0L AS bucket", "block", "name", "1 AS slices"),
        LARGE_BLOCK_THRESHOLD,
    )
    assert buckets.groupBy("name").count().agg(F.max("count")).first()[0] <= 50
    assert (
        buckets.groupBy("bucket").count().agg(F.max("count")).first()[0]
        <= LARGE_BLOCK_THRESHOLD
    )


def haversine_distance_metres(point1: tuple, point2: tuple) -> float:
    lat1, lon1, lat2, lon2 = map(math.radians, (*point1, *point2))
    haversine = (
        math.sin((lat2 - lat1) / 2) ** 2
        + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    )
    return 2 * EARTH_RADIUS_METRES * math.asin(math.sqrt(haversine))


@pytest.mark.parametrize("leaf_size", [4, 1000])
def test_neighbours_match_brute_force_including_pole_and_antimeridian(spark, leaf_size):
    rng = random.Random(2)
    points = [(rng.gauss(45, 0.004), rng.gauss(7, 0.004)) for _ in range(250)]
    points += [(rng.gauss(45, 0.0001), rng.gauss(7, 0.0001)) for _ in range(80)]
    points += [
        (rng.gauss(-10, 0.003), (rng.gauss(180, 0.003) + 180) % 360 - 180)
        for _ in range(60)
    ]
    points += [(90 - rng.uniform(0, 0.006), rng.uniform(-180, 180)) for _ in range(40)]
    points += [points[0]] * 30 + [
        (90.0, 0.0),
        (90.0, 77.0),
        (5.0, 180.0),
        (5.0, -180.0),
        (0.0, 0.0),
    ]
    expected = []
    for i, point in enumerate(points):
        distances = [
            haversine_distance_metres(point, other)
            for j, other in enumerate(points)
            if j != i
        ]
        within_radius = [distance for distance in distances if distance <= 500]
        expected.append((i, len(within_radius), min(within_radius, default=None)))
    df = make_df(
        spark,
        "id int, latitude double, longitude double",
        [(n, *point) for n, point in enumerate(points)],
    )
    assert_rows(count_neighbours_within(df, "id", 500, leaf_size), expected)


@pytest.mark.parametrize(
    "hub_size, most_aside",
    [(5, 6), (40, 6), (40, overlap.MOST_HUBS_SET_ASIDE), (1000, 6)],
)
@pytest.mark.parametrize("jaccard", [True, False])
def test_top_overlaps_match_brute_force_across_hub_thresholds(
    spark, monkeypatch, jaccard, hub_size, most_aside
):
    monkeypatch.setattr(overlap, "MOST_HUBS_SET_ASIDE", most_aside)
    rng = random.Random(3)
    item_groups = defaultdict(set)
    for group, size in enumerate(
        [110, 90, 70, 60, 50, 45, 45, 45, 45] + [rng.randint(1, 9) for _ in range(80)]
    ):
        for item in rng.sample(range(120), size):
            item_groups[item].add(group)
    # Add two clusters. Items in a cluster share the same hubs and differ only in a few small groups.
    for item in range(-100, 0):
        item_groups[item] = set(range(item % 2, 8 + item % 2)) | set(
            rng.sample(range(80, 200), rng.randint(0, 2))
        )
    # Most pairs with item 119 are excluded, so the first few members of its hubs do not yield enough candidates.
    exclusions = (
        set()
        if jaccard
        else {(119, other) for other in range(-100, 100)}
        | {(n, n + 1) for n in range(118)}
    )
    exclusions |= {(other, item) for item, other in exclusions}

    expected = []
    for item, groups in item_groups.items():
        candidates = [
            (
                -len(groups & other_groups)
                / (len(groups | other_groups) if jaccard else 1),
                other,
                len(groups & other_groups),
            )
            for other, other_groups in item_groups.items()
            if other != item
            and len(groups & other_groups) >= 2
            and (item, other) not in exclusions
        ]
        for rank, (neg_score, other, shared_count) in enumerate(
            sorted(candidates)[:3], 1
        ):
            expected.append((item, other, rank, shared_count, -neg_score))

    members = make_df(
        spark,
        "item int, group int",
        [(item, group) for item in item_groups for group in item_groups[item]],
    )
    excluded_df = (
        make_df(spark, "item int, other int", exclusions) if exclusions else None
    )
    result_df = find_top_overlaps(
        members, 3, jaccard=jaccard, excluded=excluded_df, hub_size=hub_size
    )
    assert_rows(
        result_df.select(
            "item", "other", "position", "shared", col("score").cast("double")
        ),
        expected,
    )


def test_top_overlaps_scale_subquadratically_with_twenty_dense_hubs(spark, monkeypatch):
    row_counts = []

    def track_row_count(func):
        def wrapper(*args, **kwargs):
            df = func(*args, **kwargs)
            row_counts[-1] += df.count()
            return df

        return wrapper

    for name in ("_as_meetings", "_subsets"):
        monkeypatch.setattr(overlap, name, track_row_count(getattr(overlap, name)))
    for n_items in (1_100, 2_200):
        row_counts.append(0)
        members = (
            spark.range(20 * n_items)
            .filter("xxhash64(id) < 0")
            .selectExpr("id DIV 20 AS item", "id % 20 AS group")
        )
        find_top_overlaps(members, 5, jaccard=True)
    assert row_counts[1] < 3 * row_counts[0]


@pytest.mark.parametrize(
    "seconds_apart",
    [[0, 1, 600, 1799, 1800, 1801, 5000], [1800, 1801], [1799, 1800] * 400 + [1801]],
    ids=["mixed", "barely long enough", "lasting for weeks"],
)
def test_bursts_match_brute_force_regardless_of_batching(spark, seconds_apart):
    rng = random.Random(4)
    timestamp, runs = datetime(1969, 12, 31), [[]]
    for _ in range(10_000):
        gap = rng.choice(seconds_apart)
        timestamp += timedelta(seconds=gap)
        if gap > 1800:
            runs.append([])
        runs[-1].append(timestamp)
    events = [("b", timestamp) for run in runs for timestamp in run]
    rng.shuffle(events)
    batches = [
        make_df(spark, "business_id string, checked_at timestamp_ntz", events[start::2])
        for start in (0, 1)
    ]
    expected = [("b", run[0], run[-1], len(run)) for run in runs if len(run) >= 3]
    assert_rows(
        find_bursts(
            aggregate_time_slots(batches[0]).unionByName(
                aggregate_time_slots(batches[1])
            )
        ),
        expected,
    )

    late_df, initial_df = (
        make_df(spark, "business_id string, checked_at timestamp_ntz", batch)
        for batch in (events[:9], events[9:])
    )
    assert_rows(
        find_bursts(
            split_runs_by_week(
                find_bursts(aggregate_time_slots(initial_df), min_checkins=1)
            ).unionByName(aggregate_time_slots(late_df))
        ),
        expected,
    )
