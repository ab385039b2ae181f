"""Exact edit-distance similarity join on names within blocks of any size.

Names are deduplicated before comparison. Each block starts as a single bucket, and the names in a
small bucket are compared pairwise. Oversized buckets are split as follows:

* The prefix and suffix common to all strings are stripped, which preserves edit distances.
* Two edits leave one of a string's three segments intact and near its original position (Li et al.,
  "Pass-Join", 2011). Each string is therefore assigned to at most 15 segment buckets, regardless of
  length, with that segment removed. Buckets that are still oversized are split again on the remainder.
* Strings too short to segment are bucketed by every variant obtained by deleting up to two characters.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    ceil,
    col,
    count,
    count_if,
    equal_null,
    explode,
    expr,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    overlay,
    regexp_extract_all,
    reverse,
    sequence,
    some,
    xxhash64,
    zeroifnull,
    zip_with,
)

from dinemart.operators.joins import explode_salts, lookup_join, hash_salt, union_all
from dinemart.sources.scratch import materialize, materialize_with_metric

MAX_EDITS = 2
LARGE_BLOCK_THRESHOLD = 64
SLICE_SIZE = 256
SHORT_TEXT_LENGTH = 6

_NAME_COLUMNS = ("block", "name", "slices")
# Each probe is a segment index in the shorter string and a shift at which the longer string may contain that segment.
_PROBES = ((0, "0"), (1, "-1"), (1, "0"), (1, "1"), (2, "length(text) - shorter"))


def find_similar_name_pairs(
    df: DataFrame,
    split_threshold: int = LARGE_BLOCK_THRESHOLD,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Find pairs of rows in the same block whose names are at most ``MAX_EDITS`` edits apart.

    Args:
        df: Rows with a unique ``id``, a ``block`` and a ``name``, all non-null.
        split_threshold: Number of distinct names above which a bucket is split.
        slice_size: Target number of rows per salt value when joining rows that share a name.

    Returns:
        A DataFrame of ``first_id``, ``second_id`` and ``edits``, where ``first_id < second_id``.
    """
    multi_row_blocks = df.groupBy("block").count().filter("count > 1")
    df, max_block_size = materialize_with_metric(
        lookup_join(df, multi_row_blocks, "block"), zeroifnull(F.max("count"))
    )
    names = materialize(
        df.groupBy("block", "name").agg(ceil(count("*") / slice_size).alias("slices"))
    )
    exact_matches = names.withColumns(
        {"other_name": col("name"), "other_slices": col("slices"), "edits": lit(0)}
    )
    buckets = names.select(xxhash64("block").alias("bucket"), *_NAME_COLUMNS)
    if max_block_size > split_threshold:
        buckets = split_large_buckets(buckets, split_threshold)

    # Salt both sides to spread the pairs between two frequent names across many tasks.
    salted = lookup_join(df, names, ["block", "name"])
    salted = salted.select(
        "id", "block", "name", hash_salt("id", "slices").alias("slice")
    )
    pairs = (
        exact_matches.unionByName(_match_names_in_buckets(buckets))
        .withColumn("slice", explode_salts("slices"))
        .withColumn("other_slice", explode_salts("other_slices"))
        .join(salted, ["name", "slice", "block"])
        .join(
            salted.toDF("other_id", "block", "other_name", "other_slice"),
            ["other_name", "other_slice", "block"],
        )
        .filter("edits > 0 OR id < other_id")
    )
    first_id = least("id", "other_id")
    second_id = greatest("id", "other_id")
    return pairs.select(
        first_id.alias("first_id"), second_id.alias("second_id"), "edits"
    )


def split_large_buckets(buckets: DataFrame, split_threshold: int) -> DataFrame:
    """Split oversized buckets so that any two similar names that shared a ``bucket`` still share at least one."""
    pending = buckets.withColumns({"text": col("name"), "shortest": lit(True)})
    finalized = []
    while True:
        sized = _with_bucket_sizes(pending)
        is_oversized = col("count") > split_threshold
        sized, oversized_row_count = materialize_with_metric(
            sized, count_if(is_oversized)
        )
        finalized.append(sized.filter(~is_oversized))
        if not oversized_row_count:
            return union_all(finalized).select("bucket", *_NAME_COLUMNS).distinct()
        finalized.append(
            _bucket_by_deletions(
                sized.filter(
                    is_oversized & (length("text") <= SHORT_TEXT_LENGTH + MAX_EDITS)
                )
            )
        )
        pending = _bucket_by_segments(sized.filter(is_oversized))


def _match_names_in_buckets(buckets: DataFrame) -> DataFrame:
    """Return distinct pairs of similar but unequal names that share a bucket, with their distance as ``edits``."""
    return (
        buckets.hint("merge")
        .join(
            buckets.toDF("bucket", "block", "other_name", "other_slices"),
            ["bucket", "block"],
        )
        .filter("name < other_name")
        .withColumn("edits", levenshtein("name", "other_name", MAX_EDITS))
        .filter("edits >= 0")
        .drop("bucket")
        .distinct()
    )


def _with_bucket_sizes(buckets: DataFrame) -> DataFrame:
    """Add bucket sizes as ``count``, prune buckets that cannot yield a pair, and strip common prefixes and suffixes."""
    bucket_stats = buckets.groupBy("bucket").agg(
        count("*").alias("count"),
        (some("shortest") & (F.min("name") < F.max("name"))).alias("promising"),
        F.min(length("text")).alias("least"),
        _common_prefix_length(col("text")).alias("head"),
        _common_prefix_length(reverse("text")).alias("tail"),
    )
    stripped_text = (
        "substring(text, head + 1, length(text) - least(head + tail, least)) AS text"
    )
    return lookup_join(buckets, bucket_stats.filter("promising"), "bucket").selectExpr(
        "bucket", *_NAME_COLUMNS, "count", stripped_text
    )


def _common_prefix_length(text: Column) -> Column:
    """Return the length of a group's longest common prefix, which equals that of its minimum and maximum strings."""
    char_arrays = [
        regexp_extract_all(agg_func(text), lit("(?s)."), 0)
        for agg_func in (F.min, F.max)
    ]
    char_matches = zip_with(*char_arrays, lambda left, right: equal_null(left, right))
    return (array_position(array_append(char_matches, False), False) - 1).cast("int")


def _bucket_by_segments(buckets: DataFrame) -> DataFrame:
    """Assign each string to the segment buckets that may contain a similar string of equal or ``shorter`` length."""
    probes = ", ".join(
        f"struct({segment} AS segment, {shift} AS shift)" for segment, shift in _PROBES
    )
    return (
        buckets.withColumn(
            "shorter", explode(sequence(length("text") - MAX_EDITS, length("text")))
        )
        .filter(col("shorter") > SHORT_TEXT_LENGTH)
        .selectExpr("*", f"inline(array({probes}))")
        .withColumn("start", expr("int(1 + shift + shorter * segment DIV 3)"))
        .withColumn(
            "size", expr("int(shorter * (segment + 1) DIV 3 - shorter * segment DIV 3)")
        )
        .selectExpr(
            "xxhash64(bucket, shorter, segment, substring(text, start, size)) AS bucket",
            *_NAME_COLUMNS,
            "overlay(text, '', start, size) AS text",
            "shorter = length(text) AND shift = 0 AS shortest",
        )
        .distinct()
    )


def _bucket_by_deletions(buckets: DataFrame) -> DataFrame:
    """Bucket each string by every variant with up to two characters deleted. Deleting past the end is a no-op."""

    def explode_positions(start: Column) -> Column:
        return explode(sequence(start, length("text") + 1))

    return (
        buckets.withColumn("first", explode_positions(lit(1)))
        .withColumn("text", overlay("text", lit(""), "first", 1))
        .withColumn("second", explode_positions(col("first")))
        .select(
            xxhash64("bucket", overlay("text", lit(""), "second", 1)).alias("bucket"),
            *_NAME_COLUMNS,
        )
    )
