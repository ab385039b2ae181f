"""Data quality checks for the fact table counters: stale values, overcounted check-ins and orphaned tips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    equal_null,
    explode,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    lower,
    nullifzero,
    substring,
    trim,
    when,
)

from dinemart.operators.activity import (
    checkin_counts,
    explode_checkins,
    counter_columns,
    clean_tip_business_ids,
    tip_counts,
    totals,
)
from dinemart.operators.joins import lookup_join
from dinemart.schemas import ID_LENGTH
from dinemart.sources.scratch import materialize_with_metric


def find_counter_drift(
    fact: DataFrame, checkin: DataFrame, tip: DataFrame
) -> DataFrame:
    """Return stored counter values that a refresh would change, with the actual total and affected fact row count."""
    actual = totals(checkin_counts(checkin), tip_counts(tip))
    counter_names = counter_columns(actual)
    stored = (
        fact.filter(isnotnull("business_id"))
        .unpivot("business_id", counter_names, "counter", "stored")
        .groupBy("business_id", "counter", "stored")
        .agg(count("*").alias("fact_rows"))
    )
    actual_by_counter = actual.unpivot(
        "business_id", counter_names, "counter", "actual"
    )
    return (
        lookup_join(stored, actual_by_counter, ["business_id", "counter"], "left")
        .fillna(0, ["actual"])
        .filter(~equal_null("stored", "actual"))
        .select("business_id", "counter", "stored", "actual", "fact_rows")
    )


def find_overcounted_checkins(checkin: DataFrame) -> DataFrame:
    """Return businesses with more check-in entries (``counted``) than distinct valid timestamps (``times``).

    The counter includes every list entry; the excess is broken down into ``empty``, ``unreadable`` and ``repeated``.
    """
    is_empty = col("piece") == ""
    distinct_timestamps = count_distinct("checked_at")
    return (
        explode_checkins(checkin.filter(isnotnull("business_id")))
        .groupBy("business_id")
        .agg(
            count("*").alias("counted"),
            distinct_timestamps.alias("times"),
            count_if(is_empty).alias("empty"),
            count_if(~is_empty & isnull("checked_at")).alias("unreadable"),
            (count("checked_at") - distinct_timestamps).alias("repeated"),
        )
        .filter("counted > times")
    )


def recover_tip_keys(business: DataFrame, tip: DataFrame) -> DataFrame:
    """Return each orphaned tip key (``written_id``) with its ``tips`` count and recovered ``business_id``.

    ``damage`` is ``padded``, ``case`` or ``cut_short``. It and ``business_id`` are null unless the match is unique.
    ``remnant_length`` is the length of the compared prefix; short prefixes may match by chance.
    """
    ids = business.select("business_id")
    raw_counts = (
        tip.filter(isnotnull("business_id"))
        .groupBy("business_id")
        .agg(count("*").alias("tips"))
    )
    orphans = lookup_join(
        clean_tip_business_ids(raw_counts.withColumn("written_id", col("business_id"))),
        ids,
        "business_id",
        "anti",
    )
    prefix = substring(trim("written_id"), 1, ID_LENGTH)
    orphans = orphans.drop("business_id").withColumns(
        {"remnant": lower(prefix), "remnant_length": length(prefix)}
    )
    orphans, prefix_lengths = materialize_with_metric(
        orphans, collect_set(nullifzero("remnant_length"))
    )

    prefix_matches = (
        ids.withColumn("length", explode(lit(prefix_lengths).cast("array<int>")))
        .withColumn("remnant", lower(left("business_id", "length")))
        .join(orphans.select("remnant"), "remnant", "semi")
        .groupBy("remnant")
        .agg(
            when(
                F.min("business_id") == F.max("business_id"), F.min("business_id")
            ).alias("business_id")
        )
    )
    corruption_type = (
        when(prefix == col("business_id"), "padded")
        .when(length(prefix) == length("business_id"), "case")
        .when(isnotnull("business_id"), "cut_short")
    )
    recovered = lookup_join(orphans, prefix_matches, "remnant", "left")
    return recovered.select(
        "written_id",
        "tips",
        "business_id",
        corruption_type.alias("damage"),
        "remnant_length",
    )
