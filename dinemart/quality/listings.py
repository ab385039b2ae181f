"""Data quality checks for business listings: spelling variants, duplicates, lossy flag rules and change spikes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    arrays_zip,
    asc_nulls_first,
    col,
    count,
    count_if,
    equal_null,
    expr,
    inline,
    isnotnull,
    lag,
    least,
    length,
    lit,
    lower,
    min_by,
    regexp_replace,
    struct,
    to_json,
    trim,
    zeroifnull,
)

from dinemart.operators.edit_distance import find_similar_name_pairs
from dinemart.operators.joins import lookup_join
from dinemart.operators.listing import (
    ambience_flags,
    parse_ambience_map,
    service_flags_by_value,
    restaurants,
    service_flags_by_presence,
)
from dinemart.operators.rollups import with_empty_groups
from dinemart.operators.versions import TRACKED_COLUMNS


def find_city_spelling_variants(business: DataFrame) -> DataFrame:
    """Map each city spelling to the most frequent variant in its state, ignoring case and extra spaces."""
    spellings = (
        business.filter(trim("city") != "")
        .groupBy("state", "city")
        .agg(count("*").alias("listings"))
        .withColumn("plain_city", regexp_replace(_normalize_text("city"), " +", " "))
    )
    most_frequent = min_by("city", struct(-col("listings"), "city"))
    canonical = spellings.groupBy("state", "plain_city").agg(
        most_frequent.alias("usual_city")
    )
    mapped = lookup_join(
        spellings, canonical, ["state", "plain_city"], nulls_match=True
    )
    return mapped.select("state", "city", "usual_city", "listings")


def find_duplicate_listings(business: DataFrame) -> DataFrame:
    """Find restaurant pairs with the same address and postal code and a name edit distance of at most two."""
    match_columns = ("name", "address", "postal_code")
    normalized = restaurants(business).withColumns(
        {column: _normalize_text(column) for column in match_columns}
    )
    complete = normalized.filter(
        least(*(zeroifnull(length(column)) for column in match_columns)) > 0
    )
    blocking_key = to_json(array("address", "postal_code")).alias("block")
    return find_similar_name_pairs(
        complete.select(col("business_id").alias("id"), blocking_key, "name")
    )


def compare_flag_rules(business: DataFrame) -> DataFrame:
    """Count restaurants with each flag set under the current load rule, the corrected rule, and only one of them."""
    parsed = restaurants(business).withColumns(
        {
            "strict": parse_ambience_map(business),
            "lenient": parse_ambience_map(business, lenient=True),
        }
    )
    current = service_flags_by_presence(business) | ambience_flags(col("strict"))
    repaired = service_flags_by_value(business) | ambience_flags(col("lenient"))
    arrays = parsed.select(
        array(*current.values()).alias("current"),
        array(*repaired.values()).alias("repaired"),
    )
    flags = arrays.select(
        inline(arrays_zip(lit(list(current)).alias("flag"), "current", "repaired"))
    )
    return (
        with_empty_groups(flags, flag=list(current))
        .groupBy("flag")
        .agg(
            count_if("current").alias("current_true"),
            count_if("repaired").alias("repaired_true"),
            count_if(col("current") != col("repaired")).alias("changed"),
        )
    )


def count_changes_per_dump(history: DataFrame) -> DataFrame:
    """Count businesses added, renamed, moved, closed and reopened per dump. A spike suggests a broken export."""
    version_window = Window.partitionBy("business_id").orderBy(
        asc_nulls_first("valid_from")
    )

    def has_changed(column: str) -> Column:
        return (col("version") > 1) & ~equal_null(column, f"before.{column}")

    return (
        history.withColumn("before", lag(struct(*TRACKED_COLUMNS)).over(version_window))
        .filter(isnotnull("valid_from"))
        .groupBy(col("valid_from").alias("dumped_at"))
        .agg(
            count_if(col("version") == 1).alias("added"),
            count_if(has_changed("name")).alias("renamed"),
            count_if(has_changed("city") | has_changed("state")).alias("moved"),
            count_if(expr("before.is_open = 1 AND is_open = 0")).alias("closed"),
            count_if(expr("before.is_open = 0 AND is_open = 1")).alias("reopened"),
        )
    )


def _normalize_text(column: str) -> Column:
    return lower(trim(column))
