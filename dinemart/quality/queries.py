"""Data quality queries that run against a snapshot."""

from pyspark.sql import DataFrame, SparkSession

from dinemart.operators.raw import parse_valid_listings
from dinemart.operators.versions import build_listing_history
from dinemart.quality.counters import (
    find_counter_drift,
    find_overcounted_checkins,
    recover_tip_keys,
)
from dinemart.quality.friend_lists import audit_friend_lists
from dinemart.quality.keys import audit_all_references, audit_dimension_keys
from dinemart.quality.listings import (
    count_changes_per_dump,
    find_city_spelling_variants,
    compare_flag_rules,
    find_duplicate_listings,
)
from dinemart.quality.profile import profile_text_columns
from dinemart.quality.schema_drift import infer_fields
from dinemart.sources.dumps import SITE_DUMPS
from dinemart.sources.snapshot import (
    read_with_inferred_schema,
    read_dimensions,
    read_table,
    read_tables,
)


def dimension_key_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each dimension key as missing, conflicting, repeated, unused or ok."""
    return audit_dimension_keys(
        read_table(spark, sf_dir, "fact"), read_dimensions(spark, sf_dir)
    )


def reference_integrity_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count orphaned rows in the dumps and the fact table that reference no known business or user."""
    return audit_all_references(
        *read_tables(
            spark, sf_dir, "business", "users", "checkin", "tip", "review", "fact"
        )
    )


def counter_drift_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find stored counters that a refresh would correct."""
    return find_counter_drift(*read_tables(spark, sf_dir, "fact", "checkin", "tip"))


def checkin_overcount_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find businesses whose check-in count includes empty, unparseable or duplicate entries."""
    return find_overcounted_checkins(read_table(spark, sf_dir, "checkin"))


def tip_key_recovery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map malformed business ids that the tip count misses to their intended businesses."""
    return recover_tip_keys(*read_tables(spark, sf_dir, "business", "tip"))


def listing_change_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count businesses added, renamed, moved, closed and reopened in each listing dump."""
    business, lines = read_tables(spark, sf_dir, "business", "business_lines")
    return count_changes_per_dump(
        build_listing_history(business, parse_valid_listings(lines))
    )


def source_column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile nulls, blanks, distinct values and lengths for every string column in the five dumps."""
    return profile_text_columns(
        {table: read_table(spark, sf_dir, table) for table in SITE_DUMPS}
    )


def business_schema_inference(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer the fields of the raw listing lines and flag whether each is in the business table's schema."""
    return infer_fields(
        read_table(spark, sf_dir, "business_lines"),
        read_with_inferred_schema(spark, sf_dir, "business").schema,
    )


def city_spelling_map(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each city spelling to its canonical form so that variants can share one geography id."""
    return find_city_spelling_variants(read_table(spark, sf_dir, "business"))


def duplicate_listing_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find likely duplicate restaurant listings with different ids."""
    return find_duplicate_listings(read_table(spark, sf_dir, "business"))


def flag_rule_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the flags that would change if loads used attribute values and lenient ambience parsing."""
    return compare_flag_rules(read_table(spark, sf_dir, "business"))


def friend_list_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count friend-list entries that are mutual, one-sided, unknown users, self-references or placeholders."""
    return audit_friend_lists(read_table(spark, sf_dir, "users"))
