"""Batch jobs that run against a snapshot. Each uses a fresh sandbox and returns the output it wrote there."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from dinemart.operators.joins import union_all
from dinemart.operators.listing import (
    build_restaurant_listing,
    restaurants,
    with_ambience_flags,
    with_service_flags,
)
from dinemart.operators.raw import OK, count_tip_lines
from dinemart.plans import business, community, ingest, star
from dinemart.plans.dimensions import (
    load_dimension,
    load_missing_rows,
    repair_dimension,
)
from dinemart.plans.extract import extract_restaurants
from dinemart.plans.feed import apply_listing_feed
from dinemart.plans.listing import (
    ADD_AMBIENCE,
    ADD_ATTRIBUTES,
    FILTER,
    FINAL,
    build_listing,
    build_listing_from_lines,
    build_undeclared_fields_report,
)
from dinemart.plans.monthly_activity import (
    Period,
    load_monthly_activity,
    read_monthly_activity,
)
from dinemart.plans.refresh import (
    preview,
    build_refresh_report,
    refresh_warehouse,
    count_table_rows,
)
from dinemart.schemas import (
    AMBIENCE,
    AMBIENCES,
    ATTRIBUTES,
    GEOGRAPHY,
    SERVICES,
    TIP,
    Dimension,
)
from dinemart.settings import Settings
from dinemart.sources.database import get_sandbox_database_url
from dinemart.sources.dumps import SITE_DUMPS
from dinemart.sources.scratch import new_scratch_path
from dinemart.sources.snapshot import read_table, read_tables
from dinemart.sources.workspace import Workspace, sandbox

_LISTING_SUMMARY_COLUMNS = (
    "business_id",
    "name",
    "city",
    "state",
    "stars",
    "review_count",
    "is_open",
    "categories",
)


def restaurant_filter_stage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter the JSON business dump to restaurants as the first stage; return it without the nested columns."""
    workspace = sandbox(spark, sf_dir, dumps=["business"])
    build_listing(workspace.dumps.read("business"), workspace.stages, store=[FILTER])
    return FILTER.stored(workspace.stages).drop("attributes", "hours")


def attribute_flags_stage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the second stage from the first; return flags for the services present in each restaurant's listing."""
    stages = sandbox(spark, sf_dir).stages
    build_listing(
        read_table(spark, sf_dir, "business"), stages, store=[FILTER, ADD_ATTRIBUTES]
    )
    return ADD_ATTRIBUTES.stored(stages).select("business_id", *SERVICES)


def ambience_flags_stage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the third stage from the second; return each restaurant's ambience flags."""
    stages = sandbox(spark, sf_dir).stages
    build_listing(
        read_table(spark, sf_dir, "business"),
        stages,
        store=[ADD_ATTRIBUTES, ADD_AMBIENCE],
    )
    return ADD_AMBIENCE.stored(stages).select("business_id", *AMBIENCES)


def restaurant_listing_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all four stages on the JSON business dump; return the final listing of locations and flags."""
    workspace = sandbox(spark, sf_dir, dumps=["business"])
    build_listing(workspace.dumps.read("business"), workspace.stages)
    return FINAL.stored(workspace.stages)


def inferred_listing_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all four stages on the raw listing lines; return the undeclared fields in each stage."""
    lines = read_table(spark, sf_dir, "business_lines")
    return build_undeclared_fields_report(
        build_listing_from_lines(lines, sandbox(spark, sf_dir).stages)
    )


def attribute_value_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each restaurant's service flags, derived from attribute values rather than attribute presence."""
    flagged = with_service_flags(
        restaurants(read_table(spark, sf_dir, "business")), by_value=True
    )
    return flagged.select("business_id", *SERVICES)


def ambience_flags_lenient(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each restaurant's ambience flags, parsed leniently to accept ``None`` values and ``u'...'`` keys."""
    flagged = with_ambience_flags(
        restaurants(read_table(spark, sf_dir, "business")),
        lenient=True,
        readable="readable",
    )
    return flagged.select("business_id", "readable", *AMBIENCES)


def geography_dimension_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append the locations of the fact table's restaurants; return the full geography dimension."""
    return _load_and_read_dimension(spark, sf_dir, GEOGRAPHY)


def ambience_dimension_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append the ambience profiles of the fact table's restaurants; return the full ambience dimension."""
    return _load_and_read_dimension(spark, sf_dir, AMBIENCE)


def attributes_dimension_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append the service profiles of the fact table's restaurants; return the full attributes dimension."""
    return _load_and_read_dimension(spark, sf_dir, ATTRIBUTES)


def geography_incremental_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load missing locations twice and return the rows inserted by both runs; the second run is a no-op."""
    warehouse = sandbox(spark, sf_dir).warehouse
    listing = build_restaurant_listing(read_table(spark, sf_dir, "business"))
    first_run_rows = load_missing_rows(warehouse, GEOGRAPHY, listing)
    return first_run_rows.unionByName(load_missing_rows(warehouse, GEOGRAPHY, listing))


def geography_dimension_repair(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the geography dimension by id; return each remaining row with its supporting fact row count."""
    listing = build_restaurant_listing(read_table(spark, sf_dir, "business"))
    return repair_dimension(sandbox(spark, sf_dir).warehouse, GEOGRAPHY, listing)


def users_table_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the JSON user dump, dropping list columns and parsing the signup date; return the table."""
    return _load_and_read_community_table(spark, sf_dir, "users", "user")


def friend_bridge_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode the friend lists of the JSON user dump into a bridge table and return it."""
    return _load_and_read_community_table(spark, sf_dir, "users", "friend")


def elite_bridge_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode the elite years of the JSON user dump into a bridge table and return it."""
    return _load_and_read_community_table(spark, sf_dir, "users", "elite")


def review_table_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the JSON review dump with parsed dates; return the table."""
    return _load_and_read_community_table(spark, sf_dir, "review", "review")


def community_tables_reload(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reload all four community tables after a partial run that loaded two; return counts for the stored tables."""
    workspace = sandbox(spark, sf_dir, dumps=["users", "review"])
    community.reload_community(workspace, community.COMMUNITY_TABLES[:2])
    community.reload_community(workspace)
    return community.build_community_report(workspace.warehouse)


def known_friend_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load and return the friend bridge table, trimming whitespace and dropping duplicates and unknown ids."""
    warehouse = sandbox(spark, sf_dir).warehouse
    community.load_known_friends(warehouse, read_table(spark, sf_dir, "users"))
    return warehouse.read(community.KNOWN_FRIENDS)


def elite_year_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load and return the elite bridge table, fixing malformed 2020 entries and dropping invalid or duplicate years."""
    warehouse = sandbox(spark, sf_dir).warehouse
    community.load_elite_years(warehouse, read_table(spark, sf_dir, "users"))
    return warehouse.read(community.ELITE_YEARS)


def warehouse_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stop a refresh after the geography load, then resume it; return each table's row count before and after."""
    workspace = sandbox(spark, sf_dir, dumps=["business", "checkin", "tip"])
    rows_before = count_table_rows(workspace.warehouse)
    refresh_warehouse(workspace, run_id="sandbox", stop_after=GEOGRAPHY.table)
    refresh_warehouse(workspace, run_id="sandbox")
    return build_refresh_report(workspace.warehouse, rows_before)


def fact_preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return 20 fact rows as a smoke test that the warehouse is readable."""
    return preview(Workspace(spark, Settings(warehouse=sf_dir)).warehouse)


def business_json_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the raw listing lines, quarantining invalid ones; return each line's status and main fields."""
    warehouse = sandbox(spark, sf_dir).warehouse
    ingest.ingest_listing_lines(warehouse, read_table(spark, sf_dir, "business_lines"))
    stored = ingest.read_with_quarantine(warehouse, ingest.LISTING_LINES).fillna(
        {"status": OK}
    )
    nested = {
        "wifi": "attributes.WiFi",
        "ambience": "attributes.Ambience",
        "monday_hours": "hours.Monday",
    }
    return stored.select(
        "line_id",
        "status",
        *_LISTING_SUMMARY_COLUMNS,
        *(col(nested[name]).alias(name) for name in nested),
    )


def tip_csv_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the raw tip files, quarantining malformed records; return each record's status and fields."""
    warehouse = sandbox(spark, sf_dir).warehouse
    ingest.ingest_tip_files(warehouse, read_table(spark, sf_dir, "tip_files"))
    stored = ingest.read_with_quarantine(warehouse, ingest.TIP_RECORDS).fillna(
        {"status": OK}
    )
    return stored.select("file_id", "status", *TIP.names)


def tip_line_key_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count tips per business line by line, since the raw files may have malformed quoting."""
    return count_tip_lines(read_table(spark, sf_dir, "tip_files"))


def checkin_event_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode the check-in lists into timestamps, quarantining unparseable entries; return both sets of rows."""
    warehouse = sandbox(spark, sf_dir).warehouse
    ingest.ingest_checkins(warehouse, read_table(spark, sf_dir, "checkin"))
    return ingest.read_with_quarantine(warehouse, ingest.CHECKIN_EVENTS)


def category_bridge_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load and return the restaurant-category bridge table."""
    warehouse = sandbox(spark, sf_dir).warehouse
    business.load_categories(warehouse, read_table(spark, sf_dir, "business"))
    return warehouse.read(business.CATEGORIES)


def opening_hours_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the restaurants' opening hours as one typed row per weekday; return the table."""
    warehouse = sandbox(spark, sf_dir).warehouse
    business.load_opening_hours(warehouse, read_table(spark, sf_dir, "business"))
    return warehouse.read(business.HOURS)


def business_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert subsequent dumps into the business table; return each business's main fields and their origin."""
    warehouse = sandbox(spark, sf_dir).warehouse
    business.merge_listing_lines(warehouse, read_table(spark, sf_dir, "business_lines"))
    return warehouse.read("business").select(
        *_LISTING_SUMMARY_COLUMNS, "line_id", "origin"
    )


def business_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load and return the effective-dated history of each business's name, location and open status."""
    warehouse = sandbox(spark, sf_dir).warehouse
    business.load_history(
        warehouse, *read_tables(spark, sf_dir, "business", "business_lines")
    )
    return warehouse.read(business.HISTORY)


def star_schema_bootstrap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a new star schema from only businesses, check-ins and tips; return its fact table."""
    warehouse = sandbox(spark, sf_dir).warehouse
    star.bootstrap_star(
        warehouse, *read_tables(spark, sf_dir, "business", "checkin", "tip")
    )
    return warehouse.read("fact")


def fact_restaurant_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Insert missing restaurants, backfill missing locations and delete unmatched rows; return the fact table."""
    warehouse = sandbox(spark, sf_dir).warehouse
    star.sync_restaurants(warehouse, read_table(spark, sf_dir, "business"))
    return warehouse.read("fact")


def fact_deduplication(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate and return the fact table, keeping the most complete row per business."""
    warehouse = sandbox(spark, sf_dir).warehouse
    star.deduplicate_facts(warehouse)
    return warehouse.read("fact")


def fact_dimension_rekey(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace the restaurants' missing, ambiguous and stale dimension ids; return the fact table."""
    warehouse = sandbox(spark, sf_dir).warehouse
    star.rekey_facts(warehouse, read_table(spark, sf_dir, "business"))
    return warehouse.read("fact")


def review_measures_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add review count, mean rating and latest review date to the fact table and return it."""
    warehouse = sandbox(spark, sf_dir).warehouse
    star.refresh_review_measures(warehouse, read_table(spark, sf_dir, "review"))
    return warehouse.read("fact")


def star_flat_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export every fact row with its location and flags as one denormalized table; return the export."""
    return star.export_flat(
        sandbox(spark, sf_dir).warehouse, new_scratch_path(spark, "export")
    )


def listing_feed_star_update(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply subsequent listing dumps to the dimensions only, then in full; return the denormalized star schema."""
    warehouse = sandbox(spark, sf_dir).warehouse
    lines = read_table(spark, sf_dir, "business_lines")
    apply_listing_feed(warehouse, lines, dimensions_only=True)
    apply_listing_feed(warehouse, lines)
    return star.denormalize_star(warehouse)


def monthly_activity_fact_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load monthly restaurant activity up to mid-July 2023, then reload from that July onward; return the table."""
    path = new_scratch_path(spark, "activity")
    dumps = read_tables(spark, sf_dir, "business", "checkin", "tip", "review")
    load_monthly_activity(path, *dumps, Period(until=date(2023, 7, 15)), run=1)
    load_monthly_activity(path, *dumps, Period(since=date(2023, 7, 1)), run=2)
    return read_monthly_activity(spark, path)


def restaurant_dump_extract(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract dumps of restaurants, their activity and its authors; return row counts per id and the friend lists."""
    extract = sandbox(spark, sf_dir).dumps
    extract_restaurants(
        {name: read_table(spark, sf_dir, name) for name in SITE_DUMPS}, extract
    )
    keys = dict.fromkeys(SITE_DUMPS, ["business_id AS record_id"]) | {
        "users": ["user_id AS record_id", "friends"]
    }
    records = union_all(
        extract.read(name).selectExpr(f"'{name}' AS dump", *columns)
        for name, columns in keys.items()
    )
    counts = records.groupBy("dump", "record_id", "friends").agg(
        count("*").alias("row_count")
    )
    return counts.select("dump", "record_id", "row_count", "friends")


def _load_and_read_dimension(
    spark: SparkSession, sf_dir: str, dimension: Dimension
) -> DataFrame:
    workspace = sandbox(spark, sf_dir)
    build_listing(
        read_table(spark, sf_dir, "business"), workspace.stages, store=[FINAL]
    )
    load_dimension(workspace.warehouse, dimension, FINAL.stored(workspace.stages))
    return workspace.warehouse.read(dimension.table)


def _load_and_read_community_table(
    spark: SparkSession, sf_dir: str, dump: str, table: str
) -> DataFrame:
    workspace = sandbox(spark, sf_dir, dumps=[dump])
    community.reload_community(workspace, [table])
    return workspace.warehouse.read(table)
