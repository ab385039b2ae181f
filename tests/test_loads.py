"""Tests for the batch loads: output tables, idempotency and resuming after a failure."""

from collections import Counter
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest

from dinemart.errors import SettingError, WarehouseError
from dinemart.operators.dimensions import resolve_dimension
from dinemart.operators.listing import build_restaurant_listing
from dinemart.plans import business, ingest, queries, refresh, star
from dinemart.plans.community import build_community_report, reload_community
from dinemart.plans.dimensions import (
    load_dimension,
    load_missing_rows,
    repair_dimension,
)
from dinemart.plans.extract import extract_restaurants
from dinemart.plans.feed import apply_listing_feed
from dinemart.plans.monthly_activity import (
    Period,
    load_monthly_activity,
    read_monthly_activity,
)
from dinemart.schemas import DIMENSIONS, GEOGRAPHY, STAR_TABLES
from dinemart.settings import Settings
from dinemart.sources.database import get_sandbox_database_url
from dinemart.sources.dumps import SITE_DUMPS
from dinemart.sources.snapshot import read_table
from dinemart.sources.workspace import Workspace
from tests import odd_rows
from tests.odd_rows import (
    ANN,
    BOB,
    CAFE,
    EAST,
    GHOST,
    INN,
    EDGE_CASE_TABLES,
    PIZZA,
    SHOP,
    TWIN,
    WEST,
)
from tests.support import assert_rows, data_folder, make_df

# Business id, check-in count and tip count of the edge-case fact rows after a refresh.
EXPECTED_REFRESHED_COUNTERS = [
    *[(PIZZA, 15, 4)] * 3,
    (PIZZA + " ", 0, 0),
    (TWIN, 1, 0),
    (INN, 1, 1),
    (EAST, 0, 0),
    (SHOP, 0, 0),
    (GHOST, 3, 0),
    ("short", 0, 1),
    (None, 6, None),
]
INFERRED_LOCATIONS = [
    (1, "XA", "Alder"),
    (None, "XA", "Alder"),
    (2, "XA", " alder"),
    (3, None, None),
    (None, "XA", "Edge"),
]


@pytest.fixture(params=["parquet", "database"])
def either(request, spark, workspace) -> Workspace:
    """Return the edge-case workspace with its star schema stored in Parquet or in a database."""
    if request.param == "parquet":
        return workspace
    database_url = get_sandbox_database_url(spark, Settings())
    workspace = Workspace(
        spark, replace(workspace.settings, warehouse=database_url, db_connections=2)
    )
    for table in STAR_TABLES:
        workspace.warehouse.overwrite(
            table, make_df(spark, table, EDGE_CASE_TABLES[table])
        )
    return workspace


def read_fact_counters(warehouse):
    return warehouse.read("fact").select("business_id", "nbchekin", "nbtip")


def test_refresh_interrupted_after_any_write_resumes_to_same_result(
    either, monkeypatch
):
    warehouse = either.warehouse

    def inject_failure_after(write):
        def write_then_fail_once(table, *args):
            already_failed = table in failed_tables
            result = write(table, *args)
            if not already_failed:
                failed_tables.append(table)
                raise InterruptedError(table)
            return result

        return write_then_fail_once

    failed_tables = []
    for method in ("append", "stage", "update"):
        monkeypatch.setattr(
            warehouse, method, inject_failure_after(getattr(warehouse, method))
        )
    for _ in range(5):
        with pytest.raises(InterruptedError):
            refresh.refresh_warehouse(either, "monday")
    refresh.refresh_warehouse(either, "monday")

    assert failed_tables == [
        "dim_geographie",
        "dim_ambience",
        "dim_attributes",
        "temp_counters",
        "fact",
    ]
    assert_rows(
        warehouse.read(GEOGRAPHY.table),
        EDGE_CASE_TABLES[GEOGRAPHY.table] + INFERRED_LOCATIONS,
    )
    assert refresh.count_table_rows(warehouse) == {
        "fact": 11,
        "dim_geographie": 15,
        "dim_ambience": 10,
        "dim_attributes": 11,
    }
    assert_rows(read_fact_counters(warehouse), EXPECTED_REFRESHED_COUNTERS)


def test_refresh_without_fact_table_fails_before_writing_stages(spark, workspace):
    empty_workspace = Workspace(spark, replace(workspace.settings, warehouse_base=None))
    with pytest.raises(WarehouseError, match="bootstrap"):
        refresh.refresh_warehouse(empty_workspace, "monday")
    assert not Path(empty_workspace.stages.folder).exists()


def test_load_missing_rows_is_idempotent_but_load_dimension_appends_duplicates(
    workspace,
):
    warehouse = workspace.warehouse
    listing = build_restaurant_listing(workspace.dumps.read("business"))
    assert_rows(
        load_missing_rows(warehouse, GEOGRAPHY, listing), [(None, "XA", "Alder")]
    )
    assert_rows(load_missing_rows(warehouse, GEOGRAPHY, listing), [])
    load_dimension(warehouse, GEOGRAPHY, listing)
    assert_rows(
        warehouse.read(GEOGRAPHY.table),
        [
            *EDGE_CASE_TABLES[GEOGRAPHY.table],
            (None, "XA", "Alder"),
            *INFERRED_LOCATIONS,
        ],
    )


def test_repair_dimension_keeps_variant_matching_facts(workspace):
    expected = [
        (1, "XA", "Alder"),
        (2, "XA", " alder"),
        (3, None, None),
        (4, "XA", "Zed"),
        (7, "XA", "Edge"),
    ]
    for _ in range(2):
        repair_dimension(
            workspace.warehouse,
            GEOGRAPHY,
            build_restaurant_listing(workspace.dumps.read("business")),
        )
        assert_rows(workspace.warehouse.read(GEOGRAPHY.table), expected)


@pytest.mark.parametrize(
    "job, dump",
    [(star.sync_restaurants, "business"), (star.refresh_review_measures, "review")],
)
def test_fact_table_jobs_are_idempotent(either, job, dump):
    job(either.warehouse, either.dumps.read(dump))
    first_run_rows = either.warehouse.read("fact").collect()
    job(either.warehouse, either.dumps.read(dump))
    assert_rows(either.warehouse.read("fact"), first_run_rows)


def test_rekeyed_foreign_keys_resolve_to_listing_values(either):
    warehouse = either.warehouse
    dump = either.dumps.read("business")
    before = make_df(either.spark, "fact", odd_rows.FACT)
    listing = build_restaurant_listing(dump)
    assert star.rekey_facts(warehouse, dump) == 6

    fact = warehouse.read("fact")
    assert_rows(
        read_fact_counters(warehouse),
        before.select("business_id", "nbchekin", "nbtip").collect(),
    )
    assert_rows(
        fact.join(listing, "business_id", "anti"),
        before.join(listing, "business_id", "anti").collect(),
    )
    for dimension in DIMENSIONS:
        dim_df = resolve_dimension(dimension, warehouse.read(dimension.table))
        columns = ["business_id", *dimension.columns]
        joined_df = fact.join(listing, "business_id", "semi").join(
            dim_df, dimension.key
        )
        assert_rows(
            joined_df.select(columns),
            before.join(listing, "business_id").select(columns).collect(),
        )
    assert_rows(
        warehouse.read(GEOGRAPHY.table),
        [*EDGE_CASE_TABLES[GEOGRAPHY.table], (10, "XA", " alder")],
    )

    first_run_rows = fact.collect()
    row_counts = refresh.count_table_rows(warehouse)
    star.rekey_facts(warehouse, dump)
    assert_rows(warehouse.read("fact"), first_run_rows)
    assert refresh.count_table_rows(warehouse) == row_counts


@pytest.mark.parametrize(
    "stored_ids, new_ids",
    [([2**63 - 1, -5], [1, 2]), ([7, 2**30 - 2, 2**30], [2**30 + 1, 2**30 + 2])],
)
def test_new_surrogate_keys_are_small_and_do_not_collide_with_existing_keys(
    spark, workspace, stored_ids, new_ids
):
    warehouse = workspace.warehouse
    dump = workspace.dumps.read("business")
    star.bootstrap_star(
        warehouse, dump, workspace.dumps.read("checkin"), workspace.dumps.read("tip")
    )
    warehouse.append(
        GEOGRAPHY.table,
        make_df(spark, GEOGRAPHY.table, [(key, "XA", "Far") for key in stored_ids]),
    )
    relocated_df = dump.replace({"Alder": "Birch", "Edge": "Cedar"}, subset="city")
    for _ in range(2):
        star.rekey_facts(warehouse, relocated_df)
        inserted_df = warehouse.read(GEOGRAPHY.table).filter(
            "city IN ('Birch', 'Cedar')"
        )
        assert_rows(inserted_df.select("geography_id"), [(key,) for key in new_ids])
    star.verify_star(warehouse)


def test_listing_feed_inserts_updates_and_deletes_idempotently(either):
    warehouse = either.warehouse
    lines = either.dumps.read("business_lines")
    inserted_counts = apply_listing_feed(warehouse, lines, dimensions_only=True)
    assert inserted_counts == {
        "dim_geographie": 0,
        "dim_ambience": 1,
        "dim_attributes": 0,
    }
    assert_rows(warehouse.read("fact"), odd_rows.FACT)

    unchanged = [row for row in odd_rows.FACT if row[0] not in (PIZZA, SHOP, INN)]
    upserted = [
        *[(PIZZA, 1, 10, 8, 3, None)] * 2,
        (PIZZA, 1, 10, 8, 15, 4),
        (odd_rows.NEW, 1, 3, 8, 0, 0),
    ]
    for _ in range(2):
        assert not any(apply_listing_feed(warehouse, lines).values())
        assert_rows(warehouse.read("fact"), unchanged + upserted)


def test_reload_fully_overwrites_only_month_partitions_in_period(spark, tmp_path):
    business = make_df(spark, "business", odd_rows.BUSINESS)
    empty_tips = make_df(spark, "tip", [])
    review = make_df(
        spark, "review", [("r", ANN, PIZZA, 4.0, 0, 0, 0, "", "2020-02-03")] * 2
    )

    def run_load(days: list[str], period: Period, run_id: int) -> None:
        checkin = make_df(
            spark,
            "checkin",
            [(PIZZA, ", ".join(f"2020-{day} 12:00:00" for day in days))],
        )
        load_monthly_activity(
            str(tmp_path), business, checkin, empty_tips, review, period, run_id
        )

    run_load(["01-31", "02-01", "03-14", "03-15"], Period(until=date(2020, 3, 15)), 1)
    jan_mtimes = {
        file: file.stat().st_mtime_ns for file in tmp_path.glob("month=2020-01-01/*")
    }
    for _ in range(2):
        run_load(
            ["01-30", "01-31", "02-01", "02-29"], Period(since=date(2020, 2, 10)), 2
        )
        expected = [
            (PIZZA, date(2020, 1, 1), 1, 0, 0, None, 1),
            (PIZZA, date(2020, 2, 1), 2, 0, 1, 4.0, 2),
        ]
        assert_rows(read_monthly_activity(spark, str(tmp_path)), expected)
    assert jan_mtimes and jan_mtimes == {
        file: file.stat().st_mtime_ns for file in tmp_path.glob("month=2020-01-01/*")
    }


def test_extract_restaurants_is_idempotent(workspace, tmp_path):
    first, second = (
        replace(workspace.dumps, folder=str(tmp_path / name))
        for name in ("first", "second")
    )
    for source, target in [
        (workspace.dumps, first),
        (workspace.dumps, second),
        (first, second),
    ]:
        extract_restaurants({name: source.read(name) for name in SITE_DUMPS}, target)
    for name in SITE_DUMPS:
        assert_rows(second.read(name), first.read(name).collect())
    friends = {row.user_id: row.friends for row in first.read("users").collect()}
    assert friends[ANN] == f"{BOB}, {odd_rows.CAT}, {odd_rows.CAT}, {ANN}"
    assert friends[odd_rows.EVE] == "None" and odd_rows.FAY not in friends
    assert (
        first.read("business").filter(f"business_id = '{TWIN}'").first().categories
        == "RESTAURANT SUPPLIES"
    )


def test_export_overwrites_only_previous_exports(workspace, tmp_path):
    export_dir = tmp_path / "flat"
    for _ in range(2):
        assert star.export_flat(workspace.warehouse, str(export_dir)).count() == len(
            odd_rows.FACT
        )
    notes_file = export_dir / "notes.txt"
    notes_file.write_text("keep")
    for invalid_path in (export_dir, notes_file, tmp_path):
        with pytest.raises(SettingError, match="not an earlier output"):
            star.export_flat(workspace.warehouse, str(invalid_path))
    assert notes_file.read_text() == "keep"


def test_reload_community_fully_overwrites_tables(either):
    reload_community(either, ["user", "friend"])
    reload_community(either)
    warehouse = either.warehouse
    assert_rows(
        build_community_report(warehouse),
        [("user", 7, 7), ("friend", 17, 5), ("elite", 7, 3), ("review", 20, 7)],
    )
    elite_years = [
        (ANN, 2019),
        (ANN, 20),
        (ANN, 20),
        (BOB, 2021),
        (BOB, None),
        (BOB, None),
        (odd_rows.CAT, None),
    ]
    assert_rows(warehouse.read("elite"), elite_years)
    assert {row.name: row.member_since for row in warehouse.read("user").collect()}[
        "Ann"
    ] == date(2015, 3, 1)


def test_bootstrap_assigns_one_surrogate_key_per_distinct_value(workspace):
    star.bootstrap_star(
        workspace.warehouse, *map(workspace.dumps.read, ("business", "checkin", "tip"))
    )
    fact = workspace.warehouse.read("fact")
    listing = build_restaurant_listing(workspace.dumps.read("business"))
    expected_counters = [
        (PIZZA, 15, 4),
        (TWIN, 1, 0),
        (CAFE, 4, 1),
        (INN, 1, 1),
        (EAST, 0, 0),
        (WEST, 0, 0),
    ]
    assert_rows(read_fact_counters(workspace.warehouse), expected_counters)
    for dimension in DIMENSIONS:
        dim_df = workspace.warehouse.read(dimension.table)
        columns = ["business_id", *dimension.columns]
        assert_rows(
            fact.join(dim_df, dimension.key).select(columns),
            listing.select(columns).collect(),
        )
        assert dim_df.count() == listing.select(*dimension.columns).distinct().count()


def test_verify_star_rejects_unresolved_dimension_keys(workspace):
    with pytest.raises(WarehouseError, match="missing|conflicting|repeated"):
        star.verify_star(workspace.warehouse)


def test_merge_listing_lines_is_order_independent_and_idempotent(workspace):
    warehouse = workspace.warehouse
    lines = workspace.dumps.read("business_lines")
    for batch in (
        lines.filter("line_id % 2 = 1"),
        lines.filter("line_id % 2 = 0"),
        lines.filter("line_id = 2"),
    ):
        business.merge_listing_lines(warehouse, batch)
    merged = {row.business_id: row for row in warehouse.read("business").collect()}
    assert len(merged) == len(odd_rows.BUSINESS) + 1
    assert (
        merged[PIZZA].line_id,
        merged[PIZZA].hours.Monday,
        merged[PIZZA].attributes,
    ) == (1, "1:0-2:0", None)
    assert (merged[CAFE].line_id, merged[CAFE].stars, merged[CAFE].is_open) == (
        4,
        None,
        1,
    )


def test_repeated_merge_preserves_origin_counts(workspace):
    for _ in range(2):
        business.merge_listing_lines(
            workspace.warehouse, workspace.dumps.read("business_lines")
        )
        origin_counts = workspace.warehouse.read("business").groupBy("origin").count()
        assert_rows(origin_counts, [("kept", 4), ("replaced", 4), ("inserted", 1)])


def test_ingest_handles_same_whitespace_in_blank_lines_and_around_objects(
    spark, workspace
):
    lines = [
        (1, datetime(2024, 1, 1), "\f\xa0"),
        (2, datetime(2024, 1, 1), '\f{"business_id": "b"}\xa0'),
    ]
    ingest.ingest_listing_lines(
        workspace.warehouse, make_df(spark, "business_lines", lines)
    )
    ingested_df = ingest.read_with_quarantine(workspace.warehouse, ingest.LISTING_LINES)
    assert_rows(ingested_df.select("line_id", "business_id"), [(2, "b")])


def test_quarantine_tables_preserve_raw_text_of_invalid_records(workspace):
    warehouse = workspace.warehouse
    ingest.ingest_listing_lines(warehouse, workspace.dumps.read("business_lines"))
    expected = [
        (*line, "no_key" if line[0] < 11 else "malformed")
        for line in odd_rows.BUSINESS_LINES[8:16]
    ]
    assert_rows(
        warehouse.read(ingest.quarantine_table_name(ingest.LISTING_LINES)), expected
    )

    ingest.ingest_tip_files(warehouse, workspace.dumps.read("tip_files"))
    invalid_df = (
        warehouse.read(ingest.quarantine_table_name(ingest.TIP_RECORDS))
        .filter("file_id = 2")
        .select("record")
    )
    assert_rows(
        invalid_df,
        [(f"{CAFE},many,d,t,u",), (f"{CAFE},1,d,t",), (f"{CAFE},1,d,t,u,v",)],
    )


def test_fact_preview_returns_twenty_stored_rows(spark):
    sf_dir = data_folder("sf0.001")
    preview_rows = Counter(queries.fact_preview(spark, sf_dir).collect())
    assert preview_rows.total() == 20 and preview_rows <= Counter(
        read_table(spark, sf_dir, "fact").collect()
    )
