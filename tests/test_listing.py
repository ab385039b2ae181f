"""Tests for the staged listing build: stage contents and handling of missing, empty or partially written stages."""

import json
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest

from dinemart.errors import StageError
from dinemart.operators.listing import build_restaurant_listing
from dinemart.plans.listing import (
    ADD_AMBIENCE,
    ADD_ATTRIBUTES,
    MALFORMED_STAGE,
    FILTER,
    FINAL,
    STEPS,
    build_listing,
    build_listing_from_lines,
    rerun_step,
    build_undeclared_fields_report,
)
from dinemart.schemas import AMBIENCES, BUSINESS, LISTING, SERVICES
from dinemart.sources.dumps import read_files
from dinemart.sources.paths import SUCCESS_MARKER
from dinemart.sources.snapshot import read_table
from tests.odd_rows import CAFE, EAST, INN, PIZZA, TWIN, WEST
from tests.support import assert_rows, make_df, physical_plan

# A service flag is true whenever its attribute is present, even as False. One invalid value clears all ambience flags.
TRUE_FLAGS = {
    PIZZA: {"WiFi", "GoodForKids", "casual"},
    TWIN: set(SERVICES),
    CAFE: {"WiFi", "OutdoorSeating", "upscale"},
    INN: set(),
    EAST: set(),
    WEST: set(),
}


def true_flags(listing) -> dict[str, set[str]]:
    return {
        row.business_id: {flag for flag in (*SERVICES, *AMBIENCES) if row[flag]}
        for row in listing.collect()
    }


def get_stage_file_mtimes(stages, step) -> dict[Path, int]:
    return {
        file: file.stat().st_mtime_ns
        for file in Path(stages.path(step.stage)).iterdir()
    }


@pytest.mark.parametrize(
    "file_format, infer_schema", [("json", False), ("json", True), ("parquet", False)]
)
def test_final_stage_contains_restaurants_with_flags(
    workspace, file_format, infer_schema
):
    stages = replace(workspace.stages, file_format=file_format)
    for _ in range(2):
        build_listing(workspace.dumps.read("business", infer_schema), stages)
    assert true_flags(FINAL.stored(stages)) == TRUE_FLAGS
    assert FINAL.stored(stages).count() == len(TRUE_FLAGS)
    assert set(
        read_files(workspace.spark, stages.path(FINAL.stage), file_format).columns
    ) == set(LISTING.names)


def test_intermediate_stages_preserve_all_source_columns(workspace):
    build_listing(workspace.dumps.read("business"), workspace.stages)
    filtered_df = FILTER.stored(workspace.stages)
    assert (
        filtered_df.filter(filtered_df.business_id == PIZZA).first().hours.Sunday
        == "18:0-2:0"
    )
    assert_rows(
        ADD_AMBIENCE.stored(workspace.stages).select(BUSINESS.names),
        filtered_df.collect(),
    )


def test_inferred_fields_are_preserved_across_stages_and_reruns(
    spark, workspace, tmp_path
):
    listing = {
        "business_id": "b",
        "categories": "Restaurant",
        "chain": "x",
        "attributes": {"Parking": "True"},
    }
    (tmp_path / "business.json").write_text(json.dumps(listing))
    stages = workspace.stages
    build_listing(
        replace(workspace.dumps, folder=str(tmp_path)).read(
            "business", infer_schema=True
        ),
        stages,
    )
    rerun_step(stages, ADD_AMBIENCE, infer_schema=True)
    assert_rows(
        stages.read(ADD_AMBIENCE.stage, None).select("chain", "attributes.Parking"),
        [("x", "True")],
    )
    assert_rows(stages.read(FINAL.stage, None).select("chain", "WiFi"), [("x", False)])


@pytest.mark.parametrize("file_format", ["json", "parquet"])
def test_undeclared_fields_in_raw_lines_are_preserved_regardless_of_name_or_type(
    spark, workspace, file_format
):
    listings = [
        {
            "categories": "Restaurants",
            "a.b`": 'say "hi"',
            "hours": {"Note": [1, {"x": None}]},
            "NAME": "clash",
        },
        {
            "categories": "restaurant",
            "a.b`": {"k": True},
            "attributes": {"Parking": 2, "WiFi": "free"},
            "none": None,
        },
        {"categories": "Restaurants", "attributes": "None", "stars": "n/a"},
        {"categories": ["Restaurants"], "other": 1},
    ]
    # The malformed line is synthetic.
    lines = [
        (n, datetime(2024, 1, 1), line)
        for n, line in enumerate([*map(json.dumps, listings), "{cut", " "])
    ]
    stages = replace(workspace.stages, file_format=file_format)
    stage_dfs = build_listing_from_lines(
        make_df(spark, "business_lines", lines), stages
    )

    top_level = [(0, "a.b`", 'say "hi"'), (1, "a.b`", '{"k":true}'), (2, None, None)]
    nested = [(0, "hours.Note", '[1,{"x":null}]'), (1, "attributes.Parking", "2")]
    expected = [
        (step.stage, *row)
        for step in STEPS
        for row in (top_level if step is FINAL else top_level + nested)
    ]
    assert_rows(build_undeclared_fields_report(stage_dfs), expected)
    assert_rows(
        stage_dfs[FINAL.stage].select("line_id", "WiFi"),
        [(0, False), (1, True), (2, False)],
    )
    assert_rows(
        stages.read(MALFORMED_STAGE, None).select("line_id", "line"), [(4, "{cut")]
    )


def test_attributes_missing_from_all_listings_default_to_false(spark, tmp_path):
    line = '{"business_id": "b", "address": "", "city": "", "state": "", "postal_code": "", "categories": "Restaurant"}'
    (tmp_path / "business.json").write_text(line)
    assert true_flags(
        build_restaurant_listing(read_files(spark, str(tmp_path), "json"))
    ) == {"b": set()}


def test_listing_uses_single_column_pruned_scan_without_shuffle(spark, odd_snapshot):
    plan = physical_plan(
        build_restaurant_listing(read_table(spark, odd_snapshot, "business"))
    )
    assert (
        plan.count("FileScan") == 1 and "Exchange" not in plan and "hours" not in plan
    )


def test_missing_input_stage_raises_without_writing_output(workspace):
    with pytest.raises(StageError, match="restaurants_filtered is missing"):
        rerun_step(workspace.stages, ADD_ATTRIBUTES)
    assert not Path(workspace.stages.path(ADD_ATTRIBUTES.stage)).exists()
    assert workspace.stages.read(FILTER.stage, BUSINESS, missing_ok=True).count() == 0


def test_empty_stage_does_not_overwrite_downstream_stages(spark, workspace):
    build_listing(workspace.dumps.read("business"), workspace.stages)
    with pytest.raises(StageError, match="restaurants_filtered is empty"):
        build_listing(
            make_df(
                spark, "business", [{"business_id": "b", "categories": "Florists"}]
            ),
            workspace.stages,
        )
    assert true_flags(FINAL.stored(workspace.stages)) == TRUE_FLAGS


def test_resume_skips_complete_stages_and_rebuilds_from_incomplete_stage(workspace):
    business = workspace.dumps.read("business")
    stages = workspace.stages
    build_listing(business, stages)
    Path(stages.path(ADD_AMBIENCE.stage), SUCCESS_MARKER).unlink()
    before = [get_stage_file_mtimes(stages, step) for step in STEPS]

    assert build_listing(business, stages, resume=True) == [FILTER, ADD_ATTRIBUTES]
    assert [
        get_stage_file_mtimes(stages, step) == mtimes
        for step, mtimes in zip(STEPS, before)
    ] == [True, True, False, False]
    assert true_flags(FINAL.stored(stages)) == TRUE_FLAGS


def test_resume_rebuilds_stale_stages(workspace):
    business = workspace.dumps.read("business")
    stages = workspace.stages
    build_listing(business, stages)
    newer_dump = business.filter(business.business_id == PIZZA)
    build_listing(newer_dump, stages, store=[FILTER])
    assert build_listing(newer_dump, stages, resume=True) == [FILTER]
    assert list(true_flags(FINAL.stored(stages))) == [PIZZA]
