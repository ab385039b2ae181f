"""Tests for the data quality audits on small, hand-checkable inputs. The malformed ids and lists are synthetic."""

from datetime import datetime

from dinemart.quality.counters import find_overcounted_checkins, recover_tip_keys
from dinemart.quality.listings import count_changes_per_dump
from tests.support import an_id, assert_rows, make_df


def test_malformed_tip_key_is_recovered_only_on_unique_match(spark):
    bistro = an_id("Bistro")
    north = an_id("chainstoreNorth")
    south = an_id("chainstoreSouth")
    business = make_df(
        spark,
        "business",
        [{"business_id": business_id} for business_id in (bistro, north, south)],
    )
    expected = [
        (f"  {bistro}", 2, bistro, "padded", 22),
        (f"{bistro.upper()} and junk", 1, bistro, "case", 22),
        ("chainstoreN", 1, north, "cut_short", 11),
        ("chainstore", 1, None, None, 10),
        ("Bistro", 1, bistro, "cut_short", 6),
        ("", 1, None, None, 0),
    ]
    raw_ids = [
        bistro,
        f"{north}junk",
        None,
        *(raw_id for raw_id, tip_count, *_ in expected for _ in range(tip_count)),
    ]
    assert_rows(
        recover_tip_keys(
            business, make_df(spark, "tip", [(raw_id,) for raw_id in raw_ids])
        ),
        expected,
    )


def test_checkin_overcount_is_broken_down_by_empty_invalid_and_duplicate_entries(spark):
    noon = "2020-01-01 12:00:00"
    evening = "2020-01-01 19:00:00"
    checkins = [
        ("dirty", f"{noon}, junk, {evening},"),
        ("dirty", noon),
        ("clean", noon),
        ("none", None),
        (None, ""),
    ]
    assert_rows(
        find_overcounted_checkins(make_df(spark, "checkin", checkins)),
        [("dirty", 5, 2, 1, 1, 1)],
    )


def test_changes_are_attributed_to_source_dump(spark):
    first_dump_at = datetime(2024, 1, 1)
    second_dump_at = datetime(2024, 1, 8)
    versions = [
        ("old", 1, "Roma", "Alder", "XA", 1, None),
        ("old", 2, "Roma", None, "XA", 0, first_dump_at),
        ("old", 3, "Roma II", None, "XA", 1, second_dump_at),
        ("new", 1, "Inn", "Alder", "XA", 0, second_dump_at),
    ]
    tracked_schema = "name string, city string, state string, is_open bigint"
    history = make_df(
        spark,
        f"business_id string, version int, {tracked_schema}, valid_from timestamp_ntz",
        versions,
    )
    assert_rows(
        count_changes_per_dump(history),
        [(first_dump_at, 0, 0, 1, 1, 0), (second_dump_at, 1, 1, 0, 0, 1)],
    )
