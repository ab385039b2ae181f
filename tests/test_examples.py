"""Tests for reports, audits and analyses on small inputs with hand-computed expected results.

All rows are synthetic, including the malformed ones.
"""

import json
from collections.abc import Callable
from datetime import date, datetime
from itertools import product

import pytest
from pyspark.sql import DataFrame

from dinemart.catalog import discover_queries
from dinemart.schemas import AMBIENCES, SERVICES
from tests.support import an_id, assert_rows, write_snapshot

LONG_ID = an_id("long")


@pytest.fixture
def ask(spark, tmp_path) -> Callable[..., DataFrame]:
    """Provide a function that runs a named query on a snapshot containing only the given rows."""
    return lambda name, **tables: discover_queries()[name](
        spark, write_snapshot(tmp_path, **tables)
    )


def restaurant(key: str, **fields: object) -> dict:
    return {"business_id": key, "categories": "Restaurants", **fields}


def shop(key: str, **fields: object) -> dict:
    return {"business_id": key, "categories": "Florists", **fields}


def reviews(*rows: tuple) -> list[dict]:
    """Build review records from (user_id, business_id, stars, date) tuples and append a duplicate of the first."""
    columns = ("review_id", "user_id", "business_id", "stars", "date")
    records = [dict(zip(columns, (f"r{i}", *row))) for i, row in enumerate(rows)]
    return records + records[:1]


def users(**friends_by_user: str | None) -> list[dict]:
    return [
        {"user_id": user_id, "friends": friends}
        for user_id, friends in friends_by_user.items()
    ]


def make_flag_row(
    key: int | None, flag_names: tuple[str, ...], *enabled_flags: str
) -> tuple:
    return key, *(name in enabled_flags for name in flag_names)


def make_noon_checkins(*days: str) -> str:
    return ", ".join(f"{day} 12:00:00" for day in days)


def test_geography_activity_rollup(ask):
    locations = [
        (1, "XA", "Alder"),
        (1, "XA", "Alder"),
        (2, "XA", None),
        (3, "XA", "Birch"),
        (3, "XA", "birch"),
    ]
    fact = [
        ("a", 1, 0, 0, 5, 1),
        ("a", 1, 0, 0, 5, None),
        (None, 2, 0, 0, None, 2),
        ("c", 3, 0, 0, 7, 0),
        ("d",),
    ]
    assert_rows(
        ask("geography_activity_rollup", fact=fact, dim_geographie=locations),
        [
            ("city", "XA", "Alder", 2, 10, 1),
            ("city", "XA", None, 1, 0, 2),
            ("city", None, None, 2, 7, 0),
            ("state", "XA", None, 3, 10, 3),
            ("state", None, None, 2, 7, 0),
            ("total", None, None, 5, 17, 3),
        ],
    )


def test_ambience_popularity_by_state(ask):
    ambiences = [
        make_flag_row(1, AMBIENCES, "casual", "trendy"),
        make_flag_row(2, AMBIENCES, "divey"),
        make_flag_row(3, AMBIENCES, "classy"),
    ]
    ambiences.append(make_flag_row(3, AMBIENCES))
    fact = [
        ("a", 1, 1, 0, 6),
        ("b", 1, 1, 0, None),
        ("c", 1, 2, 0, None),
        ("d", 1, 3, 0, 99),
        ("e", 9, 1, 0, 99),
    ]
    actual = ask(
        "ambience_popularity_by_state",
        fact=fact,
        dim_geographie=[(1, None, "X")],
        dim_ambience=ambiences,
    )
    assert_rows(
        actual,
        [
            (None, "casual", 2, 6, 6.0, 1),
            (None, "trendy", 2, 6, 6.0, 1),
            (None, "divey", 1, 0, None, 3),
        ],
    )


def test_service_attribute_cube(ask):
    fact = [("a", 0, 0, 1, 3, None), ("b", 0, 0, 2, 4, 1), ("c", 0, 0, None, 9, 9)]
    actual = ask(
        "service_attribute_cube",
        fact=fact,
        dim_attributes=[make_flag_row(1, SERVICES, "WiFi"), make_flag_row(2, SERVICES)],
    )
    totals_by_wifi = [(True, 1, 3, 0), (False, 1, 4, 1), (None, 2, 7, 1)]
    assert_rows(
        actual,
        [
            (*other_flags, *row)
            for other_flags in product([False, None], repeat=3)
            for row in totals_by_wifi
        ],
    )


def test_top_restaurants_per_city(ask):
    business = [
        *(restaurant(key, city="A") for key in ["b", "C", "d", "e", "f", LONG_ID]),
        restaurant("g"),
        shop("s"),
    ]
    actual = ask(
        "top_restaurants_per_city",
        business=business,
        checkin=[("f", ","), ("s", ",,")],
        tip=[(LONG_ID + "x",)],
    )
    expected = [
        ("f", 1, 2, 0),
        (LONG_ID, 2, 0, 1),
        ("C", 3, 0, 0),
        ("b", 4, 0, 0),
        ("d", 5, 0, 0),
        ("g", 1, 0, 0),
    ]
    assert_rows(actual.select("business_id", "position", "checkins", "tips"), expected)


def test_checkin_weekday_hour_profile(ask):
    sunday_and_monday = "2023-01-01 23:59:59, 2023-01-02 00:00:00, 2023-01-09 00:30:00,2023-01-09 00:30:00, junk"
    checkin = [
        ("a", sunday_and_monday),
        ("b", make_noon_checkins("2023-01-04")),
        ("s", make_noon_checkins("2023-01-04")),
    ]
    business = [restaurant("a", state="XA"), restaurant("b"), shop("s", state="XA")]
    actual = ask("checkin_weekday_hour_profile", business=business, checkin=checkin)
    assert_rows(
        actual, [("XA", 7, 23, 1, 0.25), ("XA", 1, 0, 3, 0.75), (None, 3, 12, 1, 1.0)]
    )


def test_checkin_monthly_trend(ask):
    checkin = [
        (
            "a",
            make_noon_checkins("2020-01-05", "2020-01-05", "2020-01-31", "2021-02-01"),
        )
    ]
    actual = ask(
        "checkin_monthly_trend", business=[restaurant("a")], checkin=checkin
    ).drop("state")
    first_quarter = [
        (date(2020, 1, 1), 3, 3.0, None),
        (date(2020, 2, 1), 0, 1.5, None),
        (date(2020, 3, 1), 0, 1.0, None),
    ]
    inactive_months = [(date(2020, month, 1), 0, 0.0, None) for month in range(4, 13)]
    assert_rows(
        actual,
        [
            *first_quarter,
            *inactive_months,
            (date(2021, 1, 1), 0, 0.0, 3),
            (date(2021, 2, 1), 1, 1 / 3, 0),
        ],
    )


def test_checkins_outside_hours(ask):
    within_hours = ["2023-01-01 22:00:00", "2023-01-02 01:59:59", "2023-01-02 09:00:00"]
    outside_hours = [
        "2023-01-02 02:00:00",
        "2023-01-02 17:30:00",
        "2023-01-03 12:00:00",
        "2023-01-01 21:59:59",
    ]
    hours = {"Sunday": "22:0-2:0", "Monday": "09:00-17:30", "Tuesday": "closed"}
    business = [
        *(restaurant(key, hours=hours) for key in "ac"),
        restaurant("b", hours={"Monday": "25:0-3:0"}),
    ]
    checkin = [(key, ", ".join(within_hours + outside_hours)) for key in "ab"]
    assert_rows(
        ask("checkins_outside_hours", business=business, checkin=checkin), [("a", 7, 4)]
    )


def test_checkins_around_reviews(ask):
    timestamps = make_noon_checkins(
        "2021-02-28",
        "2021-03-01",
        "2021-03-30",
        "2021-03-31",
        "2021-04-30",
        "2021-05-01",
    )
    review = reviews(
        *(("u", key, 9.0, "2021-03-31") for key in "abs"), ("u", "a", 1.0, "unknown")
    )
    tables = {
        "business": [restaurant("a"), restaurant("b"), shop("s")],
        "checkin": [("a", timestamps), ("s", timestamps)],
    }
    actual = ask("checkins_around_reviews", review=review, **tables)
    assert_rows(
        actual,
        [
            ("r0", "a", 9.0, date(2021, 3, 31), 2, 1),
            ("r1", "b", 9.0, date(2021, 3, 31), 0, 0),
        ],
    )


def test_category_rating_pivot(ask):
    categories_by_id = {"a": "Restaurants, Pizza,pizza ,", "b": "Bars,restaurants"}
    business = [
        restaurant(key, categories=categories)
        for key, categories in categories_by_id.items()
    ]
    actual = ask(
        "category_rating_pivot",
        business=business,
        review=reviews(*(("u", "a", stars) for stars in (5.0, 2.0, 4.5))),
    )
    rating_stats = (0, 1, 0, 0, 1, 3.5)
    assert_rows(
        actual,
        [
            ("restaurants", 2, *rating_stats),
            ("pizza", 1, *rating_stats),
            ("bars", 1, 0, 0, 0, 0, 0, None),
        ],
    )


def test_restaurant_rating_trend(ask):
    ratings = [
        (5.0, "2018-01-01"),
        (4.0, "2018-12-31"),
        (3.0, "2019-06-01"),
        (2.0, "2021-01-01"),
        (0.0, "2020-01-01"),
    ]
    review = reviews(*(("u", "a", *rating) for rating in ratings))
    actual = ask("restaurant_rating_trend", business=[restaurant("a")], review=review)
    assert_rows(
        actual,
        [
            ("a", 2018, 2, 4.5, 4.5, None),
            ("a", 2019, 1, 3.0, 4.0, 4.5),
            ("a", 2021, 1, 2.0, 3.5, None),
        ],
    )


def test_elite_rating_comparison(ask):
    user_rows = [{"user_id": "e", "elite": "2019, 20,20"}, {"user_id": "n"}]
    ratings = [
        ("e", 5.0, 2020),
        ("e", 2.0, 2020),
        ("e", 1.0, 2021),
        ("n", 4.0, 2021),
        ("unknown", 1.0, 2021),
    ]
    review = reviews(
        *((user_id, "b", stars, f"{year}-05-05") for user_id, stars, year in ratings)
    )
    actual = ask("elite_rating_comparison", users=user_rows, review=review)
    assert_rows(actual, [(2020, True, 2, 1, 3.5, 0.5), (2021, False, 2, 2, 2.5, 0.5)])


def test_reviewer_cohort_retention(ask):
    user_rows = [
        *({"user_id": user_id, "member_since": " 2019-12-31"} for user_id in "abcd"),
        {"user_id": "undated"},
    ]
    review = reviews(
        ("a", "x", 1.0, "2019-01-01"),
        ("a", "x", 1.0, "2021-01-01"),
        ("c", "x", 1.0, "2018-01-01"),
    )
    tip = [
        {"user_id": user_id, "date": "2021-07-07"} for user_id in ("a", "b", "undated")
    ]
    actual = ask("reviewer_cohort_retention", users=user_rows, review=review, tip=tip)
    assert_rows(actual, [(2019, 0, 1, 4, 0.25), (2019, 2, 2, 4, 0.5)])


def test_user_activity_summary(ask):
    review = reviews(("a", LONG_ID, 1.0, "2020-02-02"), ("a", None, 1.0, "unknown"))
    tip = [(LONG_ID + "junk", 0, "2019-01-01", "", "a")] * 2 + [
        ("other", 0, None, "", "a")
    ]
    actual = ask(
        "user_activity_summary",
        users=users(a="a, b,b, None,, stranger", b=None),
        review=review,
        tip=tip,
    )
    assert_rows(
        actual,
        [
            ("a", 2, 2, 3, 2, date(2019, 1, 1), date(2020, 2, 2)),
            ("b", 0, 0, 0, 0, None, None),
        ],
    )


def test_business_schema_inference(ask):
    records = [
        {
            "stars": 4,
            "hours": {"Monday": "x", "Note": True},
            "mixed": {"a": 1},
            "none": None,
            "Name": [{"b": 1}],
        },
        {"stars": 4.5, "hours": None, "mixed": 2, "is_open": 1},
    ]
    lines = [
        (i, datetime(2024, 1, 1), line)
        for i, line in enumerate([*map(json.dumps, records), '{"cut": 1'])
    ]
    assert_rows(
        ask("business_schema_inference", business_lines=lines),
        [
            ("stars", "double", 2, True),
            ("is_open", "bigint", 1, True),
            ("hours", "struct", 1, True),
            ("hours.Monday", "string", 1, True),
            ("hours.Note", "boolean", 1, False),
            ("mixed", "string", 2, False),
            ("none", "string", 0, False),
            ("Name", "array", 1, False),
        ],
    )


def test_city_spelling_map(ask):
    expected = [
        ("XA", "new  york", "new  york", 2),
        ("XA", " NEW YORK", "new  york", 1),
    ]
    expected += [
        ("XA", "Néw York", "Néw York", 1),
        (None, "b", "B", 1),
        (None, "B", "B", 1),
    ]
    raw_locations = [
        ("XA", " "),
        *(
            (state, city)
            for state, city, _, listing_count in expected
            for _ in range(listing_count)
        ),
    ]
    business = [
        shop(str(i), state=state, city=city)
        for i, (state, city) in enumerate(raw_locations)
    ]
    assert_rows(ask("city_spelling_map", business=business), expected)


def test_dimension_key_audit(ask):
    locations = [
        (1, "XA", "A"),
        (2, None, None),
        (2, None, None),
        (3, "XA", "A"),
        (3, "XA", None),
        (4,),
        (None,),
    ]
    fact = [("a", 1), ("a", 1), ("b", 3), ("c", 5), ("d", None)]
    actual = ask("dimension_key_audit", fact=fact, dim_geographie=locations)
    audit_rows = [
        (1, 1, 1, 2, "ok"),
        (2, 2, 1, 0, "repeated"),
        (3, 2, 2, 1, "conflicting"),
        (4, 1, 1, 0, "unused"),
    ]
    assert_rows(
        actual,
        [("dim_geographie", *row) for row in [*audit_rows, (5, 0, 0, 1, "missing")]],
    )


def test_reference_integrity_audit(ask):
    activity_tables = {
        "checkin": [(LONG_ID,), (LONG_ID.upper(),), (LONG_ID.upper(),), (None,)],
        "tip": [(LONG_ID + "junk", 0, "", "", "u "), ("short", 0, "", "", "v")],
        "review": reviews((None, LONG_ID + "junk")),
    }
    assert_rows(
        ask(
            "reference_integrity_audit",
            business=[shop(LONG_ID)],
            users=users(u=None),
            **activity_tables,
        ),
        [
            ("checkin.business_id", 4, 1, 2, 1),
            ("tip.business_id", 2, 0, 1, 1),
            ("tip.user_id", 2, 0, 2, 2),
            ("review.business_id", 2, 0, 2, 1),
            ("review.user_id", 2, 2, 0, 0),
            ("fact.business_id", 0, 0, 0, 0),
        ],
    )


def test_counter_drift_report(ask):
    fact = [
        (LONG_ID, 0, 0, 0, 3, 0),
        (LONG_ID, 0, 0, 0, 2, 0),
        ("idle", 0, 0, 0, None, 0),
        (None, 0, 0, 0, 9, 9),
    ]
    actual = ask(
        "counter_drift_report",
        fact=fact,
        checkin=[(LONG_ID, "x,"), (LONG_ID, ""), (LONG_ID,)],
        tip=[(LONG_ID + "junk",)],
    )
    assert_rows(
        actual,
        [
            (LONG_ID, "nbchekin", 2, 3, 1),
            (LONG_ID, "nbtip", 0, 1, 2),
            ("idle", "nbchekin", None, 0, 1),
        ],
    )


def test_source_column_profile(ask):
    actual = ask(
        "source_column_profile",
        checkin=[("é🍕é",), ("é🍕é",), ("É🍕É",), ("  ",), ("",), (None,)],
    )
    checkin_profile = [
        ("checkin", "business_id", 6, 1, 2, 4, 0, 3),
        ("checkin", "date", 6, 6, 0, 0, None, None),
    ]
    tip_profile = [
        ("tip", column, 0, 0, 0, 0, None, None)
        for column in ("business_id", "date", "text", "user_id")
    ]
    assert_rows(
        actual.filter("table_name IN ('checkin', 'tip')"), checkin_profile + tip_profile
    )


def test_flag_rule_comparison(ask):
    business = [
        restaurant(
            "a",
            attributes={
                "WiFi": "u'free'",
                "GoodForKids": "False",
                "Ambience": "{'casual': True}",
            },
        ),
        restaurant(
            "b",
            attributes={
                "WiFi": "'paid'",
                "Ambience": "{'casual': True, 'divey': None}",
            },
        ),
        shop("s", attributes={"WiFi": "'paid'"}),
    ]
    counts = {"WiFi": (2, 1, 1), "GoodForKids": (1, 0, 1), "casual": (1, 2, 1)}
    expected = [
        (flag, *counts.get(flag, (0, 0, 0))) for flag in (*SERVICES, *AMBIENCES)
    ]
    assert_rows(ask("flag_rule_comparison", business=business), expected)


def test_friend_list_audit(ask):
    actual = ask(
        "friend_list_audit",
        users=users(a="b, b,c, a, B, None,", b="a", c="None", d=None),
    )
    counts_by_kind = [
        ("mutual", 3, 2, 2),
        ("one_sided", 1, 1, 1),
        ("self", 1, 1, 1),
        ("unknown", 1, 1, 1),
    ]
    assert_rows(actual, [*counts_by_kind, ("placeholder", 3, 3, 2)])


def test_friend_led_reviews(ask):
    user_rows = users(
        lead="near, far, same", near="lead", far="lead", same="lead", fan="lead"
    )
    first_review_dates = {
        "lead": "03-01",
        "near": "03-31",
        "far": "04-01",
        "same": "03-01",
        "fan": "03-02",
        "stranger": "03-02",
    }
    review = reviews(
        *(
            (user_id, "a", 3.0, f"2021-{day}")
            for user_id, day in [*first_review_dates.items(), ("lead", "03-20")]
        )
    )
    assert_rows(
        ask(
            "friend_led_reviews",
            business=[restaurant("a")],
            users=user_rows,
            review=review,
        ),
        [("a", 6, 1)],
    )


def test_friend_triangles(ask):
    actual = ask(
        "friend_triangles",
        users=users(a="b, c, d, d", b="a, c", c="a, b", d="a, b", e="a"),
    )
    assert_rows(
        actual,
        [
            ("a", 3, 1, 1 / 3),
            ("b", 2, 1, 1.0),
            ("c", 2, 1, 1.0),
            ("d", 1, 0, None),
            ("e", 0, 0, None),
        ],
    )


def test_friend_components(ask):
    actual = ask(
        "friend_components",
        users=users(a="b", b=None, Z="b", d="stranger", e="stranger, e"),
    )
    assert_rows(
        actual,
        [("a", "Z", 3), ("b", "Z", 3), ("Z", "Z", 3), ("d", "d", 1), ("e", "e", 1)],
    )


def test_elite_distance(ask):
    elite_years = {"x": "None, 20", "Y": "2019", "lost": "20x9,"}
    user_rows = [
        row | {"elite": elite_years.get(row["user_id"])}
        for row in users(x="m", Y=None, m="Y", far="m", lost="")
    ]
    actual = ask("elite_distance", users=user_rows)
    assert_rows(
        actual,
        [
            ("x", 0, "x"),
            ("Y", 0, "Y"),
            ("m", 1, "Y"),
            ("far", 2, "Y"),
            ("lost", None, None),
        ],
    )


def test_frequent_offer_sets(ask):
    business = [
        restaurant(key, categories="Restaurants, Thai", attributes={"WiFi": "u'free'"})
        for key in "ab"
    ]
    business += [
        restaurant("c", categories="Restaurants, Rare", attributes={"WiFi": "'no'"})
    ]
    business += [restaurant(str(i)) for i in range(37)]
    itemsets = [
        "WiFi",
        "thai",
        "WiFi,restaurants",
        "WiFi,thai",
        "restaurants,thai",
        "WiFi,restaurants,thai",
    ]
    expected = [
        ("restaurants", 1, 40),
        *((itemset, itemset.count(",") + 1, 2) for itemset in itemsets),
    ]
    assert_rows(ask("frequent_offer_sets", business=business), expected)


def test_business_history(ask):
    january, february, march, april = (
        datetime(2024, month, 1) for month in range(1, 5)
    )
    updates = [
        (april, "a", "Old"),
        (february, "a", "Ignored"),
        (february, "a", "New"),
        (january, "a", "Old"),
    ]
    updates += [(march, "a", "New"), (march, "b", None)]
    lines = [
        (i, dumped_at, json.dumps({"business_id": key, "name": name}))
        for i, (dumped_at, key, name) in enumerate(updates)
    ]
    actual = ask(
        "business_history", business=[shop("a", name="Old")], business_lines=lines
    )
    versions = [
        ("a", 1, "Old", None, february),
        ("a", 2, "New", february, april),
        ("a", 3, "Old", april, None),
    ]
    assert_rows(
        actual.drop("city", "state", "is_open"),
        [*versions, ("b", 1, None, march, None)],
    )


def test_tip_line_key_filter(ask):
    content = f'{LONG_ID},header\r\n{LONG_ID},1,"two\n{"é" * 22}\r\n"{LONG_ID}",2\n{LONG_ID}x,3\n {LONG_ID[1:]}'
    actual = ask("tip_line_key_filter", tip_files=[(1, content), (2, LONG_ID)])
    assert_rows(actual, [(LONG_ID, 2), ("é" * 22, 1), (f" {LONG_ID[1:]}", 1)])


def test_fact_deduplication(ask):
    expected = [
        ("a", 1, 1, 1, 2, 0),
        ("b", None, None, None, 5, None),
        *[(None, 1, 1, 1, 1, 1)] * 2,
    ]
    duplicates = [("a", 1, 1, None, 9, 9), ("a", 1, 1, 1, 1, 7), expected[1]]
    assert_rows(ask("fact_deduplication", fact=duplicates + expected), expected)


def test_known_friend_load(ask):
    actual = ask(
        "known_friend_load", users=users(a="b, b,a, C, c , None,", b="None", c=None)
    )
    assert_rows(actual, [("a", "b"), ("a", "c")])


def test_elite_year_load(ask):
    actual = ask(
        "elite_year_load",
        users=[
            {"user_id": "a", "elite": "2019, 2019,20,20,n/a,,123"},
            {"user_id": "b"},
        ],
    )
    assert_rows(actual, [("a", 2019), ("a", 2020)])
