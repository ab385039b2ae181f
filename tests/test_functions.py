"""Tests for the column expressions that parse the dumps' text formats. The malformed inputs are synthetic."""

import csv
import io
import random
from collections.abc import Callable, Iterator
from datetime import date, datetime

import pytest
from pyspark.sql import Column
from pyspark.sql.functions import col, lit, struct, transform

from dinemart.functions.csv_text import parse_csv_fields, csv_records, whole_number
from dinemart.functions.dates import calendar_day, leading_day, wall_clock_time
from dinemart.functions.flags import flag_map, offers
from dinemart.functions.hours import (
    daily_period,
    has_valid_day,
    is_open_at,
    weekly_periods,
)
from dinemart.functions.json_text import blank_strings, is_json_object
from dinemart.functions.lists import entries, labels, piece_count, pieces
from dinemart.schemas import WEEKDAYS
from tests.support import make_df, session_config


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def expect(request, spark) -> Iterator[Callable]:
    """Check an expression against a mapping of input text to expected result, with Spark's ANSI mode on and off."""

    def assert_results(expression: Callable[[Column], Column], expected: dict) -> None:
        df = make_df(spark, "text string", [(text,) for text in expected]).select(
            "text", expression(col("text"))
        )
        assert dict(df.collect()) == expected

    with session_config(spark, {"spark.sql.ansi.enabled": request.param}):
        yield assert_results


def test_calendar_day_parses_full_and_partial_dates(expect):
    valid = {
        "2013-10-05 00:01:02": date(2013, 10, 5),
        " 2013-10-05Tanything ": date(2013, 10, 5),
        "2013-1-5": date(2013, 1, 5),
        "2013-02": date(2013, 2, 1),
        "2013": date(2013, 1, 1),
    }
    invalid = [
        None,
        "",
        "unknown",
        "05/10/2013",
        "2013-02-30",
        "2013-10-05x",
        "+2013-10-05",
        "20131",
        "2013-10 x",
    ]
    expect(calendar_day, valid | dict.fromkeys(invalid))


def test_leading_day_requires_full_date_and_ignores_suffix(expect):
    valid = {"2020-02-29": date(2020, 2, 29), " 2020-02-29junk": date(2020, 2, 29)}
    expect(
        leading_day,
        valid
        | dict.fromkeys([None, "2021-02-29", "2020-2-9 10:00", "2020", "\t2020-02-29"]),
    )


def test_wall_clock_time_requires_exact_format_and_ignores_dst(expect):
    invalid = [
        "2020-03-08",
        "2020-03-08T02:30:00",
        "2020-03-08 24:00:00",
        "2020-03-08 02:30:60",
        "2020-03-08 2:3:4",
    ]
    expect(
        wall_clock_time,
        {"2020-03-08 02:30:00": datetime(2020, 3, 8, 2, 30)} | dict.fromkeys(invalid),
    )


def test_list_parsing_keeps_empty_elements_except_in_labels(expect):
    expect(pieces, {"a, b,": ["a", " b", ""], "": [""], None: None})
    expect(piece_count, {"é, b,": 3, "": 1, "x ,y": 2, None: None})
    expect(entries, {"a, b,a ,": ["a", "b", ""], "\ta": ["\ta"], None: None})
    expect(labels, {"a, b,a ,": ["a", "b"], " , ": [], None: None})


def test_only_wifi_counts_free_as_offered(expect):
    yes = ["True", "true", "u'True'"]
    no = ["False", "None", "u'no'", "'paid'", " True", "'true", "U'true'", "", None]
    free = ["u'free'", "'FREE'", "free"]
    expect(
        lambda value: offers("WiFi", value),
        dict.fromkeys(yes + free, True) | dict.fromkeys(no, False),
    )
    expect(
        lambda value: offers("GoodForKids", value),
        dict.fromkeys(yes, True) | dict.fromkeys(no + free, False),
    )


def test_flag_map_parses_entire_input_or_returns_null(expect):
    valid = {
        "{'casual': True, 'divey': False}": {"casual": True, "divey": False},
        ' { "casual" :true,"loud":null } ': {"casual": True, "loud": None},
        "{'Truely': True, 'isFalse': False}": {"Truely": True, "isFalse": False},
        "{}": {},
    }
    repairable = {"{u'casual': True, 'menu': None}": {"casual": True, "menu": None}}
    invalid = [
        None,
        "",
        "None",
        "{'a': 'yes', 'b': True}",
        "{'a': 1}",
        "{'a': True",
        "{'a': True,}",
        "[{'a': True}]",
    ]
    invalid += ["{'a': True} x", "{'a': True}\f"]
    expect(flag_map, valid | dict.fromkeys([*repairable, *invalid]))
    expect(
        lambda text: flag_map(text, lenient=True),
        valid | repairable | dict.fromkeys(invalid),
    )


def sunday_hours(text: Column) -> Column:
    return struct(
        *(
            (text if day == "Sunday" else lit(None).cast("string")).alias(day)
            for day in WEEKDAYS
        )
    )


def test_hours_can_span_midnight_and_invalid_hours_yield_no_period(expect):
    valid = {"9:0-17:30": (540, 510), "18:00-02:0": (1080, 480), "0:0-0:0": (0, 1440)}
    invalid = ["closed", "9:0-", "24:0-3:0", "9:60-10:0", " 9:0-10:0", "9:0-10:0\n"]
    expect(daily_period, valid | dict.fromkeys([*invalid, None], (None, None)))
    expect(
        lambda text: has_valid_day(sunday_hours(text)),
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False),
    )


def test_sunday_overnight_hours_wrap_into_monday(expect):
    periods = weekly_periods(sunday_hours(lit("18:0-2:0")))
    inside = ["2024-01-07 18:00:00", "2024-01-08 01:59:59"]
    outside = ["2024-01-07 17:59:59", "2024-01-08 02:00:00"]
    expect(
        lambda text: is_open_at(periods, wall_clock_time(text)),
        dict.fromkeys(inside, True) | dict.fromkeys(outside, False),
    )


def test_is_json_object_requires_single_complete_object(expect):
    valid = ["{}", ' {"a": [1, {"b": "}"}]}\r\n', '{"__seal": "1"}']
    invalid = [
        None,
        "",
        "null",
        "[{}]",
        '{"a": 1',
        '{"a": 1} x',
        "{}{}",
        "{},{}",
        "{}]",
        "{'a': 1}",
        '{"a": NaN}',
    ]
    expect(is_json_object, dict.fromkeys(valid, True) | dict.fromkeys(invalid, False))


def test_blank_strings_preserves_keys_and_structure(expect):
    expect(
        blank_strings,
        {
            r'{"a" : "x\": ", "b":["y",1],"c":{"d":""}}': '{"a" : "", "b":["",1],"c":{"d":""}}'
        },
    )


def test_whole_number_parses_only_64_bit_integers(expect):
    expect(
        whole_number,
        {"-7": -7, "+7": 7}
        | dict.fromkeys(["1.0", " 1", "", "many", "9223372036854775808"]),
    )


def test_csv_text_round_trips_random_fields(expect):
    rng = random.Random(0)
    expected = {}
    for line_end in ["\n", "\r\n"] * 30:
        records = [
            ["".join(rng.choices('a é,"\n\\', k=rng.randrange(5))) for _ in range(3)]
            for _ in range(4)
        ]
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=line_end).writerows(records)
        expected[buffer.getvalue()] = [
            [field or None for field in record] for record in records
        ]
    expect(
        lambda text: transform(
            csv_records(text), lambda record: parse_csv_fields(record)
        ),
        expected,
    )


def test_unclosed_csv_quote_consumes_rest_of_long_input(expect):
    long_field = 'x""\n' * 100_000
    expect(csv_records, {f'a\n\nb,"{long_field}': ["a", f'b,"{long_field}']})
