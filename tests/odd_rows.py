"""A small snapshot covering every known edge case in the source dumps.

All data is synthetic, including the deliberately malformed lines and files.
"""

import json
from datetime import datetime

from dinemart.schemas import AMBIENCES, SERVICES
from tests.support import an_id

PIZZA, TWIN, CAFE, INN, SHOP, BLANK, EAST, WEST, NEW, GHOST = map(
    an_id,
    ("pizza", "Pizza", "cafe", "inn", "shop", "blank", "east", "west", "new", "ghost"),
)
ANN, BOB, CAT, DAN, EVE, FAY, NOBODY = map(
    an_id, ("ann", "bob", "Cat", "dan", "eve", "fay", "nobody")
)


def _make_business(business_id: str, categories: str | None, **fields: object) -> dict:
    name_and_address = {
        "name": "Roma",
        "address": "1 Main St",
        "city": "Alder",
        "state": "XA",
        "postal_code": "01",
    }
    numeric_defaults = {
        "latitude": 45.0,
        "longitude": 7.0,
        "stars": 4.0,
        "review_count": 3,
        "is_open": 1,
    }
    return {
        "business_id": business_id,
        "categories": categories,
        **name_and_address,
        **numeric_defaults,
        **fields,
    }


BUSINESS = [
    _make_business(
        PIZZA,
        "Restaurants, Pizza,pizza , ,",
        attributes={
            "WiFi": "u'free'",
            "GoodForKids": "False",
            "Ambience": "{'casual': True, 'divey': False}",
        },
        hours={
            "Monday": "9:0-17:30",
            "Tuesday": "closed",
            "Friday": "0:0-0:0",
            "Sunday": "18:0-2:0",
        },
    ),
    _make_business(
        TWIN,
        "RESTAURANT SUPPLIES",
        name=" ROMÀ ",
        address="1 MAIN ST ",
        city=" alder",
        attributes={
            **dict.fromkeys(SERVICES, "true"),
            "Ambience": "{u'casual': True, 'trendy': None}",
        },
        hours={"Monday": "25:0-3:0", "Tuesday": "9:0-", "Wednesday": " 9:0-10:0"},
    ),
    _make_business(
        CAFE,
        "CAFÉS, Hotelrestaurants",
        name="Rom",
        latitude=45.004,
        attributes={
            "WiFi": "'paid'",
            "OutdoorSeating": "",
            "Ambience": '{"upscale": true, "loud": null}',
        },
        hours={},
    ),
    _make_business(
        INN,
        "restaurant",
        name=None,
        city=None,
        state=None,
        latitude=999.0,
        is_open=None,
        attributes={},
    ),
    _make_business(
        SHOP, "Florists", city="ALDER", attributes={"Ambience": "{'casual': True}"}
    ),
    _make_business(
        BLANK,
        None,
        name="",
        address="",
        city="  ",
        latitude=None,
        stars=None,
        review_count=None,
    ),
    _make_business(
        EAST,
        "Restaurants",
        city="Edge",
        longitude=179.999,
        attributes={"Ambience": "{'casual': 'yes'}"},
    ),
    _make_business(
        WEST,
        "Restaurants",
        city="Edge",
        longitude=-180.0,
        address=" ",
        attributes={"Ambience": "{'cas"},
    ),
]

_JANUARY, _FEBRUARY, _MARCH = (datetime(2024, month, 1, 3) for month in (1, 2, 3))
_LINES = [
    (
        _FEBRUARY,
        json.dumps(
            _make_business(
                PIZZA, "Restaurants", name="Roma II", attributes={"WiFi": "False"}
            )
        ),
    ),
    (
        _MARCH,
        json.dumps(
            _make_business(
                PIZZA,
                "Restaurants",
                hours={"Monday": "1:0-2:0"},
                extra={"deep": {"er": [1]}},
            )
        ),
    ),
    (_JANUARY, json.dumps(_make_business(PIZZA, "Florists", name="late"))),
    (_JANUARY, json.dumps(_make_business(CAFE, "Restaurants", name="first"))),
    (
        _JANUARY,
        json.dumps(
            _make_business(
                CAFE, "Bars", name='same "dump"\n', stars="n/a", review_count="7"
            )
        ),
    ),
    (
        _JANUARY,
        json.dumps(
            _make_business(
                NEW, "restaurants", attributes={"Ambience": "{'divey': True}"}, mixed=1
            )
        ),
    ),
    (
        _FEBRUARY,
        f'  {{"city": "Z\\u00fcrich", "business_id": "{SHOP}", "Name": "other case", "mixed": 1.5}}\t',
    ),
    (
        _FEBRUARY,
        f'{{"business_id": "{INN}", "stars": 4, "open": true, "nothing": null, "odd": {{"a": 1}}}}',
    ),
    (_FEBRUARY, '{"business_id": 17, "odd": "text", "name.first": "dotted"}'),
    (_FEBRUARY, '{"business_id": null}'),
    (_FEBRUARY, "{}"),
    (_MARCH, f'{{"business_id": "{PIZZA}", "name": "cut'),
    (_MARCH, f'{{"business_id": "{PIZZA}"}} trailing'),
    (_MARCH, f'[{{"business_id": "{PIZZA}"}}]'),
    (_MARCH, "{'business_id': 'single quotes'}"),
    (_MARCH, "null"),
    (_MARCH, ""),
    (_MARCH, " \t \u00a0"),
]
BUSINESS_LINES = [
    (line_number, dumped_at, line)
    for line_number, (dumped_at, line) in enumerate(_LINES)
]

CHECKIN = [
    (
        PIZZA,
        "2020-03-02 09:00:00, 2020-03-02 09:30:00,2020-03-02 10:00:01 , 2020-03-02 17:30:00",
    ),
    (
        PIZZA,
        "2020-03-02 09:45:00, 2020-03-08 02:30:00, 2020-03-09 01:59:59, 2021-05-07 23:59:59",
    ),
    (
        PIZZA,
        "2020-02-30 10:00:00, junk,, 2020-03-02, 2020-03-02T09:00:00, 2020-03-02 24:00:00,",
    ),
    *[(CAFE, "2019-12-31 23:50:00, 2020-01-01 00:10:00")] * 2,
    (INN, "2020-04-01 12:00:00"),
    (TWIN, ""),
    (EAST, None),
    (GHOST, "2020-01-01 00:00:00, 2020-01-01 00:00:00, 2020-01-01 00:00:00"),
    (None, "2020-01-01 00:00:00, 2020-01-01 00:00:00, 2020-01-01 00:00:00"),
]

TIP = [
    *[(PIZZA, 1, "2020-03-03 10:00:00", 'two\nlines, "quoted" \\', ANN)] * 2,
    (PIZZA + "junk", None, " 2020-03-01", "carriage\rreturn 🍕", ANN),
    (PIZZA, 2, "2020-03-04T10:00:00", "", ANN),
    (CAFE, 0, "unknown", None, BOB),
    (INN, 5, "2023-01-01 00:00:00", " padded ", None),
    (f" {PIZZA}", 0, "2020-03-02", "shifted id", NOBODY),
    ("short", 0, "02/03/2020", "#hash", CAT),
    ("", 0, "", "empty id", CAT),
    (None, None, None, None, None),
]

_HEADER = "business_id,compliment_count,date,text,user_id"
TIP_FILES = [
    (
        1,
        f'{_HEADER}\n{PIZZA},1,2020-01-01,"a, ""b""\n{CAFE}\n\nc\\",{ANN}\n\n"{PIZZA}",,"", x ,\n',
    ),
    (
        2,
        f'{_HEADER}\r\n{CAFE},-3,d,"one\r\ntwo",{BOB}\r\n{CAFE},many,d,t,u\r\n{CAFE},1,d,t\r\n{CAFE},1,d,t,u,v',
    ),
    (
        3,
        f'{_HEADER}\n{"é" * 22},9223372036854775808,d,t,u\n,,,,\n{INN},1,d,t,"never closed\n{INN},2,d,t,u\n',
    ),
    (4, _HEADER),
    (5, ""),
]

USERS = [
    (
        ANN,
        "Ann",
        1,
        "2015-03-01 10:00:00",
        "2019,20,20",
        f"{BOB}, {CAT},{CAT}, {ANN}, {NOBODY}, None,",
        0,
        4.5,
    ),
    (
        BOB,
        "",
        None,
        "2019-01-05",
        "\v2021 , n/a,, ",
        f"{ANN}, {CAT}, {DAN}",
        None,
        None,
    ),
    (CAT, None, 0, "2013-1-5", "None", f"{ANN}, {BOB}, {DAN}", 3, 1.0),
    (DAN, "Dan", 2, "2021-02-30", "", f"{BOB}, {CAT}, {EVE}", 0, 3.0),
    (EVE, "Eve", 2, " 2022-06-01T08:00:00", None, "None", 0, 3.0),
    (FAY, "Fay", 2, None, None, None, 0, 3.0),
    (an_id("empty"), "Em", 2, "2014", None, "", 0, 3.0),
]

_REVIEWS = [
    (ANN, PIZZA, 5.0, "Fresh and tasty!", "2020-03-02 12:00:00"),
    (ANN, PIZZA, 1.0, 'Stale.\n"Never" again \\', "2023-05-01"),
    (ANN, CAFE, 4.0, "Tasty crème brûlée", "2019-12-02T08:00:00"),
    (BOB, PIZZA, 2.0, "Stale and rude", " 2020-04-01 00:00:00"),
    (BOB, CAFE, 3.0, "", "2021-01-01 00:00:00"),
    (CAT, PIZZA, 10.0, None, "2020-04-02 00:00:00"),
    (CAT, CAFE, None, "No stars", "2021-01-01 00:00:00"),
    (DAN, INN, 4.0, "Fresh", "2023-02-29"),
    (EVE, INN, 4.5, "Half a star", "2021-07-01"),
    (NOBODY, SHOP, 5.0, "Fresh flowers", "2023-01-01 00:00:00"),
    (None, PIZZA, 0.0, "No author", "unknown"),
    (FAY, GHOST, 4.0, "Unknown place", None),
    (FAY, None, 4.0, "No place", "2023-03-03"),
]
REVIEW = [
    (an_id(f"review{i}"), user_id, business_id, stars, 0, None, -1, text, date)
    for i, (user_id, business_id, stars, text, date) in enumerate(_REVIEWS)
]
REVIEW += [REVIEW[0]] * 5 + [REVIEW[10]] * 2

FACT = [
    *[(PIZZA, 1, 1, 1, 3, None)] * 2,
    (PIZZA, None, 2, 2, 15, 4),
    (PIZZA + " ", 1, 1, 1, 8, 8),
    (TWIN, 2, 9, None, None, 0),
    (INN, 3, None, 3, 1, 1),
    (EAST, None, 1, 1, 7, 7),
    (SHOP, 9, 1, 1, 5, 5),
    (GHOST, 4, 3, 1, 0, 0),
    ("short", 1, 1, 1, 0, 0),
    (None, 1, 1, 1, 6, None),
]


def _make_flag_row(
    key: int | None, flag_names: tuple[str, ...], *enabled_flags: str
) -> tuple:
    return key, *(name in enabled_flags for name in flag_names)


EDGE_CASE_TABLES = {
    "business": BUSINESS,
    "business_lines": BUSINESS_LINES,
    "checkin": CHECKIN,
    "tip": TIP,
    "tip_files": TIP_FILES,
    "users": USERS,
    "review": REVIEW,
    "fact": FACT,
    "dim_geographie": [
        *[(1, "XA", "Alder")] * 2,
        (2, "XA", "Alder"),
        (2, "XA", " alder"),
        *[(3, None, None)] * 2,
        (4, "XA", None),
        (4, "XA", "Zed"),
        (7, "XA", "Edge"),
        (None, "XA", "Edge"),
    ],
    "dim_ambience": [
        _make_flag_row(1, AMBIENCES, "casual", "trendy"),
        _make_flag_row(2, AMBIENCES, "casual"),
        _make_flag_row(2, AMBIENCES),
        _make_flag_row(3, AMBIENCES, "divey"),
        _make_flag_row(None, AMBIENCES),
    ],
    "dim_attributes": [
        *[_make_flag_row(1, SERVICES, "WiFi")] * 2,
        _make_flag_row(2, SERVICES, "WiFi", "OutdoorSeating"),
        _make_flag_row(3, SERVICES),
        _make_flag_row(3, SERVICES, "WiFi"),
        _make_flag_row(8, SERVICES),
    ],
}
