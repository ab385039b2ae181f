"""Explicit schemas for the source dumps and the star schema tables.

Loads never use schema inference, which costs an extra scan, reorders columns and drops
columns that are entirely null.
"""

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Number of characters in a business, user or review id.
ID_LENGTH = 22

# Fields of a listing's attributes struct that are converted to boolean flags.
SERVICES = (
    "OutdoorSeating",
    "RestaurantsDelivery",
    "RestaurantsTableService",
    "RestaurantsTakeOut",
    "RestaurantsGoodForGroups",
    "RestaurantsReservations",
    "GoodForKids",
    "WiFi",
)

# Keys in a listing's ambience string that are converted to boolean flags.
AMBIENCES = (
    "casual",
    "divey",
    "classy",
    "hipster",
    "intimate",
    "romantic",
    "touristy",
    "trendy",
    "upscale",
)

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def _fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


BUSINESS = StructType(
    _fields(
        StringType(), "business_id", "name", "address", "city", "state", "postal_code"
    )
    + _fields(DoubleType(), "latitude", "longitude", "stars")
    + _fields(LongType(), "review_count", "is_open")
    + _fields(StructType(_fields(StringType(), *SERVICES, "Ambience")), "attributes")
    + _fields(StringType(), "categories")
    + _fields(StructType(_fields(StringType(), *WEEKDAYS)), "hours")
)
BUSINESS_LINES = StructType(
    _fields(LongType(), "line_id")
    + _fields(TimestampNTZType(), "dumped_at")
    + _fields(StringType(), "line")
)
CHECKIN = StructType(_fields(StringType(), "business_id", "date"))
TIP = StructType(
    _fields(StringType(), "business_id")
    + _fields(LongType(), "compliment_count")
    + _fields(StringType(), "date", "text", "user_id")
)
TIP_FILES = StructType(_fields(LongType(), "file_id") + _fields(StringType(), "body"))
USERS = StructType(
    _fields(StringType(), "user_id", "name")
    + _fields(LongType(), "review_count")
    + _fields(StringType(), "member_since", "elite", "friends")
    + _fields(LongType(), "fans")
    + _fields(DoubleType(), "average_stars")
)
REVIEW = StructType(
    _fields(StringType(), "review_id", "user_id", "business_id")
    + _fields(DoubleType(), "stars")
    + _fields(LongType(), "useful", "funny", "cool")
    + _fields(StringType(), "text", "date")
)

BUSINESS_WITH_SERVICES = StructType(BUSINESS.fields + _fields(BooleanType(), *SERVICES))
BUSINESS_WITH_FLAGS = StructType(
    BUSINESS.fields + _fields(BooleanType(), *SERVICES, *AMBIENCES)
)
LISTING = StructType(
    _fields(StringType(), "business_id", "address", "city", "etat", "postal_code")
    + _fields(BooleanType(), *SERVICES, *AMBIENCES)
)

FACT = StructType(
    _fields(StringType(), "business_id")
    + _fields(
        LongType(), "geography_id", "ambience_id", "attributes_id", "nbchekin", "nbtip"
    )
)


@dataclass(frozen=True)
class Dimension:
    """A dimension table's name, surrogate key (referenced by the fact table) and attribute columns."""

    table: str
    key: str
    columns: tuple[str, ...]
    column_type: DataType

    @property
    def schema(self) -> StructType:
        return StructType(
            _fields(LongType(), self.key) + _fields(self.column_type, *self.columns)
        )


GEOGRAPHY = Dimension("dim_geographie", "geography_id", ("etat", "city"), StringType())
AMBIENCE = Dimension("dim_ambience", "ambience_id", AMBIENCES, BooleanType())
ATTRIBUTES = Dimension("dim_attributes", "attributes_id", SERVICES, BooleanType())
DIMENSIONS = (GEOGRAPHY, AMBIENCE, ATTRIBUTES)
STAR_TABLES = ("fact", *(dimension.table for dimension in DIMENSIONS))

TABLES = {
    "business": BUSINESS,
    "business_lines": BUSINESS_LINES,
    "checkin": CHECKIN,
    "tip": TIP,
    "tip_files": TIP_FILES,
    "users": USERS,
    "review": REVIEW,
    "fact": FACT,
    **{dimension.table: dimension.schema for dimension in DIMENSIONS},
}
