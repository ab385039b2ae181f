"""Build typed tables and bridge tables from the user and review dumps."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    posexplode,
    sort_array,
    struct,
    trim,
)

from dinemart.functions.dates import calendar_day
from dinemart.functions.lists import (
    EMPTY_LIST_MARKER,
    parse_elite_entries,
    entries,
    pieces,
)
from dinemart.operators.joins import lookup_join


def user_table(users: DataFrame) -> DataFrame:
    """Drop the list columns from users and parse ``member_since`` as a date."""
    return users.drop("friends", "elite").withColumn(
        "member_since", calendar_day("member_since")
    )


def friend_bridge(users: DataFrame) -> DataFrame:
    """Explode friend lists into one row per raw element, dropping only exact matches of ``EMPTY_LIST_MARKER``."""
    exploded = users.select("user_id", explode(pieces("friends")).alias("friend_id"))
    return exploded.filter(col("friend_id") != EMPTY_LIST_MARKER)


def elite_bridge(users: DataFrame) -> DataFrame:
    """Explode elite lists into one ``year`` per non-empty element, null if the element is not an integer."""
    exploded = users.select(
        "user_id", explode(array_remove(pieces("elite"), "")).alias("year")
    )
    return exploded.withColumn("year", col("year").try_cast("int"))


def known_friends(users: DataFrame) -> DataFrame:
    """Return a join-ready friend bridge with trimmed, deduplicated ids and no self-references or unknown users."""
    exploded = users.select(
        "user_id", explode(entries("friends")).alias("friend_id")
    ).filter("user_id <> friend_id")
    return lookup_join(
        exploded, users.select(col("user_id").alias("friend_id")), "friend_id", "semi"
    )


def filter_friend_lists(users: DataFrame, members: DataFrame) -> DataFrame:
    """Restrict each user's friend list to the ids in ``members``, preserving order and duplicates."""
    exploded = users.select(
        "user_id", posexplode(pieces("friends")).alias("place", "friend_id")
    )
    exploded = exploded.withColumn("friend_id", trim("friend_id"))
    matched = lookup_join(
        exploded, members.select(col("user_id").alias("friend_id")), "friend_id", "semi"
    )
    ordered_ids = sort_array(collect_list(struct("place", "friend_id")))["friend_id"]
    friend_lists = matched.groupBy("user_id").agg(
        array_join(ordered_ids, ", ").alias("kept")
    )
    return (
        users.join(friend_lists, "user_id", "left")
        .withColumn("friends", coalesce("kept", lit(EMPTY_LIST_MARKER)))
        .drop("kept")
    )


def elite_years(users: DataFrame) -> DataFrame:
    """Return a join-ready elite bridge with each user's distinct four-digit years, reading ``20,20`` as 2020."""
    exploded = users.select(
        "user_id", explode(parse_elite_entries("elite")).alias("year")
    )
    return exploded.filter(col("year").rlike(r"^[1-9]\d{3}\z")).withColumn(
        "year", col("year").try_cast("int")
    )


def review_table(review: DataFrame) -> DataFrame:
    """Parse the review ``date`` column as a date, keeping duplicate reviews."""
    return review.withColumn("date", calendar_day("date"))
