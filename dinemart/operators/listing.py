"""Shuffle-free transformations that flatten the business dump into the restaurant listing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, isnotnull, lit, lower, posexplode
from pyspark.sql.types import StructType

from dinemart.functions.flags import flag_map, offers
from dinemart.functions.hours import weekday_columns, daily_period
from dinemart.functions.lists import labels
from dinemart.operators.joins import lookup_join
from dinemart.schemas import AMBIENCES, BUSINESS, LISTING, SERVICES


def is_restaurant() -> Column:
    """Check whether ``categories`` contains "restaurant", ignoring case. Null if ``categories`` is null."""
    return lower("categories").contains("restaurant")


def restaurants(business: DataFrame) -> DataFrame:
    """Filter businesses to restaurants and lowercase their categories."""
    return business.filter(is_restaurant()).withColumn(
        "categories", lower("categories")
    )


def join_restaurants(df: DataFrame, business: DataFrame, *columns: str) -> DataFrame:
    """Keep rows whose ``business_id`` matches a restaurant and add the given restaurant columns."""
    restaurant_lookup = restaurants(business).select("business_id", *columns)
    return lookup_join(
        df, restaurant_lookup, "business_id", "inner" if columns else "semi"
    )


def service_flags_by_presence(business: DataFrame) -> dict[str, Column]:
    """Flag each service whose attribute is present, even if it is ``False``. The warehouse uses this rule."""
    return {service: isnotnull(_attribute(business, service)) for service in SERVICES}


def service_flags_by_value(business: DataFrame) -> dict[str, Column]:
    """Flag each service whose attribute value indicates that it is offered."""
    return {
        service: offers(service, _attribute(business, service)) for service in SERVICES
    }


def with_service_flags(business: DataFrame, by_value: bool = False) -> DataFrame:
    """Add a non-null flag per service, based on the attribute's presence, or on its value if ``by_value`` is set."""
    return business.withColumns(
        service_flags_by_value(business)
        if by_value
        else service_flags_by_presence(business)
    )


def parse_ambience_map(business: DataFrame, lenient: bool = False) -> Column:
    """Parse the ``Ambience`` attribute into a map, or null if it cannot be parsed."""
    return flag_map(_attribute(business, "Ambience"), lenient)


def ambience_flags(ambience_map: Column) -> dict[str, Column]:
    """Return a non-null flag per ambience, true where the map sets it to true."""
    return {name: ambience_map[name].eqNullSafe(True) for name in AMBIENCES}


def with_ambience_flags(
    business: DataFrame, lenient: bool = False, readable: str | None = None
) -> DataFrame:
    """Add a flag per ambience, all false if parsing fails. ``readable`` names an optional parse-success column."""
    status_columns = {readable: isnotnull("_ambience")} if readable else {}
    parsed = business.withColumn("_ambience", parse_ambience_map(business, lenient))
    return parsed.withColumns(status_columns | ambience_flags(col("_ambience"))).drop(
        "_ambience"
    )


def final_columns(df: DataFrame) -> DataFrame:
    """Keep the id, location and flag columns under their warehouse names, plus any columns not in the schema."""
    return df.withColumnRenamed("state", "etat").drop(
        *set(BUSINESS.names).difference(LISTING.names)
    )


def build_restaurant_listing(business: DataFrame) -> DataFrame:
    """Build the final restaurant listing from the business dump in a single pass."""
    return final_columns(
        with_ambience_flags(with_service_flags(restaurants(business)))
    ).select(LISTING.names)


def build_category_bridge(business: DataFrame) -> DataFrame:
    """Build a bridge table with one row per restaurant and distinct lowercase category."""
    return restaurants(business).select(
        "business_id", explode(labels("categories")).alias("category")
    )


def opening_hours(business: DataFrame) -> DataFrame:
    """Return the start and duration in minutes per restaurant and listed weekday (Monday is 1), null if malformed."""
    daily_hours = posexplode(array(*weekday_columns(col("hours")))).alias("day", "text")
    return (
        restaurants(business)
        .select("business_id", daily_hours)
        .filter(isnotnull("text"))
        .withColumns({"weekday": col("day") + 1, "period": daily_period(col("text"))})
        .select("business_id", "weekday", "period.*")
    )


def _attribute(business: DataFrame, name: str) -> Column:
    """Return a field of ``attributes``, or null if it is missing, as inferred schemas omit fields that no row has."""
    attributes_type = (
        business.schema["attributes"].dataType
        if "attributes" in business.columns
        else None
    )
    if isinstance(attributes_type, StructType) and name in attributes_type.names:
        return col(f"attributes.{name}")
    return lit(None).cast("string")
