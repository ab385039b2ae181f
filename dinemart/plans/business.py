"""Load the business tables: current listing, history, categories and opening hours."""

from pyspark.sql import DataFrame

from dinemart.operators.listing import build_category_bridge, opening_hours
from dinemart.operators.raw import parse_valid_listings
from dinemart.operators.versions import build_listing_history, upsert_listings
from dinemart.sources.warehouse import Warehouse

HISTORY = "business_history"
CATEGORIES = "restaurant_category"
HOURS = "opening_hours"


def merge_listing_lines(
    warehouse: Warehouse, lines: DataFrame, business: DataFrame | None = None
) -> None:
    """Upsert raw listing lines into the ``business`` table, keeping the latest version of each business.

    If the table does not exist yet, it is initialized from the ``business`` dump.
    """
    if business is None or warehouse.exists("business"):
        business = warehouse.read("business")
    warehouse.overwrite(
        "business", upsert_listings(business, parse_valid_listings(lines))
    )


def load_history(warehouse: Warehouse, business: DataFrame, lines: DataFrame) -> None:
    """Rebuild the history table from the initial dump and all subsequent listing lines."""
    warehouse.overwrite(
        HISTORY, build_listing_history(business, parse_valid_listings(lines))
    )


def load_categories(warehouse: Warehouse, business: DataFrame) -> None:
    """Rebuild the restaurant-to-category bridge table."""
    warehouse.overwrite(CATEGORIES, build_category_bridge(business))


def load_opening_hours(warehouse: Warehouse, business: DataFrame) -> None:
    """Rebuild the table of opening hours per restaurant and weekday."""
    warehouse.overwrite(HOURS, opening_hours(business))
