"""Load the user, friend, elite and review tables."""

from collections import Counter
from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, zeroifnull

from dinemart.operators import community
from dinemart.operators.joins import union_all
from dinemart.operators.rollups import with_empty_groups
from dinemart.session import cached
from dinemart.sources.warehouse import Warehouse
from dinemart.sources.workspace import Workspace

# Maps each table to its source dump and the operator that builds it.
_SOURCES = {
    "user": ("users", community.user_table),
    "friend": ("users", community.friend_bridge),
    "elite": ("users", community.elite_bridge),
    "review": ("review", community.review_table),
}
COMMUNITY_TABLES = tuple(_SOURCES)

KNOWN_FRIENDS = "known_friend"
ELITE_YEARS = "elite_year"


def reload_community(
    workspace: Workspace, tables: Sequence[str] = COMMUNITY_TABLES
) -> None:
    """Reload the tables from the dumps. Each is fully overwritten, so an interrupted reload is safe to rerun."""
    with ExitStack() as stack:
        dumps = {}
        for dump, table_count in count_tables_per_dump(tables).items():
            df = workspace.dumps.read(dump)
            dumps[dump] = stack.enter_context(cached(df)) if table_count > 1 else df
        outputs = {
            table: transform(dumps[dump])
            for table, (dump, transform) in _SOURCES.items()
            if table in tables
        }
        workspace.warehouse.overwrite_each(outputs)


def count_tables_per_dump(tables: Sequence[str]) -> Counter[str]:
    """Count how many of the given tables are built from each source dump."""
    return Counter(_SOURCES[table][0] for table in tables)


def build_community_report(warehouse: Warehouse) -> DataFrame:
    """Return the row count and distinct user count of each community table, for load reconciliation."""
    combined = union_all(
        warehouse.read(table).select(lit(table).alias("table_name"), "user_id")
        for table in COMMUNITY_TABLES
    )
    per_user = combined.groupBy("table_name", "user_id").count()
    per_table = with_empty_groups(per_user, table_name=COMMUNITY_TABLES).groupBy(
        "table_name"
    )
    return per_table.agg(
        zeroifnull(F.sum("count")).alias("row_count"),
        count("user_id").alias("user_count"),
    )


def load_known_friends(warehouse: Warehouse, users: DataFrame) -> None:
    """Rebuild the friend bridge table that is restricted to existing user ids."""
    warehouse.overwrite(KNOWN_FRIENDS, community.known_friends(users))


def load_elite_years(warehouse: Warehouse, users: DataFrame) -> None:
    """Rebuild the elite bridge table that is restricted to valid years."""
    warehouse.overwrite(ELITE_YEARS, community.elite_years(users))
