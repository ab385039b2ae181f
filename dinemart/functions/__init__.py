"""Column expressions for parsing the dumps' text formats. All use built-in Spark functions and never raise."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode

ColumnOrName = Column | str


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so downstream steps reuse its column instead of recomputing it.

    Catalyst inlines an ordinary expression into every filter on it, but cannot inline through a generator.
    """
    return explode(array(expr))
