"""Load the reference DuckDB SQL that defines a query's expected result independently of Spark.

The SQL is stored next to the query's module as ``sql/<query>.sql``. Shared CTEs, such as
``restaurant``, are defined once in ``operators/sql`` and declared in a ``-- Uses: ...`` line.
"""

import re
from collections.abc import Callable
from importlib import resources


def load_equivalent_sql(query: Callable) -> str | None:
    """Return an equivalent SQL statement over the snapshot tables, or ``None`` if the query has no reference SQL."""
    sql_file = (
        resources.files(query.__module__.rpartition(".")[0])
        / "sql"
        / f"{query.__name__}.sql"
    )
    if not sql_file.is_file():
        return None
    sql = sql_file.read_text(encoding="utf-8")
    cte_sql = ",\n".join(
        f"{name} AS (\n{definition})" for name, definition in _terms(sql).items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM (\n{sql})" if cte_sql else sql


def _terms(sql: str) -> dict[str, str]:
    """Recursively load the CTE definitions that ``sql`` uses, in dependency order."""
    ctes = {}
    uses_match = re.search(r"^-- Uses: (.+)$", sql, re.MULTILINE)
    for name in uses_match[1].split(", ") if uses_match else ():
        definition = (
            resources.files("dinemart.operators") / "sql" / f"{name}.sql"
        ).read_text(encoding="utf-8")
        ctes |= _terms(definition) | {name: definition}
    return ctes
