"""Reference implementations of the named queries in plain DuckDB SQL over the same tables.

Tests compare each query with the SQL file of the same name. ``{{fragment}}`` includes ``shared/fragment.sql``.
"""

import re
from importlib.resources import files


def load_query_sql(name: str) -> str:
    """Load the SQL for a named query, with shared fragments expanded."""
    return expand_sql_fragments((files(__name__) / f"{name}.sql").read_text("utf-8"))


def expand_sql_fragments(sql: str) -> str:
    """Recursively replace each ``{{fragment}}`` placeholder in ``sql`` with its shared SQL."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: load_query_sql(f"shared/{match[1]}"), sql
    )


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have a SQL file."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in files(__name__).iterdir()
        if entry.name.endswith(".sql")
    )
