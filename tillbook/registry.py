"""Discover the built-in queries and their reference SQL.

Each package defines its queries in ``queries.py``. A query whose result can be expressed exactly
has a file of the same name in the package's ``sql`` directory, written in DuckDB SQL and not tuned
for scale. The tests compare the two results.
"""

import inspect
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

QUERY_PACKAGES = (
    "staging",
    "marts",
    "quality",
    "analytics",
    "plans",
    "incremental",
    "streaming",
    "models",
)

_STAGING_SQL = Path(__file__).resolve().parent / "staging" / "sql"


def all_queries() -> dict[str, Query]:
    """Return all queries keyed by name. Each takes a SparkSession and a data directory."""
    modules = [
        import_module(f"tillbook.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_query_sql(query: Query) -> str | None:
    """Return the query's reference SQL as one statement over the input tables, or ``None``."""
    sql_dir = Path(inspect.getfile(query)).resolve().parent / "sql"
    path = sql_dir / f"{query.__name__}.sql"
    if not path.exists():
        return None
    return with_shared_definitions(path.read_text(encoding="utf-8"), sql_dir)


def with_shared_definitions(statement: str, *sql_dirs: Path) -> str:
    """Wrap a statement with the shared CTEs from ``sql_dirs`` and staging, such as ``sale``."""
    for sql_dir in dict.fromkeys([*sql_dirs, _STAGING_SQL]):
        definitions = sql_dir / "shared_definitions.sql"
        if definitions.exists():
            statement = f"{definitions.read_text(encoding='utf-8')}SELECT * FROM (\n{statement}\n)"
    return statement
