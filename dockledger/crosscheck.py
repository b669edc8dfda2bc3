"""DuckDB SQL reference implementations of the exact queries, used to cross-check Spark results.

Each statement is in the ``sql`` folder of the package that defines the query. The statements expect
one view per feed and build on the cleaned rows defined in ``operators/sql/cleaned_feeds.sql``.
"""

from importlib.resources import files

_PACKAGES = ("jobs", "plans", "streaming")


def with_cleaned_feeds(select_sql: str) -> str:
    """Prepend the cleaned feed definitions to a query to form a complete SQL statement."""
    shared_sql_file = files("dockledger.operators") / "sql" / "cleaned_feeds.sql"
    return (
        f"{shared_sql_file.read_text(encoding='utf-8')}\nSELECT * FROM (\n{select_sql})"
    )


def get_sql_statements() -> dict[str, str]:
    """Return all complete reference SQL statements, keyed by query name."""
    return {
        file.name.removesuffix(".sql"): with_cleaned_feeds(
            file.read_text(encoding="utf-8")
        )
        for package in _PACKAGES
        for file in (files(f"dockledger.{package}") / "sql").iterdir()
    }
