"""Load the DuckDB reference SQL from the `.sql` files stored alongside the queries.

Each file defines a query's expected result without Spark-specific optimizations, and the tests
compare the two. The SQL reads the data folder's tables by name and the shared CTEs in `sources/`.
"""

from __future__ import annotations

from importlib.resources import files

SHARED_CTES = ("landing_rows", "valid_trips", "valid_resent_trips", "feed_messages")


def _read_sql_file(name: str) -> str:
    return files("meterlake").joinpath(f"{name}.sql").read_text(encoding="utf-8")


def with_shared_ctes(query: str) -> str:
    """Wrap `query` in a complete SQL statement that defines the shared CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{_read_sql_file(f'sources/{name}')})" for name in SHARED_CTES
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})"


def load_statement(name: str) -> str:
    """The complete statement of a file, such as `analytics/daily_peaks`."""
    return with_shared_ctes(_read_sql_file(name))
