"""Reference SQL definitions of the exact queries, in the DuckDB dialect.

Each definition is stored in the ``sql`` directory of its query's package. They are written for readability
rather than scale, and the tests validate the Spark results against them.
"""

from pathlib import Path

_PACKAGE = Path(__file__).parent
_SHARED_VIEWS = (
    "sources/sql/_delivered_records.sql",
    "operators/sql/_cleaned_readings.sql",
)
# Maps each incremental query to the batch query whose result it must match.
_QUERY_ALIASES = {
    "incremental_channel_totals": "channel_totals",
    "stream_category_report": "top_categories",
}


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have a SQL definition."""
    return sorted(
        [*(path.stem for path in _PACKAGE.glob("*/sql/[!_]*.sql")), *_QUERY_ALIASES]
    )


def load_sql_definition(name: str) -> str:
    """Return a query's SQL with the shared views as CTEs. Input tables must be registered under their names."""
    (path,) = _PACKAGE.glob(f"*/sql/{_QUERY_ALIASES.get(name, name)}.sql")
    views = ",\n".join(
        (_PACKAGE / view).read_text(encoding="utf-8") for view in _SHARED_VIEWS
    )
    return f"WITH\n{views}SELECT * FROM (\n{path.read_text(encoding='utf-8')})"
