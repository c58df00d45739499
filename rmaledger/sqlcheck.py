"""SQL statements that state what some queries return.

Each `<query>.sql` file beside a query's code answers the same question as
the query over the source tables registered as views under their own names.
Tests run them on DuckDB and compare the rows with the Spark result.
"""

from __future__ import annotations

from importlib import resources

_FOLDERS = ("operators", "plans", "sources", "streaming")


def check_queries() -> dict[str, str]:
    """Query name -> SQL text, from every `sql/*.sql` file of the package."""
    out: dict[str, str] = {}
    root = resources.files(__package__)
    for folder in _FOLDERS:
        sql_dir = root / folder / "sql"
        if not sql_dir.is_dir():
            continue
        for entry in sorted(sql_dir.iterdir(), key=lambda e: e.name):
            if entry.name.endswith(".sql"):
                out[entry.name[:-4]] = entry.read_text()
    return out
