"""DuckDB SQL that states what the fully determined jobs return.

Each query lives in ``sql/<name>.sql`` beside this module and runs over the input
tables registered as views under their own names. Queries that need staging
start from the shared ``sql/staging.sql`` common table expressions, which spell
out cleaning, typing and first-wins deduplication in their definitional form
(``row_number``, ``UNION ALL``, ``NTILE``), independent of the Spark rewrites.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
_USES = "-- uses:"
# Shared fragments: common table expressions that queries build on, in order.
FRAGMENTS = ["feed", "feed_and_refresh", "staging", "model"]


def sql_text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def compose(body: str) -> str:
    """Prefix a query with the fragments its first line names."""
    first, _, rest = body.partition("\n")
    if not first.startswith(_USES):
        return body
    parts = [sql_text(name).rstrip() for name in first[len(_USES):].split()]
    return ",\n".join([*parts, rest])


def reference_sql() -> dict[str, str]:
    """Query name -> complete DuckDB statement."""
    return {
        path.stem: compose(path.read_text(encoding="utf-8"))
        for path in sorted(SQL_DIR.glob("*.sql"))
        if path.stem not in FRAGMENTS
    }
