"""Reference SQL (DuckDB dialect) stating what several queries return.

``sql/<query>.sql`` holds one statement over the input tables registered as
views under their names.  A first line ``-- with: <fragment>`` prepends the
common table expressions of ``sql/fragments/<fragment>.sql`` (for example the
typed rental tables parsed from the dump lines).  The test suite runs each
statement in DuckDB and compares it with the Spark job's result.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
FRAGMENT_MARK = "-- with:"


def compose(text: str) -> str:
    first, _, rest = text.partition("\n")
    if not first.startswith(FRAGMENT_MARK):
        return text
    parts = [(SQL_DIR / "fragments" / f"{name.strip()}.sql").read_text().rstrip()
             for name in first[len(FRAGMENT_MARK):].split(",")]
    return "\n".join(parts) + "\n" + rest


def oracle_queries() -> dict[str, str]:
    return {path.stem: compose(path.read_text()) for path in sorted(SQL_DIR.glob("*.sql"))}
