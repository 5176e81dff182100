"""Reference SQL (DuckDB dialect) stating what some of the jobs return.

Each ``sql/<name>.sql`` file is written against views named after the tables
(``purchase_lines``, ``ratings``, ...) and uses the same parameters as the job's defaults. The
tests compare the jobs with these statements.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """``{name: statement}`` for every SQL file next to the plans."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
