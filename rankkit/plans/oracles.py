"""Reference SQL for the jobs, written for DuckDB over views named after the
feeds (ratings, movies, tags, factor_lines, rec_lines).

Each ``sql/<job>.sql`` states in plain SQL what the job of the same name
returns; the test suite runs both and compares.  Jobs whose result depends
on a fitted model, a random layout or an approximation have no entry.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
