"""DuckDB reference SQL for the jobs whose result plain SQL can state.

Each ``sql/<job>.sql`` file states what a job returns over the landed tables (registered as views under their
table names) in the plainest way SQL allows: range joins and filtered aggregates, sharing no plan with the Spark
jobs. Tests compare each job with its statement.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(job: str) -> str:
    """The reference SQL of one job."""
    return (SQL_DIR / f"{job}.sql").read_text()


def all_reference_sql() -> dict[str, str]:
    """Reference SQL of every job that has one, by job name."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
