"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``sql/<job>.sql`` file computes the job's result directly from the
tables registered as views under their own names (``posts``, ``feed_lines``,
``word_list``, ``stats_changelog``, ``serving_stats``).  They are the
specification the Spark jobs are tested against, written the plain way
(window functions, self joins) rather than the scalable way.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name``."""
    return (SQL_DIR / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
