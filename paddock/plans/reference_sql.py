"""Reference SQL: DuckDB statements over the raw tables (as views named after them) that state what
a job returns. Each statement lives in ``sql/<job>.sql`` beside the jobs; tests run it next to the
Spark job and compare results."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL for every job that has a reference statement."""
    if not SQL_DIR.is_dir():
        return {}
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
