"""DuckDB statements that state what some jobs return, used to test them.

Each ``sql/<job>.sql`` file reads the tables as views under their own names
and computes the job's result for the default instants.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def statement(job: str) -> str:
    return (SQL_DIR / f"{job}.sql").read_text()


def available() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
