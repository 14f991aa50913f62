"""Reference SQL of the jobs, for checking them against an independent engine.

Each ``<job>.sql`` file beside the plans states in plain SQL over the raw
tables (as views of their own names) what the job of that name returns, with
the job's default parameters.  It is written in a different form from the
Spark code on purpose, so the two do not share mistakes.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def all_oracles() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
