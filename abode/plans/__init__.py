"""Named jobs over the listing tables.

Each job takes a SparkSession and the folder holding the tables and returns a
DataFrame; the caller triggers the action. Where a job's result can be stated
in plain SQL, a ``<job>.sql`` file beside its module holds that statement, as
an independent check of the Spark plan.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def sql_statement(name: str) -> str:
    """The plain-SQL statement of job ``name`` (tables as views by their names)."""
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")


def sql_statement_names() -> list[str]:
    """Jobs that have a plain-SQL statement."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
