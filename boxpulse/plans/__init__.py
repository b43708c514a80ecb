"""Metric and report plans: DataFrame in, DataFrame out, nothing collected.

Beside the plan modules, ``<query>.sql`` files state what several queries
return as plain SQL over the source tables (at as_of 2027-01-10 12:00:00); the
test suite runs them in DuckDB and compares with the Spark plans.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).resolve().parent


def reference_sql(name: str) -> str:
    """The SQL statement that states what query ``name`` returns.

    ``{other}`` in a statement's file stands for the statement of the query ``other``.
    """
    return re.sub(r"\{(\w+)\}", lambda found: f"\n{reference_sql(found[1])}", (_HERE / f"{name}.sql").read_text())


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
