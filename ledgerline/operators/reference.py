"""Reference SQL: an independent statement of what some reports return.

Each ``<report>.sql`` file beside this module is DuckDB SQL over the seven tables,
registered as views under their names. It is written from the report's definition in
a different shape from the Spark plan (often with self-joins or correlated subqueries
that would not scale), and rounds with exact integer arithmetic, so agreement between
the two is a meaningful test.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Report name -> DuckDB SQL text."""
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
