"""Reference SQL of the queries whose result plain SQL can state.

Each ``<query>.sql`` file sits beside the operator code it checks and is
written in DuckDB's dialect over the landed tables (registered as views under
their table names).  It restates the query from its definition, not from the
Spark code, so the two can be compared row for row.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every ``.sql`` file in the package."""
    return {p.stem: p.read_text() for p in sorted(_ROOT.rglob("*.sql"))}
