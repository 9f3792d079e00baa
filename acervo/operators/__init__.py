"""DataFrame operators: each takes and returns DataFrames and stays lazy
unless its docstring says it materializes an intermediate table.

The ``*.sql`` files beside these modules state, in DuckDB SQL over the landed
tables, what several jobs return; the test suite compares each job with its
statement.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def reference_sql() -> dict[str, str]:
    """Job name → DuckDB SQL stating its result over the landed tables."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(_HERE.glob("*.sql"))}
