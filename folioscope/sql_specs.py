"""Plain SQL statements of what several queries return, kept beside the operators.

Each ``<package>/sql/<query>.sql`` file states one query's result over the
same tables (registered as views under their table names) in a way that is
independent of the Spark plan; the test suite runs it on DuckDB and compares.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent


def sql_specs() -> dict[str, str]:
    """Query name -> SQL text, for every ``sql/*.sql`` file in the package."""
    out: dict[str, str] = {}
    for path in sorted(_ROOT.glob("*/sql/*.sql")):
        out[path.stem] = path.read_text()
    return out
