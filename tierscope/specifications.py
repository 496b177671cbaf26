"""Reference SQL that specifies the expected output of each job.

A job whose result can be specified exactly has a `<job>.sql` file next to its code. The files use
DuckDB's dialect and favor clarity over performance, so they serve as documentation and as an
independent check in the tests. They fix `as_of` at 2025-10-01 and build on the shared definitions
in `definitions.sql`. The jobs themselves never run them.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).parent
_DEFINITIONS = _PACKAGE / "definitions.sql"


def with_definitions(query: str) -> str:
    """Prepend the shared definitions to `query` to form a complete SQL statement."""
    return f"{_DEFINITIONS.read_text()}SELECT * FROM (\n{query}\n)"


def load_specifications() -> dict[str, str]:
    """Load all available reference SQL statements, keyed by job name."""
    files = sorted(path for path in _PACKAGE.rglob("*.sql") if path != _DEFINITIONS)
    statements = {path.stem: with_definitions(path.read_text()) for path in files}
    return statements | {"incremental_cost_report": statements["prefix_cost_report"]}
