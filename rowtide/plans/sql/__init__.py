"""Reference implementations of the jobs in plain DuckDB SQL, not designed to scale.

Each file is named after its job and reads the input tables as views. Tests compare its result with the job's output.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from pathlib import Path

_SQL_DIR = Path(__file__).parent
_SHARED_SQL_PATH = _SQL_DIR / "_parsed_changes.sql"
_EXCLUDED_COLUMN_PATTERN = re.compile(r"-- Leaves out (\w+)")


@dataclass(frozen=True)
class Statement:
    """A complete reference query and the nondeterministic processing-time column it excludes, if any."""

    text: str
    left_out: str | None


def load_statements(sql_dir: Path = _SQL_DIR) -> dict[str, Statement]:
    """Load a directory's SQL statements by name, each prefixed with the shared parsed-change definitions."""
    paths = (path for path in sorted(sql_dir.glob("*.sql")) if path != _SHARED_SQL_PATH)
    return {
        path.stem: build_statement(path.read_text(encoding="utf-8")) for path in paths
    }


def build_statement(query: str) -> Statement:
    """Build a statement by prepending the shared SQL definitions to a query."""
    exclusion_match = _EXCLUDED_COLUMN_PATTERN.match(query)
    return Statement(
        f"{_SHARED_SQL_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{query})",
        exclusion_match and exclusion_match[1],
    )
