"""Reference DuckDB queries that define each job's expected result over the input tables.

Each query is named after its job and stored in the `sql` directory of the job's package. It favors
clarity over speed, and the tests compare the Spark job against it. `${name}` includes another query.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    """Return whether the job has a reference query. Page parsing, estimates and models cannot."""
    return name in _SQL_FILES


def build_statement(name: str) -> str:
    """Build a self-contained query by inlining its dependencies as subqueries."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{build_statement(match[1])})", sql)
