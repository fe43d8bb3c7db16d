"""Reference SQL implementations of the relational queries.

Each is written in DuckDB's dialect and stored in a `sql` folder next to the query's code. They are
deliberately naive, with explicit joins and windows, and the tests validate the Spark jobs against them.
"""

from __future__ import annotations

import re
from pathlib import Path


def find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def load_sql(name: str) -> str:
    """Load the statement `name`, inlining the statement named by each `{{other}}` placeholder as a subquery."""
    template = find_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql(match[1])})", template)
