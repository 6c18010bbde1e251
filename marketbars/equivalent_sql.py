"""Reference DuckDB SQL for each query, used by the tests to compute expected results.

Each package stores its statements in its ``sql`` directory, one file per result. A ``{{name}}``
placeholder expands to the statement in ``name.sql``.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    """Return whether a statement with this name exists."""
    return name in _find_sql_files()


def expand_placeholders(sql: str) -> str:
    """Replace each ``{{name}}`` in ``sql`` with the named statement, in parentheses."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", sql
    )


def load_statement(name: str) -> str:
    """Load the named statement, fully expanded. The SQL expects the input tables as views."""
    return expand_placeholders(_find_sql_files()[name].read_text(encoding="utf-8"))
