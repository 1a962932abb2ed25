"""Reference SQL queries for validating job results with DuckDB.

Each ``.sql`` file is stored next to the code it describes and reads the input tables by name.
A ``{{name}}`` placeholder refers to the result of ``name.sql``.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_definition(name: str) -> bool:
    return name in _SQL_FILES


def definition(name: str) -> str:
    """Return the reference query for ``name`` as a self-contained SELECT."""
    return expand_sql_template(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_sql_template(sql: str) -> str:
    """Replace each ``{{name}}`` placeholder with its subquery."""
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{definition(match[1])})", sql)
