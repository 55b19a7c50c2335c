"""Load the SQL statements for the named queries."""

from __future__ import annotations

import re
from pathlib import Path

SQL_FILES = {file.stem: file for file in sorted(Path(__file__).parent.glob("*/*.sql"))}


def statement(name: str) -> str:
    """Return the statement in ``<name>.sql`` with its subquery placeholders expanded."""
    return expand_subqueries(SQL_FILES[name].read_text(encoding="utf-8"))


def expand_subqueries(sql: str) -> str:
    """Replace each ``{{name}}`` placeholder in ``sql`` with the named statement as a subquery."""
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{statement(match[1])})", sql)
