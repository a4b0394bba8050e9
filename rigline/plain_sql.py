"""Reference implementations of the jobs in plain DuckDB SQL, not designed to scale.

The ``sql`` folders next to the jobs contain one ``SELECT`` per file. They implement each rule
independently, and the tests compare job results against them.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def build_statement(name: str) -> str:
    """Build one query over the fleet's tables, including each SQL file it depends on as a CTE."""
    ctes: dict[str, str] = {}

    def add_cte(view: str) -> None:
        if view in _SQL_FILES and view not in ctes:
            sql = _SQL_FILES[view].read_text(encoding="utf-8")
            for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
                add_cte(dependency)
            ctes[view] = sql

    add_cte(name)
    definitions = ",\n".join(f"{view} AS (\n{sql})" for view, sql in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM {name}"


def has_statement(name: str) -> bool:
    """Return whether the named job has a reference SQL query."""
    return name in _SQL_FILES
