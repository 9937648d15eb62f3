"""Reference DuckDB SQL for each job's output, used to validate the Spark implementation.

Each package's `sql` directory has one file per result. A file may reference the input tables and
other files by name. The queries favor clarity and correctness over scalability.
"""

import re
from pathlib import Path

_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_TABLE_NAME = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def has_definition(name: str) -> bool:
    """Return whether a SQL definition exists for `name`."""
    return name in _FILES


def definition(name: str) -> str:
    """Build a standalone query for `name` over the input tables, with dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _FILES[cte_name].read_text(encoding="utf-8")
        for table in _TABLE_NAME.findall(sql):
            if table in _FILES and table not in ctes:
                add_cte(table)
        ctes[cte_name] = sql

    add_cte(name)
    cte_sql = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
