"""Reference implementations of the queries in DuckDB SQL over the raw tables.

The statements share no logic with the Spark code, and the tests compare their results. A file can
declare dependencies in a ``-- uses:`` line and read them as tables. The ``shared`` directory holds
helper statements that are not queries themselves.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)\n", re.MULTILINE)


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have a reference SQL statement."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def build_statement(query_name: str) -> str:
    """Build a self-contained SQL statement with its dependencies as common table expressions."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = next(_SQL_DIR.rglob(f"{cte_name}.sql")).read_text()
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, _USES_PATTERN.sub("", sql))

    add_cte(query_name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {query_name}"
