"""DuckDB SQL reference implementations of the jobs, used to cross-check results on small datasets.

Each query is a file in the `sql` directory next to its job's code and references the input tables by
name. A `-- uses: a, b` comment declares dependencies on other queries, which are included as CTEs.
"""

import re
from pathlib import Path

SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def build_crosscheck_sql(name: str) -> str:
    """Build a self-contained query for the named result, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}
    _collect_ctes(name, ctes)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"


def _collect_ctes(name: str, ctes: dict[str, str]) -> None:
    sql = SQL_FILES[name].read_text(encoding="utf-8")
    for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in dependencies.split(", "):
            _collect_ctes(dependency, ctes)
    ctes[name] = sql
