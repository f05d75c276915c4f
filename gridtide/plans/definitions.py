"""DuckDB reference queries that define a plan's expected output independently of the Spark code.

Each file in ``sql/`` is one query over the landed tables. A ``-- uses: a, b`` line declares
dependencies on other files, which the query can then select from by name.
"""

import re
from importlib.resources import files

SQL_DIR = files("gridtide.plans") / "sql"


def load_query(name: str) -> str:
    """Load the SQL file called ``name`` as a self-contained query."""
    return expand_ctes(_read_sql_file(name))


def expand_ctes(query: str) -> str:
    """Prepend the transitive dependencies of ``query`` as common table expressions."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for line in re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE):
            for name in line.split(", "):
                if name not in ctes:
                    collect_dependencies(_read_sql_file(name))
                    ctes[name] = _read_sql_file(name)

    collect_dependencies(query)
    if not ctes:
        return query
    cte_definitions = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {cte_definitions}\nSELECT * FROM (\n{query})"


def _read_sql_file(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
