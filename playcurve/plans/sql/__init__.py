"""DuckDB reference queries that compute each job's expected output from the input tables.

The queries share no code with the jobs, so the tests use them as an independent check. A file
declares its dependencies in a ``-- uses:`` directive. An ``-- embeds:`` directive inlines another
complete query, whose input table names then resolve in the scope of the enclosing query.
"""

from __future__ import annotations

import re
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_EMBEDS_PATTERN = re.compile(r"^-- embeds: (\w+)$", re.MULTILINE)


def has_statement(name: str) -> bool:
    return files(__name__).joinpath(f"{name}.sql").is_file()


def _collect_sql_dependencies(name: str, sql_by_name: dict[str, str]) -> dict[str, str]:
    if name not in sql_by_name:
        sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                _collect_sql_dependencies(dependency, sql_by_name)
        sql_by_name[name] = _EMBEDS_PATTERN.sub(
            lambda match: build_statement(match[1]), sql
        )
    return sql_by_name


def build_statement(name: str) -> str:
    """Build a self-contained query for the named result, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _collect_sql_dependencies(name, {}).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
