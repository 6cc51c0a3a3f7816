"""Reference SQL for the queries, used to validate their results on another engine.

Each package keeps its statements in its sql/ folder, written in DuckDB's dialect against the source
tables. A file may start with "-- uses: a, b" directives to declare dependencies on other statements.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses:(.*)$", re.MULTILINE)


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def load_statement(name: str) -> str:
    """Load the named statement with its dependencies inlined."""
    return inline_dependencies(_find_sql_files()[name].read_text())


def inline_dependencies(sql: str) -> str:
    """Prepend the transitive dependencies of `sql` as common table expressions."""
    ctes: dict[str, str] = {}

    def collect_dependencies(statement: str) -> None:
        for name in re.findall(
            r"\w+", " ".join(USES_DIRECTIVE_PATTERN.findall(statement))
        ):
            if name not in ctes:
                body = _find_sql_files()[name].read_text()
                collect_dependencies(body)
                ctes[name] = USES_DIRECTIVE_PATTERN.sub("", body).lstrip()

    collect_dependencies(sql)
    if not ctes:
        return sql
    cte_definitions = ",\n".join(f"{name} AS (\n{body})" for name, body in ctes.items())
    return f"WITH {cte_definitions}\nSELECT * FROM (\n{USES_DIRECTIVE_PATTERN.sub('', sql).lstrip()})"


def over(sql: str, **table_overrides: str) -> str:
    """Wrap a self-contained statement so that it reads the given queries in place of the named source tables."""
    outer_ctes = ",\n".join(
        f"other_{name} AS (\n{body})" for name, body in table_overrides.items()
    )
    inner_ctes = ", ".join(
        f"{name} AS (SELECT * FROM other_{name})" for name in table_overrides
    )
    return (
        f"WITH {outer_ctes}\nSELECT * FROM (WITH {inner_ctes}\nSELECT * FROM (\n{sql}))"
    )
