"""Reference SQL statements that define the expected output of the jobs.

Each statement is stored in the ``sql`` folder of its job's package, runs on DuckDB over the raw tables and is not
optimized for scale. The tests compare the Spark jobs against them. A ``-- uses: a, b`` line declares dependencies on
other statements. ``${name}`` inlines a complete statement so it can run over tables the enclosing query redefines.
"""

import re
from collections.abc import Iterator
from functools import cache
from pathlib import Path


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def _iter_dependencies(sql: str) -> Iterator[str]:
    for line in re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE):
        for name in line.split(", "):
            yield from _iter_dependencies(_load_statements()[name])
            yield name


def compose_sql(sql: str) -> str:
    """Expand the placeholders in ``sql`` and prepend its dependencies as common table expressions."""
    ctes = ",\n".join(
        f"{name} AS (\n{_load_statements()[name]})"
        for name in dict.fromkeys(_iter_dependencies(sql))
    )
    sql = re.sub(r"\$\{(\w+)\}", lambda placeholder: get_job_sql(placeholder[1]), sql)
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def get_job_sql(name: str) -> str:
    """Return the self-contained SQL for the named job."""
    return compose_sql(_load_statements()[name])


def get_statement_names() -> set[str]:
    """Return the names of all statements, including both job queries and their dependencies."""
    return set(_load_statements())
