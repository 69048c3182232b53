"""Reference implementations of the jobs in DuckDB SQL.

The statements live in the `sql` folders next to the jobs, and the tests compare each job's output
with its reference query. They favour readability over scalability. A statement declares its
dependencies in a comment such as `-- uses: roll, sales`.
"""

from __future__ import annotations

import re
from functools import cache
from importlib import resources

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in ("tidyacre.plans", "tidyacre.streaming")
        for file in (resources.files(package) / "sql").iterdir()
    }


def statement_names() -> list[str]:
    return sorted(_load_sql_files())


def build_statement(name: str) -> str:
    """Build the named query over the source table views, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{dep} AS (\n{_load_sql_files()[dep]})" for dep in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    deps = [
        dep
        for line in _USES_PATTERN.findall(_load_sql_files()[name])
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            [
                *(resolved for dep in deps for resolved in _resolve_dependencies(dep)),
                name,
            ]
        )
    )
