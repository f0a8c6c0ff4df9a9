"""DuckDB SQL reference implementations used to test each job's output.

Each ``<name>.sql`` favours clear correctness over performance. Its ``-- uses: a, b`` line declares
the other SQL files whose results it reads as tables.
"""

from __future__ import annotations

import re
from importlib.resources import files


def _text(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _with_dependencies(name: str) -> list[str]:
    uses_match = re.search(r"^-- uses: (.+)$", _text(name), re.MULTILINE)
    direct_deps = uses_match[1].split(", ") if uses_match else []
    return list(
        dict.fromkeys(
            [*(n for dep in direct_deps for n in _with_dependencies(dep)), name]
        )
    )


def plain_sql(name: str) -> str:
    """Build one query over the input tables for job ``name``, with its dependencies as CTEs."""
    ctes = (
        f"{step} AS MATERIALIZED (\n{_text(step)})" for step in _with_dependencies(name)
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
