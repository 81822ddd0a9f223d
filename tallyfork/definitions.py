"""Reference definitions of each job's output, written as plain DuckDB SQL over the input tables.

The statements live in a `sql` directory next to the jobs, one file per result. They favour
readability over scalability, and serve both as documentation and as test oracles for the jobs.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from functools import cache
from pathlib import Path

# A SQL file references another result by name. A name in braces is inlined as a subquery, so that it
# reads the file's own CTEs wherever they shadow input tables or upstream results.
_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN) (\w+)")
_INLINE_PLACEHOLDER_PATTERN = re.compile(r"\{([a-z_]{2,})\}")
_CTE_NAME_PATTERN = re.compile(r"(\w+) AS \(")


def has_sql_definition(name: str) -> bool:
    """Return whether the named result has a SQL definition."""
    return name in _load_statements()


def build_query(name: str, given: Collection[str] = ()) -> str:
    """Build a single query for a result, adding its dependencies as CTEs unless they are listed in `given`."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_expand_placeholders(cte)})"
        for cte in _resolve_dependencies(name, given)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str, given: Collection[str]) -> list[str]:
    sources = [
        source
        for source in _TABLE_REFERENCE_PATTERN.findall(_load_statements()[name])
        if has_sql_definition(source) and source not in given
    ]
    return list(
        dict.fromkeys(
            [
                *(
                    dep
                    for source in sources
                    for dep in _resolve_dependencies(source, given)
                ),
                name,
            ]
        )
    )


def _expand_placeholders(name: str) -> str:
    def build_subquery(match: re.Match) -> str:
        return f"({build_query(match[1], given=_CTE_NAME_PATTERN.findall(match.string, 0, match.start()))})"

    return _INLINE_PLACEHOLDER_PATTERN.sub(build_subquery, _load_statements()[name])


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }
