"""DuckDB reference queries for validating job output on any dataset.

Each query is stored next to its job in a file named after the job, and reads the input tables as
views. The queries favour obvious correctness over scalability: they enumerate days and compare rows
where the job uses arithmetic. A `-- uses: a, b` directive includes other SQL files as named CTEs.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def find_sql_files() -> dict[str, Path]:
    """Return the package's SQL file paths, keyed by job or relation name."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def build_crosscheck_sql(name: str) -> str:
    """Build a self-contained DuckDB query for the job or relation `name`."""
    return resolve_uses(find_sql_files()[name].read_text(encoding="utf-8"))


def resolve_uses(sql: str) -> str:
    """Prepend a query's direct and transitive `-- uses:` dependencies as CTEs."""
    sql_files, cte_bodies = find_sql_files(), {}

    def collect_dependencies(query: str) -> None:
        for name in (
            name for line in _USES_PATTERN.findall(query) for name in line.split(", ")
        ):
            if name not in cte_bodies:
                body = sql_files[name].read_text(encoding="utf-8")
                collect_dependencies(body)
                cte_bodies[name] = body

    collect_dependencies(sql)
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{body})" for name, body in cte_bodies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if cte_bodies else sql
