"""Reference DuckDB SQL that defines each query's expected result independently of its Spark implementation.

Each statement is stored in `<name>.sql` next to its query. A `-- builds on: a, b` line declares dependencies on
other statements, which become available as CTEs of the same name.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_expected_sql(name: str) -> bool:
    return name in _SQL_FILES


def _read_sql(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8").strip()


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of `name` in topological order."""
    declarations = re.findall(r"^-- builds on: (.+)$", _read_sql(name), re.MULTILINE)
    direct_deps = [dep for line in declarations for dep in line.split(", ")]
    return list(
        dict.fromkeys(
            resolved
            for dep in direct_deps
            for resolved in (*_resolve_dependencies(dep), dep)
        )
    )


def expected_sql(name: str) -> str:
    """Build a self-contained SQL statement that reads from views named after the input tables."""
    ctes = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{_read_sql(cte)}\n)"
        for cte in (*_resolve_dependencies(name), name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
