"""Reference queries in DuckDB SQL that specify the jobs' expected output.

Each ``.sql`` file is stored next to the code it specifies. The queries favour clear correctness
over performance, and the tests compare the Spark jobs' output against them. A ``-- uses:`` line
lists other files that the query reads as views.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def _read_sql(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8")


def _resolve_view_dependencies(name: str) -> list[str]:
    """Return the transitive view dependencies of ``name`` in topological order."""
    uses_match = re.search(r"^-- uses: (.+)$", _read_sql(name), re.MULTILINE)
    direct_deps = uses_match.group(1).split(", ") if uses_match else []
    return list(
        dict.fromkeys(
            view
            for dep in direct_deps
            for view in (*_resolve_view_dependencies(dep), dep)
        )
    )


def has_specification(name: str) -> bool:
    """Return whether the job ``name`` has a SQL specification."""
    return name in _SQL_FILES


def build_specification_sql(name: str) -> str:
    """Build a self-contained query over the input tables for the job ``name``."""
    ctes = ",\n".join(
        f"{view} AS (\n{_read_sql(view)})" for view in _resolve_view_dependencies(name)
    )
    return (
        f"WITH {ctes}\nSELECT * FROM (\n{_read_sql(name)})" if ctes else _read_sql(name)
    )
