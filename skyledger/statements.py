"""Reference SQL statements, stored alongside the jobs, that define each job's expected output.

They are written for DuckDB and favour simplicity over scalability, so that they can serve as an
independent check on a sample of the data.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_statement_names() -> set[str]:
    """Return the statement names that ``load_sql`` accepts."""
    return {path.stem for path in Path(__file__).parent.rglob("*.sql")}


def load_sql(name: str) -> str:
    """Load ``<name>.sql``, prepending its ``-- uses:`` dependencies as CTEs."""
    *dependencies, _ = _resolve_dependencies(name)
    if not dependencies:
        return _read_statement(name)
    ctes = ",\n".join(
        f"{table} AS MATERIALIZED (\n{_read_statement(table)})"
        for table in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{_read_statement(name)})\n"


def _resolve_dependencies(name: str) -> list[str]:
    uses_match = _USES_PATTERN.search(_read_statement(name))
    direct_deps = uses_match.group(1).split(", ") if uses_match else []
    return [
        *dict.fromkeys(
            table for dep in direct_deps for table in _resolve_dependencies(dep)
        ),
        name,
    ]


def _read_statement(name: str) -> str:
    for path in Path(__file__).parent.rglob(f"{name}.sql"):
        return path.read_text(encoding="utf-8")
    raise KeyError(f"there is no SQL statement named {name}")
