"""Reference SQL defining the expected result of each exact job for the default report date.

The statements use the DuckDB dialect, reference source tables by name, and favor clarity over performance.
The jobs never run them; the tests compare each job's result with its reference statement. A file declares
its dependencies on other statements in a ``-- uses:`` line.
"""

import re
from importlib import resources

_SQL_FOLDERS = [
    resources.files(f"claimtrail.{package}") / "sql"
    for package in ("plans", "streaming")
]
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_statement_names() -> set[str]:
    """Return the names of all reference SQL statements."""
    return {
        file.name.removesuffix(".sql")
        for folder in _SQL_FOLDERS
        for file in folder.iterdir()
    }


def _read_statement(name: str) -> str:
    for folder in _SQL_FOLDERS:
        if (folder / f"{name}.sql").is_file():
            return (folder / f"{name}.sql").read_text(encoding="utf-8")
    raise KeyError(f"No SQL defines {name}")


def _resolve_dependencies(name: str) -> dict[str, str]:
    sql, statements = _read_statement(name), {}
    for line in _USES_PATTERN.findall(sql):
        for dependency in line.split(", "):
            statements |= _resolve_dependencies(dependency)
    return {**statements, name: sql}


def build_sql_statement(name: str) -> str:
    """Build a self-contained SQL statement with its dependencies included as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
