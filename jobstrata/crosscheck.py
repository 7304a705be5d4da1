"""DuckDB equivalents of the named queries, used to cross-check results on a second engine.

Each package's `sql/NAME.sql` file contains one SELECT over the input tables. An optional first line
such as `-- uses: fact_rows, built_in_roles` declares the other SQL files it depends on.
"""

from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_DEPENDENCY_PREFIX = "-- uses:"


def has_statement(name: str) -> bool:
    """Return whether a SQL file exists for `name`."""
    return name in _SQL_FILES


def statement(name: str) -> str:
    """Build the full SQL statement for `name`, including its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in _with_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _with_dependencies(name: str) -> dict[str, str]:
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    ctes: dict[str, str] = {}
    if sql.startswith(_DEPENDENCY_PREFIX):
        for dependency in (
            sql.splitlines()[0].removeprefix(_DEPENDENCY_PREFIX).split(",")
        ):
            ctes |= _with_dependencies(dependency.strip())
    return ctes | {name: sql}
