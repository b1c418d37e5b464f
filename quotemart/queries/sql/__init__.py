"""Reference implementations of the queries in DuckDB SQL, run against the input tables.

The statements favor readability over performance and share no code with the Spark jobs. A file
can declare dependencies on other files with a line such as ``-- uses: first, second``.
"""

from __future__ import annotations

from importlib.resources import files

_USES_PREFIX = "-- uses:"


def list_statement_names() -> list[str]:
    """List the names of all SQL files, including both queries and shared CTEs."""
    filenames = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )


def statement(name: str) -> str:
    """Build a single statement from the named SQL file, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> dict[str, str]:
    sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    ctes: dict[str, str] = {}
    for line in sql.splitlines():
        if line.startswith(_USES_PREFIX):
            for dependency in line.removeprefix(_USES_PREFIX).split(","):
                ctes |= _resolve_dependencies(dependency.strip())
    return ctes | {name: sql}
