"""Reference SQL definitions of the queries, for cross-checking results on small datasets.

Each package keeps them in its ``sql`` directory. They use DuckDB's dialect and the vendor's
original table names, and favour clarity over scalability. A line such as
``-- uses: tidy_trades, trading_calendar`` declares dependencies on other definitions.
"""

from __future__ import annotations

from pathlib import Path

_USES_PREFIX = "-- uses:"


def read_definition(name: str) -> str:
    """Read the SQL of one definition, without its dependencies."""
    (path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    return path.read_text(encoding="utf-8")


def resolve_dependencies(sql: str) -> list[str]:
    """Return a statement's transitive dependencies in topological order."""
    ordered: list[str] = []
    for line in sql.splitlines():
        if line.startswith(_USES_PREFIX):
            for name in line.removeprefix(_USES_PREFIX).replace(",", " ").split():
                if name not in ordered:
                    ordered += [*resolve_dependencies(read_definition(name)), name]
    return list(dict.fromkeys(ordered))


def build_standalone_query(sql: str) -> str:
    """Build a single query from a statement, with its dependencies as CTEs."""
    ctes = [
        f"{name} AS MATERIALIZED (\n{read_definition(name)})"
        for name in resolve_dependencies(sql)
    ]
    return (
        "WITH " + ",\n".join([*ctes, f"result AS (\n{sql})"]) + "\nSELECT * FROM result"
    )


def definition(name: str) -> str:
    """Return the named definition as a standalone query."""
    return build_standalone_query(read_definition(name))
