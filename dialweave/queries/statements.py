"""Load the reference SQL (DuckDB dialect) for a query. Statements read from views named after the tables."""

from __future__ import annotations

from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"

_USES_DIRECTIVE = "-- uses:"


def has_statement(name: str) -> bool:
    return (SQL_FOLDER / f"{name}.sql").is_file()


def load_statement(name: str, folder: Path = SQL_FOLDER) -> str:
    """Load a self-contained SELECT, prepending the shared CTEs listed in its ``-- uses:`` directives."""
    sql = (folder / f"{name}.sql").read_text()
    ctes = ",\n".join(
        f"{cte_name} AS (\n{body})"
        for cte_name, body in _resolve_dependencies(sql).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def _resolve_dependencies(sql: str) -> dict[str, str]:
    """Recursively resolve the shared CTEs that ``sql`` uses and return them in dependency order."""
    ctes: dict[str, str] = {}
    for line in sql.splitlines():
        if line.startswith(_USES_DIRECTIVE):
            for name in line.removeprefix(_USES_DIRECTIVE).split():
                body = (SQL_FOLDER / "shared" / f"{name}.sql").read_text()
                ctes |= _resolve_dependencies(body) | {name: body}
    return ctes
