"""Load the DuckDB reference statements that define the expected results of the named queries.

A statement may select from the shared CTEs in `sql/terms`, such as `valid_messages`, as if they were tables.
"""

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"


def load_statements(sql_dir: Path = SQL_FOLDER) -> dict[str, str]:
    """Load the statements in `sql_dir`, keyed by name, prepending the CTEs that each one depends on."""
    ctes = _read(SQL_FOLDER / "terms")
    statements = {}
    for name, sql in _read(sql_dir).items():
        definitions = [
            f"{cte} AS (\n{ctes[cte]})" for cte in _resolve_dependencies(sql, ctes)
        ]
        statements[name] = (
            "WITH "
            + ",\n".join([*definitions, f"result AS (\n{sql})"])
            + "\nSELECT * FROM result"
        )
    return statements


def _read(sql_dir: Path) -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(sql_dir.glob("*.sql"))
    }


def _resolve_dependencies(sql: str, ctes: dict[str, str]) -> list[str]:
    """Return the names of the CTEs that `sql` depends on, directly or transitively, in topological order."""
    referenced = [
        name for name in re.findall(r"(?:FROM|JOIN)\s+(\w+)", sql) if name in ctes
    ]
    return list(
        dict.fromkeys(
            cte
            for name in referenced
            for cte in [*_resolve_dependencies(ctes[name], ctes), name]
        )
    )
