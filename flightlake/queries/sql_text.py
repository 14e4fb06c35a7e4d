"""Reference implementations of the queries in plain DuckDB SQL over the raw tables."""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"

# CTEs in `sql/shared` that any statement may reference, each listed after its dependencies.
_SHARED_CTES = (
    "states",
    "corrected",
    "entries",
    "aircraft",
    "typed_updates",
    "updated_aircraft",
    "gold",
    "csv_records",
    "download",
    "new_aircraft",
    "payloads",
    "landed_vectors",
    "landed_bronze",
    "landed_silver",
    "trips",
)


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    return sorted(
        file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir() if file.is_file()
    )


def sql_text(name: str) -> str:
    """Return the self-contained reference SQL statement for the named query."""
    return with_shared_ctes((_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))


def with_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs that the statement depends on, directly or transitively."""
    ctes: list[str] = []
    for cte_name in reversed(_SHARED_CTES):
        if re.search(rf"\b(?:FROM|JOIN) {cte_name}\b", "".join([statement, *ctes])):
            definition = (_SQL_DIR / "shared" / f"{cte_name}.sql").read_text(
                encoding="utf-8"
            )
            ctes.insert(0, f"{cte_name} AS (\n{definition})")
    if not ctes:
        return statement
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{statement})"
