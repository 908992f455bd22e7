"""Reference DuckDB SQL implementations for verifying the built-in jobs. Not designed to scale."""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_VIEW_DEFINITION_PATTERN = re.compile(
    r"^CREATE VIEW (\w+) AS\n(.*?);$", re.MULTILINE | re.DOTALL
)


def has_plain_sql(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").is_file()


def get_job_sql(name: str) -> str:
    """Return a job's reference SQL as one self-contained statement over the raw tables."""
    return with_shared_views((_SQL_DIR / f"{name}.sql").read_text("utf-8"))


def with_shared_views(statement: str) -> str:
    """Prefix a statement with CTEs for the shared views it depends on."""
    ctes = []
    for view_name, view_sql in reversed(
        _VIEW_DEFINITION_PATTERN.findall(
            (_SQL_DIR / "shared_views.sql").read_text("utf-8")
        )
    ):
        if re.search(rf"\b{view_name}\b", "\n".join([statement, *ctes])):
            ctes.insert(0, f"{view_name} AS (\n{view_sql}\n)")
    return (
        "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{statement})"
        if ctes
        else statement
    )
