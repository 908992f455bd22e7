"""DuckDB reference queries for validating the jobs that can be expressed in SQL. Not designed to scale."""

from importlib.resources import files


def load_sql(job_name: str) -> str:
    return (files(__package__) / "sql" / f"{job_name}.sql").read_text("utf-8")
