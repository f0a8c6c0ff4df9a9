"""DuckDB SQL reference implementations of selected corpus jobs, used for testing."""

from importlib.resources import files


def build_job_sql(name: str) -> str:
    """Return the SQL query that computes the output of job ``name`` from its input tables."""
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
