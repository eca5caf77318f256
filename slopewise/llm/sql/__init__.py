"""Brute-force DuckDB reference queries for the corpus jobs that have deterministic results."""

from pathlib import Path


def get_job_sql(job: str) -> str:
    """Return a job's reference query, which reads views named after the input tables."""
    return (Path(__file__).parent / f"{job}.sql").read_text(encoding="utf-8")
