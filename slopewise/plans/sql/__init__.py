"""Brute-force DuckDB reference queries that define the expected output of each deterministic job.

``<job>.sql`` runs against views named after the input tables. ``{other}`` references the result of
another file in this directory or in ``parts``, and ``{other of rows}`` applies that file as a
template to ``rows``. Templates can reference the numeric defaults in ``_SETTINGS`` as ``@name``;
``{other of rows, name=5}`` overrides a default.
"""

import re
from functools import partial
from pathlib import Path

_FOLDER = Path(__file__).parent
_INCLUDE_PATTERN = re.compile(r"\{([a-z_]+)(?: of (\w+)((?:, \w+=\d+)*))?\}")
_SETTINGS = {"size": "1000", "overlap": "100", "width": "384"}


def list_sql_jobs() -> list[str]:
    """Return the names of the jobs that have a reference query."""
    return sorted(file.stem for file in _FOLDER.glob("*.sql"))


def expected_sql(name: str) -> str:
    """Return the fully expanded reference query for a job or a fragment in ``parts``."""
    return expand_includes(f"SELECT * FROM {{{name}}}")


def expand_includes(statement: str) -> str:
    """Expand includes into materialized CTEs, each computed once, and inline any templates."""
    ctes: dict[str, str] = {}

    def resolve_include(match: re.Match, settings: dict = _SETTINGS) -> str:
        name, input_table, overrides = match.groups()
        if input_table:
            settings = settings | dict(re.findall(r"(\w+)=(\d+)", overrides))
            rendered = re.sub(r"@(\w+)", lambda ref: settings[ref[1]], _read(name))
            resolve_nested = partial(resolve_include, settings=settings)
            return f"(\n{_INCLUDE_PATTERN.sub(resolve_nested, rendered.replace('{rows}', input_table))})"
        if name not in ctes:
            ctes[name] = _INCLUDE_PATTERN.sub(resolve_include, _read(name))
        return name

    body = _INCLUDE_PATTERN.sub(resolve_include, statement)
    definitions = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql})" for name, sql in ctes.items()
    )
    return f"WITH {definitions}\n{body}"


def _read(name: str) -> str:
    folder = _FOLDER if name in list_sql_jobs() else _FOLDER / "parts"
    return (folder / f"{name}.sql").read_text(encoding="utf-8")
