"""Feed definitions and parsers for line-based source files.

A feed's parser takes ``file_name, line_no, line`` rows, drops non-data lines, and adds the feed's
typed columns and ``reason``: the rejection reason, or null if the line is valid.
"""

import re
from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from slopewise.functions.conversions import convert, to_day_first_timestamp
from slopewise.sources.inputs import PISTE_COLUMNS

_VISIT_COLUMNS = {"guid": "string", "pid": "bigint", "visited_at": "timestamp_ntz"}

# The only statement allowed in a dump. It is matched as text and never executed. Possessive
# quantifiers prevent a regex stack overflow on very long strings.
_INSERT_PREFIX = "INSERT INTO public.tracking (persona_guid, slopes_and_lifts) VALUES ("
_LITERAL_PATTERN = "(NULL|(?:'[^']*+')++)"
_INSERT_PATTERN = (
    rf"^{re.escape(_INSERT_PREFIX)}{_LITERAL_PATTERN}, {_LITERAL_PATTERN}\);\z"
)


class Feed(NamedTuple):
    """A feed's target table, columns and parser, and whether an invalid line rejects its file.

    ``serial`` names an optional surrogate key column that numbers the loaded rows.
    """

    table: str
    columns: tuple[str, ...]
    parse: Callable[[DataFrame], DataFrame]
    all_or_nothing: bool = False
    serial: str | None = None


def _parse_csv(columns: Mapping[str, str], lines: DataFrame) -> DataFrame:
    """Parse unquoted, semicolon-delimited lines, skipping the header. Empty fields become null."""
    column_exprs = []
    error_conditions = {"bad_integer": ["false"], "bad_time": ["false"]}
    for position, (name, sql_type) in enumerate(columns.items()):
        raw_expr = f"nullif(get(fields, {position}), '')"
        is_timestamp = sql_type == "timestamp_ntz"
        typed_expr = (
            to_day_first_timestamp(raw_expr)
            if is_timestamp
            else convert(raw_expr, sql_type)
        )
        column_exprs.append(f"{typed_expr} AS {name}")
        if sql_type != "string":
            error_code = "bad_time" if is_timestamp else "bad_integer"
            error_conditions[error_code].append(
                f"({name} IS NULL AND {raw_expr} IS NOT NULL)"
            )
    when_clauses = " ".join(
        f"WHEN {' OR '.join(conditions)} THEN '{code}'"
        for code, conditions in error_conditions.items()
    )
    reason_expr = f"CASE WHEN size(fields) <> {len(columns)} THEN 'field_count' {when_clauses} END"
    return (
        lines.filter("line_no > 1 AND line <> ''")
        .selectExpr("*", "split(line, ';') AS fields")
        .selectExpr("*", *column_exprs)
        .selectExpr("* EXCEPT (fields)", f"{reason_expr} AS reason")
    )


def _parse_dump(lines: DataFrame) -> DataFrame:
    """Parse one INSERT of two SQL string literals per line, skipping comments and empty lines."""

    def unquote(literal: str) -> str:
        inner_expr = f"substring({literal}, 2, length({literal}) - 2)"
        return f"""if({literal} = 'NULL', NULL, replace({inner_expr}, "''", "'"))"""

    literal_exprs = [
        f'regexp_extract(line, r"{_INSERT_PATTERN}", {i}) AS literal{i}' for i in (1, 2)
    ]
    return (
        lines.filter("line <> '' AND NOT startswith(line, '--')")
        .selectExpr("*", *literal_exprs)
        .selectExpr(
            "* EXCEPT (literal1, literal2)",
            f"{unquote('literal1')} AS persona_guid",
            f"{unquote('literal2')} AS slopes_and_lifts",
            "if(literal1 = '', 'bad_statement', NULL) AS reason",
        )
    )


FEEDS = {
    "piste_csv": Feed(
        "pistes",
        tuple(PISTE_COLUMNS),
        partial(_parse_csv, PISTE_COLUMNS),
        all_or_nothing=True,
        serial="id",
    ),
    "visit_csv": Feed(
        "piste_visits", tuple(_VISIT_COLUMNS), partial(_parse_csv, _VISIT_COLUMNS)
    ),
    "session_dump": Feed(
        "ski_sessions", ("persona_guid", "slopes_and_lifts"), _parse_dump
    ),
}
