"""Flatten arrays of JSON objects into typed columns, given a list of fields.

Every leaf is first read as a string. This accepts both quoted and unquoted numbers, limits an
invalid value to its own column, and preserves the raw value for the conversion failure report.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from slopewise.functions.conversions import convert


class Field(NamedTuple):
    """An output column, its dotted and case-sensitive JSON path, and its type."""

    column: str
    path: str
    sql_type: str


def build_json_schema(fields: Sequence[Field]) -> str:
    """Build the nested struct type that reads ``fields`` as strings."""
    return _build_struct_type([field.path.split(".") for field in fields])


def extract_typed_columns(
    df: DataFrame, struct_col: str, fields: Sequence[Field]
) -> DataFrame:
    """Replace ``struct_col``, parsed with :func:`build_json_schema`, by a typed column per field.

    Also adds ``unconverted``: null in a valid row, otherwise a map from columns to the non-empty
    strings that failed to convert. Storing it with the rows lets the report avoid reparsing JSON.
    """
    # Spark cannot address keys that differ only in case, so a cast renames the leaves first.
    paths = [[*field.path.split(".")[:-1], field.column] for field in fields]
    raw_exprs = {path[-1]: f"{struct_col}.`{'`.`'.join(path)}`" for path in paths}
    rename_expr = f"cast({struct_col} AS {_build_struct_type(paths)}) AS {struct_col}"
    typed_exprs = (
        f"{convert(raw_exprs[name], sql_type)} AS {name}"
        for name, _, sql_type in fields
    )

    failure_exprs = {
        name: f"if({name} IS NULL AND {raw_exprs[name]} <> '', {raw_exprs[name]}, NULL)"
        for name, _, sql_type in fields
        if sql_type != "string"
    }
    is_valid = f"coalesce({', '.join([*failure_exprs.values(), 'NULL'])}) IS NULL"
    map_entries = ", ".join(f"'{name}', {expr}" for name, expr in failure_exprs.items())
    return (
        df.selectExpr(f"* EXCEPT ({struct_col})", rename_expr)
        .selectExpr("*", *typed_exprs)
        .selectExpr(
            f"* EXCEPT ({struct_col})",
            f"if({is_valid}, NULL, map({map_entries})) AS unconverted",
        )
    )


def count_conversion_failures(typed_df: DataFrame) -> DataFrame:
    """Count how often each value failed to convert, returning ``field, value, occurrences``."""
    return (
        typed_df.selectExpr("explode_outer(unconverted) AS (field, value)")
        .filter("value IS NOT NULL")
        .groupBy("field", "value")
        .count()
        .withColumnRenamed("count", "occurrences")
    )


def _build_struct_type(paths: Sequence[Sequence[str]]) -> str:
    subpaths_by_key: dict[str, list] = {}
    for key, *subpath in paths:
        subpaths_by_key.setdefault(key, []).append(subpath)
    field_defs = (
        f"`{key}`: {_build_struct_type(subpaths) if any(subpaths) else 'string'}"
        for key, subpaths in subpaths_by_key.items()
    )
    return f"struct<{', '.join(field_defs)}>"
