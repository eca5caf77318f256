"""Catalog documents: JSON files that list slopes or regions under the key ``items``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from slopewise.functions import json_text
from slopewise.sources import records
from slopewise.sources.records import Field

# Source names of the two document types.
SLOPE_DOCUMENT = "pistebasis"
REGION_DOCUMENT = "talschaften"

DEFAULT_LANGUAGE = "it"


def slope_fields(language: str = DEFAULT_LANGUAGE) -> tuple[Field, ...]:
    """Return the slope field mappings. The keys for color and difficulty differ only in case."""
    return (
        Field("state", "state", "int"),
        Field("rid", "rid", "bigint"),
        Field("pid", "pid", "bigint"),
        Field("slope_type", "slopeType", "string"),
        Field("ski_resort_pid", "skiresort.pid", "bigint"),
        Field("difficulty", "slopetype", "string"),
        Field("region_id", "regionId", "string"),
        Field("name", f"name.{language}", "string"),
        Field("description", f"description.{language}", "string"),
        Field("length", "data.length", "int"),
        Field("altitude_start", "data.altitude.start", "int"),
        Field("altitude_end", "data.altitude.end", "int"),
        Field("height_difference", "data.height-difference", "int"),
        Field("duration", "duration", "int"),
        Field("latitude", "location.lat", "double"),
        Field("longitude", "location.lon", "double"),
    )


def region_fields(language: str = DEFAULT_LANGUAGE) -> tuple[Field, ...]:
    """Return the region field mappings."""
    return Field("region_id", "rid", "string"), Field(
        "name", f"name.{language}", "string"
    )


def parse_slope_listings(
    documents_df: DataFrame, language: str = DEFAULT_LANGUAGE
) -> DataFrame:
    """Parse each slope listing into a typed row, with failed conversions in ``unconverted``."""
    return _items(documents_df, SLOPE_DOCUMENT, slope_fields(language))


def get_slope_listings(
    documents_df: DataFrame, language: str = DEFAULT_LANGUAGE
) -> DataFrame:
    """Return one typed row per slope listing, including incomplete listings."""
    return parse_slope_listings(documents_df, language).drop("unconverted")


def get_region_listings(
    documents_df: DataFrame, language: str = DEFAULT_LANGUAGE
) -> DataFrame:
    """Return one row per region listing."""
    return _items(documents_df, REGION_DOCUMENT, region_fields(language)).drop(
        "unconverted"
    )


def find_malformed_documents(documents_df: DataFrame) -> DataFrame:
    """Return the documents whose content is null or is not exactly one JSON value."""
    return documents_df.filter(f"NOT {json_text.is_well_formed('content')}")


def _items(
    documents_df: DataFrame, document_name: str, fields: Sequence[Field]
) -> DataFrame:
    items_expr = json_text.parse_object_array(
        "content", records.build_json_schema(fields), key="items"
    )
    items_df = (
        documents_df.filter(f"name = '{document_name}'")
        .selectExpr(
            "document_id",
            f"{json_text.drop_earlier_key_values('content', 'items')} AS content",
        )
        .selectExpr("document_id", f"posexplode({items_expr}) AS (position, item)")
        .selectExpr("document_id", "position + 1 AS item_no", "item")
    )
    return records.extract_typed_columns(items_df, "item", fields)
