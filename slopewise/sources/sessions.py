"""Parse tracking sessions, each holding a JSON array of the slopes and lifts a persona used."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopewise.functions import json_text
from slopewise.sources import records
from slopewise.sources.records import Field

SEGMENT_FIELDS = (
    Field("id", "id", "bigint"),
    Field("ski_area_id", "skiAreaId", "string"),
    Field("segment_type", "type", "string"),
    Field("start_time", "start", "timestamp_ntz"),
    Field("end_time", "end", "timestamp_ntz"),
    Field("distance", "distance", "double"),
    Field("speed", "speed", "double"),
    Field("completion_percentage", "completionPercentage", "int"),
)


def parse_sessions(
    sessions: DataFrame, fields: Sequence[Field] = SEGMENT_FIELDS
) -> DataFrame:
    """Add parsed ``segments``, keeping the raw text only if it is not a JSON array or object."""
    segments_expr = json_text.parse_object_or_array(
        "slopes_and_lifts", records.build_json_schema(fields)
    )
    malformed_json = F.expr("if(segments IS NULL, slopes_and_lifts, NULL)")
    parsed_df = sessions.withColumn("segments", F.expr(segments_expr))
    return parsed_df.withColumn("slopes_and_lifts", malformed_json)


def explode_segments(
    parsed_df: DataFrame,
    fields: Sequence[Field] = SEGMENT_FIELDS,
    carried: Sequence[str] = ("persona_guid",),
) -> DataFrame:
    """Return a row per segment: ``carried`` session columns, typed fields and ``unconverted``."""
    # Exploding an expression keeps Spark from inferring a filter that would reparse the JSON.
    segments = parsed_df.selectExpr(
        *carried, "explode(coalesce(segments, array())) AS segment"
    )
    return records.extract_typed_columns(segments, "segment", fields)


def activity(sessions: DataFrame, *columns: str) -> DataFrame:
    """Return ``persona_guid`` and the given segment columns (default: all), parsing only those."""
    fields_by_name = {field.column: field for field in SEGMENT_FIELDS}
    fields = [fields_by_name[column] for column in columns or fields_by_name]
    return explode_segments(parse_sessions(sessions, fields), fields).drop(
        "unconverted"
    )


def find_malformed_sessions(parsed_df: DataFrame) -> DataFrame:
    """Return the sessions whose raw text is non-null but is not a JSON array or object."""
    return parsed_df.filter("slopes_and_lifts IS NOT NULL").drop("segments")
