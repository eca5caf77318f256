"""Jobs for the slope and piste catalogs: flattening, feature tables and summaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewise.operators.features import SLOPE_ATTRIBUTES, with_piste_features
from slopewise.operators.summaries import count_slopes, measure_statistics
from slopewise.plans.common import load_slopes, read_valid_slopes
from slopewise.sources import catalog, records
from slopewise.sources.catalog import DEFAULT_LANGUAGE
from slopewise.sources.inputs import read_input
from slopewise.sources.outputs import OutputStore


def slope_catalog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    language: str = DEFAULT_LANGUAGE,
) -> DataFrame:
    """Flatten the JSON catalog into a typed slope table and report type conversion failures."""
    outputs = OutputStore(spark, out_dir)
    documents = read_input(spark, data_dir, "catalog_documents")
    slopes = outputs.table("slopes").replace(
        catalog.parse_slope_listings(documents, language)
    )
    outputs.table("slopes_unconverted").replace(
        records.count_conversion_failures(slopes)
    )
    return slopes.drop("unconverted")


def region_catalog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    language: str = DEFAULT_LANGUAGE,
) -> DataFrame:
    """Flatten the JSON region files into a table of region ids and names."""
    regions = catalog.get_region_listings(
        read_input(spark, data_dir, "catalog_documents"), language
    )
    return OutputStore(spark, out_dir).table("regions").replace(regions)


def slope_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the valid slopes with the feature vector that recommenders and models use."""
    slopes = load_slopes(spark, data_dir).selectExpr(
        "pid", *SLOPE_ATTRIBUTES, "features"
    )
    return OutputStore(spark, out_dir).table("slope_features").replace(slopes)


def piste_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the piste catalog with a feature vector and a completeness flag on every row."""
    pistes = with_piste_features(read_input(spark, data_dir, "pistes"))
    stored_pistes = OutputStore(spark, out_dir).table("piste_features").replace(pistes)
    return stored_pistes.select("id", "rid", "complete", "features")


def slope_lookup(
    spark: SparkSession,
    data_dir: str,
    attribute: str = "height_difference",
    value: int | str = 5,
) -> DataFrame:
    """Filter the valid slopes by an attribute value, for example to find nearly flat slopes."""
    matches = load_slopes(spark, data_dir).filter(F.col(attribute) == value)
    return matches.selectExpr("pid", *SLOPE_ATTRIBUTES, "features")


def slopes_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid slopes by raw ``slope_type`` (color) value."""
    return count_slopes(read_valid_slopes(spark, data_dir), "slope_type")


def difficulty_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize height difference and length by raw ``difficulty`` value."""
    return measure_statistics(read_valid_slopes(spark, data_dir), "difficulty")
