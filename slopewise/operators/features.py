"""Build feature vectors for the slope and piste catalogues.

Both use six features: vertical drop, length and duration scaled by the catalogue maximum,
ordinal-encoded difficulty and colour, and a placeholder 0. They differ in which rows are used to
compute the maxima and in how the categorical features are weighted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from slopewise.functions.encoding import ordinal_encode, scaled
from slopewise.functions.vectors import vector_of
from slopewise.operators.ranking import first_rows

FEATURE_WIDTH = 6

# Known categories, ordered from easiest to hardest.
DIFFICULTIES = ("easy", "medium", "hard")
COLOURS = ("blue", "red", "black", "orange")

SLOPE_LABEL_DAMPING = 2.5
SLOPE_MEASURES = ("height_difference", "length", "duration")
SLOPE_ATTRIBUTES = (
    "name",
    "slope_type",
    "difficulty",
    "region_id",
    "length",
    "height_difference",
    "duration",
)

PISTE_MEASURES = ("(bigint(altitude_from) - altitude_to)", "length", "duration")
_PISTE_REQUIRED_COLUMNS = (
    "altitude_from",
    "altitude_to",
    "length",
    "duration",
    "slope_cat",
    "slope_type",
    "region_id",
)
PISTE_ATTRIBUTES = ("rid", "name", *_PISTE_REQUIRED_COLUMNS)


def _all_not_null(*columns: str) -> str:
    return " AND ".join(f"{column} IS NOT NULL" for column in columns)


IS_COMPLETE_SLOPE = _all_not_null(
    "pid", "altitude_start", "altitude_end", *SLOPE_MEASURES, "difficulty", "slope_type"
)
IS_COMPLETE_PISTE = _all_not_null(*_PISTE_REQUIRED_COLUMNS)


def maxima(rows: DataFrame, measures: Sequence[str]) -> tuple:
    """Compute each measure's maximum (signed, not absolute) in a single aggregation."""
    return tuple(
        rows.selectExpr(*(f"max({measure})" for measure in measures)).collect()[0]
    )


def valid_slopes(
    listings_df: DataFrame, attributes: Sequence[str] = SLOPE_ATTRIBUTES
) -> DataFrame:
    """Return each slope's latest complete listing, dropping incomplete ones before deduplicating."""
    complete_df = listings_df.filter(IS_COMPLETE_SLOPE)
    return get_latest_listings(
        complete_df.selectExpr("pid", "document_id", "item_no", *attributes)
    )


def get_latest_listings(listings_df: DataFrame) -> DataFrame:
    """Deduplicate listings by ``pid``, keeping the most recently delivered one."""
    return first_rows(listings_df, ["pid"], "document_id DESC, item_no DESC")


def with_slope_features(
    slopes_df: DataFrame, max_values: Sequence | None = None
) -> DataFrame:
    """Add ``features``, scaling measures by ``max_values`` (default: the maxima of ``slopes_df``)."""
    max_values = max_values or maxima(slopes_df, SLOPE_MEASURES)
    features_expr = _feature_vector(
        SLOPE_MEASURES, max_values, "difficulty", SLOPE_LABEL_DAMPING
    )
    return slopes_df.selectExpr("*", f"{features_expr} AS features")


def with_piste_features(pistes_df: DataFrame) -> DataFrame:
    """Add or recompute ``complete`` and ``features``. The maxima include incomplete pistes."""
    features_expr = _feature_vector(
        PISTE_MEASURES, maxima(pistes_df, PISTE_MEASURES), "slope_cat", 1.0
    )
    return pistes_df.drop("complete", "features").selectExpr(
        "*", f"{IS_COMPLETE_PISTE} AS complete", f"{features_expr} AS features"
    )


def complete_pistes(pistes_df: DataFrame) -> DataFrame:
    """Add ``features`` and keep only pistes with all the fields required for recommendation."""
    return with_piste_features(pistes_df).filter("complete").drop("complete")


def _feature_vector(
    measures: Sequence[str],
    max_values: Sequence,
    difficulty_column: str,
    damping: float,
) -> str:
    category_exprs = [
        ordinal_encode(difficulty_column, DIFFICULTIES, damping),
        ordinal_encode("slope_type", COLOURS, damping),
    ]
    return vector_of([*map(scaled, measures, max_values), *category_exprs, "0D"])
