"""Grouped aggregations over slopes and vectors."""

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slopewise.functions.vectors import MAX_UNROLLED_WIDTH, divide, vector_of


def count_slopes(slopes: DataFrame, *keys: str) -> DataFrame:
    """Count the ``slopes`` in each group."""
    return slopes.groupBy(*keys).agg(F.expr("count(*) AS slopes"))


def measure_statistics(slopes: DataFrame, key: str) -> DataFrame:
    """Compute each group's row count and the mean, min and max of height difference and length."""
    agg_exprs = (
        F.expr(f"{statistic}({measure}) AS {statistic}_{measure}")
        for measure in ("height_difference", "length")
        for statistic in ("avg", "min", "max")
    )
    return slopes.groupBy(key).agg(F.expr("count(*) AS slopes"), *agg_exprs)


def vector_sum(vector_expr: str, width: int) -> Column:
    """Return an aggregate expression for the element-wise sum of vectors of any width."""
    if width > MAX_UNROLLED_WIDTH:
        return vector_to_array(Summarizer.sum(array_to_vector(F.expr(vector_expr))))
    return F.expr(vector_of(f"sum({vector_expr}[{i}])" for i in range(width)))


def vector_means(df: DataFrame, key: str, vector_expr: str, width: int) -> DataFrame:
    """Compute each group's count of ``vectors`` and their element-wise ``total`` and ``mean``."""
    sum_expr = vector_of(f"sum({vector_expr}[{i}])" for i in range(width))
    sums = df.groupBy(key).agg(
        F.expr("count(*) AS vectors"), F.expr(f"{sum_expr} AS total")
    )
    return sums.selectExpr("*", f"{divide('total', 'vectors')} AS mean")
