"""Clusterings that store centres in a ``cluster, centre`` table to support any cluster count."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewise.functions.vectors import divide, squared_distance
from slopewise.models.clustering import Clustering, evaluate, sort_centres
from slopewise.models.registry import Model
from slopewise.operators.batches import to_matrix
from slopewise.operators.neighbors.exact import nearest
from slopewise.operators.ranking import first_rows, number_rows
from slopewise.operators.summaries import vector_sum
from slopewise.session import checkpoint, create_small_df

INLINE_BYTES_SETTING = "spark.slopewise.models.inlineBytes"
_DEFAULT_INLINE_BYTES = 1 << 20

_DIGEST_SQL = "struct(xxhash64(features) AS low, xxhash64(1, features) AS high)"


def centre_rows(spark: SparkSession, model: Model) -> DataFrame:
    """Return the centres of any clustering model as a ``cluster, centre`` DataFrame."""
    if model.centre_table is not None:
        return model.centre_table
    return create_small_df(
        spark, enumerate(model.vectors), "cluster int, centre array<double>"
    )


def evaluate_table(rows: DataFrame, vectors: DataFrame, width: int) -> Clustering:
    """Evaluate the ``features`` of stored ``vectors`` as centres for ``features, weight`` rows.

    Centres are collected to the driver if they fit the inline size limit, and otherwise remain
    a DataFrame.
    """
    count = vectors.count()
    max_bytes = int(
        rows.sparkSession.conf.get(INLINE_BYTES_SETTING, str(_DEFAULT_INLINE_BYTES))
    )
    if 8 * width * count <= max_bytes:
        return evaluate(rows, [sort_centres(to_matrix(vectors.toArrow()["features"]))])[
            0
        ]
    numbered = number_rows(
        vectors.selectExpr("features AS centre"), [], ["centre"], "number"
    )
    centres = checkpoint(numbered.selectExpr("int(number - 1) AS cluster", "centre"))
    return Clustering([], *_compute_metrics(rows, centres, width), centre_table=centres)


def with_nearest_centre(items: DataFrame, centres: DataFrame) -> DataFrame:
    """Add a ``_measures`` struct with the nearest centre's ``cluster`` and ``squared`` distance.

    Distances are compared to six decimal places, with ties broken by the lowest cluster ID.
    """
    keyed = items.selectExpr("*", f"{_DIGEST_SQL} AS _digest")
    queries = keyed.selectExpr("_digest AS query", "features AS vector").dropDuplicates(
        ["query"]
    )
    matches = nearest(
        queries, centres.selectExpr("cluster AS item", "centre AS vector"), 1
    )
    measures_sql = "struct(item AS cluster, pow(distance, 2) AS squared) AS _measures"
    assignments = matches.selectExpr("query AS _digest", measures_sql).hint(
        "shuffle_hash"
    )
    return keyed.join(assignments, "_digest").drop("_digest")


def _compute_metrics(rows: DataFrame, centres: DataFrame, width: int) -> tuple:
    """Return the point count, non-empty cluster count, cost and silhouette score.

    A point's mean squared distance to a cluster equals its squared distance to the cluster mean
    augmented with the cluster's standard deviation as an extra dimension. The nearest other
    cluster can therefore also be found with a nearest-neighbour search.
    """
    assigned = with_nearest_centre(rows, centres).select(
        *rows.columns, "_measures.cluster"
    )
    members = checkpoint(assigned.selectExpr("*", f"{_DIGEST_SQL} AS query"))
    sums = members.groupBy("cluster").agg(
        F.expr("sum(weight) AS size"),
        vector_sum("transform(features, x -> x * weight)", width).alias("total"),
    )
    means = checkpoint(
        sums.selectExpr("cluster", "size", f"{divide('total', 'size')} AS mean")
    )
    dist_cols = (
        f"{squared_distance('features', col)} AS to_{col}" for col in ("mean", "centre")
    )
    joined = members.join(
        means.join(centres.hint("merge"), "cluster").hint("merge"), "cluster"
    )
    distances = checkpoint(
        joined.selectExpr("query", "cluster", "weight", "size", *dist_cols)
    )
    variances = distances.groupBy("cluster").agg(
        F.expr("sum(weight * to_mean / size) AS variance")
    )
    augmented_means = means.join(variances, "cluster").selectExpr(
        "cluster AS item", "array_append(mean, sqrt(variance)) AS vector"
    )
    queries = members.selectExpr("query", "array_append(features, 0D) AS vector")
    matches = (
        nearest(queries, checkpoint(augmented_means), 2)
        .drop("rank")
        .join(distances, "query")
    )
    nearest_other = first_rows(matches, ["query"], "item = cluster, distance").join(
        variances, "cluster"
    )
    intra = "((to_mean + variance) * size / (size - 1))"
    inter = "pow(distance, 2)"
    silhouette = (
        f"if(size > 1, try_divide({inter} - {intra}, greatest({inter}, {intra})), 0)"
    )
    return nearest_other.selectExpr(
        "sum(weight)",
        "count(DISTINCT cluster)",
        "sum(weight * to_centre)",
        f"if(count(DISTINCT cluster) > 1, sum(weight * {silhouette}) / sum(weight), NULL)",
    ).first()
