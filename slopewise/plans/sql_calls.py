"""Jobs that call the recommenders through the SQL API; see :mod:`slopewise.sql_api`."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession

from slopewise.functions.draws import DEFAULT_SEED
from slopewise.models.piste_models import (
    PISTE_CLUSTER_COUNT,
    publish_habit_model,
    publish_piste_clusters,
)
from slopewise.models.registry import SLOPE_CLUSTER, ModelRegistry
from slopewise.operators.features import PISTE_ATTRIBUTES
from slopewise.operators.pooled import build_habit_training_set
from slopewise.plans.common import load_pistes, load_slopes, output_registry
from slopewise.session import run_concurrently
from slopewise.sources.inputs import read_input
from slopewise.sql_api import (
    SlopeSql,
    register_clustering,
    register_models,
    register_pistes,
    register_vector_functions,
)


def sql_recommender_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call the profile-based recommender from SQL with each combination of its two filters."""
    register_vector_functions(spark)
    SlopeSql(spark, data_dir).register_taste()
    queries = (
        f"""SELECT persona_guid, {not_skied_only} AS not_skied_only, {usual_region} AS usual_region,
                rank, pid, distance
            FROM recommend_mean_for_all(not_skied_only => {not_skied_only}, usual_region => {usual_region})"""
        for not_skied_only, usual_region in product(("true", "false"), repeat=2)
    )
    return spark.sql(" UNION ALL ".join(queries))


def sql_request_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call the SQL recommender with each request's arguments and join all slope attributes."""
    register_models(spark, ModelRegistry(spark, data_dir))
    SlopeSql(spark, data_dir).register_taste()
    read_input(spark, data_dir, "recommendation_requests").createOrReplaceTempView(
        "requests"
    )
    return spark.sql("""SELECT request_id, rank, hit.persona_guid, hit.pid, distance,
               int(predict('slope_cluster', features)) AS cluster, slope.* EXCEPT (pid)
           FROM requests r
           JOIN LATERAL recommend_mean(
               r.persona_guid, r.not_skied_only, r.usual_region, r.num_recommendations) hit
           JOIN valid_slopes slope ON slope.pid = hit.pid""")


def sql_cluster_calls(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Call the SQL cluster recommender and add clusters and coordinates from deployed models."""
    registry = ModelRegistry(spark, data_dir)
    register_models(spark, registry)
    SlopeSql(spark, data_dir).register_clusters(registry, seed)
    return spark.sql(
        """SELECT persona_guid, pick, pid, int(predict('slope_cluster', features)) AS cluster,
               round(decompose('slope_reduction', features)[0], 6) AS x,
               round(decompose('slope_reduction', features)[1], 6) AS y
           FROM recommend_cluster_for_all(not_skied_only => false, usual_region => true)
           JOIN valid_slopes USING (pid)"""
    )


def sql_cluster_margins(
    spark: SparkSession, data_dir: str, version: int | None = None
) -> DataFrame:
    """Find each valid slope's two nearest clusters in SQL to identify borderline assignments.

    ``margin`` is the distance to the ``runner_up`` cluster minus the distance to the nearest one.
    Both columns are null if the model has only one cluster.
    """
    model = ModelRegistry(spark, data_dir).load(SLOPE_CLUSTER, version)
    register_clustering(spark, "nearest_clusters", model)
    load_slopes(spark, data_dir).createOrReplaceTempView("slope_vectors")
    return spark.sql(
        """SELECT pid, min_by(cluster, rank) AS cluster, min(hit.distance) AS distance,
               max(hit.cluster) FILTER (WHERE rank = 2) AS runner_up,
               round(max(hit.distance) FILTER (WHERE rank = 2) - min(hit.distance), 6) AS margin
           FROM slope_vectors slope
           JOIN LATERAL nearest_clusters(slope.features, k => 2) hit
           GROUP BY pid"""
    )


def sql_piste_calls(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train the piste models, then compare the results of the three pooled recommenders in SQL."""
    registry = output_registry(spark, out_dir)
    pistes = load_pistes(spark, data_dir, *PISTE_ATTRIBUTES)
    habit_model, cluster_model = run_concurrently(
        spark,
        lambda: publish_habit_model(build_habit_training_set(pistes), registry),
        lambda: publish_piste_clusters(pistes, registry, PISTE_CLUSTER_COUNT, seed),
    )
    register_pistes(pistes, habit_model, cluster_model, seed)
    return spark.sql("""SELECT recommender, rank, id, name, slope_cat, slope_type
           FROM (
               SELECT 'mean' AS recommender, * FROM recommend_pooled_mean()
               UNION ALL SELECT 'cluster', * FROM recommend_pooled_cluster()
               UNION ALL SELECT 'habit', * FROM recommend_habit()
           ) JOIN complete_pistes USING (id)""")
