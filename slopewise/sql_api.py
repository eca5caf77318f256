"""Temporary views and functions that expose the tables, models and recommenders in Spark SQL.

Registering again replaces the earlier definitions. A recommender takes its arguments by position
or name, as constants or from the columns of any table. A null argument falls back to its default,
and a null ``guid`` matches no persona; the ``_for_all`` variants return rows for every persona::

    SELECT * FROM recommend_mean('<guid>', usual_region => true, num_recommendations => 5)
    SELECT * FROM calls, LATERAL recommend_mean(calls.guid, num_recommendations => calls.wanted)
    SELECT * FROM recommend_mean_for_all(usual_region => true)
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from slopewise.functions.draws import DEFAULT_SEED, sample_distinct_positions
from slopewise.functions.vectors import divide, l2_distance, squared_distance
from slopewise.models.centres import centre_rows
from slopewise.models.registry import SLOPE_CLUSTER, Model, ModelRegistry
from slopewise.models.scoring import with_cluster
from slopewise.operators import pooled
from slopewise.operators.features import (
    FEATURE_WIDTH,
    valid_slopes,
    with_slope_features,
)
from slopewise.operators.neighbors.broadcast import BroadcastIndex
from slopewise.operators.neighbors.exact import can_broadcast
from slopewise.operators.neighbors.geometry import EUCLIDEAN
from slopewise.operators.neighbors.statements import (
    CellTree,
    build_search_sql,
    build_broadcast_search_sql,
)
from slopewise.operators.recommenders import DEFAULT_COUNT
from slopewise.operators.sampling import SamplingPools, sample_cluster
from slopewise.operators.serving import (
    GLOBAL_POOLS,
    TasteServer,
    explode_pools,
    pool_name,
    serving_slopes,
)
from slopewise.plans.common import load_history, with_clusters
from slopewise.retrieval.embedding import DEFAULT_EMBEDDER, Embedder, embedding_function
from slopewise.session import checkpoint
from slopewise.sources.catalog import (
    get_region_listings,
    slope_fields,
    get_slope_listings,
)
from slopewise.sources.inputs import read_input
from slopewise.sources.sessions import activity

_GUID_PARAM = "guid string"
_NOT_SKIED_ONLY_PARAM = "not_skied_only boolean DEFAULT true"
_FILTER_PARAMS = f"{_NOT_SKIED_ONLY_PARAM}, usual_region boolean DEFAULT false"
_COUNT_PARAM = f"num_recommendations int DEFAULT {DEFAULT_COUNT}"
_FEATURES_PARAM = "features array<double>"
_MODEL_PARAM = """model struct<
    task: string, vectors: array<array<double>>, offsets: array<double>, has_centre_table: boolean
>"""

_NEW = "coalesce(not_skied_only, true)"
_REGIONAL = "coalesce(usual_region, false)"
_COUNT_EXPR = f"coalesce(num_recommendations, {DEFAULT_COUNT})"

# Converts a taste recommendation request into a nearest-neighbour query.
_REQUEST_QUERY = f"""
    SELECT guid AS query, {pool_name("new", "regional")} AS pool, profile AS vector, k
    FROM (SELECT guid, {_NEW} AS new, {_REGIONAL} AS regional, {_COUNT_EXPR} AS k)
    JOIN persona_profiles ON persona_guid = guid
"""


def register_vector_functions(
    spark: SparkSession, embedder: Embedder = DEFAULT_EMBEDDER
) -> None:
    """Register ``l2_distance(a, b)``, ``vector_divide(v, divisor)`` and ``embed(text)``."""
    _create_sql_function(
        spark, "l2_distance(a array<double>, b array<double>)", l2_distance("a", "b")
    )
    _create_sql_function(
        spark, "vector_divide(v array<double>, divisor double)", divide("v", "divisor")
    )
    spark.udf.register("embed", embedding_function(embedder))


def register_models(spark: SparkSession, registry: ModelRegistry) -> None:
    """Register ``predict(project, features)`` and ``decompose(project, features)``.

    ``predict`` returns a cluster ID or regression score, and ``decompose`` a projected vector. Each
    statement uses the project's deployed model at query time, or returns null if there is none.
    Clustering models with centroids in a table raise an error; use :func:`register_clustering`.
    """
    spark.sql(
        f"CREATE OR REPLACE TEMP VIEW deployed_models AS {registry.deployed_models_sql()}"
    )
    products = "zip_with(w, slice(features, 1, size(w)), (x, y) -> x * y)"
    dot_product = f"aggregate({products}, 0D, (total, x) -> total + x)"
    outputs = (
        f"zip_with(model.vectors, model.offsets, (w, offset) -> {dot_product} + offset)"
    )
    squared_distances = (
        f"transform(model.vectors, centre -> {squared_distance('features', 'centre')})"
    )
    error_expr = (
        "raise_error('the model has too many centres for SQL; use register_clustering')"
    )
    nearest_cluster = (
        f"array_position({squared_distances}, array_min({squared_distances})) - 1"
    )
    cluster_expr = f"if(model.has_centre_table, {error_expr}, {nearest_cluster})"
    deployed_model = (
        "(SELECT first(model) FROM deployed_models WHERE project_name = project)"
    )
    for name, body in {
        "predict": f"if(model.task = 'clustering', {cluster_expr}, {outputs}[0])",
        "decompose": outputs,
    }.items():
        _create_sql_function(
            spark, f"{name}_with({_MODEL_PARAM}, {_FEATURES_PARAM})", body
        )
        _create_sql_function(
            spark,
            f"{name}(project string, {_FEATURES_PARAM})",
            f"{name}_with({deployed_model}, features)",
        )


def register_search(
    name: str, items: DataFrame, key: str, vector: str = "features"
) -> None:
    """Register ``name(features, k => 1)``, a k-NN search returning ``rank``, ``key``, ``distance``.

    The search is exact and Euclidean, over a snapshot of ``items``. Distances are compared at six
    decimals, and ties go to the lower ``key``, an integer column. Items without a key or a finite
    vector are excluded. A query vector that is null, non-finite or the wrong length gets no rows.
    """
    key_type = items.schema[key].dataType
    if not isinstance(key_type, IntegralType):
        raise ValueError(
            f"the key {key} must be an integer, not {key_type.simpleString()}"
        )
    item_vectors = items.filter(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("item"),
        F.col(vector).cast("array<double>").alias("vector"),
    )
    request_sql = (
        "SELECT xxhash64(features) AS query, features AS vector, coalesce(k, 1) AS k"
    )
    _create_table_function(
        items.sparkSession,
        f"{name}({_FEATURES_PARAM}, k int DEFAULT 1)",
        f"""SELECT rank, cast(item AS {key_type.simpleString()}) AS `{key}`, distance
            FROM ({build_search_sql(item_vectors, f"{name}_index", request_sql)})""",
    )


def register_clustering(spark: SparkSession, name: str, model: Model) -> None:
    """Register ``name(features, k => 1)`` to find the nearest clusters, for a model of any size."""
    if model.task != "clustering":
        raise ValueError(f"model {model.model_id} is for {model.task}, not clustering")
    register_search(name, centre_rows(spark, model), "cluster", "centre")


class SlopeSql:
    """Registers the views ``activity``, ``slopes``, ``regions`` and ``valid_slopes``.

    Its methods register the recommenders, each of which requires some precomputation.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        documents = read_input(spark, data_dir, "catalog_documents")
        columns = [field.column for field in slope_fields()]
        valid_df = valid_slopes(
            get_slope_listings(documents), [name for name in columns if name != "pid"]
        )
        self._history = load_history(
            spark,
            data_dir,
            lambda: with_slope_features(checkpoint(valid_df.select(columns))),
        )
        _name(
            {
                "activity": activity(read_input(spark, data_dir, "ski_sessions")),
                "slopes": get_slope_listings(documents),
                "regions": get_region_listings(documents),
                "valid_slopes": self._history.slopes,
            }
        )

    def register_taste(self, num_recommendations: int = DEFAULT_COUNT) -> None:
        """Register ``recommend_mean(guid, not_skied_only, usual_region, num_recommendations)``.

        Also registers ``recommend_mean_for_all(not_skied_only, usual_region)``, which uses the faster
        DataFrame search. This method's ``num_recommendations`` sets its slope count per persona.
        """
        spark = self._spark
        server = TasteServer.of(self._history, lazy=True)
        _name({"persona_profiles": server.profiles})
        index = server.index
        slopes = server.items.filter("pool IS NOT NULL")
        if not isinstance(index, BroadcastIndex) and can_broadcast(
            slopes, index.extent
        ):
            # Single requests cannot use a partitioned index, and CellTree is far slower.
            index = BroadcastIndex(slopes, EUCLIDEAN, index.extent)
        if isinstance(index, BroadcastIndex):
            search_sql = build_broadcast_search_sql(
                index, "nearest_slopes", _REQUEST_QUERY
            )
        else:
            search_sql = CellTree(
                slopes, FEATURE_WIDTH, "slope_cells", GLOBAL_POOLS
            ).search(_REQUEST_QUERY)
        _create_table_function(
            spark,
            f"recommend_mean({_GUID_PARAM}, {_FILTER_PARAMS}, {_COUNT_PARAM})",
            f"SELECT query AS persona_guid, rank, item AS pid, distance FROM ({search_sql})",
        )

        requests = server.profiles.withColumn(
            "num_recommendations", F.lit(num_recommendations)
        )
        for flag in ("not_skied_only", "usual_region"):
            requests = requests.withColumn(flag, F.explode(F.lit([True, False])))
        filter_aliases = {"not_skied_only": "new", "usual_region": "regional"}
        _name(
            {
                "taste_lists": server.answer_calls(requests).withColumnsRenamed(
                    filter_aliases
                )
            }
        )
        _create_table_function(
            spark,
            f"recommend_mean_for_all({_FILTER_PARAMS})",
            f"""SELECT persona_guid, rank, pid, distance FROM taste_lists
                WHERE new = {_NEW} AND regional = {_REGIONAL}""",
        )

    def register_clusters(
        self, registry: ModelRegistry, seed: int = DEFAULT_SEED
    ) -> None:
        """Register ``recommend_cluster(guid, ...)`` and ``recommend_cluster_for_all(...)``.

        They take the other arguments of ``recommend_mean``, plus ``weighted``: whether to sample
        the cluster by visit count (the default) or use the most visited one.
        """
        history = with_clusters(self._history, registry.load(SLOPE_CLUSTER))
        sampled = sample_cluster(history.cluster_visits(), seed).withColumnRenamed(
            "cluster", "drawn"
        )
        choices = history.with_usual_region(
            history.dominant_clusters().join(sampled, "persona_guid")
        )
        pools = SamplingPools(
            explode_pools(serving_slopes(history, "cluster")),
            "pid",
            ["pool", "cluster"],
        )
        _name(
            {
                "cluster_choices": choices,
                "pool_sizes": pools.sizes,
                "pool_slopes": pools.members,
            }
        )
        positions = sample_distinct_positions(
            seed, "persona_guid", "wanted", "candidates"
        )
        params = f"{_FILTER_PARAMS}, {_COUNT_PARAM}, weighted boolean DEFAULT true"
        for signature, persona_filter in {
            f"recommend_cluster({_GUID_PARAM}, {params})": "persona_guid = guid",
            f"recommend_cluster_for_all({params})": "true",
        }.items():
            _create_table_function(
                self._spark,
                signature,
                f"""SELECT persona_guid, earlier_picks + 1 AS pick, pid, cluster
                    FROM (
                        SELECT *, posexplode({positions}) AS (earlier_picks, position)
                        FROM (
                            SELECT persona_guid, if(NOT weighted, cluster, drawn) AS cluster,
                                {pool_name(_NEW, _REGIONAL)} AS pool, {_COUNT_EXPR} AS wanted
                            FROM cluster_choices
                            WHERE {persona_filter}
                        ) JOIN pool_sizes USING (pool, cluster)
                    ) JOIN pool_slopes USING (pool, cluster, position)""",
            )


def register_pistes(
    pistes: DataFrame, habit: Model | None, clusters: Model, seed: int = DEFAULT_SEED
) -> None:
    """Register the ``complete_pistes`` view and the pooled recommenders.

    ``pistes`` needs ``features`` and ``visits``. ``recommend_pooled_mean``, ``recommend_habit``
    and ``recommend_pooled_cluster`` each take ``not_skied_only`` and ``num_recommendations`` and
    return ``rank, id``.
    """
    rankings = pooled.rank_all_candidates(with_cluster(pistes, clusters), habit, seed)
    _name({"complete_pistes": pistes, "piste_rankings": checkpoint(rankings)})
    for name in (
        "recommend_pooled_mean",
        "recommend_habit",
        "recommend_pooled_cluster",
    ):
        _create_table_function(
            pistes.sparkSession,
            f"{name}({_NOT_SKIED_ONLY_PARAM}, {_COUNT_PARAM})",
            f"""SELECT rank, id FROM piste_rankings
                WHERE recommender = '{name.rpartition("_")[2]}'
                    AND new = {_NEW} AND rank <= {_COUNT_EXPR}""",
        )


def _name(views: Mapping[str, DataFrame]) -> None:
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def _create_sql_function(spark: SparkSession, signature: str, value: str) -> None:
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {value}")


def _create_table_function(spark: SparkSession, signature: str, query: str) -> None:
    _create_sql_function(spark, f"{signature} RETURNS TABLE", query)
