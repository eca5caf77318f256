"""Jobs that train and apply models by project name; see :mod:`slopewise.models.projects`."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewise.functions.draws import DEFAULT_SEED
from slopewise.models.centres import centre_rows
from slopewise.models.clustering import Clustering, best
from slopewise.models.piste_models import PISTE_CLUSTER_COUNT
from slopewise.models.projects import Projects, training_rows
from slopewise.models.registry import PISTE_TEXT_CLUSTER, Model
from slopewise.models.trainer import ALGORITHMS
from slopewise.operators.features import IS_COMPLETE_PISTE
from slopewise.plans.common import embed_pistes
from slopewise.plans.similarity import EMBEDDING_WIDTH
from slopewise.retrieval.embedding import DEFAULT_EMBEDDER, Embedder
from slopewise.session import checkpoint, run_concurrently
from slopewise.sources.inputs import read_input
from slopewise.sources.outputs import OutputStore


def train_and_predict_by_name(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    width: int = EMBEDDING_WIDTH,
) -> DataFrame:
    """Train two models, then load each by name and run it on its full input table.

    ``piste_duration`` predicts a piste's duration from its altitudes and length, and
    ``vector_reduction`` projects embeddings of dimension ``width`` to 2D.
    """
    projects = Projects(spark, OutputStore(spark, out_dir).path)
    pistes, embeddings = (
        read_input(spark, data_dir, name) for name in ("pistes", "embeddings")
    )
    measures = pistes.select("altitude_from", "altitude_to", "length", "duration")
    vectors = embeddings.select("embedding")

    def fit_predict(
        name: str, df: DataFrame, id_col: str, *train_args, **options
    ) -> DataFrame:
        row_count = training_rows(projects.train(name, *train_args, **options))
        exprs = (
            f"'{name}' AS project_name",
            f"{id_col} AS row_id",
            f"{row_count}L AS training_rows",
        )
        return projects.predict(name, df).selectExpr(*exprs, "prediction")

    durations, coordinates = run_concurrently(
        spark,
        lambda: fit_predict(
            "piste_duration", pistes, "id", "regression", measures, label="duration"
        ),
        lambda: fit_predict(
            "vector_reduction",
            embeddings,
            "vec_id",
            "decomposition",
            vectors,
            width=width,
        ),
    )
    return durations.union(coordinates)


def relation_cluster_training(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    clusters: int = PISTE_CLUSTER_COUNT,
    seed: int = DEFAULT_SEED,
    embedder: Embedder = DEFAULT_EMBEDDER,
) -> DataFrame:
    """Cluster piste text embeddings with four algorithms, one version each, and deploy the best.

    Returns one row per complete piste and algorithm. ``centre`` is populated only on the row with
    the lowest id in each cluster.
    """
    output_path = OutputStore(spark, out_dir).path
    projects = Projects(spark, output_path)
    name = PISTE_TEXT_CLUSTER
    pistes = embed_pistes(spark, data_dir, output_path, "raw", embedder).filter(
        IS_COMPLETE_PISTE
    )
    train = partial(
        projects.train, name, "clustering", pistes.select("embedding"), deploy=False
    )

    def fit_predict(algorithm: str) -> tuple[Model, DataFrame]:
        model = train(algorithm=algorithm, n_clusters=clusters, seed=seed)
        exprs = (
            f"'{algorithm}' AS algorithm",
            "id",
            f"{training_rows(model)}L AS training_rows",
        )
        predictions = projects.predict(
            name, pistes.select("id", "embedding"), model.model_id
        )
        members = checkpoint(predictions.selectExpr(*exprs, "cluster", "distance"))
        min_ids = members.groupBy("cluster").agg(F.expr("min(id) AS id"))
        centres = min_ids.join(centre_rows(spark, model).hint("merge"), "cluster").drop(
            "cluster"
        )
        members_with_centres = members.join(centres.hint("merge"), "id", "left")
        return model, members_with_centres.select(*members.columns, "centre")

    tasks = (partial(fit_predict, algorithm) for algorithm in ALGORITHMS)
    models, assignments = zip(*run_concurrently(spark, *tasks), strict=True)
    results = list(map(Clustering.from_model, models))
    projects.registry.publish(name, models[results.index(best(results))])
    return reduce(DataFrame.union, assignments)
