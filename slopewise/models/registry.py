"""Model registry that stores versions and deployments in two append-only Parquet tables."""

import json
import threading
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, fields, replace
from itertools import starmap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewise.session import create_small_df
from slopewise.sources import folders
from slopewise.sources.outputs import Table

# Project names that jobs use to look up their models.
SLOPE_CLUSTER = "slope_cluster"
SLOPE_REDUCTION = "slope_reduction"
PISTE_CLUSTER = "piste_cluster"
PISTE_TEXT_CLUSTER = "piste_text_cluster"
PISTE_HABIT = "piste_habit"

_MODEL_SCHEMA = (
    "project_name string, task string, algorithm string, vectors array<array<double>>,"
    " offsets array<double>, hyperparams string, metrics string, training_key string,"
    " model_id bigint"
)
_DEPLOYMENT_SCHEMA = "deployment_id bigint, model_id bigint"


@dataclass(frozen=True)
class Model:
    """A model whose ``vectors`` hold cluster centres, principal components or regression weights.

    ``hyperparams`` and ``metrics`` are JSON strings. ``training_key`` identifies the training data
    and settings so that a restarted job can reuse the model. When there are too many centres for
    one row, ``vectors`` is empty and ``centre_table`` holds them as ``cluster, centre`` rows.
    """

    task: str
    algorithm: str
    vectors: Sequence[Sequence[float]]
    offsets: Sequence[float] = ()
    hyperparams: str = "{}"
    metrics: str | None = None
    training_key: str | None = None
    model_id: int | None = None
    centre_table: DataFrame | None = None

    @property
    def is_empty(self) -> bool:
        """Whether the model had no training data."""
        return not self.vectors and self.centre_table is None


_STORED_FIELDS = [field.name for field in fields(Model) if field.name != "centre_table"]


class ModelRegistry:
    """Manage a folder's ``saved_models`` and ``model_deployments`` tables. Assumes one writer job."""

    def __init__(self, spark: SparkSession, registry_dir: str):
        self._spark = spark
        self._models = f"{registry_dir}/saved_models.parquet"
        self._deployments = f"{registry_dir}/model_deployments.parquet"
        self._centres = f"{registry_dir}/model_centres"
        self._writing = threading.Lock()

    def versions(self, name: str) -> list[Model]:
        """Return all saved versions of a project, oldest first."""
        return sorted(
            self._as_models(self._project(name)), key=lambda model: model.model_id
        )

    def newest(self, name: str) -> Model:
        """Return a project's latest version, whether or not it is deployed."""
        return self._only(
            self._project(name).orderBy(F.desc("model_id")), name, "version"
        )

    def deployed_version(self, name: str) -> int | None:
        """Return the deployed version, if any. After a rollback, this is not the latest version."""
        return next(
            (model.model_id for model in self._as_models(self._deployed(name))), None
        )

    def load(self, name: str, version: int | None = None) -> Model:
        """Load a project's deployed model, or the given ``version``."""
        if version is None:
            return self._only(self._deployed(name), name, "deployed model")
        version_df = self._project(name).filter(f"model_id = {version:d}")
        return self._only(version_df, name, f"version {version}")

    def deployed_models_sql(self) -> str:
        """Return SQL selecting each project's deployed model. Each run re-reads the tables."""
        if not folders.exists(self._spark, self._deployments):
            return "SELECT string(NULL) AS project_name, NULL AS model"
        has_centre_table = (
            "size(vectors) = 0 AND get_json_object(hyperparams, '$.n_clusters') <> '0'"
        )
        model_expr = (
            f"struct(task, vectors, offsets, {has_centre_table} AS has_centre_table)"
        )
        return f"""
            SELECT project_name, max_by({model_expr}, deployment_id) AS model
            FROM parquet.`{self._models}` JOIN parquet.`{self._deployments}` USING (model_id)
            GROUP BY project_name"""

    def save(self, name: str, model: Model) -> Model:
        """Save a new model version without deploying it, and return it with its ``model_id``."""
        with self._writing:
            saved_model = replace(
                model, model_id=self._next_id(self._models, "model_id")
            )
            if model.centre_table is not None:
                self._centre_table(saved_model).replace(model.centre_table)
            values = (name, *(getattr(saved_model, field) for field in _STORED_FIELDS))
            _append_row(
                create_small_df(self._spark, [values], _MODEL_SCHEMA),
                "created_at",
                self._models,
            )
        return saved_model

    def deploy(self, name: str, version: int) -> None:
        """Deploy a saved version of project ``name``. Pass an older version to roll back."""
        self._record_deployment(self.load(name, version))

    def publish(self, name: str, model: Model) -> Model:
        """Deploy a model, saving it first if it is new, and return it reloaded from the registry.

        An empty model (trained on no rows) is returned as is and never replaces the deployed one.
        """
        if model.is_empty:
            return model
        self._record_deployment(
            self.save(name, model) if model.model_id is None else model
        )
        return self.load(name)

    def _record_deployment(self, model: Model) -> None:
        with self._writing:
            values = (self._next_id(self._deployments, "deployment_id"), model.model_id)
            deployment_df = create_small_df(self._spark, [values], _DEPLOYMENT_SCHEMA)
            _append_row(deployment_df, "deployed_at", self._deployments)

    def _deployed(self, name: str) -> DataFrame:
        deployments_df = self._read(self._deployments, _DEPLOYMENT_SCHEMA)
        deployed_models_df = self._project(name).join(deployments_df, "model_id")
        return deployed_models_df.orderBy(F.desc("deployment_id")).limit(1)

    def _project(self, name: str) -> DataFrame:
        return self._read(self._models, _MODEL_SCHEMA).filter(
            F.col("project_name") == name
        )

    def _read(self, path: str, schema: str) -> DataFrame:
        if not folders.exists(self._spark, path):
            return create_small_df(self._spark, [], schema)
        return self._spark.read.schema(schema).parquet(path)

    def _next_id(self, path: str, id_column: str) -> int:
        if not folders.exists(self._spark, path):
            return 1
        ids_df = self._read(path, f"{id_column} bigint")
        return ids_df.selectExpr(f"coalesce(max({id_column}), 0) + 1").collect()[0][0]

    def _centre_table(self, model: Model) -> Table:
        return Table(self._spark, f"{self._centres}/{model.model_id}")

    def _as_models(self, df: DataFrame) -> Iterator[Model]:
        for model in starmap(Model, df.select(_STORED_FIELDS).collect()):
            if not model.vectors and json.loads(model.hyperparams).get("n_clusters"):
                model = replace(model, centre_table=self._centre_table(model).read())
            yield model

    def _only(self, df: DataFrame, name: str, description: str) -> Model:
        for model in self._as_models(df.limit(1)):
            return model
        raise LookupError(f"project {name!r} has no {description}")


def _append_row(row_df: DataFrame, timestamp_column: str, path: str) -> None:
    """Append a timestamped row as a single file, so that the write is atomic."""
    timestamped_df = row_df.selectExpr("*", f"localtimestamp() AS {timestamp_column}")
    timestamped_df.coalesce(1).write.mode("append").parquet(path)
