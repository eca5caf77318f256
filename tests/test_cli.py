"""Tests for the command-line interface."""

from slopewise import cli
from slopewise.models.registry import Model, ModelRegistry
from tests.support import rows


def test_save_option_writes_result_table(awkward_dir, outputs):
    table = outputs.table("found")
    lookup_args = ["--attribute", "name", "--value", "Pista 3"]
    cli.main(["slope_lookup", awkward_dir, *lookup_args, "--save", table.path])
    assert rows(table.read().select("pid")) == [(3,)]


def test_deploy_rolls_back_to_earlier_version(spark, outputs):
    registry = ModelRegistry(spark, outputs.path)
    for coordinate in (0.0, 1.0):
        registry.publish("project", Model("clustering", "kmeans", [[coordinate] * 6]))
    cli.main(["deploy", outputs.path, "project", "1"])
    assert registry.load("project").vectors == [[0.0] * 6]


def test_train_and_predict_by_model_name(spark, outputs):
    input_path = f"{outputs.path}/runs"
    scored = outputs.table("scored")
    spark.range(4).selectExpr(
        "'a' AS name", "id", "3 * id + 1 AS minutes"
    ).write.parquet(input_path)
    options = ["--label", "minutes", "--columns", "id", "minutes"]
    cli.main(["train", outputs.path, "time", "regression", input_path, *options])
    cli.main(["predict", outputs.path, "time", input_path, "--save", scored.path])
    assert rows(scored.read().selectExpr("round(prediction[0], 6)")) == [
        (1,),
        (4,),
        (7,),
        (10,),
    ]
