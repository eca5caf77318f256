"""Run one job. Its parameters are the command's arguments, and its result is shown or saved."""

import argparse
import importlib
import inspect
import json
import pkgutil
import types
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from slopewise import plans, streaming
from slopewise.models.projects import Projects
from slopewise.models.registry import Model, ModelRegistry
from slopewise.retrieval.answers import ChatModel
from slopewise.retrieval.chunking import Splitter
from slopewise.retrieval.embedding import Embedder
from slopewise.session import build_session
from slopewise.sources.outputs import Table
from slopewise.streaming.runner import Pace

_HELPER_MODULES = {"common", "sql", "runner"}


def _splitter(text: str) -> Splitter:
    return Splitter(*map(int, text.split(",")))


def _pace(text: str) -> Pace:
    files, _, interval = text.partition(",")
    return Pace(int(files), interval or None)


# Parsing and help options passed to add_argument for each supported parameter type.
_ARGPARSE_OPTIONS_BY_TYPE = {
    str: {},
    int: {"type": int},
    float: {"type": float},
    bool: {"action": argparse.BooleanOptionalAction},
    Sequence[str]: {"nargs": "+"},
    Splitter: {"type": _splitter, "metavar": "SIZE,OVERLAP"},
    Pace: {"type": _pace, "metavar": "FILES[,INTERVAL]"},
    Embedder: {"type": pkgutil.resolve_name, "metavar": "MODULE:OBJECT"},
    ChatModel: {"type": pkgutil.resolve_name, "metavar": "MODULE:OBJECT"},
}


def discover_jobs() -> dict[str, Callable]:
    """Return the public functions of the batch and streaming job modules, keyed by name."""
    modules = (
        importlib.import_module(f"{package.__name__}.{module.name}")
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__)
        if module.name not in _HELPER_MODULES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, plus ``train``, ``predict`` and ``deploy``."""
    parser = argparse.ArgumentParser("slopewise", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, job in discover_jobs().items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_argument(subparser, parameter)
        subparser.add_argument(
            "--save", metavar="TABLE", help="write the result to this table"
        )

    train = subparsers.add_parser(
        "train", help="Train and deploy a named model on a Parquet table."
    )
    predict = subparsers.add_parser(
        "predict", help="Apply a named model to a Parquet table."
    )
    deploy = subparsers.add_parser(
        "deploy", help="Deploy a saved model version, or roll back to it."
    )
    for subparser in (train, predict, deploy):
        subparser.add_argument("registry_dir")
        subparser.add_argument("project")
    train.add_argument("task", help="regression, decomposition or clustering")
    train.add_argument("table")
    train.add_argument(
        "--columns", nargs="+", default=["*"], help="the features and any label"
    )
    train.add_argument("--label")
    train.add_argument("--algorithm")
    train.add_argument("--parameters", type=json.loads, default={}, metavar="JSON")
    predict.add_argument("table")
    predict.add_argument("--version", type=int)
    predict.add_argument(
        "--save", metavar="TABLE", help="write the result to this table"
    )
    deploy.add_argument("version", type=int)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    arguments = vars(build_parser().parse_args(argv))
    command = arguments.pop("command")
    output_table = arguments.pop("save", None)
    spark = build_session()
    if command == "deploy":
        registry = ModelRegistry(spark, arguments["registry_dir"])
        registry.deploy(arguments["project"], arguments["version"])
    elif command == "train":
        print(f"saved as version {_train(spark, **arguments).model_id}")
    else:
        result = (_predict if command == "predict" else discover_jobs()[command])(
            spark, **arguments
        )
        if output_table:
            Table(spark, output_table).replace(result)
        else:
            result.show()


def _train(
    spark: SparkSession,
    registry_dir: str,
    project: str,
    table: str,
    columns: list[str],
    parameters: dict,
    **options: str | None,
) -> Model:
    train_df = spark.read.parquet(table).select(columns)
    return Projects(spark, registry_dir).train(
        project, relation=train_df, **options, **parameters
    )


def _predict(
    spark: SparkSession,
    registry_dir: str,
    project: str,
    table: str,
    version: int | None,
) -> DataFrame:
    return Projects(spark, registry_dir).predict(
        project, spark.read.parquet(table), version
    )


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add a job parameter as a CLI argument, skipping optional ones with no supported type."""
    if parameter.kind is parameter.VAR_KEYWORD:
        return
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name)
        return
    hint = parameter.annotation
    accepted_types = (
        typing.get_args(hint) if isinstance(hint, types.UnionType) else (hint,)
    )
    specs = [
        spec
        for type_, spec in _ARGPARSE_OPTIONS_BY_TYPE.items()
        if type_ in accepted_types
    ]
    if specs:
        option = "--" + parameter.name.replace("_", "-")
        help_text = None if parameter.default is None else "default: %(default)s"
        parser.add_argument(
            option, default=parameter.default, help=help_text, **specs[0]
        )
