"""Tests for fault-tolerant table writes and shared directory configuration."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from slopewise.plans.catalog import piste_features
from slopewise.session import shared_folder
from slopewise.sources.buckets import BUCKET_BYTES_SETTING
from slopewise.sources.inputs import read_input
from slopewise.sources.outputs import OutputStore
from tests.support import bucket_reads, rows, settings


def frame(spark, *values):
    return spark.createDataFrame(values, "key string, value int")


def test_failed_write_preserves_existing_table(spark, outputs):
    table = outputs.table("numbers")
    table.replace(spark.range(3))
    with pytest.raises(PySparkException, match="stopped"):
        table.replace(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('stopped')) id"), "t"
        )

    assert rows(table.read()) == [(0,), (1,), (2,)]
    assert not table.has("t")
    assert rows(table.replace(table.read().filter("id > 1"), "t")) == [(2,)]


def test_tagged_writes_are_idempotent_and_support_time_travel(spark, outputs):
    for tag, value in [("a", 1), ("b", 2), ("a", 3)]:
        outputs.table("log").append(frame(spark, (tag, value)), tag)
    assert rows(outputs.read("log")) == [("a", 1), ("b", 2)]
    assert rows(outputs.table("log").read(as_of="a")) == [("a", 1)]


def test_missing_table_and_invalid_tag_raise_errors(spark, outputs):
    with pytest.raises(FileNotFoundError):
        outputs.read("missing")
    with pytest.raises(ValueError, match="tag"):
        outputs.table("log").append(spark.range(1), "../elsewhere")


@pytest.mark.parametrize("max_parts", [2, 24])
def test_upsert_replaces_or_deletes_all_rows_for_a_key(spark, outputs, max_parts):
    table = outputs.keyed_table("lists", "key")
    table.MAX_PARTS = max_parts
    table.replace(frame(spark, ("a", 1), ("a", 2), ("b", 1), ("c", 1), ("d", 1)))
    table.upsert(
        frame(spark, ("a", 3), ("e", 1)),
        "one",
        clearing=frame(spark, ("a", 0), ("b", 0)),
    )
    table.upsert(
        frame(spark, ("b", 4), ("b", 5)),
        "two",
        clearing=frame(spark, ("e", 0), ("c", 0)),
    )
    table.upsert(frame(spark, ("a", 9)), "one")

    reopened = outputs.keyed_table("lists", "key")
    assert rows(outputs.read("lists")) == [("a", 3), ("b", 4), ("b", 5), ("d", 1)]
    assert rows(reopened.read(as_of="one")) == [("a", 3), ("c", 1), ("d", 1), ("e", 1)]


def test_bucket_count_grows_with_table_and_lookup_prunes_buckets(
    spark, outputs, capsys
):
    def make_batch(start, end, offset):
        return spark.range(start, end).selectExpr(
            "id AS key", f"sha(string(id + {offset})) value"
        )

    table = outputs.keyed_table("large", "key")
    keys_df = spark.sql("VALUES (5), (7), (-1) t(key)")
    with settings(spark, {BUCKET_BYTES_SETTING: "30000"}), bucket_reads() as reads:
        table.replace(make_batch(0, 4_000, 0), "first")
        table.upsert(make_batch(5, 6, 1), clearing=make_batch(7, 8, 0))
        assert rows(table.lookup(keys_df)) == rows(make_batch(5, 6, 1))
        table.upsert(make_batch(4_000, 16_000, 0))
        table.upsert(make_batch(7, 8, 2))
        matched_df = outputs.keyed_table("large", "key").lookup(keys_df)
        assert rows(matched_df) == rows(make_batch(5, 6, 1).union(make_batch(7, 8, 2)))
        assert rows(table.lookup(keys_df.limit(0))) == []

    (_, initial_buckets), (buckets_read, final_buckets), _ = reads
    assert buckets_read <= 3 and final_buckets > 3 * initial_buckets > 9
    matched_df.explain("formatted")
    pruning_pattern = r"PartitionFilters: \[_bucket#\d+ IN .*\nPushedFilters: .*In\(key"
    assert re.search(pruning_pattern, capsys.readouterr().out)
    assert outputs.read("large").count() == 16_000 and table.common_value("value")
    assert rows(table.read(as_of="first")) == rows(make_batch(0, 4_000, 0))


def test_recomputing_features_preserves_source_columns(spark, awkward_dir, outputs):
    for _ in range(2):
        piste_features(spark, awkward_dir, outputs.path)
    stored_df = outputs.read("piste_features").drop("complete", "features")
    assert rows(stored_df) == rows(read_input(spark, awkward_dir, "pistes"))


def test_output_path_defaults_to_checkpoint_dir(spark):
    default_path = Path(OutputStore(spark).path.removeprefix("file:"))
    assert default_path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
