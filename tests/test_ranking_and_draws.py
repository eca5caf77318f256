"""Tests for row numbering under skew and for unbiased, reproducible sampling."""

from collections import Counter
from itertools import permutations

import pytest

from slopewise.operators.ranking import number_rows, top_rows, explode_range
from slopewise.operators.sampling import (
    SamplingPools,
    sample_cluster,
    sample_rows_per_group,
)
from tests.support import assert_same_rows, grouped, rows, settings


def test_number_rows_matches_window_and_splits_hot_key_across_partitions(spark):
    df = spark.range(3_000).selectExpr(
        "if(id % 3 = 0, 0, id % 50) AS key",
        "xxhash64(id) AS place",
        "1 + id % 4 AS weight",
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = number_rows(df, ["key"], ["place"], "total", "weight")
        result = numbered_df.selectExpr("*", "spark_partition_id() AS task").collect()

    expected_df = df.selectExpr(
        "*", "sum(weight) OVER (PARTITION BY key ORDER BY place)"
    )
    assert_same_rows([row[:-1] for row in result], expected_df)
    assert len({row.task for row in result if row.key == 0}) > 1


@pytest.mark.parametrize("count", [4, 1_501])
def test_top_rows_keeps_ties_at_any_limit(spark, count):
    df = spark.range(30_000).selectExpr("id", "id div 3 AS score")
    expected = [(n, n // 3, n // 3 * 3 + 1) for n in range(count + 2)]
    assert rows(top_rows(df, [], "score", count, keep_ties=True)) == expected


def test_explode_range_emits_each_value_once_for_large_ranges(spark):
    ranges_df = spark.createDataFrame(
        [(1, 1), (2, 250_001), (250_002, 350_001)], "a bigint, b bigint"
    )
    summary_df = explode_range(ranges_df, "a", "b", "n").selectExpr(
        "count(*)", "count(DISTINCT n)", "max(n)"
    )
    assert rows(summary_df) == [(350_001,) * 3]


@pytest.mark.parametrize(
    ("proportional", "chances"),
    [(False, [13 / 54, 40 / 54, 1 / 54]), (True, [0.3, 0.6, 0.1])],
)
def test_sample_cluster_matches_expected_probabilities(spark, proportional, chances):
    visits_df = spark.range(20_000).selectExpr(
        "string(id) AS persona_guid", "posexplode(array(3, 6, 1)) AS (cluster, visits)"
    )
    cluster_counts = rows(
        sample_cluster(visits_df, 42, proportional).groupBy("cluster").count()
    )
    assert [count / 20_000 for _, count in cluster_counts] == pytest.approx(
        chances, abs=0.01
    )


def test_pool_sampling_is_uniform_over_permutations(spark):
    members = [("five", pid) for pid in range(5)] + [("two", 7), ("two", 8), (None, 9)]
    pools = SamplingPools(
        spark.createDataFrame(members, "pool string, pid int"), "pid", ["pool"]
    )
    requests_df = spark.range(12_003).selectExpr(
        "id",
        "CASE id WHEN 0 THEN 'two' WHEN 1 THEN 'none' WHEN 2 THEN NULL ELSE 'five' END pool",
    )

    samples = grouped(
        pools.draw(requests_df, "id", 3, 42).orderBy("pick").collect(), "id"
    )

    assert sorted((row.pid, row.candidates) for row in samples.pop(0)) == [
        (7, 2),
        (8, 2),
    ]
    assert len(samples) == 12_000
    outcomes = Counter(tuple(row.pid for row in sample) for sample in samples.values())
    assert set(outcomes) == set(permutations(range(5), 3))
    # The 99.9th percentile of chi-squared with 59 degrees of freedom is 98.
    assert sum((count - 200) ** 2 / 200 for count in outcomes.values()) < 98
    assert not rows(pools.draw(requests_df, "id", 0, 42))


def test_sampling_depends_on_seed_not_partitioning(spark):
    def draw_samples(partition_fn, seed):
        df = partition_fn(spark.range(300).selectExpr("id", "id % 3 AS pool"))
        pools = SamplingPools(df.withColumnRenamed("id", "member"), "member", ["pool"])
        return rows(pools.draw(df, "id", 2, seed)), rows(
            sample_rows_per_group(df, [], "id", 9, seed)
        )

    baseline = draw_samples(lambda df: df.coalesce(1), 42)
    assert draw_samples(lambda df: df.orderBy(-df.id).repartition(7), 42) == baseline
    assert all(
        a != b for a, b in zip(draw_samples(lambda df: df, -1), baseline, strict=True)
    )
