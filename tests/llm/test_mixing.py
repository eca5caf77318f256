"""Test water-filling allocation and sampling of document repeat counts."""

from collections import Counter
from itertools import cycle

import pytest

from slopewise.llm import jobs
from slopewise.llm.mixing import cyclic_weights, allocate_targets, mix_sources, plan_mix
from slopewise.session import create_small_df
from tests.llm.corpus import (
    frame,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support import grouped, rows

WEIGHTS_SCHEMA = "source string, weight double"


@pytest.mark.parametrize(
    "share, targets",
    [
        (0.01, [0, 5, 4, 1, 0]),
        (1.0, [0, 30, 450, 520, 0]),
        (9.0, [0, 30, 450, 2400, 0]),
    ],
)
def test_redistributes_excess_until_no_source_exceeds_its_cap(spark, share, targets):
    sources = [(0, 0, 3.0), (1, 10, 5.0), (2, 150, 4.0), (3, 800, 1.0), (4, 40, 0.0)]
    sources_df = create_small_df(
        spark, sources, "number int, source_size long, weight double"
    )
    assert [
        row[-1] for row in rows(allocate_targets(sources_df, share, 3))
    ] == pytest.approx(targets)


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    docs_df = frame(
        spark, [(1, "", "", name) for name in ["b", None, "🎿", "", "B", "￮", "b"]]
    )
    weights = dict(cyclic_weights(docs_df, (5, 2, 1)).collect())
    assert weights == {"": 5, "B": 2, "b": 1, "￮": 5, "🎿": 2, None: 1}


@pytest.fixture(scope="module")
def mix(spark):
    sources = ["hot"] * 6 + ["a", "a", "b", None, "unweighted"]
    docs = [
        (n, prose(n, 5 + n % 23), "en", sources[n % 11]) for n in range(880)
    ] + make_edge_case_rows()
    docs += [(990, "one two", "en", "tiny"), (991, " ", "en", "blank")]
    weights = [
        ("hot", 1.0),
        ("a", 0.3),
        ("b", 9.0),
        (None, 0.2),
        ("tiny", 1.0),
        ("blank", 1.0),
    ]
    weights = create_small_df(
        spark, [*weights, ("a", 0.1), ("a", None), ("absent", 5.0)], WEIGHTS_SCHEMA
    )
    docs_df = with_conflicting_columns(frame(spark, docs))
    return docs, docs_df, weights, plan_mix(docs_df, weights).collect()


def test_plan_approximates_source_targets_with_balanced_repeat_counts(mix):
    docs, _, _, plan = mix
    assert rows(row[:2] for row in plan) == rows(
        (doc[0], len(words(doc[1]))) for doc in docs
    )
    by_source = grouped(plan, "source")
    total = sum(row.size for row in plan)
    assert sum(
        source_rows[0].target for source_rows in by_source.values()
    ) == pytest.approx(total)
    assert [by_source[name][0].target for name in ("tiny", "blank", "unweighted")] == [
        6,
        0,
        0,
    ]
    assert by_source["a"][0].target == pytest.approx(0.3 * by_source["hot"][0].target)
    for source, source_rows in by_source.items():
        abs_error = abs(sum(row.taken for row in source_rows) - source_rows[0].target)
        assert abs_error <= (60_000 if source == "b" else 30)
        assert source_rows[0].source_size == sum(row.size for row in source_rows)
        assert all(
            row.taken == row.copies * row.size and row.copies <= 3
            for row in source_rows
        )
        assert (
            max(row.copies for row in source_rows)
            - min(row.copies for row in source_rows)
            <= 1
        )


def test_mix_matches_plan_after_repartition_and_depends_on_seed(mix):
    _, docs_df, weights, plan = mix
    mixed_df = mix_sources(
        docs_df.selectExpr("*", "'old' AS epoch").repartition(5), weights
    )
    assert mixed_df.columns == [*docs_df.columns, "epoch"]
    expected = Counter(
        (row.doc_id, epoch) for row in plan for epoch in range(row.copies)
    )
    assert Counter(map(tuple, mixed_df.select("doc_id", "epoch").collect())) == expected
    assert rows(plan_mix(docs_df, weights, seed=1)) != rows(plan)


def test_empty_input_returns_empty_plan(spark):
    docs_df = frame(spark, [])
    assert plan_mix(docs_df, cyclic_weights(docs_df, (1,))).collect() == []


def test_job_matches_reference_water_filling(spark, data_dir):
    docs = jobs.read_table(spark, data_dir, "documents").collect()
    sizes = Counter()
    for doc in docs:
        sizes[doc.source] += len(words(doc.text))
    weights, targets = dict(zip(sorted(sizes), cycle([5, 2, 1]))), {}
    while weights:
        level = (sizes.total() - sum(targets.values())) / sum(weights.values())
        shares = {name: weight * level for name, weight in weights.items()}
        clamped = {
            name: 3 * sizes[name] for name in shares if shares[name] > 3 * sizes[name]
        }
        targets |= clamped or shares
        weights = {
            name: weight for name, weight in weights.items() if name not in targets
        }

    for source, source_rows in grouped(
        jobs.source_mix(spark, data_dir).collect(), "source"
    ).items():
        epochs, max_doc_size = targets[source] / sizes[source], max(
            row.size for row in source_rows
        )
        assert all(row.target == pytest.approx(targets[source]) for row in source_rows)
        assert all(abs(row.copies - epochs) < 1 for row in source_rows)
        assert (
            abs(sum(row.taken for row in source_rows) - targets[source])
            <= max_doc_size / 2
        )
