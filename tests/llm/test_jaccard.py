"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from slopewise.llm import regions
from slopewise.llm.components import connected_components
from slopewise.llm.frames import Scratch
from slopewise.llm.jaccard import drop_near_duplicates, jaccard_groups
from slopewise.session import create_small_df
from tests.llm.corpus import (
    frame,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, rows


def brute_force_near_duplicates(docs, width, threshold):
    sets = [
        {tuple(tokens[i : i + width]) for i in range(max(len(tokens) - width + 1, 1))}
        - {()}
        for tokens in (words(doc[1]) for doc in docs)
    ]
    groups = [{i} for i in range(len(docs))]
    degrees = [0] * len(docs)
    for a, b in combinations(range(len(docs)), 2):
        overlap = len(sets[a] & sets[b])
        if overlap and overlap >= Fraction(threshold) * (
            len(sets[a]) + len(sets[b]) - overlap
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            if groups[a] is not groups[b]:
                merged = groups[a] | groups[b]
                for member in merged:
                    groups[member] = merged
    member_ids = ({docs[member][0] for member in group} - {None} for group in groups)
    return [
        (doc[0], len(shingles), min(group, default=None), degree)
        for doc, shingles, group, degree in zip(
            docs, sets, member_ids, degrees, strict=True
        )
    ]


def make_near_duplicate_groups():
    """Build a shuffled corpus of edited texts, duplicates and a similarity chain with disjoint ends."""
    rng = random.Random(1)
    base_words = prose("base", 120).split()
    chain_words = prose("road", 300).split()
    texts = [" ".join(chain_words[start : start + 100]) for start in range(0, 200, 4)]
    for i in range(50):
        edited = list(base_words)
        for _ in range(i % 5):
            edited[rng.randrange(len(edited))] = f"edit{rng.randrange(4)}"
        texts.append(" ".join(edited))
    texts += [
        "two words",
        "TWO\n words",
        "two",
        *(prose(seed, 30) for seed in range(5)),
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    "width, similarity, limits",
    [(3, "0.9", {"region_sets": 12, "block_bytes": 100_000}), (5, "0.8", {})],
)
def test_groups_and_link_counts_match_brute_force(spark, width, similarity, limits):
    docs = [*make_near_duplicate_groups(), *make_edge_case_rows(), (None, "two words")]
    result_df = jaccard_groups(
        with_conflicting_columns(frame(spark, docs)), width, float(similarity), **limits
    )
    assert_same_rows(result_df, brute_force_near_duplicates(docs, width, similarity))


def test_keeps_first_document_per_group_with_inclusive_threshold(spark):
    tokens = prose("ten", 10).split()
    docs = [
        (3, " ".join(tokens)),
        (2, " ".join(tokens[:8])),
        (4, " ".join(tokens[3:])),
        (5, ""),
        (6, None),
    ]
    docs_df = with_conflicting_columns(
        frame(spark, [*docs, docs[2], (4, "another text")])
    )
    deduped_df = drop_near_duplicates(docs_df, width=1)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(deduped_df, docs_df.filter("doc_id <> 3").distinct())


def test_empty_input_and_invalid_threshold(spark):
    assert jaccard_groups(frame(spark, [])).collect() == []
    with pytest.raises(ValueError):
        jaccard_groups(frame(spark, []), similarity=0)


def test_pivots_partition_region_with_limited_replication(spark):
    sets = [
        (n, 1, 100, list(range(n, n + 100)), [], "all", 0, float("inf"))
        for n in range(200)
    ]
    schema = (
        "node long, copies long, n_shingles long, shingles array<long>, met_in array<long>,"
        " region string, side int, parent_load double"
    )
    with Scratch(spark) as scratch:
        region_dfs = regions._final_regions(
            create_small_df(spark, sets, schema), 0.02, 120, scratch
        )
        assignments = [
            row for df in region_dfs for row in df.select("region", "node").collect()
        ]
    members = {
        region: {row.node for row in assignments if row.region == region}
        for region, _ in assignments
    }
    assert max(map(len, members.values())) <= 120
    assert len(assignments) < 1.5 * len(sets)
    assert all(
        any({n, n + 1} <= nodes for nodes in members.values()) for n in range(199)
    )


def make_near_duplicates(count, get_edit_count):
    """Build distinct near-duplicates, each with ``get_edit_count(doc_id)`` words replaced."""
    rng = random.Random(2)
    base_words = prose("base", 160).split()
    docs = []
    for doc_id in range(count):
        edited = list(base_words)
        for position in rng.sample(range(len(base_words)), get_edit_count(doc_id)):
            edited[position] = f"edit{doc_id}"
        docs.append((doc_id, " ".join(edited)))
    return docs


def test_links_within_core_and_across_its_boundary_match_brute_force(spark):
    docs = make_near_duplicates(
        120, lambda doc_id: 1 if doc_id % 4 else doc_id // 4 % 6
    )
    docs += [(1_000 + doc_id, text) for doc_id, text in docs[::7]]
    result_df = jaccard_groups(frame(spark, docs), region_sets=32)
    assert_same_rows(result_df, brute_force_near_duplicates(docs, 5, "0.8"))


def test_shuffle_size_scales_linearly_with_near_duplicate_group_size(
    spark, monkeypatch
):
    shuffle_counts = []
    original_final_regions = regions._final_regions

    def spy_final_regions(*args):
        region_dfs = list(original_final_regions(*args))
        shuffle_counts.append(sum(df.count() for df in region_dfs))
        return region_dfs

    monkeypatch.setattr(regions, "_final_regions", spy_final_regions)
    for count in (200, 800):
        docs = make_near_duplicates(count, lambda doc_id: 2 if doc_id < 5 else 1)
        result_df = jaccard_groups(frame(spark, docs), region_sets=32)
        assert_same_rows(result_df, brute_force_near_duplicates(docs, 5, "0.8"))
        assert 0 < shuffle_counts[-1] < 6 * count


def test_connected_components_of_long_paths(spark):
    path = random.Random(0).sample(range(100, 140), 40)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])]
    edges += [(n + 1, n) for n in range(20)]
    edges_df = create_small_df(spark, edges, "node long, root long")
    with Scratch(spark) as scratch:
        actual = rows(connected_components(edges_df, scratch))
    assert actual == [(n, 0) for n in range(1, 21)] + [
        (n, 100) for n in range(101, 140)
    ]


def test_detects_duplicate_from_original_text_after_line_dedup(spark):
    shared = prose("shared", 400)
    first = prose(1, 20)
    second = prose(2, 20)
    docs = [(1, f"{shared}\n{first}"), (2, second), (3, "never part of the uncut text")]
    original_docs = [
        docs[0],
        (2, f"{shared}\n{second}"),
        (3, shared),
        (0, shared),
        (None, None),
    ]
    deduped_df = drop_near_duplicates(
        frame(spark, docs), uncut=frame(spark, original_docs)
    )
    assert rows(deduped_df.select("doc_id")) == [(1,), (3,)]
