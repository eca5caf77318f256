"""Test benchmark decontamination against a brute-force n-gram search."""

import random
import re

import pyarrow as pa
import pytest

from slopewise.llm.decontamination import WindowIndex, decontaminate, find_contamination
from slopewise.session import create_small_df
from tests.llm.corpus import (
    frame,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support import rows

SCHEMA = "item_id long, text string"


def tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ".join(words(text)))


def search(docs, items, width):
    ngram_index = {}
    for item_id, tokens in ((item_id, tokenize(text)) for item_id, text in items):
        for i in range(max(len(tokens) - width + 1, min(len(tokens), 1))):
            ngram_index.setdefault(tuple(tokens[i : i + width]), set()).add(item_id)
    for doc_id, tokens in ((doc[0], tokenize(doc[1])) for doc in docs):
        hits, item_ids = set(), set()
        for size in {len(ngram) for ngram in ngram_index}:
            for i in range(len(tokens) - size + 1):
                if (ngram := tuple(tokens[i : i + size])) in ngram_index:
                    hits = hits | set(range(i, i + size))
                    item_ids = item_ids | ngram_index[ngram]
        yield doc_id, len(tokens), len(hits), sorted(item_ids - {None})


def test_matches_brute_force_with_single_or_batched_broadcast(spark):
    rng = random.Random(3)

    def make_random_text(length):
        return "".join(
            rng.choice("aBé4") + rng.choice([" ", ", ", "_"]) for _ in range(length)
        )

    tail = " ".join(prose("long", 120_000).split()[-6:])
    items = [(n, make_random_text(rng.randint(3, 9))) for n in range(9)]
    items += [
        items[0],
        (20, items[1][1]),
        (21, tail),
        (22, None),
        (23, "?!"),
        (None, "4 4"),
    ]
    docs = [
        (n, make_random_text(rng.randint(0, 60))) for n in range(60)
    ] + make_edge_case_rows()
    docs_df = with_conflicting_columns(frame(spark, docs))
    benchmark_df = create_small_df(spark, items, SCHEMA)
    unbatched_rows = rows(find_contamination(docs_df, benchmark_df, 4))
    assert [row[:4] for row in unbatched_rows] == rows(search(docs, items, 4))
    assert (
        rows(find_contamination(docs_df, benchmark_df, 4, instalment_bytes=80))
        == unbatched_rows
    )


def test_hash_collision_is_not_a_match():
    index = WindowIndex(pa.table({"item_id": [1], "text": ["one two"]}), 2)
    assert index.scan(pa.array(["One, two"]))["item_ids"].to_pylist() == [[1]]
    index.spellings = pa.array([b"another window"], pa.large_binary())
    assert index.scan(pa.array(["One, two"]))["item_ids"].to_pylist() == [[]]


def test_removes_contaminated_documents_or_spans(spark):
    benchmark_df = create_small_df(
        spark, [(1, "What is the capital of Ünland?")], SCHEMA
    )
    contaminated_doc = (
        1,
        "雪 asks: WHAT is the\ncapital; and what is the capital of Ünland",
    )
    docs_df = with_conflicting_columns(
        frame(spark, [contaminated_doc, *make_edge_case_rows()])
    )
    expected_df = with_conflicting_columns(
        frame(spark, [(1, "雪 asks: ; and "), *make_edge_case_rows()])
    )
    assert rows(decontaminate(docs_df, benchmark_df, "spans", width=4)) == rows(
        expected_df
    )
    assert rows(decontaminate(docs_df, benchmark_df)) == rows(
        docs_df.filter("NOT doc_id <=> 1")
    )
    with pytest.raises(ValueError):
        decontaminate(docs_df, benchmark_df, "lines")


def test_empty_tables(spark):
    empty_df = create_small_df(spark, [], SCHEMA)
    assert rows(find_contamination(frame(spark, [(1, "a b")]), empty_df)) == [
        (1, 2, 0, [], [])
    ]
    assert (
        decontaminate(
            frame(spark, []), create_small_df(spark, [(1, "a")], SCHEMA)
        ).collect()
        == []
    )
