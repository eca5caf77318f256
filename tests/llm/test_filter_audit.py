"""Test the filter audit against a brute-force evaluation of every filter order."""

import math
from itertools import permutations

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from slopewise.llm.diagrams import DecisionDiagram, iter_adjacent_swaps
from slopewise.llm.filter_audit import audit_filters
from slopewise.session import create_small_df
from tests.llm.corpus import (
    frame,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, rows


def get_failed_rules(doc_id, text, corpus):
    text, sort_key = text or "", math.inf if doc_id is None else doc_id
    tokens = words(text, lower=False)
    earlier_texts = {
        row[1] or "" for row in corpus if row[0] is not None and row[0] < sort_key
    }
    conditions = {
        "A": len(tokens) < 50,
        "B": 100 * len(set(tokens)) < 65 * len(tokens),
        "C": 100 * sum("A" <= char <= "Z" for char in text) > 5 * len(text),
        "D": any(symbol in text for symbol in "#$%&*|"),
        "E": text in earlier_texts,
    }
    return {rule for rule, fails in conditions.items() if fails}


def reference_audit(corpus, good_ids):
    result = []
    for source in {row[3] or "" for row in corpus}:
        docs = [
            (row[0], get_failed_rules(*row[:2], corpus))
            for row in corpus
            if (row[3] or "") == source
        ]
        steps, shapley = [], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            remaining = docs
            for step, rule in enumerate(order, 1):
                removed = [doc_id for doc_id, failed in remaining if rule in failed]
                remaining = [doc for doc in remaining if rule not in doc[1]]
                redundant = sum(rule in failed for _, failed in docs) - len(removed)
                exclusive = sum(failed == {rule} for _, failed in docs)
                false_positives = sum(doc_id in good_ids for doc_id in removed)
                metrics = (
                    "".join(order),
                    step,
                    len(remaining),
                    len(removed),
                    redundant,
                    exclusive,
                    false_positives,
                )
                steps.append((metrics, rule))
                shapley[rule] += len(removed)
        result += [(source, *metrics, shapley[rule], rule) for metrics, rule in steps]
    return result


def test_every_order_matches_brute_force(spark):
    corpus = make_edge_case_rows()
    for doc_id in range(96):
        text = prose(doc_id % 40, 20 if doc_id & 1 else 60)
        text = f"{text} {text}" if doc_id & 2 else text
        text = text.upper() if doc_id & 4 else text
        corpus.append(
            (doc_id, text + " #" * (doc_id % 40 > 25), "en", ["a", "", "c"][doc_id % 3])
        )
    good_ids = set(range(0, 1_000, 5))
    labels = [(key, True) for key in good_ids] + [
        (0, True),
        (5, False),
        (1, None),
        (None, True),
    ]
    labels_df = create_small_df(spark, labels, "doc_id long, good boolean")
    docs_df = with_conflicting_columns(frame(spark, corpus)).selectExpr(
        "*", "1 AS part", "2 words", "3 mask"
    )
    assert_same_rows(
        audit_filters(docs_df.repartition(4), labels=labels_df),
        reference_audit(corpus, good_ids),
    )


def test_custom_filters_and_grouping_column(spark):
    docs_df = frame(spark, [(1, "a b"), (2, "a"), (3, "b"), (4, "c c")])
    filters = {"x": "size(words) < 2", "y": "contains(text, 'a') OR NULL"}
    assert rows(audit_filters(docs_df, filters, F.lit(7))) == [
        ("7", "xy", 1, 2, 2, 0, 1, 3, "x"),
        ("7", "xy", 2, 1, 1, 1, 1, 3, "y"),
        ("7", "yx", 1, 2, 2, 0, 1, 3, "y"),
        ("7", "yx", 2, 1, 1, 1, 1, 3, "x"),
    ]
    with pytest.raises(ValueError):
        audit_filters(docs_df, {})


def test_empty_input_returns_no_rows(spark):
    assert rows(audit_filters(frame(spark, []))) == []


@given(st.dictionaries(st.integers(0, 15), st.tuples(st.integers(1, 3)), min_size=1))
def test_swaps_visit_every_order_and_keep_the_diagram_reduced(counts):
    diagram = DecisionDiagram(4, counts)
    seen = {(0, 1, 2, 3)}
    for level in iter_adjacent_swaps(4):
        diagram.swap(level)
        seen.add(tuple(diagram.order))
        permuted_counts = {
            sum(
                (mask >> bit & 1) << position
                for position, bit in enumerate(diagram.order)
            ): weight
            for mask, weight in counts.items()
        }
        rebuilt = DecisionDiagram(4, permuted_counts)
        assert list(diagram.all_pass_path()) == list(rebuilt.all_pass_path())
        assert len(diagram) == len(rebuilt)
    assert len(seen) == 24 == 1 + len(list(iter_adjacent_swaps(4)))
