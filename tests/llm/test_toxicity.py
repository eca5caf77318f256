"""Test maximal segments against a brute-force reference and the toxicity model on held-out texts."""

import math
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from slopewise.llm.segments import Gumbel, maximal_segments
from slopewise.llm.toxicity import fit_toxicity, score_toxicity
from slopewise.llm.words import lengths_to_offsets
from slopewise.session import create_small_df
from tests.llm.corpus import frame, make_edge_case_rows, prose, with_conflicting_columns
from tests.support import assert_same_rows

LABELS = "doc_id long, toxic int"

# Synthetic insults.
INSULTS = ["zorkful", "zorkfoot", "vüxwit", "quuxer"]


def reference_maximal_segments(scores, offset):
    """Find the highest-scoring segment (shortest on ties), then recurse to its left and right."""
    spans = [
        (start, end)
        for start in range(len(scores))
        for end in range(start + 1, len(scores) + 1)
    ]
    start, end = max(
        spans,
        key=lambda span: (sum(scores[slice(*span)]), span[0] - span[1]),
        default=(0, 0),
    )
    if sum(scores[start:end]) <= 0:
        return []
    best_segment = (offset + start, offset + end, sum(scores[start:end]))
    return [
        *reference_maximal_segments(scores[:start], offset),
        best_segment,
        *reference_maximal_segments(scores[end:], offset + end),
    ]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(st.integers(-4, 4), max_size=14), max_size=3))
def test_scan_finds_all_maximal_segments(sequences):
    offsets = lengths_to_offsets(np.array([len(scores) for scores in sequences]))
    actual = maximal_segments(
        np.array([score for scores in sequences for score in scores]), offsets
    )
    expected = [
        span
        for scores, start in zip(sequences, offsets)
        for span in reference_maximal_segments(scores, start)
    ]
    assert list(zip(*actual, strict=True)) == expected


def test_gumbel_fit_predicts_false_positive_rate():
    rng = np.random.default_rng(0)
    lengths = rng.integers(50, 800, 3_000)
    starts, _, scores = maximal_segments(
        rng.normal(-1, 1.5, lengths.sum()), lengths_to_offsets(lengths)
    )
    max_scores = np.zeros(len(lengths))
    np.maximum.at(
        max_scores,
        np.searchsorted(lengths_to_offsets(lengths), starts, "right") - 1,
        scores,
    )
    gumbel = Gumbel.fit(lengths, max_scores)
    assert gumbel.decay == pytest.approx(2 / 1.5**2, rel=0.1)
    assert np.mean(
        gumbel.surprise(max_scores, lengths) > -np.log(0.05)
    ) == pytest.approx(0.05, abs=0.015)


def text(seed, is_toxic):
    insult = f" {INSULTS[seed % 4]} {INSULTS[seed % 3]} " if is_toxic else " "
    return prose(seed, 20 + seed % 90, "abc") + insult + prose(-seed - 1, 30, "abé")


@pytest.fixture(scope="module")
def model(spark):
    docs_df = frame(
        spark, [(n, text(n, n % 5 == 0)) for n in range(400)] + make_edge_case_rows()
    )
    labels = [(n, int(n % 5 == 0)) for n in range(400)]
    labels += [
        (0, 0),
        (1, None),
        (None, 1),
        (900, 0),
        (901, 0),
        (904, 0),
        (905, 0),
        (5_000, 1),
    ]
    return fit_toxicity(
        with_conflicting_columns(docs_df), create_small_df(spark, labels, LABELS)
    )


def test_classifies_held_out_texts(spark, model):
    held_out_df = frame(spark, [(n, text(n, n % 2)) for n in range(1_000, 1_100)])
    predictions = score_toxicity(held_out_df, model).collect()
    assert all((row.score >= 0.5) == row.doc_id % 2 for row in predictions)


def test_locates_all_toxic_passages_in_long_text(spark, model):
    filler = prose(7, 40_000, "abé")
    long_text = f"ZORKFUL, quuxer! {filler} vüxwit zorkface {filler} quuxer quuxer"
    prediction = score_toxicity(frame(spark, [(1, long_text)]), model).first()
    excerpts = [
        long_text[passage.start : passage.end] for passage in prediction.passages
    ]
    assert excerpts == ["ZORKFUL, quuxer", "vüxwit zorkface", "quuxer quuxer"]
    assert prediction.score > 0.9


def test_edge_case_rows_are_not_toxic(spark, model):
    predictions = score_toxicity(
        with_conflicting_columns(frame(spark, make_edge_case_rows())), model
    ).collect()
    assert [row.doc_id for row in predictions] == [
        doc[0] for doc in make_edge_case_rows()
    ]
    assert all(0 < row.score < 0.1 and not row.passages for row in predictions)
    assert score_toxicity(frame(spark, []), model).collect() == []


def test_respects_sample_and_broadcast_limits_without_dropping_terms(spark):
    docs_df = frame(
        spark, [(n, text(n, n % 2)) for n in range(80)] + make_edge_case_rows()
    )
    labels_df = create_small_df(spark, [(n, n % 2) for n in range(80)], LABELS)
    join_model = fit_toxicity(docs_df, labels_df, max_labels=30, broadcast_terms=100)
    (common_terms,) = join_model.lexicon.tallies
    assert 0 < common_terms.texts.max() <= 30
    assert 10 < len(common_terms.keys) - 1 <= 100 < join_model.rare_terms.count()
    broadcast_model = fit_toxicity(docs_df, labels_df, max_labels=30)
    assert_same_rows(
        score_toxicity(docs_df, join_model), score_toxicity(docs_df, broadcast_model)
    )


def test_scores_match_python_reference(spark):
    def extract_terms(word):
        return ("stem", word.encode()[:5]), ("word", word)

    def logit(probability):
        return math.log(probability / (1 - probability))

    labelled_docs = [(n, text(n, n % 3 == 0), int(n % 3 == 0)) for n in range(90)]
    labels_df = create_small_df(spark, [row[::2] for row in labelled_docs], LABELS)
    model = fit_toxicity(frame(spark, [row[:2] for row in labelled_docs]), labels_df)
    labels_by_term = defaultdict(list)
    for _, example, label in labelled_docs:
        for term in {term for word in example.split() for term in extract_terms(word)}:
            labels_by_term[term].append(label)
    labels_by_term = {
        term: labels for term, labels in labels_by_term.items() if len(labels) > 1
    }
    prior = (sum(map(sum, labels_by_term.values())) + 1) / (
        sum(map(len, labels_by_term.values())) + 2
    )

    def compute_score(doc_text):
        log_odds = []
        for word in doc_text.split():
            toxic_rate = prior
            for labels in (
                labels_by_term.get(term, []) for term in extract_terms(word)
            ):
                toxic_rate = (sum(labels) + 10 * toxic_rate) / (len(labels) + 10)
            log_odds.append(logit(toxic_rate) - logit(prior) - 1)
        surprisals = (
            model.chance.surprise(total, len(log_odds))
            for *_, total in reference_maximal_segments(log_odds, 0)
        )
        evidence = math.log1p(sum(max(surprisal, 0) for surprisal in surprisals))
        return 1 / (1 + math.exp(-model.intercept - model.slope * evidence))

    held_out_docs = [(n, text(n, n % 2)) for n in range(900, 920)]
    scores_df = score_toxicity(frame(spark, held_out_docs), model).select(
        "doc_id", "score"
    )
    assert_same_rows(
        scores_df, [(n, compute_score(doc_text)) for n, doc_text in held_out_docs]
    )


def test_model_without_labels_predicts_non_toxic(spark):
    docs_df = frame(spark, [(1, text(1, True))])
    prediction = score_toxicity(
        docs_df, fit_toxicity(docs_df, create_small_df(spark, [], LABELS))
    ).first()
    assert prediction.score < 0.5 and not prediction.passages
