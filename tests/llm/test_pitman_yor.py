"""Test the sampler against the Chinese restaurant process (CRP) and the model against formulas."""

import math
import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from slopewise.llm import seating
from slopewise.llm.pitman_yor import fit_pitman_yor, score_texts
from tests.llm.corpus import frame, make_edge_case_rows, with_conflicting_columns, words
from tests.support import assert_same_rows, rows


def exact_table_count_distribution(
    customers, other_tables, parent_prob, discount, strength
):
    """Compute the exact CRP table count distribution by adding one customer at a time."""
    weights = np.zeros(customers + 1)
    weights[0], tables = 1, np.arange(customers + 1)
    for num_seated in range(customers):
        new_table_weights = (
            weights * (strength + discount * (other_tables + tables)) * parent_prob
        )
        weights = weights * (num_seated - discount * tables) + np.roll(
            new_table_weights, 1
        )
        weights /= weights.sum()
    return weights


def sample_table_count_distribution(
    customers, other_tables, parent_prob, discount, num_samples=4_000
):
    columns = (
        np.full(num_samples, value) for value in (customers, other_tables, parent_prob)
    )
    samples = seating.sample_table_counts(
        (np.arange(num_samples) + 0.5) / num_samples, *columns, discount, 2.0
    )
    return np.bincount(samples, minlength=customers + 1) / num_samples


@pytest.mark.parametrize("customers", [1, 2, 7, seating.STIRLING_TABLE_SIZE])
def test_sampled_table_counts_match_crp_distribution(customers):
    exact = exact_table_count_distribution(customers, 40, 0.05, 0.7, 2.0)
    assert sample_table_count_distribution(customers, 40, 0.05, 0.7) == pytest.approx(
        exact, abs=0.001
    )


@pytest.mark.parametrize("customers", [seating.STIRLING_TABLE_SIZE + 1, 600, 3_000])
@pytest.mark.parametrize("discount", [0.1, 0.7, 0.9])
def test_sampler_approximates_crp_for_large_customer_counts(customers, discount):
    for other_tables, parent_prob in product(
        [0, 40, 5_000, 10**6], [1e-6, 0.001, 0.05]
    ):
        exact = exact_table_count_distribution(
            customers, other_tables, parent_prob, discount, 2.0
        )
        sampled = sample_table_count_distribution(
            customers, other_tables, parent_prob, discount
        )
        assert np.abs(np.cumsum(sampled - exact)).max() < 0.08


@pytest.mark.parametrize("parent", [1e-6, 0.001, 0.05])
def test_sampler_matches_crp_mean_and_stddev_for_large_customer_counts(parent):
    def compute_moments(probabilities):
        mean = probabilities @ np.arange(601)
        return mean, math.sqrt(probabilities @ (np.arange(601) - mean) ** 2)

    exact = compute_moments(
        exact_table_count_distribution(600, 5_000, parent, 0.7, 2.0)
    )
    assert compute_moments(
        sample_table_count_distribution(600, 5_000, parent, 0.7)
    ) == pytest.approx(exact, rel=0.03)


def make_markov_texts(seed, count):
    """Generate synthetic texts from a noisy second-order Markov chain over letters."""
    rng, texts = random.Random(seed), []
    for _ in range(count):
        tokens = [rng.randrange(5), rng.randrange(5)]
        while rng.random() < 0.95:
            tokens.append((tokens[-1] + tokens[-2] % 2 + 1 + (rng.random() < 0.1)) % 5)
        texts.append(" ".join("abcDe"[token] for token in tokens))
    return texts


@pytest.fixture(scope="module")
def models(spark):
    docs_df = frame(spark, list(enumerate([*make_markov_texts(0, 150), "once", ""])))
    return {
        order: fit_pitman_yor(docs_df, order, samples=2, block_bytes=3_000)
        for order in (2, 3)
    }


def test_higher_order_models_predict_held_out_texts_better(spark, models):
    held_out_df = frame(spark, list(enumerate(make_markov_texts(1, 40))))
    totals = {
        order: score_texts(held_out_df, model)
        .groupBy()
        .sum("score", "base_score")
        .first()
        for order, model in models.items()
    }
    assert totals[3][0] > 0.8 * totals[2][0]
    assert totals[2][0] > 0.8 * totals[2][1]


@pytest.mark.parametrize("order", [2, 3])
def test_probabilities_sum_to_one(spark, order):
    """The training texts are short, so texts not enumerated here have negligible probability."""
    training_texts = [""] * 3_000 + ["a"] * 30 + ["b"] * 9 + ["a b"] * 4 + ["c"]
    model = fit_pitman_yor(
        frame(spark, list(enumerate(training_texts))), order, 0.1, 1, 2, 7, 20_000
    )
    texts = level = [""]
    for _ in range(8):
        level = [
            f"{text} {word}" for text in level for word in ("a", "b", "c", "unknown")
        ]
        texts = texts + level
    scores_df = score_texts(
        frame(spark, list(enumerate(texts))), model, block_bytes=1_000_000
    )
    mass_by_length = rows(
        scores_df.selectExpr("n_tokens", "pow(10, score) p")
        .groupBy("n_tokens")
        .sum("p")
    )
    masses = [mass for _, mass in mass_by_length]
    ratio = masses[-1] / masses[-2]
    assert sum(masses) + masses[-1] * ratio / (1 - ratio) == pytest.approx(1, abs=2e-6)


def test_counts_and_unigram_score_are_exact_on_edge_case_rows(spark):
    training_docs = make_edge_case_rows()
    docs = [*make_edge_case_rows(), (1, "x NEW ß ünï"), (2, "ÜNÏ code")]
    counts = Counter(token for doc in training_docs for token in [*words(doc[1]), None])
    total_tokens = sum(counts.values())
    expected = [
        (
            doc[0],
            len(tokens),
            sum(token in counts for token in tokens),
            total_tokens,
            sum(
                math.log10((counts[token] + 1) / (total_tokens + len(counts) + 1))
                for token in tokens
            ),
        )
        for doc, tokens in ((doc, [*words(doc[1]), None]) for doc in docs)
    ]
    model = fit_pitman_yor(
        with_conflicting_columns(frame(spark, training_docs)),
        2,
        1.0,
        0,
        1,
        block_bytes=300_000,
    )
    scores = score_texts(
        with_conflicting_columns(frame(spark, docs)), model, block_bytes=200_000
    ).collect()
    assert_same_rows([row[:5] for row in scores], expected)
    assert all(
        row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))
        for row in scores
    )
    assert all(-math.inf < row.score < 0 for row in scores)


@pytest.mark.parametrize("block_bytes", [700, 3_000, 10**6])
def test_model_is_independent_of_partitioning_and_block_size(
    spark, models, block_bytes
):
    docs_df = frame(spark, list(enumerate([*make_markov_texts(0, 150), "once", ""])))
    refit_model = fit_pitman_yor(
        docs_df.repartition(5), samples=2, block_bytes=block_bytes
    )
    assert rows(score_texts(docs_df, refit_model)) == rows(
        score_texts(docs_df, models[2])
    )


def test_scores_match_formula_when_table_counts_are_deterministic(spark):
    """In a single text with no repeated words, each n-gram has one CRP customer, hence one table."""
    tokens = [None, *"abcdefg", None]
    model = fit_pitman_yor(frame(spark, [(1, " ".join(tokens[1:-1]))]), strength=0.5)
    total_tokens, discount = len(tokens) - 1, 9 / 10

    def compute_probability(context, word):
        word_seen = word in tokens
        context_seen = context in tokens
        base_prob = (
            (1 - discount) * word_seen
            + (0.5 + discount * total_tokens) / (total_tokens + 1)
        ) / (0.5 + total_tokens)
        discounted_count = (1 - discount) * ((context, word) in pairwise(tokens))
        return (discounted_count + (0.5 + discount * context_seen) * base_prob) / (
            0.5 + context_seen
        )

    texts = ["a b c", "g a new b", ""]
    expected = [
        sum(
            math.log10(compute_probability(*bigram))
            for bigram in pairwise([None, *words(text), None])
        )
        for text in texts
    ]
    scores_df = score_texts(frame(spark, list(enumerate(texts))), model).select(
        "doc_id", "score"
    )
    assert [score for _, score in rows(scores_df)] == pytest.approx(expected)


def test_handles_empty_dataframes(spark):
    model = fit_pitman_yor(frame(spark, []), burn_in=0, samples=1)
    assert rows(score_texts(frame(spark, [(1, "a b")]), model)) == [
        (1, 3, 0, 0, 0.0, 0.0, 1.0)
    ]
    assert score_texts(frame(spark, []), model).collect() == []
