"""Test language identification against naive Bayes over unhashed n-grams."""

import math
from collections import Counter

import pytest

from slopewise.llm.language import fit_languages, identify_languages
from tests.llm.corpus import frame, make_edge_case_rows, prose, with_conflicting_columns
from tests.support import rows

ALPHABETS = {"aa": "abcdeé", "bb": "cdefgß", "cc": "雪山abg"}
TRAINING_ROWS = [
    (n, prose(n, 40, alphabet), language)
    for n, (language, alphabet) in enumerate([*ALPHABETS.items()] * 3 + [("aa", "abc")])
]


def ngrams(text):
    padded = f" {' '.join(''.join(c if c.isalpha() else ' ' for c in text.lower()).split())} "
    return [padded[i : i + n] for n in (1, 2) for i in range(len(padded) - n + 1)]


def reference_posterior(text, bits, smoothing):
    joint = {}
    for language in ALPHABETS:
        training_texts = [doc[1] for doc in TRAINING_ROWS if doc[2] == language]
        counts = Counter(ngram for sample in training_texts for ngram in ngrams(sample))
        total = counts.total() + smoothing * 2**bits
        likelihood = math.prod(
            (counts[ngram] + smoothing) / total for ngram in ngrams(text)
        )
        joint[language] = len(training_texts) * likelihood
    best_language = max(joint, key=joint.get)
    return best_language, joint[best_language] / sum(joint.values())


def test_posteriors_match_naive_bayes(spark):
    texts = ["c", "CD, 12 e!", " g", "É", "b a", "z", "雪d"]
    model = fit_languages(
        frame(spark, TRAINING_ROWS).repartition(3), longest=2, bits=20, smoothing=0.01
    )
    predictions = rows(identify_languages(frame(spark, list(enumerate(texts))), model))
    for text, (_, language, score) in zip(texts, predictions, strict=True):
        expected_language, probability = reference_posterior(text, 20, 0.01)
        assert (language, score) == (
            expected_language,
            pytest.approx(probability, rel=1e-4),
        )


def test_uses_full_text_and_marks_texts_without_letters_undetermined(spark):
    invalid_rows = [(20, None, "aa"), (21, "", "bb"), (22, prose(1, 500, "abc"), None)]
    model = fit_languages(
        with_conflicting_columns(frame(spark, TRAINING_ROWS + invalid_rows))
    )
    assert model.languages == list(ALPHABETS)
    mixed_text = prose(1, 3_000, ALPHABETS["aa"]) + prose(2, 200_000, ALPHABETS["bb"])
    docs_df = with_conflicting_columns(
        frame(spark, [(1, mixed_text), (2, "12 ² ... 🎿"), *make_edge_case_rows()])
    )
    predictions = identify_languages(docs_df, model).collect()
    assert predictions[0] == (1, "bb", 1.0)
    assert [row.doc_id for row in predictions if row.lang_pred == "und"] == [
        2,
        900,
        901,
        902,
        None,
    ]
    assert all(0 <= row.score <= 1 for row in predictions)
    assert all((row.score == 0) == (row.lang_pred == "und") for row in predictions)


def test_breaks_ties_by_language_name(spark):
    model = fit_languages(frame(spark, [(1, "same", "y"), (2, "same", "x")]))
    assert rows(identify_languages(frame(spark, [(3, "same")]), model)) == [
        (3, "x", 0.5)
    ]


def test_empty_tables_and_model_size_limit(spark):
    model = fit_languages(frame(spark, []))
    assert rows(identify_languages(frame(spark, [(1, "text")]), model)) == [
        (1, "und", 0.0)
    ]
    assert identify_languages(frame(spark, []), model).collect() == []
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_languages(frame(spark, TRAINING_ROWS), bits=25)
