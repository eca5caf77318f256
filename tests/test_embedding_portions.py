"""Tests that text is passed to the embedding model in size-limited batches."""

import numpy as np
import pytest

from slopewise.retrieval.embedding import embedding_with_word_count, embedding


@pytest.mark.parametrize("counted", [False, True])
def test_batch_size_is_bounded_without_splitting_texts(spark, counted):
    class TextLengthEmbedder:
        name = "lengths"

        def load(self):
            return lambda texts: np.array(
                [[len(text), sum(map(len, texts))] for text in texts]
            )

    texts_df = spark.range(0, 300, 1, 1).selectExpr(
        "nullif(repeat('a ', id * 100), '') AS text"
    )
    model = TextLengthEmbedder()
    vector = (
        embedding_with_word_count("text", model)["embedding"]
        if counted
        else embedding("text", model)
    )
    text_lengths, batch_lengths = np.array(
        [row[0] for row in texts_df.select(vector).collect()]
    ).T
    assert text_lengths.tolist() == [200 * i for i in range(300)]
    assert batch_lengths.max() < 2 << 20
