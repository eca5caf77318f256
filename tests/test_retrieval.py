"""Tests for chunking, embedding, indexing and answering, using synthetic data and fake models."""

import hashlib
import json
import re
import uuid
from dataclasses import dataclass
from pathlib import Path

import hypothesis
import numpy as np
import pytest
from hypothesis import strategies as st

from slopewise.plans import texts
from slopewise.retrieval import embedding
from slopewise.retrieval.embedding import HashingEmbedder
from tests.support import rows, settings, run_reference_sql

hash_embed = HashingEmbedder().load()


@dataclass(frozen=True)
class InputRecorder:
    """Base class for fake models that record every input to a directory."""

    folder: Path
    name: str = "recording"

    def record(self, inputs):
        (self.folder / f"{uuid.uuid4()}.json").write_text(json.dumps(inputs))

    def seen(self):
        files = self.folder.glob("*.json")
        return sorted(text for file in files for text in json.loads(file.read_text()))


class RecordingEmbedder(InputRecorder):
    def load(self):
        embed = HashingEmbedder().load()
        return lambda batch: self.record(batch) or 7 * embed(batch)


class RecordingChatModel(InputRecorder):
    def load(self):
        def generate(conversations, max_tokens):
            prompts = [messages[-1]["content"] for messages in conversations]
            self.record(prompts)
            return [f"{prompt}/{max_tokens}" for prompt in prompts]

        return generate


@hypothesis.settings(deadline=None, database=None)
@hypothesis.example(["İstanbul ΟΔΟΣ a_b x² \x00 é", "", "?"])
@hypothesis.given(st.lists(st.text(), min_size=1))
def test_hashing_embedder_matches_reference_implementation(batch):
    for text, vector in zip(batch, hash_embed(batch), strict=True):
        expected = np.zeros(384)
        for word in re.findall(r"[^\W_]+", text.lower()):
            digest = hashlib.md5(word.encode()).digest()
            expected[int.from_bytes(digest[:4], "big") % 384] += (
                -1 if digest[4] % 2 else 1
            )
        assert np.allclose(
            vector, expected / (np.linalg.norm(expected) or 1), rtol=0, atol=1e-15
        )


def test_embedding_jobs_serialize_scaled_features_and_overwrite_output(
    spark, awkward_dir, outputs
):
    features = {
        row.id: row.features for row in run_reference_sql(awkward_dir, "piste_features")
    }

    nested = texts.piste_text_embedding_nested(
        spark, awkward_dir, outputs.path
    ).collect()
    numeric = texts.piste_text_embedding_numeric(
        spark, awkward_dir, outputs.path
    ).collect()

    metric_cols = ["height_diff", "length", "duration"]
    regions = {row.id: row.region for row in nested}
    for row in nested:
        assert [row[key] for key in metric_cols] == features[row.id][:3]
        labels = {key: row[key] for key in ("slope_category", "slope_type", "region")}
        assert json.loads(row.text) == {
            "metrics": {key: row[key] for key in metric_cols},
            **labels,
        }
    for row in numeric:
        assert row.numbers == [*features[row.id][:5], regions[row.id] / 2**40]
        keys = [*metric_cols, "slope_cat", "slopeType", "regionId"]
        assert json.loads(row.text) == dict(zip(keys, row.numbers, strict=True))
    assert all(
        row.embedding == hash_embed([row.text])[0].tolist() for row in nested + numeric
    )
    assert len(nested) == outputs.read("piste_embeddings").count() == len(features)


def test_embed_texts_tokenizes_once_for_counting_and_hashing(
    spark, awkward_dir, monkeypatch
):
    tokenized_count = spark.sparkContext.accumulator(0)
    tokenize = embedding.words
    monkeypatch.setattr(
        embedding,
        "words",
        lambda batch: tokenized_count.add(len(batch)) or tokenize(batch),
    )
    assert texts.embed_texts(spark, awkward_dir).count() == tokenized_count.value


def make_prompts(spark, content_expr):
    messages_expr = (
        f"array(named_struct('role', 'user', 'content', {content_expr})) AS messages"
    )
    return spark.range(600).selectExpr("id AS question_id", messages_expr)
