"""Tests for the ONNX sentence model, using a stub encoder that looks up one vector per word."""

import shutil
from pathlib import Path

import numpy as np
import pytest
from slopewise.plans.texts import neural_text_embeddings
from slopewise.retrieval.sentence_model import OnnxSentenceModel
from tests.support import rows

pytest.importorskip("onnxruntime")
tokenizers = pytest.importorskip("tokenizers")

VECTORS = {
    "[PAD]": [9, 9, 9],
    "[UNK]": [0, 0, 0.125],
    "snow": [1, 0, 0],
    "powder": [1, 0, 0],
    "soup": [0, 1, 0],
}


def encode_varint(value):
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + encode_varint(value >> 7)
    )


def encode_protobuf_message(*fields):
    """Encode ``(field number, value)`` pairs as a protobuf message, the format of ONNX files."""
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += encode_varint(field_number << 3) + encode_varint(value)
        else:
            encoded += (
                encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value
            )
    return encoded


@pytest.fixture(scope="module")
def model_dir(tmp_path_factory):
    def encode_value_info(name, element_type):
        return encode_protobuf_message(
            (1, name),
            (
                2,
                encode_protobuf_message(
                    (1, encode_protobuf_message((1, element_type)))
                ),
            ),
        )

    encoder_dir = tmp_path_factory.mktemp("encoder")
    float32, int64 = 1, 7
    weights = np.array(list(VECTORS.values()), np.float32).tobytes()
    initializer = encode_protobuf_message(
        (1, len(VECTORS)), (1, 3), (2, float32), (8, b"table"), (9, weights)
    )
    gather_node = encode_protobuf_message(
        (1, b"table"), (1, b"input_ids"), (2, b"tokens"), (4, b"Gather")
    )
    io_fields = (11, encode_value_info(b"input_ids", int64)), (
        12,
        encode_value_info(b"tokens", float32),
    )
    graph = encode_protobuf_message(
        (1, gather_node), (2, b"encoder"), (5, initializer), *io_fields
    )
    (encoder_dir / "model.onnx").write_bytes(
        encode_protobuf_message(
            (1, 8), (7, graph), (8, encode_protobuf_message((2, 13)))
        )
    )

    vocabulary = {word: token_id for token_id, word in enumerate(VECTORS)}
    tokenizer = tokenizers.Tokenizer(tokenizers.models.WordLevel(vocabulary, "[UNK]"))
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.save(str(encoder_dir / "tokenizer.json"))
    return str(encoder_dir)


def test_long_text_embedding_pools_all_windows_and_ignores_padding(model_dir):
    embed = OnnxSentenceModel(model_dir, window=4, windows_per_call=3).load()
    vectors = embed(["snow " * 30 + "soup " * 40, "powder", ""])
    assert vectors == pytest.approx(np.array([[0.6, 0.8, 0], [1, 0, 0], [0, 0, 0]]))


def test_model_name_depends_on_file_contents_not_location(model_dir, tmp_path_factory):
    copied_dir = shutil.copytree(
        model_dir, tmp_path_factory.mktemp("moved") / Path(model_dir).name
    )
    assert OnnxSentenceModel(str(copied_dir)).name == OnnxSentenceModel(model_dir).name
    (copied_dir / "model.onnx").write_bytes(b"another made-up model")
    assert OnnxSentenceModel(str(copied_dir)).name != OnnxSentenceModel(model_dir).name
