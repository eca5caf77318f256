"""Compute embeddings for a text column using a pluggable embedding model."""

import hashlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from slopewise.operators.batches import from_matrix, iter_text_batches

_SPACE = np.uint32(ord(" "))


class Embedder(Protocol):
    """An embedding model. Instances are serialized to tasks, so should hold only configuration."""

    @property
    def name(self) -> str:
        """Identifier of the model and its settings; vectors are compared only if it matches."""

    def load(self) -> Callable[[list[str]], np.ndarray]:
        """Return a function mapping texts to a matrix, one row per text. Called once per task."""


def words(texts: list[str]) -> pa.ListArray:
    """Tokenize each text into lowercase alphanumeric words."""
    return pc.ascii_split_whitespace(
        pa.array(map(_blank_non_word_chars, texts), pa.large_string())
    )


def _blank_non_word_chars(text: str) -> str | None:
    characters = np.frombuffer(text.lower().encode("utf-32-le"), "<U1")
    cleaned = np.where(np.strings.isalnum(characters), characters.view("<u4"), _SPACE)
    return cleaned.tobytes().decode("utf-32-le").strip() or None


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Divide each row by its L2 norm, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1.0)


@dataclass(frozen=True)
class HashingEmbedder:
    """Signed feature hashing of words (Weinberger et al., 2009).

    The default embedder. It needs no model files, but captures lexical overlap, not semantics.
    """

    width: int = 384

    @property
    def name(self) -> str:
        return f"word-hashing-{self.width}"

    def load(self) -> Callable[[list[str]], np.ndarray]:
        return lambda texts: self.embed_words(words(texts))

    def embed_words(self, tokens: pa.ListArray) -> np.ndarray:
        """Embed token lists. A token's MD5 digest sets its bucket (bytes 1-4) and sign (byte 5)."""
        encoded = tokens.flatten().cast(pa.large_binary()).dictionary_encode()
        digests = b"".join(
            hashlib.md5(token).digest() for token in encoded.dictionary.to_numpy(False)
        )
        hashes = np.frombuffer(
            digests, [("position", ">u4"), ("sign", "u1"), ("unused", "V11")]
        )
        token_ids = encoded.indices.to_numpy()
        buckets = hashes["position"] % self.width
        signs = 1.0 - 2 * (hashes["sign"] % 2)
        flat_indices = (
            tokens.value_parent_indices().to_numpy() * self.width + buckets[token_ids]
        )
        sums = np.bincount(flat_indices, signs[token_ids], len(tokens) * self.width)
        return l2_normalize(sums.reshape(len(tokens), self.width))


DEFAULT_EMBEDDER = HashingEmbedder()


def resolve_embedder(name: str, custom_embedders: Iterable[Embedder] = ()) -> Embedder:
    """Look up ``name`` in ``custom_embedders``, then among hashing embedders of any dimension."""
    dim = name.rpartition("-")[2]
    for embedder in [
        *custom_embedders,
        HashingEmbedder(int(dim)) if dim.isdigit() else DEFAULT_EMBEDDER,
    ]:
        if embedder.name == name:
            return embedder
    raise LookupError(f"the embedding model {name!r} has not been supplied")


def embedding(text: str, embedder: Embedder, unit_length: bool = False) -> Column:
    """Embed column ``text`` without truncation, treating null as an empty string."""
    return embedding_function(embedder, unit_length)(text)


def embedding_function(
    embedder: Embedder, unit_length: bool = False
) -> Callable[[str], Column]:
    """Wrap the embedder in an Arrow UDF, which can also be registered for use in SQL."""

    @F.arrow_udf("array<double>")
    def embed_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        embed = embedder.load()
        for texts in iter_text_batches(batches):
            vectors = _embed_and_validate(embed, texts)
            yield from_matrix(l2_normalize(vectors) if unit_length else vectors)

    # Spark inlines a deterministic UDF into filters on its result, which would run the model twice.
    return embed_texts.asNondeterministic()


def embedding_with_word_count(text: str, embedder: Embedder) -> Column:
    """Return a struct of the number of :func:`words` in ``text`` and its :func:`embedding`."""

    @F.arrow_udf("words bigint, embedding array<double>")
    def count_and_embed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        embed = embedder.load()
        for texts in iter_text_batches(batches):
            tokens = words(texts)
            counts = tokens.value_lengths().fill_null(0).cast(pa.int64())
            is_hashing = isinstance(embedder, HashingEmbedder)
            vectors = (
                embedder.embed_words(tokens)
                if is_hashing
                else _embed_and_validate(embed, texts)
            )
            yield pa.StructArray.from_arrays(
                [counts, from_matrix(vectors)], ["words", "embedding"]
            )

    return count_and_embed.asNondeterministic()(text)


def _embed_and_validate(
    embed: Callable[[list[str]], np.ndarray], texts: list[str]
) -> np.ndarray:
    vectors = np.asarray(embed(texts), dtype=np.float64)
    if (
        vectors.ndim != 2
        or len(vectors) != len(texts)
        or not np.isfinite(vectors).all()
    ):
        raise ValueError(
            "an embedding model must return one finite vector for each text"
        )
    return vectors
