"""Test vectorised tokenisation, shingling and message passing against plain Python."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from slopewise.llm.frames import pieces
from slopewise.llm.mail import Inbox, Network, messages_to_table, shard_of
from slopewise.llm.words import Words
from tests.llm.corpus import words

TEXTS = st.lists(st.none() | st.text("aAb\x00é雪 \n", max_size=30), max_size=6)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 4))
def test_shingle_hashes_are_equal_iff_tokens_are_equal(texts, width):
    tokenised = Words(pa.array(["skipped", *texts], pa.string())[1:], lower=True)
    expected = [
        " ".join(tokens[start : start + width])
        for tokens in map(words, texts)
        for start in range(max(len(tokens) - width + 1, min(len(tokens), 1)))
    ]
    start_indices, hashes = tokenised.shingles(width)
    shingle_texts = tokenised.spell(
        start_indices, tokenised.counts[tokenised.rows[start_indices]].clip(max=width)
    )
    assert [shingle.decode() for shingle in shingle_texts.to_pylist()] == expected
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(expected))
        == len(set(hashes))
    )


@settings(deadline=None)
@given(TEXTS)
def test_offsets_count_characters(texts):
    tokenised = Words(pa.array(texts, pa.string()))
    starts, ends = (
        tokenised.character_offsets(tokenised.rows, byte_offsets)
        for byte_offsets in (tokenised.starts, tokenised.ends)
    )
    tokens = [
        texts[row][start:end]
        for row, start, end in zip(tokenised.rows, starts, ends, strict=True)
    ]
    assert tokens == [word for text in texts for word in words(text, lower=False)]


def test_long_word_hashes_depend_on_every_byte_and_its_position():
    tokens = ["a" * n + "b" + "a" * (40 - n) for n in range(41)]
    tokens += ["a" * n for n in range(1, 42)]
    assert len(set(Words(pa.array(tokens)).hashes())) == len(tokens)


def test_chunks_cover_each_row_exactly_once():
    texts = pa.array(["abc", None, "x" * 50, "", "de", "f"])
    assert [
        text for row_slice in pieces(texts, 5) for text in texts[row_slice]
    ] == list(texts)


def test_responses_preserve_key_order():
    keys = np.unique(np.random.default_rng(0).integers(0, 2**64, 500, np.uint64))
    network, responses = Network(7, 1, 7), []
    for request in reversed(list(network.send(shard_of(keys, 7), 3, "asked", keys))):
        shard_inbox = Inbox(network, messages_to_table([request]))
        responses += shard_inbox.answer(
            "asked", "halved", shard_inbox.read("asked", np.uint64) // 2
        )
    block_inbox = Inbox(network, messages_to_table(responses))
    assert block_inbox.address == 3
    assert (block_inbox.read("halved", np.uint64) == keys // 2).all()
