"""A hierarchical Pitman-Yor language model (Teh, 2006) with sharded training and scoring.

In the Chinese restaurant franchise representation, each context is a restaurant whose dishes are
the words that follow it. Each table is a customer in the restaurant of the next shorter context,
down to the empty context, whose base distribution is uniform over the vocabulary plus one unknown
word. An n-gram is therefore both a dish in the restaurant of its prefix and a restaurant for the
n-grams that extend it.

N-grams are sharded by hash, which spreads even the most frequent context across all tasks. A Gibbs
sweep alternates between odd and even lengths. Each dish receives its customer count from the longer
n-grams and its restaurant's state from the shorter ones, then resamples its table count. Dishes of
the same length are sampled in parallel, each conditioned on the others' table counts from the
previous sweep. Singletons (n-grams seen once) have only one possible seating, so they are counted
but not resampled. Nothing is pruned, collected or broadcast.

A token's probability is the mean of its predictive probabilities under the sampled seatings.

Tokens are runs of characters other than ASCII whitespace, with A to Z lowercased. Each text gets
one end token, which also serves as the context of the first word. A null or empty text consists of
the end token only. Texts are never truncated, and duplicate rows are counted each time. A model
trained on no data knows only the unknown word and assigns probability 1 to every token.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from slopewise.functions.draws import DEFAULT_SEED
from slopewise.llm.frames import Scratch, pieces, checkpoint_and_clean
from slopewise.llm.mail import (
    BLOCK_BYTES,
    MESSAGE_SCHEMA,
    Inbox,
    Message,
    Network,
    block_count,
    partition_documents,
    fingerprints,
    letter,
    messages_to_table,
    shard_of,
)
from slopewise.llm.seating import sample_table_counts
from slopewise.llm.words import (
    Words,
    lengths_to_offsets,
    combine_hashes,
    distinct,
    mix64,
    concat_ranges,
    run_starts,
)

_END_TOKEN = 1
_TOKENS_PER_CHUNK = 1 << 15

# Unigrams are looked up by their full hash, and the far more numerous longer n-grams by a truncated
# fingerprint. The false positive rate for unseen n-grams is below one in a million.
_FINGERPRINT_BITS = 40

# An n-gram is identified by the hashes of its context (all but the last word) and suffix (all but
# the first). ``direct`` counts occurrences not part of a longer n-gram, i.e. its direct customers.
_NGRAM_FIELDS = [("context", "<u8"), ("suffix", "<u8")]
_COUNT_DTYPE = np.dtype([*_NGRAM_FIELDS, ("count", "<u4"), ("direct", "<u4")])

# Counts an n-gram receives from longer n-grams: ``customers`` for its dish, and the total customers
# (``guests``) and ``tables`` in its restaurant.
_DELTA_FIELDS = [("customers", "<i8"), ("guests", "<i8"), ("tables", "<i8")]
_UPDATE_DTYPE = np.dtype([("key", "<u8"), *_DELTA_FIELDS])
_STATUS_DTYPE = np.dtype([("guests", "<f4"), ("tables", "<f4"), ("probability", "<f4")])


class _NgramLevel(NamedTuple):
    """The n-gram of a given length ending at each token; ``exists`` masks the valid positions."""

    exists: np.ndarray
    is_longest: np.ndarray
    contexts: np.ndarray
    suffixes: np.ndarray
    keys: np.ndarray


def _tokenize(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the token count of each text and a flat array of all token hashes."""
    token_counts, token_hashes = [], []
    for chunk in pieces(texts):
        words = Words(texts[chunk], lower=True)
        token_counts.append(words.counts + 1)
        token_hashes.append(np.insert(words.hashes(), words.first[1:], _END_TOKEN))
    return np.concatenate(token_counts), np.concatenate(token_hashes)


def _levels(
    token_counts: np.ndarray, tokens: np.ndarray, order: int
) -> Iterator[_NgramLevel]:
    """Yield the n-grams of each length from 0 to ``order``, one level in memory at a time."""
    max_lengths = (
        concat_ranges(np.full_like(token_counts, 2), token_counts)
        .clip(max=order)
        .astype(np.uint8)
    )
    keys = np.broadcast_to(np.uint64(0), tokens.shape)
    yield _NgramLevel(max_lengths > 0, max_lengths == 0, keys, keys, keys)
    for length in range(1, order + 1):
        contexts, suffixes = (np.roll(keys, 1), keys) if length > 1 else (keys, tokens)
        keys = combine_hashes(contexts, suffixes)
        yield _NgramLevel(
            max_lengths >= length, max_lengths == length, contexts, suffixes, keys
        )


def _packing_order(level: _NgramLevel, num_shards: int) -> np.ndarray:
    """Return indices of tokens with an n-gram, sorted by shard, context (for compression), key."""
    sort_keys = shard_of(level.keys, num_shards).view(np.uint64) << 40
    sort_keys |= level.contexts >> 44 << 20
    sort_keys |= level.keys & (1 << 20) - 1
    token_indices = np.argsort(sort_keys).astype(np.int32)
    return token_indices[level.exists[token_indices]]


def _count_ngrams(level: _NgramLevel, num_shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys and counts of a block's n-grams, sorted by shard."""
    token_indices = _packing_order(level, num_shards)
    keys = level.keys[token_indices]
    starts = np.flatnonzero(run_starts(keys))
    counts = np.empty(len(starts), _COUNT_DTYPE)
    first_indices = token_indices[starts]
    counts["context"], counts["suffix"] = (
        level.contexts[first_indices],
        level.suffixes[first_indices],
    )
    counts["count"] = np.diff(starts, append=len(token_indices))
    counts["direct"] = np.add.reduceat(
        level.is_longest[token_indices], starts, dtype=np.uint32
    )
    return keys[starts], counts


def _keys(ngrams: np.ndarray) -> np.ndarray:
    return combine_hashes(ngrams["context"], ngrams["suffix"])


class _ParentNgrams:
    """The shorter n-grams that a set of n-grams depends on: their restaurants and parent dishes."""

    def __init__(self, ngrams: np.ndarray, length: int):
        dish_keys = ngrams["suffix"] if length > 1 else ngrams["context"]
        self.keys, inverse = distinct(np.concatenate([ngrams["context"], dish_keys]))
        self.restaurants, self.dishes = inverse.reshape(2, len(ngrams))

    def reports(self, customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
        contributions = (
            (self.dishes, tables),
            (self.restaurants, customers),
            (self.restaurants, tables),
        )
        sums = (
            np.bincount(indices, counts, len(self.keys))
            for indices, counts in contributions
        )
        return np.rec.fromarrays([self.keys, *sums], _UPDATE_DTYPE)


def _apply_updates(
    totals: np.ndarray, keys: np.ndarray, updates: np.ndarray
) -> np.ndarray:
    """Add ``updates`` to the ``totals`` of the sorted ``keys`` and return the matched indices."""
    indices, is_found = _lookup_keys(keys, updates["key"])
    for name, _ in _DELTA_FIELDS:
        totals[name] += np.bincount(indices, updates[name][is_found], len(keys)).astype(
            np.int64
        )
    return indices


def _lookup_keys(
    keys: np.ndarray, query_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of matches in sorted ``keys`` and a mask of the ``query_keys`` found."""
    indices = np.searchsorted(keys, query_keys)
    is_found = (
        keys.take(indices, mode="clip") == query_keys
        if len(keys)
        else np.zeros(len(query_keys), bool)
    )
    return indices[is_found], is_found


@dataclass(frozen=True)
class _RestaurantFranchise:
    """Model configuration and the per-shard training and scoring steps.

    ``scale`` is the corpus size in default-sized blocks, and ``types`` is the number of distinct
    n-grams of each length. Predictions do not depend on the number of ``shards``.
    """

    order: int
    shards: int
    scale: int
    network: Network
    strength: float
    burn_in: int
    samples: int
    seed: int
    types: tuple[int, ...] = ()
    discounts: tuple[float, ...] = ()

    @property
    def vocabulary(self) -> int:
        return self.types[1]

    @property
    def sweeps(self) -> int:
        """Total number of sweeps; the first only initializes each dish with one table."""
        return 1 + self.burn_in + self.samples

    @property
    def _entry(self) -> np.dtype:
        """Dtype for an n-gram's count and per-sample discounted customers and restaurant totals."""
        sample_fields = [
            (name, "<f4", (self.samples,)) for name in ("mass", "guests", "tables")
        ]
        return np.dtype([("count", "<i8"), *sample_fields])

    def _entry_at(self, length: int) -> np.dtype:
        """Return the entry dtype for n-grams of ``length``.

        The longest contexts have fixed customer totals, so their dishes store only the mean mass.
        """
        return self._entry if length < self.order else np.dtype([("mass", "<f4", (1,))])

    def _node_at(self, length: int) -> np.dtype:
        state_fields = [
            ("own_tables", "<i8"),
            ("fixed", _DELTA_FIELDS),
            ("entry", self._entry_at(length)),
        ]
        return np.dtype(_NGRAM_FIELDS + state_fields)

    def _fingerprints(self, length: int, keys: np.ndarray) -> np.ndarray:
        return fingerprints(keys, self.scale, _FINGERPRINT_BITS) if length > 1 else keys

    def tally(
        self, block_bytes: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in pieces(batch["text"], block_bytes):
                for length, level in enumerate(
                    _levels(*_tokenize(batch["text"][block]), self.order)
                ):
                    yield from messages_to_table(
                        self._send_tallies(length, level)
                    ).to_batches()

    def _send_tallies(self, length: int, level: _NgramLevel) -> Iterator[Message]:
        keys, counts = _count_ngrams(level, self.shards)
        sender = TaskContext.get().partitionId() % self.shards
        return self._scatter(keys, sender, f"tallies {length}", counts)

    def _scatter(
        self, keys: np.ndarray, sender: int, topic: str, records: np.ndarray
    ) -> Iterator[Message]:
        """Route records to the shards that own their ``keys``. Records must be sorted by shard."""
        return self.network.send(shard_of(keys, self.shards), sender, topic, records)

    def count(self, shard: Inbox) -> Iterator[Message]:
        """Split n-grams into singletons, whose contribution is fixed, and nodes to resample."""
        local_message = partial(letter, shard.address, shard.address)
        for length in range(self.order + 1):
            singletons, nodes = self._add_up(
                shard.read(f"tallies {length}", _COUNT_DTYPE), length
            )
            yield local_message(
                f"singles {length}", self._fingerprints(length, _keys(singletons))
            )
            yield local_message(f"nodes {length}", nodes)
            parents = _ParentNgrams(singletons, length)
            ones = np.ones(len(singletons))
            fixed_updates = parents.reports(ones, ones)
            yield from self._scatter(
                parents.keys, shard.address, f"fixed {length - 1}", fixed_updates
            )

    def _add_up(
        self, partial_counts: np.ndarray, length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = _keys(partial_counts)
        sort_order = np.argsort(keys)
        starts = np.flatnonzero(run_starts(keys[sort_order]))
        counts, direct_counts = (
            np.add.reduceat(partial_counts[name][sort_order], starts, dtype=np.int64)
            for name in ("count", "direct")
        )
        needs_sampling = (counts > 1) | (length == 0)
        repeated = partial_counts.take(sort_order[starts[needs_sampling]])
        nodes = np.zeros(len(repeated), self._node_at(length))
        nodes["context"], nodes["suffix"] = repeated["context"], repeated["suffix"]
        nodes["fixed"]["customers"], nodes["own_tables"] = (
            direct_counts[needs_sampling],
            1,
        )
        if length < self.order:
            nodes["entry"]["count"] = counts[needs_sampling]
        return partial_counts.take(sort_order[starts[~needs_sampling]]), nodes

    def reseat(self, shard: Inbox, turns: dict[int, int]) -> Iterator[Message]:
        """Run the Gibbs sweeps in ``turns``, which maps n-gram length to sweep number."""
        for length, sweep in turns.items():
            yield from self._sweep(shard, length, sweep)

    def _sweep(self, shard: Inbox, length: int, sweep: int) -> Iterator[Message]:
        nodes = shard.read(f"nodes {length}", self._node_at(length))
        keys = _keys(nodes)
        discount = self.discounts[length]
        _apply_updates(
            nodes["fixed"], keys, shard.read(f"fixed {length}", _UPDATE_DTYPE)
        )
        totals = nodes["fixed"].copy()
        updated_indices = _apply_updates(
            totals, keys, shard.read(f"reports {length}", _UPDATE_DTYPE)
        )
        customers = totals["customers"]
        tables = nodes["own_tables"]
        parents = _ParentNgrams(nodes, length)

        if length == 0:
            probability = np.full(len(nodes), 1 / (self.vocabulary + 1))
        elif sweep == 0:
            probability = customers / max(self.types[min(length + 1, self.order)], 1)
        else:
            salt = np.random.SeedSequence([self.seed, sweep]).generate_state(
                1, np.uint64
            )
            uniforms = ((mix64(keys ^ salt) >> 12) + 0.5) / 2**52
            status = shard.read(f"status {length}", _STATUS_DTYPE)
            restaurant = status[parents.restaurants]
            parent_prob = status["probability"][parents.dishes].astype(np.float64)
            other_tables = (restaurant["tables"] - tables).clip(min=0)
            strength = self.strength
            tables[:] = sample_table_counts(
                uniforms, customers, other_tables, parent_prob, discount, strength
            )
            backoff = (strength + discount * (other_tables + tables)) * parent_prob
            weight = customers - discount * tables + backoff
            probability = weight / (strength + restaurant["guests"])

        if (sample_index := sweep - self.burn_in - 1) >= 0:
            self._record(
                nodes["entry"], sample_index, customers - discount * tables, totals
            )
        if length > 0:
            updates = parents.reports(customers, tables)
            topic = f"reports {length - 1}"
            yield from self._scatter(parents.keys, shard.address, topic, updates)
        local_message = partial(letter, shard.address, shard.address)
        if sweep + 1 < self.sweeps:
            status = np.rec.fromarrays(
                [totals["guests"], totals["tables"], probability], _STATUS_DTYPE
            )
            yield from shard.answer(
                f"reports {length}", f"status {length + 1}", status[updated_indices]
            )
            yield local_message(f"nodes {length}", nodes)
        else:
            yield local_message(f"keys {length}", self._fingerprints(length, keys))
            yield local_message(f"entries {length}", nodes["entry"])

    def _record(
        self,
        entries: np.ndarray,
        sample_index: int,
        mass: np.ndarray,
        totals: np.ndarray,
    ) -> None:
        if entries.dtype == self._entry:
            entries["mass"][:, sample_index] = mass
            entries["guests"][:, sample_index] = totals["guests"]
            entries["tables"][:, sample_index] = totals["tables"]
        else:
            entries["mass"][:, 0] += mass / self.samples

    def _occurring(self, length: int, level: _NgramLevel) -> np.ndarray:
        return self._fingerprints(length, level.keys[level.exists])

    def ask(self, block: Inbox) -> Iterator[Message]:
        for length, level in enumerate(
            _levels(*_tokenize(block.documents()["text"]), self.order)
        ):
            keys = np.sort(self._occurring(length, level))
            keys = keys[run_starts(keys)]
            yield from self._scatter(keys, block.address, f"wanted {length}", keys)

    def look_up(self, shard: Inbox) -> Iterator[Message]:
        for length in range(self.order + 1):
            query_keys = shard.read(f"wanted {length}", np.uint64)
            entry_dtype = self._entry_at(length)
            results = np.zeros(len(query_keys), entry_dtype)
            singleton_entry = np.ones(1, entry_dtype)
            singleton_entry["mass"] -= self.discounts[length]
            results[
                _lookup_keys(shard.read(f"singles {length}", np.uint64), query_keys)[1]
            ] = singleton_entry
            indices, is_found = _lookup_keys(
                shard.read(f"keys {length}", np.uint64), query_keys
            )
            results[is_found] = shard.read(f"entries {length}", entry_dtype)[indices]
            yield from shard.answer(f"wanted {length}", f"found {length}", results)

    def score(self, block: Inbox) -> pa.Table:
        docs = block.documents()
        token_counts, tokens = _tokenize(docs["text"])
        entry_indices = list(
            starmap(self._places, enumerate(_levels(token_counts, tokens, self.order)))
        )
        entries = [
            block.read(f"found {n}", self._entry_at(n)) for n in range(self.order + 1)
        ]
        chunks = np.array_split(
            np.arange(len(tokens)), 1 + len(tokens) // _TOKENS_PER_CHUNK
        )
        probabilities = np.concatenate(
            [self._predict(chunk, entry_indices, entries) for chunk in chunks]
        )

        sum_per_text = partial(
            np.add.reduceat, indices=lengths_to_offsets(token_counts)[:-1]
        )
        unigram_counts = entries[1]["count"][entry_indices[1]]
        train_tokens = entries[0]["count"][0]
        score = sum_per_text(np.log10(probabilities))
        return pa.table(
            {
                "doc_id": docs["doc_id"],
                "n_tokens": token_counts,
                "n_known": sum_per_text(unigram_counts > 0),
                "train_tokens": np.full(len(token_counts), train_tokens),
                "base_score": sum_per_text(
                    np.log10(
                        (unigram_counts + 1) / (train_tokens + self.vocabulary + 1)
                    )
                ),
                "score": score,
                "perplexity": 10 ** (-score / token_counts),
            }
        )

    def _places(self, length: int, level: _NgramLevel) -> np.ndarray:
        """Return each token's index in the lookup results, or -1 if it has no such n-gram."""
        indices = np.full(len(level.keys), -1, np.int32)
        indices[level.exists] = distinct(self._occurring(length, level))[1]
        return indices

    def _predict(
        self, token_indices: np.ndarray, entry_indices: list, entries: list
    ) -> np.ndarray:
        """Interpolate token probabilities from the base distribution up to the longest context."""
        sample_probs = np.full(
            (len(token_indices), self.samples), 1 / (self.vocabulary + 1)
        )
        for length in range(1, self.order + 1):
            valid_rows = np.flatnonzero(entry_indices[length][token_indices] >= 0)
            dish = entries[length].take(
                entry_indices[length][token_indices[valid_rows]]
            )
            restaurant = entries[length - 1].take(
                entry_indices[length - 1][token_indices[valid_rows] - 1]
            )
            customers, tables = (
                restaurant[name].astype(np.float64) for name in ("guests", "tables")
            )
            backoff = (self.strength + self.discounts[length] * tables) * sample_probs[
                valid_rows
            ]
            sample_probs[valid_rows] = (dish["mass"] + backoff) / (
                self.strength + customers
            )
        return sample_probs.mean(axis=1)


class PitmanYorModel(NamedTuple):
    """A trained model: its configuration and a checkpointed DataFrame of its shards."""

    franchise: _RestaurantFranchise
    shards: DataFrame


def _gather_messages(df_by_topic: dict[str, DataFrame], topics: list[str]) -> DataFrame:
    """Pop ``topics`` from ``df_by_topic`` and union their messages, reading each DataFrame once."""
    topics_by_df: dict[DataFrame, list[str]] = {}
    for topic in topics:
        if topic in df_by_topic:
            topics_by_df.setdefault(df_by_topic.pop(topic), []).append(topic)
    filtered_dfs = (
        df.filter(df["topic"].isin(names)) for df, names in topics_by_df.items()
    )
    return reduce(DataFrame.union, filtered_dfs)


def _topics(lengths: range | dict, *prefixes: str) -> list[str]:
    return [f"{prefix} {length}" for length in lengths for prefix in prefixes]


def _sample_seatings(
    franchise: _RestaurantFranchise, ngram_counts: DataFrame, scratch: Scratch
) -> DataFrame:
    """Run all Gibbs sweeps and return the model shards.

    Each length lags the next longer one by one step, so each sample is one consistent seating.
    """
    lengths = range(franchise.order + 1)
    pending = dict.fromkeys(_topics(lengths, "singles", "nodes", "fixed"), ngram_counts)
    for step in range(2 * franchise.sweeps - 1 + franchise.order):
        schedule = {
            length: divmod(step - franchise.order + length, 2) for length in lengths
        }
        active_sweeps = {
            n: sweep for n, (sweep, is_odd) in schedule.items() if not is_odd
        }
        active_sweeps = {
            n: sweep
            for n, sweep in active_sweeps.items()
            if 0 <= sweep < franchise.sweeps
        }
        previous_dfs = set(pending.values())
        messages = _gather_messages(
            pending, _topics(active_sweeps, "nodes", "fixed", "reports", "status")
        )
        resample = partial(franchise.reseat, turns=active_sweeps)
        output_df = scratch.keep(franchise.network.exchange(messages, resample))
        for length in active_sweeps:
            outgoing_topics = [f"reports {length - 1}", f"status {length + 1}"]
            pending |= dict.fromkeys(
                _topics([length], "nodes", "keys", "entries") + outgoing_topics,
                output_df,
            )
        for df in previous_dfs - set(pending.values()):
            scratch.discard(df)
    return _gather_messages(pending, _topics(lengths, "singles", "keys", "entries"))


def fit_pitman_yor(
    docs: DataFrame,
    order: int = 2,
    strength: float = 1.0,
    burn_in: int = 2,
    samples: int = 3,
    seed: int = DEFAULT_SEED,
    block_bytes: int = BLOCK_BYTES,
) -> PitmanYorModel:
    """Fit a model on the n-grams of the ``text`` column, up to length ``order``.

    Keeps the seatings from ``samples`` sweeps after discarding ``burn_in`` sweeps. Few are needed
    because each sweep samples all tables of a dish at once. The discount for each length is its
    fraction of singleton n-grams, which converges to the discount in a Pitman-Yor process. Random
    draws depend only on ``seed``, the n-gram and the sweep, so ``block_bytes`` affects only task
    memory usage.
    """
    if order < 2 or strength <= 0 or samples < 1:
        raise ValueError(
            "order must be at least 2, strength positive and samples at least 1"
        )
    corpus_bytes = block_count(docs, 1)
    num_shards = math.ceil(corpus_bytes / block_bytes)
    scale = math.ceil(corpus_bytes / BLOCK_BYTES)
    network = Network.between(docs.sparkSession, num_shards)
    franchise = _RestaurantFranchise(
        order, num_shards, scale, network, strength, burn_in, samples, seed
    )
    partial_counts = docs.select("text").mapInArrow(
        partial(franchise.tally, block_bytes), MESSAGE_SCHEMA
    )
    with Scratch(docs.sparkSession) as scratch:
        ngram_counts = scratch.keep(
            network.exchange(network.relay(partial_counts), franchise.count)
        )
        topic_sizes = dict(ngram_counts.groupBy("topic").sum("size").collect())
        num_singletons, num_repeated = (
            np.array(
                [
                    topic_sizes.get(topic, 0)
                    for topic in _topics(range(order + 1), prefix)
                ]
            )
            for prefix in ("singles", "nodes")
        )
        discounts = ((num_singletons + 1) / (num_singletons + num_repeated + 2)).clip(
            0.05, 0.95
        )
        franchise = replace(
            franchise,
            types=tuple((num_singletons + num_repeated).tolist()),
            discounts=tuple(discounts.tolist()),
        )
        return PitmanYorModel(
            franchise,
            checkpoint_and_clean(_sample_seatings(franchise, ngram_counts, scratch)),
        )


def score_texts(
    docs: DataFrame, model: PitmanYorModel, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Compute each text's log10 probability (``score``) and per-token ``perplexity``.

    These columns follow ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens`` and ``base_score``, the log10 probability under an add-one unigram baseline.
    """
    num_blocks = block_count(docs, block_bytes)
    network = Network.between(
        docs.sparkSession, max(num_blocks, model.franchise.shards)
    )
    franchise = replace(model.franchise, network=network)
    blocks = partition_documents(
        docs.selectExpr("bigint(doc_id) AS doc_id", "text"), num_blocks
    )
    requests = network.exchange(blocks, franchise.ask)
    responses = network.exchange(requests.union(model.shards), franchise.look_up)
    schema = (
        "doc_id long, n_tokens long, n_known long, train_tokens long,"
        " base_score double, score double, perplexity double"
    )
    return network.conclude(blocks, responses, franchise.score, schema)
