"""Batched shuffle of n-grams between document blocks and hash-range shards.

A corpus has about as many n-grams as words, so shuffling one row per n-gram would move many times
the corpus size. Instead, each task pre-aggregates its n-grams and sends each shard a single row, a
*message*, holding a compressed array. A key therefore reaches its shard once per block, regardless
of its frequency. Shards reply in request order, so replies do not need to repeat the keys.

The number of blocks and shards scales to keep each at a fixed size. Documents are hash-partitioned
into blocks, so a retried task reproduces exactly the messages that were lost.

If every block wrote to every shard, the message count would grow quadratically with the corpus.
Above a fixed fan-out, messages are therefore relayed through a butterfly network: each hop resolves
one digit of the address, and a relay batches all records with the same next hop, across senders.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from slopewise.llm.frames import arrow_schema
from slopewise.llm.words import run_starts
from slopewise.operators.batches import groups

# A task needs about 15 times a block's text size in memory. Larger blocks produce fewer, larger
# messages, so for a very large corpus use the largest block size the executors allow.
BLOCK_BYTES = 8 << 20

# At the default block size, messages go directly up to 32 GiB and through one relay up to 128 TiB.
FAN_OUT_SETTING = "spark.slopewise.llm.fanOut"
_DEFAULT_FAN_OUT = 4_096
_DESTINATIONS_PER_TASK = 4

MESSAGE_SCHEMA = (
    "address int, sender int, topic string, size long, content binary, routes binary"
)

_ARROW_TYPES = (
    pa.int32(),
    pa.int32(),
    pa.string(),
    pa.int64(),
    pa.binary(),
    pa.binary(),
)
_ROUTE_DTYPE = np.dtype([("address", "<i4"), ("sender", "<i4")])
_DOCUMENTS_TOPIC = "documents"


class Message(NamedTuple):
    """A batch of ``size`` records on a ``topic``, sent to the block or shard at ``address``.

    In a relayed message, ``address`` is only the next hop, and ``routes`` holds each record's final
    destination and original sender.
    """

    address: int
    sender: int
    topic: str
    size: int
    content: bytes | pa.Buffer
    routes: bytes | None = None


def letter(address: int, sender: int, topic: str, records: np.ndarray) -> Message:
    """Build a message that is sent directly to ``address``."""
    return Message(address, sender, topic, len(records), _packed(records))


def _packed(records: np.ndarray) -> bytes:
    """Compress records, byte-shuffling first so sorted keys and small counts compress well."""
    byte_planes = (
        np.ascontiguousarray(records).view(np.uint8).reshape(-1, records.itemsize).T
    )
    return records.itemsize.to_bytes(4) + pa.compress(
        byte_planes.ravel(), "zstd", asbytes=True
    )


def _unpack_messages(
    messages: Sequence[Message], field_name: str, dtype: np.dtype | type
) -> np.ndarray:
    """Decompress and concatenate the ``content`` or ``routes`` field of the messages."""
    records = np.empty(sum(message.size for message in messages), dtype)
    remaining = records.view(np.uint8).reshape(-1, records.itemsize)
    for message in messages:
        byte_planes = pa.decompress(
            getattr(message, field_name)[4:], message.size * records.itemsize, "zstd"
        )
        remaining[: message.size] = (
            np.frombuffer(byte_planes, np.uint8).reshape(records.itemsize, -1).T
        )
        remaining = remaining[message.size :]
    return records


def shard_of(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Range-partition 64-bit hashes into shards, so sorted keys are also sorted by shard."""
    return ((keys >> 32) * num_shards >> 32).view(np.int64)


def fingerprints(keys: np.ndarray, num_shards: int, bits: int) -> np.ndarray:
    """Zero the low bits of each hash, leaving ``bits`` bits that vary within a shard."""
    dropped_bits = max(64 - bits - num_shards.bit_length(), 0)
    return keys >> dropped_bits << dropped_bits


def messages_to_table(messages: Iterable[Message]) -> pa.Table:
    """Convert messages to an Arrow table matching ``MESSAGE_SCHEMA``."""
    columns = list(zip(*messages, strict=True)) or [()] * len(Message._fields)
    return pa.table(list(map(pa.array, columns, _ARROW_TYPES)), names=Message._fields)


class Inbox:
    """The messages for one address, grouped by topic and sorted by sender."""

    def __init__(self, network: "Network", *tables: pa.Table):
        self._network = network
        # Workers are reused, and Arrow would otherwise retain memory from the previous address.
        pa.default_memory_pool().release_unused()
        messages = (
            Message(**metadata, content=content.as_buffer())
            for table in tables
            for metadata, content in zip(
                table.drop_columns("content").to_pylist(), table["content"]
            )
        )
        self._topics: dict[str, list[Message]] = {}
        for message in sorted(messages, key=lambda message: message.sender):
            self.address = message.address
            self._topics.setdefault(message.topic, []).append(message)

    def read(self, topic: str, dtype: np.dtype | type) -> np.ndarray:
        """Return all records for ``topic``, ordered by sender."""
        records = _unpack_messages(self._topics.get(topic, []), "content", dtype)
        if self._network.hops == 1:
            return records
        return records[np.argsort(self._senders(topic), kind="stable")]

    def answer(
        self, topic: str, reply_topic: str, values: np.ndarray
    ) -> Iterator[Message]:
        """Reply with one of ``values`` for each record that ``read`` returns for ``topic``."""
        senders = np.sort(self._senders(topic), kind="stable")
        return self._network.send(senders, self.address, reply_topic, values)

    def forward(self, hop: int) -> Iterator[Message]:
        """Rebatch relayed messages by next hop. Direct messages have arrived and pass through."""
        for topic, messages in self._topics.items():
            if messages[0].routes is None:
                yield from (
                    message._replace(content=message.content.to_pybytes())
                    for message in messages
                )
                continue
            raw_dtype = np.dtype(f"V{int.from_bytes(messages[0].content[:4])}")
            unpacked = _unpack_messages(
                messages, "routes", _ROUTE_DTYPE
            ), _unpack_messages(messages, "content", raw_dtype)
            yield from self._network.bundle(self.address, hop, topic, *unpacked)

    def _senders(self, topic: str) -> np.ndarray:
        messages = self._topics.get(topic, [])
        if messages and messages[0].routes is None:
            return np.int32([message.sender for message in messages]).repeat(
                [message.size for message in messages]
            )
        return _unpack_messages(messages, "routes", _ROUTE_DTYPE)["sender"]

    def documents(self) -> pa.Table:
        """Return the rows that ``partition_documents`` assigned to this block."""
        streams = (
            pa.ipc.open_stream(message.content)
            for message in self._topics[_DOCUMENTS_TOPIC]
        )
        return pa.concat_tables([stream.read_all() for stream in streams])


def block_count(docs: DataFrame, block_bytes: int) -> int:
    """Return the number of blocks needed, counting a per-row overhead even for empty texts."""
    total_bytes = docs.agg(
        F.expr("sum(16L + coalesce(octet_length(text), 0))")
    ).first()[0]
    return math.ceil((total_bytes or 1) / block_bytes)


def partition_documents(docs: DataFrame, num_blocks: int) -> DataFrame:
    """Hash-partition ``docs`` on all columns into messages for ``num_blocks`` addresses."""

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        for batch in batches:
            rows, messages = batch.drop_columns(["block"]), []
            for block, row_indices in groups(batch["block"]):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, rows.schema, options=options) as stream:
                    stream.write_batch(rows.take(row_indices))
                content = sink.getvalue().to_pybytes()
                messages.append(
                    Message(block, 0, _DOCUMENTS_TOPIC, len(row_indices), content)
                )
            yield from messages_to_table(messages).to_batches()

    return docs.selectExpr(
        "*", f"pmod(xxhash64(*), {num_blocks:d}) AS block"
    ).mapInArrow(serialize_batches, MESSAGE_SCHEMA)


class Network(NamedTuple):
    """Routes messages among ``addresses`` nodes in ``hops`` hops, with fan-out up to ``radix``."""

    addresses: int
    hops: int
    radix: int

    @classmethod
    def between(cls, spark: SparkSession, num_addresses: int) -> "Network":
        """Create the network with the fewest hops that the session's fan-out allows."""
        fan_out = max(int(spark.conf.get(FAN_OUT_SETTING, str(_DEFAULT_FAN_OUT))), 2)
        hops = next(hops for hops in count(1) if fan_out**hops >= num_addresses)
        return cls(
            num_addresses,
            hops,
            next(radix for radix in count(1) if radix**hops >= num_addresses),
        )

    def send(
        self, addresses: np.ndarray, sender: int, topic: str, records: np.ndarray
    ) -> Iterator[Message]:
        """Build messages routing each record to its address. Input must be sorted by address."""
        if self.hops > 1:
            routes = np.rec.fromarrays(
                [addresses, np.full_like(addresses, sender)], _ROUTE_DTYPE
            )
            return self.bundle(sender, 0, topic, routes, records)
        return (
            letter(address, sender, topic, records[run])
            for address, run in _iter_runs(addresses)
        )

    def bundle(
        self, source: int, hop: int, topic: str, routes: np.ndarray, records: np.ndarray
    ) -> Iterator[Message]:
        """Yield one message per next hop, changing only this hop's digit of ``source``."""
        stride = self.radix ** (self.hops - 1 - hop)
        next_hops = (
            source
            + (routes["address"] // stride % self.radix - source // stride % self.radix)
            * stride
        )
        order = np.argsort(next_hops, kind="stable")
        for next_hop, run in _iter_runs(next_hops[order]):
            message = letter(next_hop, source, topic, records[order[run]])
            yield message._replace(routes=_packed(routes[order[run]]))

    def relay(self, messages: DataFrame) -> DataFrame:
        """Forward messages from :meth:`send` through all but the final hop."""
        for hop in range(1, self.hops):
            messages = self.deliver(messages, partial(Inbox.forward, hop=hop))
        return messages

    def deliver(
        self, messages: DataFrame, handler: Callable[[Inbox], Iterable[Message]]
    ) -> DataFrame:
        """Group messages by address and return the messages ``handler`` emits for each inbox."""
        return self._sorted(messages).applyInArrow(
            lambda table: messages_to_table(handler(Inbox(self, table))), MESSAGE_SCHEMA
        )

    def exchange(
        self, messages: DataFrame, handler: Callable[[Inbox], Iterable[Message]]
    ) -> DataFrame:
        """Deliver messages, then relay the messages that ``handler`` emits."""
        return self.relay(self.deliver(messages, handler))

    def conclude(
        self,
        blocks: DataFrame,
        replies: DataFrame,
        handler: Callable[..., pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup each block's documents with its replies and build result rows with ``handler``.

        If ``blocks`` was also delivered in this query, Spark reuses that shuffle of the texts.
        """
        cogrouped = self._sorted(blocks).cogroup(self._sorted(replies))
        output_schema = arrow_schema(schema)
        return cogrouped.applyInArrow(
            lambda left, right: handler(Inbox(self, left, right)).cast(output_schema),
            schema,
        )

    def _sorted(self, messages: DataFrame) -> GroupedData:
        """Group by address, adding shuffle partitions if needed so each task gets only a few."""
        num_partitions = self.addresses // _DESTINATIONS_PER_TASK
        if num_partitions > int(
            messages.sparkSession.conf.get("spark.sql.shuffle.partitions")
        ):
            messages = messages.repartition(num_partitions, "address")
        return messages.groupBy("address")


def _iter_runs(values: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Iterate over ``(value, slice)`` pairs for the runs of equal values in a sorted array."""
    starts = np.flatnonzero(run_starts(values)).tolist()
    return zip(
        values[starts].tolist(), map(slice, starts, [*starts[1:], None]), strict=True
    )
