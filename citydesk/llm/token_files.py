"""A corpus as one long array of token ids, stored in blocks with compact boundaries.

A block is one row of a Parquet dataset: the ids of whole documents end to end, in ascending
doc_id order, and where each document ends as an Elias-Fano sequence.  Blocks are numbered by
shard and block; any file system that Spark writes to can hold them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citydesk.llm.tokens import shared_encoder

BLOCK = "shard int, block int, n_ids long, width int, doc_ids array<long>, ids binary, universe long, low binary, high binary"


class EliasFano:
    """A non-decreasing sequence of integers in about 2 + log2(universe / n) bits each.

    The low bits of all values stand packed side by side; the high bits are written in unary.
    ``select`` finds the i-th set bit through counts per 512 bits and adds the low bits.
    """

    SPAN = 64  # bytes of the unary part that one count covers

    def __init__(self, n: int, universe: int, low: bytes, high: bytes):
        self.n, self.universe, self.low, self.high = n, universe, low, high
        self.bits = self.low_bits(n, universe)
        self._high = np.frombuffer(high, np.uint8)
        ones = np.bitwise_count(self._high)
        self._before = np.concatenate([[0], np.cumsum(np.add.reduceat(ones, range(0, len(ones), self.SPAN)), dtype=np.uint32)]) if n else None

    @staticmethod
    def low_bits(n: int, universe: int) -> int:
        return max(0, (universe // max(n, 1)).bit_length() - 1)

    @classmethod
    def encode(cls, values: np.ndarray, universe: int) -> EliasFano:
        """``values`` ascend and none is above ``universe``."""
        n, bits = len(values), cls.low_bits(len(values), universe)
        values = values.astype(np.int64)
        low = (values[:, None] >> np.arange(bits)) & 1
        high = np.zeros(n + (universe >> bits) + 1, np.uint8)
        high[(values >> bits) + np.arange(n)] = 1
        pack = lambda x: np.packbits(x.astype(np.uint8), bitorder="little").tobytes()
        return cls(n, universe, pack(low.ravel()), pack(high))

    def select(self, i: int) -> int:
        """The i-th value, from 0."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        span = int(np.searchsorted(self._before, i, side="right")) - 1
        part = np.unpackbits(self._high[span * self.SPAN : (span + 1) * self.SPAN], bitorder="little")
        place = span * self.SPAN * 8 + int(np.flatnonzero(part)[i - int(self._before[span])])
        start = i * self.bits
        word = int.from_bytes(self.low[start // 8 : (start + self.bits + 7) // 8], "little") >> start % 8
        return ((place - i) << self.bits) | (word & ((1 << self.bits) - 1))

    def values(self) -> np.ndarray:
        """All values at once."""
        places = np.flatnonzero(np.unpackbits(self._high, bitorder="little"))[: self.n]
        low = np.unpackbits(np.frombuffer(self.low, np.uint8), bitorder="little")[: self.n * self.bits]
        low = low.reshape(self.n, self.bits).astype(np.int64) @ (1 << np.arange(self.bits, dtype=np.int64))
        return ((places - np.arange(self.n)) << self.bits) | low


def write_token_files(
    docs: DataFrame, path: str, tokenizer_json: str, end_id: int = 0, block_ids: int = 1 << 21, block_docs: int = 1 << 15
) -> None:
    """Writes the ids of all documents, each followed by ``end_id``, in ascending doc_id order.

    Null texts count as empty; rows without doc_id come first; repeated rows are all written.
    A block closes once it holds ``block_ids`` ids or ``block_docs`` documents.  Ids are
    stored in two bytes where the vocabulary allows it.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, block = shared_encoder(vocabulary.value), TaskContext.get().partitionId(), 0
        schema = pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("n_ids", pa.int64()), ("width", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("ids", pa.binary()), ("universe", pa.int64()), ("low", pa.binary()), ("high", pa.binary())])
        doc_ids, parts, size = [], [], 0

        def close() -> pa.RecordBatch:
            ends = np.cumsum([len(p) // 4 for p in parts])
            ids = np.frombuffer(b"".join(parts), "<u4")
            width = 2 if ids.max() < 1 << 16 else 4
            index = EliasFano.encode(ends, int(ends[-1]))
            row = [shard, block, len(ids), width, doc_ids, ids.astype(f"<u{width}").tobytes(), index.universe, index.low, index.high]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, schema)], schema=schema)

        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                parts.append(encoder.encode(text.as_py()) + end)
                doc_ids.append(doc_id)
                size += len(parts[-1]) // 4
                if size >= block_ids or len(parts) >= block_docs:
                    yield close()
                    doc_ids, parts, size, block = [], [], 0, block + 1
        if parts:
            yield close()

    (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .repartitionByRange(F.col("doc_id").asc())
        .sortWithinPartitions("doc_id", F.crc32("text"))
        .mapInArrow(blocks, BLOCK)
        .write.parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: doc_id, start (ids of all documents before it), n_tokens
    (with the end id) and ids_crc32 (of its ids as little-endian unsigned 32-bit integers)."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends = EliasFano(len(row["doc_ids"]), row["universe"], row["low"], row["high"]).values()
                starts = np.concatenate([[0], ends[:-1]])
                ids = np.frombuffer(row["ids"], f"<u{row['width']}")
                crc = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(starts.tolist(), ends.tolist())]
                n = len(ends)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["shard"]] * n, pa.int32()), pa.array([row["block"]] * n, pa.int32()), pa.array(row["doc_ids"], pa.int64()), pa.array(starts), pa.array(ends - starts), pa.array(crc, pa.int64())],
                    names=["shard", "block", "doc_id", "at", "n_tokens", "ids_crc32"],
                )

    blocks = spark.read.schema(BLOCK).parquet(path)
    sizes = blocks.select("shard", "block", "n_ids")
    # One row per shard is summed in order; within a shard, its few blocks are.
    shards = sizes.groupBy("shard").agg(F.sum("n_ids").alias("n")).select(
        "shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("shard_start")
    )
    before = F.sum("n_ids").over(Window.partitionBy("shard").orderBy("block")) - F.col("n_ids")
    starts = sizes.withColumn("before", before).join(shards, "shard").select(
        "shard", "block", (F.col("before") + F.col("shard_start")).alias("block_start")
    )
    found = blocks.mapInArrow(documents, "shard int, block int, doc_id long, at long, n_tokens long, ids_crc32 long")
    return found.join(starts, ["shard", "block"]).select(
        "doc_id", (F.col("block_start") + F.col("at")).alias("start"), "n_tokens", "ids_crc32"
    )
