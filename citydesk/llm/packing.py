"""Packing documents into training sequences by vector best-fit.

A sequence has three capacities: tokens, documents, and attention cost (the sum of squared
piece lengths, what attention within each piece costs).  Every piece goes to the open
sequence that holds it under all three and is left with the smallest weighted norm of
residual capacity.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from citydesk.llm.tokens import shared_encoder

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


@dataclass(frozen=True)
class Capacity:
    """Limits of one sequence, and the weights of what is left of each in the choice.

    The default limits on documents and attention cost are what ``tokens`` one-token
    documents and one full-length document need, so only ``tokens`` binds.
    """

    tokens: int = 1024
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)

    @property
    def limits(self) -> tuple[int, int, int]:
        return (self.tokens, self.documents or self.tokens, self.attention or self.tokens**2)


def token_pieces(docs: DataFrame, tokenizer_json: str, end_id: int, tokens: int, with_ids: bool = False) -> DataFrame:
    """Each document's ids and ``end_id``, cut into pieces of at most ``tokens``.

    Only documents longer than that are cut; the remainder comes first, so that all later
    pieces are full.  Null texts count as empty and give the end id alone.  ``with_ids`` adds
    the ids as little-endian unsigned 32-bit integers.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(vocabulary.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py()) + end
                n = len(ids) // 4
                cuts = [0, *range(n % tokens or tokens, n + 1, tokens)]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    own = ids[4 * a : 4 * b]
                    rows.append((doc_id, piece, a, b - a, zlib.crc32(own), own))
            columns = list(zip(*rows)) or [[]] * 6
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds)]
            kept = len(names) if with_ids else len(names) - 1
            yield pa.RecordBatch.from_arrays(arrays[:kept], names[:kept])

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return source.mapInArrow(cut, PIECES + (", ids binary" if with_ids else ""))


class BestFit:
    """Open sequences of one task and their residual capacities."""

    def __init__(self, capacity: Capacity, open_limit: int = 16_384):
        self.limits = np.array(capacity.limits, float)
        self.scale = np.sqrt(np.array(capacity.weights)) / self.limits
        self.open_limit = open_limit
        self.left = np.empty((3, 0))
        self.ids = np.empty(0, np.int64)
        self.opened = 0

    def place(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence number and offset of each piece; call with the longest pieces first."""
        n, bins = len(self.ids), len(self.ids) + len(lengths)
        left, ids = np.zeros((3, bins)), np.zeros(bins, np.int64)
        left[:, :n], ids[:n] = self.left, self.ids
        sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
        tokens, documents, attention = left
        total, (a, b, c) = self.limits, self.scale**2
        for i, length in enumerate(lengths.tolist()):
            cost = length * length
            fits = np.flatnonzero((tokens[:n] >= length) & (documents[:n] >= 1) & (attention[:n] >= cost))
            if len(fits):
                norm = a * (tokens[fits] - length) ** 2 + b * (documents[fits] - 1) ** 2 + c * (attention[fits] - cost) ** 2
                at = fits[norm.argmin()]
            else:
                at, n = n, n + 1
                left[:, at], ids[at] = total, self.opened
                self.opened += 1
            sequence[i], offset[i] = ids[at], total[0] - tokens[at]
            left[:, at] -= (length, 1, cost)
        usable = np.flatnonzero((left[:, :n] > 0).all(axis=0))
        if len(usable) > self.open_limit:  # the fullest are closed first
            usable = usable[np.argsort(-tokens[usable], kind="stable")[: self.open_limit]]
        self.left, self.ids = left[:, usable], ids[usable]
        return sequence, offset


def pack_pieces(pieces: DataFrame, capacity: Capacity, batch_rows: int = 8192) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces no longer than the token capacity.

    Pieces are dealt by hash, so every task packs an even mix of lengths and no group of rows
    has to meet in one task; a task leaves only its last sequences partly filled.  It holds
    ``batch_rows`` pieces and a bounded number of open sequences at a time.
    """
    columns = pieces.columns

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        base, bins = TaskContext.get().partitionId() << 40, BestFit(capacity)
        for frame in frames:
            for at in range(0, len(frame), batch_rows):
                part = frame.iloc[at : at + batch_rows].sort_values("length", ascending=False, kind="stable")
                full = part["length"].to_numpy() >= capacity.tokens
                sequence, offset = np.zeros(len(part), np.int64), np.zeros(len(part), np.int64)
                sequence[full] = bins.opened + np.arange(full.sum())
                bins.opened += int(full.sum())
                sequence[~full], offset[~full] = bins.place(part["length"].to_numpy()[~full])
                yield part.assign(sequence_id=base + sequence, offset=offset)

    dealt = F.xxhash64("doc_id", "piece", "start")
    schema = StructType([*pieces.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return (
        pieces.repartition(dealt)
        .sortWithinPartitions(dealt, "doc_id", "piece", "ids_crc32")
        .mapInPandas(pack, schema)
        .select(*columns, "sequence_id", "offset")
    )


def pack_documents(
    docs: DataFrame, tokenizer_json: str, end_id: int = 2, capacity: Capacity = Capacity(), with_ids: bool = False
) -> DataFrame:
    """Packs documents (``doc_id``, ``text``) into sequences; one row per piece.

    Returns doc_id, piece, start (its document's ids before it), length, ids_crc32,
    sequence_id and offset, and ids if asked for.  Every row of ``docs`` is packed, repeated
    ones and those without doc_id too; other columns are ignored; no rows give no rows.
    """
    return pack_pieces(token_pieces(docs, tokenizer_json, end_id, capacity.tokens, with_ids), capacity)
