"""Exact nearest neighbours of a set of query vectors, by products of small-integer blocks.

Vectors are rounded to 8-bit integers with one scale each.  A tile multiplies a block of queries
with a block of candidates in integers; the rounding error of each vector bounds how far the
distance can be off.  Only pairs that may still be among the nearest are computed again from the
original vectors in double precision, and heaps merge what the tiles of a task found.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = "dim int, block int, ids binary, vectors binary"


def _usable(vector: str) -> Column:
    """Neither null nor empty nor zero, and without null or non-finite components."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce(F.exists(vector, lambda x: x != 0) & ~F.exists(vector, bad), F.lit(False))


class Block:
    """Vectors of one dimension with their rounded form.

    ``whole * scale`` is off from the vector by at most ``error`` (Euclidean norm).
    """

    def __init__(self, ids: bytes, vectors: bytes, dim: int):
        self.ids = np.frombuffer(ids, np.int64)
        self.vectors = np.frombuffer(vectors, np.float64).reshape(-1, dim)
        self.scale = np.abs(self.vectors).max(axis=1) / 127
        with np.errstate(all="ignore"):  # the smallest or largest numbers may not divide
            self.whole = np.nan_to_num(np.rint(self.vectors / self.scale[:, None])).clip(-127, 127).astype(np.int8)
        rounded = self.whole * self.scale[:, None]
        self.error = np.linalg.norm(self.vectors - rounded, axis=1)
        self.square = (rounded**2).sum(axis=1)


def tile(queries: Block, candidates: Block, k: int) -> Iterator[tuple[int, float, int]]:
    """(query, distance, candidate) of each query's ``k`` nearest in this tile."""
    # Sums of up to 1,040 products of 8-bit integers are exact in single precision.
    kind = np.float32 if queries.vectors.shape[1] <= 1040 else np.float64
    product = queries.whole.astype(kind) @ candidates.whole.astype(kind).T
    square = queries.square[:, None] + candidates.square - 2 * (product * queries.scale[:, None] * candidates.scale)
    size = np.sqrt(queries.square[:, None] + candidates.square)
    about = np.sqrt(np.maximum(square, 0))
    slack = queries.error[:, None] + candidates.error + 1e-3 * size
    slack[~np.isfinite(about)] = np.inf
    about[~np.isfinite(about)] = 0
    own = queries.ids[:, None] == candidates.ids
    high = np.where(own, np.inf, about + slack)
    last = np.partition(high, k - 1, axis=1)[:, k - 1] if high.shape[1] > k else np.full(len(high), np.inf)
    for i, query in enumerate(queries.ids.tolist()):
        left = np.flatnonzero((about[i] - slack[i] <= last[i]) & ~own[i])
        exact = np.sqrt(((candidates.vectors[left] - queries.vectors[i]) ** 2).sum(axis=1))
        for j in np.lexsort((candidates.ids[left], exact))[:k].tolist():
            yield query, float(exact[j]), int(candidates.ids[left[j]])


def _blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """Packs vectors of a task into rows of at most ``rows`` vectors of one dimension."""

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for dim, group in frame.groupby(frame["vector"].map(len)):
                for at in range(0, len(group), rows):
                    part = group.iloc[at : at + rows]
                    values = np.stack(part["vector"].to_numpy()).astype(np.float64)
                    yield pd.DataFrame({"dim": [dim], "block": [0], "ids": [part["id"].to_numpy(np.int64).tobytes()], "vectors": [values.tobytes()]})

    return vectors.mapInPandas(pack, BLOCK)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, query_rows: int = 512, rows: int = 4096) -> DataFrame:
    """The ``k`` nearest vectors of each query by Euclidean distance, exactly.

    Both tables have ``id`` and ``vector``.  Returns query_id, rank from 1, vec_id and score (the
    distance); ties go to the smaller vec_id, and a query with fewer candidates gets them all.
    A query's own id is no candidate; vectors of other dimensions aren't either.  Vectors that
    are null, empty, zero or hold null or non-finite components, and rows without id, take no
    part; repeated rows of one id and vector count once.

    Query blocks are dealt over all candidate blocks by an equality join on the block number.
    """
    clean = lambda x: x.where(_usable("vector") & F.col("id").isNotNull()).select(
        F.col("id").cast("long").alias("id"), F.col("vector").cast("array<double>").alias("vector")
    )
    asked = _blocks(clean(queries).dropDuplicates(), query_rows).withColumn("block", F.monotonically_increasing_id())
    asked = asked.checkpoint()
    numbers = asked.select("dim", F.row_number().over(Window.partitionBy("dim").orderBy("block")).alias("number"), "ids", "vectors")
    totals = asked.groupBy("dim").agg(F.count("*").cast("int").alias("blocks"))
    found = (
        _blocks(clean(vectors).dropDuplicates(), rows)
        .drop("block")
        .join(totals, "dim")
        .withColumn("number", F.explode(F.sequence(F.lit(1), F.col("blocks"))))
        .join(numbers.select("dim", "number", F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors")), ["dim", "number"])
        .select("dim", "ids", "vectors", "query_ids", "query_vectors")
    )

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        heaps: dict[int, list[tuple[float, int]]] = {}
        for frame in frames:
            for row in frame.itertuples():
                block = Block(row.query_ids, row.query_vectors, row.dim)
                for query, distance, other in tile(block, Block(row.ids, row.vectors, row.dim), k):
                    heap, entry = heaps.setdefault(query, []), (-distance, -other)
                    if entry in heap:
                        continue
                    if len(heap) < k:
                        heapq.heappush(heap, entry)
                    elif entry > heap[0]:
                        heapq.heapreplace(heap, entry)
            if len(heaps) > 100_000:
                yield table(heaps)
                heaps = {}
        yield table(heaps)

    def table(heaps: dict) -> pd.DataFrame:
        rows = [(query, -other, -distance) for query, heap in heaps.items() for distance, other in heap]
        return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"]).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})

    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        found.mapInPandas(search, "query_id long, vec_id long, score double")
        .dropDuplicates()
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
