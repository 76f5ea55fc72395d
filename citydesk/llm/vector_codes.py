"""Compresses vectors to a few bytes by product quantisation with integer arithmetic.

A vector is cut into equal parts; each part is stored as the number of the nearest entry in the
codebook of its position.  The codebooks are learned by Lloyd's algorithm on all vectors.  The
parts live with their owners: a partition for each position, entry and salt.  An owner updates
its entry from the members it holds, and only parts whose nearest entry has changed move to
another owner.  Salts divide the members of a popular entry among many owners.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citydesk.session import work_root

#: Scaled components are cut off here, so that squared distances fit into 64 bits.
LIMIT = (1 << 28) - 1
#: Members are kept in packed blocks of at most about this many.
BLOCK = 1 << 15
#: Rounds after which the members are written to the checkpoint folder.
KEEP_EVERY = 5


def usable(vector: str) -> Column:
    """Neither null nor empty, and without null or non-finite components."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce((F.size(vector) > 0) & ~F.exists(vector, bad), F.lit(False))


def scaled(vectors: list, scale: int) -> np.ndarray:
    """Components times ``scale``, rounded down."""
    whole = np.floor(np.stack(vectors).astype(np.float64) * scale)
    return whole.clip(-LIMIT, LIMIT).astype(np.int64)


def nearest_entry(members: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each member's nearest entry, ties to the first, and its squared distance."""
    best, least = np.zeros(len(members), np.int64), np.full(len(members), np.iinfo(np.int64).max)
    for i, entry in enumerate(book):
        distance = ((members - entry) ** 2).sum(axis=1)
        closer = distance < least
        best[closer], least[closer] = i, distance[closer]
    return best, least


def _divided(members: np.ndarray, book: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The members of each entry that has any."""
    best, _ = nearest_entry(members, book)
    for entry in np.unique(best).tolist():
        yield entry, members[best == entry]


def learn_codebooks(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096) -> np.ndarray:
    """Codebooks of the column ``vector``, as an integer array by part, entry and component.

    They start from the vectors of the ``entries`` smallest ids (fewer, if there are fewer).  In
    each round every part goes to its nearest entry, and every entry becomes the mean of its
    parts, rounded down; entries without parts stay.  Vectors that are null or empty or hold null
    or non-finite components take no part, nor do rows without id or with a vector of another
    length than the first; repeated rows all count.  An empty table gives empty codebooks.  The
    length must be a multiple of ``parts``.
    """
    context = vectors.sparkSession.sparkContext
    work_root(vectors.sparkSession)
    kept = vectors.where(usable("vector") & F.col("id").isNotNull()).select("id", "vector")
    first = [r["vector"] for r in kept.orderBy("id", "vector").limit(entries).collect()]
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    length = len(first[0])
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    width = length // parts
    start = scaled([v for v in first if len(v) == length], scale)
    books = start.reshape(-1, parts, width).transpose(1, 0, 2)
    owners = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for n, frame in enumerate(frames):
            whole = scaled(frame["vector"].tolist(), scale).reshape(-1, parts, width)
            salt = (int(frame["salt"].iloc[0]) + n) % owners
            rows = [
                (position, entry, (salt + at // BLOCK) % owners, members[at : at + BLOCK].astype(np.int32).tobytes())
                for position in range(parts)
                for entry, members in _divided(whole[:, position], books[position])
                for at in range(0, len(members), BLOCK)
            ]
            yield pd.DataFrame(rows, columns=["position", "entry", "salt", "members"])

    def owner(key: tuple[int, int, int]) -> int:
        position, entry, salt = key
        return (position * entries + entry + salt) % owners

    def unpack(members: bytes) -> np.ndarray:
        return np.frombuffer(members, np.int32).reshape(-1, width).astype(np.int64)

    def totals(members: Iterator[tuple]) -> Iterator[tuple]:
        found = defaultdict(lambda: np.zeros(width + 1, object))  # sums may outgrow 64 bits
        for (position, entry, _), block in members:
            block = unpack(block)
            found[position, entry] += np.array([len(block), *block.sum(axis=0).tolist()], object)
        return iter(found.items())

    def regroup(books: np.ndarray) -> Callable:
        def task(members: Iterator[tuple]) -> Iterator[tuple]:
            """(owner's key, next owner's key, members); blocks of one key are joined."""
            joined, sizes = defaultdict(list), defaultdict(int)
            for key, block in members:
                for entry, part in _divided(unpack(block), books[key[0]]):
                    move = key, (key[0], entry, key[2])
                    joined[move].append(part.astype(np.int32).tobytes())
                    sizes[move] += len(part)
                    if sizes[move] >= BLOCK:
                        yield *move, b"".join(joined.pop(move))
                        del sizes[move]
            for move, blocks in joined.items():
                yield *move, b"".join(blocks)

        return task

    dealt = kept.where(F.size("vector") == length).select("vector", F.spark_partition_id().alias("salt"))
    dealt = dealt.mapInPandas(deal, "position int, entry int, salt int, members binary").rdd
    members = dealt.map(lambda r: ((r["position"], r["entry"], r["salt"]), bytes(r["members"]))).partitionBy(owners, owner)
    held = []
    for n in range(1, rounds + 1):
        members.persist(StorageLevel.MEMORY_AND_DISK)
        if n % KEEP_EVERY == 0:
            members.checkpoint()
        sums = members.mapPartitions(totals).reduceByKey(lambda a, b: a + b, min(owners, parts)).collect()
        books = books.copy()
        for (position, entry), (count, *total) in sums:
            books[position, entry] = [t // count for t in total]
        for old in held:
            old.unpersist()
        if n < rounds:
            moves = members.mapPartitions(regroup(books), preservesPartitioning=True).persist(StorageLevel.MEMORY_AND_DISK)
            held = [members, moves]
            stay = moves.filter(lambda m: m[0] == m[1]).mapPartitions(lambda x: ((m[1], m[2]) for m in x), preservesPartitioning=True)
            leave = moves.filter(lambda m: m[0] != m[1]).map(lambda m: (m[1], m[2])).partitionBy(owners, owner)
            members = stay.union(leave)  # owner by owner, without a shuffle of those that stay
    members.unpersist()
    return books


def vector_encoder(codebooks: np.ndarray, scale: int = 4096) -> Callable[[str], Column]:
    """A function for vector columns: a struct of ``codes``, one byte for each part, and
    ``error``, the squared distance of the scaled vector from its coded form.

    Vectors that ``learn_codebooks`` leaves out give null.
    """
    parts, entries, width = codebooks.shape
    if entries > 256:
        raise ValueError("codes of one byte need codebooks of at most 256 entries")

    @F.pandas_udf("codes binary, error long")
    def encode(vectors: pd.Series) -> pd.DataFrame:
        codes, errors = np.zeros((len(vectors), parts), np.uint8), np.zeros(len(vectors), np.int64)
        if entries and len(vectors):
            whole = scaled(vectors.tolist(), scale).reshape(-1, parts, width)
            for position, book in enumerate(codebooks):
                best, distance = nearest_entry(whole[:, position], book)
                codes[:, position] = best
                errors += distance
        return pd.DataFrame({"codes": [c.tobytes() for c in codes], "error": errors})

    def encoded(vector: str) -> Column:
        fits = usable(vector) & (F.size(vector) == parts * width)
        # The UDF sees every row, also those whose result is dropped.
        zeros = F.array_repeat(F.lit(0.0), parts * width)
        return F.when(fits, encode(F.when(fits, F.col(vector).cast("array<double>")).otherwise(zeros)))

    return encoded
