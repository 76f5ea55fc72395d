"""Draws documents that resemble a target collection, by importance resampling.

Texts are described by their n-grams, hashed into a fixed number of buckets.  A bucket's gain is
the logarithm of how much more frequent it is in the target texts than in the documents; a
document's weight is the sum over its n-grams.  Adding Gumbel noise to the weights and keeping
the highest scores draws without replacement, in proportion to the likelihood ratio.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from citydesk.session import work_root

#: In lower-cased UTF-8, words are runs of digits, a-z and bytes of non-ASCII characters.
_WORDS = re.compile(rb"[0-9a-z\x80-\xff]+").findall


class NgramTable:
    """The n-grams of a batch, interned in an open-addressed table.

    ``slot`` gives the slot of each occurrence, ``bucket`` and ``count`` belong to slots.  The
    64-bit key of an n-gram says where to look first; a slot matches if the bytes do, too.
    """

    def __init__(self, grams: list[bytes], buckets: int):
        size = 1 << max(4, (2 * len(grams)).bit_length())
        keys = np.fromiter(map(xxh64_intdigest, grams), np.uint64, len(grams))
        texts = np.array(grams, dtype=object)
        owner = np.full(size, -1, np.int32)  # an occurrence of the n-gram that holds the slot
        self.slot = (keys & np.uint64(size - 1)).astype(np.int32)
        left = np.arange(len(grams), dtype=np.int32)
        while len(left):  # equal n-grams move on together, so they end in one slot
            at = self.slot[left]
            free = owner[at] < 0
            owner[at[free]] = left[free]
            holder = owner[at]
            same = keys[holder] == keys[left]
            same[same] = texts[holder[same]] == texts[left[same]]
            left = left[~same]
            self.slot[left] = (self.slot[left] + 1) & (size - 1)
        used = np.flatnonzero(owner >= 0)
        self.bucket = np.zeros(size, np.int64)
        self.bucket[used] = [zlib.crc32(grams[i]) % buckets for i in owner[used].tolist()]
        self.count = np.bincount(self.slot, minlength=size)


def ngrams(text: bytes, longest: int) -> tuple[int, list[bytes]]:
    """The number of words, and all runs of 1 to ``longest`` words joined by a space."""
    words = _WORDS(text.lower())
    found = list(words)
    for n in range(2, longest + 1):
        found += [b" ".join(words[i : i + n]) for i in range(len(words) - n + 1)]
    return len(words), found


def _interned(batches: Iterator[pa.RecordBatch], longest: int, buckets: int, size: int = 1 << 18):
    """Whole texts in groups of about ``size`` n-grams: ids, word and n-gram counts, table."""
    ids, words, ends, grams = [], [], [], []
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            n, found = ngrams(text.as_py(), longest)
            grams += found
            ids.append(doc_id)
            words.append(n)
            ends.append(len(grams))
            if len(grams) >= size:
                yield ids, words, ends, NgramTable(grams, buckets)
                ids, words, ends, grams = [], [], [], []
    if ids:
        yield ids, words, ends, NgramTable(grams, buckets)


def _texts(table: DataFrame, key: str | None = None) -> DataFrame:
    """The key as a number, or null, and the text's bytes; null counts as empty."""
    column = F.col(key) if key else F.lit(None)
    return table.select(column.cast("long").alias("id"), F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"))


def bucket_counts(texts: DataFrame, longest: int = 1, buckets: int = 10_000) -> np.ndarray:
    """How many n-grams of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets)
        for *_, table in _interned(batches, longest, buckets):
            total += np.bincount(table.bucket, table.count, buckets)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found].astype(np.int64))], names=["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in _texts(texts).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of smoothed frequencies, target to source, rounded down."""
    all_source, all_target, n = float(source.sum()), float(target.sum()), len(source)
    ratio = [((t + 1.0) * (all_source + n)) / ((s + 1.0) * (all_target + n)) for s, t in zip(source.tolist(), target.tolist())]
    return np.array([math.floor(1000 * math.log(r)) for r in ratio], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, longest: int = 1) -> DataFrame:
    """doc_id, n_words, n_features and weight, the sum of the gains of a document's n-grams."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gains = shared.value
        for ids, words, ends, table in _interned(batches, longest, len(gains)):
            sums = np.concatenate([[0], np.cumsum(gains[table.bucket][table.slot])])
            ends = np.array([0, *ends])
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(words, pa.int64()), pa.array(np.diff(ends)), pa.array(np.diff(sums[ends]))],
                names=["doc_id", "n_words", "n_features", "weight"],
            )

    return _texts(docs, "doc_id").mapInArrow(score, "doc_id long, n_words long, n_features long, weight long")


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, buckets: int = 10_000, min_words: int = 20, seed: int = 2024
) -> DataFrame:
    """Draws ``percent`` of the documents of at least ``min_words`` words, those that resemble
    the ``target`` texts with higher chances.

    Returns doc_id, n_words, n_features, weight, score and rank for every document; rank counts
    the drawn ones from the highest score down, ties to the smaller doc_id, and is null for the
    rest.  A null text has no words and weight 0; repeated rows are all scored, and a null
    doc_id stays null.  The noise depends on ``seed`` and doc_id alone.
    """
    work_root(docs.sparkSession)
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    draw = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    scored = weigh(docs, gains, longest).withColumn("score", F.col("weight") + F.floor(-1000 * F.ln(-F.ln(draw)))).checkpoint()

    # Long enough documents first, by score: a row's place is its place within the sorted
    # partition and the sizes of the partitions before it.
    order = [(F.col("n_words") >= min_words).desc(), F.col("score").desc(), F.col("doc_id").asc()]
    placed = scored.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()).checkpoint()
    placed = placed.withColumn("part", F.shiftright("at", 33)).withColumn("at", F.col("at").bitwiseAND((1 << 33) - 1))
    parts = placed.groupBy("part").agg(F.count("*").alias("n"), F.count_if(F.col("n_words") >= min_words).alias("long_enough"))
    before = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    drawn = F.floor(F.sum("long_enough").over(Window.partitionBy()) * percent / 100)
    parts = parts.select("part", before.alias("before"), drawn.alias("drawn"))
    place = F.col("before") + F.col("at") + 1
    return placed.join(F.broadcast(parts), "part").select(
        "doc_id", "n_words", "n_features", "weight", "score", F.when(place <= F.col("drawn"), place).alias("rank")
    )
