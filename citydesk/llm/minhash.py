"""Near duplicates by min-max hashing.

A document's set is its distinct shingles of five words.  Under each of a few permutations both
the smallest and the largest hash are kept, so one evaluation gives two values of the signature.
Documents that agree on a band of the signature become candidates; links are confirmed on the
full sets.  Documents with the same set are one member from the start.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from citydesk.operators.graph import components
from citydesk.session import work_root

WORDS = 5
#: 32 permutations give 64 values, in 16 bands of 4.  Two sets of similarity 0.85 agree on no
#: band with a probability of 8 in a million.
PERMUTATIONS, BAND = 32, 4
#: 64-bit words of a set's parity sketch.
SKETCH = 16

_ODD = np.random.Generator(np.random.PCG64(20_240_229)).integers(1, 1 << 63, (2, PERMUTATIONS + WORDS), np.uint64) | np.uint64(1)
_PLACE, _FACTOR, _SHIFT = _ODD[0, :WORDS], _ODD[0, WORDS:], _ODD[1, WORDS:]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingles(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the text's distinct shingles.

    Words are what stands between ASCII white space, with A-Z lower-cased.  A text of fewer than
    five words has one shingle, all of them; one without words has none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    n = max(1, len(words) - WORDS + 1)
    sums = np.full(n, len(words) if len(words) < WORDS else WORDS, np.uint64)
    for i in range(min(WORDS, len(words))):
        sums += hashes[i : i + n] * _PLACE[i]
    return np.unique(_mixed(sums))


def bands(hashes: np.ndarray) -> list[int]:
    """One 64-bit value per band of the min-max signature."""
    low, high = [], []
    for factor, shift in zip(_FACTOR, _SHIFT):
        permuted = hashes * factor ^ shift
        permuted ^= permuted >> np.uint64(29)
        low.append(permuted.min())
        high.append(permuted.max())
    signature = np.array([low, high], np.uint64).reshape(-1, BAND)
    mixed = np.zeros(len(signature), np.uint64)
    for column in signature.T:
        mixed = _mixed(mixed + column)
    return (mixed + np.arange(len(mixed), dtype=np.uint64)).view(np.int64).tolist()


def parities(hashes: np.ndarray) -> np.ndarray:
    """A bit for each of 1,024 parts of the hash range: whether the set has an odd number there.

    Each bit in which two sketches differ stands for at least one shingle that only one set has.
    """
    parts = (hashes >> np.uint64(54)).astype(np.int64)
    return np.packbits(np.bincount(parts, minlength=64 * SKETCH).astype(np.uint8) & 1).view(np.int64)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingles(text.as_py()) for text in batch.column(1)]
        keys = [f"{len(s)}:{xxh3_64_intdigest(s.tobytes()):x}:{xxh3_64_intdigest(s.tobytes(), 1):x}" if len(s) else None for s in sets]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(map(len, sets), pa.int64()), pa.array(keys, pa.string()), pa.array([bands(s) if len(s) else [] for s in sets], pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "set_key", "bands"],
        )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingles(text.as_py()) for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())), pa.array(map(parities, sets), pa.list_(pa.int64()))],
            ["member", "hashes", "sketch"],
        )


def _may_link(sketch: str, other: str, shingles_of_both: Column, percent: int) -> Column:
    """Whether two sets can be similar enough, by the least number of shingles they differ in."""
    differing = reduce(operator.add, (F.bit_count(F.get(sketch, F.lit(i)).bitwiseXOR(F.get(other, F.lit(i)))) for i in range(SKETCH)))
    return (100 + percent) * differing <= (100 - percent) * shingles_of_both


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs of members ``a`` and ``b`` whose full sets are similar enough."""
    left = sets.select(F.col("member").alias("a"), F.col("hashes").alias("of_a"))
    right = sets.select(F.col("member").alias("b"), F.col("hashes").alias("of_b"))
    n_a, n_b, both = F.size("of_a"), F.size("of_b"), F.size(F.array_intersect("of_a", "of_b"))
    return pairs.join(left, "a").join(right, "b").where((100 + percent) * both >= percent * (n_a + n_b)).drop("of_a", "of_b")


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, component_id, kept.

    Documents are linked if ``100 * intersection >= percent * union`` of their sets; component_id
    is the smallest doc_id that links lead to, and that document is kept.  Null texts and texts
    without words are linked with nothing.  Rows without doc_id are compared with nothing and
    kept; rows that repeat a doc_id get its component.

    Within a bucket of candidates, members are first compared with the one that shares most
    buckets with others.  Only where that leaves several components are they compared with more
    members, 32 times as many each round, until every pair of the bucket is compared or joined by
    other links.  Sketches of the sets rule out most pairs below the threshold inside the join,
    so a large group of copies gives about one pair each, and no link between components is lost.
    """
    spark = docs.sparkSession
    work_root(spark)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = texts.mapInArrow(_signatures, "doc_id long, n_shingles long, set_key string, bands array<long>").checkpoint()
    members = (
        signed.where("set_key IS NOT NULL AND doc_id IS NOT NULL")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("member"), F.any_value("bands").alias("bands"), F.first("n_shingles").alias("n"))
    )
    placed = members.select("member", "n", F.explode("bands").alias("band"))
    sizes = placed.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    shared = placed.join(sizes, "band").checkpoint()
    weights = shared.groupBy("member").agg(F.sum("size").alias("weight"))
    wanted = texts.join(weights.withColumnRenamed("member", "doc_id"), "doc_id", "left_semi").distinct()
    sets = wanted.mapInArrow(_sets, "member long, hashes array<long>, sketch array<long>").checkpoint()
    buckets = shared.drop("size").join(weights, "member").join(sets.select("member", "sketch"), "member")
    roots = weights.select(F.col("member").alias("node"), F.col("member").alias("root"))

    compared, hubs = 0, 1
    while True:
        at = buckets.join(roots.withColumnRenamed("node", "member"), "member")
        left = at.groupBy("band").agg(F.min("root").alias("x"), F.max("root").alias("y"), F.count("*").alias("size"))
        at = at.join(left.where((F.col("x") < F.col("y")) & (F.col("size") > compared)).select("band"), "band").checkpoint()
        if at.isEmpty():
            break
        order = Window.partitionBy("band").orderBy(F.desc("weight"), "member", "sketch")
        new = (F.col("rank") <= hubs) & (F.col("rank") > compared)
        hub = at.withColumn("rank", F.row_number().over(order)).where(new).select(
            "band", *(F.col(c).alias(f"hub_{c}") for c in ("member", "root", "n", "sketch"))
        )
        pairs = (
            at.join(hub, "band")
            .where(F.col("root") != F.col("hub_root"))
            .where(_may_link("sketch", "hub_sketch", F.col("n") + F.col("hub_n"), percent))
            .select(
                F.least("member", "hub_member").alias("a"),
                F.greatest("member", "hub_member").alias("b"),
                F.least("root", "hub_root").alias("root_a"),
                F.greatest("root", "hub_root").alias("root_b"),
            )
            .distinct()
        )
        found = _confirmed(pairs, sets, percent)
        joined = components(found.select(F.col("root_a").alias("a"), F.col("root_b").alias("b")))
        tops = joined.select(F.col("node").alias("root"), F.col("root").alias("top"))
        roots = roots.join(tops, "root", "left").select("node", F.coalesce("top", "root").alias("root")).checkpoint()
        buckets, compared, hubs = at.drop("root"), hubs, hubs * 32
    own = (
        signed.where("doc_id IS NOT NULL AND set_key IS NOT NULL")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("member"))
        .join(roots.withColumnRenamed("node", "member"), "member", "left")
        .select("set_key", F.coalesce("root", "member").alias("member"))
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("member", "doc_id"))
    return signed.join(own, "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )
