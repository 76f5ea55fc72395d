"""Removing lines that many documents share, reversibly.

The state is a table of references, one row per document and line key, and its counts per key.
Keys are dealt to shards; each shard has a cuckoo filter of the keys that are common enough to be
dropped.  A filter tells nearly all other lines apart at two bytes a key, so only what passes it
is looked up in the exact counts.  Filters take insertions and deletions, so documents can come
and go without a rebuild.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from citydesk.llm.text import free_name
from citydesk.session import work_root

SPACE = " \t\n\v\f\r"
_LOWER = {c: c + 32 for c in range(65, 91)}


class CuckooFilter:
    """A set of 64-bit keys with 16-bit fingerprints in buckets of four, which can forget keys.

    It never misses a key it holds, and takes about one in 8,000 others for its own.  Keys that
    find no place are kept apart in full.
    """

    SLOTS, KICKS = 4, 200

    def __init__(self, capacity: int):
        self.mask = (1 << max(1, int(np.ceil(np.log2(max(capacity, 1) / self.SLOTS / 0.85 + 1))))) - 1
        self.table = np.zeros((self.mask + 1, self.SLOTS), np.uint16)
        self.apart: list[int] = []

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys = keys.astype(np.int64).view(np.uint64)
        print_ = (keys >> np.uint64(48)) % np.uint64(65_535) + np.uint64(1)
        first = keys & np.uint64(self.mask)
        return print_, first, self._other(first, print_)

    def _other(self, place, print_):
        return place ^ (print_ * np.uint64(0x5BD1E995) & np.uint64(self.mask))

    def insert(self, keys: np.ndarray) -> None:
        """Adds keys; a key added twice has to be deleted twice."""
        for key, print_, first, second in zip(keys.tolist(), *self._places(keys)):
            at, carried = first, print_
            for turn in range(self.KICKS):
                bucket = self.table[at]
                if len(free := np.flatnonzero(bucket == 0)):
                    bucket[free[0]] = carried
                    break
                if turn == 0 and len(free := np.flatnonzero(self.table[second] == 0)):
                    self.table[second][free[0]] = carried
                    break
                slot = turn % self.SLOTS
                carried, bucket[slot] = np.uint64(bucket[slot]), carried
                at = self._other(at, carried)
            else:  # full: undo nothing, remember the last one carried by place and fingerprint
                self.apart.append((int(at) << 16) | int(carried))

    def delete(self, keys: np.ndarray) -> None:
        """Removes keys that were added before."""
        for print_, *places in zip(*self._places(keys)):
            for at in places:
                if len(held := np.flatnonzero(self.table[at] == print_)):
                    self.table[at][held[0]] = 0
                    break
            else:
                for at in places:
                    if (entry := (int(at) << 16) | int(print_)) in self.apart:
                        self.apart.remove(entry)
                        break

    def contains(self, keys: np.ndarray) -> np.ndarray:
        print_, first, second = self._places(keys)
        found = ((self.table[first] == print_[:, None]) | (self.table[second] == print_[:, None])).any(axis=1)
        if self.apart:
            apart = np.array(self.apart, np.uint64)
            found |= np.isin((first << np.uint64(16)) | print_, apart) | np.isin((second << np.uint64(16)) | print_, apart)
        return found


def line_key(line: str) -> str:
    """The line without ASCII white space at its ends, A-Z lower-cased."""
    return line.strip(SPACE).translate(_LOWER)


def _digest(key: str) -> bytes:
    return hashlib.blake2b(key.encode("utf-8", "replace"), digest_size=16).digest()


def line_references(docs: DataFrame, min_length: int = 20) -> DataFrame:
    """One row per document and distinct line key of at least ``min_length`` code points:
    doc_id, and the key's 128-bit digest as ``key`` and ``check``."""

    def references(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, digests = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                keys = {k for line in (text.as_py() or "").split("\n") if len(k := line_key(line)) >= min_length}
                digests.extend(map(_digest, keys))
                ids.extend([doc_id] * len(keys))
            pairs = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["doc_id", "key", "check"]
            )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(references, "doc_id long, key long, check long")


def add_documents(references: DataFrame, docs: DataFrame) -> DataFrame:
    """The references after ``docs``, which were not in them, have come."""
    return references.unionByName(line_references(docs))


def remove_documents(references: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """The references after the documents in ``doc_ids`` have gone; lines dropped on their
    account come back at the next ``dropped_lines``."""
    return references.join(doc_ids.select("doc_id").distinct(), "doc_id", "left_anti")


def dropped_lines(references: DataFrame, min_docs: int = 3, shard_keys: int = 200_000, deal: int = 16, task_rows: int = 200_000) -> DataFrame:
    """doc_id, key and check of the lines to drop: those whose key is in at least ``min_docs``
    documents, except in the one with the largest doc_id.

    A shard's references are dealt to at least ``deal`` parts of about ``task_rows``, each with
    the shard's filter, so a line that very many documents hold doesn't meet in one task.
    """
    counts = (
        references.groupBy("key", "check")
        .agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper"))
        .where(F.col("n_docs") >= min_docs)
        .checkpoint()
    )
    shards = counts.count() // shard_keys + 1
    deal = max(deal, references.count() // (shards * task_rows) + 1)

    def build(keys: pd.DataFrame) -> pd.DataFrame:
        cuckoo = CuckooFilter(len(keys))
        cuckoo.insert(keys["key"].to_numpy())
        return pd.DataFrame({"shard": keys["shard"].iloc[:1], "filter": [cuckoo.table.tobytes()], "apart": [cuckoo.apart]})

    shard = F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int").alias("shard")
    filters = counts.select("key", shard).groupBy("shard").applyInPandas(build, "shard int, filter binary, apart array<long>")
    filters = filters.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(deal - 1))))

    def probe(held: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
        if held.empty or filters.empty:
            return held.iloc[:0][["doc_id", "key", "check"]]
        cuckoo = CuckooFilter(0)
        cuckoo.table = np.frombuffer(filters["filter"].iloc[0], np.uint16).reshape(-1, CuckooFilter.SLOTS)
        cuckoo.mask, cuckoo.apart = len(cuckoo.table) - 1, list(filters["apart"].iloc[0])
        return held.loc[cuckoo.contains(held["key"].to_numpy()), ["doc_id", "key", "check"]]

    dealt = references.where("doc_id IS NOT NULL").select(
        "doc_id", "key", "check", shard, F.pmod(F.xxhash64("doc_id", "check"), F.lit(deal)).cast("int").alias("part")
    )
    passed = (
        dealt.groupBy("shard", "part")
        .cogroup(filters.groupBy("shard", "part"))
        .applyInPandas(probe, "doc_id long, key long, check long")
    )
    return passed.join(counts, ["key", "check"]).where("doc_id <> keeper").select("doc_id", "key", "check")


def drop_lines(docs: DataFrame, dropped: DataFrame, digests: bool = False) -> DataFrame:
    """``docs`` without the lines in ``dropped``; other lines stay, joined by a line feed.

    Returns the columns of ``docs`` with the text that is left, n_lines (before dropping) and
    n_dropped; a column of ``docs`` that has one of these names stays in place of the count.
    With ``digests``, returns doc_id, both counts and kept_sha256 only.
    """
    lists = dropped.groupBy("doc_id").agg(F.collect_list(F.struct("key", "check")).alias("__dropped"))
    joined = docs.join(lists, "doc_id", "left").select(*docs.columns, "__dropped")

    names = docs.columns
    counts = [c for c in ("n_lines", "n_dropped") if free_name(docs, c) == c]

    def shorten(text: str | None, keys: list | None) -> tuple[int, int, str | None]:
        lines = (text or "").split("\n")
        if not keys:
            return len(lines), 0, text
        gone = {np.array([k["key"], k["check"]], np.int64).tobytes() for k in keys}
        left = [line for line in lines if _digest(line_key(line)) not in gone]
        return len(lines), len(lines) - len(left), "\n".join(left)

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, keys in zip(batch.column("text"), batch.column("__dropped")):
                n, gone, kept = shorten(text.as_py(), keys.as_py())
                rows.append((n, gone, hashlib.sha256((kept or "").encode("utf-8", "replace")).hexdigest() if digests else kept))
            made = list(zip(*rows)) or [[]] * 3
            new = {"n_lines": pa.array(made[0], pa.int64()), "n_dropped": pa.array(made[1], pa.int64())}
            if digests:
                columns = {"doc_id": batch.column("doc_id"), **new, "kept_sha256": pa.array(made[2], pa.string())}
            else:
                columns = {c: batch.column(c) for c in names} | {"text": pa.array(made[2], pa.string())} | {c: new[c] for c in counts}
            yield pa.RecordBatch.from_pydict(columns)

    if digests:
        joined = joined.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "__dropped")
        return joined.mapInArrow(rewrite, "doc_id long, n_lines long, n_dropped long, kept_sha256 string")
    return joined.mapInArrow(rewrite, StructType([*docs.schema, *(StructField(c, LongType()) for c in counts)]))


def dedup_lines(docs: DataFrame, digests: bool = False) -> DataFrame:
    """Drops lines of at least 20 code points that 3 or more documents hold, except in the
    document with the largest doc_id; see ``drop_lines`` for the columns.

    A line's key ignores white space at its ends and the case of A-Z.  A null or empty text is
    one empty line.  A repeated row counts as a document of its own, and loses or keeps the same
    lines as the other; rows without doc_id keep all lines.
    """
    work_root(docs.sparkSession)
    references = line_references(docs).checkpoint()
    return drop_lines(docs, dropped_lines(references), digests)
