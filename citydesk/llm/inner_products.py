"""Exact search for the highest inner products, on a bit-sliced index.

Components are scaled to integers.  The index keeps them as bitmaps over the rows of a block, one
for each bit of each component.  A query adds up the bitmaps of its weighted components with
bitwise adders, so that one operation works on 64 rows, and reads the best rows off the sum from
its highest bit down.  The lowest bits are left out of the sum; the rows that they could still
bring among the best are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from citydesk.llm.vector_codes import usable

#: Rows of a block: its bitmaps stay in a processor's cache.
BLOCK = 1 << 14
#: Scaled components are cut off here, so that inner products fit into 64 bits.
LIMIT = 1 << 26
FOUND = "query_id long, vec_id long, score long"


def whole_numbers(vectors: list, scale: int) -> np.ndarray:
    """Components times ``scale``, rounded down."""
    return np.floor(np.stack(vectors).astype(np.float64) * scale).clip(-LIMIT, LIMIT).astype(np.int64)


def count(bitmap: np.ndarray) -> int:
    return int(np.bitwise_count(bitmap).sum())


def rows_of(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def add(levels: list[list[np.ndarray]]) -> list[np.ndarray]:
    """The sum of bitmaps given by their power of two, as bitmaps from the lowest bit up."""
    total = []
    while len(total) < len(levels):
        given = levels[len(total)]
        maps, carries = np.concatenate(given) if given else np.zeros((0, 0), np.uint64), []
        while len(maps) > 1:
            if len(maps) == 2:
                carries.append(maps[:1] & maps[1:])
                maps = maps[:1] ^ maps[1:]
                break
            n = len(maps) // 3
            a, b, c = maps[:n], maps[n : 2 * n], maps[2 * n : 3 * n]
            half = a ^ b
            carries.append((a & b) | (half & c))
            maps = np.concatenate([half ^ c, maps[3 * n :]])
        total.append(maps[0] if len(maps) else None)
        if carries:
            if len(levels) == len(total):
                levels.append([])
            levels[len(total)].extend(carries)
    return total


def kth_largest(total: list[np.ndarray], rows: np.ndarray, k: int) -> int:
    """The ``k``-th largest sum among ``rows``, of which there are ``k`` or more."""
    value, above = 0, 0
    for bit in reversed(range(len(total))):
        value *= 2
        if total[bit] is None:
            continue
        ones = rows & total[bit]
        n = count(ones)
        if above + n >= k:
            rows, value = ones, value + 1
        else:
            rows, above = rows & ~total[bit], above + n
    return value


def at_least(total: list[np.ndarray], rows: np.ndarray, limit: int) -> np.ndarray:
    """Those of ``rows`` whose sum is ``limit`` or more."""
    if limit <= 0:
        return rows
    more = np.zeros_like(rows)
    for bit in reversed(range(len(total))):
        ones = rows & total[bit] if total[bit] is not None else np.zeros_like(rows)
        if limit >> bit & 1:
            rows = ones
        else:
            more, rows = more | ones, rows & ~ones
    return more | rows


class BitSlices:
    """The integer vectors of a block as bitmaps.

    Component ``d`` of a row is ``low[d]`` plus the number that its bits in the ``widths[d]``
    bitmaps of ``d`` make, lowest first.
    """

    def __init__(self, ids: bytes, low: bytes, widths: bytes, maps: bytes):
        self.ids, self.low = np.frombuffer(ids, np.int64), np.frombuffer(low, np.int64)
        widths = np.frombuffer(widths, np.uint8).astype(np.int64)
        self.starts = np.cumsum(widths) - widths
        self.component = np.repeat(np.arange(len(widths)), widths)
        self.bit = np.arange(widths.sum()) - self.starts[self.component]
        self.maps = np.frombuffer(maps, np.uint64).reshape(len(self.component), -1)
        self.all = np.packbits(np.arange(self.maps.shape[1] * 64) < len(self.ids), bitorder="little").view(np.uint64)

    @staticmethod
    def pack(ids: np.ndarray, values: np.ndarray) -> tuple[bytes, bytes, bytes, bytes]:
        low = values.min(axis=0)
        above = values - low
        widths = [max(1, int(m).bit_length()) for m in above.max(axis=0)]
        bits = np.zeros((sum(widths), -(-len(ids) // 64) * 64), np.uint8)
        bits[:, : len(ids)] = np.concatenate([(above[:, d] >> np.arange(w)[:, None]) & 1 for d, w in enumerate(widths)])
        return ids.tobytes(), low.tobytes(), bytes(widths), np.packbits(bits, axis=1, bitorder="little").tobytes()

    def values(self, rows: np.ndarray) -> np.ndarray:
        """The vectors of some rows."""
        bits = (self.maps[:, rows >> 6] >> (rows & 63).astype(np.uint64)).astype(np.int64) & 1
        return np.add.reduceat(bits << self.bit[:, None], self.starts, axis=0).T + self.low

    def best(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` rows with the highest inner product, best first, ties to
        the smaller id; the query's own id is none of them."""
        rows = self.all.copy()
        for own in np.flatnonzero(self.ids == query_id).tolist():
            rows[own >> 6] &= ~(np.uint64(1) << np.uint64(own & 63))
        if count(rows) > k:
            # A negative weight counts the zeros instead of the ones, which shifts all sums alike.
            weight = np.abs(query)[self.component]
            which, power = np.nonzero(weight[:, None] >> np.arange(int(weight.max(initial=0)).bit_length()) & 1)
            level = self.bit[which] + power
            of_level = np.bincount(level, minlength=1)
            size = (of_level << np.arange(len(of_level))).cumsum()
            first = int(np.searchsorted(size, size[-1] // 128, side="right"))  # levels below add little
            slack = int(size[first - 1]) if first else 0
            flip = np.where(query[self.component] < 0, ~np.uint64(0), np.uint64(0))
            levels = []
            for at in range(first, len(of_level)):
                chosen = which[level == at]
                levels.append([self.maps[chosen] ^ flip[chosen, None]] if len(chosen) else [])
            total = add(levels)
            rows = at_least(total, rows, kth_largest(total, rows, k) - (slack >> first) - 1)
        left = rows_of(rows)
        scores, ids = self.values(left) @ query, self.ids[left]
        order = np.lexsort((ids, -scores))[:k]
        return ids[order], scores[order]


def highest_products(
    vectors: DataFrame, queries: DataFrame, k: int = 20, scale: int = 64, part_rows: int = 1 << 18, query_rows: int = 1 << 14
) -> DataFrame:
    """For each query the ``k`` vectors with the highest inner product, exactly.

    Both tables have ``id`` and ``vector``.  Each component x counts as floor(scale * x), cut off
    at 2^26.  Returns query_id, rank from 1, vec_id and score; ties go to the smaller vec_id, and
    a query with fewer candidates gets them all.  A query's own id is no candidate; vectors of
    other lengths aren't either.  Vectors that are null or empty or hold null or non-finite
    components, and rows without id, take no part; of rows with one id, the smallest vector counts.

    Candidates are indexed in blocks, which are dealt into parts of about ``part_rows`` rows;
    each group of up to ``query_rows`` queries meets each part in a task of its own.
    """
    session = vectors.sparkSession

    def clean(table: DataFrame) -> DataFrame:
        kept = table.where(usable("vector") & F.col("id").isNotNull())
        return kept.groupBy(F.col("id").cast("long").alias("id")).agg(F.min(F.col("vector").cast("array<double>")).alias("vector"))

    asked = queries.where(usable("vector")).count()
    parts = max(1, round(vectors.where(usable("vector")).count() / part_rows))
    cores = session.sparkContext.defaultParallelism
    groups = max(1, -(-asked // query_rows), min(2 * cores // parts, asked // 64))

    def index(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[int, list[pd.DataFrame]] = {}

        def block(dim: int) -> pd.DataFrame:
            rows = pd.concat(held.pop(dim))
            fields = BitSlices.pack(rows["id"].to_numpy(np.int64), whole_numbers(rows["vector"].tolist(), scale))
            return pd.DataFrame([(dim, int(rows["id"].iloc[0]), *fields)], columns=["dim", "first_id", "ids", "low", "widths", "maps"])

        for frame in frames:
            for dim, rows in frame.groupby(frame["vector"].map(len)):
                for at in range(0, len(rows), BLOCK):
                    held.setdefault(dim, []).append(rows.iloc[at : at + BLOCK])
                    if sum(map(len, held[dim])) >= BLOCK:
                        yield block(dim)
        for dim in list(held):
            yield block(dim)

    def search(key: tuple, asked: pd.DataFrame, blocks: pd.DataFrame) -> pd.DataFrame:
        found = [(np.zeros(0, np.int64),) * 3]
        if len(asked) and len(blocks):
            whole = whole_numbers(asked["vector"].tolist(), scale)
            for block in blocks.itertuples():
                slices = BitSlices(block.ids, block.low, block.widths, block.maps)
                for query_id, query in zip(asked["id"].tolist(), whole):
                    ids, scores = slices.best(query_id, query, k)
                    found.append((np.full(len(ids), query_id), ids, scores))
        table = pd.DataFrame({name: np.concatenate(x) for name, x in zip(["query_id", "vec_id", "score"], zip(*found))})
        return table.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True]).groupby("query_id").head(k)

    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    deal = lambda column, n: F.pmod(F.xxhash64(column), F.lit(n)).cast("int")
    asked = clean(queries).select(F.size("vector").alias("dim"), deal("id", groups).alias("queries"), "id", "vector").withColumn("part", each(parts))
    blocks = clean(vectors).mapInPandas(index, "dim int, first_id long, ids binary, low binary, widths binary, maps binary")
    blocks = blocks.withColumn("part", deal("first_id", parts)).withColumn("queries", each(groups))
    keys = ["dim", "queries", "part"]
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (
        asked.groupBy(*keys)
        .cogroup(blocks.groupBy(*keys))
        .applyInPandas(search, FOUND)
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
