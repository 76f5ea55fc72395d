"""Highest inner products, vector codes and importance resampling against brute force."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from citydesk.llm import inner_products, resampling, vector_codes

ODD = [(800, None), (801, []), (803, [None] + [1.0] * 7), (804, [float("nan")] + [1.0] * 7), (805, [float("inf")] * 8), (None, [1.0] * 8)]


def table(spark, rows, parts=3):
    return spark.createDataFrame(rows, "id long, vector array<float>").repartition(parts)


def whole(vector, scale):
    return [math.floor(np.float32(x).astype(float) * scale) for x in vector]


def test_bitmap_sums():
    rng = np.random.default_rng(5)
    for rows in (1, 64, 65, 1000):
        values = rng.integers(-90, 90, (rows, 12))
        slices = inner_products.BitSlices(*inner_products.BitSlices.pack(np.arange(rows) * 3, values))
        assert (slices.values(np.arange(rows)) == values).all()
        for query in (*rng.integers(-40, 40, (20, 12)), np.zeros(12, int), np.full(12, -1)):
            scores = values @ query
            want = sorted((-s, 3 * i) for i, s in enumerate(scores.tolist()) if i != 0)[:7]
            ids, found = slices.best(0, query, 7)
            assert [(-s, i) for i, s in zip(ids.tolist(), found.tolist())] == want


def test_highest_products(spark):
    rng = np.random.default_rng(3)
    vectors = {i: rng.normal(size=8).astype(np.float32).tolist() for i in range(700)}
    vectors |= {i: vectors[0] for i in range(700, 760)}  # one very common vector
    vectors |= {900: [0.0] * 8, 901: [3e4] * 8, 910: [1.0, 2.0], 920: [1.0, 2.5]}
    rows = table(spark, [*vectors.items(), *ODD, (5, vectors[5]), (5, vectors[5])])
    found = inner_products.highest_products(rows, rows.where("id % 10 = 0"), k=6, part_rows=200, query_rows=16).collect()
    got = defaultdict(list)
    for r in sorted(found, key=lambda r: (r["query_id"], r["rank"])):
        got[r["query_id"]].append((r["rank"], r["vec_id"], r["score"]))
    scaled = {i: np.array(whole(v, 64)) for i, v in vectors.items()}
    for query in (i for i in vectors if i % 10 == 0):
        others = [(-int(v @ scaled[query]), i) for i, v in scaled.items() if i != query and len(v) == len(scaled[query])]
        assert got.pop(query) == [(n, i, -s) for n, (s, i) in enumerate(sorted(others)[:6], 1)]
    assert not got
    assert inner_products.highest_products(rows.limit(0), rows.limit(0)).count() == 0


def lloyd(vectors: dict[int, list[int]], parts: int, entries: int, rounds: int):
    """Codebooks by the textbook, one part after another."""
    width = len(next(iter(vectors.values()))) // parts
    books = []
    for p in range(parts):
        members = [vectors[i][p * width : (p + 1) * width] for i in sorted(vectors)]
        book = members[:entries]
        for _ in range(rounds):
            groups = defaultdict(list)
            for m in members:
                groups[min(range(len(book)), key=lambda e: sum((a - b) ** 2 for a, b in zip(m, book[e])))].append(m)
            book = [[sum(c) // len(groups[e]) for c in zip(*groups[e])] if groups[e] else b for e, b in enumerate(book)]
        books.append(book)
    return books


@pytest.mark.parametrize("rounds", [0, 1, 7])
def test_codebooks(spark, rounds):
    rng = np.random.default_rng(4)
    vectors = {i: rng.normal(size=8).astype(np.float32).tolist() for i in range(300)}
    vectors |= {i: vectors[7] for i in range(300, 500)}  # one very common vector
    rows = table(spark, [*vectors.items(), *ODD, (900, [1.0, 2.0])])
    books = vector_codes.learn_codebooks(rows, parts=4, entries=5, rounds=rounds, scale=100)
    assert books.tolist() == lloyd({i: whole(v, 100) for i, v in vectors.items()}, 4, 5, rounds)


def test_codes(spark):
    rows = table(spark, [(1, [0.0, 0.0, 5.0, 5.0]), (2, [1.0, 1.0, 5.0, 5.0]), (3, [0.75, 0.75, 9.0, 5.0]), *ODD])
    books = np.array([[[0, 0], [10, 10]], [[50, 50], [50, 50]]])
    coded = rows.select("id", vector_codes.vector_encoder(books, scale=10)("vector").alias("c")).collect()
    got = {r["id"]: (bytes(r["c"]["codes"]), r["c"]["error"]) for r in coded if r["c"]}
    assert got == {1: (b"\0\0", 0), 2: (b"\1\0", 0), 3: (b"\1\0", 18 + 1600)}
    few = vector_codes.learn_codebooks(rows.where("id < 3"), parts=2)
    assert few.shape == (2, 2, 2)
    none = vector_codes.learn_codebooks(rows.limit(0))
    assert rows.select(vector_codes.vector_encoder(none)("vector").alias("c")).where("c IS NOT NULL").count() == 0


def test_ngram_table(monkeypatch):
    grams = [b"a", b"b", b"a", b"c d", b"b", b"a", "é".encode()] * 50 + [b"%d" % i for i in range(500)]
    for key in (resampling.xxh64_intdigest, lambda gram: len(gram)):  # also when most keys clash
        monkeypatch.setattr(resampling, "xxh64_intdigest", key)
        found = resampling.NgramTable(grams, 97)
        assert {(g, s) for g, s in zip(grams, found.slot.tolist())} == dict(zip(grams, found.slot.tolist())).items()
        assert len(set(found.slot.tolist())) == len(set(grams))
        assert [found.count[s] for s in found.slot] == [Counter(grams)[g] for g in grams]
        assert [found.bucket[s] for s in found.slot] == [zlib.crc32(g) % 97 for g in grams]


@pytest.mark.parametrize("longest", [1, 2])
def test_resampling(spark, longest):
    rng = np.random.default_rng(6)
    words = ["Alpha", "beta", "Éa", "x1", "漢字", "É", "the", "B"]
    docs = {i: " ".join(rng.choice(words, rng.integers(0, 40))) + "!" for i in range(400)}
    docs |= {1000: None, 1001: "", 1002: "long-text " * 30_000, 1003: docs[3], 1004: "?!"}
    target = ["alpha alpha beta", "x1, alpha", None]
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")

    def features(text):
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        return len(w), [zlib.crc32(" ".join(w[i : i + n]).encode()) % 50 for n in range(1, longest + 1) for i in range(len(w) - n + 1)]

    s, t = Counter(), Counter()
    for text in docs.values():
        s.update(features(text)[1])
    for text in target:
        t.update(features(text)[1])
    size, target_size = sum(s.values()), sum(t.values())
    gain = [math.floor(1000 * math.log((t[b] + 1) * (size + 50) / ((s[b] + 1) * (target_size + 50)))) for b in range(50)]
    want = {}
    for i, text in docs.items():
        n, found = features(text)
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        want[i] = [n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    enough = sorted((-w[3], i) for i, w in want.items() if w[0] >= 20)
    for rank, (_, i) in enumerate(enough[: len(enough) * 10 // 100], 1):
        want[i][4] = rank
    rows = spark.createDataFrame([(i, x, "made up") for i, x in docs.items()], "doc_id long, text string, score string").repartition(3)
    texts = spark.createDataFrame([(x,) for x in target], "text string")
    got = resampling.resample(rows, texts, longest=longest, buckets=50).collect()
    assert {r["doc_id"]: list(r)[1:] for r in got} == want
    assert resampling.resample(rows.limit(0), texts.limit(0)).count() == 0
