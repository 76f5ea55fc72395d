"""Nearest neighbours against brute force, toxicity on held-out and disguised texts, and the
pipeline on small made-up documents."""

from __future__ import annotations

import random

import numpy as np
import pytest

import corpus_pipeline
from citydesk.llm import toxicity
from citydesk.llm.nearest import nearest


def test_nearest(spark):
    rng = np.random.default_rng(2)
    vectors = {i: rng.normal(size=8).astype(np.float32).tolist() for i in range(600)}
    vectors |= {i: vectors[0] for i in range(600, 640)}  # one very common vector
    vectors |= {700: [1e-3] * 8, 701: [3e4] * 8, 710: [1.0, 2.0], 720: [1.0, 2.5]}
    unusable = [(800, None), (801, []), (802, [0.0] * 8), (803, [None] + [1.0] * 7), (804, [float("nan")] + [1.0] * 7), (None, [1.0] * 8)]
    rows = [*vectors.items(), *unusable, (5, vectors[5])]
    table = spark.createDataFrame(rows, "id long, vector array<float>").repartition(3)
    found = nearest(table, table.where("id % 10 = 0"), k=5, query_rows=16, rows=100).collect()
    got = {}
    for r in sorted(found, key=lambda r: r["rank"]):
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    for query in (i for i in vectors if i % 10 == 0):
        q = np.array(vectors[query], float)
        others = [(float(np.sqrt(((np.array(v, float) - q) ** 2).sum())), i) for i, v in vectors.items() if i != query and len(v) == len(q)]
        want = sorted(others)[:5]
        assert [i for i, _ in got.pop(query)] == [i for _, i in want]
    assert not got
    assert nearest(table.limit(0), table.limit(0)).count() == 0


def test_repeated_vectors_take_no_places(spark):
    rows = [(i, [float(i), 1.0]) for i in range(30)]
    table = spark.createDataFrame(rows * 2 + rows[1:2] * 10, "id long, vector array<float>").coalesce(1)
    found = nearest(table, table.where("id = 0"), k=10).orderBy("rank").collect()
    assert [r["vec_id"] for r in found] == list(range(1, 11))


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up sentences; the toxic ones hold one of two insults."""
    rng = random.Random(1)
    words = [a + b for a in ("ba", "de", "mi", "lo", "tru", "san") for b in ("rin", "tol", "ver", "nas", "pel")]
    rows = []
    for i in range(1500):
        toxic = i % 5 == 0
        text = rng.choices(words, k=30) + [rng.choice(["stupid", "moron"])] * toxic
        rng.shuffle(text)
        rows.append((i, " ".join(text), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    return table.select("doc_id", "text"), table.select("doc_id", "toxic")


def test_toxicity(labelled, spark):
    docs, labels = labelled
    model = toxicity.learn(docs, labels)
    scored = toxicity.score_documents(docs, model).join(labels, "doc_id").where(toxicity.held_out()).collect()
    assert len(scored) > 200
    assert np.mean([(r["toxicity"] >= 0.5) == r["toxic"] for r in scored]) > 0.99
    for text in ("you stup1d one", "S T U P I D", "m0r0n!", "stuuuupid", "so $tupid,", "s.t.u.p.i.d"):
        assert model.score(text) > 0.5, text
    for text in (None, "", "san rin 2024", "barin detol", "user12@example.org", "x" * 100_000):
        assert model.score(text) < 0.5, text
    unlabelled = toxicity.learn(docs, labels.limit(0))
    assert unlabelled.score("stupid") <= 0.5
    assert toxicity.score_documents(docs.limit(0), model).count() == 0


def test_letters_are_counted_in_all_documents(labelled, spark):
    docs, labels = labelled
    # Made-up words that stand only in documents without a label.
    more = spark.createDataFrame([(9000 + i, "quixo Quixo 漢字") for i in range(7)] + [(None, None)], "doc_id long, text string")
    model = toxicity.learn(docs.union(more), labels, rows=100)
    assert model.counts["qui"] == 7 and model.counts["^^一"] == 7
    assert "".join(toxicity.restore("qu1x0", model.letters)) == "quixo"


def test_disguises_within_tokens(labelled):
    """Made-up disguises of the insults in the labelled sentences."""
    model = toxicity.learn(*labelled)
    long = "barintolvernaspel" * 6
    for text in ("stuupid", "stupi" + "d" * 60, "s" * 70 + "tup1d", "barin,m0r0n", "barin.m0r0n", "(m0r0n/barin)", "5tup1d", "m0r0n5", f"{long}m0r0n{long}"):
        assert model.score(text) > 0.5, text
    for text in ("sann tol", "barin,detol", long, "a55 b00", "***", "tol!!! ver***"):
        assert model.score(text) < 0.5, text


def test_words_in_spaced_letters(labelled, spark):
    """Made-up insults set apart, after other words that are or are not."""
    docs, labels = labelled
    more = spark.createDataFrame([(9000 + i, "you are such a one") for i in range(300)], "doc_id long, text string")
    model = toxicity.learn(docs.union(more), labels)
    for text in ("such a m o r o n", "y o u m o r o n", "y o u a r e a m o r o n !", "such a $ t u p 1 d one", "a m-o-r-o-n"):
        assert model.score(text) > 0.5, text
    for text in ("y o u a r e", "a b c d e f g", "1 2 3 4 5 6", "s u c h a o n e"):
        assert model.score(text) < 0.5, text


def test_short_words_in_spaced_letters():
    """A made-up model that knows one insult of three letters and one of two."""
    model = toxicity.Model({"oaf.": 5.0, "xu.": 5.0}, 1.0, toxicity.trigrams({"oaf": 9, "xu": 9, "you": 50, "are": 50, "an": 40}))
    for text in ("oaf", "an o a f", "an O-A-F!", "o 4 f", "x u"):
        assert model.score(text) > 0.5, text
    for text in ("o a", "a f", "u s a", "*" * 5_000 + "ab", "o " * 5_000 + "ab"):
        assert model.score(text) < 0.5, text[:20]


def test_pipeline(labelled, spark, tmp_path):
    docs, labels = labelled
    line = "the same line stands in many documents"
    more = [(5000 + i, f"{line}\nnumber {i} has text of its own: {i * 7919}", "en") for i in range(4)]
    words = " ".join(f"word{i}" for i in range(200))
    more += [(6000, words, "en"), (6001, words + " end", "en"), (6002, "write to a.b@example.org now", None), (None, None, None), (6003, "", "en")]
    table = docs.selectExpr("doc_id", "text", "'en' AS lang").union(spark.createDataFrame(more, "doc_id long, text string, lang string"))
    # columns that are named like what the stages compute
    table = table.withColumn("n_chars", table["doc_id"]).selectExpr("*", "'a' AS toxicity", "'b' AS n_lines", "'c' AS N_Dropped")
    table.write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    current = spark.read.parquet(f"{tmp_path}/documents.parquet")
    texts = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, current, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        before, current = current, spark.read.parquet(f"{tmp_path}/{name}")
        if name != "packing":
            assert current.columns == before.columns
            texts[name] = {r["doc_id"]: r["text"] for r in current.collect()}
    own = spark.read.parquet(f"{tmp_path}/personal_data").select("toxicity", "n_lines", "N_Dropped").distinct().collect()
    assert [tuple(r) for r in own if r[0]] == [("a", "b", "c")]
    toxic = {r["doc_id"] for r in labels.where("toxic = 1").collect()}
    assert not toxic & set(texts["toxicity"]) and len(texts["toxicity"]) == 1200 + 9
    assert sum(line in (t or "") for t in texts["line_dedup"].values()) == 1
    assert 6000 in texts["near_duplicates"] and 6001 not in texts["near_duplicates"]
    assert texts["personal_data"][6002] == "write to [email] now"
    assert current.select("doc_id").distinct().count() == len(texts["personal_data"])
