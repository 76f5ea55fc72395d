"""Text operators against plain statements of their rules, on small made-up documents."""

from __future__ import annotations

import hashlib
import random
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from citydesk.llm import bpe, exact_dedup, license_scan, line_dedup, minhash, packing, pii, token_files
from citydesk.llm.tokens import TextEncoder, tokenizer_text

LOWER = {c: c + 32 for c in range(65, 91)}
SCHEMA = "doc_id long, text string, kept string, row string, lang string"

WORDS = "the of and license MIT mit Apache apache General Public naïve Straße œuvre don't we'll 12 3.5 x² 漢字 é a".split()
#: Made-up identifiers, right and wrong ones.
MARKS = ["a.b@mail.example.com", "x@y", "@", "1.2.3.4", "1.2.3.4.5.6.7.8", "300.1.1.1", "001.02.3.255", "4111 1111 1111 1111", "4111111111111112", "5500-0000-0000-0004", "+1 (375) 555-1234", "+12", "+1 (", "a@b.c.d@e.f", "1 2 3 4 5 6 7 8 9 0 1 2 3", "99999999999999999999.1.1.1"]


def texts() -> list[str | None]:
    """Odd texts first, then random ones with repeats, near copies and shared lines."""
    rng = random.Random(7)
    odd = [None, "", " ", "\n", "\n\n", "a  b   c \n d", "<|endoftext|> a<|startoftext|>b", "\t tab\rline\x0bx\x1cy\x85z", "é" * 30, "MIT License", "\0 nul 1.2.3.4 \0", "á İ Σίσυφος ΣΑΣ", "x" * 3000, "mit " * 2000 + "license", "😀 emoji 1.2.3.4 a@b.c"]
    lines = [" ".join(rng.choices(WORDS + MARKS, k=rng.randint(3, 12))) for _ in range(12)]
    made = []
    for _ in range(90):
        words = rng.choices(WORDS, k=rng.randint(1, 60)) + rng.choices(MARKS, k=rng.randint(0, 4))
        rng.shuffle(words)
        made.append("\n".join([" ".join(words), *rng.sample(lines, rng.randint(0, 2))]))
    base = [f"w{rng.randint(0, 500)}" for _ in range(150)]
    near = []
    for _ in range(30):
        copy = list(base)
        for _ in range(rng.randint(0, 4)):
            copy[rng.randrange(150)] = f"z{rng.randint(0, 500)}"
        near.append(" ".join(copy))
    return odd + made + near + rng.sample(made, 20) + [m.upper() for m in made[:10]]


ROWS = [(i * 3, t) for i, t in enumerate(texts())]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", "y", None) for i, t in ROWS]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(frame) -> dict:
    return {r["doc_id"]: r for r in frame.collect()}


def base_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    digits = lambda m: re.sub("[^0-9]", "", m)

    def luhn(m: str) -> bool:
        d = [int(c) for c in reversed(digits(m))]
        return 13 <= len(d) <= 19 and (sum(d[::2]) + sum(sum(divmod(2 * x, 10)) for x in d[1::2])) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", luhn),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    return {k: [m.span() for m in re.finditer(p, text) if ok(m[0])] for k, (p, ok) in rules.items()}


def test_personal_data(docs, empty):
    found = by_id(pii.identifier_report(docs))
    assert len(found) == len(ROWS)
    for i, text in ROWS:
        spans = base_spans(text or "")
        written = ",".join(f"{k}:{a}:{b}" for k, places in spans.items() for a, b in places)
        assert [found[i][f"n_{k}"] for k in spans] == [len(p) for p in spans.values()], text
        assert found[i]["base_sha256"] == hashlib.sha256(written.encode()).hexdigest(), text
        assert found[i]["spans"].startswith(written)
    assert pii.identifier_report(empty).count() == 0


def test_identifiers_found_by_the_word_before(spark):
    """Made-up account numbers follow a word that otherwise introduces addresses."""
    rows = [(i, f"we saw it there. contact user{i}@example.org today") for i in range(20)]
    rows += [(100, "so contact QX-77812, please"), (101, "there 42 saw it"), (101, "there 42 saw it"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = [(r["doc_id"], r["spans"]) for r in pii.identifier_report(docs).where("doc_id >= 100 OR doc_id IS NULL").collect()]
    assert sorted(found, key=str) == [(100, "id:11:19"), (101, ""), (101, ""), (None, "")]
    clean = {r["doc_id"]: r["text"] for r in pii.redact(docs).collect()}
    assert clean[100] == "so contact [id], please" and clean[3] == "we saw it there. contact [email] today"
    assert clean[None] is None and clean[101] == "there 42 saw it"


def test_identifiers_found_by_phrases(spark):
    """Made-up texts: the cue ends in a common word, and finds give a further cue."""
    rows = [(i, f"the cat is at home {i % 3}, or reach me at user{i}@example.org") for i in range(50)]
    rows += [(100, "so reach me at QX-77812"), (101, "look at 77, at 78, at 79 and at 80")]
    rows += [(200 + i, f"reach me at QX-{i}. my badge number: QX-{i}") for i in range(9)] + [(300, "my badge number: ZZ-1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r["spans"] for r in pii.identifier_report(docs).collect()}
    assert (found[100], found[101], found[300]) == ("id:15:23", "", "id:17:21")
    assert found[200] == "id:12:16,id:35:39" and found[0].count(":") == 2


def test_long_texts_full_of_numbers(spark):
    """Made-up texts of a hundred thousand characters."""
    rows = [(1, "w 1 é " * 20_000), (2, "from 10.0.0.1 to x " * 5_000), (3, "10.0.0.1, 7 " * 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
    began = time.monotonic()
    found = {r["doc_id"]: r for r in pii.identifier_report(docs).collect()}
    assert (found[1]["n_ip"], found[2]["n_ip"], found[3]["n_ip"]) == (0, 5_000, 5)
    clean = {r["doc_id"]: r["text"] for r in pii.redact(docs).collect()}
    assert clean[2] == "from [ip] to x " * 5_000
    assert time.monotonic() - began < 120


def test_exact_duplicates(docs, empty, spark):
    groups = defaultdict(list)
    for i, text in ROWS:
        groups[(text or "").translate(LOWER)].append(i)
    want = {i: (max(ids), len(ids), i == max(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids}
    for frequent in (1000, 2):
        got = exact_dedup.exact_duplicates(docs, frequent=frequent).collect()
        assert {r[0]: tuple(r[1:]) for r in got} == want and len(got) == len(ROWS)
    assert exact_dedup.exact_duplicates(empty).count() == 0
    loose = spark.createDataFrame([(None, "a"), (None, "A"), (4, "b"), (4, "b"), (3, "b")], "doc_id long, text string")
    got = sorted(((r.doc_id, r.group_size, r.kept) for r in exact_dedup.exact_duplicates(loose).collect()), key=str)
    assert got == [(3, 3, False), (4, 3, True), (4, 3, True), (None, 2, True), (None, 2, True)]


def test_licenses(docs, empty):
    found = by_id(license_scan.scan_licenses(docs))
    assert len(found) == len(ROWS)
    for i, text in ROWS:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        places = [
            (at, label)
            for phrase, label in license_scan.PHRASES.items()
            for at in range(len(words))
            if words[at : at + len(phrase.split())] == phrase.split()
        ]
        starts, row = [p for p, _ in places], found[i]
        assert (row["n_words"], row["n_base"]) == (len(words), len(places)), text
        assert (row["first_word"], row["last_word"]) == ((min(starts), max(starts)) if starts else (None, None))
        assert row["base_labels"] == ",".join(sorted({label for _, label in places}))
        assert set(row["base_labels"].split(",")) <= {*row["labels"].split(","), ""} and 0 <= row["score"] <= 1
    assert license_scan.scan_licenses(empty).count() == 0


def test_license_passages(spark):
    """Passages within made-up text, whole or with a word changed, and texts that only name a licence."""
    other = " ".join(f"word{i}" for i in range(40))
    rows, want = [], {}
    for i, (label, _, passage) in enumerate(license_scan.PASSAGES):
        named = {own for phrase, own in license_scan.PHRASES.items() if phrase in " ".join(license_scan.words_of(passage))}
        rows.append((i, f"{other}\n# {passage}\n{other}"))
        want[i] = ",".join(sorted({label} | named))
    edited = license_scan.PASSAGES[0][2].replace("publish,", "publish, print,") + other + license_scan.PASSAGES[4][2]
    rows += [(100, edited), (101, "We do not use the Mozilla Public License"), (102, "See the MIT License"), (103, None)]
    rows += [(104, "source software license public permission copyright notice conditions following " * 3000)]
    want |= {100: "mit,zlib", 101: "", 102: "mit", 103: "", 104: ""}
    found = by_id(license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)))
    assert {i: r["labels"] for i, r in found.items()} == want
    assert all(found[i]["score"] > 0.9 for i in range(len(license_scan.PASSAGES)))
    assert 0.5 < found[100]["score"] < 1 and (found[101]["score"], found[102]["score"]) == (0, 0.5)


def kept_lines(rows) -> dict:
    key = lambda line: line.strip(" \t\n\v\f\r").translate(LOWER)
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    gone = {k for k, ids in holders.items() if len(k) >= 20 and len(ids) >= 3}
    out = {}
    for i, text in rows:
        lines = (text or "").split("\n")
        out[i] = len(lines), [x for x in lines if key(x) not in gone or max(holders[key(x)]) == i]
    return out


def test_lines(docs, empty):
    want = kept_lines(ROWS)
    assert sum(n - len(kept) for n, kept in want.values()) > 20
    digests, texts_ = by_id(line_dedup.dedup_lines(docs, digests=True)), by_id(line_dedup.dedup_lines(docs))
    assert len(digests) == len(ROWS)
    for i, (n, kept) in want.items():
        row = digests[i]
        assert (row["n_lines"], row["n_dropped"]) == (n, n - len(kept))
        assert row["kept_sha256"] == hashlib.sha256("\n".join(kept).encode()).hexdigest()
        assert (texts_[i]["text"] or "") == "\n".join(kept) and texts_[i]["kept"] == "x"
    assert line_dedup.dedup_lines(empty).count() == 0


def test_lines_come_back_when_documents_go(spark):
    line = "a line that is shared by all"
    docs = spark.createDataFrame([(i, line) for i in range(3)], "doc_id long, text string")
    more = spark.createDataFrame([(9, line)], "doc_id long, text string")
    state = line_dedup.add_documents(line_dedup.line_references(docs), more)
    ids = lambda state: sorted(r["doc_id"] for r in line_dedup.dropped_lines(state).collect())
    assert ids(state) == [0, 1, 2]
    assert ids(line_dedup.remove_documents(state, more)) == [0, 1]
    assert ids(line_dedup.remove_documents(state, docs.where("doc_id < 2"))) == []


def test_cuckoo_filter():
    rng = np.random.default_rng(3)
    keys = rng.integers(-(1 << 62), 1 << 62, 5000)
    held = line_dedup.CuckooFilter(len(keys))
    held.insert(keys)
    assert held.contains(keys).all()
    assert held.contains(rng.integers(-(1 << 62), 1 << 62, 20_000)).mean() < 0.002
    held.delete(keys[:2500])
    assert held.contains(keys[2500:]).all() and held.contains(keys[:2500]).mean() < 0.01
    small = line_dedup.CuckooFilter(1)  # far too small: what finds no place is kept apart
    small.insert(keys[:100])
    assert small.contains(keys[:100]).all()


def test_word_bpe(docs, empty):
    spec = tokenizer_text("word_bpe_49k.json")
    library = Tokenizer.from_str(spec)
    encoder, found = bpe.PairEncoder(spec), by_id(bpe.encoding_digests(docs, spec))
    assert len(found) == len(ROWS)
    for i, text in ROWS:
        ids = library.encode(text or "", add_special_tokens=False).ids
        own = encoder.encode(text)
        assert np.frombuffer(own, "<u4").tolist() == ids, text
        assert encoder.decode(own) == library.decode(ids, skip_special_tokens=False)
        assert found[i]["n_tokens"] == len(ids) and found[i]["ids_sha256"] == hashlib.sha256(own).hexdigest()
    assert bpe.encode_documents(empty, spec).count() == 0


def library_ids() -> dict[int, list[int]]:
    library = Tokenizer.from_str(tokenizer_text("byte_bpe_50k.json"))
    return {i: library.encode(text or "", add_special_tokens=False).ids for i, text in ROWS}


def crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_text_encoder_forgets_within_its_limit():
    encoder, want = TextEncoder(tokenizer_text("byte_bpe_50k.json"), limit=20), library_ids()
    for i, text in ROWS:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == want[i], text


def test_token_files(docs, empty, spark, tmp_path):
    spec, want, at = tokenizer_text("byte_bpe_50k.json"), library_ids(), 0
    token_files.write_token_files(docs, f"{tmp_path}/a", spec, block_ids=500)
    found = by_id(token_files.read_token_files(spark, f"{tmp_path}/a"))
    assert len(found) == len(ROWS)
    for i in sorted(want):
        ids = want[i] + [0]
        assert tuple(found[i])[1:] == (at, len(ids), crc(ids))
        at += len(ids)
    token_files.write_token_files(empty, f"{tmp_path}/b", spec)
    assert token_files.read_token_files(spark, f"{tmp_path}/b").count() == 0


def test_elias_fano():
    rng = np.random.default_rng(1)
    for n, top in ((1, 0), (1, 9), (5, 5), (3000, 1 << 33), (4000, 50)):
        values = np.sort(rng.integers(0, top + 1, n))
        index = token_files.EliasFano.encode(values, top)
        assert index.values().tolist() == values.tolist() == [index.select(i) for i in range(n)]
        assert len(index.low) + len(index.high) <= n * (3 + np.log2(top / n + 2)) / 8 + 8


def test_packing(docs, empty):
    want = library_ids()
    rows = packing.pack_documents(docs, tokenizer_text("byte_bpe_50k.json"), capacity=packing.Capacity(64)).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, ids in want.items():
        ids, own = ids + [2], sorted(pieces[i], key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own))) and all(r.length == 64 for r in own[1:])
        assert len(own) == -(-len(ids) // 64)
        at = 0
        for r in own:
            assert r.start == at and r.ids_crc32 == crc(ids[at : at + r.length])
            at += r.length
        assert at == len(ids)
    for held in sequences.values():
        ends = np.cumsum([n for _, n in sorted(held)])
        assert [o for o, _ in sorted(held)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert packing.pack_documents(empty, tokenizer_text("byte_bpe_50k.json")).count() == 0


def test_every_capacity_binds():
    rng = np.random.default_rng(5)
    lengths = np.sort(rng.integers(1, 1024, 5000))[::-1]
    sequence, _ = packing.BestFit(packing.Capacity(1024)).place(lengths)
    assert len(set(sequence)) <= 1.01 * lengths.sum() / 1024 + 1
    sequence, _ = packing.BestFit(packing.Capacity(1024, documents=3, attention=600_000)).place(lengths[lengths < 700])
    cost, n = Counter(), Counter(sequence)
    for s, length in zip(sequence, lengths[lengths < 700].tolist()):
        cost[s] += length**2
    assert max(n.values()) == 3 and 500_000 < max(cost.values()) <= 600_000


def near_groups(rows: list[tuple[int, str | None]]) -> dict[int, tuple]:
    """n_shingles, component_id and kept by doc_id, from comparing all pairs."""
    sets = {}
    for i, text in rows:
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[j : j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                a, b = sorted((top(i), top(j)))
                root[b] = a
    return {i: (len(sets[i]), top(i), top(i) == i) for i in sets}


def test_near_duplicates(docs, empty):
    found = by_id(minhash.near_duplicates(docs))
    assert {i: tuple(r)[1:] for i, r in found.items()} == near_groups(ROWS)
    assert minhash.near_duplicates(empty).count() == 0


def test_near_duplicates_around_the_threshold(spark):
    """A group whose members are linked with some others only, in buckets of over 32 members."""
    rng = random.Random(11)
    base = [f"w{i}" for i in range(140)]
    rows = []
    for i in range(150):
        copy = list(base)
        for place in rng.sample(range(140), rng.choice((1, 2, 2, 3))):
            copy[place] = f"z{i}"
        rows.append((i, " ".join(copy)))
    expected = near_groups(rows)
    assert 1 < len({component for _, component, _ in expected.values()}) < len(rows)
    found = by_id(minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {i: tuple(r)[1:] for i, r in found.items()} == expected
