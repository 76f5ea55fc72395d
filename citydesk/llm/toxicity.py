"""Toxicity of texts, seen through disguised spelling.

Words written with digits and signs for letters, with letters repeated or set apart go through a
noisy channel: a lattice of the letters each sign may stand for, decoded by Viterbi search under a
character trigram model of the whole corpus, which also finds where words begin and end.  Words and
word beginnings that mark toxic documents are learned from labels; the strongest mark in the
restored text gives the score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from citydesk.session import work_root

#: What a digit or sign may stand for inside a word.
SIGNS = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "*": "aeiou"}

_SIGN = re.escape("".join(SIGNS))
_WORD = re.compile(r"[^\W\d_]+")
_PREFIXES = (4, 5, 6)

#: Letters, signs and what may stand between the letters of one word; other punctuation parts words.
_PIECE = re.compile(rf"(?:[^\W\d_]|[{_SIGN}._\-])+")
#: Holds a letter, and a sign, a letter written twice, something between letters, or many letters.
_DISGUISED = re.compile(rf"(?=.*?[^\W\d_])(?:.*?(?:[{_SIGN}]|([^\W\d_])\1|[^\W\d_][._\-]+[^\W\d_])|.{{20}})")
#: Two or more letters or signs set apart; each may be repeated.
_SPACED = re.compile(rf"[\W_](?:([^\W\d_]|[{_SIGN}])\1*+[\s._\-*]++)+([^\W\d_]|[{_SIGN}])\2*(?![^\W_])")
#: Letters without an alphabet, which no sign stands for, count as one in the character model.
_IDEOGRAPH = re.compile("[㐀-鿿가-힣豈-﫿\U00020000-\U0003ffff]")

#: Costs of a letter doubled by mistake, of a space left out, put in and meant, and of a known word.
_DOUBLED, _JOINED, _PARTED, _MEANT, _KNOWN = 2.3, 4.0, 0.5, 1.5, 9.0


def marks(word: str) -> list[str]:
    """The word itself, ended by a dot, and its beginnings."""
    return [word + ".", *(word[:n] for n in _PREFIXES if len(word) >= n)]


def trigrams(tokens: dict[str, int]) -> Counter:
    """Counts of three characters in a row in words; ``^^`` begins a word and ``$`` ends it."""
    text = "\n\n" + "".join(f"{_IDEOGRAPH.sub('一', token)}\n" for token in tokens)
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
    times = np.repeat([0, *tokens.values()], [2, *(len(token) + 1 for token in tokens)])
    place, kinds = pd.factorize(codes)
    letter = np.array([chr(c).isalpha() for c in kinds])[place]
    first, second, third = letter[:-2], letter[1:-1], letter[2:]
    before = np.where(first & second, codes[:-2], ord("^")) << 42 | np.where(second, codes[1:-1], ord("^")) << 21
    whole = (before | np.where(third, codes[2:], ord("$")))[second | third]
    place, found = pd.factorize(whole)
    counts = np.bincount(place, times[2:][second | third], len(found)).astype(np.int64)
    part = (1 << 21) - 1
    return Counter({chr(c >> 42) + chr(c >> 21 & part) + chr(c & part): n for c, n in zip(found.tolist(), counts.tolist())})


class Letters:
    """A character trigram model of words, smoothed by adding a little to every count, and some
    words known as a whole."""

    def __init__(self, counts: dict[str, int], words: Iterable[str] = ()):
        self.words = {f"#{word}" for word in words}
        self.begun = {word[:n] for word in self.words for n in range(2, len(word) + 1)}
        self.after, self.of = counts, Counter()
        for text, n in counts.items():
            self.of[text[:2]] += n
        self._costs: dict[str, float] = {}

    def cost(self, before: str, letter: str) -> float:
        text = before + letter
        if text not in self._costs:
            known = _IDEOGRAPH.sub("一", text)
            self._costs[text] = -math.log((self.after.get(known, 0) + 0.01) / (self.of[known[:2]] + 0.5))
        return self._costs[text]

    def end(self, last: str) -> float:
        """The cost of ending a word, or none, here."""
        if last[0] == "#":
            return 0.0 if last in self.words else math.inf
        return 0.0 if last == "^^" else self.cost(last, "$")


def restore(text: str, letters: Letters) -> list[str]:
    """The likeliest words behind a disguised text in lower case.

    Each character that is no letter may part words or stand for nothing, unless it is a digit;
    words may also have been joined.
    """
    # By the last two characters, or # and what is said of a known word: the cost, and the text as
    # pairs of what was before and a character.
    paths: dict[str, tuple[float, tuple | None]] = {"^^": (0.0, None)}
    for run in re.finditer(r"(.)\1*", text, re.S):
        sign, n = run[1], len(run[0])
        may = sign if sign.isalpha() else SIGNS.get(sign, "")
        for _ in range(min(n, 2)):
            step: dict[str, tuple[float, tuple | None]] = {}

            def reach(end: str, cost: float, said: tuple | None) -> None:
                if end not in step or cost < step[end][0]:
                    step[end] = cost, said

            for last, (cost, said) in paths.items():
                over = letters.end(last)
                for letter in may:
                    if last + letter in letters.begun:
                        reach(last + letter, cost, (said, letter))
                    if over == math.inf:
                        continue
                    reach(last[-1] + letter, cost + letters.cost(last[-2:], letter), (said, letter))
                    parted, new = ((said, " "), cost + _JOINED + over) if last != "^^" else (said, cost)
                    reach("^" + letter, new + letters.cost("^^", letter), (parted, letter))
                    if "#" + letter in letters.begun:
                        reach("#" + letter, new + _KNOWN, (parted, letter))
                if last[-1] in may:
                    reach(last, cost + _DOUBLED * (n < 3), said)
                if not sign.isalnum():
                    reach("^^", cost + _MEANT + over, (said, " "))
                    if sign not in SIGNS or sign == "*":
                        reach(last, cost + _PARTED, said)
            paths = step or paths
    said = min((cost + letters.end(last), last) for last, (cost, _) in paths.items())[1]
    out, at = [], paths[said][1]
    while at:
        at, letter = at
        out.append(letter)
    return "".join(reversed(out)).split()


#: Stars within or beside a word, which may be any vowel; three or more after it are none.
_STARRED = re.compile(r"\*[^\W\d_]|[^\W\d_]\*\*?(?!\*)")


def disguises(texts: set[str]) -> str:
    """A pattern for any of the texts in letters and signs, each once or more often, which may be
    set apart by dots, dashes and underscores."""
    if not texts or "" in texts:
        return "" if texts else "(?!)"
    rest = {c: disguises({t[1:].lstrip(c) for t in texts if t[0] == c}) for c in sorted({t[0] for t in texts})}
    signs = {c: re.escape(c + "".join(sign for sign, may in SIGNS.items() if c in may and sign != "*")) for c in rest}
    return "(?:" + "|".join(rf"[{signs[c]}][{signs[c]}._\-]*{more}" for c, more in rest.items()) + ")"


@dataclass
class Model:
    """Log-odds of the marks, the log-odds from which a document counts as toxic, and the counts
    of the character model."""

    weights: dict[str, float]
    cut: float
    counts: dict[str, int]
    letters: Letters = field(init=False, repr=False)
    _may: re.Pattern = field(init=False, repr=False)
    _seen: dict[str, float] = field(default_factory=dict, init=False, repr=False)

    def __post_init__(self):
        self.letters = Letters(self.counts, (mark[:-1] for mark in self.weights if mark[-1] == "."))
        self._may = re.compile(disguises({mark.rstrip(".") for mark in self.weights}))

    def _may_hold(self, text: str) -> bool:
        """Whether any mark can be in what the text is restored to."""
        return bool(self._may.search(text) or "*" in text and _STARRED.search(text))

    def _strongest(self, words: Iterable[str]) -> float:
        return max((self.weights.get(m, 0.0) for word in words for m in marks(word)), default=0.0)

    def _restored(self, text: str) -> float:
        return self._strongest(restore(text, self.letters))

    def _of_token(self, token: str) -> float:
        found = self._strongest(_WORD.findall(token))
        for piece in _PIECE.findall(token):
            if _DISGUISED.match(piece):
                found = max(found, self._restored(piece))
        return found

    def strongest(self, text: str | None) -> float:
        """The log-odds of the text's strongest mark, 0 without any; null counts as empty."""
        text, found = (text or "").lower(), 0.0
        if self._may_hold(text):
            tokens = set(text.split())
            new = tokens.difference(self._seen)
            if len(self._seen) + len(new) > 500_000:
                self._seen.clear()
                new = tokens
            self._seen.update((token, self._of_token(token) if self._may_hold(token) else 0.0) for token in new)
            found = max(map(self._seen.__getitem__, tokens), default=0.0)
        for spaced in _SPACED.finditer(" " + text):
            if self._may_hold("".join(spaced[0].split())):
                found = max(found, self._restored(spaced[0].strip()))
        return found

    def score(self, text: str | None) -> float:
        """From 0 to 1; 0.5 or more says toxic."""
        return 1 / (1 + math.exp(min(30.0, 2 * (self.cut - self.strongest(text)))))


def best_cut(found: list[tuple[float, int]]) -> float:
    """The value that parts clean from toxic with the fewest errors, halfway between neighbours."""
    values = sorted(found)
    errors = best = sum(1 - toxic for _, toxic in values)  # all called toxic
    cut = 0.0
    for (value, toxic), (above, _) in zip(values, [*values[1:], (math.inf, 0)]):
        errors += 1 if toxic else -1
        if above > value and errors < best:
            best, cut = errors, (value + above) / 2
    return max(cut, 1e-6)


def held_out(doc_id: str = "doc_id") -> Column:
    """Rows that no model learns from: a fifth of the doc_ids, and rows without one."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(True))


def count_letters(docs: DataFrame) -> dict[str, int]:
    """Trigrams of the words of all documents; a token counts once in each.

    The alphabets bound their number, so the driver can hold them for a corpus of any size.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, found = Counter(), Counter()
        for batch in batches:
            for text in batch.column("text"):
                tokens.update(set((text.as_py() or "").lower().split()))
                if len(tokens) > 200_000:
                    found.update(trigrams(tokens))
                    tokens.clear()
        found.update(trigrams(tokens))
        yield pa.RecordBatch.from_pydict({"letters": pa.array([*found], pa.string()), "n": pa.array([*found.values()], pa.int64())})

    counts = docs.select("text").mapInArrow(count, "letters string, n long").groupBy("letters").agg(F.sum("n").alias("n"))
    return {r["letters"]: r["n"] for r in counts.collect()}


def learn(docs: DataFrame, labels: DataFrame, rows: int = 20_000, marked: int = 20_000) -> Model:
    """Fits the marks to at most ``rows`` labelled documents, spread evenly by hash.

    A mark is kept if it is more frequent in toxic documents with a log-likelihood ratio of at
    least 20, at most ``marked`` of them; the cut between clean and toxic is set on the same
    documents.  Held-out labels and rows without one aren't read.  The character model needs no
    labels and counts all of ``docs``.
    """
    work_root(docs.sparkSession)
    known = labels.where(~held_out() & F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = Counter(), Counter()
            for text, toxic in zip(frame["text"], frame["toxic"]):
                of_text = {m for word in set(_WORD.findall((text or "").lower())) for m in marks(word)}
                found[int(toxic)].update(of_text)
                found[int(toxic)][""] += 1
            every = [*(found[0] | found[1])]
            yield pd.DataFrame({"mark": every, "clean": [found[0][m] for m in every], "toxic": [found[1][m] for m in every]})

    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "toxic").checkpoint()
    counts = (
        texts.mapInPandas(count, "mark string, clean long, toxic long")
        .groupBy("mark")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where("clean + toxic > 1 OR mark = ''")
        .checkpoint()
    )
    whole = counts.where("mark = ''").first()
    n_clean, n_toxic = (whole["clean"], whole["toxic"]) if whole else (0, 0)
    share = F.lit(n_toxic / max(1, n_clean + n_toxic))
    n = F.col("clean") + F.col("toxic")
    part = lambda seen, expected: F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)
    ratio = 2 * (part(F.col("toxic"), n * share) + part(F.col("clean"), n * (1 - share)))
    weight = F.log((F.col("toxic") + 0.5) / (n_toxic + 1.0)) - F.log((F.col("clean") + 0.5) / (n_clean + 1.0))
    telling = counts.where("mark <> ''").withColumn("weight", weight).where((ratio >= 20) & (F.col("weight") > 2))
    weights = telling.orderBy(F.desc("weight"), "mark").limit(marked).select("mark", "weight").collect() if n_toxic else []
    known_weights = {r["mark"]: r["weight"] for r in weights}
    letters = count_letters(docs)
    spread = docs.sparkSession.sparkContext.broadcast((known_weights, 0.0, letters))

    def strongest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = Model(*spread.value)
        for frame in frames:
            yield pd.DataFrame({"found": frame["text"].map(own.strongest).astype(float), "toxic": frame["toxic"]})

    found = texts.mapInPandas(strongest, "found double, toxic int").collect()
    return Model(known_weights, best_cut([(r["found"], r["toxic"]) for r in found]), letters)


def score_documents(docs: DataFrame, model: Model, name: str = "toxicity") -> DataFrame:
    """``docs`` with a score from 0 to 1, for a null text too, in a new column of the given name.

    ``docs`` may not have a column of that name; ``free_name`` finds one that it has not.
    """
    spread = docs.sparkSession.sparkContext.broadcast((model.weights, model.cut, model.counts))

    names = [*docs.columns, name]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Model(*spread.value)
        for batch in batches:
            scores = pa.array([own.score(text.as_py()) for text in batch.column("text")], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], names)

    return docs.mapInArrow(score, StructType([*docs.schema, StructField(name, DoubleType())]))
