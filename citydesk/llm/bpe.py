"""Byte-pair encoding and decoding from a vocabulary and its ranked merges.

A word's symbols form a doubly linked list, and a priority queue holds the possible merges by
rank and place.  A merge whose symbols have changed since it was queued is stale and skipped.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from citydesk.llm.tokens import Remembered, byte_letters

_LETTERS = "a-zß-öø-ÿ"
#: The split pattern for lower-cased texts of Latin-1 letters, ASCII and white space.
_PIECES = re.compile(rf"'(?:s|t|re|ve|m|ll|d)|[{_LETTERS}]+|[0-9]|[^\s{_LETTERS}0-9]+").findall
_PLAIN = bytes([*range(9, 14), *range(32, 127), *range(0xC0, 0xD7), *range(0xD8, 0xF7), *range(0xF8, 0x100)])


class PairEncoder:
    """Encodes and decodes texts with a BPE tokenizer file whose words end in a suffix.

    The library normalises and splits texts outside Latin-1; merging and decoding are done
    here.  Ids of up to ``limit`` words are remembered.
    """

    def __init__(self, tokenizer_json: str, limit: int = 500_000):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        vocabulary = model["vocab"]
        self._suffix = model["end_of_word_suffix"] or ""
        self._vocabulary = vocabulary
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self._merges = {
            (vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b]) for rank, (a, b) in enumerate(pairs)
        }
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._strings = {i: s for s, i in {**vocabulary, **self._special}.items()}
        self._at_special = re.compile("(" + "|".join(map(re.escape, self._special)) + ")")
        library = Tokenizer.from_str(tokenizer_json)
        self._normalize, self._split = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        letters = byte_letters()

        def of_word(word: str) -> bytes:
            pieces = ("".join(map(letters.__getitem__, piece.encode())) for piece in _PIECES(word))
            return np.array([i for piece in pieces for i in self.merge(piece)], "<u4").tobytes()

        self._words = Remembered(of_word, limit).__getitem__

    def merge(self, word: str) -> list[int]:
        """Ids of one word, given in the vocabulary's letters."""
        symbols = [*word[:-1], word[-1] + self._suffix]
        ids: list[int | None] = [self._vocabulary[s] for s in symbols]
        n, merges = len(ids), self._merges
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        queue = [(*found, i) for i in range(n - 1) if (found := merges.get((ids[i], ids[i + 1])))]
        queue = [(rank, i, new) for rank, new, i in queue]
        heapq.heapify(queue)
        while queue:
            rank, i, new = heapq.heappop(queue)
            j = after[i]
            if ids[i] is None or j >= n or merges.get((ids[i], ids[j])) != (rank, new):
                continue  # stale
            ids[i], ids[j], after[i] = new, None, after[j]
            if after[i] < n:
                before[after[i]] = i
                if found := merges.get((new, ids[after[i]])):
                    heapq.heappush(queue, (found[0], i, found[1]))
            if before[i] >= 0 and (found := merges.get((ids[before[i]], new))):
                heapq.heappush(queue, (found[0], before[i], found[1]))
        return [i for i in ids if i is not None]

    def encode(self, text: str | None) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers; null counts as empty.
        The string of a special token becomes that token."""
        parts = self._at_special.split(text or "")
        return b"".join(
            np.array([self._special[p]], "<u4").tobytes() if i % 2 else self._encode(p) for i, p in enumerate(parts) if p
        )

    def _encode(self, text: str) -> bytes:
        try:
            plain = not text.encode("latin-1").translate(None, _PLAIN)
        except UnicodeEncodeError:
            plain = False
        if not plain:
            words = (word for word, _ in self._split(self._normalize(text)))
            return np.array([i for word in words for i in self.merge(word)], "<u4").tobytes()
        return b"".join(map(self._words, text.lower().split()))

    def decode(self, ids: bytes) -> str:
        """The vocabulary strings of the ids.  The file names no decoder that would join words,
        so they stand with a space between them."""
        return " ".join(map(self._strings.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=1)
def shared_encoder(tokenizer_json: str) -> PairEncoder:
    """The encoder that all tasks of a worker process use, one after another."""
    return PairEncoder(tokenizer_json)


def encode_documents(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """doc_id, ids (little-endian unsigned 32-bit) and the text decoded from them, per row.

    Null texts count as empty and have no ids; repeated rows each give a row.
    """
    return _over_texts(docs, tokenizer_json, "ids binary, decoded string", lambda ids, decoded: (ids, decoded))


def encoding_digests(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """doc_id, n_tokens, ids_sha256 and decoded_sha256: what ``encode_documents`` gives, as
    digests taken where the text lies, so that no ids travel."""

    def digests(ids: bytes, decoded: str) -> tuple:
        return len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()

    return _over_texts(docs, tokenizer_json, "n_tokens long, ids_sha256 string, decoded_sha256 string", digests)


def _over_texts(docs: DataFrame, tokenizer_json: str, columns: str, make) -> DataFrame:
    vocabulary = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    kinds = {"binary": pa.binary(), "string": pa.string(), "long": pa.int64()}
    fields = [c.split() for c in columns.split(", ")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(vocabulary.value)
        for batch in batches:
            rows = []
            for text in batch.column(1):
                ids = encoder.encode(text.as_py())
                rows.append(make(ids, encoder.decode(ids)))
            made = zip(*rows) if rows else [[]] * len(fields)
            arrays = [pa.array(values, kinds[kind]) for values, (_, kind) in zip(made, fields)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], ["doc_id", *(name for name, _ in fields)])

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return source.mapInArrow(encode, f"doc_id long, {columns}")
