"""Token ids of whole texts, computed inside Spark tasks with the tokenizers library."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

from tokenizers import Tokenizer

#: Letters of Latin-1.  For texts of these, ASCII and white space, the split pattern of
#: byte-level BPE can be stated with plain character ranges.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_PIECES = re.compile(
    rf" ?[{_LETTERS}]+|'(?:s|t|re|ve|m|ll|d)| ?[0-9]+| ?[^\s{_LETTERS}0-9]+|\s+(?!\S)|\s+"
).findall
_PLAIN = bytes([*range(9, 14), *range(32, 127), *range(0xC0, 0xD7), *range(0xD8, 0xF7), *range(0xF8, 0x100)])
_OTHER_SPACE = ("  ", " \n", "\n ", "\t", "\v", "\f", "\r")


def tokenizer_text(name: str, folder: str | None = None) -> str:
    """The JSON text of a tokenizer file, read once by the caller and sent to the tasks.

    ``folder`` defaults to the environment variable TOKENIZER_DIR.
    """
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies: printable
    Latin-1 characters for themselves, the other bytes in order from U+0100 on."""
    shown = [*range(33, 127), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(rest)) for b in range(256)]


class Remembered(dict):
    """Results of a function by argument: the first ``limit`` are kept, later ones made anew.

    Frequent words come early, so a full table still answers most calls.
    """

    def __init__(self, make: Callable[[str], bytes], limit: int):
        super().__init__()
        self._make, self._limit = make, limit

    def __missing__(self, key: str) -> bytes:
        value = self._make(key)
        if len(self) < self._limit:
            self[key] = value
        return value


class TextEncoder:
    """Encodes whole texts with a byte-level BPE tokenizer that has no normaliser.

    Byte-level BPE merges only within the pieces of a fixed split pattern, so the ids of a
    text are those of its pieces in a row.  The library encodes each piece once; later
    occurrences come from tables of at most ``limit`` entries.  Texts outside Latin-1, with
    control characters or with a special token's string go to the library whole.
    """

    def __init__(self, tokenizer_json: str, limit: int = 400_000):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._specials = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        letters, tokenize = byte_letters(), self._tokenizer.model.tokenize

        def of_letters(shown: str) -> bytes:
            return array("I", [t.id for t in tokenize(shown)]).tobytes()

        def of_piece(piece: str) -> bytes:
            return of_letters("".join(map(letters.__getitem__, piece.encode())))

        def of_word(word: str) -> bytes:
            """The ids of a word after a space.  Plain letters are one piece and stand for their own bytes."""
            if word.isascii():
                if word.isalpha():
                    return of_letters(letters[32] + word)
                if word[-1:] in (".", ",") and word[:-1].isalpha():
                    return of_letters(letters[32] + word[:-1]) + self._pieces(word[-1])
            return self._joined(" " + word)

        self._pieces = Remembered(of_piece, limit).__getitem__
        self._words = Remembered(of_word, limit).__getitem__

    def _joined(self, text: str) -> bytes:
        return b"".join(map(self._pieces, _PIECES(text)))

    def encode(self, text: str | None) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers; null counts as empty."""
        if not text:
            return b""
        try:
            plain = not text.encode("latin-1").translate(None, _PLAIN)
        except UnicodeEncodeError:
            plain = False
        if not plain or any(s in text for s in self._specials):
            return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        if any(s in text for s in _OTHER_SPACE):  # white space that runs on across a space
            return self._joined(text)
        first, *words = text.split(" ")
        return self._joined(first) + b"".join(map(self._words, words))


@lru_cache(maxsize=1)
def shared_encoder(tokenizer_json: str) -> TextEncoder:
    """The encoder that all tasks of a worker process use, one after another."""
    return TextEncoder(tokenizer_json)
