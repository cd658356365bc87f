"""Tokenizer ids of whole texts, with the ids of frequent words remembered.

A tokenizer file of the ``tokenizers`` library splits a text into words before it merges
letters, and no word reaches back over the start of a run of white space. So a text may be
cut there, and the ids of its pieces, joined, are the ids of the whole text. Words repeat,
so most pieces are looked up; those not seen before are encoded together, many in a row.
"""

from __future__ import annotations

import os
import string
from functools import lru_cache

import numpy as np

#: Little-endian unsigned 32-bit, the form of all ids here.
ID_TYPE = np.dtype("<u4")
#: White space other than blanks and line breaks. Texts that hold it, or white space in a row, are encoded whole.
OTHER_SPACE = [chr(i) for i in range(0x3001) if chr(i).isspace() and chr(i) not in " \n"]
SPACE_IN_A_ROW = ("  ", " \n", "\n ", "\n\n")
#: Marks at the end of a word are words of their own to a tokenizer.
MARKS = string.punctuation
#: Marks the first word of a text, which has no white space before it. Regular texts don't hold this character.
FIRST = "\r"


class _Known(dict):
    """Ids of words. A word looked up for the first time gets a place that is filled later."""

    def __init__(self) -> None:
        super().__init__()
        self.places: dict[str, bytearray] = {}

    def __missing__(self, word: str) -> bytearray:
        if word not in self.places:
            self.places[word] = bytearray()
        return self.places[word]


class WordTokenizer:
    """Ids by the tokenizer file at ``path``, without special tokens.

    Remembers the ids of the first ``max_words`` distinct words of at most ``max_length``
    characters. Strings of special tokens in a text are ordinary text.
    """

    def __init__(self, path: str, max_words: int = 800_000, max_length: int = 40, row_words: int = 200):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.max_words, self.max_length, self.row_words = max_words, max_length, row_words
        self.known = _Known()

    def ids(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each whole text as little-endian unsigned 32-bit integers; none for null."""
        look_up, found = self.known.__getitem__, []
        for text in texts:
            if not text:
                found.append([])
            elif any(map(text.__contains__, SPACE_IN_A_ROW)) or any(map(text.__contains__, OTHER_SPACE)):
                found.append([self._encode(text)])
            else:
                words = text.replace("\n", " \n").split(" ")
                words[0:1] = [FIRST + words[0]] if words[0] else []
                found.append(list(map(look_up, words)))
        self._fill_places()
        return [b"".join(row) for row in found]

    def _fill_places(self) -> None:
        """Encode the words that were looked up for the first time, and forget those beyond the limits."""
        known, places = self.known, self.known.places
        known.places = {}
        ends = {word: core for word in places if (core := word.rstrip(MARKS)) != word and core[-1:].isalnum()}
        parts = {*ends.values(), *(FIRST + word[len(core) :] for word, core in ends.items())}
        new = self._encode_words((places.keys() - ends.keys()) | {part for part in parts if part not in known})
        ids_of = lambda part: new[part] if part in new else known[part]
        new.update([(word, ids_of(core) + ids_of(FIRST + word[len(core) :])) for word, core in ends.items()])
        for word, place in places.items():
            place += new[word]
        room = self.max_words - len(known)
        if room > 0:
            known.update([(word, ids) for word, ids in new.items() if len(word) <= self.max_length][:room])

    def _encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE).tobytes()

    def _encode_words(self, words: set[str]) -> dict[str, bytes]:
        """Ids of each word with the white space before it, nearly all encoded in rows."""
        alone = {word for word in words if word in ("", "\n") or word[0] == FIRST}
        found = {word: self._encode(word[1:] if word[:1] == FIRST else word or " ") for word in alone}
        # In rows of some words: the library's time for a text grows faster than its length.
        rest = sorted(words - alone, key=str.isalpha)
        rows = [rest[at : at + self.row_words] for at in range(0, len(rest), self.row_words)]
        pieces = [[word if word[0] == "\n" else " " + word for word in row] for row in rows]
        encodings = self.tokenizer.encode_batch(["".join(row) for row in pieces], add_special_tokens=False)
        for row, parts, encoding in zip(rows, pieces, encodings):
            ids, units = np.array(encoding.ids, ID_TYPE).tobytes(), np.array(encoding.word_ids, np.int64)
            if len(units) and units[-1] + 1 == len(row) and all(map(str.isalpha, row)):
                # The library took each word as one unit, as it does with letters alone.
                stops = 4 * np.searchsorted(units, np.arange(len(row)), side="right")
            else:
                last = np.array(encoding.offsets, np.int64).reshape(-1, 2)[:, 1]
                stops = 4 * np.searchsorted(last, np.cumsum([len(part) for part in parts]), side="right")
            start = 0
            for word, stop in zip(row, stops.tolist()):
                found[word] = ids[start:stop]
                start = stop
        return found


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, kept with its words for later tasks of the same Python worker."""
    return WordTokenizer(path)
