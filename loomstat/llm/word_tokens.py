"""Subword ids of texts, encoded once per distinct word.

Valid for BPE tokenizers that mark word ends, lower-case their input and split
letters from punctuation and white space.  A text's ids are then the ids of its space-separated parts in
order, so each distinct part is encoded once and looked up afterwards.
"""

from __future__ import annotations

import os
import re
from array import array

import numpy as np

#: A comma or full stop next to another mark, with which it would be encoded.  U+001C to U+001F count as marks.
_MARK = r"(?:[_\x1c-\x1f]|[^\w\s])"
_MARK_RUN = re.compile(rf"[,.](?:(?={_MARK})|(?<={_MARK}[,.]))")
_LOADED: dict[tuple, "WordTokens"] = {}


def tokenizer_path(path: str | None, name: str = "word_bpe_49k.json") -> str:
    """``path``, or the file ``name`` in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordTokens:
    """Ids as little-endian unsigned 32-bit bytes; strings of special tokens in a text are ordinary text."""

    def __init__(self, path: str, max_words: int = 600_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._max_words = max_words
        self._known: dict[str, bytes] = {}
        vocabulary = self._tokenizer.get_vocab()
        self.size = max(vocabulary.values()) + 1
        self._ends = np.zeros(self.size, bool)
        self._ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    @classmethod
    def load(cls, path: str) -> "WordTokens":
        """The worker's own instance for ``path``, kept between tasks."""
        key = (path, os.getpid())
        if key not in _LOADED:
            _LOADED[key] = cls(path)
        return _LOADED[key]

    def encode(self, text: str) -> bytes:
        """The ids of a whole text."""
        if "\u03a3" not in text:  # capital sigma has two small forms
            text = text.lower()
        else:  # the one letter whose small form ends in a mark
            text = text.replace("\u0130", "i\u0307")
        if not _MARK_RUN.search(text):  # a lone comma or full stop is encoded apart from the words beside it
            text = text.replace(",", " , ").replace(".", " . ")
        words = text.replace("\n", " ").split(" ")
        known = self._known
        missing = set(words).difference(known)
        if missing:
            if len(known) + len(missing) > self._max_words:  # start again rather than grow without bound
                known.clear()
                missing = set(words)
            self._learn(missing)
        return b"".join([known[word] for word in words])

    def _learn(self, words: set[str]) -> None:
        """Encode new words: those of letters in one text, where each gives ids up to one that ends a word."""
        plain = [word for word in words if word.isalpha()]
        other = [word for word in words if not word.isalpha()]
        if plain:
            ids = np.array(self._ids([" ".join(plain)])[0], "<u4")
            stops = (np.flatnonzero(self._ends[ids]) + 1) * 4
            if len(stops) == len(plain):
                data, start = ids.tobytes(), 0
                for word, stop in zip(plain, stops.tolist()):
                    self._known[word], start = data[start:stop], stop
            else:
                other += plain
        for word, ids in zip(other, self._ids(other)):
            self._known[word] = array("I", ids).tobytes()

    def _ids(self, texts: list[str]) -> list[list[int]]:
        """The tokenizer's ids of each text, without the places in it that they stand for."""
        return [found.ids for found in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
