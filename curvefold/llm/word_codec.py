"""Token ids of whole texts, encoding each distinct word once per worker.

The word-level tokenizer drops white space and never joins characters across
it, nor across a letter and the punctuation after it. A text's ids are
therefore the ids of its words, one after another, and words repeat far more
often than texts.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from curvefold.llm.arrow import ranges, strings


def _byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


@lru_cache
def _letters_ending_in_marks() -> str:
    """Letters that the tokenizer turns into a letter and a combining mark, which
    it then keeps together with the punctuation behind it."""
    return "".join(c for c in map(chr, range(0x80, sys.maxunicode + 1))
                   if c.isalpha() and not unicodedata.normalize("NFC", c).lower()[-1].isalpha())


class WordMemory:
    """Ids of the distinct words met so far. Subclasses split texts into words
    whose ids don't depend on their neighbours, and encode single words."""

    # Distinct words kept per worker; beyond it the memory starts afresh.
    kept_words = 600_000

    def __init__(self) -> None:
        self._forget()

    @classmethod
    @lru_cache(1)
    def at(cls, *settings: str) -> WordMemory:
        """The worker's own instance, with the words it already knows."""
        return cls(*settings)

    def _split(self, texts: pa.Array) -> pa.ListArray:
        raise NotImplementedError

    def _word_ids(self, words: list[str]) -> list[list[int]]:
        raise NotImplementedError

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)
        self.pool = np.zeros(0, np.int32)

    def _learn(self, words: list[str]) -> None:
        ids = self._word_ids(words)
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter(chain.from_iterable(ids), np.int32, int(lengths.sum()))
        first = len(self.known)
        self.known.update(zip(words, range(first, first + len(words))))
        self.starts = np.concatenate([self.starts, len(self.pool) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.pool = np.concatenate([self.pool, flat])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` and where each text's ids start (and the last end).

        Null texts count as empty.
        """
        split = self._split(pc.fill_null(texts, ""))
        bounds = split.offsets.to_numpy().astype(np.int64)
        coded = pc.dictionary_encode(split.flatten())
        words = strings(coded.dictionary)
        if len(self.known) > self.kept_words:
            self._forget()
        row_of = np.fromiter(map(self.known.get, words, repeat(-1)), np.int64, len(words))
        new = np.flatnonzero(row_of < 0)
        if len(new):
            row_of[new] = len(self.known) + np.arange(len(new))
            self._learn([words[k] for k in new.tolist()])
        rows = row_of[coded.indices.to_numpy()] if len(words) else np.zeros(0, np.int64)
        lengths = self.lengths[rows]
        ids = self.pool[ranges(self.starts[rows], lengths)]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        return ids, ends[bounds - bounds[0]]


class WordCodec(WordMemory):
    """Encodes texts with the word-level tokenizer stored at ``path``."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.letters = _byte_letters()
        self.word_end = rf"([^\PL{_letters_ending_in_marks()}])([.,;:!?*#$%&)\"])"

    def _split(self, texts: pa.Array) -> pa.ListArray:
        if not pc.any(pc.match_substring(texts, "<|")).as_py():
            texts = pc.ascii_lower(texts)  # but special tokens are told apart by case
        spaced = pc.replace_substring_regex(texts, self.word_end, r"\1 \2")
        return pc.ascii_split_whitespace(spaced)

    def _word_ids(self, words: list[str]) -> list[list[int]]:
        """Ids of each word. Latin words of letters alone need no splitting, so
        they go straight to the tokenizer's merge model."""
        out: list[list[int] | None] = []
        rest = []
        model, letters = self.tokenizer.model, self.letters
        for i, word in enumerate(words):
            plain = word.lower()
            if plain.isascii():
                simple = plain.isalpha()
            else:
                simple = (max(plain) < "ɐ" and plain.isalpha()
                          and unicodedata.is_normalized("NFC", plain))
                if simple:
                    plain = plain.encode().decode("latin-1").translate(letters)
            if simple:
                out.append([t.id for t in model.tokenize(plain)])
            else:
                out.append(None)
                rest.append(i)
        coded = self.tokenizer.encode_batch([words[i] for i in rest], add_special_tokens=False)
        for i, c in zip(rest, coded):
            out[i] = c.ids
        return out
