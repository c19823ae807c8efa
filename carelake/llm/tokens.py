"""Fast encoding of many texts with a tokenizer that works word by word.

A corpus repeats its words, so each distinct word is encoded once per worker
and looked up afterwards. This is exact for tokenizers that drop white space,
lower-case their input and never join a letter with the stop or comma behind
it; the constructor checks that on a sample and refuses other files.
"""

from __future__ import annotations

import functools

import numpy as np
from tokenizers import Tokenizer

from carelake.llm.words import LOWER, NOT_SPACE, split_words

_PROBE = "One two, drei.\tQuatre\n\n  CINQ 6.5 (sept) l'huit neuf.Dix été, ÉTÉ."
#: Distinct words kept by a worker before it starts afresh.
MOST_WORDS = 4_000_000


class WordTokenizer:
    """Token ids of whole texts, with a growing table of known words."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self._clear()
        data = np.frombuffer(_PROBE.encode() + b"\n", np.uint8)
        if self.encode(data, np.array([0, len(data)]))[0].tolist() != self.tokenizer.encode(_PROBE, add_special_tokens=False).ids:
            raise ValueError(f"{path} does not encode word by word")

    def _clear(self) -> None:
        self.keys = np.empty(0, np.uint64)
        self.start, self.count = np.empty(0, np.int64), np.empty(0, np.int64)
        self.ids = np.empty(0, np.uint32)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in ``data`` in a row, and the first one of each text."""
        data = LOWER[data]
        words = split_words(data, offsets, NOT_SPACE, detach_stops=True)
        distinct, example, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.keys) > MOST_WORDS:
            self._clear()
        at = np.searchsorted(self.keys, distinct)
        new = np.ones(len(distinct), bool)
        inside = at < len(self.keys)
        new[inside] = self.keys[at[inside]] != distinct[inside]
        if new.any():
            raw = data.tobytes()
            found = self._encode_words([raw[s:e].decode() for s, e in zip(words.starts[example[new]], words.ends[example[new]], strict=True)])
            sizes = np.array([len(x) for x in found], np.int64)
            self.start = np.insert(self.start, at[new], len(self.ids) + np.cumsum(sizes) - sizes)
            self.count = np.insert(self.count, at[new], sizes)
            self.keys = np.insert(self.keys, at[new], distinct[new])
            self.ids = np.concatenate([self.ids, np.fromiter((i for x in found for i in x), np.uint32, sizes.sum())])
        entry = np.searchsorted(self.keys, distinct)[which]
        sizes = self.count[entry]
        upto = np.concatenate([[0], np.cumsum(sizes)])
        return self.ids[np.arange(upto[-1]) + np.repeat(self.start[entry] - upto[:-1], sizes)], upto[words.first]

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        """Encode single words. Those of plain letters are one piece each; others are split many at once."""
        model = self.tokenizer.model
        plain = [w.isascii() and w.isalpha() for w in words]
        others = iter(self._encode_others([w for w, p in zip(words, plain, strict=True) if not p]))
        return [[t.id for t in model.tokenize(w)] if p else next(others) for w, p in zip(words, plain, strict=True)]

    def _encode_others(self, words: list[str]) -> list[list[int]]:
        out: list[list[int]] = []
        for i in range(0, len(words), 1000):
            part = words[i : i + 1000]
            joined = self.tokenizer.normalizer.normalize_str(" ".join(part))
            if joined.count(" ") != len(part) - 1 or "<|" in joined:  # other white space, or perhaps a special token
                out += [x.ids for x in self.tokenizer.encode_batch(part, add_special_tokens=False)]
                continue
            pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(joined)
            ends = np.cumsum([len(w) + 1 for w in joined.split(" ")])
            own: list[list[int]] = [[] for _ in part]
            for word, (piece, _) in zip(np.searchsorted(ends, [p[1][0] for p in pieces], side="right").tolist(), pieces, strict=True):
                own[word] += [t.id for t in self.tokenizer.model.tokenize(piece)]
            out += own
        return out


@functools.cache
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this process for a file, with the words it has met so far."""
    return WordTokenizer(path)
