"""Vectorised word splitting and hashing of Arrow text columns.

The functions here run inside Arrow batch steps. They look at the UTF-8 bytes
of many texts at once: a word is a maximal run of bytes that a 256-entry table
marks as word bytes. All separators are ASCII, so a run never cuts a character.
Work arrays cover about a megabyte of text at a time, whatever the length of a
single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

_BYTES = np.arange(256)
#: Maps A-Z to a-z and keeps every other byte.
LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)
#: Word bytes when words are separated by ASCII white space only.
NOT_SPACE = (_BYTES != 0x20) & ~((_BYTES >= 0x09) & (_BYTES <= 0x0D))
#: Word bytes when words are runs of digits, lower-case letters and non-ASCII characters.
ALNUM = ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)

_random = np.random.default_rng(20240229)
_BYTE_CODES = _random.integers(1, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15 | 3
_INVERSE = pow(_BASE, -1, 2**64)
_powers: list[np.ndarray] = [np.empty(0, np.uint64), np.empty(0, np.uint64)]


@dataclass
class Words:
    """Words of consecutive texts: byte spans, hashes, and the first word of each text."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray  # length texts + 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit codes over all their bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def text_blocks(batch: pa.RecordBatch, column: str = "text", most: int = 4 * BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a batch into runs of rows of at most ``most`` text bytes (one row at least).

    Yields the rows, their texts as one byte array with a line feed after each
    text, and the offset of every text in it. A null text counts as empty.
    """
    texts = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
    at = 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, before + most, side="right")))
        part = pc.binary_join_element_wise(texts.slice(at, stop - at), pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string()))
        data = np.frombuffer(part.buffers()[2], np.uint8)[: ends[stop - 1] - before]
        yield batch.slice(at, stop - at), data, np.concatenate([[0], ends[at:stop] - before])
        at = stop


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for k, factor in enumerate((_BASE, _INVERSE)):
            steps = np.full(n, factor, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0][:n], _powers[1][:n]


def _detach_stops(block: np.ndarray, s: np.ndarray, e: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Make a full stop or comma that ends a word, right after a letter, a word of its own."""
    last, before, lead = block[e - 1], block[np.maximum(e - 2, 0)], block[np.maximum(e - 3, 0)]
    # Two-byte characters led by 0xC3 are letters, but for the signs of multiplication and division.
    letter = ((before >= 0x61) & (before <= 0x7A)) | ((lead == 0xC3) & (before >= 0x80) & (before != 0x97) & (before != 0xB7))
    cut = ((last == 0x2E) | (last == 0x2C)) & (e - s > 1) & letter
    at = np.arange(len(s)) + np.cumsum(cut) - cut
    starts, ends = np.empty(len(s) + cut.sum(), np.int64), np.empty(len(s) + cut.sum(), np.int64)
    starts[at], ends[at] = s, e - cut
    starts[at[cut] + 1], ends[at[cut] + 1] = e[cut] - 1, e[cut]
    return starts, ends


def split_words(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray, detach_stops: bool = False) -> Words:
    """Find and hash the words of the texts that ``offsets`` delimit in ``data``.

    ``data`` must already be in the wanted case and hold a separator after each
    text. ``detach_stops`` splits "word." and "word," into two words.
    """
    starts, ends, hashes, at = [], [], [], 0
    while at < len(data):
        stop = min(len(data), at + BLOCK_BYTES)
        if stop < len(data):  # end the block behind a separator
            back = np.flatnonzero(~is_word[data[at:stop]])
            while not len(back):
                ahead = data[stop : stop + BLOCK_BYTES]
                back = np.flatnonzero(~is_word[ahead])[:1] + (stop - at)
                stop += len(ahead)
            stop = at + int(back[-1]) + 1
        block = data[at:stop]
        edges = np.flatnonzero(np.diff(is_word[block].astype(np.int8), prepend=0, append=0))
        s, e = edges[::2], edges[1::2]
        if detach_stops:
            s, e = _detach_stops(block, s, e)
        powers, inverse = _power_table(len(block))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_CODES[block] * powers, dtype=np.uint64)])
        hashes.append(mix((sums[e] - sums[s]) * inverse[s] + (e - s).astype(np.uint64)))
        starts.append(s + at)
        ends.append(e + at)
        at = stop
    join = lambda parts, kind: np.concatenate(parts) if parts else np.empty(0, kind)
    begin = join(starts, np.int64)
    return Words(begin, join(ends, np.int64), join(hashes, np.uint64), np.searchsorted(begin, offsets))


def hash_words(texts: list[str], is_word: np.ndarray) -> Words:
    """The same for a list of texts, lower-casing A-Z."""
    batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.large_string())], ["text"])
    _, data, offsets = next(text_blocks(batch, most=1 << 62))
    return split_words(LOWER[data], offsets, is_word)
