"""Packing of tokenised documents into training sequences of balanced cost.

The cost of a piece of n tokens is estimated as linear * n + quadratic * n^2,
since attention stays within a document. A group of documents is packed by
taking its pieces in descending length and giving each to the cheapest sequence
with enough room. Full-length pieces fill sequences of their own; a piece that
no longer fits anywhere is cut. The room offered equals the tokens of the group:
its last tokens go into sequences whose lengths are powers of two, which need
no padding.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.tokens import word_tokenizer
from carelake.llm.words import BLOCK_BYTES, text_blocks
from carelake.session import ship_library

#: Text bytes that are packed together.
GROUP_BYTES = 8 * BLOCK_BYTES
_PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def balance(lengths: np.ndarray, capacity: int, linear: float, quadratic: float) -> np.ndarray:
    """Assign documents to sequences; rows of (document, start, length, sequence, offset)."""
    full = lengths // capacity
    owner = np.repeat(np.arange(len(lengths)), full)
    start = (np.arange(len(owner)) - np.repeat(np.cumsum(full) - full, full)) * capacity
    out = [np.stack([owner, start, np.full(len(owner), capacity), np.arange(len(owner)), np.zeros(len(owner), np.int64)], 1)]
    rest = lengths % capacity
    whole, tail = divmod(int(rest.sum()), capacity)
    room = np.array([capacity] * whole + [1 << b for b in range(capacity.bit_length() - 1, -1, -1) if tail >> b & 1], np.int64)
    size, cost = room.copy(), np.zeros(len(room))
    waiting = [(-int(n), int(i), int(lengths[i] - n)) for i, n in enumerate(rest) if n]
    heapq.heapify(waiting)
    placed = []
    while waiting:
        n, i, at = heapq.heappop(waiting)
        n = -n
        best = int(np.argmin(np.where(room >= n, cost, np.inf)))
        if room[best] < n:
            best = int(np.argmax(room))
            fits = int(room[best])
            heapq.heappush(waiting, (fits - n, i, at + fits))
            n = fits
        placed.append((i, at, n, len(owner) + best, size[best] - room[best]))
        room[best] -= n
        cost[best] += linear * n + quadratic * n * n
    return np.concatenate([*out, np.array(placed, np.int64).reshape(-1, 5)])


def _packed(batches: Iterator[pa.RecordBatch], tokenizer: str, capacity: int, end_id: int, linear: float, quadratic: float) -> Iterator[pa.RecordBatch]:
    encode = word_tokenizer(tokenizer).encode
    sequences = TaskContext.get().partitionId() << 36
    for batch in batches:
        for part, data, offsets in text_blocks(batch, most=GROUP_BYTES):
            ids, first = encode(data, offsets)
            ids = np.insert(ids, first[1:], end_id).astype("<u4")
            first = first + np.arange(len(first))
            lengths = np.diff(first)
            document, start, length, sequence, offset = balance(lengths, capacity, linear, quadratic).T
            order = np.lexsort((start, document))  # the pieces then follow each other in the ids, without a gap
            ends = np.concatenate([[0], np.cumsum(length[order])])
            for i in range(0, len(order), 2000):
                own = order[i : i + 2000]
                cuts = ends[i : i + len(own) + 1]
                content = pa.Array.from_buffers(pa.binary(), len(own), [None, pa.py_buffer(((cuts - cuts[0]) * 4).astype(np.int32)), pa.py_buffer(ids[cuts[0] : cuts[-1]])])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(document[own])), *(pa.array(x[own]) for x in (start, length, lengths[document], sequence + sequences, offset)), content],
                    ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
                )
            sequences += int(sequence.max()) + 1


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 1, linear: float = 1.0, quadratic: float = 1 / 2048) -> DataFrame:
    """Pack the texts of ``docs`` into sequences of at most ``capacity`` tokens.

    Every document's ids are followed by ``end_id``; a null or empty text is
    that id alone. Returns one row per piece: doc_id, start (ids of the document
    before it), length, doc_tokens, sequence_id, offset (in the sequence) and
    ids (little-endian unsigned 32-bit). Documents are packed where they are
    read, in groups of about eight megabytes, without a shuffle. Rows are
    independent, so a repeated doc_id is packed as often as it occurs.
    ``capacity`` must be a power of two.
    """
    if capacity < 1 or capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")
    ship_library(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(partial(_packed, tokenizer=tokenizer, capacity=capacity, end_id=end_id, linear=linear, quadratic=quadratic), _PIECES)


def packed_digest(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Where every piece of every document went, with a checksum instead of its ids."""
    return pack_documents(docs, tokenizer).select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def default_tokenizer() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table packed into sequences of 2048 tokens."""
    return packed_digest(spark.read.parquet(f"{folder}/documents.parquet"), default_tokenizer())
