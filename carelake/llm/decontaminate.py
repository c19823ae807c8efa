"""Benchmark decontamination with an FM-index over every shard of the corpus.

A benchmark item is searched as windows of consecutive words. A shard is a run
of documents that one task holds in memory. Words that occur in no item cannot
be part of a hit, so a shard is reduced to its runs of item words; over these
runs the task builds an FM-index: the Burrows-Wheeler transform of the runs in
a wavelet tree, whose ranks drive the backward search of all windows at once,
and sampled suffix positions, from which each occurrence is located. The word
ranges found are merged into removal spans for every document.

The windows are gathered by Spark and reach the tasks in blocks of bounded size,
each searched in all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.words import ALNUM, BLOCK_BYTES, LOWER, hash_words, split_words, text_blocks
from carelake.session import ensure_checkpoint_dir, new_run_dir, ship_library

WINDOW = 10
#: Windows, with the items that hold them, that are searched together and sent to every task.
BLOCK_WINDOWS = 1_000_000
#: Words of one index, and the distance of the suffix positions it keeps.
INDEX_WORDS, SAMPLE_EVERY = 1 << 20, 8


class ShardIndex:
    """FM-index over symbols from 1, in runs that are each followed by a 0."""

    def __init__(self, text: np.ndarray, symbols: int):
        order = self._suffix_order(text)
        before = text[order - 1]
        self.below = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=symbols + 1))])
        # Suffixes at the start of a run are always kept: no walk has to cross from one run into another.
        kept = (order % SAMPLE_EVERY == 0) | (before == 0)
        self.kept, self.kept_before, self.positions = kept, np.cumsum(kept) - kept, order[kept]
        self.last = before
        self.levels = []
        for shift in range(int(symbols).bit_length() - 1, -1, -1):
            zero = (before >> shift & 1) == 0
            zeros = np.concatenate([[0], np.cumsum(zero, dtype=np.int32)])
            self.levels.append((shift, zeros, int(zeros[-1])))
            before = np.concatenate([before[zero], before[~zero]])

    @staticmethod
    def _suffix_order(text: np.ndarray) -> np.ndarray:
        """Suffixes in order, by prefix doubling among those still tied. Every 0 is smaller than the next."""
        n = len(text)
        key = np.where(text == 0, np.arange(n), n + text.astype(np.int64))
        order = np.argsort(key, kind="stable")
        key = key[order]
        place, at = np.arange(n), np.arange(n)  # places of suffixes that may be tied
        rank, reach = np.empty(n, np.int64), 1
        while True:
            new = np.concatenate([[True], key[1:] != key[:-1]])
            rank[order[at]] = np.maximum.accumulate(np.where(new, place, 0))
            tied = ~(new & np.concatenate([new[1:], [True]]))
            at = place = at[tied]
            if not len(at):
                return order
            own = order[at]
            key = rank[own] * (n + 1) + rank[own + reach]
            sort = np.argsort(key, kind="stable")
            order[at], key = own[sort], key[sort]
            reach *= 2

    def _rank(self, symbol: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """How often ``symbol`` precedes one of the first ``rows`` suffixes."""
        first = np.zeros_like(rows)
        for shift, zeros, total in self.levels:
            one = (symbol >> shift & 1).astype(bool)
            first = np.where(one, total + first - zeros[first], zeros[first])
            rows = np.where(one, total + rows - zeros[rows], zeros[rows])
        return rows - first

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Occurrences of right-aligned phrases: phrase numbers and text positions."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last))
        live = np.arange(len(phrases))
        for back in range(1, phrases.shape[1] + 1):
            step = live[lengths[live] >= back]
            symbol = phrases[step, -back]
            low[step] = self.below[symbol] + self._rank(symbol, low[step])
            high[step] = self.below[symbol] + self._rank(symbol, high[step])
            live = live[low[live] < high[live]]
        count = (high - low)[live]
        found = np.repeat(live, count)
        row = np.arange(len(found)) + np.repeat(low[live] - np.cumsum(count) + count, count)
        position = np.zeros(len(found), np.int64)
        walking = np.arange(len(found))
        steps = 0
        while len(walking):
            there = self.kept[row[walking]]
            done = walking[there]
            position[done] = self.positions[self.kept_before[row[done]]] + steps
            walking = walking[~there]
            symbol = self.last[row[walking]]
            row[walking] = self.below[symbol] + self._rank(symbol, row[walking])
            steps += 1
        return found, position


@dataclass
class Phrases:
    """Distinct windows of a block of items, as right-aligned rows of word numbers from 1."""

    words: np.ndarray  # sorted hashes of all item words
    windows: np.ndarray
    lengths: np.ndarray
    item_first: np.ndarray  # items of window i: items[item_first[i]:item_first[i + 1]]
    items: np.ndarray


def _item_windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Every window of every item; an item with fewer words is one window, one without words has none."""
    for batch in batches:
        found = hash_words(batch.column("text").to_pylist(), ALNUM)
        rows = []
        for i, item in enumerate(batch.column("item").to_pylist()):
            own = found.hashes[found.first[i] : found.first[i + 1]]
            rows += [(own[at : at + window].tobytes(), item) for at in range(max(1, len(own) - window + 1) if len(own) else 0)]
        words, items = zip(*rows, strict=True) if rows else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array(items, pa.string())], ["words", "item"])


def phrases_of(windows: list[bytes], items: list[str | None], window: int) -> Phrases:
    """A block of windows, each given as the hashes of its words, with the item that holds it."""
    coded = pa.array(windows, pa.binary()).dictionary_encode()
    distinct, which = coded.dictionary.to_pylist(), coded.indices.to_numpy(zero_copy_only=False)
    lengths = np.array([len(w) // 8 for w in distinct], np.int64)
    words, numbers = np.unique(np.frombuffer(b"".join(distinct), np.uint64), return_inverse=True)
    row = np.repeat(np.arange(len(distinct)), lengths)
    place = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    table = np.zeros((len(distinct), window), np.int64)
    table[row, window - lengths[row] + place] = numbers + 1
    names = np.array(items, object)
    named = np.flatnonzero([n is not None for n in items])
    order = named[np.argsort(which[named], kind="stable")]
    return Phrases(words, table, lengths, np.concatenate([[0], np.cumsum(np.bincount(which[named], minlength=len(distinct)))]), names[order])


def _runs(symbols: np.ndarray, text: np.ndarray, least: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of runs of item words within a text; longer ones than an index are cut with an overlap."""
    known = symbols > 0
    starts = np.flatnonzero(known & np.concatenate([[True], ~known[:-1] | (text[1:] != text[:-1])]))
    ends = np.flatnonzero(known & np.concatenate([~known[1:] | (text[1:] != text[:-1]), [True]])) + 1
    keep = ends - starts >= least
    starts, ends = starts[keep], ends[keep]
    pieces = -(-np.maximum(ends - starts - window + 1, 1) // INDEX_WORDS)
    part = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts = np.repeat(starts, pieces) + part * INDEX_WORDS
    return starts, np.minimum(np.repeat(ends, pieces), starts + INDEX_WORDS + window - 1)


def _searched(batches: Iterator[pa.RecordBatch], phrases: Phrases) -> Iterator[pa.RecordBatch]:
    window = phrases.windows.shape[1]
    for batch in batches:
        for part, data, offsets in text_blocks(batch, most=16 * BLOCK_BYTES):
            words = split_words(LOWER[data], offsets, ALNUM)
            counts = np.diff(words.first)
            n = len(words.hashes)
            text = np.repeat(np.arange(part.num_rows), counts)
            marks, pairs = np.zeros(n + 1, np.int64), []
            if len(phrases.words) and n:
                at = np.minimum(np.searchsorted(phrases.words, words.hashes), len(phrases.words) - 1)
                symbols = np.where(phrases.words[at] == words.hashes, at + 1, 0)
                starts, ends = _runs(symbols, text, int(phrases.lengths.min()), window)
                sizes = ends - starts + 1
                upto = np.cumsum(sizes)
                begin = 0
                while begin < len(starts):
                    stop = max(begin + 1, int(np.searchsorted(upto, (upto[begin - 1] if begin else 0) + INDEX_WORDS, side="right")))
                    size = sizes[begin:stop]
                    place = np.arange(size.sum()) + np.repeat(starts[begin:stop] - np.cumsum(size) + size, size)
                    run = symbols[np.minimum(place, n - 1)]
                    run[np.cumsum(size) - 1] = 0
                    found, position = ShardIndex(run, len(phrases.words)).search(phrases.windows, phrases.lengths)
                    np.add.at(marks, place[position], 1)
                    np.add.at(marks, place[position] + phrases.lengths[found], -1)
                    pairs.append(np.unique(text[place[position]] * len(phrases.lengths) + found))
                    begin = stop
            hit = np.cumsum(marks[:-1]) > 0
            edge = np.concatenate([[True], text[1:] != text[:-1]]) if n else np.empty(0, bool)
            begins = np.flatnonzero(hit & (edge | ~np.concatenate([[False], hit[:-1]]))) if n else np.empty(0, int)
            closes = np.flatnonzero(hit & np.concatenate([edge[1:] | ~hit[1:], [True]])) + 1 if n else np.empty(0, int)
            shift = words.first[text[begins]] if len(begins) else np.empty(0, int)
            items: dict[int, set[str]] = {}
            for pair in np.concatenate(pairs).tolist() if pairs else []:
                i, w = divmod(pair, len(phrases.lengths))
                items.setdefault(i, set()).update(phrases.items[phrases.item_first[w] : phrases.item_first[w + 1]])
            spans = pa.StructArray.from_arrays([pa.array(begins - shift, pa.int64()), pa.array(closes - shift, pa.int64())], ["start", "stop"])
            yield pa.RecordBatch.from_arrays(
                [
                    *(part.column(c) for c in part.schema.names if c != "text"),
                    pa.array(counts, pa.int64()),
                    pa.ListArray.from_arrays(np.searchsorted(begins, words.first).astype(np.int32), spans),
                    pa.array([sorted(items.get(i, ())) for i in range(part.num_rows)], pa.list_(pa.string())),
                ],
                [*(c for c in part.schema.names if c != "text"), "n_words", "spans", "items"],
            )


_MERGED_SPANS = """
aggregate(array_sort(flatten(collect_list(spans))), cast(array() as array<struct<start: bigint, stop: bigint>>), (done, s) ->
  if(size(done) > 0 and s.start <= element_at(done, -1).stop,
     concat(slice(done, 1, size(done) - 1), array(named_struct('start', element_at(done, -1).start, 'stop', greatest(element_at(done, -1).stop, s.stop)))),
     concat(done, array(s))))
"""


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """Find every place where ``window`` consecutive words of a benchmark item occur in a document.

    A-Z are lower-cased; a word is a run of digits, a-z and non-ASCII
    characters. An item with fewer words than a window is searched whole.
    Returns one row per document: doc_id, n_words, spans (merged word ranges to
    remove, stop excluded) and items (sorted ids of the items found). A null or
    empty text has no words; null items and items without words find nothing;
    a match of an item with a null id gives spans only. Repeated rows and ids are
    rows of their own. A large benchmark is searched in blocks of about
    ``block_windows`` windows, with the same result.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    ship_library(spark)
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("string").alias("text")).where("text is not null")
    windows = items.mapInArrow(partial(_item_windows, window=window), "words binary, item string").distinct().checkpoint()
    blocks = max(1, -(-windows.count() // block_windows))
    block = F.pmod(F.xxhash64("words", "item"), F.lit(blocks))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    results = "n_words long, spans array<struct<start: bigint, stop: bigint>>, items array<string>"

    def phrases(number: int) -> Phrases:
        own = windows.where(block == number).toArrow()
        return phrases_of(own["words"].to_pylist(), own["item"].to_pylist(), window)

    if blocks == 1:
        return texts.mapInArrow(partial(_searched, phrases=phrases(0)), f"doc_id long, {results}")
    # A row is known by its id and text; equal rows have equal results and are counted.
    folder = new_run_dir(spark, "contamination")
    texts = texts.withColumn("content", F.md5("text"))
    for number in range(blocks):
        found = texts.mapInArrow(partial(_searched, phrases=phrases(number)), f"doc_id long, content string, {results}")
        found.withColumn("block", F.lit(number)).write.parquet(f"{folder}/{number}")
    found = spark.read.parquet(*(f"{folder}/{number}" for number in range(blocks)))
    once = found.groupBy("doc_id", "content", "block").agg(*(F.first(c).alias(c) for c in ("n_words", "spans", "items")), F.count(F.lit(1)).alias("copies"))
    merged = once.groupBy("doc_id", "content").agg(
        F.first("n_words").alias("n_words"), F.expr(_MERGED_SPANS).alias("spans"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"), F.first("copies").alias("copies")
    )
    return merged.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("doc_id", "n_words", "spans", "items")


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Counts of hit words and items for every document, with a fingerprint of its items."""
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        F.expr("aggregate(spans, 0L, (n, s) -> n + s.stop - s.start)").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
        "spans",
    )


def contamination_job(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in the documents table."""
    return contamination_report(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
