"""Near-duplicate documents by fast similarity sketches, banding and exact verification.

A document's set holds the 64-bit hashes of its distinct word shingles. Its
sketch has a fixed number of coordinates. In each hashing round every shingle
is thrown into one coordinate, which keeps the smallest value of the earliest
round that reached it; after as many rounds as there are coordinates, the later
rounds aim at one coordinate each, so that every coordinate fills. Two sketches
agree in a coordinate with a chance equal to the similarity of the sets.

Groups of consecutive coordinates form bands. Documents that share a band are
compared on their full sets, but not all pairs of a crowded band:

1. equal sets are folded into one representative;
2. members of a band are compared with one hub of that band, and the links
   found are contracted into components;
3. only where a band still holds several components, the members outside its
   largest component are compared with the rest. Parity bits rule out most
   pairs of a crowd of half-similar texts: a shingle that only one of two sets
   holds flips one bit, so sets differ in at least as many shingles as bits.

So no link between two components is left out, while the inside of a component
is not expanded into pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.words import LOWER, NOT_SPACE, mix, split_words, text_blocks
from carelake.operators.components import components_of_edges
from carelake.session import ensure_checkpoint_dir, ship_library

SHINGLE_WORDS = 5
#: 40 bands of 5 coordinates: a pair at similarity 0.75 shares a band with a chance of 0.99998.
BANDS, BAND_WIDTH = 40, 5
#: 64-bit words of parity bits kept for each set.
PARITY_WORDS = 16


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of every text, and the first one of each text."""
    words = split_words(LOWER[data], offsets, NOT_SPACE)
    counts = np.diff(words.first)
    n = len(words.hashes)
    codes = np.zeros(n, np.uint64)
    for k in range(min(width, n)):  # a text's last shingles may reach into the next text; they are not used
        codes[: n - k] += mix(words.hashes[k:] + np.uint64(k + 1))
    codes = mix(codes)
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    sets = []
    for i, size in enumerate(sizes):
        at = words.first[i]
        if counts[i] >= width:
            found = np.sort(codes[at : at + size])
            sets.append(found[np.concatenate([[True], found[1:] != found[:-1]])])
        elif size:  # the whole short sequence is one shingle
            own = words.hashes[at : at + counts[i]] + np.arange(1, counts[i] + 1, dtype=np.uint64)
            sets.append(mix(np.sum(mix(own), dtype=np.uint64, keepdims=True) + np.uint64(counts[i])))
        else:
            sets.append(np.empty(0, np.uint64))
    first = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)
    return (np.concatenate(sets) if sets else np.empty(0, np.uint64)), first


def sketches(codes: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    """One row of ``size`` coordinates for each non-empty set."""
    texts = len(first) - 1
    out = np.full((texts, size), np.iinfo(np.uint64).max, np.uint64)
    flat = out.reshape(-1)
    counts = np.diff(first)
    open_texts = np.flatnonzero(counts)
    top = (2 * size).bit_length()
    for turn in range(2 * size):
        if not len(open_texts):
            break
        if len(open_texts) == texts:
            own, row = codes, np.repeat(open_texts, counts)
        else:
            n = counts[open_texts]
            row = np.repeat(open_texts, n)
            own = codes[np.arange(n.sum()) + np.repeat(first[open_texts] - np.cumsum(n) + n, n)]
        thrown = mix(own + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % 2**64))
        place = (thrown >> np.uint64(40)) % np.uint64(size) if turn < size else np.full(len(thrown), turn - size, np.uint64)
        value = (np.uint64(turn) << np.uint64(64 - top)) | (mix(thrown) >> np.uint64(top))
        np.minimum.at(flat, row * size + place.astype(np.int64), value)
        open_texts = open_texts[(out[open_texts] == np.iinfo(np.uint64).max).any(axis=1)]
    return out


def _band_rows(batches: Iterator[pa.RecordBatch], width: int, bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, data, offsets in text_blocks(batch):
            codes, first = shingle_sets(data, offsets, width)
            sizes = np.diff(first)
            sketch = sketches(codes, first, bands * rows).reshape(len(sizes), bands, rows)
            keys = np.zeros((len(sizes), bands), np.uint64)
            for k in range(rows):
                keys = mix(keys + sketch[:, :, k])
            keys = mix(keys + np.arange(1, bands + 1, dtype=np.uint64))
            sums = np.concatenate([np.zeros((1, 2), np.uint64), np.cumsum(np.stack([mix(codes), mix(codes ^ np.uint64(0xA5A5A5A5A5A5A5A5))], 1), axis=0, dtype=np.uint64)])
            prints = (sums[first[1:]] - sums[first[:-1]]).astype(np.uint64).view(np.int64)
            used = np.where(sizes > 0, bands, 0)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array(sizes, pa.int64()),
                    pa.array(prints[:, 0]),
                    pa.array(prints[:, 1]),
                    pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(used)]).astype(np.int32), keys[sizes > 0].reshape(-1).view(np.int64)),
                ],
                ["doc_id", "n_shingles", "print_a", "print_b", "bands"],
            )


def _set_rows(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, data, offsets in text_blocks(batch):
            codes, first = shingle_sets(data, offsets, width)
            packed = pa.Array.from_buffers(pa.large_binary(), len(first) - 1, [None, pa.py_buffer(first * 8), pa.py_buffer(codes)])
            bits = 64 * PARITY_WORDS
            text = np.repeat(np.arange(len(first) - 1), np.diff(first))
            odd = np.bincount(text * bits + (codes % np.uint64(bits)).astype(np.int64), minlength=bits * (len(first) - 1)) & 1
            parity = np.packbits(odd.astype(bool), bitorder="little").view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), packed.cast(pa.binary()), pa.FixedSizeListArray.from_arrays(pa.array(parity), PARITY_WORDS).cast(pa.list_(pa.int64()))], ["doc_id", "codes", "parity"]
            )


def _confirmed(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        left, right = batch.column("codes_a"), batch.column("codes_b")
        keep = np.zeros(batch.num_rows, bool)
        for i in range(batch.num_rows):
            a, b = (np.frombuffer(x[i].as_buffer(), np.uint64) for x in (left, right))
            small, large = (a, b) if len(a) <= len(b) else (b, a)
            at = np.minimum(np.searchsorted(large, small), len(large) - 1)
            both = int(np.count_nonzero(large[at] == small))
            keep[i] = 100 * both >= percent * (len(a) + len(b) - both)
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(keep))


def _verify(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The candidate pairs (a, b) whose full sets are similar enough, as a checkpointed table."""
    joined = (
        pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("codes").alias("codes_a")), "a")
        .join(sets.select(F.col("doc_id").alias("b"), F.col("codes").alias("codes_b")), "b")
        .select("a", "b", "codes_a", "codes_b")
    )
    return joined.mapInArrow(partial(_confirmed, percent=percent), "a long, b long").checkpoint()


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = 75, bands: int = BANDS, band_width: int = BAND_WIDTH) -> DataFrame:
    """Group documents linked, directly or through others, by similar shingle sets.

    ``docs`` needs a unique ``doc_id`` and ``text``; other columns are ignored.
    Two documents are linked if the intersection of their sets is at least
    ``percent`` of the union. A text of fewer than ``width`` words is one
    shingle; a null text or one without words has an empty set and is linked
    with nothing. Returns one row per document: doc_id, n_shingles,
    component_id (the smallest doc_id reachable) and kept (true for that
    document). An empty table gives an empty result.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    ship_library(spark)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    marked = texts.mapInArrow(
        partial(_band_rows, width=width, bands=bands, rows=band_width),
        "doc_id long, n_shingles long, print_a long, print_b long, bands array<long>",
    ).checkpoint()

    same_set = ["print_a", "print_b", "n_shingles"]
    filled = marked.where("n_shingles > 0")
    firsts = filled.groupBy(*same_set).agg(F.min("doc_id").alias("rep")).checkpoint()
    reps = firsts.select(F.col("rep").alias("doc_id"), "n_shingles").join(marked.select("doc_id", "bands"), "doc_id")
    members = reps.select("doc_id", "n_shingles", F.explode("bands").alias("band"))
    crowded = members.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1").select("band")
    members = members.join(crowded, "band").checkpoint()

    wanted = members.select("doc_id").distinct()
    sets = texts.join(wanted, "doc_id", "left_semi").mapInArrow(partial(_set_rows, width=width), "doc_id long, codes binary, parity array<long>").checkpoint()
    alike = f"100 * least(n_a, n_b) >= {int(percent)} * greatest(n_a, n_b)"  # sizes alone rule out other pairs

    # The same order of hubs in all bands makes a pair recur, so that few distinct pairs remain.
    hubs = members.groupBy("band").agg(F.min(F.struct(F.xxhash64("doc_id").alias("order"), "doc_id", "n_shingles")).alias("hub"))
    pairs = (
        members.join(hubs, "band")
        .where("doc_id <> hub.doc_id")
        .select(F.least("doc_id", "hub.doc_id").alias("a"), F.greatest("doc_id", "hub.doc_id").alias("b"), F.col("n_shingles").alias("n_a"), F.col("hub.n_shingles").alias("n_b"))
        .where(alike)
        .select("a", "b")
        .distinct()
    )
    links = _verify(pairs, sets, percent)
    groups = _grouped(wanted, links)

    placed = members.join(groups, "doc_id")
    shares = placed.groupBy("band", "group").agg(F.count(F.lit(1)).alias("n"))
    mixed = shares.groupBy("band").agg(F.max(F.struct("n", "group")).alias("main"), F.count(F.lit(1)).alias("groups")).where("groups > 1")
    mixed = placed.join(mixed.select("band", F.col("main.group").alias("main")), "band")
    mixed = mixed.join(sets.select("doc_id", "parity"), "doc_id")
    # Similar sets differ in at most (100 - percent) of every 100 + percent shingles of both.
    differ = " + ".join(f"bit_count(p_a[{i}] ^ p_b[{i}])" for i in range(PARITY_WORDS))
    pairs = (
        mixed.where("group <> main").select("band", F.col("doc_id").alias("x"), F.col("n_shingles").alias("n_a"), F.col("parity").alias("p_a"), F.col("group").alias("g"))
        .join(mixed.select("band", F.col("doc_id").alias("y"), F.col("n_shingles").alias("n_b"), F.col("parity").alias("p_b"), F.col("group").alias("h"), "main"), "band")
        .where(f"g <> h and (h = main or x < y) and {alike} and {100 + percent} * ({differ}) <= {100 - percent} * (n_a + n_b)")
        .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
        .distinct()
    )
    groups = _grouped(groups, links.unionByName(_verify(pairs, sets, percent)))

    by_set = firsts.join(groups.withColumnRenamed("doc_id", "rep"), "rep", "left").select(*same_set, F.coalesce("group", "rep").alias("group"))
    return (
        marked.select("doc_id", *same_set)
        .join(by_set, same_set, "left")
        .select("doc_id", "n_shingles", F.coalesce("group", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def _grouped(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Every node with the smallest node that the links connect it with."""
    labels = components_of_edges(links, "a", "b")
    return nodes.select("doc_id").join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left").select("doc_id", F.coalesce("component", "doc_id").alias("group")).checkpoint()


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the documents table."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
