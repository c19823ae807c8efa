"""Training order: token sequences in shards, at the places a keyed permutation gives them.

Documents are turned into one stream of token ids in every task that reads them,
cut into sequences of fixed length. All sequences are numbered without gaps. A
Feistel network over the smallest power of four that covers the count, walked
along its cycles until it lands inside the count, maps every number to a global
slot; the same key always gives the same order, and no table of the permutation
is kept. Each shard file holds a fixed range of slots in order, as records of
fixed length, so a reader finds slot n in record n mod size of shard n div size
and can go on from any slot.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.llm.packing import default_tokenizer
from carelake.llm.tokens import word_tokenizer
from carelake.llm.words import mix, text_blocks
from carelake.session import new_run_dir, ship_library

SEQUENCE = 2048
SHARD = 4096
ROUNDS = 6


def permuted(numbers: np.ndarray, count: int, key: int) -> np.ndarray:
    """The slots of ``numbers`` under the keyed permutation of 0 to ``count`` - 1."""
    half = max(1, (max(1, count - 1).bit_length() + 1) // 2)
    low = np.uint64((1 << half) - 1)
    shift = np.uint64(half)
    out = numbers.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> shift, out[walking] & low
        for turn in range(ROUNDS):
            secret = np.uint64((key * ROUNDS + turn + 1) * 0x9E3779B97F4A7C15 % 2**64)
            left, right = right, left ^ (mix(right + secret) & low)
        out[walking] = (left << shift) | right
        walking = walking[out[walking] >= count]
    return out.astype(np.int64)


def _sequences(batches: Iterator[pa.RecordBatch], tokenizer: str, length: int, end_id: int) -> Iterator[pa.RecordBatch]:
    encode, part, number = word_tokenizer(tokenizer).encode, TaskContext.get().partitionId(), 0
    rest = np.empty(0, "<u2")

    def records(ids: np.ndarray, real: np.ndarray) -> pa.RecordBatch:
        n = len(real)
        content = pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer((np.arange(n + 1) * length * 2).astype(np.int32)), pa.py_buffer(ids)])
        return pa.RecordBatch.from_arrays([pa.array(np.full(n, part), pa.int32()), pa.array(np.arange(number, number + n)), pa.array(real, pa.int32()), content], ["part", "number", "length", "ids"])

    for batch in batches:
        for _, data, offsets in text_blocks(batch):
            ids, first = encode(data, offsets)
            if len(ids) and ids.max() >= 1 << 16:
                raise ValueError("token ids do not fit in 16 bits")
            rest = np.concatenate([rest, np.insert(ids, first[1:], end_id).astype("<u2")])
            whole = len(rest) // length
            yield records(np.ascontiguousarray(rest[: whole * length]), np.full(whole, length))
            number += whole
            rest = rest[whole * length :].copy()
    if len(rest):
        yield records(np.concatenate([rest, np.full(length - len(rest), end_id, "<u2")]), np.array([len(rest)]))


def _slots(batches: Iterator[pa.RecordBatch], count: int, key: int, shard: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slot = permuted(batch.column("sequence").to_numpy(), count, key)
        yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(slot // shard), *(batch.column(c) for c in ("sequence", "length", "ids"))], ["slot", "shard", "sequence", "length", "ids"])


def write_training_order(docs: DataFrame, tokenizer: str, folder: str, key: int = 1, length: int = SEQUENCE, shard: int = SHARD, end_id: int = 1) -> DataFrame:
    """Write the texts of ``docs`` as shuffled fixed-length sequences and return them.

    Below ``folder``, ``sequences`` keeps the unshuffled sequences and
    ``shards/shard=<n>`` holds one file with slots n * ``shard`` onwards, in
    order. Every document's ids are followed by ``end_id``, which also fills
    the last sequence of each reading task; ``length`` of a row counts its
    real ids. Returns slot, sequence (its number before shuffling), length,
    ids (little-endian unsigned 16-bit, always full length) and shard. Null and
    empty texts add only ``end_id``; an empty table gives no sequences.
    """
    spark = docs.sparkSession
    ship_library(spark)
    texts = docs.select(F.col("text").cast("string").alias("text"))
    cut = texts.mapInArrow(partial(_sequences, tokenizer=tokenizer, length=length, end_id=end_id), "part int, number long, length int, ids binary")
    cut.write.option("compression", "zstd").parquet(f"{folder}/sequences")
    stored = spark.read.schema("part int, number long, length int, ids binary").parquet(f"{folder}/sequences")
    # One row for each task that wrote sequences: small enough to send to all tasks, whatever the data.
    parts = stored.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    count = parts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first().n
    numbered = stored.join(F.broadcast(before), "part").select((F.col("before") + F.col("number")).alias("sequence"), "length", "ids")
    placed = numbered.mapInArrow(partial(_slots, count=count, key=key, shard=shard), "slot long, shard long, sequence long, length int, ids binary")
    ranges = placed.repartitionById(max(1, -(-count // shard)), F.col("shard").cast("int"))
    ranges.sortWithinPartitions("shard", "slot").write.option("compression", "zstd").partitionBy("shard").parquet(f"{folder}/shards")
    return spark.read.schema("slot long, sequence long, length int, ids binary, shard long").parquet(f"{folder}/shards")


def read_from(spark: SparkSession, folder: str, slot: int, shard: int = SHARD) -> DataFrame:
    """The sequences from ``slot`` on, for resuming; earlier shards are not opened."""
    rows = spark.read.schema("slot long, sequence long, length int, ids binary, shard long").parquet(f"{folder}/shards")
    return rows.where((F.col("shard") >= slot // shard) & (F.col("slot") >= slot))


def training_order_job(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table written in training order: the place and checksum of every sequence."""
    written = write_training_order(spark.read.parquet(f"{folder}/documents.parquet"), default_tokenizer(), new_run_dir(spark, "training_order"))
    return written.select("slot", "shard", (F.col("slot") % SHARD).alias("record"), "sequence", "length", F.crc32("ids").alias("ids_crc32"))
