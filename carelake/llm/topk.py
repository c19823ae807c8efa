"""Exact top-k search by inner product, with global score histograms.

All scores are integers. For every query the score range is cut into bins and
all rows are counted into them; the bin that holds the k-th best score becomes
the next range, until it is one score wide. A last pass keeps the rows above
that score and, among the rows equal to it, those with the smallest ids. Scores
are computed in every pass and never stored; each task sends only the bins and
rows that can still matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.session import ensure_checkpoint_dir, ship_library

SCALE = 256
BINS = 512
#: Queries that are searched together; they are sent to every task.
QUERY_BLOCK = 4096
_CELLS = 1 << 21


@dataclass
class Search:
    """A block of queries with the score range in which each one's k-th best score lies."""

    ids: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    step: np.ndarray  # scores in a bin
    k: int


def _vectors(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and rows of the vectors of ``width`` components."""
    at = np.flatnonzero(np.diff(column.offsets.to_numpy()) == width)
    values = column.values.to_numpy(zero_copy_only=False)
    return at, values[column.offsets.to_numpy()[at][:, None] + np.arange(width)]


def _scores(batches: Iterator[pa.RecordBatch], search: Search) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row ids and a queries x rows table of scores; a query's own row scores below everything."""
    queries = search.vectors.astype(np.float64)
    for batch in batches:
        at, rows = _vectors(batch.column("vector"), queries.shape[1])
        ids = batch.column("id").to_numpy()[at]
        size = max(1, _CELLS // len(queries))
        for i in range(0, len(at), size):
            own, part = ids[i : i + size], rows[i : i + size]
            if float(np.abs(queries).max(initial=0)) * float(np.abs(part.astype(np.float64)).max(initial=0)) * queries.shape[1] < 2**53:
                scores = (queries @ part.T.astype(np.float64)).astype(np.int64)
            else:  # too large for exact products of doubles
                scores = search.vectors @ part.T
            scores[search.ids[:, None] == own[None]] = np.iinfo(np.int64).min
            yield own, scores


def _histograms(batches: Iterator[pa.RecordBatch], search: Search) -> Iterator[pa.RecordBatch]:
    n = len(search.ids)
    counts = np.zeros(n * (BINS + 1), np.int64)
    base = np.arange(n)[:, None] * (BINS + 1)
    for _, scores in _scores(batches, search):
        bins = (scores - search.low[:, None]) // search.step[:, None]
        inside = (scores >= search.low[:, None]) & (bins >= 0)
        counts += np.bincount((base + np.minimum(bins, BINS))[inside], minlength=len(counts))
    counts = counts.reshape(n, BINS + 1)
    better = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1] - counts
    query, place = np.nonzero((counts > 0) & (better < search.k))
    yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(place), pa.array(counts[query, place])], ["query", "bin", "n"])


def _winners(batches: Iterator[pa.RecordBatch], search: Search) -> Iterator[pa.RecordBatch]:
    best: tuple[np.ndarray, ...] = tuple(np.empty(0, np.int64) for _ in range(3))
    for ids, scores in _scores(batches, search):
        query, row = np.nonzero((scores >= search.low[:, None]) & (scores > np.iinfo(np.int64).min))
        found = (query, ids[row], scores[query, row])
        query, row, score = (np.concatenate(x) for x in zip(best, found, strict=True))
        order = np.lexsort((row, -score, query))
        query, row, score = query[order], row[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        best = tuple(x[rank < search.k] for x in (query, row, score))
    yield pa.RecordBatch.from_arrays([pa.array(search.ids[best[0]], pa.int64()), pa.array(best[1]), pa.array(best[2])], ["query_id", "vec_id", "score"])


def scaled_vectors(rows: DataFrame, id_column: str, vector: str) -> DataFrame:
    """(id, vector) with every component turned into floor(256 * x); unusable vectors are left out."""
    parts = F.col(vector)
    usable = parts.isNotNull() & ~F.exists(parts, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    return rows.where(F.col(id_column).isNotNull() & usable).select(
        F.col(id_column).cast("long").alias("id"), F.transform(parts, lambda x: F.floor(x.cast("double") * SCALE)).alias("vector")
    )


def top_k(rows: DataFrame, is_query: Column, id_column: str = "vec_id", vector: str = "embedding", k: int = 5) -> DataFrame:
    """The ``k`` rows with the highest inner product for every row that meets ``is_query``.

    Returns query_id, rank (from 1), vec_id and score; equal scores are ordered
    by the smaller id, and a query with fewer candidates returns all of them.
    Vectors that are null or hold a null, NaN or infinite component take no
    part; vectors of different lengths are not compared. A row is never its own
    result, nor is a row with the same id. Scores must fit in 64 bits.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    ship_library(spark)
    table = scaled_vectors(rows, id_column, vector).checkpoint()
    queries = scaled_vectors(rows.where(is_query), id_column, vector).groupBy("id").agg(F.min("vector").alias("vector")).withColumn("width", F.size("vector"))
    results = []
    for width, count in sorted((r.width, r.n) for r in queries.groupBy("width").agg(F.count(F.lit(1)).alias("n")).collect()):
        blocks = -(-count // QUERY_BLOCK)
        same = queries.where(F.col("width") == width)
        reach = table.where(F.size("vector") == width).agg(F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)).alias("m")).first().m
        for block in range(blocks):
            chosen = same.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).select("id", "vector").toPandas()
            if len(chosen):
                results.append(_search(table, chosen["id"].to_numpy(np.int64), np.array(chosen["vector"].tolist(), np.int64).reshape(len(chosen), width), reach, k))
    if not results:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _search(table: DataFrame, ids: np.ndarray, vectors: np.ndarray, reach: float, k: int) -> DataFrame:
    """Candidate results of one block of queries: at most k of each task and query."""
    # No score exceeds the product of the two lengths.
    limit = np.ceil(np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1) * reach)).astype(np.int64) + 1
    search = Search(ids, vectors, -limit, -(-(2 * limit + 1) // BINS), k)
    down = Window.partitionBy("query").orderBy(F.desc("bin"))
    while True:
        bins = table.mapInArrow(partial(_histograms, search=search), "query long, bin long, n long").groupBy("query", "bin").agg(F.sum("n").alias("n"))
        reached = bins.withColumn("upto", F.sum("n").over(down)).where(F.col("upto") >= k).groupBy("query").agg(F.max("bin").alias("bin")).toPandas()
        place = np.zeros(len(ids), np.int64)  # with fewer than k candidates, everything from the lowest score up
        place[reached["query"].to_numpy(np.int64)] = reached["bin"].to_numpy(np.int64)
        few = np.ones(len(ids), bool)
        few[reached["query"].to_numpy(np.int64)] = False
        low = np.where(few, search.low, search.low + place * search.step)
        done = few | (search.step == 1)
        search = replace(search, low=low, step=np.where(done, 1, -(-search.step // BINS)))
        if done.all():
            return table.mapInArrow(partial(_winners, search=search), "query_id long, vec_id long, score long")


def nearest_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth row of the embeddings table among all rows."""
    return top_k(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
