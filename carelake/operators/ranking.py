"""Ranking over a whole relation without funnelling it through one task.

An unpartitioned window (``Window.orderBy`` with no partition) sorts every
row in a single task. The operators here avoid that:

* ``top_with_ties`` finds the value at the cut with a scalar subquery over a
  bounded ``TakeOrderedAndProject`` (each task keeps at most ``n`` rows), keeps
  the rows at or above it, and ranks through the few distinct values above the
  cut (at most ``n`` of them), which are small enough to broadcast.
* ``dense_rank_desc`` / ``row_number_desc`` range-partition the rows (ties are
  split by extra keys, so one hot value cannot fill one task), number them
  inside each sorted partition with an Arrow batch function, and add per-
  partition offsets computed from one summary row per partition.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.session import ensure_checkpoint_dir, ship_library


def top_with_ties(df: DataFrame, value: str, n: int, rank_col: str = "rank") -> DataFrame:
    """Rows whose standard rank by ``value`` descending is at most ``n``.

    Ties at the cut are all kept. Rows with a null value are never ranked.
    """
    if n < 1:
        return df.where(F.lit(False)).withColumn(rank_col, F.lit(None).cast("int"))
    ranked_rows = df.where(F.col(value).isNotNull())
    cut = ranked_rows.orderBy(F.col(value).desc()).limit(n).select(F.min(value)).scalar()
    kept = ranked_rows.where(F.col(value) >= cut)
    # Distinct values at or above the cut: at most n of them.
    levels = kept.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    above = Window.orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    levels = levels.select(
        value, (F.coalesce(F.sum("_n").over(above), F.lit(0)) + 1).cast("int").alias(rank_col)
    )
    return kept.join(F.broadcast(levels), value, "inner")


def _number_partitions(value: str, mode: str, out_schema: T.StructType):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        local = 0
        for pdf in batches:
            if pdf.empty:
                continue
            if mode == "row":
                idx = pd.RangeIndex(local + 1, local + 1 + len(pdf))
                pdf["_local"] = idx.to_numpy()
                local += len(pdf)
            else:
                vals = pdf[value]
                changed = vals.ne(vals.shift())
                if last is not None and len(vals) and vals.iloc[0] == last:
                    changed.iloc[0] = False
                elif last is None:
                    changed.iloc[0] = True
                pdf["_local"] = changed.cumsum().to_numpy() + local
                local = int(pdf["_local"].iloc[-1])
                last = vals.iloc[-1]
            yield pdf
    return run


def _global_number(
    df: DataFrame, value: str, out_col: str, tie_cols: Sequence[str], mode: str, partitions: int | None
) -> DataFrame:
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    ship_library(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order: list[Column] = [F.col(value).desc_nulls_last()] + [F.col(c).asc() for c in tie_cols]
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
    )
    out_schema = T.StructType(ranged.schema.fields + [T.StructField("_local", T.LongType(), False)])
    numbered = ranged.mapInPandas(_number_partitions(value, mode, out_schema), out_schema)
    # Both the per-partition summary and the final join read this; a reliable
    # checkpoint keeps the range boundaries identical for both, even after a
    # lost executor forces recomputation.
    numbered = numbered.checkpoint(eager=True)
    summary = numbered.groupBy("_pid").agg(
        F.max("_local").alias("_count"),
        F.max_by(F.col(value), F.col("_local")).alias("_last"),
        F.min_by(F.col(value), F.col("_local")).alias("_first"),
    )
    w = Window.orderBy("_pid")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    offsets = summary.withColumn("_prev_last", F.lag("_last").over(w)).withColumn(
        "_joined", F.when(F.col("_prev_last") == F.col("_first"), 1).otherwise(0)
    )
    if mode == "row":
        offsets = offsets.withColumn("_offset", F.coalesce(F.sum("_count").over(before), F.lit(0)))
    else:
        # A value spanning a partition boundary counts once.
        offsets = offsets.withColumn(
            "_offset",
            F.coalesce(F.sum("_count").over(before), F.lit(0))
            - F.coalesce(F.sum("_joined").over(w.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0)),
        )
    offsets = offsets.select("_pid", "_offset")
    # One row per partition: bounded by the partition count, safe to broadcast.
    out = numbered.join(F.broadcast(offsets), "_pid").withColumn(
        out_col, (F.col("_offset") + F.col("_local")).cast("int")
    )
    return out.drop("_pid", "_local", "_offset")


def dense_rank_desc(
    df: DataFrame, value: str, out_col: str, tie_cols: Sequence[str], partitions: int | None = None
) -> DataFrame:
    """Dense rank by ``value`` descending over the whole relation.

    ``tie_cols`` must make the order total, so equal values can be split
    across partitions.
    """
    return _global_number(df, value, out_col, tie_cols, "dense", partitions)


def row_number_desc(
    df: DataFrame, value: str, out_col: str, tie_cols: Sequence[str], partitions: int | None = None
) -> DataFrame:
    """Position by ``value`` descending, then ``tie_cols``, over the whole relation."""
    return _global_number(df, value, out_col, tie_cols, "row", partitions)
