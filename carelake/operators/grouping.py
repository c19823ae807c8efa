"""Grouping building blocks shared by the reports.

All of them are plain aggregations, so Spark combines partial results on the
map side before the shuffle; a key holding a large share of the rows costs
one partial row per task, not one task full of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def modal(df: DataFrame, keys: Sequence[str], value: str, out_col: str) -> DataFrame:
    """The most frequent non-null ``value`` per key; ties go to the smallest value.

    Two aggregations: counts per (key, value), then the best (count, value)
    pair per key through ``min`` over a struct, which combines partially.
    """
    counts = (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    best = F.min(F.struct((-F.col("_n")).alias("_neg"), F.col(value).alias("_v")))
    return counts.groupBy(*keys).agg(best["_v"].alias(out_col))


def sorted_ids(col: str) -> Column:
    """Ascending list of the ids in a group."""
    return F.array_sort(F.collect_list(F.col(col)))


def duplicate_groups(
    df: DataFrame,
    keys: Sequence[Column],
    key_names: Sequence[str],
    id_col: str,
    extra: dict[str, Column] | None = None,
) -> DataFrame:
    """Groups of rows sharing ``keys`` with more than one row.

    Counting happens first; ids are only gathered for groups that really are
    duplicates, found by a semi join, so a hot key with one row never builds a
    list and singleton groups never leave the partial aggregation.
    """
    keyed = df.select(*[k.alias(n) for k, n in zip(keys, key_names)], "*")
    dup_keys = (
        keyed.groupBy(*key_names)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select(*key_names)
    )
    members = keyed.join(dup_keys, list(key_names), "left_semi")
    aggs = [F.count(F.lit(1)).alias("_count"), sorted_ids(id_col).alias("_ids")]
    for name, agg in (extra or {}).items():
        aggs.append(agg.alias(name))
    return members.groupBy(*key_names).agg(*aggs)


def share_of_total(value: Column) -> Column:
    """Grand total of ``value`` across all rows of an aggregated result.

    Use only on results that are already grouped to a bounded number of rows
    (methods, departments, hours): the empty window gathers them in one task.
    """
    return F.sum(value).over(Window.partitionBy())


def count_where(pred: Column) -> Column:
    return F.count(F.when(pred, F.lit(1)))
