"""Counts of earlier events per key, without one task per key.

For every event: how many earlier events (strictly earlier time) the same
key had, how many of them carried a flag, and when the latest one was. A
window over each whole key would send a key's full history to one task;
here the history is cut into (key, time bucket) pieces. Inside a piece a
range window counts earlier events; what came before the piece arrives from
a per-(key, bucket) summary, which is small and ordered per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def prior_counts(
    events: DataFrame,
    key: str,
    ts: str,
    flags: Sequence[str] = (),
    bucket: str = "month",
) -> DataFrame:
    """``events`` plus ``prior_n``, ``prior_<flag>`` sums and ``prior_last`` (time
    of the latest earlier event) per row; ``flags`` are 0/1 integer columns."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    e = events.withColumn("_b", F.date_trunc(bucket, F.col(ts))).withColumn(
        "_us", F.timestamp_diff("MICROSECOND", epoch, F.col(ts))
    )
    earlier = Window.partitionBy(key, "_b").orderBy("_us").rangeBetween(Window.unboundedPreceding, -1)
    e = e.withColumn("_in_n", F.count(F.lit(1)).over(earlier)).withColumn("_in_last", F.max(ts).over(earlier))
    for f in flags:
        e = e.withColumn(f"_in_{f}", F.coalesce(F.sum(f).over(earlier), F.lit(0)))

    aggs = [F.count(F.lit(1)).alias("_s_n"), F.max(ts).alias("_s_last")] + [F.sum(f).alias(f"_s_{f}") for f in flags]
    summary = e.groupBy(key, "_b").agg(*aggs)
    before = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        key,
        "_b",
        F.coalesce(F.sum("_s_n").over(before), F.lit(0)).alias("_c_n"),
        F.max("_s_last").over(before).alias("_c_last"),
        *[F.coalesce(F.sum(f"_s_{f}").over(before), F.lit(0)).alias(f"_c_{f}") for f in flags],
    )
    e = e.join(carry, [key, "_b"], "left")
    out = e.withColumn("prior_n", (F.col("_in_n") + F.col("_c_n")).cast("bigint")).withColumn(
        "prior_last", F.coalesce("_in_last", "_c_last")
    )
    for f in flags:
        out = out.withColumn(f"prior_{f}", (F.col(f"_in_{f}") + F.col(f"_c_{f}")).cast("bigint"))
    helper = [c for c in out.columns if c.startswith("_in_") or c.startswith("_c_")] + ["_b", "_us"]
    return out.drop(*helper)
