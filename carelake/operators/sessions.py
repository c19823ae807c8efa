"""Gap-based sessions per key, without one task per key.

A session is a run of events of one key whose consecutive gaps are at most
``gap``. The obvious plan - a window over each key ordered by time - sends
every event of a key to one task, and one service account can own a large
share of all events. Here events are split into (key, time bucket) groups:

1. each bucket finds gaps to its own previous event;
2. the first event of a bucket takes its previous event time from a small
   per-(key, bucket) summary (the latest time of the key's previous bucket);
3. each event's session start is the latest session start at or before it,
   inside its bucket or carried in from earlier buckets through the summary.

Only the summary (one row per key and bucket) is ordered per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.session import ensure_checkpoint_dir


def gap_sessions(
    events: DataFrame,
    key: str,
    ts: str,
    gap_seconds: int,
    bucket: str = "hour",
    unique_by: str | None = None,
) -> DataFrame:
    """One row per session: key, session_start, session_end, actions.

    ``unique_by`` names an id whose resent copies (identical rows) count
    once; they are dropped inside the (key, bucket) shuffle, which copies
    always share, so no separate shuffle is needed for them.
    """
    ensure_checkpoint_dir(events.sparkSession)
    cols = [F.col(key).alias("_k"), F.col(ts).alias("_t")] + ([F.col(unique_by).alias("_id")] if unique_by else [])
    e = events.select(*cols).withColumn("_b", F.date_trunc(bucket, F.col("_t"))).repartition("_k", "_b")
    if unique_by:
        e = e.dropDuplicates(["_k", "_b", "_id"]).drop("_id")
    in_bucket = Window.partitionBy("_k", "_b").orderBy("_t")
    # The slim bucketed rows feed three branches; the checkpoint keeps their
    # (key, bucket) partitioning, so no branch shuffles them again.
    e = e.withColumn("_prev", F.lag("_t").over(in_bucket)).checkpoint(eager=True)

    summary = e.groupBy("_k", "_b").agg(F.max("_t").alias("_last"))
    per_key = Window.partitionBy("_k").orderBy("_b")
    summary = summary.withColumn("_carry_prev", F.lag("_last").over(per_key))

    e = e.join(summary.select("_k", "_b", "_carry_prev"), ["_k", "_b"], "left")
    prev = F.coalesce(F.col("_prev"), F.col("_carry_prev"))
    gap = F.timestamp_diff("MICROSECOND", prev, F.col("_t"))
    e = e.withColumn("_start", F.when(prev.isNull() | (gap > gap_seconds * 1_000_000), F.col("_t")))
    upto = in_bucket.rowsBetween(Window.unboundedPreceding, 0)
    e = e.withColumn("_own", F.last("_start", ignorenulls=True).over(upto))

    starts = e.groupBy("_k", "_b").agg(F.max("_start").alias("_bucket_start"))
    before = per_key.rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.withColumn("_carry_start", F.last("_bucket_start", ignorenulls=True).over(before))
    e = e.join(starts.select("_k", "_b", "_carry_start"), ["_k", "_b"], "left")

    session = F.coalesce(F.col("_own"), F.col("_carry_start"))
    return (
        e.groupBy(F.col("_k").alias(key), session.alias("session_start"))
        .agg(F.max("_t").alias("session_end"), F.count(F.lit(1)).alias("actions"))
    )
