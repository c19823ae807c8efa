"""Structured Streaming jobs over the clinic tables read as streams.

Each job reads a folder of files as a stream, keeps what must survive a
restart in its checkpoint, and writes every micro-batch with
``foreachBatch`` into partitions named by the batch id. Spark re-runs an
uncommitted batch with the same id after a restart, and the re-run replaces
exactly the partitions it wrote before, so no output is doubled.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carelake.session import new_run_dir
from carelake.sources.requests import valid_json
from carelake.sources.schemas import SCHEMAS
from carelake.sources.tables import Tables, read_if_written

# With a lateness bound, de-duplication state expires and rows later than the
# bound are dropped; without one (the default) every row counts however late
# it comes, and the state keeps every audit id (spread over the state store
# partitions by key).
AUDIT_LATENESS: str | None = None


def table_stream(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A clinic table read as a stream of files with its declared schema.

    ``folder`` holds the table's files and no others.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def stored_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of a data folder read as a stream, be it stored as one file or as a folder of files."""
    # Braces make the path a pattern. Streams refuse the plain path of a single file.
    return table_stream(spark, os.path.join(data_dir, f"{{{name}}}.parquet"), name)


def _overwrite_partitions(df: DataFrame, path: str, *cols: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*cols).parquet(path)


# ---------------------------------------------------------------- audit activity
def start_audit_activity(
    stream: DataFrame, root: str, available_now: bool = True, lateness: str | None = AUDIT_LATENESS
) -> StreamingQuery:
    """Maintain audit counts per (day, action type) from the audit stream.

    Replayed rows are dropped by a de-duplication whose state lives in the
    checkpoint; late rows count in their own day. Each batch stores counts
    per (day, action type, user), partitioned by month, and then recomputes
    and rewrites only the result partitions of the months whose days it
    touched; every other month is left as it is.
    """
    spark = stream.sparkSession
    deltas = os.path.join(root, "deltas")
    result = os.path.join(root, "result")
    if lateness is None:
        events = stream.dropDuplicates(["audit_id"])
    else:
        events = (
            stream.withColumn("_event_time", F.col("action_date").cast("timestamp"))
            .withWatermark("_event_time", lateness)
            .dropDuplicatesWithinWatermark(["audit_id"])
            .drop("_event_time")
        )

    def sink(batch: DataFrame, batch_id: int) -> None:
        counts = (
            batch.groupBy(
                F.to_date("action_date").alias("day"),
                "action_type",
                F.col("performed_by_user_id").alias("user_id"),
            )
            .agg(F.count(F.lit(1)).alias("n"))
            .withColumn("month", F.date_format("day", "yyyy-MM"))
            .withColumn("batch_id", F.lit(batch_id))
        )
        _overwrite_partitions(counts.repartition("month"), deltas, "month", "batch_id")
        touched = spark.read.parquet(deltas).where(F.col("batch_id") == batch_id).select("month").distinct()
        fresh = (
            spark.read.parquet(deltas)
            .join(touched, "month", "left_semi")
            .groupBy("month", "day", "action_type", "user_id")
            .agg(F.sum("n").alias("n"))
            .groupBy("month", "day", "action_type")
            .agg(F.sum("n").cast("bigint").alias("actions"), F.count(F.lit(1)).alias("users"))
        )
        _overwrite_partitions(fresh.repartition("month"), result, "month")

    writer = events.writeStream.foreachBatch(sink).option("checkpointLocation", os.path.join(root, "checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def audit_activity_result(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(os.path.join(root, "result")).select("day", "action_type", "actions", "users")


AUDIT_ACTIVITY_STREAM_SQL = """
SELECT CAST(action_date AS DATE) AS day, action_type, count(DISTINCT audit_id) AS actions,
       count(DISTINCT performed_by_user_id) AS users
FROM audit_logs GROUP BY 1, 2
"""


# ---------------------------------------------------------------- payment totals per bill
def start_payment_totals(stream: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Running paid totals per bill; resent payments count once whenever they arrive."""
    totals = (
        stream.dropDuplicates(["payment_id"])
        .groupBy("bill_id")
        .agg(
            F.sum("amount").cast("decimal(14,2)").alias("paid_total"),
            F.count(F.lit(1)).alias("payment_count"),
            F.max("payment_date").alias("last_payment_date"),
        )
    )
    updates = os.path.join(root, "updates")

    def sink(batch: DataFrame, batch_id: int) -> None:
        _overwrite_partitions(batch.withColumn("batch_id", F.lit(batch_id)), updates, "batch_id")

    writer = (
        totals.writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", os.path.join(root, "checkpoint"))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def payment_totals_result(spark: SparkSession, root: str) -> DataFrame:
    """The latest running total of every bill."""
    u = spark.read.parquet(os.path.join(root, "updates"))
    latest = F.max_by(F.struct("paid_total", "payment_count", "last_payment_date"), "batch_id")
    return u.groupBy("bill_id").agg(latest.alias("t")).select(
        "bill_id", "t.paid_total", "t.payment_count", "t.last_payment_date"
    )


PAYMENT_STREAM_BILL_TOTALS_SQL = """
WITH p AS (SELECT DISTINCT * FROM payments)
SELECT bill_id, CAST(sum(amount) AS DECIMAL(14,2)) AS paid_total, count(*) AS payment_count,
       max(payment_date) AS last_payment_date
FROM p GROUP BY bill_id
"""


# ---------------------------------------------------------------- change-request inbox
# Every this many batches the per-key state is compacted, so a batch reads one
# compacted snapshot plus the deltas written since, not every delta ever written.
COMPACT_EVERY = 10


def _latest_rows(d: DataFrame, key: str) -> DataFrame:
    cols = [c for c in d.columns if c not in (key, "batch_id", "upto")]
    return d.groupBy(key).agg(F.max_by(F.struct(*cols), "batch_id").alias("v")).select(key, "v.*")


def _state(spark: SparkSession, root: str, table: str, key: str, before: int) -> DataFrame | None:
    """The latest change per key made by batches before ``before``."""
    deltas = read_if_written(spark, os.path.join(root, "state", table))
    if deltas is None:
        return None
    compact = read_if_written(spark, os.path.join(root, "state_compact", table))
    upto = 0
    if compact is not None:
        # One row per compaction: a handful of small values.
        found = compact.where(F.col("upto") <= before).agg(F.max("upto")).collect()[0][0]
        upto = found or 0
    recent = deltas.where((F.col("batch_id") >= upto) & (F.col("batch_id") < before))
    if upto:
        base = compact.where(F.col("upto") == upto).drop("upto").withColumn("batch_id", F.lit(-1))
        recent = base.unionByName(recent)
    return _latest_rows(recent, key)


def _compact(spark: SparkSession, root: str, table: str, key: str, batch_id: int) -> None:
    """Write the latest change per key made by batches before ``batch_id``."""
    latest = _state(spark, root, table, key, batch_id)
    if latest is not None:
        _overwrite_partitions(latest.withColumn("upto", F.lit(batch_id)), os.path.join(root, "state_compact", table), "upto")


def _current_state(t: Tables, root: str, batch_id: int) -> Tables:
    """The tables as left by every earlier batch: stored rows with the
    latest change of each bill and appointment applied."""
    spark = t.spark
    frames = {}
    bills = _state(spark, root, "bills", "bill_id", batch_id)
    if bills is not None:
        b = t.bills.join(bills.select("bill_id", *[F.col(c).alias(f"_{c}") for c in bills.columns if c != "bill_id"]), "bill_id", "left")
        frames["bills"] = b.select(
            *[F.coalesce(f"_{c}", c).alias(c) if f"_{c}" in b.columns else F.col(c) for c in t.bills.columns]
        )
    appts = t.appointments
    booked = read_if_written(spark, os.path.join(root, "state", "appointments_added"))
    if booked is not None:
        appts = appts.unionByName(booked.where(F.col("batch_id") < batch_id).drop("batch_id"))
        frames["appointments"] = appts
    visits = _state(spark, root, "appointments", "appointment_id", batch_id)
    if visits is not None:
        a = appts.join(
            visits.select("appointment_id", *[F.col(c).alias(f"_{c}") for c in visits.columns if c != "appointment_id"]),
            "appointment_id",
            "left",
        )
        frames["appointments"] = a.select(
            *[F.coalesce(f"_{c}", c).alias(c) if f"_{c}" in a.columns else F.col(c) for c in t.appointments.columns]
        )
    records = read_if_written(spark, os.path.join(root, "state", "records"))
    if records is not None:
        added = records.where(F.col("batch_id") < batch_id).select("appointment_id")
        frames["medical_records"] = t.medical_records.unionByName(added, allowMissingColumns=True)
    return t.with_frames(**frames)


def route_batch(t: Tables, batch: DataFrame, root: str, batch_id: int) -> None:
    """Ledger, quarantine and per-kind decisions of one batch of requests."""
    from carelake.plans.changes import appointments, payments, records

    spark = t.spark
    if batch_id and batch_id % COMPACT_EVERY == 0:
        _compact(spark, root, "bills", "bill_id", batch_id)
        _compact(spark, root, "appointments", "appointment_id", batch_id)
    batch = batch.withColumn("valid_json", valid_json(F.col("payload"))).persist()
    stamp = F.lit(batch_id).alias("batch_id")
    _overwrite_partitions(batch.select("request_id", "kind", "received_at", "valid_json", stamp), os.path.join(root, "ledger"), "batch_id")
    _overwrite_partitions(batch.where(~F.col("valid_json")).select("*", stamp), os.path.join(root, "quarantine"), "batch_id")

    state = _current_state(t, root, batch_id).with_frames(change_requests=batch.drop("valid_json"))
    decided = {
        "payment": payments.payments_apply(state),
        "status_change": appointments.appointment_status_changes(state),
        "booking": records.book_and_bill(state),
        "clinical_record": records.clinical_record_intake(state),
        "policy": records.insurance_policy_changes(state),
    }
    # Kept for this batch only: each is written, then read again for the state.
    decided = {kind: df.persist() for kind, df in decided.items()}
    for kind, df in decided.items():
        _overwrite_partitions(df.select("*", stamp), os.path.join(root, "decisions", kind), "batch_id")

    # State the next batches start from.
    pay = decided["payment"]
    amounts = payments.payment_requests(state).select("request_id", "received_at")
    last = pay.where(F.col("accepted")).join(amounts, "request_id").groupBy("bill_id").agg(
        F.max_by(F.struct("new_balance", "new_status"), F.struct("received_at", "request_id")).alias("v"),
        F.sum("amount").alias("_added"),
    )
    bills_now = state.bills.select("bill_id", "paid_amount").join(last, "bill_id")
    bill_delta = bills_now.select(
        "bill_id",
        (F.col("paid_amount") + F.col("_added")).cast("decimal(10,2)").alias("paid_amount"),
        F.col("v.new_balance").alias("balance"),
        F.col("v.new_status").alias("bill_status"),
        stamp,
    )
    _overwrite_partitions(bill_delta, os.path.join(root, "state", "bills"), "batch_id")

    moves = decided["status_change"].where(F.col("accepted"))
    req = appointments.status_requests(state).select("request_id", "received_at")
    visits_now = state.appointments.select("appointment_id", "appointment_date")
    visit_delta = (
        moves.join(req, "request_id")
        .groupBy("appointment_id")
        .agg(
            F.max_by("to_status", F.struct("received_at", "request_id")).alias("status"),
            F.max_by("new_date", F.when(F.col("to_status") == "Scheduled", F.struct("received_at", "request_id"))).alias("_date"),
        )
        .join(visits_now, "appointment_id")
        .select("appointment_id", "status", F.coalesce("_date", "appointment_date").alias("appointment_date"), stamp)
    )
    _overwrite_partitions(visit_delta, os.path.join(root, "state", "appointments"), "batch_id")

    recs = decided["clinical_record"].where(F.col("accepted"))
    clinical = records.requests_of(state, "clinical_record").select("request_id", F.col("p.appointment_id").alias("appointment_id"))
    _overwrite_partitions(recs.join(clinical, "request_id").select("appointment_id", stamp), os.path.join(root, "state", "records"), "batch_id")

    # Visits booked in this batch exist for the batches after it.
    new_visits = records.booked_rows(state, decided["booking"], ids_from=t)
    booked_now = new_visits["appointments"].withColumn("batch_id", F.lit(batch_id))
    _overwrite_partitions(booked_now, os.path.join(root, "state", "appointments_added"), "batch_id")
    for df in decided.values():
        df.unpersist()
    batch.unpersist()


def start_change_requests(t: Tables, stream: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Route the request inbox: each request id is processed once, whenever
    its copies arrive; late requests are still processed."""
    unique = stream.dropDuplicates(["request_id"])
    writer = unique.writeStream.foreachBatch(lambda batch, batch_id: route_batch(t, batch, root, batch_id)).option(
        "checkpointLocation", os.path.join(root, "checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ledger(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(os.path.join(root, "ledger")).select("request_id", "kind", "received_at", "valid_json")


CHANGE_REQUEST_STREAM_SQL = """
SELECT DISTINCT request_id, kind, received_at,
       CASE WHEN coalesce(json_valid(payload), false) THEN json_type(payload) = 'OBJECT' ELSE false END AS valid_json
FROM change_requests
"""


# ---------------------------------------------------------------- jobs over a data folder
def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def audit_activity_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the audit trail as a stream to the end and return the maintained counts."""
    root = new_run_dir(spark, "audit_activity_stream")
    _run(start_audit_activity(stored_stream(spark, data_dir, "audit_logs"), root))
    return audit_activity_result(spark, root)


def payment_stream_bill_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read payments as a stream to the end and return the running totals per bill."""
    root = new_run_dir(spark, "payment_stream_bill_totals")
    _run(start_payment_totals(stored_stream(spark, data_dir, "payments"), root))
    return payment_totals_result(spark, root)


def change_request_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the request inbox read as a stream and return its ledger."""
    root = new_run_dir(spark, "change_request_stream")
    t = Tables(spark, data_dir)
    _run(start_change_requests(t, stored_stream(spark, data_dir, "change_requests"), root))
    return ledger(spark, root)
