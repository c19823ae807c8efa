"""Appointment changes: recorded outcomes, lifecycle moves and reschedules,
and deletes.

Requests on one appointment apply in (received_at, request_id) order, each
from the state left by the requests accepted before it. An outcome ends a
visit, so its first valid request decides. Lifecycle moves only ever lead forward,
from Scheduled over In Progress to an end, so the state before any request follows
from the times of at most two moves of its visit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.session import ensure_checkpoint_dir, new_run_dir
from carelake.sinks.writes import ChangeOutputs, audit_frame, audit_ids, kv_text, run_instant
from carelake.sources.requests import requests_of, text_time
from carelake.sources.tables import Tables

STATUSES = ("Scheduled", "In Progress", "Completed", "Cancelled", "No-Show")
TERMINAL = ("Completed", "Cancelled", "No-Show")
OUTCOMES = ("Completed", "No-Show", "Cancelled")

# Where a visit may move from each state. A scheduled visit can also be
# scheduled again (a reschedule), which needs a new date and keeps the state.
MOVES = {
    "Scheduled": ("In Progress", "Cancelled", "No-Show"),
    "In Progress": TERMINAL,
}


def canonical_status(value: Column, allowed=STATUSES) -> Column:
    """The allowed status matching ``value`` ignoring case and trailing blanks, else null."""
    pairs = []
    for s in allowed:
        pairs += [F.lit(s.lower()), F.lit(s)]
    return F.create_map(*pairs)[F.lower(F.rtrim(value))]


def status_requests(t: Tables) -> DataFrame:
    """Distinct, parseable status-change requests with the visit's stored state."""
    req = requests_of(t, "status_change").select(
        "request_id",
        "received_at",
        "actor_user_id",
        F.col("p.appointment_id").alias("appointment_id"),
        F.col("p.new_status").alias("new_status"),
        text_time(F.col("p.new_date")).alias("new_date"),
        F.col("p.reason").alias("reason"),
    )
    visits = t.appointments.select(
        "appointment_id",
        F.col("status").alias("_cur_status"),
        F.col("appointment_date").alias("_cur_date"),
        F.col("reason").alias("_cur_reason"),
        F.lit(True).alias("_known"),
    )
    return req.join(visits, "appointment_id", "left")


# ---------------------------------------------------------------- outcomes
# Reason codes of outcome requests, in the order they are checked.
BAD_APPOINTMENT_ID = 50010
BAD_OUTCOME = 50011
BAD_ACTOR_ID = 50012
UNKNOWN_ACTOR = 50013
UNKNOWN_APPOINTMENT = 50014
NOT_SCHEDULED = 50015
PAID_VISIT_CANCELLED = 50016


def appointment_outcomes(t: Tables) -> DataFrame:
    """Record outcomes (Completed, No-Show, Cancelled) of scheduled visits.

    A visit that has a Paid bill cannot be cancelled; an accepted outcome
    makes the visit terminal, so later requests on it are refused."""
    req = status_requests(t).withColumn("outcome", canonical_status(F.col("new_status"), OUTCOMES))
    users = t.dim("staff_users", "user_id").select(F.col("user_id").alias("actor_user_id"), F.lit(True).alias("_actor_known"))
    paid = (
        t.bills.where(F.col("bill_status") == "Paid")
        .select("appointment_id")
        .distinct()
        .withColumn("_paid_bill", F.lit(True))
    )
    req = req.join(users, "actor_user_id", "left").join(paid, "appointment_id", "left")
    static = (
        F.when(F.col("appointment_id").isNull() | (F.col("appointment_id") <= 0), BAD_APPOINTMENT_ID)
        .when(F.col("outcome").isNull(), BAD_OUTCOME)
        .when(F.col("actor_user_id") <= 0, BAD_ACTOR_ID)
        .when(F.col("_actor_known").isNull(), UNKNOWN_ACTOR)
        .when(F.col("_known").isNull(), UNKNOWN_APPOINTMENT)
    )
    ensure_checkpoint_dir(t.spark)
    checked = req.select(
        "request_id",
        "appointment_id",
        "outcome",
        F.struct("received_at", "request_id").alias("_turn"),
        static.cast("int").alias("_code"),
        F.col("_cur_status").eqNullSafe("Scheduled").alias("_open"),
        (F.col("outcome").eqNullSafe("Cancelled") & F.col("_paid_bill").isNotNull()).alias("_cancels_paid"),
    ).checkpoint()
    deciding = checked.where(F.col("_code").isNull() & F.col("_open") & ~F.col("_cancels_paid"))
    decided = checked.join(deciding.groupBy("appointment_id").agg(F.min("_turn").alias("_decided")), "appointment_id", "left")
    code = (
        F.when(F.col("_code").isNotNull(), F.col("_code"))
        .when(~F.col("_open") | (F.col("_decided") < F.col("_turn")), NOT_SCHEDULED)
        .when(F.col("_cancels_paid"), PAID_VISIT_CANCELLED)
    )
    return decided.select(
        "request_id",
        "appointment_id",
        code.isNull().alias("accepted"),
        code.cast("int").alias("reason_code"),
        F.when(code.isNull(), F.col("outcome")).alias("outcome"),
    )


# ---------------------------------------------------------------- lifecycle moves
def first_move(requests: DataFrame, state: str) -> DataFrame:
    """Per visit, when (``_at``) and where (``_to``) the first legal request moves it on from ``state``."""
    return (
        requests.where(F.col("to_status").isin(*MOVES[state]))
        .groupBy("appointment_id")
        .agg(F.min("_turn").alias("_at"), F.min_by("to_status", "_turn").alias("_to"))
    )


def appointment_status_changes(t: Tables) -> DataFrame:
    """Apply status changes and reschedules under the lifecycle state machine.

    The first legal request moves a scheduled visit on; if that starts the visit, the
    first legal one after it ends it. Both moves are plain minima, so a visit with
    very many requests is summed up in every task before any shuffle.
    """
    ensure_checkpoint_dir(t.spark)
    req = status_requests(t).select(
        "request_id", "received_at", "appointment_id", "new_date", "_cur_status", "_known",
        canonical_status(F.col("new_status")).alias("to_status"),
        F.struct("received_at", "request_id").alias("_turn"),
    ).checkpoint()
    left = first_move(req.where(F.col("_cur_status") == "Scheduled"), "Scheduled")
    req = req.join(left.select("appointment_id", F.col("_at").alias("_left"), F.col("_to").alias("_left_to")), "appointment_id", "left")
    started = (F.col("_cur_status") == "In Progress") | ((F.col("_left_to") == "In Progress") & (F.col("_turn") > F.col("_left")))
    ended = first_move(req.where(started), "In Progress")
    req = req.join(ended.select("appointment_id", F.col("_at").alias("_ended"), F.col("_to").alias("_ended_to")), "appointment_id", "left")

    before = (
        F.when(F.col("_turn") > F.col("_ended"), F.col("_ended_to"))
        .when(F.col("_turn") > F.col("_left"), F.col("_left_to"))
        .otherwise(F.col("_cur_status"))
    )
    to, again = F.col("to_status"), F.col("to_status") == "Scheduled"
    legal = again & (F.col("from_status") == "Scheduled") & F.col("new_date").isNotNull()
    for state, targets in MOVES.items():
        legal = legal | ((F.col("from_status") == state) & to.isin(*targets))
    reason = (
        F.when(F.col("_known").isNull(), "unknown_appointment")
        .when(to.isNull(), "unknown_status")
        .when(F.col("from_status").isin(*TERMINAL), "terminal_state")
        .when(~F.coalesce(legal, F.lit(False)), "invalid_transition")
        .when(again & (F.col("new_date") < F.col("received_at")), "back_dated")
    )
    return req.withColumn("from_status", before).withColumn("reason", reason).select(
        "request_id", "appointment_id", "from_status", "to_status", F.col("reason").isNull().alias("accepted"), "reason",
        F.when(F.col("reason").isNull(), F.col("new_date")).alias("new_date"),
    )


def write_status_changes(t: Tables, decisions: DataFrame, out: ChangeOutputs) -> dict[str, str]:
    """Write the new appointments snapshot and audit rows of real changes."""
    req = status_requests(t).select("request_id", "received_at", "actor_user_id", F.col("reason").alias("_new_reason"))
    ok = decisions.where(F.col("accepted")).join(req, "request_id")
    order = F.struct("received_at", "request_id")
    final = ok.groupBy("appointment_id").agg(
        F.max_by("to_status", order).alias("_status"),
        F.max_by("new_date", F.when(F.col("to_status") == "Scheduled", order)).alias("_date"),  # only a reschedule moves a visit
        F.max_by("_new_reason", F.when(F.col("_new_reason").isNotNull(), order)).alias("_reason"),
        F.max_by("actor_user_id", order).alias("_actor"),
        F.max("request_id").alias("_last"),
    )
    a = t.appointments.join(final, "appointment_id", "left")
    status = F.coalesce("_status", "status")
    date = F.coalesce("_date", "appointment_date")
    reason = F.coalesce("_reason", "reason")
    snapshot = a.select(
        "appointment_id", "patient_id", "doctor_id", "created_by_user_id",
        date.alias("appointment_date"), status.alias("status"), reason.alias("reason"),
    )
    changed = a.where(
        F.col("_last").isNotNull()
        & ((status != F.col("status")) | (date != F.col("appointment_date")) | (reason != F.col("reason")))
    )
    audit = audit_frame(
        changed,
        audit_ids(t.read("audit_logs"), "visits", F.col("_last")),
        F.col("_actor"),
        "Appointments",
        "UPDATE",
        kv_text([("AppointmentID", F.col("appointment_id")), ("Status", F.col("status")), ("Date", F.col("appointment_date")), ("Reason", F.col("reason"))]),
        kv_text([("AppointmentID", F.col("appointment_id")), ("Status", status), ("Date", date), ("Reason", reason)]),
        run_instant(),
    )
    return {"appointments": out.write(snapshot, "appointments"), "audit": out.write(audit, "audit")}


# ---------------------------------------------------------------- deletes
def appointment_deletes(t: Tables) -> DataFrame:
    """Whether each appointment may be deleted, with the first blocking reason."""
    records = t.medical_records.select("appointment_id").distinct().withColumn("_rec", F.lit(True))
    bills = t.bills.select("appointment_id").distinct().withColumn("_bill", F.lit(True))
    a = t.appointments.select("appointment_id", "status").join(records, "appointment_id", "left").join(
        bills, "appointment_id", "left"
    )
    reason = (
        F.when(F.col("status").isin("Scheduled", "In Progress"), "active_status")
        .when(F.col("_rec").isNotNull(), "has_medical_record")
        .when(F.col("_bill").isNotNull(), "has_bill")
    )
    return a.select("appointment_id", reason.isNull().alias("allowed"), reason.alias("reason"))


APPOINTMENT_DELETES_SQL = """
SELECT a.appointment_id,
       NOT (a.status IN ('Scheduled', 'In Progress')
            OR EXISTS (SELECT 1 FROM medical_records m WHERE m.appointment_id = a.appointment_id)
            OR EXISTS (SELECT 1 FROM bills b WHERE b.appointment_id = a.appointment_id)) AS allowed,
       CASE WHEN a.status IN ('Scheduled', 'In Progress') THEN 'active_status'
            WHEN EXISTS (SELECT 1 FROM medical_records m WHERE m.appointment_id = a.appointment_id) THEN 'has_medical_record'
            WHEN EXISTS (SELECT 1 FROM bills b WHERE b.appointment_id = a.appointment_id) THEN 'has_bill' END AS reason
FROM (SELECT DISTINCT * FROM appointments) a
"""


def write_deletes(t: Tables, decisions: DataFrame, out: ChangeOutputs, actor: str) -> dict[str, str]:
    """Snapshot allowed deletes into the deleted-appointments set, then write
    the appointments without them."""
    allowed = decisions.where(F.col("allowed")).select("appointment_id")
    gone = t.appointments.join(allowed, "appointment_id", "left_semi").select("*", run_instant().alias("removed_at"), F.lit(actor).alias("removed_by"))
    deleted_path = out.write(gone, "deleted_appointments")
    kept = t.appointments.join(allowed, "appointment_id", "left_anti")
    return {"deleted_appointments": deleted_path, "appointments": out.write(kept, "appointments")}


# ---------------------------------------------------------------- jobs over a data folder
def appointment_outcomes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    t = Tables(spark, data_dir)
    decisions = appointment_outcomes(t).checkpoint(eager=True)
    out = ChangeOutputs(new_run_dir(spark, "appointment_outcomes"))
    as_changes = decisions.select(
        "request_id", "appointment_id", F.col("outcome").alias("to_status"), "accepted",
        F.lit(None).cast("timestamp_ntz").alias("new_date"),
    )
    write_status_changes(t, as_changes, out)
    return decisions


def appointment_status_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    t = Tables(spark, data_dir)
    decisions = appointment_status_changes(t).checkpoint(eager=True)
    write_status_changes(t, decisions, ChangeOutputs(new_run_dir(spark, "appointment_status_changes")))
    return decisions.drop("new_date")


def appointment_deletes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    t = Tables(spark, data_dir)
    decisions = appointment_deletes(t).checkpoint(eager=True)
    write_deletes(t, decisions, ChangeOutputs(new_run_dir(spark, "appointment_deletes")), spark.sparkContext.sparkUser())
    return decisions


def deleted_appointments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every allowed delete and return the deleted-visits set as
    written: each removed visit's own values with deletion time and actor."""
    ensure_checkpoint_dir(spark)
    t = Tables(spark, data_dir)
    decisions = appointment_deletes(t).checkpoint(eager=True)
    paths = write_deletes(t, decisions, ChangeOutputs(new_run_dir(spark, "deleted_appointments")), spark.sparkContext.sparkUser())
    return spark.read.parquet(paths["deleted_appointments"])
