"""Booking visits only for eligible patients.

Each booking request is checked first on its own fields, then against the
eligibility rule (unknown patient, no live insurance policy, open balance
at or above the limit). A patient without live insurance may still book
when the booking is marked self-pay.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.policies import any_live_policy
from carelake.functions.semantics import DEFAULT_AS_OF, date_lit
from carelake.plans.changes.records import blank
from carelake.session import ensure_checkpoint_dir, new_run_dir
from carelake.sinks.writes import ChangeOutputs, next_ids
from carelake.sources.requests import requests_of, text_time
from carelake.sources.tables import Tables

# Reason codes, in the order they are checked.
PATIENT_NOT_FOUND = 52001
NO_LIVE_INSURANCE = 52002
BALANCE_TOO_HIGH = 52003
BAD_ID = 52006
UNKNOWN_DOCTOR = 52007
PAST_DATE = 52008
BLANK_REASON = 52009
UNKNOWN_USER = 52010


def patient_eligibility(t: Tables, as_of: dt.datetime = DEFAULT_AS_OF, max_balance="1000.00") -> DataFrame:
    """patient_id, live (any policy expiring on or after as-of), open balance."""
    balance = t.bills.where(F.col("bill_status") != "Paid").groupBy("patient_id").agg(F.sum("balance").alias("_open"))
    return t.patients.select(
        "patient_id", any_live_policy(F.col("coverage"), date_lit(as_of)).alias("live")
    ).join(balance, "patient_id", "left").select(
        "patient_id", "live", F.coalesce("_open", F.lit(0)).cast("decimal(12,2)").alias("outstanding"),
        F.lit(True).alias("_known"),
    )


def schedule_with_eligibility(
    t: Tables,
    as_of: dt.datetime = DEFAULT_AS_OF,
    max_balance="1000.00",
    self_pay: bool = False,
) -> DataFrame:
    """Decide each booking request: accepted, or the first failing reason
    code; ``self_pay`` lets patients without live insurance book anyway."""
    req = requests_of(t, "booking").select(
        "request_id",
        "received_at",
        "actor_user_id",
        F.col("p.patient_id").alias("patient_id"),
        F.col("p.doctor_id").alias("doctor_id"),
        text_time(F.col("p.appointment_date")).alias("appointment_date"),
        F.col("p.reason").alias("reason"),
    )
    users = t.dim("staff_users", "user_id").select(F.col("user_id").alias("actor_user_id"), F.lit(True).alias("_usr"))
    docs = t.dim("doctors", "doctor_id").withColumn("_doc", F.lit(True))
    r = (
        req.join(users, "actor_user_id", "left")
        .join(docs, "doctor_id", "left")
        .join(patient_eligibility(t, as_of, max_balance), "patient_id", "left")
    )
    limit = F.lit(max_balance).cast("decimal(12,2)")
    code = (
        F.when(F.col("patient_id").isNull() | (F.col("patient_id") <= 0), BAD_ID)
        .when(F.col("doctor_id").isNull() | (F.col("doctor_id") <= 0), BAD_ID)
        .when(F.col("appointment_date").isNull() | (F.col("appointment_date") < F.col("received_at")), PAST_DATE)
        .when(blank(F.col("reason")), BLANK_REASON)
        .when(F.col("_usr").isNull(), UNKNOWN_USER)
        .when(F.col("_doc").isNull(), UNKNOWN_DOCTOR)
        .when(F.col("_known").isNull(), PATIENT_NOT_FOUND)
        .when(~F.col("live") & F.lit(not self_pay), NO_LIVE_INSURANCE)
        .when(F.col("outstanding") >= limit, BALANCE_TOO_HIGH)
    )
    status = F.when(F.col("_known").isNull(), 1).when(~F.col("live"), 2).when(F.col("outstanding") >= limit, 3).otherwise(0)
    return r.select(
        "request_id",
        "patient_id",
        "doctor_id",
        "actor_user_id",
        "appointment_date",
        "reason",
        code.isNull().alias("accepted"),
        code.cast("int").alias("reason_code"),
        status.cast("int").alias("eligibility_status"),
        (code.isNull() & ~F.coalesce(F.col("live"), F.lit(True))).alias("self_pay"),
        F.col("outstanding"),
    )


def write_scheduled(t: Tables, decisions: DataFrame, out: ChangeOutputs) -> str:
    """Append a Scheduled visit for every accepted request; nothing for a refused one."""
    visits = decisions.where("accepted").select(
        (next_ids(t.read("appointments"), "appointment_id") + F.col("request_id")).alias("appointment_id"),
        "patient_id", "doctor_id", F.col("actor_user_id").alias("created_by_user_id"), "appointment_date", F.lit("Scheduled").alias("status"), "reason",
    )
    return out.write(visits, "appointments_added")


def schedule_with_eligibility_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide every booking request, write the visits booked, return the decisions."""
    ensure_checkpoint_dir(spark)
    t = Tables(spark, data_dir)
    decisions = schedule_with_eligibility(t).checkpoint(eager=True)
    write_scheduled(t, decisions, ChangeOutputs(new_run_dir(spark, "eligible_bookings")))
    return decisions.select("request_id", "patient_id", "accepted", "reason_code", "eligibility_status", "self_pay", "outstanding")
