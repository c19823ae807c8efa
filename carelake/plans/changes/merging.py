"""Merging double registrations: the oldest record of a person takes over what the others hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.plans.security import name_key
from carelake.session import ensure_checkpoint_dir, new_run_dir
from carelake.sinks.writes import ChangeOutputs, audit_frame, audit_ids, kv_text, run_instant
from carelake.sources.tables import Tables


def double_registrations(t: Tables) -> DataFrame:
    """(patient_id, survivor) of all records whose names and birth date another record repeats."""
    people = t.patients.select("patient_id", name_key("first_name").alias("_first"), name_key("last_name").alias("_last"), "dob")
    person = ["_first", "_last", "dob"]
    several = people.dropna().groupBy(*person).agg(F.min("patient_id").alias("survivor"), F.max("patient_id").alias("_other")).where("survivor < _other")
    return people.join(several, person).select("patient_id", "survivor")


def merged_patients(t: Tables, members: DataFrame) -> DataFrame:
    """One row per survivor: the ids merged into it and all policies, of which one stays primary."""
    merged = members.join(t.patients.select("patient_id", "coverage"), "patient_id").groupBy("survivor").agg(
        F.array_sort(F.collect_list(F.when(F.col("patient_id") != F.col("survivor"), F.col("patient_id")))).alias("merged_ids"),
        F.array_sort(F.flatten(F.collect_list("coverage"))).alias("coverage"),
    )
    merged = merged.withColumn("primary_policy_id", F.expr("array_max(transform(filter(coverage, p -> p.is_primary), p -> p.policy_id))"))
    keep = lambda p: p.withField("is_primary", F.coalesce(p["is_primary"], F.lit(False)) & p["policy_id"].eqNullSafe(F.col("primary_policy_id")))
    return merged.withColumn("coverage", F.transform("coverage", keep))


def merge_summary(t: Tables, members: DataFrame, merged: DataFrame) -> DataFrame:
    """Each survivor as it stands after the merge."""
    visits = t.appointments.groupBy("patient_id").agg(F.count(F.lit(1)).alias("visits"))
    owed = t.bills.where("bill_status is null or bill_status <> 'Paid'").groupBy("patient_id").agg(F.sum("balance").alias("owed"))
    held = members.join(visits, "patient_id", "left").join(owed, "patient_id", "left").groupBy("survivor").agg(F.sum("visits").alias("visits"), F.sum("owed").alias("owed"))
    return merged.join(held, "survivor").select(
        F.col("survivor").alias("patient_id"), "merged_ids", F.coalesce("visits", F.lit(0)).cast("long").alias("visits"),
        F.coalesce("owed", F.lit(0)).cast("decimal(18,2)").alias("open_balance"), F.size("coverage").cast("long").alias("policies"), "primary_policy_id",
    )


def write_merge(t: Tables, members: DataFrame, merged: DataFrame, out: ChangeOutputs, actor_user_id: int = 1) -> dict[str, str]:
    """Write patients, visits and bills after the merge, and an audit row per merged record.

    ``actor_user_id`` is the account that merges, by default the integration account.
    """
    gone = members.where("patient_id <> survivor")
    new = merged.select(F.col("survivor").alias("patient_id"), F.col("coverage").alias("_coverage"))
    patients = t.patients.join(gone, "patient_id", "left_anti").join(new, "patient_id", "left").withColumn("coverage", F.coalesce("_coverage", "coverage"))

    def handed_over(name: str) -> str:
        rows = t.read(name)
        moved = rows.join(gone, "patient_id", "left").withColumn("patient_id", F.coalesce("survivor", "patient_id"))
        return out.write(moved.select(rows.columns), name)

    audit = audit_frame(
        gone, audit_ids(t.read("audit_logs"), "merged patients", F.col("patient_id")), F.lit(actor_user_id), "Patients", "DELETE",
        kv_text([("PatientID", F.col("patient_id"))]), kv_text([("PatientID", F.col("survivor"))]), run_instant(),
    )
    return {
        "patients": out.write(patients.select(t.patients.columns), "patients"),
        "appointments": handed_over("appointments"), "bills": handed_over("bills"), "audit": out.write(audit, "audit"),
    }


def patient_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all double registrations, write the tables after it, return the survivors."""
    ensure_checkpoint_dir(spark)
    t = Tables(spark, data_dir)
    members = double_registrations(t).checkpoint()
    merged = merged_patients(t, members).checkpoint()
    write_merge(t, members, merged, ChangeOutputs(new_run_dir(spark, "patient_merge")))
    return merge_summary(t, members, merged)
