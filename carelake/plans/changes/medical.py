"""Inserts, updates and deletes of medical records under the record rules.

Edits of one visit apply in order of arrival, each to the state that the
accepted ones before it left. A null field of an update leaves the stored value.
Rules, first failing wins:

* insert - 'visit_not_completed' (visit unknown or not Completed),
  'blank_diagnosis', 'blank_plan', 'record_id_taken' (the id belongs to another
  visit), 'has_record' (the visit has a record at that moment);
* update - 'unknown_record' (also one deleted before), 'visit_changed' (a
  record's visit is fixed), 'blank_diagnosis';
* delete - 'unknown_record', 'too_old' (the record is older than seven days when
  the request arrives).
"""

from __future__ import annotations

import datetime as dt
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.operators.ordered import fold_in_order
from carelake.session import ensure_checkpoint_dir, new_run_dir
from carelake.sinks.writes import ChangeOutputs, audit_frame, audit_ids, kv_text
from carelake.sources.tables import Tables

DELETE_WINDOW_DAYS = 7
FIELDS = ("diagnosis", "notes", "treatment_plan")
DECISION_SCHEMA = (
    "edit_id long, action string, record_id long, visit long, received_at timestamp_ntz, actor_user_id long, reason string, "
    "diagnosis string, notes string, treatment_plan string, created_date timestamp_ntz, old_diagnosis string"
)


def _empty(text) -> bool:
    return pd.isna(text) or not text.strip()


def _apply(state: dict, row: dict, window: dt.timedelta) -> tuple[dict, dict]:
    """Apply one edit to the records of its visit; a stored record only enters the state."""
    action, record, reason = row["action"], row["record_id"], None
    given = {name: None if pd.isna(row[name]) else row[name] for name in FIELDS}
    found = state.get(record)
    after = given | {"created_date": row["received_at"]}
    if action == "STORED":
        pass
    elif action == "INSERT":
        if row["_status"] != "Completed":
            reason = "visit_not_completed"
        elif _empty(given["diagnosis"]):
            reason = "blank_diagnosis"
        elif _empty(given["treatment_plan"]):
            reason = "blank_plan"
        elif row["_elsewhere"]:
            reason = "record_id_taken"
        elif state:
            reason = "has_record"
    elif action not in ("UPDATE", "DELETE"):
        reason = "unknown_action"
    elif found is None:
        reason = "unknown_record"
    elif action == "UPDATE":
        after = found | {name: text for name, text in given.items() if text is not None}
        if row["_elsewhere"]:
            reason = "visit_changed"
        elif _empty(after["diagnosis"]):
            reason = "blank_diagnosis"
    else:
        after = found
        if row["received_at"] - found["created_date"] > window:
            reason = "too_old"
    if reason is None:
        state = {k: v for k, v in state.items() if k != record} if action == "DELETE" else state | {record: after}
    names = ("edit_id", "action", "record_id", "visit", "received_at", "actor_user_id")
    return state, {name: row[name] for name in names} | {"reason": reason, "old_diagnosis": found and found["diagnosis"]} | after


def medical_record_changes(t: Tables, delete_window_days: int = DELETE_WINDOW_DAYS) -> DataFrame:
    """One decision per requested edit, with the record's fields after it (for a delete, the last ones).

    ``visit`` is the visit of the record, or minus the record id if it has none.
    """
    edits = t.unique("record_edits")
    order = F.struct("received_at", "edit_id")
    stored = t.medical_records.select("record_id", F.col("appointment_id").alias("_stored"))
    added = edits.where("action = 'INSERT'").groupBy("record_id").agg(F.min_by("appointment_id", order).alias("_added"))
    edits = edits.join(stored, "record_id", "left").join(added, "record_id", "left")
    home = F.coalesce("_stored", "_added")
    own = F.when(F.col("action") == "INSERT", F.col("appointment_id")).otherwise(home)
    edits = edits.select(
        F.lit(1).alias("_turn"), "edit_id", "received_at", "actor_user_id", "action", "record_id", *FIELDS,
        F.coalesce(own, -F.col("record_id")).alias("visit"),
        F.coalesce(F.col("appointment_id") != home, F.lit(False)).alias("_elsewhere"),
    )
    edits = edits.join(t.appointments.select(F.col("appointment_id").alias("visit"), F.col("status").alias("_status")), "visit", "left")
    touched = edits.select(F.col("visit").alias("appointment_id")).distinct()
    before = t.medical_records.join(touched, "appointment_id", "left_semi").select(
        F.lit(0).alias("_turn"), F.lit(0).cast("long").alias("edit_id"), F.col("created_date").alias("received_at"), F.lit(0).cast("long").alias("actor_user_id"),
        F.lit("STORED").alias("action"), "record_id", *FIELDS, F.col("appointment_id").alias("visit"), F.lit(False).alias("_elsewhere"), F.lit("").alias("_status"),
    )
    step = partial(_apply, window=dt.timedelta(days=delete_window_days))
    decided = fold_in_order(before.unionByName(edits), "visit", ["_turn", "received_at", "edit_id"], lambda row: {}, step, T.StructType.fromDDL(DECISION_SCHEMA))
    return decided.where("action <> 'STORED'")


def write_record_changes(t: Tables, decisions: DataFrame, out: ChangeOutputs) -> dict[str, str]:
    """Write the medical records as the accepted edits leave them, and audit rows."""
    ok = decisions.where("reason is null")
    last = ok.groupBy("record_id").agg(F.max_by(F.struct("action", "visit", *FIELDS, "created_date"), F.struct("received_at", "edit_id")).alias("_new"))
    stored = t.medical_records
    final = stored.join(last, "record_id", "full").where("_new is null or _new.action <> 'DELETE'")
    new = {name: F.col(f"_new.{name}") for name in (*FIELDS, "created_date")} | {"appointment_id": F.col("_new.visit")}
    none = F.array().cast(stored.schema["prescriptions"].dataType)
    # A record that was deleted and entered again keeps no prescriptions of the old one.
    new["prescriptions"] = F.when(F.col("_new.created_date").eqNullSafe(F.col("created_date")), F.col("prescriptions")).otherwise(none)
    final = final.select(*[F.when(F.col("_new").isNotNull(), new[c]).otherwise(F.col(c)).alias(c) if c in new else F.col(c) for c in stored.columns])
    text = lambda diagnosis: kv_text([("RecordID", F.col("record_id")), ("AppointmentID", F.col("visit")), ("Diagnosis", F.coalesce(diagnosis, F.lit("")))])
    old, new_text = F.when(F.col("action") != "INSERT", text("old_diagnosis")), F.when(F.col("action") != "DELETE", text("diagnosis"))
    audit = audit_frame(ok, audit_ids(t.read("audit_logs"), "record edits", F.col("edit_id")), F.col("actor_user_id"), "MedicalRecords", F.col("action"), old, new_text, F.col("received_at"))
    return {"medical_records": out.write(final, "medical_records"), "audit": out.write(audit, "audit")}


def medical_record_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide every requested record edit, write the results, return the decisions."""
    ensure_checkpoint_dir(spark)
    t = Tables(spark, data_dir)
    decisions = medical_record_changes(t).checkpoint(eager=True)
    write_record_changes(t, decisions, ChangeOutputs(new_run_dir(spark, "record_changes")))
    return decisions.select("edit_id", "action", "record_id", "visit", F.col("reason").isNull().alias("accepted"), "reason")
