"""What the handlers write: snapshots, appends, audit rows, exports."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from carelake.plans import export
from carelake.plans.changes import accounts, appointments, payments
from carelake.sinks.versions import VersionedTables
from carelake.sinks.writes import ChangeOutputs
from carelake.sources.schemas import SCHEMAS
from carelake.sources.tables import Tables


def test_payment_outputs_are_consistent(spark, sf01, scratch_dir):
    t = Tables(spark, sf01)
    decisions = payments.payments_apply(t).checkpoint(eager=True)
    paths = payments.write_payment_outputs(t, decisions, ChangeOutputs(scratch_dir))
    bills = spark.read.parquet(paths["bills"])
    added = spark.read.parquet(paths["payments_added"])
    audit = spark.read.parquet(paths["audit"])
    rejected = spark.read.parquet(paths["rejected"])
    accepted = decisions.where("accepted")
    # Only changed bills are written; merged with the stored ones they make up the whole table.
    changed = accepted.select("bill_id").distinct()
    assert bills.count() == changed.count() and bills.join(changed, "bill_id", "left_anti").count() == 0
    merged = VersionedTables(scratch_dir).tables(t)
    want = t.bills.join(accepted.groupBy("bill_id").agg(F.sum("amount").alias("add")), "bill_id", "left").fillna(0, ["add"])
    rows = lambda df: sorted(map(tuple, df.collect()))
    assert rows(merged.bills.select("bill_id", "paid_amount", "balance")) == rows(want.selectExpr("bill_id", "paid_amount + add", "balance - add"))
    assert rows(merged.bills.join(changed, "bill_id", "left_anti")) == rows(t.bills.join(changed, "bill_id", "left_anti"))
    assert merged.payments.count() == t.unique("payments").count() + accepted.count()
    assert added.count() == accepted.count()
    assert rejected.count() == decisions.count() - accepted.count()
    assert added.where(F.col("reference_number").isNull()).count() == 0
    assert added.where(F.col("reference_number").rlike("^AUTO-[0-9A-F]{12}$")).count() > 0
    assert added.select("payment_id").distinct().count() == added.count()
    assert added.join(t.read("payments"), "payment_id", "left_semi").count() == 0
    # Each changed bill's paid amount grew by exactly the accepted amounts.
    grew = (
        bills.alias("n")
        .join(t.bills.alias("o"), "bill_id")
        .join(added.groupBy("bill_id").agg(F.sum("amount").alias("add")), "bill_id")
        .where(F.col("n.paid_amount") != F.col("o.paid_amount") + F.col("add"))
    )
    assert grew.count() == 0
    assert audit.schema.fieldNames() == SCHEMAS["audit_logs"].fieldNames()
    changed_bills = added.select("bill_id").distinct().count()
    assert audit.count() == added.count() + changed_bills


def test_delete_snapshot_and_survivors(spark, sf01, scratch_dir):
    t = Tables(spark, sf01)
    decisions = appointments.appointment_deletes(t)
    paths = appointments.write_deletes(t, decisions, ChangeOutputs(scratch_dir), "tester")
    allowed = decisions.where("allowed").count()
    assert spark.read.parquet(paths["deleted_appointments"]).count() == allowed
    assert spark.read.parquet(paths["appointments"]).count() == t.appointments.count() - allowed


def test_export_writes_rows_and_metadata(spark, sf01, scratch_dir):
    t = Tables(spark, sf01)
    meta = export.export_report(t, "unpaid_bills", scratch_dir, aging="90+ Days").collect()[0]
    stored, rows = export.read_export(spark, scratch_dir)
    assert rows.count() == meta.row_count
    assert stored.collect()[0].row_count == meta.row_count
    assert json.loads(meta.parameters) == {"aging": "90+ Days"}
    assert {r.aging_bucket for r in rows.select("aging_bucket").distinct().collect()} == {"90+ Days"}


def test_inactivity_dry_run_writes_nothing(spark, sf01, scratch_dir):
    t = Tables(spark, sf01)
    out = ChangeOutputs(os.path.join(scratch_dir, "run"))
    dry = accounts.enforce_inactivity_policy(t, out, dry_run=True).collect()[0]
    assert not os.path.exists(out.root)
    real = accounts.enforce_inactivity_policy(t, out).collect()[0]
    assert dry.accounts == real.accounts
    users = spark.read.parquet(out.path("staff_users"))
    hit = accounts.inactivity_policy(t).select("user_id")
    assert users.join(hit, "user_id", "left_semi").where("is_active").count() == 0
    assert spark.read.parquet(out.path("audit")).count() == real.accounts
