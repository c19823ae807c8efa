"""Edits of payments and records apply in order; eligible bookings become visits. All rows are made up here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from carelake.plans.changes import eligibility, medical, payments
from carelake.plans.history import record_history
from carelake.plans.retention import read_if_written
from carelake.sinks.writes import ChangeOutputs
from carelake.sources.schemas import SCHEMAS
from carelake.sources.tables import Tables

T0 = dt.datetime(2026, 6, 1, 9)


def at(hours):
    return T0 + dt.timedelta(hours=hours)


@pytest.fixture
def table(spark):
    return lambda name, rows: spark.createDataFrame(rows, SCHEMAS[name])


def test_two_edits_of_one_payment(spark, table, scratch_dir):
    d = Decimal
    edits = [
        (2, at(2), 5, 1, None, d(70), None, None),
        (1, at(1), 5, 1, 10, d(60), None, None),
        (1, at(1), 5, 1, 10, d(60), None, None),
        (3, at(3), 5, 1, 11, d(5), None, None),
        (4, at(4), 5, 1, None, d(0), None, None),
        (5, at(5), 5, 2, None, d(31), None, None),
        (6, at(6), 5, 2, None, None, "Cash", None),
        (7, at(7), 5, 99, None, d(1), None, None),
    ]
    t = Tables(spark, frames={
        "payment_edits": table("payment_edits", edits),
        "payments": table("payments", [(1, 10, T0, d(50), "Card", None), (2, 10, T0, d(20), "Card", None)]),
        "bills": table("bills", [(10, 1, 1, d(100), d(70), d(30), "Partially Paid", T0)]),
        "audit_logs": table("audit_logs", []),
    })
    got = payments.payment_corrections(t).persist()
    assert {r.edit_id: r.reason for r in got.collect()} == {1: None, 2: None, 3: "bill_changed", 4: "amount_not_positive", 5: "over_total", 6: None, 7: "unknown_payment"}
    paths = payments.write_corrections(t, got, ChangeOutputs(scratch_dir))
    (bill,) = spark.read.parquet(paths["bills"]).collect()
    assert (bill.paid_amount, bill.balance, bill.bill_status) == (90, 10, "Partially Paid")
    assert {r.payment_id: (r.amount, r.payment_method) for r in spark.read.parquet(paths["payments"]).collect()} == {1: (70, "Card"), 2: (20, "Cash")}
    audit = spark.read.parquet(paths["audit"]).collect()
    assert sorted(r.table_name for r in audit) == ["Bills"] * 2 + ["Payments"] * 3 and len({r.audit_id for r in audit}) == 5


def test_record_edits_meet_the_state_before_them(spark, table, scratch_dir):
    edits = [
        (1, at(1), 5, "DELETE", 100, None, None, None, None),
        (2, at(2), 5, "UPDATE", 100, None, "Flu", None, None),
        (3, at(3), 5, "INSERT", 200, 1, "Cold", "", "Rest"),
        (4, at(4), 5, "INSERT", 201, 1, "Cold", "", "Rest"),
        (5, at(5), 5, "UPDATE", 200, None, None, "Seen", None),
        (6, at(6), 5, "UPDATE", 200, 2, None, "Seen", None),
        (7, at(7), 5, "DELETE", 101, None, None, None, None),
        (8, at(8), 5, "INSERT", 202, 3, "Cold", "", "Rest"),
        (9, at(9), 5, "UPDATE", 101, 2, " ", None, None),
        (10, at(10), 5, "UPDATE", 999, None, "Flu", None, None),
    ]
    visits = [(i, 1, 1, 1, T0, status, "x") for i, status in ((1, "Completed"), (2, "Completed"), (3, "Scheduled"))]
    t = Tables(spark, frames={
        "record_edits": table("record_edits", edits),
        "appointments": table("appointments", visits),
        "medical_records": table("medical_records", [(100, 1, "Old", "", "Rest", at(-24), []), (101, 2, "Old", "", "Rest", at(-24 * 30), [])]),
        "audit_logs": table("audit_logs", []),
    })
    got = medical.medical_record_changes(t).persist()
    assert {r.edit_id: r.reason for r in got.collect()} == {
        1: None, 2: "unknown_record", 3: None, 4: "has_record", 5: None, 6: "visit_changed", 7: "too_old", 8: "visit_not_completed", 9: "blank_diagnosis", 10: "unknown_record",
    }
    paths = medical.write_record_changes(t, got, ChangeOutputs(scratch_dir))
    rows = {r.record_id: (r.appointment_id, r.diagnosis, r.notes, r.created_date) for r in spark.read.parquet(paths["medical_records"]).collect()}
    assert rows == {101: (2, "Old", "", at(-24 * 30)), 200: (1, "Cold", "Seen", at(3))}
    audit = spark.read.parquet(paths["audit"])
    assert audit.count() == 3
    # The audit rows tell what each record was before, so its history shows updates and ends with the delete.
    assert {a.action_type: (a.old_value is None, a.new_value is None) for a in audit.collect()} == {"INSERT": (True, False), "UPDATE": (False, False), "DELETE": (False, True)}
    history = record_history(t.with_frames(audit_logs=audit)).where("field = 'Diagnosis'").collect()
    assert [(h.record_key, h.value, h.valid_from, h.valid_to) for h in history] == [("200", "Cold", at(3), None)]


def test_only_accepted_bookings_become_visits(spark, sf01, scratch_dir):
    t = Tables(spark, sf01)
    decisions = eligibility.schedule_with_eligibility(t).persist()
    visits = spark.read.parquet(eligibility.write_scheduled(t, decisions, ChangeOutputs(scratch_dir)))
    assert visits.columns == SCHEMAS["appointments"].fieldNames()
    accepted = [r.patient_id for r in decisions.where("accepted").collect()]
    assert sorted(r.patient_id for r in visits.collect()) == sorted(accepted) and decisions.where("not accepted").count() > 0


def test_only_missing_data_counts_as_not_written(spark, tmp_path):
    assert read_if_written(spark, str(tmp_path / "none")) is None
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part.parquet").write_text("not a table")
    with pytest.raises(Exception):
        read_if_written(spark, str(tmp_path / "broken"))
