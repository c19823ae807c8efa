"""Statements, claims, overlapping medicine, record history and merging, on rows made up here and against SQL."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from carelake.plans import history, ledger
from carelake.plans.changes import merging
from carelake.sinks.writes import ChangeOutputs
from carelake.sources.schemas import SCHEMAS
from carelake.sources.tables import Tables
from tests.compare import assert_same

T0 = dt.datetime(2026, 1, 1, 9)
D0 = T0.date()


@pytest.fixture
def tables(spark):
    return lambda **rows: Tables(spark, frames={name: spark.createDataFrame(r, SCHEMAS[name]) for name, r in rows.items()})


def visit(i, patient):
    return (i, patient, 1, 1, T0, "Completed", "x")


def patient(i, first, last, coverage):
    return (i, first, last, D0, "F", None, None, None, None, coverage, T0)


def policy(i, percent, primary, expiry=D0):
    return (i, 1, f"insurer {i}", "n", Decimal(percent), expiry, primary)


@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_money_reports_match_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    t = Tables(spark, data_dir)
    assert_same(ledger.patient_ledger(t), ledger.PATIENT_LEDGER_SQL, data_dir)
    assert_same(ledger.collection_speed(t), ledger.COLLECTION_SPEED_SQL, data_dir)


def test_claims(tables):
    d = Decimal
    t = tables(
        patients=[patient(1, "a", "b", [policy(7, "50", True), policy(8, "80.5", True), policy(9, "10", False)]), patient(2, "c", "d", None)],
        bills=[(1, 1, 1, d("10.01"), d(0), d(0), "Paid", T0), (2, 1, 1, d(10), d(0), d(0), "Paid", T0 + dt.timedelta(1)), (3, 2, 1, d(5), d(0), d(0), "Paid", T0)],
        payments=[(1, 1, T0, d(9), "Insurance", None)] * 2 + [(2, 3, T0, d(1), "Insurance", None), (3, 2, T0, d(1), "Cash", None)],
    )
    got = sorted(map(tuple, ledger.insurance_claim_check(t).collect()))
    assert got == [(1, 1, "insurer 8", d("8.06"), d(9), d("-0.94")), (3, 2, None, d(0), d(1), d(-1))]


def test_overlapping_courses(tables):
    day = lambda n: D0 + dt.timedelta(n)
    item = lambda name, duration: (name, None, None, duration)
    rx = [
        (1, 1, day(0), [item("Aspirin", "5 days"), item(" aspirin ", "3 days"), item("Zinc", "5 Days")]),
        (2, 1, day(4), [item("ASPIRIN", "5 days"), item("zinc", None)]),
        (3, 1, day(5), [item("aspirin", "Ongoing"), item("iron", "0 days")]),
        (4, 1, day(20), [item("aspirin", "Ongoing"), item("iron", "x")]),
    ]
    t = tables(appointments=[visit(1, 5)], medical_records=[(1, 1, "x", "", "", T0, rx), (2, 9, "x", "", "", T0, rx)])
    assert sorted(map(tuple, history.overlapping_medication(t).collect())) == [
        (5, "aspirin", day(4), day(8), 2), (5, "aspirin", day(20), None, 2), (5, "zinc", day(4), day(4), 2),
    ]


def test_record_history(tables):
    at = lambda n: T0 + dt.timedelta(hours=n)
    t = tables(audit_logs=[
        (1, 5, "Bills", "INSERT", at(1), None, "BillID=7; Status=Open; Note=a; b=; c"),
        (2, 6, "Bills", "UPDATE", at(2), "x", "BillID=7; Status=Open; Status=Paid"),
        (2, 6, "Bills", "UPDATE", at(2), "x", "BillID=7; Status=Open; Status=Paid"),
        (3, 6, "Bills", "UPDATE", at(3), "x", "BillID=7; Status=Paid"),
        (4, 6, "Bills", "DELETE", at(4), "BillID=7; Status=Paid", None),
        (5, 8, "Bills", "INSERT", at(5), None, "BillID=7; Status=Paid"),
        (6, 8, "Bills", "INSERT", at(6), None, "no pairs here"),
    ])
    got = {(r.audit_id, r.field): (r.record_key, r.value, r.user_id, r.valid_from, r.valid_to) for r in history.record_history(t).collect()}
    assert got == {
        (1, "Status"): ("7", "Open", 5, at(1), at(2)), (1, "Note"): ("7", "a", 5, at(1), at(4)), (1, "b"): ("7", "; c", 5, at(1), at(4)),
        (2, "Status"): ("7", "Paid", 6, at(2), at(4)), (5, "Status"): ("7", "Paid", 8, at(5), None),
    }


def test_record_history_of_a_long_trail_is_cut_into_more_parts(tables, monkeypatch):
    at = lambda n: T0 + dt.timedelta(hours=n)
    rows = [(n, 5, "Bills", "DELETE" if n % 7 == 6 else "UPDATE", at(n), *[f"BillID={n // 7 % 9}; Status={n}; Note=a"] * 2) for n in range(630)]
    t = tables(audit_logs=rows + rows[::10])
    few = history.record_history(t)
    monkeypatch.setattr(history, "ROWS_PER_TASK", 20)
    many = history.record_history(t)
    assert many.rdd.getNumPartitions() == 693 // 20
    assert sorted(map(tuple, many.collect())) == sorted(map(tuple, few.collect()))
    assert many.where("field = 'Status'").count() == 540 and many.where("field = 'Note'").count() == 90
    assert many.where("valid_to is null").count() == 0


def test_merge_keeps_everything_once(spark, tables, scratch_dir):
    d = Decimal
    t = tables(
        patients=[patient(3, "Ann", "Lee", [policy(1, "5", True)]), patient(9, "ANN ", "lee", [policy(2, "5", True), policy(3, "5", False)]), patient(4, "Ann", " Lee", None)],
        appointments=[visit(1, 3), visit(2, 9), visit(3, 4), visit(4, 9)],
        bills=[(1, 9, 1, d(5), d(0), d(5), "Unpaid", T0), (2, 3, 1, d(5), d(5), d(0), "Paid", T0)],
        audit_logs=[],
    )
    members = merging.double_registrations(t)
    merged = merging.merged_patients(t, members)
    assert [tuple(r) for r in merging.merge_summary(t, members, merged).collect()] == [(3, [9], 3, d(5), 3, 2)]
    paths = merging.write_merge(t, members, merged, ChangeOutputs(scratch_dir))
    after = Tables(spark, frames={name: spark.read.parquet(path) for name, path in paths.items()})
    assert {r.patient_id: [p.is_primary for p in r.coverage or []] for r in after["patients"].collect()} == {3: [False, True, False], 4: []}
    assert sorted((r.appointment_id, r.patient_id) for r in after["appointments"].collect()) == [(1, 3), (2, 3), (3, 4), (4, 3)]
    assert {r.patient_id for r in after["bills"].collect()} == {3} and after["audit"].count() == 1
    assert merging.double_registrations(after).count() == 0
