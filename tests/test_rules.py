"""Change rules on the smallest hand-built tables that show each rule.

All people, visits, bills and requests here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import random
from decimal import Decimal as D

from carelake.plans import patients, retention
from carelake.plans.changes import appointments
from carelake.sources.schemas import SCHEMAS
from carelake.sources.tables import Tables

T0 = dt.datetime(2026, 6, 1, 9, 0)


def frame(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def requests(spark, kind, bodies, actor=7):
    rows = []
    for i, body in enumerate(bodies, start=1):
        text = body if isinstance(body, str) else json.dumps(body)
        rows.append((i, T0 + dt.timedelta(minutes=i), kind, actor, text))
    return frame(spark, "change_requests", rows)


def base(spark, **extra):
    frames = {
        "staff_users": frame(spark, "staff_users", [(7, "clerk", 3, "Receptionist", True, T0)]),
        "doctors": frame(spark, "doctors", [(5, 1, "Cardiology", "A", "Ann", "Lee", "070", "a@x.org", "Heart", "LIC-10")]),
        "patients": frame(spark, "patients", [
            (100, "Ana", "Diaz", dt.date(1990, 1, 1), "Female", None, None, None, None,
             [(1, 9, "Acme", "POL-1", D("80.00"), dt.date(2027, 1, 1), True)], T0),
            (101, "Bo", "Li", dt.date(1980, 1, 1), "Male", None, None, None, None,
             [(2, 9, "Acme", "POL-2", D("80.00"), dt.date(2025, 1, 1), True)], T0),
        ]),
        "price_list": frame(spark, "price_list", [(1001, "service", "Consultation", D("50.00")), (5001, "lab", "Blood test", D("20.00"))]),
    }
    frames.update(extra)
    return Tables(spark, frames=frames)


def _visits(spark, rows):
    return frame(spark, "appointments", [(i, 100, 5, 7, when, status, "x") for i, when, status in rows])


def test_lifecycle_moves(spark):
    t = base(
        spark,
        appointments=_visits(spark, [(1, T0, "Scheduled"), (2, T0, "Completed"), (3, T0, "Scheduled"), (4, T0, "Scheduled")]),
        change_requests=requests(spark, "status_change", [
            {"appointment_id": 1, "new_status": "In Progress", "new_date": None, "reason": "x"},
            {"appointment_id": 1, "new_status": "completed ", "new_date": None, "reason": "x"},
            {"appointment_id": 2, "new_status": "Cancelled", "new_date": None, "reason": "x"},
            {"appointment_id": 3, "new_status": "Completed", "new_date": None, "reason": "x"},
            {"appointment_id": 4, "new_status": "Scheduled", "new_date": "2026-05-01 10:00:00", "reason": "x"},
            {"appointment_id": 4, "new_status": "Scheduled", "new_date": "2026-07-01 10:00:00", "reason": "x"},
            {"appointment_id": 99, "new_status": "Cancelled", "new_date": None, "reason": "x"},
            {"appointment_id": 3, "new_status": "Finished", "new_date": None, "reason": "x"},
            '{"appointment_id": 3, "new_sta',
        ]),
    )
    got = {r.request_id: (r.from_status, r.to_status, r.reason) for r in appointments.appointment_status_changes(t).collect()}
    assert got == {
        1: ("Scheduled", "In Progress", None),
        2: ("In Progress", "Completed", None),
        3: ("Completed", "Cancelled", "terminal_state"),
        4: ("Scheduled", "Completed", "invalid_transition"),
        5: ("Scheduled", "Scheduled", "back_dated"),
        6: ("Scheduled", "Scheduled", None),
        7: (None, "Cancelled", "unknown_appointment"),
        8: ("Scheduled", None, "unknown_status"),
    }


def test_delete_checks(spark):
    t = base(
        spark,
        appointments=_visits(spark, [(1, T0, "Scheduled"), (2, T0, "Completed"), (3, T0, "No-Show"), (4, T0, "Cancelled")]),
        medical_records=frame(spark, "medical_records", [(50, 2, "Flu", "", "Rest", T0, [])]),
        bills=frame(spark, "bills", [(60, 100, 3, D("10.00"), D("0.00"), D("10.00"), "Unpaid", T0)]),
    )
    got = {r.appointment_id: (r.allowed, r.reason) for r in appointments.appointment_deletes(t).collect()}
    assert got == {1: (False, "active_status"), 2: (False, "has_medical_record"), 3: (False, "has_bill"), 4: (True, None)}


def test_eligibility(spark):
    t = base(
        spark,
        bills=frame(spark, "bills", [
            (1, 100, 10, D("600.00"), D("0.00"), D("600.00"), "Unpaid", T0),
            (2, 100, 11, D("400.00"), D("0.00"), D("400.00"), "Partial", T0),
            (3, 100, 12, D("900.00"), D("900.00"), D("0.00"), "Paid", T0),
        ]),
    )
    got = {r.patient_id: (r.status, r.outstanding) for r in patients.eligibility_check(t).collect()}
    assert got == {100: (3, D("1000.00")), 101: (2, D("0.00"))}
    got = {r.patient_id: r.status for r in patients.eligibility_check(t, max_balance="1000.01").collect()}
    assert got == {100: 0, 101: 2}


def test_retention_moves_only_settled_old_visits(spark):
    old = dt.datetime(2020, 1, 1, 9, 0)
    t = base(
        spark,
        appointments=_visits(spark, [(1, old, "Completed"), (2, old, "Completed"), (3, old, "Completed"), (4, T0, "Completed"), (5, old, "Scheduled")]),
        bills=frame(spark, "bills", [
            (10, 100, 1, D("10.00"), D("10.00"), D("0.00"), "Paid", old),
            (11, 100, 2, D("10.00"), D("0.00"), D("10.00"), "Unpaid", old),
        ]),
        bill_items=frame(spark, "bill_items", [(20, 10, 1001, 1, D("10.00"), D("10.00"))]),
        payments=frame(spark, "payments", [(30, 10, old, D("10.00"), "Cash", None), (30, 10, old, D("10.00"), "Cash", None)]),
        medical_records=frame(spark, "medical_records", [(40, 1, "Flu", "", "Rest", old, [])]),
        lab_orders=frame(spark, "lab_orders", [(50, 3, 5001, None, "Pending", old), (51, 1, 5001, "ok", "Completed", old)]),
        audit_logs=frame(spark, "audit_logs", []),
    )
    moved = sorted((r.table_name, r.row_id) for r in retention.archive_chain(t).collect())
    assert moved == [
        ("appointments", 1), ("bill_items", 20), ("bills", 10), ("lab_orders", 51), ("medical_records", 40), ("payments", 30)
    ]
    done = {"appointments": spark.createDataFrame([(1,)], "row_id long")}
    assert retention.eligible_visits(t, archived=done["appointments"]).count() == 0


def test_many_requests_on_one_visit(spark):
    """Hundreds of requests on few visits end as they do when applied one by one."""
    rng = random.Random(5)
    bodies = [
        {
            "appointment_id": rng.choice([1, 1, 1, 2, 3, 4]),
            "new_status": rng.choice(["Scheduled"] * 60 + ["In Progress", "Completed", "Cancelled", "No-Show", "lost"]),
            "new_date": rng.choice([None, "2020-01-01 09:00:00", "2030-01-01 09:00:00"]),
            "reason": "x",
        }
        for _ in range(400)
    ]
    state = {1: "Scheduled", 2: "In Progress", 3: "Scheduled", 4: "Cancelled"}
    t = base(spark, appointments=_visits(spark, [(i, T0, s) for i, s in state.items()]), change_requests=requests(spark, "status_change", bodies))
    legal = {"Scheduled": ("Scheduled", "In Progress", "Cancelled", "No-Show"), "In Progress": ("Completed", "Cancelled", "No-Show")}
    want = {}
    for i, body in enumerate(bodies, 1):
        visit, to, date = body["appointment_id"], body["new_status"], body["new_date"]
        before = state[visit]
        ok = to in legal.get(before, ()) and (to != "Scheduled" or date == "2030-01-01 09:00:00")
        want[i] = (before, ok)
        state[visit] = to if ok else before
    got = {r.request_id: (r.from_status, r.accepted) for r in appointments.appointment_status_changes(t).collect()}
    assert got == want
    assert len({before for before, _ in want.values()}) > 2
