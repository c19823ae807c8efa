"""Report parameters and expected rows on a small clinic made up for these tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from carelake.plans import billing, scheduling, security
from carelake.plans.changes import accounts
from carelake.sinks.writes import AUDIT_SOURCES, audit_ids
from carelake.sources.schemas import SCHEMAS
from carelake.sources.tables import Tables

JAN, FEB, JUNE = dt.datetime(2026, 1, 5, 9), dt.datetime(2026, 2, 3, 15), dt.datetime(2026, 6, 15, 22)


@pytest.fixture(scope="module")
def clinic(spark):
    rows = {
        "doctors": [
            (1, 1, "Cardiology", "A", "Ann", "Lee", "070", "a@x.org", "Heart", "LIC-1"),
            (2, 2, "General Practice", "B", "Bob", "Ray", "071", "b@x.org", "GP", "LIC-2"),
        ],
        "patients": [
            (100, "Ana", "Diaz", dt.date(1990, 1, 1), "Female", "555", None, None, None, [(1, 9, "Acme", "P-1", D("80.00"), dt.date(2027, 1, 1), True)], JAN),
            (101, "Bo", "Li", dt.date(1980, 1, 1), "Male", None, "bo@x.org", None, None, [], JAN),
        ],
        "appointments": [
            (1, 100, 1, 7, JAN, "Completed", "x"), (2, 100, 2, 7, FEB, "Completed", "x"), (3, 101, 1, 7, FEB, "Completed", "x"),
            (4, 100, 1, 7, JUNE, "No-Show", "x"), (5, 101, 2, 7, JUNE, "Cancelled", "x"), (6, 101, 2, 7, JAN, "No-Show", "x"),
            (7, 101, 2, 7, dt.datetime(2026, 7, 2, 8), "Scheduled", "x"), (8, 101, 2, 7, dt.datetime(2026, 7, 8), "Scheduled", "x"),
        ],
        "bills": [
            (10, 100, 1, D("100.00"), D("100.00"), D("0.00"), "Paid", JAN),
            (11, 100, 2, D("50.00"), D("20.00"), D("30.00"), "Partial", FEB),
            (12, 101, 3, D("80.00"), D("0.00"), D("80.00"), "Unpaid", JUNE),
        ],
        # The payment of 60 was sent twice.
        "payments": [
            (1, 10, JAN, D("60.00"), "Cash", None), (1, 10, JAN, D("60.00"), "Cash", None), (2, 10, FEB, D("40.00"), "Insurance", "R"), (3, 11, FEB, D("20.00"), "Cash", None),
        ],
        "staff_users": [
            (7, "clerk", 3, "Receptionist", True, dt.datetime(2026, 6, 21)), (8, "nurse", 4, "Nurse", True, None), (9, "left", 4, "Nurse", False, JAN),
        ],
        # The first row was replayed.
        "audit_logs": [
            (1, 7, "Bills", "INSERT", JAN, None, "x"), (1, 7, "Bills", "INSERT", JAN, None, "x"), (2, 7, "Bills", "UPDATE", FEB, "x", "y"),
            (3, 8, "Patients", "UPDATE", JUNE, "x", "y"), (4, 7, "Bills", "UPDATE", JUNE, "x", "y"),
        ],
        "price_list": [(1001, "service", "Surgery", D("50000.00"))],
    }
    return Tables(spark, frames={name: spark.createDataFrame(r, SCHEMAS[name]) for name, r in rows.items()})


def test_payment_methods(clinic):
    rows = {r.payment_method: r for r in billing.payment_methods(clinic).collect()}
    cash = rows["Cash"]
    assert (cash.payment_count, cash.total_amount, cash.avg_amount, cash.min_amount, cash.max_amount) == (2, D("80.00"), 40.0, D("20.00"), D("60.00"))
    assert (cash.spread_days, cash.value_share_pct, cash.volume_share_pct) == (29, 66.67, 66.67)
    paid = lambda **kw: {r.payment_method: r.total_amount for r in billing.payment_methods(clinic, **kw).collect()}
    assert paid(start="2026-02-03", end="2026-02-03") == {"Cash": D("20.00"), "Insurance": D("40.00")}
    assert paid(method="Cash") == {"Cash": D("80.00")}
    assert paid(department="General Practice") == {"Cash": D("20.00")}


def test_unpaid_bills(clinic):
    rows = {r.bill_id: r for r in billing.unpaid_bills(clinic).collect()}
    assert tuple(rows[11]) == (11, 100, "General Practice", D("50.00"), D("20.00"), D("30.00"), 148, "90+ Days", 1, FEB)
    assert tuple(rows[12]) == (12, 101, "Cardiology", D("80.00"), D("0.00"), D("80.00"), 16, "0-30 Days", 0, None)
    assert [r.bill_id for r in billing.unpaid_bills(clinic, status="Partially Paid").collect()] == [11]


def test_patient_accounts(clinic):
    rows = {r.patient_id: tuple(r) for r in billing.patient_ltv(clinic).collect()}
    assert rows == {  # one bill in each department: the alphabetically first counts as the most visited
        100: (100, 2, D("150.00"), D("120.00"), JAN, FEB, "Cardiology", 1),
        101: (101, 1, D("80.00"), D("0.00"), FEB, FEB, "Cardiology", 2),
    }
    account = {r.patient_id: tuple(r) for r in billing.patient_financials(clinic).collect()}
    assert account == {
        100: (100, 2, D("150.00"), D("120.00"), D("30.00"), 3, FEB, "Cash", "Low"),
        101: (101, 1, D("80.00"), D("0.00"), D("80.00"), 0, None, None, "Low"),
    }
    best = lambda **kw: [(r.patient_id, r.total_paid) for r in billing.top_patients(clinic, **kw).collect()]
    assert best(department="General Practice") == [(100, D("20.00"))]
    assert best(min_paid=D("120.01")) == []


def test_payments_are_shuffled_once_for_sums_by_bill(clinic):
    plan = billing.payments_by_bill(clinic)._jdf.queryExecution().executedPlan().toString()
    assert plan.split("Initial Plan")[0].count("Exchange") == 1


def test_revenue_trend(clinic):
    months = lambda **kw: {r.month: (r.billed, r.collected, r.mom_change) for r in billing.revenue_trend(clinic, **kw).collect()}
    assert months(year=2026) == {1: (D("100.00"), D("60.00"), None), 2: (D("50.00"), D("60.00"), D("-50.00")), 6: (D("80.00"), D("0.00"), D("30.00"))}
    assert months(year=2025) == {}
    assert months(department="General Practice") == {2: (D("50.00"), D("20.00"), None)}


def test_visit_reports(clinic):
    missed = {r.appointment_id: (r.status, r.phone, r.other_missed, r.insurance) for r in scheduling.missed_appointments(clinic).collect()}
    assert missed == {4: ("No-Show", "555", 0, "Yes"), 5: ("Cancelled", None, 1, "No"), 6: ("No-Show", None, 1, "No")}
    assert [r.appointment_id for r in scheduling.missed_appointments(clinic, max_other_missed=0).collect()] == [4]
    coming = scheduling.upcoming_appointments(clinic).collect()  # the eighth of July is a week ahead and no longer counts
    assert [(r.appointment_id, r.patient_name, r.days_until, r.reminder) for r in coming] == [(7, "Bo Li", 1, "Tomorrow")]
    hours = scheduling.busiest_hour(clinic, end="2026-02-28", department="Cardiology").collect()
    assert sorted((r.hour, r.total, r.share_pct) for r in hours) == [(9, 1, 50.0), (15, 1, 50.0)]
    days = scheduling.busiest_weekday(clinic, start="2026-07-01").collect()
    assert sorted((r.weekday, r.department_name, r.total) for r in days) == [(3, "General Practice", 1), (4, "General Practice", 1)]


def test_audit_reports(clinic):
    ids = lambda **kw: sorted(r.audit_id for r in security.audit_detail(clinic, **kw).collect())
    assert (ids(), ids(username="clerk"), ids(role="Nurse"), ids(outside_only=True)) == ([1, 2, 3, 4], [1, 2, 4], [3], [3, 4])
    summary = {(r.user_id, r.action_type): (r.actions, r.spread_days, r.outside_hours, r.rank_in_user, r.overall_rank) for r in security.audit_summary(clinic).collect()}
    assert summary == {(7, "UPDATE"): (2, 132, 1, 1, 1), (7, "INSERT"): (1, 0, 0, 2, 2), (8, "UPDATE"): (1, 0, 1, 1, 3)}
    users = security.top_users(clinic).collect()
    assert [(r.username, r.actions, r.active_days, r.top_table, r.top_action, r.rank) for r in sorted(users, key=lambda r: r.rank)] == [
        ("clerk", 3, 3, "Bills", "UPDATE", 1), ("nurse", 1, 1, "Patients", "UPDATE", 2),
    ]
    assert [r.actions for r in security.top_users(clinic, end="2026-01-31").collect()] == [1]
    june = security.daily_activity(clinic, start="2026-06-01").collect()  # the mean still covers the two earlier days
    assert [(r.total, r.inserts, r.updates, r.distinct_users, r.distinct_tables, round(r.rolling_avg, 4)) for r in june] == [(2, 0, 2, 2, 2, 1.3333)]


def test_inactive_accounts(clinic):
    rows = lambda **kw: {r.username: (r.days_since_login, r.tier, r.events_total, r.events_30d) for r in security.inactive_accounts(clinic, **kw).collect()}
    assert rows() == {"clerk": (10, "Low Risk", 3, 1), "nurse": (None, "Critical", 1, 1), "left": (177, "Disabled", 0, 0)}
    assert set(rows(min_days=30)) == {"nurse", "left"} and set(rows(include_disabled=False)) == {"clerk", "nurse"}


def test_audit_ids_of_different_sources_never_meet(spark, clinic):
    numbers = spark.range(50)
    ids = [r[0] for source in AUDIT_SOURCES for r in numbers.select(audit_ids(clinic.audit_logs, source, F.col("id"))).collect()]
    assert len(set(ids)) == 50 * len(AUDIT_SOURCES) and min(ids) > 4


def test_pages_of_reports_add_up(clinic):
    for report, key, size in (
        (scheduling.doctor_performance, "doctor_id", 1), (scheduling.upcoming_appointments, "appointment_id", 1),
        (scheduling.missed_appointments, "appointment_id", 2), (billing.payment_detail, "payment_id", 2),
    ):
        whole = {r[key]: r for r in report(clinic).collect()}
        pages = [report(clinic, page=n, page_size=size).collect() for n in range(1, len(whole) // size + 3)]
        assert all(len(p) <= size for p in pages) and not pages[-1]
        assert {r[key]: r for p in pages for r in p} == whole and sum(map(len, pages)) == len(whole)
    dates = [r.payment_date for r in billing.payment_detail(clinic, page=1, page_size=50).collect()]
    assert dates == sorted(dates, reverse=True)


def test_payments_of_a_department(clinic):
    rows = billing.payment_detail(clinic).collect()
    for name in {r.department_name for r in rows}:
        assert sorted(billing.payment_detail(clinic, department=name).collect()) == sorted(r for r in rows if r.department_name == name)


@pytest.mark.parametrize(
    ("code", "call"),
    [(50020, {"actor_user_id": 0}), (50021, {"actor_user_id": 99}), (50022, {"actor_user_id": 2}), (50023, {"min_inactive_days": -1}), (50024, {"tier": "Odd"})],
)
def test_policy_runs_are_refused(spark, code, call):
    users = spark.createDataFrame([(1, "a", 1, "Admin", True, None), (2, "b", 1, "Admin", False, None)], SCHEMAS["staff_users"])
    with pytest.raises(accounts.PolicyRefused) as refused:
        accounts.enforce_inactivity_policy(Tables(spark, frames={"staff_users": users}), None, **call)
    assert refused.value.code == code
