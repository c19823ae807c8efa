"""Reports and handlers on the smallest hand-built tables that show each rule."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from carelake.plans import billing, scheduling, security
from carelake.plans.changes import payments as pay
from carelake.sources.schemas import SCHEMAS
from carelake.sources.tables import Tables

T0 = dt.datetime(2025, 1, 10, 9, 0)


def frame(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def doctors(spark):
    return frame(spark, "doctors", [
        (1, 1, "Cardiology", "A", "Ann", "Lee", "0700000001", "a@x.org", "Heart", "LIC-1"),
        (2, 2, "General Practice", "B", "Bob", "Ray", "0700000002", "b@x.org", "GP", "LIC-2"),
    ])


def test_bill_counted_once_with_two_payments(spark):
    t = Tables(spark, frames={
        "bills": frame(spark, "bills", [(10, 100, 1000, D("100.00"), D("100.00"), D("0.00"), "Paid", T0)]),
        # A resent copy of payment 2 must not count twice.
        "payments": frame(spark, "payments", [
            (1, 10, T0, D("60.00"), "Cash", None),
            (2, 10, T0, D("40.00"), "Credit Card", "R-2"),
            (2, 10, T0, D("40.00"), "Credit Card", "R-2"),
        ]),
    })
    r = billing.patient_financials(t).collect()
    assert len(r) == 1
    assert r[0].total_billed == D("100.00") and r[0].total_paid == D("100.00")
    assert r[0].payment_count == 2 and r[0].bill_count == 1
    # Tie between Cash and Credit Card (one each): alphabetically first wins.
    assert r[0].top_method == "Cash"


def test_partial_rollup_counts_distinct_patients(spark):
    jan, feb = dt.datetime(2025, 1, 5), dt.datetime(2025, 2, 5)
    t = Tables(spark, frames={
        "doctors": doctors(spark),
        "appointments": frame(spark, "appointments", [
            (1000, 100, 1, 1, jan, "Completed", "x"),
            (1001, 100, 2, 1, jan, "Completed", "x"),
            (1002, 101, 1, 1, feb, "Completed", "x"),
            (1003, 102, 2, 1, feb, "Completed", "x"),
        ]),
        "bills": frame(spark, "bills", [
            (10, 100, 1000, D("10.00"), D("0.00"), D("10.00"), "Unpaid", jan),
            (11, 100, 1001, D("20.00"), D("0.00"), D("20.00"), "Unpaid", jan),
            (12, 101, 1002, D("30.00"), D("0.00"), D("30.00"), "Unpaid", feb),
            (13, 102, 1003, D("40.00"), D("0.00"), D("40.00"), "Unpaid", feb),
        ]),
        "payments": frame(spark, "payments", []),
    })
    rows = billing.monthly_revenue(t, year=2025).collect()
    assert len(rows) == 6
    totals = {r.month: r for r in rows if r.is_total == 1}
    # The same patient in both January departments is one patient.
    assert totals[1].patients == 1 and totals[2].patients == 2
    assert totals[1].billed == D("30.00")
    assert all(r.insurance_pct is None for r in rows)


def test_top_n_keeps_ties_at_the_cut(spark):
    bills = [(10 + i, 100 + i, 1000 + i, D("100.00"), D("0.00"), D("100.00"), "Unpaid", T0) for i in range(4)]
    amounts = [D("50.00"), D("40.00"), D("40.00"), D("30.00")]
    pays = [(i, 10 + i, T0, a, "Cash", None) for i, a in enumerate(amounts)]
    t = Tables(spark, frames={"bills": frame(spark, "bills", bills), "payments": frame(spark, "payments", pays)})
    got = sorted((r.rank, r.total_paid) for r in billing.top_patients(t, top_n=2).collect())
    assert got == [(1, D("50.00")), (2, D("40.00")), (2, D("40.00"))]


def test_inclusive_end_day_and_week_anchor(spark):
    sunday = dt.datetime(2026, 5, 10, 15, 0)
    t = Tables(spark, frames={
        "doctors": doctors(spark),
        "appointments": frame(spark, "appointments", [
            (1, 100, 1, 1, sunday, "Completed", "x"),
            (2, 100, 1, 1, dt.datetime(2026, 5, 4, 8, 0), "Completed", "x"),
            (3, 100, 1, 1, dt.datetime(2026, 5, 11, 8, 0), "Completed", "x"),
        ]),
    })
    perf = {r.doctor_id: r.total for r in scheduling.doctor_performance(t, start="2026-05-04", end="2026-05-10").collect()}
    assert perf == {1: 2, 2: 0}
    week = {r.appointment_id for r in scheduling.doctor_schedule(t, reference_date="2026-05-10").collect()}
    assert week == {1, 2}


def test_rolling_average_counts_rows_not_days(spark):
    days = [dt.datetime(2026, 1, d, 10, 0) for d in (1, 2, 3, 5, 6, 7, 8, 9)]
    rows = []
    for i, day in enumerate(days):
        for j in range(i + 1):
            rows.append((i * 100 + j, 1, "Bills", "INSERT", day, None, "x"))
    t = Tables(spark, frames={"audit_logs": frame(spark, "audit_logs", rows)})
    out = {r.day.day: r for r in security.daily_activity(t).collect()}
    # On the 9th the seven rows are the 2nd..9th (the 4th has no rows): totals 2..8.
    assert out[9].rolling_avg == sum(range(2, 9)) / 7
    assert out[1].rolling_avg == 1.0 and out[1].deviation_pct == 0.0


def test_trend_compares_with_previous_present_month(spark):
    t = Tables(spark, frames={
        "bills": frame(spark, "bills", [
            (10, 100, 1000, D("100.00"), D("0.00"), D("100.00"), "Unpaid", dt.datetime(2025, 1, 3)),
            (11, 100, 1001, D("150.00"), D("0.00"), D("150.00"), "Unpaid", dt.datetime(2025, 3, 3)),
        ]),
        "payments": frame(spark, "payments", [(1, 10, dt.datetime(2025, 2, 1), D("10.00"), "Cash", None)]),
    })
    rows = {r.month: r for r in billing.revenue_trend(t).collect()}
    assert set(rows) == {1, 3}
    assert rows[3].mom_change == D("50.00") and rows[3].mom_pct == 50.0
    assert rows[3].ytd_billed == D("250.00") and rows[1].collected == D("0.00")


def test_payment_batch_applies_in_order(spark):
    # Made-up requests for the test: balance 100, then 80, 50 and 20 in that order.
    t = Tables(spark, frames={
        "bills": frame(spark, "bills", [(10, 100, 1000, D("100.00"), D("0.00"), D("100.00"), "Unpaid", T0)]),
        "staff_users": frame(spark, "staff_users", [(7, "clerk", 8, "Billing Specialist", True, T0)]),
        "change_requests": frame(spark, "change_requests", [
            (1, T0, "payment", 7, '{"bill_id": 10, "amount": 80, "method": "Cash", "paid_at": "2025-01-10 09:00:00"}'),
            (2, T0 + dt.timedelta(minutes=1), "payment", 7, '{"bill_id": 10, "amount": 50, "method": "Cash"}'),
            (3, T0 + dt.timedelta(minutes=2), "payment", 7, '{"bill_id": 10, "amount": 20, "method": "Cash"}'),
            (4, T0 + dt.timedelta(minutes=3), "payment", 7, '{"bill_id": 10, "amount": 5, "method": "  "}'),
            (5, T0 + dt.timedelta(minutes=4), "payment", 7, '{"bill_id": 10, "amount": 5, "meth'),
            (6, T0 + dt.timedelta(minutes=5), "payment", 7, '{"bill_id": 99, "amount": 5, "method": "Cash"}'),
            (7, T0 + dt.timedelta(minutes=6), "payment", 7, '{"bill_id": 10, "amount": 1, "method": "Cash"}'),
        ]),
    })
    got = {r.request_id: (r.accepted, r.reason_code, r.new_balance, r.new_status) for r in pay.payments_apply(t).collect()}
    assert got == {
        1: (True, None, D("20.00"), "Partially Paid"),
        2: (False, 50008, D("20.00"), "Partially Paid"),
        3: (True, None, D("0.00"), "Paid"),
        4: (False, 50003, D("0.00"), "Paid"),
        6: (False, 50006, None, None),
        7: (False, 50007, D("0.00"), "Paid"),
    }


def test_duplicate_lists_ordered_by_id(spark):
    # Made-up patients: two share name and birth date (case and trailing blanks differ), three share an e-mail.
    pats = [
        (3, "Ana", "Diaz", dt.date(1990, 1, 1), "Female", None, "ana@x.org", None, None, [], T0),
        (1, "ana ", "DIAZ", dt.date(1990, 1, 1), "Female", None, None, None, None, [], T0),
        (2, "Bo", "Li", dt.date(1980, 1, 1), "Male", None, "ANA@x.org ", None, None, [], T0),
        (4, "Cy", "Wu", dt.date(1970, 1, 1), "Other", None, "ana@x.org", None, None, [], T0),
    ]
    t = Tables(spark, frames={"patients": frame(spark, "patients", pats)})
    nd = security.duplicate_patients_name_dob(t).collect()
    assert [(r.first_name, r.patient_ids, r.emails) for r in nd] == [("ana ", [1, 3], ["ana@x.org"])]
    em = security.duplicate_patients_email(t).collect()
    assert [(r.email, r.patient_ids) for r in em] == [("ana@x.org", [2, 3, 4])]
    clusters = {r.patient_id: (r.cluster_id, r.cluster_size) for r in security.patient_identity_clusters(t).collect()}
    assert clusters == {1: (1, 4), 2: (1, 4), 3: (1, 4), 4: (1, 4)}


def test_sessions_split_on_gaps_over_thirty_minutes(spark):
    base = dt.datetime(2026, 1, 1, 9, 0)
    times = [base, base + dt.timedelta(minutes=30), base + dt.timedelta(minutes=61), base + dt.timedelta(hours=5)]
    rows = [(i, 1, "Bills", "INSERT", ts, None, "x") for i, ts in enumerate(times)] + [(0, 1, "Bills", "INSERT", times[0], None, "x")]
    t = Tables(spark, frames={"audit_logs": frame(spark, "audit_logs", rows)})
    got = sorted((r.session_start, r.session_end, r.actions) for r in security.audit_user_sessions(t).collect())
    assert got == [(times[0], times[1], 2), (times[2], times[2], 1), (times[3], times[3], 1)]


def test_pages_are_clamped_and_stable(spark):
    from carelake.operators.paging import clamp_page, paginate

    assert clamp_page(0, 0) == (1, 50)
    assert clamp_page(-3, 500) == (1, 500)
    df = spark.createDataFrame([(i, i % 3) for i in range(1, 11)], "id long, v long")
    pages = [[r.id for r in paginate(df, ["v"], ["id"], p, 4).collect()] for p in (1, 2, 3, 4)]
    assert pages == [[3, 6, 9, 1], [4, 7, 10, 2], [5, 8], []]
    assert paginate(spark.range(900), ["id"], ["id"], 1, 500).count() == 500


def test_long_chain_of_linked_records_is_one_component(spark):
    from carelake.operators.components import connected_components

    links = spark.range(300).selectExpr("id", "explode(array(id, id + 1)) AS link")
    assert [tuple(r) for r in connected_components(links, "id", "link").groupBy("component").count().collect()] == [(0, 300)]


def test_export_keeps_null_fields(spark, sf001, tmp_path):
    from carelake.plans.export import export_report

    t = Tables(spark, sf001)
    export_report(t, "unpaid_bills", str(tmp_path / "out"))
    rows = spark.read.text(str(tmp_path / "out" / "data"))
    assert rows.count() == rows.where(F.col("value").contains('"last_payment_date"')).count() > 0


def test_unpaid_bills_page(spark, sf01):
    t = Tables(spark, sf01)
    page = billing.unpaid_bills(t, page=2, page_size=5).collect()
    assert len(page) == 5
    everything = billing.unpaid_bills(t).orderBy(F.desc("days_outstanding"), "bill_id").collect()
    assert [r.bill_id for r in page] == [r.bill_id for r in everything[5:10]]
