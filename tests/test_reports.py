"""Scheduling, patient and laboratory reports against their SQL restatements."""

from __future__ import annotations

import pytest

from carelake.plans import patients as p
from carelake.plans import scheduling as s
from carelake.sources.tables import Tables
from tests.compare import assert_same, duck, rows_of_duck

CASES = {
    "doctor_performance": (s.doctor_performance, s.DOCTOR_PERFORMANCE_SQL),
    "upcoming_appointments": (s.upcoming_appointments, s.UPCOMING_APPOINTMENTS_SQL),
    "missed_appointments": (s.missed_appointments, s.MISSED_APPOINTMENTS_SQL),
    "doctor_schedule": (s.doctor_schedule, s.DOCTOR_SCHEDULE_SQL),
    "appointment_volume": (s.appointment_volume, s.APPOINTMENT_VOLUME_SQL),
    "busiest_weekday": (s.busiest_weekday, s.BUSIEST_WEEKDAY_SQL),
    "busiest_hour": (s.busiest_hour, s.BUSIEST_HOUR_SQL),
    "double_bookings": (s.double_bookings, s.DOUBLE_BOOKINGS_SQL),
    "active_prescriptions": (p.active_prescriptions, p.ACTIVE_PRESCRIPTIONS_SQL),
    "lab_backlog_detail": (p.lab_backlog_detail, p.LAB_BACKLOG_DETAIL_SQL),
    "lab_backlog_summary": (p.lab_backlog_summary, p.LAB_BACKLOG_SUMMARY_SQL),
    "department_scorecard": (p.department_scorecard, p.DEPARTMENT_SCORECARD_SQL),
    "patient_overview": (p.patient_overview, p.PATIENT_OVERVIEW_SQL),
    "eligibility_check": (p.eligibility_check, p.ELIGIBILITY_CHECK_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_matches_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    fn, sql = CASES[name]
    assert_same(fn(Tables(spark, data_dir)), sql, data_dir)


def test_approx_monthly_patients_within_five_percent(spark, sf01):
    got = {(r.month, r.department_name): r.patients for r in s.approx_monthly_patients(Tables(spark, sf01)).collect()}
    _, exact = rows_of_duck(duck(sf01), s.APPROX_MONTHLY_PATIENTS_EXACT_SQL)
    want = {(m, d): n for m, d, n in exact}
    assert set(got) == set(want)
    for key, n in want.items():
        assert abs(got[key] - n) <= 0.05 * n, (key, got[key], n)


def test_day_view_and_week_anchor(spark, sf01):
    t = Tables(spark, sf01)
    # 2026-05-10 is a Sunday: its week starts on Monday 2026-05-04.
    week = s.doctor_schedule(t, reference_date="2026-05-10")
    days = {r.visit_date.isoformat() for r in week.select("visit_date").distinct().collect()}
    assert days and min(days) >= "2026-05-04" and max(days) <= "2026-05-10"
    day = s.doctor_schedule(t, reference_date="2026-05-06", view_mode="Day")
    assert {r.visit_date.isoformat() for r in day.select("visit_date").distinct().collect()} <= {"2026-05-06"}
