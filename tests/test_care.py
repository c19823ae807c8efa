"""Returns, contacts, research extracts, receivables by month and staff planning, against SQL and on rows made up here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carelake.plans import care, ledger, planning, research
from carelake.sources.schemas import SCHEMAS
from carelake.sources.tables import Tables
from tests.compare import assert_same, duck, rows_of_duck

REPORTS = {
    "return_visits": (care.return_visits, care.RETURN_VISITS_SQL),
    "infection_contacts": (care.infection_contacts, care.INFECTION_CONTACTS_SQL),
    "receivables_history": (ledger.receivables_history, ledger.RECEIVABLES_HISTORY_SQL),
}


@pytest.mark.parametrize("name", sorted(REPORTS))
@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_reports_match_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    report, sql = REPORTS[name]
    assert assert_same(report(Tables(spark, data_dir)), sql, data_dir)


@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_research_extract(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    t = Tables(spark, data_dir)
    got = research.research_extract(t, secret="made up for this test").checkpoint()
    # The same rows as with open ids, and one key per patient.
    ids = t.patients.select(F.col("patient_id"), F.lit("made up for this test").alias("s"))
    keys = ids.select("patient_id", F.sha2(F.concat("s", F.sha2(F.concat("s", F.col("patient_id").cast("string")), 256)), 256).alias("patient_key"))
    opened = got.join(keys.distinct(), "patient_key").select("patient_id", *got.columns[1:])
    assert assert_same(opened, research.RESEARCH_EXTRACT_SQL, data_dir) == got.count()
    other = research.research_extract(t)
    assert other.join(got, "patient_key", "left_semi").isEmpty()


def visits(spark, rows):
    """Appointments of (id, patient, doctor, time), all completed."""
    return spark.createDataFrame([(i, p, d, 1, at, "Completed", "x") for i, p, d, at in rows], SCHEMAS["appointments"])


def doctors(spark):
    return spark.createDataFrame(
        [(i, dep, name, "1", "a", "b", "c", "d", "e", str(i)) for i, dep, name in [(1, 1, "Day clinic"), (2, 1, "Day clinic"), (3, 2, "Closed ward")]],
        "doctor_id long, department_id long, department_name string, department_location string, first_name string, "
        "last_name string, phone string, email string, specialization string, license_number string",
    )


def test_contacts_leave_out_a_patients_own_visits(spark):
    at = dt.datetime(2026, 3, 1, 23, 30)
    rows = [
        (1, 10, 1, at),  # ill
        (2, 10, 1, at + dt.timedelta(minutes=30)),  # the same patient, ill as well
        (3, 11, 2, at + dt.timedelta(minutes=120)),  # across midnight, in reach of both
        (4, 12, 1, at - dt.timedelta(minutes=120, microseconds=1)),  # out of reach of all
        (5, 13, 3, at),  # another department
        (6, 14, 1, at + dt.timedelta(minutes=15, microseconds=500)),  # ill, nearly between both
    ]
    records = [(i, i, text, "", "", at, []) for i, text in [(1, " FLU\t"), (2, "flu"), (6, "Flu"), (3, "cold")]]
    frames = {"appointments": visits(spark, rows), "doctors": doctors(spark), "medical_records": spark.createDataFrame(records, SCHEMAS["medical_records"])}
    t = Tables(spark, frames=frames)
    got = {r.appointment_id: (r.cases, r.nearest_case, r.seconds_apart) for r in care.infection_contacts(t, "flu").collect()}
    assert got == {1: (1, 6, 900), 2: (1, 6, 899), 3: (3, 2, 5400), 6: (2, 2, 899)}


def test_forecast_follows_the_week_and_only_the_past(spark):
    start = dt.datetime(2026, 3, 2)  # a Monday
    days = [start - dt.timedelta(days=n) for n in range(1, 183)]
    past = [day for day in days if day.weekday() < 5 for _ in range(20)]
    later = [start + dt.timedelta(days=1)] * 500
    of = lambda times: Tables(spark, frames={"appointments": visits(spark, [(i, i, 1 + i % 2, at) for i, at in enumerate(times)]), "doctors": doctors(spark)})
    got = {(r.department_name, r.day): r.expected_visits for r in planning.visit_forecast(of(past), start, 7).collect()}
    assert len(got) == 14 and {v for (name, _), v in got.items() if name == "Closed ward"} == {0.0}
    for n in range(7):
        assert got["Day clinic", (start + dt.timedelta(days=n)).date()] == pytest.approx(20 if n < 5 else 0, abs=1)
    assert {(r.department_name, r.day): r.expected_visits for r in planning.visit_forecast(of(past + later), start, 7).collect()} == got
    assert {r.expected_visits for r in planning.visit_forecast(of(later), start, 2).collect()} == {0.0}


def test_forecast_beats_a_repeat_of_the_last_week(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    got = {(r.department_name, r.day): r.expected_visits for r in planning.visit_forecast(Tables(spark, data_dir)).collect()}
    _, rows = rows_of_duck(duck(data_dir), "SELECT department_name, CAST(appointment_date AS DATE), count(*) FROM appointments JOIN doctors USING (doctor_id) GROUP BY 1, 2")
    seen = {(name, day): n for name, day, n in rows}
    start = min(day for _, day in got)
    week = lambda day: start - dt.timedelta(days=7 - (day - start).days % 7)
    error = sum((v - seen.get(key, 0)) ** 2 for key, v in got.items())
    repeated = sum((seen.get((name, week(day)), 0) - seen.get((name, day), 0)) ** 2 for name, day in got)
    assert error <= 0.7 * repeated


def test_patients_of_any_span_from_stored_sketches(spark, sf01, scratch_dir):
    t = Tables(spark, sf01)
    planning.write_patient_sketches(t, scratch_dir)
    # Days written again replace themselves only.
    planning.write_patient_sketches(t, scratch_dir, "2025-03-01", "2025-03-09")
    sketches = spark.read.parquet(scratch_dir)
    for start, end in [("2025-03-05", "2025-03-20"), ("2024-01-01", "2025-12-31")]:
        got = {r.department_name: r.patients for r in planning.patients_seen(sketches, start, end).collect()}
        _, rows = rows_of_duck(duck(sf01), f"""SELECT department_name, count(DISTINCT patient_id) FROM appointments LEFT JOIN doctors USING (doctor_id)
                                               WHERE CAST(appointment_date AS DATE) BETWEEN '{start}' AND '{end}' GROUP BY 1""")
        assert set(got) == {name for name, _ in rows}
        assert all(abs(got[name] - n) <= 0.05 * n + 0.5 for name, n in rows)
