"""Scheduling reports: doctor workload, upcoming and missed visits,
timetables, visit volume by period, weekday and hour, double bookings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.functions.labels import reminder_priority
from carelake.functions.policies import primary_policy
from carelake.functions.semantics import (
    DEFAULT_AS_OF,
    MISSED_STATUSES,
    as_date,
    date_lit,
    eq_opt,
    full_name,
    pct,
    ts_lit,
    where_opt,
    within_days,
)
from carelake.functions.sqltext import pct_sql
from carelake.operators.grouping import count_where, duplicate_groups, share_of_total
from carelake.operators.paging import paginate
from carelake.sources.tables import Tables



def _with_department(t: Tables, visits: DataFrame) -> DataFrame:
    docs = t.dim("doctors", "doctor_id", "department_name")
    return visits.join(docs, "doctor_id", "left")


# ---------------------------------------------------------------- doctor performance
def doctor_performance(
    t: Tables, start=None, end=None, min_appointments: int = 0, department=None, page: int | None = None, page_size: int | None = None
) -> DataFrame:
    """Per doctor on the roster: visits by status, completion and no-show
    rates, distinct patients and last completed visit. With ``page``, one page, busiest doctors first."""
    visits = where_opt(t.appointments, within_days(F.col("appointment_date"), start, end))
    per = visits.groupBy("doctor_id").agg(
        F.count(F.lit(1)).alias("total"),
        count_where(F.col("status") == "Completed").alias("completed"),
        count_where(F.col("status") == "Cancelled").alias("cancelled"),
        count_where(F.col("status") == "No-Show").alias("no_show"),
        count_where(F.col("status") == "Scheduled").alias("scheduled"),
        F.countDistinct("patient_id").alias("unique_patients"),
        F.max(F.when(F.col("status") == "Completed", F.col("appointment_date"))).alias("last_completed"),
    )
    docs = t.read("doctors").select("doctor_id", "department_name")
    if department is not None:
        docs = docs.where(F.col("department_name") == department)
    out = docs.join(per, "doctor_id", "left")
    zero = F.lit(0).cast("bigint")
    cols = {c: F.coalesce(c, zero) for c in ("total", "completed", "cancelled", "no_show", "scheduled", "unique_patients")}
    out = out.select("doctor_id", "department_name", *[v.alias(k) for k, v in cols.items()], "last_completed")
    out = out.where(F.col("total") >= min_appointments)
    out = out.select(
        "doctor_id",
        "department_name",
        "total",
        "completed",
        "cancelled",
        "no_show",
        "scheduled",
        pct(F.col("completed"), F.col("total")).alias("completion_pct"),
        pct(F.col("no_show"), F.col("total")).alias("no_show_pct"),
        "unique_patients",
        "last_completed",
    )
    return out if page is None else paginate(out, [F.col("total").desc()], ["doctor_id"], page, page_size)


DOCTOR_PERFORMANCE_SQL = f"""
WITH a AS (SELECT doctor_id, count(*) AS total,
                  count(*) FILTER (WHERE status = 'Completed') AS completed,
                  count(*) FILTER (WHERE status = 'Cancelled') AS cancelled,
                  count(*) FILTER (WHERE status = 'No-Show') AS no_show,
                  count(*) FILTER (WHERE status = 'Scheduled') AS scheduled,
                  count(DISTINCT patient_id) AS unique_patients,
                  max(CASE WHEN status = 'Completed' THEN appointment_date END) AS last_completed
           FROM appointments GROUP BY doctor_id),
d AS (SELECT doc.doctor_id, doc.department_name, coalesce(total, 0) AS total, coalesce(completed, 0) AS completed,
             coalesce(cancelled, 0) AS cancelled, coalesce(no_show, 0) AS no_show, coalesce(scheduled, 0) AS scheduled,
             coalesce(unique_patients, 0) AS unique_patients, last_completed
      FROM doctors doc LEFT JOIN a ON a.doctor_id = doc.doctor_id)
SELECT doctor_id, department_name, total, completed, cancelled, no_show, scheduled,
       {pct_sql('completed', 'total')} AS completion_pct, {pct_sql('no_show', 'total')} AS no_show_pct,
       unique_patients, last_completed
FROM d WHERE total >= 0
"""


# ---------------------------------------------------------------- upcoming visits
def upcoming_appointments(
    t: Tables, as_of: dt.datetime = DEFAULT_AS_OF, days_ahead: int = 7, doctor_id=None, department=None, page: int | None = None, page_size: int | None = None
) -> DataFrame:
    """Scheduled visits from the as-of instant up to (not including) as-of
    plus ``days_ahead`` days, with countdown and reminder priority. With ``page``, one page, next visits first."""
    days_ahead = max(1, int(days_ahead))
    stop = as_of + dt.timedelta(days=days_ahead)
    v = t.appointments.where(
        (F.col("status") == "Scheduled") & (F.col("appointment_date") >= ts_lit(as_of)) & (F.col("appointment_date") < ts_lit(stop))
    )
    if doctor_id is not None:
        v = v.where(F.col("doctor_id") == doctor_id)
    v = _with_department(t, v)
    if department is not None:
        v = v.where(F.col("department_name") == department)
    pats = t.patients.select("patient_id", full_name(F.col("first_name"), F.col("last_name")).alias("patient_name"))
    days = F.datediff(F.to_date("appointment_date"), date_lit(as_of))
    out = v.join(pats, "patient_id", "left").select(
        "appointment_id",
        "patient_id",
        "patient_name",
        "doctor_id",
        "department_name",
        "appointment_date",
        days.alias("days_until"),
        reminder_priority(days).alias("reminder"),
    )
    return out if page is None else paginate(out, ["appointment_date"], ["appointment_id"], page, page_size)


UPCOMING_APPOINTMENTS_SQL = """
WITH v AS (SELECT *, CAST(date_diff('day', DATE '2026-07-01', CAST(appointment_date AS DATE)) AS INTEGER) AS d
           FROM appointments WHERE status = 'Scheduled' AND appointment_date >= TIMESTAMP '2026-07-01'
             AND appointment_date < TIMESTAMP '2026-07-08')
SELECT v.appointment_id, v.patient_id, p.first_name || ' ' || p.last_name AS patient_name, v.doctor_id,
       doc.department_name, v.appointment_date, v.d AS days_until,
       CASE WHEN v.d <= 0 THEN 'Today' WHEN v.d = 1 THEN 'Tomorrow' WHEN v.d <= 7 THEN 'This Week' ELSE 'Upcoming' END AS reminder
FROM v LEFT JOIN patients p ON p.patient_id = v.patient_id LEFT JOIN doctors doc ON doc.doctor_id = v.doctor_id
"""


# ---------------------------------------------------------------- missed visits
def missed_appointments(
    t: Tables, as_of: dt.datetime = DEFAULT_AS_OF, start=None, end=None, status=None, department=None, max_other_missed: int | None = None,
    page: int | None = None, page_size: int | None = None,
) -> DataFrame:
    """No-show and cancelled visits with contact details, the patient's other
    missed visits (any date) and an insurance flag. ``max_other_missed`` leaves
    out patients who missed more visits than that besides. With ``page``, one page, latest visits first."""
    missed = t.appointments.where(F.col("status").isin(*MISSED_STATUSES))
    others = missed.groupBy("patient_id").agg((F.count(F.lit(1)) - 1).alias("other_missed"))
    if max_other_missed is not None:
        missed = missed.join(others.where(F.col("other_missed") <= max_other_missed), "patient_id", "left_semi")
    v = where_opt(missed, within_days(F.col("appointment_date"), start, end))
    if status is not None:
        v = v.where(F.col("status") == status)
    v = _with_department(t, v)
    if department is not None:
        v = v.where(F.col("department_name") == department)
    policy = primary_policy(F.col("coverage"))
    pats = t.patients.select(
        "patient_id", "phone", "email", policy["expiry_date"].alias("_expiry")
    )
    insurance = (
        F.when(F.col("_expiry").isNull(), "No")
        .when(F.col("_expiry") >= date_lit(as_of), "Yes")
        .otherwise("Expired")
    )
    out = (
        v.join(others, "patient_id", "left")
        .join(pats, "patient_id", "left")
        .select(
            "appointment_id",
            "patient_id",
            "status",
            "appointment_date",
            "department_name",
            "phone",
            "email",
            "other_missed",
            insurance.alias("insurance"),
        )
    )
    return out if page is None else paginate(out, [F.col("appointment_date").desc()], ["appointment_id"], page, page_size)


# DuckDB: the primary policy is the is_primary entry with the highest policy_id
# (structs sort by their first field, policy_id).
PRIMARY_POLICY_SQL = "list_sort(list_filter(coverage, lambda x: x.is_primary), 'DESC')[1]"


MISSED_APPOINTMENTS_SQL = f"""
WITH m AS (SELECT * FROM appointments WHERE status IN ('No-Show', 'Cancelled')),
o AS (SELECT patient_id, count(*) - 1 AS other_missed FROM m GROUP BY 1),
pp AS (SELECT patient_id, phone, email, ({PRIMARY_POLICY_SQL}).expiry_date AS e FROM patients)
SELECT m.appointment_id, m.patient_id, m.status, m.appointment_date, doc.department_name, pp.phone, pp.email,
       o.other_missed,
       CASE WHEN pp.e IS NULL THEN 'No' WHEN pp.e >= DATE '2026-07-01' THEN 'Yes' ELSE 'Expired' END AS insurance
FROM m LEFT JOIN o ON o.patient_id = m.patient_id LEFT JOIN pp ON pp.patient_id = m.patient_id
LEFT JOIN doctors doc ON doc.doctor_id = m.doctor_id
"""


# ---------------------------------------------------------------- doctor timetable
def doctor_schedule(
    t: Tables,
    reference_date: dt.date | str = dt.date(2026, 7, 1),
    view_mode: str = "Week",
    doctor_id=None,
    as_of: dt.datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Visits of the chosen doctors on one day, or in the Monday-to-Sunday week
    holding the reference date, with slot numbers and past/today/future labels."""
    ref = as_date(reference_date)
    if view_mode == "Day":
        first, stop = ref, ref + dt.timedelta(days=1)
    else:
        first = ref - dt.timedelta(days=ref.weekday())
        stop = first + dt.timedelta(days=7)
    v = t.appointments.where(
        (F.col("appointment_date") >= ts_lit(first)) & (F.col("appointment_date") < ts_lit(stop))
    )
    if doctor_id is not None:
        v = v.where(F.col("doctor_id") == doctor_id)
    day = F.to_date("appointment_date")
    # Numbering within one doctor's day: a bounded window.
    slot = Window.partitionBy("doctor_id", "visit_date").orderBy("appointment_date", "appointment_id")
    today = date_lit(as_of)
    when = F.when(F.col("visit_date") < today, "Past").when(F.col("visit_date") == today, "Today").otherwise("Future")
    return (
        v.withColumn("visit_date", day)
        .withColumn("slot_no", F.row_number().over(slot))
        .select(
            "appointment_id",
            "doctor_id",
            "visit_date",
            F.date_format("appointment_date", "HH:mm:ss").alias("time_text"),
            F.col("slot_no").cast("int").alias("slot_no"),
            "status",
            "patient_id",
            when.alias("when_label"),
        )
    )


DOCTOR_SCHEDULE_SQL = """
WITH v AS (SELECT *, CAST(appointment_date AS DATE) AS visit_date FROM appointments
           WHERE appointment_date >= TIMESTAMP '2026-06-29' AND appointment_date < TIMESTAMP '2026-07-06')
SELECT appointment_id, doctor_id, visit_date, strftime(appointment_date, '%H:%M:%S') AS time_text,
       CAST(row_number() OVER (PARTITION BY doctor_id, visit_date ORDER BY appointment_date, appointment_id) AS INTEGER) AS slot_no,
       status, patient_id,
       CASE WHEN visit_date < DATE '2026-07-01' THEN 'Past' WHEN visit_date = DATE '2026-07-01' THEN 'Today' ELSE 'Future' END AS when_label
FROM v
"""


# ---------------------------------------------------------------- volume by period
def _period(group_by: str):
    d = F.col("appointment_date")
    if group_by == "Year":
        return F.date_format(d, "yyyy")
    if group_by == "Quarter":
        return F.concat(F.date_format(d, "yyyy"), F.lit("-Q"), F.quarter(d).cast("string"))
    if group_by == "Month":
        return F.date_format(d, "yyyy-MM")
    raise ValueError(f"group_by must be Month, Quarter or Year, not {group_by!r}")


def appointment_volume(t: Tables, group_by: str = "Month", start=None, end=None, department=None) -> DataFrame:
    """Visit counts and completion, cancellation and no-show rates by period
    and department."""
    v = where_opt(t.appointments, within_days(F.col("appointment_date"), start, end))
    v = _with_department(t, v)
    if department is not None:
        v = v.where(F.col("department_name") == department)
    g = v.groupBy(_period(group_by).alias("period"), "department_name").agg(
        F.count(F.lit(1)).alias("total"),
        count_where(F.col("status") == "Completed").alias("completed"),
        count_where(F.col("status") == "Cancelled").alias("cancelled"),
        count_where(F.col("status") == "No-Show").alias("no_show"),
    )
    return g.select(
        "period",
        "department_name",
        "total",
        "completed",
        "cancelled",
        "no_show",
        pct(F.col("completed"), F.col("total")).alias("completion_pct"),
        pct(F.col("cancelled"), F.col("total")).alias("cancel_pct"),
        pct(F.col("no_show"), F.col("total")).alias("no_show_pct"),
    )


APPOINTMENT_VOLUME_SQL = f"""
WITH g AS (SELECT strftime(a.appointment_date, '%Y-%m') AS period, doc.department_name, count(*) AS total,
                  count(*) FILTER (WHERE status = 'Completed') AS completed,
                  count(*) FILTER (WHERE status = 'Cancelled') AS cancelled,
                  count(*) FILTER (WHERE status = 'No-Show') AS no_show
           FROM appointments a LEFT JOIN doctors doc ON doc.doctor_id = a.doctor_id GROUP BY 1, 2)
SELECT period, department_name, total, completed, cancelled, no_show,
       {pct_sql('completed', 'total')} AS completion_pct, {pct_sql('cancelled', 'total')} AS cancel_pct,
       {pct_sql('no_show', 'total')} AS no_show_pct
FROM g
"""


# ---------------------------------------------------------------- busiest weekday / hour
def _chosen_visits(t: Tables, start, end, department: str | None) -> DataFrame:
    """Visits of a range of days with their department, of one department if named."""
    visits = _with_department(t, where_opt(t.appointments, within_days(F.col("appointment_date"), start, end)))
    return eq_opt(visits, "department_name", department)


def busiest_weekday(t: Tables, start=None, end=None, department: str | None = None) -> DataFrame:
    """Visit counts and completion rate by ISO weekday (1 = Monday) and department."""
    v = _chosen_visits(t, start, end, department)
    g = v.groupBy(
        (F.weekday("appointment_date") + 1).alias("weekday"),
        F.date_format("appointment_date", "EEEE").alias("weekday_name"),
        "department_name",
    ).agg(
        F.count(F.lit(1)).alias("total"),
        count_where(F.col("status") == "Completed").alias("completed"),
        count_where(F.col("status") == "No-Show").alias("no_show"),
    )
    return g.select(
        F.col("weekday").cast("int").alias("weekday"),
        "weekday_name",
        "department_name",
        "total",
        "completed",
        "no_show",
        pct(F.col("completed"), F.col("total")).alias("completion_pct"),
    )


BUSIEST_WEEKDAY_SQL = f"""
WITH g AS (SELECT CAST(isodow(a.appointment_date) AS INTEGER) AS weekday, dayname(a.appointment_date) AS weekday_name,
                  doc.department_name, count(*) AS total,
                  count(*) FILTER (WHERE status = 'Completed') AS completed,
                  count(*) FILTER (WHERE status = 'No-Show') AS no_show
           FROM appointments a LEFT JOIN doctors doc ON doc.doctor_id = a.doctor_id GROUP BY 1, 2, 3)
SELECT weekday, weekday_name, department_name, total, completed, no_show, {pct_sql('completed', 'total')} AS completion_pct
FROM g
"""


def busiest_hour(t: Tables, start=None, end=None, department: str | None = None) -> DataFrame:
    """Visit counts by hour of day and department, with each cell's share of all chosen visits."""
    v = _chosen_visits(t, start, end, department)
    g = v.groupBy(F.hour("appointment_date").alias("hour"), "department_name").agg(
        F.count(F.lit(1)).alias("total"),
        count_where(F.col("status") == "Completed").alias("completed"),
        count_where(F.col("status") == "No-Show").alias("no_show"),
        count_where(F.col("status") == "Cancelled").alias("cancelled"),
    )
    band = F.format_string("%02d:00 – %02d:59", F.col("hour"), F.col("hour"))
    # At most 24 x departments rows: the grand total is taken over them.
    return g.select(
        F.col("hour").cast("int").alias("hour"),
        band.alias("time_band"),
        "department_name",
        "total",
        "completed",
        "no_show",
        "cancelled",
        pct(F.col("total"), share_of_total(F.col("total"))).alias("share_pct"),
    )


BUSIEST_HOUR_SQL = f"""
WITH g AS (SELECT CAST(hour(a.appointment_date) AS INTEGER) AS hour, doc.department_name, count(*) AS total,
                  count(*) FILTER (WHERE status = 'Completed') AS completed,
                  count(*) FILTER (WHERE status = 'No-Show') AS no_show,
                  count(*) FILTER (WHERE status = 'Cancelled') AS cancelled
           FROM appointments a LEFT JOIN doctors doc ON doc.doctor_id = a.doctor_id GROUP BY 1, 2)
SELECT hour, printf('%02d:00 – %02d:59', hour, hour) AS time_band, department_name, total, completed, no_show,
       cancelled, {pct_sql('total', 'sum(total) OVER ()')} AS share_pct
FROM g
"""


# ---------------------------------------------------------------- double bookings
def double_bookings(t: Tables) -> DataFrame:
    """Patients booked with the same doctor more than once on one day."""
    g = duplicate_groups(
        t.appointments,
        [F.col("patient_id"), F.col("doctor_id"), F.to_date("appointment_date")],
        ["_p", "_d", "visit_date"],
        "appointment_id",
    )
    return g.select(
        F.col("_p").alias("patient_id"),
        F.col("_d").alias("doctor_id"),
        "visit_date",
        F.col("_count").alias("booking_count"),
        F.col("_ids").alias("appointment_ids"),
    )


DOUBLE_BOOKINGS_SQL = """
SELECT patient_id, doctor_id, CAST(appointment_date AS DATE) AS visit_date, count(*) AS booking_count,
       list_sort(list(appointment_id)) AS appointment_ids
FROM appointments GROUP BY 1, 2, 3 HAVING count(*) > 1
"""


# ---------------------------------------------------------------- approximate patients per month
def approx_monthly_patients(t: Tables, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct patients per month and department (HyperLogLog++),
    exact set of (month, department) rows."""
    v = _with_department(t, t.appointments.select("patient_id", "doctor_id", "appointment_date"))
    return v.groupBy(F.date_format("appointment_date", "yyyy-MM").alias("month"), "department_name").agg(
        F.approx_count_distinct("patient_id", rsd=relative_error).alias("patients")
    )


APPROX_MONTHLY_PATIENTS_EXACT_SQL = """
SELECT strftime(a.appointment_date, '%Y-%m') AS month, doc.department_name, count(DISTINCT patient_id) AS patients
FROM appointments a LEFT JOIN doctors doc ON doc.doctor_id = a.doctor_id GROUP BY 1, 2
"""


# ---------------------------------------------------------------- jobs over a data folder
def doctor_performance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return doctor_performance(Tables(spark, data_dir))


def upcoming_appointments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return upcoming_appointments(Tables(spark, data_dir))


def missed_appointments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return missed_appointments(Tables(spark, data_dir))


def doctor_schedule_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return doctor_schedule(Tables(spark, data_dir))


def appointment_volume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return appointment_volume(Tables(spark, data_dir))


def busiest_weekday_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return busiest_weekday(Tables(spark, data_dir))


def busiest_hour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return busiest_hour(Tables(spark, data_dir))


def double_bookings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return double_bookings(Tables(spark, data_dir))


def approx_monthly_patients_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_monthly_patients(Tables(spark, data_dir))
