"""Patient, prescription and laboratory reports, and booking eligibility."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.labels import insurance_state, urgency
from carelake.functions.policies import any_live_policy, primary_policy
from carelake.functions.semantics import DEFAULT_AS_OF, OPEN_LAB_STATUSES, date_lit, pct, ts_lit
from carelake.functions.sqltext import pct_sql
from carelake.operators.grouping import count_where
from carelake.plans.common import visit_departments
from carelake.plans.scheduling import PRIMARY_POLICY_SQL
from carelake.sources.tables import Tables

D14 = "decimal(14,2)"


# ---------------------------------------------------------------- prescriptions
def active_prescriptions(t: Tables, as_of: dt.datetime = DEFAULT_AS_OF, patient_id=None, expiring_within_days=None) -> DataFrame:
    """Prescriptions of the twelve months up to the as-of date with patient age
    and the state of the patient's primary insurance."""
    today = date_lit(as_of)
    since = F.add_months(today, -12)
    recent = F.filter(
        "prescriptions", lambda p: (p["prescription_date"] >= since) & (p["prescription_date"] <= today)
    )
    # Only records holding a recent prescription are expanded.
    rx = (
        t.medical_records.select("record_id", "appointment_id", recent.alias("_rx"))
        .where(F.size("_rx") > 0)
        .select("record_id", "appointment_id", F.explode("_rx").alias("p"))
    )
    visits = t.appointments.select("appointment_id", "patient_id")
    policy = primary_policy(F.col("coverage"))
    pats = t.patients.select(
        "patient_id", "dob", policy["provider_name"].alias("provider_name"), policy["expiry_date"].alias("_expiry")
    )
    days = F.datediff(F.col("_expiry"), today)
    out = (
        rx.join(visits, "appointment_id", "left")
        .join(pats, "patient_id", "left")
        .select(
            F.col("p.prescription_id").alias("prescription_id"),
            "record_id",
            "patient_id",
            F.col("p.doctor_id").alias("doctor_id"),
            F.col("p.prescription_date").alias("prescription_date"),
            (F.year(today) - F.year("dob")).cast("int").alias("age"),
            F.coalesce(F.size("p.items"), F.lit(0)).cast("int").alias("item_count"),
            "provider_name",
            days.alias("days_to_expiry"),
            insurance_state(days).alias("insurance_status"),
        )
    )
    if patient_id is not None:
        out = out.where(F.col("patient_id") == patient_id)
    if expiring_within_days is not None:
        out = out.where(F.col("days_to_expiry") <= expiring_within_days)
    return out


ACTIVE_PRESCRIPTIONS_SQL = f"""
WITH rx AS (SELECT m.record_id, m.appointment_id, unnest(m.prescriptions) AS p FROM medical_records m),
r AS (SELECT * FROM rx WHERE p.prescription_date >= DATE '2025-07-01' AND p.prescription_date <= DATE '2026-07-01'),
pp AS (SELECT patient_id, dob, ({PRIMARY_POLICY_SQL}) AS pol FROM patients)
SELECT r.p.prescription_id AS prescription_id, r.record_id, a.patient_id, r.p.doctor_id AS doctor_id,
       r.p.prescription_date AS prescription_date, CAST(2026 - year(pp.dob) AS INTEGER) AS age,
       CAST(coalesce(len(r.p.items), 0) AS INTEGER) AS item_count, pp.pol.provider_name AS provider_name,
       CAST(date_diff('day', DATE '2026-07-01', pp.pol.expiry_date) AS INTEGER) AS days_to_expiry,
       CASE WHEN pp.pol IS NULL THEN 'No Insurance'
            WHEN date_diff('day', DATE '2026-07-01', pp.pol.expiry_date) < 0 THEN 'Expired'
            WHEN date_diff('day', DATE '2026-07-01', pp.pol.expiry_date) <= 30 THEN 'Expiring Soon'
            ELSE 'Active' END AS insurance_status
FROM r LEFT JOIN appointments a ON a.appointment_id = r.appointment_id
LEFT JOIN pp ON pp.patient_id = a.patient_id
"""


# ---------------------------------------------------------------- lab backlog
def lab_backlog_detail(
    t: Tables, as_of: dt.datetime = DEFAULT_AS_OF, status: str = "Pending", min_days: int = 0, department=None
) -> DataFrame:
    """Lab orders in one status with test, department, days waiting and urgency."""
    labs = t.lab_orders.where(F.col("status") == status)
    tests = t.dim("price_list", "item_code", "name").withColumnRenamed("item_code", "test_code")
    days = F.datediff(date_lit(as_of), F.to_date("date_requested"))
    out = (
        labs.join(visit_departments(t).select("appointment_id", "department_name"), "appointment_id", "left")
        .join(tests, "test_code", "left")
        .select(
            "lab_order_id",
            "appointment_id",
            F.col("name").alias("test_name"),
            "department_name",
            "date_requested",
            days.alias("days_elapsed"),
            urgency(days).alias("urgency"),
        )
        .where(F.col("days_elapsed") >= min_days)
    )
    if department is not None:
        out = out.where(F.col("department_name") == department)
    return out


LAB_BACKLOG_DETAIL_SQL = """
WITH l AS (SELECT *, CAST(date_diff('day', CAST(date_requested AS DATE), DATE '2026-07-01') AS INTEGER) AS d
           FROM lab_orders WHERE status = 'Pending')
SELECT l.lab_order_id, l.appointment_id, pl.name AS test_name, doc.department_name, l.date_requested,
       l.d AS days_elapsed,
       CASE WHEN l.d >= 7 THEN 'Overdue (7+ days)' WHEN l.d >= 3 THEN 'Attention (3-6 days)' ELSE 'Within SLA' END AS urgency
FROM l LEFT JOIN appointments a ON a.appointment_id = l.appointment_id
LEFT JOIN doctors doc ON doc.doctor_id = a.doctor_id
LEFT JOIN price_list pl ON pl.item_code = l.test_code
WHERE l.d >= 0
"""


def lab_backlog_summary(t: Tables) -> DataFrame:
    """Per ordered lab test: orders, pending, in progress, completed,
    completion rate and list price."""
    g = t.lab_orders.groupBy("test_code").agg(
        F.count(F.lit(1)).alias("total"),
        count_where(F.col("status") == "Pending").alias("pending"),
        count_where(F.col("status").isin("In Progress", "In-Progress")).alias("in_progress"),
        count_where(F.col("status") == "Completed").alias("completed"),
    )
    tests = t.dim("price_list", "item_code", "name", "standard_price").withColumnRenamed("item_code", "test_code")
    return g.join(tests, "test_code", "left").select(
        "test_code",
        F.col("name").alias("test_name"),
        "total",
        "pending",
        "in_progress",
        "completed",
        pct(F.col("completed"), F.col("total")).alias("completion_pct"),
        "standard_price",
    )


LAB_BACKLOG_SUMMARY_SQL = f"""
WITH g AS (SELECT test_code, count(*) AS total, count(*) FILTER (WHERE status = 'Pending') AS pending,
                  count(*) FILTER (WHERE status IN ('In Progress', 'In-Progress')) AS in_progress,
                  count(*) FILTER (WHERE status = 'Completed') AS completed
           FROM lab_orders GROUP BY 1)
SELECT g.test_code, pl.name AS test_name, total, pending, in_progress, completed,
       {pct_sql('completed', 'total')} AS completion_pct, pl.standard_price
FROM g LEFT JOIN price_list pl ON pl.item_code = g.test_code
"""


# ---------------------------------------------------------------- department scorecard
def _open_labs_by_visit(t: Tables) -> DataFrame:
    return (
        t.lab_orders.where(F.col("status").isin(*OPEN_LAB_STATUSES))
        .groupBy("appointment_id")
        .agg(F.count(F.lit(1)).alias("open_labs"))
    )


def department_scorecard(t: Tables) -> DataFrame:
    """Monthly scorecard per department: visits, completion and no-show
    rates, billed and collected on those visits, open lab orders."""
    bills = t.bills.groupBy("appointment_id").agg(
        F.sum("total_amount").alias("billed"), F.sum("paid_amount").alias("collected")
    )
    docs = t.dim("doctors", "doctor_id", "department_name")
    v = (
        t.appointments.select("appointment_id", "doctor_id", "appointment_date", "status")
        .join(docs, "doctor_id", "left")
        .join(bills, "appointment_id", "left")
        .join(_open_labs_by_visit(t), "appointment_id", "left")
    )
    g = v.groupBy(F.date_format("appointment_date", "yyyy-MM").alias("month"), "department_name").agg(
        F.count(F.lit(1)).alias("visits"),
        count_where(F.col("status") == "Completed").alias("_done"),
        count_where(F.col("status") == "No-Show").alias("_noshow"),
        F.sum("billed").cast(D14).alias("billed"),
        F.sum("collected").cast(D14).alias("collected"),
        F.coalesce(F.sum("open_labs"), F.lit(0)).cast("bigint").alias("open_labs"),
    )
    return g.select(
        "month",
        "department_name",
        "visits",
        pct(F.col("_done"), F.col("visits")).alias("completion_pct"),
        pct(F.col("_noshow"), F.col("visits")).alias("no_show_pct"),
        "billed",
        "collected",
        "open_labs",
    )


DEPARTMENT_SCORECARD_SQL = f"""
WITH b AS (SELECT appointment_id, sum(total_amount) AS billed, sum(paid_amount) AS collected FROM bills GROUP BY 1),
l AS (SELECT appointment_id, count(*) AS open_labs FROM lab_orders
      WHERE status IN ('Pending', 'In Progress', 'In-Progress') GROUP BY 1),
g AS (SELECT strftime(a.appointment_date, '%Y-%m') AS month, doc.department_name, count(*) AS visits,
             count(*) FILTER (WHERE a.status = 'Completed') AS done,
             count(*) FILTER (WHERE a.status = 'No-Show') AS noshow,
             CAST(sum(b.billed) AS DECIMAL(14,2)) AS billed, CAST(sum(b.collected) AS DECIMAL(14,2)) AS collected,
             CAST(coalesce(sum(l.open_labs), 0) AS BIGINT) AS open_labs
      FROM appointments a LEFT JOIN doctors doc ON doc.doctor_id = a.doctor_id
      LEFT JOIN b ON b.appointment_id = a.appointment_id LEFT JOIN l ON l.appointment_id = a.appointment_id
      GROUP BY 1, 2)
SELECT month, department_name, visits, {pct_sql('done', 'visits')} AS completion_pct,
       {pct_sql('noshow', 'visits')} AS no_show_pct, billed, collected, open_labs
FROM g
"""


# ---------------------------------------------------------------- patient overview
def patient_overview(t: Tables, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """One row per patient: visits, no-shows, last visit before as-of, open
    balance, insured flag and open lab orders."""
    appts = t.appointments.select("appointment_id", "patient_id", "status", "appointment_date")
    labs = _open_labs_by_visit(t)
    visits = (
        appts.join(labs, "appointment_id", "left")
        .groupBy("patient_id")
        .agg(
            F.count(F.lit(1)).alias("visits"),
            count_where(F.col("status") == "No-Show").alias("no_shows"),
            F.max(F.when(F.col("appointment_date") < ts_lit(as_of), F.col("appointment_date"))).alias("last_visit"),
            F.coalesce(F.sum("open_labs"), F.lit(0)).cast("bigint").alias("open_labs"),
        )
    )
    balance = (
        t.bills.where(F.col("bill_status") != "Paid")
        .groupBy("patient_id")
        .agg(F.sum("balance").cast(D14).alias("open_balance"))
    )
    pats = t.patients.select("patient_id", any_live_policy(F.col("coverage"), date_lit(as_of)).alias("insured"))
    zero = F.lit(0).cast("bigint")
    return (
        pats.join(visits, "patient_id", "left")
        .join(balance, "patient_id", "left")
        .select(
            "patient_id",
            F.coalesce("visits", zero).alias("visits"),
            F.coalesce("no_shows", zero).alias("no_shows"),
            "last_visit",
            F.coalesce("open_balance", F.lit(0).cast(D14)).alias("open_balance"),
            "insured",
            F.coalesce("open_labs", zero).alias("open_labs"),
        )
    )


PATIENT_OVERVIEW_SQL = """
WITH l AS (SELECT appointment_id, count(*) AS n FROM lab_orders WHERE status IN ('Pending', 'In Progress', 'In-Progress') GROUP BY 1),
v AS (SELECT a.patient_id, count(*) AS visits, count(*) FILTER (WHERE a.status = 'No-Show') AS no_shows,
             max(CASE WHEN a.appointment_date < TIMESTAMP '2026-07-01' THEN a.appointment_date END) AS last_visit,
             coalesce(sum(l.n), 0) AS open_labs
      FROM appointments a LEFT JOIN l ON l.appointment_id = a.appointment_id GROUP BY 1),
b AS (SELECT patient_id, sum(balance) AS open_balance FROM bills WHERE bill_status <> 'Paid' GROUP BY 1)
SELECT p.patient_id, coalesce(v.visits, 0) AS visits, coalesce(v.no_shows, 0) AS no_shows, v.last_visit,
       CAST(coalesce(b.open_balance, 0) AS DECIMAL(14,2)) AS open_balance,
       coalesce(list_bool_or(list_transform(p.coverage, lambda x: x.expiry_date >= DATE '2026-07-01')), false) AS insured,
       CAST(coalesce(v.open_labs, 0) AS BIGINT) AS open_labs
FROM patients p LEFT JOIN v ON v.patient_id = p.patient_id LEFT JOIN b ON b.patient_id = p.patient_id
"""


# ---------------------------------------------------------------- eligibility
def eligibility_check(t: Tables, as_of: dt.datetime = DEFAULT_AS_OF, max_balance="1000.00") -> DataFrame:
    """Booking eligibility per patient: 0 eligible, 2 no live policy, 3 open
    balance at or above the limit (1, unknown patient, cannot occur for
    patients that exist)."""
    balance = (
        t.bills.where(F.col("bill_status") != "Paid")
        .groupBy("patient_id")
        .agg(F.sum("balance").alias("_open"))
    )
    pats = t.patients.select("patient_id", any_live_policy(F.col("coverage"), date_lit(as_of)).alias("_live"))
    out = pats.join(balance, "patient_id", "left").withColumn(
        "outstanding", F.coalesce("_open", F.lit(0)).cast("decimal(12,2)")
    )
    status = (
        F.when(~F.col("_live"), 2)
        .when(F.col("outstanding") >= F.lit(max_balance).cast("decimal(12,2)"), 3)
        .otherwise(0)
    )
    return out.select("patient_id", status.cast("int").alias("status"), "outstanding")


ELIGIBILITY_CHECK_SQL = """
WITH b AS (SELECT patient_id, sum(balance) AS s FROM bills WHERE bill_status <> 'Paid' GROUP BY 1),
p AS (SELECT DISTINCT patient_id,
             coalesce(list_bool_or(list_transform(coverage, lambda x: x.expiry_date >= DATE '2026-07-01')), false) AS live
      FROM patients)
SELECT p.patient_id,
       CAST(CASE WHEN NOT live THEN 2 WHEN coalesce(b.s, 0) >= 1000 THEN 3 ELSE 0 END AS INTEGER) AS status,
       CAST(coalesce(b.s, 0) AS DECIMAL(12,2)) AS outstanding
FROM p LEFT JOIN b ON b.patient_id = p.patient_id
"""


# ---------------------------------------------------------------- jobs over a data folder
def active_prescriptions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return active_prescriptions(Tables(spark, data_dir))


def lab_backlog_detail_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return lab_backlog_detail(Tables(spark, data_dir))


def lab_backlog_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return lab_backlog_summary(Tables(spark, data_dir))


def department_scorecard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return department_scorecard(Tables(spark, data_dir))


def patient_overview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return patient_overview(Tables(spark, data_dir))


def eligibility_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return eligibility_check(Tables(spark, data_dir))
