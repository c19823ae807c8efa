"""Billing and revenue reports.

Every report folds payments to one row per bill (or per patient) before it
meets the bills, so a bill is never counted once per payment. Payments that
were resent count once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.functions.labels import aging_bucket, aging_order, collection_risk
from carelake.functions.semantics import (
    DEFAULT_AS_OF,
    bill_status_norm,
    date_lit,
    eq_opt,
    full_name,
    pct,
    ratio,
    ts_lit,
    where_opt,
    within_days,
)
from carelake.functions.sqltext import div_sql, pct_sql
from carelake.operators.grouping import share_of_total
from carelake.operators.paging import paginate
from carelake.operators.ranking import dense_rank_desc, top_with_ties
from carelake.plans.common import bill_payments, payments, payments_by_bill, visit_departments, with_department
from carelake.session import ensure_checkpoint_dir
from carelake.sources.tables import Tables

D14 = "decimal(14,2)"


def _department_bills(t: Tables, department: str | None) -> DataFrame:
    """All bills, or those whose visit took place in ``department``."""
    if department is None:
        return t.bills
    return eq_opt(with_department(t, t.bills), "department_name", department).select(t.bills.columns)


def _most_frequent(value: str, count: str):
    """The value with the highest count among a group's (value, count) rows; ties go to the smallest, nulls never win."""
    return F.min(F.when(F.col(value).isNotNull(), F.struct((-F.col(count)).alias("_neg"), F.col(value).alias("_v"))))["_v"]


# ---------------------------------------------------------------- payment methods
def payment_methods(t: Tables, start=None, end=None, method: str | None = None, department: str | None = None) -> DataFrame:
    """Per payment method: count, sum, average, extremes, first and last day,
    spread in days, and shares of value and volume among the chosen payments."""
    chosen = eq_opt(where_opt(t.payments, within_days(F.col("payment_date"), start, end)), "payment_method", method)
    p = payments(t.with_frames(payments=chosen))
    if department is not None:
        p = p.join(_department_bills(t, department).select("bill_id"), "bill_id", "left_semi")
    g = p.groupBy("payment_method").agg(
        F.count(F.lit(1)).alias("payment_count"),
        F.sum("amount").cast(D14).alias("total_amount"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        F.to_date(F.min("payment_date")).alias("first_payment"),
        F.to_date(F.max("payment_date")).alias("last_payment"),
    )
    # One row per method here, so the grand totals are cheap.
    return g.select(
        "payment_method",
        "payment_count",
        "total_amount",
        ratio(F.col("total_amount"), F.col("payment_count")).alias("avg_amount"),
        "min_amount",
        "max_amount",
        "first_payment",
        "last_payment",
        F.datediff("last_payment", "first_payment").alias("spread_days"),
        pct(F.col("total_amount"), share_of_total(F.col("total_amount"))).alias("value_share_pct"),
        pct(F.col("payment_count"), share_of_total(F.col("payment_count"))).alias("volume_share_pct"),
    )


PAYMENT_METHODS_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM payments),
g AS (
  SELECT payment_method, count(*) AS payment_count, CAST(sum(amount) AS DECIMAL(14,2)) AS total_amount,
         min(amount) AS min_amount, max(amount) AS max_amount,
         CAST(min(payment_date) AS DATE) AS first_payment, CAST(max(payment_date) AS DATE) AS last_payment
  FROM p GROUP BY payment_method)
SELECT payment_method, payment_count, total_amount,
       {div_sql('total_amount', 'payment_count')} AS avg_amount,
       min_amount, max_amount, first_payment, last_payment,
       CAST(date_diff('day', first_payment, last_payment) AS INTEGER) AS spread_days,
       {pct_sql('total_amount', 'sum(total_amount) OVER ()', 2)} AS value_share_pct,
       {pct_sql('payment_count', 'sum(payment_count) OVER ()')} AS volume_share_pct
FROM g
"""


# ---------------------------------------------------------------- receivables aging
def unpaid_bills(
    t: Tables,
    as_of: dt.datetime = DEFAULT_AS_OF,
    aging: str | None = None,
    department: str | None = None,
    min_balance=None,
    status: str | None = None,
    page: int | None = None,
    page_size: int | None = None,
) -> DataFrame:
    """Every open bill (Unpaid or partly paid) with days outstanding, aging
    bucket, payment count and last payment. ``status`` keeps Unpaid or
    Partially Paid bills (both spellings). With ``page``, one page ordered by aging bucket (oldest first), days outstanding and bill id."""
    bills = t.bills.where(F.col("bill_status").isin("Unpaid", "Partially Paid", "Partial"))
    if min_balance is not None:
        bills = bills.where(F.col("balance") >= F.lit(min_balance))
    if status is not None:
        bills = bills.where(bill_status_norm(F.col("bill_status")) == status)
    pay = payments_by_bill(t).select("bill_id", "payment_count", "last_payment_date")
    depts = visit_departments(t).select("appointment_id", "department_name")
    days = F.datediff(date_lit(as_of), F.to_date("created_date"))
    out = (
        bills.join(pay, "bill_id", "left")  # before bills are dealt by visit
        .join(depts, "appointment_id", "left")
        .select(
            "bill_id",
            "patient_id",
            "department_name",
            "total_amount",
            "paid_amount",
            "balance",
            days.alias("days_outstanding"),
            aging_bucket(days).alias("aging_bucket"),
            F.coalesce("payment_count", F.lit(0)).alias("payment_count"),
            "last_payment_date",
        )
    )
    if aging is not None:
        out = out.where(F.col("aging_bucket") == aging)
    if department is not None:
        out = out.where(F.col("department_name") == department)
    if page is not None:
        out = paginate(out, [aging_order(F.col("aging_bucket")).desc(), F.col("days_outstanding").desc()], ["bill_id"], page, page_size)
    return out


UNPAID_BILLS_SQL = """
WITH p AS (SELECT DISTINCT * FROM payments),
pb AS (SELECT bill_id, count(*) AS payment_count, max(payment_date) AS last_payment_date FROM p GROUP BY bill_id),
b AS (SELECT *, CAST(date_diff('day', CAST(created_date AS DATE), DATE '2026-07-01') AS INTEGER) AS d
      FROM bills WHERE bill_status IN ('Unpaid', 'Partially Paid', 'Partial'))
SELECT b.bill_id, b.patient_id, doc.department_name, b.total_amount, b.paid_amount, b.balance,
       b.d AS days_outstanding,
       CASE WHEN b.d <= 30 THEN '0-30 Days' WHEN b.d <= 60 THEN '31-60 Days'
            WHEN b.d <= 90 THEN '61-90 Days' ELSE '90+ Days' END AS aging_bucket,
       coalesce(pb.payment_count, 0) AS payment_count, pb.last_payment_date
FROM b
LEFT JOIN appointments a ON a.appointment_id = b.appointment_id
LEFT JOIN doctors doc ON doc.doctor_id = a.doctor_id
LEFT JOIN pb ON pb.bill_id = b.bill_id
"""


# ---------------------------------------------------------------- payment detail
def payment_detail(
    t: Tables, start=None, end=None, method: str | None = None, department: str | None = None, page: int | None = None, page_size: int | None = None
) -> DataFrame:
    """Every payment with its bill, patient name and department. With ``page``, one page, latest payments first."""
    pred = within_days(F.col("payment_date"), start, end)
    if method is not None:
        by_method = F.col("payment_method") == method
        pred = by_method if pred is None else pred & by_method
    p = payments(t, pred)
    bills = t.bills.select("bill_id", "patient_id", "appointment_id")
    pats = t.patients.select("patient_id", full_name(F.col("first_name"), F.col("last_name")).alias("patient_name"))
    depts = visit_departments(t).select("appointment_id", "department_name")
    out = (
        p.join(bills, "bill_id", "inner")
        .join(pats, "patient_id", "left")
        .join(depts, "appointment_id", "left")
        .select(
            "payment_id",
            "bill_id",
            "patient_id",
            "patient_name",
            "department_name",
            "payment_date",
            "amount",
            "payment_method",
        )
    )
    if department is not None:
        out = out.where(F.col("department_name") == department)
    return out if page is None else paginate(out, [F.col("payment_date").desc()], ["payment_id"], page, page_size)


PAYMENT_DETAIL_SQL = """
WITH p AS (SELECT DISTINCT * FROM payments)
SELECT p.payment_id, p.bill_id, b.patient_id, pa.first_name || ' ' || pa.last_name AS patient_name,
       doc.department_name, p.payment_date, p.amount, p.payment_method
FROM p JOIN bills b ON b.bill_id = p.bill_id
LEFT JOIN patients pa ON pa.patient_id = b.patient_id
LEFT JOIN appointments a ON a.appointment_id = b.appointment_id
LEFT JOIN doctors doc ON doc.doctor_id = a.doctor_id
"""


# ---------------------------------------------------------------- revenue lines
def _collected(paid, line, total):
    """The line's proportional share of the bill's paid amount, to the cent."""
    return F.when(total == 0, F.lit(0).cast("decimal(12,2)")).otherwise(
        F.round(paid * line / total, 2).cast("decimal(12,2)")
    )


def revenue_lines(t: Tables) -> DataFrame:
    """Each bill line with service, department, period and collected share."""
    bills = with_department(t, t.bills.select("bill_id", "appointment_id", "total_amount", "paid_amount", "created_date"))
    services = t.dim("price_list", "item_code", "name").withColumnRenamed("item_code", "service_id")
    return (
        t.bill_items.select("bill_item_id", "bill_id", "service_id", "line_total")
        .join(bills, "bill_id", "left")
        .join(services, "service_id", "left")
        .select(
            "bill_item_id",
            "bill_id",
            F.col("name").alias("service_name"),
            "department_name",
            F.date_format("created_date", "yyyy-MM").alias("period"),
            "line_total",
            _collected(F.col("paid_amount"), F.col("line_total"), F.col("total_amount")).alias("collected"),
        )
    )


# Cents of paid * line / total, rounded half up; all three amounts in cents.
_COLLECTED_SQL = """CASE WHEN b.total_amount = 0 THEN CAST(0 AS DECIMAL(12,2)) ELSE CAST(
    CAST(sign(CAST(b.paid_amount * 100 AS HUGEINT) * CAST(i.line_total * 100 AS HUGEINT) * CAST(b.total_amount * 100 AS HUGEINT))
         * ((2 * abs(CAST(b.paid_amount * 100 AS HUGEINT) * CAST(i.line_total * 100 AS HUGEINT)) + abs(CAST(b.total_amount * 100 AS HUGEINT)))
            // (2 * abs(CAST(b.total_amount * 100 AS HUGEINT)))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) END"""

REVENUE_LINES_SQL = f"""
SELECT i.bill_item_id, i.bill_id, pl.name AS service_name, doc.department_name,
       strftime(b.created_date, '%Y-%m') AS period, i.line_total,
       {_COLLECTED_SQL} AS collected
FROM bill_items i
LEFT JOIN bills b ON b.bill_id = i.bill_id
LEFT JOIN appointments a ON a.appointment_id = b.appointment_id
LEFT JOIN doctors doc ON doc.doctor_id = a.doctor_id
LEFT JOIN price_list pl ON pl.item_code = i.service_id
"""


# ---------------------------------------------------------------- revenue summary
# The dimensions a revenue summary can be grouped by, and their column names.
REVENUE_DIMENSIONS = {"Department": "department_name", "Service": "service_name", "Month": "period"}


def revenue_summary(
    t: Tables,
    group_by: str = "Department",
    year: int | None = None,
    month: int | None = None,
    department: str | None = None,
    min_collected=None,
) -> DataFrame:
    """Revenue per department, service or month plus a grand-total row:
    lines, billed, collected, outstanding, collection rate and share of billed.

    ``year``, ``month`` (of the bill's creation) and ``department`` narrow the
    scope; shares are taken over that scope. ``min_collected`` then drops
    detail rows that collected less; the grand total stays.
    """
    dim = REVENUE_DIMENSIONS[group_by]
    bills = t.bills.select("bill_id", "appointment_id", "total_amount", "paid_amount", "created_date")
    if year is not None:
        bills = bills.where(
            (F.col("created_date") >= ts_lit(dt.datetime(year, 1, 1))) & (F.col("created_date") < ts_lit(dt.datetime(year + 1, 1, 1)))
        )
    if month is not None:
        bills = bills.where(F.month("created_date") == month)
    bills = with_department(t, bills)
    if department is not None:
        bills = bills.where(F.col("department_name") == department)
    narrowed = year is not None or month is not None or department is not None
    lines = (
        t.bill_items.select("bill_id", "service_id", "line_total")
        .join(bills, "bill_id", "inner" if narrowed else "left")
        .withColumn("collected", _collected(F.col("paid_amount"), F.col("line_total"), F.col("total_amount")))
    )
    if group_by == "Service":
        names = t.dim("price_list", "item_code", "name").withColumnRenamed("item_code", "service_id")
        lines = lines.join(names, "service_id", "left").withColumnRenamed("name", dim)
    elif group_by == "Month":
        lines = lines.withColumn(dim, F.date_format("created_date", "yyyy-MM"))
    g = lines.rollup(dim).agg(
        F.grouping(dim).cast("int").alias("is_total"),
        F.count(F.lit(1)).alias("line_count"),
        F.sum("line_total").cast(D14).alias("billed"),
        F.sum("collected").cast(D14).alias("collected"),
    )
    # One row per dimension value plus the total: the grand total is read from them.
    grand = F.max(F.when(F.col("is_total") == 1, F.col("billed"))).over(Window.partitionBy())
    out = g.select(
        dim,
        "is_total",
        "line_count",
        "billed",
        "collected",
        (F.col("billed") - F.col("collected")).cast(D14).alias("outstanding"),
        pct(F.col("collected"), F.col("billed")).alias("collection_rate_pct"),
        pct(F.col("billed"), grand).alias("share_pct"),
    )
    if min_collected is not None:
        out = out.where((F.col("is_total") == 1) | (F.col("collected") >= F.lit(min_collected)))
    return out


def _revenue_sql(dim_expr: str, dim: str, joins: str = "") -> str:
    return f"""
WITH l AS (
  SELECT {dim_expr} AS {dim}, i.line_total, {_COLLECTED_SQL} AS collected
  FROM bill_items i
  LEFT JOIN bills b ON b.bill_id = i.bill_id{joins}),
g AS (
  SELECT {dim}, CAST(grouping({dim}) AS INTEGER) AS is_total, count(*) AS line_count,
         CAST(sum(line_total) AS DECIMAL(14,2)) AS billed, CAST(sum(collected) AS DECIMAL(14,2)) AS collected
  FROM l GROUP BY ROLLUP ({dim}))
SELECT {dim}, is_total, line_count, billed, collected,
       CAST(billed - collected AS DECIMAL(14,2)) AS outstanding,
       {pct_sql('collected', 'billed', 2)} AS collection_rate_pct,
       {pct_sql('billed', 'max(CASE WHEN is_total = 1 THEN billed END) OVER ()', 2)} AS share_pct
FROM g
"""


REVENUE_BY_SERVICE_SQL = _revenue_sql("pl.name", "service_name", "\n  LEFT JOIN price_list pl ON pl.item_code = i.service_id")
REVENUE_BY_MONTH_SQL = _revenue_sql("strftime(b.created_date, '%Y-%m')", "period")


REVENUE_SUMMARY_SQL = f"""
WITH l AS (
  SELECT doc.department_name, i.line_total, {_COLLECTED_SQL} AS collected
  FROM bill_items i
  LEFT JOIN bills b ON b.bill_id = i.bill_id
  LEFT JOIN appointments a ON a.appointment_id = b.appointment_id
  LEFT JOIN doctors doc ON doc.doctor_id = a.doctor_id),
g AS (
  SELECT department_name, CAST(grouping(department_name) AS INTEGER) AS is_total, count(*) AS line_count,
         CAST(sum(line_total) AS DECIMAL(14,2)) AS billed, CAST(sum(collected) AS DECIMAL(14,2)) AS collected
  FROM l GROUP BY ROLLUP (department_name))
SELECT department_name, is_total, line_count, billed, collected,
       CAST(billed - collected AS DECIMAL(14,2)) AS outstanding,
       {pct_sql('collected', 'billed', 2)} AS collection_rate_pct,
       {pct_sql('billed', 'max(CASE WHEN is_total = 1 THEN billed END) OVER ()', 2)} AS share_pct
FROM g
"""


# ---------------------------------------------------------------- monthly revenue
def monthly_revenue(t: Tables, year: int = 2025, department: str | None = None) -> DataFrame:
    """One year of bills, month by department plus a subtotal per month:
    distinct patients, billed, collected, outstanding, insurance and
    out-of-pocket payments."""
    start, stop = dt.datetime(year, 1, 1), dt.datetime(year + 1, 1, 1)
    in_year = (F.col("created_date") >= ts_lit(start)) & (F.col("created_date") < ts_lit(stop))
    bills = t.bills.where(in_year)
    ins = F.col("payment_method") == "Insurance"
    pay = (
        bill_payments(t)
        .join(bills.select("bill_id"), "bill_id", "left_semi")
        .groupBy("bill_id")
        .agg(
            F.sum(F.when(ins, F.col("amount"))).alias("ins"),
            F.sum(F.when(~ins, F.col("amount"))).alias("oop"),
        )
    )
    bills = with_department(t, bills.join(pay, "bill_id", "left"))
    if department is not None:
        bills = bills.where(F.col("department_name") == department)
    rows = bills.select(
        F.month("created_date").alias("month"),
        "department_name",
        "patient_id",
        "total_amount",
        "paid_amount",
        "balance",
        F.coalesce("ins", F.lit(0)).alias("ins"),
        F.coalesce("oop", F.lit(0)).alias("oop"),
    )
    g = (
        rows.rollup("month", "department_name")
        .agg(
            F.grouping("month").alias("_gm"),
            F.grouping("department_name").cast("int").alias("is_total"),
            F.countDistinct("patient_id").alias("patients"),
            F.sum("total_amount").cast(D14).alias("billed"),
            F.sum("paid_amount").cast(D14).alias("collected"),
            F.sum("balance").cast(D14).alias("outstanding"),
            F.sum("ins").cast(D14).alias("insurance_paid"),
            F.sum("oop").cast(D14).alias("out_of_pocket"),
        )
        .where(F.col("_gm") == 0)
    )
    return g.select(
        F.lit(year).cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        "department_name",
        "is_total",
        "patients",
        "billed",
        "collected",
        "outstanding",
        "insurance_paid",
        "out_of_pocket",
        pct(F.col("insurance_paid"), F.col("insurance_paid") + F.col("out_of_pocket")).alias("insurance_pct"),
    )


MONTHLY_REVENUE_SQL = f"""
WITH b AS (
  SELECT b.*, doc.department_name FROM bills b
  LEFT JOIN appointments a ON a.appointment_id = b.appointment_id
  LEFT JOIN doctors doc ON doc.doctor_id = a.doctor_id
  WHERE b.created_date >= TIMESTAMP '2025-01-01' AND b.created_date < TIMESTAMP '2026-01-01'),
p AS (SELECT DISTINCT * FROM payments),
pb AS (SELECT bill_id, sum(CASE WHEN payment_method = 'Insurance' THEN amount END) AS ins,
              sum(CASE WHEN payment_method <> 'Insurance' THEN amount END) AS oop
       FROM p GROUP BY bill_id),
r AS (SELECT month(b.created_date) AS month, b.department_name, b.patient_id, b.total_amount, b.paid_amount,
             b.balance, coalesce(pb.ins, 0) AS ins, coalesce(pb.oop, 0) AS oop
      FROM b LEFT JOIN pb ON pb.bill_id = b.bill_id),
g AS (
  SELECT month, department_name, CAST(grouping(department_name) AS INTEGER) AS is_total,
         count(DISTINCT patient_id) AS patients,
         CAST(sum(total_amount) AS DECIMAL(14,2)) AS billed, CAST(sum(paid_amount) AS DECIMAL(14,2)) AS collected,
         CAST(sum(balance) AS DECIMAL(14,2)) AS outstanding, CAST(sum(ins) AS DECIMAL(14,2)) AS insurance_paid,
         CAST(sum(oop) AS DECIMAL(14,2)) AS out_of_pocket
  FROM r GROUP BY month, ROLLUP (department_name))
SELECT 2025 AS year, CAST(month AS INTEGER) AS month, department_name, is_total, patients, billed, collected,
       outstanding, insurance_paid, out_of_pocket,
       {pct_sql('insurance_paid', 'insurance_paid + out_of_pocket', 2)} AS insurance_pct
FROM g
"""


# ---------------------------------------------------------------- revenue trend
def revenue_trend(t: Tables, year: int | None = None, department: str | None = None) -> DataFrame:
    """Monthly billed and collected with gap, rate, year-to-date billed and
    change against the previous month that has bills, also where ``year``
    leaves that month out."""
    bills = _department_bills(t, department)
    paid = payments(t)
    if department is not None:
        paid = paid.join(bills.select("bill_id"), "bill_id", "left_semi")
    billed = bills.groupBy(
        F.year("created_date").alias("year"), F.month("created_date").alias("month")
    ).agg(F.sum("total_amount").cast(D14).alias("billed"))
    collected = paid.groupBy(
        F.year("payment_date").alias("year"), F.month("payment_date").alias("month")
    ).agg(F.sum("amount").cast(D14).alias("collected"))
    m = billed.join(collected, ["year", "month"], "left").withColumn(
        "collected", F.coalesce("collected", F.lit(0).cast(D14))
    )
    # Month rows only (a few per year), so the ordered windows are small.
    ytd = Window.partitionBy("year").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    prev = F.lag("billed").over(Window.orderBy("year", "month"))
    m = m.withColumn("_prev", prev)
    trend = m.select(
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        "billed",
        "collected",
        (F.col("billed") - F.col("collected")).cast(D14).alias("gap"),
        pct(F.col("collected"), F.col("billed")).alias("rate_pct"),
        F.sum("billed").over(ytd).cast("decimal(16,2)").alias("ytd_billed"),
        (F.col("billed") - F.col("_prev")).cast(D14).alias("mom_change"),
        pct(F.col("billed") - F.col("_prev"), F.col("_prev")).alias("mom_pct"),
    )
    return eq_opt(trend, "year", year)


REVENUE_TREND_SQL = f"""
WITH b AS (SELECT year(created_date) AS year, month(created_date) AS month,
                  CAST(sum(total_amount) AS DECIMAL(14,2)) AS billed FROM bills GROUP BY 1, 2),
p AS (SELECT DISTINCT * FROM payments),
c AS (SELECT year(payment_date) AS year, month(payment_date) AS month,
             CAST(sum(amount) AS DECIMAL(14,2)) AS collected FROM p GROUP BY 1, 2),
m AS (SELECT b.year, b.month, b.billed, coalesce(c.collected, 0) AS collected,
             lag(b.billed) OVER (ORDER BY b.year, b.month) AS prev
      FROM b LEFT JOIN c ON c.year = b.year AND c.month = b.month)
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, billed,
       CAST(collected AS DECIMAL(14,2)) AS collected, CAST(billed - collected AS DECIMAL(14,2)) AS gap,
       {pct_sql('collected', 'billed', 2)} AS rate_pct,
       CAST(sum(billed) OVER (PARTITION BY year ORDER BY month ROWS UNBOUNDED PRECEDING) AS DECIMAL(16,2)) AS ytd_billed,
       CAST(billed - prev AS DECIMAL(14,2)) AS mom_change,
       CASE WHEN prev IS NULL THEN NULL ELSE {pct_sql('billed - prev', 'prev', 2)} END AS mom_pct
FROM m
"""


# ---------------------------------------------------------------- lifetime value
def _patient_bill_facts(t: Tables) -> DataFrame:
    """Bills with their payment totals, visit time and department (one row per bill)."""
    pay = payments_by_bill(t).select("bill_id", "payments_total")
    docs = t.dim("doctors", "doctor_id", "department_name")
    visits = t.appointments.select("appointment_id", "appointment_date", "doctor_id").join(docs, "doctor_id", "left")
    return (
        t.bills.select("bill_id", "patient_id", "appointment_id", "total_amount")
        .join(pay, "bill_id", "left")
        .join(visits, "appointment_id", "left")
    )


def patient_ltv(t: Tables) -> DataFrame:
    """Lifetime value per billed patient with a dense rank by amount paid.

    Bills are folded to one row per patient and department first; both the
    totals and the most visited department come from those rows.
    """
    by_department = _patient_bill_facts(t).groupBy("patient_id", "department_name").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("total_amount").alias("_billed"),
        F.sum("payments_total").alias("_paid"),
        F.min("appointment_date").alias("_first"),
        F.max("appointment_date").alias("_last"),
    )
    per = by_department.groupBy("patient_id").agg(
        F.sum("_n").alias("bill_count"),
        F.sum("_billed").cast(D14).alias("total_billed"),
        F.coalesce(F.sum("_paid"), F.lit(0)).cast(D14).alias("total_paid"),
        F.min("_first").alias("first_visit"),
        F.max("_last").alias("last_visit"),
        _most_frequent("department_name", "_n").alias("top_department"),
    )
    ranked = dense_rank_desc(per, "total_paid", "ltv_rank", ["patient_id"])
    return ranked.select(
        "patient_id", "bill_count", "total_billed", "total_paid", "first_visit", "last_visit",
        "top_department", "ltv_rank",
    )


PATIENT_LTV_SQL = """
WITH p AS (SELECT DISTINCT * FROM payments),
pb AS (SELECT bill_id, sum(amount) AS paid FROM p GROUP BY bill_id),
f AS (SELECT b.patient_id, b.total_amount, pb.paid, a.appointment_date, doc.department_name
      FROM bills b LEFT JOIN pb ON pb.bill_id = b.bill_id
      LEFT JOIN appointments a ON a.appointment_id = b.appointment_id
      LEFT JOIN doctors doc ON doc.doctor_id = a.doctor_id),
per AS (SELECT patient_id, count(*) AS bill_count, CAST(sum(total_amount) AS DECIMAL(14,2)) AS total_billed,
               CAST(coalesce(sum(paid), 0) AS DECIMAL(14,2)) AS total_paid,
               min(appointment_date) AS first_visit, max(appointment_date) AS last_visit
        FROM f GROUP BY patient_id),
dc AS (SELECT patient_id, department_name, count(*) AS n FROM f WHERE department_name IS NOT NULL GROUP BY 1, 2),
fav AS (SELECT patient_id, department_name AS top_department FROM (
          SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY n DESC, department_name) AS rn FROM dc) WHERE rn = 1)
SELECT per.patient_id, bill_count, total_billed, total_paid, first_visit, last_visit, top_department,
       CAST(dense_rank() OVER (ORDER BY total_paid DESC) AS INTEGER) AS ltv_rank
FROM per LEFT JOIN fav ON fav.patient_id = per.patient_id
"""


# ---------------------------------------------------------------- top patients
def top_patients(t: Tables, top_n: int = 10, start=None, end=None, department: str | None = None, min_paid=None) -> DataFrame:
    """The top-N patients by amount paid in a period; ties at the cut are kept.
    ``department`` counts only payments for its visits.

    Payments are read once, folded to one row per (patient, method), and
    that compact table (checkpointed) gives totals, ranks and favourite
    methods.
    """
    ensure_checkpoint_dir(t.spark)
    p = payments(t, within_days(F.col("payment_date"), start, end))
    p = p.join(_department_bills(t, department).select("bill_id", "patient_id"), "bill_id", "inner")
    by_method = (
        p.groupBy("patient_id", "payment_method")
        .agg(F.sum("amount").alias("_paid"), F.count(F.lit(1)).alias("_n"))
        .checkpoint(eager=True)
    )
    per = by_method.groupBy("patient_id").agg(
        F.sum("_paid").cast(D14).alias("total_paid"),
        F.sum("_n").cast("bigint").alias("payment_count"),
    )
    if min_paid is not None:
        per = per.where(F.col("total_paid") >= F.lit(min_paid))
    ranked = top_with_ties(per, "total_paid", top_n)
    chosen = by_method.join(ranked.select("patient_id"), "patient_id", "left_semi")
    best = F.min(F.struct((-F.col("_n")).alias("_neg"), F.col("payment_method").alias("_m")))
    fav = chosen.groupBy("patient_id").agg(best["_m"].alias("top_method"))
    return ranked.join(fav, "patient_id", "left").select(
        "patient_id", "total_paid", "payment_count", "top_method", "rank"
    )


TOP_PATIENTS_SQL = """
WITH p AS (SELECT DISTINCT * FROM payments),
pp AS (SELECT b.patient_id, p.amount, p.payment_method FROM p JOIN bills b ON b.bill_id = p.bill_id),
per AS (SELECT patient_id, CAST(sum(amount) AS DECIMAL(14,2)) AS total_paid, count(*) AS payment_count FROM pp GROUP BY 1),
mc AS (SELECT patient_id, payment_method, count(*) AS n FROM pp GROUP BY 1, 2),
fav AS (SELECT patient_id, payment_method AS top_method FROM (
          SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY n DESC, payment_method) AS rn FROM mc) WHERE rn = 1),
r AS (SELECT *, CAST(rank() OVER (ORDER BY total_paid DESC) AS INTEGER) AS rank FROM per)
SELECT r.patient_id, total_paid, payment_count, top_method, rank
FROM r LEFT JOIN fav ON fav.patient_id = r.patient_id WHERE rank <= 10
"""


# ---------------------------------------------------------------- patient financials
def patient_financials(
    t: Tables, min_balance=0, bill_status: str | None = None, page: int | None = None, page_size: int | None = None
) -> DataFrame:
    """Per patient account: bills, billed, paid, balance, payments, last
    payment, favourite method and collection risk tier. Bills and payments
    are summed separately so a bill counts once; payments are folded once, to
    one row per patient and method. With ``page``, one page by balance, highest
    first."""
    bills = t.bills
    if bill_status is not None:
        # Patients with at least one bill in the given (normalised) status.
        having = bills.where(bill_status_norm(F.col("bill_status")) == bill_status).select("patient_id")
        bills = bills.join(having.distinct(), "patient_id", "left_semi")
    per_bill = bills.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("bill_count"),
        F.sum("total_amount").cast(D14).alias("total_billed"),
        F.sum("balance").cast(D14).alias("balance"),
    )
    by_method = bill_payments(t).join(bills.select("bill_id", "patient_id"), "bill_id").groupBy("patient_id", "payment_method").agg(
        F.sum("amount").alias("_paid"), F.count(F.lit(1)).alias("_n"), F.max("payment_date").alias("_last")
    )
    per_pay = by_method.groupBy("patient_id").agg(
        F.sum("_paid").cast(D14).alias("total_paid"),
        F.sum("_n").alias("payment_count"),
        F.max("_last").alias("last_payment_date"),
        _most_frequent("payment_method", "_n").alias("top_method"),
    )
    out = per_bill.where(F.col("balance") >= F.lit(min_balance)).join(per_pay, "patient_id", "left").select(
        "patient_id",
        "bill_count",
        "total_billed",
        F.coalesce("total_paid", F.lit(0).cast(D14)).alias("total_paid"),
        "balance",
        F.coalesce("payment_count", F.lit(0)).alias("payment_count"),
        "last_payment_date",
        "top_method",
        collection_risk(F.col("balance")).alias("risk_tier"),
    )
    if page is not None:
        out = paginate(out, [F.col("balance").desc()], ["patient_id"], page, page_size)
    return out


PATIENT_FINANCIALS_SQL = """
WITH p AS (SELECT DISTINCT * FROM payments),
pp AS (SELECT b.patient_id, p.amount, p.payment_method, p.payment_date FROM p JOIN bills b ON b.bill_id = p.bill_id),
pb AS (SELECT patient_id, count(*) AS bill_count, CAST(sum(total_amount) AS DECIMAL(14,2)) AS total_billed,
              CAST(sum(balance) AS DECIMAL(14,2)) AS balance FROM bills GROUP BY 1),
pa AS (SELECT patient_id, CAST(sum(amount) AS DECIMAL(14,2)) AS total_paid, count(*) AS payment_count,
              max(payment_date) AS last_payment_date FROM pp GROUP BY 1),
mc AS (SELECT patient_id, payment_method, count(*) AS n FROM pp GROUP BY 1, 2),
fav AS (SELECT patient_id, payment_method AS top_method FROM (
          SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY n DESC, payment_method) AS rn FROM mc) WHERE rn = 1)
SELECT pb.patient_id, bill_count, total_billed, CAST(coalesce(total_paid, 0) AS DECIMAL(14,2)) AS total_paid, balance,
       coalesce(payment_count, 0) AS payment_count, last_payment_date, top_method,
       CASE WHEN balance >= 500 THEN 'High' WHEN balance >= 100 THEN 'Medium' WHEN balance > 0 THEN 'Low'
            ELSE 'Cleared' END AS risk_tier
FROM pb LEFT JOIN pa ON pa.patient_id = pb.patient_id LEFT JOIN fav ON fav.patient_id = pb.patient_id
WHERE balance >= 0
"""


# ---------------------------------------------------------------- reconciliation
def bill_payment_reconciliation(t: Tables) -> DataFrame:
    """Bills whose stored paid amount or balance disagrees with their
    payments and total."""
    pay = payments_by_bill(t).select("bill_id", "payments_total")
    b = t.bills.join(pay, "bill_id", "left").withColumn(
        "payments_total", F.coalesce("payments_total", F.lit(0).cast(D14))
    )
    expected_balance = F.col("total_amount") - F.col("paid_amount")
    return b.where(
        (F.col("paid_amount") != F.col("payments_total")) | (F.col("balance") != expected_balance)
    ).select(
        "bill_id",
        "paid_amount",
        "payments_total",
        (F.col("paid_amount") - F.col("payments_total")).cast(D14).alias("paid_gap"),
        (F.col("balance") - expected_balance).cast(D14).alias("balance_gap"),
    )


BILL_PAYMENT_RECONCILIATION_SQL = """
WITH p AS (SELECT DISTINCT * FROM payments),
pb AS (SELECT bill_id, sum(amount) AS s FROM p GROUP BY 1),
b AS (SELECT b.*, CAST(coalesce(pb.s, 0) AS DECIMAL(14,2)) AS payments_total FROM bills b LEFT JOIN pb ON pb.bill_id = b.bill_id)
SELECT bill_id, paid_amount, payments_total, CAST(paid_amount - payments_total AS DECIMAL(14,2)) AS paid_gap,
       CAST(balance - (total_amount - paid_amount) AS DECIMAL(14,2)) AS balance_gap
FROM b WHERE paid_amount <> payments_total OR balance <> total_amount - paid_amount
"""


# ---------------------------------------------------------------- jobs over a data folder
def payment_methods_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_methods(Tables(spark, data_dir))


def unpaid_bills_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unpaid_bills(Tables(spark, data_dir))


def payment_detail_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_detail(Tables(spark, data_dir))


def revenue_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_lines(Tables(spark, data_dir))


def revenue_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_summary(Tables(spark, data_dir))


def revenue_by_service_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_summary(Tables(spark, data_dir), group_by="Service")


def revenue_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_summary(Tables(spark, data_dir), group_by="Month")


def monthly_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_revenue(Tables(spark, data_dir))


def revenue_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_trend(Tables(spark, data_dir))


def patient_ltv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return patient_ltv(Tables(spark, data_dir))


def top_patients_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_patients(Tables(spark, data_dir))


def patient_financials_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return patient_financials(Tables(spark, data_dir))


def bill_payment_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return bill_payment_reconciliation(Tables(spark, data_dir))


