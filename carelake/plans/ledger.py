"""Money per patient and month: statements, speed of collection, insurance claims."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.functions.policies import primary_policy
from carelake.functions.semantics import DEFAULT_AS_OF, date_lit
from carelake.plans.common import bill_payments, payments
from carelake.session import new_run_dir
from carelake.sinks.writes import ChangeOutputs
from carelake.sources.tables import Tables

#: Classes of open amounts by days since the bill was made.
DUE_CLASSES = ("due_0_30", "due_31_60", "due_61_90", "due_over_90")


def patient_ledger(t: Tables) -> DataFrame:
    """Every charge and payment of a patient in time order, with the balance after it.

    The balance is summed within each month and continued from the sums of the
    months before, so a patient with very many entries is spread over tasks.
    """
    bills = t.bills.select("bill_id", "patient_id", "created_date", "total_amount")
    charges = bills.select(
        F.lit("charge").alias("entry_type"), F.col("bill_id").alias("entry_id"), "patient_id", "bill_id",
        F.col("created_date").alias("entry_time"), F.col("total_amount").cast("decimal(12,2)").alias("amount"),
    )
    paid = payments(t).join(bills.select("bill_id", "patient_id"), "bill_id").select(
        F.lit("payment").alias("entry_type"), F.col("payment_id").alias("entry_id"), "patient_id", "bill_id",
        F.col("payment_date").alias("entry_time"), (-F.col("amount")).cast("decimal(12,2)").alias("amount"),
    )
    entries = charges.unionByName(paid).withColumn("_month", F.date_trunc("month", "entry_time"))
    months = entries.groupBy(F.col("patient_id").alias("_p"), F.col("_month").alias("_m")).agg(F.sum("amount").alias("_sum"))
    earlier = Window.partitionBy("_p").orderBy("_m").rowsBetween(Window.unboundedPreceding, -1)
    months = months.select("_p", "_m", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("patient_id", "_month").orderBy("entry_time", "entry_type", "entry_id").rowsBetween(Window.unboundedPreceding, 0)
    entries = entries.withColumn("_own", F.sum("amount").over(within))
    return entries.join(months, F.col("patient_id").eqNullSafe(F.col("_p")) & F.col("_month").eqNullSafe(F.col("_m"))).select(
        "entry_type", "entry_id", "patient_id", "bill_id", "entry_time", "amount", (F.col("_before") + F.col("_own")).cast("decimal(18,2)").alias("running_balance")
    )


PATIENT_LEDGER_SQL = """
WITH p AS (SELECT DISTINCT payment_id, bill_id, payment_date, amount FROM payments),
e AS (SELECT 'charge' AS entry_type, bill_id AS entry_id, patient_id, bill_id, created_date AS entry_time, total_amount AS amount FROM bills
      UNION ALL SELECT 'payment', payment_id, b.patient_id, bill_id, payment_date, -amount FROM p JOIN bills b USING (bill_id))
SELECT entry_type, entry_id, patient_id, bill_id, entry_time, CAST(amount AS DECIMAL(12,2)) AS amount,
       CAST(sum(amount) OVER (PARTITION BY patient_id ORDER BY entry_time, entry_type, entry_id ROWS UNBOUNDED PRECEDING) AS DECIMAL(18,2)) AS running_balance
FROM e
"""


def payments_without_bill(t: Tables) -> DataFrame:
    """Payments that no patient's statement can show, since their bill is missing."""
    return payments(t).join(t.bills.select("bill_id"), "bill_id", "left_anti")


def collection_speed(t: Tables, as_of: dt.datetime = DEFAULT_AS_OF, days: tuple[int, ...] = (30, 60, 90)) -> DataFrame:
    """Per month of billing: days to the first payment, and the share collected within some days.

    A share is null while the month's last bills can still be paid in time.
    """
    bills = t.bills.select("bill_id", "created_date", "total_amount")
    age = F.datediff(F.to_date("payment_date"), F.to_date("created_date"))
    aged = payments(t).select("bill_id", "payment_date", "amount").join(bills.select("bill_id", "created_date"), "bill_id").withColumn("_age", age)
    aged = aged.groupBy("bill_id").agg(F.min("_age").alias("_first"), *[F.sum(F.when(F.col("_age") <= n, F.col("amount"))).alias(f"_in_{n}") for n in days])
    months = bills.join(aged, "bill_id", "left").groupBy(F.trunc("created_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("bills"),
        F.sum("total_amount").cast("decimal(18,2)").alias("billed"),
        F.avg("_first").alias("avg_days_to_first_payment"),
        *[F.coalesce(F.sum(f"_in_{n}"), F.lit(0)).cast("double").alias(f"_in_{n}") for n in days],
    )
    share = lambda n: F.when((F.col("billed") != 0) & (F.date_add(F.last_day("month"), n) < date_lit(as_of)), 100 * F.col(f"_in_{n}") / F.col("billed").cast("double"))
    return months.select("month", "bills", "billed", "avg_days_to_first_payment", *[share(n).alias(f"pct_{n}") for n in days])


COLLECTION_SPEED_SQL = """
WITH p AS (SELECT DISTINCT payment_id, bill_id, payment_date, amount FROM payments),
a AS (SELECT bill_id, amount, date_diff('day', CAST(created_date AS DATE), CAST(payment_date AS DATE)) AS age FROM p JOIN bills USING (bill_id)),
f AS (SELECT bill_id, min(age) AS first, sum(amount) FILTER (WHERE age <= 30) AS a, sum(amount) FILTER (WHERE age <= 60) AS b, sum(amount) FILTER (WHERE age <= 90) AS c FROM a GROUP BY 1),
m AS (SELECT CAST(date_trunc('month', created_date) AS DATE) AS month, count(*) AS bills, CAST(sum(total_amount) AS DECIMAL(18,2)) AS billed, avg(first) AS days,
      coalesce(sum(a), 0)::DOUBLE AS a, coalesce(sum(b), 0)::DOUBLE AS b, coalesce(sum(c), 0)::DOUBLE AS c FROM bills LEFT JOIN f USING (bill_id) GROUP BY 1)
SELECT month, bills, billed, days AS avg_days_to_first_payment,
       CASE WHEN billed <> 0 AND last_day(month) + 30 < DATE '2026-07-01' THEN 100 * a / billed::DOUBLE END AS pct_30,
       CASE WHEN billed <> 0 AND last_day(month) + 60 < DATE '2026-07-01' THEN 100 * b / billed::DOUBLE END AS pct_60,
       CASE WHEN billed <> 0 AND last_day(month) + 90 < DATE '2026-07-01' THEN 100 * c / billed::DOUBLE END AS pct_90
FROM m
"""


def receivables_history(t: Tables, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """What patients owed at the end of every past month, by age of the debt, and how it came about.

    A bill's open amount changes only in months with entries, and its age class at most three times.
    Each bill therefore adds a few signed steps, and running sums over the months' totals
    give the stock at every month end, however long a debt stays open.
    """
    number = lambda c: F.year(c) * 12 + F.month(c) - 1  # months since year 0
    end = as_of.year * 12 + as_of.month - 1  # the first month that is not over
    bills = t.bills.select("bill_id", F.to_date("created_date").alias("_created"), F.col("total_amount").cast("decimal(18,2)").alias("_billed"))
    none = F.lit(0).cast("decimal(18,2)")
    charges = bills.select("bill_id", "_created", number("_created").alias("_m"), "_billed", none.alias("_received"))
    paid = bill_payments(t).select("bill_id", number("payment_date").alias("_m"), F.col("amount").cast("decimal(18,2)").alias("_received"))
    paid = paid.join(bills.select("bill_id", "_created"), "bill_id").select("bill_id", "_created", "_m", none.alias("_billed"), "_received")
    entries = charges.unionByName(paid).where(F.col("_m") < end)
    months = entries.groupBy("bill_id", "_created", "_m").agg(*[F.sum(c).cast("decimal(18,2)").alias(c) for c in ("_billed", "_received")])

    of_bill = Window.partitionBy("bill_id").orderBy("_m")
    months = months.withColumn("_open", F.sum(F.col("_billed") - F.col("_received")).over(of_bill.rowsBetween(Window.unboundedPreceding, 0)).cast("decimal(18,2)"))
    months = months.withColumn("_until", F.coalesce(F.lead("_m").over(of_bill), F.lit(end)))

    step = lambda kind, month, amount: F.struct(F.lit(kind).alias("kind"), month.alias("m"), amount.alias("amount"))
    start, until, owed = F.col("_m"), F.col("_until"), F.col("_open")
    steps = [step("billed", start, F.col("_billed")), step("received", start, F.col("_received"))]
    classes = {"credit": (owed < 0, start, until)}
    older = [number(F.date_add("_created", n)) for n in (31, 61, 91)]  # first month ends at which the debt is in the next class
    for name, since, before in zip(DUE_CLASSES, [start, *older], [*older, until], strict=True):
        classes[name] = (owed > 0, F.greatest(start, since), F.least(until, before))
    for name, (holds, since, before) in classes.items():
        amount = F.when(holds & (since < before), owed).otherwise(none)
        steps += [step(name, since, amount), step(name, before, -amount)]
    moves = months.select(F.explode(F.array(*steps)).alias("s")).select("s.*").where("amount <> 0 or kind = 'billed'")
    moves = moves.groupBy("m").agg(*[F.sum(F.when(F.col("kind") == c, F.col("amount"))).alias(c) for c in ("billed", "received", *classes)])

    # From here on there is one row per month.
    every = moves.agg(F.min("m").alias("_from")).where(F.col("_from") < end).select(F.explode(F.sequence("_from", F.lit(end - 1))).alias("m"))
    so_far = Window.orderBy("m").rowsBetween(Window.unboundedPreceding, 0)
    money = lambda c: c.cast("decimal(18,2)")
    in_month = {c: F.coalesce(c, F.lit(0)) for c in ("billed", "received")}
    closing = F.sum(in_month["billed"] - in_month["received"]).over(so_far)
    return every.join(moves, "m", "left").select(
        F.make_date(F.floor(F.col("m") / 12).cast("int"), F.col("m") % 12 + 1, F.lit(1)).alias("month"),
        money(closing - in_month["billed"] + in_month["received"]).alias("opening"),
        *[money(c).alias(name) for name, c in in_month.items()],
        money(closing).alias("closing"),
        *[money(F.coalesce(F.sum(c).over(so_far), F.lit(0))).alias(c) for c in (*DUE_CLASSES, "credit")],
    )


RECEIVABLES_HISTORY_SQL = """
WITH p AS (SELECT DISTINCT payment_id, bill_id, payment_date, amount FROM payments WHERE bill_id IN (SELECT bill_id FROM bills)),
e AS (SELECT bill_id, created_date AS entered, total_amount AS billed, 0 AS received FROM bills UNION ALL SELECT bill_id, payment_date, 0, amount FROM p),
m AS (SELECT unnest(generate_series(date_trunc('month', min(entered)), TIMESTAMP '2026-06-01', INTERVAL 1 MONTH)) AS month FROM e),
o AS (SELECT month, bill_id, sum(billed - received) AS owed, sum(billed) FILTER (WHERE entered >= month) AS billed, sum(received) FILTER (WHERE entered >= month) AS received
      FROM m JOIN e ON entered < month + INTERVAL 1 MONTH GROUP BY ALL),
a AS (SELECT o.*, date_diff('day', CAST(created_date AS DATE), last_day(month)) AS age FROM o JOIN bills USING (bill_id))
SELECT CAST(month AS DATE) AS month, coalesce(sum(owed), 0) - coalesce(sum(billed), 0) + coalesce(sum(received), 0) AS opening, coalesce(sum(billed), 0) AS billed,
       coalesce(sum(received), 0) AS received, coalesce(sum(owed), 0) AS closing,
       coalesce(sum(owed) FILTER (WHERE owed > 0 AND age <= 30), 0) AS due_0_30, coalesce(sum(owed) FILTER (WHERE owed > 0 AND age BETWEEN 31 AND 60), 0) AS due_31_60,
       coalesce(sum(owed) FILTER (WHERE owed > 0 AND age BETWEEN 61 AND 90), 0) AS due_61_90, coalesce(sum(owed) FILTER (WHERE owed > 0 AND age > 90), 0) AS due_over_90,
       coalesce(sum(owed) FILTER (WHERE owed < 0), 0) AS credit
FROM m LEFT JOIN a USING (month) GROUP BY month
"""


def insurance_claim_check(t: Tables) -> DataFrame:
    """What the primary policy should pay on each bill against what insurance paid.

    A policy covers the bills made up to its last day; a negative gap is to be refunded.
    """
    policies = t.patients.select("patient_id", primary_policy(F.col("coverage")).alias("_policy"))
    paid = payments(t, F.col("payment_method") == "Insurance").groupBy("bill_id").agg(F.sum("amount").alias("_paid"))
    bills = t.bills.select("bill_id", "patient_id", "total_amount", "created_date").join(policies, "patient_id", "left").join(paid, "bill_id", "left")
    covered = F.col("_policy.expiry_date") >= F.to_date("created_date")
    expected = F.when(covered, F.round(F.col("total_amount") * F.col("_policy.coverage_percent") / 100, 2))
    money = lambda c: F.coalesce(c, F.lit(0)).cast("decimal(12,2)")
    return (
        bills.select("bill_id", "patient_id", F.when(covered, F.col("_policy.provider_name")).alias("provider_name"), money(expected).alias("expected"), money(F.col("_paid")).alias("insurance_paid"))
        .where("expected <> 0 or insurance_paid <> 0")
        .withColumn("gap", (F.col("expected") - F.col("insurance_paid")).cast("decimal(12,2)"))
    )


# ---------------------------------------------------------------- jobs over a data folder
def patient_ledger_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The statements of all patients; payments without a bill are written apart, for follow-up."""
    t = Tables(spark, data_dir)
    ChangeOutputs(new_run_dir(spark, "patient_ledger")).write(payments_without_bill(t), "payments_without_bill")
    return patient_ledger(t)


def collection_speed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return collection_speed(Tables(spark, data_dir))


def receivables_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return receivables_history(Tables(spark, data_dir))


def insurance_claim_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return insurance_claim_check(Tables(spark, data_dir))
