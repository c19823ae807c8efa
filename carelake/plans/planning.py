"""Planning of staff: expected visits, and patients seen over any span of days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.semantics import DEFAULT_AS_OF, as_date, date_lit, ts_lit, within_days
from carelake.session import ensure_checkpoint_dir, new_run_dir
from carelake.sources.tables import Tables

#: Days of the past that a forecast learns from: half a year of whole weeks.
LEARNED_DAYS = 182
#: Visits added to every weekday, so that a short past gives an even week.
EVEN_WEEK = 20


def visit_forecast(t: Tables, start: dt.date | str = "2026-06-03", days: int = 28) -> DataFrame:
    """Visits to expect in every department on each of the coming days.

    A department's daily mean is spread over the week as all departments together spread
    theirs: one department's single weekdays hold too few visits to tell. Only visits
    before ``start`` are read.
    """
    ensure_checkpoint_dir(t.spark)
    start = as_date(start)
    departments = t.dim("doctors", "doctor_id", "department_name")
    past = t.appointments.where(
        (F.col("appointment_date") >= ts_lit(start - dt.timedelta(days=LEARNED_DAYS))) & (F.col("appointment_date") < ts_lit(start))
    )
    day = F.to_date("appointment_date")
    seen = past.join(departments, "doctor_id").groupBy("department_name", F.weekday(day).alias("_weekday")).agg(
        F.count(F.lit(1)).alias("_n"), F.min(day).alias("_first")
    ).checkpoint()  # at most seven rows per department
    total = seen.agg(F.coalesce(F.sum("_n"), F.lit(0))).scalar()
    span = seen.agg(F.coalesce(F.datediff(date_lit(start), F.min("_first")), F.lit(1))).scalar()

    coming = F.explode(F.sequence(date_lit(start), date_lit(start + dt.timedelta(days=days - 1)))) if days > 0 else F.explode(F.array().cast("array<date>"))
    grid = departments.select("department_name").distinct().select("department_name", coming.alias("day")).withColumn("_weekday", F.weekday("day"))
    level = seen.groupBy("department_name").agg(F.sum("_n").alias("_level"))
    week = seen.groupBy("_weekday").agg(F.sum("_n").alias("_on_weekday"))
    share = (F.coalesce("_on_weekday", F.lit(0)) + EVEN_WEEK) / (total + 7 * EVEN_WEEK)
    expected = 7 * share * F.coalesce("_level", F.lit(0)) / span
    return grid.join(level, "department_name", "left").join(week, "_weekday", "left").select("department_name", "day", expected.cast("double").alias("expected_visits"))


# ---------------------------------------------------------------- patients seen in a span
#: Base-two logarithm of a sketch's buckets: about 1.6 % standard error in at most 4 KB per day and department.
SKETCH_SIZE = 12


def write_patient_sketches(t: Tables, path: str, start=None, end=None) -> None:
    """Store a sketch of the patients of every day and department.

    Days are folders: running it again for some days replaces those and leaves the others.
    """
    visits = t.appointments.where(within_days(F.col("appointment_date"), start, end)) if start or end else t.appointments
    daily = visits.join(t.dim("doctors", "doctor_id", "department_name"), "doctor_id", "left").groupBy(
        F.to_date("appointment_date").alias("day"), "department_name"
    ).agg(F.hll_sketch_agg("patient_id", SKETCH_SIZE).alias("patients"))
    daily = daily.withColumn("month", F.date_format("day", "yyyy-MM"))
    daily.repartition("month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month", "day").parquet(path)


def patients_seen(sketches: DataFrame, start, end) -> DataFrame:
    """About how many different patients each department saw from ``start`` to ``end``, both days included."""
    days = sketches.where(F.col("day").between(date_lit(start), date_lit(end)))
    return days.groupBy("department_name").agg(F.hll_sketch_estimate(F.hll_union_agg("patients")).alias("patients"))


# ---------------------------------------------------------------- jobs over a data folder
def visit_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return visit_forecast(Tables(spark, data_dir))


def patients_seen_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients of every department in the last 7, 30, 90 and 365 days, all from one set of stored sketches."""
    path = new_run_dir(spark, "patient_sketches")
    write_patient_sketches(Tables(spark, data_dir), path)
    sketches = spark.read.parquet(path)
    last = as_date(DEFAULT_AS_OF) - dt.timedelta(days=1)
    spans = [patients_seen(sketches, last - dt.timedelta(days=n - 1), last).select(F.lit(n).alias("days"), "*") for n in (7, 30, 90, 365)]
    out = spans[0]
    for span in spans[1:]:
        out = out.unionByName(span)
    return out
