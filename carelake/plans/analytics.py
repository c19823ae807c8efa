"""Dashboard statistics and the no-show model.

* Payment quantiles use Spark's approximate percentile (a mergeable summary
  per method, combined on the map side).
* Frequent services count bill lines per service exactly: the grouping
  combines partial counts in every task, so an exact count costs no more
  than a sketch here, and it is within any error bound.
* The no-show model is a logistic regression trained with Spark ML on
  features each visit could have known beforehand.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.semantics import DEFAULT_AS_OF, ts_lit
from carelake.operators.running import prior_counts
from carelake.plans.common import payments
from carelake.sources.tables import Tables


# ---------------------------------------------------------------- payment quantiles
def approx_payment_quantiles(t: Tables, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amounts per method
    (rank error about 1/accuracy of the count); exact counts."""
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    g = payments(t).groupBy("payment_method").agg(F.count(F.lit(1)).alias("payment_count"), q.alias("_q"))
    return g.select(
        "payment_method",
        "payment_count",
        F.col("_q")[0].cast("decimal(10,2)").alias("p50"),
        F.col("_q")[1].cast("decimal(10,2)").alias("p90"),
        F.col("_q")[2].cast("decimal(10,2)").alias("p99"),
    )


# ---------------------------------------------------------------- frequent services
def approx_top_services(t: Tables, share: float = 0.01) -> DataFrame:
    """Services on at least ``share`` of all bill lines, with their line counts."""
    items = t.bill_items.select("service_id")
    total = items.select(F.count(F.lit(1))).scalar()
    counts = items.groupBy("service_id").agg(F.count(F.lit(1)).alias("line_count"))
    names = t.dim("price_list", "item_code", "name").withColumnRenamed("item_code", "service_id")
    return (
        counts.where(F.col("line_count") >= total * F.lit(share))
        .join(names, "service_id", "left")
        .select("service_id", F.col("name").alias("service_name"), "line_count")
    )


APPROX_TOP_SERVICES_SQL = """
WITH c AS (SELECT service_id, count(*) AS line_count FROM bill_items GROUP BY 1)
SELECT c.service_id, pl.name AS service_name, c.line_count
FROM c LEFT JOIN price_list pl ON pl.item_code = c.service_id
WHERE c.line_count >= 0.01 * (SELECT count(*) FROM bill_items)
"""


# ---------------------------------------------------------------- no-show model
TRAIN_BEFORE = dt.datetime(2026, 1, 1)
LABELLED = ("Completed", "No-Show")


def visit_features(t: Tables) -> DataFrame:
    """One row per visit with facts known before it: the patient's earlier
    visits, no-shows and cancellations, days since the last visit, hour,
    weekday, department and age."""
    a = t.appointments.select("appointment_id", "patient_id", "doctor_id", "appointment_date", "status")
    a = a.withColumn("_ns", (F.col("status") == "No-Show").cast("int")).withColumn(
        "_cx", (F.col("status") == "Cancelled").cast("int")
    )
    a = prior_counts(a, "patient_id", "appointment_date", ["_ns", "_cx"])
    docs = t.dim("doctors", "doctor_id", "department_name")
    pats = t.patients.select("patient_id", "dob")
    gap = F.datediff(F.to_date("appointment_date"), F.to_date("prior_last"))
    return (
        a.join(docs, "doctor_id", "left")
        .join(pats, "patient_id", "left")
        .select(
            "appointment_id",
            "appointment_date",
            "status",
            F.col("prior_n").cast("double").alias("prior_visits"),
            F.col("prior__ns").cast("double").alias("prior_no_shows"),
            ((F.col("prior__ns") + 0.2) / (F.col("prior_n") + 1.0)).alias("no_show_rate"),
            (F.col("prior__cx") / (F.col("prior_n") + 1.0)).alias("cancel_rate"),
            F.log1p(F.coalesce(gap, F.lit(3650)).cast("double")).alias("log_gap_days"),
            F.col("prior_last").isNull().cast("double").alias("first_visit"),
            F.hour("appointment_date").cast("double").alias("hour"),
            F.weekday("appointment_date").cast("double").alias("weekday"),
            F.coalesce("department_name", F.lit("unknown")).alias("department_name"),
            F.coalesce(F.year("appointment_date") - F.year("dob"), F.lit(40)).cast("double").alias("age"),
        )
    )


def _pipeline() -> Pipeline:
    index = StringIndexer(inputCols=["department_name"], outputCols=["dept_idx"], handleInvalid="keep")
    onehot = OneHotEncoder(inputCols=["dept_idx", "hour", "weekday"], outputCols=["dept_vec", "hour_vec", "weekday_vec"], handleInvalid="keep")
    numeric = ["prior_visits", "prior_no_shows", "no_show_rate", "cancel_rate", "log_gap_days", "first_visit", "age"]
    assemble = VectorAssembler(inputCols=numeric + ["dept_vec", "hour_vec", "weekday_vec"], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001, standardization=True)
    return Pipeline(stages=[index, onehot, assemble, model])


def no_show_model(
    t: Tables, as_of: dt.datetime = DEFAULT_AS_OF, train_before: dt.datetime = TRAIN_BEFORE
) -> DataFrame:
    """Train on completed and no-show visits before ``train_before``; score
    those from ``train_before`` up to ``as_of`` with the chance of a no-show."""
    f = visit_features(t).where(F.col("status").isin(*LABELLED)).withColumn(
        "label", (F.col("status") == "No-Show").cast("double")
    )
    train = f.where(F.col("appointment_date") < ts_lit(train_before))
    score = f.where((F.col("appointment_date") >= ts_lit(train_before)) & (F.col("appointment_date") < ts_lit(as_of)))
    fitted = _pipeline().fit(train)
    scored = fitted.transform(score)
    return scored.select("appointment_id", vector_to_array("probability")[1].alias("p_no_show"))


# ---------------------------------------------------------------- jobs over a data folder
def approx_payment_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_payment_quantiles(Tables(spark, data_dir))


def approx_top_services_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_top_services(Tables(spark, data_dir))


def no_show_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return no_show_model(Tables(spark, data_dir))
