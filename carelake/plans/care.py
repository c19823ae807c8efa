"""Quality and safety of care: patients who come back soon, and contacts of contagious patients."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.functions.semantics import DEFAULT_AS_OF, ts_lit
from carelake.sources.tables import Tables


def plain_diagnosis(text: Column) -> Column:
    """A diagnosis in lower case without outer white space; null if nothing is left."""
    return F.nullif(F.lower(F.regexp_replace(text, r"(?U)^\s+|\s+$", "")), F.lit(""))


# ---------------------------------------------------------------- returns
def return_visits(t: Tables, as_of: dt.datetime = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Per month and department, completed visits whose patient came back on a later day soon after.

    Only a patient's next visit day matters, also per diagnosis, so the windows run over
    distinct days and stay short for patients with very many visits. Months whose
    last patients may still return are left out.
    """
    done = t.appointments.where(F.col("status") == "Completed").select("appointment_id", "patient_id", "doctor_id", F.to_date("appointment_date").alias("_day"))
    found = t.medical_records.select("appointment_id", plain_diagnosis(F.col("diagnosis")).alias("_found")).where(F.col("_found").isNotNull())
    found = found.join(done.select("appointment_id", "patient_id", "_day"), "appointment_id")

    def followed(rows: DataFrame, *keys: str) -> DataFrame:
        """The distinct days of each key that another one follows in time."""
        following = F.lead("_day").over(Window.partitionBy(*keys).orderBy("_day"))
        distinct_days = rows.select(*keys, "_day").distinct().withColumn("_next", following)
        return distinct_days.where(F.datediff("_next", "_day") <= days).select(*keys, "_day")

    back = followed(done, "patient_id").withColumn("_back", F.lit(1))
    same = found.join(followed(found, "patient_id", "_found"), ["patient_id", "_found", "_day"], "left_semi")
    same = same.select("appointment_id").distinct().withColumn("_same", F.lit(1))
    month = F.trunc("_day", "month")
    closed = F.date_add(F.last_day("_day"), days).cast("timestamp_ntz") < ts_lit(as_of)
    visits = done.where(closed).join(back, ["patient_id", "_day"], "left").join(same, "appointment_id", "left")
    return (
        visits.join(t.dim("doctors", "doctor_id", "department_name"), "doctor_id", "left")
        .groupBy(month.alias("month"), "department_name")
        .agg(F.count(F.lit(1)).alias("visits"), F.count("_back").alias("returned"), F.count("_same").alias("returned_same_diagnosis"))
        .withColumn("return_pct", 100 * F.col("returned") / F.col("visits"))
    )


RETURN_VISITS_SQL = r"""
WITH v AS (SELECT appointment_id, patient_id, doctor_id, CAST(appointment_date AS DATE) AS d FROM appointments WHERE status = 'Completed'),
x AS (SELECT DISTINCT appointment_id, lower(regexp_replace(diagnosis, '^\s+|\s+$', '', 'g')) AS dx FROM medical_records),
f AS (SELECT v.*, EXISTS (SELECT 1 FROM v r WHERE r.patient_id = v.patient_id AND r.d > v.d AND r.d <= v.d + 30) AS back,
             v.appointment_id IN (SELECT a.appointment_id FROM v a JOIN x xa USING (appointment_id)
                                  JOIN v b ON b.patient_id = a.patient_id AND b.d > a.d AND b.d <= a.d + 30
                                  JOIN x xb ON xb.appointment_id = b.appointment_id AND xb.dx = xa.dx WHERE xa.dx <> '') AS same
      FROM v WHERE last_day(v.d) + 30 < DATE '2026-07-01')
SELECT CAST(date_trunc('month', d) AS DATE) AS month, department_name, count(*) AS visits, count(*) FILTER (WHERE back) AS returned,
       count(*) FILTER (WHERE same) AS returned_same_diagnosis, 100.0::DOUBLE * count(*) FILTER (WHERE back) / count(*) AS return_pct
FROM f LEFT JOIN doctors USING (doctor_id) GROUP BY 1, 2
"""


# ---------------------------------------------------------------- contacts
def wall_micros(at: Column) -> Column:
    """Microseconds since 1970 by the wall clock, whatever the session's time zone."""
    minutes = (F.unix_date(F.to_date(at)).cast("long") * 24 + F.hour(at)) * 60 + F.minute(at)
    return minutes * 60_000_000 + (F.extract(F.lit("SECOND"), at) * 1_000_000).cast("long")


def close_times(times: DataFrame, cases: DataFrame, keys: list[str], reach: int) -> DataFrame:
    """Join ``times`` with the ``cases`` of equal keys whose ``_case_at`` is at most ``reach`` from ``_at``.

    Both sides meet in slots of time as long as the reach, so no key is joined whole.
    """
    width = max(reach, 1)
    slot = F.floor(F.col("_case_at") / width)
    spread = cases.withColumn("_slot", F.explode(F.array(slot - 1, slot, slot + 1)))
    near = times.withColumn("_slot", F.floor(F.col("_at") / width)).join(spread, [*keys, "_slot"])
    return near.withColumn("_apart", F.abs(F.col("_at") - F.col("_case_at"))).where(F.col("_apart") <= reach).drop("_slot")


def infection_contacts(t: Tables, diagnosis: str = "Acute bronchitis", minutes: int = 120) -> DataFrame:
    """Visits of other patients to a department at about the time of a patient with the diagnosis.

    Visits at the same time share their contacts, so times are joined with times, never
    visits with visits. For each time two cases of different patients are kept, the nearest
    first: one of them is the nearest case of somebody else for every patient.
    """
    reach = minutes * 60_000_000
    doctors = t.dim("doctors", "doctor_id", "department_id", "department_name")
    visits = (
        t.appointments.where(F.col("status") == "Completed")
        .select("appointment_id", "patient_id", "doctor_id", "appointment_date", wall_micros(F.col("appointment_date")).alias("_at"))
        .join(doctors, "doctor_id")
    )
    ill = t.medical_records.where(plain_diagnosis(F.col("diagnosis")) == plain_diagnosis(F.lit(diagnosis))).select("appointment_id")
    cases = visits.join(ill, "appointment_id", "left_semi").groupBy("department_id", "patient_id", F.col("_at").alias("_case_at")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("appointment_id").alias("_case")
    )
    times = visits.select("department_id", "_at").distinct()

    counts = cases.groupBy("department_id", "_case_at").agg(F.sum("_n").alias("_n"))
    counts = close_times(times, counts, ["department_id"], reach).groupBy("department_id", "_at").agg(F.sum("_n").alias("_all"))

    by_id = Window.partitionBy("department_id", "_case_at").orderBy("_case")
    first_two = cases.withColumn("_r", F.row_number().over(by_id)).where("_r <= 2").drop("_r", "_n")
    nearest = close_times(times, first_two, ["department_id"], reach).groupBy("department_id", "_at", "patient_id").agg(F.min(F.struct("_apart", "_case")).alias("_near"))
    nearest = nearest.groupBy("department_id", "_at").agg(F.sort_array(F.collect_list(F.struct("_near", "patient_id"))).alias("_near"))
    nearest = nearest.withColumn("_near", F.slice("_near", 1, 2))

    patient_times = visits.select("department_id", "patient_id", "_at").distinct()
    own = close_times(patient_times, cases.drop("_case"), ["department_id", "patient_id"], reach)
    own = own.groupBy("department_id", "patient_id", "_at").agg(F.sum("_n").alias("_own"))

    met = visits.join(counts, ["department_id", "_at"]).join(nearest, ["department_id", "_at"]).join(own, ["department_id", "patient_id", "_at"], "left")
    first = F.col("_near")[0]
    other = F.when(first["patient_id"] != F.col("patient_id"), first["_near"]).otherwise(F.get("_near", F.lit(1))["_near"])
    return (
        met.withColumn("cases", F.col("_all") - F.coalesce("_own", F.lit(0)))
        .where(F.col("cases") > 0)
        .select(
            "appointment_id", "patient_id", "appointment_date", "department_name", "cases",
            other["_case"].alias("nearest_case"), F.floor(other["_apart"] / 1_000_000).cast("long").alias("seconds_apart"),
        )
    )


INFECTION_CONTACTS_SQL = r"""
WITH v AS (SELECT appointment_id, patient_id, appointment_date, department_id, department_name FROM appointments JOIN doctors USING (doctor_id) WHERE status = 'Completed'),
c AS (SELECT * FROM v WHERE appointment_id IN (SELECT appointment_id FROM medical_records WHERE lower(regexp_replace(diagnosis, '^\s+|\s+$', '', 'g')) = 'acute bronchitis')),
m AS (SELECT v.*, c.appointment_id AS other, abs(epoch_us(v.appointment_date) - epoch_us(c.appointment_date)) AS apart
      FROM v JOIN c ON c.department_id = v.department_id AND c.patient_id <> v.patient_id
       AND v.appointment_date BETWEEN c.appointment_date - INTERVAL 120 MINUTE AND c.appointment_date + INTERVAL 120 MINUTE)
SELECT appointment_id, patient_id, appointment_date, department_name, count(*) AS cases,
       first(other ORDER BY apart, other) AS nearest_case, min(apart) // 1000000 AS seconds_apart
FROM m GROUP BY ALL
"""


# ---------------------------------------------------------------- jobs over a data folder
def return_visits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return return_visits(Tables(spark, data_dir))


def infection_contacts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return infection_contacts(Tables(spark, data_dir))
