"""Clinical records for research, without naming anyone."""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.semantics import DEFAULT_AS_OF, date_lit
from carelake.plans.care import plain_diagnosis
from carelake.session import ensure_checkpoint_dir
from carelake.sources.tables import Tables

TRAITS = ("age_band", "gender", "state")


def age_band(dob: Column, as_of: dt.datetime) -> Column:
    """The decade of the age in full years, '90+' from 90 on; null for a later birth."""
    day = date_lit(as_of)
    to_come = (F.month(dob) * 100 + F.dayofmonth(dob)) > (F.month(day) * 100 + F.dayofmonth(day))
    age = F.year(day) - F.year(dob) - to_come.cast("int")
    low = (F.floor(age / 10) * 10).cast("int")
    band = F.concat(low.cast("string"), F.lit("-"), (low + 9).cast("string"))
    return F.when(age >= 90, "90+").when(age >= 0, band)


def research_extract(t: Tables, as_of: dt.datetime = DEFAULT_AS_OF, k: int = 5, secret: str | None = None) -> DataFrame:
    """One row per clinical record whose patient shares age band, gender and state with at least ``k - 1`` others.

    Diagnoses of fewer than ``k`` released patients are blanked. Keys of patients are digests with a
    secret: pass the same one to extend an earlier extract, or none for keys that fit no other. The secret is
    part of the query, so keep the event logs of the run as safe as the secret itself.
    """
    ensure_checkpoint_dir(t.spark)
    secret = secret or secrets.token_hex(32)
    visits = t.appointments.select("appointment_id", "patient_id", "doctor_id", F.year("appointment_date").alias("visit_year"))
    people = t.patients.select("patient_id", age_band(F.col("dob"), as_of).alias("age_band"), "gender", F.col("address.state").alias("state"))
    records = t.medical_records.select("appointment_id", plain_diagnosis(F.col("diagnosis")).alias("diagnosis")).join(visits, "appointment_id")

    treated = people.join(records.select("patient_id"), "patient_id", "left_semi")
    shared = treated.groupBy(*TRAITS).count().where(F.col("count") >= k).drop("count")
    same = [people[c].eqNullSafe(shared[c]) for c in TRAITS]
    released = records.join(people.join(shared, same, "left_semi"), "patient_id").checkpoint()

    common = released.groupBy("diagnosis", "patient_id").count().groupBy("diagnosis").count().where(F.col("count") >= k)
    common = common.select("diagnosis", F.col("diagnosis").alias("_common"))
    inner = F.sha2(F.concat(F.lit(secret), F.col("patient_id").cast("string")), 256)
    return (
        released.join(common, "diagnosis", "left")
        .join(t.dim("doctors", "doctor_id", "department_name"), "doctor_id", "left")
        .select(
            F.sha2(F.concat(F.lit(secret), inner), 256).alias("patient_key"),
            *TRAITS, "visit_year", "department_name", F.col("_common").alias("diagnosis"),
        )
    )


# The extract with the patient's own id as its key.
RESEARCH_EXTRACT_SQL = r"""
WITH p AS (SELECT patient_id, gender, address.state AS state, date_diff('year', dob, DATE '2026-07-01') - (strftime(dob, '%m%d') > '0701')::INT AS age FROM patients),
c AS (SELECT patient_id, CASE WHEN age >= 90 THEN '90+' WHEN age >= 0 THEN (age // 10 * 10) || '-' || (age // 10 * 10 + 9) END AS age_band, gender, state,
             year(appointment_date) AS visit_year, department_name, nullif(lower(regexp_replace(diagnosis, '^\s+|\s+$', '', 'g')), '') AS dx
      FROM medical_records JOIN appointments USING (appointment_id) JOIN p USING (patient_id) LEFT JOIN doctors USING (doctor_id)),
g AS (SELECT age_band, gender, state FROM c GROUP BY ALL HAVING count(DISTINCT patient_id) >= 5),
r AS (SELECT c.* FROM c JOIN g ON c.age_band IS NOT DISTINCT FROM g.age_band AND c.gender IS NOT DISTINCT FROM g.gender AND c.state IS NOT DISTINCT FROM g.state)
SELECT patient_id, age_band, gender, state, visit_year, department_name,
       CASE WHEN dx IN (SELECT dx FROM r WHERE dx IS NOT NULL GROUP BY dx HAVING count(DISTINCT patient_id) >= 5) THEN dx END AS diagnosis
FROM r
"""


def research_extract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return research_extract(Tables(spark, data_dir))
