"""Directories of people with personal fields masked.

The access level is a plain argument: only 'Full' reveals raw values, any
other value (or none) masks. The choice is made when the plan is built, so
a masked directory never reads a raw value into its output.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.masking import (
    mask_dob,
    mask_email,
    mask_license,
    mask_name,
    mask_phone,
    mask_policy,
    mask_street,
    reveal,
)
from carelake.functions.policies import primary_policy
from carelake.functions.semantics import DEFAULT_AS_OF, date_lit
from carelake.plans.scheduling import PRIMARY_POLICY_SQL
from carelake.sources.tables import Tables

MASKED = "Masked"


def _dob(access_level: str | None):
    raw = F.date_format("dob", "yyyy-MM-dd")
    return reveal(raw, mask_dob(F.col("dob")), access_level)


def _col(name: str, mask, access_level: str | None):
    return reveal(F.col(name), mask(F.col(name)), access_level).alias(name)


def masked_patients(t: Tables, access_level: str | None = MASKED) -> DataFrame:
    """Patient directory, masked unless the access level is 'Full'."""
    return t.patients.select(
        "patient_id",
        _col("first_name", mask_name, access_level),
        _col("last_name", mask_name, access_level),
        _dob(access_level).alias("dob"),
        _col("phone", mask_phone, access_level),
        _col("email", mask_email, access_level),
        F.col("address.city").alias("city"),
    )


def masked_doctors(t: Tables, access_level: str | None = MASKED) -> DataFrame:
    """Doctor roster, masked unless the access level is 'Full'."""
    return t.doctors.select(
        "doctor_id",
        _col("first_name", mask_name, access_level),
        _col("last_name", mask_name, access_level),
        _col("phone", mask_phone, access_level),
        _col("email", mask_email, access_level),
        _col("license_number", mask_license, access_level),
        "department_name",
        "specialization",
    )


def masked_contacts(t: Tables, access_level: str | None = MASKED) -> DataFrame:
    """Emergency contacts of patients, masked unless the access level is 'Full'."""
    c = t.patients.where(F.col("emergency_contact").isNotNull()).select(
        "patient_id", "emergency_contact.*"
    )
    return c.select(
        "patient_id",
        _col("full_name", mask_name, access_level),
        "relationship",
        _col("phone", mask_phone, access_level),
        _col("email", mask_email, access_level),
    )


def masked_directory(
    t: Tables,
    as_of: dt.datetime = DEFAULT_AS_OF,
    gender: str | None = None,
    city: str | None = None,
    insurance_status: str | None = None,
) -> DataFrame:
    """Masked patient directory with city and insurance status."""
    pol = primary_policy(F.col("coverage"))
    p = t.patients.select(
        "patient_id", "first_name", "last_name", "gender", "phone", "email",
        F.col("address.city").alias("city"), pol.alias("_pol"),
    )
    status = (
        F.when(F.col("_pol").isNull(), "None")
        .when(F.col("_pol.expiry_date") >= date_lit(as_of), "Active")
        .otherwise("Expired")
    )
    out = p.select(
        "patient_id",
        mask_name(F.col("first_name")).alias("first_name"),
        mask_name(F.col("last_name")).alias("last_name"),
        "gender",
        mask_phone(F.col("phone")).alias("phone"),
        mask_email(F.col("email")).alias("email"),
        "city",
        status.alias("insurance_status"),
        mask_policy(F.col("_pol.policy_number")).alias("policy_number"),
    )
    if gender is not None:
        out = out.where(F.col("gender") == gender)
    if city is not None:
        out = out.where(F.col("city") == city)
    if insurance_status is not None:
        out = out.where(F.col("insurance_status") == insurance_status)
    return out


def patient_record_lookup(t: Tables, ids: DataFrame | None = None, access_level: str | None = MASKED) -> DataFrame:
    """Records of a set of patients (a DataFrame with ``patient_id``; default
    every patient) with street hidden when masked, visit count and last visit."""
    p = t.patients
    if ids is not None:
        p = p.join(ids.select("patient_id"), "patient_id", "left_semi")
    visits = t.appointments.join(p.select("patient_id"), "patient_id", "left_semi") if ids is not None else t.appointments
    v = visits.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("visit_count"), F.max("appointment_date").alias("last_visit")
    )
    street = reveal(F.col("address.street"), mask_street(F.col("address.street")), access_level)
    return p.join(v, "patient_id", "left").select(
        "patient_id",
        _col("first_name", mask_name, access_level),
        _col("last_name", mask_name, access_level),
        _dob(access_level).alias("dob"),
        _col("email", mask_email, access_level),
        street.alias("street"),
        F.coalesce("visit_count", F.lit(0).cast("bigint")).alias("visit_count"),
        "last_visit",
    )


# DuckDB restatements of the masks (trailing blanks dropped first, lengths in characters).
def _name_sql(c: str) -> str:
    v = f"rtrim({c})"
    return (
        f"CASE WHEN {c} IS NULL THEN NULL WHEN length({v}) = 0 THEN '' WHEN length({v}) = 1 THEN '*' "
        f"WHEN length({v}) = 2 THEN left({v}, 1) || '*' "
        f"ELSE left({v}, 1) || repeat('*', length({v}) - 2) || right({v}, 1) END"
    )


def _keep_sql(c: str, head: int, tail: int) -> str:
    v = f"rtrim({c})"
    return (
        f"CASE WHEN {c} IS NULL THEN NULL WHEN length({v}) <= {head + tail} THEN repeat('*', length({v})) "
        f"ELSE left({v}, {head}) || repeat('*', length({v}) - {head + tail}) || right({v}, {tail}) END"
    )


def _email_sql(c: str) -> str:
    v = f"rtrim({c})"
    return (
        f"CASE WHEN {c} IS NULL THEN NULL WHEN strpos({v}, '@') = 0 THEN repeat('*', length({v})) "
        f"ELSE left({v}, 1) || '***' || substr({v}, strpos({v}, '@')) END"
    )


MASKED_PATIENTS_SQL = f"""
SELECT patient_id, {_name_sql('first_name')} AS first_name, {_name_sql('last_name')} AS last_name,
       CAST(year(dob) AS VARCHAR) || '-**-**' AS dob, {_keep_sql('phone', 2, 2)} AS phone,
       {_email_sql('email')} AS email, address.city AS city
FROM patients
"""

MASKED_DOCTORS_SQL = f"""
SELECT doctor_id, {_name_sql('first_name')} AS first_name, {_name_sql('last_name')} AS last_name,
       {_keep_sql('phone', 2, 2)} AS phone, {_email_sql('email')} AS email,
       CASE WHEN license_number IS NULL THEN NULL WHEN length(rtrim(license_number)) <= 5 THEN repeat('*', length(rtrim(license_number)))
            ELSE left(rtrim(license_number), 3) || repeat('*', length(rtrim(license_number)) - 5) || right(rtrim(license_number), 2) END
         AS license_number,
       department_name, specialization
FROM doctors
"""

MASKED_CONTACTS_SQL = f"""
WITH c AS (SELECT patient_id, emergency_contact.full_name AS full_name, emergency_contact.relationship AS relationship,
                  emergency_contact.phone AS phone, emergency_contact.email AS email
           FROM patients WHERE emergency_contact IS NOT NULL)
SELECT patient_id, {_name_sql('full_name')} AS full_name, relationship, {_keep_sql('phone', 2, 2)} AS phone,
       {_email_sql('email')} AS email
FROM c
"""

MASKED_DIRECTORY_SQL = f"""
WITH p AS (SELECT *, ({PRIMARY_POLICY_SQL}) AS pol FROM patients)
SELECT patient_id, {_name_sql('first_name')} AS first_name, {_name_sql('last_name')} AS last_name, gender,
       {_keep_sql('phone', 2, 2)} AS phone, {_email_sql('email')} AS email, address.city AS city,
       CASE WHEN pol IS NULL THEN 'None' WHEN pol.expiry_date >= DATE '2026-07-01' THEN 'Active' ELSE 'Expired' END
         AS insurance_status,
       {_keep_sql('pol.policy_number', 2, 2)} AS policy_number
FROM p
"""

PATIENT_RECORD_LOOKUP_SQL = f"""
WITH v AS (SELECT patient_id, count(*) AS visit_count, max(appointment_date) AS last_visit FROM appointments GROUP BY 1)
SELECT p.patient_id, {_name_sql('first_name')} AS first_name, {_name_sql('last_name')} AS last_name,
       CAST(year(dob) AS VARCHAR) || '-**-**' AS dob, {_email_sql('email')} AS email,
       CASE WHEN address.street IS NULL THEN NULL ELSE '******' END AS street,
       coalesce(v.visit_count, 0) AS visit_count, v.last_visit
FROM patients p LEFT JOIN v ON v.patient_id = p.patient_id
"""


# ---------------------------------------------------------------- jobs over a data folder
def masked_patients_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return masked_patients(Tables(spark, data_dir))


def masked_doctors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return masked_doctors(Tables(spark, data_dir))


def masked_contacts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return masked_contacts(Tables(spark, data_dir))


def masked_directory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return masked_directory(Tables(spark, data_dir))


def patient_record_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return patient_record_lookup(Tables(spark, data_dir))


