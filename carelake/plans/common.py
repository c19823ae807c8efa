"""Relations that several reports share: departments of visits and bills,
and payments folded to one row per bill."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.sources.tables import Tables


def visit_departments(t: Tables) -> DataFrame:
    """appointment_id -> doctor_id, department_name (null when the doctor is unknown)."""
    docs = t.dim("doctors", "doctor_id", "department_name")
    return t.appointments.select("appointment_id", "doctor_id").join(docs, "doctor_id", "left")


def payments(t: Tables, where=None) -> DataFrame:
    """Payments with resent copies removed (``where`` filters first)."""
    return t.unique("payments", where)


def with_department(t: Tables, rows: DataFrame) -> DataFrame:
    """``rows`` (holding appointment_id) plus the department of the visit's doctor."""
    return rows.join(visit_departments(t).select("appointment_id", "department_name"), "appointment_id", "left")


def bill_payments(t: Tables) -> DataFrame:
    """Payments laid out by bill, with resent copies removed.

    Copies name the same bill, so this one shuffle also serves every join and
    sum by bill that follows. Curated payments have no copies and are stored by
    bill, so they need none.
    """
    if "payments" in t.clean:
        return t.read("payments")
    return t.read("payments").repartition("bill_id").dropDuplicates(["bill_id", "payment_id"])


def payments_by_bill(t: Tables) -> DataFrame:
    """One row per bill with payments: total, count and latest payment time."""
    return bill_payments(t).groupBy("bill_id").agg(
        F.sum("amount").cast("decimal(14,2)").alias("payments_total"),
        F.count(F.lit(1)).alias("payment_count"),
        F.max("payment_date").alias("last_payment_date"),
    )
