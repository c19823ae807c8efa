"""Classification labels used across the reports, as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Receivables aging buckets, in report order.
AGING_BUCKETS = ("0-30 Days", "31-60 Days", "61-90 Days", "90+ Days")


def aging_bucket(days: Column) -> Column:
    """Days outstanding to a bucket; negative days fall in the first bucket."""
    return (
        F.when(days <= 30, AGING_BUCKETS[0])
        .when(days <= 60, AGING_BUCKETS[1])
        .when(days <= 90, AGING_BUCKETS[2])
        .otherwise(AGING_BUCKETS[3])
    )


def aging_order(bucket: Column) -> Column:
    """Sort key of an aging bucket (1..4)."""
    out = F.lit(None).cast("int")
    for i, label in reversed(list(enumerate(AGING_BUCKETS, start=1))):
        out = F.when(bucket == label, F.lit(i)).otherwise(out)
    return out


def collection_risk(balance: Column) -> Column:
    """Open balance to a collection risk tier."""
    return (
        F.when(balance >= 500, "High")
        .when(balance >= 100, "Medium")
        .when(balance > 0, "Low")
        .otherwise("Cleared")
    )


def reminder_priority(days_until: Column) -> Column:
    """Days until a visit to a reminder priority."""
    return (
        F.when(days_until <= 0, "Today")
        .when(days_until == 1, "Tomorrow")
        .when(days_until <= 7, "This Week")
        .otherwise("Upcoming")
    )


def inactivity_tier(is_active: Column, days_since_login: Column) -> Column:
    """Account risk from the active flag and days since the last login (null: never)."""
    return (
        F.when(~is_active, "Disabled")
        .when(days_since_login.isNull(), "Critical")
        .when(days_since_login > 90, "High Risk")
        .when(days_since_login >= 31, "Medium Risk")
        .otherwise("Low Risk")
    )


def idle_tier(days_inactive: Column) -> Column:
    """Risk tier of an active account by idle days (null: never logged in)."""
    return (
        F.when(days_inactive.isNull(), "Critical")
        .when(days_inactive > 90, "High Risk")
        .when(days_inactive >= 31, "Medium Risk")
        .otherwise("Low Risk")
    )


def urgency(days_elapsed: Column) -> Column:
    """Lab order waiting time to an urgency label."""
    return (
        F.when(days_elapsed >= 7, "Overdue (7+ days)")
        .when(days_elapsed >= 3, "Attention (3-6 days)")
        .otherwise("Within SLA")
    )


def insurance_state(days_to_expiry: Column) -> Column:
    """Primary policy expiry (null: no policy) to an insurance state."""
    return (
        F.when(days_to_expiry.isNull(), "No Insurance")
        .when(days_to_expiry < 0, "Expired")
        .when(days_to_expiry <= 30, "Expiring Soon")
        .otherwise("Active")
    )


def outside_hours(ts: Column) -> Column:
    """1 when an action falls before 07:00 or from 20:00 on, else 0."""
    h = F.hour(ts)
    return F.when((h < 7) | (h >= 20), 1).otherwise(0)
