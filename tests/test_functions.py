"""Labels and masks at their boundaries, on rows built here (odd ones included)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from carelake.functions import labels, masking
from carelake.functions.semantics import pct


def _one(spark, rows, schema, expr):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr.alias("x")).collect()]


def test_aging_bucket(spark):
    got = _one(spark, [(d,) for d in (-5, 0, 30, 31, 60, 61, 90, 91)], "d int", labels.aging_bucket(F.col("d")))
    assert got == ["0-30 Days"] * 3 + ["31-60 Days"] * 2 + ["61-90 Days"] * 2 + ["90+ Days"]


def test_collection_risk(spark):
    got = _one(spark, [(v,) for v in ("0", "50", "100", "500", "-1")], "v string", labels.collection_risk(F.col("v").cast("decimal(10,2)")))
    assert got == ["Cleared", "Low", "Medium", "High", "Cleared"]


def test_reminder(spark):
    got = _one(spark, [(d,) for d in (-1, 0, 1, 7, 8)], "d int", labels.reminder_priority(F.col("d")))
    assert got == ["Today", "Today", "Tomorrow", "This Week", "Upcoming"]


def test_inactivity_tier(spark):
    as_of = dt.date(2026, 5, 7)
    rows = [
        (False, dt.datetime(2026, 5, 1)),
        (True, None),
        (True, dt.datetime(2026, 1, 7)),
        (True, dt.datetime(2026, 3, 23)),
        (True, dt.datetime(2026, 4, 27)),
    ]
    days = F.datediff(F.lit(as_of), F.to_date("last"))
    got = _one(spark, rows, "active boolean, last timestamp_ntz", labels.inactivity_tier(F.col("active"), days))
    assert got == ["Disabled", "Critical", "High Risk", "Medium Risk", "Low Risk"]


def test_urgency_and_outside_hours(spark):
    assert _one(spark, [(d,) for d in (0, 2, 3, 6, 7)], "d int", labels.urgency(F.col("d"))) == [
        "Within SLA", "Within SLA", "Attention (3-6 days)", "Attention (3-6 days)", "Overdue (7+ days)"
    ]
    times = [(dt.datetime(2026, 1, 1, h, 59),) for h in (6, 7, 19, 20)]
    assert _one(spark, times, "t timestamp_ntz", labels.outside_hours(F.col("t"))) == [1, 0, 0, 1]


def test_masks(spark):
    # Made-up values covering null, empty, short, trailing blanks and non-ASCII text.
    rows = [(None,), ("",), ("A",), ("Li",), ("Anna",), ("Chris",), ("Margaret",), ("Zoë  ",), ("POL-20483921",)]
    schema = "v string"
    assert _one(spark, rows, schema, masking.mask_name(F.col("v"))) == [
        None, "", "*", "L*", "A**a", "C***s", "M******t", "Z*ë", "P**********1"
    ]
    assert _one(spark, rows, schema, masking.mask_phone(F.col("v"))) == [
        None, "", "*", "**", "****", "Ch*is", "Ma****et", "***", "PO********21"
    ]
    assert _one(spark, rows, schema, masking.mask_license(F.col("v"))) == [
        None, "", "*", "**", "****", "*****", "Mar***et", "***", "POL*******21"
    ]


def test_email_and_dob_masks(spark):
    rows = [(None,), ("john.doe@example.com",), ("noatsign",), ("A@b.c  ",), ("",)]
    assert _one(spark, rows, "v string", masking.mask_email(F.col("v"))) == [
        None, "j***@example.com", "********", "A***@b.c", ""
    ]
    dobs = [(dt.date(1990, 7, 15),), (None,)]
    assert _one(spark, dobs, "d date", masking.mask_dob(F.col("d"))) == ["1990-**-**", None]


def test_pct_rounds_half_up_exactly(spark):
    rows = [(201, 20000), (1, 800), (1, 3), (5, 0), (-1, 800)]
    got = _one(spark, rows, "a long, b long", pct(F.col("a"), F.col("b")))
    assert got == [1.01, 0.13, 33.33, None, -0.13]
