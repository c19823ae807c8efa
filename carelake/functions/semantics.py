"""Shared calculation rules: percentages, day counts, inclusive date ranges.

All of these build native column expressions, so they stay inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The as-of instant of the clinic extract; reports take it as a parameter.
DEFAULT_AS_OF = dt.datetime(2026, 7, 1, 0, 0, 0)

_EXACT = "decimal(24,4)"


def ts_lit(value: dt.datetime | dt.date | str) -> Column:
    """A timestamp-without-zone literal, built from its wall-clock text so that
    neither the machine's nor the session's time zone can shift it."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    elif not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value.replace(tzinfo=None).isoformat(" ")).cast("timestamp_ntz")


def now_lit() -> Column:
    """The current wall-clock second as a timestamp-without-zone literal."""
    return ts_lit(dt.datetime.now().replace(microsecond=0))


def date_lit(value: dt.datetime | dt.date | str) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value[:10])
    if isinstance(value, dt.datetime):
        value = value.date()
    return F.lit(value).cast("date")


def as_date(value: dt.datetime | dt.date | str | None) -> dt.date | None:
    if value is None:
        return None
    if isinstance(value, str):
        return dt.date.fromisoformat(value[:10])
    if isinstance(value, dt.datetime):
        return value.date()
    return value


def pct(part: Column, whole: Column, digits: int = 2) -> Column:
    """100 * part / whole, rounded half up, as double; null when whole is 0.

    The division runs in exact decimal arithmetic so that rounding at the last
    digit follows half-up on the true quotient, not on a binary approximation.
    """
    p = part.cast(_EXACT)
    w = whole.cast(_EXACT)
    ratio = F.round(p / w * F.lit(100).cast("decimal(3,0)"), digits)
    return F.when(w != 0, ratio.cast("double"))


def ratio(num: Column, den: Column, digits: int = 2) -> Column:
    """num / den rounded half up, as double; null when den is 0."""
    n = num.cast(_EXACT)
    d = den.cast(_EXACT)
    return F.when(d != 0, F.round(n / d, digits).cast("double"))


def days_between(start: Column, end: Column) -> Column:
    """Whole days between the calendar dates of two instants (midnights crossed)."""
    return F.datediff(F.to_date(end), F.to_date(start))


def within_days(col: Column, start=None, end=None) -> Column | None:
    """Predicate for an inclusive range of whole days; None when unbounded.

    Written as ``col >= start`` and ``col < end + 1 day`` so that Parquet
    min/max statistics can skip row groups.
    """
    preds = []
    if start is not None:
        preds.append(col >= ts_lit(as_date(start)))
    if end is not None:
        stop = as_date(end) + dt.timedelta(days=1)
        preds.append(col < ts_lit(stop))
    if not preds:
        return None
    out = preds[0]
    for p in preds[1:]:
        out = out & p
    return out


def where_opt(df: DataFrame, pred: Column | None) -> DataFrame:
    """Apply a filter only when there is one (optional report parameters)."""
    return df if pred is None else df.where(pred)


def eq_opt(df: DataFrame, col: str, value) -> DataFrame:
    return df if value is None else df.where(F.col(col) == F.lit(value))


def full_name(first: Column, last: Column) -> Column:
    """First and last name joined by a space; null if either part is null."""
    return F.concat(first, F.lit(" "), last)


def bill_status_norm(status: Column) -> Column:
    """Read the short spelling 'Partial' as 'Partially Paid'."""
    return F.when(status == "Partial", F.lit("Partially Paid")).otherwise(status)


def lab_status_norm(status: Column) -> Column:
    """Read 'In-Progress' as 'In Progress'."""
    return F.when(status == "In-Progress", F.lit("In Progress")).otherwise(status)


OPEN_LAB_STATUSES = ("Pending", "In Progress", "In-Progress")
MISSED_STATUSES = ("No-Show", "Cancelled")
TERMINAL_STATUSES = ("Completed", "Cancelled", "No-Show")


def money_sum(col: Column, precision: int = 14) -> Column:
    return F.sum(col).cast(f"decimal({precision},2)")
