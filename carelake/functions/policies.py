"""Expressions over a patient's list of insurance policies (``coverage``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def primary_policy(coverage: Column) -> Column:
    """The primary policy: the entry with is_primary true and, if several, the
    highest policy_id. Null when there is none. Evaluated per row in the JVM."""
    primaries = F.filter(coverage, lambda p: p["is_primary"] == F.lit(True))
    keyed = F.transform(primaries, lambda p: F.struct(p["policy_id"].alias("k"), p.alias("p")))
    return F.array_max(keyed)["p"]


def any_live_policy(coverage: Column, as_of_date: Column) -> Column:
    """True when some policy expires on or after the as-of date."""
    return F.coalesce(F.exists(coverage, lambda p: p["expiry_date"] >= as_of_date), F.lit(False))
