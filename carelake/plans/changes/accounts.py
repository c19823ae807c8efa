"""Deactivation of staff accounts that have been idle too long."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.labels import idle_tier
from carelake.functions.semantics import DEFAULT_AS_OF, date_lit
from carelake.session import new_run_dir
from carelake.sinks.writes import ChangeOutputs, audit_frame, audit_ids, kv_text, run_instant
from carelake.sources.tables import Tables


def inactivity_policy(
    t: Tables,
    as_of: dt.datetime = DEFAULT_AS_OF,
    min_inactive_days: int = 90,
    actor_user_id: int = 1,
    tier: str | None = None,
    role: str | None = None,
) -> DataFrame:
    """Active accounts, other than the acting one, that never logged in or
    last logged in at least ``min_inactive_days`` days before as-of."""
    days = F.datediff(date_lit(as_of), F.to_date("last_login"))
    u = t.staff_users.where(
        F.col("is_active")
        & (F.col("user_id") != actor_user_id)
        & (F.col("last_login").isNull() | (days >= min_inactive_days))
    )
    out = u.select(
        "user_id", "username", "role_name", days.alias("days_inactive"), idle_tier(days).alias("tier")
    )
    if tier is not None:
        out = out.where(F.col("tier") == tier)
    if role is not None:
        out = out.where(F.col("role_name") == role)
    return out


INACTIVITY_POLICY_SQL = """
WITH u AS (SELECT *, CAST(date_diff('day', CAST(last_login AS DATE), DATE '2026-07-01') AS INTEGER) AS d FROM staff_users)
SELECT user_id, username, role_name, d AS days_inactive,
       CASE WHEN d IS NULL THEN 'Critical' WHEN d > 90 THEN 'High Risk' WHEN d >= 31 THEN 'Medium Risk' ELSE 'Low Risk' END AS tier
FROM u WHERE is_active AND user_id <> 1 AND (last_login IS NULL OR d >= 90)
"""


#: Why a run of the policy is refused, by the code that callers know.
REFUSALS = {
    50020: "the acting user's id must be positive",
    50021: "the acting user is unknown",
    50022: "the acting user's account is inactive",
    50023: "the days of inactivity must not be negative",
    50024: "unknown risk tier",
}
TIERS = ("Critical", "High Risk", "Medium Risk", "Low Risk", "Disabled")


class PolicyRefused(ValueError):
    """The policy may not run; ``code`` tells why."""

    def __init__(self, code: int):
        super().__init__(f"{code}: {REFUSALS[code]}")
        self.code = code


def _check_call(t: Tables, min_inactive_days: int, actor_user_id: int, tier: str | None) -> None:
    """Refuse a run with bad limits or by a user who may not start it."""
    if actor_user_id is None or actor_user_id <= 0:
        raise PolicyRefused(50020)
    if min_inactive_days < 0:
        raise PolicyRefused(50023)
    if tier is not None and tier not in TIERS:
        raise PolicyRefused(50024)
    actor = t.staff_users.where(F.col("user_id") == actor_user_id).select("is_active").first()
    if actor is None:
        raise PolicyRefused(50021)
    if not actor.is_active:
        raise PolicyRefused(50022)


def enforce_inactivity_policy(
    t: Tables,
    out: ChangeOutputs | None,
    as_of: dt.datetime = DEFAULT_AS_OF,
    min_inactive_days: int = 90,
    actor_user_id: int = 1,
    dry_run: bool = False,
    tier: str | None = None,
) -> DataFrame:
    """Deactivate the qualifying accounts (unless dry run) and return a summary row.

    Raises :class:`PolicyRefused` if the acting user is unknown or inactive, or
    if a limit makes no sense. ``tier`` limits the run to accounts of one risk tier.

    A dry run writes nothing. Otherwise the users snapshot is written with
    those accounts inactive, and one audit row per account is appended.
    """
    _check_call(t, min_inactive_days, actor_user_id, tier)
    hits = inactivity_policy(t, as_of, min_inactive_days, actor_user_id, tier)
    if not dry_run:
        flagged = hits.select("user_id", F.lit(True).alias("_off"))
        users = t.staff_users.join(flagged, "user_id", "left")
        snapshot = users.select(
            "user_id", "username", "role_id", "role_name",
            F.when(F.col("_off"), F.lit(False)).otherwise(F.col("is_active")).alias("is_active"),
            "last_login",
        )
        audit = audit_frame(
            hits,
            audit_ids(t.read("audit_logs"), "accounts", F.col("user_id")),
            F.lit(actor_user_id),
            "Users",
            "UPDATE",
            kv_text([("UserID", F.col("user_id")), ("IsActive", F.lit(1))]),
            kv_text([("UserID", F.col("user_id")), ("IsActive", F.lit(0))]),
            run_instant(),
        )
        out.write(snapshot, "staff_users")
        out.write(audit, "audit")
    return hits.agg(F.count(F.lit(1)).alias("accounts")).select(
        F.lit(dry_run).alias("dry_run"), "accounts"
    )


def inactivity_policy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the policy (writing the snapshot and audit rows) and list the accounts."""
    t = Tables(spark, data_dir)
    enforce_inactivity_policy(t, ChangeOutputs(new_run_dir(spark, "inactivity_policy"))).collect()
    return inactivity_policy(t)
