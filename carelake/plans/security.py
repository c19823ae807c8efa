"""Security and audit reports: the audit trail, account risk, activity
patterns, duplicate patient records and the master patient index.

Replayed audit rows (same audit_id) count once everywhere.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.functions.labels import inactivity_tier, outside_hours
from carelake.functions.semantics import DEFAULT_AS_OF, date_lit, eq_opt, pct, ts_lit, where_opt, within_days
from carelake.functions.sqltext import pct_sql
from carelake.operators.components import connected_components
from carelake.operators.grouping import count_where, duplicate_groups
from carelake.operators.paging import paginate
from carelake.operators.ranking import row_number_desc, top_with_ties
from carelake.operators.sessions import gap_sessions
from carelake.session import ensure_checkpoint_dir
from carelake.sources.tables import Tables


def audit_rows(t: Tables, start=None, end=None) -> DataFrame:
    """Audit rows of a range of days, replayed ones once."""
    return t.unique("audit_logs", within_days(F.col("action_date"), start, end))


def _users(t: Tables, *cols: str) -> DataFrame:
    return t.dim("staff_users", "user_id", *cols)


# ---------------------------------------------------------------- audit detail
def audit_detail(
    t: Tables, start=None, end=None, user_id=None, table_name=None, action_type=None,
    username: str | None = None, role: str | None = None, outside_only: bool = False,
    page: int | None = None, page_size: int | None = None,
) -> DataFrame:
    """Audit rows with user, role, day, hour and an outside-hours flag;
    ``outside_only`` keeps those outside business hours. With ``page``, one
    page, newest first."""
    a = t.read("audit_logs")
    a = where_opt(a, within_days(F.col("action_date"), start, end))
    if user_id is not None:
        a = a.where(F.col("performed_by_user_id") == user_id)
    if table_name is not None:
        a = a.where(F.col("table_name") == table_name)
    if action_type is not None:
        a = a.where(F.col("action_type") == action_type)
    if outside_only:
        a = a.where(outside_hours(F.col("action_date")) == 1)
    a = a.dropDuplicates(["audit_id"]).withColumnRenamed("performed_by_user_id", "user_id")
    out = a.join(_users(t, "username", "role_name"), "user_id", "left").select(
        "audit_id",
        "user_id",
        "username",
        "role_name",
        "table_name",
        "action_type",
        "action_date",
        F.to_date("action_date").alias("action_day"),
        F.hour("action_date").alias("action_hour"),
        outside_hours(F.col("action_date")).alias("outside_hours"),
    )
    out = eq_opt(eq_opt(out, "username", username), "role_name", role)
    if page is not None:
        out = paginate(out, [F.col("action_date").desc()], ["audit_id"], page, page_size)
    return out


AUDIT_DETAIL_SQL = """
WITH a AS (SELECT DISTINCT * FROM audit_logs)
SELECT a.audit_id, a.performed_by_user_id AS user_id, u.username, u.role_name, a.table_name, a.action_type,
       a.action_date, CAST(a.action_date AS DATE) AS action_day, CAST(hour(a.action_date) AS INTEGER) AS action_hour,
       CASE WHEN hour(a.action_date) < 7 OR hour(a.action_date) >= 20 THEN 1 ELSE 0 END AS outside_hours
FROM a LEFT JOIN staff_users u ON u.user_id = a.performed_by_user_id
"""


# ---------------------------------------------------------------- audit summary
def audit_summary(t: Tables) -> DataFrame:
    """Activity per (user, table, action): counts, first and last time,
    spread in days, outside-hours count, rank within the user and overall."""
    g = audit_rows(t).groupBy(
        F.col("performed_by_user_id").alias("user_id"), "table_name", "action_type"
    ).agg(
        F.count(F.lit(1)).alias("actions"),
        F.min("action_date").alias("first_at"),
        F.max("action_date").alias("last_at"),
        F.sum(outside_hours(F.col("action_date"))).cast("bigint").alias("outside_hours"),
    )
    # At most (tables x actions) rows per user: a small window per user.
    in_user = Window.partitionBy("user_id").orderBy(F.col("actions").desc(), "table_name", "action_type")
    g = g.withColumn("rank_in_user", F.row_number().over(in_user).cast("int"))
    g = row_number_desc(g, "actions", "overall_rank", ["user_id", "table_name", "action_type"])
    return g.join(_users(t, "role_name"), "user_id", "left").select(
        "user_id",
        "role_name",
        "table_name",
        "action_type",
        "actions",
        "first_at",
        "last_at",
        F.datediff(F.to_date("last_at"), F.to_date("first_at")).alias("spread_days"),
        "outside_hours",
        "rank_in_user",
        "overall_rank",
    )


AUDIT_SUMMARY_SQL = """
WITH a AS (SELECT DISTINCT * FROM audit_logs),
g AS (SELECT performed_by_user_id AS user_id, table_name, action_type, count(*) AS actions,
             min(action_date) AS first_at, max(action_date) AS last_at,
             count(*) FILTER (WHERE hour(action_date) < 7 OR hour(action_date) >= 20) AS outside_hours
      FROM a GROUP BY 1, 2, 3)
SELECT g.user_id, u.role_name, table_name, action_type, actions, first_at, last_at,
       CAST(date_diff('day', CAST(first_at AS DATE), CAST(last_at AS DATE)) AS INTEGER) AS spread_days,
       outside_hours,
       CAST(row_number() OVER (PARTITION BY g.user_id ORDER BY actions DESC, table_name, action_type) AS INTEGER) AS rank_in_user,
       CAST(row_number() OVER (ORDER BY actions DESC, g.user_id, table_name, action_type) AS INTEGER) AS overall_rank
FROM g LEFT JOIN staff_users u ON u.user_id = g.user_id
"""


# ---------------------------------------------------------------- account risk
def inactive_accounts(
    t: Tables, as_of: dt.datetime = DEFAULT_AS_OF, tier: str | None = None, role: str | None = None,
    min_days: int | None = None, include_disabled: bool = True,
) -> DataFrame:
    """Per staff account: days since login, inactivity tier, audit activity
    in total and in the 30 days before the as-of instant. ``min_days`` keeps
    accounts without a login for that long, or ever."""
    since = as_of - dt.timedelta(days=30)
    recent = (F.col("action_date") >= ts_lit(since)) & (F.col("action_date") < ts_lit(as_of))
    act = audit_rows(t).groupBy(F.col("performed_by_user_id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("events_total"),
        count_where(recent).alias("events_30d"),
        F.min("action_date").alias("first_activity"),
        F.max("action_date").alias("last_activity"),
    )
    days = F.datediff(date_lit(as_of), F.to_date("last_login"))
    zero = F.lit(0).cast("bigint")
    out = t.staff_users.join(act, "user_id", "left").select(
        "user_id",
        "username",
        "role_name",
        "is_active",
        days.alias("days_since_login"),
        inactivity_tier(F.col("is_active"), days).alias("tier"),
        F.coalesce("events_total", zero).alias("events_total"),
        F.coalesce("events_30d", zero).alias("events_30d"),
        "first_activity",
        "last_activity",
    )
    if tier is not None:
        out = out.where(F.col("tier") == tier)
    if role is not None:
        out = out.where(F.col("role_name") == role)
    if min_days is not None:
        out = out.where(F.col("days_since_login").isNull() | (F.col("days_since_login") >= min_days))
    return out if include_disabled else out.where("is_active")


INACTIVE_ACCOUNTS_SQL = """
WITH a AS (SELECT DISTINCT * FROM audit_logs),
g AS (SELECT performed_by_user_id AS user_id, count(*) AS events_total,
             count(*) FILTER (WHERE action_date >= TIMESTAMP '2026-06-01' AND action_date < TIMESTAMP '2026-07-01') AS events_30d,
             min(action_date) AS first_activity, max(action_date) AS last_activity FROM a GROUP BY 1),
u AS (SELECT *, CAST(date_diff('day', CAST(last_login AS DATE), DATE '2026-07-01') AS INTEGER) AS d FROM staff_users)
SELECT u.user_id, username, role_name, is_active, d AS days_since_login,
       CASE WHEN NOT is_active THEN 'Disabled' WHEN d IS NULL THEN 'Critical' WHEN d > 90 THEN 'High Risk'
            WHEN d >= 31 THEN 'Medium Risk' ELSE 'Low Risk' END AS tier,
       coalesce(events_total, 0) AS events_total, coalesce(events_30d, 0) AS events_30d, first_activity, last_activity
FROM u LEFT JOIN g ON g.user_id = u.user_id
"""


# ---------------------------------------------------------------- duplicate patients
def name_key(col: str):
    """Names compare ignoring case and trailing blanks."""
    return F.lower(F.rtrim(F.col(col)))


def duplicate_patients_name_dob(t: Tables) -> DataFrame:
    """Patient records sharing first name, last name and birth date."""
    by_id = F.array_sort(F.collect_list(F.struct("patient_id", "email", "first_name", "last_name")))
    g = duplicate_groups(
        t.patients,
        [name_key("first_name"), name_key("last_name"), F.col("dob")],
        ["_f", "_l", "_dob"],
        "patient_id",
        extra={"_members": by_id},
    )
    return g.select(
        F.col("_members")[0]["first_name"].alias("first_name"),
        F.col("_members")[0]["last_name"].alias("last_name"),
        F.col("_dob").alias("dob"),
        F.col("_count").alias("patient_count"),
        F.col("_ids").alias("patient_ids"),
        F.filter(F.transform("_members", lambda m: m["email"]), lambda e: e.isNotNull()).alias("emails"),
    )


DUPLICATE_PATIENTS_NAME_DOB_SQL = """
SELECT arg_min(first_name, patient_id) AS first_name, arg_min(last_name, patient_id) AS last_name, dob,
       count(*) AS patient_count, list(patient_id ORDER BY patient_id) AS patient_ids,
       coalesce(list(email ORDER BY patient_id) FILTER (WHERE email IS NOT NULL), []::VARCHAR[]) AS emails
FROM patients GROUP BY lower(rtrim(first_name)), lower(rtrim(last_name)), dob HAVING count(*) > 1
"""


def duplicate_patients_email(t: Tables) -> DataFrame:
    """E-mail addresses (case and trailing blanks ignored) used by several patients."""
    g = duplicate_groups(
        t.patients.where(F.col("email").isNotNull()),
        [F.lower(F.rtrim(F.col("email")))],
        ["email_key"],
        "patient_id",
    )
    return g.select(
        F.col("email_key").alias("email"), F.col("_count").alias("patient_count"), F.col("_ids").alias("patient_ids")
    )


DUPLICATE_PATIENTS_EMAIL_SQL = """
SELECT lower(rtrim(email)) AS email, count(*) AS patient_count, list(patient_id ORDER BY patient_id) AS patient_ids
FROM patients WHERE email IS NOT NULL GROUP BY 1 HAVING count(*) > 1
"""


# ---------------------------------------------------------------- daily activity
def daily_activity(t: Tables, start=None, end=None) -> DataFrame:
    """Audit actions per day by type, with a rolling mean over the day and
    the six preceding days that have rows, deviation and anomaly flag.

    Days before ``start`` still count in the means. Rows are folded per day,
    action, user and table before distinct users and tables are counted.
    """
    folded = audit_rows(t, end=end).groupBy(
        F.to_date("action_date").alias("day"), "action_type", "performed_by_user_id", "table_name"
    ).agg(F.count(F.lit(1)).alias("_n"))
    of_type = lambda kind: F.coalesce(F.sum(F.when(F.col("action_type") == kind, F.col("_n"))), F.lit(0))
    d = folded.groupBy("day").agg(
        F.sum("_n").alias("total"),
        of_type("INSERT").alias("inserts"),
        of_type("UPDATE").alias("updates"),
        of_type("DELETE").alias("deletes"),
        F.countDistinct("performed_by_user_id").alias("distinct_users"),
        F.countDistinct("table_name").alias("distinct_tables"),
    )
    # One row per day: the ordered window covers a few thousand rows at most.
    seven = Window.orderBy("day").rowsBetween(-6, 0)
    d = d.withColumn("_s", F.sum("total").over(seven)).withColumn("_n", F.count(F.lit(1)).over(seven))
    if start is not None:
        d = d.where(F.col("day") >= date_lit(start))
    deviation = pct(F.col("total") * F.col("_n") - F.col("_s"), F.col("_s"))
    return d.select(
        "day",
        "total",
        "inserts",
        "updates",
        "deletes",
        "distinct_users",
        "distinct_tables",
        (F.col("_s") / F.col("_n")).alias("rolling_avg"),
        deviation.alias("deviation_pct"),
        (F.abs(deviation) > 50).alias("anomaly"),
    )


DAILY_ACTIVITY_SQL = f"""
WITH a AS (SELECT DISTINCT * FROM audit_logs),
d AS (SELECT CAST(action_date AS DATE) AS day, count(*) AS total,
             count(*) FILTER (WHERE action_type = 'INSERT') AS inserts,
             count(*) FILTER (WHERE action_type = 'UPDATE') AS updates,
             count(*) FILTER (WHERE action_type = 'DELETE') AS deletes,
             count(DISTINCT performed_by_user_id) AS distinct_users, count(DISTINCT table_name) AS distinct_tables
      FROM a GROUP BY 1),
w AS (SELECT *, sum(total) OVER (ORDER BY day ROWS 6 PRECEDING) AS s, count(*) OVER (ORDER BY day ROWS 6 PRECEDING) AS n FROM d)
SELECT day, total, inserts, updates, deletes, distinct_users, distinct_tables, CAST(s AS DOUBLE) / n AS rolling_avg,
       {pct_sql('total * n - s', 's')} AS deviation_pct, abs({pct_sql('total * n - s', 's')}) > 50 AS anomaly
FROM w
"""


# ---------------------------------------------------------------- top users
def top_users(t: Tables, top_n: int = 10, start=None, end=None) -> DataFrame:
    """The most active users by audit actions (ties at the cut kept), with
    active days and their dominant table and action.

    The audit trail is read once and folded to one row per (user, table,
    action, day); that compact table (checkpointed) gives every figure.
    """
    ensure_checkpoint_dir(t.spark)
    grain = (
        audit_rows(t, start, end)
        .groupBy(
            F.col("performed_by_user_id").alias("user_id"),
            "table_name",
            "action_type",
            F.to_date("action_date").alias("day"),
        )
        .agg(F.count(F.lit(1)).alias("_n"))
        .checkpoint(eager=True)
    )
    per = grain.groupBy("user_id").agg(
        F.sum("_n").cast("bigint").alias("actions"), F.countDistinct("day").alias("active_days")
    )
    ranked = top_with_ties(per, "actions", top_n)
    chosen = grain.join(ranked.select("user_id"), "user_id", "left_semi")

    def dominant(col: str, out: str) -> DataFrame:
        totals = chosen.groupBy("user_id", col).agg(F.sum("_n").alias("_c"))
        best = F.min(F.struct((-F.col("_c")).alias("_neg"), F.col(col).alias("_v")))
        return totals.groupBy("user_id").agg(best["_v"].alias(out))

    return (
        ranked.join(dominant("table_name", "top_table"), "user_id", "left")
        .join(dominant("action_type", "top_action"), "user_id", "left")
        .join(_users(t, "username"), "user_id", "left")
        .select("user_id", "username", "actions", "active_days", "top_table", "top_action", "rank")
    )


TOP_USERS_SQL = """
WITH a AS (SELECT DISTINCT * FROM audit_logs),
per AS (SELECT performed_by_user_id AS user_id, count(*) AS actions,
               count(DISTINCT CAST(action_date AS DATE)) AS active_days FROM a GROUP BY 1),
tt AS (SELECT user_id, table_name AS top_table FROM (
         SELECT performed_by_user_id AS user_id, table_name,
                row_number() OVER (PARTITION BY performed_by_user_id ORDER BY count(*) DESC, table_name) AS rn
         FROM a GROUP BY 1, 2) WHERE rn = 1),
ta AS (SELECT user_id, action_type AS top_action FROM (
         SELECT performed_by_user_id AS user_id, action_type,
                row_number() OVER (PARTITION BY performed_by_user_id ORDER BY count(*) DESC, action_type) AS rn
         FROM a GROUP BY 1, 2) WHERE rn = 1),
r AS (SELECT *, CAST(rank() OVER (ORDER BY actions DESC) AS INTEGER) AS rank FROM per)
SELECT r.user_id, u.username, actions, active_days, top_table, top_action, rank
FROM r LEFT JOIN tt ON tt.user_id = r.user_id LEFT JOIN ta ON ta.user_id = r.user_id
LEFT JOIN staff_users u ON u.user_id = r.user_id
WHERE rank <= 10
"""


# ---------------------------------------------------------------- status transitions
def _status_of(col: str):
    return F.trim(F.regexp_extract(F.col(col), r"(?:^|;)\s*Status=([^;]*)", 1))


def audit_status_transitions(t: Tables) -> DataFrame:
    """Status changes per audited table, old status to new status, parsed
    from the key=value text of UPDATE rows."""
    has = r"(^|;)\s*Status="
    a = audit_rows(t).where(
        (F.col("action_type") == "UPDATE") & F.col("old_value").rlike(has) & F.col("new_value").rlike(has)
    )
    return a.groupBy(
        "table_name", _status_of("old_value").alias("old_status"), _status_of("new_value").alias("new_status")
    ).agg(
        F.count(F.lit(1)).alias("changes"),
        F.min("action_date").alias("first_at"),
        F.max("action_date").alias("last_at"),
    )


AUDIT_STATUS_TRANSITIONS_SQL = r"""
WITH a AS (SELECT DISTINCT * FROM audit_logs
           WHERE action_type = 'UPDATE' AND regexp_matches(old_value, '(^|;)\s*Status=')
             AND regexp_matches(new_value, '(^|;)\s*Status='))
SELECT table_name, trim(regexp_extract(old_value, '(?:^|;)\s*Status=([^;]*)', 1)) AS old_status,
       trim(regexp_extract(new_value, '(?:^|;)\s*Status=([^;]*)', 1)) AS new_status,
       count(*) AS changes, min(action_date) AS first_at, max(action_date) AS last_at
FROM a GROUP BY 1, 2, 3
"""


# ---------------------------------------------------------------- work sessions
def audit_user_sessions(t: Tables, gap_minutes: int = 30) -> DataFrame:
    """Work sessions per user: runs of actions with gaps of at most
    ``gap_minutes`` (a gap of exactly that length continues the session)."""
    s = gap_sessions(
        t.read("audit_logs"), "performed_by_user_id", "action_date", gap_minutes * 60, unique_by="audit_id"
    )
    return s.select(
        F.col("performed_by_user_id").alias("user_id"), "session_start", "session_end", "actions"
    )


AUDIT_USER_SESSIONS_SQL = """
WITH a AS (SELECT DISTINCT performed_by_user_id AS user_id, audit_id, action_date FROM audit_logs),
g AS (SELECT *, lag(action_date) OVER (PARTITION BY user_id ORDER BY action_date) AS prev FROM a),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR action_date - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                  OVER (PARTITION BY user_id ORDER BY action_date ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT user_id, min(action_date) AS session_start, max(action_date) AS session_end, count(*) AS actions
FROM s GROUP BY user_id, sid
"""


# ---------------------------------------------------------------- master patient index
def patient_identity_clusters(t: Tables) -> DataFrame:
    """Clusters of patient records linked, directly or through others, by
    the same name and birth date or the same e-mail (case and trailing
    blanks ignored); one row per patient in a cluster of two or more."""
    p = t.patients
    by_name = p.select(
        "patient_id",
        F.concat_ws("\u0001", F.lit("n"), name_key("first_name"), name_key("last_name"), F.col("dob").cast("string")).alias("link"),
    )
    by_email = p.where(F.col("email").isNotNull()).select(
        "patient_id", F.concat(F.lit("e\u0001"), F.lower(F.rtrim("email"))).alias("link")
    )
    comp = connected_components(by_name.unionByName(by_email), "patient_id", "link")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").select(
        "patient_id", F.col("component").alias("cluster_id"), "cluster_size"
    )


# ---------------------------------------------------------------- jobs over a data folder
def audit_detail_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit_detail(Tables(spark, data_dir))


def audit_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit_summary(Tables(spark, data_dir))


def inactive_accounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return inactive_accounts(Tables(spark, data_dir))


def duplicate_patients_name_dob_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_patients_name_dob(Tables(spark, data_dir))


def duplicate_patients_email_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_patients_email(Tables(spark, data_dir))


def daily_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_activity(Tables(spark, data_dir))


def top_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_users(Tables(spark, data_dir))


def audit_status_transitions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit_status_transitions(Tables(spark, data_dir))


def audit_user_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit_user_sessions(Tables(spark, data_dir))


def patient_identity_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return patient_identity_clusters(Tables(spark, data_dir))
