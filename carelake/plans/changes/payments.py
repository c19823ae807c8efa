"""Applying payment requests to bills, and correcting recorded payments.

Rule checks that do not depend on order (ids, amount, method, actor, known
bill) are column expressions evaluated in Spark. Requests on one bill apply in
(received_at, request_id) order; accepted ones lower the balance and rejected
ones change nothing. As long as none asks for too much, running sums tell the
balance, also in column expressions. What follows a bill's first overpayment
depends on every single decision; only that part runs through ``fold_in_order``.
"""

from __future__ import annotations

from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.operators.ordered import fold_in_order
from carelake.plans.common import payments as unique_payments
from carelake.session import ensure_checkpoint_dir, new_run_dir
from carelake.sinks.writes import ChangeOutputs, audit_frame, audit_ids, kv_text, next_ids, run_instant
from carelake.sinks.versions import VersionedTables
from carelake.sources.requests import requests_of, text_time
from carelake.sources.tables import Tables

MONEY = T.DecimalType(10, 2)

# Reason codes of payment requests, checked in this order.
BAD_BILL_ID = 50001
BAD_AMOUNT = 50002
BLANK_METHOD = 50003
BAD_ACTOR_ID = 50004
UNKNOWN_ACTOR = 50005
UNKNOWN_BILL = 50006
ALREADY_PAID = 50007
OVERPAYMENT = 50008

DECISION_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("bill_id", T.LongType()),
        T.StructField("amount", MONEY),
        T.StructField("accepted", T.BooleanType()),
        T.StructField("reason_code", T.IntegerType()),
        T.StructField("new_balance", MONEY),
        T.StructField("new_status", T.StringType()),
    ]
)


def derived_status(balance: Decimal, paid: Decimal) -> str:
    if balance == 0:
        return "Paid"
    return "Partially Paid" if paid > 0 else "Unpaid"


def derived_status_col(balance, paid):
    return F.when(balance == 0, "Paid").when(paid > 0, "Partially Paid").otherwise("Unpaid")


def payment_requests(t: Tables) -> DataFrame:
    """Distinct, parseable payment requests with their static reason code."""
    req = requests_of(t, "payment").select(
        "request_id",
        "received_at",
        "actor_user_id",
        F.col("p.bill_id").alias("bill_id"),
        F.round(F.col("p.amount"), 2).try_cast(MONEY).alias("amount"),
        F.col("p.method").alias("method"),
        F.col("p.reference").alias("reference"),
        F.coalesce(text_time(F.col("p.paid_at")), F.col("received_at")).alias("paid_at"),
    )
    users = t.dim("staff_users", "user_id").withColumn("_actor_known", F.lit(True))
    bills = t.bills.select(
        "bill_id",
        F.col("balance").alias("_balance"),
        F.col("paid_amount").alias("_paid"),
        F.col("bill_status").alias("_status"),
        F.lit(True).alias("_bill_known"),
    )
    req = req.join(users, req.actor_user_id == users.user_id, "left").drop("user_id")
    req = req.join(bills, "bill_id", "left")
    static = (
        F.when(F.col("bill_id").isNull() | (F.col("bill_id") <= 0), BAD_BILL_ID)
        .when(F.col("amount").isNull() | (F.col("amount") <= 0), BAD_AMOUNT)
        .when(F.col("method").isNull() | F.col("method").rlike(r"^\s*$"), BLANK_METHOD)
        .when(F.col("actor_user_id") <= 0, BAD_ACTOR_ID)
        .when(F.col("_actor_known").isNull(), UNKNOWN_ACTOR)
        .when(F.col("_bill_known").isNull(), UNKNOWN_BILL)
    )
    return req.withColumn("static_code", static.cast("int"))


def _init(row: dict) -> dict:
    return {"balance": row["_balance"], "paid": row["_paid"], "status": row["_status"]}


def _step(state: dict, row: dict) -> tuple[dict, dict]:
    code = row["static_code"]
    if code is None or code != code:
        code = None
        if state["status"] == "Paid" or state["balance"] == 0:
            code = ALREADY_PAID
        elif row["amount"] > state["balance"]:
            code = OVERPAYMENT
        else:
            state = {
                "balance": state["balance"] - row["amount"],
                "paid": state["paid"] + row["amount"],
            }
            state["status"] = derived_status(state["balance"], state["paid"])
    out = {
        "request_id": row["request_id"],
        "bill_id": row["bill_id"],
        "amount": row["amount"],
        "accepted": code is None,
        "reason_code": code,
        "new_balance": state["balance"],
        "new_status": derived_status(state["balance"], state["paid"]),
    }
    return state, out


def _running_sums(on_known: DataFrame) -> DataFrame:
    """Requests on known bills with ``_taken``, the sum accepted up to and including each of them.

    ``_contested`` marks a request that asks for more than is open, and all
    after it on the bill; there ``_taken`` is the sum before the first of them.
    """
    so_far = Window.partitionBy("bill_id").orderBy("received_at", "request_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    open_bill = (F.col("_status") != "Paid") & (F.col("_balance") != 0)
    asked = F.when(F.col("static_code").isNull() & open_bill, F.col("amount")).otherwise(F.lit(0).cast(MONEY))
    sums = on_known.withColumn("_asked", asked).withColumn("_sum", F.sum("_asked").over(so_far))
    before = F.col("_sum") - F.col("_asked")
    # Once the sum meets the balance exactly, the bill is paid and later requests change nothing.
    too_much = (before < F.col("_balance")) & (F.col("_sum") > F.col("_balance"))
    sums = sums.withColumn("_stop", F.max(F.when(too_much, before)).over(so_far))
    taken = F.coalesce("_stop", F.when(open_bill, F.least("_sum", "_balance")), F.lit(0)).cast(MONEY)
    return sums.withColumn("_contested", F.col("_stop").isNotNull()).withColumn("_taken", taken)


def payments_apply(t: Tables) -> DataFrame:
    """One decision per payment request: accepted or a reason code, and the
    bill's balance and status after it."""
    req = payment_requests(t)
    sums = _running_sums(req.where(F.col("_bill_known").isNotNull()))
    balance, paid = (F.col("_balance") - F.col("_taken")).cast(MONEY), (F.col("_paid") + F.col("_taken")).cast(MONEY)
    accepted = (F.col("_asked") > 0) & (F.col("_sum") <= F.col("_balance"))
    settled = sums.where(~F.col("_contested")).select(
        "request_id", "bill_id", "amount", accepted.alias("accepted"),
        F.when(~accepted, F.coalesce("static_code", F.lit(ALREADY_PAID))).alias("reason_code"),
        balance.alias("new_balance"), derived_status_col(balance, paid).alias("new_status"),
    )
    contested = sums.where("_contested").select(
        "request_id", "received_at", "bill_id", "amount", "static_code", balance.alias("_balance"), paid.alias("_paid"), "_status"
    )
    folded = fold_in_order(contested, "bill_id", ["received_at", "request_id"], _init, _step, DECISION_SCHEMA)
    unknown = req.where(F.col("_bill_known").isNull()).select(
        "request_id",
        "bill_id",
        "amount",
        F.lit(False).alias("accepted"),
        F.col("static_code").alias("reason_code"),
        F.lit(None).cast(MONEY).alias("new_balance"),
        F.lit(None).cast("string").alias("new_status"),
    )
    return settled.unionByName(folded).unionByName(unknown)


def write_payment_outputs(t: Tables, decisions: DataFrame, out: ChangeOutputs) -> dict[str, str]:
    """Write the bills that changed, accepted payments and audit rows as one version, and the rejected requests.

    ``VersionedTables(out.root)`` reads the tables with these changes.
    """
    req = payment_requests(t).select("request_id", "received_at", "actor_user_id", "method", "reference", "paid_at")
    d = decisions.join(req, "request_id")
    accepted = d.where(F.col("accepted"))
    base_payment = next_ids(t.read("payments"), "payment_id")
    auto_ref = F.concat(F.lit("AUTO-"), F.upper(F.substring(F.sha2(F.col("request_id").cast("string"), 256), 1, 12)))
    new_payments = accepted.select(
        (base_payment + F.col("request_id")).alias("payment_id"),
        "bill_id",
        F.col("paid_at").alias("payment_date"),
        "amount",
        F.col("method").alias("payment_method"),
        F.coalesce(F.col("reference"), auto_ref).alias("reference_number"),
        "actor_user_id",
        "received_at",
        "request_id",
    )
    per_bill = new_payments.groupBy("bill_id").agg(
        F.sum("amount").alias("_add"), F.max("request_id").alias("_last_request"), F.max_by("actor_user_id", F.struct("received_at", "request_id")).alias("_actor")
    )
    changed = t.bills.join(per_bill, "bill_id")
    paid = (F.col("paid_amount") + F.col("_add")).cast(MONEY)
    balance = (F.col("balance") - F.col("_add")).cast(MONEY)
    new_bills = changed.withColumns({"paid_amount": paid, "balance": balance, "bill_status": derived_status_col(balance, paid)})
    audit_logs = t.read("audit_logs")
    now = run_instant()
    pay_audit = audit_frame(
        new_payments,
        audit_ids(audit_logs, "payments", F.col("request_id")),
        F.col("actor_user_id"),
        "Payments",
        "INSERT",
        None,
        kv_text([("PaymentID", F.col("payment_id")), ("BillID", F.col("bill_id")), ("Amount", F.col("amount")), ("Method", F.col("payment_method"))]),
        now,
    )
    bill_audit = audit_frame(
        changed,
        audit_ids(audit_logs, "paid bills", F.col("_last_request")),
        F.col("_actor"),
        "Bills",
        "UPDATE",
        kv_text([("BillID", F.col("bill_id")), ("PaidAmount", F.col("paid_amount")), ("Balance", F.col("balance")), ("Status", F.col("bill_status"))]),
        kv_text([("BillID", F.col("bill_id")), ("PaidAmount", paid), ("Balance", balance), ("Status", derived_status_col(balance, paid))]),
        now,
    )
    written = VersionedTables(out.root).change(t.spark, {"bills": new_bills, "payments": new_payments, "audit_logs": pay_audit.unionByName(bill_audit)})
    return {
        "bills": written["bills"],
        "payments_added": written["payments"],
        "audit": written["audit_logs"],
        "rejected": out.write(d.where(~F.col("accepted")).select("request_id", "bill_id", "amount", "reason_code"), "rejected"),
    }


# ---------------------------------------------------------------- corrections of recorded payments
CORRECTION_SCHEMA = (
    "edit_id long, payment_id long, account long, received_at timestamp_ntz, actor_user_id long, reason string, changed boolean, "
    "old_amount decimal(10,2), new_amount decimal(10,2), old_method string, new_method string, "
    "old_date timestamp_ntz, new_date timestamp_ntz, old_paid decimal(14,2), new_paid decimal(14,2)"
)


def _given(value, current):
    return current if pd.isna(value) else value


def _correct(state: dict, row: dict) -> tuple[dict, dict]:
    """Apply one edit to what the earlier edits of the same bill left."""
    old = state["payments"].get(row["payment_id"], (row["_amount"], row["_method"], row["_date"]))
    new = tuple(_given(row[name], current) for name, current in zip(("amount", "payment_method", "payment_date"), old, strict=True))
    reason, paid = row["static_reason"], state["paid"]
    after = paid
    if pd.isna(reason):
        reason = None
        after = paid - old[0] + new[0]
        if new[0] <= 0:
            reason = "amount_not_positive"
        elif pd.isna(row["_total"]) or after > row["_total"]:
            reason = "over_total"
    if reason is None:
        state["payments"][row["payment_id"]] = new
        state["paid"] = after
    out = {name: row[name] for name in ("edit_id", "payment_id", "account", "received_at", "actor_user_id")}
    differs = any(not (a == b or (pd.isna(a) and pd.isna(b))) for a, b in zip(old, new, strict=True))
    out |= {"reason": reason, "changed": reason is None and differs, "old_paid": paid, "new_paid": state["paid"]}
    for name, before, now in zip(("amount", "method", "date"), old, new, strict=True):
        out |= {f"old_{name}": before, f"new_{name}": now}
    return state, out


def payment_corrections(t: Tables) -> DataFrame:
    """Decide the requested edits of recorded payments, in order of arrival.

    A null field of an edit leaves the stored value. Rules, first failing wins:
    'unknown_payment'; 'bill_changed' (a payment's bill is immutable);
    'amount_not_positive'; 'over_total' (the bill's payments would exceed its
    total, or the bill is missing). Each edit meets the state that the accepted
    ones before it left. Returns one row per edit; ``account`` is the bill, or
    minus the payment id if the payment is unknown, and ``changed`` tells
    whether an accepted edit altered anything.
    """
    edits = t.unique("payment_edits")
    stored = unique_payments(t).select(
        "payment_id", F.col("bill_id").alias("_bill"), F.col("amount").alias("_amount"), F.col("payment_method").alias("_method"), F.col("payment_date").alias("_date")
    )
    edits = edits.join(stored, "payment_id", "left")
    edited = edits.select(F.col("_bill").alias("bill_id")).distinct()
    paid = unique_payments(t).join(edited, "bill_id", "left_semi").groupBy("bill_id").agg(F.sum("amount").cast("decimal(14,2)").alias("_paid"))
    bills = paid.join(t.bills.select("bill_id", F.col("total_amount").alias("_total")), "bill_id", "left").withColumnRenamed("bill_id", "_bill")
    edits = edits.join(bills, "_bill", "left").select(
        "edit_id", "received_at", "actor_user_id", "payment_id", "amount", "payment_method", "payment_date", "_amount", "_method", "_date", "_total",
        F.coalesce("_paid", F.lit(0).cast("decimal(14,2)")).alias("_paid"),
        F.coalesce("_bill", -F.col("payment_id")).alias("account"),
        F.when(F.col("_amount").isNull(), "unknown_payment").when(F.col("bill_id") != F.col("_bill"), "bill_changed").alias("static_reason"),
    )
    return fold_in_order(edits, "account", ["received_at", "edit_id"], lambda row: {"paid": row["_paid"], "payments": {}}, _correct, T.StructType.fromDDL(CORRECTION_SCHEMA))


def write_corrections(t: Tables, decisions: DataFrame, out: ChangeOutputs) -> dict[str, str]:
    """Write the payments and bills that the accepted edits changed, and audit rows, as one version."""
    real = decisions.where("changed")
    order = F.struct("received_at", "edit_id")
    last = real.groupBy("payment_id").agg(F.max_by(F.struct("new_amount", "new_method", "new_date"), order).alias("_new"))
    payments = unique_payments(t).join(last, "payment_id").withColumns({"amount": F.col("_new.new_amount"), "payment_method": F.col("_new.new_method"), "payment_date": F.col("_new.new_date")})

    totals = real.groupBy(F.col("account").alias("bill_id")).agg(F.max_by("new_paid", order).alias("_sum"))
    paid, balance = F.col("_sum").cast(MONEY), (F.col("total_amount") - F.col("_sum")).cast(MONEY)
    bills = t.bills.join(totals, "bill_id").withColumns({"paid_amount": paid, "balance": balance, "bill_status": derived_status_col(balance, paid)})

    audit_logs, at = t.read("audit_logs"), run_instant()
    text = lambda side: kv_text([("PaymentID", F.col("payment_id")), ("Amount", F.col(f"{side}_amount")), ("Method", F.col(f"{side}_method")), ("Date", F.col(f"{side}_date"))])
    of_payments = audit_frame(real, audit_ids(audit_logs, "corrected payments", F.col("edit_id")), F.col("actor_user_id"), "Payments", "UPDATE", text("old"), text("new"), at)
    text = lambda side: kv_text([("BillID", F.col("account")), ("PaidAmount", F.col(f"{side}_paid"))])
    of_bills = audit_frame(real.where("old_paid <> new_paid"), audit_ids(audit_logs, "corrected bills", F.col("edit_id")), F.col("actor_user_id"), "Bills", "UPDATE", text("old"), text("new"), at)
    written = VersionedTables(out.root).change(t.spark, {"payments": payments, "bills": bills, "audit_logs": of_payments.unionByName(of_bills)})
    return {"payments": written["payments"], "bills": written["bills"], "audit": written["audit_logs"]}


# ---------------------------------------------------------------- jobs over a data folder
def payments_apply_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide every payment request, write the results, return the decisions."""
    ensure_checkpoint_dir(spark)
    t = Tables(spark, data_dir)
    out = ChangeOutputs(new_run_dir(spark, "payments_apply"))
    decisions = payments_apply(t).checkpoint(eager=True)
    write_payment_outputs(t, decisions, out)
    return decisions


def payment_corrections_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide every requested payment edit, write the results, return the decisions."""
    ensure_checkpoint_dir(spark)
    t = Tables(spark, data_dir)
    decisions = payment_corrections(t).checkpoint(eager=True)
    write_corrections(t, decisions, ChangeOutputs(new_run_dir(spark, "payment_corrections")))
    return decisions.select("edit_id", "payment_id", "old_amount", "new_amount", F.col("reason").isNull().alias("accepted"), "reason")
