"""Plain-Python restatements of the request rules, for checking the Spark plans.

They read the same Parquet files through DuckDB and apply each rule row by
row, in request order, the way a clerk would.
"""

from __future__ import annotations

import json
from decimal import ROUND_HALF_UP, Decimal

from tests.compare import duck


def load_requests(data_dir: str, kind: str) -> list[dict]:
    con = duck(data_dir)
    rows = con.execute(
        "SELECT DISTINCT request_id, received_at, kind, actor_user_id, payload FROM change_requests WHERE kind = ?",
        [kind],
    ).fetchall()
    out = []
    for request_id, received_at, _, actor, payload in rows:
        try:
            body = json.loads(payload)
        except (TypeError, ValueError):
            continue
        if not isinstance(body, dict):
            continue
        out.append({"request_id": request_id, "received_at": received_at, "actor": actor, "body": body})
    out.sort(key=lambda r: (r["received_at"], r["request_id"]))
    return out


def table(data_dir: str, sql: str) -> list[tuple]:
    return duck(data_dir).execute(sql).fetchall()


def money(x) -> Decimal | None:
    if x is None:
        return None
    return Decimal(str(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def payments_apply(data_dir: str, batch_of: dict[int, int] | None = None) -> dict[int, tuple]:
    """Decisions in request order; with ``batch_of`` (request id -> batch),
    batches apply one after another, each in request order."""
    users = {r[0] for r in table(data_dir, "SELECT user_id FROM staff_users")}
    bills = {r[0]: {"balance": r[1], "paid": r[2], "status": r[3]} for r in table(
        data_dir, "SELECT bill_id, balance, paid_amount, bill_status FROM bills")}
    out = {}
    requests = load_requests(data_dir, "payment")
    if batch_of is not None:
        requests.sort(key=lambda r: (batch_of[r["request_id"]], r["received_at"], r["request_id"]))
    for r in requests:
        b = r["body"]
        bill_id = b.get("bill_id")
        amount = money(b.get("amount"))
        method = b.get("method")
        code = None
        if bill_id is None or bill_id <= 0:
            code = 50001
        elif amount is None or amount <= 0:
            code = 50002
        elif method is None or method.strip(" ") == "":
            code = 50003
        elif r["actor"] <= 0:
            code = 50004
        elif r["actor"] not in users:
            code = 50005
        elif bill_id not in bills:
            code = 50006
        state = bills.get(bill_id) if bill_id is not None else None
        if state is not None and code is None:
            if state["status"] == "Paid" or state["balance"] == 0:
                code = 50007
            elif amount > state["balance"]:
                code = 50008
            else:
                state["balance"] -= amount
                state["paid"] += amount
                state["status"] = "Paid" if state["balance"] == 0 else ("Partially Paid" if state["paid"] > 0 else "Unpaid")
        if state is None:
            nb, ns = None, None
        else:
            nb = state["balance"]
            ns = "Paid" if nb == 0 else ("Partially Paid" if state["paid"] > 0 else "Unpaid")
        out[r["request_id"]] = (bill_id, amount, code is None, code, nb, ns)
    return out


def _canon(value, allowed):
    if value is None:
        return None
    key = value.rstrip(" ").lower()
    for s in allowed:
        if s.lower() == key:
            return s
    return None


def _ts(text):
    import datetime as dt

    if text is None:
        return None
    try:
        return dt.datetime.fromisoformat(text)
    except ValueError:
        return None


STATUSES = ("Scheduled", "In Progress", "Completed", "Cancelled", "No-Show")


def appointment_outcomes(data_dir: str) -> dict[int, tuple]:
    users = {r[0] for r in table(data_dir, "SELECT user_id FROM staff_users")}
    visits = {r[0]: r[1] for r in table(data_dir, "SELECT appointment_id, status FROM appointments")}
    paid = {r[0] for r in table(data_dir, "SELECT appointment_id FROM bills WHERE bill_status = 'Paid'")}
    out = {}
    for r in load_requests(data_dir, "status_change"):
        b = r["body"]
        aid = b.get("appointment_id")
        outcome = _canon(b.get("new_status"), ("Completed", "No-Show", "Cancelled"))
        if aid is None or aid <= 0:
            code = 50010
        elif outcome is None:
            code = 50011
        elif r["actor"] <= 0:
            code = 50012
        elif r["actor"] not in users:
            code = 50013
        elif aid not in visits:
            code = 50014
        elif visits[aid] != "Scheduled":
            code = 50015
        elif outcome == "Cancelled" and aid in paid:
            code = 50016
        else:
            code = None
            visits[aid] = outcome
        out[r["request_id"]] = (aid, code is None, code, outcome if code is None else None)
    return out


MOVES = {
    ("Scheduled", "In Progress"), ("Scheduled", "Cancelled"), ("Scheduled", "No-Show"),
    ("In Progress", "Completed"), ("In Progress", "Cancelled"), ("In Progress", "No-Show"),
    ("Scheduled", "Scheduled"),
}


def appointment_status_changes(data_dir: str) -> dict[int, tuple]:
    visits = {r[0]: r[1] for r in table(data_dir, "SELECT appointment_id, status FROM appointments")}
    out = {}
    for r in load_requests(data_dir, "status_change"):
        b = r["body"]
        aid = b.get("appointment_id")
        to = _canon(b.get("new_status"), STATUSES)
        new_date = _ts(b.get("new_date"))
        before = visits.get(aid)
        if aid not in visits:
            reason = "unknown_appointment"
        elif to is None:
            reason = "unknown_status"
        elif before in ("Completed", "Cancelled", "No-Show"):
            reason = "terminal_state"
        elif (before, to) not in MOVES or (to == "Scheduled" and new_date is None):
            reason = "invalid_transition"
        elif to == "Scheduled" and new_date < r["received_at"]:
            reason = "back_dated"
        else:
            reason = None
            visits[aid] = to
        out[r["request_id"]] = (aid, before, to, reason is None, reason)
    return out


def book_and_bill(data_dir: str) -> dict[int, tuple]:
    users = {r[0] for r in table(data_dir, "SELECT user_id FROM staff_users")}
    pats = {r[0] for r in table(data_dir, "SELECT patient_id FROM patients")}
    docs = {r[0] for r in table(data_dir, "SELECT doctor_id FROM doctors")}
    prices = {r[0]: r[1] for r in table(data_dir, "SELECT item_code, standard_price FROM price_list WHERE kind = 'service'")}
    out = {}
    for r in load_requests(data_dir, "booking"):
        b = r["body"]
        pid, did = b.get("patient_id"), b.get("doctor_id")
        when = _ts(b.get("appointment_date"))
        services = b.get("services")
        reason = b.get("reason")
        if pid is None or pid <= 0:
            code = 51001
        elif did is None or did <= 0:
            code = 51002
        elif r["actor"] <= 0:
            code = 51003
        elif when is None or when < r["received_at"]:
            code = 51004
        elif reason is None or reason.strip() == "":
            code = 51005
        elif services is None:
            code = 51006
        elif pid not in pats:
            code = 51008
        elif did not in docs:
            code = 51009
        elif r["actor"] not in users:
            code = 51010
        elif any(s.get("service_id") not in prices for s in services):
            code = 51012
        elif len(services) == 0:
            code = 51013
        elif any(s.get("quantity") is None or s["quantity"] <= 0 for s in services):
            code = 51014
        else:
            code = None
        if code is None:
            total = sum(Decimal(s["quantity"]) * prices[s["service_id"]] for s in services)
            out[r["request_id"]] = (True, None, len(services), total)
        else:
            out[r["request_id"]] = (False, code, None, None)
    return out


def clinical_record_intake(data_dir: str) -> dict[int, tuple]:
    users = {r[0] for r in table(data_dir, "SELECT user_id FROM staff_users")}
    visits = {r[0]: r[1] for r in table(data_dir, "SELECT appointment_id, status FROM appointments")}
    has = {r[0] for r in table(data_dir, "SELECT appointment_id FROM medical_records")}

    def blank(v):
        return v is None or v.strip() == ""

    out = {}
    for r in load_requests(data_dir, "clinical_record"):
        b = r["body"]
        aid = b.get("appointment_id")
        meds = b.get("medications")
        if aid is None or aid <= 0:
            code = 51020
        elif r["actor"] <= 0:
            code = 51021
        elif blank(b.get("diagnosis")):
            code = 51022
        elif blank(b.get("notes")):
            code = 51023
        elif blank(b.get("treatment_plan")):
            code = 51024
        elif aid not in visits:
            code = 51025
        elif visits[aid] != "Completed":
            code = 51026
        elif aid in has:
            code = 51027
        elif r["actor"] not in users:
            code = 51028
        else:
            code = None
            has.add(aid)
        if code is not None:
            rx = "rejected"
        elif not meds:
            rx = "none"
        elif any(len(m.get(f) or "") > 120 for m in meds for f in ("medication_name", "dosage", "frequency", "duration")):
            rx = "rejected"
        else:
            rx = "created"
        out[r["request_id"]] = (code is None, code, rx, len(meds or []))
    return out


def insurance_policy_changes(data_dir: str) -> dict[int, tuple]:
    import datetime as dt

    pats = {r[0] for r in table(data_dir, "SELECT patient_id FROM patients")}
    rows = []
    for r in load_requests(data_dir, "policy"):
        b = r["body"]
        pid = b.get("patient_id")
        cov = b.get("coverage_percent")
        try:
            exp = dt.date.fromisoformat(b.get("expiry_date"))
        except (TypeError, ValueError):
            exp = None
        if pid not in pats:
            reason = "unknown_patient"
        elif cov is None or cov < 0 or cov > 100:
            reason = "coverage_out_of_range"
        elif exp is None or exp <= r["received_at"].date():
            reason = "expired"
        else:
            reason = None
        rows.append((r["request_id"], pid, reason, bool(b.get("is_primary"))))
    last = {}
    for rid, pid, reason, primary in rows:
        if reason is None and primary:
            last[pid] = rid
    return {rid: (pid, reason is None, reason, reason is None and primary and last.get(pid) == rid) for rid, pid, reason, primary in rows}


def schedule_with_eligibility(data_dir: str, self_pay: bool = False) -> dict[int, tuple]:
    import datetime as dt

    users = {r[0] for r in table(data_dir, "SELECT user_id FROM staff_users")}
    docs = {r[0] for r in table(data_dir, "SELECT doctor_id FROM doctors")}
    live = {}
    for pid, coverage in table(data_dir, "SELECT patient_id, coverage FROM patients"):
        live[pid] = any(p["expiry_date"] >= dt.date(2026, 7, 1) for p in coverage or [])
    owed = dict(table(data_dir, "SELECT patient_id, sum(balance) FROM bills WHERE bill_status <> 'Paid' GROUP BY 1"))
    out = {}
    for r in load_requests(data_dir, "booking"):
        b = r["body"]
        pid, did = b.get("patient_id"), b.get("doctor_id")
        when = _ts(b.get("appointment_date"))
        reason = b.get("reason")
        balance = owed.get(pid, Decimal(0)) if pid in live else None
        if pid is None or pid <= 0 or did is None or did <= 0:
            code = 52006
        elif when is None or when < r["received_at"]:
            code = 52008
        elif reason is None or reason.strip() == "":
            code = 52009
        elif r["actor"] not in users:
            code = 52010
        elif did not in docs:
            code = 52007
        elif pid not in live:
            code = 52001
        elif not live[pid] and not self_pay:
            code = 52002
        elif balance >= 1000:
            code = 52003
        else:
            code = None
        out[r["request_id"]] = (code is None, code)
    return out
