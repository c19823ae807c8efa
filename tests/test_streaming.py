"""Streaming jobs: results over the whole table, fed in parts, with a restart."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from carelake.sources.tables import Tables
from carelake.streaming import jobs
from tests.compare import assert_same


def _split(src: str, folder: str, parts: int) -> list[str]:
    """Write the rows of one Parquet file as ``parts`` files (the last part
    repeats a slice of the first, as resent rows do)."""
    table = pq.read_table(src)
    n = table.num_rows
    size = max(1, n // parts)
    os.makedirs(folder, exist_ok=True)
    names = []
    for i in range(parts):
        chunk = table.slice(i * size, size if i < parts - 1 else n - i * size)
        if i == parts - 1:
            # Resent copies of early rows arrive again at the end.
            import pyarrow as pa

            chunk = pa.concat_tables([chunk, table.slice(0, min(50, n))])
        name = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(chunk, name)
        names.append(name)
    return names


def _feed(tmp: str, data_dir: str, name: str, parts: int = 3) -> tuple[str, list[str]]:
    staged = os.path.join(tmp, "staged")
    files = _split(os.path.join(data_dir, f"{name}.parquet"), staged, parts)
    inbox = os.path.join(tmp, "inbox")
    os.makedirs(inbox)
    return inbox, files


def _move(files: list[str], inbox: str) -> None:
    for f in files:
        os.rename(f, os.path.join(inbox, os.path.basename(f)))


@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_audit_activity_survives_restart(spark, request, folder, scratch_dir):
    data_dir = request.getfixturevalue(folder)
    inbox, files = _feed(scratch_dir, data_dir, "audit_logs")
    root = os.path.join(scratch_dir, "job")
    _move(files[:2], inbox)
    jobs._run(jobs.start_audit_activity(jobs.table_stream(spark, inbox, "audit_logs", files_per_batch=1), root))
    _move(files[2:], inbox)
    jobs._run(jobs.start_audit_activity(jobs.table_stream(spark, inbox, "audit_logs", files_per_batch=1), root))
    assert_same(jobs.audit_activity_result(spark, root), jobs.AUDIT_ACTIVITY_STREAM_SQL, data_dir)


@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_payment_totals_survive_restart(spark, request, folder, scratch_dir):
    data_dir = request.getfixturevalue(folder)
    inbox, files = _feed(scratch_dir, data_dir, "payments")
    root = os.path.join(scratch_dir, "job")
    _move(files[:1], inbox)
    jobs._run(jobs.start_payment_totals(jobs.table_stream(spark, inbox, "payments", files_per_batch=1), root))
    _move(files[1:], inbox)
    jobs._run(jobs.start_payment_totals(jobs.table_stream(spark, inbox, "payments", files_per_batch=1), root))
    assert_same(jobs.payment_totals_result(spark, root), jobs.PAYMENT_STREAM_BILL_TOTALS_SQL, data_dir)


@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_request_ledger_once_per_id(spark, request, folder, scratch_dir):
    data_dir = request.getfixturevalue(folder)
    inbox, files = _feed(scratch_dir, data_dir, "change_requests")
    root = os.path.join(scratch_dir, "job")
    t = Tables(spark, data_dir)
    _move(files[:2], inbox)
    jobs._run(jobs.start_change_requests(t, jobs.table_stream(spark, inbox, "change_requests", files_per_batch=1), root))
    _move(files[2:], inbox)
    jobs._run(jobs.start_change_requests(t, jobs.table_stream(spark, inbox, "change_requests", files_per_batch=1), root))
    assert_same(jobs.ledger(spark, root), jobs.CHANGE_REQUEST_STREAM_SQL, data_dir)
    decided = spark.read.parquet(os.path.join(root, "decisions", "payment"))
    assert decided.count() == decided.select("request_id").distinct().count()


@pytest.mark.parametrize("job", ["audit_activity_stream", "payment_stream_bill_totals", "change_request_stream"])
def test_tables_stored_as_folders_are_streamed(spark, sf001, scratch_dir, job):
    """A table split into several files below ``<name>.parquet`` gives the rows of the single file."""
    for entry in os.listdir(sf001):
        stored = os.path.join(scratch_dir, entry)
        if entry in ("audit_logs.parquet", "payments.parquet", "change_requests.parquet"):
            _split(os.path.join(sf001, entry), stored, 3)
        else:
            os.symlink(os.path.join(sf001, entry), stored)
    found = getattr(jobs, f"{job}_job")(spark, scratch_dir)
    assert assert_same(found, getattr(jobs, f"{job.upper()}_SQL"), sf001)


def test_router_state_carries_across_many_batches(spark, sf01, scratch_dir):
    """Twelve micro-batches (state compacted once on the way): each batch's
    payments start from the balances the earlier batches left."""
    from tests import brute

    table = pq.read_table(os.path.join(sf01, "change_requests.parquet"))
    inbox = os.path.join(scratch_dir, "inbox")
    os.makedirs(inbox)
    parts = 12
    size = table.num_rows // parts + 1
    batch_of: dict[int, int] = {}
    for i in range(parts):
        chunk = table.slice(i * size, size)
        for rid in chunk.column("request_id").to_pylist():
            batch_of.setdefault(rid, i)
        name = os.path.join(inbox, f"part-{i:03d}.parquet")
        pq.write_table(chunk, name)
        # The file stream takes files in modification-time order.
        os.utime(name, (1_700_000_000 + i, 1_700_000_000 + i))
    root = os.path.join(scratch_dir, "job")
    t = Tables(spark, sf01)
    jobs._run(jobs.start_change_requests(t, jobs.table_stream(spark, inbox, "change_requests", files_per_batch=1), root))
    assert os.path.isdir(os.path.join(root, "state_compact", "bills"))
    got = {
        r.request_id: (r.bill_id, r.amount, r.accepted, r.reason_code, r.new_balance, r.new_status)
        for r in spark.read.parquet(os.path.join(root, "decisions", "payment")).collect()
    }
    assert got == brute.payments_apply(sf01, batch_of)


def test_visit_booked_in_one_batch_moves_in_the_next(spark, sf001, scratch_dir):
    import datetime as dt
    import json

    import pyarrow as pa

    t = Tables(spark, sf001)
    patient = t.patients.agg({"patient_id": "min"}).collect()[0][0]
    doctor = t.doctors.agg({"doctor_id": "min"}).collect()[0][0]
    user = t.staff_users.agg({"user_id": "max"}).collect()[0][0]
    service = t.price_list.where("kind = 'service'").agg({"item_code": "min"}).collect()[0][0]
    next_visit = t.appointments.agg({"appointment_id": "max"}).collect()[0][0] + 900001
    received = dt.datetime(2026, 6, 1, 9, 0)
    # Made-up requests for the test: a booking, then a status change of the booked visit.
    booking = {"patient_id": patient, "doctor_id": doctor, "appointment_date": "2026-06-10 10:00:00",
               "reason": "Check-up", "services": [{"service_id": service, "quantity": 1}]}
    move = {"appointment_id": next_visit, "new_status": "in progress", "new_date": None, "reason": "Check-up"}
    inbox = os.path.join(scratch_dir, "inbox")
    os.makedirs(inbox)
    for i, (rid, kind, body) in enumerate([(900001, "booking", booking), (900002, "status_change", move)]):
        part = pa.table({
            "request_id": pa.array([rid], pa.int64()),
            "received_at": pa.array([received + dt.timedelta(minutes=i)], pa.timestamp("us")),
            "kind": [kind],
            "actor_user_id": pa.array([user], pa.int64()),
            "payload": [json.dumps(body)],
        })
        name = os.path.join(inbox, f"part-{i}.parquet")
        pq.write_table(part, name)
        os.utime(name, (1_700_000_000 + i, 1_700_000_000 + i))
    root = os.path.join(scratch_dir, "job")
    jobs._run(jobs.start_change_requests(t, jobs.table_stream(spark, inbox, "change_requests", files_per_batch=1), root))
    booked = spark.read.parquet(os.path.join(root, "decisions", "booking")).collect()
    assert [(r.request_id, r.accepted) for r in booked] == [(900001, True)]
    moved = spark.read.parquet(os.path.join(root, "decisions", "status_change")).collect()
    assert [(r.appointment_id, r.from_status, r.to_status, r.accepted) for r in moved] == [
        (next_visit, "Scheduled", "In Progress", True)
    ]
