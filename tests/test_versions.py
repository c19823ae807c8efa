"""Tables kept as stored rows plus changes, against a plain dictionary."""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal

import pytest

from carelake.plans.changes import payments
from carelake.sinks.versions import VersionedTables
from carelake.sources.schemas import SCHEMAS
from carelake.sources.tables import Tables

NOW = dt.datetime(2026, 1, 1)


def bill(number, paid):
    return (number, 1, number, Decimal(100), Decimal(paid), Decimal(100 - paid), "Partially Paid" if paid else "Unpaid", NOW)


def test_reads_equal_the_changes_applied_in_order(spark, scratch_dir):
    make = lambda rows: spark.createDataFrame(rows, SCHEMAS["bills"])
    now = {i: bill(i, 0) for i in range(20)}
    t = Tables(spark, frames={"bills": make(list(now.values()))})
    store, r = VersionedTables(scratch_dir), random.Random(1)
    states = [dict(now)]
    assert store.tables(t).bills.count() == 20
    for step in range(6):
        changed = {i: bill(i, r.randint(0, 100)) for i in r.sample(range(30), 5)}
        gone = [i for i in r.sample(sorted(now), 3) if i not in changed]
        store.change(spark, {"bills": make(list(changed.values()))}, {"bills": make([now[i] for i in gone])} if step % 2 else None)
        now |= changed
        if step % 2:
            now = {i: row for i, row in now.items() if i not in gone}
        states.append(dict(now))
        if step == 3:
            store.compact(t, "bills")
            states.append(dict(now))
    for version, state in enumerate(states):
        assert sorted(map(tuple, store.read(t, "bills", version).collect())) == sorted(state.values())
    assert sorted(map(tuple, store.tables(t).bills.collect())) == sorted(now.values())


def test_a_stopped_change_is_not_seen(spark, scratch_dir, monkeypatch):
    t = Tables(spark, frames={"bills": spark.createDataFrame([bill(1, 0)], SCHEMAS["bills"])})
    store = VersionedTables(scratch_dir)

    def stop(*_):
        raise OSError("storage is gone")

    with monkeypatch.context() as m:  # stops after the rows are written
        m.setattr(VersionedTables, "_finish", stop)
        with pytest.raises(OSError):
            store.change(spark, {"bills": spark.createDataFrame([bill(1, 50)], SCHEMAS["bills"])})
    assert os.listdir(os.path.join(scratch_dir, "changes", "bills"))
    store.change(spark, {"bills": spark.createDataFrame([bill(2, 10)], SCHEMAS["bills"])})
    assert sorted(map(tuple, store.read(t, "bills").collect())) == [bill(1, 0), bill(2, 10)]


def test_only_contested_bills_are_decided_one_by_one(spark, monkeypatch):
    r = random.Random(4)
    balances = {i: (r.choice([0, 30, 100]), r.choice(["Unpaid", "Paid", "Partially Paid"])) for i in range(60)}
    requests = []  # made-up requests; equal amounts often meet a balance exactly
    for number in range(600):
        amount = r.choice([10, 10, 20, 30, 50, 0])
        requests.append((number, NOW + dt.timedelta(minutes=r.randint(0, 90)), "payment", r.choice([1, 1, 1, 9]), f'{{"bill_id": {r.randint(0, 65)}, "amount": {amount}, "method": "Cash"}}'))
    bills = [(i, 1, i, Decimal(100), Decimal(100 - b), Decimal(b), status, NOW) for i, (b, status) in balances.items()]
    t = Tables(spark, frames={
        "change_requests": spark.createDataFrame(requests, SCHEMAS["change_requests"]),
        "bills": spark.createDataFrame(bills, SCHEMAS["bills"]),
        "staff_users": spark.createDataFrame([(1, "a", 1, "Admin", True, None)], SCHEMAS["staff_users"]),
    })
    seen, fold = set(), payments.fold_in_order

    def watched(rows, *rest):
        seen.update(x.bill_id for x in rows.collect())
        return fold(rows, *rest)

    monkeypatch.setattr(payments, "fold_in_order", watched)
    got = {x.request_id: tuple(x)[1:] for x in payments.payments_apply(t).collect()}
    asked = payments.payment_requests(t).orderBy("received_at", "request_id").collect()
    states, contested = {}, set()
    for row in asked:
        if row["_bill_known"] is None:
            assert got[row.request_id][2:4] == (False, row.static_code)
            continue
        state = states.setdefault(row.bill_id, payments._init(row.asDict()))
        states[row.bill_id], out = payments._step(state, row.asDict())
        assert got[row.request_id] == tuple(out.values())[1:]
        if out["reason_code"] == payments.OVERPAYMENT:
            contested.add(row.bill_id)
    assert seen == contested and 0 < len(contested) < 40
