"""The skew-safe operators against plain Python on seeded random rows.

Each data set has one hot key holding about a third of the rows and many
tied values, so ties cross range-partition boundaries and buckets.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import types as T

from carelake.operators.grouping import modal
from carelake.operators.ordered import fold_in_order
from carelake.operators.ranking import dense_rank_desc, row_number_desc, top_with_ties
from carelake.operators.running import prior_counts
from carelake.operators.sessions import gap_sessions


def _values(seed: int, n: int = 600):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        v = 0 if rnd.random() < 0.34 else rnd.randint(1, 25)
        rows.append((i, v))
    return rows


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_dense_rank_and_row_number(spark, partitions):
    rows = _values(partitions)
    df = spark.createDataFrame(rows, "id long, v long")
    dense = {r.id: r.dr for r in dense_rank_desc(df, "v", "dr", ["id"], partitions).collect()}
    order = sorted({v for _, v in rows}, reverse=True)
    want = {i: order.index(v) + 1 for i, v in rows}
    assert dense == want
    pos = {r.id: r.rn for r in row_number_desc(df, "v", "rn", ["id"], partitions).collect()}
    ranked = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert pos == {i: k + 1 for k, (i, _) in enumerate(ranked)}


@pytest.mark.parametrize("n", [1, 3, 10, 1000])
def test_top_with_ties(spark, n):
    rows = _values(n)
    df = spark.createDataFrame(rows, "id long, v long")
    got = {r.id: r.rank for r in top_with_ties(df, "v", n).collect()}
    want = {}
    for i, v in rows:
        rank = 1 + sum(1 for _, w in rows if w > v)
        if rank <= n:
            want[i] = rank
    assert got == want


def _events(seed: int, n: int = 500):
    rnd = random.Random(seed)
    base = dt.datetime(2026, 1, 1)
    rows = []
    for i in range(n):
        key = 1 if rnd.random() < 0.34 else rnd.randint(2, 8)
        minutes = rnd.choice([0, 30, 31, 59, 60, 61, 90]) * rnd.randint(0, 40)
        rows.append((i, key, base + dt.timedelta(minutes=minutes), rnd.randint(0, 1)))
    return rows


def _brute_sessions(rows, gap_minutes=30):
    out = {}
    by_key = {}
    for _, k, t, _ in rows:
        by_key.setdefault(k, []).append(t)
    for k, times in by_key.items():
        times.sort()
        start = prev = times[0]
        count = 0
        for t in times:
            if t - prev > dt.timedelta(minutes=gap_minutes):
                out[(k, start)] = (prev, count)
                start, count = t, 0
            count += 1
            prev = t
        out[(k, start)] = (prev, count)
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_gap_sessions(spark, seed):
    rows = _events(seed)
    df = spark.createDataFrame(rows, "id long, k long, t timestamp_ntz, f int")
    got = {(r.k, r.session_start): (r.session_end, r.actions) for r in gap_sessions(df, "k", "t", 30 * 60).collect()}
    assert got == _brute_sessions(rows)


@pytest.mark.parametrize("seed", [3, 4])
def test_prior_counts(spark, seed):
    rows = _events(seed)
    df = spark.createDataFrame(rows, "id long, k long, t timestamp_ntz, f int")
    got = {r.id: (r.prior_n, r.prior_f, r.prior_last) for r in prior_counts(df, "k", "t", ["f"], bucket="hour").collect()}
    want = {}
    for i, k, t, _ in rows:
        earlier = [(u, g) for _, kk, u, g in rows if kk == k and u < t]
        want[i] = (len(earlier), sum(g for _, g in earlier), max((u for u, _ in earlier), default=None))
    assert got == want


def test_modal_prefers_smallest_on_ties(spark):
    rows = [(1, "b"), (1, "a"), (1, "b"), (1, "a"), (2, "c"), (2, None), (3, None)]
    df = spark.createDataFrame(rows, "k long, v string")
    assert {r.k: r.m for r in modal(df, ["k"], "v", "m").collect()} == {1: "a", 2: "c"}


def test_fold_in_order_keeps_running_state(spark):
    rnd = random.Random(7)
    rows = [(i, 1 if rnd.random() < 0.34 else rnd.randint(2, 6), rnd.randint(0, 50), rnd.randint(1, 9)) for i in range(400)]
    df = spark.createDataFrame(rows, "id long, k long, t long, x long")
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("running", T.LongType())])

    def step(state, row):
        state = state + row["x"]
        return state, {"id": row["id"], "running": state}

    got = {r.id: r.running for r in fold_in_order(df, "k", ["t", "id"], lambda row: 0, step, schema, partitions=3).collect()}
    want = {}
    for k in {r[1] for r in rows}:
        total = 0
        for i, _, _, x in sorted((r for r in rows if r[1] == k), key=lambda r: (r[2], r[0])):
            total += x
            want[i] = total
    assert got == want
