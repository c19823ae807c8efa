"""Approximate statistics within their bounds, running counts and the no-show model."""

from __future__ import annotations

import bisect

import numpy as np
import pytest

from carelake.operators.running import prior_counts
from carelake.plans import analytics as an
from carelake.sources.tables import Tables
from tests.compare import assert_same, duck


@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_quantiles_within_rank_bound(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    con = duck(data_dir)
    amounts = {}
    for method, amount in con.execute("SELECT payment_method, amount FROM (SELECT DISTINCT * FROM payments)").fetchall():
        amounts.setdefault(method, []).append(float(amount))
    got = an.approx_payment_quantiles(Tables(spark, data_dir)).collect()
    assert {r.payment_method for r in got} == set(amounts)
    for r in got:
        values = sorted(amounts[r.payment_method])
        n = len(values)
        assert r.payment_count == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = bisect.bisect_left(values, float(v))
            hi = bisect.bisect_right(values, float(v))
            # Some rank of the returned value lies within 0.01 * n of q * n.
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n, (r.payment_method, q, v)


@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_top_services(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(an.approx_top_services(Tables(spark, data_dir)), an.APPROX_TOP_SERVICES_SQL, data_dir)


PRIOR_SQL = """
SELECT appointment_id,
       count(*) OVER w AS prior_n,
       coalesce(sum(CASE WHEN status = 'No-Show' THEN 1 ELSE 0 END) OVER w, 0) AS prior_ns,
       max(appointment_date) OVER w AS prior_last
FROM appointments
WINDOW w AS (PARTITION BY patient_id ORDER BY appointment_date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
"""


@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_prior_counts_match_whole_history_window(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    t = Tables(spark, data_dir)
    a = t.appointments.withColumn("ns", (t.appointments.status == "No-Show").cast("int"))
    got = prior_counts(a, "patient_id", "appointment_date", ["ns"]).select(
        "appointment_id", "prior_n", "prior_ns", "prior_last"
    )
    assert_same(got, PRIOR_SQL, data_dir)


def _auc(scores, labels) -> float:
    order = np.argsort(scores, kind="mergesort")
    s = np.asarray(scores)[order]
    y = np.asarray(labels)[order]
    ranks = np.empty(len(s))
    i = 0
    while i < len(s):
        j = i
        while j + 1 < len(s) and s[j + 1] == s[i]:
            j += 1
        ranks[i : j + 1] = (i + j) / 2 + 1
        i = j + 1
    pos = y == 1
    n1, n0 = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)


def test_no_show_model_ranks_held_out_visits(spark, sf01):
    scored = {r.appointment_id: r.p_no_show for r in an.no_show_model(Tables(spark, sf01)).collect()}
    rows = duck(sf01).execute(
        "SELECT appointment_id, status = 'No-Show' FROM appointments WHERE status IN ('Completed', 'No-Show') "
        "AND appointment_date >= TIMESTAMP '2026-01-01' AND appointment_date < TIMESTAMP '2026-07-01'"
    ).fetchall()
    assert set(scored) == {r[0] for r in rows}
    assert all(0.0 <= p <= 1.0 for p in scored.values())
    if len(rows) >= 300:
        auc = _auc([scored[r[0]] for r in rows], [int(r[1]) for r in rows])
        assert auc >= 0.60, auc
