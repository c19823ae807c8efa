"""Change handlers against plain-Python restatements of their rules."""

from __future__ import annotations

import pytest

from carelake.plans.changes import payments as pay
from carelake.sources.tables import Tables
from tests import brute


@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_payments_apply_matches_rules(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = {
        r.request_id: (r.bill_id, r.amount, r.accepted, r.reason_code, r.new_balance, r.new_status)
        for r in pay.payments_apply(Tables(spark, data_dir)).collect()
    }
    assert got == brute.payments_apply(data_dir)


from carelake.plans.changes import accounts as acc
from carelake.plans.changes import appointments as ap
from tests.compare import assert_same

FOLDERS = ["sf01", "odd_dir"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_appointment_outcomes_match_rules(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = {r.request_id: (r.appointment_id, r.accepted, r.reason_code, r.outcome) for r in ap.appointment_outcomes(Tables(spark, data_dir)).collect()}
    assert got == brute.appointment_outcomes(data_dir)


@pytest.mark.parametrize("folder", FOLDERS)
def test_status_changes_match_rules(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = {
        r.request_id: (r.appointment_id, r.from_status, r.to_status, r.accepted, r.reason)
        for r in ap.appointment_status_changes(Tables(spark, data_dir)).collect()
    }
    assert got == brute.appointment_status_changes(data_dir)


SQL_CASES = {
    "appointment_deletes": (ap.appointment_deletes, ap.APPOINTMENT_DELETES_SQL),
    "inactivity_policy": (acc.inactivity_policy, acc.INACTIVITY_POLICY_SQL),
}


@pytest.mark.parametrize("name", sorted(SQL_CASES))
@pytest.mark.parametrize("folder", FOLDERS)
def test_matches_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    fn, sql = SQL_CASES[name]
    assert_same(fn(Tables(spark, data_dir)), sql, data_dir)


from carelake.plans.changes import eligibility as elig


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("self_pay", [False, True])
def test_schedule_with_eligibility_matches_rules(spark, request, folder, self_pay):
    data_dir = request.getfixturevalue(folder)
    got = {r.request_id: (r.accepted, r.reason_code) for r in elig.schedule_with_eligibility(Tables(spark, data_dir), self_pay=self_pay).collect()}
    assert got == brute.schedule_with_eligibility(data_dir, self_pay)
