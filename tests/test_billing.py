"""Billing reports against their SQL restatements, on generated and odd data."""

from __future__ import annotations

import pytest

from carelake.plans import billing as b
from carelake.sources.tables import Tables
from tests.compare import assert_same

CASES = {
    "payment_methods": (b.payment_methods, b.PAYMENT_METHODS_SQL),
    "unpaid_bills": (b.unpaid_bills, b.UNPAID_BILLS_SQL),
    "payment_detail": (b.payment_detail, b.PAYMENT_DETAIL_SQL),
    "revenue_lines": (b.revenue_lines, b.REVENUE_LINES_SQL),
    "revenue_summary": (b.revenue_summary, b.REVENUE_SUMMARY_SQL),
    "monthly_revenue": (b.monthly_revenue, b.MONTHLY_REVENUE_SQL),
    "revenue_trend": (b.revenue_trend, b.REVENUE_TREND_SQL),
    "patient_ltv": (b.patient_ltv, b.PATIENT_LTV_SQL),
    "top_patients": (b.top_patients, b.TOP_PATIENTS_SQL),
    "patient_financials": (b.patient_financials, b.PATIENT_FINANCIALS_SQL),
    "bill_payment_reconciliation": (b.bill_payment_reconciliation, b.BILL_PAYMENT_RECONCILIATION_SQL),
    "revenue_by_service": (lambda t: b.revenue_summary(t, group_by="Service"), b.REVENUE_BY_SERVICE_SQL),
    "revenue_by_month": (lambda t: b.revenue_summary(t, group_by="Month"), b.REVENUE_BY_MONTH_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_matches_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    fn, sql = CASES[name]
    assert_same(fn(Tables(spark, data_dir)), sql, data_dir)


def test_revenue_filters_keep_the_total(spark, sf01):
    t = Tables(spark, sf01)
    full = {r.department_name: r for r in b.revenue_summary(t, year=2025).collect()}
    cut = min(r.collected for r in full.values() if r.is_total == 0)
    kept = b.revenue_summary(t, year=2025, min_collected=cut + 1).collect()
    assert any(r.is_total == 1 for r in kept)
    assert all(r.is_total == 1 or r.collected >= cut + 1 for r in kept)
    total = [r for r in kept if r.is_total == 1][0]
    assert total.share_pct == 100.0 and total.billed == full[None].billed
