"""Security, audit and directory reports against their SQL restatements."""

from __future__ import annotations

import pytest

from carelake.plans import directory as d
from carelake.plans import security as s
from carelake.sources.tables import Tables
from tests.compare import assert_same, duck, rows_of_duck

CASES = {
    "audit_detail": (s.audit_detail, s.AUDIT_DETAIL_SQL),
    "audit_summary": (s.audit_summary, s.AUDIT_SUMMARY_SQL),
    "inactive_accounts": (s.inactive_accounts, s.INACTIVE_ACCOUNTS_SQL),
    "duplicate_patients_name_dob": (s.duplicate_patients_name_dob, s.DUPLICATE_PATIENTS_NAME_DOB_SQL),
    "duplicate_patients_email": (s.duplicate_patients_email, s.DUPLICATE_PATIENTS_EMAIL_SQL),
    "daily_activity": (s.daily_activity, s.DAILY_ACTIVITY_SQL),
    "top_users": (s.top_users, s.TOP_USERS_SQL),
    "audit_status_transitions": (s.audit_status_transitions, s.AUDIT_STATUS_TRANSITIONS_SQL),
    "audit_user_sessions": (s.audit_user_sessions, s.AUDIT_USER_SESSIONS_SQL),
    "masked_patients": (d.masked_patients, d.MASKED_PATIENTS_SQL),
    "masked_doctors": (d.masked_doctors, d.MASKED_DOCTORS_SQL),
    "masked_contacts": (d.masked_contacts, d.MASKED_CONTACTS_SQL),
    "masked_directory": (d.masked_directory, d.MASKED_DIRECTORY_SQL),
    "patient_record_lookup": (d.patient_record_lookup, d.PATIENT_RECORD_LOOKUP_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_matches_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    fn, sql = CASES[name]
    assert_same(fn(Tables(spark, data_dir)), sql, data_dir)


def _brute_clusters(rows):
    """Union-find over all records: the plain way to find linked records."""
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    first = {}
    for pid, f, l, dob, email in rows:
        find(pid)
        keys = [("n", f.rstrip(" ").lower(), l.rstrip(" ").lower(), dob)]
        if email is not None:
            keys.append(("e", email.rstrip(" ").lower()))
        for k in keys:
            if k in first:
                union(first[k], pid)
            else:
                first[k] = pid
    comps = {}
    for pid in parent:
        comps.setdefault(find(pid), []).append(pid)
    return {p: (min(c), len(c)) for c in comps.values() if len(c) > 1 for p in c}


@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_identity_clusters_match_union_find(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = {r.patient_id: (r.cluster_id, r.cluster_size) for r in s.patient_identity_clusters(Tables(spark, data_dir)).collect()}
    _, rows = rows_of_duck(duck(data_dir), "SELECT patient_id, first_name, last_name, dob, email FROM patients")
    assert got == _brute_clusters(rows)


def test_full_access_reveals_raw_values(spark, sf01):
    t = Tables(spark, sf01)
    raw = {r.patient_id: r.email for r in t.patients.select("patient_id", "email").collect()}
    full = {r.patient_id: r.email for r in d.masked_patients(t, "Full").collect()}
    assert full == raw
    masked = d.masked_patients(t, "full").where("email is not null").limit(20).collect()
    assert all("***" in r.email or set(r.email) == {"*"} for r in masked)
