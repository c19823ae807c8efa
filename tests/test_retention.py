"""Retention: what moves, the archive round trip, re-runs and dry runs."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from carelake.plans import retention as r
from carelake.sources.tables import Tables
from tests.compare import assert_same


@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_selection_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    t = Tables(spark, data_dir)
    assert_same(r.eligible_visits(t), r.RETENTION_ELIGIBLE_VISITS_SQL, data_dir)
    assert_same(r.archive_chain(t), r.RETENTION_ARCHIVE_CHAIN_SQL, data_dir)
    assert_same(r.archive_audit_logs(t), r.RETENTION_ARCHIVE_AUDIT_LOGS_SQL, data_dir)


@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_run_stats_and_read_through(spark, request, folder, scratch_dir):
    data_dir = request.getfixturevalue(folder)
    t = Tables(spark, data_dir)
    store = r.RetentionStore(scratch_dir)
    dry = r.run_policy(t, store, dry_run=True)
    assert store.committed_runs(spark) == []
    assert_same(dry, r.RETENTION_RUN_POLICY_SQL, data_dir)
    counts = r.run_policy(t, store)
    assert_same(counts, r.RETENTION_RUN_POLICY_SQL, data_dir)
    assert_same(r.retention_stats(t, store), r.RETENTION_STATS_SQL, data_dir)
    assert_same(r.read_through(t, store), r.ARCHIVE_READ_THROUGH_SQL, data_dir)
    # A second run finds nothing left to move and archives nothing twice.
    again = {row.table_name: row.archived_rows for row in r.run_policy(t, store).collect()}
    assert set(again.values()) == {0}
    arch = store.archived(spark, "appointments")
    assert arch.count() == arch.select("appointment_id").distinct().count()
    report = r.run_report(spark, store).collect()
    assert len(report) == 2 * (len(r.ALL_TABLES) + 1) and {row.state for row in report} == {r.TABLE_DONE, r.COMMITTED}
    assert len(store.committed_runs(spark)) == 2


def test_interrupted_run_is_invisible(spark, sf01, scratch_dir):
    t = Tables(spark, sf01)
    store = r.RetentionStore(scratch_dir)
    # A run that stopped after writing archive rows but before its commit row.
    moving = r.moving_rows(t)
    moving["appointments"].withColumn("archived_date", F.lit(dt.datetime(2026, 7, 1)).cast("timestamp_ntz")).withColumn(
        "archive_batch_id", F.lit("stopped")
    ).write.partitionBy("archive_batch_id").parquet(store.archive_path("appointments"))
    assert store.archived(spark, "appointments") is None
    counts = {row.table_name: row.archived_rows for row in r.run_policy(t, store).collect()}
    assert counts["appointments"] == moving["appointments"].count()
    assert store.archived(spark, "appointments").select("archive_batch_id").distinct().count() == 1


def test_audit_archive_runs_once(spark, sf01, scratch_dir):
    t = Tables(spark, sf01)
    store = r.RetentionStore(scratch_dir)
    first = r.archive_log_run(t, store, "audit_logs")
    assert_same(first.drop("old_value", "new_value"), r.RETENTION_ARCHIVE_AUDIT_LOGS_SQL, sf01)
    assert r.archive_log_run(t, store, "audit_logs").count() == 0
    active = store.active_tables(t).read("audit_logs")
    assert active.count() + first.count() == t.read("audit_logs").select("audit_id").distinct().count()
    # A later full run starts from the audit rows left active and moves no audit row again.
    counts = {row.table_name: row.archived_rows for row in r.run_policy(t, store).collect()}
    assert counts["audit_logs"] == 0 and counts["appointments"] > 0


def test_stopped_error_log_run_moves_each_row_once(spark, sf01, scratch_dir, monkeypatch):
    t = Tables(spark, sf01)
    store = r.RetentionStore(scratch_dir)

    def stop(*_):
        raise OSError("storage is gone")

    with monkeypatch.context() as m:  # stops after the archive rows are written
        m.setattr(r.RetentionStore, "active_path", stop)
        with pytest.raises(OSError):
            r.archive_log_run(t, store, "error_logs")
    assert [row.state for row in r.run_report(spark, store).collect()] == [r.FAILED]
    moved = {row.error_id for row in r.archive_log_run(t, store, "error_logs").collect()}
    left = {row.error_id for row in store.active_tables(t).read("error_logs").collect()}
    cutoff = r.cutoff_for(r.DEFAULT_AS_OF)
    rows = t.read("error_logs").collect()
    assert moved == {row.error_id for row in rows if row.error_date < cutoff} and moved
    assert left == {row.error_id for row in rows} - moved
    assert store.archived(spark, "error_logs").count() == len(moved)
    assert r.archive_log_run(t, store, "error_logs").count() == 0


def files_below(folder):
    return {os.path.join(path, name): os.stat(os.path.join(path, name)).st_mtime_ns for path, _, names in os.walk(folder) for name in names}


def test_a_run_writes_only_the_months_that_lose_rows(spark, sf01, scratch_dir):
    t = Tables(spark, sf01)
    store = r.RetentionStore(scratch_dir)
    early = dt.datetime(2025, 7, 1)  # a run a year before the usual one
    r.run_policy(t, store, early)
    before = files_below(os.path.join(scratch_dir, "active"))
    left = {name: store.active_tables(t).read(name) for name in r.ALL_TABLES}
    r.run_policy(t, store, run_id="later")
    after = files_below(os.path.join(scratch_dir, "active"))
    assert before.items() <= after.items()  # files of other months, and of earlier runs, stay as they are
    for name in r.ALL_TABLES:
        moved = store.archived(spark, name, ["later"])
        months = {row[0] for row in moved.select(r.slice_of(name)).distinct().collect()}
        folder = store.active_path(name, "later")
        assert {f"slice={m}" for m in months} >= {f for f in os.listdir(folder) if f.startswith("slice=")}
        assert r.AGE_COLUMNS[name] is None or len(months) < left[name].select(r.slice_of(name)).distinct().count() / 2
        key = r.KEYS[name]
        ids = lambda df: sorted(row[0] for row in df.select(key).collect())
        assert ids(store.active_tables(t).read(name)) == sorted(set(ids(left[name])) - set(ids(moved)))


def test_slices_split_a_table(spark):
    rows = [(i, None if i % 9 == 0 else dt.datetime(2019 + i % 4, 1 + i % 12, 1 + i % 28)) for i in range(200)]
    frame = spark.createDataFrame(rows, "bill_id long, created_date timestamp_ntz").withColumn("slice", r.slice_of("bills"))
    numbers = sorted({row.slice for row in frame.collect()})
    assert numbers[0] == r.UNDATED
    for chosen in (numbers[:1], numbers[1:4], numbers[::2], numbers):
        for inside in (True, False):
            found = {row.slice for row in frame.where(r.in_slices("bills", chosen, inside)).collect()}
            assert found == {n for n in numbers if (n in chosen) == inside}


@pytest.mark.parametrize("empty", r.CHAIN_TABLES)
def test_chain_with_an_empty_table(spark, sf01, scratch_dir, empty):
    t = Tables(spark, sf01)
    t = t.with_frames(**{empty: t.read(empty).limit(0)})
    store = r.RetentionStore(scratch_dir)
    counts = {row.table_name: row.archived_rows for row in r.run_policy(t, store, run_id="run", tables=r.CHAIN_TABLES).collect()}
    listed = {row.table_name: row["count"] for row in r.archived_in_run(spark, store, "run").groupBy("table_name").count().collect()}
    assert listed == {name: n for name, n in counts.items() if n} and empty not in listed
    assert bool(listed) == (empty != "appointments")


def test_undo_brings_back_exactly_what_the_run_moved(spark, odd_dir, scratch_dir):
    t = Tables(spark, odd_dir)
    store = r.RetentionStore(scratch_dir)
    r.run_policy(t, store, dt.datetime(2025, 7, 1), run_id="first")
    names = ("appointments", "payments", "bill_items")
    before = {name: set(store.active_tables(t).read(name).collect()) for name in names}
    r.run_policy(t, store, dt.datetime(2026, 7, 1), run_id="second")

    # An undo that stopped after writing its slices leaves everything as it was.
    archived = store.archived(spark, "bills").count()
    r._write_slices(store.archived(spark, "bills", ["second"]).select(*r.SCHEMAS["bills"].fieldNames()), "bills", store.active_path("bills", "stopped"))
    store.record_slices(spark, [("stopped", "bills", 0)])
    assert store.archived(spark, "bills").count() == archived

    assert_same(r.undo_run(t, store, "second"), r.RETENTION_UNDO_SQL, odd_dir)
    assert store.committed_runs(spark)[0] == "first" and "second" not in store.committed_runs(spark)
    active = store.active_tables(t)
    assert {name: set(active.read(name).collect()) for name in names} == before
    again = r.undo_run(t, store, "second").collect()
    assert {row.restored_rows for row in again} == {0}
    with pytest.raises(ValueError):
        r.undo_run(t, store, "never made")


def test_undo_keeps_later_runs(spark, sf001, scratch_dir):
    """Undoing the older of two runs leaves archived what the newer one moved."""
    t = Tables(spark, sf001)
    store = r.RetentionStore(scratch_dir)
    r.run_policy(t, store, dt.datetime(2025, 7, 1), run_id="first", tables=("audit_logs",))
    r.run_policy(t, store, dt.datetime(2026, 7, 1), run_id="second", tables=("audit_logs",))
    later = {row.audit_id for row in store.archived(spark, "audit_logs", ["second"]).collect()}
    r.undo_run(t, store, "first", tables=("audit_logs",)).collect()
    assert {row.audit_id for row in store.archived(spark, "audit_logs").collect()} == later
    active = {row.audit_id for row in store.active_tables(t).read("audit_logs").collect()}
    assert active == {row.audit_id for row in t.read("audit_logs").collect()} - later
    # A new run moves the returned rows again.
    r.run_policy(t, store, dt.datetime(2025, 7, 1), run_id="third", tables=("audit_logs",))
    assert not active.isdisjoint({row.audit_id for row in store.archived(spark, "audit_logs", ["third"]).collect()})
