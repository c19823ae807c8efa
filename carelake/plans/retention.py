"""Five-year retention: move settled old visits with every dependent row,
and old audit rows, from the active tables to archive tables.

Storage layout below a retention root folder (plain Parquet, no table format
with DELETE is assumed):

* ``archive/<table>/archive_batch_id=<run>/`` - archived rows stamped with
  ``archived_date`` and ``archive_batch_id``;
* ``active/<table>/run_id=<run>/slice=<slice>/`` - what a run left of the slices
  that lost rows. A slice is a month of the table's own date, or a range of ids
  where it has none;
* ``slices/`` - which slices a run wrote anew;
* ``history/`` - one row for every table a run moved rows of, and one for the
  run; a run counts only once its ``committed`` row is written.

A run writes archive copies children first, then the slices that lost rows, then
its history with the committed row. An active table is read from the newest
committed files of every slice written anew, and from the source table for all
others, whose files no run touches. Readers take only committed runs,
so a run that stopped half way is invisible, and the next run (which leaves
out every row already archived by a committed run) moves nothing twice. Rows that
reach the source for a slice already written anew are not seen: load late rows
before the retention run.

``undo_run`` takes a run back in the same way: it writes the slices that regain rows
anew, then one history entry that makes them count and the run's archive rows no
longer. Their files stay on disk, unread, until the storage's own clean-up.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.functions.semantics import DEFAULT_AS_OF, OPEN_LAB_STATUSES, TERMINAL_STATUSES, ts_lit
from carelake.session import ensure_checkpoint_dir, new_run_dir
from carelake.sources.schemas import AGE_COLUMNS, KEYS, SCHEMAS
from carelake.sources.tables import Tables, read_if_written

RETENTION_YEARS = 5
CHAIN_TABLES = ("appointments", "bills", "bill_items", "payments", "medical_records", "lab_orders")
ALL_TABLES = CHAIN_TABLES + ("audit_logs",)
#: Logs that age out row by row; error logs take part in a run that names them.
LOG_TABLES = ("audit_logs", "error_logs")
# Archive writes go children first, so no archived row ever lacks its parent.
WRITE_ORDER = ("bill_items", "payments", "bills", "medical_records", "lab_orders", "appointments", *LOG_TABLES)

#: What each run did: a row for every table it moved rows of, then one for the run itself.
HISTORY_SCHEMA = "batch string, moved_table string, started timestamp_ntz, ended timestamp_ntz, moved long, remaining long, state string, failure string"
TABLE_DONE, COMMITTED, FAILED = "table done", "committed", "failed"
#: State of the row that takes a committed run back; ``batch`` names that run.
UNDONE = "undone"
SLICES_SCHEMA = "batch string, moved_table string, slice long"
#: Ids in one slice of a table without a date, and the slice of rows whose date is null.
SLICE_IDS, UNDATED = 4_000_000, -1


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.UTC).replace(tzinfo=None)


def cutoff_for(as_of: dt.datetime, years: int = RETENTION_YEARS) -> dt.datetime:
    """The as-of instant moved back by whole years (29 Feb falls to 28 Feb)."""
    try:
        return as_of.replace(year=as_of.year - years)
    except ValueError:
        return as_of.replace(year=as_of.year - years, day=28)


# ---------------------------------------------------------------- what moves
def eligible_visits(t: Tables, as_of: dt.datetime = DEFAULT_AS_OF, archived: DataFrame | None = None) -> DataFrame:
    """Visits the policy may archive: older than the cutoff, finished, every
    bill Paid, no open lab order, not archived already."""
    cutoff = cutoff_for(as_of)
    visits = t.unique("appointments").where(
        (F.col("appointment_date") < ts_lit(cutoff)) & F.col("status").isin(*TERMINAL_STATUSES)
    )
    open_bills = t.bills.where(F.col("bill_status") != "Paid").select("appointment_id")
    open_labs = t.lab_orders.where(F.col("status").isin(*OPEN_LAB_STATUSES)).select("appointment_id")
    out = visits.join(open_bills, "appointment_id", "left_anti").join(open_labs, "appointment_id", "left_anti")
    if archived is not None:
        out = out.join(archived.select(F.col("row_id").alias("appointment_id")), "appointment_id", "left_anti")
    return out.select("appointment_id", "appointment_date", "status")


def chain_rows(t: Tables, visits: DataFrame) -> dict[str, DataFrame]:
    """Full rows of every table in the chain of the given visits.

    The visit ids and the ids of their bills are computed once and
    checkpointed: six tables are closed over them, and every table must see
    the same set.
    """
    ensure_checkpoint_dir(t.spark)
    ids = visits.select("appointment_id").checkpoint(eager=True)
    bill_ids = t.unique("bills").join(ids, "appointment_id", "left_semi").select("bill_id").checkpoint(eager=True)
    bills = t.unique("bills").join(bill_ids, "bill_id", "left_semi")
    return {
        "appointments": t.unique("appointments").join(ids, "appointment_id", "left_semi"),
        "bills": bills,
        "bill_items": t.unique("bill_items").join(bill_ids, "bill_id", "left_semi"),
        "payments": t.unique("payments").join(bill_ids, "bill_id", "left_semi"),
        "medical_records": t.unique("medical_records").join(ids, "appointment_id", "left_semi"),
        "lab_orders": t.unique("lab_orders").join(ids, "appointment_id", "left_semi"),
    }


def old_log_rows(t: Tables, name: str, as_of: dt.datetime = DEFAULT_AS_OF, archived: DataFrame | None = None) -> DataFrame:
    """Rows of a log table older than the cutoff (replayed copies once), without those archived before."""
    key = KEYS[name]
    rows = t.read(name).where(F.col(AGE_COLUMNS[name]) < ts_lit(cutoff_for(as_of))).dropDuplicates([key])
    if archived is not None:
        rows = rows.join(archived.select(F.col("row_id").alias(key)), key, "left_anti")
    return rows


def moving_rows(
    t: Tables, as_of: dt.datetime = DEFAULT_AS_OF, archived: dict[str, DataFrame] | None = None, tables: tuple[str, ...] = ALL_TABLES
) -> dict[str, DataFrame]:
    """Every row a run at ``as_of`` moves, for each of ``tables``."""
    archived = archived or {}
    rows = {}
    if set(tables) & set(CHAIN_TABLES):
        rows = chain_rows(t, eligible_visits(t, as_of, archived.get("appointments")))
        for name, df in list(rows.items()):
            done = archived.get(name)
            if done is not None:
                rows[name] = df.join(done.select(F.col("row_id").alias(KEYS[name])), KEYS[name], "left_anti")
    for name in LOG_TABLES:
        if name in tables:
            rows[name] = old_log_rows(t, name, as_of, archived.get(name))
    return rows


def archive_chain(t: Tables, as_of: dt.datetime = DEFAULT_AS_OF, archived: dict[str, DataFrame] | None = None) -> DataFrame:
    """(table_name, row_id) of every row the chain of eligible visits moves."""
    rows = moving_rows(t, as_of, archived)
    parts = [
        rows[name].select(F.lit(name).alias("table_name"), F.col(KEYS[name]).alias("row_id"))
        for name in CHAIN_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def archive_audit_logs(t: Tables, as_of: dt.datetime = DEFAULT_AS_OF, archived: DataFrame | None = None) -> DataFrame:
    """Audit rows the run moves, oldest first."""
    return old_log_rows(t, "audit_logs", as_of, archived).select(
        "audit_id", "performed_by_user_id", "table_name", "action_type", "action_date"
    ).orderBy("action_date", "audit_id")


_ELIGIBLE_CTE = """
e AS (SELECT DISTINCT a.appointment_id, a.appointment_date, a.status FROM appointments a
      WHERE a.appointment_date < TIMESTAMP '2021-07-01' AND a.status IN ('Completed', 'Cancelled', 'No-Show')
        AND NOT EXISTS (SELECT 1 FROM bills b WHERE b.appointment_id = a.appointment_id AND b.bill_status <> 'Paid')
        AND NOT EXISTS (SELECT 1 FROM lab_orders l WHERE l.appointment_id = a.appointment_id
                        AND l.status IN ('Pending', 'In Progress', 'In-Progress'))),
eb AS (SELECT DISTINCT bill_id FROM bills WHERE appointment_id IN (SELECT appointment_id FROM e)),
moved AS (
  SELECT 'appointments' AS table_name, appointment_id AS row_id FROM e
  UNION SELECT 'bills', bill_id FROM eb
  UNION SELECT 'bill_items', bill_item_id FROM bill_items WHERE bill_id IN (SELECT bill_id FROM eb)
  UNION SELECT 'payments', payment_id FROM payments WHERE bill_id IN (SELECT bill_id FROM eb)
  UNION SELECT 'medical_records', record_id FROM medical_records WHERE appointment_id IN (SELECT appointment_id FROM e)
  UNION SELECT 'lab_orders', lab_order_id FROM lab_orders WHERE appointment_id IN (SELECT appointment_id FROM e))
"""

RETENTION_ELIGIBLE_VISITS_SQL = "WITH " + _ELIGIBLE_CTE + "SELECT appointment_id, appointment_date, status FROM e"

RETENTION_ARCHIVE_CHAIN_SQL = "WITH " + _ELIGIBLE_CTE + "SELECT table_name, row_id FROM moved"

RETENTION_ARCHIVE_AUDIT_LOGS_SQL = """
SELECT DISTINCT audit_id, performed_by_user_id, table_name, action_type, action_date
FROM audit_logs WHERE action_date < TIMESTAMP '2021-07-01'
"""

_ALL_ROWS_CTE = """
allrows AS (
  SELECT 'appointments' AS table_name, appointment_id AS row_id, appointment_date AS age FROM appointments
  UNION SELECT 'bills', bill_id, created_date FROM bills
  UNION SELECT 'bill_items', bill_item_id, NULL FROM bill_items
  UNION SELECT 'payments', payment_id, payment_date FROM payments
  UNION SELECT 'medical_records', record_id, created_date FROM medical_records
  UNION SELECT 'lab_orders', lab_order_id, date_requested FROM lab_orders
  UNION SELECT 'audit_logs', audit_id, action_date FROM audit_logs),
moved_all AS (SELECT * FROM moved UNION SELECT 'audit_logs', audit_id FROM audit_logs WHERE action_date < TIMESTAMP '2021-07-01'),
flagged AS (SELECT r.*, (m.row_id IS NOT NULL) AS is_moved FROM allrows r
            LEFT JOIN moved_all m ON m.table_name = r.table_name AND m.row_id = r.row_id)
"""

RETENTION_RUN_POLICY_SQL = "WITH " + _ELIGIBLE_CTE + "," + _ALL_ROWS_CTE + """
SELECT table_name, count(DISTINCT row_id) FILTER (WHERE is_moved) AS archived_rows,
       count(DISTINCT row_id) FILTER (WHERE NOT is_moved) AS active_rows
FROM flagged GROUP BY table_name
"""

RETENTION_STATS_SQL = "WITH " + _ELIGIBLE_CTE + "," + _ALL_ROWS_CTE + """
SELECT table_name, count(DISTINCT row_id) FILTER (WHERE NOT is_moved) AS active_rows,
       count(DISTINCT row_id) FILTER (WHERE is_moved) AS archived_rows,
       CAST(min(age) FILTER (WHERE NOT is_moved) AS TIMESTAMP) AS oldest_active,
       CAST(min(age) FILTER (WHERE is_moved) AS TIMESTAMP) AS oldest_archived
FROM flagged GROUP BY table_name
"""

# Undoing the run up to mid 2021 leaves the archive as the run up to mid 2020 made it.
RETENTION_UNDO_SQL = f"""
SELECT table_name, undone.archived_rows - kept.archived_rows AS restored_rows, kept.active_rows, kept.archived_rows
FROM ({RETENTION_RUN_POLICY_SQL}) undone JOIN ({RETENTION_RUN_POLICY_SQL.replace("2021-07-01", "2020-07-01")}) kept USING (table_name)
"""

ARCHIVE_READ_THROUGH_SQL = "WITH " + _ELIGIBLE_CTE + """
SELECT DISTINCT a.appointment_id, a.patient_id, a.doctor_id, a.appointment_date, a.status,
       a.appointment_id IN (SELECT appointment_id FROM e) AS archived
FROM appointments a
"""


# ---------------------------------------------------------------- slices
def slice_of(name: str) -> Column:
    """The slice a row belongs to: the number of its month since year 0, or of its range of ids."""
    age = AGE_COLUMNS[name]
    number = F.year(age) * 12 + F.month(age) - 1 if age else F.floor(F.col(KEYS[name]) / SLICE_IDS)
    return F.coalesce(number.cast("long"), F.lit(UNDATED).cast("long"))


def in_slices(name: str, slices: list[int], inside: bool = True) -> Column:
    """Whether a row lies in one of the slices, or in none of them.

    The conditions are ranges of the stored column, so files and row groups
    that hold no such row are skipped.
    """
    age = AGE_COLUMNS[name]
    column = F.col(age or KEYS[name])
    bound = (lambda n: ts_lit(dt.datetime(n // 12, n % 12 + 1, 1))) if age else (lambda n: F.lit(n * SLICE_IDS))
    numbers = sorted(set(slices) - {UNDATED})
    starts = [n for n in numbers if n - 1 not in slices or n - 1 == UNDATED]
    stops = [n + 1 for n in numbers if n + 1 not in slices]
    found = F.lit(False)
    for start, stop in zip(starts, stops, strict=True):
        found = found | ((column >= bound(start)) & (column < bound(stop)))
    undated = UNDATED in slices
    if not inside:
        found, undated = ~found, not undated
    # A null date makes the ranges null: such a row counts only if named here.
    return (column.isNotNull() & found) | column.isNull() if undated else column.isNotNull() & found


# ---------------------------------------------------------------- storage
@dataclass
class RetentionStore:
    """Folders of one retention root (see the module notes)."""

    root: str

    def archive_path(self, table: str) -> str:
        return os.path.join(self.root, "archive", table)

    def active_path(self, table: str, run_id: str) -> str:
        return os.path.join(self.root, "active", table, f"run_id={run_id}")

    @property
    def history_path(self) -> str:
        return os.path.join(self.root, "history")

    def history(self, spark: SparkSession) -> DataFrame:
        rows = read_if_written(spark, self.history_path, T.StructType.fromDDL(HISTORY_SCHEMA))
        return spark.createDataFrame([], HISTORY_SCHEMA) if rows is None else rows

    def record(self, spark: SparkSession, rows: list[tuple]) -> None:
        """Add rows to the history in one file, so that they appear together."""
        spark.createDataFrame(rows, HISTORY_SCHEMA).coalesce(1).write.mode("append").parquet(self.history_path)

    def record_slices(self, spark: SparkSession, rows: list[tuple]) -> None:
        """Note which slices a run wrote anew; they count once the run is committed."""
        if rows:
            spark.createDataFrame(rows, SLICES_SCHEMA).coalesce(1).write.mode("append").parquet(os.path.join(self.root, "slices"))

    @contextmanager
    def failures_recorded(self, spark: SparkSession, run_id: str) -> Iterator[None]:
        """Leave a row with the reason in the history if the run fails, and raise the error."""
        started = utc_now()
        try:
            yield
        except Exception as error:
            self.record(spark, [(run_id, None, started, utc_now(), None, None, FAILED, str(error))])
            raise

    def committed_runs(self, spark: SparkSession) -> list[str]:
        """Ids of committed runs not undone since, in commit order (a handful of rows: one per run)."""
        history = self.history(spark)
        runs = history.where(F.col("state") == COMMITTED).join(history.where(F.col("state") == UNDONE).select("batch"), "batch", "left_anti")
        return [r.batch for r in runs.orderBy("ended", "batch").select("batch").collect()]

    def archived(self, spark: SparkSession, table: str, runs: list[str] | None = None) -> DataFrame | None:
        """Archived rows of committed runs, or None when nothing is archived."""
        runs = self.committed_runs(spark) if runs is None else runs
        rows = read_if_written(spark, self.archive_path(table)) if runs else None
        return None if rows is None else rows.where(F.col("archive_batch_id").isin(*runs))

    def archived_ids(self, spark: SparkSession, runs: list[str] | None = None) -> dict[str, DataFrame]:
        runs = self.committed_runs(spark) if runs is None else runs
        out = {}
        for name in (*CHAIN_TABLES, *LOG_TABLES):
            df = self.archived(spark, name, runs)
            if df is not None:
                out[name] = df.select(F.col(KEYS[name]).alias("row_id"))
        return out

    def written_slices(self, spark: SparkSession) -> dict[str, dict[str, list[int]]]:
        """table -> run -> the slices whose newest committed files are this run's."""
        slices = read_if_written(spark, os.path.join(self.root, "slices"), T.StructType.fromDDL(SLICES_SCHEMA))
        found: dict[str, dict[str, list[int]]] = {}
        if slices is not None:
            committed = self.history(spark).where(F.col("state") == COMMITTED).select("batch", F.col("ended").alias("at"))
            newest = slices.join(committed, "batch").groupBy("moved_table", "slice").agg(F.max(F.struct("at", "batch")).alias("last"))
            for r in newest.collect():  # one row per month and table
                found.setdefault(r.moved_table, {}).setdefault(r["last"].batch, []).append(r.slice)
        return found

    def active_tables(self, t: Tables) -> Tables:
        """The active state: the newest files of every slice written anew, and the source table for the others."""
        frames = {}
        for name, runs in self.written_slices(t.spark).items():
            fields = SCHEMAS[name]
            frame = t.unique(name, where=in_slices(name, [n for own in runs.values() for n in own], inside=False))
            layout = T.StructType([*fields.fields, T.StructField("run_id", T.StringType()), T.StructField("slice", T.LongType())])
            anew = read_if_written(t.spark, os.path.join(self.root, "active", name), layout)
            if anew is not None:
                newest = F.lit(False)
                for run, own in runs.items():
                    newest = newest | ((F.col("run_id") == run) & F.col("slice").isin(*own))
                frame = frame.unionByName(anew.where(newest).select(*fields.fieldNames()))
            frames[name] = frame
        return t.with_frames(**frames) if frames else t


# ---------------------------------------------------------------- one run
def run_policy(
    t: Tables,
    store: RetentionStore,
    as_of: dt.datetime = DEFAULT_AS_OF,
    dry_run: bool = False,
    run_id: str | None = None,
    tables: tuple[str, ...] = ALL_TABLES,
) -> DataFrame:
    """Archive everything the policy moves and write the slices that lose rows anew.

    Returns one row per table: archived_rows (moved now) and active_rows
    (left), both over distinct keys. A dry run computes the same counts and
    writes nothing. ``tables`` limits the run, e.g. to the visit chain.
    """
    spark = t.spark
    run_id = run_id or uuid.uuid4().hex
    source = store.active_tables(t)
    if dry_run:
        moving = moving_rows(source, as_of, store.archived_ids(spark), tables)
        counts = []
        for name in tables:
            key = KEYS[name]
            moved = moving[name].select(key).distinct().count()
            counts.append((name, moved, source.unique(name).select(key).distinct().count() - moved))
    else:
        with store.failures_recorded(spark, run_id):
            moving = moving_rows(source, as_of, store.archived_ids(spark), tables)
            counts = _move(source, store, {name: moving[name] for name in WRITE_ORDER if name in tables}, run_id)

    return spark.createDataFrame(
        counts,
        T.StructType(
            [
                T.StructField("table_name", T.StringType()),
                T.StructField("archived_rows", T.LongType()),
                T.StructField("active_rows", T.LongType()),
            ]
        ),
    )


def _move(source: Tables, store: RetentionStore, moving: dict[str, DataFrame], run_id: str) -> list[tuple[str, int, int]]:
    """Write the archive rows, then the slices that lose them, then the history that makes both count."""
    spark = source.spark
    started = utc_now()
    began = {}
    for name, rows in moving.items():
        began[name] = utc_now()
        stamped = rows.withColumn("archived_date", ts_lit(started)).withColumn("archive_batch_id", F.lit(run_id))
        stamped.write.mode("append").partitionBy("archive_batch_id").parquet(store.archive_path(name))
    counts, history, slices = [], [], []
    for name in moving:
        key = KEYS[name]
        before = source.unique(name).count()
        # Archived rows come from de-duplicated tables: one row per key. A run that moved none may have left no folder.
        written = store.archived(spark, name, [run_id])
        lost = {} if written is None else {r.slice: r["count"] for r in written.groupBy(slice_of(name).alias("slice")).count().collect()}
        if lost:
            left = source.unique(name, where=in_slices(name, list(lost))).join(written.select(key), key, "left_anti")
            _write_slices(left, name, store.active_path(name, run_id))
            slices += [(run_id, name, number) for number in lost]
        moved = sum(lost.values())
        counts.append((name, moved, before - moved))
        history.append((run_id, name, began[name], utc_now(), moved, before - moved, TABLE_DONE, None))
    store.record_slices(spark, slices)
    store.record(spark, [*history, (run_id, None, started, utc_now(), None, None, COMMITTED, None)])
    return counts


def _write_slices(rows: DataFrame, name: str, path: str) -> None:
    """Write the active rows of some slices in even files: small months share a task, large ones are split."""
    rows.withColumn("slice", slice_of(name)).hint("rebalance", "slice").write.partitionBy("slice").parquet(path)


def undo_run(t: Tables, store: RetentionStore, run_id: str, tables: tuple[str, ...] = ALL_TABLES) -> DataFrame:
    """Bring every row that a run archived back into the active tables.

    Only the slices that regain rows are written anew, from their present state, so runs
    made since keep their effect. Nothing counts before the last step, one history
    entry: an undo that stopped earlier is invisible and can be run again, and undoing a
    run twice changes nothing. A run must be undone whole, so all tables it moved rows of
    take part; ``tables`` are those reported, each with restored_rows, active_rows and
    archived_rows over distinct keys.
    """
    spark = t.spark
    if not store.history(spark).where((F.col("state") == COMMITTED) & (F.col("batch") == run_id)).head(1):
        raise ValueError(f"no committed retention run {run_id!r}")
    restored: dict[str, int] = {}
    if run_id in store.committed_runs(spark):
        undo_id = uuid.uuid4().hex
        with store.failures_recorded(spark, undo_id):
            restored = _restore(store.active_tables(t), store, run_id, undo_id)
    active = store.active_tables(t)
    kept = store.archived_ids(spark)
    counts = []
    for name in tables:
        archived = kept[name].distinct().count() if name in kept else 0
        counts.append((name, restored.get(name, 0), active.unique(name).select(KEYS[name]).distinct().count(), archived))
    return spark.createDataFrame(counts, "table_name string, restored_rows long, active_rows long, archived_rows long")


def _restore(active: Tables, store: RetentionStore, run_id: str, undo_id: str) -> dict[str, int]:
    """Write the slices that regain rows, then the history that makes them count; returns the rows per table."""
    spark = active.spark
    started = utc_now()
    restored, history, slices = {}, [], []
    for name in (*CHAIN_TABLES, *LOG_TABLES):
        began = utc_now()
        moved = store.archived(spark, name, [run_id])
        gained = {} if moved is None else {r.slice: r["count"] for r in moved.groupBy(slice_of(name).alias("slice")).count().collect()}
        if not gained:
            continue
        present = active.unique(name, where=in_slices(name, list(gained)))
        _write_slices(present.unionByName(moved.select(*SCHEMAS[name].fieldNames())), name, store.active_path(name, undo_id))
        slices += [(undo_id, name, number) for number in gained]
        restored[name] = sum(gained.values())
        history.append((undo_id, name, began, utc_now(), -restored[name], None, TABLE_DONE, None))
    store.record_slices(spark, slices)
    ended = utc_now()
    store.record(spark, [*history, (undo_id, None, started, ended, None, None, COMMITTED, None), (run_id, None, started, ended, None, None, UNDONE, None)])
    return restored


def archive_log_run(t: Tables, store: RetentionStore, name: str, as_of: dt.datetime = DEFAULT_AS_OF, run_id: str | None = None) -> DataFrame:
    """Move the old rows of one log table in a run of their own and return them, oldest first."""
    run_id = run_id or uuid.uuid4().hex
    run_policy(t, store, as_of, run_id=run_id, tables=(name,))
    moved = store.archived(t.spark, name, [run_id])
    if moved is None:
        moved = t.read(name).limit(0)
    return moved.select(*SCHEMAS[name].fieldNames()).orderBy(AGE_COLUMNS[name], KEYS[name])


# ---------------------------------------------------------------- after a run
def retention_stats(t: Tables, store: RetentionStore, tables: tuple[str, ...] = ALL_TABLES) -> DataFrame:
    """Per table: active and archived row counts (distinct keys) and the
    oldest date left in each. Error logs are counted if ``tables`` names them."""
    spark = t.spark
    active = store.active_tables(t)
    parts = []
    for name in tables:
        key, age = KEYS[name], AGE_COLUMNS[name]

        def oldest(alias: str):
            return (F.min(age) if age else F.lit(None).cast("timestamp_ntz")).alias(alias)

        a = active.read(name).agg(F.countDistinct(key).alias("active_rows"), oldest("oldest_active"))
        arch = store.archived(spark, name)
        if arch is None:
            arch = spark.createDataFrame([], SCHEMAS[name])
        b = arch.agg(F.countDistinct(key).alias("archived_rows"), oldest("oldest_archived"))
        name_col = F.lit(name).alias("table_name")
        parts.append(
            a.select(name_col, "*")
            .join(b.select(name_col, "*"), "table_name")
            .select("table_name", "active_rows", "archived_rows", "oldest_active", "oldest_archived")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_report(spark: SparkSession, store: RetentionStore, last: int | None = None) -> DataFrame:
    """What the runs did, newest first; all of it, or the ``last`` rows."""
    rows = store.history(spark).orderBy(F.col("ended").desc(), "batch", "moved_table")
    return rows if last is None else rows.limit(last)


def read_through(t: Tables, store: RetentionStore) -> DataFrame:
    """Appointments across active and archived storage, each visit once,
    flagged when it lives in the archive."""
    cols = ["appointment_id", "patient_id", "doctor_id", "appointment_date", "status"]
    active = store.active_tables(t).read("appointments").select(*cols, F.lit(False).alias("archived"))
    arch = store.archived(t.spark, "appointments")
    if arch is None:
        return active
    return active.unionByName(arch.select(*cols, F.lit(True).alias("archived")))


# ---------------------------------------------------------------- jobs over a data folder
def retention_eligible_visits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every visit the five-year policy may archive, oldest first."""
    return eligible_visits(Tables(spark, data_dir)).orderBy("appointment_date", "appointment_id")


def archived_in_run(spark: SparkSession, store: RetentionStore, run_id: str, tables=CHAIN_TABLES) -> DataFrame:
    """(table_name, row_id) of every row a run archived."""
    out = spark.createDataFrame([], "table_name string, row_id long")
    for name in tables:
        moved = store.archived(spark, name, [run_id])
        if moved is not None:  # no run has moved a row of this table yet
            out = out.unionByName(moved.select(F.lit(name).alias("table_name"), F.col(KEYS[name]).alias("row_id")))
    return out


def retention_archive_chain_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the chain of every eligible visit and list the rows moved."""
    store = RetentionStore(new_run_dir(spark, "chain_retention"))
    run_id = uuid.uuid4().hex
    run_policy(Tables(spark, data_dir), store, run_id=run_id, tables=CHAIN_TABLES).collect()
    return archived_in_run(spark, store, run_id)


def retention_archive_audit_logs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the old audit rows and return the rows moved, oldest first."""
    store = RetentionStore(new_run_dir(spark, "audit_retention"))
    moved = archive_log_run(Tables(spark, data_dir), store, "audit_logs")
    return moved.select("audit_id", "performed_by_user_id", "table_name", "action_type", "action_date")


def retention_archive_error_logs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the old rows of the error log and return the rows moved, oldest first."""
    store = RetentionStore(new_run_dir(spark, "error_log_retention"))
    return archive_log_run(Tables(spark, data_dir), store, "error_logs")


def retention_run_policy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    store = RetentionStore(new_run_dir(spark, "retention"))
    return run_policy(Tables(spark, data_dir), store)


def retention_dry_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts a retention run would move and leave, writing nothing."""
    store = RetentionStore(new_run_dir(spark, "retention_dry_run"))
    return run_policy(Tables(spark, data_dir), store, dry_run=True)


def retention_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    store = RetentionStore(new_run_dir(spark, "retention"))
    run_policy(t, store)
    return retention_stats(t, store)


def archive_read_through_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    store = RetentionStore(new_run_dir(spark, "retention"))
    run_policy(t, store)
    return read_through(t, store)


def retention_undo_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive up to mid 2020, then up to mid 2021, and undo the second run."""
    t = Tables(spark, data_dir)
    store = RetentionStore(new_run_dir(spark, "retention_undo"))
    mistaken = uuid.uuid4().hex
    run_policy(t, store, dt.datetime(2025, 7, 1))
    run_policy(t, store, dt.datetime(2026, 7, 1), run_id=mistaken)
    return undo_run(t, store, mistaken)
