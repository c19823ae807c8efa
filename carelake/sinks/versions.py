"""Tables that change without being written anew.

A change of a few rows in a large table is stored as those rows alone. Below a
root folder lie

* ``changes/<table>/run=<run>/`` - whole rows that a run added or changed;
* ``removed/<table>/run=<run>/`` - keys of rows that it removed;
* ``whole/<table>/run=<run>/`` - the table as merged by a compaction;
* ``versions/`` - one row for every table of a finished run, all in one file.

A read merges the newest row of every changed key with the rows whose key never
changed, which come from the last compaction or else from the source table.
Runs count only once their version is written, so all tables of a run change
together and a stopped run changes nothing. Runs on one root follow each other;
they do not run at the same time.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.sources.schemas import KEYS, SCHEMAS
from carelake.sources.tables import Tables, read_if_written

VERSIONS_SCHEMA = "version long, run string, changed_table string, whole boolean"


@dataclass
class VersionedTables:
    """The changes of all tables below one root folder (see the module notes)."""

    root: str

    def path(self, kind: str, table: str, run: str = "") -> str:
        return os.path.join(self.root, kind, table, f"run={run}" if run else "")

    def versions(self, spark: SparkSession) -> DataFrame:
        rows = read_if_written(spark, os.path.join(self.root, "versions"), T.StructType.fromDDL(VERSIONS_SCHEMA))
        return spark.createDataFrame([], VERSIONS_SCHEMA) if rows is None else rows

    def _finish(self, spark: SparkSession, run: str, tables: list[str], whole: bool) -> None:
        last = self.versions(spark).agg(F.max("version")).first()[0] or 0
        spark.createDataFrame([(last + 1, run, name, whole) for name in tables], VERSIONS_SCHEMA).coalesce(1).write.mode("append").parquet(os.path.join(self.root, "versions"))

    def change(self, spark: SparkSession, rows: dict[str, DataFrame], removed: dict[str, DataFrame] | None = None) -> dict[str, str]:
        """Store added and changed rows, and the keys of removed ones, as the next version of their tables.

        Every key occurs once in ``rows``. Returns the folder written for each table of ``rows``.
        """
        run = uuid.uuid4().hex
        for name, changed in rows.items():
            changed.select(SCHEMAS[name].fieldNames()).write.parquet(self.path("changes", name, run))
        for name, gone in (removed or {}).items():
            gone.select(KEYS[name]).write.parquet(self.path("removed", name, run))
        self._finish(spark, run, sorted({*rows, *(removed or {})}), False)
        return {name: self.path("changes", name, run) for name in rows}

    def read(self, t: Tables, name: str, version: int | None = None) -> DataFrame:
        """The table as of its newest version, or of an earlier one."""
        spark, key, schema = t.spark, KEYS[name], SCHEMAS[name]
        log = self.versions(spark).where(F.col("changed_table") == name)
        log = log if version is None else log.where(F.col("version") <= version)
        runs = log.orderBy("version").collect()  # one row per run
        wholes = [r for r in runs if r.whole]
        base = spark.read.schema(schema).parquet(self.path("whole", name, wholes[-1].run)) if wholes else t.unique(name)
        since = {r.run: r.version for r in runs if not r.whole and (not wholes or r.version > wholes[-1].version)}
        if not since:
            return base

        def changes(kind: str, fields: list[T.StructField]) -> DataFrame | None:
            rows = read_if_written(spark, self.path(kind, name), T.StructType([*fields, T.StructField("run", T.StringType())]))
            return None if rows is None else rows.where(F.col("run").isin(*since))

        changed, gone = changes("changes", schema.fields), changes("removed", [schema[key]])
        rows = changed.withColumn("kept", F.lit(True)) if gone is None else gone.withColumn("kept", F.lit(False))
        if changed is not None and gone is not None:
            rows = changed.withColumn("kept", F.lit(True)).unionByName(rows, allowMissingColumns=True)
        order = spark.createDataFrame(list(since.items()), "run string, version long")
        latest = rows.join(F.broadcast(order), "run").groupBy(key).agg(F.max_by(F.struct(*(c for c in rows.columns if c not in (key, "run"))), "version").alias("new"))
        kept = latest.where("new.kept").select(key, "new.*") if changed is not None else None
        merged = base.join(latest.select(key), key, "left_anti").select(schema.fieldNames())
        return merged if kept is None else merged.unionByName(kept.select(schema.fieldNames()))

    def tables(self, t: Tables) -> Tables:
        """All tables with their changes."""
        names = [r.changed_table for r in self.versions(t.spark).select("changed_table").distinct().collect()]
        return t.with_frames(**{name: self.read(t, name) for name in names})

    def compact(self, t: Tables, name: str) -> None:
        """Write the merged table, from which later reads start; readers of earlier versions are not disturbed."""
        run = uuid.uuid4().hex
        self.read(t, name).write.parquet(self.path("whole", name, run))
        self._finish(t.spark, run, [name], True)
