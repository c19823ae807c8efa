"""Report export: rows plus a metadata block, as JSON.

A report's rows are written by the executors as JSON lines under
``<folder>/data``; the metadata block (report name, parameters, generation
time, row count, location of the rows) is written beside them as
``<folder>/metadata``. No row passes through the driver or a single task.
"""

from __future__ import annotations

import datetime as dt
import json
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from carelake.plans import billing, scheduling, security
from carelake.session import new_run_dir
from carelake.sources.tables import Tables

# Reports that can be exported by name.
REPORTS: dict[str, Callable[..., DataFrame]] = {
    "unpaid_bills": billing.unpaid_bills,
    "payment_methods": billing.payment_methods,
    "upcoming_appointments": scheduling.upcoming_appointments,
    "audit_detail": security.audit_detail,
    "inactive_accounts": security.inactive_accounts,
}

METADATA_SCHEMA = T.StructType(
    [
        T.StructField("report_name", T.StringType()),
        T.StructField("parameters", T.StringType()),
        T.StructField("generated_at", T.TimestampNTZType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("rows_path", T.StringType()),
    ]
)


def _param_text(params: dict) -> str:
    return json.dumps({k: (v.isoformat() if hasattr(v, "isoformat") else v) for k, v in sorted(params.items())})


def export_report(t: Tables, name: str, folder: str, **params) -> DataFrame:
    """Run report ``name`` with ``params``, write rows and metadata below
    ``folder``, and return the metadata row."""
    spark = t.spark
    rows = REPORTS[name](t, **params)
    data_path = os.path.join(folder, "data")
    rows.write.mode("errorifexists").option("ignoreNullFields", "false").json(data_path)
    # Counted from the written files, so the count describes what was exported.
    count = spark.read.text(data_path).count()
    meta = spark.createDataFrame(
        [(name, _param_text(params), dt.datetime.now().replace(microsecond=0), count, data_path)], METADATA_SCHEMA
    )
    meta.coalesce(1).write.mode("errorifexists").option("ignoreNullFields", "false").json(os.path.join(folder, "metadata"))
    return meta


def read_export(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The metadata row and the rows of an export."""
    return (
        spark.read.schema(METADATA_SCHEMA).json(os.path.join(folder, "metadata")),
        spark.read.json(os.path.join(folder, "data")),
    )


def report_export_envelope_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every named report with its default parameters; one metadata row each."""
    t = Tables(spark, data_dir)
    root = new_run_dir(spark, "report_export")
    metas = [export_report(t, name, os.path.join(root, name)) for name in REPORTS]
    out = metas[0]
    for m in metas[1:]:
        out = out.unionByName(m)
    return out.select("report_name", "parameters", "generated_at", "row_count", "rows_path")
