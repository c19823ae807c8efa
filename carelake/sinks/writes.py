"""Writing the results of change handlers: snapshots, appends, audit rows.

Plain Parquet has no UPDATE or DELETE, so a changed table is written as a
new snapshot folder beside the old one; appends go to their own folders.
Nothing here deletes or overwrites a path it did not create in this run.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.semantics import now_lit
from carelake.sources.schemas import SCHEMAS


@dataclass
class ChangeOutputs:
    """Output folders of one handler run below ``root``."""

    root: str

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def write(self, df: DataFrame, name: str) -> str:
        target = self.path(name)
        df.write.mode("errorifexists").parquet(target)
        return target


def kv_text(pairs: list[tuple[str, Column]]) -> Column:
    """'Key=value; Key=value' text, as the audit trail stores old and new values."""
    return F.concat_ws("; ", *[F.concat(F.lit(f"{k}="), v.cast("string")) for k, v in pairs])


def audit_frame(
    df: DataFrame,
    audit_id: Column,
    actor: Column,
    table_name: str,
    action_type: str | Column,
    old_value: Column | None,
    new_value: Column | None,
    at: Column,
) -> DataFrame:
    """Rows in the audit trail's own schema."""
    cols = [
        audit_id.cast("bigint").alias("audit_id"),
        actor.cast("bigint").alias("performed_by_user_id"),
        F.lit(table_name).alias("table_name"),
        (F.lit(action_type) if isinstance(action_type, str) else action_type).alias("action_type"),
        at.cast("timestamp_ntz").alias("action_date"),
        (old_value if old_value is not None else F.lit(None)).cast("string").alias("old_value"),
        (new_value if new_value is not None else F.lit(None)).cast("string").alias("new_value"),
    ]
    out = df.select(*cols)
    assert [f.name for f in out.schema.fields] == SCHEMAS["audit_logs"].fieldNames()
    return out


def next_ids(existing: DataFrame, key: str) -> Column:
    """The largest id in use, as a scalar subquery (0 when the table is empty)."""
    return F.coalesce(existing.select(F.max(key)).scalar(), F.lit(0)).cast("bigint")


#: Everything that adds audit rows.
AUDIT_SOURCES = (
    "accounts", "bill checks", "clinical records", "corrected bills", "corrected payments", "merged patients",
    "paid bills", "payments", "policies", "record edits", "visits",
)


def audit_ids(stored: DataFrame, source: str, number: Column) -> Column:
    """Ids of new audit rows, from a number that is unique within ``source``.

    Sources that start from the same stored audit trail never give out the same id.
    """
    return next_ids(stored, "audit_id") + 1 + number * len(AUDIT_SOURCES) + AUDIT_SOURCES.index(source)


def run_instant() -> Column:
    return now_lit()
