"""What held when: overlapping courses of a medicine, and the values of audited records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.sources.tables import Tables

#: Audit rows that one task sorts, about.
ROWS_PER_TASK = 500_000


def _plain(c):
    """Lower case without outer white space."""
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def overlapping_medication(t: Tables) -> DataFrame:
    """Runs of days on which a patient had the same medicine from several prescriptions.

    Courses are folded to one row per day on which their number changes, so the
    windows see at most one row a day for a patient and medicine.
    """
    visits = t.appointments.where("patient_id is not null").select("appointment_id", "patient_id")
    items = (
        t.medical_records.select("appointment_id", F.explode("prescriptions").alias("rx"))
        .select("appointment_id", "rx.prescription_id", F.col("rx.prescription_date").alias("start"), F.explode("rx.items").alias("item"))
        .where("start is not null and item.medication_name is not null")
        .join(visits, "appointment_id")
        .select("patient_id", "prescription_id", "start", _plain(F.col("item.medication_name")).alias("medication_name"), _plain(F.col("item.duration")).alias("duration"))
    )
    days = F.greatest(F.coalesce(F.regexp_extract("duration", r"^(\d+) days$", 1).try_cast("int"), F.lit(1)), F.lit(1))
    courses = items.groupBy("patient_id", "medication_name", "prescription_id", "start").agg(
        F.max(F.coalesce(F.col("duration") == "ongoing", F.lit(False))).alias("ongoing"), F.max(days).alias("days")
    )
    after = F.when(~F.col("ongoing"), F.date_add("start", F.col("days")))
    steps = courses.select("patient_id", "medication_name", F.explode(F.array(F.struct(F.col("start").alias("day"), F.lit(1).alias("n")), F.struct(after.alias("day"), F.lit(-1).alias("n")))).alias("s"))
    steps = steps.where("s.day is not null").groupBy("patient_id", "medication_name", F.col("s.day").alias("day")).agg(F.sum("s.n").alias("n"))
    course = Window.partitionBy("patient_id", "medication_name").orderBy("day")
    levels = steps.withColumn("at_once", F.sum("n").over(course)).withColumn("next_day", F.lead("day").over(course))
    begins = (F.col("at_once") >= 2) & (F.coalesce(F.lag("at_once").over(course), F.lit(0)) < 2)
    levels = levels.withColumn("begins", begins.cast("int")).withColumn("run", F.sum("begins").over(course)).where("at_once >= 2")
    return levels.groupBy("patient_id", "medication_name", "run").agg(
        F.min("day").alias("overlap_start"),
        F.when(F.count("next_day") == F.count(F.lit(1)), F.date_sub(F.max("next_day"), 1)).alias("overlap_end"),
        F.max("at_once").alias("most_at_once"),
    ).drop("run")


def _pairs(text):
    """The 'Field=value' pairs of an audit text; a value may hold the separator itself."""
    parts = F.filter(F.split(text, r"; (?=[A-Za-z]+=)"), lambda p: p.rlike(r"^[A-Za-z]+="))
    return F.transform(parts, lambda p: F.struct(F.substring_index(p, "=", 1).alias("field"), F.regexp_replace(p, r"^[A-Za-z]+=", "").alias("value")))


def record_history(t: Tables) -> DataFrame:
    """The value of each field of each audited record over time, and who set it.

    The first pair of an audit text identifies the record. A delete ends all
    values of its record; what is set later starts a new life of it.
    """
    deletes = F.coalesce(F.col("action_type") == "DELETE", F.lit(False))
    rows = t.audit_logs.select(
        "audit_id", F.col("performed_by_user_id").alias("user_id"), "table_name", F.col("action_date").alias("valid_from"),
        deletes.alias("deletes"), _pairs(F.when(deletes, F.col("old_value")).otherwise(F.col("new_value"))).alias("pairs"),
    )
    rows = rows.where(F.size("pairs") > 0).withColumn("record_key", F.col("pairs")[0]["value"])
    # A longer trail is cut into more parts, so that what one task sorts does not grow with it.
    parts = t.audit_logs.count() // ROWS_PER_TASK
    if parts > int(t.spark.conf.get("spark.sql.shuffle.partitions")):
        rows = rows.repartition(parts, "table_name", "record_key")

    record = Window.partitionBy("table_name", "record_key").orderBy("valid_from", "audit_id")
    # Resent copies are identical, so they stand side by side in their record.
    rows = rows.withColumn("copy", F.coalesce(F.lag("audit_id").over(record) == F.col("audit_id"), F.lit(False))).where(~F.col("copy"))
    # A delete is the end of the life before it. It is kept as a row without a field, which sorts first.
    ends = F.col("deletes").cast("int")
    rows = rows.withColumn("life", F.sum(ends).over(record) - ends)
    final = F.expr("filter(slice(pairs, 2, size(pairs)), (f, i) -> not exists(slice(pairs, i + 3, size(pairs)), g -> g.field = f.field))")
    nothing = F.array(F.struct(F.lit(None).cast("string").alias("field"), F.lit(None).cast("string").alias("value")))
    values = rows.withColumn("f", F.explode(F.when(F.col("deletes"), nothing).otherwise(final)))
    values = values.select("audit_id", "f.field", "table_name", "record_key", "f.value", "user_id", "valid_from", "life", F.when(F.col("deletes"), F.col("valid_from")).alias("deleted"))
    # Both windows need the same order, so the rows are sorted once for them.
    life = Window.partitionBy("table_name", "record_key", "life").orderBy("field", "valid_from", "audit_id")
    field = Window.partitionBy("table_name", "record_key", "life", "field").orderBy("valid_from", "audit_id")
    values = values.withColumn("end", F.first("deleted").over(life)).where("field is not null")
    changes = values.withColumn("before", F.lag("value").over(field)).where("before is null or before <> value")
    return changes.withColumn("valid_to", F.coalesce(F.lead("valid_from").over(field), "end")).select(
        "audit_id", "field", "table_name", "record_key", "value", "user_id", "valid_from", "valid_to"
    )


# ---------------------------------------------------------------- jobs over a data folder
def overlapping_medication_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return overlapping_medication(Tables(spark, data_dir))


def record_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return record_history(Tables(spark, data_dir))
