"""The change-request inbox: de-duplication and typed payloads per kind.

Each request carries a JSON object whose keys depend on its kind. A payload
counts as valid JSON only when it parses as a JSON object; truncated text
does not. Times inside payloads are text and are parsed here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.sources.tables import Tables

_SERVICE = T.StructType([T.StructField("service_id", T.LongType()), T.StructField("quantity", T.IntegerType())])
_MEDICATION = T.StructType(
    [
        T.StructField("medication_name", T.StringType()),
        T.StructField("dosage", T.StringType()),
        T.StructField("frequency", T.StringType()),
        T.StructField("duration", T.StringType()),
    ]
)


def _fields(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


PAYLOADS: dict[str, T.StructType] = {
    "payment": _fields(
        ("bill_id", T.LongType()),
        ("amount", T.DoubleType()),
        ("method", T.StringType()),
        ("paid_at", T.StringType()),
        ("reference", T.StringType()),
    ),
    "status_change": _fields(
        ("appointment_id", T.LongType()),
        ("new_status", T.StringType()),
        ("new_date", T.StringType()),
        ("reason", T.StringType()),
    ),
    "booking": _fields(
        ("patient_id", T.LongType()),
        ("doctor_id", T.LongType()),
        ("appointment_date", T.StringType()),
        ("reason", T.StringType()),
        ("services", T.ArrayType(_SERVICE)),
    ),
    "clinical_record": _fields(
        ("appointment_id", T.LongType()),
        ("diagnosis", T.StringType()),
        ("notes", T.StringType()),
        ("treatment_plan", T.StringType()),
        ("medications", T.ArrayType(_MEDICATION)),
    ),
    "policy": _fields(
        ("patient_id", T.LongType()),
        ("provider_id", T.LongType()),
        ("policy_number", T.StringType()),
        ("coverage_percent", T.DoubleType()),
        ("expiry_date", T.StringType()),
        ("is_primary", T.BooleanType()),
    ),
}


def valid_json(payload: Column) -> Column:
    """True when the text parses as a JSON object (null or truncated: false)."""
    return F.coalesce(F.json_object_keys(payload).isNotNull(), F.lit(False))


def has_key(payload: Column, key: str) -> Column:
    """True when the JSON object holds ``key`` (even with a null value)."""
    return F.coalesce(F.array_contains(F.json_object_keys(payload), key), F.lit(False))


def text_time(value: Column) -> Column:
    """A payload time ('yyyy-MM-dd HH:mm:ss' or ISO) as timestamp without zone."""
    return value.try_cast("timestamp_ntz")


def inbox(t: Tables) -> DataFrame:
    """Requests with resent copies removed, and a valid-JSON flag."""
    return t.unique("change_requests").withColumn("valid_json", valid_json(F.col("payload")))


def requests_of(t: Tables, kind: str) -> DataFrame:
    """Distinct requests of one kind with a valid JSON payload, parsed into ``p``."""
    df = inbox(t).where((F.col("kind") == kind) & F.col("valid_json"))
    return df.withColumn("p", F.from_json("payload", PAYLOADS[kind]))
