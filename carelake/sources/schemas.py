"""Declared schemas of the twelve clinic tables.

Every read goes through these: nothing is inferred. Ids are 64-bit, money is
decimal(10,2) (coverage decimal(5,2)), times carry no zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
BOOL = T.BooleanType()
DATE = T.DateType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(10, 2)
PERCENT = T.DecimalType(5, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ADDRESS = _struct(
    ("street", STR), ("city", STR), ("state", STR), ("postal_code", STR), ("country", STR)
)
EMERGENCY_CONTACT = _struct(
    ("full_name", STR), ("relationship", STR), ("phone", STR), ("email", STR)
)
POLICY = _struct(
    ("policy_id", LONG),
    ("provider_id", LONG),
    ("provider_name", STR),
    ("policy_number", STR),
    ("coverage_percent", PERCENT),
    ("expiry_date", DATE),
    ("is_primary", BOOL),
)
MEDICATION = _struct(
    ("medication_name", STR), ("dosage", STR), ("frequency", STR), ("duration", STR)
)
PRESCRIPTION = _struct(
    ("prescription_id", LONG),
    ("doctor_id", LONG),
    ("prescription_date", DATE),
    ("items", T.ArrayType(MEDICATION, True)),
)

SCHEMAS: dict[str, T.StructType] = {
    "doctors": _struct(
        ("doctor_id", LONG),
        ("department_id", LONG),
        ("department_name", STR),
        ("department_location", STR),
        ("first_name", STR),
        ("last_name", STR),
        ("phone", STR),
        ("email", STR),
        ("specialization", STR),
        ("license_number", STR),
    ),
    "price_list": _struct(
        ("item_code", LONG), ("kind", STR), ("name", STR), ("standard_price", MONEY)
    ),
    "patients": _struct(
        ("patient_id", LONG),
        ("first_name", STR),
        ("last_name", STR),
        ("dob", DATE),
        ("gender", STR),
        ("phone", STR),
        ("email", STR),
        ("address", ADDRESS),
        ("emergency_contact", EMERGENCY_CONTACT),
        ("coverage", T.ArrayType(POLICY, True)),
        ("date_created", TS),
    ),
    "staff_users": _struct(
        ("user_id", LONG),
        ("username", STR),
        ("role_id", LONG),
        ("role_name", STR),
        ("is_active", BOOL),
        ("last_login", TS),
    ),
    "appointments": _struct(
        ("appointment_id", LONG),
        ("patient_id", LONG),
        ("doctor_id", LONG),
        ("created_by_user_id", LONG),
        ("appointment_date", TS),
        ("status", STR),
        ("reason", STR),
    ),
    "bills": _struct(
        ("bill_id", LONG),
        ("patient_id", LONG),
        ("appointment_id", LONG),
        ("total_amount", MONEY),
        ("paid_amount", MONEY),
        ("balance", MONEY),
        ("bill_status", STR),
        ("created_date", TS),
    ),
    "bill_items": _struct(
        ("bill_item_id", LONG),
        ("bill_id", LONG),
        ("service_id", LONG),
        ("quantity", INT),
        ("unit_price", MONEY),
        ("line_total", MONEY),
    ),
    "payments": _struct(
        ("payment_id", LONG),
        ("bill_id", LONG),
        ("payment_date", TS),
        ("amount", MONEY),
        ("payment_method", STR),
        ("reference_number", STR),
    ),
    "medical_records": _struct(
        ("record_id", LONG),
        ("appointment_id", LONG),
        ("diagnosis", STR),
        ("notes", STR),
        ("treatment_plan", STR),
        ("created_date", TS),
        ("prescriptions", T.ArrayType(PRESCRIPTION, True)),
    ),
    "lab_orders": _struct(
        ("lab_order_id", LONG),
        ("appointment_id", LONG),
        ("test_code", LONG),
        ("result", STR),
        ("status", STR),
        ("date_requested", TS),
    ),
    "audit_logs": _struct(
        ("audit_id", LONG),
        ("performed_by_user_id", LONG),
        ("table_name", STR),
        ("action_type", STR),
        ("action_date", TS),
        ("old_value", STR),
        ("new_value", STR),
    ),
    "payment_edits": _struct(
        ("edit_id", LONG),
        ("received_at", TS),
        ("actor_user_id", LONG),
        ("payment_id", LONG),
        ("bill_id", LONG),
        ("amount", T.DecimalType(10, 2)),
        ("payment_method", STR),
        ("payment_date", TS),
    ),
    "record_edits": _struct(
        ("edit_id", LONG),
        ("received_at", TS),
        ("actor_user_id", LONG),
        ("action", STR),
        ("record_id", LONG),
        ("appointment_id", LONG),
        ("diagnosis", STR),
        ("notes", STR),
        ("treatment_plan", STR),
    ),
    "error_logs": _struct(
        ("error_id", LONG),
        ("procedure_name", STR),
        ("error_message", STR),
        ("error_date", TS),
    ),
    "change_requests": _struct(
        ("request_id", LONG),
        ("received_at", TS),
        ("kind", STR),
        ("actor_user_id", LONG),
        ("payload", STR),
    ),
}

# Tables whose rows may be resent: equal first-column values mean identical rows.
REPLAYED = ("payments", "audit_logs", "change_requests", "payment_edits", "record_edits")

# The key of each table is its first column.
KEYS = {name: schema.fields[0].name for name, schema in SCHEMAS.items()}

# Parent references, in the order a row is checked: (column, parent table, parent key).
PARENTS: dict[str, list[tuple[str, str, str]]] = {
    "appointments": [("patient_id", "patients", "patient_id"), ("doctor_id", "doctors", "doctor_id")],
    "bills": [
        ("appointment_id", "appointments", "appointment_id"),
        ("patient_id", "patients", "patient_id"),
    ],
    "bill_items": [("bill_id", "bills", "bill_id"), ("service_id", "price_list", "item_code")],
    "payments": [("bill_id", "bills", "bill_id")],
    "medical_records": [("appointment_id", "appointments", "appointment_id")],
    "lab_orders": [
        ("appointment_id", "appointments", "appointment_id"),
        ("test_code", "price_list", "item_code"),
    ],
    "audit_logs": [("performed_by_user_id", "staff_users", "user_id")],
}

# The date column that ages each table for retention.
AGE_COLUMNS = {
    "appointments": "appointment_date",
    "bills": "created_date",
    "bill_items": None,
    "payments": "payment_date",
    "medical_records": "created_date",
    "lab_orders": "date_requested",
    "audit_logs": "action_date",
    "error_logs": "error_date",
}
