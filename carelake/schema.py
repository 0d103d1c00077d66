"""Typed schemas and rule metadata of the marketplace's seven entity tables.

Everything the source database enforced with DDL (keys, NOT NULL, lengths,
enums, checks, foreign keys, defaults) is stated here once as data, so the
validation, loading and change jobs all read the same rules.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Enum domains, in declaration order.
GENDERS = ("Male", "Female", "Other", "Prefer not to say")
CARE_TYPES = ("babysitter", "caregiver for elderly", "playmate for children")
JOB_STATUSES = ("open", "closed")
FREQUENCIES = ("daily", "weekly", "weekends only", "as needed")
APPLICATION_STATUSES = ("pending", "reviewed", "accepted", "rejected")
APPOINTMENT_STATUSES = ("pending", "confirmed", "declined", "completed", "cancelled")

# Appointment statuses that no longer hold their slot.
CLOSED_APPOINTMENT_STATUSES = ("cancelled", "declined", "completed")

ENTITY_TABLES = ("users", "caregivers", "members", "addresses", "jobs", "applications", "appointments")
LOG_TABLES = ("booking_requests", "appointment_actions", "profile_updates", "application_requests")

PRIMARY_KEYS = {
    "users": "user_id",
    "caregivers": "caregiver_user_id",
    "members": "member_user_id",
    "addresses": "address_id",
    "jobs": "job_id",
    "applications": "application_id",
    "appointments": "appointment_id",
}

NOT_NULL = {
    "users": ("email", "given_name", "surname", "city", "phone_number", "password"),
    "caregivers": ("gender", "caregiving_type", "hourly_rate"),
    "members": (),
    "addresses": ("member_user_id", "house_number", "street", "town"),
    "jobs": ("member_user_id", "required_caregiving_type", "date_posted"),
    "applications": ("caregiver_user_id", "job_id", "date_applied"),
    "appointments": ("caregiver_user_id", "member_user_id", "appointment_date", "appointment_time", "work_hours"),
}

MAX_LENGTHS = {
    "users": {"email": 255, "given_name": 100, "surname": 100, "city": 100, "phone_number": 20, "password": 255},
    "caregivers": {"photo": 500},
    "members": {},
    "addresses": {"house_number": 10, "street": 200, "town": 100},
    "jobs": {},
    "applications": {},
    "appointments": {},
}

ENUMS = {
    "users": {},
    "caregivers": {"gender": GENDERS, "caregiving_type": CARE_TYPES},
    "members": {},
    "addresses": {},
    "jobs": {"required_caregiving_type": CARE_TYPES, "status": JOB_STATUSES, "frequency": FREQUENCIES},
    "applications": {"application_status": APPLICATION_STATUSES},
    "appointments": {"status": APPOINTMENT_STATUSES},
}

# (child table, child column, parent table, parent key); every one cascades on delete.
FOREIGN_KEYS = (
    ("caregivers", "caregiver_user_id", "users", "user_id"),
    ("members", "member_user_id", "users", "user_id"),
    ("addresses", "member_user_id", "members", "member_user_id"),
    ("jobs", "member_user_id", "members", "member_user_id"),
    ("applications", "caregiver_user_id", "caregivers", "caregiver_user_id"),
    ("applications", "job_id", "jobs", "job_id"),
    ("appointments", "caregiver_user_id", "caregivers", "caregiver_user_id"),
    ("appointments", "member_user_id", "members", "member_user_id"),
)

# Column defaults applied only when an insert omits the column.
DEFAULTS = {
    "caregivers": {"is_active": True, "rating": "0.00", "total_reviews": 0},
    "jobs": {"status": "open", "frequency": "as needed"},
    "applications": {"application_status": "pending"},
    "appointments": {"status": "pending"},
    "addresses": {"is_primary": False},
}

_S, _L, _I, _B = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType()
_D, _TS = T.DateType(), T.TimestampNTZType()
MONEY = T.DecimalType(10, 2)
HOURS = T.DecimalType(4, 2)
RATING = T.DecimalType(3, 2)


def _struct(*fields: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


SCHEMAS = {
    "users": _struct(
        ("user_id", _L, False), ("email", _S, False), ("given_name", _S, False), ("surname", _S, False),
        ("city", _S, False), ("phone_number", _S, False), ("profile_description", _S, True),
        ("password", _S, False), ("created_at", _TS, True), ("updated_at", _TS, True),
    ),
    "caregivers": _struct(
        ("caregiver_user_id", _L, False), ("photo", _S, True), ("gender", _S, False),
        ("caregiving_type", _S, False), ("hourly_rate", MONEY, False), ("is_active", _B, True),
        ("rating", RATING, True), ("total_reviews", _I, True),
    ),
    "members": _struct(
        ("member_user_id", _L, False), ("house_rules", _S, True), ("dependent_description", _S, True),
    ),
    "addresses": _struct(
        ("address_id", _L, False), ("member_user_id", _L, False), ("house_number", _S, False),
        ("street", _S, False), ("town", _S, False), ("is_primary", _B, True),
    ),
    "jobs": _struct(
        ("job_id", _L, False), ("member_user_id", _L, False), ("required_caregiving_type", _S, False),
        ("other_requirements", _S, True), ("date_posted", _D, False), ("status", _S, True),
        ("dependent_age", _I, True), ("preferred_time_start", _S, True), ("preferred_time_end", _S, True),
        ("frequency", _S, True), ("duration", _I, True),
    ),
    "applications": _struct(
        ("application_id", _L, False), ("caregiver_user_id", _L, False), ("job_id", _L, False),
        ("date_applied", _D, False), ("cover_letter", _S, True), ("application_status", _S, True),
    ),
    "appointments": _struct(
        ("appointment_id", _L, False), ("caregiver_user_id", _L, False), ("member_user_id", _L, False),
        ("appointment_date", _D, False), ("appointment_time", _S, False), ("work_hours", HOURS, False),
        ("status", _S, True), ("total_cost", MONEY, True), ("notes", _S, True),
        ("created_at", _TS, True), ("updated_at", _TS, True),
    ),
}
