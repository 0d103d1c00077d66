"""Reports on incoming requests before they are applied: broken payload rules and unknown ids."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.text import enum_eq, in_domain_exact
from carelake.functions.values import phone_ok, time_ok
from carelake.schema import CARE_TYPES
from carelake.tables import read_table

SIGN_UP_FIELDS = ("email", "password", "given_name", "surname", "city", "phone_number")
CAREGIVER_SIGN_UP_FIELDS = ("gender", "caregiving_type", "hourly_rate")
ADDRESS_LENGTHS = {"house_number": 10, "street": 200, "town": 100}

# Which table column each id column of a request log refers to: (log, field, table, key).
ID_LOOKUPS = (
    ("booking_requests", "member_user_id", "members", "member_user_id"),
    ("booking_requests", "caregiver_user_id", "caregivers", "caregiver_user_id"),
    ("appointment_actions", "appointment_id", "appointments", "appointment_id"),
    ("appointment_actions", "actor_user_id", "users", "user_id"),
    ("application_requests", "job_id", "jobs", "job_id"),
    ("application_requests", "caregiver_user_id", "caregivers", "caregiver_user_id"),
    ("profile_updates", "user_id", "users", "user_id"),
    ("profile_forms", "user_id", "users", "user_id"),
)


def _broken(rows: DataFrame, source: str, key: str, rules: list[tuple[str, str, Column]]) -> DataFrame:
    """One row per broken (field, rule) of each row; all rules are tested in one scan."""
    tests = F.array_compact(F.array(*[
        F.when(broken, F.struct(F.lit(field).alias("field"), F.lit(rule).alias("rule")))
        for field, rule, broken in rules]))
    return (rows.select(F.col(key).cast("bigint").alias("request_id"), F.explode(tests).alias("_b"))
            .select(F.lit(source).alias("source"), "request_id", "_b.field", "_b.rule"))


def payload_violations(bookings: DataFrame, actions: DataFrame, sign_ups: DataFrame, postings: DataFrame,
                       addresses: DataFrame) -> DataFrame:
    """Payload rules broken by bookings, reschedules, sign-ups, job postings and addresses.

    A NULL breaks only the rule ``missing``. Repeated rows count once.
    """
    carer = F.col("role") == "caregiver"
    reports = [
        _broken(bookings, "booking_requests", "request_seq", [
            ("work_hours", "missing", F.col("work_hours").isNull()),
            ("work_hours", "not_positive", F.col("work_hours") <= 0),
            ("appointment_time", "bad_time", ~time_ok("appointment_time"))]),
        _broken(actions.where(enum_eq("action", "reschedule")), "appointment_actions", "request_seq", [
            ("new_hours", "not_positive", F.col("new_hours") <= 0),
            ("new_time", "bad_time", ~time_ok("new_time"))]),
        _broken(sign_ups, "sign_up_requests", "request_seq", [
            *[(f, "missing", F.col(f).isNull()) for f in SIGN_UP_FIELDS],
            *[(f, "missing", carer & F.col(f).isNull()) for f in CAREGIVER_SIGN_UP_FIELDS],
            ("phone_number", "bad_phone", ~phone_ok("phone_number"))]),
        _broken(postings, "jobs", "job_id", [
            ("required_caregiving_type", "bad_type", ~in_domain_exact("required_caregiving_type", CARE_TYPES))]),
        _broken(addresses, "addresses", "address_id", [
            (f, "bad_length", ~F.length(f).between(1, longest)) for f, longest in ADDRESS_LENGTHS.items()]),
    ]
    return reduce(DataFrame.unionByName, reports).distinct()


def run_payload_violations(spark: SparkSession, path: str) -> DataFrame:
    names = ("booking_requests", "appointment_actions", "sign_up_requests", "jobs", "addresses")
    return payload_violations(*[read_table(spark, path, n) for n in names])


def unmatched_ids(log: DataFrame, field: str, table: DataFrame, key: str) -> DataFrame:
    """Ids in ``log[field]`` without a row in ``table``, with their number of requests and the first of them.

    Requests are counted per id before the lookup, so an id named by very
    many requests is one row of the join.
    """
    named = (log.where(F.col(field).isNotNull()).groupBy(F.col(field).cast("bigint").alias("id"))
             .agg(F.count_distinct("request_seq").alias("requests"), F.min("request_seq").alias("first_request_seq")))
    return named.join(table.select(F.col(key).alias("id")), "id", "left_anti")


def run_unmatched_request_ids(spark: SparkSession, path: str) -> DataFrame:
    """Unknown ids of every request log, one row per log, field and id."""
    return reduce(DataFrame.unionByName, [
        unmatched_ids(read_table(spark, path, log), field, read_table(spark, path, table), key)
        .select(F.lit(log).alias("source"), F.lit(field).alias("field"), "id", "requests", "first_request_seq")
        for log, field, table, key in ID_LOOKUPS])


# Reference SQL, compared with the jobs above in the tests.

PAYLOAD_VIOLATIONS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'booking_requests' AS source, request_seq AS request_id, 'work_hours' AS field, 'missing' AS rule
    FROM booking_requests WHERE work_hours IS NULL
  UNION ALL SELECT 'booking_requests', request_seq, 'work_hours', 'not_positive'
    FROM booking_requests WHERE work_hours <= 0
  UNION ALL SELECT 'booking_requests', request_seq, 'appointment_time', 'bad_time' FROM booking_requests
    WHERE NOT regexp_full_match(appointment_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
  UNION ALL SELECT 'appointment_actions', request_seq, 'new_hours', 'not_positive' FROM appointment_actions
    WHERE lower(trim(action)) = 'reschedule' AND new_hours <= 0
  UNION ALL SELECT 'appointment_actions', request_seq, 'new_time', 'bad_time' FROM appointment_actions
    WHERE lower(trim(action)) = 'reschedule'
      AND NOT regexp_full_match(new_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
  UNION ALL SELECT 'sign_up_requests', request_seq, f, 'missing' FROM (
    SELECT request_seq, role, unnest(['email', 'password', 'given_name', 'surname', 'city', 'phone_number',
                                      'gender', 'caregiving_type', 'hourly_rate']) AS f,
           unnest([email, password, given_name, surname, city, phone_number,
                   gender, caregiving_type, hourly_rate::VARCHAR]) AS v FROM sign_up_requests)
    WHERE v IS NULL AND (role = 'caregiver' OR f NOT IN ('gender', 'caregiving_type', 'hourly_rate'))
  UNION ALL SELECT 'sign_up_requests', request_seq, 'phone_number', 'bad_phone' FROM sign_up_requests
    WHERE NOT regexp_full_match(phone_number, '[0-9]{11}')
  UNION ALL SELECT 'jobs', job_id, 'required_caregiving_type', 'bad_type' FROM jobs
    WHERE required_caregiving_type NOT IN ('babysitter', 'caregiver for elderly', 'playmate for children')
  UNION ALL SELECT 'addresses', address_id, 'house_number', 'bad_length' FROM addresses
    WHERE length(house_number) NOT BETWEEN 1 AND 10
  UNION ALL SELECT 'addresses', address_id, 'street', 'bad_length' FROM addresses
    WHERE length(street) NOT BETWEEN 1 AND 200
  UNION ALL SELECT 'addresses', address_id, 'town', 'bad_length' FROM addresses
    WHERE length(town) NOT BETWEEN 1 AND 100
)
"""

UNMATCHED_REQUEST_IDS_SQL = """
WITH named AS (
  SELECT 'booking_requests' AS source, 'member_user_id' AS field, member_user_id AS id, request_seq
    FROM booking_requests WHERE member_user_id NOT IN (SELECT member_user_id FROM members)
  UNION SELECT 'booking_requests', 'caregiver_user_id', caregiver_user_id, request_seq
    FROM booking_requests WHERE caregiver_user_id NOT IN (SELECT caregiver_user_id FROM caregivers)
  UNION SELECT 'appointment_actions', 'appointment_id', appointment_id, request_seq
    FROM appointment_actions WHERE appointment_id NOT IN (SELECT appointment_id FROM appointments)
  UNION SELECT 'appointment_actions', 'actor_user_id', actor_user_id, request_seq
    FROM appointment_actions WHERE actor_user_id NOT IN (SELECT user_id FROM users)
  UNION SELECT 'application_requests', 'job_id', job_id, request_seq
    FROM application_requests WHERE job_id NOT IN (SELECT job_id FROM jobs)
  UNION SELECT 'application_requests', 'caregiver_user_id', caregiver_user_id, request_seq
    FROM application_requests WHERE caregiver_user_id NOT IN (SELECT caregiver_user_id FROM caregivers)
  UNION SELECT 'profile_updates', 'user_id', user_id, request_seq
    FROM profile_updates WHERE user_id NOT IN (SELECT user_id FROM users)
  UNION SELECT 'profile_forms', 'user_id', user_id, request_seq
    FROM profile_forms WHERE user_id NOT IN (SELECT user_id FROM users)
)
SELECT source, field, id, count(*) AS requests, min(request_seq) AS first_request_seq
FROM named GROUP BY source, field, id
"""
