"""The four standing views, as lazy DataFrames that can also be published by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.text import enum_eq
from carelake.plans.reports import application_counts
from carelake.tables import Tables, load_tables


def active_caregiver_profiles(t: Tables) -> DataFrame:
    """Active caregivers (NULL is not active) with their user details."""
    carers = t.caregivers.where(F.col("is_active") == F.lit(True)).select(
        F.col("caregiver_user_id").alias("user_id"), "photo", "gender", "caregiving_type", "hourly_rate",
        "rating", "total_reviews")
    users = t.users.select("user_id", "email", "given_name", "surname", "city", "phone_number",
                           "profile_description")
    return (carers.join(users, "user_id")
            .select("user_id", "email", "given_name", "surname", "city", "phone_number", "profile_description",
                    "photo", "gender", "caregiving_type", "hourly_rate", "rating", "total_reviews"))


def member_profiles(t: Tables) -> DataFrame:
    """Members with each address, or one row with NULL address fields."""
    people = t.users.select("user_id", "email", "given_name", "surname", "city", "phone_number")
    members = t.members.select(F.col("member_user_id").alias("user_id"), "house_rules", "dependent_description")
    addresses = t.addresses.select(F.col("member_user_id").alias("user_id"), "address_id", "house_number",
                                   "street", "town")
    return (members.join(people, "user_id").join(addresses, "user_id", "left")
            .select("user_id", "email", "given_name", "surname", "city", "phone_number", "house_rules",
                    "dependent_description", "address_id", "house_number", "street", "town"))


def open_jobs_with_counts(t: Tables) -> DataFrame:
    """Open jobs with poster details and their number of applications (0 if none)."""
    jobs = t.jobs.where(enum_eq("status", "open")).select(
        "job_id", "member_user_id", "required_caregiving_type", "other_requirements", "date_posted",
        "dependent_age", "preferred_time_start", "preferred_time_end", "frequency", "duration")
    members = t.members.select("member_user_id", "dependent_description")
    people = t.users.select(F.col("user_id").alias("member_user_id"), "given_name", "surname", "city")
    counts = application_counts(t.applications, "application_count")
    return (jobs.join(members, "member_user_id").join(people, "member_user_id")
            .join(counts, "job_id", "left")
            .select("job_id", "required_caregiving_type", "other_requirements", "date_posted", "dependent_age",
                    "preferred_time_start", "preferred_time_end", "frequency", "duration", "given_name",
                    "surname", "city", "dependent_description",
                    F.coalesce("application_count", F.lit(0)).cast("bigint").alias("application_count")))


def applications_with_applicants(t: Tables) -> DataFrame:
    """Applications with job, caregiver and poster details (inner joins throughout).

    Each side is put together first, so that the applications with their
    letters are shuffled twice only: by caregiver and by job.
    """
    apps = t.applications.select("application_id", "job_id", "caregiver_user_id", "date_applied",
                                 "application_status", "cover_letter")
    cu = t.users.select(F.col("user_id").alias("caregiver_user_id"),
                        F.col("given_name").alias("caregiver_given_name"),
                        F.col("surname").alias("caregiver_surname"),
                        F.col("email").alias("caregiver_email"),
                        F.col("phone_number").alias("caregiver_phone"))
    mu = t.users.select(F.col("user_id").alias("member_user_id"),
                        F.col("given_name").alias("member_given_name"),
                        F.col("surname").alias("member_surname"),
                        F.col("email").alias("member_email"))
    carers = t.caregivers.select("caregiver_user_id", "caregiving_type", "hourly_rate", "rating").join(cu, "caregiver_user_id")
    jobs = (t.jobs.select("job_id", "member_user_id", "required_caregiving_type", "other_requirements", "date_posted")
            .join(t.members.select("member_user_id"), "member_user_id", "left_semi")
            .join(mu, "member_user_id"))
    return (apps.join(carers, "caregiver_user_id").join(jobs, "job_id")
            .select("application_id", "job_id", "date_applied", "application_status", "cover_letter",
                    "required_caregiving_type", "other_requirements", "date_posted", "caregiver_given_name",
                    "caregiver_surname", "caregiver_email", "caregiver_phone", "caregiving_type", "hourly_rate",
                    "rating", "member_given_name", "member_surname", "member_email"))


VIEWS = (
    ("active_caregiver_profiles", active_caregiver_profiles),
    ("member_profiles", member_profiles),
    ("open_jobs_with_counts", open_jobs_with_counts),
    ("applications_with_applicants", applications_with_applicants),
)


def run_active_caregiver_profiles(spark: SparkSession, path: str) -> DataFrame:
    return active_caregiver_profiles(load_tables(spark, path))


def run_member_profiles(spark: SparkSession, path: str) -> DataFrame:
    return member_profiles(load_tables(spark, path))


def run_open_jobs_with_counts(spark: SparkSession, path: str) -> DataFrame:
    return open_jobs_with_counts(load_tables(spark, path))


def run_applications_with_applicants(spark: SparkSession, path: str) -> DataFrame:
    return applications_with_applicants(load_tables(spark, path))


# Reference SQL (DuckDB dialect) for each view, used by the test suite.

ACTIVE_CAREGIVER_PROFILES_SQL = """
SELECT u.user_id, u.email, u.given_name, u.surname, u.city, u.phone_number, u.profile_description,
       c.photo, c.gender, c.caregiving_type, c.hourly_rate, c.rating, c.total_reviews
FROM caregivers c JOIN users u ON u.user_id = c.caregiver_user_id
WHERE c.is_active
"""

MEMBER_PROFILES_SQL = """
SELECT u.user_id, u.email, u.given_name, u.surname, u.city, u.phone_number, m.house_rules,
       m.dependent_description, a.address_id, a.house_number, a.street, a.town
FROM members m JOIN users u ON u.user_id = m.member_user_id
LEFT JOIN addresses a ON a.member_user_id = m.member_user_id
"""

OPEN_JOBS_WITH_COUNTS_SQL = """
SELECT j.job_id, j.required_caregiving_type, j.other_requirements, j.date_posted, j.dependent_age,
       j.preferred_time_start, j.preferred_time_end, j.frequency, j.duration, u.given_name, u.surname, u.city,
       m.dependent_description,
       (SELECT count(*) FROM applications a WHERE a.job_id = j.job_id) AS application_count
FROM jobs j
JOIN members m ON m.member_user_id = j.member_user_id
JOIN users u ON u.user_id = j.member_user_id
WHERE lower(trim(j.status)) = 'open'
"""

APPLICATIONS_WITH_APPLICANTS_SQL = """
SELECT ap.application_id, ap.job_id, ap.date_applied, ap.application_status, ap.cover_letter,
       j.required_caregiving_type, j.other_requirements, j.date_posted,
       cu.given_name AS caregiver_given_name, cu.surname AS caregiver_surname, cu.email AS caregiver_email,
       cu.phone_number AS caregiver_phone, c.caregiving_type, c.hourly_rate, c.rating,
       mu.given_name AS member_given_name, mu.surname AS member_surname, mu.email AS member_email
FROM applications ap
JOIN jobs j ON j.job_id = ap.job_id
JOIN members m ON m.member_user_id = j.member_user_id
JOIN caregivers c ON c.caregiver_user_id = ap.caregiver_user_id
JOIN users cu ON cu.user_id = ap.caregiver_user_id
JOIN users mu ON mu.user_id = j.member_user_id
"""
