"""Searches, listings and bulk lookups.

A lookup takes a DataFrame of keys (``None`` means every key) and applies it
as a left-semi join, so one call answers any number of ids. Results always
carry the lookup key, and the stated order holds within each key.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.text import blank_to_null, enum_eq, full_name, rtrim_lower
from carelake.functions.values import time_key
from carelake.operators.ids import dense_rank_by
from carelake.operators.pieces import containing
from carelake.plans.common import contact_block, restrict
from carelake.schema import APPOINTMENT_STATUSES
from carelake.tables import Tables, load_tables


def _check_status(status: str | None) -> str | None:
    status = blank_to_null(status)
    if status is not None and status not in APPOINTMENT_STATUSES:
        raise ValueError(f"unknown appointment status {status!r}; expected one of {APPOINTMENT_STATUSES}")
    return status


def _caregiver_people(t: Tables) -> DataFrame:
    users = t.users.select(F.col("user_id").alias("caregiver_user_id"), "email", "given_name", "surname", "city",
                           "phone_number", "profile_description", "updated_at")
    return t.caregivers.join(users, "caregiver_user_id")


# Caregivers ---------------------------------------------------------------

def search_caregivers(t: Tables, caregiving_type: str | None = None, city: str | None = None,
                      gender: str | None = None, min_rate: Decimal | str | None = None,
                      max_rate: Decimal | str | None = None, sort_by: str = "hourly_rate",
                      city_pieces: DataFrame | None = None) -> DataFrame:
    """Caregivers by optional type, city substring, gender and inclusive rate range.

    Inactive caregivers are included; an empty string means the filter is absent.
    ``city_pieces`` is an optional table of the users' cities by user_id (see
    :mod:`carelake.operators.pieces`).
    """
    caregiving_type, city, gender = map(blank_to_null, (caregiving_type, city, gender))
    if city is not None:
        t = t.with_tables(users=containing(t.users, "user_id", "city", city, city_pieces))
    df = _caregiver_people(t)
    if caregiving_type is not None:
        df = df.where(enum_eq("caregiving_type", caregiving_type))
    if gender is not None:
        df = df.where(enum_eq("gender", gender))
    if min_rate is not None and min_rate != "":
        df = df.where(F.col("hourly_rate") >= F.lit(Decimal(str(min_rate))))
    if max_rate is not None and max_rate != "":
        df = df.where(F.col("hourly_rate") <= F.lit(Decimal(str(max_rate))))
    key = "given_name" if sort_by == "given_name" else "hourly_rate"
    return (df.select("caregiver_user_id", "given_name", "surname", "city", "gender", "caregiving_type",
                      "hourly_rate", "photo", "profile_description")
            .orderBy(key, "caregiver_user_id"))


def list_caregivers(t: Tables, caregiving_type: str | None = None, city: str | None = None) -> DataFrame:
    """Caregivers with contact details, optionally by type and whole city; by id."""
    df = _caregiver_people(t)
    caregiving_type, city = blank_to_null(caregiving_type), blank_to_null(city)
    if caregiving_type is not None:
        df = df.where(enum_eq("caregiving_type", caregiving_type))
    if city is not None:
        df = df.where(rtrim_lower("city") == F.lit(city.rstrip().lower()))
    return (df.select("caregiver_user_id", "email", "given_name", "surname", "city", "phone_number", "gender",
                      "caregiving_type", "hourly_rate")
            .orderBy("caregiver_user_id"))


def caregiver_details(t: Tables, ids: DataFrame | None = None) -> DataFrame:
    """Full details of the given caregivers; unknown ids give no row."""
    carers = restrict(t.caregivers, ids, "caregiver_user_id")
    users = t.users.select(F.col("user_id").alias("caregiver_user_id"), "given_name", "surname", "email",
                           "phone_number", "city", "profile_description", "updated_at")
    return (carers.join(users, "caregiver_user_id")
            .select("caregiver_user_id", "given_name", "surname", "email", "phone_number", "city", "gender",
                    "caregiving_type", "hourly_rate", "photo", "profile_description", "updated_at"))


def caregiver_applications(t: Tables, ids: DataFrame | None = None) -> DataFrame:
    """Each caregiver's applications with job and poster details, newest first."""
    apps = restrict(t.applications, ids, "caregiver_user_id").select(
        "application_id", "caregiver_user_id", "job_id", "date_applied")
    jobs = t.jobs.select("job_id", "member_user_id", "required_caregiving_type", "other_requirements",
                         "date_posted")
    poster = t.users.select(F.col("user_id").alias("member_user_id"),
                            full_name("given_name", "surname").alias("member_name"),
                            F.col("city").alias("member_city"))
    return (apps.join(jobs, "job_id")
            .join(t.members.select("member_user_id"), "member_user_id", "left_semi")
            .join(poster, "member_user_id")
            .select("application_id", "caregiver_user_id", "job_id", "date_applied", "required_caregiving_type",
                    "other_requirements", "date_posted", "member_name", "member_city")
            .orderBy("caregiver_user_id", F.desc("date_applied"), "application_id"))


def caregiver_appointments(t: Tables, ids: DataFrame | None = None, status: str | None = None) -> DataFrame:
    """Each caregiver's appointments with the member's contact block, latest first."""
    status = _check_status(status)
    appts = restrict(t.appointments, ids, "caregiver_user_id")
    if status is not None:
        appts = appts.where(F.col("status") == status)
    return (appts.select("appointment_id", "caregiver_user_id", "member_user_id", "appointment_date",
                         "appointment_time", "work_hours", "status")
            .join(contact_block(t.users, "member_user_id", "member"), "member_user_id")
            .select("appointment_id", "caregiver_user_id", "appointment_date", "appointment_time", "work_hours",
                    "status", "member_name", "member_email", "member_phone", "member_city")
            .withColumn("_time", time_key("appointment_time"))
            .orderBy("caregiver_user_id", F.desc("appointment_date"), F.desc("_time"), "appointment_id").drop("_time"))


def caregiver_roster(t: Tables) -> DataFrame:
    """Id and names of all caregivers for pick lists, by name ignoring case."""
    return (t.caregivers.select(F.col("caregiver_user_id").alias("user_id"))
            .join(t.users.select("user_id", "given_name", "surname"), "user_id")
            .orderBy(F.lower("given_name"), F.lower("surname"), "user_id"))


# Jobs ---------------------------------------------------------------------

def search_jobs(t: Tables, caregiving_type: str | None = None, city: str | None = None,
                date_from: dt.date | str | None = None, date_to: dt.date | str | None = None,
                limit: int = 100, offset: int = 0, after: tuple[dt.date | str, int] | None = None,
                city_pieces: DataFrame | None = None) -> DataFrame:
    """One page of jobs by optional type, poster city substring and inclusive dates, newest first.

    The page is a top-k (``offset + limit`` rows per partition, then merged), not a full sort.
    To go on reading, pass the date and id of the last job seen as ``after``: each page then
    costs the same, however far down it is, and jobs posted meanwhile move nothing.
    :func:`job_listing_pages` names the places where pages begin. ``city_pieces`` is an
    optional table of the users' cities by user_id (see :mod:`carelake.operators.pieces`).
    """
    jobs = t.jobs.select("job_id", "member_user_id", "required_caregiving_type", "other_requirements",
                         "date_posted")
    caregiving_type, city = blank_to_null(caregiving_type), blank_to_null(city)
    if caregiving_type is not None:
        jobs = jobs.where(enum_eq("required_caregiving_type", caregiving_type))
    if date_from not in (None, ""):
        jobs = jobs.where(F.col("date_posted") >= F.lit(date_from).cast("date"))
    if date_to not in (None, ""):
        jobs = jobs.where(F.col("date_posted") <= F.lit(date_to).cast("date"))
    if after is not None:
        last = F.lit(str(after[0])).cast("date")
        jobs = jobs.where((F.col("date_posted") <= last) & ((F.col("date_posted") < last) | (F.col("job_id") > after[1])))
    people = t.users if city is None else containing(t.users, "user_id", "city", city, city_pieces)
    poster = people.select(F.col("user_id").alias("member_user_id"), F.col("city").alias("member_city"))
    ordered = (jobs.join(t.members.select("member_user_id"), "member_user_id", "left_semi")
               .join(poster, "member_user_id")
               .select("job_id", "required_caregiving_type", "other_requirements", "date_posted", "member_city")
               .orderBy(F.desc("date_posted"), "job_id"))
    return ordered.offset(offset).limit(limit) if offset else ordered.limit(limit)


def job_listing_pages(t: Tables, size: int = 100) -> DataFrame:
    """Where each page of the whole job listing (newest first, then by id) begins and ends.

    Jobs are numbered by sampled ranges, so no task sorts the whole listing.
    The last job of page n is the ``after`` with which :func:`search_jobs` gives page n + 1.
    """
    listed = (t.jobs.select("job_id", "date_posted", "member_user_id")
              .join(t.members.select("member_user_id"), "member_user_id", "left_semi")
              .join(t.users.select(F.col("user_id").alias("member_user_id")), "member_user_id", "left_semi"))
    placed = dense_rank_by(listed.select("date_posted", "job_id"), F.desc("date_posted"), F.asc("job_id"))
    job = F.struct("_rank", "date_posted", "job_id")
    return (placed.groupBy(F.expr(f"(_rank - 1) div {size} + 1").alias("page"))
            .agg(F.count(F.lit(1)).alias("jobs"), F.min(job).alias("a"), F.max(job).alias("z"))
            .select("page", "jobs", F.col("a.date_posted").alias("first_date"), F.col("a.job_id").alias("first_job_id"),
                    F.col("z.date_posted").alias("last_date"), F.col("z.job_id").alias("last_job_id")))


def _job_details(t: Tables, jobs: DataFrame) -> DataFrame:
    return (jobs.select("job_id", "member_user_id", "required_caregiving_type", "other_requirements",
                        "date_posted")
            .join(t.members.select("member_user_id"), "member_user_id", "left_semi")
            .join(contact_block(t.users, "member_user_id", "member"), "member_user_id")
            .select("job_id", "member_user_id", "required_caregiving_type", "other_requirements", "date_posted",
                    "member_name", "member_email", "member_phone", "member_city"))


def job_details(t: Tables, ids: DataFrame | None = None) -> DataFrame:
    """Jobs by id with the poster's contact block."""
    return _job_details(t, restrict(t.jobs, ids, "job_id"))


def member_jobs(t: Tables, ids: DataFrame | None = None) -> DataFrame:
    """Every job of the given members with contact details, newest first within a member."""
    return (_job_details(t, restrict(t.jobs, ids, "member_user_id"))
            .orderBy("member_user_id", F.desc("date_posted"), "job_id"))


def _applicants(t: Tables) -> DataFrame:
    people = t.users.select(F.col("user_id").alias("caregiver_user_id"), "given_name", "surname", "email",
                            "phone_number", "city", "profile_description")
    return t.caregivers.join(people, "caregiver_user_id")


def job_applicants(t: Tables, pairs: DataFrame | None = None) -> DataFrame:
    """Applicants of jobs for (job_id, member_user_id) pairs where the member owns the job."""
    owned = t.jobs.select("job_id", "member_user_id")
    if pairs is not None:
        owned = owned.join(pairs.select("job_id", "member_user_id").distinct(), ["job_id", "member_user_id"],
                           "left_semi")
    return (t.applications.select("application_id", "job_id", "caregiver_user_id", "date_applied")
            .join(owned.select("job_id"), "job_id", "left_semi")
            .join(_applicants(t), "caregiver_user_id")
            .select("job_id", "application_id", "caregiver_user_id", "given_name", "surname", "email",
                    "phone_number", "city", "gender", "caregiving_type", "hourly_rate", "photo",
                    "profile_description", "date_applied")
            .orderBy("job_id", F.desc("date_applied"), "application_id"))


def job_applicant_review(t: Tables, ids: DataFrame | None = None) -> DataFrame:
    """Review sheet: a job header with applicant count, and one line per applicant.

    A job without applicants gives one line with NULL applicant fields. The
    count is a grouped aggregate joined back, not a window, so a job with a
    huge number of applications is still counted by partial aggregation.
    """
    jobs = restrict(t.jobs, ids, "job_id").select("job_id", "member_user_id", "required_caregiving_type",
                                                  "date_posted")
    poster = t.users.select(F.col("user_id").alias("member_user_id"),
                            full_name("given_name", "surname").alias("poster_name"))
    header = (jobs.join(poster, "member_user_id")
              .select("job_id", F.initcap("required_caregiving_type").alias("job_type"), "date_posted",
                      "poster_name"))
    lines = (t.applications.select("application_id", "job_id", "caregiver_user_id", "date_applied",
                                   "application_status", "cover_letter")
             .join(header.select("job_id"), "job_id", "left_semi")
             .join(_applicants(t), "caregiver_user_id")
             .select("job_id", "application_id", "date_applied", "application_status", "cover_letter",
                     "caregiver_user_id", "given_name", "surname", "email", "phone_number", "city", "gender",
                     "caregiving_type", "hourly_rate",
                     F.when(F.col("rating").isNull() | (F.col("rating") == 0), F.lit("N/A"))
                     .otherwise(F.col("rating").cast("string")).alias("rating_label")))
    counts = lines.groupBy("job_id").agg(F.count(F.lit(1)).alias("applicant_count"))
    return (header.join(counts, "job_id", "left").join(lines, "job_id", "left")
            .select("job_id", "job_type", "date_posted", "poster_name",
                    F.coalesce("applicant_count", F.lit(0)).cast("bigint").alias("applicant_count"),
                    "application_id", "date_applied", "application_status", "cover_letter", "caregiver_user_id",
                    "given_name", "surname", "email", "phone_number", "city", "gender", "caregiving_type",
                    "hourly_rate", "rating_label")
            .orderBy("job_id", F.desc("date_applied"), "application_id"))


def application_details(t: Tables, pairs: DataFrame | None = None) -> DataFrame:
    """Applications by (caregiver_user_id, job_id) with both contact blocks and the rate."""
    apps = t.applications.select("application_id", "caregiver_user_id", "job_id", "date_applied")
    if pairs is not None:
        apps = apps.join(pairs.select("caregiver_user_id", "job_id").distinct(),
                         ["caregiver_user_id", "job_id"], "left_semi")
    jobs = t.jobs.select("job_id", "member_user_id", "required_caregiving_type", "other_requirements",
                         "date_posted")
    return (apps.join(jobs, "job_id")
            .join(t.members.select("member_user_id"), "member_user_id", "left_semi")
            .join(t.caregivers.select("caregiver_user_id", "hourly_rate"), "caregiver_user_id")
            .join(contact_block(t.users, "member_user_id", "member"), "member_user_id")
            .join(contact_block(t.users, "caregiver_user_id", "caregiver"), "caregiver_user_id")
            .select("application_id", "caregiver_user_id", "job_id", "date_applied", "required_caregiving_type",
                    "other_requirements", "date_posted", "member_user_id", "member_name", "member_email",
                    "member_phone", "member_city", "caregiver_name", "caregiver_email", "caregiver_phone",
                    "caregiver_city", "hourly_rate"))


def list_open_jobs(t: Tables) -> DataFrame:
    """Open jobs (status 'open' in any case; NULL is not open) with poster name and city, newest first."""
    poster = t.users.select(F.col("user_id").alias("member_user_id"),
                            full_name("given_name", "surname").alias("member_name"),
                            F.col("city").alias("member_city"))
    return (t.jobs.where(enum_eq("status", "open")).join(poster, "member_user_id")
            .select("job_id", "required_caregiving_type", "other_requirements", "date_posted", "status",
                    "dependent_age", "preferred_time_start", "preferred_time_end", "frequency", "duration",
                    "member_name", "member_city")
            .orderBy(F.desc("date_posted"), "job_id"))


# Appointments ---------------------------------------------------------------

def _appointment_details(t: Tables, appts: DataFrame) -> DataFrame:
    return (appts.select("appointment_id", "appointment_date", "appointment_time", "work_hours", "status",
                         "caregiver_user_id", "member_user_id")
            .join(t.caregivers.select("caregiver_user_id", "hourly_rate", "caregiving_type"), "caregiver_user_id")
            .join(contact_block(t.users, "caregiver_user_id", "caregiver"), "caregiver_user_id")
            .join(contact_block(t.users, "member_user_id", "member"), "member_user_id")
            .select("appointment_id", "appointment_date", "appointment_time", "work_hours", "status",
                    "caregiver_user_id", "member_user_id", "caregiver_name", "caregiver_email", "caregiver_phone",
                    "caregiver_city", "member_name", "member_email", "member_phone", "member_city",
                    "hourly_rate", "caregiving_type"))


def appointment_details(t: Tables, ids: DataFrame | None = None) -> DataFrame:
    """Appointments by id with both contact blocks, the rate and the care type (no cost)."""
    return _appointment_details(t, restrict(t.appointments, ids, "appointment_id"))


def member_appointments(t: Tables, ids: DataFrame | None = None, status: str | None = None) -> DataFrame:
    """Each member's appointments with full details, optionally by exact status, latest first."""
    status = _check_status(status)
    appts = restrict(t.appointments, ids, "member_user_id")
    if status is not None:
        appts = appts.where(F.col("status") == status)
    return (_appointment_details(t, appts)
            .withColumn("_time", time_key("appointment_time"))
            .orderBy("member_user_id", F.desc("appointment_date"), F.desc("_time"), "appointment_id").drop("_time"))


def member_schedule(t: Tables, ids: DataFrame | None = None) -> DataFrame:
    """Each member's schedule with caregiver names, earliest first; missing hours shown as 0."""
    carer = t.users.select(F.col("user_id").alias("caregiver_user_id"),
                           F.col("given_name").alias("caregiver_given_name"),
                           F.col("surname").alias("caregiver_surname"))
    return (restrict(t.appointments, ids, "member_user_id")
            .join(carer, "caregiver_user_id")
            .select("appointment_id", "member_user_id", "appointment_date", "appointment_time",
                    F.coalesce("work_hours", F.lit(0).cast("decimal(4,2)")).alias("work_hours"), "status",
                    "total_cost", "caregiver_user_id", "caregiver_given_name", "caregiver_surname")
            .withColumn("_time", time_key("appointment_time"))
            .orderBy("member_user_id", "appointment_date", "_time", "appointment_id").drop("_time"))


def list_appointments(t: Tables) -> DataFrame:
    """All appointments with both parties' full names, latest first.

    The time of day is worked out once per row; a sort by the expression itself would repeat it in every comparison.
    """
    cn = t.users.select(F.col("user_id").alias("caregiver_user_id"),
                        full_name("given_name", "surname").alias("caregiver_name"))
    mn = t.users.select(F.col("user_id").alias("member_user_id"),
                        full_name("given_name", "surname").alias("member_name"))
    return (t.appointments.join(cn, "caregiver_user_id").join(mn, "member_user_id")
            .select("appointment_id", "appointment_date", "appointment_time", "work_hours", "status",
                    "caregiver_name", "member_name")
            .withColumn("_time", time_key("appointment_time"))
            .orderBy(F.desc("appointment_date"), F.desc("_time"), "appointment_id").drop("_time"))


def appointment_records(t: Tables, ids: DataFrame | None = None) -> DataFrame:
    """Raw appointment fields by id, unjoined."""
    return restrict(t.appointments, ids, "appointment_id").select(
        "appointment_id", "caregiver_user_id", "member_user_id", "appointment_date", "appointment_time",
        "work_hours", "status")


# Members and addresses ------------------------------------------------------

def list_members(t: Tables) -> DataFrame:
    """All members with contact details, by id."""
    users = t.users.select(F.col("user_id").alias("member_user_id"), "email", "given_name", "surname", "city",
                           "phone_number")
    return (t.members.select("member_user_id").join(users, "member_user_id").orderBy("member_user_id"))


def member_details(t: Tables, ids: DataFrame | None = None) -> DataFrame:
    """Members by id with contact details, description, house rules and dependant."""
    users = t.users.select(F.col("user_id").alias("member_user_id"), "email", "given_name", "surname", "city",
                           "phone_number", "profile_description")
    return (restrict(t.members, ids, "member_user_id").join(users, "member_user_id")
            .select("member_user_id", "email", "given_name", "surname", "city", "phone_number",
                    "profile_description", "house_rules", "dependent_description"))


def member_profile_nested(t: Tables, ids: DataFrame | None = None) -> DataFrame:
    """Member profiles as nested ``user`` and ``member`` structs.

    A member whose house rules and dependent description are both NULL counts
    as not a member and gives no row.
    """
    members = (restrict(t.members, ids, "member_user_id")
               .where(F.col("house_rules").isNotNull() | F.col("dependent_description").isNotNull())
               .select(F.col("member_user_id").alias("user_id"), "house_rules", "dependent_description"))
    return (members.join(t.users, "user_id")
            .select("user_id",
                    F.struct("user_id", "email", "given_name", "surname", "city", "phone_number",
                             "profile_description").alias("user"),
                    F.struct("house_rules", "dependent_description").alias("member")))


def primary_addresses(t: Tables, ids: DataFrame | None = None) -> DataFrame:
    """One primary address per member: the lowest-id address flagged primary (NULL is not primary)."""
    first = (restrict(t.addresses, ids, "member_user_id")
             .where(F.col("is_primary") == F.lit(True))
             .groupBy("member_user_id")
             .agg(F.min(F.struct("address_id", "house_number", "street", "town")).alias("a")))
    return first.select("member_user_id", "a.address_id", "a.house_number", "a.street", "a.town",
                        F.lit(True).alias("is_primary"))


def list_addresses(t: Tables) -> DataFrame:
    """All addresses with the owner's full name, by id."""
    owner = t.users.select(F.col("user_id").alias("member_user_id"),
                           full_name("given_name", "surname").alias("member_name"))
    return (t.addresses.join(owner, "member_user_id")
            .select("address_id", "house_number", "street", "town", "member_name")
            .orderBy("address_id"))


def member_roster(t: Tables) -> DataFrame:
    """Id and names of all members for pick lists, by name ignoring case."""
    return (t.members.select(F.col("member_user_id").alias("user_id"))
            .join(t.users.select("user_id", "given_name", "surname"), "user_id")
            .orderBy(F.lower("given_name"), F.lower("surname"), "user_id"))


def distinct_cities(t: Tables) -> DataFrame:
    """Distinct cities of all users; spellings equal up to case and trailing spaces are one."""
    return (t.users.groupBy(rtrim_lower("city").alias("city_key"))
            .agg(F.min("city").alias("city"))
            .orderBy("city_key"))


def run_search_caregivers(spark: SparkSession, path: str) -> DataFrame:
    return search_caregivers(load_tables(spark, path), caregiving_type="babysitter", city="ford",
                             min_rate=Decimal("9.70"), max_rate=Decimal("30"))


def run_list_caregivers(spark: SparkSession, path: str) -> DataFrame:
    return list_caregivers(load_tables(spark, path))


def run_caregiver_details(spark: SparkSession, path: str) -> DataFrame:
    return caregiver_details(load_tables(spark, path))


def run_caregiver_applications(spark: SparkSession, path: str) -> DataFrame:
    return caregiver_applications(load_tables(spark, path))


def run_caregiver_appointments(spark: SparkSession, path: str) -> DataFrame:
    return caregiver_appointments(load_tables(spark, path))


def run_caregiver_roster(spark: SparkSession, path: str) -> DataFrame:
    return caregiver_roster(load_tables(spark, path))


def run_search_jobs(spark: SparkSession, path: str) -> DataFrame:
    return search_jobs(load_tables(spark, path), caregiving_type="babysitter", date_from="2024-01-01")


def run_job_listing_pages(spark: SparkSession, path: str) -> DataFrame:
    return job_listing_pages(load_tables(spark, path))


def run_job_details(spark: SparkSession, path: str) -> DataFrame:
    return job_details(load_tables(spark, path))


def run_member_jobs(spark: SparkSession, path: str) -> DataFrame:
    return member_jobs(load_tables(spark, path))


def run_job_applicants(spark: SparkSession, path: str) -> DataFrame:
    return job_applicants(load_tables(spark, path))


def run_job_applicant_review(spark: SparkSession, path: str) -> DataFrame:
    return job_applicant_review(load_tables(spark, path))


def run_application_details(spark: SparkSession, path: str) -> DataFrame:
    return application_details(load_tables(spark, path))


def run_list_open_jobs(spark: SparkSession, path: str) -> DataFrame:
    return list_open_jobs(load_tables(spark, path))


def run_appointment_details(spark: SparkSession, path: str) -> DataFrame:
    return appointment_details(load_tables(spark, path))


def run_member_appointments(spark: SparkSession, path: str) -> DataFrame:
    return member_appointments(load_tables(spark, path), status="pending")


def run_member_schedule(spark: SparkSession, path: str) -> DataFrame:
    return member_schedule(load_tables(spark, path))


def run_list_appointments(spark: SparkSession, path: str) -> DataFrame:
    return list_appointments(load_tables(spark, path))


def run_appointment_records(spark: SparkSession, path: str) -> DataFrame:
    return appointment_records(load_tables(spark, path))


def run_list_members(spark: SparkSession, path: str) -> DataFrame:
    return list_members(load_tables(spark, path))


def run_member_details(spark: SparkSession, path: str) -> DataFrame:
    return member_details(load_tables(spark, path))


def run_member_profile_nested(spark: SparkSession, path: str) -> DataFrame:
    return member_profile_nested(load_tables(spark, path))


def run_primary_addresses(spark: SparkSession, path: str) -> DataFrame:
    return primary_addresses(load_tables(spark, path))


def run_list_addresses(spark: SparkSession, path: str) -> DataFrame:
    return list_addresses(load_tables(spark, path))


def run_member_roster(spark: SparkSession, path: str) -> DataFrame:
    return member_roster(load_tables(spark, path))


def run_distinct_cities(spark: SparkSession, path: str) -> DataFrame:
    return distinct_cities(load_tables(spark, path))


# Reference SQL (DuckDB dialect) for the lookups with their default
# arguments (every id), used by the test suite.

SEARCH_CAREGIVERS_SQL = """
SELECT c.caregiver_user_id, u.given_name, u.surname, u.city, c.gender, c.caregiving_type, c.hourly_rate,
       c.photo, u.profile_description
FROM caregivers c JOIN users u ON u.user_id = c.caregiver_user_id
WHERE lower(trim(c.caregiving_type)) = 'babysitter' AND strpos(lower(u.city), 'ford') > 0
  AND c.hourly_rate >= 9.70 AND c.hourly_rate <= 30
"""

LIST_CAREGIVERS_SQL = """
SELECT c.caregiver_user_id, u.email, u.given_name, u.surname, u.city, u.phone_number, c.gender,
       c.caregiving_type, c.hourly_rate
FROM caregivers c JOIN users u ON u.user_id = c.caregiver_user_id
"""

CAREGIVER_DETAILS_SQL = """
SELECT c.caregiver_user_id, u.given_name, u.surname, u.email, u.phone_number, u.city, c.gender,
       c.caregiving_type, c.hourly_rate, c.photo, u.profile_description, u.updated_at
FROM caregivers c JOIN users u ON u.user_id = c.caregiver_user_id
"""

CAREGIVER_APPLICATIONS_SQL = """
SELECT ap.application_id, ap.caregiver_user_id, ap.job_id, ap.date_applied, j.required_caregiving_type,
       j.other_requirements, j.date_posted, u.given_name || ' ' || u.surname AS member_name, u.city AS member_city
FROM applications ap
JOIN jobs j ON j.job_id = ap.job_id
JOIN members m ON m.member_user_id = j.member_user_id
JOIN users u ON u.user_id = j.member_user_id
WHERE ap.caregiver_user_id IN (SELECT caregiver_user_id FROM caregivers)
"""

CAREGIVER_APPOINTMENTS_SQL = """
SELECT a.appointment_id, a.caregiver_user_id, a.appointment_date, a.appointment_time, a.work_hours, a.status,
       u.given_name || ' ' || u.surname AS member_name, u.email AS member_email, u.phone_number AS member_phone,
       u.city AS member_city
FROM appointments a JOIN users u ON u.user_id = a.member_user_id
WHERE a.caregiver_user_id IN (SELECT caregiver_user_id FROM caregivers)
"""

CAREGIVER_ROSTER_SQL = """
SELECT u.user_id, u.given_name, u.surname FROM caregivers c JOIN users u ON u.user_id = c.caregiver_user_id
"""

SEARCH_JOBS_SQL = """
SELECT j.job_id, j.required_caregiving_type, j.other_requirements, j.date_posted, u.city AS member_city
FROM jobs j
JOIN members m ON m.member_user_id = j.member_user_id
JOIN users u ON u.user_id = j.member_user_id
WHERE lower(trim(j.required_caregiving_type)) = 'babysitter' AND j.date_posted >= DATE '2024-01-01'
ORDER BY j.date_posted DESC, j.job_id
LIMIT 100
"""

JOB_DETAILS_SQL = """
SELECT j.job_id, j.member_user_id, j.required_caregiving_type, j.other_requirements, j.date_posted,
       u.given_name || ' ' || u.surname AS member_name, u.email AS member_email, u.phone_number AS member_phone,
       u.city AS member_city
FROM jobs j
JOIN members m ON m.member_user_id = j.member_user_id
JOIN users u ON u.user_id = j.member_user_id
"""

MEMBER_JOBS_SQL = JOB_DETAILS_SQL

JOB_APPLICANTS_SQL = """
SELECT ap.job_id, ap.application_id, ap.caregiver_user_id, u.given_name, u.surname, u.email, u.phone_number,
       u.city, c.gender, c.caregiving_type, c.hourly_rate, c.photo, u.profile_description, ap.date_applied
FROM applications ap
JOIN jobs j ON j.job_id = ap.job_id
JOIN caregivers c ON c.caregiver_user_id = ap.caregiver_user_id
JOIN users u ON u.user_id = ap.caregiver_user_id
"""

JOB_APPLICANT_REVIEW_SQL = """
WITH header AS (
  SELECT j.job_id,
         array_to_string(list_transform(string_split(j.required_caregiving_type, ' '),
                                        lambda w: upper(w[1]) || lower(w[2:])), ' ') AS job_type,
         j.date_posted, u.given_name || ' ' || u.surname AS poster_name
  FROM jobs j JOIN users u ON u.user_id = j.member_user_id
), lines AS (
  SELECT ap.job_id, ap.application_id, ap.date_applied, ap.application_status, ap.cover_letter,
         ap.caregiver_user_id, u.given_name, u.surname, u.email, u.phone_number, u.city, c.gender,
         c.caregiving_type, c.hourly_rate,
         CASE WHEN c.rating IS NULL OR c.rating = 0 THEN 'N/A' ELSE CAST(c.rating AS VARCHAR) END AS rating_label
  FROM applications ap
  JOIN caregivers c ON c.caregiver_user_id = ap.caregiver_user_id
  JOIN users u ON u.user_id = ap.caregiver_user_id
)
SELECT h.job_id, h.job_type, h.date_posted, h.poster_name,
       (SELECT count(*) FROM lines l2 WHERE l2.job_id = h.job_id) AS applicant_count,
       l.application_id, l.date_applied, l.application_status, l.cover_letter, l.caregiver_user_id,
       l.given_name, l.surname, l.email, l.phone_number, l.city, l.gender, l.caregiving_type, l.hourly_rate,
       l.rating_label
FROM header h LEFT JOIN lines l ON l.job_id = h.job_id
"""

APPLICATION_DETAILS_SQL = """
SELECT ap.application_id, ap.caregiver_user_id, ap.job_id, ap.date_applied, j.required_caregiving_type,
       j.other_requirements, j.date_posted, j.member_user_id,
       mu.given_name || ' ' || mu.surname AS member_name, mu.email AS member_email,
       mu.phone_number AS member_phone, mu.city AS member_city,
       cu.given_name || ' ' || cu.surname AS caregiver_name, cu.email AS caregiver_email,
       cu.phone_number AS caregiver_phone, cu.city AS caregiver_city, c.hourly_rate
FROM applications ap
JOIN jobs j ON j.job_id = ap.job_id
JOIN members m ON m.member_user_id = j.member_user_id
JOIN caregivers c ON c.caregiver_user_id = ap.caregiver_user_id
JOIN users mu ON mu.user_id = j.member_user_id
JOIN users cu ON cu.user_id = ap.caregiver_user_id
"""

LIST_OPEN_JOBS_SQL = """
SELECT j.job_id, j.required_caregiving_type, j.other_requirements, j.date_posted, j.status, j.dependent_age,
       j.preferred_time_start, j.preferred_time_end, j.frequency, j.duration,
       u.given_name || ' ' || u.surname AS member_name, u.city AS member_city
FROM jobs j JOIN users u ON u.user_id = j.member_user_id
WHERE lower(trim(j.status)) = 'open'
"""

APPOINTMENT_DETAILS_SQL = """
SELECT a.appointment_id, a.appointment_date, a.appointment_time, a.work_hours, a.status, a.caregiver_user_id,
       a.member_user_id, cu.given_name || ' ' || cu.surname AS caregiver_name, cu.email AS caregiver_email,
       cu.phone_number AS caregiver_phone, cu.city AS caregiver_city,
       mu.given_name || ' ' || mu.surname AS member_name, mu.email AS member_email,
       mu.phone_number AS member_phone, mu.city AS member_city, c.hourly_rate, c.caregiving_type
FROM appointments a
JOIN caregivers c ON c.caregiver_user_id = a.caregiver_user_id
JOIN users cu ON cu.user_id = a.caregiver_user_id
JOIN users mu ON mu.user_id = a.member_user_id
"""

MEMBER_APPOINTMENTS_SQL = APPOINTMENT_DETAILS_SQL + """WHERE a.status = 'pending'
  AND a.member_user_id IN (SELECT member_user_id FROM members)
"""

MEMBER_SCHEDULE_SQL = """
SELECT a.appointment_id, a.member_user_id, a.appointment_date, a.appointment_time,
       coalesce(a.work_hours, 0) AS work_hours, a.status, a.total_cost, a.caregiver_user_id,
       u.given_name AS caregiver_given_name, u.surname AS caregiver_surname
FROM appointments a JOIN users u ON u.user_id = a.caregiver_user_id
"""

LIST_APPOINTMENTS_SQL = """
SELECT a.appointment_id, a.appointment_date, a.appointment_time, a.work_hours, a.status,
       cu.given_name || ' ' || cu.surname AS caregiver_name, mu.given_name || ' ' || mu.surname AS member_name
FROM appointments a
JOIN users cu ON cu.user_id = a.caregiver_user_id
JOIN users mu ON mu.user_id = a.member_user_id
"""

APPOINTMENT_RECORDS_SQL = """
SELECT appointment_id, caregiver_user_id, member_user_id, appointment_date, appointment_time, work_hours, status
FROM appointments
"""

LIST_MEMBERS_SQL = """
SELECT m.member_user_id, u.email, u.given_name, u.surname, u.city, u.phone_number
FROM members m JOIN users u ON u.user_id = m.member_user_id
"""

MEMBER_DETAILS_SQL = """
SELECT m.member_user_id, u.email, u.given_name, u.surname, u.city, u.phone_number, u.profile_description,
       m.house_rules, m.dependent_description
FROM members m JOIN users u ON u.user_id = m.member_user_id
"""

PRIMARY_ADDRESSES_SQL = """
SELECT member_user_id, address_id, house_number, street, town, true AS is_primary
FROM (SELECT *, row_number() OVER (PARTITION BY member_user_id ORDER BY address_id) AS rn
      FROM addresses WHERE is_primary)
WHERE rn = 1
"""

LIST_ADDRESSES_SQL = """
SELECT a.address_id, a.house_number, a.street, a.town, u.given_name || ' ' || u.surname AS member_name
FROM addresses a JOIN users u ON u.user_id = a.member_user_id
"""

MEMBER_ROSTER_SQL = """
SELECT u.user_id, u.given_name, u.surname FROM members m JOIN users u ON u.user_id = m.member_user_id
"""

DISTINCT_CITIES_SQL = """
SELECT lower(rtrim(city)) AS city_key, min(city) AS city FROM users GROUP BY 1
"""

JOB_LISTING_PAGES_SQL = """
WITH listed AS (
  SELECT job_id, date_posted, row_number() OVER (ORDER BY date_posted DESC, job_id) - 1 AS place
  FROM jobs
  WHERE member_user_id IN (SELECT member_user_id FROM members) AND member_user_id IN (SELECT user_id FROM users)
)
SELECT place // 100 + 1 AS page, count(*) AS jobs, arg_min(date_posted, place) AS first_date,
       arg_min(job_id, place) AS first_job_id, arg_max(date_posted, place) AS last_date,
       arg_max(job_id, place) AS last_job_id
FROM listed GROUP BY 1
"""
