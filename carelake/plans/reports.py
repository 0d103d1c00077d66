"""The marketplace's standing reports.

Earnings and workload reports first aggregate appointments per caregiver id
(a map-side partial aggregate that absorbs skew from busy agency accounts),
then join the much smaller per-caregiver result to names and regroup by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.text import contains_ci, enum_eq, norm
from carelake.operators.pieces import containing
from carelake.plans.common import most_common_normalized, name_block
from carelake.session import shared_root
from carelake.tables import Tables, load_tables


def _with_status(appointments: DataFrame, status: str) -> DataFrame:
    return appointments.where(enum_eq("status", status))


def confirmed_appointment_parties(t: Tables, status: str = "confirmed") -> DataFrame:
    """Both parties' names, date and time of each appointment with ``status``."""
    appts = _with_status(t.appointments, status).select(
        "appointment_id", "caregiver_user_id", "member_user_id", "appointment_date", "appointment_time")
    return (appts
            .join(name_block(t.users, "caregiver_user_id", "caregiver"), "caregiver_user_id")
            .join(name_block(t.users, "member_user_id", "member"), "member_user_id")
            .select("appointment_id", "caregiver_given_name", "caregiver_surname",
                    "member_given_name", "member_surname", "appointment_date", "appointment_time"))


def jobs_mentioning(t: Tables, phrase: str = "soft-spoken", pieces: DataFrame | None = None) -> DataFrame:
    """Jobs whose requirements contain ``phrase`` as a case-insensitive literal substring.

    ``pieces`` is an optional table of the requirements' pieces by job_id (see :mod:`carelake.operators.pieces`).
    """
    return containing(t.jobs.select("job_id", "other_requirements"), "job_id", "other_requirements", phrase, pieces)


def work_hours_by_type(t: Tables, caregiving_type: str = "babysitter") -> DataFrame:
    """Every appointment of caregivers of one care type, with hours, date and caregiver names."""
    carers = t.caregivers.where(enum_eq("caregiving_type", caregiving_type)).select("caregiver_user_id")
    names = t.users.select(F.col("user_id").alias("caregiver_user_id"), "given_name", "surname")
    return (t.appointments.select("appointment_id", "caregiver_user_id", "work_hours", "appointment_date")
            .join(carers, "caregiver_user_id", "left_semi")
            .join(names, "caregiver_user_id")
            .select("appointment_id", "work_hours", "appointment_date", "given_name", "surname"))


def members_seeking_care(t: Tables, city: str | None = None, caregiving_type: str = "caregiver for elderly",
                         rule: str = "no pets") -> DataFrame:
    """Members in ``city`` whose house rules mention ``rule``, one row per job of ``caregiving_type``.

    Without a city, the most common city (trimmed, any case) is used.
    """
    city_key = F.lit(city.strip().lower()) if city else most_common_normalized(t.users, "city")
    people = t.users.where(norm("city") == city_key).select(
        F.col("user_id").alias("member_user_id"), "given_name", "surname", "city")
    rules = t.members.where(contains_ci("house_rules", rule)).select("member_user_id", "house_rules")
    jobs = t.jobs.where(enum_eq("required_caregiving_type", caregiving_type)).select(
        "job_id", "member_user_id", "required_caregiving_type")
    return (jobs.join(rules, "member_user_id").join(people, "member_user_id")
            .select("job_id", "member_user_id", "given_name", "surname", "city", "house_rules",
                    "required_caregiving_type"))


def application_counts(applications: DataFrame, name: str) -> DataFrame:
    """Applications per job (repeated pairs counted each)."""
    return applications.groupBy("job_id").agg(F.count(F.lit(1)).alias(name))


def applicants_per_job(t: Tables) -> DataFrame:
    """Applicants per job, zero included, with the poster's names and care type; busiest first."""
    poster = t.users.select(F.col("user_id").alias("member_user_id"), "given_name", "surname")
    counts = application_counts(t.applications, "applicant_count")
    return (t.jobs.select("job_id", "member_user_id", "required_caregiving_type")
            .join(poster, "member_user_id")
            .join(counts, "job_id", "left")
            .select("job_id", "given_name", "surname", "required_caregiving_type",
                    F.coalesce("applicant_count", F.lit(0)).cast("bigint").alias("applicant_count"))
            .orderBy(F.desc("applicant_count"), "job_id"))


def _per_caregiver(t: Tables, status: str) -> DataFrame:
    """Confirmed-work totals per caregiver id, before any name join."""
    return (_with_status(t.appointments, status)
            .groupBy("caregiver_user_id")
            .agg(F.sum("work_hours").alias("hours"),
                 F.sum("total_cost").alias("cost"),
                 F.count("total_cost").alias("priced"),
                 F.count(F.lit(1)).alias("n")))


def _named(t: Tables, per_caregiver: DataFrame) -> DataFrame:
    carers = t.caregivers.select("caregiver_user_id", "caregiving_type", "hourly_rate")
    names = t.users.select(F.col("user_id").alias("caregiver_user_id"), "given_name", "surname")
    return per_caregiver.join(carers, "caregiver_user_id").join(names, "caregiver_user_id")


def caregiver_total_hours(t: Tables, status: str = "confirmed") -> DataFrame:
    """Total confirmed hours per (given_name, surname, caregiving_type); namesakes merge."""
    keys = ["given_name", "surname", "caregiving_type"]
    return (_named(t, _per_caregiver(t, status))
            .groupBy(*keys)
            .agg(F.sum("hours").cast("decimal(14,2)").alias("total_work_hours"))
            .orderBy(F.desc("total_work_hours"), *keys))


def caregiver_average_pay(t: Tables, status: str = "confirmed") -> DataFrame:
    """Mean priced cost and count of confirmed appointments per name, type and rate."""
    keys = ["given_name", "surname", "caregiving_type", "hourly_rate"]
    return (_named(t, _per_caregiver(t, status))
            .groupBy(*keys)
            .agg(F.sum("cost").alias("cost"), F.sum("priced").alias("priced"),
                 F.sum("n").alias("appointment_count"))
            .select(*keys,
                    F.when(F.col("priced") > 0, F.col("cost") / F.col("priced"))
                    .cast("decimal(14,6)").alias("avg_appointment_cost"),
                    F.col("appointment_count").cast("bigint"))
            .orderBy(F.desc_nulls_last("avg_appointment_cost"), *keys))


def above_average_earners(t: Tables, status: str = "confirmed") -> DataFrame:
    """Name groups whose confirmed earnings are strictly above the mean earnings per caregiver id.

    The mean is taken over caregiver ids with at least one priced confirmed
    appointment. The per-id aggregate (one row per caregiver) is checkpointed
    once; the threshold subquery and the name regrouping both read it, so the
    appointments are scanned and aggregated once.
    """
    keys = ["given_name", "surname", "caregiving_type"]
    shared_root(t.appointments.sparkSession)
    per_id = _per_caregiver(t, status).checkpoint(eager=True)
    threshold = per_id.where(F.col("cost").isNotNull()).select(F.avg("cost")).scalar()
    return (_named(t, per_id)
            .groupBy(*keys)
            .agg(F.sum("cost").cast("decimal(20,2)").alias("total_earnings"))
            .where(F.col("total_earnings") > threshold)
            .orderBy(F.desc("total_earnings"), *keys))


def caregiver_total_cost(t: Tables, status: str = "confirmed") -> DataFrame:
    """Confirmed hours and stored cost per name, type and rate (cost is never recomputed)."""
    keys = ["given_name", "surname", "caregiving_type", "hourly_rate"]
    return (_named(t, _per_caregiver(t, status))
            .groupBy(*keys)
            .agg(F.sum("hours").cast("decimal(14,2)").alias("total_work_hours"),
                 F.sum("cost").cast("decimal(20,2)").alias("total_cost_to_pay"))
            .orderBy(F.desc_nulls_last("total_cost_to_pay"), *keys))


def application_feed(t: Tables, view: DataFrame | None = None) -> DataFrame:
    """Applications with caregiver and poster names, newest first.

    ``view`` is the view of applications with their applicants, if it is written already.
    """
    from carelake.plans.views import applications_with_applicants

    return ((applications_with_applicants(t) if view is None else view)
            .select("application_id", "job_id", "caregiver_given_name", "caregiver_surname", "caregiving_type",
                    "hourly_rate", "rating", "member_given_name", "member_surname", "application_status",
                    "date_applied")
            .orderBy(F.desc("date_applied"), "application_id"))


def caregiver_monthly_earnings(t: Tables, status: str = "confirmed") -> DataFrame:
    """Confirmed work per caregiver id and calendar month, for payout statements.

    Unlike the name-grouped reports, namesakes stay apart. One row per
    (caregiver id with a caregiver row, month of the appointment date):
    appointments, total hours, priced appointments and total stored cost
    (NULL costs skipped; NULL when none is priced).
    """
    monthly = (_with_status(t.appointments, status)
               .groupBy("caregiver_user_id", F.trunc("appointment_date", "month").alias("month"))
               .agg(F.count(F.lit(1)).alias("appointments"),
                    F.sum("work_hours").cast("decimal(14,2)").alias("total_work_hours"),
                    F.count("total_cost").alias("priced_appointments"),
                    F.sum("total_cost").cast("decimal(20,2)").alias("total_cost")))
    return (monthly.join(t.caregivers.select("caregiver_user_id").distinct(), "caregiver_user_id", "left_semi")
            .orderBy("caregiver_user_id", "month"))


REPORTS = (
    ("confirmed_appointment_parties", confirmed_appointment_parties),
    ("jobs_mentioning", jobs_mentioning),
    ("work_hours_by_type", work_hours_by_type),
    ("members_seeking_care", members_seeking_care),
    ("applicants_per_job", applicants_per_job),
    ("caregiver_total_hours", caregiver_total_hours),
    ("caregiver_average_pay", caregiver_average_pay),
    ("above_average_earners", above_average_earners),
    ("caregiver_total_cost", caregiver_total_cost),
    ("application_feed", application_feed),
)


def run_confirmed_appointment_parties(spark: SparkSession, path: str) -> DataFrame:
    return confirmed_appointment_parties(load_tables(spark, path))


def run_jobs_mentioning(spark: SparkSession, path: str) -> DataFrame:
    return jobs_mentioning(load_tables(spark, path))


def run_work_hours_by_type(spark: SparkSession, path: str) -> DataFrame:
    return work_hours_by_type(load_tables(spark, path))


def run_members_seeking_care(spark: SparkSession, path: str) -> DataFrame:
    return members_seeking_care(load_tables(spark, path))


def run_applicants_per_job(spark: SparkSession, path: str) -> DataFrame:
    return applicants_per_job(load_tables(spark, path))


def run_caregiver_total_hours(spark: SparkSession, path: str) -> DataFrame:
    return caregiver_total_hours(load_tables(spark, path))


def run_caregiver_average_pay(spark: SparkSession, path: str) -> DataFrame:
    return caregiver_average_pay(load_tables(spark, path))


def run_above_average_earners(spark: SparkSession, path: str) -> DataFrame:
    return above_average_earners(load_tables(spark, path))


def run_caregiver_total_cost(spark: SparkSession, path: str) -> DataFrame:
    return caregiver_total_cost(load_tables(spark, path))


def run_caregiver_monthly_earnings(spark: SparkSession, path: str) -> DataFrame:
    return caregiver_monthly_earnings(load_tables(spark, path))


def run_application_feed(spark: SparkSession, path: str) -> DataFrame:
    return application_feed(load_tables(spark, path))


# Reference SQL (DuckDB dialect) stating what each report returns, used by the
# test suite as an independent check over the same tables.

CONFIRMED_APPOINTMENT_PARTIES_SQL = """
SELECT a.appointment_id, cu.given_name AS caregiver_given_name, cu.surname AS caregiver_surname,
       mu.given_name AS member_given_name, mu.surname AS member_surname, a.appointment_date, a.appointment_time
FROM appointments a
JOIN users cu ON cu.user_id = a.caregiver_user_id
JOIN users mu ON mu.user_id = a.member_user_id
WHERE lower(trim(a.status)) = 'confirmed'
"""

JOBS_MENTIONING_SQL = """
SELECT job_id, other_requirements FROM jobs
WHERE strpos(lower(other_requirements), 'soft-spoken') > 0
"""

WORK_HOURS_BY_TYPE_SQL = """
SELECT a.appointment_id, a.work_hours, a.appointment_date, u.given_name, u.surname
FROM appointments a
JOIN caregivers c ON c.caregiver_user_id = a.caregiver_user_id
JOIN users u ON u.user_id = a.caregiver_user_id
WHERE lower(trim(c.caregiving_type)) = 'babysitter'
"""

MEMBERS_SEEKING_CARE_SQL = """
WITH top_city AS (
  SELECT lower(trim(city)) AS k FROM users GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
)
SELECT j.job_id, m.member_user_id, u.given_name, u.surname, u.city, m.house_rules, j.required_caregiving_type
FROM jobs j
JOIN members m ON m.member_user_id = j.member_user_id
JOIN users u ON u.user_id = m.member_user_id
WHERE lower(trim(u.city)) = (SELECT k FROM top_city)
  AND lower(trim(j.required_caregiving_type)) = 'caregiver for elderly'
  AND strpos(lower(m.house_rules), 'no pets') > 0
"""

APPLICANTS_PER_JOB_SQL = """
SELECT j.job_id, u.given_name, u.surname, j.required_caregiving_type,
       (SELECT count(*) FROM applications a WHERE a.job_id = j.job_id) AS applicant_count
FROM jobs j JOIN users u ON u.user_id = j.member_user_id
"""

_CONFIRMED_NAMED = """
FROM appointments a
JOIN caregivers c ON c.caregiver_user_id = a.caregiver_user_id
JOIN users u ON u.user_id = a.caregiver_user_id
WHERE lower(trim(a.status)) = 'confirmed'
"""

CAREGIVER_TOTAL_HOURS_SQL = f"""
SELECT u.given_name, u.surname, c.caregiving_type, CAST(sum(a.work_hours) AS DECIMAL(14,2)) AS total_work_hours
{_CONFIRMED_NAMED}
GROUP BY 1, 2, 3
"""

CAREGIVER_AVERAGE_PAY_SQL = f"""
SELECT u.given_name, u.surname, c.caregiving_type, c.hourly_rate,
       CAST(avg(a.total_cost) AS DECIMAL(14,6)) AS avg_appointment_cost,
       count(a.appointment_id) AS appointment_count
{_CONFIRMED_NAMED}
GROUP BY 1, 2, 3, 4
"""

ABOVE_AVERAGE_EARNERS_SQL = f"""
SELECT u.given_name, u.surname, c.caregiving_type, CAST(sum(a.total_cost) AS DECIMAL(20,2)) AS total_earnings
{_CONFIRMED_NAMED}
GROUP BY 1, 2, 3
HAVING sum(a.total_cost) > (
  SELECT avg(e) FROM (
    SELECT sum(total_cost) AS e FROM appointments
    WHERE lower(trim(status)) = 'confirmed' GROUP BY caregiver_user_id
  ) WHERE e IS NOT NULL)
"""

CAREGIVER_TOTAL_COST_SQL = f"""
SELECT u.given_name, u.surname, c.caregiving_type, c.hourly_rate,
       CAST(sum(a.work_hours) AS DECIMAL(14,2)) AS total_work_hours,
       CAST(sum(a.total_cost) AS DECIMAL(20,2)) AS total_cost_to_pay
{_CONFIRMED_NAMED}
GROUP BY 1, 2, 3, 4
"""

APPLICATION_FEED_SQL = """
SELECT ap.application_id, ap.job_id, cu.given_name AS caregiver_given_name, cu.surname AS caregiver_surname,
       c.caregiving_type, c.hourly_rate, c.rating, mu.given_name AS member_given_name,
       mu.surname AS member_surname, ap.application_status, ap.date_applied
FROM applications ap
JOIN jobs j ON j.job_id = ap.job_id
JOIN members m ON m.member_user_id = j.member_user_id
JOIN caregivers c ON c.caregiver_user_id = ap.caregiver_user_id
JOIN users cu ON cu.user_id = ap.caregiver_user_id
JOIN users mu ON mu.user_id = j.member_user_id
"""

CAREGIVER_MONTHLY_EARNINGS_SQL = """
SELECT a.caregiver_user_id, date_trunc('month', a.appointment_date)::DATE AS month, count(*) AS appointments,
       CAST(sum(a.work_hours) AS DECIMAL(14,2)) AS total_work_hours, count(a.total_cost) AS priced_appointments,
       CAST(sum(a.total_cost) AS DECIMAL(20,2)) AS total_cost
FROM appointments a
WHERE lower(trim(a.status)) = 'confirmed'
  AND a.caregiver_user_id IN (SELECT caregiver_user_id FROM caregivers)
GROUP BY 1, 2
"""
