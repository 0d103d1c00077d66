"""Business reports on retention, hiring, booking demand, workload and matching."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.functions.text import enum_eq, norm
from carelake.functions.values import hours_ok, time_key
from carelake.operators.ids import dense_rank_by
from carelake.plans.appointments import judge_bookings, live_status
from carelake.tables import Tables, load_tables, read_table

DAY_SECONDS = 86400
# A time of day with one or two hour digits and optional seconds.
LOOSE_TIME = "^([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?$"
GUARDS = ("invalid_input", "member_not_found", "caregiver_not_found", "past_date", "slot_conflict")
CANDIDATES_PER_JOB = 10


def _held(status: str = "status") -> Column:
    """Appointments that took place or will: confirmed or completed."""
    return norm(status).isin("confirmed", "completed")


def caregiver_day_load(appointments: DataFrame) -> DataFrame:
    """Seconds booked, seconds covered and the most appointments at once, per caregiver and day.

    Starts and ends are summed per second first, so the running count reads
    at most 86,401 rows for a caregiver's day, however many bookings it has.
    """
    clock = F.split(time_key("appointment_time"), ":")
    start = clock[0].cast("long") * 3600 + clock[1].cast("long") * 60 + clock[2].cast("long")
    spans = (appointments.where(hours_ok("work_hours") & F.col("appointment_time").rlike(LOOSE_TIME)
                                & live_status("status", null_is_live=False))
             .select("caregiver_user_id", "appointment_date", start.alias("s"),
                     (start + (F.col("work_hours") * 3600).cast("long")).alias("e")))
    key = ["caregiver_user_id", "day"]
    today = F.struct(F.col("appointment_date").alias("day"), F.col("s").alias("s"),
                     F.least("e", F.lit(DAY_SECONDS)).alias("e"))
    tomorrow = F.when(F.col("e") > DAY_SECONDS, F.struct(
        F.date_add("appointment_date", 1).alias("day"), F.lit(0).cast("long").alias("s"),
        (F.col("e") - DAY_SECONDS).alias("e")))
    parts = (spans.select("caregiver_user_id", F.explode(F.array_compact(F.array(today, tomorrow))).alias("p"))
             .select("caregiver_user_id", "p.*"))
    edges = F.array(F.struct(F.col("s").alias("at"), F.lit(1).alias("d")),
                    F.struct(F.col("e").alias("at"), F.lit(-1).alias("d")))
    changes = (parts.select(*key, F.explode(edges).alias("x")).groupBy(*key, F.col("x.at").alias("at"))
               .agg(F.sum("x.d").alias("d")))
    order = Window.partitionBy(*key).orderBy("at")
    running = changes.select(*key, F.sum("d").over(order).alias("n"),
                             (F.lead("at").over(order) - F.col("at")).alias("seconds"))
    return running.groupBy(*key).agg(
        F.sum(F.col("n") * F.col("seconds")).alias("booked_seconds"),
        F.sum(F.when(F.col("n") > 0, F.col("seconds"))).alias("covered_seconds"),
        F.max("n").alias("peak"))


def run_caregiver_day_load(spark: SparkSession, path: str) -> DataFrame:
    return caregiver_day_load(read_table(spark, path, "appointments"))


def hiring_funnel(t: Tables) -> DataFrame:
    """Jobs posted, applied for, accepted and booked, per posting month and care type.

    A job is booked when an applicant has a held appointment with its poster
    on or after the application; the latest such date per pair decides that.
    """
    meetings = (t.appointments.where(_held()).groupBy("caregiver_user_id", "member_user_id")
                .agg(F.max("appointment_date").alias("_last")))
    applied = (t.applications.groupBy("job_id", "caregiver_user_id")
               .agg(F.min("date_applied").alias("_first"),
                    F.max(F.coalesce(enum_eq("application_status", "accepted"), F.lit(False))).alias("_accepted")))
    per_job = (applied.join(t.jobs.select("job_id", "member_user_id"), "job_id")
               .join(meetings, ["caregiver_user_id", "member_user_id"], "left")
               .groupBy("job_id")
               .agg(F.min("_first").alias("_first"), F.max("_accepted").alias("_accepted"),
                    F.max(F.coalesce(F.col("_last") >= F.col("_first"), F.lit(False))).alias("_booked")))
    return (t.jobs.select("job_id", F.trunc("date_posted", "month").alias("posted_month"), "date_posted",
                          norm("required_caregiving_type").alias("caregiving_type"))
            .join(per_job, "job_id", "left").groupBy("posted_month", "caregiving_type")
            .agg(F.count(F.lit(1)).alias("posted"), F.count("_first").alias("applied"),
                 F.count_if("_accepted").alias("accepted"), F.count_if("_booked").alias("booked"),
                 F.avg(F.datediff("_first", "date_posted")).alias("avg_days_to_apply")))


def run_hiring_funnel(spark: SparkSession, path: str) -> DataFrame:
    return hiring_funnel(load_tables(spark, path))


def member_booking_history(t: Tables, requests: DataFrame) -> DataFrame:
    """Bookings requested, accepted and rejected by reason, per member and month of the request.

    A booking must not lie before the day it was requested on.
    """
    judged = judge_bookings(t, requests, F.to_date("requested_at"))
    return (judged.groupBy("member_user_id", F.to_date(F.trunc("requested_at", "month")).alias("month"))
            .agg(F.count(F.lit(1)).alias("requested"), F.count_if(F.col("outcome") == "ok").alias("accepted"),
                 *[F.count_if(F.col("outcome") == g).alias(g) for g in GUARDS]))


def run_member_booking_history(spark: SparkSession, path: str) -> DataFrame:
    return member_booking_history(load_tables(spark, path), read_table(spark, path, "booking_requests"))


def member_retention(appointments: DataFrame) -> DataFrame:
    """Cohorts by month of the first held appointment, and the share active in each later month.

    One shuffle gathers each member's distinct months; everything after it
    works on cohorts and months only.
    """
    month = F.year("appointment_date") * 12 + F.month("appointment_date") - 1
    members = (appointments.where(_held()).groupBy("member_user_id")
               .agg(F.collect_set(month).alias("months")).withColumn("cohort", F.array_min("months")))
    active = (members.select("cohort", F.explode("months").alias("m"))
              .groupBy("cohort", (F.col("m") - F.col("cohort")).alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active")))
    last = active.agg(F.max(F.col("cohort") + F.col("months_since")).alias("last")).scalar()
    grid = (active.where("months_since = 0")
            .select("cohort", F.col("active").alias("cohort_size"),
                    F.explode(F.sequence(F.lit(0), last - F.col("cohort"))).alias("months_since")))
    active_members = F.coalesce("active", F.lit(0)).cast("bigint")
    return (grid.join(active, ["cohort", "months_since"], "left")
            .select(F.make_date(F.floor(F.col("cohort") / 12).cast("int"), F.col("cohort") % 12 + 1, F.lit(1))
                    .alias("cohort_month"), "months_since", "cohort_size", active_members.alias("active_members"),
                    (active_members / F.col("cohort_size")).alias("retention")))


def run_member_retention(spark: SparkSession, path: str) -> DataFrame:
    return member_retention(read_table(spark, path, "appointments"))


def open_job_candidates(t: Tables, per_job: int = CANDIDATES_PER_JOB) -> DataFrame:
    """The best-rated active caregivers of the right type and city for each open job, who have not applied yet.

    All caregivers get one global rank in order of pool (type and city) and
    preference, so a pool is a run of consecutive ranks. A job only looks up
    as many ranks as it needs: ``per_job`` plus one for each caregiver it has
    to leave out. No job meets its whole pool, and no pool is one group.
    """
    homes = t.users.select("user_id", norm("city").alias("city"))
    pool = ["type", "city"]
    carers = (t.caregivers.where("is_active")
              .join(homes.withColumnRenamed("user_id", "caregiver_user_id"), "caregiver_user_id")
              .select("caregiver_user_id", norm("caregiving_type").alias("type"), "city", "rating", "total_reviews",
                      "hourly_rate"))
    ranked = dense_rank_by(carers, F.col("type"), F.col("city"), F.col("rating").desc_nulls_last(),
                           F.col("total_reviews").desc_nulls_last(), F.col("caregiver_user_id"))
    pools = ranked.groupBy(*pool).agg(F.min("_rank").alias("_from"), F.max("_rank").alias("_to"))
    applied = t.applications.select("job_id", "caregiver_user_id").distinct()
    left_out = applied.groupBy("job_id").agg(F.count(F.lit(1)).alias("_applied"))
    jobs = (t.jobs.where(enum_eq("status", "open"))
            .select("job_id", "member_user_id", norm("required_caregiving_type").alias("type"))
            .join(homes.withColumnRenamed("user_id", "member_user_id"), "member_user_id")
            .join(pools, pool).join(left_out, "job_id", "left"))
    # One more for the poster, who may be a caregiver too.
    last = F.least("_to", F.col("_from") + per_job + F.coalesce("_applied", F.lit(0)))
    choices = (jobs.select("job_id", "member_user_id", F.explode(F.sequence("_from", last)).alias("_rank"))
               .join(ranked, "_rank").where(F.col("caregiver_user_id") != F.col("member_user_id"))
               .join(applied, ["job_id", "caregiver_user_id"], "left_anti"))
    order = Window.partitionBy("job_id").orderBy("_rank")
    return (choices.withColumn("candidate_rank", F.row_number().over(order)).where(F.col("candidate_rank") <= per_job)
            .select("job_id", "candidate_rank", "caregiver_user_id", "rating", "total_reviews", "hourly_rate"))


def run_open_job_candidates(spark: SparkSession, path: str) -> DataFrame:
    return open_job_candidates(load_tables(spark, path))


# Reference SQL, compared with the reports above in the tests.

CAREGIVER_DAY_LOAD_SQL = """
WITH spans AS (
  SELECT appointment_id, caregiver_user_id AS c, appointment_date AS d,
         split_part(appointment_time, ':', 1)::BIGINT * 3600 + split_part(appointment_time, ':', 2)::BIGINT * 60
           + coalesce(nullif(split_part(appointment_time, ':', 3), ''), '0')::BIGINT AS s,
         (work_hours * 3600)::BIGINT AS len
  FROM appointments
  WHERE work_hours > 0 AND work_hours <= 24
    AND regexp_full_match(appointment_time, '([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?')
    AND lower(trim(status)) NOT IN ('cancelled', 'declined', 'completed')
), parts AS (
  SELECT c, d, s, least(s + len, 86400) AS e FROM spans
  UNION ALL SELECT c, d + 1, 0, s + len - 86400 FROM spans WHERE s + len > 86400
), starts AS (
  SELECT a.c, a.d, a.s, (SELECT count(*) FROM parts b WHERE b.c = a.c AND b.d = a.d AND b.s <= a.s AND b.e > a.s) AS n
  FROM (SELECT DISTINCT c, d, s FROM parts) a
), reach AS (
  SELECT c, d, s, e, max(e) OVER (PARTITION BY c, d ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS r
  FROM parts
)
SELECT c AS caregiver_user_id, d::DATE AS day, sum(e - s)::BIGINT AS booked_seconds,
       sum(greatest(e - greatest(s, coalesce(r, 0)), 0))::BIGINT AS covered_seconds,
       (SELECT max(n) FROM starts WHERE starts.c = reach.c AND starts.d = reach.d) AS peak
FROM reach GROUP BY c, d
"""

HIRING_FUNNEL_SQL = """
WITH followed AS (
  SELECT j.*, (SELECT min(date_applied) FROM applications a WHERE a.job_id = j.job_id) AS first_applied,
         EXISTS (SELECT 1 FROM applications a WHERE a.job_id = j.job_id AND lower(trim(a.application_status)) = 'accepted')
           AS is_accepted,
         j.job_id IN (SELECT a.job_id FROM applications a JOIN jobs k USING (job_id)
                      JOIN appointments p ON p.caregiver_user_id = a.caregiver_user_id
                        AND p.member_user_id = k.member_user_id AND p.appointment_date >= a.date_applied
                      WHERE lower(trim(p.status)) IN ('confirmed', 'completed')) AS is_booked
  FROM jobs j
)
SELECT date_trunc('month', date_posted)::DATE AS posted_month, lower(trim(required_caregiving_type)) AS caregiving_type,
       count(*) AS posted, count(first_applied) AS applied, count(*) FILTER (is_accepted) AS accepted,
       count(*) FILTER (is_booked) AS booked, avg(date_diff('day', date_posted, first_applied)) AS avg_days_to_apply
FROM followed GROUP BY 1, 2
"""

MEMBER_BOOKING_HISTORY_SQL = """
WITH judged AS (
  SELECT *, CASE
    WHEN work_hours IS NULL OR work_hours <= 0 OR work_hours > 24
      OR NOT regexp_full_match(appointment_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN 'invalid_input'
    WHEN member_user_id NOT IN (SELECT member_user_id FROM members) THEN 'member_not_found'
    WHEN caregiver_user_id NOT IN (SELECT caregiver_user_id FROM caregivers) THEN 'caregiver_not_found'
    WHEN appointment_date < requested_at::DATE THEN 'past_date'
    WHEN EXISTS (SELECT 1 FROM appointments a WHERE a.caregiver_user_id = r.caregiver_user_id
                 AND a.appointment_date = r.appointment_date
                 AND lower(trim(a.status)) NOT IN ('cancelled', 'declined', 'completed')
                 AND try_cast(CASE WHEN a.appointment_time LIKE '%:%:%' THEN a.appointment_time
                              ELSE a.appointment_time || ':00' END AS TIME) = try_cast(r.appointment_time AS TIME))
      THEN 'slot_conflict'
    ELSE 'ok' END AS pre
  FROM (SELECT DISTINCT * FROM booking_requests) r
), decided AS (
  SELECT *, CASE WHEN pre = 'ok' AND row_number() OVER (
      PARTITION BY pre, caregiver_user_id, appointment_date, appointment_time ORDER BY request_seq) > 1
    THEN 'slot_conflict' ELSE pre END AS outcome
  FROM judged
)
SELECT member_user_id, date_trunc('month', requested_at)::DATE AS month, count(*) AS requested,
       count(*) FILTER (outcome = 'ok') AS accepted,
       count(*) FILTER (outcome = 'invalid_input') AS invalid_input,
       count(*) FILTER (outcome = 'member_not_found') AS member_not_found,
       count(*) FILTER (outcome = 'caregiver_not_found') AS caregiver_not_found,
       count(*) FILTER (outcome = 'past_date') AS past_date,
       count(*) FILTER (outcome = 'slot_conflict') AS slot_conflict
FROM decided GROUP BY ALL
"""

MEMBER_RETENTION_SQL = """
WITH held AS (
  SELECT DISTINCT member_user_id AS m, date_trunc('month', appointment_date)::DATE AS month FROM appointments
  WHERE lower(trim(status)) IN ('confirmed', 'completed')
), cohorts AS (SELECT m, min(month) AS cohort_month FROM held GROUP BY m
), sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY 1
), grid AS (
  SELECT cohort_month, cohort_size,
         unnest(range(0, date_diff('month', cohort_month, (SELECT max(month) FROM held)) + 1)) AS months_since
  FROM sizes
)
SELECT cohort_month, months_since, cohort_size, count(h.m) AS active_members, count(h.m) / cohort_size AS retention
FROM grid LEFT JOIN (SELECT cohort_month, m, date_diff('month', cohort_month, month) AS months_since
                     FROM held JOIN cohorts USING (m)) h USING (cohort_month, months_since)
GROUP BY cohort_month, months_since, cohort_size
"""

OPEN_JOB_CANDIDATES_SQL = """
SELECT job_id, row_number() OVER (PARTITION BY job_id ORDER BY c.rating DESC NULLS LAST,
         c.total_reviews DESC NULLS LAST, c.caregiver_user_id) AS candidate_rank,
       c.caregiver_user_id, c.rating, c.total_reviews, c.hourly_rate
FROM jobs j JOIN users p ON p.user_id = j.member_user_id
JOIN caregivers c ON lower(trim(c.caregiving_type)) = lower(trim(j.required_caregiving_type)) AND c.is_active
JOIN users u ON u.user_id = c.caregiver_user_id AND lower(trim(u.city)) = lower(trim(p.city))
WHERE lower(trim(j.status)) = 'open' AND c.caregiver_user_id <> j.member_user_id
  AND NOT EXISTS (SELECT 1 FROM applications a WHERE a.job_id = j.job_id AND a.caregiver_user_id = c.caregiver_user_id)
QUALIFY candidate_rank <= 10
"""
