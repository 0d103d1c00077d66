"""The maintenance script: four parameterised changes, then the ten reports.

Each change is a pure snapshot-to-snapshot function that also reports how
many rows it touched. Parameters left out are chosen from the data (the most
frequent name pair, poster or street) with scalar subqueries, so the choice
stays inside the Spark plan.
"""

from __future__ import annotations

import logging
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.text import norm, rtrim_lower
from carelake.operators.cascade import cascade_delete, delete_users_everywhere
from carelake.plans.common import most_common
from carelake.plans.reports import REPORTS
from carelake.session import new_run_dir
from carelake.sources.snapshots import write_snapshot, write_table
from carelake.tables import Tables, load_tables

DEFAULT_PHONE = "01234567890"

log = logging.getLogger(__name__)


def _name_match(given: Column, surname: Column) -> Column:
    return (rtrim_lower("given_name") == F.lower(F.rtrim(given))) & (rtrim_lower("surname") == F.lower(F.rtrim(surname)))


def _lit_or(value: str | None, fallback: Column) -> Column:
    return F.lit(value) if value is not None else fallback


def set_phone_by_name(t: Tables, given_name: str | None = None, surname: str | None = None,
                      phone: str = DEFAULT_PHONE) -> tuple[Tables, DataFrame]:
    """Set the phone of every user with the name (any case, trailing spaces ignored).

    Without a name, the most frequent stored (given_name, surname) pair is used.
    Returns the new snapshot and the changed users (user_id, new phone_number).
    """
    dg, ds = most_common(t.users, F.col("given_name"), F.col("surname"))
    match = _name_match(_lit_or(given_name, dg), _lit_or(surname, ds))
    users = t.users.withColumn("_hit", match)
    updated = users.select(*[F.when(F.col("_hit"), F.lit(phone)).otherwise(F.col(c)).alias(c)
                             if c == "phone_number" else F.col(c) for c in t.users.columns])
    changed = users.where("_hit").select("user_id", F.lit(phone).alias("phone_number"))
    return t.with_tables(users=updated), changed


def commission_rates(rate: Column, threshold, flat, factor, rate_scale: int) -> tuple[Column, Column, Column]:
    """(step-1 rate, final rate, rounded old rate) of the two-step commission."""
    th, fl, fa = (F.lit(Decimal(str(x))) for x in (threshold, flat, factor))
    r0 = F.round(rate, rate_scale)
    r1 = F.when(r0 < th, F.round(r0 + fl, rate_scale)).otherwise(r0)
    r2 = F.when(r1 >= th, F.round(r1 * fa, rate_scale)).otherwise(r1)
    return r1, r2, r0


def apply_commission(t: Tables, threshold=10, flat="0.30", factor="1.10", rate_scale: int = 2
                     ) -> tuple[Tables, DataFrame]:
    """Add ``flat`` to rates below ``threshold``, then multiply rates at or above it by ``factor``.

    The second step sees the first step's result, so 9.75 becomes 10.05 and
    then 11.06. Each step rounds half-up to ``rate_scale`` decimals. Returns
    the new snapshot and per caregiver: old_rate, new_rate, and whether each
    step changed it.
    """
    r1, r2, r0 = commission_rates(F.col("hourly_rate"), threshold, flat, factor, rate_scale)
    th = F.lit(Decimal(str(threshold)))
    rates = t.caregivers.select(
        "*", F.col("hourly_rate").alias("old_rate"), r2.cast("decimal(10,2)").alias("new_rate"),
        (r0 < th).alias("_step1"), (r1 >= th).alias("_step2"))
    updated = rates.select(*[F.col("new_rate").alias(c) if c == "hourly_rate" else F.col(c)
                             for c in t.caregivers.columns])
    report = rates.select("caregiver_user_id", "old_rate", "new_rate", "_step1", "_step2")
    return t.with_tables(caregivers=updated), report


def delete_jobs_by_poster(t: Tables, given_name: str | None = None, surname: str | None = None
                          ) -> tuple[Tables, DataFrame, DataFrame]:
    """Delete every job posted by members with the name (any case), with its applications.

    Without a name, the poster name pair (lower-cased) with the most jobs is
    used, the smallest pair on ties. Returns the new snapshot, per deleted
    job its ``applications_deleted``, and rows deleted per table.
    """
    posters = (t.jobs.select("job_id", "member_user_id")
               .join(t.members.select("member_user_id"), "member_user_id", "left_semi")
               .join(t.users.select(F.col("user_id").alias("member_user_id"), "given_name", "surname"),
                     "member_user_id"))
    dg, ds = most_common(posters, F.lower("given_name"), F.lower("surname"))
    g = F.lower(F.lit(given_name)) if given_name is not None else dg
    s = F.lower(F.lit(surname)) if surname is not None else ds
    hit = posters.where((F.lower("given_name") == g) & (F.lower("surname") == s)).select("job_id").distinct()
    apps = t.applications.join(hit, "job_id", "left_semi").groupBy("job_id").agg(F.count(F.lit(1)).alias("applications_deleted"))
    per_job = (hit.join(apps, "job_id", "left")
               .select("job_id", F.coalesce("applications_deleted", F.lit(0)).cast("bigint")
                       .alias("applications_deleted")))
    new, counts = cascade_delete(t, "jobs", hit)
    return new, per_job, counts


def delete_users_by_street(t: Tables, street: str | None = None) -> tuple[Tables, DataFrame]:
    """Delete the users behind any address on the street, with every dependent row.

    Streets match ignoring case and spaces at both ends. Without a street, the
    most common one is used. Returns the new snapshot and rows deleted per table.
    """
    key = norm(F.lit(street)) if street is not None else most_common(t.addresses, norm("street"))[0]
    owners = (t.addresses.where(norm("street") == key).select(F.col("member_user_id").alias("user_id"))
              .join(t.members.select(F.col("member_user_id").alias("user_id")), "user_id", "left_semi")
              .distinct())
    return delete_users_everywhere(t, owners)


def _count(df: DataFrame) -> int:
    return int(df.count())


def maintenance_and_reports(spark: SparkSession, t: Tables, run_dir: str, phone_name: tuple | None = None,
                            phone: str = DEFAULT_PHONE, commission: tuple = (10, "0.30", "1.10"),
                            poster: tuple | None = None, street: str | None = None, status: str = "confirmed"
                            ) -> DataFrame:
    """Apply the four changes in order, each to the previous snapshot, then run the ten reports.

    Every changed snapshot is written under ``run_dir`` before the next step
    reads it, and every report's rows are kept under ``run_dir/reports``. A
    step that fails leaves its input unchanged and the rest still run.
    Returns one row per step or report: step, kind, row_count (NULL if it failed).
    """
    results: list[tuple[str, str, int | None]] = []

    def step(name, fn, changed_tables):
        nonlocal t
        try:
            new, touched = fn(t)
            t = write_snapshot(new, f"{run_dir}/{name}", changed_tables)
            results.append((name, "change", touched))
        except Exception:
            log.exception("maintenance step %s failed; its input is kept", name)
            results.append((name, "change", None))

    def phone_step(cur: Tables):
        g, s = phone_name or (None, None)
        new, changed = set_phone_by_name(cur, g, s, phone)
        changed = write_table(changed, f"{run_dir}/set_phone_by_name", "changed")
        return new, _count(changed)

    def commission_step(cur: Tables):
        new, report = apply_commission(cur, *commission)
        report = write_table(report, f"{run_dir}/apply_commission", "rates")
        counts = report.agg(F.sum(F.col("_step1").cast("int")), F.sum(F.col("_step2").cast("int"))).first()
        return new, int((counts[0] or 0) + (counts[1] or 0))

    def poster_step(cur: Tables):
        g, s = poster or (None, None)
        new, _, counts = delete_jobs_by_poster(cur, g, s)
        counts = write_table(counts, f"{run_dir}/delete_jobs_by_poster", "counts")
        return new, int(counts.agg(F.sum("rows_deleted")).first()[0] or 0)

    def street_step(cur: Tables):
        new, counts = delete_users_by_street(cur, street)
        counts = write_table(counts, f"{run_dir}/delete_users_by_street", "counts")
        return new, int(counts.agg(F.sum("rows_deleted")).first()[0] or 0)

    step("set_phone_by_name", phone_step, ("users",))
    step("apply_commission", commission_step, ("caregivers",))
    step("delete_jobs_by_poster", poster_step, ("jobs", "applications"))
    step("delete_users_by_street", street_step, None)
    for name, report in REPORTS:
        kwargs = {"status": status} if "status" in report.__code__.co_varnames else {}
        try:
            results.append((name, "report", _count(write_table(report(t, **kwargs), f"{run_dir}/reports", name))))
        except Exception:
            log.exception("report %s failed; the others still run", name)
            results.append((name, "report", None))
    return spark.createDataFrame(results, "step string, kind string, row_count bigint")


def run_set_phone_by_name(spark: SparkSession, path: str) -> DataFrame:
    new, changed = set_phone_by_name(load_tables(spark, path))
    run = new_run_dir(spark, "set_phone_by_name")
    saved = write_table(changed, run, "changed")
    write_snapshot(new, run, ("users",))
    return saved


def run_apply_commission(spark: SparkSession, path: str) -> DataFrame:
    new, report = apply_commission(load_tables(spark, path))
    run = new_run_dir(spark, "apply_commission")
    write_snapshot(new, run, ("caregivers",))
    return report.select("caregiver_user_id", "old_rate", "new_rate")


def run_delete_jobs_by_poster(spark: SparkSession, path: str) -> DataFrame:
    new, per_job, _ = delete_jobs_by_poster(load_tables(spark, path))
    run = new_run_dir(spark, "delete_jobs_by_poster")
    saved = write_table(per_job, run, "deleted_jobs")
    write_snapshot(new, run, ("jobs", "applications"))
    return saved


def run_delete_users_by_street(spark: SparkSession, path: str) -> DataFrame:
    new, counts = delete_users_by_street(load_tables(spark, path))
    run = new_run_dir(spark, "delete_users_by_street")
    saved = write_table(counts, run, "counts")
    write_snapshot(new, run)
    return saved


def run_maintenance_and_reports(spark: SparkSession, path: str) -> DataFrame:
    return maintenance_and_reports(spark, load_tables(spark, path), new_run_dir(spark, "maintenance_and_reports"))


# Reference SQL (DuckDB dialect), used by the test suite.

SET_PHONE_BY_NAME_SQL = """
WITH pair AS (
  SELECT given_name, surname FROM users GROUP BY 1, 2 ORDER BY count(*) DESC, 1, 2 LIMIT 1
)
SELECT u.user_id, '01234567890' AS phone_number FROM users u, pair p
WHERE lower(rtrim(u.given_name)) = lower(rtrim(p.given_name)) AND lower(rtrim(u.surname)) = lower(rtrim(p.surname))
"""

APPLY_COMMISSION_SQL = """
WITH s1 AS (
  SELECT caregiver_user_id, hourly_rate AS old_rate,
         CASE WHEN hourly_rate < 10 THEN round(hourly_rate + 0.30, 2) ELSE hourly_rate END AS r1
  FROM caregivers
)
SELECT caregiver_user_id, old_rate,
       CAST(CASE WHEN r1 >= 10 THEN round(r1 * 1.10, 2) ELSE r1 END AS DECIMAL(10,2)) AS new_rate
FROM s1
"""

DELETE_JOBS_BY_POSTER_SQL = """
WITH posters AS (
  SELECT j.job_id, lower(u.given_name) AS g, lower(u.surname) AS s
  FROM jobs j JOIN members m ON m.member_user_id = j.member_user_id JOIN users u ON u.user_id = j.member_user_id
), pair AS (SELECT g, s FROM posters GROUP BY 1, 2 ORDER BY count(*) DESC, 1, 2 LIMIT 1)
SELECT DISTINCT p.job_id, (SELECT count(*) FROM applications a WHERE a.job_id = p.job_id) AS applications_deleted
FROM posters p JOIN pair USING (g, s)
"""
