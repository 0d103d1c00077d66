"""Job postings: post, import, patch and delete jobs on behalf of members."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.text import canonical_enum, in_domain_any_case, in_domain_exact
from carelake.operators.batch import exists_in, first_failure, first_per_key, last_non_null
from carelake.operators.cascade import cascade_delete
from carelake.operators.ids import assign_ids, high_water_mark
from carelake.plans.accounts import rows_for
from carelake.schema import CARE_TYPES, FREQUENCIES
from carelake.session import new_run_dir
from carelake.sources.snapshots import materialize, write_snapshot, write_table
from carelake.tables import Tables, load_tables

DEFAULT_AS_OF = dt.date(2024, 1, 1)


def _number(t: Tables, accepted: DataFrame, as_of) -> DataFrame:
    return (assign_ids(accepted, "request_seq", "job_id", high_water_mark(t.jobs, "job_id"))
            .withColumn("date_posted", F.lit(str(as_of)).cast("date")))


def post_jobs(t: Tables, requests: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Post jobs dated ``as_of`` with status open and frequency 'as needed'.

    Guards: invalid_input (care type not exactly in its domain),
    member_not_found. Returns requests with ``outcome`` and the new ``job_id``.
    """
    reqs = exists_in(requests.dropDuplicates(["request_seq"]), t.members, "member_user_id", "member_user_id", "_m")
    judged = reqs.withColumn("outcome", first_failure([
        ("invalid_input", ~F.coalesce(in_domain_exact("required_caregiving_type", CARE_TYPES), F.lit(False))),
        ("member_not_found", ~F.col("_m")),
    ]))
    ok = _number(t, judged.where(F.col("outcome") == "ok"), as_of)
    ok = ok.withColumn("status", F.lit("open")).withColumn("frequency", F.lit("as needed"))
    return ok.unionByName(judged.where(F.col("outcome") != "ok"), allowMissingColumns=True)


def import_jobs(t: Tables, requests: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Insert fully described open jobs dated ``as_of``, applying only the table rules.

    ``constraint_violation`` when the member is unknown, the type or frequency
    is outside its domain (any case), the age is outside 0-200 or the start is
    not before the end (NULLs pass).
    """
    reqs = exists_in(requests.dropDuplicates(["request_seq"]), t.members, "member_user_id", "member_user_id", "_m")
    broken = (~F.col("_m")
              | ~F.coalesce(in_domain_any_case("required_caregiving_type", CARE_TYPES), F.lit(False))
              | ~F.coalesce(in_domain_any_case("frequency", FREQUENCIES), F.lit(True))
              | F.coalesce((F.col("dependent_age") < 0) | (F.col("dependent_age") > 200), F.lit(False))
              | F.coalesce(F.col("preferred_time_start") >= F.col("preferred_time_end"), F.lit(False)))
    judged = reqs.withColumn("outcome", first_failure([("constraint_violation", broken)]))
    ok = (_number(t, judged.where(F.col("outcome") == "ok"), as_of)
          .withColumn("status", F.lit("open"))
          .withColumn("required_caregiving_type", canonical_enum("required_caregiving_type", CARE_TYPES))
          .withColumn("frequency", canonical_enum("frequency", FREQUENCIES)))
    return ok.unionByName(judged.where(F.col("outcome") != "ok"), allowMissingColumns=True)


def _owner_checks(t: Tables, requests: DataFrame) -> DataFrame:
    """Attach each requested job's poster (``_owner``; NULL for an unknown job)."""
    wanted = requests.select("job_id").distinct()
    owners = (t.jobs.join(wanted, "job_id", "left_semi")
              .groupBy("job_id").agg(F.min("member_user_id").alias("_owner")))
    return requests.join(owners, "job_id", "left")


def patch_jobs(t: Tables, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Patch care type or requirements for the poster; an empty patch succeeds.

    Guards: invalid_input (type not exactly in its domain), not_found,
    forbidden (actor is not the poster). Returns (outcomes, new jobs).
    """
    reqs = _owner_checks(t, requests.dropDuplicates(["request_seq"]))
    judged = reqs.withColumn("outcome", first_failure([
        ("invalid_input", ~F.coalesce(in_domain_exact("required_caregiving_type", CARE_TYPES), F.lit(True))),
        ("not_found", F.col("_owner").isNull()),
        ("forbidden", ~F.coalesce(F.col("actor_user_id") == F.col("_owner"), F.lit(False))),
    ]))
    fields = ["required_caregiving_type", "other_requirements"]
    latest = last_non_null(judged.where(F.col("outcome") == "ok"), "job_id", fields)
    new = latest.select("job_id", *[F.col(f).alias(f"_p_{f}") for f in fields])
    jobs = t.jobs.join(new, "job_id", "left").select(
        *[F.coalesce(F.col(f"_p_{c}"), F.col(c)).alias(c) if c in fields else F.col(c) for c in t.jobs.columns])
    return judged.select("request_seq", "outcome", F.col("job_id").alias("row_id")), jobs


def delete_jobs(t: Tables, requests: DataFrame) -> tuple[Tables, DataFrame]:
    """Delete jobs and their applications for the poster.

    Guards: not_found, forbidden. After a successful delete, later requests for
    the same job get not_found. Returns (new snapshot, outcomes with
    ``applications_deleted``).
    """
    reqs = _owner_checks(t, requests.dropDuplicates(["request_seq"]))
    judged = reqs.withColumn("_pre", first_failure([
        ("not_found", F.col("_owner").isNull()),
        ("forbidden", ~F.coalesce(F.col("actor_user_id") == F.col("_owner"), F.lit(False))),
    ]))
    ok = first_per_key(judged.where(F.col("_pre") == "ok"), ["job_id"], flag="_first")
    decided = (ok.withColumn("outcome", F.when(F.col("_first"), "ok").otherwise("not_found"))
               .unionByName(judged.where(F.col("_pre") != "ok").withColumn("outcome", F.col("_pre")),
                            allowMissingColumns=True))
    gone = decided.where(F.col("outcome") == "ok").select("job_id")
    new, _ = cascade_delete(t, "jobs", gone)
    apps = t.applications.join(gone, "job_id", "left_semi").groupBy("job_id").agg(F.count(F.lit(1)).alias("_apps"))
    outcomes = (decided.join(apps, "job_id", "left")
                .select("request_seq", "outcome", F.col("job_id").alias("row_id"),
                        F.when(F.col("outcome") == "ok", F.coalesce("_apps", F.lit(0))).otherwise(F.lit(0))
                        .cast("bigint").alias("applications_deleted")))
    return new, outcomes


def commit_job_inserts(spark: SparkSession, path: str, requests: DataFrame, kind: str,
                       as_of=DEFAULT_AS_OF) -> DataFrame:
    """Decide posted or imported jobs, then write the jobs snapshot with the accepted ones."""
    t = load_tables(spark, path)
    judged = (post_jobs if kind == "post" else import_jobs)(t, requests, as_of)
    run = new_run_dir(spark, f"{kind}_jobs")
    saved = materialize(judged, run, "decisions")
    write_table(rows_for("jobs", t.jobs).unionByName(rows_for("jobs", saved.where(F.col("outcome") == "ok"))),
                run, "jobs")
    return saved.select("request_seq", "outcome", F.col("job_id").alias("row_id"))


def commit_patch_jobs(spark: SparkSession, path: str, requests: DataFrame) -> DataFrame:
    outcomes, jobs = patch_jobs(load_tables(spark, path), requests)
    run = new_run_dir(spark, "patch_jobs")
    saved = materialize(outcomes, run, "outcomes")
    write_table(jobs, run, "jobs")
    return saved


def commit_delete_jobs(spark: SparkSession, path: str, requests: DataFrame) -> DataFrame:
    new, outcomes = delete_jobs(load_tables(spark, path), requests)
    run = new_run_dir(spark, "delete_jobs")
    saved = materialize(outcomes, run, "outcomes")
    write_snapshot(new, run, ("jobs", "applications"))
    return saved
