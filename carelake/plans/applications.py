"""Job applications: submit and withdraw, from the application request log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.text import norm
from carelake.operators.batch import exists_in, first_failure, first_per_key, present_keys, settle
from carelake.operators.fold import DEFAULT_BLOCK, prefix_states, transition_table
from carelake.operators.ids import assign_ids, high_water_mark
from carelake.plans.accounts import rows_for
from carelake.session import new_run_dir
from carelake.sources.snapshots import materialize, write_table
from carelake.tables import Tables, load_tables, read_table

DEFAULT_AS_OF = dt.date(2024, 1, 1)
PAIR = ["caregiver_user_id", "job_id"]


def submit_applications(t: Tables, requests: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Submit applications as pending, dated ``as_of``, one per (caregiver, job).

    Guards: job_not_found, caregiver_not_found, duplicate (the pair already
    applied, or an earlier accepted request made it). Job status and care type
    are not checked. Returns requests with ``outcome`` and ``application_id``.
    """
    reqs = requests.where(norm("action") == "submit").dropDuplicates(["request_seq"])
    reqs = exists_in(reqs, t.jobs, "job_id", "job_id", "_job")
    reqs = exists_in(reqs, t.caregivers, "caregiver_user_id", "caregiver_user_id", "_carer")
    existing = present_keys(t.applications, reqs, PAIR).withColumn("_applied", F.lit(True))
    reqs = reqs.join(existing, PAIR, "left")
    judged = settle(reqs.withColumn("_pre", first_failure([
        ("job_not_found", ~F.col("_job")),
        ("caregiver_not_found", ~F.col("_carer")),
        ("duplicate", F.coalesce(F.col("_applied"), F.lit(False))),
    ])))
    contenders = first_per_key(judged.where(F.col("_pre") == "ok"), PAIR, flag="_first")
    accepted = (assign_ids(contenders.where("_first"), "request_seq", "application_id",
                           high_water_mark(t.applications, "application_id"))
                .withColumn("outcome", F.lit("ok"))
                .withColumn("application_status", F.lit("pending"))
                .withColumn("date_applied", F.lit(str(as_of)).cast("date")))
    late = contenders.where(~F.col("_first")).withColumn("outcome", F.lit("duplicate"))
    rejected = judged.where(F.col("_pre") != "ok").withColumn("outcome", F.col("_pre"))
    return accepted.unionByName(late, allowMissingColumns=True).unionByName(rejected, allowMissingColumns=True)


def withdraw_applications(t: Tables, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Withdraw applications by (caregiver, job), whatever their status.

    The first withdraw of an existing pair succeeds and removes every
    application of the pair; others get not_found. Returns (outcomes, new applications).
    """
    reqs = requests.where(norm("action") == "withdraw").dropDuplicates(["request_seq"])
    existing = present_keys(t.applications, reqs, PAIR).withColumn("_applied", F.lit(True))
    reqs = reqs.join(existing, PAIR, "left")
    ok = first_per_key(reqs.where(F.col("_applied").isNotNull()), PAIR, flag="_first")
    outcomes = (ok.withColumn("outcome", F.when(F.col("_first"), "ok").otherwise("not_found"))
                .unionByName(reqs.where(F.col("_applied").isNull()).withColumn("outcome", F.lit("not_found")),
                             allowMissingColumns=True)
                .select("request_seq", "outcome", F.lit(None).cast("bigint").alias("row_id"), *PAIR))
    gone = outcomes.where(F.col("outcome") == "ok").select(*PAIR).distinct()
    return outcomes.drop(*PAIR), t.applications.join(gone, PAIR, "left_anti").select(*t.applications.columns)


def run_submit_applications(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    judged = submit_applications(t, read_table(spark, path, "application_requests"))
    run = new_run_dir(spark, "submit_applications")
    saved = materialize(judged, run, "decisions")
    write_table(rows_for("applications", t.applications)
                .unionByName(rows_for("applications", saved.where(F.col("outcome") == "ok"))), run, "applications")
    return saved.select("request_seq", "outcome", F.col("application_id").alias("row_id"))


def run_withdraw_applications(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    outcomes, apps = withdraw_applications(t, read_table(spark, path, "application_requests"))
    run = new_run_dir(spark, "withdraw_applications")
    saved = materialize(outcomes, run, "outcomes")
    write_table(apps, run, "applications")
    return saved


# Submits and withdrawals interleaved ------------------------------------------------

ABSENT, PRESENT = 0, 1
# Event codes and their maps over (absent, present).
IGNORED, SUBMIT, WITHDRAW = 0, 1, 2
PAIR_TRANSITIONS = [[0, 1], [1, 1], [0, 0]]


def apply_application_requests(t: Tables, requests: DataFrame, as_of=DEFAULT_AS_OF,
                               block: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Apply submits and withdrawals together, in request_seq order, per (caregiver, job) pair.

    Each pair is a two-state machine (no application / some application), so
    the order within a pair is an exact fold of transition maps; pairs are
    independent. A submit needs an existing job and caregiver and an absent
    pair; a withdraw needs a present pair and removes every application of it.
    Every ok submit consumes a new id in request order, as sequential inserts
    would; an application withdrawn later in the batch is not kept. Returns
    (outcomes: request_seq, action, outcome, row_id; new applications).
    """
    reqs = requests.dropDuplicates(["request_seq"]).withColumn("_action", norm("action"))
    reqs = exists_in(reqs, t.jobs, "job_id", "job_id", "_job")
    reqs = exists_in(reqs, t.caregivers, "caregiver_user_id", "caregiver_user_id", "_carer")
    pre = first_failure([
        ("not_found", ~F.col("_action").isin("submit", "withdraw")),
        ("job_not_found", (F.col("_action") == "submit") & ~F.col("_job")),
        ("caregiver_not_found", (F.col("_action") == "submit") & ~F.col("_carer")),
    ])
    code = (F.when(pre != "ok", F.lit(IGNORED)).when(F.col("_action") == "submit", F.lit(SUBMIT))
            .otherwise(F.lit(WITHDRAW)))
    events = (reqs.withColumn("_pre", pre).withColumn("_code", code)
              .withColumn("_pair", F.struct(*PAIR)))
    table = transition_table(PAIR_TRANSITIONS)
    items = events.select("_pair", F.col("request_seq").alias("pos"),
                          F.element_at(table, F.col("_code") + 1).alias("fn"))
    initial = present_keys(t.applications, events, PAIR).select(F.struct(*PAIR).alias("_pair"), F.lit(PRESENT).alias("state"))
    befores = prefix_states(items, initial, "_pair", ABSENT, 2, block or DEFAULT_BLOCK)
    j = events.join(befores.select(F.col("pos").alias("request_seq"), "before"), "request_seq")
    outcome = (F.when(F.col("_pre") != "ok", F.col("_pre"))
               .when(F.col("_code") == SUBMIT, F.when(F.col("before") == ABSENT, "ok").otherwise("duplicate"))
               .otherwise(F.when(F.col("before") == PRESENT, "ok").otherwise("not_found")))
    judged = settle(j.withColumn("outcome", outcome))
    submits = assign_ids(judged.where((F.col("outcome") == "ok") & (F.col("_code") == SUBMIT)), "request_seq",
                         "application_id", high_water_mark(t.applications, "application_id"))
    last_withdraw = (judged.where((F.col("outcome") == "ok") & (F.col("_code") == WITHDRAW))
                     .groupBy(*PAIR).agg(F.max("request_seq").alias("_w")))
    kept_new = (submits.join(last_withdraw, PAIR, "left")
                .where(F.col("_w").isNull() | (F.col("request_seq") > F.col("_w")))
                .withColumn("application_status", F.lit("pending"))
                .withColumn("date_applied", F.lit(str(as_of)).cast("date")))
    kept_old = t.applications.join(last_withdraw.select(*PAIR), PAIR, "left_anti")
    applications = rows_for("applications", kept_old).unionByName(rows_for("applications", kept_new))
    outcomes = (judged.join(submits.select("request_seq", "application_id"), "request_seq", "left")
                .select("request_seq", F.col("_action").alias("action"), "outcome",
                        F.col("application_id").alias("row_id")))
    return outcomes, applications


def run_apply_application_requests(spark: SparkSession, path: str) -> DataFrame:
    """Apply the whole application request log (submits and withdrawals interleaved)."""
    t = load_tables(spark, path)
    outcomes, apps = apply_application_requests(t, read_table(spark, path, "application_requests"))
    run = new_run_dir(spark, "apply_application_requests")
    saved = materialize(outcomes, run, "outcomes")
    write_table(apps, run, "applications")
    return saved
