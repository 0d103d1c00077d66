"""One day's change batch: every request log applied in a fixed order, then an audit.

Order: registrations, profile patches (caregiver patches, then member upserts), application
submits and withdrawals, bookings, then the appointment action log (status
changes and slot-checked reschedules together). Each step
reads the snapshot the previous step wrote, so the day equals applying the
logs one after another; within a log, requests apply in request_seq order.
After the last step the new snapshot is audited and the views and reports are
republished from it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.plans.accounts import add_registered, patch_caregivers, register_users, upsert_members
from carelake.plans.applications import apply_application_requests
from carelake.plans.action_log import apply_action_log
from carelake.plans.appointments import appointment_rows, book_appointments
from carelake.plans.integrity import integrity_audit
from carelake.plans.publish import publish_views
from carelake.schema import LOG_TABLES
from carelake.session import new_run_dir
from carelake.sources.snapshots import materialize, write_snapshot, write_table
from carelake.tables import Tables, load_tables, read_table

DEFAULT_AS_OF = dt.date(2024, 1, 1)


def _summary(step: str, outcomes: DataFrame) -> DataFrame:
    return outcomes.groupBy("outcome").agg(F.count(F.lit(1)).alias("requests")).select(
        F.lit(step).alias("step"), "outcome", "requests")


def daily_change_batch(spark: SparkSession, t: Tables, logs: dict[str, DataFrame], run_dir: str,
                       as_of=DEFAULT_AS_OF) -> DataFrame:
    """Apply the day's logs in order, write every intermediate snapshot, audit and publish the result.

    ``logs`` maps ``sign_up_requests``, ``profile_updates``, ``application_requests``,
    ``booking_requests`` and ``appointment_actions`` to DataFrames (missing
    logs are skipped). Returns per step and outcome the number of requests,
    plus one ``audit`` row per broken rule with its count.
    """
    summaries = []
    if "sign_up_requests" in logs:
        decisions = materialize(register_users(t, logs["sign_up_requests"], as_of), run_dir, "0_decisions")
        t = write_snapshot(add_registered(t, decisions), f"{run_dir}/0_registrations", ("users", "caregivers", "members"))
        summaries.append(_summary("register_users", decisions))
    if "profile_updates" in logs:
        updates = logs["profile_updates"]
        t, outcomes, _ = patch_caregivers(t, updates.where(F.col("role") == "caregiver"))
        t = write_snapshot(t, f"{run_dir}/1_caregiver_patches", ("users", "caregivers"))
        summaries.append(_summary("patch_caregivers", materialize(outcomes, run_dir, "1_outcomes")))
        t, outcomes, _ = upsert_members(t, updates.where(F.col("role") == "member"))
        t = write_snapshot(t, f"{run_dir}/2_member_upserts", ("users", "members"))
        summaries.append(_summary("upsert_members", materialize(outcomes, run_dir, "2_outcomes")))
    if "application_requests" in logs:
        outcomes, apps = apply_application_requests(t, logs["application_requests"], as_of)
        saved = materialize(outcomes, run_dir, "3_outcomes")
        t = t.with_tables(applications=write_table(apps, f"{run_dir}/3_applications", "applications"))
        summaries.append(_summary("application_requests", saved))
    if "booking_requests" in logs:
        decisions = materialize(book_appointments(t, logs["booking_requests"], as_of), run_dir, "4_decisions")
        appts = appointment_rows(t.appointments).unionByName(
            appointment_rows(decisions.where(F.col("outcome") == "ok")))
        t = t.with_tables(appointments=write_table(appts, f"{run_dir}/4_bookings", "appointments"))
        summaries.append(_summary("book_appointments", decisions))
    if "appointment_actions" in logs:
        per_action, updated = apply_action_log(t, logs["appointment_actions"], as_of)
        saved = materialize(per_action, run_dir, "5_outcomes")
        t = t.with_tables(appointments=write_table(updated, f"{run_dir}/5_actions", "appointments"))
        summaries.append(_summary("apply_action_log", saved))
    violations = materialize(integrity_audit(t), run_dir, "6_violations")
    publish_views(spark, t, f"{run_dir}/7_published")
    audit = violations.groupBy("rule").agg(F.count(F.lit(1)).alias("requests")).select(
        F.lit("audit").alias("step"), F.col("rule").alias("outcome"), "requests")
    result = summaries[0] if summaries else audit.limit(0)
    for s in summaries[1:]:
        result = result.unionByName(s)
    return result.unionByName(audit)


def run_daily_change_batch(spark: SparkSession, path: str) -> DataFrame:
    logs = {name: read_table(spark, path, name) for name in ("sign_up_requests", *LOG_TABLES)}
    return daily_change_batch(spark, load_tables(spark, path), logs, new_run_dir(spark, "daily_change_batch"))
