"""Guarded rescheduling, where one move can free or take a slot a later move needs.

Reschedules are actions of the appointment log, applied here on their own: only
the member may move an appointment, only a pending or confirmed one moves, and
only to a slot that no other live appointment of the caregiver holds at that
moment. A new date or time sets the status back to pending.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelake.functions.text import norm
from carelake.plans.action_log import apply_action_log
from carelake.plans.appointments import DEFAULT_AS_OF
from carelake.session import new_run_dir
from carelake.sources.snapshots import materialize, write_table
from carelake.tables import Tables, load_tables, read_table


def reschedule_appointments(t: Tables, actions: DataFrame, as_of=DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame]:
    """Apply the reschedule actions in order. Returns (request_seq, appointment_id, outcome; new appointments)."""
    outcomes, new = apply_action_log(t, actions.where(norm("action") == "reschedule"), as_of)
    return outcomes.select("request_seq", "appointment_id", "outcome"), new


def run_reschedule_appointments(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    outcomes, new = reschedule_appointments(t, read_table(spark, path, "appointment_actions"))
    run = new_run_dir(spark, "reschedule_appointments")
    saved = materialize(outcomes, run, "outcomes")
    write_table(new, run, "appointments")
    return saved
