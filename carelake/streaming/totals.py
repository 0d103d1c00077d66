"""Caregivers' confirmed hours and cost, kept current from changed appointments alone.

The totals are summed once over the stored appointments. After that each
micro-batch of the action stream adds the difference its appointments make:
what they count for afterwards less what they counted for before. Totals are a
table cut by caregiver id, of which every batch publishes a new version, so
readers always see the totals after some whole batch, and a batch replayed after
a failure, finding its version, adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.text import enum_eq
from carelake.session import resumable_dir
from carelake.sources.keyed import change_keyed, create_keyed, read_keyed, versions
from carelake.streaming.actions import start_action_stream
from carelake.tables import load_tables, table_path

TOTALS = {"confirmed_appointments": "bigint", "confirmed_hours": "decimal(14,2)", "confirmed_cost": "decimal(20,2)"}


def confirmed_totals(appointments: DataFrame, sign: int = 1) -> DataFrame:
    """Number, hours and cost of the confirmed appointments of every caregiver with an appointment."""
    counted = enum_eq("status", "confirmed")
    values = (F.lit(1), F.col("work_hours"), F.col("total_cost"))
    sums = [(sign * F.coalesce(F.sum(F.when(counted, value)), F.lit(0))).cast(kind).alias(name)
            for value, (name, kind) in zip(values, TOTALS.items())]
    return appointments.groupBy("caregiver_user_id").agg(*sums)


def _added(parts: DataFrame) -> DataFrame:
    return parts.groupBy("caregiver_user_id").agg(*[F.sum(name).cast(kind).alias(name) for name, kind in TOTALS.items()])


def start_totals_stream(spark: SparkSession, source: str, tables_path: str, out_dir: str, files_per_batch: int | None = None):
    """Start keeping the totals under ``out_dir`` current; returns the running query."""
    totals = f"{out_dir}/totals"
    if not versions(spark, totals):
        create_keyed(confirmed_totals(load_tables(spark, tables_path).appointments), totals, "caregiver_user_id")

    def add(batch_id: int, before: DataFrame, after: DataFrame) -> None:
        if versions(spark, totals)[-1] < batch_id + 2:
            change = _added(confirmed_totals(before, -1).unionByName(confirmed_totals(after)))
            change_keyed(spark, totals, change, lambda stored: _added(stored.unionByName(change)))

    return start_action_stream(spark, source, tables_path, out_dir, files_per_batch, on_change=add)


def live_caregiver_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """The totals as of the last whole batch."""
    return read_keyed(spark, f"{out_dir}/totals")


def run_live_caregiver_totals(spark: SparkSession, path: str) -> DataFrame:
    """Stream the whole action log and return the totals it leaves."""
    out_dir = resumable_dir(spark, "live_caregiver_totals")
    start_totals_stream(spark, table_path(path, "appointment_actions"), path, out_dir).awaitTermination()
    return live_caregiver_totals(spark, out_dir)
