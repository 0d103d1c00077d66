"""The appointment action log as a stream, keeping each appointment's state current.

Each micro-batch is replayed with the batch status machine
(:func:`carelake.operators.status_machine.replay`, an exact, skew-safe fold)
against the current state of the appointments it touches: the stored row,
overlaid with the state that earlier batches left. Sequence numbers decided by
an earlier batch are skipped, so a redelivered action applies once. Arrival
order follows ``request_seq``, so applying batches in order equals replaying the
whole log.

The state of changed appointments is a table cut by appointment id, one row
each. A batch reads and writes only the parts its appointments fall into, and
publishes version n + 2 of the table for batch n. A batch replayed after a
failure finds its version and changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import status_machine as sm
from carelake.operators.batch import distinct_requests, settle
from carelake.session import resumable_dir
from carelake.sources.keyed import create_keyed, read_keyed, upsert_keyed, versions
from carelake.sources.snapshots import write_once
from carelake.streaming.common import all_batches, earlier_batches, read_stream, write_batch
from carelake.tables import load_tables, table_path

OUTCOME_SCHEMA = "request_seq bigint, appointment_id bigint, outcome string, status_after string"
STATUS_SCHEMA = ("appointment_id bigint, status string, appointment_date date, appointment_time string, "
                 "work_hours decimal(4,2), last_request_seq bigint")
STATE_COLUMNS = ["status", "appointment_date", "appointment_time", "work_hours"]


def _overlay(stored: DataFrame, state: DataFrame) -> DataFrame:
    """Stored appointments with the streamed state of each changed one."""
    changed = state.select("appointment_id", F.struct(*STATE_COLUMNS, "last_request_seq").alias("_l"))
    j = stored.join(changed, "appointment_id", "left")
    hit = F.col("_l").isNotNull()
    return j.select(*[F.when(hit, F.col(f"_l.{c}")).otherwise(F.col(c)).alias(c) if c in STATE_COLUMNS
                      else F.col(c) for c in stored.columns],
                    F.col("_l.last_request_seq").alias("last_request_seq"))


def _earlier_outcomes(spark: SparkSession, out_dir: str, batch_id: int, actions: DataFrame) -> DataFrame:
    """Request numbers that earlier batches decided, as far as ``actions`` reach; files of other numbers are skipped."""
    low, high = actions.agg(F.min("request_seq"), F.max("request_seq")).first()
    decided = earlier_batches(spark, out_dir, "outcomes", batch_id, OUTCOME_SCHEMA).select("request_seq")
    return decided.where(F.col("request_seq").between(low or 0, high or 0))


def start_action_stream(spark: SparkSession, source: str, tables_path: str, out_dir: str,
                        files_per_batch: int | None = None,
                        on_change: Callable[[int, DataFrame, DataFrame], None] | None = None):
    """Start the stream; returns the running query (trigger: all available data, then stop).

    ``on_change`` is called with the batch number and the appointments the
    batch touches, before and after it; again with the same rows if the batch
    is replayed after a failure.
    """
    stored = load_tables(spark, tables_path).appointments
    state = f"{out_dir}/state"
    if not versions(spark, state):
        create_keyed(spark.createDataFrame([], STATUS_SCHEMA), state, "appointment_id")

    def process(batch: DataFrame, batch_id: int) -> None:
        if versions(spark, state)[-1] >= batch_id + 2:
            return
        fresh = distinct_requests(batch).join(_earlier_outcomes(spark, out_dir, batch_id, batch), "request_seq", "left_anti")
        actions = write_once(fresh, f"{out_dir}/_work/batch={batch_id}")
        touched = actions.select("appointment_id").distinct()
        current = _overlay(stored.join(touched, "appointment_id", "left_semi"), read_keyed(spark, state, keys=touched))
        before = current.drop("last_request_seq")
        results = settle(sm.replay(actions, before))
        stored_status = current.select("appointment_id", F.col("status").alias("_stored"))
        outcomes = (results.drop("_stored").join(stored_status, "appointment_id", "left")
                    .select("request_seq", "appointment_id", "outcome",
                            F.when(F.col("outcome") == "not_found", F.lit(None))
                            .otherwise(sm.status_name(F.col("after"), "_stored")).alias("status_after")))
        write_batch(outcomes, out_dir, "outcomes", batch_id)
        updated = sm.apply_replay(before, results)
        if on_change:
            on_change(batch_id, before, updated)
        upsert_keyed(state, updated.where(F.col("last_request_seq").isNotNull())
                     .select("appointment_id", *STATE_COLUMNS, "last_request_seq"))

    return (read_stream(spark, source, files_per_batch).writeStream
            .foreachBatch(process)
            .option("checkpointLocation", f"{out_dir}/_checkpoint")
            .trigger(availableNow=True)
            .start())


def current_status(spark: SparkSession, tables_path: str, out_dir: str) -> DataFrame:
    """Every stored appointment with its latest streamed state (the stored values if never changed)."""
    stored = load_tables(spark, tables_path).appointments
    return _overlay(stored, read_keyed(spark, f"{out_dir}/state")).select("appointment_id", *STATE_COLUMNS, "last_request_seq")


def action_outcomes(spark: SparkSession, out_dir: str) -> DataFrame:
    return all_batches(spark, out_dir, "outcomes", OUTCOME_SCHEMA).drop("batch")


def stream_appointment_actions(spark: SparkSession, source: str, tables_path: str, out_dir: str,
                               files_per_batch: int | None = None) -> DataFrame:
    """Run the action stream over everything available and return the current appointment states."""
    start_action_stream(spark, source, tables_path, out_dir, files_per_batch).awaitTermination()
    return current_status(spark, tables_path, out_dir)


def run_stream_appointment_actions(spark: SparkSession, path: str) -> DataFrame:
    return stream_appointment_actions(spark, table_path(path, "appointment_actions"), path,
                                      resumable_dir(spark, "stream_appointment_actions"))
