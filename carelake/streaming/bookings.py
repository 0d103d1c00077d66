"""Booking requests as a stream, with the same guards and ids as the batch booking job.

What a request may do apart from other requests (its own fields, its parties,
slots that stored appointments hold) is decided in the micro-batch in which it
arrives and written under the batch's number. That needs no earlier batch, so
every batch costs what its own requests cost. Who of several requests gets a
slot, and the new ids, depend on the order of request numbers and are settled
when the outcomes or the table are read: one grouping by slot over all guarded
requests. A request that arrives after higher numbers therefore counts as if it
had come in time, and neither restarts nor redelivered requests change anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators.batch import settle
from carelake.plans.appointments import DEFAULT_AS_OF, appointment_rows, enter_bookings, first_come, guard_bookings
from carelake.session import new_run_dir, resumable_dir
from carelake.sources.snapshots import write_table
from carelake.streaming.common import all_batches, read_stream, write_batch
from carelake.tables import load_tables, table_path

GUARDED_SCHEMA = ("caregiver_user_id bigint, appointment_date date, _time string, member_user_id bigint, request_seq bigint, "
                  "appointment_time string, work_hours decimal(4,2), notes string, outcome string")


def start_booking_stream(spark: SparkSession, source: str, tables_path: str, out_dir: str, as_of=DEFAULT_AS_OF,
                         files_per_batch: int | None = None):
    """Start the stream; returns the running query (trigger: all available data, then stop)."""
    base = load_tables(spark, tables_path)

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(guard_bookings(base, batch, F.lit(as_of).cast("date")), out_dir, "guarded", batch_id)

    return (read_stream(spark, source, files_per_batch).writeStream
            .foreachBatch(process)
            .option("checkpointLocation", f"{out_dir}/_checkpoint")
            .trigger(availableNow=True)
            .start())


def decided_bookings(spark: SparkSession, tables_path: str, out_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every request that has arrived, decided in order of request numbers; accepted ones with their appointment columns."""
    guarded = all_batches(spark, out_dir, "guarded", GUARDED_SCHEMA + ", batch int").drop("batch").dropDuplicates(["request_seq"])
    return enter_bookings(load_tables(spark, tables_path), first_come(settle(guarded)), as_of)


def stream_booking_requests(spark: SparkSession, source: str, tables_path: str, out_dir: str,
                            as_of=DEFAULT_AS_OF, files_per_batch: int | None = None) -> DataFrame:
    """Run the booking stream over everything available and return the outcome per request."""
    start_booking_stream(spark, source, tables_path, out_dir, as_of, files_per_batch).awaitTermination()
    return decided_bookings(spark, tables_path, out_dir, as_of).select("request_seq", "outcome", F.col("appointment_id").alias("row_id"))


def appointments_after_bookings(spark: SparkSession, tables_path: str, out_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The stored appointments plus every booking that the stream writing to ``out_dir`` has accepted."""
    accepted = decided_bookings(spark, tables_path, out_dir, as_of).where(F.col("outcome") == "ok")
    return appointment_rows(load_tables(spark, tables_path).appointments).unionByName(appointment_rows(accepted))


def run_stream_booking_requests(spark: SparkSession, path: str) -> DataFrame:
    """Run the booking stream, publish the appointments table with the accepted bookings, and return the outcomes."""
    out_dir, run = resumable_dir(spark, "stream_booking_requests"), new_run_dir(spark, "stream_booking_requests")
    start_booking_stream(spark, table_path(path, "booking_requests"), path, out_dir).awaitTermination()
    decided = write_table(decided_bookings(spark, path, out_dir), run, "decisions")
    write_table(appointment_rows(load_tables(spark, path).appointments)
                .unionByName(appointment_rows(decided.where(F.col("outcome") == "ok"))), run, "appointments")
    return decided.select("request_seq", "outcome", F.col("appointment_id").alias("row_id"))


def run_appointments_after_bookings(spark: SparkSession, path: str) -> DataFrame:
    """Run the booking stream, then publish the whole appointments table."""
    out_dir = resumable_dir(spark, "appointments_after_bookings")
    start_booking_stream(spark, table_path(path, "booking_requests"), path, out_dir).awaitTermination()
    return write_table(appointments_after_bookings(spark, path, out_dir), new_run_dir(spark, "appointments_after_bookings"), "appointments")
