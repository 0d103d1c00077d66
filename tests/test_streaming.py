"""Streaming jobs equal their batch counterparts, across restarts and redelivered rows."""

from __future__ import annotations

import datetime as dt
import os
import time

import pyarrow.parquet as pq

from carelake.plans import appointments as ap
from carelake.session import new_run_dir
from carelake.sources.keyed import versions
from carelake.streaming.actions import action_outcomes, current_status, stream_appointment_actions
from carelake.streaming.bookings import (appointments_after_bookings, run_appointments_after_bookings,
                                         start_booking_stream, stream_booking_requests)
from carelake.streaming.totals import live_caregiver_totals, start_totals_stream
from carelake.tables import load_tables, read_table, table_path
from tests.compare import spark_rows


def _stage(src: str, landing, cuts: list[int], repeat_into_last: int) -> list:
    """Split a log into files by request_seq ranges; the last file repeats some earlier rows."""
    table = pq.read_table(src).to_pandas()
    table = table.sort_values("request_seq")
    edges = [table.request_seq.min()] + cuts + [table.request_seq.max() + 1]
    parts = [table[(table.request_seq >= lo) & (table.request_seq < hi)] for lo, hi in zip(edges, edges[1:])]
    parts[-1] = parts[-1].__class__(pd_concat([parts[-2].tail(repeat_into_last), parts[-1]]))
    files = []
    for i, part in enumerate(parts):
        files.append((landing / f"part-{i:03d}.parquet", part))
    return files


def pd_concat(frames):
    import pandas as pd

    return pd.concat(frames)


def _write(files, upto: int, schema) -> None:
    import pyarrow as pa

    for path, part in files[:upto]:
        if not path.exists():
            pq.write_table(pa.Table.from_pandas(part, preserve_index=False).cast(schema), path)
            os.utime(path, None)
            time.sleep(1.1)


def test_booking_stream_restarts_and_equals_batch(spark, sf_tiny, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    files = _stage(table_path(sf_tiny, "booking_requests"), landing, [90, 180], repeat_into_last=5)
    out = str(tmp_path / "out")
    as_of = dt.date(2024, 1, 1)
    schema = pq.read_schema(table_path(sf_tiny, "booking_requests"))
    _write(files, 2, schema)
    stream_booking_requests(spark, str(landing), sf_tiny, out, as_of, files_per_batch=1)
    _write(files, 3, schema)
    got = stream_booking_requests(spark, str(landing), sf_tiny, out, as_of, files_per_batch=1)
    rows = {r.request_seq: (r.outcome, r.row_id) for r in got.collect()}
    t = load_tables(spark, sf_tiny)
    want = {r.request_seq: (r.outcome, r.appointment_id)
            for r in ap.book_appointments(t, read_table(spark, sf_tiny, "booking_requests"), as_of).collect()}
    assert rows == want


def test_action_stream_restarts_and_equals_replay(spark, sf_tiny, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    files = _stage(table_path(sf_tiny, "appointment_actions"), landing, [250, 500], repeat_into_last=7)
    out = str(tmp_path / "out")
    schema = pq.read_schema(table_path(sf_tiny, "appointment_actions"))
    _write(files, 1, schema)
    stream_appointment_actions(spark, str(landing), sf_tiny, out, files_per_batch=1)
    _write(files, 3, schema)
    final = stream_appointment_actions(spark, str(landing), sf_tiny, out, files_per_batch=1)
    t = load_tables(spark, sf_tiny)
    per_action, updated = ap.replay_status_log(t, read_table(spark, sf_tiny, "appointment_actions"))
    want = {r.appointment_id: (r.status, r.appointment_date, r.appointment_time, r.work_hours, r.last_request_seq)
            for r in updated.collect()}
    got = {r.appointment_id: (r.status, r.appointment_date, r.appointment_time, r.work_hours, r.last_request_seq)
           for r in final.collect()}
    assert got == want
    outcomes = {r.request_seq: (r.outcome, r.status_after) for r in action_outcomes(spark, out).collect()}
    assert outcomes == {r.request_seq: (r.outcome, r.status_after) for r in per_action.collect()}
    assert current_status(spark, sf_tiny, out).count() == t.appointments.count()


def test_table_after_bookings_does_not_depend_on_batches(spark, sf_tiny, tmp_path):
    """Cut into several files, read one per batch and not in order, the requests give the same table as in one batch."""
    requests = pq.read_table(table_path(sf_tiny, "booking_requests")).sort_by("request_seq")
    step = len(requests) // 3 + 1
    for i in range(3):
        pq.write_table(requests.slice(i * step, step), tmp_path / f"{i}.parquet")
        arrival = 1_700_000_000 + (i + 1) % 3  # the last third comes first
        os.utime(tmp_path / f"{i}.parquet", (arrival, arrival))
    out_dir = new_run_dir(spark, "cut_bookings")
    start_booking_stream(spark, str(tmp_path), sf_tiny, out_dir, files_per_batch=1).awaitTermination()
    cut = appointments_after_bookings(spark, sf_tiny, out_dir)
    whole = run_appointments_after_bookings(spark, sf_tiny)
    assert spark_rows(cut) == spark_rows(whole)
    assert whole.count() > read_table(spark, sf_tiny, "appointments").count()


def test_live_totals_equal_fresh_sums_after_restarts_and_a_replayed_batch(spark, sf_tiny, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    source = table_path(sf_tiny, "appointment_actions")
    files, schema, out = _stage(source, landing, [200, 450], repeat_into_last=9), pq.read_schema(source), str(tmp_path / "out")
    _write(files, 2, schema)
    start_totals_stream(spark, str(landing), sf_tiny, out, files_per_batch=1).awaitTermination()
    # a stop before the last batch was committed makes the stream run it again
    (tmp_path / "out" / "_checkpoint" / "commits" / "1").rename(tmp_path / "uncommitted")
    (tmp_path / "out" / "_checkpoint" / "commits" / ".1.crc").rename(tmp_path / "uncommitted.crc")
    _write(files, 3, schema)
    start_totals_stream(spark, str(landing), sf_tiny, out, files_per_batch=1).awaitTermination()
    totals = live_caregiver_totals(spark, out)
    _, updated = ap.replay_status_log(load_tables(spark, sf_tiny), read_table(spark, sf_tiny, "appointment_actions"))
    want = {}
    for a in updated.collect():
        n, hours, cost = want.get(a.caregiver_user_id, (0, 0, 0))
        if (a.status or "").strip().lower() == "confirmed":
            n, hours, cost = n + 1, hours + a.work_hours, cost + (a.total_cost or 0)
        want[a.caregiver_user_id] = (n, hours, cost)
    assert {r[0]: tuple(r)[1:] for r in totals.collect()} == want
    assert [t for _, t in totals.dtypes] == ["bigint", "bigint", "decimal(14,2)", "decimal(20,2)"]
    assert versions(spark, f"{out}/totals") == [1, 2, 3, 4]
