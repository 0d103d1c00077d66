"""Appointment jobs: booking, importing, pricing, status changes and log replay.

Every change job takes the current tables and a DataFrame of requests and
returns per-request outcomes; its ``commit_*`` runner also writes the new
appointments snapshot. A batch equals applying its requests one at a time in
``request_seq`` order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.text import norm
from carelake.functions.values import hours_ok, price, time_key, time_ok
from carelake.operators.batch import distinct_requests, exists_in, first_failure, first_per_key, last_row, settle
from carelake.operators.ids import assign_ids, high_water_mark
from carelake.operators import status_machine as sm
from carelake.schema import CLOSED_APPOINTMENT_STATUSES, DEFAULTS, SCHEMAS
from carelake.session import new_run_dir
from carelake.sources.keyed import change_keyed, read_keyed
from carelake.sources.snapshots import materialize, write_table
from carelake.tables import Tables, load_tables, read_table

DEFAULT_AS_OF = dt.date(2024, 1, 1)

SLOT = ["caregiver_user_id", "appointment_date", "_time"]


def _stamp(as_of: dt.date | dt.datetime) -> Column:
    return F.lit(str(as_of)).cast("timestamp_ntz")


def appointment_rows(df: DataFrame) -> DataFrame:
    """Project rows onto the appointments schema (absent columns become NULL)."""
    cols = []
    for field in SCHEMAS["appointments"].fields:
        c = F.col(field.name) if field.name in df.columns else F.lit(None)
        cols.append(c.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def _rates(caregivers: DataFrame) -> DataFrame:
    """One rate per caregiver id (the smallest if a key repeats)."""
    return caregivers.groupBy("caregiver_user_id").agg(F.min("hourly_rate").alias("_rate"))


def live_status(status: str | Column = "status", null_is_live: bool = True) -> Column:
    """Whether an appointment still holds its slot."""
    s = F.col(status) if isinstance(status, str) else status
    open_ = ~norm(s).isin(*CLOSED_APPOINTMENT_STATUSES)
    return F.coalesce(open_, F.lit(null_is_live))


# Reports --------------------------------------------------------------------

def slot_conflict_report(t: Tables) -> DataFrame:
    """Slots (caregiver, date, time as stored) held by two or more live appointments; NULL status is live."""
    return (t.appointments.where(live_status("status", null_is_live=True))
            .groupBy("caregiver_user_id", "appointment_date", "appointment_time")
            .agg(F.count(F.lit(1)).alias("live_count"), F.min("appointment_id").alias("first_appointment_id"))
            .where(F.col("live_count") >= 2))


# Pricing and inserts ---------------------------------------------------------

def fill_missing_cost(new_rows: DataFrame, caregivers: DataFrame) -> DataFrame:
    """New rows with a NULL cost get rate x hours (half-up to cents); supplied costs are kept."""
    return (new_rows.join(_rates(caregivers), "caregiver_user_id", "left")
            .withColumn("total_cost", F.coalesce(F.col("total_cost"), price("_rate", "work_hours")))
            .drop("_rate"))


def apply_defaults(table: str, rows: DataFrame) -> DataFrame:
    """Fill columns the insert omitted with the schema default; explicit NULLs stay NULL."""
    out = rows
    for field in SCHEMAS[table].fields:
        if field.name not in out.columns and field.name in DEFAULTS.get(table, {}):
            out = out.withColumn(field.name, F.lit(DEFAULTS[table][field.name]).cast(field.dataType))
    return out


def number_new_appointments(t: Tables, requests: DataFrame) -> DataFrame:
    """Give requests new appointment ids above every existing id, increasing with request_seq."""
    return assign_ids(requests, "request_seq", "appointment_id", high_water_mark(t.appointments, "appointment_id"))


def create_priced_appointments(t: Tables, requests: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Pending appointments priced at the caregiver's current rate; unknown caregivers give no row.

    No date, hours or conflict check. Returns the new appointment rows.
    """
    reqs = distinct_requests(requests).join(_rates(t.caregivers), "caregiver_user_id")
    priced = reqs.withColumn("total_cost", price("_rate", "work_hours")).drop("_rate")
    numbered = number_new_appointments(t, priced)
    return (numbered.withColumn("status", F.lit("pending"))
            .withColumn("created_at", _stamp(as_of)).withColumn("updated_at", _stamp(as_of)))


def import_appointments(t: Tables, requests: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Insert appointment records with any status; only impossible hours are rejected.

    Past dates, unknown parties and slot conflicts are accepted. A missing
    cost is priced from the caregiver's rate. Returns requests with
    ``outcome``, ``appointment_id`` and ``total_cost`` (NULL when rejected).
    """
    reqs = distinct_requests(requests)
    if "total_cost" not in reqs.columns:
        reqs = reqs.withColumn("total_cost", F.lit(None).cast("decimal(10,2)"))
    judged = reqs.withColumn("outcome", first_failure([("invalid_hours", ~F.coalesce(hours_ok("work_hours"),
                                                                                       F.lit(False)))]))
    ok = fill_missing_cost(judged.where(F.col("outcome") == "ok"), t.caregivers)
    numbered = (number_new_appointments(t, ok)
                .withColumn("created_at", _stamp(as_of)).withColumn("updated_at", _stamp(as_of)))
    rejected = (judged.where(F.col("outcome") != "ok")
                .withColumn("appointment_id", F.lit(None).cast("bigint"))
                .withColumn("total_cost", F.lit(None).cast("decimal(10,2)")))
    return numbered.unionByName(rejected, allowMissingColumns=True)


def live_slots(appointments: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """Distinct slots held by a live appointment (a NULL status blocks nothing).

    With ``wanted`` (slot columns of a request batch), only those slots are
    looked up: the batch's slots are semi-joined into the appointment scan
    before anything is deduplicated, so the stored table is filtered, not
    shuffled whole.
    """
    live = (appointments.where(live_status("status", null_is_live=False))
            .select("caregiver_user_id", "appointment_date", time_key("appointment_time").alias("_time")))
    if wanted is not None:
        live = live.join(wanted, SLOT, "left_semi")
    return live.distinct()


def guard_bookings(t: Tables, requests: DataFrame, earliest: Column) -> DataFrame:
    """Each distinct request with the ``outcome`` it has apart from other requests.

    Guards, first failure wins: invalid_input, member_not_found,
    caregiver_not_found, past_date (a date before ``earliest``) and
    slot_conflict (a live stored appointment of the caregiver has the same date
    and time of day).
    """
    reqs = distinct_requests(requests).withColumn("_time", F.col("appointment_time"))
    reqs = exists_in(reqs, t.members, "member_user_id", "member_user_id", "_member")
    reqs = exists_in(reqs, t.caregivers, "caregiver_user_id", "caregiver_user_id", "_carer")
    taken = live_slots(t.appointments, reqs.select(*SLOT).distinct()).withColumn("_taken", F.lit(True))
    return reqs.join(taken, SLOT, "left").withColumn("outcome", first_failure([
        ("invalid_input", ~F.coalesce(hours_ok("work_hours"), F.lit(False)) | ~F.coalesce(time_ok("_time"),
                                                                                          F.lit(False))),
        ("member_not_found", ~F.col("_member")),
        ("caregiver_not_found", ~F.col("_carer")),
        ("past_date", F.col("appointment_date") < earliest),
        ("slot_conflict", F.coalesce(F.col("_taken"), F.lit(False))),
    ])).drop("_member", "_carer", "_taken")


def first_come(guarded: DataFrame) -> DataFrame:
    """Of the requests for a slot that pass every guard, the first gets it; the others become slot_conflict."""
    contenders = first_per_key(guarded.where(F.col("outcome") == "ok"), SLOT, flag="_first")
    decided = contenders.withColumn("outcome", F.when(F.col("_first"), "ok").otherwise("slot_conflict")).drop("_first")
    return decided.unionByName(guarded.where(F.col("outcome") != "ok"))


def judge_bookings(t: Tables, requests: DataFrame, earliest: Column) -> DataFrame:
    """Decide booking requests: one row per distinct request with its ``outcome``.

    A slot is taken by a live stored appointment or by the first request for it
    that passes every other guard (see :func:`guard_bookings`).
    """
    return first_come(settle(guard_bookings(t, requests, earliest)))


def enter_bookings(t: Tables, judged: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Price and number accepted requests.

    Returns every judged request with the new ``appointment_id`` (NULL unless
    ok), plus the appointment columns of accepted requests.
    """
    priced = (judged.where(F.col("outcome") == "ok").join(_rates(t.caregivers), "caregiver_user_id")
              .withColumn("total_cost", price("_rate", "work_hours")).drop("_rate"))
    accepted = (number_new_appointments(t, priced).withColumn("status", F.lit("pending"))
                .withColumn("created_at", _stamp(as_of)).withColumn("updated_at", _stamp(as_of)))
    rejected = judged.where(F.col("outcome") != "ok").withColumn("appointment_id", F.lit(None).cast("bigint"))
    return accepted.unionByName(rejected, allowMissingColumns=True)


def book_appointments(t: Tables, requests: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Guarded booking: validate, check parties and slot, then price and number accepted requests.

    The guards are those of :func:`judge_bookings`, with ``as_of`` as the earliest date.
    """
    return enter_bookings(t, judge_bookings(t, requests, F.lit(as_of).cast("date")), as_of)


# Whole-row changes and deletes -------------------------------------------------

OVERWRITTEN = ["caregiver_user_id", "member_user_id", "appointment_date", "appointment_time", "work_hours",
               "status"]


def overwrite_appointments(t: Tables, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Replace party, date, time, hours and status, bypassing the state machine and conflicts.

    Per appointment the last request with valid hours wins; invalid ones get
    ``invalid_hours``. Cost is kept; unknown ids change nothing. Returns
    (outcomes, new appointments).
    """
    reqs = distinct_requests(requests)
    judged = reqs.withColumn("outcome", first_failure([("invalid_hours", ~F.coalesce(hours_ok("work_hours"),
                                                                                       F.lit(False)))]))
    winners = last_row(judged.where(F.col("outcome") == "ok").select("appointment_id", "request_seq", *OVERWRITTEN),
                       "appointment_id")
    new = winners.select("appointment_id", *[F.col(c).alias(f"_new_{c}") for c in OVERWRITTEN])
    j = t.appointments.join(new, "appointment_id", "left")
    hit = F.col("_new_status").isNotNull() | F.col("_new_work_hours").isNotNull()
    updated = j.select(*[F.when(hit, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in OVERWRITTEN
                         else F.col(c) for c in t.appointments.columns],
                       hit.alias("_changed"))
    outcomes = judged.select("request_seq", "appointment_id", "outcome")
    return outcomes, updated


def delete_appointments(t: Tables, ids: DataFrame) -> DataFrame:
    """Hard-delete appointments by id; unknown ids are no-ops."""
    return t.appointments.join(ids.select("appointment_id").distinct(), "appointment_id", "left_anti")


def rows_left_by_status(appointments: DataFrame) -> DataFrame:
    return appointments.groupBy("status").agg(F.count(F.lit(1)).alias("rows_left"))


# Status changes --------------------------------------------------------------

def _actions(log: DataFrame, action: str | None = None) -> DataFrame:
    acts = distinct_requests(log)
    if action is not None:
        acts = acts.where(norm("action") == action)
    return acts


def status_change(t: Tables, log: DataFrame, action: str) -> tuple[DataFrame, DataFrame]:
    """Apply one kind of action (confirm, decline, cancel or complete) from the log, in order.

    Returns (outcomes with request_seq, outcome, row_id; new appointments).
    """
    results = sm.replay(_actions(log, action), t.appointments)
    outcomes = results.select("request_seq", "outcome", F.col("appointment_id").alias("row_id"))
    return outcomes, sm.apply_replay(t.appointments, results).drop("last_request_seq")


def replay_status_log(t: Tables, log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Replay the whole action log against the status machine.

    Returns (per action: request_seq, appointment_id, outcome, status_after;
    appointments with final status, date, time and hours and the
    ``last_request_seq`` of their last ok action).
    """
    results = sm.replay(_actions(log), t.appointments)
    per_action = results.select("request_seq", "appointment_id", "outcome",
                                F.when(F.col("outcome") == "not_found", F.lit(None))
                                .otherwise(sm.status_name(F.col("after"), "_stored")).alias("status_after"))
    return per_action, sm.apply_replay(t.appointments, results)


def update_stored_appointments(spark: SparkSession, table: str, log: DataFrame) -> DataFrame:
    """Apply an action log to a keyed appointments table (see :mod:`carelake.sources.keyed`).

    Only the parts that hold appointments named in the log are read and
    written, so a few actions cost the same however large the table is. The
    new table is published as its next version. Returns the outcomes.
    """
    actions = settle(_actions(log))
    stored = read_keyed(spark, table, keys=actions)
    results = settle(sm.replay(actions, stored))
    changed = results.where(F.col("outcome") == "ok").select("appointment_id").distinct()
    change_keyed(spark, table, changed, lambda rows: sm.apply_replay(rows, results))
    return results.select("request_seq", "appointment_id", "outcome")


# Audit stamps -----------------------------------------------------------------

def stamp_audit_columns(old: DataFrame, new: DataFrame, key: str, as_of: dt.datetime) -> DataFrame:
    """Stamp a new snapshot: inserted rows get both stamps, changed rows a new ``updated_at``.

    A row counts as changed when any non-stamp column differs, NULL-safely,
    from its old version.
    """
    values = [c for c in new.columns if c not in (key, "created_at", "updated_at")]
    before = old.select(key, F.struct(*values).alias("_old"), F.col("created_at").alias("_c"),
                        F.col("updated_at").alias("_u"), F.lit(True).alias("_had"))
    j = new.drop("created_at", "updated_at").join(before, key, "left")
    same = F.struct(*[F.col(c) for c in values]).eqNullSafe(F.col("_old"))
    stamp = _stamp(as_of)
    return j.select(
        *[F.col(c) for c in new.columns if c not in ("created_at", "updated_at")],
        F.when(F.col("_had").isNull(), stamp).otherwise(F.col("_c")).alias("created_at"),
        F.when(F.col("_had").isNull() | ~same, stamp).otherwise(F.col("_u")).alias("updated_at"),
    )


# Runners ------------------------------------------------------------------------

def _commit(spark: SparkSession, job: str, decisions: DataFrame, old: DataFrame,
            accepted_filter: Column | None = None) -> tuple[str, DataFrame]:
    """Write the decisions, then the appointments snapshot (old rows plus accepted new rows)."""
    run = new_run_dir(spark, job)
    saved = materialize(decisions, run, "decisions")
    new_rows = saved.where(accepted_filter) if accepted_filter is not None else saved
    write_table(appointment_rows(old).unionByName(appointment_rows(new_rows)), run, "appointments")
    return run, saved


def commit_book_appointments(spark: SparkSession, path: str, requests: DataFrame,
                             as_of=DEFAULT_AS_OF) -> DataFrame:
    t = load_tables(spark, path)
    _, saved = _commit(spark, "book_appointments", book_appointments(t, requests, as_of), t.appointments,
                       F.col("outcome") == "ok")
    return saved.select("request_seq", "outcome", "appointment_id")


def run_book_appointments(spark: SparkSession, path: str) -> DataFrame:
    return commit_book_appointments(spark, path, read_table(spark, path, "booking_requests"))


def run_create_priced_appointments(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    created = create_priced_appointments(t, read_table(spark, path, "booking_requests"))
    _, saved = _commit(spark, "create_priced_appointments", created, t.appointments)
    return saved.select("request_seq", "appointment_id", "total_cost")


def commit_import_appointments(spark: SparkSession, path: str, requests: DataFrame) -> DataFrame:
    t = load_tables(spark, path)
    _, saved = _commit(spark, "import_appointments", import_appointments(t, requests), t.appointments,
                       F.col("outcome") == "ok")
    return saved.select("request_seq", "outcome", "appointment_id", "total_cost")


def run_fill_missing_cost(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return fill_missing_cost(t.appointments, t.caregivers).select("appointment_id", "total_cost")


def run_apply_defaults(spark: SparkSession, path: str) -> DataFrame:
    """Booking requests inserted as appointments that omit status and cost."""
    rows = distinct_requests(read_table(spark, path, "booking_requests")).select(
        "request_seq", "caregiver_user_id", "member_user_id", "appointment_date", "appointment_time", "work_hours",
        "notes")
    filled = apply_defaults("appointments", rows)
    return filled.select("request_seq", "status", F.lit(None).cast("decimal(10,2)").alias("total_cost")) \
        if "total_cost" not in filled.columns else filled.select("request_seq", "status", "total_cost")


def run_assign_ids(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    reqs = distinct_requests(read_table(spark, path, "booking_requests")).select("request_seq")
    return number_new_appointments(t, reqs).select("request_seq", "appointment_id")


def run_slot_conflict_report(spark: SparkSession, path: str) -> DataFrame:
    return slot_conflict_report(load_tables(spark, path))


def commit_overwrite_appointments(spark: SparkSession, path: str, requests: DataFrame) -> DataFrame:
    t = load_tables(spark, path)
    outcomes, updated = overwrite_appointments(t, requests)
    run = new_run_dir(spark, "overwrite_appointments")
    applied = materialize(outcomes, run, "outcomes").where(F.col("outcome") == "ok").select("appointment_id").distinct()
    written = write_table(updated.drop("_changed"), run, "appointments")
    return written.join(applied, "appointment_id", "left_semi").select("appointment_id", "appointment_date", "appointment_time", "work_hours",
                                            "status", "total_cost")


def commit_delete_appointments(spark: SparkSession, path: str, ids: DataFrame) -> DataFrame:
    t = load_tables(spark, path)
    run = new_run_dir(spark, "delete_appointments")
    remaining = write_table(delete_appointments(t, ids), run, "appointments")
    return rows_left_by_status(remaining)


def _commit_status_change(spark: SparkSession, path: str, action: str) -> DataFrame:
    t = load_tables(spark, path)
    outcomes, updated = status_change(t, read_table(spark, path, "appointment_actions"), action)
    run = new_run_dir(spark, f"{action}_appointments")
    saved = materialize(outcomes, run, "outcomes")
    write_table(updated, run, "appointments")
    return saved


def run_confirm_appointments(spark: SparkSession, path: str) -> DataFrame:
    return _commit_status_change(spark, path, "confirm")


def run_decline_appointments(spark: SparkSession, path: str) -> DataFrame:
    return _commit_status_change(spark, path, "decline")


def run_cancel_appointments(spark: SparkSession, path: str) -> DataFrame:
    return _commit_status_change(spark, path, "cancel")


def run_complete_appointments(spark: SparkSession, path: str) -> DataFrame:
    return _commit_status_change(spark, path, "complete")


def run_replay_status_log(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    per_action, updated = replay_status_log(t, read_table(spark, path, "appointment_actions"))
    run = new_run_dir(spark, "replay_status_log")
    saved = materialize(per_action, run, "outcomes")
    write_table(updated.drop("last_request_seq"), run, "appointments")
    return saved


def run_stamp_audit_columns(spark: SparkSession, path: str) -> DataFrame:
    """Stamp the snapshot produced by replaying the action log against the stored one."""
    t = load_tables(spark, path)
    _, updated = replay_status_log(t, read_table(spark, path, "appointment_actions"))
    as_of = dt.datetime.combine(DEFAULT_AS_OF, dt.time())
    stamped = stamp_audit_columns(t.appointments, updated.drop("last_request_seq"), "appointment_id", as_of)
    return stamped.select("appointment_id", "created_at", "updated_at")


# Reference SQL (DuckDB dialect), used by the test suite.

SLOT_CONFLICT_REPORT_SQL = """
SELECT caregiver_user_id, appointment_date, appointment_time, count(*) AS live_count,
       min(appointment_id) AS first_appointment_id
FROM appointments
WHERE status IS NULL OR lower(trim(status)) NOT IN ('cancelled', 'declined', 'completed')
GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""

FILL_MISSING_COST_SQL = """
SELECT a.appointment_id,
       coalesce(a.total_cost, CAST(round(c.rate * a.work_hours, 2) AS DECIMAL(10,2))) AS total_cost
FROM appointments a
LEFT JOIN (SELECT caregiver_user_id, min(hourly_rate) AS rate FROM caregivers GROUP BY 1) c
  ON c.caregiver_user_id = a.caregiver_user_id
"""

ASSIGN_IDS_SQL = """
SELECT request_seq, (SELECT max(appointment_id) FROM appointments) + row_number() OVER (ORDER BY request_seq)
       AS appointment_id
FROM (SELECT DISTINCT request_seq FROM booking_requests)
"""

APPLY_DEFAULTS_SQL = """
SELECT DISTINCT request_seq, 'pending' AS status, CAST(NULL AS DECIMAL(10,2)) AS total_cost FROM booking_requests
"""
