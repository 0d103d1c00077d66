"""The appointment status machine, replayed over an action log.

Transitions (a failed action changes nothing):

* confirm: pending -> confirmed, by the caregiver
* decline: pending -> declined, by the caregiver
* cancel: pending or confirmed -> cancelled, by either party
* complete: confirmed -> completed, by either party
* reschedule: pending or confirmed, by the member; a new date or time resets
  the status to pending, new hours alone leave it as it is

Outcomes are ``not_found`` (unknown appointment or action), ``forbidden``
(actor missing or not allowed), ``bad_status`` or ``ok``. Parties never
change, so the first two are decided by a join; only ``bad_status`` depends
on earlier actions, and that part is an exact per-appointment fold of
transition maps (see :mod:`carelake.operators.fold`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.text import canonical_enum, norm
from carelake.functions.values import hours_ok, time_ok
from carelake.operators.batch import first_failure, settle
from carelake.operators.fold import DEFAULT_BLOCK, prefix_states, transition_table
from carelake.schema import APPOINTMENT_STATUSES

# State indices: the five statuses in declaration order, then anything else (NULL or unknown text).
PENDING, CONFIRMED, DECLINED, COMPLETED, CANCELLED, OTHER = range(6)
N_STATES = 6

ACTIONS = ("confirm", "decline", "cancel", "complete", "reschedule")

# Event codes: which transition map an event applies. PAST is a reschedule to a
# date before ``as_of`` and TAKEN one to a slot that another appointment holds:
# both change nothing and fail for that reason (or as bad_status when the
# status would not allow a reschedule anyway).
NOOP, CONFIRM, DECLINE, CANCEL, COMPLETE, MOVE, KEEP, PAST, TAKEN = range(9)

# Next state by [code][state]; states outside an action's allowed set are unchanged.
TRANSITIONS = [
    [0, 1, 2, 3, 4, 5],  # no effect (rejected before the status test)
    [1, 1, 2, 3, 4, 5],  # confirm
    [2, 1, 2, 3, 4, 5],  # decline
    [4, 4, 2, 3, 4, 5],  # cancel
    [0, 3, 2, 3, 4, 5],  # complete
    [0, 0, 2, 3, 4, 5],  # reschedule with a new date or time
    [0, 1, 2, 3, 4, 5],  # reschedule of hours only
    [0, 1, 2, 3, 4, 5],  # reschedule to a past date
    [0, 1, 2, 3, 4, 5],  # reschedule to a taken slot
]

# States from which each code succeeds.
ALLOWED_FROM = {
    CONFIRM: (PENDING,),
    DECLINE: (PENDING,),
    CANCEL: (PENDING, CONFIRMED),
    COMPLETE: (CONFIRMED,),
    MOVE: (PENDING, CONFIRMED),
    KEEP: (PENDING, CONFIRMED),
}


def status_index(status_col: str = "status"):
    canon = canonical_enum(status_col, APPOINTMENT_STATUSES)
    expr = F.lit(OTHER)
    for i, s in reversed(list(enumerate(APPOINTMENT_STATUSES))):
        expr = F.when(canon == s, F.lit(i)).otherwise(expr)
    return expr


def status_name(index_col, stored_col):
    """Status text for a state index; OTHER keeps the stored value."""
    expr = F.col(stored_col)
    for i, s in reversed(list(enumerate(APPOINTMENT_STATUSES))):
        expr = F.when(index_col == i, F.lit(s)).otherwise(expr)
    return expr


def classify_actions(actions: DataFrame, appointments: DataFrame, as_of=None) -> DataFrame:
    """Attach parties and stored status, and decide ``not_found`` / ``forbidden`` and the event code of each action.

    ``actions`` must already hold one row per ``request_seq``. With ``as_of``
    a reschedule is also checked like a guarded reschedule: impossible hours
    or a malformed time fail first as invalid_input, and a new date before
    ``as_of`` fails as past_date.
    """
    touched = actions.select("appointment_id").distinct()
    parties = (appointments.join(touched, "appointment_id", "left_semi").groupBy("appointment_id")
               .agg(F.min(F.struct(F.col("caregiver_user_id").alias("c"), F.col("member_user_id").alias("m")))
                    .alias("_p"), F.min(status_index("status")).alias("_state"), F.min("status").alias("_stored"))
               .select("appointment_id", F.col("_p.c").alias("_carer"), F.col("_p.m").alias("_member"),
                       "_state", "_stored", F.lit(True).alias("_known")))
    a = actions.withColumn("_action", norm("action")).join(parties, "appointment_id", "left")
    actor = F.col("actor_user_id")
    is_carer = F.coalesce(actor == F.col("_carer"), F.lit(False))
    is_member = F.coalesce(actor == F.col("_member"), F.lit(False))
    allowed = (F.when(F.col("_action").isin("confirm", "decline"), is_carer)
               .when(F.col("_action").isin("cancel", "complete"), is_carer | is_member)
               .when(F.col("_action") == "reschedule", is_member)
               .otherwise(F.lit(False)))
    checks = [
        ("not_found", F.col("_known").isNull() | ~F.col("_action").isin(*ACTIONS)),
        ("forbidden", ~allowed),
    ]
    past = F.lit(False)
    if as_of is not None:
        bad_input = (F.col("_action") == "reschedule") & (
            F.coalesce(~hours_ok("new_hours"), F.lit(False)) | F.coalesce(~time_ok("new_time"), F.lit(False)))
        checks.insert(0, ("invalid_input", bad_input))
        past = (F.col("_action") == "reschedule") & F.coalesce(
            F.col("new_date") < F.lit(str(as_of)).cast("date"), F.lit(False))
    pre = first_failure(checks)
    moves = F.col("new_date").isNotNull() | F.col("new_time").isNotNull()
    code = (F.when(pre != "ok", F.lit(NOOP))
            .when(past, F.lit(PAST))
            .when(F.col("_action") == "confirm", F.lit(CONFIRM))
            .when(F.col("_action") == "decline", F.lit(DECLINE))
            .when(F.col("_action") == "cancel", F.lit(CANCEL))
            .when(F.col("_action") == "complete", F.lit(COMPLETE))
            .when(moves, F.lit(MOVE))
            .otherwise(F.lit(KEEP)))
    return a.withColumn("_pre", pre).withColumn("_code", code)


def replay(actions: DataFrame, appointments: DataFrame, block: int = DEFAULT_BLOCK, as_of=None) -> DataFrame:
    """Outcome and status before/after of every action, applied in ``request_seq`` order.

    ``actions``: one row per request_seq with appointment_id, actor_user_id,
    action, new_date, new_time, new_hours. Returns the actions with
    ``outcome``, ``before`` and ``after`` (state indices; NULL when not found).
    ``as_of`` adds the guarded-reschedule input and date checks (see
    :func:`classify_actions`); slot conflicts are never checked here.
    """
    return replay_classified(settle(classify_actions(actions, appointments, as_of)), block)


def replay_classified(events: DataFrame, block: int | None = DEFAULT_BLOCK) -> DataFrame:
    """:func:`replay` for actions that :func:`classify_actions` has judged, moves to taken slots marked by their code.

    The actions bring the stored status along, so the appointments are not joined and sorted again.
    """
    table = transition_table(TRANSITIONS)
    items = events.where(F.col("_known").isNotNull()).select(
        "appointment_id", F.col("request_seq").alias("pos"), F.element_at(table, F.col("_code") + 1).alias("fn"),
        F.col("_state").alias("state"))
    befores = prefix_states(items, None, "appointment_id", OTHER, N_STATES, block)
    joined = events.join(befores.select(F.col("pos").alias("request_seq"), "before"), "request_seq", "left")
    allowed = F.lit(False)
    for code, states in ALLOWED_FROM.items():
        allowed = F.when(F.col("_code") == code, F.col("before").isin(*states)).otherwise(allowed)
    movable = F.col("before").isin(PENDING, CONFIRMED)
    outcome = (F.when(F.col("_pre") != "ok", F.col("_pre"))
               .when(F.col("_code") == PAST, F.when(movable, F.lit("past_date")).otherwise(F.lit("bad_status")))
               .when(F.col("_code") == TAKEN, F.when(movable, F.lit("slot_conflict")).otherwise(F.lit("bad_status")))
               .when(allowed, F.lit("ok")).otherwise(F.lit("bad_status")))
    after = F.when(F.col("before").isNull(), F.lit(None)).otherwise(
        F.element_at(F.element_at(table, F.col("_code") + 1), F.col("before") + 1))
    return joined.withColumn("outcome", outcome).withColumn("after", after)


def apply_replay(appointments: DataFrame, results: DataFrame) -> DataFrame:
    """The appointments after the replayed actions: final status, and date, time and hours of ok reschedules."""
    ok = results.where(F.col("outcome") == "ok")
    moved = F.col("_code").isin(MOVE, KEEP)

    def latest(field: str):
        return F.max(F.when(moved & F.col(field).isNotNull(), F.struct("request_seq", field)))

    last = (ok.groupBy("appointment_id")
            .agg(F.max(F.struct("request_seq", "after")).alias("_last"),
                 latest("new_date").alias("_d"), latest("new_time").alias("_t"), latest("new_hours").alias("_h")))
    j = appointments.join(last, "appointment_id", "left")
    changed = F.col("_last").isNotNull()
    return j.select(
        *[c for c in appointments.columns if c not in ("status", "appointment_date", "appointment_time",
                                                        "work_hours")],
        F.when(changed, status_name(F.col("_last.after"), "status")).otherwise(F.col("status")).alias("status"),
        F.coalesce(F.col("_d.new_date"), F.col("appointment_date")).alias("appointment_date"),
        F.coalesce(F.col("_t.new_time"), F.col("appointment_time")).alias("appointment_time"),
        F.coalesce(F.col("_h.new_hours"), F.col("work_hours")).alias("work_hours"),
        F.col("_last.request_seq").alias("last_request_seq"),
    ).select(*appointments.columns, "last_request_seq")
