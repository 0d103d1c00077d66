"""The whole appointment action log applied exactly: status changes and guarded reschedules together.

Every action applies in ``request_seq`` order with the rules of the status
machine; a reschedule also fails as invalid_input, past_date or
slot_conflict, where a slot is blocked by another live appointment of the same
caregiver at that moment (so an earlier cancellation or move can free it).

Whether a slot is taken depends on earlier moves of other appointments. The log
is therefore settled in waves. Each wave assumes which moves find their slot
taken, replays every appointment under that assumption, and works out from the
appointments' whereabouts which moves really do. A caregiver whose moves come
out as assumed is settled. As a move depends on earlier ones only, each wave
gets at least one more move right for good, whatever was assumed, so the waves
end by themselves, usually after a few. All work is joins and running sums over
single slots and single appointments; no task replays a whole caregiver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.functions.values import time_key
from carelake.operators import status_machine as sm
from carelake.operators.batch import distinct_requests, settle
from carelake.plans.appointments import DEFAULT_AS_OF, live_status
from carelake.session import new_run_dir
from carelake.sources.snapshots import materialize, write_table
from carelake.tables import Tables, load_tables, read_table

SLOT = ["caregiver_user_id", "day", "time"]
START = -1  # the place of the stored state before all request numbers


def _assuming(events: DataFrame, taken: DataFrame) -> DataFrame:
    """The events, with the moves listed in ``taken`` marked as failing on their slot."""
    marked = events.join(taken.select("request_seq", F.lit(True).alias("_taken")), "request_seq", "left")
    return marked.withColumn("_code", F.when(F.col("_taken"), F.lit(sm.TAKEN)).otherwise(F.col("_code"))).drop("_taken")


def _stays(state: Column, live: Column) -> Column:
    """Whether an appointment holds its slot in a state; text that is no known status stays as it was stored."""
    return state.isin(sm.PENDING, sm.CONFIRMED) | ((state == sm.OTHER) & live)


def _whereabouts(results: DataFrame, stored: DataFrame) -> DataFrame:
    """Replayed actions with the day and time of their appointment before and after each."""
    moved = (F.col("outcome") == "ok") & (F.col("_code") == sm.MOVE)
    before = Window.partitionBy("appointment_id").orderBy("request_seq").rowsBetween(Window.unboundedPreceding, -1)
    placed = results.join(stored, "appointment_id").select(
        "*", *[F.coalesce(F.last(F.when(moved, F.col(new)), ignorenulls=True).over(before), F.col(old)).alias(f"{old}_before")
               for new, old in (("new_date", "day"), ("new_time", "time"))])
    return placed.withColumn("_moved", moved)


def _comings_and_goings(placed: DataFrame) -> DataFrame:
    """(slot, request_seq, change): +1 where an appointment takes a slot, -1 where it leaves one."""
    goal = [F.coalesce(F.col(new), F.col(f"{old}_before")) for new, old in (("new_date", "day"), ("new_time", "time"))]
    was, stays = _stays(F.col("before"), F.col("live")), _stays(F.col("after"), F.col("live"))
    left = F.when(was & (F.col("_moved") | ~stays), F.struct(F.col("day_before").alias("day"), F.col("time_before").alias("time"), F.lit(-1).alias("change")))
    came = F.when(F.col("_moved"), F.struct(goal[0].alias("day"), goal[1].alias("time"), F.lit(1).alias("change")))
    return (placed.where(F.col("outcome") == "ok").select("caregiver_user_id", "request_seq", F.explode(F.array(left, came)).alias("x"))
            .where("x IS NOT NULL").select("caregiver_user_id", "x.day", "x.time", "request_seq", "x.change"))


def _at_start(stored: DataFrame) -> DataFrame:
    return stored.where("live").select(*SLOT, F.lit(START).cast("long").alias("request_seq"), F.lit(1).alias("change"))


def _taken(placed: DataFrame, changes: DataFrame) -> DataFrame:
    """(request_seq, caregiver_user_id) of the moves whose slot another appointment holds at that moment."""
    asks = F.col("_code").isin(sm.MOVE, sm.TAKEN) & F.col("before").isin(sm.PENDING, sm.CONFIRMED)
    day, time = F.coalesce("new_date", "day_before"), F.coalesce("new_time", "time_before")
    own = ((day == F.col("day_before")) & (time == F.col("time_before"))).cast("int")
    asked = placed.where(asks).select("caregiver_user_id", day.alias("day"), time.alias("time"), "request_seq", F.lit(0).alias("change"), own.alias("own"))
    # one row per slot and moment, so that many holders of a slot are one row of its history
    history = (changes.join(asked.select(*SLOT).distinct(), SLOT, "left_semi")
               .groupBy(*SLOT, "request_seq").agg(F.sum("change").cast("int").alias("change")).withColumn("own", F.lit(None).cast("int")))
    earlier = Window.partitionBy(*SLOT).orderBy("request_seq").rangeBetween(Window.unboundedPreceding, -1)
    return (asked.unionByName(history).withColumn("_held", F.coalesce(F.sum("change").over(earlier), F.lit(0)))
            .where(F.col("_held") > F.col("own")).select("request_seq", "caregiver_user_id"))


def taken_moves(events: DataFrame, appointments: DataFrame) -> DataFrame:
    """(request_seq, caregiver_user_id) of every move that fails because its slot is taken.

    ``events`` are classified actions; ``appointments`` the stored table. The
    table is read once: for the moving appointments, and for those of the same
    caregivers on days that a move can reach.
    """
    moving = events.where(F.col("_code") == sm.MOVE).select("appointment_id").distinct()
    columns = ["appointment_id", "caregiver_user_id", F.col("appointment_date").alias("day"), time_key("appointment_time").alias("time"),
               live_status("status", null_is_live=False).alias("live")]
    stored = settle(appointments.join(moving, "appointment_id", "left_semi").select(*columns))
    goals = events.where((F.col("_code") == sm.MOVE) & F.col("new_date").isNotNull()).select("appointment_id", F.col("new_date").alias("day"))
    days = (stored.select("appointment_id", "day").unionByName(goals).join(stored.select("appointment_id", "caregiver_user_id"), "appointment_id")
            .select("caregiver_user_id", "day").distinct())
    others = settle(appointments.select(*columns).where("live").join(days, ["caregiver_user_id", "day"], "left_semi").join(moving, "appointment_id", "left_anti"))
    # appointments that never move have one history whatever the others do
    still = sm.replay_classified(events.join(others.select("appointment_id").distinct(), "appointment_id", "left_semi"))
    fixed = settle(_at_start(stored).unionByName(_at_start(others)).unionByName(_comings_and_goings(_whereabouts(still, others))))

    active = settle(events.join(stored.select("appointment_id", "caregiver_user_id"), "appointment_id"))
    longest = active.groupBy("appointment_id").count().agg(F.max("count")).first()[0] or 0
    block = sm.DEFAULT_BLOCK if longest > sm.DEFAULT_BLOCK else None
    taken = settled = events.sparkSession.createDataFrame([], "request_seq long, caregiver_user_id long")
    while True:
        results = sm.replay_classified(_assuming(active.drop("caregiver_user_id"), taken), block)
        placed = settle(_whereabouts(results, stored))
        found = settle(_taken(placed, fixed.unionByName(_comings_and_goings(placed))))
        wrong = settle(found.exceptAll(taken).unionByName(taken.exceptAll(found)).select("caregiver_user_id").distinct())
        if wrong.isEmpty():
            return settled.unionByName(found)
        settled = settled.unionByName(found.join(wrong, "caregiver_user_id", "left_anti").select(*found.columns))
        active = active.join(wrong, "caregiver_user_id", "left_semi")
        taken = found.join(wrong, "caregiver_user_id", "left_semi").select(*found.columns)


def apply_action_log(t: Tables, actions: DataFrame, as_of=DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame]:
    """Apply every action of the log in order. Returns (per action: request_seq, appointment_id,
    outcome, status_after; the new appointments)."""
    events = settle(sm.classify_actions(distinct_requests(actions), t.appointments, as_of))
    results = settle(sm.replay_classified(_assuming(events, taken_moves(events, t.appointments))))
    per_action = results.select("request_seq", "appointment_id", "outcome",
                                F.when(F.col("outcome") == "not_found", F.lit(None))
                                .otherwise(sm.status_name(F.col("after"), "_stored")).alias("status_after"))
    return per_action, sm.apply_replay(t.appointments, results).drop("last_request_seq")


def run_apply_action_log(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    per_action, new = apply_action_log(t, read_table(spark, path, "appointment_actions"))
    run = new_run_dir(spark, "apply_action_log")
    saved = materialize(per_action, run, "outcomes")
    write_table(new, run, "appointments")
    return saved
