"""Appointment jobs checked against plain one-request-at-a-time Python models."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from carelake.operators import status_machine as sm
from carelake.operators.fold import prefix_states, transition_table
from carelake.operators.ids import assign_ids
from carelake.plans import appointments as ap
from carelake.tables import load_tables, read_table

CLOSED = {"cancelled", "declined", "completed"}


def _norm(s):
    return None if s is None else s.strip().lower()


def sequential_replay(appts, actions):
    """Apply actions one at a time; returns {request_seq: (outcome, status_after)} and final statuses."""
    state = {a["appointment_id"]: dict(a) for a in appts}
    out = {}
    seen = set()
    for r in sorted(actions, key=lambda r: r["request_seq"]):
        if r["request_seq"] in seen:
            continue
        seen.add(r["request_seq"])
        a = state.get(r["appointment_id"])
        act = _norm(r["action"])
        if a is None or act not in sm.ACTIONS:
            out[r["request_seq"]] = ("not_found", None)
            continue
        actor = r["actor_user_id"]
        carer = actor is not None and actor == a["caregiver_user_id"]
        member = actor is not None and actor == a["member_user_id"]
        allowed = {"confirm": carer, "decline": carer, "cancel": carer or member,
                   "complete": carer or member, "reschedule": member}[act]
        status = a["status"]
        canon = _norm(status)
        if not allowed:
            out[r["request_seq"]] = ("forbidden", status if canon not in sm.APPOINTMENT_STATUSES else canon)
            continue
        rules = {"confirm": ({"pending"}, "confirmed"), "decline": ({"pending"}, "declined"),
                 "cancel": ({"pending", "confirmed"}, "cancelled"), "complete": ({"confirmed"}, "completed")}
        if act == "reschedule":
            if canon in ("pending", "confirmed"):
                moves = r["new_date"] is not None or r["new_time"] is not None
                a["status"] = "pending" if moves else canon
                for f, g in (("new_date", "appointment_date"), ("new_time", "appointment_time"),
                             ("new_hours", "work_hours")):
                    if r[f] is not None:
                        a[g] = r[f]
                out[r["request_seq"]] = ("ok", a["status"])
            else:
                out[r["request_seq"]] = ("bad_status", status if canon not in sm.APPOINTMENT_STATUSES else canon)
            continue
        sources, target = rules[act]
        if canon in sources:
            a["status"] = target
            out[r["request_seq"]] = ("ok", target)
        else:
            out[r["request_seq"]] = ("bad_status", status if canon not in sm.APPOINTMENT_STATUSES else canon)
    return out, state


@pytest.mark.parametrize("where", ["sf_small", "odd_dir"])
def test_replay_matches_sequential_model(spark, request, where):
    path = request.getfixturevalue(where)
    t = load_tables(spark, path)
    log = read_table(spark, path, "appointment_actions")
    per_action, updated = ap.replay_status_log(t, log)
    got = {r["request_seq"]: (r["outcome"], r["status_after"]) for r in per_action.collect()}
    appts = [r.asDict() for r in t.appointments.dropDuplicates(["appointment_id"]).collect()]
    want, final = sequential_replay(appts, [r.asDict() for r in log.collect()])
    assert got == want
    rows = {r["appointment_id"]: r for r in updated.collect()}
    for k, a in final.items():
        assert rows[k]["appointment_date"] == a["appointment_date"]
        assert rows[k]["appointment_time"] == a["appointment_time"]
        assert rows[k]["work_hours"] == a["work_hours"]


def test_hot_key_chunks_match_single_group(spark):
    # A made-up log in which one key holds most events, so small blocks force the chunked path.
    rows = [(1 if i % 3 else 2, i, [0, 2, 1][i % 3]) for i in range(1, 400)]
    items = spark.createDataFrame(rows, "k long, pos long, code int")
    table = transition_table([[0, 1, 2], [1, 2, 0], [2, 0, 1]])
    items = items.select("k", "pos", F.element_at(table, F.col("code") + 1).alias("fn"))
    initial = spark.createDataFrame([(1, 2), (2, 0)], "k long, state int")
    one = {(r.k, r.pos): r.before for r in prefix_states(items, initial, "k", 0, 3, block=10_000).collect()}
    chunked = {(r.k, r.pos): r.before for r in prefix_states(items, initial, "k", 0, 3, block=4).collect()}
    assert one == chunked and len(one) == 399
    state = {1: 2, 2: 0}
    for k, pos, code in rows:
        assert one[(k, pos)] == state[k]
        state[k] = [[0, 1, 2], [1, 2, 0], [2, 0, 1]][code][state[k]]


def test_fold_of_items_with_their_state_joins_no_other_table(spark):
    table = transition_table([[0, 1, 2], [1, 2, 0], [2, 0, 1]])
    rows = [("long", p, p % 3, 2) for p in range(40)] + [("short", p, 1, 1) for p in range(3)] + [("new", 7, 2, None)]
    items = spark.createDataFrame(rows, "k string, pos long, code int, state int").select("k", "pos", F.element_at(table, F.col("code") + 1).alias("fn"), "state")
    want, state = {}, {}
    for k, pos, code, start in rows:
        want[k, pos] = state.setdefault(k, start or 0)
        state[k] = (state[k] + code) % 3
    whole = prefix_states(items, None, "k", 0, 3, block=None)
    assert "Join" not in whole._jdf.queryExecution().optimizedPlan().toString()
    for got in (whole, prefix_states(items, None, "k", 0, 3, block=4)):
        assert {(r.k, r.pos): r.before for r in got.collect()} == want


def test_assign_ids_dense_and_ordered(spark):
    df = spark.range(0, 5000, 7).withColumnRenamed("id", "request_seq").repartition(13)
    out = assign_ids(df, "request_seq", "new_id", F.lit(100)).collect()
    pairs = sorted((r.request_seq, r.new_id) for r in out)
    assert [p[1] for p in pairs] == list(range(101, 101 + len(pairs)))


def _half_up(x: Decimal) -> Decimal:
    return x.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def _time_key(s: str) -> str:
    parts = s.strip().split(":")
    if len(parts) in (2, 3) and parts[0].isdigit() and len(parts[0]) <= 2:
        return f"{int(parts[0]):02d}:{parts[1]}:{parts[2] if len(parts) == 3 else '00'}"
    return s


def sequential_booking(appts, carers, members, requests, as_of):
    taken = {(a["caregiver_user_id"], a["appointment_date"], _time_key(a["appointment_time"]))
             for a in appts if a["status"] is not None and _norm(a["status"]) not in CLOSED}
    rates = {}
    for c in carers:
        rates[c["caregiver_user_id"]] = min(rates.get(c["caregiver_user_id"], c["hourly_rate"]), c["hourly_rate"])
    member_ids = {m["member_user_id"] for m in members}
    next_id = max(a["appointment_id"] for a in appts)
    out = {}
    for r in sorted({r["request_seq"]: r for r in requests}.values(), key=lambda r: r["request_seq"]):
        h, tm = r["work_hours"], r["appointment_time"]
        import re
        if h is None or h <= 0 or h > 24 or not re.fullmatch(r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d", tm or ""):
            out[r["request_seq"]] = ("invalid_input", None)
        elif r["member_user_id"] not in member_ids:
            out[r["request_seq"]] = ("member_not_found", None)
        elif r["caregiver_user_id"] not in rates:
            out[r["request_seq"]] = ("caregiver_not_found", None)
        elif r["appointment_date"] < as_of:
            out[r["request_seq"]] = ("past_date", None)
        elif (r["caregiver_user_id"], r["appointment_date"], tm) in taken:
            out[r["request_seq"]] = ("slot_conflict", None)
        else:
            taken.add((r["caregiver_user_id"], r["appointment_date"], tm))
            next_id += 1
            out[r["request_seq"]] = ("ok", next_id, _half_up(rates[r["caregiver_user_id"]] * h))
    return out


@pytest.mark.parametrize("where", ["sf_small", "odd_dir"])
def test_booking_matches_sequential_model(spark, request, where):
    path = request.getfixturevalue(where)
    t = load_tables(spark, path)
    reqs = read_table(spark, path, "booking_requests")
    as_of = dt.date(2024, 1, 1)
    got = {}
    for r in ap.book_appointments(t, reqs, as_of).collect():
        got[r["request_seq"]] = ((r["outcome"], r["appointment_id"], r["total_cost"]) if r["outcome"] == "ok"
                                 else (r["outcome"], r["appointment_id"]))
    want = sequential_booking([r.asDict() for r in t.appointments.collect()],
                              [r.asDict() for r in t.caregivers.collect()],
                              [r.asDict() for r in t.members.collect()],
                              [r.asDict() for r in reqs.collect()], as_of)
    assert got == want


def test_slot_conflicts_and_costs_on_made_up_rows(spark):
    # Made-up rows: one slot double-booked, a cancelled holder, a NULL status and a NULL cost.
    appts = spark.createDataFrame(
        [(1, 7, 100, dt.date(2024, 5, 1), "09:00:00", Decimal("2.00"), "confirmed", None),
         (2, 7, 101, dt.date(2024, 5, 1), "09:00:00", Decimal("1.50"), None, Decimal("30.00")),
         (3, 7, 102, dt.date(2024, 5, 1), "09:00:00", Decimal("1.00"), "Cancelled ", Decimal("5.00")),
         (4, 8, 100, dt.date(2024, 5, 1), "9:00", Decimal("3.33"), "pending", None)],
        "appointment_id long, caregiver_user_id long, member_user_id long, appointment_date date, "
        "appointment_time string, work_hours decimal(4,2), status string, total_cost decimal(10,2)")
    carers = spark.createDataFrame([(7, Decimal("10.05")), (8, Decimal("9.99"))],
                                   "caregiver_user_id long, hourly_rate decimal(10,2)")
    empty = spark.createDataFrame([], "x long")
    t = ap.Tables(users=empty, caregivers=carers, members=empty, addresses=empty, jobs=empty, applications=empty,
                  appointments=appts)
    report = ap.slot_conflict_report(t).collect()
    assert [(r.caregiver_user_id, r.live_count, r.first_appointment_id) for r in report] == [(7, 2, 1)]
    costs = {r.appointment_id: r.total_cost for r in ap.fill_missing_cost(appts, carers).collect()}
    assert costs == {1: Decimal("20.10"), 2: Decimal("30.00"), 3: Decimal("5.00"), 4: Decimal("33.27")}


def sequential_reschedule(appts, actions, as_of):
    """Brute force: every request checks every other appointment of the caregiver at that moment."""
    import re
    state = {}
    for a in appts:
        state.setdefault(a["appointment_id"], dict(a, slot_time=_time_key(a["appointment_time"])))
    out = {}
    seen = set()
    for r in sorted(actions, key=lambda r: r["request_seq"]):
        if r["request_seq"] in seen or _norm(r["action"]) != "reschedule":
            continue
        seen.add(r["request_seq"])
        a = state.get(r["appointment_id"])
        bad_hours = r["new_hours"] is not None and (r["new_hours"] <= 0 or r["new_hours"] > 24)
        bad_time = r["new_time"] is not None and not re.fullmatch(r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d", r["new_time"])
        if bad_hours or bad_time:
            out[r["request_seq"]] = "invalid_input"
        elif a is None:
            out[r["request_seq"]] = "not_found"
        elif r["actor_user_id"] is None or r["actor_user_id"] != a["member_user_id"]:
            out[r["request_seq"]] = "forbidden"
        elif _norm(a["status"]) not in ("pending", "confirmed"):
            out[r["request_seq"]] = "bad_status"
        elif r["new_date"] is not None and r["new_date"] < as_of:
            out[r["request_seq"]] = "past_date"
        else:
            moves = r["new_date"] is not None or r["new_time"] is not None
            if moves:
                target = (r["new_date"] or a["appointment_date"], r["new_time"] or a["slot_time"])
                clash = any(o is not a and o["caregiver_user_id"] == a["caregiver_user_id"]
                            and (o["appointment_date"], o["slot_time"]) == target
                            and o["status"] is not None and _norm(o["status"]) not in CLOSED
                            for o in state.values())
                if clash:
                    out[r["request_seq"]] = "slot_conflict"
                    continue
                a["appointment_date"], a["slot_time"], a["status"] = target[0], target[1], "pending"
            if r["new_hours"] is not None:
                a["work_hours"] = r["new_hours"]
            out[r["request_seq"]] = "ok"
    return out, state


@pytest.mark.parametrize("where", ["sf_tiny", "odd_dir"])
def test_reschedule_matches_brute_force(spark, request, where):
    from carelake.plans.reschedule import reschedule_appointments

    path = request.getfixturevalue(where)
    t = load_tables(spark, path)
    log = read_table(spark, path, "appointment_actions")
    as_of = dt.date(2024, 1, 1)
    outcomes, new = reschedule_appointments(t, log, as_of)
    got = {r["request_seq"]: r["outcome"] for r in outcomes.collect()}
    want, final = sequential_reschedule([r.asDict() for r in t.appointments.dropDuplicates(["appointment_id"])
                                         .collect()], [r.asDict() for r in log.collect()], as_of)
    assert got == want
    rows = {r["appointment_id"]: r for r in new.collect()}
    for k, a in final.items():
        assert (rows[k]["appointment_date"], _time_key(rows[k]["appointment_time"]), rows[k]["work_hours"]) == \
            (a["appointment_date"], a["slot_time"], a["work_hours"])


def test_assign_ids_after_joins_with_gaps(spark):
    # Sequence numbers with gaps, shuffled through a join, ranked with few buckets.
    left = spark.range(0, 3000).selectExpr("id * 3 + (id % 7) AS request_seq", "id % 50 AS k")
    right = spark.range(0, 50).selectExpr("id AS k", "id * 2 AS v")
    joined = left.join(right, "k").where("v % 4 = 0")
    out = assign_ids(joined, "request_seq", "new_id", F.lit(0)).collect()
    pairs = sorted((r.request_seq, r.new_id) for r in out)
    assert [p[1] for p in pairs] == list(range(1, len(pairs) + 1))


@pytest.mark.parametrize("partitions", ["3", "29"])
def test_results_do_not_depend_on_partitioning(spark, sf_tiny, partitions):
    t = load_tables(spark, sf_tiny)
    reqs = read_table(spark, sf_tiny, "booking_requests")
    log = read_table(spark, sf_tiny, "appointment_actions")
    base_book = sorted(tuple(r) for r in ap.book_appointments(t, reqs).select("request_seq", "outcome",
                                                                                "appointment_id").collect())
    base_replay = sorted(tuple(r) for r in ap.replay_status_log(t, log)[0].collect())
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        book = sorted(tuple(r) for r in ap.book_appointments(t, reqs.repartition(int(partitions)))
                      .select("request_seq", "outcome", "appointment_id").collect())
        replay = sorted(tuple(r) for r in ap.replay_status_log(t, log.repartition(int(partitions)))[0].collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert book == base_book
    assert replay == base_replay


def sequential_action_log(appts, actions, as_of):
    """Brute force: every action in order; a move checks every other appointment of the caregiver."""
    import re
    state = {}
    for a in appts:
        state.setdefault(a["appointment_id"], dict(a, slot_time=_time_key(a["appointment_time"])))
    targets = {"confirm": ({"pending"}, "confirmed", "c"), "decline": ({"pending"}, "declined", "c"),
               "cancel": ({"pending", "confirmed"}, "cancelled", "cm"),
               "complete": ({"confirmed"}, "completed", "cm")}
    out, seen = {}, set()
    for r in sorted(actions, key=lambda r: r["request_seq"]):
        if r["request_seq"] in seen:
            continue
        seen.add(r["request_seq"])
        act = _norm(r["action"])
        a = state.get(r["appointment_id"])
        if act == "reschedule":
            bad = ((r["new_hours"] is not None and (r["new_hours"] <= 0 or r["new_hours"] > 24))
                   or (r["new_time"] is not None
                       and not re.fullmatch(r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d", r["new_time"])))
            if bad:
                out[r["request_seq"]] = "invalid_input"
                continue
        if a is None or act not in sm.ACTIONS:
            out[r["request_seq"]] = "not_found"
            continue
        actor = r["actor_user_id"]
        roles = ("c" if actor is not None and actor == a["caregiver_user_id"] else "") + \
                ("m" if actor is not None and actor == a["member_user_id"] else "")
        canon = _norm(a["status"]) if _norm(a["status"]) in sm.APPOINTMENT_STATUSES else None
        if act in targets:
            sources, target, who = targets[act]
            if not set(roles) & set(who):
                out[r["request_seq"]] = "forbidden"
            elif canon in sources:
                a["status"] = target
                out[r["request_seq"]] = "ok"
            else:
                out[r["request_seq"]] = "bad_status"
            continue
        if "m" not in roles:
            out[r["request_seq"]] = "forbidden"
        elif canon not in ("pending", "confirmed"):
            out[r["request_seq"]] = "bad_status"
        elif r["new_date"] is not None and r["new_date"] < as_of:
            out[r["request_seq"]] = "past_date"
        elif r["new_date"] is not None or r["new_time"] is not None:
            goal = (r["new_date"] or a["appointment_date"], r["new_time"] or a["slot_time"])
            clash = any(o is not a and o["caregiver_user_id"] == a["caregiver_user_id"]
                        and (o["appointment_date"], o["slot_time"]) == goal
                        and o["status"] is not None and _norm(o["status"]) not in CLOSED
                        for o in state.values())
            if clash:
                out[r["request_seq"]] = "slot_conflict"
                continue
            a["appointment_date"], a["slot_time"], a["status"] = goal[0], goal[1], "pending"
            if r["new_hours"] is not None:
                a["work_hours"] = r["new_hours"]
            out[r["request_seq"]] = "ok"
        else:
            if r["new_hours"] is not None:
                a["work_hours"] = r["new_hours"]
            out[r["request_seq"]] = "ok"
    return out, state


@pytest.mark.parametrize("where", ["sf_tiny", "sf_small", "odd_dir"])
def test_action_log_matches_brute_force(spark, request, where):
    from carelake.plans.action_log import apply_action_log

    path = request.getfixturevalue(where)
    t = load_tables(spark, path)
    log = read_table(spark, path, "appointment_actions")
    as_of = dt.date(2024, 1, 1)
    per_action, new = apply_action_log(t, log, as_of)
    got = {r["request_seq"]: r["outcome"] for r in per_action.collect()}
    want, final = sequential_action_log([r.asDict() for r in t.appointments.dropDuplicates(["appointment_id"])
                                         .collect()], [r.asDict() for r in log.collect()], as_of)
    assert got == want
    rows = {r["appointment_id"]: r for r in new.collect()}
    for k, a in final.items():
        assert (_norm(rows[k]["status"]), rows[k]["appointment_date"], _time_key(rows[k]["appointment_time"]),
                rows[k]["work_hours"]) == (_norm(a["status"]), a["appointment_date"], a["slot_time"], a["work_hours"])


def test_one_busy_caregiver_matches_brute_force(spark):
    # Made-up log: one caregiver's appointments compete for a dozen slots, so most moves depend on earlier ones.
    import random
    from carelake.plans.action_log import apply_action_log

    rng = random.Random(5)
    days, times = [dt.date(2024, 3, d) for d in (1, 2, 3, 4)], ["09:00:00", "9:30", "14:00:00"]
    statuses = ["pending", "confirmed", " Confirmed", None, "cancelled", "on hold"]
    appts = [dict(appointment_id=k, caregiver_user_id=7, member_user_id=100 + k % 5, appointment_date=rng.choice(days),
                  appointment_time=rng.choice(times), work_hours=Decimal("2.00"), status=rng.choice(statuses[:2] * 3 + statuses))
             for k in range(40)]
    log = []
    for seq in range(250):
        a, action = rng.choice(appts), rng.choice(["reschedule"] * 6 + ["cancel", "confirm", "decline", "complete"])
        moves = action == "reschedule"
        log.append(dict(request_seq=seq, appointment_id=a["appointment_id"], actor_user_id=a["member_user_id"] if moves else 7, action=action,
                        new_date=rng.choice(days + [None]) if moves else None,
                        new_time=rng.choice(["09:00:00", "09:30:00", "14:00:00", None]) if moves else None, new_hours=None))
    empty = spark.createDataFrame([], "x long")
    stored = spark.createDataFrame(appts, "appointment_id long, caregiver_user_id long, member_user_id long, appointment_date date, "
                                          "appointment_time string, work_hours decimal(4,2), status string")
    t = ap.Tables(users=empty, caregivers=empty, members=empty, addresses=empty, jobs=empty, applications=empty, appointments=stored)
    actions = spark.createDataFrame(log, "request_seq long, appointment_id long, actor_user_id long, action string, new_date date, "
                                         "new_time string, new_hours decimal(4,2)")
    outcomes, new = apply_action_log(t, actions)
    want, final = sequential_action_log(appts, log, dt.date(2024, 1, 1))
    assert {r["request_seq"]: r["outcome"] for r in outcomes.collect()} == want
    assert sum(o == "slot_conflict" for o in want.values()) > 25
    assert {r["appointment_id"]: (r["appointment_date"], _time_key(r["appointment_time"])) for r in new.collect()} == \
        {k: (a["appointment_date"], a["slot_time"]) for k, a in final.items()}
