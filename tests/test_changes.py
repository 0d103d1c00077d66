"""Change jobs checked against one-request-at-a-time Python models and small made-up tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from carelake.plans import applications as apps
from carelake.plans import maintenance as mt
from carelake.plans.accounts import patch_caregivers, upsert_members
from carelake.tables import Tables, load_tables, read_table


def _norm(s):
    return None if s is None else s.strip().lower()


@pytest.mark.parametrize("block", [1024, 2])
@pytest.mark.parametrize("where", ["sf_small", "odd_dir"])
def test_interleaved_application_requests(spark, request, where, block):
    path = request.getfixturevalue(where)
    t = load_tables(spark, path)
    log = read_table(spark, path, "application_requests")
    outcomes, new = apps.apply_application_requests(t, log, dt.date(2024, 1, 1), block=block)
    got = {r.request_seq: (r.outcome, r.row_id) for r in outcomes.collect()}
    jobs = {r.job_id for r in t.jobs.collect()}
    carers = {r.caregiver_user_id for r in t.caregivers.collect()}
    present = {}
    for a in t.applications.collect():
        present.setdefault((a.caregiver_user_id, a.job_id), []).append(a.application_id)
    next_id = max(a for ids in present.values() for a in ids)
    want = {}
    for r in sorted({r.request_seq: r for r in log.collect()}.values(), key=lambda r: r.request_seq):
        pair = (r.caregiver_user_id, r.job_id)
        act = _norm(r.action)
        if act == "submit":
            if r.job_id not in jobs:
                want[r.request_seq] = ("job_not_found", None)
            elif r.caregiver_user_id not in carers:
                want[r.request_seq] = ("caregiver_not_found", None)
            elif present.get(pair):
                want[r.request_seq] = ("duplicate", None)
            else:
                next_id += 1
                present[pair] = [next_id]
                want[r.request_seq] = ("ok", next_id)
        elif act == "withdraw":
            if present.get(pair):
                present[pair] = []
                want[r.request_seq] = ("ok", None)
            else:
                want[r.request_seq] = ("not_found", None)
        else:
            want[r.request_seq] = ("not_found", None)
    assert got == want
    assert sorted(r.application_id for r in new.collect()) == sorted(a for ids in present.values() for a in ids)


def test_commission_steps_on_made_up_rates(spark):
    # Made-up rates around the threshold, a negative one and a half cent case.
    rates = ["9.69", "9.70", "9.75", "9.99", "10.00", "-1.00", "8.50", "25.00"]
    df = spark.createDataFrame([(i, Decimal(r)) for i, r in enumerate(rates)],
                               "caregiver_user_id long, hourly_rate decimal(10,2)")
    empty = spark.createDataFrame([], "x long")
    t = Tables(users=empty, caregivers=df, members=empty, addresses=empty, jobs=empty, applications=empty,
               appointments=empty)
    _, report = mt.apply_commission(t)
    got = {r.caregiver_user_id: str(r.new_rate) for r in report.collect()}
    assert got == {0: "9.99", 1: "11.00", 2: "11.06", 3: "11.32", 4: "11.00", 5: "-0.70", 6: "8.80", 7: "27.50"}
    _, whole = mt.apply_commission(t, rate_scale=0)
    assert {r.caregiver_user_id: str(r.new_rate) for r in whole.collect()}[2] == "11.00"


def test_patches_take_last_non_null_value(spark):
    # Made-up profile updates for two caregivers; one request breaks a rule and is skipped.
    users = spark.createDataFrame(
        [(1, "a@x.io", "Ann", "Lee", "Oslo", "12345678901", None, "t", None, None),
         (2, "b@x.io", "Bo", "Kim", "Rome", "12345678902", "hi", "t", None, None)],
        "user_id long, email string, given_name string, surname string, city string, phone_number string, "
        "profile_description string, password string, created_at timestamp_ntz, updated_at timestamp_ntz")
    carers = spark.createDataFrame([(1, None, "Female", "babysitter", Decimal("10.00"), True, None, 0)],
                                   "caregiver_user_id long, photo string, gender string, caregiving_type string, "
                                   "hourly_rate decimal(10,2), is_active boolean, rating decimal(3,2), "
                                   "total_reviews int")
    members = spark.createDataFrame([(2, "no pets", None)],
                                    "member_user_id long, house_rules string, dependent_description string")
    empty = spark.createDataFrame([], "x long")
    t = Tables(users=users, caregivers=carers, members=members, addresses=empty, jobs=empty, applications=empty,
               appointments=empty)
    cols = ("request_seq long, user_id long, role string, given_name string, surname string, city string, "
            "phone_number string, profile_description string, gender string, caregiving_type string, "
            "hourly_rate decimal(12,4), house_rules string, dependent_description string")
    ups = spark.createDataFrame([
        (1, 1, "caregiver", None, None, "Bergen", None, None, " male ", None, None, None, None),
        (2, 1, "caregiver", None, None, None, "123", None, None, None, None, None, None),
        (3, 1, "caregiver", None, None, "Molde", None, None, None, None, Decimal("12.5000"), None, None),
        (4, 2, "caregiver", None, None, "Nice", None, None, None, None, None, None, None),
    ], cols)
    _, outcomes, result = patch_caregivers(t, ups)
    assert {r.request_seq: r.outcome for r in outcomes.collect()} == {1: "ok", 2: "invalid_input", 3: "ok",
                                                                      4: "not_found"}
    row = result.collect()[0]
    assert (row.city, row.gender, row.hourly_rate, row.phone_number, row.updated) == \
        ("Molde", " male ", Decimal("12.50"), "12345678901", 2)
    member_ups = spark.createDataFrame([
        (5, 1, "member", None, None, None, None, None, None, None, None, "quiet", None),
        (6, 2, "member", None, None, "Pisa", None, None, None, None, None, None, "twins"),
        (7, 9, "member", None, None, "Nowhere", None, None, None, None, None, None, None),
    ], cols)
    new, outcomes, result = upsert_members(t, member_ups)
    assert {r.request_seq: r.outcome for r in outcomes.collect()} == {5: "ok", 6: "ok", 7: "not_found"}
    rows = {r.member_user_id: (r.city, r.house_rules, r.dependent_description, r.created) for r in result.collect()}
    assert rows == {1: ("Oslo", "quiet", None, True), 2: ("Pisa", "no pets", "twins", False)}
    assert new.members.count() == 2


@pytest.mark.parametrize("where", ["sf_small", "odd_dir"])
def test_delete_users_matches_brute_force(spark, request, where):
    from carelake.plans.accounts import delete_users

    path = request.getfixturevalue(where)
    t = load_tables(spark, path)
    ids = t.users.where("user_id % 37 = 0").select("user_id")
    new, counts = delete_users(t, ids)
    got = {r.table_name: r.rows_deleted for r in counts.collect()}
    users = {r.user_id for r in t.users.collect()}
    gone_users = {r.user_id for r in ids.collect()} & users
    carers = {r.caregiver_user_id for r in t.caregivers.collect() if r.caregiver_user_id in gone_users}
    members = {r.member_user_id for r in t.members.collect() if r.member_user_id in gone_users}
    jobs = {r.job_id for r in t.jobs.collect() if r.member_user_id in members}
    want = {
        "users": sum(1 for r in t.users.collect() if r.user_id in gone_users),
        "caregivers": sum(1 for r in t.caregivers.collect() if r.caregiver_user_id in carers),
        "members": sum(1 for r in t.members.collect() if r.member_user_id in members),
        "addresses": sum(1 for r in t.addresses.collect() if r.member_user_id in members),
        "jobs": sum(1 for r in t.jobs.collect() if r.job_id in jobs),
        "applications": sum(1 for r in t.applications.collect()
                            if r.job_id in jobs or r.caregiver_user_id in carers),
        "appointments": sum(1 for r in t.appointments.collect()
                            if r.caregiver_user_id in gone_users or r.member_user_id in gone_users),
    }
    assert got == want
    assert new.appointments.count() == t.appointments.count() - want["appointments"]
