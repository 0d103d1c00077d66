"""Registrations from sign-up requests equal a one-at-a-time loop."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from carelake.plans import accounts, daily
from carelake.schema import CARE_TYPES
from carelake.tables import load_tables, read_table


@pytest.mark.parametrize("where", ["sf_small", "odd_dir"])
def test_registrations_match_one_at_a_time(spark, request, where):
    path = request.getfixturevalue(where)
    t = load_tables(spark, path)
    reqs = read_table(spark, path, "sign_up_requests").where(F.col("role") == "caregiver")
    got = {r.request_seq: (r.outcome, r.user_id) for r in accounts.register_caregivers(t, reqs).collect()}
    taken = {r.email.lower() for r in t.users.collect()}
    next_id = max(r.user_id for r in t.users.collect())
    genders = {"male", "female", "other", "prefer not to say"}
    want = {}
    for r in sorted({r.request_seq: r for r in reqs.collect()}.values(), key=lambda r: r.request_seq):
        phone = r.phone_number
        if phone is None or len(phone) != 11 or not phone.isascii() or not phone.isdigit():
            want[r.request_seq] = ("invalid_phone", None)
            continue
        required = [r.email, r.given_name, r.surname, r.city, r.password, r.gender, r.caregiving_type,
                    r.hourly_rate]
        broken = (any(v is None for v in required) or r.email.lower() in taken
                  or "." not in r.email.partition("@")[2]
                  or (r.gender is not None and r.gender.lower() not in genders)
                  or (r.caregiving_type is not None and r.caregiving_type.lower() not in CARE_TYPES)
                  or (r.hourly_rate is not None and (r.hourly_rate < 0 or r.hourly_rate != round(r.hourly_rate, 2))))
        if broken:
            want[r.request_seq] = ("constraint_violation", None)
        else:
            taken.add(r.email.lower())
            next_id += 1
            want[r.request_seq] = ("ok", next_id)
    assert got == want
    assert any(outcome == "ok" for outcome, _ in want.values())


def test_the_daily_batch_registers_new_users(spark, sf_tiny, tmp_path):
    t = load_tables(spark, sf_tiny)
    # Made-up requests: a member and then a caregiver ask for one email, a caregiver gives no rate, one is fine.
    columns = ("request_seq long, role string, email string, password string, given_name string, surname string, "
               "city string, phone_number string, profile_description string, gender string, caregiving_type string, "
               "hourly_rate decimal(12,4), house_rules string, dependent_description string, submitted_at timestamp_ntz")
    person = ("secret", "Ann", "Lee", "Oslo", "12345678901", None)
    carer = ("Female", "babysitter")
    requests = spark.createDataFrame([
        (1, "member", "new.one@x.example", *person, None, None, None, "no pets", None, None),
        (2, "caregiver", "NEW.one@x.example", *person, *carer, Decimal(10), None, None, None),
        (3, "caregiver", "new.two@x.example", *person, *carer, None, None, None, None),
        (4, "caregiver", "new.three@x.example", *person, *carer, Decimal(12), None, None, None)], columns)
    top = t.users.agg(F.max("user_id")).first()[0]
    # The new member changes the house rules on the same day.
    updates = read_table(spark, sf_tiny, "profile_updates")
    change = updates.limit(1).select(*[F.lit({"request_seq": 1, "user_id": top + 1, "role": "member", "house_rules": "quiet"}.get(f.name))
                                       .cast(f.dataType).alias(f.name) for f in updates.schema.fields])
    result = daily.daily_change_batch(spark, t, {"sign_up_requests": requests, "profile_updates": change}, str(tmp_path / "run"))
    steps = {(r.step, r.outcome): r.requests for r in result.collect()}
    assert (steps["register_users", "ok"], steps["register_users", "constraint_violation"], steps["upsert_members", "ok"]) == (2, 2, 1)
    members = read_table(spark, str(tmp_path / "run/2_member_upserts"), "members").where(F.col("member_user_id") > top)
    carers = read_table(spark, str(tmp_path / "run/0_registrations"), "caregivers").where(F.col("caregiver_user_id") > top)
    assert [(r.member_user_id, r.house_rules) for r in members.collect()] == [(top + 1, "quiet")]
    assert [r.caregiver_user_id for r in carers.collect()] == [top + 2]
