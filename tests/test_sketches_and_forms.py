"""Sketch accuracy against exact answers; overwrite forms and audit stamps on made-up rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from carelake.plans import appointments as ap
from carelake.plans.accounts import overwrite_caregivers, overwrite_members
from carelake.plans.sketches import approx_distinct_applicants_by_city, approx_rate_quantiles_by_type
from carelake.tables import Tables, load_tables


@pytest.mark.parametrize("where", ["sf_small", "odd_dir"])
def test_rate_quantiles_within_rank_tolerance(spark, request, where):
    t = load_tables(spark, request.getfixturevalue(where))
    rates = {}
    for r in t.caregivers.where("hourly_rate IS NOT NULL").collect():
        rates.setdefault(r.caregiving_type.strip().lower(), []).append(r.hourly_rate)
    for row in approx_rate_quantiles_by_type(t).collect():
        values = sorted(rates[row.caregiving_type])
        n = len(values)
        assert row.n == n
        for q, got in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(r - exact) for r in ranks) <= max(1, 0.01 * n)


@pytest.mark.parametrize("where", ["sf_small", "odd_dir"])
def test_distinct_applicants_within_five_percent(spark, request, where):
    t = load_tables(spark, request.getfixturevalue(where))
    exact = (t.applications.join(t.jobs.select("job_id", "member_user_id"), "job_id")
             .join(t.users.select(F.col("user_id").alias("member_user_id"),
                                  F.lower(F.trim("city")).alias("city_key")), "member_user_id")
             .groupBy("city_key", F.trunc("date_applied", "month").alias("month"))
             .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("caregiver_user_id").alias("d")))
    want = {(r.city_key, r.month): (r.n, r.d) for r in exact.collect()}
    got = {(r.city_key, r.month): (r.applications, r.approx_caregivers)
           for r in approx_distinct_applicants_by_city(t).collect()}
    assert got.keys() == want.keys()
    for k, (n, approx) in got.items():
        assert n == want[k][0]
        assert abs(approx - want[k][1]) <= 0.05 * want[k][1] + 1e-9


def _people(spark):
    # Made-up users, caregivers and members for the overwrite tests.
    users = spark.createDataFrame(
        [(1, "a@x.io", "Ann", "Lee", "Oslo", "12345678901", "old", "pw1", None, None),
         (2, "b@x.io", "Bo", "Kim", "Rome", "12345678902", "hi", "pw2", None, None),
         (3, "c@x.io", "Cy", "Ode", "Riga", "12345678903", None, "pw3", None, None)],
        "user_id long, email string, given_name string, surname string, city string, phone_number string, "
        "profile_description string, password string, created_at timestamp_ntz, updated_at timestamp_ntz")
    carers = spark.createDataFrame([(1, None, "Female", "babysitter", Decimal("10.00"), True, None, 0)],
                                   "caregiver_user_id long, photo string, gender string, caregiving_type string, "
                                   "hourly_rate decimal(10,2), is_active boolean, rating decimal(3,2), "
                                   "total_reviews int")
    members = spark.createDataFrame([(2, "no pets", "twins")],
                                    "member_user_id long, house_rules string, dependent_description string")
    empty = spark.createDataFrame([], "x long")
    return Tables(users=users, caregivers=carers, members=members, addresses=empty, jobs=empty,
                  applications=empty, appointments=empty)


FORM = ("request_seq long, user_id long, given_name string, surname string, city string, phone_number string, "
        "profile_description string, gender string, caregiving_type string, hourly_rate decimal(12,4), "
        "house_rules string, dependent_description string")


def test_overwrite_caregivers_last_valid_form_wins(spark):
    t = _people(spark)
    forms = spark.createDataFrame([
        (1, 1, "Anna", "Lee", "Bergen", "12345678901", None, "female", "Babysitter", Decimal("11.0000"), None, None),
        (2, 1, "Bad", "Form", "X", "123", None, "Female", "babysitter", Decimal("11.0000"), None, None),
        (3, 3, "Cyd", "Ode", "Tartu", "12345678903", "new", "Other", "babysitter", Decimal("9.5000"), None, None),
        (4, 9, "No", "One", "Nowhere", "12345678909", None, "Male", "babysitter", Decimal("1.0000"), None, None),
    ], FORM)
    new, result = overwrite_caregivers(t, forms)
    rows = {r.user_id: r for r in result.collect()}
    assert set(rows) == {1, 3}
    assert (rows[1].given_name, rows[1].city, rows[1].profile_description, rows[1].is_caregiver) == \
        ("Anna", "Bergen", None, True)
    assert (rows[3].city, rows[3].is_caregiver) == ("Tartu", False)
    carer = new.caregivers.collect()[0]
    assert (carer.gender, carer.caregiving_type, carer.hourly_rate) == ("Female", "babysitter", Decimal("11.00"))
    assert {r.user_id: r.password for r in new.users.collect()} == {1: "pw1", 2: "pw2", 3: "pw3"}


def test_overwrite_members_clears_member_fields(spark):
    t = _people(spark)
    forms = spark.createDataFrame([
        (1, 2, "Bo", "Kim", "Pisa", "12345678902", None, None, None, None, None, "baby"),
        (2, 3, "Cy", "Ode", "Riga", "12345678903", None, None, None, None, "quiet", None),
    ], FORM)
    new, result = overwrite_members(t, forms)
    rows = {r.user_id: (r.city, r.house_rules, r.dependent_description, r.is_member) for r in result.collect()}
    assert rows == {2: ("Pisa", None, "baby", True), 3: ("Riga", None, None, False)}
    assert new.members.count() == 1


def test_stamps_change_only_for_changed_rows(spark):
    # Made-up appointments: one unchanged, one changed, one new.
    cols = ("appointment_id long, status string, work_hours decimal(4,2), created_at timestamp_ntz, "
            "updated_at timestamp_ntz")
    t0 = dt.datetime(2023, 5, 1)
    old = spark.createDataFrame([(1, "pending", Decimal("2.00"), t0, t0), (2, "pending", None, t0, t0)], cols)
    new = spark.createDataFrame([(1, "pending", Decimal("2.00"), t0, t0), (2, "confirmed", None, t0, t0),
                                 (3, "pending", Decimal("1.00"), None, None)], cols)
    as_of = dt.datetime(2024, 1, 1)
    got = {r.appointment_id: (r.created_at, r.updated_at)
           for r in ap.stamp_audit_columns(old, new, "appointment_id", as_of).collect()}
    assert got == {1: (t0, t0), 2: (t0, as_of), 3: (as_of, as_of)}
