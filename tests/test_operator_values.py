"""Jobs and orders checked value by value against plain Python on the same tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pytest

from carelake.operators.cascade import cascade_delete
from carelake.plans import accounts, appointments, applications, integrity, jobs_board, lookups, maintenance, reports
from carelake.schema import CARE_TYPES, ENTITY_TABLES, ENUMS, FREQUENCIES, MAX_LENGTHS, NOT_NULL, PRIMARY_KEYS
from carelake.session import new_run_dir
from carelake.tables import load_tables, read_table
from tests.test_appointments import _norm, _time_key, sequential_replay

AS_OF = dt.date(2024, 1, 1)


@pytest.fixture(scope="module", params=["sf_tiny", "odd_dir"])
def path(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def t(spark, path):
    return load_tables(spark, path)


@pytest.fixture(scope="module")
def rows(t):
    return {name: df.collect() for name, df in t.items()}


def once(requests):
    """Requests in order, redelivered ones dropped."""
    return [r for _, r in sorted({r["request_seq"]: r for r in requests}.items())]


def cents(x):
    return x.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


# Orders ---------------------------------------------------------------------

NEWEST = lambda *c: lambda r: (*(-r[k].toordinal() if isinstance(r[k], dt.date) else r[k] for k in c),)


def test_listings_come_in_their_promised_order(t):
    late = lambda r: (-r["appointment_date"].toordinal(), [-int(x) for x in _time_key(r["appointment_time"]).split(":")], r["appointment_id"])
    soon = lambda r: (r["appointment_date"], _time_key(r["appointment_time"]), r["appointment_id"])
    by_name = lambda r: (r["given_name"].lower(), r["surname"].lower(), r["user_id"])
    promised = [
        (lookups.list_caregivers(t), lambda r: r["caregiver_user_id"]), (lookups.list_members(t), lambda r: r["member_user_id"]),
        (lookups.list_addresses(t), lambda r: r["address_id"]), (lookups.list_open_jobs(t), NEWEST("date_posted", "job_id")),
        (lookups.member_jobs(t), NEWEST("member_user_id", "date_posted", "job_id")),
        (lookups.caregiver_applications(t), NEWEST("caregiver_user_id", "date_applied", "application_id")),
        (lookups.caregiver_appointments(t), lambda r: (r["caregiver_user_id"], late(r))), (lookups.list_appointments(t), late),
        (lookups.member_appointments(t), lambda r: (r["member_user_id"], late(r))), (lookups.member_schedule(t), lambda r: (r["member_user_id"], soon(r))),
        (lookups.caregiver_roster(t), by_name), (lookups.member_roster(t), by_name), (reports.application_feed(t), NEWEST("date_applied", "application_id")),
        (reports.applicants_per_job(t), lambda r: (-r["applicant_count"], r["job_id"])),
        (lookups.search_caregivers(t), lambda r: (r["hourly_rate"], r["caregiver_user_id"])),
        (lookups.search_caregivers(t, sort_by="given_name"), lambda r: (r["given_name"].encode(), r["caregiver_user_id"])),
    ]
    for df, key in promised:
        found = [r.asDict() for r in df.collect()]
        keys = [key(r) for r in found]
        assert len(keys) > 1 and keys == sorted(keys), df.columns
    cities = [r["city"].lower() for r in lookups.distinct_cities(t).collect()]
    assert cities == sorted(set(cities))


# Lookups and audits ------------------------------------------------------------

def test_nested_profiles(t, rows):
    users = {u.user_id: u for u in rows["users"]}
    fields = ("user_id", "email", "given_name", "surname", "city", "phone_number", "profile_description")
    want = {(m.member_user_id, tuple(users[m.member_user_id][f] for f in fields), (m.house_rules, m.dependent_description))
            for m in rows["members"] if m.member_user_id in users and (m.house_rules, m.dependent_description) != (None, None)}
    assert {(r.user_id, tuple(r.user), tuple(r.member)) for r in lookups.member_profile_nested(t).collect()} == want


def test_column_violations(t, rows):
    want = set()
    for table in ENTITY_TABLES:
        for r in rows[table]:
            key = r[PRIMARY_KEYS[table]]
            want |= {(table, key, f"not_null:{c}") for c in NOT_NULL[table] if r[c] is None}
            want |= {(table, key, f"too_long:{c}") for c, limit in MAX_LENGTHS[table].items() if r[c] is not None and len(r[c]) > limit}
            want |= {(table, key, f"bad_enum:{c}") for c, domain in ENUMS[table].items()
                     if r[c] is not None and r[c].strip(" ").lower() not in {v.lower() for v in domain}}
    assert {tuple(r) for r in integrity.column_violations(t).collect()} == want


# Appointments --------------------------------------------------------------------

@pytest.mark.parametrize("action", ["confirm", "decline", "cancel", "complete"])
def test_status_changes(spark, t, rows, path, action):
    log = read_table(spark, path, "appointment_actions")
    outcomes, new = appointments.status_change(t, log, action)
    chosen = [r.asDict() for r in log.collect() if _norm(r.action) == action]
    want, final = sequential_replay([a.asDict() for a in rows["appointments"]], chosen)
    assert {r.request_seq: r.outcome for r in outcomes.collect()} == {k: outcome for k, (outcome, _) in want.items()}
    assert {"ok", "forbidden"} <= {outcome for outcome, _ in want.values()}
    assert {r.appointment_id: _norm(r.status) for r in new.collect()} == {k: _norm(a["status"]) for k, a in final.items()}


def test_deleted_appointments(spark, t, rows):
    ids = [a.appointment_id for a in rows["appointments"]][::3]
    left = appointments.delete_appointments(t, spark.createDataFrame([(k,) for k in ids + [-5]], "appointment_id long"))
    assert Counter(left.collect()) == Counter(a for a in rows["appointments"] if a.appointment_id not in set(ids))


def test_imported_and_priced_appointments(spark, t, rows, path):
    requests = read_table(spark, path, "booking_requests")
    rates, top = {}, max(a.appointment_id for a in rows["appointments"])
    for c in rows["caregivers"]:
        rates[c.caregiver_user_id] = min(c.hourly_rate, rates.get(c.caregiver_user_id, c.hourly_rate))
    price = lambda r: cents(rates[r.caregiver_user_id] * r.work_hours) if r.caregiver_user_id in rates and r.work_hours is not None else None
    imported, created = {}, {}
    for r in once(requests.collect()):
        fine = r.work_hours is not None and 0 < r.work_hours <= 24
        imported[r.request_seq] = ("ok", top + 1 + sum(o == "ok" for o, *_ in imported.values()), price(r)) if fine else ("invalid_hours", None, None)
        if r.caregiver_user_id in rates:
            created[r.request_seq] = (top + 1 + len(created), price(r), "pending")
    got = appointments.import_appointments(t, requests).collect()
    assert {r.request_seq: (r.outcome, r.appointment_id, r.total_cost) for r in got} == imported
    got = appointments.create_priced_appointments(t, requests).collect()
    assert {r.request_seq: (r.appointment_id, r.total_cost, r.status) for r in got} == created


# Applications and jobs --------------------------------------------------------------

def test_submitted_and_withdrawn_applications(spark, t, rows, path):
    log = read_table(spark, path, "application_requests")
    jobs, carers = {j.job_id for j in rows["jobs"]}, {c.caregiver_user_id for c in rows["caregivers"]}
    pairs = {(a.caregiver_user_id, a.job_id) for a in rows["applications"]}
    taken, left, next_id, want = set(pairs), set(pairs), max(a.application_id for a in rows["applications"]), {}
    for r in once(log.collect()):
        pair = (r.caregiver_user_id, r.job_id)
        if _norm(r.action) == "submit":
            outcome = "job_not_found" if r.job_id not in jobs else "caregiver_not_found" if pair[0] not in carers else "duplicate" if pair in taken else "ok"
            taken.add(pair) if outcome == "ok" else None
            next_id += outcome == "ok"
            want[r.request_seq] = (outcome, next_id if outcome == "ok" else None)
        elif _norm(r.action) == "withdraw":
            want[r.request_seq] = ("ok" if pair in left else "not_found", None)
            left.discard(pair)
    got = {r.request_seq: (r.outcome, r.application_id) for r in applications.submit_applications(t, log).collect()}
    outcomes, new = applications.withdraw_applications(t, log)
    assert got | {r.request_seq: (r.outcome, None) for r in outcomes.collect()} == want
    assert Counter(new.collect()) == Counter(a for a in rows["applications"] if (a.caregiver_user_id, a.job_id) in left)


def test_imported_jobs(t, rows):
    members, next_id, want = {m.member_user_id for m in rows["members"]}, max(j.job_id for j in rows["jobs"]), {}
    for j in sorted(rows["jobs"], key=lambda j: j.job_id):
        start, end, age = j.preferred_time_start, j.preferred_time_end, j.dependent_age
        fine = (j.member_user_id in members and j.required_caregiving_type.lower() in CARE_TYPES
                and (j.frequency is None or j.frequency.lower() in FREQUENCIES)
                and (age is None or 0 <= age <= 200) and (start is None or end is None or start < end))
        next_id += fine
        want[j.job_id] = ("ok", next_id, "open", AS_OF) if fine else ("constraint_violation", None, None, None)
    requests = t.jobs.withColumnRenamed("job_id", "request_seq").drop("date_posted", "status")
    got = jobs_board.import_jobs(t, requests, AS_OF).collect()
    assert {r.request_seq: (r.outcome, r.job_id, r.status, r.date_posted) for r in got} == want


# Accounts and maintenance --------------------------------------------------------------

def test_registered_members(spark, t, rows, path):
    requests = read_table(spark, path, "sign_up_requests").where("role = 'member'")
    taken, next_id, want = {u.email.lower() for u in rows["users"]}, max(u.user_id for u in rows["users"]), {}
    for r in once(requests.collect()):
        phone, filled = r.phone_number or "", None not in (r.email, r.password, r.given_name, r.surname, r.city)
        if len(phone) != 11 or not (phone.isascii() and phone.isdigit()):
            want[r.request_seq] = ("invalid_phone", None)
        elif not filled or "." not in r.email.partition("@")[2] or r.email.lower() in taken:
            want[r.request_seq] = ("constraint_violation", None)
        else:
            taken.add(r.email.lower())
            next_id += 1
            want[r.request_seq] = ("ok", next_id)
    decided = accounts.register_members(t, requests)
    assert {r.request_seq: (r.outcome, r.user_id) for r in decided.collect()} == want
    users, members = accounts.new_member_rows(decided)
    ids = {k for _, k in want.values() if k}
    assert {u.user_id for u in users.collect()} == {m.member_user_id for m in members.collect()} == ids


def test_users_deleted_by_street(t, rows):
    norm = lambda s: s.strip(" ").lower()
    members = {m.member_user_id for m in rows["members"]} & {u.user_id for u in rows["users"]}
    street = min(Counter(norm(a.street) for a in rows["addresses"]).items(), key=lambda x: (-x[1], x[0].encode()))[0]
    gone = {a.member_user_id for a in rows["addresses"] if norm(a.street) == street} & members
    jobs = {j.job_id for j in rows["jobs"] if j.member_user_id in gone}
    carers = {c.caregiver_user_id for c in rows["caregivers"]} & gone
    lost = {"users": lambda r: r.user_id in gone, "caregivers": lambda r: r.caregiver_user_id in gone, "members": lambda r: r.member_user_id in gone,
            "addresses": lambda r: r.member_user_id in gone, "jobs": lambda r: r.job_id in jobs,
            "applications": lambda r: r.job_id in jobs or r.caregiver_user_id in carers,
            "appointments": lambda r: r.caregiver_user_id in gone or r.member_user_id in gone}
    want = {name: sum(map(test, rows[name])) for name, test in lost.items()}
    for chosen in (None, f"  {street.upper()} "):
        new, counts = maintenance.delete_users_by_street(t, chosen)
        assert {r.table_name: r.rows_deleted for r in counts.collect()} == want
    assert want["users"] and {n: df.count() for n, df in new.items()} == {n: len(rows[n]) - want[n] for n in ENTITY_TABLES}


def test_maintenance_chain_counts_what_each_step_changes(spark, t, path):
    got = {r.step: (r.kind, r.row_count) for r in maintenance.maintenance_and_reports(spark, t, new_run_dir(spark, "chain")).collect()}
    after, changed = maintenance.set_phone_by_name(t)
    want = {"set_phone_by_name": ("change", changed.count())}
    after, rates = maintenance.apply_commission(after)
    want["apply_commission"] = ("change", sum(bool(r._step1) + bool(r._step2) for r in rates.collect()))
    after, _, counts = maintenance.delete_jobs_by_poster(after)
    want["delete_jobs_by_poster"] = ("change", sum(r.rows_deleted for r in counts.collect()))
    after, counts = maintenance.delete_users_by_street(after)
    want["delete_users_by_street"] = ("change", sum(r.rows_deleted for r in counts.collect()))
    want |= {name: ("report", report(after).count()) for name, report in reports.REPORTS}
    assert got == want


def test_only_changed_tables_are_replaced(spark, t):
    from carelake.sources.snapshots import changed_tables

    new, _ = cascade_delete(t, "jobs", t.jobs.select("job_id").limit(3))
    assert changed_tables(t, new) == ("jobs", "applications")
