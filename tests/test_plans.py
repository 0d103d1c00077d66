"""Physical plan checks: joins are equi-joins, scans are pruned and filtered, Python stays out."""

from __future__ import annotations

import pytest

from carelake.operators import cascade
from carelake.plans import integrity, lookups, reports, sketches, views
from carelake.sources.snapshots import write_table
from carelake.tables import load_tables

READ_QUERIES = [(m, n) for m, names in (
    (reports, [n for n, _ in reports.REPORTS]),
    (views, [n for n, _ in views.VIEWS]),
    (lookups, ["search_caregivers", "list_caregivers", "caregiver_details", "caregiver_applications",
               "caregiver_appointments", "caregiver_roster", "search_jobs", "job_details", "member_jobs",
               "job_applicants", "job_applicant_review", "application_details", "list_open_jobs",
               "appointment_details", "member_appointments", "member_schedule", "list_appointments",
               "appointment_records", "list_members", "member_details", "member_profile_nested",
               "primary_addresses", "list_addresses", "member_roster", "distinct_cities"]),
    (integrity, ["check_violations", "column_violations", "uniqueness_violations", "orphan_rows"]),
    (sketches, ["approx_rate_quantiles_by_type", "approx_distinct_applicants_by_city"]),
) for n in names]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "FlatMapCoGroupsInPandas",
                "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", READ_QUERIES, ids=[n for _, n in READ_QUERIES])
def test_read_queries_use_equi_joins_and_no_python(spark, sf_tiny, module, name):
    plan = _plan(getattr(module, f"run_{name}")(spark, sf_tiny))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    for node in PYTHON_NODES:
        assert node not in plan


def test_report_scans_read_only_needed_columns(spark, sf_tiny):
    plan = _plan(reports.caregiver_total_cost(load_tables(spark, sf_tiny)))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "appointments" in line]
    assert scans
    for scan in scans:
        assert "notes" not in scan and "created_at" not in scan and "appointment_time" not in scan
        assert "member_user_id" not in scan


def test_search_filters_reach_the_scan(spark, sf_tiny):
    df = lookups.search_jobs(load_tables(spark, sf_tiny), caregiving_type="babysitter", date_from="2024-01-01")
    plan = _plan(df)
    job_scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "jobs.parquet" in line]
    assert job_scan and all("GreaterThanOrEqual(date_posted" in line for line in job_scan)
    assert "TakeOrderedAndProject" in plan


def test_per_caregiver_preaggregation_before_name_join(spark, sf_tiny):
    df = reports.caregiver_total_hours(load_tables(spark, sf_tiny))
    text = _plan(df)
    assert text.count("HashAggregate") >= 4, "partial and final aggregates per id, then per name"


def test_order_dependent_jobs_use_equi_joins_and_only_the_grouped_fold(spark, sf_tiny):
    import datetime as dt

    from carelake.plans import action_log, appointments, reschedule
    from carelake.tables import read_table

    t = load_tables(spark, sf_tiny)
    log = read_table(spark, sf_tiny, "appointment_actions")
    plans = {
        "book": _plan(appointments.book_appointments(t, read_table(spark, sf_tiny, "booking_requests"))),
        "replay": _plan(appointments.replay_status_log(t, log)[0]),
        "reschedule": _plan(reschedule.reschedule_appointments(t, log, dt.date(2024, 1, 1))[0]),
        "action_log": _plan(action_log.apply_action_log(t, log, dt.date(2024, 1, 1))[0]),
    }
    for name, plan in plans.items():
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name
        for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas"):
            assert node not in plan, (name, node)
    assert "FlatMapCoGroupsInPandas" not in plans["book"] + plans["replay"]


def _shuffles_above_scan(plan: str, column: str) -> int:
    """How often the rows of the scan that reads ``column`` are shuffled."""
    lines = plan.splitlines()
    at = next(k for k, line in enumerate(lines) if "FileScan" in line and column in line)
    depth, shuffles = lines[at].index("- "), 0
    for line in reversed(lines[:at]):
        if "- " in line and line.index("- ") < depth:
            depth = line.index("- ")
            shuffles += "Exchange hashpartitioning" in line
    return shuffles


@pytest.fixture
def broadcast_limit(spark):
    """Sets the size up to which a table is broadcast, so that small test tables are joined as large ones are."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    yield lambda size: spark.conf.set(name, size)
    spark.conf.set(name, before)


def test_applications_are_shuffled_once_for_each_side(spark, sf_tiny, broadcast_limit):
    broadcast_limit("-1")
    assert _shuffles_above_scan(_plan(views.applications_with_applicants(load_tables(spark, sf_tiny))), "cover_letter") == 2


def test_loading_shuffles_no_whole_rows(spark, sf_small, tmp_path, broadcast_limit):
    broadcast_limit("20000")  # more than the lists of faulty keys, less than the tables
    plans = {}

    def persist(name, df):
        plans[name] = _plan(df)
        return write_table(df, str(tmp_path / "clean"), name)

    integrity.clean_tables(load_tables(spark, sf_small), persist, lambda name, df: write_table(df, str(tmp_path / "judged"), name))
    assert [_shuffles_above_scan(plans[name], column) for name, column in
            (("users", "profile_description"), ("applications", "cover_letter"), ("appointments", "notes"))] == [0, 0, 0]


def test_uniqueness_compares_only_rows_whose_hash_is_repeated(spark, sf_small):
    assert "BroadcastHashJoin [hash" in _plan(integrity.uniqueness_violations(load_tables(spark, sf_small)))


def test_feed_from_a_written_view_joins_nothing(spark, sf_tiny, tmp_path):
    t = load_tables(spark, sf_tiny)
    feed = reports.application_feed(t, write_table(views.applications_with_applicants(t), str(tmp_path), "view"))
    assert "Join" not in _plan(feed) and feed.collect() == reports.application_feed(t).collect()


def test_deleting_a_few_users_shuffles_no_whole_tables(spark, sf_small, broadcast_limit):
    broadcast_limit("20000")
    t = load_tables(spark, sf_small)
    new, _ = cascade.delete_users_everywhere(t, t.users.where("user_id < 5").select("user_id"))
    assert _shuffles_above_scan(_plan(new.appointments), "notes") == 0


def test_audit_broadcasts_the_faulty_keys(spark, sf_small, broadcast_limit):
    broadcast_limit("100000")
    assert "BroadcastHashJoin" in _plan(integrity.integrity_audit(load_tables(spark, sf_small)))
