"""Substring search through pieces, paging that goes on after the last row, and lookups of a small batch's keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carelake.operators.batch import perhaps_in, present_keys
from carelake.operators.pieces import containing, write_pieces
from carelake.plans import applications, lookups, reports
from carelake.tables import load_tables, read_table
from tests.compare import spark_rows


@pytest.mark.parametrize("phrase", ["soft-spoken", "SPOKEN", "ab", "", "100%_\\", "ÄRGER", "日本語", "🙂🙂x", "not there", "\n\nx"])
def test_pieces_find_what_a_full_scan_finds(spark, tmp_path, phrase):
    texts = ["Soft-Spoken, please", "softspoken", "a 100%_\\ sure", "großer Ärger hier", "日本語で", "x🙂🙂X", "ab", "", None, "line\n\nx", "aab" * 500]
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(texts)] + [(0, "a second row of key 0, spoken")], "k long, t string")
    pieces = write_pieces(rows, "k", "t", str(tmp_path / "pieces"))
    assert spark_rows(containing(rows, "k", "t", phrase, pieces)) == spark_rows(containing(rows, "k", "t", phrase))


def test_searches_with_pieces_give_the_same_rows(spark, odd_dir, tmp_path):
    t = load_tables(spark, odd_dir)
    jobs = write_pieces(t.jobs, "job_id", "other_requirements", str(tmp_path / "jobs"))
    cities = write_pieces(t.users, "user_id", "city", str(tmp_path / "cities"))
    assert spark_rows(reports.jobs_mentioning(t, pieces=jobs)) == spark_rows(reports.jobs_mentioning(t))
    for search in (lookups.search_caregivers, lookups.search_jobs):
        found = search(t, city="Ford", city_pieces=cities)
        assert found.count() and found.collect() == search(t, city="Ford").collect()


def test_only_the_phrase_s_pieces_are_read(spark, sf_tiny, tmp_path):
    t = load_tables(spark, sf_tiny)
    found = reports.jobs_mentioning(t, pieces=write_pieces(t.jobs, "job_id", "other_requirements", str(tmp_path / "jobs")))
    assert "PushedFilters: [In(piece" in found._jdf.queryExecution().executedPlan().toString()


def test_pages_join_up_without_gaps(spark, sf_tiny):
    t = load_tables(spark, sf_tiny)
    whole = [(r.date_posted, r.job_id) for r in lookups.search_jobs(t, limit=10**6).collect()]
    assert whole == sorted(whole, key=lambda j: (-j[0].toordinal(), j[1]))
    pages = sorted(lookups.job_listing_pages(t, size=40).collect())
    seen, after = [], None
    for page in pages:
        rows = [(r.date_posted, r.job_id) for r in lookups.search_jobs(t, limit=40, after=after).collect()]
        assert (page.jobs, (page.first_date, page.first_job_id), (page.last_date, page.last_job_id)) == (len(rows), rows[0], rows[-1])
        assert rows == [(r.date_posted, r.job_id) for r in lookups.search_jobs(t, limit=40, offset=len(seen)).collect()]
        seen, after = seen + rows, rows[-1]
    assert seen == whole and [p.page for p in pages] == list(range(1, len(pages) + 1))
    assert lookups.search_jobs(t, after=after).count() == 0


def test_key_filter_keeps_every_match_and_little_else(spark):
    stored = spark.range(200_000).select(F.col("id").alias("a"), (F.col("id") % 7).cast("string").alias("b"))
    batch = stored.where("a % 1000 = 3").unionByName(spark.createDataFrame([(5, "no"), (None, "1"), (-1, None)], "a long, b string"))
    assert stored.where(perhaps_in(batch, ["a", "b"])).count() < 220
    assert present_keys(stored, batch, ["a", "b"]).count() == 200


def test_few_applications_do_not_shuffle_the_stored_ones(spark, sf_tiny):
    t, log = load_tables(spark, sf_tiny), read_table(spark, sf_tiny, "application_requests")
    found = present_keys(t.applications, log, applications.PAIR)
    plan = found._jdf.queryExecution().executedPlan().toString().splitlines()
    join = next(k for k, line in enumerate(plan) if "Join" in line)
    assert any("Filter" in line and "getbit" in line for line in plan[join:])  # the filter stands below the join


@pytest.mark.parametrize("listing", [lookups.list_appointments, lookups.caregiver_appointments, lookups.member_appointments, lookups.member_schedule])
def test_sorted_listings_work_out_the_time_once_per_row(spark, sf_tiny, listing):
    plan = listing(load_tables(spark, sf_tiny))._jdf.queryExecution().optimizedPlan().toString()
    sorts = [line for line in plan.splitlines() if "Sort [" in line]
    assert sorts and not any("split(" in line or "CASE" in line for line in sorts)
