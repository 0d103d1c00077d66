"""Validated loading: clean output passes every audit, counts add up, and a rerun loads nothing twice."""

from __future__ import annotations

import pytest

from carelake.plans import integrity
from carelake.plans.integrity import clean_tables, integrity_audit, load_tables_validated, loaded_tables
from carelake.schema import ENTITY_TABLES, SCHEMAS
from carelake.sources.snapshots import complete_attempts
from carelake.tables import Tables, load_tables


def test_loaded_tables_pass_every_audit_and_rerun_reuses_them(spark, odd_dir, tmp_path):
    target = str(tmp_path / "loaded")
    first = {r.table_name: (r.rows_read, r.rows_loaded, r.rows_rejected)
             for r in load_tables_validated(spark, odd_dir, target).collect()}
    for read, loaded, rejected in first.values():
        assert read == loaded + rejected
    assert any(rejected > 0 for _, _, rejected in first.values())
    clean = loaded_tables(spark, target)
    assert integrity_audit(clean).count() == 0
    attempts = {n: complete_attempts(spark, f"{target}/{n}") for n in first}
    second = {r.table_name: (r.rows_read, r.rows_loaded, r.rows_rejected)
              for r in load_tables_validated(spark, odd_dir, target).collect()}
    assert second == first
    assert {n: complete_attempts(spark, f"{target}/{n}") for n in first} == attempts
    quarantine = spark.read.parquet(complete_attempts(spark, f"{target}/quarantine")[0])
    assert set(quarantine.columns) == {"table_name", "row_key", "rule"}


def test_every_row_of_a_repeated_key_but_one_is_quarantined(spark):
    # Made-up users: id 1 three times (two rows alike), and id 3 with the email of id 2 in other case.
    def user(k, email, city="Oslo"):
        return (k, email, "Ann", "Lee", city, "12345678901", None, "t", None, None)

    rows = [user(1, "a@x.io"), user(1, "a@x.io"), user(1, "a@x.io", "Rome"), user(2, "b@x.io"), user(3, "B@x.io")]
    tables = {n: spark.createDataFrame([], SCHEMAS[n]) for n in ENTITY_TABLES}
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS["users"].fields)
    clean, rejected = clean_tables(Tables(**tables | {"users": spark.createDataFrame(rows, columns)}))
    assert sorted(r.user_id for r in clean.users.collect()) == [1, 2]
    assert sorted(map(tuple, rejected.collect())) == [("users", 1, "duplicate"), ("users", 1, "duplicate"),
                                                      ("users", 3, "duplicate")]


@pytest.mark.parametrize("where", ["odd_dir", "sf_tiny"])
def test_audit_in_one_scan_finds_what_the_single_audits_find(spark, request, where):
    t = load_tables(spark, request.getfixturevalue(where))
    single = [integrity.check_violations(t), integrity.column_violations(t), integrity.uniqueness_violations(t), integrity.orphan_rows(t)]
    found = [tuple(r) for r in integrity_audit(t).collect()]
    assert sorted(found) == sorted({tuple(r) for df in single for r in df.collect()})
    assert len({rule.split(":")[0] for _, _, rule in found}) > 4


def test_stopped_load_goes_on_where_it_was(spark, sf_tiny, tmp_path):
    spark.conf.set("carelake.resume.dir", str(tmp_path))
    try:
        first = sorted(integrity.run_load_tables(spark, sf_tiny).collect())
        written = sorted(p for p in tmp_path.rglob("attempt=*"))
        # as after a stop before the last table and the quarantine were finished
        for name in ("appointments", "quarantine"):
            (tmp_path / "load_tables" / name).rename(tmp_path / f"unfinished-{name}")
        assert sorted(integrity.run_load_tables(spark, sf_tiny).collect()) == first
    finally:
        spark.conf.unset("carelake.resume.dir")
    again = sorted(p for p in (tmp_path / "load_tables").rglob("attempt=*"))
    assert len(again) == len(written) and len(set(written) & set(again)) == len(written) - 2
