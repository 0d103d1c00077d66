"""Presence checks on folders where tables are missing or damaged."""

from __future__ import annotations

import pytest

from carelake.plans import integrity
from carelake.schema import ENTITY_TABLES, SCHEMAS


@pytest.fixture
def broken_folder(spark, tmp_path):
    """Made-up tables: users is missing, members has a cut-off file, jobs has text for a file, the rest have 12 rows."""
    for name in ENTITY_TABLES[1:]:
        rows = [tuple([k] + [None] * (len(SCHEMAS[name].fields) - 1)) for k in range(12)]
        schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS[name].fields)
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(tmp_path / f"{name}.parquet"))
    member_file = next((tmp_path / "members.parquet").glob("part-*"))
    whole = member_file.read_bytes()
    member_file.write_bytes(whole[:4] + b"\0" * (len(whole) // 2) + whole[4 + len(whole) // 2:])
    next((tmp_path / "jobs.parquet").glob("part-*")).write_text("not a table")
    return str(tmp_path)


def test_missing_and_damaged_tables_are_absent(spark, broken_folder):
    gone = {"users", "members", "jobs"}
    found = {r["table_name"]: r["present"] for r in integrity.table_presence(spark, broken_folder).collect()}
    assert found == {name: name not in gone for name in ENTITY_TABLES}
    checked = {r["table_name"]: (r["present"], r["row_count"], r["passed"]) for r in integrity.setup_check(spark, broken_folder, 12).collect()}
    assert checked == {name: (False, None, False) if name in gone else (True, 12, True) for name in ENTITY_TABLES}
    assert not any(r["passed"] for r in integrity.setup_check(spark, broken_folder, 13).collect())
