"""Tables cut by key: changes write only what they touch, and every version stays whole."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from carelake.plans import appointments
from carelake.sources import keyed
from carelake.tables import load_tables, read_table


def rows(df):
    return sorted(map(str, df.collect()))


def size(table):
    return sum(f.stat().st_size for f in Path(table, "parts").rglob("*.parquet"))


@pytest.fixture
def table(spark, tmp_path):
    path = str(tmp_path / "numbers")
    keyed.create_keyed(spark.range(5000).select("id", F.col("id").cast("string").alias("name")), path, "id", parts=64)
    return path


def test_versions_stay_as_they_were(spark, table):
    first = keyed.read_keyed(spark, table)
    keyed.upsert_keyed(table, spark.createDataFrame([(3, "three"), (9000, "new")], "id long, name string"))
    keyed.delete_keyed(table, spark.createDataFrame([(4,), (77777,)], "id long"))
    assert keyed.versions(spark, table) == [1, 2, 3]
    want = {k: str(k) for k in range(5000)}
    assert {r.id: r.name for r in first.collect()} == {r.id: r.name for r in keyed.read_keyed(spark, table, 1).collect()} == want
    assert {r.id: r.name for r in keyed.read_keyed(spark, table, 2).collect()} == want | {3: "three", 9000: "new"}
    del want[4]
    assert {r.id: r.name for r in keyed.read_keyed(spark, table).collect()} == want | {3: "three", 9000: "new"}


def test_ten_updates_write_a_small_part(spark, table):
    before, keys = size(table), spark.range(10)
    keyed.change_keyed(spark, table, keys, lambda stored: stored.withColumn("name", F.upper(F.concat("name", F.lit("x")))))
    assert size(table) - before < before / 4
    assert rows(keyed.read_keyed(spark, table, keys=keys)) == rows(spark.createDataFrame([(k, f"{k}X") for k in range(10)], "id long, name string"))
    assert keyed.read_keyed(spark, table).count() == 5000


def test_unfinished_versions_are_not_read(spark, table):
    Path(table, "versions", "version=2").mkdir()
    assert keyed.versions(spark, table) == [1]


def test_a_table_can_lose_all_rows(spark, table):
    keyed.delete_keyed(table, spark.range(5000))
    empty = keyed.read_keyed(spark, table)
    assert (empty.count(), empty.columns) == (0, ["id", "name"])


def test_actions_on_a_keyed_table_equal_the_whole_table_job(spark, sf_tiny, tmp_path):
    stored, log = load_tables(spark, sf_tiny), read_table(spark, sf_tiny, "appointment_actions")
    path = str(tmp_path / "appointments")
    keyed.create_keyed(stored.appointments, path, "appointment_id", parts=8)
    outcomes = appointments.update_stored_appointments(spark, path, log)
    want, new = appointments.replay_status_log(stored, log)
    assert rows(outcomes) == rows(want.select("request_seq", "appointment_id", "outcome"))
    assert rows(keyed.read_keyed(spark, path)) == rows(new.drop("last_request_seq"))
