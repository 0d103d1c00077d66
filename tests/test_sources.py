"""Round trips through Parquet snapshots, JSON records and JDBC."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from carelake.plans.publish import export_member_profiles, register_views
from carelake.schema import SCHEMAS
from carelake.sources.files import read_jdbc, write_jdbc
from carelake.sources.snapshots import create_tables, write_snapshot
from carelake.tables import load_tables


def test_empty_typed_tables_then_snapshot(spark, sf_tiny, tmp_path):
    empty = create_tables(spark, str(tmp_path / "empty"))
    for name, df in empty.items():
        assert df.count() == 0
        assert [f.name for f in df.schema.fields] == [f.name for f in SCHEMAS[name].fields]
    t = load_tables(spark, sf_tiny)
    copy = write_snapshot(t, str(tmp_path / "copy"))
    for name, df in t.items():
        assert copy.get(name).exceptAll(df).count() == 0 and df.exceptAll(copy.get(name)).count() == 0


def test_json_records_keep_nulls_and_values(spark, odd_dir, tmp_path):
    t = load_tables(spark, odd_dir)
    records = export_member_profiles(spark, t, str(tmp_path / "profiles.json"))
    source = {r.member_user_id: r for r in t.members.join(
        t.users.withColumnRenamed("user_id", "member_user_id"), "member_user_id").collect()}
    rows = records.collect()
    assert len(rows) == len(source)
    for r in rows:
        doc = json.loads(r.record)
        assert set(doc["user"]) == {"user_id", "email", "given_name", "surname", "city", "phone_number",
                                    "profile_description"}
        assert set(doc["member"]) == {"house_rules", "dependent_description"}
        want = source[r.member_user_id]
        assert doc["user"]["user_id"] == r.member_user_id
        assert doc["user"]["profile_description"] == want.profile_description
        assert doc["member"]["house_rules"] == want.house_rules
    written = spark.read.json(str(tmp_path / "profiles.json"))
    assert written.count() == len(rows)


def test_jdbc_round_trip_in_process_database(spark, sf_tiny):
    # An in-memory embedded database that lives inside this JVM only.
    url = "jdbc:derby:memory:carelake_test;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    users = load_tables(spark, sf_tiny).users.select("user_id", "email", "city")
    write_jdbc(users, url, "USERS_COPY", mode="overwrite", properties=props)
    back = read_jdbc(spark, url, "USERS_COPY", "user_id", 1, 200, 4, props)
    assert back.rdd.getNumPartitions() == 4
    back = back.select(F.col("USER_ID").alias("user_id"), F.col("EMAIL").alias("email"),
                       F.col("CITY").alias("city"))
    assert back.exceptAll(users).count() == 0 and users.exceptAll(back).count() == 0


def test_registered_views_answer_sql(spark, sf_tiny):
    names = register_views(spark, load_tables(spark, sf_tiny))
    assert "open_jobs_with_counts" in names
    n = spark.sql("SELECT count(*) AS n FROM open_jobs_with_counts WHERE application_count >= 0").first().n
    assert n == spark.table("open_jobs_with_counts").count()


def test_published_tables_equal_their_views_and_reports(spark, sf_tiny, tmp_path):
    from carelake.plans.publish import publish_views
    from carelake.plans.reports import REPORTS
    from carelake.plans.views import VIEWS

    t = load_tables(spark, sf_tiny)
    listing = {r.name: (r.kind, r.row_count) for r in publish_views(spark, t, str(tmp_path / "pub")).collect()}
    assert set(listing) == {n for n, _ in VIEWS} | {n for n, _ in REPORTS}
    for name, fn in list(VIEWS) + list(REPORTS):
        direct = fn(t)
        published = spark.table(name)
        assert listing[name][1] == direct.count()
        assert published.exceptAll(direct).count() == 0 and direct.exceptAll(published).count() == 0
