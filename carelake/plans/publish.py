"""Publishing: named views for SQL, written view and report tables, and JSON profile export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.plans.reports import REPORTS, application_feed
from carelake.plans.views import VIEWS
from carelake.session import new_run_dir
from carelake.sources.files import to_json_records, write_json
from carelake.tables import Tables, load_tables, table_path


def register_views(spark: SparkSession, t: Tables) -> list[str]:
    """Register the seven tables and four views as temporary views, so SQL can select from them."""
    names = []
    for name, df in t.items():
        df.createOrReplaceTempView(name)
        names.append(name)
    for name, view in VIEWS:
        view(t).createOrReplaceTempView(name)
        names.append(name)
    return names


def publish_views(spark: SparkSession, t: Tables, target: str) -> DataFrame:
    """Write the four views and ten reports under ``target`` and register each written table by name.

    Call it after each change batch with the new snapshot; each call writes a
    fresh folder, so readers of an earlier publication are never disturbed.
    Returns one row per published name: name, kind, row_count, location.
    """
    rows = []
    written = {}
    for kind, items in (("view", VIEWS), ("report", REPORTS)):
        for name, fn in items:
            location = table_path(target, name)
            found = fn(t, written["applications_with_applicants"]) if fn is application_feed else fn(t)
            found.write.mode("errorifexists").parquet(location)
            written[name] = published = spark.read.parquet(location)
            published.createOrReplaceTempView(name)
            rows.append((name, kind, location))
    listing = spark.createDataFrame(rows, "name string, kind string, location string")
    counts = [spark.read.parquet(loc).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("name"),
                                                                                       "row_count")
              for n, _, loc in rows]
    total = counts[0]
    for c in counts[1:]:
        total = total.unionByName(c)
    return listing.join(total, "name").select("name", "kind", "row_count", "location")


def export_member_profiles(spark: SparkSession, t: Tables, target: str) -> DataFrame:
    """Write every member profile as a JSON record nested as ``user`` and ``member``.

    Unlike the nested profile lookup, a member whose two member fields are
    NULL is still exported. NULL values are written as JSON null.
    """
    members = t.members.select(F.col("member_user_id").alias("user_id"), "house_rules", "dependent_description")
    nested = (members.join(t.users, "user_id")
              .select(F.col("user_id").alias("member_user_id"),
                      F.struct("user_id", "email", "given_name", "surname", "city", "phone_number",
                               "profile_description").alias("user"),
                      F.struct("house_rules", "dependent_description").alias("member")))
    write_json(nested.select("user", "member"), target)
    return to_json_records(nested, "member_user_id", ["user", "member"])


def run_publish_views(spark: SparkSession, path: str) -> DataFrame:
    return publish_views(spark, load_tables(spark, path), new_run_dir(spark, "publish_views"))


def run_export_json(spark: SparkSession, path: str) -> DataFrame:
    run = new_run_dir(spark, "export_json")
    return export_member_profiles(spark, load_tables(spark, path), f"{run}/member_profiles.json")


