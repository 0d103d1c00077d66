"""Primary addresses: upsert in place or insert, and delete."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators.batch import first_failure, last_row
from carelake.operators.ids import assign_ids, high_water_mark
from carelake.plans.accounts import rows_for
from carelake.session import new_run_dir
from carelake.sources.snapshots import materialize, write_table
from carelake.tables import Tables, load_tables

PARTS = ["house_number", "street", "town"]


def _length_between(c: str, lo: int, hi: int):
    n = F.length(F.trim(F.col(c)))
    return (n >= lo) & (n <= hi)


def upsert_primary_addresses(t: Tables, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Update each member's primary address in place, or insert one when the member has none.

    The primary is the member's lowest-id address flagged primary; it keeps its
    id and takes the fields of the member's last ok request. A member without
    one gets a new address id, numbered in the order of the member's first ok
    request. Guard: invalid_input (house number 1-10, street 1-200, town 1-100
    characters after trimming). Returns (outcomes with the address id written,
    new addresses).
    """
    reqs = requests.dropDuplicates(["request_seq"])
    valid = F.coalesce(_length_between("house_number", 1, 10) & _length_between("street", 1, 200)
                       & _length_between("town", 1, 100), F.lit(False))
    judged = reqs.withColumn("outcome", first_failure([("invalid_input", ~valid)]))
    ok = judged.where(F.col("outcome") == "ok")
    primary = (t.addresses.where(F.col("is_primary") == F.lit(True))
               .groupBy("member_user_id").agg(F.min("address_id").alias("_primary")))
    per_member = (ok.groupBy("member_user_id").agg(F.min("request_seq").alias("request_seq"))
                  .join(primary, "member_user_id", "left"))
    fresh = assign_ids(per_member.where(F.col("_primary").isNull()).select("member_user_id", "request_seq"),
                       "request_seq", "_new_id", high_water_mark(t.addresses, "address_id"))
    targets = (per_member.join(fresh.select("member_user_id", "_new_id"), "member_user_id", "left")
               .select("member_user_id", F.coalesce("_primary", "_new_id").alias("_target"),
                       F.col("_primary").isNull().alias("_insert")))
    latest = last_row(ok.select("member_user_id", "request_seq", *PARTS), "member_user_id")
    written = latest.join(targets, "member_user_id")
    updates = written.where(~F.col("_insert")).select(F.col("_target").alias("address_id"),
                                                      *[F.col(p).alias(f"_n_{p}") for p in PARTS])
    kept = t.addresses.join(updates, "address_id", "left").select(
        *[F.coalesce(F.col(f"_n_{c}"), F.col(c)).alias(c) if c in PARTS else F.col(c) for c in t.addresses.columns])
    inserts = rows_for("addresses", written.where("_insert").select(
        F.col("_target").alias("address_id"), "member_user_id", *PARTS, F.lit(True).alias("is_primary")))
    addresses = rows_for("addresses", kept).unionByName(inserts)
    outcomes = (judged.join(targets, "member_user_id", "left")
                .select("request_seq", "outcome",
                        F.when(F.col("outcome") == "ok", F.col("_target")).cast("bigint").alias("row_id")))
    return outcomes, addresses


def delete_primary_addresses(t: Tables, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Delete every primary address (NULL is not primary) of the given members.

    Returns (per member owning an address: deleted, remaining; new addresses).
    """
    chosen = t.addresses.join(ids.select("member_user_id").distinct(), "member_user_id", "left_semi")
    hit = F.coalesce(F.col("is_primary"), F.lit(False))
    counts = (chosen.groupBy("member_user_id")
              .agg(F.sum(hit.cast("long")).alias("deleted"), F.sum((~hit).cast("long")).alias("remaining")))
    chosen_ids = ids.select("member_user_id").distinct().withColumn("_chosen", F.lit(True))
    kept = (t.addresses.join(chosen_ids, "member_user_id", "left")
            .where(~(F.coalesce(F.col("_chosen"), F.lit(False)) & hit)).drop("_chosen"))
    return counts, kept


def commit_upsert_primary_addresses(spark: SparkSession, path: str, requests: DataFrame) -> DataFrame:
    outcomes, addresses = upsert_primary_addresses(load_tables(spark, path), requests)
    run = new_run_dir(spark, "upsert_primary_addresses")
    saved = materialize(outcomes, run, "outcomes")
    write_table(addresses, run, "addresses")
    return saved


def run_delete_primary_addresses(spark: SparkSession, path: str) -> DataFrame:
    """Delete the primary addresses of every member that owns an address."""
    t = load_tables(spark, path)
    counts, addresses = delete_primary_addresses(t, t.addresses.select("member_user_id"))
    run = new_run_dir(spark, "delete_primary_addresses")
    saved = materialize(counts, run, "counts")
    write_table(addresses, run, "addresses")
    return saved


DELETE_PRIMARY_ADDRESSES_SQL = """
SELECT member_user_id, sum(CASE WHEN coalesce(is_primary, false) THEN 1 ELSE 0 END) AS deleted,
       sum(CASE WHEN coalesce(is_primary, false) THEN 0 ELSE 1 END) AS remaining
FROM addresses GROUP BY 1
"""
