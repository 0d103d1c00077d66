"""Approximate market statistics built on mergeable sketches.

Both aggregates are computed per partition and merged (quantile summaries and
HyperLogLog sketches), so their cost grows with the rows scanned, not with the
size of any group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.text import norm
from carelake.tables import Tables, load_tables

# Quantile summary accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# log2 of the HyperLogLog sketch's register count: 2^14 registers give a relative
# standard error of about 0.8%, so 95% of estimates fall within 2% of the truth;
# small groups stay in the sketch's exact list mode.
DISTINCT_LG_K = 14


def approx_rate_quantiles_by_type(t: Tables, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Quartiles of hourly rates per care type (trimmed, lower-cased); NULL rates are skipped."""
    q = F.percentile_approx("hourly_rate", [0.25, 0.5, 0.75], accuracy)
    return (t.caregivers.where(F.col("hourly_rate").isNotNull())
            .groupBy(norm("caregiving_type").alias("caregiving_type"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("caregiving_type", "n", *[F.col("_q")[i].cast("decimal(10,2)").alias(name)
                                                for i, name in enumerate(("p25", "p50", "p75"))]))


def approx_distinct_applicants_by_city(t: Tables, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Per poster city and month applied: exact applications and approximate distinct caregivers."""
    poster_city = t.users.select(F.col("user_id").alias("member_user_id"), norm("city").alias("city_key"))
    jobs = t.jobs.select("job_id", "member_user_id").join(poster_city, "member_user_id")
    return (t.applications.select("job_id", "caregiver_user_id", "date_applied")
            .join(jobs, "job_id")
            .groupBy("city_key", F.trunc("date_applied", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("applications"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("caregiver_user_id", lg_k)).alias("approx_caregivers")))


def run_approx_rate_quantiles_by_type(spark: SparkSession, path: str) -> DataFrame:
    return approx_rate_quantiles_by_type(load_tables(spark, path))


def run_approx_distinct_applicants_by_city(spark: SparkSession, path: str) -> DataFrame:
    return approx_distinct_applicants_by_city(load_tables(spark, path))
