"""Mixing sources to target weights with hash thresholds.

A source's rate is its target over its size: every document is taken as often
as the whole part of the rate says, and those whose hash lies under the
source's threshold once more. Thresholds come from histograms: sizes are
summed by source and hash bucket, the bucket in which the budget ends is cut
into finer buckets, and so on. Nothing is sorted but a histogram, the same
documents are chosen in every run, and a larger budget takes the documents of
a smaller one and more.

Null is a source of its own, null texts have size 0, and rows that are equal in
id and text are taken or left together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.llm.texts import word_count_column
from carelake.session import new_run_dir
from carelake.tables import read_table

WEIGHTS = (3, 1, 2)
SHARE, MOST_REPEATS = 1.5, 2
LEVELS, LEVEL_BITS = 3, 10
BROADCAST_SOURCES = 50_000


def hash_position() -> Column:
    """Where a document stands among the 2**30 places of its source."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - LEVELS * LEVEL_BITS)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: int = MOST_REPEATS) -> DataFrame:
    """Add each source's target to (source, source_size).

    ``share`` of all sizes is split by weight; weights repeat along the sources in order, null last. A
    source gets at most ``most`` times its size, and what is over goes to the others by weight. Sources
    are capped from the smallest size for its weight on, as long as the level that the rest would reach
    is above their cap.
    """
    every = Window.partitionBy()
    before = Window.orderBy("ratio", "place").rowsBetween(Window.unboundedPreceding, -1)
    weight = F.array(*[F.lit(float(w)) for w in weights])[(F.col("place") - 1) % len(weights)]
    ranked = (sizes.withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
              .withColumn("weight", weight).withColumn("cap", F.col("source_size").cast("double") * most)
              .withColumn("ratio", F.col("cap") / F.col("weight")))
    level = ((share * F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    leveled = ranked.withColumn("level", level).withColumn("capped", F.col("ratio") <= F.col("level"))
    final = F.max(F.when(~F.col("capped"), F.col("level"))).over(every)
    return leveled.select("source", "source_size", F.when(F.col("capped"), F.col("cap")).otherwise(final * F.col("weight")).alias("target"))


def mixing_plan(sized: DataFrame, **shares) -> DataFrame:
    """(source, source_size, target, copies, threshold) from rows of (source, size, position)."""
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    plan = (source_targets(sizes, **shares).withColumn("copies", copies)
            .withColumn("budget", F.col("target") - F.col("copies") * F.col("source_size")).withColumn("threshold", F.lit(0).cast("long")))
    for level in range(LEVELS):
        width = 1 << LEVEL_BITS * (LEVELS - 1 - level)
        p = plan.select(F.col("source").alias("s"), "threshold", "budget")
        inside = F.col("source").eqNullSafe(F.col("s")) & F.col("position").between(F.col("threshold"), F.col("threshold") + (width << LEVEL_BITS) - 1)
        histogram = (sized.join(small(p), inside).groupBy("s", "threshold", "budget", F.floor(F.col("position") / width).alias("bucket"))
                     .agg(F.sum("size").alias("size")))
        so_far = F.sum("size").over(Window.partitionBy("s").orderBy("bucket"))
        # buckets that fit the budget whole; the next one is cut further, and at the last level taken if that comes nearer
        fits = so_far - (F.col("size") / 2 if level == LEVELS - 1 else 0) <= F.col("budget")
        spent = (histogram.withColumn("fits", fits).groupBy("s", "threshold", "budget")
                 .agg(F.coalesce(F.sum(F.when(F.col("fits"), F.col("size"))), F.lit(0)).alias("spent"),
                      F.min(F.when(~F.col("fits"), F.col("bucket"))).alias("next"))
                 .select("s", (F.col("budget") - F.col("spent")).alias("left"),
                         F.coalesce(F.col("next") * width, F.col("threshold") + (width << LEVEL_BITS)).cast("long").alias("reached")))
        plan = (plan.join(spent, F.col("source").eqNullSafe(F.col("s")), "left")
                .withColumn("threshold", F.coalesce("reached", "threshold")).withColumn("budget", F.coalesce("left", "budget"))
                .drop("s", "left", "reached"))
        plan = _written(plan, "mixing-plan")
    return plan.drop("budget")


def _written(df: DataFrame, job: str) -> DataFrame:
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def small(plan: DataFrame) -> DataFrame:
    """A table with one row per source or language: broadcast after counting its rows, joined by key if there are many."""
    return F.broadcast(plan) if plan.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES else plan


def _sized(docs: DataFrame) -> DataFrame:
    return _written(docs.select("doc_id", "source", word_count_column().alias("size"), hash_position().alias("position")), "mixing-sizes")


def _times() -> Column:
    return F.col("copies") + (F.col("position") < F.col("threshold")).cast("int")


def mix_sizes(docs: DataFrame, **shares) -> DataFrame:
    """doc_id, size, source_size, target and taken (size times the copies that the mix takes) of every document."""
    sized = _sized(docs)
    plan = mixing_plan(sized, **shares).withColumnRenamed("source", "s")
    return (sized.join(small(plan), F.col("source").eqNullSafe(F.col("s")))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * _times()).alias("taken")))


def mix_documents(docs: DataFrame, **shares) -> DataFrame:
    """The rows of the mix, repeated as often as it takes them, with their columns as they were."""
    plan = mixing_plan(_sized(docs), **shares).select(F.col("source").alias("s"), "copies", "threshold")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    placed = docs.select(row, "source", hash_position().alias("position"))
    return (placed.join(small(plan), F.col("source").eqNullSafe(F.col("s")))
            .select("row", F.explode(F.array_repeat(F.lit(1), _times())).alias("copy")).select("row.*"))


def run_source_mix(spark: SparkSession, path: str) -> DataFrame:
    """Mix the documents under ``path``."""
    return mix_sizes(read_table(spark, path, "documents").select("doc_id", "text", "source"))
