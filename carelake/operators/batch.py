"""Shared pieces of set-at-a-time change jobs.

A batch of requests must give the same result as applying its requests one
at a time in ``request_seq`` order. Guards that do not depend on earlier
requests are plain joins and a ``when`` chain; guards that do (a slot or a
key taken earlier in the batch) are decided by a grouped ``min`` over the
requests that passed every other guard.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.session import shared_root

OK = "ok"


def first_failure(checks: list[tuple[str, Column]]) -> Column:
    """The name of the first failing guard, or 'ok'. Each Column is True when the guard fails."""
    expr = F.lit(OK)
    for name, failed in reversed(checks):
        expr = F.when(F.coalesce(failed, F.lit(False)), F.lit(name)).otherwise(expr)
    return expr


def distinct_requests(df: DataFrame) -> DataFrame:
    """One row per ``request_seq`` (rows repeating a sequence number are copies)."""
    return df.dropDuplicates(["request_seq"])


FILTER_WORDS = 1 << 14  # 128 kB; 100,000 keys fill a sixth of it


def _filter_places(keys: list[str]) -> list[Column]:
    h = F.xxhash64(*keys)
    return [F.pmod(part, F.lit(64 * FILTER_WORDS)) for part in (h, F.shiftrightunsigned(h, 32))]


def perhaps_in(batch: DataFrame, keys: list[str]) -> Column:
    """False only where a row's ``keys`` are certainly not in ``batch``: a Bloom filter of its keys.

    The filter is a scalar subquery, so it is applied while a stored table is
    scanned. Its size is fixed; a batch of many keys lets more rows through.
    """
    marks = (batch.select(F.explode(F.array(*_filter_places(keys))).alias("p"))
             .select(F.expr("p div 64").alias("word"), F.expr("shiftleft(1L, cast(p % 64 as int))").alias("bits")))
    empty = batch.sparkSession.range(FILTER_WORDS).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("bits"))
    words = marks.unionByName(empty).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    filled = words.agg(F.transform(F.array_sort(F.collect_list(F.struct("word", "bits"))), lambda w: w["bits"])).scalar()
    return reduce(lambda a, b: a & b, [F.getbit(F.get(filled, F.floor(p / 64).cast("int")), (p % 64).cast("int")) == 1
                                       for p in _filter_places(keys)])


def present_keys(stored: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """The distinct ``keys`` of ``batch`` that ``stored`` has.

    Rows of the stored table that can't match are dropped as they are read, so
    a small batch never shuffles or deduplicates the table.
    """
    wanted = batch.select(*keys).distinct()
    return stored.select(*keys).where(perhaps_in(batch, keys)).join(wanted, keys, "left_semi").distinct()


def exists_in(df: DataFrame, other: DataFrame, left: str, right: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: whether ``df[left]`` occurs in ``other[right]``.

    ``other`` is usually a whole table and ``df`` a request batch, so the
    table's keys are first cut down to the batch's keys (a semi-join, which
    adaptive execution can run by broadcasting the batch's distinct keys into
    the table scan) before they are deduplicated and joined back.
    """
    wanted = df.select(left).distinct()
    keys = (other.select(F.col(right).alias(left)).join(wanted, left, "left_semi").distinct()
            .withColumn(flag, F.lit(True)))
    return df.join(keys, left, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def first_per_key(df: DataFrame, keys: list[str], order: str = "request_seq", flag: str = "_first") -> DataFrame:
    """Flag the row with the smallest ``order`` per key (grouped min, then join back)."""
    firsts = df.groupBy(*keys).agg(F.min(order).alias(order)).withColumn(flag, F.lit(True))
    return df.join(firsts, keys + [order], "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def last_non_null(df: DataFrame, key: str, fields: list[str], order: str = "request_seq") -> DataFrame:
    """Per key, each field's value from the latest row where it is not NULL (NULL if never given)."""
    aggs = [F.max(F.when(F.col(f).isNotNull(), F.struct(F.col(order).alias("o"), F.col(f).alias("v"))))
            .alias(f"_{f}") for f in fields]
    out = df.groupBy(key).agg(*aggs, F.count(F.lit(1)).alias("_requests"))
    return out.select(key, "_requests", *[F.col(f"_{f}.v").alias(f) for f in fields])


def last_row(df: DataFrame, key: str, order: str = "request_seq") -> DataFrame:
    """Per key, the whole row with the largest ``order``."""
    others = [c for c in df.columns if c != key]
    latest = df.groupBy(key).agg(F.max(F.struct(F.col(order).alias("_o"), *others)).alias("_r"))
    return latest.select(key, *[F.col(f"_r.{c}").alias(c) for c in others])


def settle(judged: DataFrame) -> DataFrame:
    """Checkpoint judged requests once, so every branch (winners, losers, rejects) reads the same rows.

    The guards join the request batch with several tables; without this each
    branch of the outcome would re-run those joins.
    """
    shared_root(judged.sparkSession)
    return judged.checkpoint(eager=True)

