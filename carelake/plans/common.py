"""Projections of ``users`` reused by many plans, and small parameter helpers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.text import full_name, norm


def contact_block(users: DataFrame, key: str, prefix: str) -> DataFrame:
    """``key``, ``{prefix}_name`` (given space surname), email, phone and city of each user."""
    return users.select(
        F.col("user_id").alias(key),
        full_name("given_name", "surname").alias(f"{prefix}_name"),
        F.col("email").alias(f"{prefix}_email"),
        F.col("phone_number").alias(f"{prefix}_phone"),
        F.col("city").alias(f"{prefix}_city"),
    )


def name_block(users: DataFrame, key: str, prefix: str) -> DataFrame:
    """``key``, ``{prefix}_given_name`` and ``{prefix}_surname`` of each user."""
    return users.select(
        F.col("user_id").alias(key),
        F.col("given_name").alias(f"{prefix}_given_name"),
        F.col("surname").alias(f"{prefix}_surname"),
    )


def restrict(df: DataFrame, ids: DataFrame | None, key: str, ids_key: str | None = None) -> DataFrame:
    """Keep rows whose ``key`` appears in ``ids`` (all rows when ``ids`` is None)."""
    if ids is None:
        return df
    k = ids_key or key
    return df.join(ids.select(F.col(k).alias(key)).distinct(), key, "left_semi")


def most_common(df: DataFrame, *exprs: Column) -> list[Column]:
    """Scalar subqueries holding the most frequent value tuple of ``exprs``.

    Ties go to the smallest tuple. The result stays inside the caller's plan
    as scalar subqueries, so nothing is collected on the driver.
    """
    names = [f"_k{i}" for i in range(len(exprs))]
    present = reduce(lambda a, b: a & b, [F.col(n).isNotNull() for n in names])
    counted = (df.select(*[e.alias(n) for e, n in zip(exprs, names)])
               .where(present)
               .groupBy(*names).count())
    top = counted.orderBy(F.desc("count"), *[F.asc(n) for n in names]).limit(1)
    winner = top.select(F.struct(*names).alias("w")).scalar()
    return [winner.getField(n) for n in names]


def most_common_normalized(df: DataFrame, column: str) -> Column:
    """Most common trimmed, lower-cased value of ``column`` as a scalar subquery."""
    return most_common(df, norm(column))[0]
