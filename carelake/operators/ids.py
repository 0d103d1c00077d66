"""Dense, ordered id assignment without a single-partition window.

A global ``row_number()`` over an unpartitioned window pulls every row into
one task. Instead the rows are range-partitioned on the order columns, which
samples them, so partitions hold similar numbers of rows whatever the gaps
between values. Each row's position in its partition plus the number of rows
in the partitions before it is its global rank. The numbered rows are
checkpointed before they are counted, so a partition recomputed after a lost
executor cannot change ids. Only the counts are broadcast: one row per
partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.operators.batch import settle

# monotonically_increasing_id() keeps the position in a partition in its lower 33 bits.
POSITION_BITS = (1 << 33) - 1


def dense_rank_by(df: DataFrame, *order: str | Column, rank_col: str = "_rank") -> DataFrame:
    """Add ``rank_col`` = 1, 2, ... following ``order`` (together unique)."""
    placed = settle(df.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("_part", F.spark_partition_id())
                    .withColumn("_position", F.monotonically_increasing_id().bitwiseAND(F.lit(POSITION_BITS))))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
               .select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")))
    return (placed.join(F.broadcast(offsets), "_part")
            .withColumn(rank_col, (F.col("_offset") + F.col("_position") + 1).cast("bigint"))
            .drop("_part", "_position", "_offset"))


def high_water_mark(table: DataFrame, key: str) -> Column:
    """The largest existing id (0 for an empty table) as a scalar subquery."""
    return table.select(F.coalesce(F.max(key), F.lit(0)).cast("bigint")).scalar()


def assign_ids(df: DataFrame, order_col: str, id_col: str, start_after: Column) -> DataFrame:
    """Give rows ids ``start_after + 1, + 2, ...`` increasing with ``order_col``."""
    ranked = dense_rank_by(df, order_col)
    return ranked.withColumn(id_col, (start_after + F.col("_rank")).cast("bigint")).drop("_rank")
