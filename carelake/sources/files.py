"""JSON export and JDBC access.

JSON records keep NULL fields (``ignoreNullFields`` off) so that a consumer
sees every key. JDBC reads are split into ranges of a numeric column so each
executor pulls its own slice over its own connection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

JSON_OPTIONS = {"ignoreNullFields": "false"}


def to_json_records(df: DataFrame, key: str, record_columns: list[str]) -> DataFrame:
    """``key`` and ``record``: a JSON object of ``record_columns`` with NULLs kept."""
    return df.select(key, F.to_json(F.struct(*record_columns), JSON_OPTIONS).alias("record"))


def write_json(df: DataFrame, path: str) -> None:
    """Write rows as JSON lines, NULL fields included."""
    df.write.options(**JSON_OPTIONS).mode("errorifexists").json(path)


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              lower_bound: int | None = None, upper_bound: int | None = None, num_partitions: int = 1,
              properties: dict[str, str] | None = None) -> DataFrame:
    """Scan a database table; with a partition column the scan is split into ``num_partitions`` ranges."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower_bound)
                  .option("upperBound", upper_bound).option("numPartitions", num_partitions))
    return reader.load()


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append",
               properties: dict[str, str] | None = None) -> None:
    """Append (or overwrite) rows into a database table, one connection per partition."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).mode(mode)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
