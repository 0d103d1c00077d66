"""Tables cut into parts by a hash of their key, where a change writes only the parts it touches.

A table is a folder. ``parts`` holds row files that never change once written,
``versions`` one small file per version that names the folder of each part. A
change reads and rewrites the parts its keys fall into, and publishes them
with the untouched ones as the next version. Readers resolve a version once, so
they see all of it or nothing, also while later versions are written; older
versions stay readable. One job at a time may write to a table.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carelake.sources.snapshots import _fs, path_exists

PART = "_part"


@dataclass(frozen=True)
class Version:
    number: int
    key: str
    parts: int
    schema: dict
    folders: dict[str, str]  # part number (as text) to the folder of its rows; empty parts have none

    def part_of(self, column: str | None = None) -> Column:
        return F.pmod(F.xxhash64(F.col(column or self.key).cast("string")), F.lit(self.parts)).cast("int")


def versions(spark: SparkSession, table: str) -> list[int]:
    """Numbers of the complete versions, oldest first."""
    if not path_exists(spark, f"{table}/versions"):
        return []
    folder, fs = _fs(spark, f"{table}/versions")
    names = [s.getPath().getName() for s in fs.listStatus(folder)]
    return sorted(int(n.split("=")[1]) for n in names if n.startswith("version=") and path_exists(spark, f"{table}/versions/{n}/_SUCCESS"))


def version(spark: SparkSession, table: str, number: int | None = None) -> Version:
    """A version's description, by default the latest one's."""
    chosen = versions(spark, table)[-1] if number is None else number
    return Version(**json.loads(spark.read.text(f"{table}/versions/version={chosen}").first()[0]))


def _publish(spark: SparkSession, table: str, new: Version) -> Version:
    text = spark.createDataFrame([(json.dumps(asdict(new)),)], "value string").coalesce(1)
    text.write.mode("errorifexists").text(f"{table}/versions/version={new.number}")
    return new


def _write_parts(rows: DataFrame, table: str, of: Version) -> dict[str, str]:
    """Writes rows into a new folder and returns the folders of the parts that got any."""
    spark, folder = rows.sparkSession, f"{table}/parts/{uuid.uuid4().hex}"
    # adaptive execution evens out the written parts and splits large ones over several files
    rows.withColumn(PART, of.part_of()).hint("rebalance", PART).write.partitionBy(PART).parquet(folder)
    path, fs = _fs(spark, folder)
    names = [s.getPath().getName() for s in fs.listStatus(path)]
    return {n.split("=")[1]: f"{folder}/{n}" for n in names if n.startswith(f"{PART}=")}


def create_keyed(rows: DataFrame, table: str, key: str, parts: int | None = None) -> Version:
    """Write ``rows`` as the first version of a new table, by default in as many parts as a shuffle has."""
    parts = parts or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    first = Version(1, key, parts, json.loads(rows.schema.json()), {})
    return _publish(rows.sparkSession, table, Version(1, key, parts, first.schema, _write_parts(rows, table, first)))


def _rows(spark: SparkSession, of: Version, parts: list[int] | None = None) -> DataFrame:
    schema = StructType.fromJson(of.schema)
    folders = [f for p, f in of.folders.items() if parts is None or int(p) in parts]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def _touched(of: Version, keys: DataFrame) -> list[int]:
    """The parts that hold ``keys``; at most as many as the table has."""
    return [r[0] for r in keys.select(of.part_of()).distinct().collect()]


def read_keyed(spark: SparkSession, table: str, number: int | None = None, keys: DataFrame | None = None) -> DataFrame:
    """All rows of a version, or those with the given ``keys``, for which only their parts are read."""
    of = version(spark, table, number)
    if keys is None:
        return _rows(spark, of)
    return _rows(spark, of, _touched(of, keys)).join(keys.select(of.key).distinct(), of.key, "left_semi")


def change_keyed(spark: SparkSession, table: str, keys: DataFrame, change: Callable[[DataFrame], DataFrame]) -> Version:
    """Publish a version in which the rows with ``keys`` are what ``change`` makes of them.

    ``change`` gets the stored rows with these keys and returns the rows to
    keep in their place: changed, fewer, or new ones under the same keys. All
    other rows stay; parts without any of the keys are not even read.
    """
    of = version(spark, table)
    parts, keys = _touched(of, keys), keys.select(of.key).distinct()
    stored = _rows(spark, of, parts)
    changed = change(stored.join(keys, of.key, "left_semi")).select(*stored.columns)
    written = _write_parts(stored.join(keys, of.key, "left_anti").unionByName(changed), table, of)
    kept = {p: f for p, f in of.folders.items() if int(p) not in parts}
    return _publish(spark, table, Version(of.number + 1, of.key, of.parts, of.schema, kept | written))


def upsert_keyed(table: str, rows: DataFrame) -> Version:
    """Publish a version in which ``rows`` replace the stored rows with their keys, or are added."""
    spark = rows.sparkSession
    return change_keyed(spark, table, rows, lambda stored: rows.select(*stored.columns))


def delete_keyed(table: str, keys: DataFrame) -> Version:
    """Publish a version without the rows that have ``keys``."""
    return change_keyed(keys.sparkSession, table, keys, lambda stored: stored.limit(0))
