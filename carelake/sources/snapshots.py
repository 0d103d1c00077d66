"""Reading and writing table snapshots.

A change job writes every table it changed into a new folder and reads it
back, which both persists the result and cuts the lineage, so a lost executor
recomputes from the written files instead of from the start of the chain.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from carelake.schema import ENTITY_TABLES, SCHEMAS
from carelake.tables import Tables, table_path


def write_table(df: DataFrame, path: str, name: str) -> DataFrame:
    """Persist one table as Parquet and return a scan of what was written."""
    target = table_path(path, name)
    df.write.mode("errorifexists").parquet(target)
    return df.sparkSession.read.parquet(target)


def materialize(df: DataFrame, run_dir: str, name: str) -> DataFrame:
    """Write an intermediate result to the run folder and continue from the files."""
    return write_table(df, run_dir, name)


def write_snapshot(tables: Tables, path: str, names: tuple[str, ...] | None = None) -> Tables:
    """Write the named tables (all by default) and return the snapshot read back.

    Unwritten tables keep their existing lazy plans.
    """
    chosen = names or tuple(n for n, _ in tables.items())
    written = {n: write_table(tables.get(n), path, n) for n in chosen}
    return tables.with_tables(**written)


def changed_tables(old: Tables, new: Tables) -> tuple[str, ...]:
    """Names of the tables that ``new`` replaces; the others are the same scans as in ``old``."""
    return tuple(name for name, df in new.items() if df is not old.get(name))


def create_tables(spark: SparkSession, path: str) -> Tables:
    """Create the seven typed, empty tables under a new snapshot folder and return them.

    Each table gets its declared schema (keys, NOT NULL columns, decimals,
    dates and stamps), so later inserts are checked against real types.
    """
    written = {name: write_table(spark.createDataFrame([], SCHEMAS[name]), path, name) for name in ENTITY_TABLES}
    return Tables(**written)


# Write-once outputs --------------------------------------------------------------
#
# Jobs that may be stopped and rerun (validated loading, stream batches) write
# each output into a fresh ``attempt=...`` folder below a fixed location and
# never delete or overwrite anything. An attempt is complete once Spark's
# committer has written its ``_SUCCESS`` marker; every complete attempt of the
# same output holds the same rows (the jobs are deterministic), and readers use
# the first complete one in name order.


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    jpath, fs = _fs(spark, path)
    return bool(fs.exists(jpath))


def complete_attempts(spark: SparkSession, folder: str) -> list[str]:
    """Complete attempt folders under ``folder``, in name order."""
    jpath, fs = _fs(spark, folder)
    if not fs.exists(jpath):
        return []
    found = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("attempt="):
            marker = spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                found.append(f"{folder.rstrip('/')}/{name}")
    return sorted(found)


def write_once(df: DataFrame, folder: str) -> DataFrame:
    """Rows of the first complete attempt under ``folder``, writing a new attempt only if there is none."""
    spark = df.sparkSession
    done = complete_attempts(spark, folder)
    if not done:
        attempt = f"{folder.rstrip('/')}/attempt={time.strftime('%Y%m%d%H%M%S')}-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(attempt)
        done = complete_attempts(spark, folder)
    return spark.read.parquet(done[0])
