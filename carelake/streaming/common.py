"""Helpers shared by the streaming jobs: sources and per-batch, write-once outputs.

Each micro-batch writes its outputs into a folder named after its batch id,
as a write-once attempt (see :func:`carelake.sources.snapshots.write_once`).
A batch replayed after a failure reuses a complete earlier attempt or writes
a new one, so a restart never applies a batch twice and nothing is deleted.
Later batches read only the complete attempts of earlier batch ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelake.sources.snapshots import complete_attempts, path_exists, write_once


def stream_path(path: str) -> str:
    """A path the file source accepts: a folder as is, a single file as a one-file glob."""
    clean = path.rstrip("/")
    if clean.endswith(".parquet"):
        return clean[:-1] + "[" + clean[-1] + "]"
    return clean


def read_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_path(path))


def batch_folder(root: str, name: str, batch_id: int) -> str:
    return f"{root}/{name}/batch={batch_id}"


def write_batch(df: DataFrame, root: str, name: str, batch_id: int) -> DataFrame:
    """Write one batch's rows once; a replayed batch finds its complete earlier attempt and reuses it."""
    return write_once(df, batch_folder(root, name, batch_id))


def _batch_paths(spark: SparkSession, root: str, name: str, before: int | None) -> list[str]:
    base = f"{root}/{name}"
    if not path_exists(spark, base):
        return []
    jpath = spark._jvm.org.apache.hadoop.fs.Path(base)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    paths = []
    for status in fs.listStatus(jpath):
        folder = status.getPath().getName()
        if not (status.isDirectory() and folder.startswith("batch=")):
            continue
        if before is not None and int(folder.split("=", 1)[1]) >= before:
            continue
        done = complete_attempts(spark, f"{base}/{folder}")
        if done:
            paths.append(done[0])
    return sorted(paths)


def _read_batches(spark: SparkSession, root: str, name: str, before: int | None, schema,
                  keep_batch: bool) -> DataFrame:
    paths = _batch_paths(spark, root, name, before)
    if not paths:
        return spark.createDataFrame([], schema)
    rows = spark.read.option("basePath", f"{root}/{name}").parquet(*paths).drop("attempt")
    return rows if keep_batch else rows.drop("batch")


def earlier_batches(spark: SparkSession, root: str, name: str, batch_id: int, schema,
                    keep_batch: bool = False) -> DataFrame:
    """Rows written by batches before ``batch_id`` (empty before the first batch).

    ``schema`` describes the rows when nothing was written yet; with
    ``keep_batch`` it must include the ``batch`` column.
    """
    return _read_batches(spark, root, name, batch_id, schema, keep_batch)


def all_batches(spark: SparkSession, root: str, name: str, schema) -> DataFrame:
    """Rows of every batch written so far, with their ``batch`` number."""
    return _read_batches(spark, root, name, None, schema, keep_batch=True)
