"""SimHash near-duplicates by tiled exact comparison.

Equal fingerprints are merged first, so a group of copies costs one row. The
64 bits are then cut into three parts; the population counts of the parts name
a cell. Two fingerprints within the radius lie in cells whose counts differ by
no more than the radius in all, so all other pairs of tiles are skipped
unseen. The rest are compared exactly with numpy's exclusive-or and bit
counts, one tile against one other, and each comparison passes on only as many
links as join its groups. Components then grow by joins in Spark.

A cell with many fingerprints is dealt over several tiles of bounded size. No
text and no fingerprint list reaches the driver. A null text counts as empty;
texts without words have fingerprint zero, which links like any other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from carelake.session import new_run_dir
from carelake.tables import read_table

SHINGLE_WORDS, RADIUS, SEED = 3, 3, 42
PARTS = (21, 21, 22)
TILE = 4096
TILES_MET = 8  # under one key


def fingerprint(text: bytes, width: int = SHINGLE_WORDS) -> int:
    """A bit is set if over half of the shingles' hashes have it; ASCII letters count as lower case."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[k:] for k in range(width)))) if len(words) > width else [b" ".join(words)]
    hashes = np.array([xxh64_intdigest(s, SEED) for s in shingles], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):
        ones += np.unpackbits(hashes[at:at + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprint_column(text: str = "text", width: int = SHINGLE_WORDS):
    """The fingerprint of each whole text as a signed 64-bit number."""
    @F.arrow_udf("long")
    def measure(column: pa.Array) -> pa.Array:
        found = np.fromiter((fingerprint(t.as_py() or b"", width) for t in pc.cast(column, pa.binary())), np.uint64, len(column))
        return pa.array(found.view(np.int64))

    return measure(F.col(text))


def _part_counts(fp: F.Column) -> list:
    counts, low = [], 0
    for size in PARTS:
        counts.append(F.bit_count(F.shiftrightunsigned(fp, low).bitwiseAND((1 << size) - 1)))
        low += size
    return counts


def _offsets(radius: int) -> list[tuple[int, int, int]]:
    """Half of the cells around a cell, itself included; the other half sees them from the other side."""
    span = range(-radius, radius + 1)
    return [(a, b, c) for a in span for b in span for c in span if abs(a) + abs(b) + abs(c) <= radius and (a, b, c) >= (0, 0, 0)]


def spanning_links(left: np.ndarray, right: np.ndarray, radius: int, block: int = 512) -> tuple[np.ndarray, np.ndarray]:
    """(node, root) rows that connect just what pairs within the radius between the tiles connect."""
    values = np.concatenate([left, right])
    root = np.arange(len(values))
    for at in range(0, len(left), block):
        near = np.bitwise_count(left[at:at + block, None] ^ right[None, :]) <= radius
        i, j = np.nonzero(near)
        i, j = i + at, j + len(left)
        while True:
            a, b = root[i], root[j]
            apart = a != b
            if not apart.any():
                break
            i, j, a, b = i[apart], j[apart], a[apart], b[apart]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root[root] != root).any():
                root = root[root]
    moved = np.flatnonzero((root != np.arange(len(values))) & (values != values[root]))
    return values[moved], values[root[moved]]


def near_links(fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """(a, b): links that connect all distinct values of ``fp`` that pairs within the radius connect."""
    fp = F.col("fp")
    counts = _part_counts(fp)
    cells = fingerprints.select("fp", (counts[0] * 10_000 + counts[1] * 100 + counts[2]).cast("int").alias("cell"))
    # at most 22 * 22 * 23 cells exist, so their sizes can be broadcast
    sizes = cells.groupBy("cell").agg(F.ceil(F.count("*") / TILE).cast("int").alias("n_tiles"))
    tiles = (cells.join(F.broadcast(sizes), "cell").withColumn("tile", F.pmod(F.xxhash64("fp"), F.col("n_tiles")).cast("int"))
             .groupBy("cell", "tile").agg(F.collect_list("fp").alias("fps")))
    path = new_run_dir(fingerprints.sparkSession, "simhash-tiles")
    tiles.write.parquet(path)
    tiles = fingerprints.sparkSession.read.parquet(path)
    steps = F.array(*[F.lit(a * 10_000 + b * 100 + c) for a, b, c in _offsets(radius)])
    left = tiles.select(F.col("cell").alias("own"), F.col("tile").alias("own_tile"), F.col("fps").alias("left"), F.explode(steps).alias("step"))
    # a full cell's tiles are met in groups, each with a key of its own, so its pairs spread over many tasks
    left = (left.withColumn("cell", F.col("own") + F.col("step")).join(F.broadcast(sizes), "cell")
            .withColumn("part", F.explode(F.sequence(F.lit(0), F.floor((F.col("n_tiles") - 1) / TILES_MET)))))
    right = tiles.withColumn("part", F.floor(F.col("tile") / TILES_MET))
    pairs = (left.join(right, ["cell", "part"]).where((F.col("step") != 0) | (F.col("own_tile") <= F.col("tile")))
             .select("left", F.col("fps").alias("right")))

    def compare(batches):
        for batch in batches:
            lists = [(c.values.to_numpy().view(np.uint64), c.offsets.to_numpy()) for c in (batch.column(0), batch.column(1))]
            found = [spanning_links(lists[0][0][lists[0][1][k]:lists[0][1][k + 1]], lists[1][0][lists[1][1][k]:lists[1][1][k + 1]], radius)
                     for k in range(batch.num_rows)]
            if found:
                a, b = (np.concatenate([f[s] for f in found]).view(np.int64) for s in (0, 1))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return pairs.mapInArrow(compare, "a long, b long").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root): every linked node with the smallest node it can reach.

    Each round gives all larger neighbours of a node, and then all smaller
    ones, the node's smallest neighbour as their own; when nothing changes, the
    links are stars around the roots. Every round is written out, so a lost
    executor repeats one round at most.
    """
    spark = links.sparkSession
    folder = new_run_dir(spark, "components")
    links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct().write.parquet(f"{folder}/0")
    current, k, before = spark.read.parquet(f"{folder}/0"), 0, None
    while True:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        small = small.select(F.col("a"), F.col("m").alias("b")).unionByName(small.select(F.col("b").alias("a"), F.col("m").alias("b"))).where("a != b").distinct()
        k += 1
        small.write.parquet(f"{folder}/{k}")
        current = spark.read.parquet(f"{folder}/{k}")
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state


def group_documents(marked: DataFrame, radius: int = RADIUS, key: str = "doc_id") -> DataFrame:
    """(fp, component): for each fingerprint the smallest key among all documents it is linked to."""
    smallest = marked.groupBy("fp").agg(F.min(key).alias("first"))
    roots = components(near_links(smallest.select("fp"), radius))
    rooted = smallest.join(roots, F.col("fp") == F.col("node"), "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    least = rooted.groupBy("root").agg(F.min("first").alias("component"))
    return rooted.join(least, "root").select("fp", "component")


def cluster_documents(docs: DataFrame, width: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """doc_id, fingerprint in hexadecimal, and the smallest doc_id reachable over links."""
    spark = docs.sparkSession
    path = new_run_dir(spark, "simhash")
    docs.select("doc_id", fingerprint_column("text", width).alias("fp")).write.parquet(path)
    marked = spark.read.parquet(path)
    return (marked.join(group_documents(marked, radius), "fp")
            .select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id")))


def keep_one_of_each(docs: DataFrame, width: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One row of each group of near-duplicates, with its columns as they were.

    The row with the smallest doc_id stays (null ids come last); of rows with equal ids, just one.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "simhash")
    order = F.struct(F.col("doc_id").isNull().alias("last"), F.col("doc_id").alias("id"), F.monotonically_increasing_id().alias("at"))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    docs.select(row, order.alias("rank"), fingerprint_column("text", width).alias("fp")).write.parquet(path)
    marked = spark.read.parquet(path)
    groups = group_documents(marked.select("fp", "rank"), radius, "rank")
    winners = groups.select(F.col("component").alias("rank")).distinct()
    return marked.join(winners, "rank", "left_semi").select("row.*")


def run_near_duplicates(spark: SparkSession, path: str) -> DataFrame:
    """Fingerprint and group every document under ``path``."""
    return cluster_documents(read_table(spark, path, "documents").select("doc_id", "text"))
