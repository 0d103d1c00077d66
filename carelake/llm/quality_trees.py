"""Quality classifier: histogram gradient-boosted trees over document statistics.

One pass turns each text into a row of statistics. Trees are grown in numpy on
a bounded sample of labelled rows (``TRAIN_ROWS``, chosen by hash), with
features cut into histogram bins. All trees are complete and lie flattened in
three arrays, so a batch of documents walks down all of them at once.

Null texts count as empty; every text gets a score. Without labels all scores are 0.5.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm import texts
from carelake.session import new_run_dir
from carelake.tables import read_table

TRAIN_ROWS = 40_000
TREES, DEPTH, BINS, RATE, RIDGE = 60, 4, 32, 0.2, 1.0
GOOD = 0.3

_CLASSES = [texts.byte_class(c) for c in (b"#*$%&|<>", b"!?", b".,;:", b"0123456789", bytes(range(65, 91)), b"\n", bytes(range(128, 256)), b"\"'()[]{}=_/\\@+-^~`")]


def features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Statistics of each text: lengths, shares of character classes, repetition and shape of words and lines."""
    starts, ends, first = texts.runs(data, offsets, ~texts.SPACE)
    n = np.maximum(np.diff(first), 1)
    size = np.maximum(np.diff(offsets), 1)
    words = texts.span_hashes(data, starts, ends)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    _, once = np.unique(words + texts.mixed(text.astype(np.uint64)), return_index=True)
    distinct = np.bincount(text[once], minlength=len(n))
    lines, repeated = texts.duplicate_lines(data, offsets, starts)
    length = ends - starts
    columns = [np.log1p(np.diff(first)), texts.sums(length, first) / n, texts.sums(length <= 3, first) / n, texts.sums(length > 12, first) / n,
               distinct / np.sqrt(n), distinct / n, repeated / np.maximum(lines, 1), n / np.maximum(lines, 1),
               texts.repeated_words(words, first) / n]
    columns += [texts.sums(c[data], offsets) / size for c in _CLASSES]
    return np.stack(columns, axis=1).astype(np.float32)


def features_column(text: str = "text"):
    """The features of each whole text as an array."""
    @F.arrow_udf("array<float>")
    def measure(column: pa.Array) -> pa.Array:
        rows = np.concatenate([np.zeros((0, 9 + len(_CLASSES)), np.float32)] + [features(*part) for part in texts.slices(column)])
        return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())

    return measure(F.col(text))


@dataclass
class Trees:
    """Complete trees: split feature and threshold of each inner node, value of each leaf, a row for each tree."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    start: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 of each row."""
        node = np.zeros((len(rows), len(self.feature)), np.int64)
        tree, row = np.arange(len(self.feature)), np.arange(len(rows))[:, None]
        depth = int(np.log2(self.leaf.shape[1])) if len(self.leaf) else 0
        for _ in range(depth):
            node = 2 * node + 1 + (rows[row, self.feature[tree, node]] > self.threshold[tree, node])
        total = self.leaf[tree, node - (1 << depth) + 1].sum(1) if depth else np.zeros(len(rows))
        return 1 / (1 + np.exp(-(self.start + total)))


def fit_trees(rows: np.ndarray, labels: np.ndarray) -> Trees:
    """Boost the logistic loss; each level picks the best bin edge of each node from histograms of gradients."""
    share = np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99)
    start = float(np.log(share / (1 - share)))
    inner = (1 << DEPTH) - 1
    if not len(labels) or labels.min() == labels.max():
        return Trees(np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, inner + 1)), start)
    edges = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).astype(np.float32)
    binned = np.stack([np.searchsorted(edges[:, f], rows[:, f]) for f in range(rows.shape[1])], axis=1)
    raw = np.full(len(rows), start)
    trees = Trees(np.zeros((TREES, inner), int), np.full((TREES, inner), np.inf, np.float32), np.zeros((TREES, inner + 1)), start)
    for t in range(TREES):
        p = 1 / (1 + np.exp(-raw))
        gradient, weight = labels - p, p * (1 - p)
        node = np.zeros(len(rows), np.int64)
        for level in range(DEPTH):
            count, base = 1 << level, (1 << level) - 1
            best = np.full(count, 1e-6)
            for f in range(rows.shape[1]):
                cell = (node - base) * BINS + binned[:, f]
                g, h = (np.bincount(cell, v, count * BINS).reshape(count, BINS).cumsum(1) for v in (gradient, weight))
                g_all, h_all = g[:, -1:], h[:, -1:]
                gain = g**2 / (h + RIDGE) + (g_all - g)**2 / (h_all - h + RIDGE) - g_all**2 / (h_all + RIDGE)
                at = gain[:, :-1].argmax(1)
                value = gain[np.arange(count), at]
                better = np.flatnonzero(value > best)
                best[better] = value[better]
                trees.feature[t, base + better] = f
                trees.threshold[t, base + better] = edges[at[better], f]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), trees.feature[t, node]] > trees.threshold[t, node])
        leaf = node - inner
        trees.leaf[t] = RATE * np.bincount(leaf, gradient, inner + 1) / (np.bincount(leaf, weight, inner + 1) + RIDGE)
        raw += trees.leaf[t, leaf]
    return trees


def held_out(key: str = "doc_id"):
    """One row in five, by the checksum of its id; such rows never teach."""
    return F.coalesce(F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(5)) == 0, F.lit(False))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted for every row of (doc_id, text); ``labels``: (doc_id, quality)."""
    spark = docs.sparkSession
    path = new_run_dir(spark, "quality-features")
    docs.select("doc_id", features_column().alias("features")).write.parquet(path)
    measured = spark.read.parquet(path)
    known = labels.where("quality is not null").where(~held_out()).select("doc_id", "quality")
    # the hash up to which rows teach is found from the labels alone, so only those rows reach the driver
    known = known.dropDuplicates(["doc_id"]).withColumn("h", F.xxhash64("doc_id"))
    edge = known.select("h").orderBy("h").limit(TRAIN_ROWS).agg(F.max("h")).first()[0]
    chosen = measured.join(known.where(F.col("h") <= F.lit(edge)), "doc_id").dropDuplicates(["doc_id"])
    sample = chosen.select("h", "features", "quality").toPandas().sort_values("h", kind="stable")
    rows = np.stack(sample["features"]) if len(sample) else np.zeros((0, 9 + len(_CLASSES)), np.float32)
    trees = spark.sparkContext.broadcast(fit_trees(rows, sample["quality"].to_numpy(float)))

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        values = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
        return pa.array(np.concatenate([np.zeros(0)] + [trees.value.score(values[k:k + 4096]) for k in range(0, len(values), 4096)]))

    return (measured.select("doc_id", held_out().alias("held_out"), score("features").alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD).cast("int")))


def run_quality_scores(spark: SparkSession, path: str) -> DataFrame:
    """Score every document under ``path`` with trees fitted to its label table."""
    return score_documents(read_table(spark, path, "documents"), read_table(spark, path, "labels"))
