"""Lines that stand in several documents, kept only in the first of them.

A pair of Bloom filters finds the lines worth comparing. Documents send 32 bits
of each line's hash to the shard that its other bits name. A shard puts what it
has not met into its once-seen filter and what it has met into its twice-seen
filter. The twice-seen filters, half a byte for each line of the corpus, go back
to the documents, and only lines found in them are shuffled, as 128-bit digests:
an exact grouping confirms the repeats and picks the smallest document id.

Filters beyond ``FILTER_LIMIT`` bytes are not broadcast; every long enough line
is then a suspect and the exact grouping sees them all, with the same result.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.texts import LOWER, SPACE, slices, span_hashes
from carelake.session import new_run_dir
from carelake.tables import read_table

MIN_CHARS = 10
ONCE_SLOTS, TWICE_SLOTS = 16, 4  # places per line of the corpus; few lines reach the second filter
SHARD_LINES = 1 << 20
FILTER_LIMIT = 128 << 20
BLANK = b" \t\n\v\f\r"


def long_lines(data: np.ndarray, offsets: np.ndarray, min_chars: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every line's key (white space at both ends left out) of at least ``min_chars``, and its text."""
    breaks = np.flatnonzero(data == 10)
    first = np.searchsorted(breaks, offsets) + np.arange(len(offsets))  # a text has one line more than line breaks
    starts, ends = np.empty(first[-1], np.int64), np.empty(first[-1], np.int64)
    opens, closes = np.zeros(first[-1], bool), np.zeros(first[-1], bool)
    opens[first[:-1]] = closes[first[1:] - 1] = True
    starts[opens], starts[~opens] = offsets[:-1], breaks + 1
    ends[closes], ends[~closes] = offsets[1:], breaks
    solid = np.flatnonzero(~SPACE[data])
    a, b = np.searchsorted(solid, starts), np.searchsorted(solid, ends)
    filled = np.flatnonzero(a < b)
    starts, ends = solid[a[filled]], solid[b[filled] - 1] + 1
    chars = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    long = chars[ends] - chars[starts] >= min_chars
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))[filled]
    return starts[long], ends[long], text[long]


def _hashed(texts: pa.Array, min_chars: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per slice of texts: lower-cased bytes, and start, end, text and hash of each different line of a text."""
    done = 0
    for data, offsets in slices(texts):
        data = LOWER[data]
        starts, ends, text = long_lines(data, offsets, min_chars)
        hashes = span_hashes(data, starts, ends)
        order = np.lexsort((hashes, text))
        fresh = np.ones(len(order), bool)
        fresh[1:] = (np.diff(text[order]) != 0) | (hashes[order][1:] != hashes[order][:-1])
        order = order[fresh]
        yield data, starts[order], ends[order], text[order] + done, hashes[order]
        done += len(offsets) - 1


def _places(low: np.ndarray, slots: int) -> tuple[np.ndarray, np.ndarray]:
    """The two places of 32-bit values in a filter."""
    spread = low.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (spread >> np.uint64(40)) % np.uint64(slots), (spread >> np.uint64(16) & np.uint64(0xFFFFFF)) % np.uint64(slots)


class SeenTwice:
    """A once-seen and a twice-seen Bloom filter; a value that comes again is never missing from the second."""

    def __init__(self, lines: int):
        self.once, self.twice = np.zeros(lines * ONCE_SLOTS, bool), np.zeros(lines * TWICE_SLOTS, bool)

    def add(self, low: np.ndarray) -> None:
        low, counts = np.unique(low, return_counts=True)
        a, b = _places(low, len(self.once))
        again = low[(counts > 1) | (self.once[a] & self.once[b])]
        self.once[a] = self.once[b] = True
        a, b = _places(again, len(self.twice))
        self.twice[a] = self.twice[b] = True


def twice_seen(docs: DataFrame, lines: int, min_chars: int = MIN_CHARS) -> tuple[DataFrame, int]:
    """(shard, bits): the twice-seen filter of each shard of line hashes, and the number of shards."""
    shards = -(-lines // SHARD_LINES)
    per_shard = -(-lines // shards)

    def send(batches):
        for batch in batches:
            for *_, hashes in _hashed(batch.column(0), min_chars):
                shard = (hashes >> np.uint64(32)) % np.uint64(shards)
                order = np.argsort(shard, kind="stable")
                names, at = np.unique(shard[order], return_index=True)
                parts = np.split((hashes & np.uint64(0xFFFFFFFF)).astype(np.uint32)[order], at[1:]) if len(names) else []
                yield pa.RecordBatch.from_arrays([pa.array(names.astype(np.int32)), pa.array([p.tobytes() for p in parts], pa.binary())], ["shard", "low"])

    def collect(batches):
        shard, seen = None, None
        for batch in batches:
            for name, low in zip(batch.column(0).to_pylist(), batch.column(1)):
                if name != shard:
                    if seen:
                        yield _filter_row(shard, seen)
                    shard, seen = name, SeenTwice(per_shard)
                seen.add(np.frombuffer(low.as_py(), np.uint32))
        if seen:
            yield _filter_row(shard, seen)

    sent = docs.select("text").mapInArrow(send, "shard int, low binary")
    return sent.repartition(shards, "shard").sortWithinPartitions("shard").mapInArrow(collect, "shard int, bits binary"), shards


def _filter_row(shard: int, seen: SeenTwice) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([shard], pa.int32()), pa.array([np.packbits(seen.twice).tobytes()], pa.binary())], ["shard", "bits"])


def suspects(docs: DataFrame, min_chars: int = MIN_CHARS, filter_limit: int = FILTER_LIMIT) -> DataFrame:
    """(doc_id, line): digests of the lines that may stand in several documents, none that does missing."""
    spark = docs.sparkSession
    breaks = F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit("")))
    lines = docs.agg(F.sum(breaks + 1)).first()[0] or 1
    shards, seen = 0, None
    if lines * TWICE_SLOTS // 8 <= filter_limit:
        filters, shards = twice_seen(docs, lines, min_chars)
        seen = spark.sparkContext.broadcast({r["shard"]: bytes(r["bits"]) for r in filters.collect()})

    def find(batches):
        filters = {shard: np.frombuffer(bits, np.uint8) for shard, bits in seen.value.items()} if seen else {}
        for batch in batches:
            for data, starts, ends, text, hashes in _hashed(batch.column(1), min_chars):
                if seen:
                    hit = np.zeros(len(hashes), bool)
                    shard = (hashes >> np.uint64(32)) % np.uint64(shards)
                    low = (hashes & np.uint64(0xFFFFFFFF)).astype(np.uint32)
                    for name in np.unique(shard):
                        bits, here = filters[int(name)], np.flatnonzero(shard == name)
                        a, b = _places(low[here], -(-lines // shards) * TWICE_SLOTS)
                        hit[here] = (bits[a >> np.uint64(3)] >> (7 - (a & np.uint64(7))).astype(np.uint8) & 1
                                     & bits[b >> np.uint64(3)] >> (7 - (b & np.uint64(7))).astype(np.uint8)).astype(bool)
                    starts, ends, text = starts[hit], ends[hit], text[hit]
                digests = [digest(data[a:b].tobytes()) for a, b in zip(starts, ends)]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(text)), pa.array(digests, pa.binary())], ["doc_id", "line"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id {kind}, line binary")


def digest(key: bytes) -> bytes:
    return blake2b(key, digest_size=16).digest()


def lines_to_drop(docs: DataFrame, min_chars: int = MIN_CHARS, filter_limit: int = FILTER_LIMIT) -> DataFrame:
    """(doc_id, lines): digests of the lines that each document loses, as a smaller doc_id holds them too."""
    spark = docs.sparkSession
    folder = new_run_dir(spark, "repeated-lines")
    order = F.struct(F.col("doc_id").isNull().alias("last"), F.col("doc_id").alias("id"))
    suspects(docs, min_chars, filter_limit).select("line", order.alias("doc")).write.parquet(f"{folder}/suspects")
    found = spark.read.parquet(f"{folder}/suspects")
    found.groupBy("line").agg(F.min("doc").alias("first"), F.max("doc").alias("other")).where("first != other").select("line", "first").write.parquet(f"{folder}/repeated")
    repeated = spark.read.parquet(f"{folder}/repeated")
    return (found.join(repeated, "line").where("doc != first")
            .groupBy(F.col("doc.id").alias("doc_id")).agg(F.collect_set("line").alias("lines")))


def _without(text: str = "text", lines: str = "lines") -> Column:
    """The text without the given lines, and how many it lost; null where no lines are given."""
    @F.arrow_udf("struct<text: string, n_dropped: long>")
    def cut(texts: pa.Array, drops: pa.Array) -> pa.Array:
        kept, lost = [], []
        for one, drop in zip(pc.cast(texts, pa.binary()), drops):
            if not drop.is_valid:
                kept.append(None)
                lost.append(None)
                continue
            gone, whole = set(drop.as_py()), (one.as_py() or b"").split(b"\n")
            left = [line for line in whole if digest(line.strip(BLANK).lower()) not in gone]
            kept.append(b"\n".join(left).decode())
            lost.append(len(whole) - len(left))
        return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(lost, pa.int64())], ["text", "n_dropped"])

    return cut(F.when(F.col(lines).isNotNull(), F.col(text)), F.col(lines))


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, filter_limit: int = FILTER_LIMIT) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, and columns n_lines (before) and n_dropped (both replaced if there).

    Lines are cut at line feeds and compared without white space at both ends
    and without regard to the case of ASCII letters. A line of at least
    ``min_chars`` code points that stands in two or more documents stays, with
    all its repeats, only in the one with the smallest doc_id. A null text is
    one empty line and becomes an empty text. Rows with equal doc_id are one
    document; rows without one are together the last document. Texts of any
    length are handled whole; an empty table gives an empty table.
    """
    drops = lines_to_drop(docs.select("doc_id", "text"), min_chars, filter_limit).select(F.col("doc_id").alias("_doc"), F.col("lines").alias("_lines"))
    others = [c for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    joined = docs.join(drops, F.col("doc_id").eqNullSafe(F.col("_doc")), "left").withColumn("_cut", _without("text", "_lines"))
    text = F.coalesce("text", F.lit(""))
    kept = F.coalesce("_cut.text", text).alias("text")
    return joined.select(*[kept if c == "text" else F.col(f"`{c}`") for c in docs.columns if c in (*others, "text")],
                         (F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1).cast("long").alias("n_lines"),
                         F.coalesce("_cut.n_dropped", F.lit(0)).cast("long").alias("n_dropped"))


def run_repeated_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines kept and dropped in every document under ``path``."""
    docs = drop_repeated_lines(read_table(spark, path, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
