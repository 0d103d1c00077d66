"""How far the sources of each language differ in the words they use.

Every source's word frequencies are compared with those of each other source of
its language (part ``pair``) and with the language as a whole (part ``term``,
the words that set the source apart).

Words are counted by single-pass in-memory indexing. Each task reads documents
once and gathers postings (word, group, occurrences, documents) in a block. A
full block is written out as runs sorted by word, one for each hash shard. Every
shard then merges its runs with a heap, opening a piece of a run only when the
merge reaches its first word, and keeps the words found in enough documents.

Most words are missing from most groups, where they have the same small share.
The comparison of two groups is therefore that of two groups without any words,
times the number of words, plus corrections for the words that either has. The
corrections are summed in a stream over the merged words.

A result has a row for each pair of groups, so the list of groups is never more
than a tiny part of it; it alone is gathered on the driver.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.llm.texts import LOWER, byte_class, flat, runs, slices, span_hashes
from carelake.session import new_run_dir
from carelake.tables import read_table

TERM = byte_class(bytes(range(0x41, 0x5B)) + bytes(range(0x61, 0x7B)) + bytes(range(0x80, 0x100)))
MIN_DOCS, TOP_TERMS, UNIT = 3, 200, 1_000_000_000
BLOCK, PIECE, WINDOW = 1 << 19, 1 << 13, 1 << 18  # postings in a block, words in a piece, postings merged at once
RUN = "shard int, first binary, terms array<binary>, sizes array<int>, groups array<int>, counts array<long>, docs array<long>"
MERGED = "lang int, term string, groups array<int>, counts array<long>"


def _strings(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum(lengths))).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


def _lists(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values if isinstance(values, pa.Array) else pa.array(values))


def postings(texts: pa.Array, groups: np.ndarray) -> Iterator[pa.Table]:
    """Per slice of texts: occurrences of each term in each group, and the number of documents they stand in."""
    row = 0
    for data, offsets in slices(texts, 1 << 20):
        starts, ends, first = runs(data, offsets, TERM)
        terms = _strings(LOWER[data[TERM[data]]], ends - starts).dictionary_encode()
        doc = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
        size = max(1, len(terms.dictionary))
        in_doc, counts = np.unique(doc * size + terms.indices.to_numpy(), return_counts=True)
        keys, at = np.unique(groups[row + in_doc // size] * size + in_doc % size, return_inverse=True)
        found = np.bincount(at, counts, len(keys)).astype(np.int64), np.bincount(at, minlength=len(keys))
        yield pa.table({"term": terms.dictionary.take(pa.array(keys % size)), "group": pa.array(keys // size, pa.int32()),
                        "n": pa.array(found[0]), "docs": pa.array(found[1], pa.int64())})
        row += len(offsets) - 1


def _summed(tables: list[pa.Table]) -> pa.Table:
    table = pa.concat_tables(tables).group_by(["term", "group"], use_threads=False).aggregate([("n", "sum"), ("docs", "sum")])
    return table.select(["term", "group", "n_sum", "docs_sum"]).rename_columns(["term", "group", "n", "docs"])


def sorted_runs(block: pa.Table, shards: int) -> Iterator[pa.RecordBatch]:
    """A block's postings in order of their terms, for each shard, cut into pieces of whole terms."""
    block = block.combine_chunks().sort_by([("term", "ascending"), ("group", "ascending")])
    terms = pc.run_end_encode(block.column("term").combine_chunks())
    ends, words = terms.run_ends.to_numpy().astype(np.int64), terms.values
    data, offsets = flat(words)
    shard = (span_hashes(data, offsets[:-1], offsets[1:]) % np.uint64(shards)).astype(np.int64)
    order = np.argsort(shard, kind="stable")
    begins, sizes = np.concatenate(([0], ends[:-1]))[order], np.diff(np.concatenate(([0], ends)))[order]
    for at in range(0, len(order), 16 * PIECE):  # some pieces are sent together
        part = slice(at, at + 16 * PIECE)
        chosen, size = order[part], sizes[part]
        total = np.concatenate(([0], np.cumsum(size)))
        rows = np.repeat(begins[part] - total[:-1], size) + np.arange(total[-1])
        cuts = np.flatnonzero(np.diff(shard[chosen], prepend=-1))
        cuts = np.union1d(cuts, np.arange(0, len(chosen), PIECE))
        bounds, taken, names = np.append(cuts, len(chosen)), block.take(pa.array(rows)).combine_chunks(), words.take(pa.array(chosen)).cast(pa.binary())
        lists = [_lists(total[bounds], taken.column(c).combine_chunks()) for c in ("group", "n", "docs")]
        yield pa.RecordBatch.from_arrays([pa.array(shard[chosen[cuts]], pa.int32()), names.take(pa.array(cuts)), _lists(bounds, names),
                                          _lists(bounds, size.astype(np.int32)), *lists], ["shard", "first", "terms", "sizes", "groups", "counts", "docs"])


class Piece:
    """A piece of a sorted run, read up to ``at``; ``number`` holds each term's number in the merged order."""

    def __init__(self, row: dict):
        self.terms = row["terms"].as_py()
        sizes, self.groups, self.counts, self.docs = (row[c].values.to_numpy() for c in ("sizes", "groups", "counts", "docs"))
        self.bounds = np.concatenate(([0], np.cumsum(sizes)))
        self.number = np.zeros(len(sizes), np.int64)
        self.at = self.sent = 0

    def read(self) -> tuple[np.ndarray, ...]:
        """The postings read since the last call."""
        part = slice(self.bounds[self.sent], self.bounds[self.at])
        number = np.repeat(self.number[self.sent:self.at], np.diff(self.bounds[self.sent:self.at + 1]))
        self.sent = self.at
        return number, self.groups[part], self.counts[part], self.docs[part]


def heap_merge(pieces: Iterable[Piece]) -> Iterator[tuple[list[bytes], tuple[np.ndarray, ...]]]:
    """Merges pieces that come in order of their first terms.

    Yields some terms, and for all their postings the term's place in that list, group, occurrences and documents.
    """
    heap, done, merged, waiting = [], [], [], 0
    pieces = iter(pieces)
    arriving = next(pieces, None)
    while heap or arriving:
        while arriving and (not heap or arriving.terms[0] <= heap[0][0]):
            heapq.heappush(heap, (arriving.terms[0], id(arriving), arriving))
            arriving = next(pieces, None)
        term, key, piece = heap[0]
        if not merged or merged[-1] != term:
            if waiting >= WINDOW:
                yield merged, _gathered(done + [p for *_, p in heap])
                done, merged, waiting = [], [], 0
            merged.append(term)
        piece.number[piece.at] = len(merged) - 1
        piece.at += 1
        waiting += 1
        if piece.at < len(piece.terms):
            heapq.heapreplace(heap, (piece.terms[piece.at], key, piece))
        else:
            heapq.heappop(heap)
            done.append(piece)
    if merged:
        yield merged, _gathered(done)


def _gathered(pieces: list[Piece]) -> tuple[np.ndarray, ...]:
    return tuple(np.concatenate(column) for column in zip(*(p.read() for p in pieces)))


def frequent_terms(terms: list[bytes], found: tuple[np.ndarray, ...], lang_of: np.ndarray, min_docs: int) -> pa.RecordBatch:
    """One row for each language and term in at least ``min_docs`` of its documents: its groups and their occurrences."""
    number, group, counts, docs = found
    lang = lang_of[group]
    order = np.lexsort((group, lang, number))
    number, group, lang, counts, docs = (v[order] for v in (number, group, lang, counts, docs))
    new_row = np.diff(number, prepend=-1).astype(bool) | np.diff(lang, prepend=-1).astype(bool)
    new = np.flatnonzero(new_row | np.diff(group, prepend=-1).astype(bool))
    counts, docs, group, row_at = np.add.reduceat(counts, new), np.add.reduceat(docs, new), group[new], np.flatnonzero(new_row[new])
    size = np.diff(np.append(row_at, len(new)))
    kept = np.add.reduceat(docs, row_at) >= min_docs
    inside = np.repeat(kept, size)
    bounds = np.concatenate(([0], np.cumsum(size[kept])))
    words = pa.array(terms, pa.binary()).take(pa.array(number[new[row_at[kept]]])).cast(pa.string())
    return pa.RecordBatch.from_arrays([pa.array(lang[new[row_at[kept]]], pa.int32()), words, _lists(bounds, group[inside].astype(np.int32)),
                                       _lists(bounds, counts[inside])], ["lang", "term", "groups", "counts"])


def count_terms(docs: DataFrame, names: list[tuple[str, str]], lang_of: np.ndarray, min_docs: int = MIN_DOCS) -> DataFrame:
    """(lang, term, groups, counts): the kept terms of every language; ``names`` are the (lang, source) groups."""
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    number = {name: k for k, name in enumerate(names)}

    def index(batches):
        block, held = [], 0
        for batch in batches:
            groups = np.array([number[name] for name in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())], np.int64)
            for table in postings(batch.column(2), groups):
                block.append(table)
                held += len(table)
                if held >= BLOCK:
                    block = [_summed(block)]
                    held = len(block[0])
                    if held >= BLOCK // 2:
                        yield from sorted_runs(block[0], shards)
                        block, held = [], 0
        if held:
            yield from sorted_runs(_summed(block), shards)

    def merge(batches):
        shard, row = None, None

        def pieces():
            """Pieces of one shard; the first piece of the next shard stays in ``row``."""
            nonlocal row
            while row is not None and row["shard"].as_py() == shard:
                yield Piece(row)
                row = next(rows, None)

        rows = (dict(zip(batch.schema.names, values)) for batch in batches for values in zip(*batch.columns))
        row = next(rows, None)
        while row is not None:
            shard = row["shard"].as_py()
            for terms, found in heap_merge(pieces()):
                yield frequent_terms(terms, found, lang_of, min_docs)

    sent = docs.select("lang", "source", "text").mapInArrow(index, RUN)
    return sent.repartition(shards, "shard").sortWithinPartitions("shard", "first").mapInArrow(merge, MERGED)


def share(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(UNIT * (count + 1) / total), exact for totals below 9 * 10**15: the division goes in three steps."""
    rest, found = counts + 1, 0
    for _ in range(3):
        rest = rest * 1000
        found, rest = found * 1000 + rest // total, rest % total
    return found + 1


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def add_corrections(total: np.ndarray, own: np.ndarray, bounds: np.ndarray, group: np.ndarray, counts: np.ndarray) -> None:
    """Adds to total[g, s] how the terms given change the distance of g from s, if else all groups lack all terms.

    ``own`` has each group's total, ``bounds`` cuts the postings by term.
    """
    empty = share(np.zeros(len(own), np.int64), own)
    # terms that one group has, as seen by a group that lacks them; equal counts go together
    height = int(counts.max()) + 1 if len(counts) else 1
    pairs, times = np.unique(group * height + counts, return_counts=True)
    for at in range(0, len(pairs), max(1, (1 << 20) // len(own))):
        part = slice(at, at + max(1, (1 << 20) // len(own)))
        g, repeats = pairs[part] // height, times[part, None]
        p, p0 = share(pairs[part] % height, own[g])[:, None], empty[g][:, None]
        np.add.at(total, g, repeats * (distance(p, empty) - distance(p0, empty)))
        np.add.at(total.T, g, repeats * (distance(empty, p) - distance(empty, p0)))
    # terms that both have: replace the two one-sided corrections
    size = np.diff(bounds)
    p, p0 = share(counts, own[group]), empty[group]
    ends = np.cumsum(size)
    steps = np.searchsorted(np.cumsum(size * size), np.arange(0, int((size * size).sum()) + (1 << 20), 1 << 20), "right")
    for low, high in zip(np.unique(np.append(0, steps))[:-1], np.unique(np.append(0, steps))[1:]):
        m = size[low:high]
        left = np.repeat(np.arange(ends[low] - size[low], ends[high - 1]), np.repeat(m, m))
        start = np.repeat(ends[low:high] - m, m * m)
        right = start + np.arange(len(left)) - np.repeat(np.cumsum(m * m) - m * m, m * m) - (left - start) * np.repeat(m, m * m)
        a, b, a0, b0 = p[left], p[right], p0[left], p0[right]
        np.add.at(total, (group[left], group[right]), distance(a, b) - distance(a, b0) - distance(a0, b) + distance(a0, b0))


def _pair_corrections(batches, members: dict[int, np.ndarray], own: np.ndarray):
    """(a, b, value): summed corrections of the groups of each language."""
    totals = {}
    for batch in batches:
        langs, lists, counts = batch.column(0).to_numpy(), batch.column(1), batch.column(2)
        for lang in np.unique(langs):
            rows = pa.array(np.flatnonzero(langs == lang))
            groups, n = lists.take(rows), counts.take(rows)
            here = members[lang]
            total = totals.setdefault(lang, np.zeros((len(here), len(here)), np.int64))
            offsets = groups.offsets.to_numpy()
            add_corrections(total, own[here], offsets, np.searchsorted(here, groups.values.to_numpy()), n.values.to_numpy())
    for lang, total in totals.items():
        a, b = np.nonzero(total)
        here = members[lang].astype(np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(here[a]), pa.array(here[b]), pa.array(total[a, b])], ["a", "b", "value"])


def _exact(expression: str) -> F.Column:
    return F.expr(expression.replace("UNIT", f"cast({UNIT} as decimal(10,0))"))


def divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank) over all whole texts of ``docs``.

    A term is a run of ASCII letters and other than ASCII characters, with only
    ASCII letters lower-cased. A language keeps the terms found in at least
    ``min_docs`` of its documents. A group's share of a term is
    1 + floor(10**9 * (occurrences + 1) / (all occurrences + terms)), and p
    differs from q by floor((p - q)**2 / q). Part ``pair`` has that sum over all
    terms for every other source, part ``term`` the ``top`` terms that the
    source uses more than its language. Larger values rank first, equal ones by
    item. Null texts, languages and sources are empty strings; repeated rows
    count each time; groups without terms are compared too (value 0 where the
    language has no terms); an empty table has no rows.
    """
    spark = docs.sparkSession
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    names = sorted((r["lang"], r["source"]) for r in docs.select("lang", "source").distinct().collect())
    langs = sorted({lang for lang, _ in names})
    lang_of = np.array([langs.index(lang) for lang, _ in names], np.int64)
    folder = new_run_dir(spark, "source-divergence")
    count_terms(docs, names, lang_of, min_docs).write.parquet(folder)
    terms = spark.read.schema(MERGED).parquet(folder)
    each = terms.select("lang", "term", F.aggregate("counts", F.lit(0).cast("long"), lambda a, n: a + n).alias("total"),
                        F.explode(F.arrays_zip("groups", "counts")).alias("x")).select("lang", "term", "total", F.col("x.groups").alias("group"), F.col("x.counts").alias("n"))
    kept, used = np.zeros(len(langs), np.int64), np.zeros(len(names), np.int64)
    for r in terms.groupBy("lang").count().collect():
        kept[r["lang"]] = r["count"]
    for r in each.groupBy("group").agg(F.sum("n").alias("n")).collect():
        used[r["group"]] = r["n"]
    own = used + kept[lang_of]
    whole = np.bincount(lang_of, used, len(langs)).astype(np.int64) + kept if names else kept
    sizes = spark.createDataFrame([(k, int(lang_of[k]), *names[k], int(own[k]), int(whole[lang_of[k]]), int(kept[lang_of[k]])) for k in range(len(names))],
                                  "group int, code int, lang string, source string, own long, whole long, kept long")

    p = _exact("1 + (UNIT * cast(n + 1 as decimal(19,0))) div own").alias("p")
    q = _exact("1 + (UNIT * cast(total + 1 as decimal(19,0))) div whole").alias("q")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    # the driver holds the list of groups already, so it is small enough to broadcast
    apart = (each.drop("lang").join(F.broadcast(sizes), "group").select("lang", "source", F.col("term").alias("item"), p, q).where("p > q")
             .select("lang", "source", F.lit("term").alias("part"), "item", F.expr("((p - q) * (p - q)) div q").alias("value"))
             .withColumn("rank", rank).where(F.col("rank") <= top))

    members = {k: np.flatnonzero(lang_of == k) for k in range(len(langs))}
    moved = (terms.select("lang", "groups", "counts").mapInArrow(partial(_pair_corrections, members=members, own=own), "a int, b int, value long")
             .groupBy("a", "b").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("moved")))
    empty = F.when(F.col("own") > 0, _exact("1 + UNIT div own")).otherwise(1)
    left = sizes.select("code", "lang", "source", F.col("group").alias("a"), "kept", empty.alias("p"))
    right = sizes.select("code", F.col("source").alias("item"), F.col("group").alias("b"), empty.alias("q"))
    pairs = (left.join(right, "code").where("a != b").join(moved, ["a", "b"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item",
                     (F.expr("cast(((p - q) * (p - q)) div q as decimal(19,0)) * kept") + F.coalesce("moved", F.lit(0))).cast("long").alias("value"))
             .withColumn("rank", rank))
    return pairs.unionByName(apart)


def run_source_divergence(spark: SparkSession, path: str) -> DataFrame:
    """Differences between the sources of the documents under ``path``."""
    return divergence(read_table(spark, path, "documents"))
