"""Benchmark decontamination by pigeonhole edit matching.

Test items are cut into passages, and each passage into one piece more than
the edits allowed, so any copy within that budget holds at least one piece
unchanged. Pieces are also taken in pairs: were there two edits in every pair
(and one in a piece left over), the budget would be exceeded, so only hits whose
partner follows with at most one edit count. One automaton finds all pieces of
all passages in one pass over a document; around the hits that count, Myers'
bit-parallel algorithm measures the edit distance of the whole passage. An item
counts as leaked if one of its passages is found.

Texts are compared by their lower-cased words; ASCII punctuation and white
space only part them. Items of under 20 bytes are too short for edits and must
stand in a document as they are, as whole words. Null documents are empty; null
items and items without words are in no document. Repeated items are found once.

A large benchmark is searched in blocks of items, each in a pass of its own, so
a worker holds the automaton of one block.
"""

from __future__ import annotations

from itertools import islice

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.session import new_run_dir
from carelake.tables import read_table

EDITS_PER_CHAR = 0.08
PASSAGE_CHARS, SHORTEST_ITEM = 120, 20
BLOCK_ITEMS = 20_000  # of a benchmark, broadcast at once

_FOLD = bytes(c + 32 if 65 <= c < 91 else c if 48 <= c < 58 or 97 <= c < 123 or c > 127 else 32 for c in range(256))


def folded(text: bytes) -> str:
    """Words in lower case between single spaces; each byte is one character."""
    return b" ".join(text.translate(_FOLD).split()).decode("latin-1")


def passages(text: str, size: int = PASSAGE_CHARS) -> list[str]:
    """The text in parts of at least ``size`` characters (or whole), cut between words."""
    count = max(1, len(text) // size)
    cuts = [0] + [text.find(" ", k * len(text) // count) + 1 or len(text) for k in range(1, count)] + [len(text)]
    return [part for a, b in zip(cuts, cuts[1:]) if (part := text[a:b].strip())]


def follows(piece: str, text: str) -> bool:
    """Whether ``text`` begins with ``piece``, give or take one edit."""
    k = 0
    while k < len(piece) and k < len(text) and piece[k] == text[k]:
        k += 1
    rest = piece[k + 1:]
    return text.startswith(rest, k + 1) or text.startswith(rest, k) or text.startswith(piece[k:], k + 1)


def edit_distance_within(pattern: dict[str, int], length: int, text: str) -> int:
    """The fewest edits between the pattern and any part of ``text``; ``pattern``: each character's positions as bits."""
    mask, top = (1 << length) - 1, 1 << (length - 1)
    plus, minus, score = mask, 0, length
    best = length
    for char in text:
        equal = pattern.get(char, 0)
        vertical = equal | minus
        horizontal = (((equal & plus) + plus) ^ plus) | equal
        up = minus | (~(horizontal | plus) & mask)
        down = plus & horizontal
        if up & top:
            score += 1
        elif down & top:
            score -= 1
            if score < best:
                best = score
        up, down = (up << 1) & mask, (down << 1) & mask
        plus = down | (~(vertical | up) & mask)
        minus = up & vertical
    return best


class PassageIndex:
    """Pieces of all passages in one automaton, with what is needed to verify a hit."""

    def __init__(self, items: list[tuple[int, str]], edits_per_char: float = EDITS_PER_CHAR):
        self.passages: list[tuple[int, int, int, dict[str, int]]] = []
        pieces: dict[str, list[tuple[int, int, str, bool]]] = {}
        short: dict[str, list[int]] = {}
        for item, text in items:
            whole = folded((text or "").encode())
            if 0 < len(whole) < SHORTEST_ITEM:
                short.setdefault(f" {whole} ", []).append(item)
            for part in passages(whole) if len(whole) >= SHORTEST_ITEM else []:
                edits = int(edits_per_char * len(part))
                bits: dict[str, int] = {}
                for k, char in enumerate(part):
                    bits[char] = bits.get(char, 0) | 1 << k
                cuts = [k * len(part) // (edits + 1) for k in range(edits + 2)]
                for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    partner = part[b:cuts[k + 2]] if k % 2 == 0 and k < edits else part[cuts[k - 1]:a][::-1] if k % 2 else ""
                    pieces.setdefault(part[a:b], []).append((len(self.passages), a, partner, k % 2 == 0))
                self.passages.append((item, len(part), edits, bits))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, (len(piece), places))
        if pieces:
            self.automaton.make_automaton()
        self.short = ahocorasick.Automaton()
        for words, places in short.items():
            self.short.add_word(words, places)
        if short:
            self.short.make_automaton()

    def find(self, text: str) -> dict[int, int]:
        """Item ids with the smallest edit distance of a passage of theirs in the text."""
        near: dict[int, set[int]] = {}
        found = {item: 0 for _, items in (self.short.iter(f" {text} ") if len(self.short) else ()) for item in items}
        if self.passages:
            for last, (length, places) in self.automaton.iter(text):
                end, start = last + 1, last + 1 - length
                for passage, offset, partner, ahead in places:
                    reach = len(partner) + 1
                    beside = text[end:end + reach] if ahead else text[max(0, start - reach):start][::-1]
                    if follows(partner, beside):
                        near.setdefault(passage, set()).add(start - offset)
        for passage, starts in near.items():
            item, length, edits, bits = self.passages[passage]
            spans: list[list[int]] = []
            for start in sorted(starts):
                low, high = max(0, start - edits), start + length + edits
                if spans and low <= spans[-1][1]:
                    spans[-1][1] = high
                else:
                    spans.append([low, high])
            best = min(edit_distance_within(bits, length, text[low:high]) for low, high in spans)
            if best <= edits:
                found[item] = min(best, found.get(item, best))
        return found


def _blocks(benchmark: DataFrame):
    rows = ((r["item_id"], r["text"]) for r in benchmark.select("item_id", "text").toLocalIterator())
    while block := list(islice(rows, BLOCK_ITEMS)):
        yield block


def leaks_column(spark: SparkSession, items: list[tuple[int, str]], text: str = "text"):
    """An array of (item_id, distance) for the items found in each whole text."""
    shared = spark.sparkContext.broadcast(items)
    built: list[PassageIndex] = []

    @F.arrow_udf("array<struct<item_id:long,distance:int>>")
    def search(column: pa.Array) -> pa.Array:
        if not built:
            built.append(PassageIndex(shared.value))
        found = (built[0].find(folded(t.as_py() or b"")) for t in pc.cast(column, pa.binary()))
        return pa.array([[{"item_id": i, "distance": d} for i, d in sorted(f.items())] for f in found],
                        pa.list_(pa.struct([("item_id", pa.int64()), ("distance", pa.int32())])))

    return search(F.col(text))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, distance) for every benchmark item found in a document."""
    spark, parts = docs.sparkSession, []
    for items in _blocks(benchmark):
        leaks = docs.select("doc_id", F.explode(leaks_column(spark, items)).alias("leak")).select("doc_id", "leak.*")
        if parts or len(items) == BLOCK_ITEMS:  # written, as another block may follow
            parts.append(new_run_dir(spark, "benchmark-leaks"))
            leaks.write.parquet(parts[-1])
        else:
            return leaks
    return spark.read.schema("doc_id long, item_id long, distance int").parquet(*parts) if parts else spark.createDataFrame([], "doc_id long, item_id long, distance int")


def drop_leaking_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows in which no benchmark item is found."""
    spark = docs.sparkSession
    for items in _blocks(benchmark):
        docs = docs.where(F.size(leaks_column(spark, items)) == 0)
        if len(items) == BLOCK_ITEMS:
            path = new_run_dir(spark, "without-leaks")
            docs.write.parquet(path)
            docs = spark.read.parquet(path)
    return docs


def run_benchmark_leaks(spark: SparkSession, path: str) -> DataFrame:
    """Search every document under ``path`` for the items of its benchmark table."""
    return find_leaks(read_table(spark, path, "documents"), read_table(spark, path, "benchmark"))
