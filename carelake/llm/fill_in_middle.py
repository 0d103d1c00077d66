"""Documents rearranged so that a model learns to fill in a missing middle.

A text is cut at two line ends into prefix, middle and suffix, and written with
marks as prefix-suffix-middle or suffix-prefix-middle. To find the cuts, texts
are seen as one run of bytes in blocks of fixed size. Two Fenwick trees over the
blocks hold how many lines end and how many code points begin in each; a
binary-lifting descent finds the block where a given line ends and the code
points before it, and only that block is then searched. All cuts of a batch
descend together.

Where to cut and which form to use come from hashes of the seed and the
document's id, so every run and every machine decides alike.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.texts import slices
from carelake.tables import read_table

BLOCK = 256
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = f"{PREFIX}|{SUFFIX}|{MIDDLE}"


def fenwick(counts: np.ndarray) -> np.ndarray:
    """Tree over block counts: entry i (from 1) is the sum of the lowbit(i) blocks that end with block i."""
    total = np.concatenate(([0], np.cumsum(counts)))
    at = np.arange(len(counts) + 1)
    return total - total[at - (at & -at)]


class LineIndex:
    """Line ends and code points of a run of bytes, found through one tree each over its blocks."""

    def __init__(self, data: np.ndarray, block: int = BLOCK):
        size = (len(data) // block + 1) * block
        ends, points = np.zeros(size, bool), np.zeros(size, bool)
        ends[:len(data)], points[:len(data)] = data == 10, (data & 0xC0) != 0x80
        self.block, self.marks = block, (ends.reshape(-1, block), points.reshape(-1, block))
        self.trees = [fenwick(m.sum(1)) for m in self.marks]

    def _pieces(self, rows: int) -> list[slice]:
        """Cuts a request, so that at most some megabytes of blocks are looked at together."""
        step = max(1, (1 << 20) // self.block)
        return [slice(k, k + step) for k in range(0, rows, step)]

    def before(self, positions: np.ndarray) -> np.ndarray:
        """Line ends and code points before each byte position (two rows)."""
        found = np.zeros((2, len(positions)), np.int64)
        at = positions // self.block
        while at.any():
            found += [tree[at] for tree in self.trees]
            at = at - (at & -at)
        column = np.arange(self.block)
        for part in self._pieces(len(positions)):
            near = column < (positions[part] % self.block)[:, None]
            for k, marks in enumerate(self.marks):
                found[k, part] += (marks[positions[part] // self.block] & near).sum(1)
        return found

    def points_to_line_end(self, wanted: np.ndarray) -> np.ndarray:
        """Code points up to and including each wanted line end, which are numbered from 1."""
        units, points = self.trees
        block, unit, point = (np.zeros(len(wanted), np.int64) for _ in range(3))
        step = 1 << (len(units) - 1).bit_length()
        while step:  # take every step that stays before the wanted line end
            ahead = np.minimum(block + step, len(units) - 1)
            go = (block + step < len(units)) & (unit + units[ahead] < wanted)
            block, unit, point = block + step * go, unit + units[ahead] * go, point + points[ahead] * go
            step >>= 1
        for part in self._pieces(len(wanted)):
            inside = np.cumsum(self.marks[0][block[part]], 1) < (wanted - unit)[part, None]
            point[part] += (self.marks[1][block[part]] & inside).sum(1) + 1
        return point


def cut_points(data: np.ndarray, offsets: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Lines of each text, and the code points before its two cuts (three rows); a hash names a cut by its remainder."""
    index = LineIndex(data)
    ends, points = index.before(offsets)
    filled = np.flatnonzero(np.diff(offsets) > 0)
    open_end = np.zeros(len(offsets) - 1, bool)
    open_end[filled] = data[offsets[filled + 1] - 1] != 10  # the last line may lack a line feed
    lines = np.diff(ends) + open_end
    found = [lines]
    for cut in np.sort([first % (lines + 1), second % (lines + 1)], 0):
        at = np.where(cut == lines, np.diff(points), 0)
        inner = np.flatnonzero((cut > 0) & (cut < lines))
        at[inner] = index.points_to_line_end(ends[inner] + cut[inner]) - points[inner]
        found.append(at)
    return np.stack(found)


def _cuts(text: str, first: Column, second: Column) -> Column:
    @F.arrow_udf("struct<n: long, a: long, b: long>")
    def cut(texts: pa.Array, h1: pa.Array, h2: pa.Array) -> pa.Array:
        h1, h2, parts, row = h1.to_numpy(zero_copy_only=False), h2.to_numpy(zero_copy_only=False), [np.zeros((3, 0), np.int64)], 0
        for data, offsets in slices(texts):
            end = row + len(offsets) - 1
            parts.append(cut_points(data, offsets, h1[row:end], h2[row:end]))
            row = end
        return pa.StructArray.from_arrays([pa.array(v) for v in np.concatenate(parts, 1)], ["n", "a", "b"])

    return cut(F.col(text), first, second)


def fill_in_middle(docs: DataFrame, seed: int = 7, percent: int = 100, suffix_first_percent: int = 50) -> DataFrame:
    """``docs`` with columns n (lines), form, prefix_chars, middle_chars and output (replaced if there).

    ``percent`` of the documents are rearranged; of these,
    ``suffix_first_percent`` have the form spm (suffix, prefix, middle), the
    others psm. The rest stay as they are (form plain, counts null), and so do
    empty texts and texts that hold a mark. A null text counts as empty. Rows
    with equal ids are cut alike; a null id counts as the word null. Texts of
    any length are cut whole; an empty table gives an empty table.
    """
    named = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("null"))), 256)
    h = [F.conv(F.substring(named, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]
    made = ("n", "form", "prefix_chars", "middle_chars", "output")
    others = [F.col(f"`{c}`") for c in docs.columns if c not in made]
    text = F.coalesce("text", F.lit(""))
    plain = (text == "") | text.rlike(MARKS) | (h[2] % 100 >= percent)
    form = F.when(plain, "plain").when(h[3] % 100 < suffix_first_percent, "spm").otherwise("psm")
    cut = docs.select(*others, form.alias("_form"), _cuts("text", h[0], h[1]).alias("_cut"))
    a, b = F.col("_cut.a").cast("int"), F.col("_cut.b").cast("int")
    prefix, middle = F.substring("text", F.lit(1), a), F.substring("text", a + 1, b - a)
    suffix = F.substring("text", b + 1, F.length("text"))
    output = (F.when(F.col("_form") == "plain", F.coalesce("text", F.lit("")))
              .when(F.col("_form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
              .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle)))
    moved = F.col("_form") != "plain"
    return cut.select(*others, F.col("_cut.n").alias("n"), F.col("_form").alias("form"),
                      F.when(moved, F.col("_cut.a")).alias("prefix_chars"), F.when(moved, F.col("_cut.b") - F.col("_cut.a")).alias("middle_chars"),
                      output.alias("output"))


def restored(output: str = "output", form: str = "form") -> Column:
    """The text before it was rearranged."""
    parts = F.split(output, MARKS, -1)
    return (F.when(F.col(form) == "plain", F.col(output))
            .when(F.col(form) == "psm", F.concat(parts[1], parts[3], parts[2]))
            .otherwise(F.concat(parts[2], parts[3], parts[1])))


def run_fill_in_middle(spark: SparkSession, path: str) -> DataFrame:
    """Every document under ``path`` rearranged, with digests of the output and of the text rebuilt from it."""
    docs = fill_in_middle(read_table(spark, path, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(), 256).alias("restored_sha256"))
