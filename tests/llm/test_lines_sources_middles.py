"""Repeated lines, source comparison and fill-in-the-middle against brute-force versions on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelake.llm import fill_in_middle, repeated_lines, source_divergence

DOCS = "doc_id long, text string, lang string, source string, n long, n_lines string"
BLANK = " \t\n\v\f\r"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def rows():
    """Made-up documents whose lines repeat across and within them, odd texts, a repeated row, and clashing column names."""
    rng = random.Random(11)
    lines = ["".join(rng.choice("abcÄé日 \t") for _ in range(rng.randrange(1, 25))) for _ in range(60)]
    lines += ["  Terms and Conditions\t", "terms and conditions", "TERMS and conditions\r", "ÄRGER und anderes", "ärger und anderes"]
    texts = ["\n".join(rng.choice(lines) for _ in range(rng.randrange(1, 12))) + "\n" * rng.randrange(3) for _ in range(150)]
    texts += [None, "", "\n", "\n\n", " ", "<P> is a mark", "a<S", "x" * 70_000, "long line, many times\n" * 9000, "no line feed at the end", "é" * 300 + "\n" + "日本\n" * 400]
    out = [(k, t, [None, "en", "de"][k % 3], [None, "a", "b", "Z", "日"][k % 5], k, "own") for k, t in enumerate(texts)]
    return out + [out[3]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(5)


def without_repeats(rows):
    key = lambda line: lower(line.strip(BLANK))
    holders = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or len(holders[key(x)]) == 1 or min(holders[key(x)]) == doc_id]
        yield doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)


@pytest.mark.parametrize("limit", [repeated_lines.FILTER_LIMIT, 0])
def test_repeated_lines_match_brute_force(docs, rows, limit):
    got = repeated_lines.drop_repeated_lines(docs, filter_limit=limit)
    assert got.columns == ["doc_id", "text", "lang", "source", "n", "n_lines", "n_dropped"]
    assert sorted(tuple(r) for r in got.select("doc_id", "text", "n_lines", "n_dropped").collect()) == sorted(without_repeats(rows))


def test_rows_without_id_are_the_last_document(spark):
    data = [(None, "one line for all\nmine alone here"), (4, "one line for all"), (None, "mine alone here")]
    got = repeated_lines.drop_repeated_lines(spark.createDataFrame(data, "doc_id long, text string"))
    assert sorted((r["doc_id"] or 99, r["text"]) for r in got.collect()) == [(4, "one line for all"), (99, "mine alone here"), (99, "mine alone here")]


def test_no_repeated_value_is_missing_from_the_second_filter():
    rng = np.random.default_rng(3)
    seen, values = repeated_lines.SeenTwice(5000), rng.integers(0, 1 << 32, 5000, np.uint32)
    seen.add(values)
    seen.add(values[:500])
    found = lambda low: np.logical_and(*(seen.twice[p] for p in repeated_lines._places(low, len(seen.twice))))
    assert found(values[:500]).all() and found(values[500:]).mean() < 0.2


def test_only_suspected_repeats_are_shuffled(spark):
    rows = [(k, f"a line that only document {k} has\nand one that all have") for k in range(4000)]
    found = repeated_lines.suspects(spark.createDataFrame(rows, "doc_id long, text string")).groupBy("line").count()
    assert found.where("count = 4000").count() == 1 and found.count() < 200


def test_middles_match_brute_force(docs, rows):
    got = fill_in_middle.fill_in_middle(docs).withColumn("back", fill_in_middle.restored())
    assert got.columns == ["doc_id", "text", "lang", "source", "n_lines", "n", "form", "prefix_chars", "middle_chars", "output", "back"]
    found = {r["doc_id"]: r for r in got.collect()}
    for doc_id, text, *_ in rows:
        text, r = text or "", found[doc_id]
        units = re.findall(r"[^\n]*\n|[^\n]+", text)
        h = [int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[8 * k:8 * k + 8], 16) for k in range(4)]
        a, b = sorted(x % (len(units) + 1) for x in h[:2])
        prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
        assert (r["n"], r["back"]) == (len(units), text)
        if not text or re.search("<[PSM]>", text):
            assert (r["form"], r["prefix_chars"], r["output"]) == ("plain", None, text)
        else:
            spm = h[3] % 100 < 50
            assert (r["form"], r["prefix_chars"], r["middle_chars"]) == ("spm" if spm else "psm", len(prefix), len(middle))
            assert r["output"] == (f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}")


@pytest.mark.parametrize("block", [1, 7, 256])
def test_line_index_finds_every_line_end(block):
    text = "ab\n\n日本語\né" * 50 + "\n" * 20 + "x" * 600 + "\n"
    data = np.frombuffer(text.encode(), np.uint8)
    index = fill_in_middle.LineIndex(data, block)
    ends = [k + 1 for k, c in enumerate(text) if c == "\n"]
    assert index.points_to_line_end(np.arange(1, len(ends) + 1)).tolist() == ends
    cuts = np.array([len(text[:k].encode()) for k in range(len(text) + 1)])
    assert index.before(cuts).tolist() == [[text[:k].count("\n") for k in range(len(text) + 1)], list(range(len(text) + 1))]


def compared(rows, min_docs=3, top=200):
    """The comparison of sources, term by term and pair by pair."""
    used, held = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        words = [lower(w) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        used[lang or "", source or ""].update(words)
        held[lang or ""].update(set(words))
    apart = lambda p, q: (p - q) * (p - q) // q
    for lang in {lang for lang, _ in used}:
        terms = [w for w, n in held[lang].items() if n >= min_docs]
        groups = {source: used[name, source] for name, source in used if name == lang}
        groups[None] = sum(groups.values(), Counter())
        p = {}
        for source, counts in groups.items():
            total = sum(counts[w] for w in terms) + len(terms)
            p[source] = {w: 1 + 10**9 * (counts[w] + 1) // total for w in terms}
        for g in groups.keys() - {None}:
            pairs = [(s, sum(apart(p[g][w], p[s][w]) for w in terms)) for s in groups if s not in (g, None)]
            words = [(w, apart(p[g][w], p[None][w])) for w in terms if groups[g][w] and p[g][w] > p[None][w]]
            for part, found, last in (("pair", pairs, len(pairs)), ("term", words, top)):
                ranked = sorted(found, key=lambda x: (-x[1], x[0].encode()))[:last]
                yield from ((lang, g, part, item, value, k + 1) for k, (item, value) in enumerate(ranked))


def test_source_divergence_matches_brute_force(docs, rows, monkeypatch):
    for name, small in (("BLOCK", 50), ("PIECE", 3), ("WINDOW", 20)):  # many runs, cut into many pieces
        monkeypatch.setattr(source_divergence, name, small)
    rows = rows + [(900 + k, None, "xx", f"empty{k}", 0, "") for k in range(3)]
    table = docs.unionByName(docs.sparkSession.createDataFrame(rows[-3:], DOCS))
    assert sorted(tuple(r) for r in source_divergence.divergence(table).collect()) == sorted(compared(rows))
    few = source_divergence.divergence(table, min_docs=1, top=4)
    assert sorted(tuple(r) for r in few.collect()) == sorted(compared(rows, 1, 4))


def test_shares_are_exact_for_large_counts():
    counts, totals = np.array([0, 1, 10**12, 7 * 10**15]), np.array([1, 3, 10**13 + 7, 8 * 10**15 + 1])
    assert source_divergence.share(counts, totals).tolist() == [1 + 10**9 * (int(c) + 1) // int(t) for c, t in zip(counts, totals)]


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert repeated_lines.drop_repeated_lines(none).count() == 0
    assert fill_in_middle.fill_in_middle(none).select(F.length("output")).count() == 0
    assert source_divergence.divergence(none).count() == 0
