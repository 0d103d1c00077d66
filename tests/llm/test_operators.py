"""The corpus operators against brute-force versions, exact round trips and held-out accuracy, on small made-up rows."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from carelake.llm import (decontaminate, licenses, mixing, personal_data, quality_trees, simhash, texts, token_files,
                          url_rules, web_archives)

WORDS = "the of and river stone light under green house walks slowly before winter morning over seven quiet hills".split()
DOCS = "doc_id long, text string, lang string, source string, n_chars long, fp string"


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) + str(rng.randrange(3)) * (rng.random() < 0.2) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: plain ones, copies, near copies, and odd ones. The column fp clashes with a working name."""
    rng = random.Random(4)
    texts = [sentence(rng, rng.randrange(15, 90)) for _ in range(60)]
    texts += [texts[0]] * 5 + [texts[1] + " end"] + [None, "", " ", "\n\n", "a", "é" * 5000, "word " * 3000, "0" * 3000, "9.9." * 800, "\x00 x"]
    return [(k, t, [None, "en", "de"][k % 3], [None, "a", "b", "Z"][k % 4], 0, "own") for k, t in enumerate(texts)] + [(5, texts[5], "en", "a", 0, "own")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


def test_simhash_components_equal_brute_force(docs, rows):
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.cluster_documents(docs).collect()}
    prints = {k: int(f, 16) for k, (f, _) in got.items()}
    root = {k: k for k in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    root[a] = root[b] = min(root[a], root[b])
    assert {k: c for k, (_, c) in got.items()} == root
    assert got[next(k for k, t, *_ in rows if t is None)][0] == "0" * 16
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(root.values()))


def test_full_cells_are_compared_in_parts(spark, monkeypatch):
    """Made-up fingerprints that crowd into few cells, with tiles so small that every cell has many."""
    rng = random.Random(16)
    base = [rng.getrandbits(63) for _ in range(12)]
    values = sorted({b ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)) for b in base for _ in range(25)})
    monkeypatch.setattr(simhash, "TILE", 3)
    monkeypatch.setattr(simhash, "TILES_MET", 2)
    links = [tuple(r) for r in simhash.near_links(spark.createDataFrame([(v,) for v in values], "fp long")).collect()]
    groups = lambda pairs: {v: frozenset(g) for g in _joined(values, pairs) for v in g}
    assert groups(links) == groups([(a, b) for a in values for b in values if (a ^ b).bit_count() <= 3])


def _joined(values, pairs):
    group = {v: {v} for v in values}
    for a, b in pairs:
        if group[a] is not group[b]:
            group[a] |= group[b]
            for v in group[b]:
                group[v] = group[a]
    return list(group.values())


def test_spanning_links_keep_components():
    rng = np.random.default_rng(2)
    base = rng.integers(0, 1 << 63, 6, dtype=np.uint64)
    values = np.unique(np.concatenate([base ^ (np.uint64(1) << rng.integers(0, 64, 6, dtype=np.uint64)) for _ in range(30)]))
    a, b = simhash.spanning_links(values, values, 3, block=16)
    assert len(a) <= 2 * len(values)  # one for each place in the two tiles, not one for each pair
    label = {int(v): int(v) for v in values}
    full = dict(label)
    for _ in range(12):
        for x, y in zip(a.tolist(), b.tolist()):
            label[x] = label[y] = min(label[x], label[y])
        for x in full:
            full[x] = min(full[y] for y in full if (x ^ y).bit_count() <= 3)
    assert label == full


def test_mix_reaches_targets_and_caps(spark):
    rng = random.Random(3)
    data = [(k, sentence(rng, rng.randrange(1, 40)), "big" if k % 3 else rng.choice(["x", "y", None])) for k in range(3000)]
    got = mixing.mix_sizes(spark.createDataFrame(data, "doc_id long, text string, source string")).toPandas()
    totals = got.groupby(["source_size", "target"])["taken"].sum().reset_index()
    assert (got["taken"] <= 2 * got["size"]).all()
    assert abs(totals["target"].sum() - 1.5 * totals["source_size"].sum()) < 1e-6 * totals["target"].sum()
    assert (totals["taken"] - totals["target"]).abs().max() <= 40
    again = mixing.mix_sizes(spark.createDataFrame(data, "doc_id long, text string, source string")).toPandas()
    assert got.sort_values("doc_id").reset_index(drop=True).equals(again.sort_values("doc_id").reset_index(drop=True))


def test_token_files_hold_what_the_library_encodes(docs, rows):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER))
    got = sorted(map(tuple, token_files.tokenize_documents(docs).collect()), key=lambda r: r[1])
    start = 0
    for (doc_id, text, *_), found in zip(sorted(rows, key=lambda r: r[0]), got, strict=True):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        assert found == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


@pytest.mark.parametrize("cache_pieces", [0, 1000])
def test_a_column_of_texts_is_encoded_at_once(cache_pieces):
    """Made-up texts of odd white space, end marks and other scripts, encoded as the library does one by one."""
    encoder, rng = token_files.PieceEncoder(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER)), random.Random(8)
    parts = ["a", "be", " ", " ", " ", "  ", "\n", "\t", ".", "é", "漢字", "'s", "12", "<|endoftext|>", "\u00a0", "\x1c", "\u0120", "\u3000"]
    for _ in range(20):
        texts = [None, ""] + ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(50)]
        data, sizes = encoder.encode(pa.array(texts), 0, cache_pieces)
        found = np.split(np.frombuffer(data, encoder.dtype), np.cumsum(sizes)[:-1])
        assert [f.tolist() for f in found] == [encoder.tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for t in texts]


def test_edited_benchmark_passages_are_found(spark):
    rng = random.Random(6)
    items = [(k, sentence(rng, 40)) for k in range(8)] + [(90, None), (91, "short"), (0, None)]
    edited = items[3][1].replace("river", "rivre").upper()
    data = [(1, f"before {items[2][1]} after"), (2, f"x, {edited}!"), (3, sentence(rng, 300)), (4, None), (5, "short"), (6, "a Short, one"), (7, "shorter ashort")]
    docs, benchmark = spark.createDataFrame(data, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in decontaminate.find_leaks(docs, benchmark).collect()} == {(1, 2), (2, 3), (5, 91), (6, 91)}
    assert sorted(r["doc_id"] for r in decontaminate.drop_leaking_documents(docs, benchmark).collect()) == [3, 4, 7]


def test_blocks_of_a_benchmark_find_what_one_search_finds(spark, monkeypatch):
    rng = random.Random(8)
    items = [(k, sentence(rng, 12)) for k in range(7)]
    docs = spark.createDataFrame([(k, f"so {items[k % 9][1]} and" if k % 9 < 7 else "nothing") for k in range(40)], "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    search = lambda: (sorted(map(tuple, decontaminate.find_leaks(docs, benchmark).collect())), sorted(r["doc_id"] for r in decontaminate.drop_leaking_documents(docs, benchmark).collect()))
    whole = search()
    assert len(whole[0]) == 32 and whole[1] == [k for k in range(40) if k % 9 > 6]
    for size in (7, 3):
        monkeypatch.setattr(decontaminate, "BLOCK_ITEMS", size)
        assert search() == whole


def nearest(part, text):
    """Fewest edits between ``part`` and any part of ``text``, by the full table."""
    row = [0] * (len(text) + 1)
    for k, a in enumerate(part):
        new = [k + 1]
        for j, b in enumerate(text):
            new.append(min(row[j] + (a != b), row[j + 1] + 1, new[j] + 1))
        row = new
    return min(row)


def test_search_equals_measuring_every_passage():
    """Made-up items with more and fewer edits than allowed; what the search finds is what the full table finds."""
    rng = random.Random(12)
    items = [(k, sentence(rng, rng.randrange(3, 30))) for k in range(12)] + [(50, "two hills"), (51, "a")]
    index, found = decontaminate.PassageIndex(items), 0
    for _ in range(60):
        text = list(sentence(rng, 4) + " " + rng.choice(items)[1] + " " + sentence(rng, 4))
        for _ in range(rng.randrange(12)):
            at = rng.randrange(len(text))
            text[at:at + rng.randrange(2)] = rng.choice(["", "x", "yz", " "])
        text, want = decontaminate.folded("".join(text).encode()), {}
        for item, own in items:
            own = decontaminate.folded(own.encode())
            if len(own) < decontaminate.SHORTEST_ITEM:
                if f" {own} " in f" {text} ":
                    want[item] = 0
                continue
            near = [d for part in decontaminate.passages(own) if (d := nearest(part, text)) <= int(decontaminate.EDITS_PER_CHAR * len(part))]
            if near:
                want[item] = min(near)
        assert index.find(text) == want
        found += len(want)
    assert found > 20


def test_edit_distance_equals_the_full_table():
    rng = random.Random(7)
    for _ in range(200):
        pattern, text = ("".join(rng.choice("abc") for _ in range(rng.randrange(a, 20))) for a in (1, 0))
        row = [0] * (len(text) + 1)
        for i, p in enumerate(pattern, 1):
            last, row = row, [i]
            for j, t in enumerate(text, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (p != t)))
        bits = {c: sum(1 << k for k, p in enumerate(pattern) if p == c) for c in set(pattern)}
        assert decontaminate.edit_distance_within(bits, len(pattern), text) == min(row)


def test_licences_by_phrase_and_by_template(spark):
    data = [(1, "x Released under the MIT License."), (2, "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
             "that the following conditions are met:"), (3, "nothing of the kind"), (4, None), (5, "apache, license")]
    got = {r["doc_id"]: r for r in licenses.scan_licenses(spark.createDataFrame(data, "doc_id long, text string")).collect()}
    assert {k: r["labels"] for k, r in got.items()} == {1: "mit", 2: "bsd", 3: "", 4: "", 5: "apache"}
    assert (got[1]["first_word"], got[1]["n_base"], got[1]["score"], got[4]["n_words"]) == (4, 1, 1.0, 0)


def test_a_file_with_every_licence_gets_every_label(spark):
    """Made-up files: one holds all notices, others make the words of some licences common."""
    notices = "\n\n".join(t.text for t in licenses.TEMPLATES)
    mit = next(t.text for t in licenses.TEMPLATES if t.text.startswith("Permission is hereby granted"))
    third_party = "\n\n".join([mit, *(t.text for t in licenses.TEMPLATES if t.label in ("bsd", "mpl", "agpl"))])
    data = [(1, notices), (2, third_party)] + [(k, mit) for k in range(10, 40)]
    got = {r["doc_id"]: r["labels"].split(",") for r in licenses.scan_licenses(spark.createDataFrame(data, "doc_id long, text string")).collect()}
    assert set(got[1]) == {t.label for t in licenses.TEMPLATES} | set(licenses.BASE_PHRASES.values())
    assert set(got[2]) == {"mit", "bsd", "mpl", "agpl"} and got[10] == ["mit"]


def rule_table(spark, more=()):
    return spark.createDataFrame([*url_rules.SITE_RULES, *url_rules.PATTERN_RULES, *more], url_rules.RULE_COLUMNS)


def test_url_index_equals_trying_every_rule(spark):
    """Made-up rules and URLs from few words, so that wildcards, anchors and cut-off tokens all match now and then."""
    rng = random.Random(15)
    part = lambda: rng.choice(["ab", "abc", "b", "c1", "Shop", "x"])
    rules = [(f"r{k}", rng.choice(["block", "allow"]), rng.choice(["", "|", "^", "*"]) + part() + rng.choice(["/", "^", "*", ".", "-", ""]) + part()
              + rng.choice(["", "|", "^", "*"]), False) for k in range(120)]
    rules += [(f"{part()}.{part()}/{part()}".lower(), "block", f"{part()}.org/{part()}", True) for _ in range(10)]
    rules += [("none", "block", None, None), ("one bar", "allow", "|zz", None), rules[0]]
    urls = [f"http://{part()}.{part()}.org/" + rng.choice(["/", "-", "", "."]).join(part() for _ in range(rng.randrange(4))) for _ in range(400)]
    urls += ["http://" + part() for _ in range(20)]
    table = rule_table(spark, rules)
    made = url_rules.read_rules(table)
    assert len(made) == len({*rules, *url_rules.SITE_RULES, *url_rules.PATTERN_RULES}) - 1
    seen = set()
    for r in url_rules.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), table).collect():
        place = r["host"] + r["path"]
        want = url_rules.decide([m for m in made if re.search(m.expression, place if m.site else place.lower(), re.S)])
        assert {k: r[k] for k in want} == want, place
        seen.add(r["pattern"] or r["rule"])
    assert len(seen) > 15


def test_tokens_of_patterns_are_whole():
    tokens = lambda pattern: url_rules.make_rule("r", "block", pattern, False).tokens
    assert tokens("^Free^porn^") == ("free", "porn") and tokens("/wp-login.php|") == ("wp", "login", "php")
    assert tokens("shop/a*b/c1/d") == ("c1",) and tokens("|ads.") == ("ads",) and tokens("ads") == tokens("*") == ()


def test_many_url_rules(spark):
    """A made-up list of 100,000 rules; each URL still meets only the few that share its rarest words."""
    more = [(f"list {k}", "block", f"^tracker{k}^shop^", False) for k in range(100_000)]
    urls = [f"http://tracker{k}.shop.org/" for k in range(99_000, 101_000)]
    got = url_rules.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rule_table(spark, more)).collect()
    assert all(r["pattern"] == (f"list {99_000 + r['page_id']}" if r["page_id"] < 1000 else None) for r in got)
    index = url_rules.index_rules([url_rules.make_rule(*r) for r in more], {"shop": 2000})
    assert max(map(len, index.values())) == 1


def test_pattern_rules_ignore_case_and_site_rules_keep_paths(spark):
    urls = ["http://x.example.org/Casino/", "http://x.org/a/WP-Login.php", "http://a.example.com/EN/1", "http://x.org/CGI-bin/a"]
    got = url_rules.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rule_table(spark))
    assert [(r["rule"], r["pattern"], r["path"]) for r in got.orderBy("page_id").collect()] == [
        (None, "gambling", "/Casino/"), (None, "login page", "/a/WP-Login.php"), ("com/", None, "/EN/1"), (None, "script folder", "/CGI-bin/a")]


def test_url_rules(spark):
    urls = ["http://WWW.Example.com/en/1", "https://a.example.com/en/", "http://x.com/", "http://x.com", "http://x.net/es/2?q", None, "no url",
            "http://casino.example.org/", "http://notexample.com/en/", "http://x.org/cgi-bin/a"]
    got = url_rules.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rule_table(spark)).orderBy("page_id").collect()
    assert [r["rule"] for r in got] == ["www.example.com/en/", "example.com/en/", "com/", None, "net/es/", None, None, None, "com/", None]
    assert [r["verdict"] for r in got] == ["allow", "block", "allow", "allow", "block", "allow", "allow", "block", "allow", "block"]


def test_classifier_on_held_out_rows(spark):
    rng = random.Random(8)
    data = [(k, sentence(rng, 60) if k % 2 else " ".join(w + "###" for w in sentence(rng, 60).split()), k % 2) for k in range(600)] + [(999, None, None)]
    frame = spark.createDataFrame(data, "doc_id long, text string, quality int")
    got = quality_trees.score_documents(frame.select("doc_id", "text"), frame.select("doc_id", "quality")).toPandas().set_index("doc_id")
    held = got[got["held_out"]].drop(999, errors="ignore")
    assert len(held) > 60 and (held["predicted"] == held.index % 2).mean() > 0.95 and got["score"].between(0, 1).all()


# Made-up addresses and numbers; the card number is a well-known test number.
PRIVATE = "mail a.b@mail.example.com or +1 (017) 555-7713 from 192.0.2.17 with 4111 1111 1111 1111 now"


def private_text(rng):
    """Made-up spans of each kind in any order, between words."""
    digits = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    spans = [f"{rng.choice(WORDS)}.{digits(2)}@mail{digits(1)}.example.com", ".".join(str(rng.randrange(10, 255)) for _ in range(4)), digits(16),
             f"+1 ({digits(3)}) 555-{digits(4)}", f"+1 ({digits(3)}) 555-{digits(4)}"]
    return " ".join(f"{sentence(rng, rng.randrange(4, 12))} {s} {rng.choice(WORDS)}" for s in rng.sample(spans, 5))


def test_patterns_and_network_find_personal_data(spark):
    rng = random.Random(9)
    tagger = personal_data.train_tagger(spark.createDataFrame([(k, private_text(rng)) for k in range(250)], "doc_id long, text string"))
    data = [(1, PRIVATE), (2, None), (3, "river 017-555-2213 stone"), (4, "on 2024-01-02 for 12.50"), (5, "@" * 4000 + "1" * 4000)]
    got = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in personal_data.find_personal_data(spark.createDataFrame(data, "doc_id long, text string"), tagger).collect()}
    assert [(k, PRIVATE[a:b]) for k, a, b, pattern in got[1] if pattern] == [("email", "a.b@mail.example.com"), ("ip", "192.0.2.17"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (017) 555-7713")]
    assert got[3] == [("phone", 6, 18, False)] and not got[2] and not got[4] and not got[5]


def test_network_finds_most_numbers_in_spellings_without_a_pattern():
    rng = random.Random(10)
    tagger = personal_data.SpanTagger().fit(*personal_data.training_windows([private_text(rng) for _ in range(250)]))
    planted, caught = collections.Counter(), collections.Counter()
    for k in range(150):  # texts that taught nothing
        text = private_text(rng)
        text, spans = personal_data.other_spellings(text, personal_data.base_spans(text), k)
        known = personal_data.base_spans(text)
        added = personal_data.added_spans(tagger, [(text, known)])[0]
        planted.update(kind for kind, *_ in spans)
        caught.update(s[0] for s in spans if s in known or s in added)
        assert not any(a < end and start < b for _, start, end in added for _, a, b in known)
    share = {kind: caught[kind] / planted[kind] for kind in planted}
    assert min(share.values()) > 0.8, share


def test_long_lists_of_numbers_are_read_in_parts():
    """A made-up list without personal data, but for one phone number on the border of two parts."""
    rng = random.Random(11)
    tagger = personal_data.SpanTagger().fit(*personal_data.training_windows([private_text(rng) for _ in range(250)]))
    numbers = "".join(f"{rng.randrange(10, 99)}.{rng.randrange(10, 99)} " for _ in range(40_000))
    at = 50 * personal_data.PART - 5
    text = f"{numbers[:at - 16]} river stone at 017-555-2213 over {numbers[at:]}"
    start = text.index("017-555-2213")
    assert ("phone", start, start + 12) in personal_data.added_spans(tagger, [(text, [])])[0]
    addresses = "192.0.2.17 " * 100_000
    assert personal_data.stretches(addresses, personal_data.covered(addresses, personal_data.base_spans(addresses))) == []


def test_archives_round_trip(spark, tmp_path):
    page = b"HTTP/1.1 200 OK\r\nA: b\r\n\r\n" + b"payload " * 20
    version1 = [(b"http://a/", page), (b"http://b c/", page), (b"http://d/", b"tiny"), (b"http://e/", b"tiny")]
    record = lambda url, body, extra=b"": b"%s 192.0.2.1 20200102030405 text/html%s %d\n%s\n" % (url, extra, len(body), body)
    first = record(b"filedesc://1", b"1 0 x\nfields\n") + b"".join(record(*r) for r in version1)
    second = record(b"filedesc://2", b"2 0 x\nfields\n") + record(b"http://f/", page, b" 200 - - 0 x")
    (tmp_path / "1.arc").write_bytes(first)
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    (tmp_path / "2.arc.gz").write_bytes(pack.compress(second) + pack.flush())
    files = spark.createDataFrame([(str(tmp_path / n),) for n in ("1.arc", "2.arc.gz")], "path string")
    got = {r["target_uri"]: r for r in web_archives.read_warc(web_archives.convert_archives(files, str(tmp_path / "out"))).collect()}
    assert {u: r["record_type"] for u, r in got.items()} == {"http://a/": "response", "http://b c/": "revisit", "http://d/": "resource", "http://e/": "resource", "http://f/": "revisit"}
    assert got["http://f/"]["refers_to"] == got["http://a/"]["record_id"] and got["http://a/"]["date"] == "2020-01-02T03:04:05Z"
    assert got["http://f/"]["payload_digest"] == hashlib.sha256(b"payload " * 20).hexdigest()


def test_archived_payloads_by_page(spark, tmp_path):
    """Made-up pages in two archives, some with equal payloads; the first of equal long ones is kept, the others refer to it."""
    rng = random.Random(13)
    pages = {k: rng.choice([b"x" * 99, b"y" * 100, b"", "é".encode() * 60, str(k).encode() * 80]) for k in range(60)}
    for name, keys in (("1.arc", range(30)), ("2.arc", range(30, 60))):
        blocks = {k: b"HTTP/1.1 200 OK\r\nX-Page: %d\r\n\r\n" % k + pages[k] for k in keys}
        (tmp_path / name).write_bytes(b"filedesc://x 0 0 text/plain 2\n1\n\n" + b"".join(b"http://p/%d 192.0.2.1 20200102030405 text/html %d\n%s\n" % (k, len(b), b) for k, b in blocks.items()))
    files = spark.createDataFrame([(str(tmp_path / n),) for n in ("1.arc", "2.arc")], "path string")
    records = web_archives.read_warc(web_archives.convert_archives(files, str(tmp_path / "out")))
    got = web_archives.payloads_by_key(records, F.regexp_extract("http_headers", r"X-Page: (\d+)", 1).cast("long"))
    first = {page: k for k, page in reversed(pages.items())}
    want = {(k, len(p), hashlib.sha256(p).hexdigest(), *(("revisit", first[p]) if len(p) >= 100 and first[p] != k else ("response", None))) for k, p in pages.items()}
    assert {tuple(r) for r in got.collect()} == want
    none = web_archives.read_warc(web_archives.convert_archives(files.limit(0), str(tmp_path / "none")))
    assert web_archives.payloads_by_key(none, F.lit(1)).count() == 0


@pytest.mark.parametrize("empty", [False, True])
def test_every_stage_takes_odd_and_empty_tables(spark, docs, tmp_path, empty):
    spark.createDataFrame([(1, "river stone light under green house walks slowly")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    current = docs.limit(0) if empty else docs
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, current, str(tmp_path))
        assert name == "token_files" or result.columns == docs.columns
        result.write.parquet(str(tmp_path / name))
        current = spark.read.parquet(str(tmp_path / name))
    assert (current.count() == 0) == empty


def test_license_index_equals_trying_every_template():
    """Made-up files from pieces of notices and other words: the postings name the same licences as a try of each template."""
    rng = random.Random(14)
    index = licenses.LicenseIndex(licenses.TEMPLATES, licenses.BASE_PHRASES)
    index.weigh(1000, {k: rng.randrange(1000) for k in range(len(index.hashes))})
    labels = set()
    for _ in range(300):
        parts = [sentence(rng, rng.randrange(9)) for _ in range(4)]
        for t in rng.sample(licenses.TEMPLATES, 3):
            words = t.text.split()
            parts.insert(rng.randrange(4), " ".join(w for w in words[rng.randrange(3) * (rng.random() < 0.5):] if rng.random() > 0.04))
        words = licenses.split_words("\n".join(parts))
        hashes = np.array([texts.text_hash(w) for w in words], np.uint64)
        want = {}
        for t, own in enumerate(index.words):
            weight = {w: index.weight[int(np.searchsorted(index.hashes, texts.text_hash(w)))] for w in own}
            rarest = sorted(weight, key=lambda w: -weight[w])
            used = [w for w in rarest if w in words][:licenses.RAREST_WORDS]
            whole = sum(weight[w] for w in rarest[:max(len(used), 3)])
            for start in {p - at for p, v in enumerate(words) if v in used for at, o in enumerate(own) if o == v}:
                near = [w for w in used if any(start - licenses.DRIFT <= p - at <= start + licenses.DRIFT for p, v in enumerate(words) if v == w for at, o in enumerate(own) if o == w)]
                share, part = sum(weight[w] for w in near) / whole, range(max(0, start - licenses.DRIFT), start + len(own) + licenses.DRIFT)
                if share >= licenses.AGREEING_SHARE and all(any(words[p:p + len(x.split())] == x.split() for p in part) for x in licenses.TEMPLATES[t].phrases):
                    label = licenses.TEMPLATES[t].label
                    want[label] = max(want.get(label, 0), min(1.0, share))
        got = index.match(*index.known(hashes))
        assert got.keys() == want.keys() and all(abs(got[k] - want[k]) < 1e-6 for k in want)
        labels |= got.keys()
    assert len(labels) > 8
