"""Licence scans with a positional index of rare words.

The words of all licence templates form a small vocabulary with one list of
postings: the templates and positions at which each word stands. Spark counts how
many files hold each word. A file's licence words are looked up from the rarest
on, and their postings name the templates that may stand in it. Each place of a
template's rarest words votes for the position at which the template would have
to begin. Where enough of them agree on one position, the mandatory phrases must
stand there too. Fixed phrases name a licence wherever they stand.

A notice counts wherever and however often it stands in a file; of templates with
equal labels the best match gives the score. Repeated rows are scanned alike, and
texts of any length as a whole. Null texts count as empty. Words are ASCII letters and digits in lower case and all other
characters beyond ASCII.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm import texts
from carelake.tables import read_table

RAREST_WORDS = 12      # of each template, looked up in a file
AGREEING_SHARE = 0.6   # of the weight of a template's words looked up
DRIFT = 3              # words that a copy may have more or fewer before a place

BASE_PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


@dataclass(frozen=True)
class Template:
    label: str
    phrases: tuple[str, ...]
    text: str


# Notices by which common licences are granted, with the phrases that no copy may lack.
TEMPLATES = [
    Template("mit", ("mit license",), "Released under the MIT License"),
    Template("mit", ("permission is hereby granted free of charge",),
             "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
             "files (the \"Software\"), to deal in the Software without restriction"),
    Template("apache", ("apache license",), "Licensed under the Apache License, Version 2.0"),
    Template("gpl", ("gnu general public license",), "This work is licensed under the GNU General Public License, version 3"),
    Template("gpl", ("gnu general public license",),
             "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
             "as published by the Free Software Foundation"),
    Template("lgpl", ("gnu lesser general public license",),
             "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License"),
    Template("agpl", ("gnu affero general public license",),
             "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License"),
    Template("bsd", ("redistribution and use in source and binary forms",),
             "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    Template("isc", ("permission to use copy modify and",),
             "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    Template("mpl", ("mozilla public license",), "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    Template("cc-by-nc", ("cc by nc",), "Licensed under CC BY-NC 4.0"),
    Template("cc-by-sa", ("cc by sa",), "Licensed under CC BY-SA 4.0"),
    Template("cc0", ("cc0",), "To the extent possible under law, the author has waived all copyright under CC0 1.0 Universal"),
    Template("unlicense", ("released into the public domain",), "This is free and unencumbered software released into the public domain"),
]

WORD = texts.byte_class(bytes(c for c in range(256) if c > 127 or chr(c).isalnum()))


def split_words(text: str) -> list[str]:
    return re.findall("[0-9a-z\x80-\U0010ffff]+", text.lower())


def _file_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and each file's first word (n + 1)."""
    starts, ends, first = texts.runs(data, offsets, WORD)
    return texts.span_hashes(texts.LOWER[data], starts, ends), first


class LicenseIndex:
    """Template words with their weights, and for each template the positions its words stand at."""

    def __init__(self, templates: list[Template], phrases: dict[str, str]):
        self.templates, self.labels = templates, sorted(set(phrases.values()))
        self.words = [split_words(t.text) for t in templates]
        spoken = {w for words in self.words for w in words} | {w for p in phrases for w in p.split()} | {w for t in templates for p in t.phrases for w in p.split()}
        by_hash = {texts.text_hash(w): w for w in spoken}
        self.hashes = np.array(sorted(by_hash), np.uint64)
        ids = {by_hash[int(h)]: k for k, h in enumerate(self.hashes)}
        self.phrases = [([ids[w] for w in p.split()], label) for p, label in phrases.items()]
        self.required = [[[ids[w] for w in p.split()] for p in t.phrases] for t in templates]
        self.postings: dict[int, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
        for template, words in enumerate(self.words):
            for at, w in enumerate(words):
                self.postings[ids[w]][template].append(at)
        self.postings = {word: dict(places) for word, places in self.postings.items()}
        self.weight = np.ones(len(self.hashes))

    def weigh(self, n_files: int, holding: dict[int, int]) -> None:
        self.weight = np.array([np.log((1 + n_files) / (1 + holding.get(k, 0))) + 0.01 for k in range(len(self.hashes))])
        own = [sorted((self.weight[w] for w, places in self.postings.items() if t in places), reverse=True) for t in range(len(self.templates))]
        self.rarest = [np.concatenate(([0], np.cumsum(weights))) for weights in own]  # weight of each template's k rarest words

    def known(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of template words among a file's words, and which words they are."""
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        places = np.flatnonzero(self.hashes[at] == hashes)
        return places, at[places]

    def candidates(self, places: np.ndarray, words: np.ndarray, first: np.ndarray) -> set[int]:
        """Files that hold the rarest mandatory word of at least one template; no other file can match."""
        keys = {max((w for phrase in required for w in phrase), key=lambda w: self.weight[w]) for required in self.required}
        return set((np.searchsorted(first, places[np.isin(words, list(keys))], "right") - 1).tolist())

    def match(self, places: np.ndarray, words: np.ndarray) -> dict[str, float]:
        """Labels of the templates that a file's template words agree on, with the agreeing share of their weight."""
        here: dict[int, list[int]] = defaultdict(list)
        for place, word in zip(places.tolist(), words.tolist()):
            here[word].append(place)
        named: dict[int, list[int]] = defaultdict(list)
        for word in sorted(here, key=lambda w: -self.weight[w]):
            for template in self.postings.get(word, ()):
                if len(named[template]) < RAREST_WORDS:
                    named[template].append(word)
        at_place = dict(zip(places.tolist(), words.tolist()))
        found: dict[str, float] = {}
        for template, rare in named.items():
            whole = self.rarest[template][min(max(len(rare), 3), len(self.rarest[template]) - 1)]
            if sum(self.weight[w] for w in rare) < AGREEING_SHARE * whole:
                continue  # the template's rarest words are missing
            starts: dict[int, set[int]] = defaultdict(set)
            for word in rare:
                for place in here[word]:
                    for at in self.postings[word][template]:
                        starts[place - at].add(word)
            label = self.templates[template].label
            for start in starts:
                near = {w for d in range(-DRIFT, DRIFT + 1) for w in starts.get(start + d, ())}
                share = sum(self.weight[w] for w in near) / whole
                if share >= AGREEING_SHARE and share > found.get(label, 0) and self._has_phrases(template, start, here, at_place):
                    found[label] = min(1.0, float(share))
        return found

    def _has_phrases(self, template: int, start: int, here: dict[int, list[int]], at_place: dict[int, int]) -> bool:
        """Whether every mandatory phrase stands where the template would."""
        low, high = start - DRIFT, start + len(self.words[template]) + DRIFT
        return all(any(low <= p < high and all(at_place.get(p + k) == w for k, w in enumerate(phrase)) for p in here.get(phrase[0], ()))
                   for phrase in self.required[template])


def count_files(docs: DataFrame, index: LicenseIndex) -> tuple[int, dict[int, int]]:
    """How many files there are, and how many hold each template word."""
    def count(batches):
        total = np.zeros(len(index.hashes) + 1, np.int64)
        for batch in batches:
            for data, offsets in texts.slices(batch.column(0)):
                hashes, first = _file_words(data, offsets)
                places, words = index.known(hashes)
                file = np.searchsorted(first, places, "right") - 1
                total[:-1] += np.bincount(np.unique(file * len(index.hashes) + words) % len(index.hashes), minlength=len(index.hashes))
                total[-1] += len(offsets) - 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["word", "n"])

    rows = dict(map(tuple, docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n")).collect()))
    return rows.pop(len(index.hashes), 0), rows


def scan_licenses(docs: DataFrame, templates: list[Template] = TEMPLATES, phrases: dict[str, str] = BASE_PHRASES) -> DataFrame:
    """Licences of every row of (doc_id, text): places of the fixed phrases, all labels, and a score.

    score is 1 where a fixed phrase stands, else the largest share of a template's weight that agrees, else 0.
    """
    index = LicenseIndex(templates, phrases)
    index.weigh(*count_files(docs, index))
    shared = docs.sparkSession.sparkContext.broadcast(index)
    kinds = "n_words:long,n_base:long,first_word:long,last_word:long,base_labels:string,labels:string,score:double"

    def scan(data: np.ndarray, offsets: np.ndarray) -> list[dict]:
        index = shared.value
        hashes, first = _file_words(data, offsets)
        places, words = index.known(hashes)
        cuts = np.searchsorted(places, first)
        sequence = np.full(len(hashes) + 8, -1)
        sequence[places] = words
        hits: dict[int, list[tuple[int, str]]] = defaultdict(list)
        for phrase, label in index.phrases:
            at = places[words == phrase[0]]
            for k, word in enumerate(phrase):
                at = at[sequence[at + k] == word]
            file = np.searchsorted(first, at, "right") - 1
            for f, p in zip(file[at + len(phrase) <= first[file + 1]].tolist(), at[at + len(phrase) <= first[file + 1]].tolist()):
                hits[f].append((p - int(first[f]), label))
        candidates = index.candidates(places, words, first)
        rows = []
        for f in range(len(offsets) - 1):
            at = [p for p, _ in hits[f]] if f in hits else []
            base = {label for _, label in hits[f]} if f in hits else set()
            found = index.match(places[cuts[f]:cuts[f + 1]] - first[f], words[cuts[f]:cuts[f + 1]]) if f in candidates else {}
            rows.append({"n_words": int(first[f + 1] - first[f]), "n_base": len(at), "first_word": min(at, default=None), "last_word": max(at, default=None),
                         "base_labels": ",".join(sorted(base)), "labels": ",".join(sorted(base | found.keys())),
                         "score": 1.0 if base else max(found.values(), default=0.0)})
        return rows

    @F.arrow_udf(f"struct<{kinds}>")
    def measure(column: pa.Array) -> pa.Array:
        types = {"long": pa.int64(), "string": pa.string(), "double": pa.float64()}
        return pa.array([row for part in texts.slices(column) for row in scan(*part)],
                        pa.struct([(n, types[t]) for n, t in (k.split(":") for k in kinds.split(","))]))

    return docs.select("doc_id", measure("text").alias("found")).select("doc_id", "found.*")


def run_license_scan(spark: SparkSession, path: str) -> DataFrame:
    """Scan every document under ``path`` for licences."""
    return scan_licenses(read_table(spark, path, "documents").select("doc_id", "text"))
