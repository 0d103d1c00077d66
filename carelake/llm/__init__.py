"""Preparation of text corpora for language-model training.

Each module holds one operator: quality rules with an n-gram model, licence
scans, token files, personal data, source mixing, web archives, URL filters,
benchmark decontamination, a quality classifier, SimHash near-duplicates,
repeated lines, differences between sources and fill-in-the-middle.
Every operator takes and returns Spark DataFrames; nothing outside this
subpackage depends on it.
"""
