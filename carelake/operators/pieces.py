"""Substring search through a table of three-letter pieces.

A text contains a phrase only if it has all of the phrase's pieces. The table
lists each piece with the keys of the rows that have it, in order of the pieces,
so a search reads the few row groups of its own pieces, keeps the keys that have
all of them, and compares the text of those rows alone. Phrases of less than
three letters have no piece and are compared with every text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.text import contains_ci

REST = 1 << 30  # more letters than a text can have


def pieces_of(text: str | Column) -> Column:
    """The different three-letter pieces of a text, lower-cased."""
    letters = F.regexp_extract_all(F.lower(text), F.lit("(?s)."), F.lit(0))
    pairs = F.zip_with(letters, F.slice(letters, 2, REST), lambda a, b: F.concat(a, b))
    return F.array_distinct(F.array_compact(F.zip_with(pairs, F.slice(letters, 3, REST), lambda a, b: F.concat(a, b))))


def write_pieces(rows: DataFrame, key: str, text: str, folder: str) -> DataFrame:
    """Write the (piece, key) table of a text column into a new folder and return it."""
    listed = rows.select(F.explode(pieces_of(text)).alias("piece"), key)
    # ranges over both columns spread a piece that most texts have over many files
    listed.repartitionByRange("piece", key).sortWithinPartitions("piece", key).write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def containing(rows: DataFrame, key: str, text: str, phrase: str, pieces: DataFrame | None = None) -> DataFrame:
    """Rows whose text contains ``phrase``, ignoring case; ``pieces`` (from :func:`write_pieces`) narrows the search.

    The table of pieces must cover all ``rows``; it may hold keys of others.
    """
    if pieces is not None:
        wanted = rows.sparkSession.range(1).select(pieces_of(F.lit(phrase))).first()[0]
        if wanted:
            found = pieces.where(F.col("piece").isin(wanted)).groupBy(key).agg(F.count_distinct("piece").alias("n"))
            rows = rows.join(found.where(F.col("n") == len(wanted)).select(key), key, "left_semi")
    return rows.where(contains_ci(text, phrase))
