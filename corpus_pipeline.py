"""From raw documents to token files for training, in five stages.

Each stage takes the documents that the one before it kept, and its result is
written before the next begins:

1. quality rules drop documents with too few or too repetitive words, or with a
   perplexity far outside their language's usual range;
2. of each group of near-duplicates, one document stays;
3. documents that hold benchmark passages go;
4. sources are mixed to their target weights, which drops or repeats documents;
5. the mix is written as token files, and their index is the result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from carelake.llm import decontaminate, mixing, perplexity, simhash, token_files
from carelake.session import new_run_dir
from carelake.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return perplexity.keep_good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints of three-word shingles link within three bits."""
    return simhash.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark table."""
    return decontaminate.drop_leaking_documents(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them."""
    return mixing.mix_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Position, length and checksum of each document in the token files."""
    return token_files.tokenize_documents(docs, cache_pieces=400_000)  # the workers still hold memory from earlier stages


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("source_mix", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir`` and return the index of the token files."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_run_dir(spark, "corpus-pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
