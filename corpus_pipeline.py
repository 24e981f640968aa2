"""From raw documents to training shards, in stages.

Each stage works on all documents that the one before it kept. Its result is written to the
shared folder and read again, so a lost executor costs at most the stage that runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratum.llm import benchmark_leaks, mixture, near_duplicates, quality, shards
from stratum.session import read_table, work_dir
from stratum.sources.tables import save_table

#: Shards of the finished corpus.
SHARDS = 64


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classes accept."""
    return quality.keep_good(docs, read_table(spark, sf_dir, "labels"))


def different_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.keep_one(docs)


def unleaked_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return benchmark_leaks.keep_clean(docs, read_table(spark, sf_dir, "benchmark"))


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as their source's target asks for."""
    return mixture.mix(docs)


def sharded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with the shard that each belongs to."""
    return shards.place(docs, shards.names(SHARDS))


STAGES = [
    ("quality", good_documents),
    ("near-duplicates", different_documents),
    ("benchmark leaks", unleaked_documents),
    ("mixture", mixed_documents),
    ("shards", sharded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs, folder = read_table(spark, sf_dir, "documents"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = save_table(stage(spark, docs, sf_dir), f"{folder}/stage-{number}")
    return docs
