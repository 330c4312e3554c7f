"""Corpus pipeline: from raw documents to balanced shards of a training mix.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame; ``run`` writes what a stage returns and
hands the written table to the next one.  All stages but the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktally.llm.common import quoted, saved, table
from clicktally.llm.decontaminate import drop_contaminated
from clicktally.llm.mix_sources import mix
from clicktally.llm.shards import sharded
from clicktally.llm.similar_texts import keep_one_of_each_group
from clicktally.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that score as toxic."""
    return drop_toxic(docs, table(spark, data_dir, "labels"))


def remove_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of copies and near copies."""
    return keep_one_of_each_group(docs)


def remove_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return drop_contaminated(docs, table(spark, data_dir, "benchmark"))


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents until every source has its share; small sources repeat."""
    return mix(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add to every document its size in bytes, its shard and its slot there."""
    new = ("size", "shard", "slot")
    return sharded(docs).select(*(f"doc.{quoted(c)}" for c in docs.columns if c.lower() not in new), *new)


STAGES = [
    ("toxicity", remove_toxic),
    ("similar texts", remove_similar),
    ("benchmark decontamination", remove_benchmark),
    ("source mix", mix_by_source),
    ("shards", assign_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; returns the documents with their shards."""
    docs = table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), "corpus")
    return docs
