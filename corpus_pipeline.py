"""Prepares a training corpus from ``documents``, stage by stage.

Each stage takes the documents that its predecessor kept, written as Parquet
in between, and all but the last return their columns unchanged. Extra columns
of any name come along. Null and empty texts fail the quality rules, repeated
rows are reduced to one by the second stage, and an empty table gives an empty
result at every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from devpulse.llm.decontamination import without_benchmark
from devpulse.llm.mixing import mixed_documents
from devpulse.llm.near_duplicates import near_duplicate_groups
from devpulse.llm.quality import judge_quality
from devpulse.llm.resharding import sharded_documents
from devpulse.session import stored
from devpulse.sources.tables import read_table


def keep_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules.

    Those without text, under 50 words or mostly repetition go, and so do
    outliers for their language and source, where null is a value like any other.
    Repeated rows are judged alike.
    """
    return judge_quality(docs).where("kept").select("document.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id.

    Repeated rows are one group; rows without an id come last in this order.
    Null and empty texts are duplicates of nothing.
    """
    return near_duplicate_groups(docs).where("kept").select("document.*")


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that contain no benchmark item.

    Null and empty texts contain none. Repeated rows stay or go together.
    """
    return without_benchmark(docs, read_table(spark, tables_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, which may be never.

    Null is a source like any other. Documents without words add nothing to a
    source's size. Reruns agree, also on repeated rows.
    """
    return mixed_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The mix with the ``shard`` and ``slot`` of each document, which replace columns of these names.

    Shards are nearly equal in bytes. Null texts count as empty ones.
    """
    return sharded_documents(docs)


STAGES = [
    ("quality rules", keep_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", keep_uncontaminated),
    ("source mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a dataset folder."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
