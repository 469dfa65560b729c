"""Jobs over the tables of a dataset folder: ``job(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.llm.decontamination import benchmark_overlaps
from devpulse.llm.lexical_search import best_documents
from devpulse.llm.mixing import mix_sources
from devpulse.llm.near_duplicates import near_duplicate_groups
from devpulse.llm.quality import judge_quality
from devpulse.llm.repeated_bytes import remove_repeated_bytes
from devpulse.llm.repeated_words import remove_repeated_passages
from devpulse.llm.resharding import reshard
from devpulse.llm.secret_scan import KINDS, scan_secrets
from devpulse.llm.token_alignment import align_tokens
from devpulse.llm.vector_links import linked_vectors
from devpulse.sources.tables import read_table


def documents_without_repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without 200-byte strings that the corpus repeats."""
    out = remove_repeated_bytes(read_table(spark, tables_dir, "documents"), length=200)
    return out.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's counts, and whether quality rules keep it."""
    judged = judge_quality(read_table(spark, tables_dir, "documents"), carry=["doc_id"])
    first = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select("document.doc_id", *first, "n_lines", "n_capitals", "n_marks", "distance")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of near duplicates by four-word shingles, and whether it is the one to keep."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"), size=4)
    return groups.select("document.doc_id", "n_shingles", "component_id", "kept")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many credentials each document seems to hold, and where."""
    found = scan_secrets(read_table(spark, tables_dir, "documents"), carry=["doc_id"])

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    known = F.filter("spans", lambda s: s["kind"] != "random")
    *base, found_by_tokens = map(count, KINDS)
    return found.select("document.doc_id", *base, F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"), found_by_tokens)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix by weights 1, 2, 3 takes from each document, three passes at most."""
    mix = mix_sources(read_table(spark, tables_dir, "documents"), [1, 2, 3], most_epochs=3, carry=["doc_id"])
    return mix.select("document.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard, of eight with nearly equal bytes, that each document moves to from its source's."""
    placed = reshard(read_table(spark, tables_dir, "documents"), shards=8, old="source", carry=["doc_id", "text"])
    crc = F.crc32(F.coalesce("document.text", F.lit("")).cast("binary")).alias("text_crc32")
    return placed.select("document.doc_id", "size", crc, F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "old_shard")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the items."""
    found = benchmark_overlaps(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "item_id", "n_compared", "n_agree", "begin")


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without 35-word passages that the corpus repeats."""
    out = remove_repeated_passages(read_table(spark, tables_dir, "documents"), length=35)
    return out.withColumn("kept_sha256", F.sha2(F.col("kept").cast("binary"), 256)).drop("kept")


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vector's group of similar vectors with its label, and whether it is the one to keep."""
    groups = linked_vectors(read_table(spark, tables_dir, "embeddings"), least=0.93)
    return groups.select("vector.vec_id", "n_links", "component_id", "kept")


def tokenizer_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two public vocabularies line up in each document; ``TOKENIZER_DIR`` names their folder."""
    folder = os.environ["TOKENIZER_DIR"]
    files = os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model")
    return align_tokens(read_table(spark, tables_dir, "documents"), *files, carry=["doc_id"]).select("document.doc_id", "*").drop("document")


def documents_for_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return best_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
