"""Which rows come out of the pipeline, stage by stage and as a whole."""

import random
import re

import pytest

import corpus_pipeline

# Columns that share names with those that stages make.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _id string, _digest long, shard string, slot int, document int, kept int, `a.b` int"


def prose(r: random.Random, n: int) -> str:
    return " ".join("".join(r.choices("aeioustrnlm", k=r.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Invented documents: clean ones, junk, copies and near copies, and texts that hold a benchmark item."""
    r = random.Random(8)
    texts = {i: prose(r, r.randint(80, 200)) for i in range(300)}
    junk = {1000 + i: re.sub(r"(\w+)", r"\1$%&", prose(r, 100)) for i in range(10)} | {1100: None, 1101: "", 1102: "short", 1103: "again and " * 90}
    copies = {2000 + i: texts[i] for i in range(20)} | {2100 + i: texts[i] + " end" for i in range(20)}
    items = {i: prose(r, 20) for i in range(5)}
    leaks = {3000 + i: f"{prose(r, 80)} {items[i % 5].upper()} {prose(r, 80)}" for i in range(10)}
    out = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en", "web", 0, "x", 1, "old", 7, 0, 0, 0) for i, t in (texts | junk | copies | leaks).items()]
    spark.createDataFrame(rows, SCHEMA).repartition(4).write.parquet(f"{out}/documents.parquet")
    spark.createDataFrame(list(items.items()), "item_id long, text string").write.parquet(f"{out}/benchmark.parquet")
    return out


def test_only_clean_documents_come_out_once(spark, folder):
    out = corpus_pipeline.run(spark, folder)
    assert sorted(r.doc_id for r in out.select("doc_id").collect()) == list(range(300))
    assert out.columns == [c for c in spark.read.parquet(f"{folder}/documents.parquet").columns if c not in ("shard", "slot")] + ["shard", "slot"]
    assert out.select("shard", "slot").distinct().count() == 300


def test_stages_keep_columns_and_take_empty_tables(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns, name
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0, name
