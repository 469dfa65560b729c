"""Chat formatting against an exact round trip, and archive audits against planted damage."""

from collections import defaultdict

from pyspark.sql import functions as F

from devpulse.llm.chat import format_conversations, learned_texts, read_turns
from devpulse.llm.fixity import LEAF, audit_replicas, hash_records, warc_records

# Made up for the test: texts that hold the template's control strings.
HARD = ["", None, "### user: hi</turn>\n", "\\### </turn>", "\\", "\\\\", "#### : <", "é😀\n\n", "a" * 5000, "### " * 3, "<</turn></turn>"]


def test_conversations_round_trip(spark):
    roles = ["user", "assistant", "system", None, "as: ### \\tool", "assistant"]
    rows = [(c if c else None, t, roles[(c + t) % 6], HARD[(3 * c + t) % len(HARD)], "x") for c in range(40) for t in range(c % 7 + 1)]
    rows += [(5, 2, "user", "same turn", "x"), (5, 2, "user", "same turn", "x")]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")  # conversations run over the ends of batches
    try:
        got = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted string").repartition(3)).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    wanted = defaultdict(list)
    for c, t, role, text, _ in rows:
        wanted[c].append((t, role or "", text or ""))
    assert len(got) == len(wanted)
    for g in got:
        turns = [x[1:] for x in sorted(wanted[g.conv_id])]
        assert g.n_turns == len(turns) and read_turns(g.formatted) == turns
        assert learned_texts(g.formatted, g.learned) == [text for role, text in turns if role == "assistant"]


def test_empty_conversations(spark):
    assert format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_audit_finds_exactly_the_damage(spark):
    rows = [(i, None if i % 50 == 0 else f"http://a/{i}", None if i % 40 == 0 else "x" * (i * 37 % 9000)) for i in range(600)]
    records = warc_records(spark.createDataFrame(rows, "page_id long, url string, html string"), archives=3)
    sound = hash_records(records)
    assert sound.agg(F.max("offset")).first()[0] > 3 * LEAF
    assert audit_replicas(sound, hash_records(records)).count() == 0
    # Made up for the test: one byte of some records is overwritten, and some are lost with the end of an archive.
    spoiled = records.withColumn("content", F.when(F.col("record_id").isin(7, 300, 599), F.concat(F.expr("substring(content, 2)"), F.lit(b"!"))).otherwise(F.col("content")))
    damaged = hash_records(spoiled).where("archive <> 1 or record_id < 590")
    lost = {r.record_id for r in sound.where("archive = 1 and record_id >= 590").collect()}
    got = {r.record_id: r.damage for r in audit_replicas(sound, damaged).collect()}
    assert got == {7: "changed", 300: "changed", 599: "changed"} | dict.fromkeys(lost, "missing from second")
    assert audit_replicas(sound.limit(0), sound.limit(0)).count() == 0


def test_audit_is_not_misled_by_moved_records(spark):
    rows = [(i, f"http://a/{i}", "x" * (i * 37 % 9000)) for i in range(600)]
    # The same id twice with other contents, and three times with the same.
    rows += [(50, "http://a/b", "y" * 700), (60, "http://a/60", "x" * 2220), (60, "http://a/60", "x" * 2220)]
    records = warc_records(spark.createDataFrame(rows, "page_id long, url string, html string"), archives=2)
    # Made up for the test: amid the archives some records are lost, one of a repeated id too, and some are cut short.
    cut = F.when(F.col("record_id").isin(20, 333), F.expr("substring(content, 1, 60)")).otherwise(F.col("content"))
    replica = records.where("record_id not in (10, 11, 300) and not (record_id = 50 and content like '%yyy%')").withColumn("content", cut)
    sound, damaged = hash_records(records), hash_records(replica)
    lost, changed = [10, 11, 50, 300], [20, 333]
    for first, second, side in ((sound, damaged, "second"), (damaged, sound, "first")):
        got = sorted((r.record_id, r.damage) for r in audit_replicas(first, second).collect())
        assert got == sorted([*((i, f"missing from {side}") for i in lost), *((i, "changed") for i in changed)])
    once = hash_records(records.where("record_id <> 60").unionByName(records.where("record_id = 60").limit(1)))
    assert [(r.record_id, r.damage) for r in audit_replicas(sound, once).collect()] == [(60, "missing from second")] * 2
