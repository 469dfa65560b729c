"""Checking replicas of web archives against each other with hash trees.

Every record is hashed where it is stored. Records are dealt to leaves by their
ids, so one that is lost or changes length doesn't disturb the leaves of those
stored behind it. Sixteen leaves make the next node, up to one root for each
archive. Replicas compare roots first and go down only where they differ, so
sound archives cost one comparison and damage is found by its branch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from devpulse.session import stored

#: Bytes of the largest archive that a leaf covers on average, at most, and children of a node.
LEAF, FAN = 1 << 18, 16


def warc_records(pages: DataFrame, archives: int) -> DataFrame:
    """Pages as WARC resource records: ``archive`` (0 to ``archives`` - 1), ``record_id`` and ``content``.

    Takes ``page_id``, ``url`` and ``html``; a null address or page is empty.
    """
    html = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    head = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"),
        F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "),
        F.coalesce("url", F.lit("")),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
        F.octet_length(html).cast("string"),
        F.lit("\r\n\r\n"),
    )
    content = F.concat(head.cast("binary"), html, F.lit(b"\r\n\r\n"))
    return pages.select(F.pmod(F.xxhash64("page_id"), F.lit(archives)).cast("int").alias("archive"), F.col("page_id").alias("record_id"), content.alias("content"))


def hash_records(records: DataFrame) -> DataFrame:
    """``archive``, ``record_id``, ``offset``, ``length`` and ``digest`` of records stored in order of their ids.

    Only these few bytes of a record are moved.
    """
    hashed = records.select("archive", "record_id", F.coalesce(F.octet_length("content"), F.lit(0)).cast("long").alias("length"), F.sha2("content", 256).alias("digest"))
    before = Window.partitionBy("archive").orderBy("record_id", "digest").rowsBetween(Window.unboundedPreceding, -1)
    return stored(hashed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0))), "record-hashes")


def _joined(*order: str) -> Column:
    """One digest of several, in order."""
    parts = F.array_sort(F.collect_list(F.struct(*order, F.coalesce("digest", F.lit("")).alias("digest"))))
    return F.sha2(F.array_join(F.transform(parts, lambda x: F.concat_ws(":", *(x[c].cast("string") for c in order), x["digest"])), ","), 256).alias("digest")


def _with_leaf(hashes: DataFrame, height: int) -> DataFrame:
    return hashes.withColumn("node", F.pmod(F.xxhash64("record_id"), F.lit(FAN**height)))


def hash_tree(hashes: DataFrame, height: int) -> list[DataFrame]:
    """Levels of ``archive``, ``node`` and ``digest``, leaves first; the last holds the roots."""
    levels = [stored(_with_leaf(hashes, height).groupBy("archive", "node").agg(_joined("record_id")), "hash-tree")]
    for _ in range(height):
        up = levels[-1].withColumn("child", F.col("node")).withColumn("node", F.floor(F.col("node") / FAN))
        levels.append(stored(up.groupBy("archive", "node").agg(_joined("child")), "hash-tree"))
    return levels


def _numbered(records: DataFrame, *same: str) -> DataFrame:
    """Number the records of each replica that are equal in some columns, in the order in which they are stored."""
    return records.withColumn("nth", F.row_number().over(Window.partitionBy("archive", *same, "replica").orderBy("offset", "digest")))


def audit_replicas(first: DataFrame, second: DataFrame) -> DataFrame:
    """Locate the records in which two replicas differ.

    Both take the columns that ``hash_records`` returns. Records are matched by
    their ids, wherever they are stored: one that only moved is sound. Of
    records that repeat an id, equal ones are matched first and the others in
    order. A null content differs from any other. Equal or empty replicas give
    an empty result.

    Returns ``archive``, ``offset`` (in the first replica that has the record),
    ``record_id`` and ``damage``: ``changed``, or ``missing`` from the first or
    second replica.
    """
    height, longest = 0, first.unionByName(second).agg(F.max("offset")).first()[0] or 0
    while longest // LEAF // FAN**height:
        height += 1
    trees = [hash_tree(x, height) for x in (first, second)]
    suspects: DataFrame | None = None
    for a, b in zip(*(reversed(tree) for tree in trees), strict=True):
        if suspects is not None:
            # Only children of nodes that differ are looked at.
            parents = suspects.withColumnRenamed("node", "parent")
            a, b = (x.withColumn("parent", F.floor(F.col("node") / FAN)).join(parents, ["archive", "parent"], "left_semi").drop("parent") for x in (a, b))
        both = a.join(b.withColumnRenamed("digest", "other"), ["archive", "node"], "full")
        suspects = stored(both.where(~F.col("digest").eqNullSafe(F.col("other"))).select("archive", "node"), "suspect-leaves")
    left, right = (_with_leaf(x, height).join(suspects, ["archive", "node"], "left_semi").withColumn("replica", F.lit(i)) for i, x in enumerate((first, second), 1))
    same = ["archive", "record_id", "digest", "nth"]
    alone = _numbered(left.unionByName(right), "record_id", "digest").groupBy(*same).agg(F.count(F.lit(1)).alias("n"), F.min("replica").alias("replica"), F.min("offset").alias("offset"))
    pairs = _numbered(alone.where("n = 1").drop("nth"), "record_id").groupBy("archive", "record_id", "nth")
    found = pairs.agg(F.min_by("offset", "replica").alias("offset"), F.count(F.lit(1)).alias("n"), F.min("replica").alias("replica"))
    damage = F.when(F.col("n") == 2, "changed").when(F.col("replica") == 1, "missing from second").otherwise("missing from first")
    return found.select("archive", "offset", "record_id", damage.alias("damage"))
