"""Moving documents from old shards to new ones of equal size, with the fewest bytes moved.

The bytes that old shards hold and new ones are to hold form a flow network:
staying costs nothing, moving costs a byte for a byte. The cheapest flow says
how much goes from where to where. Blocks of documents carry it, or the files of
a stored table. Only files with moving documents are written anew.

The largest old shards become the new ones. All others have to move whole, so
they are one node of the network, which thus has a fixed size however many old
shards there are.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from devpulse.session import scratch_path, stored

#: Blocks that the documents of a node of the network are cut into. The plan has a row for each node and block.
BLOCKS = 2048


def cheapest_flow(held: list[int], room: list[int], cost: list[list[int]]) -> np.ndarray:
    """Bytes to send from each old shard to each new one, at the least total cost.

    ``cost[i][j]`` is the cost of a byte. Successive shortest paths: each pass
    sends what it can along the cheapest way from an old shard with bytes left
    to a new one with room, which may take back what an earlier pass sent.
    There must be room for everything.
    """
    left, room, price = np.array(held, np.int64), np.array(room, np.int64), np.array(cost, float)
    flow = np.zeros(price.shape, np.int64)
    while left.any():
        to_old, to_new = np.where(left > 0, 0.0, np.inf), np.full(len(room), np.inf)
        sender, returned = np.full(len(room), -1), np.full(len(left), -1)
        while True:
            ways = to_old[:, None] + price
            nearer = ways.min(axis=0) < to_new
            sender[nearer], to_new[nearer] = ways.argmin(axis=0)[nearer], ways.min(axis=0)[nearer]
            ways = np.where(flow > 0, to_new - price, np.inf)
            nearer = ways.min(axis=1) < to_old
            if not nearer.any():
                break
            returned[nearer], to_old[nearer] = ways.argmin(axis=1)[nearer], ways.min(axis=1)[nearer]
        last = j = int(np.where(room > 0, to_new, np.inf).argmin())
        sent, taken_back = [(sender[j], j)], []
        while (j := returned[sent[-1][0]]) >= 0:
            taken_back.append((sent[-1][0], j))
            sent.append((sender[j], j))
        first = sent[-1][0]
        n = min(left[first], room[last], *(flow[way] for way in taken_back))
        for way in sent:
            flow[way] += n
        for way in taken_back:
            flow[way] -= n
        left[first] -= n
        room[last] -= n
    return flow


def fewest_moves(held: list[int], shards: int) -> tuple[np.ndarray, list[int]]:
    """The cheapest flow from nodes that hold these bytes to equal shards, and each shard's share.

    Node k below ``shards`` lies where new shard k will be; node ``shards``
    lies nowhere near.
    """
    total = sum(held)
    capacity = [total * (j + 1) // shards - total * j // shards for j in range(shards)]
    return cheapest_flow(held, capacity, [[int(i != j) for j in range(shards)] for i in range(shards + 1)]), capacity


def _homes(sizes: DataFrame, shards: int) -> DataFrame:
    """The largest old shards of ``sizes`` (``old_shard``, ``bytes``), and which new ones they become."""
    largest = sizes.groupBy("old_shard").agg(F.sum("bytes").alias("bytes")).orderBy(F.desc("bytes"), "old_shard").limit(shards).collect()
    return sizes.sparkSession.createDataFrame([(r.old_shard, k) for k, r in enumerate(largest)], "name string, home int")


def _at_home(rows: DataFrame, homes: DataFrame, shards: int) -> DataFrame:
    """``rows`` with the ``node`` of the network that their old shard belongs to."""
    joined = rows.join(F.broadcast(homes), F.col("old_shard").eqNullSafe(F.col("name")), "left")
    return joined.withColumn("node", F.coalesce("home", F.lit(shards))).drop("name", "home")


def plan_blocks(sizes: list[tuple[int, int, int]], shards: int) -> list[tuple[int, int, int]]:
    """(node, block, new shard) for blocks given as (node, block, bytes), with nodes as in :func:`fewest_moves`."""
    blocks: list[list[tuple[int, int]]] = [[] for _ in range(shards + 1)]
    for node, block, n in sizes:
        blocks[node].append((n, block))
    flow, capacity = fewest_moves([sum(n for n, _ in own) for own in blocks], shards)
    out, filled = [], [0] * shards
    spare: list[tuple[int, int, int]] = []
    for node, own in enumerate(blocks):
        due = {j: int(n) for j, n in enumerate(flow[node]) if n}
        # Large blocks first; each goes where the flow has room for it, staying before moving.
        for n, block in sorted(own, reverse=True):
            fits = [j for j in due if due[j] >= n]
            if not fits:
                spare.append((n, node, block))
                continue
            j = node if node in fits else max(fits, key=lambda j: (due[j], -j))
            due[j] -= n
            filled[j] += n
            out.append((node, block, j))
    # What no flow had room for evens out the shards.
    least = [(filled[j] - capacity[j], j) for j in range(shards)]
    heapq.heapify(least)
    for n, node, block in sorted(spare, key=lambda x: (-x[0], x[1], x[2])):
        over, j = heapq.heappop(least)
        out.append((node, block, j))
        heapq.heappush(least, (over + n, j))
    return out


def _file(rows: DataFrame) -> Column:
    """The path of the file that each row is read from, which Spark gives as an encoded URI."""
    return F.url_decode(F.replace(rows.metadataColumn("_metadata")["file_path"], F.lit("+"), F.lit("%2B"))).alias("file")


def reshard(docs: DataFrame, shards: int = 8, old: str = "source", carry: list[str] | None = None) -> DataFrame:
    """Deal documents out to ``shards`` shards of nearly equal bytes, moving few.

    ``old`` names the column that says where a document lies now; null is a
    place of its own. A document's size is its UTF-8 bytes plus one, so
    documents without text count too. Equal rows of one old shard stay
    together; a block of many documents moves whole. The shards depend on the
    rows only, not on their order. An empty table gives an empty result.
    ``docs`` is computed twice, so store it first if that is costly or may give
    other rows.

    The documents are stored by old shard. Then only files with documents that
    move are written anew, by new shard, and the result is read from the files
    that make up the new shards.

    Returns for each input row: ``document`` (the columns in ``carry``, all by
    default), ``size``, ``old_shard`` (as a string), ``shard`` and ``slot``, the
    gapless number of the document in its new shard, in the order of its files.
    """
    spark: SparkSession = docs.sparkSession
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(
        F.struct("*").alias("document"),
        F.col(old).cast("string").alias("old_shard"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.pmod(F.xxhash64("doc_id", text), F.lit(BLOCKS)).cast("int").alias("block"),
    )
    blocks = stored(rows.groupBy("old_shard", "block").agg(F.sum("size").alias("bytes")), "shard-blocks")
    homes = _homes(blocks, shards)
    sizes = _at_home(blocks, homes, shards).groupBy("node", "block").agg(F.sum("bytes").alias("bytes")).collect()
    plan = spark.createDataFrame(plan_blocks([(r.node, r.block, r.bytes) for r in sizes], shards), "shard int, block int, to int")

    # A folder for each node of the network: the old shards that become new ones, and all others.
    root = scratch_path(spark, "shards")
    table = _at_home(rows, homes, shards).withColumnRenamed("node", "shard")

    def write(rows: DataFrame, name: str) -> DataFrame:
        rows.write.option("compression", "zstd").partitionBy("shard").parquet(f"{root}/{name}")
        written = spark.read.schema(table.schema).parquet(f"{root}/{name}")
        return written.select(*table.columns, _file(written), written.metadataColumn("_metadata")["row_index"].alias("row"))

    before = write(table, "old")
    planned = before.join(F.broadcast(plan), ["shard", "block"])
    affected = stored(planned.where("to != shard").select("file").distinct(), "shard-files")
    moved = planned.join(affected, "file", "left_semi").drop("shard").withColumnRenamed("to", "shard")
    after = before.join(affected, "file", "left_anti").unionByName(write(moved.select(*table.columns), "new"))

    # One row for each file, of which Spark's driver lists all anyway.
    files = after.groupBy("shard", "file").agg(F.count("*").alias("n"))
    begin = F.sum("n").over(Window.partitionBy("shard").orderBy("file")) - F.col("n")
    files = stored(files.select("file", begin.alias("begin")), "shard-files")
    document = F.struct(*[F.col("document")[c].alias(c) for c in carry or docs.columns]).alias("document")
    return after.join(files, "file").select(document, "size", "old_shard", "shard", (F.col("begin") + F.col("row")).alias("slot"))


def sharded_documents(docs: DataFrame, shards: int = 8, old: str = "source") -> DataFrame:
    """The documents with the ``shard`` and ``slot`` that :func:`reshard` gives them.

    Columns of these names that the documents bring along give way to the new ones.
    """
    placed = reshard(docs.drop("shard", "slot"), shards, old)
    return placed.select("document.*", "shard", "slot")


def rewrite_moved_files(docs: DataFrame, target: str, shards: int = 8) -> DataFrame:
    """Bring a stored table to ``shards`` shards of nearly equal bytes, writing only files with documents that move.

    ``docs`` is a whole table as Spark reads it from Parquet files, each of
    which holds documents of one old shard, named by the column ``shard``; null
    is a shard like any other. Files stay where they are if all their documents
    stay. The others are written to the new folder ``target``, by shard, with
    all columns. Nothing is deleted: files that are not listed are out of date.
    Sizes count as in :func:`reshard`, repeated rows each for themselves.

    Returns the files that make up the new shards: ``file``, ``shard``,
    ``n_documents`` and ``rewritten``. An empty table has none.
    """
    spark: SparkSession = docs.sparkSession
    rows = docs.select(
        F.struct("*").dropFields("shard").alias("document"),
        F.col("shard").cast("string").alias("old_shard"),
        _file(docs),
        docs.metadataColumn("_metadata")["row_index"].alias("row"),
        (F.octet_length(F.coalesce(F.col("text").cast("string"), F.lit(""))) + 1).cast("long").alias("size"),
    )
    summed = rows.groupBy("file").agg(F.min("old_shard").alias("old_shard"), F.sum("size").alias("bytes"), F.count("*").alias("n"))
    files = stored(summed, "shard-files")
    files = _at_home(files, _homes(files, shards), shards)
    held = {r.node: r.bytes for r in files.groupBy("node").agg(F.sum("bytes").alias("bytes")).collect()}
    flow = fewest_moves([held.get(k, 0) for k in range(shards + 1)], shards)[0]
    # A node's bytes, in the order of its files, are cut into one stretch for each shard, the staying ones first.
    stretches = []
    for node in held:
        order = sorted(np.flatnonzero(flow[node]).tolist(), key=lambda j: (j != node, j))
        stretches.append((node, list(zip(np.cumsum(flow[node][order]).tolist(), order))))
    cuts = spark.createDataFrame(stretches, "node int, cuts array<struct<end: long, shard: int>>")
    # One row for each file, of which Spark's driver lists all anyway.
    begin = F.sum("bytes").over(Window.partitionBy("node").orderBy("file")) - F.col("bytes")
    first = F.col("cuts")[0]
    stays = (first["shard"] == F.col("node")) & (F.col("begin") + F.col("bytes") <= first["end"])
    files = stored(files.withColumn("begin", begin).join(cuts, "node").withColumn("stays", stays), "shard-files")

    place = F.col("begin") + F.floor(F.col("bytes") * (F.col("row") / F.col("n")))
    shard = F.filter("cuts", lambda cut: cut["end"] > place)[0]["shard"]
    moved = rows.select("document", "file", "row").join(files.where("NOT stays"), "file")
    # In two steps: beside document.*, names inside the lambda would mean the document's own columns.
    moved = moved.select("document", shard.alias("to")).select("document.*", F.col("to").alias("shard"))
    moved.write.partitionBy("shard").parquet(target)
    written = spark.read.schema(moved.schema).parquet(target)
    new = written.groupBy(_file(written), "shard").agg(F.count("*").alias("n_documents"))
    kept = files.where("stays").select("file", F.col("node").alias("shard"), F.col("n").alias("n_documents"), F.lit(False).alias("rewritten"))
    return kept.union(new.withColumn("rewritten", F.lit(True)))
