"""Mixing sources to target weights.

Targets are found by capped water-filling: sources share all words by weight, a
source is clamped where its documents would repeat too often, and what it can't
take goes to the others, until nobody is above the cap. A source then gives
whole passes over its documents, and part of a pass drawn by a seeded order.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from devpulse.session import stored

#: The seeded order is cut into this many stretches to find where a part of a pass ends.
STRETCHES = 4096

WORD = r"[^\x20\x09-\x0D]+"


def fill(sizes: list[int], weights: list[float], most_epochs: float) -> list[float]:
    """Words to take from each source: the sum of all sizes by weight, at most ``most_epochs`` times a source's size."""
    targets = [0.0] * len(sizes)
    free, rest = [i for i, n in enumerate(sizes) if n and weights[i] > 0], float(sum(sizes))
    while free:
        share = rest / sum(weights[i] for i in free)
        full = [i for i in free if weights[i] * share > most_epochs * sizes[i]]
        if not full:
            for i in free:
                targets[i] = weights[i] * share
            break
        for i in full:
            targets[i] = most_epochs * sizes[i]
            rest -= targets[i]
        free = [i for i in free if i not in full]
    return targets


def source_targets(sized: DataFrame, weights: list[float], most_epochs: float) -> DataFrame:
    """``source``, ``source_size`` and ``target``; the n-th source by code point, null last, has the n-th weight, repeating.

    One row for each source passes through one task.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"source": [], "source_size": []}), *batches], ignore_index=True)
        order = sorted(range(len(rows)), key=lambda i: (rows["source"][i] is None, (rows["source"][i] or "").encode()))
        found = fill([int(rows["source_size"][i]) for i in order], [weights[k % len(weights)] for k in range(len(order))], most_epochs)
        yield pd.DataFrame({"source": [rows["source"][i] for i in order], "source_size": [int(rows["source_size"][i]) for i in order], "target": found})

    return stored(sizes.coalesce(1).mapInPandas(run, "source string, source_size long, target double"), "source-targets")


def mix_sources(docs: DataFrame, weights: list[float] | None = None, most_epochs: int = 3, seed: int = 0, carry: list[str] | None = None) -> DataFrame:
    """Decide how often each document is taken so that sources meet their targets.

    Takes ``doc_id``, ``text``, ``source`` and any other columns. A document's
    size is its number of words split at ASCII white space; without text it is 0.
    Weights repeat over the sources in order (1, 2, 3 unless given) and share
    the size of the whole input. A source's words end up within half a document
    of its target. The draw depends on the seed, ``doc_id`` and text, so reruns
    agree. An empty table gives an empty result.

    Returns for each input row: ``document`` (the columns in ``carry``, all by
    default), ``source``, ``size``, ``source_size``, ``target`` and ``copies``,
    0 to ``most_epochs``. Repeated rows are taken one by one.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    sized = docs.select(
        F.struct(*(carry or ["*"])).alias("document"),
        F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), F.col("doc_id"), text).alias("draw"),
    )
    sized = stored(sized, "document-sizes")
    targets = source_targets(sized, weights or [1, 2, 3], most_epochs)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    # A target that is a whole number of passes may come out a rounding error below it.
    rows = _with(sized, targets).withColumn("whole", F.floor(rate + 1e-9).cast("int"))
    rows = rows.withColumn("part", F.greatest(F.col("target") - F.col("whole") * F.col("source_size"), F.lit(0.0)))
    rows = rows.withColumn("stretch", F.pmod("draw", F.lit(STRETCHES)).cast("int"))

    # Sums over stretches say which one holds the end of the part; only its documents are counted one by one.
    sums = rows.groupBy("source", "part", "stretch").agg(F.sum("size").alias("words"))
    upto = Window.partitionBy("source").orderBy("stretch").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = sums.withColumn("before", F.sum("words").over(upto) - F.col("words")).where("before + words > part")
    ends = stored(sums.groupBy("source").agg(F.min("stretch").alias("last"), F.min("before").alias("before")), "part-ends")
    rows = _with(rows, ends)
    inside = Window.partitionBy("source").orderBy("draw").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    middle = F.col("before") + F.sum("size").over(inside) - F.col("size") / 2
    last = rows.where("stretch = last").withColumn("more", middle <= F.col("part"))
    rest = rows.where("last IS NULL OR stretch <> last").withColumn("more", F.coalesce(F.col("stretch") < F.col("last"), F.lit(False)))
    copies = F.least(F.col("whole") + F.col("more").cast("int"), F.lit(most_epochs)).alias("copies")
    return last.unionByName(rest).select("document", "source", "size", "source_size", "target", copies)


def _with(rows: DataFrame, by_source: DataFrame) -> DataFrame:
    """Join what is known of each source; null is a source like any other."""
    named = by_source.withColumnRenamed("source", "_source")
    return rows.join(named, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")


def mixed_documents(docs: DataFrame, weights: list[float] | None = None, most_epochs: int = 3, seed: int = 0) -> DataFrame:
    """The mix itself: each row as many times as ``mix_sources`` takes it, with the columns of the input."""
    taken = mix_sources(docs, weights, most_epochs, seed).where("copies > 0")
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("document.*")
