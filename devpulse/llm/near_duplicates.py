"""Groups of near-duplicate documents, linked by the shingles they share.

1. Each text becomes a set of word shingles and a HyperMinHash sketch of it:
   for every register, the smallest hash of the set, kept as its count of
   leading zeros and ten bits of mantissa. Equal sets are one node from here.
2. Bands of registers put similar sets into common buckets. Linking each
   bucket's members to its first one gives loose groups, without listing pairs.
3. Within a loose group, a search from document to document compares sketches,
   corrected for registers that agree by accident, and confirms what comes near
   the threshold on the full sets. A group too large for one task is dealt out
   in slices, each pair of which meets in a task of its own.
4. The confirmed links give the final components.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from devpulse.llm.components import connected_components
from devpulse.session import stored
from devpulse.llm.text import WordIds, mix, window_hashes

#: At a similarity of 0.8, no band of 40 agrees for one pair in 200,000.
BANDS, ROWS = 40, 6
REGISTERS = BANDS * ROWS
MANTISSA = 10
#: Shingles of a loose group that one slice holds.
SLICE = 2_000_000

_FACTORS = np.random.default_rng(20).integers(1, 2**63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: bytes, size: int, ids: WordIds) -> np.ndarray:
    """Sorted hashes of the distinct ``size``-word shingles; a shorter text is one shingle."""
    words = ids.of(text.lower().split())
    return np.unique(window_hashes(words, min(size, len(words)))) if len(words) else words


def sketch(hashes: np.ndarray) -> np.ndarray:
    """The registers of a non-empty set."""
    smallest = np.full(REGISTERS, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(hashes), 256):
        np.minimum(smallest, (hashes[at : at + 256, None] * _FACTORS).min(axis=0), out=smallest)
    fraction, exponent = np.frexp(smallest.astype(np.float64))
    zeros = np.clip(64 - exponent, 0, 63).astype(np.uint16)
    return zeros << np.uint16(MANTISSA) | ((fraction - 0.5) * 2 ** (MANTISSA + 1)).astype(np.uint16)


def estimate(sketches: np.ndarray, sizes: np.ndarray, other: np.ndarray, size: int) -> np.ndarray:
    """Jaccard similarity of sets to another, from their sketches.

    Registers of different minima agree by accident with a chance of about
    0.72 / 2^mantissa times nm / (n + m)^2 for sets of n and m members.
    """
    agree = (sketches == other).mean(axis=1)
    accident = 0.7213 / 2**MANTISSA * sizes * size / (sizes + size) ** 2
    return (agree - accident) / (1 - accident)


def _bands(registers: np.ndarray) -> np.ndarray:
    rows = registers.reshape(BANDS, ROWS).astype(np.uint64)
    low = rows[:, 0] | rows[:, 1] << np.uint64(16) | rows[:, 2] << np.uint64(32)
    high = rows[:, 3] | rows[:, 4] << np.uint64(16) | rows[:, 5] << np.uint64(32)
    return mix(mix(low + np.arange(BANDS, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) + high).view(np.int64)


def _sketched(docs: DataFrame, size: int) -> DataFrame:
    """Every row as ``document``, with its number, set size, set digest and band keys."""
    rows = docs.select(F.struct("*").alias("document"), F.col("text").cast("binary").alias("bytes"))
    schema = T.StructType(
        [
            rows.schema["document"],
            T.StructField("n_shingles", T.LongType()),
            T.StructField("digest", T.BinaryType()),
            T.StructField("bands", T.ArrayType(T.LongType())),
        ]
    )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = WordIds()
        for batch in batches:
            sizes, digests, bands = [], [], []
            for text in pc.fill_null(batch["bytes"], b"").to_pylist():
                found = shingles(text, size, ids)
                sizes.append(len(found))
                digests.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
                bands.append(_bands(sketch(found)) if len(found) else None)
            yield pa.record_batch(
                [batch["document"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                names=["document", "n_shingles", "digest", "bands"],
            )

    return stored(rows.mapInArrow(run, schema).withColumn("row", F.monotonically_increasing_id()), "sketches")


def _link(size: int, percent: int):
    """A function that confirms links among the documents of one task by a search over them."""

    def run(table: pa.Table) -> pa.Table:
        nodes, ids = table["node"].to_numpy(), WordIds()
        sets = [shingles(t, size, ids) for t in table["text"].to_pylist()]
        sizes = np.array([len(s) for s in sets])
        sketches = np.stack([sketch(s) for s in sets])
        numbers = np.unique(np.concatenate(sets), return_inverse=True)[1]
        members = np.split(numbers, np.cumsum(sizes)[:-1])
        marked = np.zeros(int(numbers.max()) + 1, bool)
        # Five standard errors below the threshold.
        least = percent / 100 - 5 * (percent / 100 * (1 - percent / 100) / REGISTERS) ** 0.5
        left, links = np.arange(len(nodes)), []
        while len(left):
            reached, left = [int(left[0])], left[1:]
            while reached and len(left):
                v = reached.pop()
                marked[members[v]] = True
                near = left[estimate(sketches[left], sizes[left], sketches[v], int(sizes[v])) >= least]
                common = np.fromiter((np.count_nonzero(marked[members[w]]) for w in near.tolist()), np.int64, len(near))
                marked[members[v]] = False
                linked = near[100 * common >= percent * (sizes[near] + sizes[v] - common)]
                links += [(int(nodes[v]), int(nodes[w])) for w in linked.tolist()]
                reached += linked.tolist()
                left = np.setdiff1d(left, linked, assume_unique=True)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return run


def near_duplicate_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Label each document with the group of near duplicates it belongs to.

    Two texts are linked if their sets of ``size``-word shingles (ASCII letters
    in lower case, words split at ASCII white space) overlap in at least
    ``percent`` per cent of their union. A text shorter than a shingle is one
    shingle; a null or blank text is linked with nothing.

    Takes ``doc_id``, ``text`` and any other columns, whatever their names.
    Returns for each input row: ``document`` (its columns), ``n_shingles``,
    ``component_id`` (the smallest ``doc_id`` of its group) and ``kept``, true
    for exactly one row of a group, one that carries this id. Repeated rows are
    in one group. Rows without an id come last in this order. An empty table
    gives an empty result.
    """
    rows = _sketched(docs, size)
    found = rows.where("digest IS NOT NULL").groupBy("digest").agg(F.min("row").alias("node"), F.min_by("bands", "row").alias("bands"), F.min("n_shingles").alias("n"))
    nodes = stored(found, "shingle-sets")

    keys = nodes.select("node", F.explode("bands").alias("key"))
    first = keys.groupBy("key").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    loose = connected_components(keys.join(first, "key").where("node <> first").select(F.col("first").alias("a"), F.col("node").alias("b")))

    members = loose.join(nodes.select("node", "n"), "node")
    slices = members.groupBy("component").agg(F.ceil(F.sum("n") / SLICE).cast("int").alias("slices"))
    own = F.pmod(F.xxhash64("node"), F.col("slices")).cast("int")
    pair = F.explode(F.transform(F.sequence(F.lit(0), F.col("slices") - 1), lambda j: F.struct(F.least(own, j).alias("i"), F.greatest(own, j).alias("j"))))
    dealt = members.join(slices, "component").select("node", "component", pair.alias("pair"))
    texts = rows.select(F.col("row").alias("node"), F.col("document.text").cast("binary").alias("text"))
    links = texts.join(dealt, "node").groupBy("component", "pair").applyInArrow(_link(size, percent), "a long, b long")

    groups = connected_components(links)
    labelled = nodes.select("node", "digest").join(groups, "node", "left").select("digest", F.coalesce("component", "node").alias("component"))
    placed = rows.select("row", "digest", F.col("document.doc_id").alias("doc_id")).join(labelled, "digest", "left")
    placed = placed.select("row", "doc_id", F.coalesce("component", "row").alias("component"))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    heads = placed.groupBy("component").agg(F.min(order).alias("head"))
    decided = placed.join(heads, "component").select("row", F.col("head.doc_id").alias("component_id"), (F.col("row") == F.col("head.row")).alias("kept"))
    return rows.join(decided, "row").select("document", "n_shingles", "component_id", "kept")
