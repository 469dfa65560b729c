"""Exact links between vectors of one label, by a range join in the metric of angles.

1. Equal vectors become one node. A few nodes of each label serve as pivots,
   those in dense places first.
2. Every node goes to the cell of its nearest pivot. Nodes within half the
   linking angle of their pivot form its core: by the triangle inequality they
   are all linked, so they are counted and never compared.
3. The triangle inequality also bounds which other cells can hold links of a
   node. It is replicated to those, and each pair of cells that may hold links
   is joined on its own, in slices of bounded size.

Vectors without any clusters have nothing to prune. Then all slices of a label
meet in pairs, which is what an exact result costs there.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devpulse.llm.components import connected_components
from devpulse.session import stored

#: Nodes that a slice of a cell holds, and pivots that a label has at most.
SLICE, PIVOTS = 2048, 256
#: Nodes drawn for each pivot to choose from, and nodes that are placed in one go.
DRAWN, CHUNK = 8, 16_384
#: Angles are known to about 2e-8; bounds leave this much room.
ROOM = 1e-6


def _directions(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors of one width, scaled to length 1 in double precision."""
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    vectors = flat.reshape(len(column), -1)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _angles(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(a @ b.T, -1, 1))


def _choose_pivots(radius: float):
    """The densest of the drawn nodes, then the densest outside its core, and so on."""

    def run(drawn: pa.Table) -> pa.Table:
        vectors = _directions(drawn["embedding"])
        near = _angles(vectors, vectors) <= radius / 2
        free, chosen = np.ones(len(vectors), bool), []
        while free.any() and len(chosen) < drawn["pivots"][0].as_py():
            chosen.append(int(np.argmax(np.where(free, near @ free.astype(np.float32), -1))))
            free &= ~near[chosen[-1]]
            free[chosen[-1]] = False
        return drawn.take(chosen).select(["space", "embedding"]).append_column("pivot", pa.array(range(len(chosen)), pa.int32()))

    return run


def _place(radius: float):
    """The nearest pivot of each node."""

    def run(nodes: pa.Table, pivots: pa.Table) -> pa.Table:
        angles = _angles(_directions(nodes["embedding"]), _directions(pivots["embedding"]))
        home = angles.argmin(axis=1)
        angle = angles[np.arange(len(home)), home]
        cell = 2 * pivots["pivot"].to_numpy()[home] + (angle <= radius / 2 - ROOM)
        return pa.table(
            {"space": nodes["space"], "node": nodes["node"], "copies": nodes["copies"], "cell": pa.array(cell, pa.int32()), "angle": pa.array(angle)}
        )

    return run


def _reach(radius: float):
    """The cells that may hold links of each node."""

    def run(nodes: pa.Table, cells: pa.Table) -> pa.Table:
        angles = _angles(_directions(nodes["embedding"]), _directions(cells["embedding"]))
        own, number = nodes["cell"].to_numpy(), cells["cell"].to_numpy()
        # A member of a cell is at most its farthest angle from the pivot, and nearer to it than to any other.
        bound = np.minimum(cells["farthest"].to_numpy() + radius, nodes["angle"].to_numpy()[:, None] + 2 * radius)
        core = number % 2 == 1
        met = (angles <= bound + ROOM) & ~(core & (number == own[:, None]))
        at, cell = np.nonzero(met)
        partners = pa.StructArray.from_arrays([cells["cell"].combine_chunks().take(cell), cells["slices"].combine_chunks().take(cell)], ["cell", "slices"])
        ends = np.concatenate(([0], np.cumsum(np.bincount(at, minlength=len(own)))))
        return pa.table({"node": nodes["node"], "partners": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), partners)})

    return run


def _roots(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the rows and columns of a link matrix, a row of their component, or -1 without links."""
    rows, columns = np.full(linked.shape[0], -1), np.full(linked.shape[1], -1)
    for start in np.flatnonzero(linked.any(axis=1)):
        new = np.array([start]) if rows[start] < 0 else np.empty(0, np.int64)
        rows[new] = start
        while len(new):
            found = np.flatnonzero(linked[new].any(axis=0) & (columns < 0))
            columns[found] = start
            new = np.flatnonzero(linked[:, found].any(axis=1) & (rows < 0))
            rows[new] = start
    return rows, columns


def _compare(least: float):
    """Links between two slices, or within one: how many each node has, and a node joined with it."""

    def run(table: pa.Table) -> pa.Table:
        first = table["first"].to_numpy(zero_copy_only=False)
        vectors, nodes, copies = _directions(table["embedding"]), table["node"].to_numpy(), table["copies"].to_numpy()
        alone = table["low"][0] == table["high"][0]
        left, right = np.flatnonzero(first), np.arange(len(nodes)) if alone else np.flatnonzero(~first)
        linked = vectors[left] @ vectors[right].T >= least
        if alone:
            np.fill_diagonal(linked, False)
        rows, columns = _roots(linked)
        there = columns >= 0
        out = [(nodes[left][rows >= 0], (linked @ copies[right])[rows >= 0], nodes[left][rows[rows >= 0]])]
        out.append((nodes[right][there], (copies[left] @ linked)[there] * (not alone), nodes[left][columns[there]]))
        node, links, other = (np.concatenate(x) for x in zip(*out, strict=True))
        return pa.table({"node": pa.array(node, pa.int64()), "links": pa.array(links, pa.int64()), "other": pa.array(other, pa.int64())})

    return run


def _in_chunks(nodes: DataFrame, others: DataFrame, spaces: DataFrame, work, schema: str) -> DataFrame:
    """``work(nodes, others)`` on bounded chunks of each label's nodes, with all of ``others`` that the label has."""
    chunks = F.ceil(F.col("n") / CHUNK).cast("int")
    dealt = nodes.withColumn("chunk", F.pmod(F.xxhash64("node"), chunks).cast("int"))
    spread = others.join(spaces.select("space", "n").toDF("space", "n"), "space").withColumn("chunk", F.explode(F.sequence(F.lit(0), chunks - 1)))
    return dealt.groupBy("space", "chunk").cogroup(spread.groupBy("space", "chunk")).applyInArrow(work, schema)


def _comparable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def linked_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """Label each vector with the group of similar vectors it belongs to.

    Two vectors are linked if their labels and widths are equal and the cosine
    between them, in double precision, is at least ``least`` (above 0). A vector that
    is null, empty, zero or holds a null, infinite or undefined component, or
    whose label is null, is linked with nothing.

    Takes ``vec_id``, ``embedding``, ``label`` and any other columns, whatever
    their names. Returns for each input row: ``vector`` (its columns),
    ``n_links`` (other rows linked with it directly), ``component_id`` (the
    smallest ``vec_id`` reachable by links, its own included) and ``kept``, true
    for exactly one row of a group, one that carries this id. Repeated rows are
    linked. Rows without an id come last in this order. An empty table gives an
    empty result.
    """
    radius = float(np.arccos(least))
    twin = [F.xxhash64("label", "embedding").alias("twin"), F.xxhash64(F.lit(7), "label", "embedding").alias("twin2")]
    usable = F.col("label").isNotNull() & _comparable(F.col("embedding"))
    rows = vectors.select(F.struct("*").alias("vector"), F.when(usable, F.struct(*twin)).alias("key"), F.monotonically_increasing_id().alias("row"))
    rows = stored(rows, "vectors")

    merged = rows.where("key IS NOT NULL").groupBy("key").agg(
        F.min("row").alias("node"), F.count("*").alias("copies"), F.min_by("vector", "row").alias("vector")
    )
    nodes = stored(merged.select("key", "node", "copies", "vector.label", "vector.embedding", F.size("vector.embedding").alias("width")), "distinct-vectors")
    spaces = stored(nodes.groupBy("label", "width").agg(F.min("node").alias("space"), F.count("*").alias("n")), "vector-spaces")
    points = nodes.join(spaces, ["label", "width"]).select("space", "n", "node", "copies", "embedding")

    wanted = F.least(F.ceil(F.col("n") / SLICE), F.lit(PIVOTS)).cast("int")
    drawn = F.pmod(F.xxhash64("node", F.lit(1)), F.lit(1 << 30)) * F.col("n") < DRAWN * wanted * float(1 << 30)
    chosen = points.where(drawn | (F.col("node") == F.col("space"))).withColumn("pivots", wanted)
    kind = nodes.schema["embedding"].dataType.simpleString()
    pivots = stored(chosen.groupBy("space").applyInArrow(_choose_pivots(radius), f"space long, embedding {kind}, pivot int"), "pivots")

    placed = stored(_in_chunks(points, pivots, spaces, _place(radius), "space long, node long, copies long, cell int, angle double"), "placed-vectors")
    cells = placed.groupBy("space", "cell").agg(
        F.max("angle").alias("farthest"), F.ceil(F.count("*") / SLICE).cast("int").alias("slices"), F.min("node").alias("head"), F.sum("copies").alias("members")
    )
    cells = stored(cells, "cells")
    own = placed.join(cells.select("space", "cell", "slices", "head", "members"), ["space", "cell"])
    at = F.struct(F.col("cell"), F.pmod(F.xxhash64("node", F.lit(2)), F.col("slices")).cast("int").alias("slice"))

    located = points.join(placed.select("node", "cell", "angle"), "node")
    around = cells.withColumn("pivot", F.floor(F.col("cell") / 2).cast("int")).join(pivots, ["space", "pivot"])
    partners = _in_chunks(located, around, spaces, _reach(radius), "node long, partners array<struct<cell:int,slices:int>>")
    pairs = partners.join(own.select("node", at.alias("own")), "node").select("node", "own", F.explode("partners").alias("p"))
    pairs = pairs.select("node", "own", F.col("p.cell").alias("cell"), F.explode(F.sequence(F.lit(0), F.col("p.slices") - 1)).alias("slice"))
    other = F.struct("cell", "slice")
    meetings = pairs.select("node", F.least("own", other).alias("low"), F.greatest("own", other).alias("high"), (F.col("own") <= other).alias("first"))
    compared = points.join(meetings, "node").groupBy("space", "low", "high").applyInArrow(_compare(least), "node long, links long, other long")
    certain = own.where("cell % 2 = 1").select("node", (F.col("members") - F.col("copies")).alias("links"), F.col("head").alias("other"))
    links = stored(certain.union(compared), "vector-links")

    groups = connected_components(links.select(F.col("node").alias("a"), F.col("other").alias("b")))
    counted = nodes.select("key", "node", "copies").join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(groups, "node", "left")
    counted = counted.select("key", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "node").alias("component"))
    labelled = rows.select("key", "row", F.col("vector.vec_id").alias("vec_id")).join(counted, "key", "left")
    labelled = labelled.select("row", "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "row").alias("component"))
    heads = labelled.groupBy("component").agg(F.min(F.struct(F.col("vec_id").isNull(), "vec_id", "row")).alias("head"))
    decided = labelled.join(heads, "component").select("row", "n_links", F.col("head.vec_id").alias("component_id"), (F.col("row") == F.col("head.row")).alias("kept"))
    return rows.join(decided, "row").select("vector", "n_links", "component_id", "kept")
