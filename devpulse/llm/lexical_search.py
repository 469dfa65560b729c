"""The documents that match each query item best by the words they share, found by a dual-tree search.

1. One pass over the texts counts the terms that items have; Spark adds up in
   how many documents each occurs, which fixes the terms' weights.
2. Items and the documents of a batch each form a hierarchy. Its nodes hold the
   largest value of every coordinate among their members, so the product of two
   nodes bounds every score between them. Where that is below the weakest of the
   best scores that the items have so far, the whole pair of nodes is passed over.
3. Each task returns its best documents for each item, and Spark ranks them.

Nothing that could be among the best is passed over, so the result is exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from devpulse.session import stored

#: Distinct terms of the items that are searched for in one pass.
BLOCK_TERMS = 65_536
#: Documents that share the lowest node, and how many nodes a higher one joins.
LEAF, FAN = 32, 16
#: One document in so many is searched first, for scores to prune the rest by.
FIRST = 64
#: A-Z in lower case; ASCII characters other than letters and digits part terms.
TERMS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(TERMS).split()


class Items:
    """Items with their distinct terms, ordered so that neighbours share their rarest term."""

    def __init__(self, ids: list[Any], sets: list[set[bytes]]) -> None:
        self.ids, self.sets = ids, sets
        self.numbers = {term: i for i, term in enumerate(sorted(set().union(*sets)))}

    def arrange(self, weights: np.ndarray) -> None:
        """Fix the terms' weights, and build the hierarchy."""
        self.weights = weights
        lists = [np.array(sorted(self.numbers[t] for t in terms), np.int64) for terms in self.sets]
        order = sorted(range(len(lists)), key=lambda i: (int(lists[i][weights[lists[i]].argmax()]), i))
        self.ids = [self.ids[i] for i in order]
        lists = [lists[i] for i in order]
        #: For each level: the first item of each node, the nodes' terms in a row, and where each node's begin.
        self.levels = []
        for size in (FAN * FAN, FAN, 1):
            begins = np.arange(0, len(lists), size)
            nodes = [np.unique(np.concatenate(lists[b : b + size])) for b in begins]
            self.levels.append((begins, np.concatenate(nodes), np.concatenate(([0], np.cumsum([len(n) for n in nodes])))))

    def products(self, level: int, nodes: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Sums of ``values`` (documents x terms) over the terms of each node."""
        _, flat, ends = self.levels[level]
        sizes = ends[nodes + 1] - ends[nodes]
        begins = np.concatenate(([0], np.cumsum(sizes)[:-1]))
        at = np.arange(sizes.sum()) + np.repeat(ends[nodes] - begins, sizes)
        return np.add.reduceat(values[:, flat[at]], begins, axis=1)


class Best:
    """The best documents of each item so far."""

    def __init__(self, k: int, least: np.ndarray) -> None:
        self.scores = np.zeros((k, len(least)), np.int64)
        self.docs = np.full((k, len(least)), np.iinfo(np.int64).max)
        self.weakest = np.maximum(least, 1)

    def add(self, docs: np.ndarray, items: np.ndarray, scores: np.ndarray) -> None:
        better = (scores >= self.weakest[items]).any(axis=0)
        items, scores = items[better], scores[:, better]
        scores = np.concatenate([self.scores[:, items], scores])
        docs = np.concatenate([self.docs[:, items], np.repeat(docs[:, None], len(items), axis=1)])
        order = np.lexsort((docs, -scores), axis=0)[: len(self.scores)]
        self.scores[:, items] = np.take_along_axis(scores, order, axis=0)
        self.docs[:, items] = np.take_along_axis(docs, order, axis=0)
        self.weakest[items] = np.maximum(self.weakest[items], self.scores[-1, items])


class Batch:
    """Documents in an order that puts those with the same heaviest term together."""

    def __init__(self, docs: np.ndarray, sizes: np.ndarray, terms: np.ndarray, values: np.ndarray) -> None:
        owner = np.repeat(np.arange(len(docs)), sizes)
        heaviest = np.zeros(len(docs), np.int64)
        by_value = np.lexsort((values, owner))
        heaviest[owner[by_value]] = terms[by_value]
        order = np.argsort(heaviest, kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        by_place = np.argsort(place[owner], kind="stable")
        self.docs, self.terms, self.values = docs[order], terms[by_place], values[by_place]
        self.ends = np.concatenate(([0], np.cumsum(sizes[order])))

    def search(self, items: Items, best: Best, begin: int, end: int, level: int, nodes: np.ndarray) -> None:
        """Score the documents from begin to end against all items below the nodes that can still gain."""
        held = slice(self.ends[begin], self.ends[end])
        largest = np.zeros((1, len(items.weights)), np.int64)
        np.maximum.at(largest[0], self.terms[held], self.values[held])
        single = end - begin <= LEAF
        while True:
            begins = items.levels[level][0]
            weakest = np.minimum.reduceat(best.weakest, begins)[nodes]
            nodes = nodes[items.products(level, nodes, largest)[0] >= weakest] if len(nodes) else nodes
            if not len(nodes):
                return
            if level == len(items.levels) - 1:
                break
            below = len(items.levels[level + 1][0])
            nodes, level = (nodes[:, None] * FAN + np.arange(FAN)).ravel(), level + 1
            nodes = nodes[nodes < below]
            if not single:
                break
        if not single:
            size = max(LEAF, -(-(end - begin) // FAN))
            for at in range(begin, end, size):
                self.search(items, best, at, min(at + size, end), level, nodes)
            return
        values = np.zeros((end - begin, len(items.weights)), np.int64)
        values[np.repeat(np.arange(end - begin), np.diff(self.ends[begin : end + 1])), self.terms[held]] = self.values[held]
        for at in range(0, len(nodes), 1024):
            best.add(self.docs[begin:end], nodes[at : at + 1024], items.products(level, nodes[at : at + 1024], values))


def _counted(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``doc_id``, the number of terms, and the items' terms among them with how often each occurs."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found = [], []
            for text in batch["text"].to_pylist():
                words = terms(text)
                counts = Counter(map(numbers.get, words))
                counts.pop(None, None)
                sizes.append(len(words))
                found.append(counts)
            columns = [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(map(list, found), pa.list_(pa.int32())), pa.array([list(c.values()) for c in found], pa.list_(pa.int64()))]
            yield pa.record_batch(columns, names=["doc_id", "n", "terms", "times"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return stored(rows.mapInArrow(run, "doc_id long, n long, terms array<int>, times array<long>"), "term-counts")


def _best(counted: DataFrame, items: Items, n_docs: int, n_terms: int, k: int, least: np.ndarray) -> DataFrame:
    """The best documents of each item (by number), from each task."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(k, least)
        for batch in batches:
            sizes = batch["terms"].value_lengths().to_numpy()
            number, times = batch["terms"].flatten().to_numpy(), batch["times"].flatten().to_numpy()
            length = 100 - 90 + 90 * batch["n"].to_numpy() * n_docs // n_terms
            values = items.weights[number] * (1_000_000_000 * times // (1000 * times + 8 * np.repeat(length, sizes)))
            documents = Batch(batch["doc_id"].to_numpy(), sizes, number.astype(np.int64), values)
            documents.search(items, best, 0, batch.num_rows, 0, np.arange(len(items.levels[0][0])))
        place, item = np.nonzero(best.scores)
        yield pa.record_batch([pa.array(item, pa.int32()), pa.array(best.docs[place, item]), pa.array(best.scores[place, item])], names=["item", "doc_id", "score"])

    return counted.where("size(terms) > 0 AND doc_id IS NOT NULL").select("doc_id", "n", "terms", "times").mapInArrow(run, "item int, doc_id long, score long")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _search(docs: DataFrame, items: Items, k: int) -> DataFrame:
    counted = _counted(docs, items.numbers)
    n_docs, n_terms = counted.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(items.numbers), np.int64)
    for number, count in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[number] = count
    items.arrange(np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(n) + 1))) for n in holding], np.int64))
    none = np.zeros(len(items.ids), np.int64)
    sample = counted.where(F.pmod(F.xxhash64("doc_id"), F.lit(FIRST)) == 0)
    first = _ranked(_best(sample, items, n_docs, n_terms, k, none), k).where(F.col("rank") == k).select("item", "score").collect()
    least = none.copy()
    for item, score in first:
        least[item] = score
    return _ranked(_best(counted, items, n_docs, n_terms, k, least), k)


def _blocks(items: DataFrame) -> Iterator[Items]:
    """Items that have a term, in blocks with a bounded number of terms."""
    texts = items.select("item_id", F.col("text").cast("string").alias("text")).distinct().groupBy("item_id").agg(F.collect_list("text").alias("texts"))
    ids, sets, size = [], [], 0
    for item_id, found in texts.toLocalIterator():
        held = set(terms("\n".join(found)))
        if ids and size + len(held) > BLOCK_TERMS:
            yield Items(ids, sets)
            ids, sets, size = [], [], 0
        if held:
            ids.append(item_id)
            sets.append(held)
            size += len(held)
    if ids:
        yield Items(ids, sets)


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """Rank the ``k`` documents with the highest score for each item.

    Terms are runs of ASCII letters and digits and of all other characters
    beyond ASCII, with A-Z in lower case. Rare terms weigh more, and a term counts
    for more the more often it occurs and the shorter the document is. A
    document that shares no term with an item isn't listed for it.

    Takes ``doc_id`` and ``text`` of documents, ``item_id`` and ``text`` of
    items; other columns are ignored. Returns ``item_id``, ``rank`` (from 1,
    without gaps or ties: the smaller ``doc_id`` comes first), ``doc_id`` and
    ``score``. Rows with the same ``item_id`` are one item with all their terms;
    a repeated document is ranked as often as it stands there. Documents without
    an id count for the weights but aren't listed. Null and empty texts have no
    terms. Empty tables give an empty result.

    Items are searched for in blocks of bounded size, each in one pass over the
    documents.
    """
    kind = items.schema["item_id"].dataType
    schema = T.StructType([T.StructField("item_id", kind), T.StructField("rank", T.IntegerType()), T.StructField("doc_id", T.LongType()), T.StructField("score", T.LongType())])
    found = []
    for block in _blocks(items):
        ranked = _search(docs, block, k)
        ids = pa.table({"item": pa.array(range(len(block.ids)), pa.int32()), "item_id": pa.array(block.ids, to_arrow_type(kind))})
        found.append(ranked.join(docs.sparkSession.createDataFrame(ids), "item").select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.union, found) if found else docs.sparkSession.createDataFrame([], schema)
