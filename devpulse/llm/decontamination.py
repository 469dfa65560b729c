"""Finding benchmark items in training documents, substituted words included.

Spaced seeds are masks over a few consecutive words; a mask hashes the words at
its ones and ignores the rest, so a changed word spoils only the seeds that
look at it. Seeds of items and documents are joined, and each hit is verified
on the words around it: the item laid over the document must agree well enough.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devpulse.session import stored
from devpulse.llm.text import WordIds, mix

#: Words at ones are hashed. Any ten words with one change match a mask somewhere; so do most with several.
MASKS = ("11111", "110111", "1101011")
SHORTEST = min(map(len, MASKS))
#: Share of an item's words that must stand in the document in place, and the fewest words that count as a match
#: (of a shorter item, all).
AGREE, LEAST = 0.75, 8
#: Bits for each seed in the filter that items leave for documents, and the most that the filter has (128 MB). Only with
#: over 30 million seeds do more of the documents' seeds pass it; they fall out in the join.
BITS_PER_SEED, MOST_BITS = 32, 1 << 30
#: Parts of a seed that name its bits, and the bits that are set together.
SHIFTS, PIECE_BITS = (0, 17, 34), 1 << 16

#: Words on either side of a hit that are kept for its verification. Of a longer item, AROUND + 1 words in a row are enough.
AROUND = 64

_STRETCHES = "doc_id long, digest long, begin int, words binary, seeds array<long>, places array<int>"
_FOUND = "doc_id long, digest long, item_id long, n_compared int, n_agree int, begin int"


def _words(text: bytes, ids: WordIds) -> np.ndarray:
    """Ids of the words in lower case, without punctuation at their ends."""
    return ids.of([w.strip(b".,;:!?\"'()[]") for w in text.lower().split()])


def _seeds(words: np.ndarray, masks: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places of all seeds of a text."""
    hashes, places = [], []
    for mask in masks:
        n = len(words) - len(mask) + 1
        if n > 0:
            value = np.full(n, int(mask, 2), np.uint64)
            for i, one in enumerate(mask):
                if one == "1":
                    value = mix(value * np.uint64(0x9E3779B97F4A7C15) + words[i : i + n])
            hashes.append(value)
            places.append(np.arange(n))
    if not hashes:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    return np.concatenate(hashes), np.concatenate(places)


def _item_seeds(items: DataFrame) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = WordIds()
        for batch in batches:
            for item, text in zip(batch["item_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                words = _words(text or b"", ids)
                if (words == ids[b""]).all():  # nothing but punctuation
                    continue
                # An item too short for the masks is hashed whole.
                seeds, places = _seeds(words, MASKS if len(words) >= SHORTEST else ["1" * len(words)])
                yield pa.record_batch(
                    [
                        pa.array([item] * len(seeds), pa.int64()),
                        pa.array(seeds.view(np.int64)),
                        pa.array(places, pa.int32()),
                        pa.array([words.tobytes()] * len(seeds), pa.binary()),
                    ],
                    names=["item_id", "seed", "item_at", "item_words"],
                )

    rows = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("binary").alias("text"))
    return stored(rows.mapInArrow(run, "item_id long, seed long, item_at int, item_words binary"), "item-seeds")


def _bit(seeds: np.ndarray, shift: int, size: int) -> np.ndarray:
    """One of the filter's ``size`` bits, a power of two, for each seed."""
    return (seeds >> np.uint64(shift) & np.uint64(size - 1)).astype(np.int64)


def _filter(seeds: DataFrame) -> np.ndarray:
    """Bits, eight a byte, of which each item's seed sets one for each of SHIFTS. It grows with the seeds up to MOST_BITS."""
    size = min(MOST_BITS, max(PIECE_BITS, 1 << (BITS_PER_SEED * seeds.count()).bit_length()))

    def probes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.unique(np.concatenate([_bit(batch["seed"].to_numpy().view(np.uint64), shift, size) for shift in SHIFTS]))
            yield pa.record_batch([pa.array(bits // PIECE_BITS, pa.int32()), pa.array(bits % PIECE_BITS, pa.int32())], names=["piece", "bit"])

    def pack(table: pa.Table) -> pa.Table:
        bits = np.zeros(PIECE_BITS, np.uint8)
        bits[table["bit"].to_numpy()] = 1
        return pa.table({"piece": table["piece"][:1], "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())})

    bits = seeds.select("seed").mapInArrow(probes, "piece int, bit int").distinct()
    out = np.zeros(size // 8, np.uint8)
    for row in bits.groupBy("piece").applyInArrow(pack, "piece int, bits binary").toLocalIterator():
        begin = row.piece * PIECE_BITS // 8
        out[begin : begin + PIECE_BITS // 8] = np.frombuffer(row.bits, np.uint8)
    return out


def _masks(seeds: DataFrame) -> list[str]:
    """The masks to lay over documents: MASKS, and one for each length of items that are shorter."""
    n_words = (F.octet_length("item_words") / 8).cast("int").alias("n_words")
    return [*MASKS, *("1" * row.n_words for row in seeds.select(n_words).where(F.col("n_words") < SHORTEST).distinct().collect())]


def _stretches(docs: DataFrame, bits: np.ndarray, masks: list[str]) -> DataFrame:
    """The stretches of documents that hold hits of the filter, with words around them."""
    packed = docs.sparkSession.sparkContext.broadcast(bits)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, known = WordIds(), packed.value
        for batch in batches:
            rows = []
            for doc_id, digest, text in zip(*(batch[c].to_pylist() for c in ("doc_id", "digest", "text")), strict=True):
                words = _words(text or b"", ids)
                seeds, places = _seeds(words, masks)
                for shift in SHIFTS:
                    at = _bit(seeds, shift, 8 * len(known))
                    hit = known[at >> 3] >> (at & 7) & 1 > 0
                    seeds, places = seeds[hit], places[hit]
                order = np.argsort(places, kind="stable")
                seeds, places = seeds[order], places[order]
                for own in np.split(np.arange(len(places)), np.flatnonzero(np.diff(places) > AROUND) + 1) if len(places) else []:
                    begin, end = max(0, int(places[own[0]]) - AROUND), int(places[own[-1]]) + AROUND + 1
                    rows.append((doc_id, digest, begin, words[begin:end].tobytes(), seeds[own].view(np.int64), places[own]))
            columns = zip(*rows, strict=True) if rows else [[]] * 6
            types = [pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int32())]
            names = ["doc_id", "digest", "begin", "words", "seeds", "places"]
            yield pa.record_batch([pa.array(list(x), t) for x, t in zip(columns, types, strict=True)], names=names)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_digest().alias("digest"), F.col("text").cast("binary").alias("text"))
    return stored(rows.mapInArrow(run, _STRETCHES).withColumn("stretch", F.monotonically_increasing_id()), "seed-hits")


def text_digest() -> Column:
    """Tells texts apart where rows repeat or lack a ``doc_id``."""
    return F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit("")))


def _best_window(agree: np.ndarray) -> tuple[int, int]:
    """Begin and end of the words in a row, AROUND + 1 at least or else all, that exceed the share AGREE by most words."""
    size = min(len(agree), AROUND + 1)
    excess = np.concatenate([[0.0], np.cumsum(agree - AGREE)])
    lowest = np.minimum.accumulate(excess[: len(excess) - size])
    end = size + int(np.argmax(excess[size:] - lowest))
    return int(np.argmin(excess[: end - size + 1])), end


def _verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lay each item over the document where seeds put it, and count the words that agree."""
    for batch in batches:
        rows = []
        columns = ("doc_id", "digest", "item_id", "begin", "words", "item_words", "shift")
        for doc_id, digest, item, begin, words, item_words, shift in zip(*(batch[c].to_pylist() for c in columns), strict=True):
            there, wanted = np.frombuffer(words, np.uint64), np.frombuffer(item_words, np.uint64)
            # Words of the item beyond the stretch don't agree.
            agree = np.zeros(len(wanted), bool)
            first, last = max(0, begin - shift), min(len(wanted), begin + len(there) - shift)
            agree[first:last] = there[first + shift - begin : last + shift - begin] == wanted[first:last]
            low, high = _best_window(agree)
            n_agree = int(np.count_nonzero(agree[low:high]))
            if n_agree >= min(LEAST, len(wanted)) and n_agree >= AGREE * (high - low):
                rows.append((doc_id, digest, item, high - low, n_agree, low + shift))
        out = list(zip(*rows, strict=True)) if rows else [[]] * 6
        types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32()]
        names = ["doc_id", "digest", "item_id", "n_compared", "n_agree", "begin"]
        yield pa.record_batch([pa.array(x, t) for x, t in zip(out, types, strict=True)], names=names)


def benchmark_overlaps(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs of documents and benchmark items that the documents contain.

    Takes ``doc_id`` and ``text`` of documents, ``item_id`` and ``text`` of
    items; other columns are ignored. Words are compared in lower case (ASCII)
    and without punctuation at their ends. An item counts as contained if
    ``AGREE`` of its words, and ``LEAST`` at least, stand in the document in
    place; of an item of fewer words, all must. Of an item of more than
    ``AROUND`` words, any ``AROUND + 1`` or more in a row are enough. Null and
    empty texts contain nothing; without documents or items the result is empty.

    Returns one row for each pair: ``doc_id``, ``digest`` (of the text),
    ``item_id``, ``n_compared`` and ``n_agree`` words, and ``begin``, the word
    where the compared ones begin (below 0 if the first are missing). Repeated
    rows give one pair.
    """
    seeds = _item_seeds(items)
    stretches = _stretches(docs, _filter(seeds), _masks(seeds))
    hits = stretches.select("stretch", F.explode(F.arrays_zip("seeds", "places")).alias("hit")).select("stretch", F.col("hit.seeds").alias("seed"), F.col("hit.places").alias("at"))
    known = seeds.select("item_id", "seed", "item_at").distinct()
    # Hits of an item that agree on where it begins are one candidate, verified on all words of the stretch.
    candidates = hits.join(known, "seed").select("stretch", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).distinct()
    words = seeds.select("item_id", "item_words").distinct()
    rows = candidates.join(words, "item_id").join(stretches.select("stretch", "doc_id", "digest", "begin", "words"), "stretch")
    best = F.max_by(F.struct("n_compared", "n_agree", "begin"), F.struct("n_agree", -F.col("begin"))).alias("best")
    return rows.mapInArrow(_verify, _FOUND).groupBy("doc_id", "digest", "item_id").agg(best).select("doc_id", "digest", "item_id", "best.*")


def without_benchmark(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that contain no item by ``benchmark_overlaps``, with all their columns, whatever their names.

    Repeated rows stay or go together, rows without an id go by their text, and
    null and empty texts stay. Without items all documents stay; an empty table
    gives an empty result.
    """
    found = benchmark_overlaps(docs, items).select(F.col("doc_id").alias("id"), F.col("digest").alias("of_text")).distinct()
    rows = docs.select(F.struct("*").alias("document"), F.col("doc_id").cast("long").alias("doc_id"), text_digest().alias("digest"))
    return rows.join(found, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("digest") == F.col("of_text")), "left_anti").select("document.*")
