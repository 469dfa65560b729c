"""Finding values that occur more than once in a corpus, block by block.

Documents are packed into blocks of some megabytes. A block asks about each
distinct value it holds once; the question goes to the part of the value
space that owns it, which sees the questions of all blocks together. So a
value that a third of the corpus shares costs one entry per block, and no
document has to be named in a question: the answers come back in the order of
the questions and are joined with the block.

The value space has more parts the more blocks there are, so a part's size
stays the same. Where equal keys must mean equal values, a second hash beside
the key makes 96 bits of it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devpulse.session import stored

#: Bytes of text after which a block is closed; a longer text has its own.
BLOCK_BYTES = 16 << 20
#: Blocks for which the value space has one part more.
BLOCKS_A_PART = 4
#: Bits of an answer: the value is in another block too; this block is the
#: first of those that hold it; blocks gave different contents for it.
ELSEWHERE, FIRST, DIFFERS = 1, 2, 4

QUESTIONS = "block long, kind int, part int, keys binary, seconds binary, contents binary"
ANSWERS = "block long, kind int, part int, answers binary"
_QUESTIONS = pa.schema(
    [("block", pa.int64()), ("kind", pa.int32()), ("part", pa.int32()), *((c, pa.binary()) for c in ("keys", "seconds", "contents"))]
)
_ANSWERS = pa.schema([("block", pa.int64()), ("kind", pa.int32()), ("part", pa.int32()), ("answers", pa.binary())])
_PACKED = pa.schema([("block", pa.int64()), ("documents", pa.large_binary())])


def pack(docs: DataFrame) -> DataFrame:
    """``block`` and ``documents``: the ids and texts of some documents, compressed."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False))
            begin = 0
            while begin < batch.num_rows:
                before = int(ends[begin - 1]) if begin else 0
                end = min(int(np.searchsorted(ends, before + BLOCK_BYTES - size)) + 1, batch.num_rows)
                held.append(batch.slice(begin, end - begin))
                size += int(ends[end - 1]) - before
                begin = end
                if size >= BLOCK_BYTES:
                    yield _packed(held)
                    held, size = [], 0
        if held:
            yield _packed(held)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return stored(rows.mapInArrow(run, "block long, documents binary"), "packed-documents")


def _packed(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3))
    with pa.ipc.new_stream(sink, batches[0].schema, options=options) as out:
        out.write_table(pa.Table.from_batches(batches).combine_chunks())
    return pa.record_batch(
        [pa.array([uuid4().int >> 65], pa.int64()), pa.array([sink.getvalue().to_pybytes()], pa.binary())],
        names=["block", "documents"],
    )


def unpack(packed: bytes) -> tuple[list[int | None], list[bytes]]:
    """The ids and texts of a block; a missing text is empty."""
    table = pa.ipc.open_stream(packed).read_all()
    return table["doc_id"].to_pylist(), pc.fill_null(table["text"], b"").to_pylist()


class Questions:
    """The distinct values of one kind in a block, and where each document's values stand among them.

    ``seconds`` are second hashes of the values, of which 32 bits are used:
    blocks then share a value only if both agree. Within a block, values are few enough for 64 bits.
    """

    def __init__(self, values: np.ndarray, contents: np.ndarray | None = None, seconds: np.ndarray | None = None) -> None:
        self.keys, first, self.places, self.counts = np.unique(values, return_index=True, return_inverse=True, return_counts=True)
        self.seconds = None if seconds is None else (seconds[first] >> np.uint64(32)).astype(np.uint32)
        self.contents = None
        if contents is not None:
            # One content for each value, and 0 where the block itself has several.
            low = np.full(len(self.keys), np.iinfo(np.uint64).max, np.uint64)
            high = np.zeros(len(self.keys), np.uint64)
            np.minimum.at(low, self.places, contents)
            np.maximum.at(high, self.places, contents)
            self.contents = np.where(low == high, low, np.uint64(0))

    def _parts(self, parts: int) -> list[np.ndarray]:
        owner = (self.keys % np.uint64(parts)).astype(np.int64)
        order = np.argsort(owner, kind="stable")
        return np.split(order, np.searchsorted(owner[order], np.arange(1, parts)))

    def rows(self, block: int, kind: int, parts: int) -> pa.RecordBatch:
        found = [(part, places) for part, places in enumerate(self._parts(parts)) if len(places)]

        def dealt(values: np.ndarray | None) -> pa.Array:
            return pa.array([None if values is None else values[places].tobytes() for _, places in found], pa.binary())

        return pa.record_batch(
            [
                pa.array([block] * len(found), pa.int64()),
                pa.array([kind] * len(found), pa.int32()),
                pa.array([part for part, _ in found], pa.int32()),
                dealt(self.keys),
                dealt(self.seconds),
                dealt(self.contents),
            ],
            schema=_QUESTIONS,
        )

    def answered(self, answers: dict[tuple[int, int], bytes], kind: int, parts: int) -> np.ndarray:
        """The answer to each value as it was given to the constructor, repeats within the block counted in."""
        out = np.zeros(len(self.keys), np.uint8)
        for part, places in enumerate(self._parts(parts)):
            if len(places):
                out[places] = np.frombuffer(answers[kind, part], np.uint8)
        out[self.counts > 1] |= ELSEWHERE
        return out[self.places]


def part_count(packed: DataFrame) -> int:
    """Parts of the value space: one for each shuffle partition of the session, or more if there are many blocks."""
    return max(int(packed.sparkSession.conf.get("spark.sql.shuffle.partitions")), packed.count() // BLOCKS_A_PART)


def ask(packed: DataFrame, questions: Callable[[list[bytes]], dict[int, Questions]], parts: int) -> DataFrame:
    """The questions that ``questions(texts)`` has for each block, by kind."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, documents in zip(batch["block"].to_pylist(), batch["documents"], strict=True):
                for kind, asked in questions(unpack(documents.as_buffer())[1]).items():
                    yield asked.rows(block, kind, parts)

    return packed.mapInArrow(run, QUESTIONS)


def _joined(table: pa.Table, column: str, dtype: type = np.uint64) -> np.ndarray:
    return np.concatenate([np.frombuffer(x, dtype) for x in table[column].to_pylist()])


def answer(questions: DataFrame, parts: int) -> DataFrame:
    """Answer all blocks' questions, each part of the value space in its own group."""

    def run(table: pa.Table) -> pa.Table:
        keys = _joined(table, "keys")
        hashes = [keys] if table["seconds"].null_count else [_joined(table, "seconds", np.uint32), keys]
        order = np.lexsort(hashes)
        new = np.zeros(len(keys), bool)
        new[0] = True
        for values in hashes:
            new[1:] |= values[order[1:]] != values[order[:-1]]
        begins = np.flatnonzero(new)
        sizes = np.diff(np.append(begins, len(keys)))
        found = np.where(np.repeat(sizes, sizes) > 1, ELSEWHERE, 0).astype(np.uint8)
        found[begins] |= FIRST
        if table["contents"].null_count == 0:
            contents = _joined(table, "contents")[order]
            low, high = np.minimum.reduceat(contents, begins), np.maximum.reduceat(contents, begins)
            found[np.repeat((low != high) | (low == 0), sizes)] |= DIFFERS
        out = np.empty_like(found)
        out[order] = found
        ends = np.cumsum(pc.binary_length(table["keys"]).to_numpy()) // 8
        return pa.table(
            [table["block"], table["kind"], table["part"], pa.array([x.tobytes() for x in np.split(out, ends[:-1])], pa.binary())],
            schema=_ANSWERS,
        )

    return questions.repartition(parts, "kind", "part").groupBy("kind", "part").applyInArrow(run, ANSWERS)


def with_answers(
    packed: DataFrame,
    answers: list[DataFrame],
    work: Callable[[int, list[int | None], list[bytes], dict[tuple[int, int], bytes]], pa.Table],
    schema: str,
) -> DataFrame:
    """``work(block, ids, texts, answers)`` for every block."""

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        told = {(k, p): a for k, p, a in zip(*(right[c].to_pylist() for c in ("kind", "part", "answers")), strict=True)}
        ids, texts = unpack(left["documents"][0].as_buffer())
        return work(left["block"][0].as_py(), ids, texts, told)

    told = reduce(DataFrame.unionByName, answers)
    return packed.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(run, schema)
