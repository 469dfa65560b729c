"""Formatting conversations as training text, with a mask over what to learn.

A turn is ``### role: text</turn>`` and a line feed. Control strings inside
roles and texts get a backslash before them, as do backslashes, so the turns
can be read back exactly. Texts are assembled column by column: the lengths of
all headers, contents and ends give offsets into one buffer, and each piece is
copied to its place by numpy.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BEGIN, COLON, END = "### ", ": ", "</turn>\n"
LEARNED = "assistant"
_CONTROL = r"(\\|### |</turn>)"
_TURN = re.compile(r"### ((?:[^\\:]++|\\.)*+): ((?:[^\\<]++|\\.|<(?!/turn>))*+)</turn>\n", re.DOTALL)
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)

FORMATTED = "conv_id long, n_turns long, formatted string, learned array<struct<begin: int, end: int>>"
_SPANS = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())]))


def _bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column one after another, and the length of each value."""
    column = column.cast(pa.large_string())
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    return data, np.diff(ends)


def _copy(out: np.ndarray, column: pa.Array, starts: np.ndarray) -> None:
    """Put each value of the column into the buffer at its start."""
    data, lengths = _bytes_of(column)
    before = np.cumsum(lengths) - lengths
    out[np.repeat(starts - before, lengths) + np.arange(len(data))] = data


def _assemble(rows: pa.Table) -> pa.RecordBatch:
    """One row for each conversation of rows in order, which hold whole conversations."""
    column = {c: pc.fill_null(rows[c].combine_chunks(), "") for c in ("role", "text")}
    role = pc.replace_substring(pc.replace_substring_regex(column["role"], _CONTROL, r"\\\1"), ":", "\\:")
    heads = pc.binary_join_element_wise(BEGIN, role, COLON, "")
    bodies = pc.replace_substring_regex(column["text"], _CONTROL, r"\\\1")
    ends = pa.array([END]).take(pa.array(np.zeros(len(rows), np.int64)))

    lengths = np.stack([_bytes_of(x)[1] for x in (heads, bodies, ends)], axis=1)
    offsets = np.concatenate(([0], np.cumsum(lengths)))
    starts = offsets[:-1].reshape(-1, 3)
    out = np.empty(int(offsets[-1]), np.uint8)
    for k, pieces in enumerate((heads, bodies, ends)):
        _copy(out, pieces, starts[:, k])

    first = np.flatnonzero(_new_conversation(rows))
    begins = starts[first, 0]
    formatted = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(np.append(begins, offsets[-1])), pa.py_buffer(out))
    conversation = np.cumsum(_new_conversation(rows)) - 1
    learned = np.flatnonzero(pc.equal(column["role"], LEARNED).to_numpy(zero_copy_only=False))
    at = starts[learned, 1] - begins[conversation[learned]]
    spans = pa.StructArray.from_arrays([pa.array(at, pa.int32()), pa.array(at + lengths[learned, 1], pa.int32())], fields=list(_SPANS.value_type))
    bounds = np.searchsorted(conversation[learned], np.arange(len(first) + 1))
    turns = np.diff(np.append(first, len(rows)))
    return pa.record_batch(
        [
            rows["conv_id"].combine_chunks().take(pa.array(first)),
            pa.array(turns, pa.int64()),
            formatted.cast(pa.string()),
            pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), spans, type=_SPANS),
        ],
        names=["conv_id", "n_turns", "formatted", "learned"],
    )


def _new_conversation(rows: pa.Table) -> np.ndarray:
    ids = pc.fill_null(rows["conv_id"], 0).to_numpy()
    missing = rows["conv_id"].is_null().to_numpy()
    return np.concatenate(([True], (ids[1:] != ids[:-1]) | (missing[1:] != missing[:-1])))


def format_conversations(turns: DataFrame) -> DataFrame:
    """Put each conversation's turns into one training text.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Turns come in order of ``turn``, null first, then of role and
    text; repeated rows are turns of their own. A null role or text is empty,
    rows without ``conv_id`` are one conversation, and an empty table gives an
    empty result.

    Returns ``conv_id``, ``n_turns``, ``formatted`` and ``learned``: where the
    assistant's texts stand in it, in bytes of UTF-8, the end exclusive. A
    conversation is one value, so it has to fit into a task.
    """
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"))
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").drop("turn")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            # The last conversation of a batch may go on in the next.
            new = _new_conversation(pa.Table.from_batches([batch]))
            new[0] = bool(held) and held[-1]["conv_id"][-1] != batch["conv_id"][0]
            if new.any():
                cut = int(np.flatnonzero(new)[-1])
                whole = [*held, batch.slice(0, cut)]
                yield _assemble(pa.Table.from_batches(whole))
                held, batch = [], batch.slice(cut)
            held.append(batch)
        if held:
            yield _assemble(pa.Table.from_batches(held))

    return rows.mapInArrow(run, FORMATTED)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts that a formatted conversation was made of."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def learned_texts(formatted: str, learned: list[dict[str, int]]) -> list[str]:
    """The texts under the mask."""
    data = formatted.encode()
    return [unescape(data[span["begin"] : span["end"]].decode()) for span in learned]
