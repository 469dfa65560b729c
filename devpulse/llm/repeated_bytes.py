"""Removal of byte strings that occur more than once in a corpus.

The suffixes of all texts are ordered as far as the first ``length`` bytes, by
passes over digits, the most significant first. Suffixes that are alone with
their digits leave the sort; those still together after the last digit start
with the same ``length`` bytes, so the groups left over are exactly the
repeated windows. Only equality matters, hence a digit is a hash of bytes of
the window, chosen so that most suffixes are decided many at a time:

1. the window's smallest 32-byte gram. Neighbouring suffixes share it, so one
   entry stands for a run of about 80 suffixes. A gram found in one run only
   ends the sort for all of them.
2. the bytes of the whole run. Equal runs are repeated throughout.
3. the window itself, for suffixes whose gram stands in different runs.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from devpulse.llm import blocks
from devpulse.llm.blocks import DIFFERS, ELSEWHERE, FIRST, Questions
from devpulse.session import stored
from devpulse.llm.text import SECOND, covered, window_hashes, window_minima

GRAM = 32
GRAMS, RUNS, WINDOWS = 0, 1, 2

RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
_RESULT = pa.schema(
    [("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]
)


class Runs(NamedTuple):
    """Runs of neighbouring suffixes with the same smallest gram, over the texts of a block."""

    document: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    gram: np.ndarray
    #: Two hashes of the run's bytes.
    content: np.ndarray
    second: np.ndarray
    #: The gram stands in the run more than once, so its own windows can be equal.
    periodic: np.ndarray


def _runs(texts: list[bytes], length: int) -> Runs:
    gram_length = min(GRAM, length)
    spread = length - gram_length + 1
    found: list[tuple[np.ndarray, ...]] = []
    for i, text in enumerate(texts):
        if len(text) < length:
            continue
        grams = window_hashes(np.frombuffer(text, np.uint8), gram_length)
        smallest = window_minima(grams, spread)
        begin = np.flatnonzero(np.concatenate(([True], smallest[1:] != smallest[:-1])))
        end = np.append(begin[1:], len(smallest))
        gram = smallest[begin]
        pairs = list(zip(begin.tolist(), end.tolist(), strict=True))
        content = np.frombuffer(b"".join([xxhash.xxh3_128_digest(text[a : b + length - 1]) for a, b in pairs]), np.uint64).reshape(-1, 2)
        counts = (np.count_nonzero(grams[a : b + spread - 1] == g) for (a, b), g in zip(pairs, gram, strict=True))
        periodic = np.fromiter(counts, np.int64, len(pairs)) > 1
        found.append((np.full(len(begin), i), begin, end, gram, content[:, 0], content[:, 1], periodic))
    if not found:
        none = np.empty(0, np.int64)
        return Runs(none, none, none, *[none.astype(np.uint64)] * 3, none.astype(bool))
    return Runs(*(np.concatenate(x) for x in zip(*found, strict=True)))


def _first_questions(runs: Runs) -> dict[int, Questions]:
    return {GRAMS: Questions(runs.gram, runs.content), RUNS: Questions(runs.content, seconds=runs.second)}


def _windows(texts: list[bytes], runs: Runs, undecided: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, Questions]:
    """Document and start of each window of the undecided runs, and the questions about them."""
    found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.uint64))]
    chosen = np.flatnonzero(undecided)
    for i in np.unique(runs.document[chosen]).tolist():
        own = chosen[slice(*np.searchsorted(runs.document[chosen], (i, i + 1)))]
        places = np.concatenate([np.arange(a, b) for a, b in zip(runs.begin[own].tolist(), runs.end[own].tolist(), strict=True)])
        hashes = (window_hashes(np.frombuffer(texts[i], np.uint8), length, salt)[places] for salt in (0, SECOND))
        found.append((np.full(len(places), i), places, *hashes))
    documents, starts, hashes, seconds = (np.concatenate(x) for x in zip(*found, strict=True))
    return documents, starts, Questions(hashes, seconds=seconds)


def _decide(runs: Runs, answers: dict[tuple[int, int], bytes], parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs repeated throughout, and runs whose windows have to be compared."""
    asked = _first_questions(runs)
    gram, content = (asked[k].answered(answers, k, parts) for k in (GRAMS, RUNS))
    repeated = content & ELSEWHERE > 0
    # Of equal runs, those of one block stand in for all.
    undecided = (gram & DIFFERS > 0) & (~repeated | (content & FIRST > 0))
    return repeated, undecided | runs.periodic


def remove_repeated_bytes(docs: DataFrame, length: int = 200) -> DataFrame:
    """Cut every byte covered by a ``length``-byte string that also starts elsewhere.

    Takes ``doc_id`` and ``text``; other columns are ignored. Texts are read as
    UTF-8 and never joined; a null text is empty. Strings overlap, may repeat
    within one text, and are judged on the input. A repeated row counts as an
    occurrence of its own, so equal rows of ``length`` bytes or more lose
    everything. An empty table gives an empty result.

    Returns one row for each input row: ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (unbroken stretches removed) and ``kept``, the bytes left over,
    which can begin or end within a character.
    """
    packed = blocks.pack(docs)
    parts = blocks.part_count(packed)
    first = stored(blocks.answer(blocks.ask(packed, lambda texts: _first_questions(_runs(texts, length)), parts), parts), "run-answers")

    def compare(block: int, ids: list[int | None], texts: list[bytes], answers: dict[tuple[int, int], bytes]) -> pa.Table:
        runs = _runs(texts, length)
        _, undecided = _decide(runs, answers, parts)
        return pa.Table.from_batches([_windows(texts, runs, undecided, length)[2].rows(block, WINDOWS, parts)])

    second = stored(blocks.answer(blocks.with_answers(packed, [first], compare, blocks.QUESTIONS), parts), "window-answers")

    def cut(block: int, ids: list[int | None], texts: list[bytes], answers: dict[tuple[int, int], bytes]) -> pa.Table:
        runs = _runs(texts, length)
        repeated, undecided = _decide(runs, answers, parts)
        document, start, windows = _windows(texts, runs, undecided, length)
        again = windows.answered(answers, WINDOWS, parts) & ELSEWHERE > 0
        document, start = document[again], start[again]
        bounds = np.searchsorted(document, np.arange(len(texts) + 1))
        run_bounds = np.searchsorted(runs.document, np.arange(len(texts) + 1))
        rows = []
        for i, (doc_id, text) in enumerate(zip(ids, texts, strict=True)):
            own = slice(run_bounds[i], run_bounds[i + 1])
            starts = np.zeros(len(text) + 1, bool)
            starts[start[bounds[i] : bounds[i + 1]]] = True
            for a, b in zip(runs.begin[own][repeated[own]].tolist(), runs.end[own][repeated[own]].tolist(), strict=True):
                starts[a:b] = True
            if not starts.any():
                rows.append((doc_id, len(text), 0, 0, text))
                continue
            removed = covered(np.flatnonzero(starts), length, len(text))
            spans = int(removed[0]) + int(np.count_nonzero(removed[1:] & ~removed[:-1]))
            kept = np.frombuffer(text, np.uint8)[~removed].tobytes()
            rows.append((doc_id, len(text), len(text) - len(kept), spans, kept))
        return pa.table([pa.array(x, f.type) for x, f in zip(zip(*rows, strict=True), _RESULT, strict=True)], schema=_RESULT)

    return blocks.with_answers(packed, [first, second], cut, RESULT)
