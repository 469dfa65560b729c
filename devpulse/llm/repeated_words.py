"""Removal of word passages that occur more than once in a corpus.

A passage that two places share is found from anchors: short windows hashed
only at places whose number, modulo a period, lies in a difference cover. For
any two places there is a shift below the period that brings both onto the
cover, so two equal passages always have an equal anchor at the same distance
from their start. Anchors found twice are then extended: the full windows round
them are compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from devpulse.llm import blocks
from devpulse.llm.blocks import ELSEWHERE, Questions
from devpulse.session import stored
from devpulse.llm.text import SECOND, WordIds, covered, window_hashes

#: Periods with a cover: every difference modulo the period is one of two members.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16)}
ANCHORS, WINDOWS = 0, 1

RESULT = "doc_id long, n_words long, n_removed long, kept string"
_RESULT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())])


class _Passages:
    """Anchors and windows of the texts of a block, windows being ``length`` words long."""

    def __init__(self, texts: list[bytes], length: int, ids: WordIds) -> None:
        self.length = length
        # The anchor takes what the largest shift leaves of a window, most of it if possible.
        self.period = max(p for p in COVERS if p <= max(1, length * 2 // 3))
        self.anchor = length - self.period + 1
        cover = np.isin(np.arange(self.period), COVERS[self.period])
        self.words = [text.split() for text in texts]
        self.hashes = [ids.of(words) for words in self.words]
        found = []
        for i, hashes in enumerate(self.hashes):
            if len(hashes) >= length:
                anchors = window_hashes(hashes, self.anchor)
                places = np.flatnonzero(np.resize(cover, len(anchors)))
                found.append((np.full(len(places), i), places, anchors[places]))
        none = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))
        self.documents, self.places, self.anchors = (np.concatenate(x) for x in zip(none, *found, strict=True))

    def candidates(self, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray, Questions]:
        """Document and start of each window that holds a shared anchor, and the questions about them."""
        found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.uint64))]
        documents, places = self.documents[shared], self.places[shared]
        for i in np.unique(documents).tolist():
            own = places[slice(*np.searchsorted(documents, (i, i + 1)))]
            windows, seconds = (window_hashes(self.hashes[i], self.length, salt) for salt in (0, SECOND))
            # A window that starts up to period - 1 words before an anchor holds it.
            near = covered(own, self.period, len(windows) + 2 * self.period)
            starts = np.flatnonzero(near[self.period - 1 : self.period - 1 + len(windows)])
            found.append((np.full(len(starts), i), starts, windows[starts], seconds[starts]))
        documents, starts, windows, seconds = (np.concatenate(x) for x in zip(*found, strict=True))
        return documents, starts, Questions(windows, seconds=seconds)


def remove_repeated_passages(docs: DataFrame, length: int = 35) -> DataFrame:
    """Cut every word covered by ``length`` consecutive words that also start elsewhere.

    Takes ``doc_id`` and ``text``; other columns are ignored. Words are what
    ASCII white space separates, unchanged; a null text has none. Passages lie
    within one text, may repeat in it, and are judged on the input. Repeated
    rows count as occurrences of their own. An empty table gives an empty
    result.

    Returns one row for each input row: ``doc_id``, ``n_words``, ``n_removed``
    and ``kept``, the remaining words joined by single spaces.
    """
    packed = blocks.pack(docs)
    parts = blocks.part_count(packed)

    def anchors(texts: list[bytes]) -> dict[int, Questions]:
        return {ANCHORS: Questions(_Passages(texts, length, WordIds()).anchors)}

    def extend(texts: list[bytes], answers: dict[tuple[int, int], bytes]) -> tuple[_Passages, np.ndarray, np.ndarray, Questions]:
        passages = _Passages(texts, length, WordIds())
        shared = Questions(passages.anchors).answered(answers, ANCHORS, parts) & ELSEWHERE > 0
        return passages, *passages.candidates(shared)

    def compare(block: int, ids: list[int | None], texts: list[bytes], answers: dict[tuple[int, int], bytes]) -> pa.Table:
        return pa.Table.from_batches([extend(texts, answers)[3].rows(block, WINDOWS, parts)])

    def cut(block: int, ids: list[int | None], texts: list[bytes], answers: dict[tuple[int, int], bytes]) -> pa.Table:
        passages, documents, starts, windows = extend(texts, answers)
        again = windows.answered(answers, WINDOWS, parts) & ELSEWHERE > 0
        documents, starts = documents[again], starts[again]
        bounds = np.searchsorted(documents, np.arange(len(texts) + 1))
        rows = []
        for i, (doc_id, words) in enumerate(zip(ids, passages.words, strict=True)):
            kept = words
            if bounds[i] < bounds[i + 1]:
                removed = covered(starts[bounds[i] : bounds[i + 1]], length, len(words))
                kept = [words[k] for k in np.flatnonzero(~removed).tolist()]
            rows.append((doc_id, len(words), len(words) - len(kept), b" ".join(kept).decode()))
        return pa.table([pa.array(x, f.type) for x, f in zip(zip(*rows, strict=True), _RESULT, strict=True)], schema=_RESULT)

    first = stored(blocks.answer(blocks.ask(packed, anchors, parts), parts), "anchor-answers")
    second = stored(blocks.answer(blocks.with_answers(packed, [first], compare, blocks.QUESTIONS), parts), "window-answers")
    return blocks.with_answers(packed, [first, second], cut, RESULT)
