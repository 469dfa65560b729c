"""Repeated strings and passages against a count of every window in plain Python."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from devpulse.llm import blocks
from devpulse.llm.repeated_bytes import remove_repeated_bytes
from devpulse.llm.repeated_words import remove_repeated_passages

SCHEMA = "doc_id long, text string, n_words string, block string, kept int"


def made_up_texts(seed: int) -> list[str | None]:
    """Invented words with shared passages, periodic stretches, copies and empty texts."""
    r = random.Random(seed)
    words = [("é" if r.random() < 0.2 else "") + "".join(r.choices("abcde", k=r.randint(1, 6))) for _ in range(400)]
    passages = [r.choices(words, k=r.randint(8, 60)) for _ in range(6)]
    texts: list[str | None] = []
    for _ in range(60):
        own: list[str] = []
        for _ in range(r.randint(0, 5)):
            own += r.choices(words, k=r.randint(0, 30))
            if r.random() < 0.5:
                passage = list(r.choice(passages))
                if r.random() < 0.5:
                    passage[r.randrange(len(passage))] = "changed"
                own += passage
        texts.append("".join(w + r.choice([" ", "\n", "\t ", " x "]) for w in own))
    return [*texts, None, "", " \n", "a" * 500, "ab c " * 90, texts[3], texts[3], "x" * 19, "y" * 20, "y" * 20, " ".join(words * 3)]


def covered_places(sequences: list, length: int) -> list[list[bool]]:
    counts = Counter(tuple(s[i : i + length]) for s in sequences for i in range(len(s) - length + 1))
    out = []
    for s in sequences:
        hit = [False] * len(s)
        for i in range(len(s) - length + 1):
            if counts[tuple(s[i : i + length])] > 1:
                hit[i : i + length] = [True] * length
        out.append(hit)
    return out


@pytest.mark.parametrize(("seed", "length"), [(1, 20), (2, 40), (3, 200)])
def test_bytes_match_a_count_of_all_windows(spark, seed, length):
    texts = made_up_texts(seed)
    docs = spark.createDataFrame([(i, t, "x", "y", 0) for i, t in enumerate(texts)], SCHEMA).repartition(5)
    got = {r.doc_id: r for r in remove_repeated_bytes(docs, length).collect()}
    data = [(t or "").encode() for t in texts]
    for i, hit in enumerate(covered_places(data, length)):
        spans = sum(h and not (k and hit[k - 1]) for k, h in enumerate(hit))
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans) == (len(data[i]), sum(hit), spans), i
        assert bytes(got[i].kept) == bytes(b for b, h in zip(data[i], hit) if not h)


@pytest.mark.parametrize(("seed", "length"), [(4, 5), (5, 12), (6, 35)])
def test_passages_match_a_count_of_all_windows(spark, seed, length):
    texts = made_up_texts(seed)
    docs = spark.createDataFrame([(i, t, "x", "y", 0) for i, t in enumerate(texts)], SCHEMA).repartition(5)
    got = {r.doc_id: r for r in remove_repeated_passages(docs, length).collect()}
    words = [(t or "").encode().split() for t in texts]
    for i, hit in enumerate(covered_places(words, length)):
        assert (got[i].n_words, got[i].n_removed) == (len(words[i]), sum(hit)), i
        assert got[i].kept.encode() == b" ".join(w for w, h in zip(words[i], hit) if not h)


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_passages])
def test_empty_table_and_missing_ids(spark, remove):
    assert remove(spark.createDataFrame([], SCHEMA)).count() == 0
    same = " ".join(map(str, range(200)))
    rows = remove(spark.createDataFrame([(None, same, "", "", 0), (None, same, "", "", 0), (7, "short", "", "", 0)], SCHEMA)).collect()
    assert sorted((r.doc_id or 0, len(r.kept)) for r in rows) == [(0, 0), (0, 0), (7, 5)]


def test_values_with_equal_keys_differ_by_their_second_hash(spark):
    keys, seconds = np.array([7, 8, 9], np.uint64), [np.array(x, np.uint64) << np.uint64(32) for x in ([1, 1, 1], [1, 2, 1], [3, 2, 1])]
    asked = [blocks.Questions(keys, seconds=s) for s in seconds]
    rows = pa.Table.from_batches([q.rows(block, 0, 2) for block, q in enumerate(asked)])
    answers = blocks.answer(spark.createDataFrame(rows), 2).collect()
    told = [q.answered({(r.kind, r.part): bytes(r.answers) for r in answers if r.block == block}, 0, 2) for block, q in enumerate(asked)]
    assert [(t & blocks.ELSEWHERE > 0).tolist() for t in told] == [[True, False, True], [True, True, True], [False, True, True]]


def test_more_blocks_than_parts_of_the_session(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 50)
    texts = made_up_texts(7)
    packed = blocks.pack(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert blocks.part_count(packed) == packed.count() // blocks.BLOCKS_A_PART > 8
