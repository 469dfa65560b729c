"""Near-duplicate groups against all pairs compared in plain Python."""

import random

import numpy as np

from devpulse.llm import near_duplicates
from devpulse.llm.components import connected_components
from devpulse.llm.near_duplicates import estimate, near_duplicate_groups, sketch


def edited(r: random.Random, words: list[str], share: float) -> list[str]:
    return [r.choice(["new", "other", "Third"]) + str(r.random())[:5] if r.random() < share else w for w in words]


def made_up_texts() -> list[str | None]:
    """Invented originals with copies edited lightly to heavily, and odd rows."""
    r = random.Random(5)
    texts: list[str | None] = [None, "", " \t", "one", "ONE", "one two", "one two three", "É ok", "é ok"]
    for _ in range(12):
        original = ["".join(r.choices("abcdefgh", k=4)) for _ in range(r.randint(20, 300))]
        texts += [" ".join(edited(r, original, r.random() * 0.12)) for _ in range(r.randint(1, 14))]
    return [*texts, texts[-1], texts[-1].upper()]


def expected(texts: list[str | None], size: int) -> list[int]:
    def ascii_lower(t: str) -> list[bytes]:
        return t.encode().lower().split()

    sets = []
    for t in texts:
        w = ascii_lower(t or "")
        sets.append({tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return label


def test_groups_match_all_pairs(spark, monkeypatch):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, i, "x") for i, t in enumerate(texts)], "doc_id long, text string, row long, kept string").repartition(4)
    for limit in (near_duplicates.SLICE, 700):  # the small one deals groups out over several tasks
        monkeypatch.setattr(near_duplicates, "SLICE", limit)
        got = near_duplicate_groups(docs, size=4).select("document.doc_id", "component_id", "kept").collect()
        assert [r.component_id for r in sorted(got)] == expected(texts, 4)
        assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_repeated_rows_keep_one_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")] * 3 + [(None, "a b c d e f"), (None, None)], "doc_id long, text string")
    got = near_duplicate_groups(docs).collect()
    assert sorted((r.component_id or 0, r.kept) for r in got) == [(0, True), (1, False), (1, False), (1, False), (1, True)]
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_estimate_is_near_the_similarity():
    r = np.random.default_rng(1)
    for share in (0.0, 0.5, 0.8, 0.95):
        errors = []
        for _ in range(40):
            both, a, b = (r.integers(0, 2**63, n, dtype=np.uint64) for n in (int(400 * share), 200 - int(200 * share), 200 - int(200 * share)))
            x, y = np.concatenate([both, a]), np.concatenate([both, b])
            errors.append(estimate(sketch(x)[None], np.array([len(x)]), sketch(y), len(y))[0] - share)
        assert abs(np.mean(errors)) < 0.03 - 0.02 * (share == 0)


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(200)] + [(1000, 1001), (5, 5)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len({r.component for r in got if r.node <= 200}) == 1
    assert len({r.component for r in got}) == 2
