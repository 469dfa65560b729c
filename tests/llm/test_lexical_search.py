"""Ranked search against scores of all items and documents in plain Python."""

import math
import random
import re
from collections import Counter

import pytest

from devpulse.llm import lexical_search
from devpulse.llm.lexical_search import best_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return ["".join(c.lower() if "A" <= c <= "Z" else c for c in t) for t in TERM.findall(text or "")]


def expected(docs: list[tuple], items: list[tuple], k: int) -> set[tuple]:
    counts = [(doc_id, Counter(terms(text))) for doc_id, text, *_ in docs]
    sizes = [c.total() for _, c in counts]
    n_docs, total = sum(n > 0 for n in sizes), sum(sizes)
    holding = Counter(t for _, c in counts for t in c)
    out = set()
    for item_id in {i for i, _ in items}:
        wanted = {t for i, text in items if i == item_id for t in terms(text)}
        weights = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) for t in wanted}
        scored = []
        for (doc_id, c), n in zip(counts, sizes, strict=True):
            m = 100 - 90 + 90 * n * n_docs // max(total, 1)
            score = sum(weights[t] * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t in wanted if c[t])
            if score > 0 and doc_id is not None:
                scored.append((-score, doc_id))
        out |= {(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:k], 1)}
    return out


def made_up_rows() -> tuple[list[tuple], list[tuple]]:
    """Invented documents with frequent and rare words, copies and odd rows; items taken from some of them."""
    r = random.Random(11)
    words = ["".join(r.choices("abcdeÉé1", k=r.randint(1, 5))) for _ in range(300)]
    texts = [" ".join(words[min(299, int(r.expovariate(0.02)))] for _ in range(r.randint(1, 200))) for _ in range(400)]
    texts += [texts[0]] * 30 + [texts[1].upper(), None, "", " -!", "Straße_x", "x" * 50_000, "日本語 text"]
    docs = [(i, t, i) for i, t in enumerate(texts)] + [(7, texts[7], 0), (None, texts[3], 0)]
    items = [(i, " ".join(t.split()[:40])) for i, t in enumerate(texts[:60])] + [(3, "another text 日本語"), (900, None), (901, "--"), (902, "unheard-of"), (None, "STRASSE straße_X")]
    return docs, items + items[:5]


@pytest.mark.parametrize("limits", [(65_536, 32), (300, 4)])
def test_ranking_matches_all_scores(spark, monkeypatch, limits):
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", limits[0])
    monkeypatch.setattr(lexical_search, "LEAF", limits[1])
    docs, items = made_up_rows()
    found = best_documents(spark.createDataFrame(docs, "doc_id long, text string, item int").repartition(5), spark.createDataFrame(items, "item_id int, text string"))
    got = [tuple(r) for r in found.collect()]
    assert set(got) == expected(docs, items, 10) and len(got) == len(set(got))


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert best_documents(docs.limit(0), items).count() == 0
    assert best_documents(docs.where("doc_id = 2"), items).count() == 0
    assert best_documents(docs, items.limit(0)).count() == 0
    assert [tuple(r)[:3] for r in best_documents(docs, items).collect()] == [(1, 1, 1)]
