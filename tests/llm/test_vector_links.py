"""Links between vectors against all pairs compared with NumPy."""

import math

import numpy as np
import pytest

from devpulse.llm import vector_links
from devpulse.llm.vector_links import linked_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, node long, space string"


def expected(rows: list[tuple]) -> dict[int, tuple[int, int]]:
    links = {r[0]: set() for r in rows}
    for a, x, la, *_ in rows:
        for b, y, lb, *_ in rows:
            if a < b and la is not None and la == lb and x and y and len(x) == len(y) and None not in [*x, *y]:
                u, v = np.array(x, np.float64), np.array(y, np.float64)
                if np.isfinite([*u, *v]).all() and u.any() and v.any() and u @ v / math.sqrt((u @ u) * (v @ v)) >= 0.93:
                    links[a].add(b)
                    links[b].add(a)
    out = {}
    for start in sorted(links):
        found = [start] if start not in out else []
        while found:
            at = found.pop()
            if at not in out:
                out[at] = (len(links[at]), start)
                found += links[at]
    return out


def made_up_vectors() -> list[tuple]:
    """Vectors around a few centres at many distances, a chain, equal and scaled ones, and odd rows."""
    r = np.random.default_rng(3)
    vectors = []
    for spread in (0.02, 0.1, 0.2, 0.3, 0.4):
        centre = r.normal(size=8)
        centre /= np.linalg.norm(centre)
        vectors += [centre + r.normal(size=8) * spread / 8**0.5 for _ in range(60)]
    vectors += [np.array([math.cos(i * 0.3), math.sin(i * 0.3)] + [0.0] * 6) for i in range(12)]
    vectors += [r.normal(size=8) for _ in range(60)]
    vectors += [vectors[0]] * 20 + [vectors[1] * 5, -vectors[1]]
    rows = [([float(np.float32(x)) for x in v], i % 2 if i > 200 else 0) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 8, [None] + [1.0] * 7, [math.nan] * 8, [math.inf] * 8, [1.0], [2.0], [3e38] * 8, [1e-40] * 8]
    rows += [(x, label) for x in odd for label in (0, 0, None)]
    return [(i, x, label, i, "s") for i, (x, label) in enumerate(rows)]


@pytest.mark.parametrize("limits", [(2048, 16_384), (25, 100)])
def test_links_match_all_pairs(spark, monkeypatch, limits):
    monkeypatch.setattr(vector_links, "SLICE", limits[0])
    monkeypatch.setattr(vector_links, "CHUNK", limits[1])
    rows = made_up_vectors()
    got = linked_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5)).select("vector.vec_id", "n_links", "component_id", "kept").collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == expected(rows)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got) and len(got) == len(rows)


def test_repeated_ids_and_empty_table(spark):
    rows = [(1, [1.0, 0.0], 1, 0, "")] * 3 + [(None, [1.0, 0.1], 1, 0, ""), (None, None, None, 0, "")]
    vectors = spark.createDataFrame(rows, SCHEMA)
    got = linked_vectors(vectors).collect()
    assert sorted((r.component_id or 0, r.n_links, r.kept) for r in got) == [(0, 0, True)] + [(1, 3, False)] * 3 + [(1, 3, True)]
    assert linked_vectors(vectors.limit(0)).count() == 0
