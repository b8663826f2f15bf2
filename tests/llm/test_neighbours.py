"""Nearest neighbours against all inner products."""

import math

import numpy as np
import pytest

from lakekit.llm.neighbours import nearest

SCHEMA = "vec_id long, embedding array<float>, score string, id int"


def brute(rows, query_ids, k):
    usable = {
        i: np.array(v, np.float32).astype(float) for i, v, *_ in rows
        if i is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)
    }
    width = max(map(len, usable.values()))
    padded = {i: np.pad(v, (0, width - len(v))) for i, v in usable.items()}
    return {
        q: sorted((-float(padded[q] @ v), i) for i, v in padded.items() if i != q)[:k] for q in query_ids if q in padded
    }


def search(table, rows, every, k=20):
    vectors = table(rows, SCHEMA)
    out = {}
    for r in nearest(vectors, vectors.where(f"vec_id % {every} = 0"), k).orderBy("query_id", "rank").collect():
        out.setdefault(r["query_id"], []).append((-r["score"], r["vec_id"]))
        assert r["rank"] == len(out[r["query_id"]])
    return out


@pytest.mark.parametrize("count", [300, 2000, 12000])
def test_recall_on_vectors_without_structure(table, count):
    rng = np.random.default_rng(3)
    rows = [(i, (v / np.linalg.norm(v)).tolist(), None, None) for i, v in enumerate(rng.standard_normal((count, 64)))]
    got, expected = search(table, rows, 20), brute(rows, range(0, count, 20), 20)
    assert got.keys() == expected.keys()
    for q, found in got.items():
        assert found == sorted(found) and len(found) == 20
    recall = np.mean([len({i for _, i in got[q]} & {i for _, i in expected[q]}) / 20 for q in got])
    assert recall >= 0.95


def test_few_odd_vectors_are_exact(table):
    rows = [(i, [float(i % 5), 1.0, -float(i)], None, None) for i in range(1, 15)]
    rows += [(20, None, None, None), (21, [0.0, 0.0, 0.0], None, None), (22, [1.0, None, 2.0], None, None), (23, [], None, None)]
    rows += [(24, [float("nan"), 1.0, 1.0], None, None), (25, [float("inf"), 1.0, 1.0], None, None), (None, [1.0, 1.0, 1.0], None, None)]
    rows += [(30, [1e6, 1.0], None, None), (32, [2.0, 1.0, -1.0], None, None), (32, [2.0, 1.0, -1.0], None, None), (34, [2.0, 1.0, -1.0], None, None)]
    got, expected = search(table, rows, 2), brute(rows, [i for i, *_ in rows if i is not None and i % 2 == 0], 20)
    assert got.keys() == expected.keys()
    for q in got:
        assert [i for _, i in got[q]] == [i for _, i in expected[q]]
        assert [s for s, _ in got[q]] == pytest.approx([s for s, _ in expected[q]])


def test_empty_table(table):
    vectors = table([], SCHEMA)
    assert nearest(vectors, vectors).count() == 0
