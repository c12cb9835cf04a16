"""Hard negatives against a comparison of all pairs."""

from __future__ import annotations

import numpy as np

from tideline.llm import negatives

SCHEMA = "vec_id long, embedding array<double>, label int, score string"


def brute(x: np.ndarray, labels: np.ndarray, every: int, positives: int, count: int, low: int, high: int) -> set[tuple]:
    out, ids = set(), np.arange(len(x))
    for a in range(0, len(x), every):
        scores = x @ x[a]
        order = np.lexsort((ids, -scores))
        same = [i for i in order if labels[i] == labels[a] and i != a][:positives]
        for p in same:
            fits = [i for i in order if labels[i] != labels[a] and low * scores[p] <= 100 * scores[i] <= high * scores[p]]
            out |= {(a, int(p), r, int(i), scores[p], scores[i]) for r, i in enumerate(fits[:count], 1)}
    return out


def test_equals_all_pairs(spark, monkeypatch):
    for name, value in {"ANCHOR_ROWS": 20, "LEAST_ROWS": 300, "ROW_CHUNK": 90, "ANCHOR_CHUNK": 7}.items():
        monkeypatch.setattr(negatives, name, value)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(8, 20)) * 6
    x = np.floor(centres[rng.integers(0, 8, 900)] + 4 * rng.normal(size=(900, 20)))
    x[100:400] = x[100]
    labels = rng.integers(0, 4, 900)
    rows = [(i, v.tolist(), int(label), "x") for i, (v, label) in enumerate(zip(x, labels))]
    odd = [rows[50], (1000, None, 1, "x"), (1050, [float("nan")] * 20, 1, "x"), (1100, [None] * 20, 1, "x"), (1150, x[0].tolist(), None, "x"), (None, x[0].tolist(), 1, "x")]
    table = spark.createDataFrame(rows + odd, SCHEMA)
    got = [tuple(r) for r in negatives.hard_negatives(table, every=10).collect()]
    assert len(got) == len(set(got))
    assert set(got) == brute(x, labels, 10, 5, 3, 50, 95)
    assert negatives.hard_negatives(table.limit(0)).count() == 0


def test_few_rows(spark):
    rows = [(0, [4.0, 0.0], 1, "x"), (1, [2.0, 0.0], 1, "x"), (2, [1.5, 9.0], 2, "x"), (3, [1.0, 0.0], 2, "x"), (4, [0.5, 0.0], 2, "x")]
    got = negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 2, 8.0, 6.0), (0, 1, 2, 3, 8.0, 4.0)]
