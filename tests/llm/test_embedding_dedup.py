"""Near-duplicate vectors against a comparison of all pairs."""

from __future__ import annotations

import numpy as np

from tideline.llm import embedding_dedup

SCHEMA = "vec_id long, embedding array<double>, id string, v int"


def brute(x: np.ndarray, threshold: float) -> dict[int, tuple]:
    u = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = u @ u.T >= threshold
    np.fill_diagonal(near, False)
    root = np.arange(len(x))
    while True:
        new = np.minimum(root, np.where(near, root, len(x)).min(1))
        if (new == root).all():
            return {i: (int(near[i].sum()), int(root[i]), bool(root[i] == i)) for i in range(len(x))}
        root = new


def test_equals_all_pairs(spark, monkeypatch):
    for name, value in {"CELL_ROWS": 100, "QUERIES": 64}.items():
        monkeypatch.setattr(embedding_dedup, name, value)
    rng = np.random.default_rng(5)
    x = rng.normal(size=(1600, 32))
    x[100:500] = x[100] + 0.08 * rng.normal(size=(400, 32))
    x[600:900] = x[600]
    x[900:940] = x[900] + np.arange(40)[:, None] * 0.05 * rng.normal(size=32)
    x[1000:1100] = x[1100:1200] * 3
    want = brute(x, 0.95)
    rows = [(i, v.tolist(), "x", 1) for i, v in enumerate(x)]
    odd = [(2000, None), (2001, [0.0] * 32), (2002, [float("inf")] * 32), (2003, [None] * 32), (None, x[0].tolist())]
    table = spark.createDataFrame([*rows, rows[3], *[(*r, "x", 1) for r in odd]], SCHEMA).repartition(6)
    got = embedding_dedup.near_duplicates(table).collect()
    assert len(got) == len(rows) + 6
    assert {(r["vec_id"], r["n_links"], r["component_id"], r["kept"]) for r in got if (r["vec_id"] or 2000) >= 2000 and r["vec_id"] != 0} == {(i, 0, i, True) for i, _ in odd}
    found = {r["vec_id"]: tuple(r)[1:] for r in got if r["vec_id"] is not None and r["vec_id"] < 2000}
    assert {i: f[1:] for i, f in found.items()} == {i: w[1:] for i, w in want.items()}
    assert all(found[i][0] <= want[i][0] for i in want)
    assert sum(f[0] for f in found.values()) >= 0.98 * sum(w[0] for w in want.values())


def test_few_rows_and_none(spark):
    rows = [(5, [1.0, 0.0], "x", 1), (3, [2.0, 0.1], "x", 1), (4, [0.0, 1.0], "x", 1)]
    table = spark.createDataFrame(rows, SCHEMA)
    got = {tuple(r) for r in embedding_dedup.near_duplicates(table).collect()}
    assert got == {(5, 1, 3, False), (3, 1, 3, True), (4, 0, 4, True)}
    assert embedding_dedup.near_duplicates(table.where("vec_id = 4")).count() == 1
    assert embedding_dedup.near_duplicates(table.limit(0)).count() == 0
