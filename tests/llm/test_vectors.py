"""Neighbour searches against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from tideline.llm import vectors

SCHEMA = "vec_id long, embedding array<float>, query_id string"


@pytest.fixture(scope="module")
def table(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 64))
    x = (centres[rng.integers(0, 12, 1500)] + 1.5 * rng.normal(size=(1500, 64))).astype("float32")
    x[7] = x[40]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)]
    rows += [(rows[60][0], rows[60][1], "x"), (2000, None, "x"), (2020, [0.0] * 64, "x"), (2040, [float("nan")] * 64, "x"), (2060, [None] * 64, "x"), (None, x[1].tolist(), "x")]
    return x.astype(float), spark.createDataFrame(rows, SCHEMA)


def test_recall_and_scores(table, monkeypatch):
    monkeypatch.setattr(vectors, "INDEX_ROWS", 500)
    x, df = table
    got = vectors.nearest(df).toPandas().sort_values(["query_id", "rank"])
    assert sorted(got["query_id"].unique()) == list(range(0, 1500, 20))
    hits = 0
    for q, part in got.groupby("query_id"):
        scores = (x * x[q]).sum(1)
        scores[q] = -np.inf
        want = np.lexsort((np.arange(len(x)), -scores))[:20]
        hits += len(set(want) & set(part["vec_id"]))
        assert part["rank"].tolist() == list(range(1, 21))
        assert part["score"].tolist() == scores[part["vec_id"]].tolist()
        assert (np.diff(part["score"]) <= 0).all()
    assert hits / (75 * 20) >= 0.9


def test_code_search_is_exact(table, monkeypatch):
    monkeypatch.setattr(vectors, "INDEX_ROWS", 500)
    x, df = table
    got = vectors.nearest_codes(df, every=50, k=15).toPandas().sort_values(["query_id", "rank"])
    code = vectors.learn_code(vectors._sample(vectors._rows(df, "vec_id", "embedding"), vectors.SAMPLE_ROWS))
    codes = code.segments(x)
    for q, part in got.groupby("query_id"):
        far = np.bitwise_count(codes ^ codes[q]).sum(1, dtype=int)
        far[q] = 99
        want = np.lexsort((np.arange(len(x)), far))[:15]
        assert part["vec_id"].tolist() == want.tolist()
        assert part["distance"].tolist() == far[want].tolist()


def test_small_and_empty_tables(spark, table):
    few = table[1].where("vec_id < 3")
    assert vectors.nearest(few, every=2).count() == 4
    assert vectors.nearest_codes(few, every=2).count() == 4
    assert vectors.nearest(few.limit(0)).count() == 0
    assert vectors.nearest_codes(few.limit(0)).count() == 0
