"""Mixing against a plain computation of targets, and what it takes of each document."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tideline.llm import mixing


def plain_targets(sizes):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    target, open_, left = {}, set(order), sum(sizes.values())
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > 3 * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in open_}
        for s in full:
            target[s] = 3 * sizes[s]
            left -= target[s]
        open_ -= full
    return target


@pytest.mark.parametrize("range_rows", [20_000, 5])
def test_mixture_meets_targets(make_docs, monkeypatch, range_rows):
    monkeypatch.setattr(mixing, "RANGE_ROWS", range_rows)
    rng = random.Random(2)
    rows = [(i, " ".join(["w"] * rng.randint(0, 40)), rng.choice(["a", "b", "Z", "é", None])) for i in range(300)]
    rows += [(900, "tiny source", "c"), (901, None, "a"), (902, "", "d"), (5, "twice the same id", "a"), (5, "twice the same id", "a")]
    docs = make_docs(rows)
    got = mixing.mixture(docs).join(docs.select("doc_id", "source").distinct(), "doc_id").toPandas()
    sizes = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    want = plain_targets(sizes)
    for source, t in want.items():
        mine = got[got["source"].isna() if source is None else got["source"] == source]
        assert mine["target"].iloc[0] == pytest.approx(t)
        if mine["doc_id"].is_unique:
            assert abs(mine["taken"].sum() - t) <= 2
    assert (got["taken"] <= 3 * got["size"]).all()
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    total = mixed.select(F.sum(mixing.word_count(F.col("text")))).first()[0]
    assert total == mixing.mixture(docs).agg(F.sum("taken")).first()[0]


def taken_by_source(docs):
    got = mixing.mixture(docs).groupBy("source_size").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"), F.max("size").alias("longest"))
    return {r["source_size"]: (r["taken"], r["target"], r["longest"]) for r in got.collect()}


def test_target_just_below_a_whole_pass(make_docs):
    rows = [(i, " ".join(["w"] * 10), "a") for i in range(10)]
    rows += [(100 + i, " ".join(["w"] * 10), "b") for i in range(25)]
    rows += [(200 + i, " ".join(["w"] * (10 if i else 9)), "c") for i in range(25)]
    got = taken_by_source(make_docs(rows))
    assert got[100][1] == pytest.approx(99.83, abs=0.01)
    assert {size: taken for size, (taken, _, _) in got.items()} == {size: round(target) for size, (_, target, _) in got.items()}


@pytest.mark.parametrize("seed", range(6))
def test_random_sizes_come_near_targets(make_docs, monkeypatch, seed):
    monkeypatch.setattr(mixing, "RANGE_ROWS", 20)
    rng = random.Random(seed)
    rows = []
    for source in "abcd"[: rng.randint(1, 4)]:
        signs = "#$% " * rng.choice([0, 9])
        rows += [(None if source == "a" else len(rows), signs + " ".join([f"w{i}"] * rng.randint(0, 30)), source) for i in range(rng.randint(1, 200))]
    for size, (taken, target, longest) in taken_by_source(make_docs(rows)).items():
        assert abs(taken - target) <= longest, (size, taken, target)


def test_empty_table(make_docs):
    docs = make_docs([(1, None), (2, "")])
    assert [r["taken"] for r in mixing.mixture(docs).collect()] == [0, 0]
    assert mixing.mixture(docs.limit(0)).count() == 0
    assert mixing.mix(docs).count() == 0
