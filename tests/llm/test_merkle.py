"""The manifest against a tree built by hand, for group sizes around the block and run borders."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tideline.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, leaf string, node string"


def sha(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def tree(nodes: list[str], fanout: int) -> str:
    while len(nodes) > 1:
        nodes = [sha(*nodes[i : i + fanout]) for i in range(0, len(nodes), fanout)]
    return nodes[0]


@pytest.mark.parametrize("fanout,block", [(2, 4), (3, 9), (2, 1024)])
def test_roots_and_proofs(spark, monkeypatch, fanout, block):
    monkeypatch.setattr(merkle, "BLOCK_ROWS", block)
    sizes = {None: 5, "": 1, "a": 33, "b": 2, "é": 16}
    rows, groups = [], {}
    for name, size in sizes.items():
        for i in range(size):
            row = (None if i == 1 else i * 10 + len(rows) % 3, "s" if i % 2 else None, name, i, None if i == 2 else "tëxt " * i)
            rows.append(row)
    rows += [rows[20], rows[20]]
    for row in rows:
        groups.setdefault(row[2], []).append(((row[0] is not None, row[0] or 0, leaf(row)), leaf(row)))
    subroots = {g: tree([d for _, d in sorted(found)], fanout) for g, found in groups.items()}
    root = tree([subroots[g] for g in sorted(groups, key=lambda g: (g is not None, (g or "").encode()))], fanout)

    table = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(5)
    found = merkle.manifest(table, keep=["node", "lang"], fanout=fanout).withColumn("folded", merkle.fold(F.col("leaf"), F.col("proof")))
    got = found.withColumn("wrong", merkle.fold(F.sha2("leaf", 256), F.col("proof"))).collect()
    assert sorted(r["leaf"] for r in got) == sorted(leaf(r) for r in rows)
    assert {r["node"] for r in got} == {"y"}
    for r in got:
        assert (r["subroot"], r["root"], r["folded"]) == (subroots[r["lang"]], root, root)
        assert r["wrong"] != root


def test_one_row_and_none(spark):
    row = (1, None, None, None, None)
    one = spark.createDataFrame([(*row, None, None)], SCHEMA)
    found = merkle.manifest(one).collect()
    assert [(r["leaf"], r["subroot"], r["root"], r["proof"]) for r in found] == [(leaf(row), leaf(row), leaf(row), [])]
    assert merkle.manifest(one.limit(0)).count() == 0
