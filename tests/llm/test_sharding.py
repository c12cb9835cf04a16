"""Shards of nearly equal bytes, with gapless slots."""

from __future__ import annotations

import random
import zlib

from tideline.llm.sharding import shard_by_bytes


def test_shards_are_even_and_gapless(make_docs):
    rng = random.Random(6)
    texts = ["copy " * 20 if rng.random() < 0.3 else "é" * rng.randint(0, 400) for _ in range(3000)]
    rows = [*enumerate(texts), (5, texts[5]), (None, "no id"), (None, None), (4000, None)]
    got = shard_by_bytes(make_docs(rows)).toPandas()
    assert len(got) == len(rows)
    loads = got.groupby("shard")["size"].sum()
    assert len(loads) == 8 and loads.max() <= 1.01 * loads.mean() and loads.min() >= 0.98 * loads.mean()
    for _, part in got.groupby("shard"):
        assert sorted(part["slot"]) == list(range(len(part)))
    by_id = got[got["doc_id"] < 3000].drop_duplicates("doc_id").set_index("doc_id")
    for i in range(0, 3000, 37):
        raw = texts[i].encode()
        assert (by_id["size"][i], by_id["text_crc32"][i]) == (len(raw) + 1, zlib.crc32(raw))


def test_reruns_agree_and_empty_table(make_docs):
    docs = make_docs([(i, f"text {i}") for i in range(50)])
    assert sorted(shard_by_bytes(docs).collect()) == sorted(shard_by_bytes(docs.repartition(3)).collect())
    assert shard_by_bytes(docs.limit(0)).count() == 0
