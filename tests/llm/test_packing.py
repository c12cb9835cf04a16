"""Token pieces against the tokenizer itself, and the packing's round trip."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tideline.llm import packing
from tideline.llm.tokens import WordIds


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_equal_the_tokenizer(make_docs, vocabulary):
    texts = [None, "", " \n", "It's THE naïve Straße's ½ x²!?", "Ünï code\u0085µ ǅ ΣΑΣ İ 中文 é", "a<|endoftext|>b", "w\x1cv 12.5%### 'S", "word " * 5000, "x" * 3000]
    tokenizer = Tokenizer.from_file(vocabulary)
    got = packing.token_pieces(make_docs(list(enumerate(texts))), vocabulary).toPandas()
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        want = [(k, k * 2048, len(p), zlib.crc32(p.tobytes())) for k, p in enumerate(ids[s : s + 2048] for s in range(0, len(ids), 2048))]
        mine = got[got["doc_id"] == i].sort_values("piece")[["piece", "start", "length", "ids_crc32"]]
        assert list(mine.itertuples(index=False, name=None)) == want


def test_ids_are_kept_only_for_words_that_come_again(vocabulary):
    words = WordIds(vocabulary)
    words.ids(b" ".join(b"once%d" % i for i in range(2000)))
    assert len(words) < 200
    assert words.ids(b"again, again,") == words.ids(b"again, again,")
    assert b"again," in words


@pytest.mark.parametrize("shard", [4096, 60])
def test_packing_is_gapless_and_tight(spark, monkeypatch, shard):
    monkeypatch.setattr(packing, "SHARD_PIECES", shard)
    rng = random.Random(4)
    lengths = [rng.choice([rng.randint(1, 100), rng.randint(1, 1000)]) for _ in range(500)] + [1000] * 3
    pieces = spark.createDataFrame([(None if n == 7 else i, n, "x") for i, n in enumerate(lengths)], "doc_id long, length long, shard string")
    got = packing.pack(pieces, 1000).toPandas().sort_values(["sequence_id", "offset"])
    assert len(got) == len(lengths)
    assert sorted(got["length"]) == sorted(lengths)
    before = got.groupby("sequence_id")["length"].cumsum() - got["length"]
    assert before.tolist() == got["offset"].tolist()
    assert got.groupby("sequence_id")["length"].sum().max() <= 1000
    assert got["sequence_id"].nunique() <= -(-sum(lengths) // 1000) + 1
    assert packing.pack(pieces.limit(0), 1000).count() == 0


def test_crossover_keeps_every_item_once():
    rng = random.Random(1)
    lengths = [rng.randint(1, 60) for _ in range(200)]
    a = packing.best_fit([], range(200), lengths, 100)
    b = packing.best_fit([], sorted(range(200), key=lambda i: -lengths[i]), lengths, 100)
    for _ in range(20):
        child = packing.crossover(a, b, lengths, 100, rng)
        assert sorted(i for _, inside in child for i in inside) == list(range(200))
        assert all(fill == sum(lengths[i] for i in inside) <= 100 for fill, inside in child)
        a, b = b, child
