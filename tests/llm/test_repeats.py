"""Removal of repeated strings against a comparison of all windows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from tideline.llm import repeats


def plain(texts, width):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + width] for t in raw for i in range(len(t) - width + 1))
    out = []
    for t in raw:
        gone = bytearray(len(t))
        for i in range(len(t) - width + 1):
            if seen[t[i : i + width]] > 1:
                gone[i : i + width] = b"\1" * width
        kept = bytes(b for b, g in zip(t, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(t), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return out


@pytest.mark.parametrize("most", [500_000, 0])
def test_equals_all_windows(make_docs, monkeypatch, most):
    monkeypatch.setattr(repeats, "BROADCAST_ROWS", most)
    rng = random.Random(11)
    word = lambda: "".join(rng.choices("abcdé ", k=rng.randint(1, 9)))
    passages = [" ".join(word() for _ in range(n)) for n in (60, 90, 140)]
    texts = [None, "", "x" * 399, "y" * 400, "z" * 1500, "De " * 300, "De " * 310 + "end", passages[2], passages[2]]
    for _ in range(40):
        parts = [" ".join(word() for _ in range(rng.randint(0, 120)))]
        for _ in range(rng.randint(0, 3)):
            p = rng.choice(passages)
            cut = rng.randint(0, len(p) // 3)
            parts += [p[cut : len(p) - rng.randint(0, 40)], word()]
        texts.append(" ".join(parts))
    got = {r[0]: tuple(r[1:]) for r in repeats.repeat_report(make_docs(list(enumerate(texts)))).collect()}
    assert [got[i] for i in range(len(texts))] == plain(texts, 400)


def test_empty_table_and_null_ids(make_docs):
    docs = make_docs([(None, "a b" * 200), (None, "a b" * 200), (1, "short")])
    assert sorted(r["n_removed"] for r in repeats.repeat_report(docs).collect()) == [0, 600, 600]
    assert repeats.repeat_report(docs.limit(0)).count() == 0
