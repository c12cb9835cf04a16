"""SimHash groups against a comparison of all pairs."""

from __future__ import annotations

import random

import xxhash

from tideline.llm.simhash import BKTree, drop_near_duplicates, near_duplicates


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if hashes and sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_groups(rows):
    prints = {i: plain_fingerprint(t) for i, t in rows}
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if group[b] < group[a] and (prints[a] ^ prints[b]).bit_count() <= 2:
                    group[a] = group[b]
                    changed = True
    return {i: (f"{prints[i]:016x}", group[i]) for i in prints}


def test_groups_equal_all_pairs(make_docs):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(50)]
    base = [" ".join(rng.choices(words, k=400)) for _ in range(4)]
    rows = [(0, None), (1, ""), (2, " \t\n"), (3, "One"), (4, "one"), (5, "one two"), (6, "é É"), (7, "x" * 300_000)]
    for i in range(8, 120):
        text = rng.choice(base).split()
        for _ in range(rng.randint(0, 4)):
            text[rng.randrange(len(text))] = rng.choice(words)
        rows.append((i, "  ".join(text)))
    got = {r[0]: (r[1], r[2]) for r in near_duplicates(make_docs(rows)).collect()}
    assert got == plain_groups(rows)


def test_repeated_rows_null_ids_and_empty_table(make_docs):
    docs = make_docs([(1, "a b c d"), (1, "a b c d"), (None, "a b c d"), (None, "quite another text here")])
    got = sorted(((r[0] or -1, r[2]) for r in near_duplicates(docs).collect()), key=str)
    assert [g[1] for g in got if g[0] == 1] == [1, 1]
    assert sorted(str(g[1]) for g in got if g[0] == -1) == ["1", "None"]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_tree_returns_every_value_within_the_radius():
    rng = random.Random(5)
    values = {rng.getrandbits(12) for _ in range(500)}
    tree = BKTree()
    for v in values:
        tree.add(v)
    for q in range(0, 4096, 97):
        assert set(tree.within(q, 2)) == {v for v in values if (v ^ q).bit_count() <= 2}


def test_one_document_of_each_group_stays(make_docs):
    rows = [(3, "a b c d"), (2, "a  b c D"), (2, "a  b c D"), (9, "other words stand here"), (None, None), (None, None), (7, "")]
    docs = make_docs(rows)
    assert sorted(r["doc_id"] for r in drop_near_duplicates(docs).collect()) == [2, 7, 9]
    assert drop_near_duplicates(docs).columns == docs.columns
