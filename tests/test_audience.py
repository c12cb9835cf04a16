"""Counting the users that products share."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

from tideline.plans.audience import common_users


def test_pairs_of_a_busy_user_are_dealt_to_many_tasks(spark):
    # Made-up users: one used 40 products, others a few each.
    used = {"busy": range(40), "a": (3, 1), "b": (1, 3, 39), "c": (7,), "d": ()}
    uses = spark.createDataFrame([(u, p) for u, products in used.items() for p in products], "uid string, product long")
    common = common_users(uses, pairs_per_task=10, products_per_share=3)
    want = Counter(pair for products in used.values() for pair in combinations(sorted(products), 2))
    assert {(r["product"], r["other"]): r["common"] for r in common.collect()} == want
    # 1,614 = 40 * 40 + 2 * 2 + 3 * 3 + 1 pairs, each of them twice or with itself.
    assert f", {1_614 // 20 + 1})" in next(line for line in common._jdf.queryExecution().toString().splitlines() if "hashpartitioning(uid" in line and "share" in line)
