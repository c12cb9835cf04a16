"""Packed Bloom filters, and the first launches found with them against the exact job."""

from __future__ import annotations

from collections import Counter

from tideline.operators.membership import FILTERS, remember, unseen
from tideline.plans import clickstream


def test_filters_know_all_members_and_few_others(spark):
    def members(low, high, group):
        return spark.range(low, high).selectExpr(f"{group} as grp", "cast(id as string) as member")

    old = members(0, 9000, "'a'").union(members(0, 50, "null")).union(spark.createDataFrame([("b", None)], "grp string, member string"))
    filters = spark.createDataFrame([], FILTERS)
    for low, high in ((0, 300), (300, 700), (700, 9000)):
        part = old.where(f"coalesce(cast(member as int), 0) >= {low} and coalesce(cast(member as int), 0) < {high}")
        filters = remember(unseen(part, filters, 500), filters, 500).checkpoint()
    assert filters.select("size").distinct().count() > 1
    assert unseen(old, filters, 500).count() <= 0.01 * 9051  # New members taken for known ones were never added.
    new = members(10_000, 30_000, "'a'")
    assert unseen(new, filters, 500).count() >= 0.98 * 20_000
    assert unseen(members(50, 1000, "null"), filters, 500).count() >= 940
    assert unseen(members(0, 100, "'b'"), filters, 500).count() >= 99


def _check(spark, data_dir, **kw):
    exact = {(r["os"], r["device"]): r for r in clickstream.new_devices(spark, data_dir).collect()}
    approx = clickstream.new_devices_approx(spark, data_dir, **kw).collect()
    keys = [(r["os"], r["device"]) for r in approx]
    assert len(keys) == len(set(keys))
    assert all(exact.get(k) == r for k, r in zip(keys, approx))
    per_os, kept = Counter(k[0] for k in exact), Counter(k[0] for k in keys)
    return {os_: (per_os[os_] - kept[os_]) / per_os[os_] for os_ in per_os}


def test_subset_of_exact_within_error(spark, sf001, odd_dir):
    for d in (sf001, odd_dir):
        missing = _check(spark, d)
        assert max(missing.values()) <= 0.03


def test_small_first_filters(spark, sf001):
    assert max(_check(spark, sf001, expected_devices=20, runs=7).values()) <= 0.03
