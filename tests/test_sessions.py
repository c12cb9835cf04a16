"""Sessions that reach over several buckets of the scan."""

from __future__ import annotations

from pyspark.sql import functions as F

from tideline.operators import windows


def test_rows_are_scanned_once_and_long_sessions_stay_whole(spark, monkeypatch):
    scans = []

    def scan(*args, **opts):
        scans.append(args)
        return prefix_aggregates(*args, **opts)

    prefix_aggregates = windows.prefix_aggregates
    monkeypatch.setattr(windows, "prefix_aggregates", scan)
    # Made-up times: a session of 50 records, a gap, one of 30; another key and a null key with single records.
    times = [("a", t) for t in (*range(0, 50), *range(60, 90))] + [("b", 5), ("b", 70), (None, 40), (None, 41)]
    rows = spark.createDataFrame(times, "key string, t long")
    found = windows.sessions(rows, "t", 2, ["key"], {"n": ("count", F.lit(1)), "total": ("sum", F.col("t"))}, rows_per_bucket=7)
    assert {tuple(r) for r in found.collect()} == {
        ("a", 0, 49, 50, sum(range(50))), ("a", 60, 89, 30, sum(range(60, 90))), ("b", 5, 5, 1, 5), ("b", 70, 70, 1, 70), (None, 40, 41, 2, 81),
    }
    assert len(scans) == 1
