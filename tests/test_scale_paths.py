"""The paths that large inputs take, forced on small tables.

Prefix scans run with tiny buckets, so running values carry across many buckets as they
do at scale; the lookup join runs with a zero broadcast limit, so it takes the shuffle
join that a lookup table too large to broadcast gets.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import norm_rows
from tideline.operators import launches as L
from tideline.operators.enrich import enrich_counts
from tideline.operators.scan import bucket_bounds
from tideline.plans import clickstream

TINY = {"rows_per_bucket": 7}


def test_lookup_join_without_broadcast(spark, odd_dir):
    launches = L.startup_events(clickstream.events(spark, odd_dir, ("event", "ip", "nu")), require_ip=True)
    per_ip = launches.groupBy("ip", "nu").agg(F.count(F.lit(1)).alias("n"))
    lookup = spark.read.parquet(f"{odd_dir}/ip_info.parquet")
    want = norm_rows(enrich_counts(per_ip, lookup).collect())
    # Spark's own size-based broadcast would still pick a broadcast for this small table.
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    saved = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        shuffled = enrich_counts(per_ip, lookup, max_broadcast_rows=0)
        got = norm_rows(shuffled.collect())
        plan = shuffled._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert "BroadcastHashJoin" not in plan
    assert got == want


def test_one_time_far_off_does_not_merge_buckets(spark):
    times = spark.range(1_000).select((F.col("id") + 1_700_000_000_000).alias("t")).union(spark.range(1))
    bounds = bucket_bounds(times, "t", rows_per_bucket=50)
    assert len(bounds) == 20 and min(bounds[1:]) >= 1_700_000_000_000
