"""Tables that runs keep up to date: the same result however the lines are divided into runs."""

from __future__ import annotations

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tideline.operators.launches import startup_events
from tideline.plans import balances
from tideline.sources.tables import read_table
from tideline.streaming import balances as stored_balances
from tideline.streaming.balances import BalanceHistory
from tideline.streaming.warehouse import EventWarehouse

LINES = "seq bigint, pt timestamp, line string"


def rows_of(df, *columns):
    return Counter(map(repr, df.select(*columns).collect() if columns else df.collect()))


def brute_profiles(events):
    out = {}
    for e in sorted(events, key=lambda e: e["seq"]):
        if e["device"] is None:
            continue
        p = out.setdefault(e["device"], {"events": 0, "launches": 0, "users": set(), "first": e["pt"], "last": e["pt"]})
        p["events"] += 1
        p["launches"] += e["event"] == "startup"
        p["users"] |= {e["uid"]} - {None}
        p["first"], p["last"] = min(p["first"], e["pt"]), max(p["last"], e["pt"])
        p["latest"] = (e["uid"], e["os"], e["channel"], e["version"])
    return {(d, p["events"], p["launches"], len(p["users"]), p["first"], p["last"], *p["latest"]) for d, p in out.items()}


@pytest.mark.parametrize("opts", [{}, {"rows_per_bucket": 200}])
def test_balance_history(spark, odd_dir, tmp_path, opts):
    feed, job = read_table(spark, odd_dir, "balance_feed"), BalanceHistory(str(tmp_path / "job"), **opts)
    assert job.read(spark).count() == 0
    # Pieces in no order of time; the second comes again under a number of its own.
    pieces = [feed.where(f"pmod(xxhash64(partition, offset), 3) = {i}") for i in (2, 0, 1, 0)]
    for batch_id, piece in enumerate(pieces):
        job.process(piece, batch_id)
    job.process(pieces[-1], len(pieces) - 1)
    assert rows_of(job.read(spark)) == rows_of(balances.balance_history(spark, odd_dir))


def test_late_record_corrects_the_periods_it_falls_into(spark, tmp_path):
    def messages(*rows):
        # Made up for the test: (offset, second, balance).
        return spark.createDataFrame([(0, o, s, f'{{"userId":1,"type":1,"balance":"{b}","unitId":9}}') for o, s, b in rows], "partition int, offset long, s long, value string").selectExpr("partition", "offset", "timestamp_seconds(s) as ts", "value")

    job = BalanceHistory(str(tmp_path / "job"))
    job.process(messages((1, 10, 5), (2, 30, 5)), 0)
    assert [(int(r.balance), r.valid_to) for r in job.read(spark).collect()] == [(5, None)]
    job.process(messages((3, 20, 7), (4, 20, 8), (5, 40, "5.00")), 1)
    seconds = "int(balance)", "unix_seconds(valid_from)", "unix_seconds(valid_to)"
    assert sorted(map(tuple, job.read(spark).selectExpr(*seconds).collect()), key=lambda r: r[1]) == [(5, 10, 20), (8, 20, 30), (5, 30, None)]


def test_many_tasks_write_a_day_that_holds_all_events(spark, tmp_path):
    # Made-up events of one day.
    event = F.to_json(F.struct(F.concat(F.lit("u"), "id").alias("uid"), (F.col("id") + 1_772_409_600_000).alias("time")))
    lines = spark.range(2_000).select(F.col("id").alias("seq"), F.timestamp_millis("id").alias("pt"), event.alias("line"))
    lookup = spark.createDataFrame([], "ip string, country string, province string, city string, isp string")
    warehouse = EventWarehouse(str(tmp_path / "events"), lookup)
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    saved = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        warehouse.process(lines, 0)
    finally:
        spark.conf.set(setting, saved)
    stored = warehouse.read(spark)
    assert stored.count() == 2_000 and len(stored.inputFiles()) > 1


def test_balance_messages_of_one_file_are_parsed_by_many_tasks(spark, tmp_path, monkeypatch):
    tasks = []

    def parse(messages):
        tasks.append(messages.rdd.getNumPartitions())
        return balances.account_moments(messages)

    monkeypatch.setattr(stored_balances, "account_moments", parse)
    # A made-up topic of one partition.
    rows = [(0, i, json.dumps({"userId": i, "type": 1, "balance": 5, "unitId": 1})) for i in range(40)]
    feed = spark.createDataFrame(rows, "partition int, offset bigint, value string").withColumn("ts", F.timestamp_millis("offset")).coalesce(1)
    job = BalanceHistory(str(tmp_path / "job"))
    job.process(feed, 0)
    assert tasks[0] > 1 and job.read(spark).count() == 40
