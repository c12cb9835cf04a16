"""Publishing jobs: each landed file counts once, and reruns change nothing."""

from __future__ import annotations

import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from tideline.plans import clickstream as C
from tideline.plans import words
from tideline.plans.publish import LAUNCH_COUNTS, publish, publish_word_counts
from tideline.sinks.hashes import HashTable
from tideline.sources.tables import read_table
from tideline.streaming.events import add_landed_lines, rejected_lines, stored_events

DAY = date(2026, 3, 2)


def _rows(df):
    return sorted(map(repr, df.collect()))


@pytest.fixture(scope="module")
def landing(spark, odd_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("landing") / "lines")
    read_table(spark, odd_dir, "access_log").where("seq % 2 = 0").write.parquet(folder)
    return folder


@pytest.fixture(scope="module")
def landed(spark, odd_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("landed") / "lines")
    read_table(spark, odd_dir, "access_log").write.parquet(folder)
    return folder


def test_store_takes_each_landed_file_once(spark, odd_dir, landing, tmp_path):
    store, log = str(tmp_path), read_table(spark, odd_dir, "access_log")
    even = log.where("seq % 2 = 0").count()
    first = add_landed_lines(spark, landing, store)
    assert first["read"] == even and first["rejected"] > 0
    assert add_landed_lines(spark, landing, store)["read"] == 0
    log.where("seq % 2 = 1 or seq is null").write.mode("append").parquet(landing)
    second = add_landed_lines(spark, landing, store)
    events = C.events(spark, odd_dir)
    assert first["read"] + second["read"] == log.count()
    assert _rows(stored_events(spark, store).select(*events.columns)) == _rows(events)
    assert rejected_lines(spark, store).count() == first["rejected"] + second["rejected"] == log.count() - events.count()


@pytest.mark.parametrize("job", LAUNCH_COUNTS)
def test_launch_counts_publish_the_same_hash_twice(spark, odd_dir, landed, tmp_path, job):
    lookup = read_table(spark, odd_dir, "ip_info")
    for _ in range(2):
        publish(spark, job, landed, str(tmp_path), DAY, lookup)
        name = {"startups-by-os": C.OS_PREFIX, "startups-by-version": C.VERSION_PREFIX, "startups-by-province": C.PROVINCE_PREFIX}.get(job, C.PROVINCE_CHANNEL_PREFIX)
        want = C.launch_counts_all(spark, odd_dir, DAY).where(F.col("hash") == f"{name}-2026-3-2").select("field", "value")
        assert _rows(HashTable(f"{tmp_path}/hashes").read(spark).select("field", "value")) == _rows(want)


def test_devices_are_registered_once(spark, odd_dir, landed, tmp_path):
    written = []
    for _ in range(2):
        publish(spark, "new-devices", landed, str(tmp_path), DAY, write_hash=lambda rows: written.append(_rows(rows)))
    assert written == [_rows(C.device_registry_sink(spark, odd_dir, DAY)), []]


def test_ranked_lists_are_written_as_json_lines(spark, odd_dir, landed, tmp_path):
    publish(spark, "top-products", landed, str(tmp_path), DAY)
    lines = [json.loads(r.value) for r in spark.read.text(f"{tmp_path}/top-products/*").collect()]
    assert sum(len(line["top"]) for line in lines) == C.top_products(spark, odd_dir).count()
    assert all([p["rank"] for p in line["top"]] == list(range(1, len(line["top"]) + 1)) for line in lines)


def test_events_are_exported_as_json_lines(spark, odd_dir, landed, tmp_path):
    publish(spark, "export-events", landed, str(tmp_path), DAY)
    got = sorted(r.value for r in spark.read.text(f"{tmp_path}/exported-events/*").collect())
    assert got == sorted(r.json for r in C.export_json(spark, odd_dir).collect())


def test_word_counts_are_written(spark, odd_dir, tmp_path):
    publish_word_counts(read_table(spark, odd_dir, "word_feed"), str(tmp_path))
    assert _rows(HashTable(f"{tmp_path}/hashes").read(spark).select("field", "value")) == _rows(words.hash_sink_pair(spark, odd_dir).select("field", "value"))
    assert sorted(r.value for r in spark.read.text(f"{tmp_path}/words/*").collect()) == sorted(r.line for r in words.text_sink(spark, odd_dir).collect())
    assert spark.read.text(f"{tmp_path}/messages/*").count() == words.message_count(spark, odd_dir).count()


def test_null_lines_are_counted_as_rejected(spark, tmp_path):
    lines = spark.createDataFrame([(1, None, None), (2, None, "{}"), (3, None, "x")], "seq bigint, pt timestamp, line string")
    lines.write.parquet(str(tmp_path / "in"))
    counts = add_landed_lines(spark, str(tmp_path / "in"), str(tmp_path / "store"))
    assert counts["read"] == 3 and counts["kept"] == stored_events(spark, str(tmp_path / "store")).count()


def test_words_lie_in_their_partition(spark, odd_dir):
    placed = words.route_by_key(spark, odd_dir)
    assert placed.rdd.getNumPartitions() == words.ROUTE_PARTITIONS
    assert placed.where(F.spark_partition_id() != F.col("partition")).count() == 0
    assert placed.select("partition").distinct().count() > 1
