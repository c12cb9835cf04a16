"""Exported JSON lines round-trip through the parser; topic messages carry every event."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tideline.functions.access_json import TEXT_FIELDS
from tideline.operators.parsing import parse_access_log
from tideline.plans import clickstream


def _blank_to_null(c):
    return F.when(c != "", c)


def _expected(events):
    product = F.when(
        F.col("product").isNotNull(),
        F.struct(_blank_to_null(F.col("product.name")).alias("name"), _blank_to_null(F.col("product.category")).alias("category")),
    )
    cols = {n: _blank_to_null(F.col(n)) for n in TEXT_FIELDS}
    cols["product"] = product
    return events.withColumns(cols).drop("pt")


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_export_json_round_trip(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exported = clickstream.export_json(spark, data_dir).withColumnRenamed("json", "line").withColumn("pt", F.lit(None).cast("timestamp"))
    back = parse_access_log(exported).drop("pt")
    want = _expected(clickstream.events(spark, data_dir))
    assert back.count() == want.count()
    assert back.exceptAll(want.select(*back.columns)).count() == 0
    assert want.select(*back.columns).exceptAll(back).count() == 0


def test_export_json_is_compact(spark, sf001):
    lines = [r["json"] for r in clickstream.export_json(spark, sf001).collect()]
    assert all(line.startswith("{") and line.endswith("}") and ": " not in line for line in lines)
    assert all('"nu":' in line and '"time":' in line for line in lines)


def test_kafka_messages_carry_every_event(spark, odd_dir):
    got = Counter((r["key"], r["value"]) for r in clickstream.kafka_sink(spark, odd_dir).collect())
    ev = clickstream.events(spark, odd_dir).select("seq", "device")
    js = clickstream.export_json(spark, odd_dir)
    want = Counter((r["device"], r["json"]) for r in ev.join(js, "seq").collect())
    assert got == want


def test_remote_lookup_fails_on_missing_replies(spark, sf001):
    with pytest.raises(Exception):
        clickstream.enrich_remote_lookup(spark, sf001).collect()
