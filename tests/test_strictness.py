"""Lines that must fail or be read exactly. All of them are made up for the tests."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from tideline.functions.text import is_blank, split_dropping_trailing
from tideline.operators.enrich import look_up_all
from tideline.operators.parsing import LEDGER_COLUMNS, parse_balances, parse_csv_lines, parse_numbers
from tideline.streaming.words import run_token_totals


@pytest.mark.parametrize("value", ["not json", '{"userId":5.7,"type":2}', '{"userId":5,"type":2} x', '{"userId":5,"type":2},"\\u0001"] x', '{"type":2,"balance":"a"}', "[]", ""])
def test_malformed_balance_of_any_type_fails(spark, value):
    df = spark.createDataFrame([(value,), ('{"userId":1,"type":1,"balance":"1.5","unitId":840}',)], "value string")
    with pytest.raises(Exception, match="unparsable balance message"):
        parse_balances(df, keep=()).where("type = 1").select("balance").collect()


def test_patterns_end_at_the_very_end(spark):
    df = spark.createDataFrame([("\u0085",), ("a,,\r",), (" \t",)], "s string")
    rows = df.select(is_blank(F.col("s")), split_dropping_trailing(F.col("s"), ",")).collect()
    assert [r[0] for r in rows] == [False, False, True]
    assert rows[1][1] == ["a", "", "\r"]
    with pytest.raises(Exception, match="unparsable number line"):
        parse_numbers(spark.createDataFrame([("12\r",)], "line string"), keep=()).collect()


def test_long_quoted_csv_field(spark):
    long = "x," * 50_000 + '""' * 5_000
    line = f'1,"{long}",,1,2,3,"1,000.5",840'
    row = parse_csv_lines(spark.createDataFrame([(line,)], "line string"), LEDGER_COLUMNS).first()
    assert row["aType"] == long.replace('""', '"') and row["jType"] is None and row["bal"] == "1,000.5"


def test_hanging_lookups_cost_no_healthy_address():
    def resolve(ip):
        if ip.startswith("slow"):
            time.sleep(5)
        return {"ip": ip}

    ips = [f"slow{i}" for i in range(64)] + [f"ok{i}" for i in range(100)]
    found = {ip: reply for ip, reply, _ in look_up_all(ips, resolve, 32, 0.3)}
    assert len(found) == 164
    assert all((found[ip] is not None) == ip.startswith("ok") for ip in ips)


def test_late_record_counts_once(spark, tmp_path):
    schema = "partition int, offset long, ts timestamp, value string"
    source = str(tmp_path / "in")
    total = None
    for rows in ([(0, 1, "2026-03-02 10:00:00", "a,b")], [(1, 1, "2026-03-02 08:00:00", "a"), (0, 2, "2026-03-02 10:00:01", "b")], [(1, 1, "2026-03-02 08:00:00", "a")]):
        df = spark.createDataFrame(rows, "partition int, offset long, ts string, value string")
        df.withColumn("ts", F.to_timestamp("ts")).coalesce(1).write.mode("append").parquet(source)
        query, total = run_token_totals(spark.readStream.schema(schema).parquet(source), str(tmp_path / "out"), str(tmp_path / "ckpt"))
        query.awaitTermination()
    assert {r["word"]: r["count"] for r in total.read(spark).collect()} == {"a": 2, "b": 2}
