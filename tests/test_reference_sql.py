"""Each job against its reference SQL on DuckDB, over the sf0.01 tables and the odd tables."""

from __future__ import annotations

import pytest
from tideline.plans import  clickstream, ledger, words



def answered_addresses(spark, data_dir):
    return clickstream.enrich_remote_lookup(spark, data_dir, on_error="drop")


def test_ledger_check_lists_wrong_and_unreadable_records(spark, tmp_path):
    # Made up for the test: a wrong balance, a gap, a repeated position and two unreadable records.
    text = ["aid,aType,jType,cAmount,dAmount,seq,bal,unitId", "a,,,0,\"1,000.50\",1,1000.50,", "a,,,0.5,0,2,999.00,", "a,,,1,0,2,999.40,",
            "a,,,0,1,4,7,", "b,,,0,x,1,1,", ",,,0,1,1,1,"]
    lines = spark.createDataFrame(list(enumerate(text)), "line_no bigint, line string")
    ledger.write_ledger_check(lines, str(tmp_path / "check"))
    tables = {n: spark.read.parquet(str(tmp_path / "check" / n)) for n in ("accounts", "wrong", "unreadable")}
    assert [(r.entries, r.missing, r.wrong, float(r.balance)) for r in tables["accounts"].collect()] == [(3, 1, 1, 7.0)]
    assert [(r.seq, float(r.balance), float(r.expected)) for r in tables["wrong"].collect()] == [(2, 999.4, 999.5)]
    assert sorted(r.line_no for r in tables["unreadable"].collect()) == [5, 6]
