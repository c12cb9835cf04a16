"""Stream jobs over small made-up inputs, landed in waves with a restart in between."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter
from tideline.streaming import words as SW

FEED_SCHEMA = "partition int, offset bigint, ts timestamp, key string, value string"
ACCESS_SCHEMA = "seq bigint, pt timestamp, line string"
T0 = dt.datetime(2026, 3, 2, 8, 0, 0)


def _land(spark, rows, schema, folder, chunk):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/chunk={chunk}")


def _feed_rows():
    # Made-up topic records: repeated copies, a null value, blanks and trailing commas.
    values = ["a,b,,", "b, ,a", None, "", "c", "a,,b", " ", "a,b,,"]
    rows = [(i % 2, i, T0 + dt.timedelta(seconds=i), None, v) for i, v in enumerate(values)]
    return rows + [rows[1], rows[5]]


def _brute_totals(rows, blank_filter):
    seen, out = set(), Counter()
    for p, o, _, _, v in rows:
        if (p, o) in seen or v is None:
            continue
        seen.add((p, o))
        pieces = v.split(",")
        while pieces and pieces[-1] == "" and len(pieces) > 1:
            pieces.pop()
        if v != "" and all(x == "" for x in pieces):
            pieces = []
        for w in pieces:
            if not blank_filter or w.strip():
                out[w] += 1
    return dict(out)


def _line(**kw):
    return json.dumps(kw)


def test_offsets_are_remembered_as_ranges(spark, tmp_path):
    job = SW.TokenTotals(str(tmp_path / "totals"))
    schema = "partition int, offset long, value string"
    offsets = [[(0, 1), (0, 2), (1, 5)], [(0, 2), (0, 4), (0, 2**40)], [(0, 3), (1, 4), (0, 3)], [(p, o) for p, o in ((0, 1), (0, 3), (1, 5))]]
    for batch_id, batch in enumerate(offsets):
        job.process(spark.createDataFrame([(p, o, "a,b,a") for p, o in batch], schema), batch_id)
    distinct = len({x for batch in offsets for x in batch})
    assert {r["word"]: r["count"] for r in job.table.read(spark, ["word", "count"]).collect()} == {"a": 2 * distinct, "b": distinct}
    ranges = job.counted.before(spark, 9)[0]
    assert {tuple(r) for r in ranges.collect()} == {(0, 1, 4), (0, 2**40, 2**40), (1, 4, 5)}
