"""The Spark access-line parser against a row-at-a-time parser, line by line."""

from __future__ import annotations

import os

from brute_access import parse_line
from tideline.operators.parsing import classify_access_lines, parse_access_log, rejected_lines

# Made-up lines for the test: valid events, and lines broken in the ways the parser must
# catch (trailing text, wrong JSON types, bad nesting, non-JSON white space).
EDGE_LINES = [
    '{"os":"iOS","event":"startup","nu":1,"time":5}',
    '  {"os":"iOS","nu":"7","time":"-3"}\t',
    '{"os":"iOS"} x',
    '{"os":"iOS"}{"os":"a"}',
    '{"os":"iOS"},',
    '{"os":"iOS"}}',
    '{"os":"iOS"}]',
    '{"os":"iOS"} ]}',
    '{"os":"a}"} }',
    '{"os":"{[\\"]}"}',
    '{"os":"\\u007d"}',
    '{"os":"\\u007d"}}',
    '{"a":[[[[[[[[1]]]]]]]],"os":"x"}',
    '{"a":[[[[[[[[1]]]]]]]],"os":"x"}]',
    '　{"os":"iOS"}',
    '{"os":"iOS"}　',
    '{"os":5}',
    '{"nu":1.5}',
    '{"nu":"1.5"}',
    '{"nu":2147483648}',
    '{"time":"+12"}',
    '{"product":"x"}',
    '{"product":{}}',
    '{"product":{"name":1}}',
    '{"product":null,"os":null}',
    '{"OS":"iOS"}',
    '{"os":"\\u0001"}',
    '{"os":"x"},"\\u0001"]',
    '{"os":"x"},"\\u0001"] junk',
    '{"os":"x"},"\\u0001"',
    '{"os":"x"}] ,"\\u0001"',
    '{"os":"x"},"\\u0002"]',
    '{"os":"x"},{"b":[1]}',
    '{"os":"x"},[1,{"c":null}]',
    '{"os":"x"},true',
    '[{"os":"iOS"}]',
    '"x"',
    "",
    "{",
    "{}",
]


def _check(spark, lines_df):
    got = {r["seq"]: r for r in parse_access_log(lines_df).collect()}
    bad = {r["seq"] for r in rejected_lines(classify_access_lines(lines_df)).collect()}
    mismatches = []
    for r in lines_df.collect():
        want = parse_line(r["line"])
        have = got.get(r["seq"])
        if want is None:
            if have is not None or r["seq"] not in bad:
                mismatches.append((r["line"], "should be rejected"))
        else:
            row = None if have is None else {k: have[k] for k in want}
            if row is not None and row.get("product") is not None:
                row["product"] = (have["product"]["name"], have["product"]["category"])
            if row != want:
                mismatches.append((r["line"], want, row))
    assert not mismatches, mismatches[:5]


def test_edge_lines(spark):
    rows = [(i, None, line) for i, line in enumerate(EDGE_LINES)]
    _check(spark, spark.createDataFrame(rows, "seq bigint, pt timestamp, line string"))


def test_table_lines(spark, sf001, odd_dir):
    for d in (sf001, odd_dir):
        _check(spark, spark.read.parquet(os.path.join(d, "access_log.parquet")))
