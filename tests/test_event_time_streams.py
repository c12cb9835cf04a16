"""Windows and sessions on a stream, equal to the batch jobs wherever micro-batches end."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from tideline.streaming import event_time as ET

SCHEMA = "seq bigint, pt timestamp, line string"
T0 = dt.datetime(2026, 3, 2, 8, 0, 0)


def made_up_lines(count: int, seed: int) -> list[tuple]:
    """Words whose times mostly follow their arrival, some far behind it."""
    rng, rows, now = random.Random(seed), [], 1_772_438_400_000
    for i in range(count):
        now += rng.choice([0, 100, 700, 2500])
        late = rng.choice([0, 0, 300, 1500, 4000, 30_000])
        rows.append((i, T0 + dt.timedelta(seconds=i), f"{now - late},{rng.choice('aab')}"))
    return rows


def as_set(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.fixture
def batch_dir(spark, tmp_path):
    def write(rows):
        spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "data" / "timed_words.parquet"))
        return str(tmp_path / "data")

    return write


def test_windows_close_revise_and_expire(spark, tmp_path):
    job = ET.EventWindows(str(tmp_path / "job"), lateness_ms=10_000)

    def batch(number, *lines):
        job.process(spark.createDataFrame([(number * 10 + i, T0, line) for i, line in enumerate(lines)], SCHEMA), number)

    def emitted(number):
        rows = spark.read.parquet(f"{job.emitted.path}/batch_id={number}").collect()
        return sorted((r["word"], r["__ws"], r["first_count"], r["count"]) for r in rows)

    batch(0, "1000,a", "2000,a")
    assert emitted(0) == []
    batch(1, "4000,b")
    assert emitted(1) == [("a", 0, 2, 2)]
    batch(2, "2500,a", "2500,c")
    assert emitted(2) == [("a", 0, 2, 3), ("c", 0, 0, 1)]
    batch(3, "14000,b")
    assert emitted(3) == [("b", 3000, 1, 1)]
    assert {r["__ws"] for r in job.state.before(spark, 4)[0].collect()} == {3000, 12000}
    for _ in range(2):  # A replayed batch leaves everything as it was.
        batch(4, "100,a", "13000,b")
        assert [r["word"] for r in job.late_records(spark).collect()] == ["a"]
        assert as_set(job.counts(spark).select("word", "first_count", "count")) == {("a", 2, 3), ("c", 0, 1), ("b", 1, 1), ("b", 2, 2)}
