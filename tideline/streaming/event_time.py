"""Event-time windows and sessions on a stream, with late records judged one by one.

Records arrive in the order of `seq`. A record's lateness follows from the largest event time that
arrived before it, in its own micro-batch or an earlier one, so results don't depend on where
batches end. Each batch writes, under its own id: the windows it emits, the records it refuses,
the windows that may still change, and the largest event time so far. A replayed batch starts from
what the batch before it left and overwrites its own output. Snapshots that no replay can need any
more are removed by the run that wrote them.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.operators.lateness import window_open, with_max_seen
from tideline.operators.parsing import parse_timed_words
from tideline.operators.windows import assign_windows, bounds_as_timestamps, sessions
from tideline.streaming.sinks import AppendLog, KeyedUpdates, Snapshots

log = logging.getLogger("tideline")

LATE_SCHEMA = "seq long, ms long, word string, max_seen_ms long"


class EventTimeCounts:
    """What windows and sessions share: the clock, the refused records, the open state and the emissions.

    A subclass says which records are refused (`_accepted`), how a batch changes the open state
    (`_merge`), and which of its rows are emitted and which stay (`_emitted`, `_kept`).
    """

    state_schema: str
    keys: list[str]

    def __init__(self, root: str, delay_ms: int = 1000):
        root = root.rstrip("/")
        self.delay_ms = delay_ms
        self.emitted = KeyedUpdates(f"{root}/emitted", self.keys)
        self.refused = AppendLog(f"{root}/refused")
        self.state = Snapshots(f"{root}/state")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """The foreachBatch function: count the batch's records and emit what has closed."""
        spark = batch.sparkSession
        state, old = self.state.before(spark, batch_id)
        words = parse_timed_words(batch).select("seq", "ms", "word").persist()
        newest = [t for t in (old, words.agg(F.max("ms")).first()[0]) if t is not None]
        new = max(newest, default=None)
        seen = with_max_seen(words, "ms", "max_seen_ms").withColumn("max_seen_ms", F.greatest("max_seen_ms", F.lit(old).cast("long"))).persist()
        merged = self._merge(seen.where(self._accepted()), state if state is not None else spark.createDataFrame([], self.state_schema)).persist()
        try:
            self.refused.write(seen.where(~self._accepted()), batch_id)
            if new is not None:
                self.emitted.write(self._emitted(merged, old, new).withColumn("watermark_ms", F.lit(new - self.delay_ms)), batch_id)
            self.state.write(self._kept(merged, new), new, batch_id)
            log.info("batch %d: watermark %s", batch_id, None if new is None else new - self.delay_ms)
        finally:
            for held in (words, seen, merged):
                held.unpersist()

    def late_records(self, spark: SparkSession) -> DataFrame:
        """The side output: records that came too late to be counted."""
        return self.refused.read(spark, LATE_SCHEMA)

    def _all(self, spark: SparkSession) -> DataFrame:
        """Emitted rows as they stand, and those that would be emitted if the input ended now."""
        state, now = self.state.before(spark, 1 << 62)
        if now is None:
            return spark.createDataFrame([], self.state_schema)
        return state.where(~self._closed(now)).unionByName(self.emitted.read(spark, state.columns))

    def _accepted(self) -> Column:
        raise NotImplementedError

    def _merge(self, records: DataFrame, state: DataFrame) -> DataFrame:
        raise NotImplementedError

    def _closed(self, now: int) -> Column:
        raise NotImplementedError

    def _emitted(self, merged: DataFrame, old: int | None, new: int) -> DataFrame:
        raise NotImplementedError

    def _kept(self, merged: DataFrame, new: int | None) -> DataFrame:
        raise NotImplementedError


class EventWindows(EventTimeCounts):
    """Words per tumbling window: emitted when the window closes, and again whenever a late record revises it.

    Windows accept late records for `lateness_ms` after they close; then their state is released.
    """

    state_schema = "word string, __ws long, __we long, first_count long, count long"
    keys = ["word", "__ws", "__we"]

    def __init__(self, root: str, size_ms: int = 3000, delay_ms: int = 1000, lateness_ms: int = 1_000_000):
        super().__init__(root, delay_ms)
        self.size_ms, self.lateness_ms = size_ms, lateness_ms

    def _accepted(self, lateness_ms: int | None = None) -> Column:
        end = F.col("ms") - F.pmod("ms", F.lit(self.size_ms)) + F.lit(self.size_ms)
        return window_open(end, F.col("max_seen_ms"), self.delay_ms, self.lateness_ms if lateness_ms is None else lateness_ms)

    def _merge(self, records: DataFrame, state: DataFrame) -> DataFrame:
        on_time = F.when(self._accepted(0), 1).otherwise(0).cast("long")
        new = assign_windows(records.withColumn("first_count", on_time), "ms", self.size_ms)
        new = new.select(*self.keys, "first_count", F.lit(1).cast("long").alias("count"), F.lit(True).alias("changed"))
        both = new.unionByName(state.withColumn("changed", F.lit(False)))
        return both.groupBy(*self.keys).agg(F.sum("first_count").alias("first_count"), F.sum("count").alias("count"), F.max("changed").alias("changed"))

    def _closed(self, now: int) -> Column:
        return F.col("__we") <= F.lit(now - self.delay_ms)

    def _emitted(self, merged: DataFrame, old: int | None, new: int) -> DataFrame:
        first_time = F.lit(True) if old is None else ~self._closed(old)
        return merged.where(self._closed(new) & (first_time | F.col("changed"))).drop("changed")

    def _kept(self, merged: DataFrame, new: int | None) -> DataFrame:
        return merged.drop("changed") if new is None else merged.where(~self._closed(new - self.lateness_ms)).drop("changed")

    def counts(self, spark: SparkSession) -> DataFrame:
        """Per word and window: `first_count` (records in time) and `count` (late ones included), open windows too."""
        return bounds_as_timestamps(self._all(spark)).select("word", "window_start", "window_end", "first_count", "count")


class EventSessions(EventTimeCounts):
    """Words per session of records at most `gap_ms` apart, each emitted once, when no record can reach it any more.

    A delayed record may extend an open session at either end, or join two into one.
    """

    state_schema = "word string, first long, last long, count long"
    keys = ["word", "first"]

    def __init__(self, root: str, gap_ms: int = 1000, delay_ms: int = 1000):
        super().__init__(root, delay_ms)
        self.gap_ms = gap_ms

    def _accepted(self) -> Column:
        return window_open(F.col("ms") + F.lit(self.gap_ms), F.col("max_seen_ms"), self.delay_ms)

    def _merge(self, records: DataFrame, state: DataFrame) -> DataFrame:
        points = records.select("word", F.col("ms").alias("first"), F.col("ms").alias("last"), F.lit(1).cast("long").alias("count"))
        joined = sessions(points.unionByName(state), "first", self.gap_ms, ["word"], {"count": ("sum", F.col("count"))}, last_col="last")
        return joined.select("word", F.col("session_start_t").alias("first"), F.col("session_last_t").alias("last"), "count")

    def _closed(self, now: int) -> Column:
        # A record accepted from now on is later than now - delay - gap, and joins from `gap` away.
        return F.col("last") + F.lit(2 * self.gap_ms) <= F.lit(now - self.delay_ms)

    def _emitted(self, merged: DataFrame, old: int | None, new: int) -> DataFrame:
        return merged.where(self._closed(new))

    def _kept(self, merged: DataFrame, new: int | None) -> DataFrame:
        return merged if new is None else merged.where(~self._closed(new))

    def counts(self, spark: SparkSession) -> DataFrame:
        """All sessions: the final ones, and the open ones as they stand."""
        end = F.timestamp_millis(F.col("last") + F.lit(self.gap_ms))
        return self._all(spark).select("word", F.timestamp_millis("first").alias("session_start"), end.alias("session_end"), "count")


def run_event_counts(lines: DataFrame, job: EventTimeCounts, checkpoint: str, trigger: dict | None = None):
    """Start `job` over a stream of `ms,word` lines (`seq`, `line`) that arrive in the order of `seq`.

    Started again on the same checkpoint, it goes on where the last finished batch ended.
    """
    writer = lines.writeStream.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True}))
    return writer.foreachBatch(job.process).start()
