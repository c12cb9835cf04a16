"""Jobs over the plain-text socket feeds: numbers, timed words and game sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.operators.lateness import watermark_ms, window_open, with_max_seen
from tideline.operators.parsing import parse_game_sales, parse_numbers, parse_timed_words
from tideline.operators.ranking import best_per_group
from tideline.operators.windows import assign_windows, bounds_as_timestamps, count_in_time_windows, sessions
from tideline.sources.tables import read_table

SECOND = 1000


def numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_numbers(read_table(spark, data_dir, "number_feed"))


def timed_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_timed_words(read_table(spark, data_dir, "timed_words"))


def game_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_game_sales(read_table(spark, data_dir, "game_sales"))


def parse_stream_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three feeds parsed into one typed table, tagged by source."""
    cols = ["source", "seq", "pt", "ms", "word", "platform", "game", "n"]

    def tag(df: DataFrame, name: str) -> DataFrame:
        out = df.withColumn("source", F.lit(name))
        for c, t in [("ms", "bigint"), ("word", "string"), ("platform", "string"), ("game", "string"), ("n", "bigint")]:
            if c not in out.columns:
                out = out.withColumn(c, F.lit(None).cast(t))
        return out.select(*cols)

    return (
        tag(timed_words(spark, data_dir), "timed_words")
        .unionByName(tag(game_sales(spark, data_dir), "game_sales"))
        .unionByName(tag(numbers(spark, data_dir), "number_feed"))
    )


def filter_multiples(spark: SparkSession, data_dir: str, divisor: int = 3) -> DataFrame:
    """Numbers that are multiples of `divisor` (negative ones included)."""
    return numbers(spark, data_dir).where(F.col("n") % F.lit(divisor) == 0).select("seq", "n")


def connect_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers mapped to 'is even' and texts to their boolean reading, in one stream."""
    nums = numbers(spark, data_dir).select(
        F.lit("number").alias("source"), F.col("seq").alias("id"), (F.col("n") % 2 == 0).alias("flag")
    )
    texts = read_table(spark, data_dir, "kv_rows").select(
        F.lit("text").alias("source"), F.col("id"), F.coalesce(F.lower(F.col("value")) == "true", F.lit(False)).alias("flag")
    )
    return nums.unionByName(texts)


def tumbling_global_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of all numbers per one-second processing-time window."""
    w = F.window("pt", "1 second")
    return numbers(spark, data_dir).groupBy(w.alias("w")).agg(F.sum("n").alias("total")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "total"
    )


def session_global_sum(spark: SparkSession, data_dir: str, gap_seconds: int = 1, **scan_opts) -> DataFrame:
    """Sum of all numbers per burst: a burst ends after more than `gap_seconds` of silence."""
    nums = numbers(spark, data_dir).withColumn("__us", F.unix_micros("pt"))
    gap = gap_seconds * 1_000_000
    s = sessions(nums, "__us", gap, (), {"total": ("sum", F.col("n"))}, **scan_opts)
    return s.select(
        F.timestamp_micros("session_start_t").alias("session_start"),
        F.timestamp_micros(F.col("session_last_t") + F.lit(gap)).alias("session_end"),
        "total",
    )


def best_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most-sold game per platform in 5 s processing-time windows sliding every second."""
    counts = count_in_time_windows(game_sales(spark, data_dir), "pt", "5 seconds", "1 second", ["platform", "game"])
    best = best_per_group(counts, ["window_start", "window_end", "platform"], "count", "game")
    return best.select("window_start", "window_end", "platform", "game", "count")


def _words_with_max_seen(spark: SparkSession, data_dir: str, **scan_opts) -> DataFrame:
    return with_max_seen(timed_words(spark, data_dir).select("seq", "ms", "word"), "ms", "max_seen_ms", **scan_opts)


def watermark_drop_late(spark: SparkSession, data_dir: str, delay_ms: int = SECOND, **scan_opts) -> DataFrame:
    """Each record's event time and the watermark in force when it arrived."""
    w = _words_with_max_seen(spark, data_dir, **scan_opts)
    return w.select(
        "seq",
        F.timestamp_millis("ms").alias("ts"),
        "word",
        F.timestamp_millis(watermark_ms(F.col("max_seen_ms"), delay_ms)).alias("watermark"),
    )


def event_time_word_count(
    spark: SparkSession, data_dir: str, size_ms: int, slide_ms: int | None = None, delay_ms: int = SECOND, lateness_ms: int = 0, **scan_opts
) -> DataFrame:
    """Words per event-time window, leaving a record out of windows closed on its arrival."""
    w = _words_with_max_seen(spark, data_dir, **scan_opts)
    win = assign_windows(w, "ms", size_ms, slide_ms)
    kept = win.where(window_open(F.col("__we"), F.col("max_seen_ms"), delay_ms, lateness_ms))
    counts = kept.groupBy("word", "__ws", "__we").agg(F.count(F.lit(1)).alias("count"))
    return bounds_as_timestamps(counts).select("word", "window_start", "window_end", "count")


def tumbling_event_count(spark: SparkSession, data_dir: str, **scan_opts) -> DataFrame:
    """Words per 3 s event-time window with a 1 s watermark; closed-window records dropped."""
    return event_time_word_count(spark, data_dir, 3 * SECOND, None, SECOND, **scan_opts)


def sliding_event_count(spark: SparkSession, data_dir: str, **scan_opts) -> DataFrame:
    """Words per 3 s event-time window sliding by 500 ms, with a 1 s watermark."""
    return event_time_word_count(spark, data_dir, 3 * SECOND, 500, SECOND, **scan_opts)


def monotonic_watermark(spark: SparkSession, data_dir: str, **scan_opts) -> DataFrame:
    """Tumbling 3 s word count whose watermark follows the latest event time (no delay)."""
    return event_time_word_count(spark, data_dir, 3 * SECOND, None, 0, **scan_opts)


def allowed_lateness(spark: SparkSession, data_dir: str, lateness_ms: int = 1000 * SECOND, **scan_opts) -> DataFrame:
    """Tumbling 3 s word count that still accepts records `lateness_ms` after a window closes."""
    return event_time_word_count(spark, data_dir, 3 * SECOND, None, SECOND, lateness_ms, **scan_opts)


def late_records(spark: SparkSession, data_dir: str, delay_ms: int = SECOND, size_ms: int = 3 * SECOND, **scan_opts) -> DataFrame:
    """Records whose tumbling window had closed when they arrived: the side output."""
    w = _words_with_max_seen(spark, data_dir, **scan_opts)
    end = w["ms"] - F.pmod(w["ms"], F.lit(size_ms)) + F.lit(size_ms)
    return w.where(~window_open(end, F.col("max_seen_ms"), delay_ms)).select("seq", "ms", "word", "max_seen_ms")


def session_event_count(spark: SparkSession, data_dir: str, gap_ms: int = SECOND, delay_ms: int = SECOND, **scan_opts) -> DataFrame:
    """Words per event-time session (gap 1 s), records of closed sessions dropped."""
    w = _words_with_max_seen(spark, data_dir, **dict(scan_opts))
    kept = w.where(window_open(F.col("ms") + F.lit(gap_ms), F.col("max_seen_ms"), delay_ms))
    s = sessions(kept.select("word", "ms"), "ms", gap_ms, ["word"], {"count": ("count", F.lit(1))}, **scan_opts)
    return s.select(
        "word",
        F.timestamp_millis("session_start_t").alias("session_start"),
        F.timestamp_millis(F.col("session_last_t") + F.lit(gap_ms)).alias("session_end"),
        "count",
    )
