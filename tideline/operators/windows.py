"""Tumbling, sliding and session windows over epoch-millisecond or timestamp columns.

Windows are [start, start + size) with starts aligned to multiples of the slide since the
epoch; a record belongs to every window containing it, and empty windows give no row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline.operators.scan import BUCKET, KEY, MAX_BUCKETS, ROWS_PER_BUCKET, bucket_bounds, prefix_aggregates


def last_window_start(t_ms: Column, slide_ms: int) -> Column:
    """Largest multiple of `slide_ms` not after `t_ms` (floor alignment, negatives included)."""
    return t_ms - F.pmod(t_ms, F.lit(slide_ms))


def window_starts(t_ms: Column, size_ms: int, slide_ms: int) -> Column:
    """Array of the starts of all windows of `size_ms` sliding by `slide_ms` that contain `t_ms`."""
    last = last_window_start(t_ms, slide_ms)
    count = -(-size_ms // slide_ms)
    first = last - F.lit((count - 1) * slide_ms)
    starts = F.sequence(first, last, F.lit(slide_ms).cast("long"))
    return F.filter(starts, lambda s: s + F.lit(size_ms) > t_ms)


def assign_windows(df: DataFrame, t_ms: str, size_ms: int, slide_ms: int | None = None) -> DataFrame:
    """One row per (record, window): adds `__ws` and `__we` in epoch ms."""
    slide_ms = slide_ms or size_ms
    if slide_ms == size_ms:
        ws = last_window_start(F.col(t_ms), size_ms)
        out = df.withColumn("__ws", ws)
    else:
        out = df.withColumn("__ws", F.explode(window_starts(F.col(t_ms), size_ms, slide_ms)))
    return out.withColumn("__we", F.col("__ws") + F.lit(size_ms))


def bounds_as_timestamps(df: DataFrame, start: str = "window_start", end: str = "window_end") -> DataFrame:
    """Replace the ms window bounds `__ws`, `__we` with timestamp columns."""
    return df.withColumn(start, F.timestamp_millis("__ws")).withColumn(end, F.timestamp_millis("__we")).drop("__ws", "__we")


def count_in_time_windows(df: DataFrame, ts_col: str, size: str, slide: str | None, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Counts per (window of timestamp `ts_col`, keys) with Spark's epoch-aligned `window`."""
    w = F.window(ts_col, size, slide) if slide else F.window(ts_col, size)
    return (
        df.groupBy(w.alias("w"), *keys)
        .agg(F.count(F.lit(1)).alias(name))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *keys, name)
    )


def sessions(
    df: DataFrame,
    t_col: str,
    gap: int,
    keys: Sequence[str] = (),
    measures: dict[str, tuple[str, Column]] | None = None,
    rows_per_bucket: int = ROWS_PER_BUCKET,
    max_buckets: int = MAX_BUCKETS,
    last_col: str | None = None,
) -> DataFrame:
    """Group records into sessions: per key, consecutive times at most `gap` apart join.

    `t_col` is numeric (ms, or µs for timestamps). Returns one row per session with
    `session_start_t` (first time), `session_last_t` (last time) and the `measures`,
    given as name -> (sum|count|max|min, column). Equal times always share a session. With
    `last_col`, a record lasts from `t_col` to `last_col`, as sessions found earlier do.

    The records are first reduced to one row per (key, time), which makes the order
    column unique; the previous time is then a two-level prefix scan, so a key with most of
    the data is still spread over many tasks. Each bucket of the scan reduces its rows to
    parts of sessions, and only a part that an earlier bucket began looks for its beginning.
    """
    measures = measures or {"count": ("count", F.lit(1))}
    agg_for = {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min}
    roll_for = {"sum": F.sum, "count": F.sum, "max": F.max, "min": F.min}
    points = df.groupBy(*keys, t_col).agg(F.max(last_col or t_col).alias("__last"), *[agg_for[k](c).alias(f"__m_{n}") for n, (k, c) in measures.items()]).checkpoint()
    bounds = bucket_bounds(points, t_col, rows_per_bucket, max_buckets)
    rows = prefix_aggregates(
        points, t_col, {"__prev": ("max", F.col("__last"))}, partition_by=keys, inclusive=False, bounds=bounds, keep_buckets=True
    )
    begins = F.col("__prev").isNull() | (F.col(t_col) - F.col("__prev") > F.lit(gap))
    so_far = Window.partitionBy(KEY, BUCKET).orderBy(t_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # A session is named by its first time, which is null where an earlier bucket holds it.
    named = rows.withColumn("__begun", F.max(F.when(begins, F.col(t_col))).over(so_far))
    totals = [roll_for[k](F.col(f"__m_{n}")).alias(f"__m_{n}") for n, (k, _) in measures.items()]
    parts = named.groupBy(KEY, BUCKET, "__begun").agg(F.min(t_col).alias("__first"), F.max("__last").alias("__last"), *totals).checkpoint()

    earlier = Window.partitionBy(KEY).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    latest = parts.groupBy(KEY, BUCKET).agg(F.max("__begun").alias("__latest")).select(KEY, BUCKET, F.max("__latest").over(earlier).alias("__begun"))
    continued = parts.where("__begun is null").drop("__begun").join(latest, [KEY, BUCKET], "left")
    whole = parts.where("__begun is not null").unionByName(continued)
    return whole.groupBy(KEY, "__begun").agg(
        F.min("__first").alias("session_start_t"),
        F.max("__last").alias("session_last_t"),
        *[roll_for[k](F.col(f"__m_{n}")).alias(n) for n, (k, _) in measures.items()],
    ).select(*[F.col(f"{KEY}.{k}").alias(k) for k in keys], "session_start_t", "session_last_t", *measures)
