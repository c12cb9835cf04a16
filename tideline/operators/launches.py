"""App-launch counting and first-seen devices over parsed app events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.functions.text import not_blank

STARTUP = "startup"


def startup_events(events: DataFrame, require_ip: bool = False) -> DataFrame:
    """App launches: rows whose event is exactly 'startup'; optionally a non-blank ip too."""
    cond = F.col("event") == STARTUP
    if require_ip:
        cond = cond & not_blank(F.col("ip"))
    return events.where(cond)


def product_events(events: DataFrame) -> DataFrame:
    """Product interactions: event not exactly 'startup' (null passes) and product present."""
    return events.where(~F.col("event").eqNullSafe(STARTUP) & F.col("product").isNotNull())


def count_by(df: DataFrame, dims: Sequence[str], name: str = "count") -> DataFrame:
    """One row per distinct `dims` (nulls form their own group) with its row count."""
    return df.groupBy(*dims).agg(F.count(F.lit(1)).alias(name))


def first_rows(df: DataFrame, keys: Sequence[str], order_col: str = "seq") -> DataFrame:
    """For each distinct `keys`, the whole row with the smallest `order_col`.

    `min(struct(order, ...))` is a plain aggregate, so it combines map-side: a hot key
    costs one partial row per task, not a sort of all its rows.
    """
    others = [c for c in df.columns if c != order_col]
    best = F.min(F.struct(F.col(order_col), *[F.col(c) for c in others])).alias("__best")
    return df.groupBy(*keys).agg(best).select(*[F.col(f"__best.{c}").alias(c) for c in df.columns])


def latest_value(df: DataFrame, key: str, value_col: str, order_col: str = "seq") -> DataFrame:
    """Per non-null `key`, the `value_col` of its row with the largest `order_col`."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(F.struct(F.col(order_col), F.col(value_col))).alias("__last"))
        .select(key, F.col(f"__last.{value_col}").alias(value_col))
    )


def literal_channel_counts(matched: DataFrame) -> DataFrame:
    """Launches keyed by (province, nu), labelled with the channel of the smallest seq."""
    return matched.groupBy("province", "nu").agg(
        F.min(F.struct("seq", "channel"))["channel"].alias("channel"),
        F.count(F.lit(1)).alias("count"),
    ).select("province", "channel", "nu", "count")
