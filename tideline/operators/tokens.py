"""Tokenising and counting text messages."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.functions.text import not_blank, split_dropping_trailing


def distinct_records(df: DataFrame, keys=("partition", "offset")) -> DataFrame:
    """One row per record id: replayed copies of a record (equal ids) collapse to one."""
    return df.dropDuplicates(list(keys))


def explode_tokens(df: DataFrame, value_col: str = "value", sep: str = ",", out: str = "word", with_pos: bool = False) -> DataFrame:
    """One row per token of `value_col` split at `sep` (trailing empty tokens dropped).

    Tokens keep case and padding. Null values give no row.
    """
    pieces = split_dropping_trailing(F.col(value_col), sep)
    keep = [c for c in df.columns if c != value_col]
    if with_pos:
        return df.select(*keep, F.posexplode(pieces).alias("pos", out))
    return df.select(*keep, F.explode(pieces).alias(out))


def non_blank_tokens(tokens: DataFrame, col: str = "word") -> DataFrame:
    return tokens.where(not_blank(F.col(col)))


def count_values(df: DataFrame, col: str, name: str = "count") -> DataFrame:
    """One row per distinct value of `col` with its number of rows (partial aggregation)."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(name))


def keyed_reduce(df: DataFrame, key: str, value: str, combine: Callable[[Column], Column] = F.sum, name: str | None = None) -> DataFrame:
    """Fold `value` per `key` with an associative, commutative combiner.

    The combiner is given as an aggregate function (`F.sum`, `F.max`, `F.min`, ...) so
    Spark folds map-side before the shuffle and again after it.
    """
    return df.groupBy(key).agg(combine(F.col(value)).alias(name or value))


def word_lines(df: DataFrame) -> DataFrame:
    """`(word, count)` rows rendered as `(word,count)` text lines."""
    return df.select(F.concat(F.lit("("), F.col("word"), F.lit(","), F.col("count").cast("string"), F.lit(")")).alias("line"))
