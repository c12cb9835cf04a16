"""Ordered prefix aggregates (running sum, count, max, min) that scale past hot keys.

`Window.partitionBy(key).orderBy(seq)` puts all of a key's rows in one task, and a window
with no key puts the whole table in one task. Both fail when one key holds a third of the
data. `prefix_aggregates` computes the same running values in two levels:

1. Rows are cut into buckets of consecutive order values, at approximate quantiles of the
   order column. Each (key, bucket) runs an ordinary window, so no task sees more than one
   bucket of a key.
2. A summary with one row per (key, bucket) carries the totals of all earlier buckets of
   the key, with a window over the small summary table.

The carried value and the in-bucket value are then combined. The summary is a plain
aggregate that combines before its shuffle, so the rows themselves are shuffled once.
Quantiles give buckets of about `rows_per_bucket` rows wherever the order values lie, so a
few values far from the rest cost nothing. There are at most `max_buckets` buckets per key;
for an unkeyed scan that bounds the single-partition summary window and the broadcast back
to the rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY = "__scan_key"
BUCKET = "__scan_bucket"
ROWS_PER_BUCKET = 1 << 18
MAX_BUCKETS = 1 << 14

_WITHIN = {"sum": F.sum, "max": F.max, "min": F.min, "count": F.count}
_CARRY = {"sum": F.sum, "max": F.max, "min": F.min, "count": F.sum}


def bucket_bounds(df: DataFrame, order_col: str, rows_per_bucket: int = ROWS_PER_BUCKET, max_buckets: int = MAX_BUCKETS) -> list[float]:
    """Values of `order_col` that cut `df` into buckets of about `rows_per_bucket` rows, ascending."""
    buckets = min(max_buckets, -(-df.count() // rows_per_bucket))
    if buckets < 2:
        return []
    shares = [i / buckets for i in range(1, buckets)]
    return sorted(set(df.agg(F.percentile_approx(order_col, shares, max(10_000, 10 * buckets))).first()[0] or []))


def _with_bucket(df: DataFrame, order_col: str, bounds: Sequence[float]) -> DataFrame:
    if not bounds:
        return df.withColumn(BUCKET, F.when(F.col(order_col).isNotNull(), F.lit(0)))
    splits = [float("-inf"), *map(float, bounds), float("inf")]
    cut = Bucketizer(splits=splits, inputCol=order_col, outputCol=BUCKET, handleInvalid="keep").transform(df)
    return cut.withColumn(BUCKET, F.when(F.col(order_col).isNotNull(), F.col(BUCKET).cast("int")))


def _combine(kind: str, carry: Column, within: Column) -> Column:
    if kind in ("sum", "count"):
        both_null = carry.isNull() & within.isNull()
        total = F.coalesce(carry, F.lit(0)) + F.coalesce(within, F.lit(0))
        return total if kind == "count" else F.when(~both_null, total)
    if kind == "max":
        return F.greatest(carry, within)
    return F.least(carry, within)


def prefix_aggregates(
    df: DataFrame,
    order_col: str,
    aggs: Mapping[str, tuple[str, Column]],
    partition_by: Sequence[str] = (),
    inclusive: bool = True,
    rows_per_bucket: int = ROWS_PER_BUCKET,
    max_buckets: int = MAX_BUCKETS,
    bounds: Sequence[float] | None = None,
    bounds_from: DataFrame | None = None,
    materialize: bool = False,
    keep_buckets: bool = False,
) -> DataFrame:
    """Add one running-aggregate column per entry of `aggs`.

    `aggs` maps an output name to `(kind, column)`, kind one of sum, count, max, min.
    Rows are ordered by the numeric `order_col` within `partition_by`. With `inclusive`
    the current row counts; otherwise only rows strictly before it do (null when none).
    `order_col` should be unique within a partition for `inclusive=False` to be exact.
    Buckets end at `bounds`, if given; else these are found in `bounds_from` (a cheaper frame
    whose `order_col` covers `df`'s, such as the raw table) or in `df`.

    The scan reads `df` twice (rows and bucket summary). With `materialize`, `df` is
    first checkpointed to the session's reliable checkpoint folder, so an expensive input
    (a parse, or an earlier scan) is computed once and chained scans do not multiply
    upstream work. With `keep_buckets`, the columns `KEY` and `BUCKET` stay, by which the rows are
    divided over tasks.
    """
    if materialize:
        df = df.checkpoint()
    if bounds is None:
        bounds = bucket_bounds(bounds_from if bounds_from is not None else df, order_col, rows_per_bucket, max_buckets)
    keyed = bool(partition_by)
    key = F.struct(*[F.col(c) for c in partition_by]) if keyed else F.lit(0)
    base = _with_bucket(df.withColumn(KEY, key), order_col, bounds)

    by_bucket = Window.partitionBy(KEY, BUCKET).orderBy(order_col)
    w_inc = by_bucket.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    w_before = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    detail = base.withColumns(
        {f"__in_{name}": _WITHIN[kind](col).over(w_inc if inclusive else w_before) for name, (kind, col) in aggs.items()}
    )
    summary = base.groupBy(KEY, BUCKET).agg(*[_WITHIN[kind](col).alias(f"__tot_{name}") for name, (kind, col) in aggs.items()])
    w_carry = Window.partitionBy(KEY).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(
        KEY, BUCKET, *[_CARRY[kind](F.col(f"__tot_{name}")).over(w_carry).alias(f"__carry_{name}") for name, (kind, _) in aggs.items()]
    )
    if not keyed:
        # At most max_buckets rows by construction of the bounds.
        summary = F.broadcast(summary)
    out = detail.join(summary, on=[KEY, BUCKET], how="left")
    out = out.withColumns(
        {name: _combine(kind, F.col(f"__carry_{name}"), F.col(f"__in_{name}")) for name, (kind, _) in aggs.items()}
    )
    drop = [] if keep_buckets else [KEY, BUCKET]
    drop += [c for c in out.columns if c.startswith(("__in_", "__carry_"))]
    return out.drop(*drop)
