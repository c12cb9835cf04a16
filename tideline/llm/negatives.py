"""Hard negatives for training an embedding model: rows of another label that score just below a positive.

Scores are inner products of every anchor with every row. Most need not be computed: of each vector
the mean and deviation of its segments are stored, and for two segments of n components the product
lies within n times (mean * mean ± deviation * deviation). Bounds are tightened from a few long
segments to many short ones, and only rows that may still be among the best are scored exactly.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Segments of a vector on each level of summaries, coarse to fine.
LEVELS = (4, 16)
#: Anchors that one task compares, and the least and most rows it compares them with.
ANCHOR_ROWS, LEAST_ROWS, MOST_ROWS = 8192, 8192, 262_144
#: Rows and anchors whose bounds are held at once.
ROW_CHUNK, ANCHOR_CHUNK = 4096, 1024
#: Share of pairs left from which one product of matrices is cheaper than scoring pairs one by one.
DENSE = 0.02


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.array([np.asarray(v, dtype=float) for v in vectors])


def _summary(x: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Per vector and segment: the mean and the deviation, both times the root of the segment's length."""
    parts = np.array_split(x, min(segments, x.shape[1]), axis=1)
    scale = np.sqrt([p.shape[1] for p in parts])
    return np.stack([p.mean(1) for p in parts], 1) * scale, np.stack([p.std(1) for p in parts], 1) * scale


def _scores(anchors: np.ndarray, rows: np.ndarray, wanted: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Inner products of `anchors` and `rows`; NaN where the pair isn't `wanted` or its bounds miss `low` to `high`."""
    slack = 1e-9 * (1 + np.linalg.norm(anchors, axis=1)[:, None] * np.linalg.norm(rows, axis=1).max(initial=0))
    left = wanted
    for segments in LEVELS:
        (am, ad), (rm, rd) = _summary(anchors, segments), _summary(rows, segments)
        middle, spread = am @ rm.T, ad @ rd.T + slack
        left = left & (middle + spread >= low[:, None]) & (middle - spread <= high[:, None])
    if left.mean() > DENSE:
        return np.where(left, anchors @ rows.T, np.nan)
    out = np.full(left.shape, np.nan)
    a, r = np.nonzero(left)
    out[a, r] = np.einsum("ij,ij->i", anchors[a], rows[r])
    return out


def _top(groups: list[np.ndarray], ids: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Positions of the `k` best scores of each group, ties to the smaller id."""
    order = np.lexsort((ids, -score, *groups[::-1]))
    new = np.zeros(len(order), dtype=bool)
    new[:1] = True
    for g in groups:
        new[1:] |= g[order][1:] != g[order][:-1]
    start = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    return order[np.arange(len(order)) - start < k]


def _compare(k: int, same_label: bool) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """For a cogrouped block: each anchor row's `k` best rows of its own label, or of the others within `low` and `high`."""
    columns = ["anchor_id", "positive_id", "positive_score", "id", "score"]

    def compare(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found, anchors = [], anchors.sort_values("id")
        # A few rows first: their best scores spare most of the others.
        cuts = [0, *range(min(256, len(rows)), len(rows), ROW_CHUNK), len(rows)]
        shelf = [(rows["id"].to_numpy()[s:e], rows["label"].to_numpy()[s:e], _matrix(rows["v"].iloc[s:e])) for s, e in zip(cuts, cuts[1:]) if e > s]
        for i in range(0, len(anchors) if shelf else 0, ANCHOR_CHUNK):
            part = anchors.iloc[i : i + ANCHOR_CHUNK]
            # An anchor has one row for each of its positives and is scored once for all of them.
            who, first, count = np.unique(part["id"].to_numpy(), return_index=True, return_counts=True)
            q, label = _matrix(part["v"].iloc[first]), part["label"].to_numpy()[first]
            floor, high = part["low"].to_numpy().copy(), part["high"].to_numpy()
            best = (np.empty(0, dtype=int), np.empty(0, dtype=int), np.empty(0))
            for ids, labels, x in shelf:
                equal = label[:, None] == labels
                wanted = equal & (who[:, None] != ids) if same_label else ~equal
                least, most = np.minimum.reduceat(floor, first), np.maximum.reduceat(high, first)
                scores = _scores(q, x, wanted, least, most)
                a, r = np.nonzero((scores >= least[:, None]) & (scores <= most[:, None]))
                times = count[a]
                row = np.repeat(first[a] - np.cumsum(times) + times, times) + np.arange(times.sum())
                r, score = np.repeat(r, times), np.repeat(scores[a, r], times)
                fits = (score >= floor[row]) & (score <= high[row])
                best = tuple(map(np.concatenate, zip(best, (row[fits], ids[r[fits]], score[fits]))))
                keep = _top([best[0]], best[1], best[2], k)
                best = tuple(b[keep] for b in best)
                held = np.bincount(best[0], minlength=len(part))
                full = held == k
                floor[full] = best[2][np.cumsum(held)[full] - 1]
            row, ids, score = best
            found.append(pd.DataFrame(dict(zip(columns, (part["id"].to_numpy()[row], part["positive_id"].to_numpy()[row], part["positive_score"].to_numpy()[row], ids, score)))))
        return pd.concat(found) if found else pd.DataFrame({c: [] for c in columns})

    return compare


def _against_all(anchors: DataFrame, rows: DataFrame, k: int, same_label: bool) -> DataFrame:
    """Compare `anchors` with all `rows`, in blocks, and keep the `k` best of each (anchor, positive)."""
    n = rows.count()
    shelves = -(-n // min(MOST_ROWS, max(LEAST_ROWS, n // 64))) or 1
    desks = -(-anchors.count() // ANCHOR_ROWS) or 1

    def spot(count: int) -> Column:
        return F.pmod(F.xxhash64("id", F.lit("place")), F.lit(count))

    def each(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))

    asked = anchors.select(*anchors.columns, spot(desks).alias("desk"), each(shelves).alias("shelf"))
    # New names keep the two sides apart: both come from one table.
    shelved = rows.select(*[F.col(c).alias(c) for c in rows.columns], spot(shelves).alias("shelf"), each(desks).alias("desk"))
    schema = "anchor_id long, positive_id long, positive_score double, id long, score double"
    found = asked.groupBy("desk", "shelf").cogroup(shelved.groupBy("desk", "shelf")).applyInPandas(_compare(k, same_label), schema)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    table: DataFrame,
    every: int = 50,
    positives: int = 5,
    negatives: int = 3,
    percent: tuple[int, int] = (50, 95),
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
) -> DataFrame:
    """For each anchor and each of its best `positives`, the `negatives` best rows that are hard but not too hard.

    Anchors are rows whose id is divisible by `every`. Positives are the rows of the anchor's label
    with the highest inner products. Negatives have another label and score between the two
    percentages of the positive's score. Ties go to the smaller id. Returns `anchor_id`,
    `positive_id`, `rank` (from 1), `negative_id`, `positive_score` and `negative_score`.

    Rows without an id or label and vectors that are null, or hold null or non-finite components,
    take no part. Repeated rows count once; an empty table gives no rows. All vectors must have one length.
    """
    v = F.col(vector_col)
    bad = F.exists(v, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    rows = table.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), v.alias("v")).where(~bad & F.col("id").isNotNull() & F.col("label").isNotNull())
    rows = rows.distinct().checkpoint()
    whole = F.lit(float("inf"))
    anchors = rows.where(F.col("id") % every == 0)
    first = anchors.withColumns({"positive_id": F.lit(0).cast("long"), "positive_score": F.lit(0.0), "low": -whole, "high": whole})
    best = _against_all(first, rows, positives, True).select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")).checkpoint()
    low, high = (F.col("positive_score") * p / 100 for p in percent)
    asked = anchors.join(best, anchors["id"] == best["anchor_id"]).drop("anchor_id").withColumns({"low": low, "high": high})
    found = _against_all(asked, rows, negatives, False)
    return found.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
