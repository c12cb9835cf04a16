"""Nearest neighbours by multi-index hashing of learned binary codes."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

#: Vectors that the rotation and the search radius are fitted on at most.
SAMPLE_ROWS = 10_000
SEGMENTS, SEGMENT_BITS = 4, 16
BITS = SEGMENTS * SEGMENT_BITS
#: Vectors of `BITS` components that one task indexes, and queries that it answers, at most.
INDEX_ROWS, QUERY_ROWS = 1 << 16, 1 << 14
#: Tasks that a search is cut into at least, so that small tables are spread too.
LEAST_TASKS = 16
#: What to flip in a segment, fewest bits first, and how many of these change at most 0, 1, 2, ... bits.
FLIPS = np.argsort(np.bitwise_count(np.arange(1 << SEGMENT_BITS)), kind="stable")
FLIPS_WITHIN = np.cumsum([comb(SEGMENT_BITS, n) for n in range(SEGMENT_BITS + 1)])


@dataclass(frozen=True)
class BinaryCode:
    """Codes whose bits are the signs of a rotation learned from the data (iterative quantization)."""

    mean: np.ndarray
    rotation: np.ndarray

    def segments(self, x: np.ndarray) -> np.ndarray:
        """The code of each vector as rows of 16-bit numbers."""
        bits = (x - self.mean) @ self.rotation > 0
        return np.packbits(bits, axis=1).view(np.uint16)


def learn_code(x: np.ndarray, rounds: int = 20) -> BinaryCode:
    """Rotate the main directions of `x` so that signs lose little; spare bits use further rotations."""
    mean = x.mean(0)
    c, dim = x - mean, x.shape[1]
    _, _, axes = np.linalg.svd(c, full_matrices=False)
    axes = axes[:BITS].T
    blocks, rng = [], np.random.default_rng(0)
    while sum(b.shape[1] for b in blocks) < BITS:
        v = c @ axes
        r = np.linalg.qr(rng.normal(size=(v.shape[1],) * 2))[0]
        for _ in range(rounds):
            u, _, w = np.linalg.svd(np.where(v @ r > 0, 1.0, -1.0).T @ v)
            r = (u @ w).T
        blocks.append(axes @ r)
    return BinaryCode(mean, np.hstack(blocks)[:, :BITS].reshape(dim, BITS))


def usable(vector: Column) -> Column:
    """True for vectors with a direction: not null, not all zero, every component finite."""
    bad = F.exists(vector, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda v: v != 0), F.lit(False))


def _sample(rows: DataFrame, n: int) -> np.ndarray:
    picked = rows.orderBy(F.xxhash64("id"), "id").limit(n).select("v").toPandas()["v"]
    return np.array([np.asarray(v, dtype=float) for v in picked])


class SegmentIndex:
    """For each segment of some codes, a table from its value to the rows that have it."""

    def __init__(self, codes: np.ndarray):
        self.codes = np.ascontiguousarray(codes).view(np.uint64).ravel()
        self.rows = [np.argsort(c, kind="stable") for c in codes.T]
        self.sizes = [np.bincount(c, minlength=len(FLIPS)) for c in codes.T]
        self.starts = [np.cumsum(n) - n for n in self.sizes]

    def probe(self, query: np.ndarray, segment: int, beyond: int, bits: int) -> np.ndarray:
        """Rows that differ from the query in more than `beyond` and at most `bits` bits of a segment."""
        values = int(query[segment]) ^ FLIPS[FLIPS_WITHIN[beyond] if beyond >= 0 else 0 : FLIPS_WITHIN[bits]]
        sizes = self.sizes[segment][values]
        ends = np.cumsum(sizes)
        return self.rows[segment][np.repeat(self.starts[segment][values] - ends + sizes, sizes) + np.arange(ends[-1])]

    def within(self, query: np.ndarray, radius: int, k: int, skip: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All rows within `radius` bits of a code but those marked in `skip`, and their distances.

        The radius grows until it holds `k` rows, or is that of all codes. One more bit of it
        means one more bit in one segment, in turn: a code that differs by more in every
        segment lies beyond the radius.
        """
        code, seen = query.view(np.uint64)[0], skip.copy()
        rows, far, held, probed = [], [], np.zeros(BITS + 1, dtype=int), [-1] * SEGMENTS
        while True:
            for segment, beyond in enumerate(probed):
                bits = (radius - segment) // SEGMENTS
                if bits > beyond:
                    new = self.probe(query, segment, beyond, bits)
                    new = new[~seen[new]]
                    seen[new] = True
                    rows.append(new)
                    far.append(np.bitwise_count(self.codes[new] ^ code))
                    held += np.bincount(far[-1], minlength=BITS + 1)
                    probed[segment] = bits
            if radius >= BITS or held[: radius + 1].sum() >= k:
                break
            radius += 1
        found, apart = np.concatenate(rows), np.concatenate(far)
        near = apart <= radius
        return found[near], apart[near].astype(int)


def search_radius(code: BinaryCode, x: np.ndarray, k: int, share: float = 0.95) -> int:
    """Smallest Hamming radius that holds `share` of the `k` true neighbours of sampled vectors."""
    queries = x[: min(200, len(x))]
    near = np.argsort(-(queries @ x.T), axis=1)[:, 1 : k + 1]
    codes = code.segments(x)
    far = np.array([np.bitwise_count(codes[row] ^ codes[i]).sum(1, dtype=int) for i, row in enumerate(near)])
    return int(np.quantile(far, share)) + 1 if far.size else BITS


def _frame(found: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(dict(zip(("query_id", "id", "score"), map(np.concatenate, zip(*found)) if found else ([], [], []))))


def _search_floats(code: BinaryCode, radius: int, k: int) -> Callable:
    def search(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(rows):
            x, q = (np.array([np.asarray(v, dtype=float) for v in t["v"]]) for t in (rows, queries))
            ids, index, asked = rows["id"].to_numpy(), SegmentIndex(code.segments(x)), code.segments(q)
            for i, query in enumerate(queries["id"].tolist()):
                near, _ = index.within(asked[i], radius, k, ids == query)
                if len(near) > k:
                    rough = x[near] @ q[i]
                    near = near[rough >= np.partition(rough, -k)[-k] - 1e-9 * np.abs(rough).max()]
                scores = (x[near] * q[i]).sum(1)
                best = np.lexsort((ids[near], -scores))[:k]
                found.append((np.full(len(best), query), ids[near][best], scores[best]))
        return _frame(found)

    return search


def _search_codes(k: int) -> Callable:
    def search(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(rows):
            codes, asked = (t["v"].to_numpy(dtype=np.int64).view(np.uint16).reshape(-1, SEGMENTS) for t in (rows, queries))
            ids, index = rows["id"].to_numpy(), SegmentIndex(codes)
            for i, query in enumerate(queries["id"].tolist()):
                near, far = index.within(asked[i], 0, k, ids == query)
                best = np.lexsort((ids[near], far))[:k]
                found.append((np.full(len(best), query), ids[near][best], -far[best].astype(float)))
        return _frame(found)

    return search


def _search_all(rows: DataFrame, every: int, k: int, search: Callable, index_rows: int) -> DataFrame:
    """Run `search` for the queries against all rows, in blocks, and keep each query's `k` best."""
    queries = rows.where(F.col("id") % every == 0)
    shelves = -(-rows.count() // index_rows) or 1
    desks = max(-(-queries.count() // QUERY_ROWS), -(-LEAST_TASKS // shelves))
    spot = [F.pmod(F.xxhash64("id", F.lit("place")), F.lit(n)).alias(c) for n, c in ((shelves, "shelf"), (desks, "desk"))]
    to_all = [F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))).alias(c) for n, c in ((desks, "desk"), (shelves, "shelf"))]
    shelved = rows.select("id", "v", spot[0], to_all[0])
    asked = queries.select("id", "v", spot[1], to_all[1])
    pairs = asked.groupBy("shelf", "desk").cogroup(shelved.groupBy("shelf", "desk")).applyInPandas(search, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _rows(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    return table.where(usable(F.col(vector_col))).select(F.col(id_col).alias("id"), F.col(vector_col).alias("v")).where("id is not null").distinct()


def nearest(table: DataFrame, every: int = 20, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For each row whose id is divisible by `every`, the `k` rows with the largest inner product found.

    Returns `query_id`, `rank` (from 1), `id_col` and `score`; ties go to the smaller id. Codes
    and radius are fitted on at most `SAMPLE_ROWS` vectors, and every vector is indexed. Per
    query, codes within the radius are found by their segments (pigeonhole) and reranked by
    their floats; a query with fewer than `k` such codes widens its radius. Vectors that are
    null, zero or hold null or non-finite components take no part, nor do rows without an id;
    repeated rows count once.
    """
    rows = _rows(table, id_col, vector_col)
    x = _sample(rows, SAMPLE_ROWS)
    if not len(x):
        return rows.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), F.col("id").alias(id_col), F.lit(0.0).alias("score"))
    code = learn_code(x)
    index_rows = max(1, INDEX_ROWS * BITS // max(BITS, x.shape[1]))
    found = _search_all(rows, every, k, _search_floats(code, search_radius(code, x, k), k), index_rows)
    return found.select("query_id", "rank", F.col("id").alias(id_col), "score")


def nearest_codes(table: DataFrame, every: int = 100, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For each row whose id is divisible by `every`, exactly the `k` rows whose binary codes differ least.

    Returns `query_id`, `rank` (from 1), `id_col` and `distance` (bits of 64); ties go to the
    smaller id. The radius searched in each code segment grows until the k-th distance found is
    within what has been covered. Only codes are shuffled. The same rows take part as in `nearest`.
    """
    rows = _rows(table, id_col, vector_col)
    x = _sample(rows, SAMPLE_ROWS)
    if not len(x):
        return rows.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), F.col("id").alias(id_col), F.lit(0).alias("distance"))
    code = learn_code(x)
    coded = pandas_udf(lambda v: pd.Series(code.segments(np.array([np.asarray(x, dtype=float) for x in v])).view(np.int64).ravel()), "long")
    found = _search_all(rows.select("id", coded("v").alias("v")).checkpoint(), every, k, _search_codes(k), INDEX_ROWS)
    return found.select("query_id", "rank", F.col("id").alias(id_col), (-F.col("score")).cast("int").alias("distance"))
