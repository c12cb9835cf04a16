"""Near-duplicate embeddings, found by range search over a graph of neighbours.

Distinct vectors are dealt to cells around learned centres, each vector to more than one, so that
near ones share a cell. Within a cell every vector gets a short list of neighbours in different
directions (robust pruning); a vector's lists from all its cells are joined. A search walks from
the cell's medoids towards its query and, once within range, spreads to all neighbours in range.
Only counts and cell-wise groups leave a task, never the pairs, and a brute-force audit of sampled
vectors decides whether the cells overlap enough.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.operators.components import connected_components
from tideline.llm.vectors import usable

log = logging.getLogger("tideline")

#: Vectors that a cell should hold, and cells at most; cells that hold over twice as many are cut in slices.
CELL_ROWS, MOST_CELLS = 2048, 4096
#: Vectors that centres are learned on, and that the audit compares with all others, at most.
SAMPLE_ROWS, AUDIT_ROWS = 20_000, 1000
#: Share of the true links that the audit asks for.
LEAST_RECALL = 0.98
#: Nearest and random candidates of a neighbour list, its length, and how much longer a detour may be.
NEAREST, RANDOM, DEGREE, DETOUR = 32, 16, 24, 1.2
#: Starting points of a search, vectors it follows at a time, and queries that walk together.
MEDOIDS, BEAM, QUERIES = 8, 8, 256


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.array([np.asarray(v, dtype=float) for v in vectors])
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def learn_centres(x: np.ndarray, count: int, rounds: int = 6) -> np.ndarray:
    """At most `count` directions around which `x` gathers, no two of them close to each other."""
    centres = x[np.random.default_rng(0).choice(len(x), min(count, len(x)), replace=False)]
    for _ in range(rounds):
        nearest = np.argmax(x @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, x)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 0, sums / np.maximum(length, 1e-300), centres)
    apart: list[int] = []
    for i, c in enumerate(centres):
        # A dense group keeps one centre; a second one would part it.
        if not apart or (centres[apart] @ c).max() < 0.8:
            apart.append(i)
    return centres[apart]


def neighbour_lists(x: np.ndarray) -> np.ndarray:
    """Per vector up to `DEGREE` neighbours (-1 where fewer), each nearer to the vector than to an earlier one."""
    n = len(x)
    near, far = min(NEAREST, n - 1), min(RANDOM, n - 1)
    picked, rng = np.full((n, DEGREE), -1), np.random.default_rng(0)
    for start in range(0, n if n > 1 else 0, 512):
        rows = np.arange(start, min(start + 512, n))
        sims = x[rows] @ x.T
        sims[np.arange(len(rows)), rows] = -2
        pool = np.c_[np.argpartition(-sims, near - 1, axis=1)[:, :near], rng.integers(0, n, (len(rows), far))]
        to_row = np.sqrt(np.maximum(0, 2 - 2 * np.take_along_axis(sims, pool, 1)))
        between = np.sqrt(np.maximum(0, 2 - 2 * np.einsum("nid,njd->nij", x[pool], x[pool])))
        left = pool != rows[:, None]
        for k in range(DEGREE):
            best = np.where(left, to_row, np.inf).argmin(1)
            some = np.flatnonzero(left[np.arange(len(rows)), best])
            picked[rows[some], k] = pool[some, best[some]]
            left &= DETOUR * between[np.arange(len(rows)), best] > to_row
            left[np.arange(len(rows)), best] = False
            left &= pool != pool[np.arange(len(rows)), best][:, None]
    return picked


def _build(rows: pd.DataFrame) -> pd.DataFrame:
    """Neighbour lists of one slice of a cell, as ids; links count in both directions."""
    ids, lists = rows["id"].to_numpy(), neighbour_lists(_unit(rows["v"]))
    a, k = np.nonzero(lists >= 0)
    b = lists[a, k]
    a, b = np.r_[a, b], np.r_[b, a]
    order = np.argsort(a, kind="stable")
    ends = np.searchsorted(a[order], np.arange(len(ids) + 1))
    to = ids[b[order]]
    return pd.DataFrame({"id": ids, "near": [np.unique(to[s:e]) for s, e in zip(ends[:-1], ends[1:])]})


class _Graph:
    """Unit vectors with their neighbour lists, held in one flat array."""

    def __init__(self, rows: pd.DataFrame):
        self.ids, self.x = rows["id"].to_numpy(), _unit(rows["v"])
        self.order = np.argsort(self.ids)
        owner = np.repeat(np.arange(len(rows)), [len(n) for n in rows["near"]])
        to = self.places(np.concatenate([np.asarray(n, dtype=np.int64) for n in rows["near"]]))
        self.flat, owner = to[to >= 0], owner[to >= 0]
        self.start = np.searchsorted(owner, np.arange(len(rows) + 1))
        pivots = self.x[:: max(1, len(rows) // MEDOIDS)]
        group = np.argmax(self.x @ pivots.T, axis=1)
        means = [self.x[group == g].mean(0) for g in np.unique(group)]
        self.medoids = np.unique(np.argmax(np.array(means) @ self.x.T, axis=1))

    def places(self, ids: np.ndarray) -> np.ndarray:
        """Where `ids` are held here; -1 if they are not."""
        at = self.order[np.minimum(np.searchsorted(self.ids, ids, sorter=self.order), len(self.ids) - 1)]
        return np.where(self.ids[at] == ids, at, -1)

    def neighbours(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All neighbours of `nodes`, and for each the position in `nodes` that it belongs to."""
        count = self.start[nodes + 1] - self.start[nodes]
        whose = np.repeat(np.arange(len(nodes)), count)
        first = np.cumsum(count) - count
        return self.flat[self.start[nodes][whose] + np.arange(len(whose)) - first[whose]], whose

    def within(self, queries: np.ndarray, own: np.ndarray, threshold: float) -> np.ndarray:
        """Which nodes each query reaches within `threshold`; `own` is its own place, if it has one."""
        shape = (len(queries), len(self.ids))
        sims, opened = np.full(shape, -2.0), np.zeros(shape, dtype=bool)
        new, best, walking = np.zeros(shape, dtype=bool), np.full(len(queries), -2.0), np.ones(len(queries), dtype=bool)
        new[:, self.medoids] = True
        new[own >= 0, own[own >= 0]] = True
        while True:
            q, n = np.nonzero(new & (sims == -2))
            for i in range(0, len(q), 1 << 17):
                some = slice(i, i + (1 << 17))
                sims[q[some], n[some]] = np.einsum("ij,ij->i", queries[q[some]], self.x[n[some]])
            waiting = np.where(opened, -2.0, sims)
            follow = waiting >= threshold
            top = waiting.max(1)
            walking &= top > best
            best = np.maximum(best, top)
            w = np.flatnonzero(walking)
            if len(w):
                ahead = np.argpartition(-waiting[w], min(BEAM, shape[1]) - 1, axis=1)[:, :BEAM]
                follow[w[:, None], ahead] |= waiting[w[:, None], ahead] > -2
            if not follow.any():
                return sims >= threshold
            opened |= follow
            new[:] = False
            q, n = np.nonzero(follow)
            for i in range(0, len(q), 1 << 15):
                to, whose = self.neighbours(n[i : i + (1 << 15)])
                new[q[i : i + (1 << 15)][whose], to] = True


def _join_groups(label: np.ndarray, members: np.ndarray) -> None:
    """Give all groups that meet in `members` the smallest of their labels."""
    met = np.unique(label[members])
    if len(met) > 1:
        label[np.isin(label, met)] = met[0]


def _search(threshold: float) -> Callable[[tuple, pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """For one slice of queries against one slice of a cell: links counted per vector, and the groups they form.

    Two vectors that share several cells are counted in the first of these only.
    """

    def search(key: tuple, asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(held):
            return pd.DataFrame({"id": [], "links": [], "root": []})
        cell, graph, x, who = key[0], _Graph(held), _unit(asked["v"]), asked["id"].to_numpy()
        own, copies = graph.places(who), held["copies"].to_numpy()
        cells_q, cells_n = (np.array([np.asarray(c) for c in t["cells"]]) for t in (asked, held))
        ids = np.union1d(who, graph.ids)
        label, links = np.arange(len(ids)), np.zeros(len(ids), dtype=np.int64)
        at_q, at_n = np.searchsorted(ids, who), np.searchsorted(ids, graph.ids)
        for i in range(0, len(who), QUERIES):
            hits = graph.within(x[i : i + QUERIES], own[i : i + QUERIES], threshold)
            mine = np.flatnonzero(own[i : i + QUERIES] >= 0)
            hits[mine, own[i : i + QUERIES][mine]] = False
            q, n = np.nonzero(hits)
            common = (cells_q[i + q][:, :, None] == cells_n[n][:, None, :]).any(2)
            first = np.where(common, cells_q[i + q], np.iinfo(np.int32).max).min(1, initial=np.iinfo(np.int32).max)
            np.add.at(links, at_q[i + q], np.where(first == cell, copies[n], 0))
            for row in np.unique(q):
                _join_groups(label, np.r_[at_q[i + row], at_n[hits[row]]])
        return pd.DataFrame({"id": ids, "links": links, "root": ids[label]})

    return search


def _assign(centres: np.ndarray, overlap: int) -> Callable[[Iterator[pd.Series]], Iterator[pd.Series]]:
    def cells(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for vectors in batches:
            near = np.argsort(-(_unit(vectors) @ centres.T), axis=1, kind="stable")[:, :overlap] if len(vectors) else []
            yield pd.Series([row.astype(np.int32) for row in near], dtype=object)

    return cells


def _links(distinct: DataFrame, centres: np.ndarray, overlap: int, threshold: float) -> DataFrame:
    """Per vector and cell: `links`, and the smallest vector (`root`) that the cell's links lead to."""
    cells = F.pandas_udf(_assign(centres, overlap), "array<int>")
    # The pause between steps keeps vectors from being dealt anew for each use.
    dealt = distinct.withColumn("cells", cells("v")).checkpoint()
    spread = dealt.withColumn("cell", F.explode("cells"))
    slices = spread.groupBy("cell").agg(F.ceil(F.count("*") / (2 * CELL_ROWS)).alias("slices"))
    # At most MOST_CELLS rows.
    spread = spread.join(F.broadcast(slices), "cell").withColumn("slice", F.pmod(F.xxhash64("id"), F.col("slices")))
    lists = spread.select("cell", "slice", "id", "v").groupBy("cell", "slice").applyInPandas(_build, "id long, near array<long>")
    joined = lists.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))
    nodes = spread.join(joined, "id").checkpoint()
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1))
    held = nodes.select("cell", F.col("slice").alias("shelf"), every.alias("desk"), "id", "v", "copies", "cells", "near")
    asked = nodes.select(F.col("cell").alias("cell"), F.col("slice").alias("desk"), every.alias("shelf"), F.col("id").alias("id"), F.col("v").alias("v"), F.col("cells").alias("cells"))
    by = ["cell", "desk", "shelf"]
    return asked.groupBy(*by).cogroup(held.groupBy(*by)).applyInPandas(_search(threshold), "id long, links long, root long").checkpoint()


def _recall(distinct: DataFrame, found: DataFrame, threshold: float) -> float:
    """Share of the true links of sampled vectors, counted by brute force over all vectors, that were found."""
    sample = distinct.orderBy(F.xxhash64("id", F.lit("audit")), "id").limit(AUDIT_ROWS).select("id", "v").toPandas()
    ids, x = sample["id"].to_numpy(), _unit(sample["v"])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(ids), dtype=np.int64)
        for rows in batches:
            if len(rows):
                close = (x @ _unit(rows["v"]).T >= threshold) & (ids[:, None] != rows["id"].to_numpy())
                total += close @ rows["copies"].to_numpy()
        yield pd.DataFrame({"id": ids, "true": total})

    true = distinct.mapInPandas(count, "id long, true long").groupBy("id").agg(F.sum("true").alias("true"))
    both = true.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id")
    seen, all_ = both.agg(F.sum(F.least("true", "links")), F.sum("true")).first()
    return seen / all_ if all_ else 1.0


def near_duplicates(table: DataFrame, threshold: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Group the vectors of `table` whose cosine, in double precision, is `threshold` or more.

    Returns for each row `id_col`, `n_links` (other vectors linked directly), `component_id` (the
    smallest id reachable by links, its own included) and `kept` (true for one vector of each
    group). Equal vectors are compared once and counted as often as they occur.

    Vectors that are null, zero or hold null or non-finite components link with nothing, nor do
    rows without an id, which are all kept. A repeated row counts once and is returned as often as
    it occurs. An empty table gives no rows. All vectors must have one length.
    """
    rows = table.select(F.col(id_col).alias("id"), F.col(vector_col).alias("v"))
    good = rows.where(usable(F.col("v")) & F.col("id").isNotNull())
    distinct = good.distinct().groupBy("v").agg(F.min("id").alias("id"), F.count("*").alias("copies")).checkpoint()
    sample = distinct.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("v").toPandas()["v"]
    if not len(sample):
        return rows.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    overlap = 2
    centres = learn_centres(_unit(sample), min(MOST_CELLS, -(-distinct.count() * overlap // CELL_ROWS)))
    while True:
        found = _links(distinct, centres, min(overlap, len(centres)), threshold)
        recall = _recall(distinct, found, threshold)
        log.info("%d cells, each vector in %d: %.3f of the sampled links found", len(centres), min(overlap, len(centres)), recall)
        if recall >= LEAST_RECALL or overlap >= len(centres):
            break
        overlap *= 2
    roots = connected_components(found.select("id", "root"))
    links = found.groupBy("id").agg(F.sum("links").alias("links")).join(roots, F.col("id") == F.col("node"), "left")
    links = links.select(F.col("id").alias("first"), "links", F.coalesce("root", "id").alias("component"))
    classes = distinct.join(links, F.col("id") == F.col("first")).select(F.col("v").alias("same"), (F.col("links") + F.col("copies") - 1).alias("links"), "component")
    linkable = usable(F.col("v")) & F.col("id").isNotNull()
    out = rows.withColumn("key", F.when(linkable, F.col("v"))).join(classes, F.col("key") == F.col("same"), "left")
    component = F.coalesce("component", "id")
    return out.select(
        F.col("id").alias(id_col),
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )
