"""Near-duplicate documents by SimHash fingerprints, searched with BK-trees."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tideline.operators.components import connected_components
from tideline.llm.grouped import sorted_runs

SEED = 42
#: Rows to drop that are broadcast to the documents at most; beyond it they are joined by key.
BROADCAST_ROWS = 1_000_000


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """64-bit SimHash of UTF-8 text: a bit is set where over half the shingle hashes have it.

    Words are runs of anything but ASCII white space, compared without ASCII case. Repeated
    shingles count each time. A text shorter than one shingle is one shingle; a null or blank
    text has fingerprint 0. Returned as a signed 64-bit number.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    line = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda p, n: p + n + 1))
    starts = [0, *[e + 1 for e in ends]]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(line[s:e], SEED) for s, e in zip(starts, ends[shingle - 1 :])] or [digest(line, SEED)]
    bits = np.unpackbits(np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return int(np.packbits(bits.sum(0, dtype=np.int64) * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint_column(text: Column, shingle: int = 3) -> Column:
    """`fingerprint` of a text column, computed over Arrow batches."""

    @pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return hashed(text.cast("binary"))


class BKTree:
    """Numbers arranged so that children are keyed by their Hamming distance to the parent."""

    def __init__(self) -> None:
        self.root: tuple[int, dict] | None = None

    def add(self, value: int) -> None:
        if self.root is None:
            self.root = (value, {})
            return
        node = self.root
        while True:
            d = (node[0] ^ value).bit_count()
            if d == 0:
                return
            child = node[1].get(d)
            if child is None:
                node[1][d] = (value, {})
                return
            node = child

    def within(self, value: int, radius: int) -> Iterator[int]:
        """Values at most `radius` bits away: only edges within the radius of the distance are followed."""
        stack = [self.root] if self.root else []
        while stack:
            at, children = stack.pop()
            d = (at ^ value).bit_count()
            if d <= radius:
                yield at
            for edge in range(max(1, d - radius), d + radius + 1):
                if edge in children:
                    stack.append(children[edge])


def _linked(values: list[int], radius: int) -> dict[int, int]:
    """Each value that has a neighbour within `radius`, mapped to one value of its chain of links."""
    tree, up = BKTree(), {}

    def top(x: int) -> int:
        while up.get(x, x) != x:
            up[x] = up.get(up[x], up[x])
            x = up[x]
        return x

    for v in values:
        for near in tree.within(v, radius):
            a, b = top(v), top(near)
            up.setdefault(v, v)
            up.setdefault(near, near)
            up[max(a, b)] = min(a, b)
        tree.add(v)
    return {v: top(v) for v in up}


def _shard_edges(radius: int):
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left: list[int] = []
        right: list[int] = []
        for _, (values,) in sorted_runs(batches, ["shard", "rest"], ["print"]):
            if len(values) == 2 and (int(values[0]) ^ int(values[1])).bit_count() > radius:
                continue
            whole = values.view("<u8").tolist()
            for v, root in _linked(whole, radius).items():
                if v != root:
                    left.append(v)
                    right.append(root)
            if len(left) > 50_000:
                yield _edge_batch(left, right)
                left, right = [], []
        yield _edge_batch(left, right)

    return search


def _edge_batch(left: list[int], right: list[int]) -> pa.RecordBatch:
    cols = [pa.array(np.array(x, dtype="<u8").view("<i8")) for x in (left, right)]
    return pa.RecordBatch.from_arrays(cols, names=["u", "v"])


def fingerprint_links(prints: DataFrame, radius: int = 2) -> DataFrame:
    """Edges (u, v) that connect all distinct fingerprints within `radius` bits of one another.

    Two fingerprints at most `radius` bits apart differ in at most `radius` of their eight
    bytes, so they agree on all others. For each choice of `radius` bytes, fingerprints that
    agree on the rest form a shard with a BK-tree of its own. A shard holds distinct values of
    the free bytes only: at most 65,536 for a radius of 2, whatever the input's size. Each
    shard returns one edge per member, not all pairs.
    """
    if not 0 <= radius <= 2:
        raise ValueError("radius must be 0, 1 or 2: beyond that a shard could outgrow a task")
    masks = [sum(0xFF << 8 * b for b in free) for free in combinations(range(8), radius)]
    keep = [(~m) & 0xFFFFFFFFFFFFFFFF for m in masks]
    signed = [k - (1 << 64) if k >> 63 else k for k in keep]
    one = prints.select(F.col(prints.columns[0]).alias("print")).distinct()
    spread = one.select(
        "print",
        F.explode(F.array(*[F.struct(F.lit(i).alias("shard"), F.col("print").bitwiseAND(F.lit(k).cast("long")).alias("rest")) for i, k in enumerate(signed)])).alias("s"),
    ).select("s.shard", "s.rest", "print")
    w = Window.partitionBy("shard", "rest").orderBy("print")
    crowded = spread.withColumns({"before": F.lag("print").over(w), "after": F.lead("print").over(w)})
    crowded = crowded.where("before is not null or after is not null").select("shard", "rest", "print")
    return crowded.mapInArrow(_shard_edges(radius), "u long, v long")


def _roots(prints: DataFrame, radius: int) -> DataFrame:
    """Each distinct fingerprint of the column `print` with the one that stands for its group (`root`)."""
    one = prints.select("print").distinct()
    roots = connected_components(fingerprint_links(one, radius))
    return one.join(roots, one["print"] == roots["node"], "left").select("print", F.coalesce("root", "print").alias("root"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, radius: int = 2) -> DataFrame:
    """Group documents whose SimHash fingerprints link at `radius` or fewer differing bits.

    Returns one row per input row: `id_col`, `fingerprint` (16 hex digits) and `component_id`,
    the smallest id reachable over links. Null and blank texts share fingerprint 0 and so form
    one group. Rows with a null id are grouped like others but never name a group (null if no
    member has an id). Repeated rows stay repeated; other columns are not used.
    """
    prints = docs.select(F.col(id_col).alias("id"), fingerprint_column(F.col(text_col), shingle).alias("print")).checkpoint()
    first = prints.groupBy("print").agg(F.min("id").alias("least"))
    rooted = first.join(_roots(prints, radius), "print")
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.select("print", "root").join(least, "root").select("print", "component_id")
    return prints.join(named, "print").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, radius: int = 2) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id, null last.

    Groups are those of `near_duplicates`. All columns stay, and of repeated rows one stays.
    Only keys of rows are shuffled, and texts stay in place while the rows to drop are few
    enough to broadcast.
    """
    row_key = F.xxhash64(*docs.columns)
    prints = docs.select(row_key.alias("row_key"), F.col(id_col).alias("id"), fingerprint_column(F.col(text_col), shingle).alias("print")).checkpoint()
    rows = prints.groupBy("print", "row_key").agg(F.min("id").alias("id"), F.count("*").alias("times"))
    rooted = rows.join(_roots(prints, radius), "print")
    best = rooted.groupBy("root").agg(F.min(F.struct(F.col("id").isNull(), "id", "row_key")).alias("best")).select("root", F.col("best.row_key").alias("kept"))
    judged = rooted.join(best, "root").select("row_key", "times", (F.col("row_key") == F.col("kept")).alias("stays")).where("not stays or times > 1").checkpoint()
    repeated = judged.where("stays").limit(1).count()
    if judged.count() <= BROADCAST_ROWS:
        judged = F.broadcast(judged)
    whole = docs.select(F.struct(*[F.col(c) for c in docs.columns]).alias("doc"), row_key.alias("key"))
    left = whole.join(judged, F.col("key") == F.col("row_key"), "left").where("stays is null or stays")
    once = left.where("stays is null").select("doc")
    if repeated:
        once = once.union(left.where("stays").dropDuplicates(["key"]).select("doc"))
    return once.select("doc.*")
