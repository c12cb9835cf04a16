"""Dealing documents to shards on a consistent-hash ring with virtual nodes and bounded loads."""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Arcs into which the ring is cut for weighing; with their parts they bound what the driver sees.
ARCS = 1 << 16
VIRTUAL_NODES = 256


def place_on_ring(position: np.ndarray, size: np.ndarray, shards: int, slack: float = 0.0003) -> np.ndarray:
    """Shard of each unit: the next virtual node clockwise whose shard has room, else the emptiest shard.

    A shard is full at (1 + `slack`) times the mean load. Units are placed by falling order of
    magnitude, then around the ring, so that small ones even out the loads.
    """
    marks = sorted((xxhash.xxh64_intdigest(f"{s}/{v}") / 2**64, s) for s in range(shards) for v in range(VIRTUAL_NODES))
    at, owner = np.array([m[0] for m in marks]), [m[1] for m in marks]
    most = (1 + slack) * float(size.sum()) / shards
    load = [0.0] * shards
    out = np.zeros(len(size), dtype=np.int64)
    first = np.searchsorted(at, position)
    for u in np.lexsort((position, -np.floor(np.log2(np.maximum(size, 1))))).tolist():
        need, k = float(size[u]), int(first[u])
        full: set[int] = set()
        while len(full) < shards:
            s = owner[k % len(owner)]
            if s not in full and load[s] + need <= most:
                break
            full.add(s)
            k += 1
        else:
            s = min(range(shards), key=load.__getitem__)
        load[s] += need
        out[u] = s
    return out


def shard_by_bytes(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Deal documents to `shards` shards of nearly equal bytes, equal texts together while there is room.

    Returns `id_col`, `size` (UTF-8 bytes plus one), `text_crc32`, `law` ("bytes"), `shard`,
    `slot` (place in the shard, gapless from 0) and `grown_shard` (null: under this law another
    shard may move rows between old ones). A null text counts as empty; repeated rows each get a
    slot. A document's ring position comes from its text. The ring is weighed by arcs, and arcs
    heavier than a thousandth of a shard are split by id, so the driver handles at most some
    75,000 sums, and no group of equal texts is too large for a task.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = docs.select(
        F.col(id_col).alias("id"),
        (F.length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("crc"),
        F.pmod(F.xxhash64(text), F.lit(ARCS)).alias("arc"),
        F.pmod(F.xxhash64(F.col(id_col), F.lit("part")), F.lit(1 << 30)).alias("spot"),
    ).checkpoint()
    arcs = rows.groupBy("arc").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).toPandas()
    grain = [max(1.0, arcs[c].sum() / (1024 * shards)) for c in ("size", "rows")]
    arcs["parts"] = np.ceil(np.maximum(arcs["size"] / grain[0], arcs["rows"] / grain[1])).astype("int64")
    spark = docs.sparkSession
    parts = spark.createDataFrame(arcs[["arc", "parts"]], "arc long, parts long")
    dealt = rows.join(F.broadcast(parts), "arc").withColumn("part", F.pmod("spot", "parts")).drop("spot", "parts")
    units = dealt.groupBy("arc", "part").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).toPandas().sort_values(["arc", "part"], ignore_index=True)
    units["shard"] = place_on_ring(units["arc"].to_numpy() / ARCS, units["size"].to_numpy(dtype="int64"), shards)
    units["ahead"] = units.groupby("shard")["rows"].cumsum() - units["rows"] if len(units) else pd.Series(dtype="int64")
    placed = spark.createDataFrame(units[["arc", "part", "shard", "ahead"]], "arc long, part long, shard int, ahead long")
    inside = F.row_number().over(Window.partitionBy("arc", "part").orderBy("id", "crc", "size")) - 1
    return dealt.withColumn("inside", inside).join(F.broadcast(placed), ["arc", "part"]).select(
        F.col("id").alias(id_col), "size", F.col("crc").alias("text_crc32"), F.lit("bytes").alias("law"), "shard", (F.col("ahead") + F.col("inside")).alias("slot"), F.lit(None).cast("int").alias("grown_shard")
    )
