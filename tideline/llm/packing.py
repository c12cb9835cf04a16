"""Packing token sequences into as few fixed-size sequences as possible, by a grouping genetic algorithm."""

from __future__ import annotations

import os
import random
import zlib
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tideline.llm.grouped import sorted_runs
from tideline.llm.tokens import word_ids

#: Pieces that one population packs.
SHARD_PIECES = 4096
ISLANDS = 2
EPOCHS = 2
POPULATION = 4
GENERATIONS = 6
#: Sequences filled less than this are opened again and packed together with those of other shards.
WELL_FILLED = 0.98

Bins = list[tuple[int, tuple[int, ...]]]


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = 2048, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of each document, closed by id 0 and cut into pieces of at most `capacity`.

    Returns `id_col`, `piece` (from 0), `start`, `length` and `ids_crc32` (of the little-endian
    unsigned 32-bit ids). A null or blank text is the closing id alone. `vocabulary` is the path
    of a tokenizer file that every machine has.
    """

    @arrow_udf("array<struct<piece:int,start:long,length:long,ids_crc32:long>>")
    def cut(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = word_ids(vocabulary)
        step = 4 * capacity
        for texts in parts:
            ends, columns = array("i", [0]), [array("i"), array("q"), array("q"), array("q")]
            for text in texts:  # one by one, so that a task holds no second copy of them all
                ids = words.ids(text.as_py()) + bytes(4)
                for i, s in enumerate(range(0, len(ids), step)):
                    piece = ids[s : s + step]
                    for column, x in zip(columns, (i, i * capacity, len(piece) // 4, zlib.crc32(piece))):
                        column.append(x)
                ends.append(len(columns[0]))
            pieces = pa.StructArray.from_arrays([pa.array(np.array(c)) for c in columns], names=["piece", "start", "length", "ids_crc32"])
            yield pa.ListArray.from_arrays(pa.array(np.array(ends)), pieces)

    return docs.select(F.col(id_col), F.explode(cut(F.col(text_col).cast("binary"))).alias("p")).select(id_col, "p.*")


def best_fit(bins: Bins, items: Iterable[int], lengths: list[int], capacity: int) -> Bins:
    """Put each item into the fullest bin with room for it, or into a new one."""
    held: list[list] = [[fill, list(inside)] for fill, inside in bins]
    rooms: dict[int, list[list]] = {}
    mask = 0
    for b in held:
        if b[0] < capacity:
            rooms.setdefault(capacity - b[0], []).append(b)
            mask |= 1 << (capacity - b[0])
    for i in items:
        size = lengths[i]
        fits = mask >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            b = rooms[room].pop()
            if not rooms[room]:
                mask ^= 1 << room
        else:
            room, b = capacity, [0, []]
            held.append(b)
        b[0] += size
        b[1].append(i)
        if room > size:
            rooms.setdefault(room - size, []).append(b)
            mask |= 1 << (room - size)
    return [(fill, tuple(inside)) for fill, inside in held]


def fitness(bins: Bins) -> tuple[int, int]:
    """Fewer bins are better; among equals, those with the waste in few bins."""
    return len(bins), -sum(fill * fill for fill, _ in bins)


def crossover(a: Bins, b: Bins, lengths: list[int], capacity: int, rng: random.Random) -> Bins:
    """Inject whole well-filled bins of `b` into `a`, drop `a`'s bins that repeat their items, refit the rest."""
    good = [x for x in b if x[0] >= WELL_FILLED * capacity and rng.random() < 0.5]
    taken = {i for _, inside in good for i in inside}
    worst = sorted(range(len(a)), key=lambda k: a[k][0])[: max(2, len(a) // 50)]
    opened = set(worst)
    kept, displaced = [], []
    for k, x in enumerate(a):
        if k in opened or not taken.isdisjoint(x[1]):
            displaced += [i for i in x[1] if i not in taken]
        else:
            kept.append(x)
    displaced.sort(key=lambda i: -lengths[i])
    return best_fit(kept + good, displaced, lengths, capacity)


def evolve(lengths: list[int], capacity: int, seeds: list[Bins], rng: random.Random) -> Bins:
    """The best packing of one population after some generations, or as soon as no better one can exist."""
    least = -(-sum(lengths) // capacity)
    order = sorted(range(len(lengths)), key=lambda i: -lengths[i])
    people = list(seeds) or [best_fit([], order, lengths, capacity)]
    best = min(people, key=fitness)
    while len(best) > least and len(people) < POPULATION:
        shaken = sorted(order, key=lambda i: -lengths[i] * rng.uniform(0.8, 1.0))
        people.append(best_fit([], shaken, lengths, capacity))
    for _ in range(GENERATIONS):
        best = min(people, key=fitness)
        if len(best) <= least:
            break
        children = [crossover(*rng.sample(people, 2), lengths, capacity, rng) for _ in people]
        people = sorted(people + children, key=fitness)[:POPULATION]
    return min(people, key=fitness)


def _bins_of(numbers: np.ndarray, lengths: list[int]) -> Bins:
    inside: dict[int, list[int]] = {}
    for i, b in enumerate(numbers.tolist()):
        inside.setdefault(b, []).append(i)
    return [(sum(lengths[i] for i in items), tuple(items)) for items in inside.values()]


OUT = ["shard", "island", "row", "length", "bin", "place", "fill", "used"]


def _island_step(capacity: int, epoch: int):
    def step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (shard, island), (row, length, own, guest) in sorted_runs(batches, ["shard", "island"], ["row", "length", "own", "guest"]):
            sizes = length.tolist()
            seeds = [_bins_of(s, sizes) for s in (own, guest) if epoch]
            packed = evolve(sizes, capacity, seeds, random.Random(f"{shard} {island} {epoch}"))
            number, place, fill = (np.zeros(len(row), dtype=np.int64) for _ in range(3))
            for b, (total, inside) in enumerate(packed):
                at = 0
                for i in inside:
                    number[i], place[i], fill[i] = b, at, total
                    at += sizes[i]
            same = [np.full(len(row), x, dtype=np.int64) for x in (shard, island, len(packed))]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (same[0], same[1], row, length, number, place, fill, same[2])], names=OUT)

    return step


def _pack_shards(rows: DataFrame, shards: int, capacity: int, turn: int) -> DataFrame:
    """Pack `row`, `length` within each shard: islands evolve apart, and their best packings migrate between epochs."""
    dealt = rows.select(F.pmod(F.xxhash64("row", F.lit(turn)), F.lit(shards)).alias("shard"), "row", F.col("length"))
    now = dealt.select("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(ISLANDS - 1).cast("long"))).alias("island"), "row", "length", F.lit(0).cast("long").alias("own"), F.lit(0).cast("long").alias("guest"))
    out = None
    for epoch in range(EPOCHS):
        dealt_out = now.repartition("shard", "island").sortWithinPartitions("shard", "island", "row")
        out = dealt_out.mapInArrow(_island_step(capacity, epoch), ", ".join(f"{c} long" for c in OUT)).checkpoint()
        guests = out.select("shard", F.pmod(F.col("island") + 1, F.lit(ISLANDS)).alias("island"), "row", F.col("bin").alias("guest"))
        now = out.select("shard", "island", "row", "length", F.col("bin").alias("own")).join(guests, ["shard", "island", "row"])
    best = out.groupBy("row").agg(F.min(F.struct("used", "island", "shard", "bin", "place", "fill", "length")).alias("b"))
    return best.select("row", "b.length", "b.shard", "b.bin", "b.place", "b.fill")


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Place pieces (with a column `length` of 1 to `capacity`) into sequences: adds `sequence_id` and `offset`.

    Pieces are dealt to shards of bounded size, each packed by a grouping genetic algorithm on
    several islands. Poorly filled sequences of all shards are then opened and packed together,
    until one shard holds what is left, so shards cost hardly any sequences. Every piece stays
    whole, repeated rows are packed each, and the other columns are kept.
    """
    numbered = pieces.checkpoint().withColumn("row", F.monotonically_increasing_id())
    left = numbered.select("row", "length")
    count, turn, done = left.count(), 0, None
    while True:
        shards = max(1, -(-count // SHARD_PIECES))
        packed = _pack_shards(left, shards, capacity, turn).withColumn("turn", F.lit(turn).cast("long")).checkpoint()
        poor = F.col("fill") < WELL_FILLED * capacity
        again = packed.where(poor).count() if shards > 1 else 0
        merge = 0 < again <= count / 2
        kept = packed.where(~poor) if merge else packed
        done = kept if done is None else done.union(kept)
        if not merge:
            break
        left, count, turn = packed.where(poor).select("row", "length"), again, turn + 1
    number = F.col("turn") * (1 << 56) + F.col("shard") * (1 << 20) + F.col("bin")
    placed = done.select("row", number.alias("sequence_id"), F.col("place").alias("offset"))
    return numbered.join(placed, "row").drop("row")


def pack_documents(docs: DataFrame, vocabulary: str | None = None, capacity: int = 2048, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize whole documents and pack them; see `token_pieces` and `pack`.

    `vocabulary` defaults to `word_bpe_49k.json` in the folder that TOKENIZER_DIR names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(token_pieces(docs, path, capacity, id_col, text_col), capacity)
