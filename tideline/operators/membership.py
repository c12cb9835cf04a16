"""Compact memory of the members that each group has had: Bloom filters kept as a table of packed bits.

A member's hash picks a block of its group's filter, one 64-bit word in it, and a few bits of that
word. Each block is a row, so a filter can be as large as its group needs and no task holds it
whole. A group that outgrows its filter gets a second one of a larger `size`, and so on, which
keeps the share of wrong answers low however many members there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 64-bit words in a block, bits set for a member, and bits of filter for each expected member.
WORDS, BITS_SET, BITS_PER_MEMBER = 512, 4, 24
MEMBERS_PER_BLOCK = WORDS * 64 // BITS_PER_MEMBER
FILTERS = "grp string, size int, block long, members long, words array<bigint>"


def _hash(use: str) -> Column:
    return F.xxhash64(F.lit(use), F.col("member"), F.col("member").isNull())


def _block(size: Column, expected: int) -> Column:
    """The member's block in a filter of `size`: each size has twice the blocks of the one before."""
    blocks = F.lit(-(-expected // MEMBERS_PER_BLOCK)) * F.pow(F.lit(2), size).cast("long")
    return F.pmod(_hash("block"), blocks)


def _word() -> Column:
    return F.pmod(_hash("word"), F.lit(WORDS)).cast("int")


def _bits() -> Column:
    """The bits that the member sets in its word."""
    places = F.transform(F.sequence(F.lit(0), F.lit(BITS_SET - 1)), lambda i: F.pmod(F.xxhash64(_hash("bit"), i), F.lit(64)).cast("int"))
    return F.aggregate(places, F.lit(0).cast("long"), lambda bits, p: bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), p)))


def unseen(rows: DataFrame, filters: DataFrame, expected: int) -> DataFrame:
    """Those of `rows` (with `grp` and `member`) whose member isn't in the group's filters.

    A known member never passes. A new one is held back by mistake at a rate well under 1% for
    each filter of its group.
    """
    sizes = sorted(r["size"] for r in filters.select("size").distinct().collect())
    rows = rows.withColumns({"word": _word(), "bits": _bits()})
    for size in sizes:
        held = filters.where(F.col("size") == size).select(F.col("grp").alias("g"), F.col("block").alias("b"), "words")
        place = F.col("grp").eqNullSafe(F.col("g")) & (_block(F.lit(size), expected) == F.col("b"))
        known = F.get("words", F.col("word")).bitwiseAND(F.col("bits")) == F.col("bits")
        rows = rows.join(held, place & known, "left_anti")
    return rows.drop("word", "bits")


def remember(members: DataFrame, filters: DataFrame, expected: int) -> DataFrame:
    """`filters` with `members` added: distinct rows of `grp` and `member` that were `unseen` before.

    `expected` members of a group fit into its first filter.
    """
    full = filters.groupBy(F.col("grp").alias("g"), "size").agg(F.sum("members").alias("held")).groupBy("g").agg(F.max(F.struct("size", "held")).alias("last"))
    new = members.groupBy("grp").agg(F.count("*").alias("new")).join(full, F.col("grp").eqNullSafe(F.col("g")), "left")
    fits = F.col("last.held") + F.col("new") <= expected * F.pow(F.lit(2), F.col("last.size"))
    # Room for as many again, so that a group gets few filters.
    needed = F.greatest(F.lit(0), F.ceil(F.log2(2 * F.col("new") / expected)), F.coalesce(F.col("last.size") + 1, F.lit(0)))
    sizes = new.select(F.col("grp").alias("g"), F.when(fits, F.col("last.size")).otherwise(needed).cast("int").alias("size"))
    placed = members.join(sizes, F.col("grp").eqNullSafe(F.col("g")))
    words = placed.groupBy("grp", "size", _block(F.col("size"), expected).alias("block"), _word().alias("word")).agg(F.bit_or(_bits()).alias("bits"), F.count("*").alias("members"))
    blocks = words.groupBy("grp", "size", "block").agg(F.sum("members").alias("members"), F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("set"))
    packed = F.transform(F.sequence(F.lit(0), F.lit(WORDS - 1)), lambda i: F.coalesce(F.col("set")[i], F.lit(0).cast("long")))
    both = filters.unionByName(blocks.select("grp", "size", "block", "members", packed.alias("words"))).groupBy("grp", "size", "block")
    # At most two rows meet here: the stored block and what is new in it.
    merged = both.agg(F.sum("members").alias("members"), F.collect_list("words").alias("parts"))
    either = F.aggregate(F.slice("parts", 2, 1), F.col("parts")[0], lambda a, b: F.zip_with(a, b, lambda x, y: x.bitwiseOR(y)))
    return merged.select("grp", "size", "block", "members", either.alias("words"))
