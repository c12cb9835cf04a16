"""Mixing sources to target weights by weighted sampling without replacement (Efraimidis-Spirakis)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of one source that may be sorted together to find where its sampling ends.
RANGE_ROWS = 20_000
#: Bits of a key's place among all keys, and bits by which each search for the end narrows it down.
PLACE_BITS, STEP_BITS = 48, 12
#: Sources up to this number are broadcast to the documents; beyond it they are joined by key.
BROADCAST_SOURCES = 200_000
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def quality_weight(text: Column) -> Column:
    """Share of a text that is not made of symbols, from 0.05 to 1."""
    symbols = F.length(text) - F.length(F.translate(text, "#$%&*|!<>{}[]~^=", ""))
    return F.coalesce(F.greatest(F.lit(0.05), 1 - 4 * symbols / F.greatest(F.length(text), F.lit(1))), F.lit(1.0))


def sampling_key(row_id: Column, text: Column) -> Column:
    """An exponential variable whose rate is the text's quality, drawn from a hash of id and text: small keys are taken first."""
    u = (F.shiftrightunsigned(F.xxhash64(row_id, text, F.lit("mix")), 11) + 0.5) / float(1 << 53)
    return -F.log(u) / quality_weight(text)


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0), budget: float = 1.0, most_epochs: int = 3) -> DataFrame:
    """Target size of each source of `sizes` (`source`, `source_size`).

    Sources in code point order, null last, weigh `weights` in turn and share `budget` times
    all sizes. A target stops at `most_epochs` times its source's size, and what is left over
    is shared again by weight among the others: each target is the smaller of its cap and one
    common level times its weight, and the level follows from running sums over the sources
    sorted by cap per weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights) + 1
    s = sizes.withColumn("w", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int"))).withColumn("cap", F.col("source_size") * float(most_epochs))
    by_room = Window.orderBy(F.col("cap") / F.col("w"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("cap").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("w").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy(F.lit(0))
    s = s.withColumn("level", (F.sum("source_size").over(everything) * float(budget) - full) / rest)
    level = F.max(F.when(F.col("level") <= F.col("cap") / F.col("w"), F.col("level"))).over(everything)
    return s.withColumn("level", level).select("source", "source_size", F.least("cap", F.coalesce(F.col("level") * F.col("w"), F.col("cap"))).alias("target"))


def _sharing(rows: DataFrame, ends: DataFrame, shift: int) -> DataFrame:
    """Rows of `rows` whose place begins with the `prefix` of their source; `shift` bits follow it."""
    bounded = F.broadcast(ends) if ends.count() <= BROADCAST_SOURCES else ends
    return rows.join(bounded, F.col("source").eqNullSafe(F.col("s")) & (F.shiftright("place", shift) == F.col("prefix")))


def _running(by: str) -> Column:
    """Words of the source's earlier rows in the order of `by`."""
    return F.coalesce(F.sum("words").over(Window.partitionBy("source").orderBy(by).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def mix_plan(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """Where sampling stops in each source.

    `rows` has `source`, `size` and `key`. Returns per source: `epochs` (times that every document
    is taken), and the key at which the next, partial pass ends (`cut_key`) with the words taken
    of the document there (`cut_words`). Words are summed by the first bits of the key's place;
    the stretch in which the pass ends is parted again until it is short enough to sort. So no
    task holds a source, however large it is or however its keys are spread.
    """
    whole = F.round("target").cast("long")
    t = targets.withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(whole / F.col("source_size"))).otherwise(0).cast("long"))
    t = t.withColumn("left", whole - F.col("epochs") * F.col("source_size"))
    placed = rows.withColumn("place", F.floor(F.col("key") / (F.col("key") + 1) * float(1 << PLACE_BITS)).cast("long"))
    shift = PLACE_BITS
    ends = t.select(F.col("source").alias("s"), F.lit(0).cast("long").alias("prefix"), F.col("left").alias("room")).checkpoint()
    while shift > 0:
        inside, shift = _sharing(placed, ends, shift), shift - STEP_BITS
        sums = inside.groupBy("source", "room", F.shiftright("place", shift).alias("next")).agg(F.sum("size").alias("words"), F.count("*").alias("n"))
        here = sums.withColumn("gone", _running("next")).where("gone <= room and room < gone + words")
        found = here.select(F.col("source").alias("s"), F.col("next").alias("prefix"), (F.col("room") - F.col("gone")).alias("room"), "n").checkpoint()
        ends = found.drop("n")
        if (found.agg(F.max("n")).first()[0] or 0) <= RANGE_ROWS:
            break
    last = _sharing(placed, ends, shift).groupBy("source", "key", "room").agg(F.sum("size").alias("words"), F.count("*").alias("rows"))
    cut = last.withColumn("gone", _running("key")).where("gone <= room and room < gone + words")
    cut = cut.select(F.col("source").alias("s"), F.col("key").alias("cut_key"), F.floor((F.col("room") - F.col("gone")) / F.col("rows")).alias("cut_words"))
    return t.join(cut, F.col("source").eqNullSafe(F.col("s")), "left").select("source", "source_size", "target", "epochs", "cut_key", "cut_words")


def _partial_words(size: Column, key: Column) -> Column:
    """Words of a document that the partial pass takes."""
    at_cut = F.least(size, F.col("cut_words"))
    return F.coalesce(F.when(key < F.col("cut_key"), size).when(key == F.col("cut_key"), at_cut), F.lit(0)).cast("long")


def _sampled(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    return docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"), sampling_key(F.col(id_col), F.col(text_col)).alias("key")
    )


def _plan_of(rows: DataFrame, **how) -> DataFrame:
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = mix_plan(rows, source_targets(sizes, **how)).withColumnRenamed("source", "plan_source").checkpoint()
    return F.broadcast(plan) if plan.count() <= BROADCAST_SOURCES else plan


def mixture(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **how) -> DataFrame:
    """How much of each document a mix takes: `id_col`, `size`, `source_size`, `target`, `taken` (words).

    Whole passes over a source come first; the rest of its target is drawn by sampling keys
    weighted by quality, and the last document drawn is cut where the target is met. Null
    texts have size 0 and are never taken; null sources form one source. The draw depends on id
    and text alone, so reruns agree and rows without an id are drawn by their texts. Rows equal
    in both share one key: where the cut falls on them, each gives the same number of words.
    `how` goes to `source_targets`.
    """
    rows = _sampled(docs, id_col, text_col, source_col).checkpoint()
    both = rows.join(_plan_of(rows, **how), F.col("source").eqNullSafe(F.col("plan_source")))
    taken = F.col("epochs") * F.col("size") + _partial_words(F.col("size"), F.col("key"))
    return both.select(F.col("id").alias(id_col), "size", "source_size", F.col("target").cast("double").alias("target"), taken.cast("long").alias("taken"))


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **how) -> DataFrame:
    """The mixed documents themselves: one row for each time a document is taken, with all its columns.

    Takes what `mixture` reports. The document at a source's cut keeps its first words only.
    Texts stay where they are read: only ids, sizes and keys are shuffled.
    """
    plan = _plan_of(_sampled(docs, id_col, text_col, source_col).checkpoint(), **how)
    whole = docs.select(F.struct(*[F.col(c) for c in docs.columns]).alias("doc"), word_count(F.col(text_col)).alias("size"), sampling_key(F.col(id_col), F.col(text_col)).alias("key"))
    both = whole.join(plan, F.col(f"doc.{source_col}").eqNullSafe(F.col("plan_source")))
    part = both.withColumn("part", _partial_words(F.col("size"), F.col("key")))
    whole_copies = F.when(F.col("size") > 0, F.col("epochs") + F.when(F.col("part") == F.col("size"), 1).otherwise(0)).otherwise(0).cast("int")
    cut = F.when((F.col("part") > 0) & (F.col("part") < F.col("size")), F.array("part")).otherwise(F.array().cast("array<bigint>"))
    copies = part.withColumn("words", F.explode(F.concat(F.array_repeat(F.lit(None).cast("long"), whole_copies), cut)))
    pieces = F.split(F.col(f"doc.{text_col}"), r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    text = F.when(F.col("words").isNull(), F.col(f"doc.{text_col}")).otherwise(F.array_join(F.slice(pieces, F.lit(1), F.col("words").cast("int")), ""))
    return copies.select(*[(text if c == text_col else F.col(f"doc.{c}")).alias(c) for c in docs.columns])
