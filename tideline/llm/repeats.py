"""Removing long byte strings that a corpus repeats.

A string of `width` bytes is repeated if it starts anywhere else in the corpus. Comparing every
start would move many times the corpus between machines, so starts are compared through
anchors: each window of `width` bytes is filed under the one of its `GRAM`-byte strings with the
smallest hash. Equal windows have equal anchors at equal places, so a window whose anchor occurs
once is unique. Neighbouring windows mostly share an anchor and are compared at one stroke, as a
stretch. Where stretches with one anchor differ, they are compared in blocks of `BLOCK` window
starts, and blocks that differ window by window. At each step the part that all windows have in
common (the core) tells which ones can be repeated at all, and the part that they cover together
(the whole) tells which ones are repeated for sure.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

GRAM = 100
BLOCK = 16
#: Rows of per-document findings that are broadcast to the texts at most; beyond it they are joined by key.
BROADCAST_ROWS = 500_000
BASE = 0x9E3779B97F4A7C15 | 1
MIX = np.uint64(0xD6E8FEB86659FD93)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


@lru_cache(maxsize=4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first `n` powers of the base and of its inverse, modulo 2**64."""
    out = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        steps = np.full(n, base, dtype=np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * MIX
    return h ^ (h >> np.uint64(29))


class Rolling:
    """Hashes of all substrings of one text, from running sums."""

    def __init__(self, text: bytes) -> None:
        n = len(text)
        power, self.inverse = _powers(1 << max(12, n.bit_length()))
        self.sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(_letters()[np.frombuffer(text, dtype=np.uint8)] * power[:n], out=self.sums[1:])

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        return _mixed((self.sums[end] - self.sums[start]) * self.inverse[: len(self.sums)][start])


def _window_least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each `width` values in a row."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[: len(values)] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def stretches(text: bytes, width: int) -> tuple[np.ndarray, ...]:
    """Runs of window starts with one anchor: its hash, the stretch's hash, first and last start, its place."""
    roll = Rolling(text)
    grams = roll.of(slice(0, len(text) - GRAM + 1), slice(GRAM, len(text) + 1))
    ranked = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    anchor = (_window_least(ranked, width - GRAM + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
    last = np.r_[first[1:], len(anchor)] - 1
    at = anchor[first]
    whole = roll.of(first, last + width) + (at - first).astype(np.uint64) * MIX
    return grams[at].view(np.int64), whole.view(np.int64), first, last, at


def merged(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Ranges with inclusive ends, joined where they touch."""
    out: list[tuple[int, int]] = []
    for s, e in sorted(runs):
        if out and s <= out[-1][1] + 1:
            out[-1] = (out[-1][0], max(out[-1][1], e))
        else:
            out.append((s, e))
    return out


def _anchored(width: int):
    @pandas_udf("struct<parts:array<struct<core:long,whole:long,first:int,last:int,at:int,times:int>>,runs:array<struct<s:int,e:int>>>")
    def anchored(texts: pd.Series) -> pd.DataFrame:
        parts, runs = [], []
        for text in texts:
            if text is None or len(text) < width:
                parts.append([])
                runs.append([])
                continue
            core, whole, first, last, at = stretches(text, width)
            _, one, back, times = np.unique(whole, return_index=True, return_inverse=True, return_counts=True)
            parts.append(list(zip(*[c[one].tolist() for c in (core, whole, first, last, at)], times.tolist())))
            again = np.flatnonzero(times[back] > 1)
            runs.append(merged(list(zip(first[again].tolist(), last[again].tolist()))))
        return pd.DataFrame({"parts": parts, "runs": runs})

    return anchored


def _finer(width: int, block: int):
    """Cut asked parts of a text into blocks of window starts, counted back from the anchor."""

    @pandas_udf("array<struct<core:long,whole:long,first:int,last:int,at:int,times:int>>")
    def finer(texts: pd.Series, asked: pd.Series) -> pd.Series:
        out = []
        for text, parts in zip(texts, asked):
            roll = Rolling(text)
            spans = [(p["at"] - np.arange((p["at"] - p["last"]) // block, (p["at"] - p["first"]) // block + 1) * block, p["at"]) for p in parts]
            last = np.concatenate([x for x, _ in spans])
            at = np.concatenate([np.full(len(x), a) for x, a in spans])
            first = last - block + 1
            core = roll.of(last, first + width)
            inside = (first >= 0) & (last + width <= len(text))
            whole = roll.of(np.where(inside, first, 0), np.where(inside, last + width, 0))
            # A block that reaches over the text's edge has no equal; it is looked at window by window.
            whole = np.where(inside, whole, _mixed(roll.sums[-1] + last.astype(np.uint64) * MIX))
            first, last = np.maximum(first, 0), np.minimum(last, len(text) - width)
            out.append(list(zip(core.view(np.int64).tolist(), whole.view(np.int64).tolist(), first.tolist(), last.tolist(), at.tolist(), [1] * len(at))))
        return pd.Series(out)

    return finer


def _settled(parts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Runs of repeated window starts among parts, and per text the parts that a finer look must settle.

    One part stands for all with the same whole, so a passage with many copies is looked at once
    for each different surrounding.
    """
    wholes = parts.groupBy("core", "whole").agg(F.sum("times").alias("times"), F.min(F.struct("row_key", "first", "last", "at")).alias("one"))
    cores = wholes.groupBy("core").agg(F.sum("times").alias("all_times"), F.count("*").alias("kinds")).where("all_times > 1").drop("all_times")
    shared = wholes.join(cores, "core").select("core", "whole", "times", "kinds", "one").checkpoint()
    same = parts.join(shared.where("times > 1").select("core", "whole"), ["core", "whole"]).select("row_key", F.col("first").alias("s"), F.col("last").alias("e"))
    asked = shared.where("kinds > 1").select("one.*").groupBy("row_key").agg(F.collect_list(F.struct("first", "last", "at")).alias("parts"))
    return same, asked


def _cleaned(width: int):
    @pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def cleaned(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
        rows = []
        for text, mine in zip(texts, runs):
            spans = merged([(r["s"], r["e"] + width - 1) for r in mine]) if mine is not None else []
            kept, last = [], 0
            for s, e in spans:
                kept.append(text[last:s])
                last = e + 1
            rows.append((len(text), sum(e + 1 - s for s, e in spans), len(spans), b"".join([*kept, text[last:]])))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    return cleaned


def _joined(texts: DataFrame, findings: DataFrame, how: str) -> DataFrame:
    """Bring findings to their texts, which stay in place while the findings are few."""
    few = findings.count() <= BROADCAST_ROWS
    return texts.join(F.broadcast(findings) if few else findings.hint("shuffle_hash"), "row_key", how)


def remove_repeats(docs: DataFrame, width: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's bytes without those covered by a repeated string of `width` bytes.

    Returns `id_col`, `n_bytes`, `n_removed`, `n_spans` (maximal removed runs) and `kept` (the
    bytes left, as binary: a cut may fall within a character). A string counts as repeated if it
    also starts elsewhere in any document, the same one included, overlaps too; documents are
    judged as they came in. Null texts are empty. Repeated rows repeat each other. Strings are
    compared by 64-bit hashes.
    """
    if width <= GRAM:
        raise ValueError(f"width must be over {GRAM}")
    text: Column = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    texts = docs.select(F.col(id_col).alias("id"), text.alias("t")).withColumn("row_key", F.xxhash64("id", "t"))
    anchors = texts.where(F.length("t") >= width).select("row_key", _anchored(width)(F.col("t")).alias("a")).select("row_key", "a.*").checkpoint()

    same, asked = _settled(anchors.select("row_key", F.inline("parts")))
    runs = anchors.select("row_key", F.inline("runs")).union(same)
    for block in (BLOCK, 1):
        finer = _finer(width, block)(F.col("t"), F.col("parts"))
        parts = _joined(texts, asked.checkpoint(), "inner").select("row_key", F.inline(finer))
        # Two anchors may ask for the same place, which must count once.
        parts = parts.groupBy("row_key", "core", "whole", "first", "last").agg(F.min("at").alias("at"), F.min("times").alias("times")).checkpoint()
        same, asked = _settled(parts)
        runs = runs.union(same)

    join_runs = pandas_udf(lambda r: pd.Series([merged([(x["s"], x["e"]) for x in mine]) for mine in r]), "array<struct<s:int,e:int>>")
    per_row = runs.groupBy("row_key").agg(F.collect_set(F.struct("s", "e")).alias("runs")).select("row_key", join_runs("runs").alias("runs")).checkpoint()
    return _joined(texts, per_row, "left").select(F.col("id").alias(id_col), _cleaned(width)(F.col("t"), F.col("runs")).alias("c")).select(id_col, "c.*")


def repeat_report(docs: DataFrame, width: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What `remove_repeats` removes, with the SHA-256 of the bytes left instead of the bytes."""
    return remove_repeats(docs, width, id_col, text_col).select(id_col, "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
