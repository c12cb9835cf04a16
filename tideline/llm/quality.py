"""Document quality: text classifiers combined with site and section priors (hierarchical empirical Bayes)."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

#: Labelled documents that the classifiers are fitted on at most.
SAMPLE_ROWS = 20_000
#: Sites and sections up to this number are broadcast to the documents; beyond it they are joined by key.
BROADCAST_SITES = 200_000
#: Log-odds taken off every text's toxicity, so that one weak word does not reject a clean text.
CAUTION = 3.5
WORDS = re.compile(r"[^\W\d_]+")
FAMILY_WORDS = pa.struct([("family", pa.int64()), ("words", pa.list_(pa.string()))])
EVIDENCE = pa.struct([("poor", pa.float64()), ("toxic", pa.float64())])


def shape_features(text: bytes | None) -> list[float]:
    """Shares that describe how a text is written: letter cases, symbols, digits, repeated words, word lengths."""
    if not text or not text.strip():
        return [1.0] + [0.0] * 9
    n = np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256)
    upper, lower, digits, blank = n[65:91].sum(), n[97:123].sum(), n[48:58].sum(), n[9:14].sum() + n[32]
    plain = n[44] + n[46] + n[39] + n[45]
    ink = max(1, len(text) - blank)
    symbols = ink - upper - lower - digits - plain - n[128:].sum()
    words = text.split()
    again = sum(map(bytes.__eq__, words, words[1:])) / len(words)
    return [0.0, upper / ink, digits / ink, symbols / ink, n[124] / ink, plain / ink, again, len(set(words)) / len(words), ink / len(words) / 10, np.log1p(len(words)) / 10]


def text_words(text: bytes | None) -> list[str]:
    return WORDS.findall(text.decode("utf-8", "replace").lower()) if text else []


def _each(texts: pa.Array) -> Iterator[bytes | None]:
    """The texts one by one, so that a task never holds a second copy of them all."""
    return (text.as_py() for text in texts)


def _columns(found: pd.DataFrame, schema: pa.DataType) -> pa.Array:
    """The columns of `found` as one struct column."""
    return pa.StructArray.from_arrays([pa.array(found[f.name], f.type) for f in schema], fields=list(schema))


def _family_words(texts: Iterable[bytes | None]) -> pd.DataFrame:
    """Each text's distinct words, and the smallest hash of three words in a row, which copies share.

    Only one text's words are held in full; of the others, equal words are one object.
    """
    known: dict[str, str] = {}
    families, told = [], []
    for text in texts:
        words = text_words(text)
        families.append(min((xxhash.xxh64_intdigest(" ".join(g)) >> 1 for g in zip(words, words[1:], words[2:])), default=0))
        told.append([known.setdefault(w, w) for w in set(words)])
    return pd.DataFrame({"family": families, "words": told})


@dataclass
class Classifier:
    """Log-odds that a text is poor (from its shape) and toxic (from words learned from labels)."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    words: dict[str, float]
    toxic_base: float

    @cached_property
    def _finder(self) -> ahocorasick.Automaton:
        finder = ahocorasick.Automaton()
        for w in self.words:
            finder.add_word(w, w)
        finder.make_automaton()
        return finder

    def _told(self, text: bytes | None) -> set[str]:
        """The telling words that stand in a text as whole words."""
        if not text or not self.words:
            return set()
        line = f" {text.decode('utf-8', 'replace').lower()} "
        return {w for end, w in self._finder.iter(line) if not (line[end + 1].isalpha() or line[end - len(w)].isalpha())}

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "_finder"}

    def evidence(self, texts: Iterable[bytes | None]) -> pd.DataFrame:
        shapes, toxic = [], []
        for t in texts:
            shapes.append(shape_features(t))
            toxic.append(self.toxic_base + sum(self.words[w] for w in self._told(t)))
        x = np.array(shapes, dtype=float).reshape(-1, len(self.mean))
        z = (x - self.mean) / self.scale
        poor = np.c_[np.ones(len(z)), z, z**2] @ self.weights
        return pd.DataFrame({"poor": np.clip(poor, -12, 12), "toxic": np.clip(toxic, -12, 12)})


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Ridge logistic regression by damped Newton steps; the first column is the intercept."""
    w = np.zeros(x.shape[1])
    penalty = np.full(x.shape[1], ridge)
    penalty[0] = 1e-6
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(hessian, x.T @ (y - p) - penalty * w)
        w += step * min(1.0, 5 / (np.abs(step).max() + 1e-12))
    return w


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, least_texts: int = 5) -> Classifier:
    """Fit both classifiers on at most `sample_rows` labelled documents, chosen by a hash of their id.

    `labels` has `doc_id`, `quality` (1 good, 0 poor) and `toxic` (1 or 0); rows with a null are
    not used. A word tells of toxicity by the number of toxic and other texts that hold it; texts
    with the same smallest hash of three words in a row are copies and count once. Without
    labels, nothing is rejected.
    """
    picked = labels.select("doc_id", "quality", "toxic").dropna().orderBy(F.xxhash64("doc_id"), "doc_id", "quality", "toxic").limit(sample_rows)
    sample = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").checkpoint()

    shape = arrow_udf(lambda texts: pa.array(map(shape_features, _each(texts)), pa.list_(pa.float64())), "array<double>")
    rows = sample.select(shape(F.col("text").cast("binary")).alias("x"), "quality", "toxic").toPandas()
    if rows.empty:
        k = len(shape_features(None))
        return Classifier(np.zeros(k), np.ones(k), np.r_[-6.0, np.zeros(2 * k)], {}, -6.0)
    x = np.array(rows["x"].tolist())
    mean, scale = x.mean(0), x.std(0) + 1e-3
    z = (x - mean) / scale
    weights = _logistic(np.c_[np.ones(len(z)), z, z**2], (rows["quality"] == 0).to_numpy(float))

    toxic_docs = int((rows["toxic"] == 1).sum())
    clean_docs = len(rows) - toxic_docs
    told = arrow_udf(lambda texts: _columns(_family_words(_each(texts)), FAMILY_WORDS), "family long, words array<string>")
    families = sample.select("toxic", told(F.col("text").cast("binary")).alias("t")).select("toxic", "t.family", F.explode("t.words").alias("word"))
    counts = families.groupBy("word").agg(*[F.count_distinct(F.when(F.col("toxic") == t, F.col("family"))).alias(c) for t, c in ((1, "bad"), (0, "good"))])
    share = toxic_docs / max(1, clean_docs)
    telling = counts.where((F.col("bad") >= least_texts) & (F.col("bad") > 20 * share * (F.col("good") + 1)))
    found = telling.orderBy(F.desc("bad"), "word").limit(5_000).collect()
    words = {r["word"]: float(np.log((r["bad"] + 0.5) / (toxic_docs + 1)) - np.log((r["good"] + 0.5) / (clean_docs + 1))) for r in found}
    base = float(np.log((toxic_docs + 0.5) / (clean_docs + 0.5))) - CAUTION if words else -6.0
    return Classifier(mean, scale, weights, words, base)


def _probability(logit: Column) -> Column:
    return 1 / (1 + F.exp(-logit))


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def site_priors(scored: DataFrame, site: str, section: str) -> DataFrame:
    """Posterior rate of each fault by site and section, shrunk towards the level above.

    `scored` has the two key columns and a probability column per fault. A group's rate is its
    mean probability, pulled towards its parent's rate with the weight of `k` documents, where
    `k` is the ratio of the variance within groups to the variance between them (method of
    moments). Sparse groups so stay near their parent. Rows are summed before any shuffle.
    """
    faults = [c for c in scored.columns if c not in (site, section)]
    sums = scored.groupBy(site, section).agg(F.count("*").alias("n"), *[F.sum(f).alias(f) for f in faults]).checkpoint()
    whole = sums.agg(F.sum("n").alias("n"), *[F.sum(f).alias(f) for f in faults]).first()
    total = float(whole["n"] or 0)
    mean = {f: min(max((whole[f] or 0.0) / total, 1e-4), 1 - 1e-4) if total else 0.5 for f in faults}

    def strength(groups: DataFrame) -> dict[str, float]:
        spread = groups.agg(F.count("*").alias("g"), *[F.sum(F.col("n") * (F.col(f) / F.col("n") - F.lit(mean[f])) ** 2).alias(f) for f in faults]).first()
        out = {}
        for f in faults:
            within = mean[f] * (1 - mean[f])
            between = ((spread[f] or 0.0) - within * max(0, spread["g"] - 1)) / max(total, 1.0)
            out[f] = min(max(within / between, 1.0), 1e6) if between > 0 else 1e6
        return out

    sites = sums.groupBy(site).agg(F.sum("n").alias("n"), *[F.sum(f).alias(f) for f in faults])
    k_site, k_section = strength(sites), strength(sums)
    over = Window.partitionBy(site)
    parent = {f: (F.sum(f).over(over) + F.lit(k_site[f] * mean[f])) / (F.sum("n").over(over) + F.lit(k_site[f])) for f in faults}
    with_parent = sums.select("*", *[parent[f].alias(f"{f}_parent") for f in faults])
    return with_parent.select(
        F.col(site).alias("site_key"),
        F.col(section).alias("section_key"),
        *[(_logit((F.col(f) + k_section[f] * F.col(f"{f}_parent")) / (F.col("n") + k_section[f])) - float(np.log(mean[f] / (1 - mean[f])))).alias(f"{f}_prior") for f in faults],
    )


def score(docs: DataFrame, labels: DataFrame, site: str = "source", section: str = "lang", sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Every document with the struct column `verdict`: `poor`, `toxic` (probabilities) and `rejected`.

    A document's log-odds are its text's evidence plus what its site and section add to or take
    from the overall rate. It is rejected if either probability passes one half. All columns and
    rows of `docs` stay (an own column named `verdict` is replaced); a null or blank text counts
    as an empty document, and null sites or sections form groups of their own. The texts are
    read twice, so that they never move between machines.
    """
    model = fit(docs, labels, sample_rows)
    evidence = arrow_udf(lambda texts: _columns(model.evidence(_each(texts)), EVIDENCE), "poor double, toxic double")
    text = F.col("text").cast("binary")
    first = docs.select(F.col(site).alias("site"), F.col(section).alias("section"), evidence(text).alias("e"))
    priors = site_priors(first.select("site", "section", _probability(F.col("e.poor")).alias("poor"), _probability(F.col("e.toxic")).alias("toxic")), "site", "section").checkpoint()
    if priors.count() <= BROADCAST_SITES:
        priors = F.broadcast(priors)
    whole = docs.select(F.struct(*[F.col(c) for c in docs.columns]).alias("doc"), evidence(text).alias("e"))
    joined = whole.join(priors, F.col(f"doc.{site}").eqNullSafe(F.col("site_key")) & F.col(f"doc.{section}").eqNullSafe(F.col("section_key")), "left")
    poor, toxic = (_probability(F.col(f"e.{f}") + F.coalesce(f"{f}_prior", F.lit(0.0))) for f in ("poor", "toxic"))
    verdict = F.struct(poor.alias("poor"), toxic.alias("toxic"), ((poor > 0.5) | (toxic > 0.5)).alias("rejected"))
    return joined.select(*[F.col(f"doc.{c}").alias(c) for c in docs.columns if c != "verdict"], verdict.alias("verdict"))
