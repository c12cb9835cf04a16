"""Secrets in texts: known forms, and strings that tests of randomness tell from written text."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tideline.llm.spans import Span, digest, free_of, joined

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
SHORTEST = 16
LONG_WORD = re.compile(rf"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{SHORTEST},}}+")
LONG_BYTES = re.compile(LONG_WORD.pattern.encode())
#: Encodings by their alphabets, smallest first; a string is judged by the first that holds it.
#: Digits alone are numbers, not secrets.
ALPHABETS = {
    "hex": "0123456789abcdef",
    "upper hex": "0123456789ABCDEF",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "lower base36": "0123456789abcdefghijklmnopqrstuvwxyz",
    "upper base36": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "base62": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "base64url": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
}
PLACES = {name: {c: i for i, c in enumerate(letters)} for name, letters in ALPHABETS.items()}


def known_spans(text: str) -> list[Span]:
    """Assigned credentials, access keys and long hexadecimal strings, by start, then kind."""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)] + [("hex", *m.span()) for m in HEX.finditer(text)]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def _two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def randomness(token: str) -> tuple[str, float]:
    """The inferred encoding of a string, and the least p-value of three tests that it is random.

    Chi-squared for a uniform alphabet (as a normal by the cube root), runs above and below the
    alphabet's middle, and serial correlation of neighbours. Small values speak against chance.
    """
    body = token.rstrip("=")
    name = next((n for n, places in PLACES.items() if all(c in places for c in body)), "")
    n = len(body)
    if not name or body.isdigit() or n < SHORTEST // 2:
        return name, 0.0
    size = len(ALPHABETS[name])
    x = np.array([PLACES[name][c] for c in body])
    expected, free = n / size, size - 1
    chi = float(((np.bincount(x, minlength=size) - expected) ** 2).sum() / expected)
    uniform = math.erfc(((chi / free) ** (1 / 3) - (1 - 2 / (9 * free))) / math.sqrt(2 / (9 * free)) / math.sqrt(2)) / 2
    high = x >= size / 2
    up = int(high.sum())
    down = n - up
    if not up or not down:
        return name, 0.0
    mean = 2 * up * down / n + 1
    spread = math.sqrt(max((mean - 1) * (mean - 2) / (n - 1), 1e-9))
    runs = _two_sided((1 + int((high[1:] != high[:-1]).sum()) - mean) / spread)
    c = x - (size - 1) / 2
    serial = _two_sided(float((c[1:] * c[:-1]).sum()) / ((size * size - 1) / 12 * math.sqrt(n - 1)))
    return name, min(uniform, runs, serial)


def written_text(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Log-probability of each byte after another in written text, from all documents.

    Strings long enough to be tested themselves are left out.
    """

    def pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = np.zeros(1 << 16, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                b = np.frombuffer(LONG_BYTES.sub(b" ", text or b""), dtype=np.uint8).astype(np.int64)
                count += np.bincount(b[:-1] * 256 + b[1:], minlength=1 << 16)
        at = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(count[at])], names=["pair", "n"])

    texts = docs.select(F.col(text_col).cast("binary"))
    seen = texts.mapInArrow(pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    count = np.full(1 << 16, 0.02)
    count[seen["pair"].to_numpy(dtype="int64")] += seen["n"].to_numpy(dtype="int64")
    count = count.reshape(256, 256)
    return np.log(count / count.sum(1, keepdims=True)).astype("float32")


def random_spans(text: str, known: list[Span], model: np.ndarray, rate: float = 0.01) -> list[Span]:
    """Long strings that look random and not written, at a false-discovery rate of `rate` per text.

    A string must stand all randomness tests at 1%. Its evidence against being written text is
    the likelihood ratio of a uniform draw from its alphabet to the text model. Under the text
    model that ratio has mean 1 at any length, so the Benjamini-Hochberg rule for such ratios
    holds with no table by length.
    """
    tested, ratios, free = [], [], free_of(known)
    for m in LONG_WORD.finditer(text):
        if free(*m.span()):
            name, p = randomness(m[0])
            b = np.frombuffer(m[0].rstrip("=").encode(), dtype=np.uint8)
            uniform = -(len(b) - 1) * math.log(len(ALPHABETS[name])) if name else -math.inf
            tested.append(m.span())
            ratios.append(uniform - float(model[b[:-1], b[1:]].sum()) if p >= 0.01 else -math.inf)
    order = sorted(range(len(tested)), key=lambda i: -ratios[i])
    enough = [k for k, i in enumerate(order, 1) if ratios[i] >= math.log(len(tested) / (rate * k))]
    return [("random", *tested[i]) for i in order[: max(enough, default=0)]]


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The secrets of every document: `id_col`, a count per known kind, `base_sha256`, `spans`.

    Counts and `base_sha256` cover the known forms; `spans` adds strings of kind "random", all
    ordered by start, then kind. A null text counts as empty. Rows stay as they are, repeated or
    without an id.
    """
    model = written_text(docs, text_col)

    @pandas_udf("n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
    def found(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts.fillna(""):
            base = known_spans(text)
            every = sorted(base + random_spans(text, base, model), key=lambda x: (x[1], KINDS.index(x[0])))
            counts = [sum(k == kind for k, _, _ in base) for kind in KINDS[:3]]
            rows.append((*counts, digest(base), joined(every)))
        return pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return docs.select(F.col(id_col), found(F.col(text_col)).alias("found")).select(id_col, "found.*")
