"""Personal data in texts: patterns, made consistent within a document by a skip-chain random field."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tideline.llm.spans import Span, digest, free_of, joined

KINDS = ("email", "ip", "card", "phone")
LABELS = ("none", *KINDS)
#: Each word is counted in one slot of either half of a table, which is as large for any corpus.
SLOTS = 1 << 18
#: Distinct words that a task holds before it adds them to its slots.
HELD_WORDS = 200_000
SUMS = ("documents", "plain_words", "marked_words", "users", "users_again", "found", "found_again", "plain_numbers", "other")

LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NUMBER = re.compile(r"(?<![0-9])\(?[0-9](?:[\x20().-]*+[0-9])*+")
WORD = re.compile(r"\w++(?:[.%+-]++\w++)*+")
DIGITS = re.compile(r"[0-9]+")
NOT_DIGIT = re.compile(r"[^0-9]")
#: The country code that an international number starts with; codes not named here have three digits.
COUNTRY = re.compile(r"^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})")

#: Trunk digits other than zero, as in Russia and North America.
TRUNK = ("8", "1")


def _emails(text: str) -> Iterator[Span]:
    """Addresses around each @ sign; the part before it reaches back to the last address at most."""
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1)
        if start < at and domain:
            last = domain.end()
            yield "email", start, last
        at = text.find("@", max(at + 1, last))


def passes_luhn(digits: str) -> bool:
    """The check digit test of payment cards."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Addresses, IP numbers, card and phone numbers that their patterns find, by kind, then start."""
    found = list(_emails(text))
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = NOT_DIGIT.sub("", m[0])
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(NOT_DIGIT.sub("", m[0])) <= 15]
    return found


def _user(address: str) -> str:
    return address.split("@")[0].strip(".%+-").lower()


def _users_again(text: str, users: Iterable[str], free: Callable[[int, int], bool]) -> Iterator[tuple[int, int, str]]:
    """Words outside the spans found that equal the user name of an address."""
    for m in WORD.finditer(text):
        if m[0].lower() in users and free(*m.span()):
            yield m.start(), m.end(), m[0].lower()


def _marked(word: str) -> bool:
    """True for words such as anna.schmidt or joe71, which ordinary text rarely holds."""
    return not (word.isalpha() or word.isdigit())


def _slots(word: str) -> tuple[int, int]:
    h = int.from_bytes(blake2b(word.encode(), digest_size=8).digest())
    return h % SLOTS, SLOTS + (h >> 32) % SLOTS


@dataclass(frozen=True)
class Words:
    """How common words are: the share of documents that hold a word without an address of that user.

    `shares` has the shares by slot, `unseen` those of a plain and of a marked word never seen,
    and `again` is the share of addresses whose user is named again without the address.
    """

    shares: np.ndarray
    unseen: tuple[float, float]
    again: float

    def odds(self, word: str) -> float:
        """Log-odds that a word equal to an address's user name means that user."""
        return float(np.log(self.again / (self.shares[list(_slots(word))].min() + self.unseen[_marked(word)])))


@dataclass(frozen=True)
class Field:
    """Log-potentials of the random field.

    `alone` is the log-odds that a number is none, `skip` the log-share of found numbers that are
    repeated, and `alike` the log-odds that equal mentions are of one kind. `chain` says for each
    two labels how much oftener than by chance they stand side by side.
    """

    alone: float
    skip: float
    alike: float
    chain: np.ndarray
    words: Words


def _national(phone: str) -> str:
    """An international number's digits without its country code and trunk zero."""
    return COUNTRY.sub("", phone).lstrip("0")


def _similar(number: str, kind: str, found: str, complete: bool = False) -> bool:
    """Whether a number repeats one found: the same digits, some leading ones left out, or a phone number's national form.

    With `complete`, no leading digits may be missing or added but for a trunk zero.
    """
    if complete:
        return number == found or (kind == "phone" and number[0] == "0" and number.lstrip("0") in (found, _national(found)))
    if min(len(number), len(found)) >= 7 and (found.endswith(number) or (number.endswith(found) and not number[: -len(found)].strip("0"))):
        return True
    national = _national(found) if kind == "phone" else ""
    if not national or not number.endswith(national):
        return False
    # Before the national number: nothing, trunk digits or the country code.
    before = number[: -len(national)].strip("0")
    return not before or (len(national) >= 7 and (before in TRUNK or found.startswith(before)))


def _numbers_again(text: str, match: re.Match, repeated: Callable[[str, bool], list]) -> Iterator[tuple[int, int, str, list]]:
    """Stretches of a run of digit groups that repeat a number found, with what they repeat.

    Other numbers may stand before and after, as in "0170 1234567 24 hours", so each stretch of whole
    groups is tried, the longest first. One that begins within the run must be a complete number:
    the last digits alone may belong to another one.
    """
    groups = [(match.start() + g.start(), match.start() + g.end()) for g in DIGITS.finditer(match[0])]
    i = 0
    while i < len(groups):
        digits, ends = "", []
        for start, end in groups[i:]:
            if len(digits) + end - start > 19:
                break
            digits += text[start:end]
            ends.append((end, digits))
        for length, (end, key) in reversed(list(enumerate(ends, 1))):
            found = repeated(key, i > 0)
            if found:
                yield (groups[i][0] if i else match.start()), end, key, found
                i += length - 1
                break
        i += 1


def _agreeing(a: str, b: str) -> int:
    """How many digits two numbers share at their ends."""
    return next((i for i, (x, y) in enumerate(zip(reversed(a), reversed(b))) if x != y), min(len(a), len(b)))


def _neighbours(text: str, spans: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Which of the ordered spans stand side by side, by index; -1 is any other word."""
    word_in = lambda start, end: any(c.isalnum() for c in text[max(start, 0) : end])
    for i in range(len(spans) + 1):
        if 0 < i < len(spans) and spans[i][0] - spans[i - 1][1] <= 3:
            yield i - 1, i
        else:
            if i and word_in(spans[i - 1][1], spans[i - 1][1] + 3):
                yield i - 1, -1
            if i < len(spans) and word_in(spans[i][0] - 3, spans[i][0]):
                yield i, -1


def marginals(unary: np.ndarray, edges: list[tuple[int, int, int]], potentials: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Label probabilities of each node by loopy sum-product message passing.

    An edge (i, j, t) weighs each two labels by the symmetric table `potentials[t]`. Messages are
    damped, so that loops settle.
    """
    ends = np.array(edges, dtype=int).reshape(-1, 3)
    source, target = np.r_[ends[:, 0], ends[:, 1]], np.r_[ends[:, 1], ends[:, 0]]
    weight = potentials[np.tile(ends[:, 2], 2)]
    sent, belief = np.zeros((len(source), unary.shape[1])), unary
    for _ in range(rounds if edges else 0):
        # An edge's reverse stands half the table away; what it said is not sent back.
        out = belief[source] - np.roll(sent, len(edges), axis=0)
        new = np.logaddexp.reduce(out[:, None, :] + weight, axis=2)
        sent = (sent + new - new.max(1, keepdims=True)) / 2
        belief = unary.copy()
        np.add.at(belief, target, sent)
    p = np.exp(belief - belief.max(1, keepdims=True))
    return p / p.sum(1, keepdims=True)


def consistent_spans(text: str, base: list[Span], field: Field) -> list[Span]:
    """Mentions that no pattern finds but that repeat one found elsewhere in the text.

    Nodes are numbers similar to one found and words equal to an address's user name. A number's
    evidence is how many digits agree, as each agrees by chance once in ten times; a word's is how
    common it is, which tells names from words such as "support". Neighbours in the text form the
    chain, and equal nodes, however far apart, are joined by skip edges. The labels of spans found
    and of all other words are fixed, so what they say to their neighbours is added to these.
    """
    seen = list(dict.fromkeys((kind, _user(text[s:e]) if kind == "email" else NOT_DIGIT.sub("", text[s:e])) for kind, s, e in base))
    names = {key: j for j, (kind, key) in enumerate(seen) if kind == "email" and key}
    by_tail: dict[str, list[int]] = {}
    for j, (kind, key) in enumerate(seen):
        if kind != "email":
            for tail in {key[-7:], _national(key)[-7:] if kind == "phone" else key[-7:]}:
                by_tail.setdefault(tail, []).append(j)
    # Of each node: its text, and the evidence for each kind that it may be.
    nodes: dict[tuple[int, int], tuple[str, dict[str, float]]] = {}
    free = free_of(base)

    def repeated(key: str, complete: bool) -> list[tuple[str, str]]:
        alike = {j for tail in {key[-7:], key.lstrip("0")[-7:]} for j in by_tail.get(tail, ()) if _similar(key, *seen[j], complete)}
        return [seen[j] for j in sorted(alike)]

    for m in NUMBER.finditer(text) if by_tail else ():
        if free(*m.span()):
            for start, end, key, numbers in _numbers_again(text, m, repeated):
                evidence = nodes.setdefault((start, end), (key, {"none": field.alone}))[1]
                for kind, found in numbers:
                    evidence[kind] = max(evidence.get(kind, -np.inf), field.skip + _agreeing(key, found) * np.log(10))
    if names:
        for start, end, key in _users_again(text, names, free):
            nodes.setdefault((start, end), (key, {"none": 0.0, "email": field.words.odds(key)}))
    if not nodes:
        return []
    others = sorted(nodes)
    unary = np.full((len(others), len(LABELS)), -1e3)
    edges, last = [], {}
    for i, span in enumerate(others):
        key, evidence = nodes[span]
        unary[i, [LABELS.index(k) for k in evidence]] = list(evidence.values())
        if key in last:
            edges.append((last[key], i, 0))
        last[key] = i
    places = sorted([(*span, i, 0) for i, span in enumerate(others)] + [(s, e, -1, LABELS.index(kind)) for kind, s, e in base])
    for a, b in _neighbours(text, [p[:2] for p in places]):
        (i, label), (j, other) = places[a][2:], places[b][2:] if b >= 0 else (-1, 0)
        if i >= 0 and j >= 0:
            edges.append((i, j, 1))
        elif i >= 0:
            unary[i] += field.chain[other]
        elif j >= 0:
            unary[j] += field.chain[label]
    best = marginals(unary, edges, np.stack([field.alike * np.eye(len(LABELS)), field.chain])).argmax(1)
    return [(LABELS[best[i]], *span) for i, span in enumerate(others) if best[i]]


def fit(docs: DataFrame, text_col: str = "text") -> Field:
    """Estimate the potentials, and how common each word is, from all documents."""

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots, held, sums = np.zeros(2 * SLOTS, dtype=np.int64), Counter(), Counter()
        beside = np.zeros((len(LABELS),) * 2, dtype=np.int64)

        def put() -> None:
            for word, n in held.items():
                slots[list(_slots(word))] += n
                sums["marked_words" if _marked(word) else "plain_words"] += n
            held.clear()

        for batch in batches:
            for text in batch.column(0).to_pylist():
                text = text or ""
                base = sorted(pattern_spans(text), key=lambda x: x[1:])
                free = free_of(base)
                users = {_user(text[s:e]) for kind, s, e in base if kind == "email"}
                marked = {u for u in users if _marked(u)}
                words = WORD.findall(text.lower())
                held.update(set(words) - users)
                keys = [(NOT_DIGIT.sub("", text[s:e]), kind) for kind, s, e in base if kind != "email"]
                kinds = len(set(keys))
                sums.update(
                    documents=1,
                    users=len(marked),
                    users_again=len({u for _, _, u in _users_again(text, marked, free)}) if marked else 0,
                    found=len(keys),
                    found_again=len(keys) - kinds,
                    plain_numbers=sum(7 <= len(NOT_DIGIT.sub("", m[0])) <= 19 and free(*m.span()) for m in NUMBER.finditer(text)),
                    other=kinds - len({key for key, _ in keys}),
                )
                beside[0, 0] += 2 * max(len(words) - len(base), 0)
                for i, j in _neighbours(text, [span[1:] for span in base]) if base else ():
                    a, b = LABELS.index(base[i][0]), LABELS.index(base[j][0]) if j >= 0 else 0
                    beside[a, b] += 1
                    beside[b, a] += 1
                if len(held) > HELD_WORDS:
                    put()
        put()
        count = np.r_[slots, [sums[k] for k in SUMS], beside.ravel()]
        at = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(count[at])], names=["slot", "n"])

    seen = docs.select(text_col).mapInArrow(counted, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    count = np.zeros(2 * SLOTS + len(SUMS) + len(LABELS) ** 2)
    count[seen["slot"].to_numpy(dtype="int64")] = seen["n"].to_numpy(dtype="int64")
    slots, sums, beside = np.split(count, [2 * SLOTS, 2 * SLOTS + len(SUMS)])
    n = dict(zip(SUMS, sums.tolist()))
    # What rare words add to every slot is taken off. A word never seen counts as one document, dealt by kind of word.
    rows, rare = max(n["documents"], 1), (n["marked_words"] + 1) / (n["plain_words"] + n["marked_words"] + 20)
    shares = (np.maximum(slots - np.median(slots), 0) / rows).astype("float32")
    words = Words(shares, ((1 - rare) / rows, rare / rows), (n["users_again"] + 1) / (n["users"] + 10))
    beside = beside.reshape((len(LABELS),) * 2)
    chance = np.outer(beside.sum(0), beside.sum(0)) / max(beside.sum(), 1)
    return Field(
        alone=float(np.log((n["plain_numbers"] + 1) / (n["found"] + 1))),
        skip=float(np.log((n["found_again"] + 1) / (n["found"] + 10))),
        alike=float(np.log((n["found_again"] + 1) / (n["other"] + 1))),
        chain=np.log((beside + 1) / (chance + 1)),
        words=words,
    )


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The personal data of every document: `id_col`, a count per kind, `base_sha256`, `spans`.

    Counts and `base_sha256` cover what the patterns find; `spans` adds repeated mentions that
    the random field labels, in the same order (kind, then start). A null text counts as empty.
    Rows stay as they are, repeated or without an id.
    """
    field = fit(docs, text_col)
    schema = ", ".join([*[f"n_{k} long" for k in KINDS], "base_sha256 string", "spans string"])

    @pandas_udf(schema)
    def found(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts.fillna(""):
            base = pattern_spans(text)
            every = base + (consistent_spans(text, base, field) if base else [])
            every.sort(key=lambda x: (KINDS.index(x[0]), x[1]))
            counts = [sum(k == kind for k, _, _ in base) for kind in KINDS]
            rows.append((*counts, digest(base), joined(every)))
        return pd.DataFrame(rows, columns=[*[f"n_{k}" for k in KINDS], "base_sha256", "spans"])

    return docs.select(F.col(id_col), found(F.col(text_col)).alias("found")).select(id_col, "found.*")


def mask_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with each span of personal data replaced by its kind in angle brackets.

    All rows and columns stay; null texts stay null. Overlapping spans are masked as one, under
    the first one's kind.
    """
    field = fit(docs, text_col)

    @pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            base = pattern_spans(text) if text else []
            if base:
                parts, last = [], 0
                for kind, s, e in sorted(base + consistent_spans(text, base, field), key=lambda x: (x[1], -x[2])):
                    if s >= last:
                        parts += [text[last:s], f"<{kind}>"]
                    last = max(last, e)
                text = "".join(parts) + text[last:]
            out.append(text)
        return pd.Series(out)

    return docs.withColumn(text_col, masked(F.col(text_col)))
