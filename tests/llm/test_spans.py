"""Personal data and secrets against plain patterns. All personal data and secrets here are made up."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from tideline.llm.personal import SLOTS, Field, Words, consistent_spans, find_personal_data, fit, mask_personal_data, passes_luhn, pattern_spans
from tideline.llm.secret_scan import find_secrets, known_spans, randomness, written_text


def digits(s):
    return re.sub("[^0-9]", "", s)


def plain_personal(text):
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and passes_luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    ]
    return [(k, *m.span()) for k, p, ok in rules for m in re.finditer(p, text) if ok(m[0])]


def plain_secrets(text):
    word = "|".join("".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in w) for w in ("password", "passwd", "secret", "token", "api_?key"))
    assign = rf"""({word})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [("assign", *m.span()) for m in re.finditer(assign, text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found, key=lambda x: (x[1], ("assign", "access", "hex").index(x[0])))


def test_patterns_equal_plain_ones():
    rng = random.Random(8)
    parts = ["a.b@c-d.ef", "@", "@x.y", "%", ".", "1.2.3.4", "999.1.1.1", "0255.1.1.1", "4111 1111 1111 1111", "4111111111111111", "+1 (482) 555-7163", "+", "-", " ", "7", "é", "(", "token", "TOKEN = ", '"', "api_key:", "ſecret=abcdefg", "password='hunter22'", "AKIA", "ABCDEFGHIJKLMNOP1", "0123456789abcdef", "=", "x"]
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        assert pattern_spans(text) == plain_personal(text), text
        assert known_spans(text) == plain_secrets(text), text


def test_repeated_mentions_are_added(make_docs):
    text = "Call +1 (482) 555-7163 today, or (482) 555-7163 later. Order 20240131 999. Write to joe.71@mail.example.com or ask joe.71 there."
    rows = [(1, text), (2, None), (3, "clean text of 2024, order 555-0000 today"), (3, ""), (None, "9" * 200_000), (4, "x" * 200_000)]
    got = {r["doc_id"]: r for r in find_personal_data(make_docs(rows)).collect()}
    base = ",".join(f"{k}:{s}:{e}" for k, s, e in plain_personal(text))
    assert got[1]["base_sha256"] == hashlib.sha256(base.encode()).hexdigest()
    kinds = [(s.split(":")[0], text[int(s.split(":")[1]) : int(s.split(":")[2])]) for s in got[1]["spans"].split(",")]
    assert kinds == [("email", "joe.71@mail.example.com"), ("email", "joe.71"), ("phone", "+1 (482) 555-7163"), ("phone", "(482) 555-7163")]
    assert got[2]["spans"] == got[3]["spans"] == got[4]["spans"] == ""
    masked = {r["doc_id"]: r["text"] for r in mask_personal_data(make_docs(rows)).collect()}
    assert masked[1] == "Call <phone> today, or <phone> later. Order 20240131 999. Write to <email> or ask <email> there."
    assert masked[2] is None
    assert find_personal_data(make_docs(rows).limit(0)).count() == 0


def test_national_forms_are_phone_numbers():
    words = Words(np.zeros(2 * SLOTS), (0.1, 0.1), 0.1)
    for first, later in [
        ("+49 170 1234567", "0170 1234567"),
        ("+49 170 1234567", "0049 (0)170 1234567"),
        ("+49 (0)170 1234567", "0170-1234567"),
        ("+7 912 345-67-89", "8 912 345-67-89"),
        ("+49 30 1234", "030 1234"),
        ("+376 123456", "123456"),
    ]:
        text = f"Ring {first} now, {later} at night, not 0999 1234567 or 2030 1234."
        start = text.index(later, text.index(first) + len(first))
        for alone in (-0.9, 1.5):
            assert consistent_spans(text, pattern_spans(text), Field(alone, skip=3.0, alike=3.0, chain=0.5 * np.eye(5), words=words)) == [("phone", start, start + len(later))], (first, later)


def test_repeated_numbers_among_others():
    words = Words(np.zeros(2 * SLOTS), (0.1, 0.1), 0.1)
    field = Field(0.5, skip=3.0, alike=3.0, chain=0.5 * np.eye(5), words=words)
    for later, rest in [
        ("0170 1234567", " 24 hours"),
        ("0170 1234567", " at night"),
        ("0170 1234567", " 5 2 1 and so on"),
        ("0170 1234567", " 0170 999"),
    ]:
        for before in ("", "room 12 ", "(3) "):
            text = f"Ring +49 170 1234567, or {before}{later}{rest}. Not 0999 1234567 24, nor 12 1234567 8."
            start = text.index(later)
            assert consistent_spans(text, pattern_spans(text), field) == [("phone", start, start + len(later))], text
    long = "Ring +49 170 1234567. " + "1 23 " * 40_000
    assert consistent_spans(long, pattern_spans(long), field) == []


def test_neighbours_and_rare_repeats_can_turn_a_mention_down(make_docs):
    text = "Ring +376 123456 now. Lot 123456 is sold."
    start = text.rindex("123456")
    words = Words(np.zeros(2 * SLOTS), (0.1, 0.1), 0.1)
    chain = np.zeros((5, 5))
    spans = lambda alone, chain: consistent_spans(text, pattern_spans(text), Field(alone, skip=-4.0, alike=0.0, chain=chain, words=words))
    assert spans(8.0, chain) == [("phone", start, start + 6)]
    assert spans(11.0, chain) == []
    chain[0, 0] = 1.5
    assert spans(8.0, chain) == []
    fitted = fit(make_docs([(i, "Order 12345678 of +1 (482) 555-7163, +1 (482) 555-7163.") for i in range(60)]))
    assert fitted.alone == np.log(61 / 121) and fitted.skip == np.log(61 / 130)
    assert fitted.chain[4, 4] > 1


def test_user_names_are_told_from_words(make_docs):
    texts = ["Mail anna.schmidt@example.org, then ask Anna.Schmidt.", "Mail support@example.org for support.", "Mail schmidt@example.org or see schmidt, not smith."]
    rows = list(enumerate(texts + ["We support this, and others support that too."] * 12 + ["Nothing to see here."] * 28))
    masked = {r["doc_id"]: r["text"] for r in mask_personal_data(make_docs(rows)).collect()}
    assert masked[0] == "Mail <email>, then ask <email>."
    assert masked[1] == "Mail <email> for support."
    assert masked[2] == "Mail <email> or see <email>, not smith."
    assert all(masked[i] == text for i, text in rows[3:])
    alone = {r["doc_id"]: r["text"] for r in mask_personal_data(make_docs(rows[:2])).collect()}
    assert alone == {0: masked[0], 1: masked[1]}


def test_random_strings_are_told_from_words(make_docs):
    rng = random.Random(9)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    keys = ["".join(rng.choices(letters, k=40)) for _ in range(30)]
    word = lambda n: "".join(rng.choices(["ta", "re", "shi", "lo", "ne", "mu", "ki", "va", "son", "der"], k=n))
    prose = " ".join(word(8 if rng.random() < 0.1 else rng.randint(1, 4)) for _ in range(200)) + " "
    rows = [(i, prose * 3 + k + " " + prose) for i, k in enumerate(keys)] + [(100 + i, prose * 5) for i in range(30)] + [(200, None)]
    got = find_secrets(make_docs(rows)).toPandas().set_index("doc_id")["spans"]
    hits = [got[i] == f"random:{3 * len(prose)}:{3 * len(prose) + 40}" for i in range(30)]
    assert sum(hits) >= 26
    assert all(got[i] == "" for i in (*range(100, 130), 200))
    assert randomness("a" * 30)[1] < 0.01


def test_written_text_is_counted_over_all_documents(spark):
    docs = spark.range(6001).selectExpr("id doc_id", "if(id % 2 = 0, 'ab', 'ac') text")
    model = np.exp(written_text(docs)[ord("a")])
    total = 6001 + 256 * 0.02
    assert np.allclose(model[[ord("b"), ord("c")]], [3001.02 / total, 3000.02 / total], rtol=1e-6, atol=0)
