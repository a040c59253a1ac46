"""Spelling variants against comparing all words with each other. All words are made up for the test."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

from paysettle.llm import spelling


def brute_force(rows):
    counts = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c < "\x80" else c for c in run)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            if h % 97 == 0:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            counts[run] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    close = {w: [v for v in counts if near(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in close.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= 2 * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(close[w]), counts[form[w]] if w in form else None) for w, n in counts.items()}


def made_up_texts(seed, n):
    rng = random.Random(seed)
    stems = ["".join(rng.choice("abcdeéÿ") for _ in range(rng.randint(4, 8))) for _ in range(40)]
    out = []
    for i in range(n):
        words = []
        for _ in range(200):
            word = list(rng.choice(stems))
            if rng.random() < 0.3:
                at = rng.randrange(len(word))
                word[at:at + rng.randint(0, 1)] = rng.choice(["", "a", "É", "B"])
            words.append("".join(word))
        out.append((rng.choice([i, i, i, None]), rng.choice([" ", "-", "1", "œ"]).join(words)))
    return out


def test_variants_equal_brute_force(spark, monkeypatch):
    long = "x" * 5000
    rows = made_up_texts(3, 60) + [(1, None), (2, ""), (3, f"{long} {long} {long} {long[1:]} {long[1:]} {long[1:]}"),
                                   (4, "Tables tables TABLES tablet tablet tablet ×÷×÷× ×÷×÷× ×÷×÷×"),
                                   (5, "mouse " * 4 + "house " * 9 + "horse " * 20)]
    docs = spark.createDataFrame([(*r, "x", 7) for r in rows], "doc_id long, text string, word string, n int").repartition(3)
    want = brute_force(rows)
    assert {tuple(r) for r in spelling.group_variants(docs).collect()} == want
    assert any(form and root != form for _, form, root, *_ in want)
    monkeypatch.setattr(spelling, "BLOCK_WORDS", 2)
    assert {tuple(r) for r in spelling.group_variants(docs).collect()} == want
    assert spelling.group_variants(docs.filter("false")).count() == 0


def test_one_edit():
    for a, b, near in [("table", "tables", True), ("table", "stable", True), ("table", "cable", True), ("table", "tabel", False),
                       ("table", "tale", True), ("tabbe", "tabe", True), ("table", "tableaux", False), ("aabb", "abab", False)]:
        assert spelling.one_edit(a, b) == spelling.one_edit(b, a) == near
