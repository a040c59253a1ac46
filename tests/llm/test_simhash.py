"""SimHash groups against comparing all fingerprints with each other. All texts are made up for the test."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import xxhash

from paysettle.llm import simhash


def plain_fingerprint(text):
    text = "".join(c.lower() if c < "\x80" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(prints):
    """The smallest id reachable from each id by links of at most three bits."""
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in combinations(prints, 2):
        if (prints[a] ^ prints[b]).bit_count() <= 3:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {i: find(i) for i in prints}


def test_groups_equal_brute_force(spark, monkeypatch):
    rng = random.Random(5)
    words = [f"word{i}" for i in range(500)]
    texts = []
    for _ in range(12):
        base = rng.choices(words, k=300)
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randint(0, 6)):
                copy[rng.randrange(300)] = rng.choice(words)
            texts.append(" ".join(copy))
    texts += [None, "", " \t\n", "One", "one", "Two words", "two\x0b\x0cWORDS", "É È x y", "a b c", "A  b\nc", texts[0]]
    rows = list(enumerate(texts, 100))
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows + rows[-1:] + [(None, texts[0])]],
                                 "doc_id long, text string, node int, root string").repartition(3)
    prints = {i: plain_fingerprint(text) for i, text in rows}
    groups = smallest_reachable(prints)
    want = sorted((i, f"{prints[i]:016x}", groups[i]) for i in [*prints, rows[-1][0]])
    assert len(set(groups.values())) < len(groups) - 50

    def found():
        return sorted(tuple(r) for r in simhash.link_near_duplicates(docs).filter("doc_id is not null").collect())

    assert found() == want
    monkeypatch.setattr(simhash, "LIST_LENGTH", 3)
    assert found() == want
    alone = simhash.link_near_duplicates(docs).filter("doc_id is null").first()
    assert alone.fingerprint == f"{prints[100]:016x}" and alone.component_id is None
    assert simhash.link_near_duplicates(docs.filter("false")).count() == 0


def test_any_five_positions_hold_an_entry():
    assert len(simhash.ENTRIES) == 14
    assert all(any(set(entry) <= set(five) for entry in simhash.ENTRIES) for five in combinations(range(8), 5))


def test_spanning_links_join_groups_with_one_link_less_than_members():
    values = np.array([0, 1, 3, 7, 15, 31, 63, 127, 1 << 40, 1 << 63], dtype=np.uint64)
    links = simhash.spanning_links(values)
    assert len(links) == 9 and all((int(a) ^ int(b)).bit_count() <= 3 for a, b in links)
    assert simhash.spanning_links(np.array([0, 255], dtype=np.uint64)) == []
