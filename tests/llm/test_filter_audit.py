"""The filter audit against applying every filter order document by document.

All texts here are made up for the test.
"""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import permutations

from paysettle.llm import filter_audit

WORDS = [f"word{i}" for i in range(400)]
DISTINCT = " ".join(WORDS[:250])
ROWS = [(1, DISTINCT, "a"), (2, DISTINCT, "a"), (3, DISTINCT + " #", "b"), (4, None, "b"), (5, "", None), (6, "", ""),
        (7, " ".join(WORDS[:90] * 3), "a"), (8, " ".join(WORDS[:100] * 2), "a"), (9, DISTINCT.upper(), "b"),
        (10, "Ab\x00 ÉÀ   $", "a"), (11, DISTINCT, "c"), (11, DISTINCT, "c"), (None, DISTINCT, "c"), (None, "", "a"),
        (1, DISTINCT, "b"), (12, " ".join(WORDS * 300), "a")]
LABELS = [(1, 1, 0), (2, 1, 1), (3, 0, 1), (5, 1, None), (9, None, 1), (11, 1, 0), (99, 1, 1), (None, 1, 1)]


def failures(rows):
    out = []
    for doc_id, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        copy = doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, _ in rows)
        out.append({name for name, failed in zip("ABCDE", [
            len(words) < 200, 100 * len(set(words)) < 50 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 2 * len(text), re.search(r"[#$%&*|]", text), copy]) if failed})
    return out


def applied(rows, labels):
    known = {i: (q == 1, t == 1) for i, q, t in labels if i is not None}
    parts = defaultdict(list)
    for (doc_id, _, source), failed in zip(rows, failures(rows)):
        parts[source or ""].append((failed, *known.get(doc_id, (False, False))))
    out = {}
    for part, docs in parts.items():
        shapley = defaultdict(int)
        for order in map("".join, permutations("ABCDE")):
            left, gone = docs, []
            for step, name in enumerate(order, 1):
                removed = [d for d in left if name in d[0]]
                left = [d for d in left if name not in d[0]]
                shapley[name] += len(removed)
                out[part, order, step] = [len(left), len(removed), sum(name in d[0] for d in gone),
                                          sum(d[0] == {name} for d in docs), sum(d[1] for d in removed),
                                          sum(d[2] for d in removed)]
                gone += removed
        for (p, order, step), row in out.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    return out


def test_audit_equals_applying_every_order(spark):
    docs = spark.createDataFrame([(*r, "x", 7) for r in ROWS], "doc_id long, text string, source string, part string, n int")
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    got = {(r[0], r[1], r[2]): list(r[3:]) for r in filter_audit.audit_filters(docs.repartition(3), labels).collect()}
    assert got == applied(ROWS, LABELS)
    assert filter_audit.audit_filters(docs.filter("false"), labels).count() == 0


def test_counters_hold_any_number_of_documents():
    many = (1 << 62) - 1
    total = filter_audit.unpack(filter_audit.step_counters(31) * many)
    assert (total[:, 0, 0] == many).all() and (total[:, 1:, 1] == many).all() and not total[:, 1:, 0].any()
