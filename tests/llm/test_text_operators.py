"""The text operators against plain Python on small rows.

All texts here are made up for the tests, insults and disguised words included.
"""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies as st
from tokenizers import Tokenizer

import corpus_pipeline
from paysettle.llm import (fingerprints, jaccard, licences, mixing, neighbours, packing, quality, token_scan, toxicity,
                           warc)
from paysettle.sources.tables import read_table

WORDS = "the quick brown fox jumps over a lazy dog while seven small birds watch from an old wall".split()
LONG = " ".join(WORDS[i * i % 17] + str(i % 97) for i in range(9000))
ROWS = [(1, "One short text.", "a"), (2, None, "b"), (3, "", None), (4, LONG, "a"), (5, LONG, "a"),
        (5, LONG, "a"), (6, "é ü ñ \t x\n\ny", "b"), (None, "No id at all here", "b"), (8, LONG + " tail", "c")]


@pytest.fixture(scope="module")
def docs(spark):
    """Nulls, an empty text, long texts, a repeated row and columns named like the operators' own."""
    rows = [(i, text, source, -1, -1.0, "x") for i, text, source in ROWS]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int, score double, block string")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.filter("false")


def test_packing_keeps_every_id_once(docs, empty):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = {i: tokenizer.encode(text or "", add_special_tokens=False).ids + [2] for i, text, _ in ROWS}
    rows = packing.pack_documents(docs).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        part = np.array(ids[r.doc_id][r.start:r.start + r.length], dtype="<u4").tobytes()
        assert zlib.crc32(part) == r.ids_crc32 and r.doc_tokens == len(ids[r.doc_id])
        pieces[r.doc_id].append(r.length)
        sequences[r.sequence_id].append((r.offset, r.length))
    copies = {5: 2}
    assert {i: sum(n) for i, n in pieces.items()} == {i: len(x) * copies.get(i, 1) for i, x in ids.items()}
    for parts in sequences.values():
        parts.sort()
        assert [offset for offset, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= packing.WINDOW
    assert packing.pack_documents(empty).count() == 0


@settings(max_examples=50, deadline=None)
@given(st.lists(st.integers(1, 99), min_size=1, max_size=60))
def test_windows_hold_all_pieces_within_capacity(sizes):
    windows = packing.level([(i, 0, n) for i, n in enumerate(sizes)], 100)
    assert all(sum(n for *_, n in window) <= 100 for window in windows)
    total = defaultdict(int)
    for doc, _, n in (piece for window in windows for piece in window):
        total[doc] += n
    assert dict(total) == dict(enumerate(sizes))


@pytest.mark.parametrize("length", [300, 2049, 3000, 4095])
def test_full_groups_have_little_padding(length):
    n = packing.GROUP_WINDOWS * packing.WINDOW // length
    windows = packing.level([(i, 0, length) for i in range(n)], packing.WINDOW)
    assert max(sum(size for *_, size in window) for window in windows) <= packing.WINDOW
    assert n * length >= (1 - packing.MOST_PADDING) * len(windows) * packing.WINDOW


def test_mix_meets_targets_and_text_matches_plan(docs, empty):
    plan = mixing.mix_sources(docs).collect()
    taken, targets = defaultdict(int), {}
    for r in plan:
        assert r.size == len(re.findall(mixing.WORD, r.text or "")) and r.taken <= 2 * r.size
        taken[r.source] += r.taken
        targets[r.source] = r.target
    assert all(abs(taken[s] - targets[s]) <= 2 * mixing.BLOCK_WORDS for s in targets)
    words = sum(len(re.findall(mixing.WORD, r.text)) for r in mixing.mixed_texts(docs).collect())
    assert words == sum(taken.values())
    assert mixing.mix_sources(empty).count() == 0


def test_rare_source_of_short_texts_meets_its_target_in_many_shards(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_DOCUMENTS", 4)
    rows = [(i, "one two three four five six seven eight nine ten" if i % 50 == 0 else "w " * 200,
             "rare" if i % 50 == 0 else "ab"[i % 2]) for i in range(2000)]
    plan = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert [r.taken for r in plan if r.source == "rare"] == [20] * 40
    for source in "ab":
        taken = [(r.taken, r.target) for r in plan if r.source == source]
        assert abs(sum(n for n, _ in taken) - taken[0][1]) <= mixing.BLOCK_WORDS


def test_source_targets_share_what_exceeds_twice_a_source():
    targets = mixing.source_targets({"a": 100, "b": 1000, None: 0})
    assert targets == {"a": 200.0, "b": pytest.approx(1450.0), None: 0.0}
    assert mixing.sainte_lague([53, 24, 23], 7) == [3, 2, 2]
    assert mixing.sainte_lague([53, 24, 23], 7 * 10 ** 12)[0] == 371 * 10 ** 10


def test_disguised_words_are_restored(docs):
    letters = toxicity.letter_model(docs.sparkSession.createDataFrame(
        [("you are an idiot and a loser said the idiot to the other loser",)] * 5, "text string"))
    for word in ("id10t", "i d i o t", "idiooot", "i.d.i.o.t", "1diot"):
        assert toxicity.restore(word, letters) == "idiot"
    for text, insult in (("such a l o s e r", "loser"), ("an i d i o t", "idiot"), ("an idio7", "idiot"),
                         ("an idio+.", "idiot"), ("an idiot! said", None)):
        _, found = toxicity.Reader(letters).hidden_words(pa.array([text]))
        assert insult in " ".join(found).split() if insult else "idiot" not in found


def test_toxicity_finds_disguised_insults_in_held_out_texts(spark):
    rng = np.random.default_rng(5)
    plain = [" ".join(rng.choice(WORDS, 30)) for _ in range(400)]
    texts = [text + (" you idiot" if i % 4 == 0 else "") for i, text in enumerate(plain)]
    docs = spark.createDataFrame([*enumerate(texts), (1000, plain[0] + " you 1d!ot"), (1001, None), (1002, plain[1])],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(7, None)], "doc_id long, toxic int")
    scored = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels)).collect()}
    assert all((scored[i] >= 0.5) == (i % 4 == 0) for i in range(400))
    assert scored[1000] >= 0.5 and scored[1001] < 0.5 and scored[1002] < 0.5
    assert toxicity.drop_toxic(docs.filter("false"), labels).count() == 0


def test_classifiers_are_right_on_held_out_documents(spark, data_dir):
    root = str(data_dir / "sf0.1")
    for run, label, least in ((quality.run_score_quality, "quality", 0.99), (toxicity.run_score_toxicity, "toxic", 0.97)):
        rows = run(spark, root).filter("held_out").join(read_table(spark, root, "labels"), "doc_id").collect()
        assert sum(r.predicted == r[label] for r in rows) >= least * len(rows)


def test_quality_without_one_class_is_a_constant(docs):
    labels = docs.sparkSession.createDataFrame([(1, 1), (4, 1)], "doc_id long, quality int")
    assert quality.drop_low_quality(docs, labels).count() == len(ROWS)
    assert quality.drop_low_quality(docs.filter("false"), labels).count() == 0


def test_token_scan_joins_documents_across_blocks(spark):
    rng = np.random.default_rng(3)
    ids = rng.integers(0, 6, 500).astype("<u2")
    files = spark.createDataFrame([("f", bytearray(ids.tobytes())), ("none", bytearray())], "path string, content binary")
    for size in (2, 14, 4000):
        got = sorted((r.start, r.n_tokens, r.ended) for r in
                     token_scan.count_document_tokens(token_scan.cut_files(files, size), 0).collect())
        want, start = [], 0
        for end in np.flatnonzero(ids == 0).tolist():
            want.append((start, end - start, True))
            start = end + 1
        assert got == want + [(start, 500 - start, False)] * (start < 500)


def test_archives_store_equal_payloads_once(spark, tmp_path):
    big = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 60
    pages = spark.createDataFrame([(1, "http://a/ b", big), (2, None, big), (3, "", big), (4, "u", "small"),
                                   (5, "u", "small"), (6, "u\r\nX: y", None)], "page_id long, url string, html string")
    path = str(tmp_path / "archives")
    warc.write_archives(pages, path)
    got = {r.page_id: tuple(r)[1:] for r in warc.describe_records(warc.read_archives(spark, path)).collect()}

    def row(html, kind, refers_to=None):
        return len(html.encode()), hashlib.sha1(html.encode()).hexdigest(), kind, refers_to

    assert got == {1: row(big, "revisit", 3), 2: row(big, "revisit", 3), 3: row(big, "response"),
                   4: row("small", "response"), 5: row("small", "response"), 6: row("", "response")}


def test_fingerprints_follow_edits_and_merge(docs, empty):
    rows = fingerprints.compare_with_edits(docs).collect()
    order = sorted(((i, t or "") for i, t, _ in ROWS), key=lambda r: (r[0] is None, -(r[0] or 0), r[1]))
    want = [(i, hashlib.sha256((t[:len(t) - len(t) // 3] + u[:len(t) // 3]).encode()).hexdigest())
            for (i, t), (_, u) in zip(order, order[1:] + order[:1])]
    assert sorted(((r.doc_id, r.edited_sha256) for r in rows), key=repr) == sorted(want, key=repr)
    assert len({r.fingerprint for r in rows if r.doc_id in (4, 5)}) == 1
    assert fingerprints.compare_with_edits(empty).count() == 0
    parts = fingerprints.fingerprint_documents(docs.sparkSession.createDataFrame(
        [(1, "a b c d e f"), (1, "b c d e f g"), (1, None)], "k long, text string"))
    (merged,) = fingerprints.merge_fingerprints(parts, ["k"]).collect()
    assert fingerprints.distinct_shingles(fingerprints.decode(merged.fingerprint)) == 3


def brute_components(rows, percent=85, size=4):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    root = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            shared = len(sets[a] & sets[b])
            if a < b and sets[a] and sets[b] and 100 * shared >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    return {i: (len(sets[i]), root[i]) for i in sets}


def test_jaccard_groups_equal_brute_force(spark, docs, empty):
    rng = np.random.default_rng(11)
    base = [f"w{x}" for x in range(120)]
    rows = [(0, None), (1, ""), (2, "One two"), (3, "one TWO")]
    for i in range(4, 90):  # edits near the threshold, so that some links exist and some do not
        words = list(base)
        for place in rng.integers(0, 120, rng.integers(0, 5)):
            words[place] = f"x{rng.integers(0, 3)}"
        rows.append((i, " ".join(words[:rng.integers(100, 121)])))
    got = {r[0]: tuple(r)[1:] for r in jaccard.link_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == brute_components(rows)
    longer = jaccard.link_documents(spark.createDataFrame(rows, "doc_id long, text string"), percent=80, shingle=5)
    assert {r[0]: tuple(r)[1:] for r in longer.collect()} == brute_components(rows, 80, 5)
    assert jaccard.link_documents(docs).count() == len(ROWS)
    assert sorted(r.doc_id or 0 for r in jaccard.keep_one_per_group(docs).collect()) == [0, 1, 2, 3, 4, 6]
    assert jaccard.link_documents(empty).count() == 0


def test_corpus_keeps_one_of_copies_with_scattered_edits(spark):
    words = [f"w{i}" for i in range(200)]
    edited = [f"x{i}" if i in (30, 70, 110, 150) else word for i, word in enumerate(words)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(edited))], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()] == [1]
    assert jaccard.keep_one_per_group(docs).count() == 2  # 181 of 213 runs of four words


def test_neighbours_reach_the_recall_of_brute_force(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(3000, 16))
    points[1000:2000] = points[0] + rng.normal(scale=0.01, size=(1000, 16))
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(5000, None), (5100, [0.0] * 16), (5200, [float("nan")] * 16), (5300, [None] * 16)]
    found = defaultdict(list)
    for r in neighbours.nearest_neighbours(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect():
        found[r.query_id].append(r.vec_id)
    assert sorted(found) == list(range(0, 3000, 100))
    hits = 0
    for query, ids in found.items():
        distance = np.sqrt(((points - points[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        hits += len({*np.argsort(distance, kind="stable")[:10].tolist()} & {*ids})
    assert hits >= 0.9 * 10 * len(found)


def test_licences_are_found_by_name_and_by_wording(docs, empty):
    rows = [(1, "Under the MIT License, or apache.license"), (2, "x " + licences.TEMPLATES["bsd"] + " y"), (3, None)]
    got = [tuple(r)[:7] for r in licences.scan_licences(docs.sparkSession.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert got[0] == (1, 7, 2, 2, 5, "apache,mit", "apache,mit")
    assert got[1][2:] == (0, None, None, "", "bsd") and got[2] == (3, 0, 0, None, None, "", "")
    assert licences.scan_licences(empty).count() == 0


def test_a_family_larger_than_a_task_has_the_same_groups(spark, monkeypatch):
    rng = np.random.default_rng(4)
    rows = []
    for i in range(120):  # one large group, and texts around it that share much but are not linked
        words = [f"w{x}" for x in range(120)]
        for place in rng.integers(0, 120, 2 if i % 3 else 9):
            words[place] = f"x{rng.integers(0, 50)}"
        rows.append((i, " ".join(words)))
    monkeypatch.setattr(jaccard, "PART_BYTES", 8000)
    monkeypatch.setattr(jaccard, "LANDMARKS", 2)
    got = jaccard.link_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == brute_components(rows)
    assert len({r.component_id for r in got}) > 5
