"""Inputs that once gave wrong results. All texts and vectors here are made up for the test."""

from __future__ import annotations

import os

import numpy as np
from hypothesis import given, settings, strategies as st
from tokenizers import Tokenizer

from paysettle.llm import mixing, neighbours, tokens, toxicity
from paysettle.llm.tokens import WORD_TOKENIZER, word_encoder


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="İıIéÉßñŁ̇́aZ,.!'\") \n(-5", max_size=30))
def test_ids_are_those_of_the_tokenizer(text):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER))
    for whole in (text, f"Sayin ALİ, {text}"):
        (found,) = word_encoder().encode([whole])
        assert np.frombuffer(found, dtype="<u4").tolist() == tokenizer.encode(whole, add_special_tokens=False).ids


def test_the_words_met_first_are_kept_for_later_texts(monkeypatch):
    monkeypatch.setattr(tokens, "KEPT_WORDS", 2)
    encoder = tokens.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER))
    first, second = encoder.encode(["river"]), encoder.encode(["Stone, river lantern"])
    encoder.forget()
    assert len(encoder.known) == 2 and encoder.known["river"] == first[0]
    assert encoder.encode(["Stone, river lantern"]) == second


def test_columns_named_like_the_mix_stay(spark):
    names = ["_from", "_s", "_source", "_before", "_whole", "_rest", "_shard", "kept_0", "n"]
    docs = spark.createDataFrame([(i, "some words here " * 9, "ab"[i % 2], *range(9)) for i in range(6)],
                                 ["doc_id", "text", "source", *names])
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == 6 and all(tuple(r[n] for n in names) == tuple(range(9)) for r in rows)
    assert mixing.mixed_texts(docs).columns == docs.columns


def test_letter_model_does_not_depend_on_the_layout(spark):
    docs = spark.createDataFrame([("abc",), ("xyz",), (None,), ("",), ("b c",)] * 4, "text string")
    assert (toxicity.letter_model(docs.coalesce(1)) == toxicity.letter_model(docs.repartition(7))).all()


def test_recall_within_a_large_group_of_near_copies(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(9000, 32))
    points[::3] = points[0] + rng.normal(size=(3000, 32)) * 0.0001
    found = neighbours.nearest_neighbours(spark.createDataFrame(
        [(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")).collect()
    hits = {}
    for r in found:
        hits.setdefault(r.query_id, set()).add(r.vec_id)
    recall = {}
    for q in range(0, 9000, 100):
        distance = ((points - points[q]) ** 2).sum(axis=1)
        distance[q] = np.inf
        recall[q] = len(hits[q] & set(np.argsort(distance)[:10].tolist())) / 10
    assert np.mean(list(recall.values())) >= 0.9
    assert np.mean([x for q, x in recall.items() if q % 3 == 0]) >= 0.9
