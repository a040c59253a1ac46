"""Whole licences, parts of them and usual notices in documents."""

import random
import re

from paysettle.llm import licences

TEXTS = {label: text for label, text in licences.known_templates() if len(text) > 600}


def labels_of(spark, texts):
    rows = licences.scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    return [r.labels for r in sorted(rows, key=lambda r: r.doc_id)]


def test_parts_without_a_name_are_labelled(spark):
    mit, bsd = TEXTS["mit"], TEXTS["bsd"]
    assert labels_of(spark, [
        bsd[bsd.index("2. Redistributions"):],
        mit[mit.index("The above copyright"):],
        "Our photos are licensed under a Creative Commons Attribution 4.0 International License.",
        "Our parts are licensed under a contract with the supplier, and this list of conditions and the price are his.",
    ]) == ["bsd", "mit", "cc", ""]


def test_edited_licences_keep_their_label(spark):
    rng, edited = random.Random(5), []
    for text in TEXTS.values():
        words = text.split()
        for place in range(rng.randrange(15), len(words), 15):
            words[place] = "edited"
        edited.append(" ".join(words))
    for label, found in zip(TEXTS, labels_of(spark, edited)):
        assert label in found.split(",")


def test_places_of_names_equal_a_plain_search(spark):
    rng = random.Random(6)
    parts = ["MIT", "License", "license", "apache", "GENERAL", "public", "general", "é", "mit2", "-", "\n"]
    texts = [" ".join(rng.choices(parts, k=400)) for _ in range(40)] + ["", None, "MIT License " * 20000]
    rows = licences.scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for r in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (texts[r.doc_id] or "").lower())
        places = [(i, label) for phrase, label in licences.PHRASES.items() for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (
            len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})))
