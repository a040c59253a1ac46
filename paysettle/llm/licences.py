"""Finding licence texts in documents with a suffix automaton of licence templates.

The automaton recognises every run of words that stands in any template.  A document is
streamed through it once, which gives for each word the longest such run that ends there
(the matching statistics).  Long runs that follow each other in document and template are
chained into the span of one template.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from paysettle.llm.words import slices
from paysettle.sources.tables import read_table

# Names by which texts refer to a licence, and the label each one gives.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Notices by which files refer to common licences, by label, in their public wording.  The whole
# licences lie in ``licence_texts``.
TEMPLATES = {
    "apache": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
        software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR
        CONDITIONS OF ANY KIND, either express or implied.""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met: Redistributions of source code must retain the above
        copyright notice, this list of conditions and the following disclaimer.""",
    "cc": """Licensed under CC BY-NC 4.0""",
    "gpl": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation, either version 3 of the License, or
        (at your option) any later version.""",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
        is hereby granted, provided that the above copyright notice and this permission notice appear in all
        copies.""",
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software""",
    "mpl": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
        MPL was not distributed with this file, You can obtain one at""",
}
CREATIVE_COMMONS_NOTICE = "licensed under a Creative Commons Attribution 4.0 International License"

# Shortest run of words that counts towards a span, and most words that a document may put
# between two runs of a span, or leave out there.
LONG_MATCH = 4
GAP = 12
LEFT_OUT = 60
# Share of a template that a span has to cover; this many words count as a whole template.
COVERED = 0.5
WHOLE = 80
# ASCII letters in lower case; every other ASCII byte but the digits ends a word.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                    for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """The lower-case words of a text: runs of ASCII letters, digits and non-ASCII characters."""
    return (text or "").encode().translate(_WORD_BYTES).split()


def known_templates() -> list[tuple[str, str]]:
    """Labels and texts of the notices and whole licences that come with the library."""
    whole = sorted((file.name, file.read_text()) for file in files(__package__).joinpath("licence_texts").iterdir())
    return [*TEMPLATES.items(), ("cc", CREATIVE_COMMONS_NOTICE),
            *((name.removesuffix(".txt").split("-")[0], text) for name, text in whole)]


class SuffixAutomaton:
    """All runs of words in a set of texts, with the places where each run ends."""

    def __init__(self, texts: list[list[bytes]]):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[set[tuple[int, int]]] = [set()]
        for number, words in enumerate(texts):
            last = 0
            for position, word in enumerate(words):
                last = self._extend(last, word)
                self.ends[last].add((number, position + 1))
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            self.ends[self.link[state]] |= self.ends[state]

    def _state(self, length: int, link: int, following: dict[bytes, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        self.ends.append(set())
        return len(self.next) - 1

    def _extend(self, last: int, word: bytes) -> int:
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        new = None if known is not None else self._state(self.length[last] + 1, 0, {})
        state = last
        while new is not None and state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state < 0:
            return new
        target = self.next[state][word]
        if self.length[target] != self.length[state] + 1:
            target = self._split(state, word, target)
        if new is None:
            return target
        self.link[new] = target
        return new

    def _split(self, state: int, word: bytes, target: int) -> int:
        """Separate the shorter runs of ``target`` that end in more places than the longest."""
        short = self._state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = short
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = short
            state = self.link[state]
        return short

    def find(self, words: list[bytes]) -> int:
        """The state that stands for a run of words of the texts."""
        state = 0
        for word in words:
            state = self.next[state][word]
        return state


class LicenceScanner:
    """Streams documents through the automaton of all phrases and templates."""

    def __init__(self, templates: Iterable[tuple[str, str]]) -> None:
        self.templates = [(label, words_of(text)) for label, text in templates]
        phrases = [(label, words_of(phrase)) for phrase, label in PHRASES.items()]
        self.automaton = SuffixAutomaton([words for _, words in self.templates + phrases])
        named = {self.automaton.find(words): (label, len(words)) for label, words in phrases}
        # A phrase ends wherever its state is the current one or a suffix of it.
        self.phrases: list[list[tuple[str, int]]] = [[] for _ in self.automaton.next]
        for state in sorted(range(1, len(self.phrases)), key=self.automaton.length.__getitem__):
            own = [named[state]] if state in named else []
            self.phrases[state] = own + self.phrases[self.automaton.link[state]]

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, str]], list[tuple[int, int, int, int]]]:
        """Places of phrases (first word, label), and longest matches (start, end, state, length)."""
        following, link, longest = self.automaton.next, self.automaton.link, self.automaton.length
        phrases, places, matches = self.phrases, [], []
        state = length = 0
        for i, word in enumerate(words):
            to = following[state].get(word)
            if to is None:
                if not state:
                    continue
                if length >= LONG_MATCH:
                    matches.append((i - length, i, state, length))
                while to is None and state:
                    state = link[state]
                    length = longest[state]
                    to = following[state].get(word)
                if to is None:
                    continue
            state = to
            length += 1
            if phrases[state]:
                places += [(i + 1 - n, label) for label, n in phrases[state] if n <= length]
        if length >= LONG_MATCH:
            matches.append((len(words) - length, len(words), state, length))
        return places, matches

    def spans(self, matches: list[tuple[int, int, int, int]]) -> list[tuple[str, int, int, float]]:
        """Chain matches into template spans: label, first and last word, covered share of the template."""
        done, chains = [], {}
        for start, end, state, length in matches:
            places: dict[int, list[int]] = {}
            for template, stop in self.automaton.ends[state]:
                if template < len(self.templates):
                    places.setdefault(template, []).append(stop)
            for template, stops in places.items():
                first, last, reached, covered = chains.get(template, (start, start, 0, 0))
                near = covered and start - last <= GAP
                onward = [stop for stop in stops if stop > reached and -GAP <= stop - length - reached <= LEFT_OUT]
                if near and onward:
                    stop = min(onward)
                    chains[template] = first, end, stop, covered + min(length, stop - reached, end - last)
                elif not near or length > covered:  # a shorter run elsewhere in the template is a chance match
                    done.append((template, first, last, covered))
                    chains[template] = start, end, min(stops), length
        done += [(template, first, last, covered) for template, (first, last, _, covered) in chains.items()]
        return sorted((self.templates[t][0], first, last, min(1.0, covered / min(WHOLE, len(self.templates[t][1]))))
                      for t, first, last, covered in done if covered)


@lru_cache(maxsize=1)
def _scanner(templates: tuple[tuple[str, str], ...]) -> LicenceScanner:
    return LicenceScanner(templates)


SCHEMA = ("doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
          "labels string, score double, spans array<struct<label: string, first: long, last: long, covered: double>>")
_SPANS = pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64()), ("last", pa.int64()),
                             ("covered", pa.float64())]))
_TYPES = [pa.int64()] * 5 + [pa.string()] * 2 + [pa.float64(), _SPANS]


def _report(scanner: LicenceScanner, doc_id: int | None, text: str | None) -> tuple:
    words = words_of(text)
    places, matches = scanner.scan(words)
    spans = [span for span in scanner.spans(matches) if span[3] >= COVERED] if matches else []
    named = {label for _, label in places}
    starts = [start for start, _ in places]
    score = max([0.5 * bool(places), *(span[3] for span in spans)])
    return (doc_id, len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted(named)), ",".join(sorted(named | {span[0] for span in spans})), score,
            [dict(zip(("label", "first", "last", "covered"), span)) for span in spans])


def scan_licences(docs: DataFrame, templates: Iterable[tuple[str, str]] | None = None) -> DataFrame:
    """Licence names and texts in every row of ``docs`` (doc_id, text).

    ``n_base`` counts the places of a licence's name and ``base_labels`` the licences
    named; ``labels`` adds those whose wording stands in the text, listed in ``spans`` by
    word.  ``score`` is the largest covered share of a template, at least one half where
    a name stands; of long templates, ``WHOLE`` words count as all.  ``templates`` are pairs of
    label and text, by default ``known_templates()``; every worker holds them in memory.  Null texts are empty; texts without a find have empty labels and a
    score of 0; repeated rows each have a result; other columns are ignored.
    """

    templates = tuple(known_templates() if templates is None else templates)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _scanner(templates)
        for batch in batches:
            for part in slices(batch, "text"):
                rows = map(partial(_report, scanner), part.column("doc_id").to_pylist(), part.column("text").to_pylist())
                yield pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*rows), _TYPES)],
                                      names=["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels",
                                             "labels", "score", "spans"])

    return docs.select("doc_id", "text").mapInArrow(scan, SCHEMA)


def run_scan_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licences in all documents of a folder of tables."""
    return scan_licences(read_table(spark, root, "documents"))
