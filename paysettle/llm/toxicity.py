"""A toxicity classifier that reads through disguised words.

Writers hide words behind digits and signs (1d!0t), blanks (i d i o t) and repetition
(idiooot).  Such words are decoded: every character stands for some letters or for none,
and the reading that a character language model of the corpus finds most likely is
chosen (Viterbi).  The restored text is then scored by the words and word beginnings
that set toxic documents apart.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysettle.llm.labels import held_out, training_labels
from paysettle.llm.words import Words, byte_table, slices, split_words
from paysettle.sources.store import RunStore
from paysettle.sources.tables import read_table

FOLDS, HELD_OUT_FOLD = 5, 0
# At most about so many labelled documents are learned from, which also bounds the marks.
TRAINING_DOCUMENTS = 20_000
LEAST_DOCUMENTS = 4
# Least log odds ratio, two standard errors down, of a mark; many faint ones would add up in long texts.
LEAST_WEIGHT = 1.5
BEGINNINGS = (4, 5, 6)  # bytes

# What a sign in a word may stand for; the empty reading is a sign put between letters.
READINGS = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g", "@": "a",
    "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "*": "aeiou",
}
FILLERS = " .-_*'"
CHANGE_COST, DROP_COST = 1.0, 0.5  # natural logarithms, per character
# Of a word that ends within a run of single characters. Letters alone do not tell words for
# sure, so the run is read with cheap and with dear ends.
BREAK_COSTS = (0.0, 1.0, 2.0)
PUNCTUATION = ".,;:!?\"'()"  # around words

_LETTERS = [b for b in range(256) if 65 <= b <= 90 or 97 <= b <= 122 or b >= 128]
_LETTER_TABLE = byte_table(bytes(set(range(256)) - set(_LETTERS)), lower=True)
_BLANK_TABLE = byte_table(b"\t\n\x0b\x0c\r ", lower=True)
_SYMBOL = np.zeros(256, dtype=np.int64)  # 1 to 26 for letters, 0 for what stands between words
_SYMBOL[97:123] = _SYMBOL[65:91] = np.arange(1, 27)
_SIGNS = np.zeros(256, dtype=bool)
_SIGNS[[ord(c) for c in {*READINGS, *FILLERS} - {" "}]] = True
_STAND_INS = np.zeros(256, dtype=bool)
_STAND_INS[[ord(c) for c in READINGS]] = True
_LETTER = np.zeros(256, dtype=bool)
_LETTER[97:123] = True


def _count_letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of three characters in a row, over all texts of a task."""
    counts = np.zeros(27 ** 3, dtype=np.int64)
    for batch in batches:
        for part in slices(batch, "text"):
            words = split_words(part.column("text"), _BLANK_TABLE)
            # Blanks before and behind each text keep it apart from its neighbours.
            borders = np.repeat(np.concatenate([[0], np.cumsum(words.lengths)]), 2)
            symbols = np.insert(_SYMBOL[words.data], borders, 0)
            triples = symbols[:-2] * 729 + symbols[1:-1] * 27 + symbols[2:]
            counts += np.bincount(triples, minlength=27 ** 3)
    found = np.flatnonzero(counts)
    yield pa.record_batch([pa.array(found), pa.array(counts[found])], names=["triple", "n"])


def letter_model(docs: DataFrame) -> np.ndarray:
    """Log probability of each letter after two others, counted over every text of ``docs``."""
    counts = np.full(27 ** 3, 0.1)
    for row in docs.select("text").mapInArrow(_count_letters, "triple long, n long").groupBy("triple").agg(
            F.sum("n").alias("n")).collect():  # 27**3 rows at most
        counts[row.triple] += row.n
    counts = counts.reshape(27, 27, 27)
    return np.log(counts / counts.sum(axis=2, keepdims=True))


def restore(word: str, letters: np.ndarray, break_cost: float | None = None) -> str:
    """The most likely plain letters behind a disguised word.

    With a ``break_cost`` they may be several words, which the result separates by blanks;
    each end of a word within the run costs so much.  Signs behind the last letter may be no part of the word.
    """
    # Lattice: for each run of an equal character, its readings and their costs.
    runs: list[tuple[str, int]] = []
    for c in word:
        if runs and runs[-1][0] == c:
            runs[-1] = c, runs[-1][1] + 1
        else:
            runs.append((c, 1))
    last = max((i for i, (c, _) in enumerate(runs) if c.isalpha()), default=len(runs))
    best = {(0, 0): (0.0, "")}
    for i, (c, n) in enumerate(runs):
        readings = []
        if c.isalpha():
            readings = [(c * k, DROP_COST * (n - k)) for k in ((n,) if n < 3 else (1, 2))]
        else:
            readings += [(x * k, CHANGE_COST * n) for x in READINGS.get(c, "") for k in {1, min(n, 2)}]
            if c in FILLERS or not readings:
                readings.append(("", DROP_COST))
            if i > last:
                readings.append(("", 0.0))
        if break_cost is not None:
            if c.isalpha() and n > 1:  # one word ends with the letter that the next one begins with
                readings.append((f"{c} {c}", break_cost + DROP_COST * (n - 2)))
            readings += [(reading + " ", extra + break_cost) for reading, extra in readings if reading]
        following: dict[tuple[int, int], tuple[float, str]] = {}
        for (a, b), (cost, text) in best.items():
            for reading, extra in readings:
                x, y, total = a, b, cost + extra
                for letter in reading:
                    z = int(_SYMBOL[ord(letter)]) if letter.isascii() else 0
                    total -= letters[x, y, z]
                    x, y = y, z
                if (x, y) not in following or total < following[x, y][0]:
                    following[x, y] = total, text + reading
        best = following
    return min((cost - letters[a, b, 0], text) for (a, b), (cost, text) in best.items())[1]


def hidden(word: str, letters: np.ndarray, spaced: bool) -> str:
    """Words that may stand behind a disguised one, without those that it shows anyway."""
    bare = word.strip(PUNCTUATION)
    found = [restore(bare, letters)]
    if spaced:
        found += [x for cost in BREAK_COSTS for x in restore(bare, letters, cost).split()]
    elif (whole := word.lstrip(PUNCTUATION).rstrip(PUNCTUATION.translate({ord(c): None for c in READINGS}))) != bare:
        found.append(restore(whole, letters))
    shown = [] if spaced else "".join(c if c.isalpha() else " " for c in word).split()
    return " ".join(x for x in dict.fromkeys(found) if x not in shown)


def disguised(words: Words) -> np.ndarray:
    """Numbers of blank-separated words that may hide another: a sign between letters, one behind
    a letter that may stand for another, a letter three times in a row, or three or more single
    characters in a row (the first is returned)."""
    data, start, size = words.data, words.start, words.end - words.start
    if len(start) == 0:
        return start
    letter = _LETTER[data]
    sign = _SIGNS[data]
    inner = np.zeros(len(data), dtype=bool)
    # A sign after a letter or sign and before a letter; a leading sign before two letters.
    inner[1:-1] = sign[1:-1] & letter[2:] & (letter[:-2] | sign[:-2])
    inner[:-2] |= sign[:-2] & letter[1:-1] & letter[2:]
    inner[2:] |= letter[2:] & (data[2:] == data[1:-1]) & (data[1:-1] == data[:-2])
    inner[1:] |= _STAND_INS[data[1:]] & letter[:-1]
    hits = np.searchsorted(start, np.flatnonzero(inner), side="right") - 1
    single = np.zeros(len(start) + 2, dtype=bool)
    single[1:-1] = (size == 1) & (letter[start] | sign[start])
    spaced = np.flatnonzero(single[1:-1] & ~single[:-2])
    spaced = spaced[spaced + 2 < len(start)]
    spaced = spaced[single[spaced + 2] & single[spaced + 3]]
    return np.union1d(hits, spaced)


@dataclass(frozen=True)
class Marks:
    """Hashes of words and word beginnings, ascending, with the evidence each one gives."""

    hashes: np.ndarray
    weights: np.ndarray


class Reader:
    """Restores texts and hashes their words; one per task."""

    def __init__(self, letters: np.ndarray):
        self.hidden = lru_cache(maxsize=200_000)(lambda word, spaced: hidden(word, letters, spaced))

    def hidden_words(self, texts: pa.Array) -> tuple[np.ndarray, list[str]]:
        """Restored words of a slice of texts, and the text that each one is from."""
        words = split_words(texts, _BLANK_TABLE)
        numbers = disguised(words)
        owners = np.searchsorted(words.first, numbers, side="right") - 1
        found = []
        raw, start, end = words.data, words.start, words.end
        for number, owner in zip(numbers.tolist(), owners.tolist()):
            stop = number + 1
            spaced = bool(end[number] - start[number] == 1)
            if spaced:
                last = words.first[owner + 1]
                while stop < last and end[stop] - start[stop] == 1:
                    stop += 1
                spelled = raw[start[number:stop]].tobytes()
            else:
                spelled = raw[start[number]:end[number]].tobytes()
            found.append(self.hidden(spelled.decode(errors="replace"), spaced))
        return owners, found

    def marks(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(text, hash) of every word and word beginning, disguised words restored."""
        owners, found = self.hidden_words(texts)
        out = []
        for column, owner in ((texts, None), (pa.array(found, pa.string()), owners)):
            words = split_words(column, _LETTER_TABLE)
            of = np.repeat(np.arange(len(column)), np.diff(words.first))
            of = of if owner is None else owner[of]
            hashes = [words.hashes()]
            for k in BEGINNINGS:
                long = words.end - words.start > k
                hashes.append(Words(words.data, words.start[long], words.start[long] + k, words.first).hashes()
                              ^ np.uint64(k))
                out.append((of[long], hashes[-1]))
            out.append((of, hashes[0]))
        return np.concatenate([a for a, _ in out]), np.concatenate([b for _, b in out])

    def evidence(self, texts: pa.Array, marks: Marks) -> np.ndarray:
        """Evidence of toxicity in each text: the logarithm of the summed weights of its marks."""
        owners, hashes = self.marks(texts)
        known = _filter(marks.hashes)[(hashes >> np.uint64(44)).astype(np.int64)]
        owners, hashes = owners[known], hashes[known]
        at = np.minimum(np.searchsorted(marks.hashes, hashes), max(len(marks.hashes) - 1, 0))
        hit = marks.hashes[at] == hashes if len(marks.hashes) else np.zeros(0, dtype=bool)
        return np.log1p(np.bincount(owners[hit], weights=marks.weights[at[hit]], minlength=len(texts)))


def _filter(hashes: np.ndarray) -> np.ndarray:
    """Which leading 20 bits occur among the marks: most words are ruled out by one look."""
    table = np.zeros(1 << 20, dtype=bool)
    table[(hashes >> np.uint64(44)).astype(np.int64)] = True
    return table


def _count_marks(letters: np.ndarray) -> Callable:
    """For each mark, the number of toxic and of clean documents that have it, by batch."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(letters)
        for batch in batches:
            found = {0: [np.empty(0, dtype=np.uint64)], 1: [np.empty(0, dtype=np.uint64)]}
            for part in slices(batch, "text"):
                labels = part.column("label").to_numpy()
                owners, hashes = reader.marks(part.column("text"))
                order = np.lexsort((hashes, owners))
                owners, hashes = owners[order], hashes[order]
                new = np.ones(len(hashes), dtype=bool)
                new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
                for label in (0, 1):
                    found[label].append(hashes[new & (labels[owners] == label)])
            for label, lists in found.items():
                hashes, n = np.unique(np.concatenate(lists), return_counts=True)
                zero = np.zeros_like(n)
                yield pa.record_batch([pa.array(hashes.view(np.int64)), pa.array(n if label else zero),
                                       pa.array(zero if label else n)], names=["mark", "toxic", "clean"])
    return count


@dataclass(frozen=True)
class ToxicityModel:
    letters: np.ndarray
    marks: Marks
    slope: float
    intercept: float

    def score(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * evidence + self.intercept, -30, 30)))


def logistic_line(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3) -> tuple[float, float]:
    """Slope and intercept of a ridge-regularised logistic regression of 0/1 labels on one number."""
    rows = np.column_stack([x, np.ones_like(x)])
    weights = np.zeros(2)
    penalty = np.diag([ridge * max(len(y), 1)] * 2) / 10
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        gradient = rows.T @ (p - y) + penalty @ weights
        curvature = (rows * (p * (1 - p))[:, None]).T @ rows + penalty
        weights -= np.linalg.solve(curvature + 1e-9 * np.eye(2), gradient)
    return float(weights[0]), float(weights[1])


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from the labels (doc_id, toxic) of about ``TRAINING_DOCUMENTS`` rows not held out.

    A mark gives the square of its log odds ratio's lower end as evidence, if that end is
    above ``LEAST_WEIGHT``.  The letter model is counted over all of ``docs``.
    """
    letters = letter_model(docs)
    wanted = training_labels(labels, "toxic", FOLDS, HELD_OUT_FOLD, TRAINING_DOCUMENTS)
    store = RunStore.fresh(docs.sparkSession, "toxicity")
    texts = store.write("training", docs.select("doc_id", "text").filter("text is not null")
                        .join(F.broadcast(wanted), "doc_id").select("text", "label"))
    sizes = {r.label: r.n for r in texts.groupBy("label").agg(F.count("*").alias("n")).collect()}
    toxic, clean = (sizes.get(1, 0), sizes.get(0, 0))
    counts = texts.mapInArrow(_count_marks(letters), "mark long, toxic long, clean long").groupBy("mark").agg(
        F.sum("toxic").alias("a"), F.sum("clean").alias("b")).filter(F.col("a") >= LEAST_DOCUMENTS)
    a, b = F.col("a") + 0.5, F.col("b") + 0.5
    weight = F.log(a / (toxic + 1)) - F.log(b / (clean + 1)) - 2 * F.sqrt(1 / a + 1 / b)
    best = (counts.withColumn("weight", weight).filter(F.col("weight") > LEAST_WEIGHT)
            .select("mark", "weight").toPandas())
    hashes = best["mark"].to_numpy(dtype=np.int64).view(np.uint64)
    order = np.argsort(hashes)
    marks = Marks(hashes[order], best["weight"].to_numpy(dtype=np.float64)[order] ** 2)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(letters)
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.record_batch([pa.array(reader.evidence(part.column("text"), marks)),
                                       part.column("label").cast(pa.int64())], names=["evidence", "label"])

    seen = texts.mapInArrow(weigh, "evidence double, label long").toPandas()
    slope, intercept = logistic_line(seen["evidence"].to_numpy(), seen["label"].to_numpy()) if len(seen) else (0.0, -1.0)
    return ToxicityModel(letters, marks, slope, intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score``, the probability that the whole text is toxic.

    Null and empty texts have the score of a text without evidence.
    """

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        reader = Reader(model.letters)
        for texts in batches:
            batch = pa.record_batch([texts], names=["text"])
            scores = [model.score(reader.evidence(part.column("text"), model.marks)) for part in slices(batch, "text")]
            yield pa.array(np.concatenate(scores) if scores else np.empty(0))

    return docs.withColumn("score", score(F.col("text").cast("string")))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that the classifier, learned from ``labels``, calls toxic."""
    scored = score_toxicity(docs.select(F.struct("*").alias("row"), "text"), learn_toxicity(docs, labels))
    return scored.filter("score < 0.5").select("row.*")


def run_score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all documents of a folder of tables; repeated rows each have a result."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, learn_toxicity(docs, read_table(spark, root, "labels")))
    return scored.select("doc_id", held_out(FOLDS, HELD_OUT_FOLD).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
