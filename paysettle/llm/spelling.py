"""Spelling variants: words one letter apart, each led back to its commonest form.

Words that differ by one edit have letter counts at a squared distance of at most two.
The distances between two blocks of words come from one matrix product of their letter
counts, and only pairs within two are compared letter by letter.  A block holds words with
equal numbers of letters from four groups of the alphabet, hence of one length; an edit
leads to the same block or to one of ten neighbours on either side.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysettle.llm import runs
from paysettle.llm.words import slices
from paysettle.sources.store import RunStore
from paysettle.sources.tables import read_table

LEAST_LENGTH = 5
LEAST_OCCURRENCES = 3
FORM_RATIO = 2
# One in so many words of a document loses a letter, chosen by a checksum of document and word.
SLIP_EVERY = 97
# Lower-case letters: a to z and the code points 00C0 to 00FF, all single bytes in Latin-1.
LETTERS = [*range(0x61, 0x7B), *range(0xC0, 0x100)]
LETTER_GROUPS = 4
BLOCK_WORDS = 4096
GUEST_WORDS = 1024
COUNT_BYTES = 1 << 26
_RUN = re.compile("[a-zÀ-ÿ]{%d,}" % LEAST_LENGTH)
_COLUMN = np.zeros(256, dtype=np.int64)
_COLUMN[LETTERS] = np.arange(len(LETTERS))


def document_words(doc_id: int | None, text: str) -> Iterator[tuple[str, int]]:
    """The words of a text, long enough and slips included, with their number."""
    seed = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
    for word, n in Counter(_RUN.findall(text.encode().lower().decode())).items():
        checksum = zlib.crc32(word.encode(), seed)
        if checksum % SLIP_EVERY == 0:
            at = checksum % len(word)
            word = word[:at] + word[at + 1:]
            if len(word) < LEAST_LENGTH:
                continue
        yield word, n


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts, read = Counter(), 0

    def rows() -> pa.RecordBatch:
        return pa.record_batch([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

    for batch in batches:
        for part in slices(batch, "text"):
            for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                for word, n in document_words(doc_id, text or ""):
                    counts[word] += n
            read += part.nbytes
            if read > COUNT_BYTES:
                yield rows()
                counts, read = Counter(), 0
    yield rows()


def letter_counts(words: np.ndarray) -> np.ndarray:
    """One row of letter counts per word, in a type that keeps their products exact."""
    lengths = np.array([len(w) for w in words], dtype=np.int64)
    letters = _COLUMN[np.frombuffer("".join(words).encode("latin-1"), dtype=np.uint8)]
    place = np.repeat(np.arange(len(words)), lengths) * len(LETTERS) + letters
    counts = np.bincount(place, minlength=len(words) * len(LETTERS)).reshape(len(words), -1)
    return counts.astype(np.float32 if lengths.max(initial=0) < 2000 else np.float64)


def close_pairs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of rows of ``a`` and ``b`` at a squared distance of at most two."""
    used = b.any(axis=0)
    one = np.ones((max(len(a), len(b)), 1), dtype=a.dtype)
    # Two more columns carry the squares, so that the product is the distance itself.
    left = np.hstack([a[:, used], (a * a).sum(axis=1, keepdims=True), one[:len(a)]])
    right = np.hstack([-2 * b[:, used], one[:len(b)], (b * b).sum(axis=1, keepdims=True)])
    return np.nonzero(left @ right.T <= 2)


def one_edit(a: str, b: str) -> bool:
    """Whether two different words differ by one inserted, deleted or replaced letter."""
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return len(b) - len(a) < 2 and a[same + (len(a) == len(b)):] == b[same + 1:]


def _search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each block, words near each other or near a guest: their number and the commonest.

    The words at home in a block come before its guests, which may be many and pass in slices.
    """
    block, home, home_n, home_counts = None, None, None, None
    for key, rows in runs.pieces(batches, "block", "part"):
        if key != block:
            block, home, home_n, home_counts = key, np.empty(0, dtype=object), np.empty(0, dtype=np.int64), None
        near = {}

        def found(word: str, other: str, n: int) -> None:
            seen, best = near.get(word, (0, (0, "")))
            near[word] = seen + 1, min(best, (-n, other))

        for start in range(0, len(rows["word"]), GUEST_WORDS):
            words, n = rows["word"][start:start + GUEST_WORDS], rows["n"][start:start + GUEST_WORDS]
            counts = letter_counts(words)
            staying = np.flatnonzero(~rows["guest"][start:start + GUEST_WORDS])
            first_new = len(home)
            if len(staying):
                home, home_n = np.concatenate([home, words[staying]]), np.concatenate([home_n, n[staying]])
                home_counts = counts[staying] if home_counts is None else np.concatenate([home_counts, counts[staying]])
            if home_counts is None:
                break  # the block's words are all at home in other parts
            position = np.full(len(words), len(home))
            position[staying] = np.arange(first_new, len(home))
            for i, j in zip(*(x.tolist() for x in close_pairs(counts, home_counts))):
                if j < position[i] and one_edit(words[i], home[j]):
                    found(words[i], home[j], int(home_n[j]))
                    found(home[j], words[i], int(n[i]))
        if near:
            yield pa.record_batch([pa.array(near.keys(), pa.string()), pa.array([x for x, _ in near.values()], pa.int64()),
                                   pa.array([-n for _, (n, _) in near.values()], pa.int64()),
                                   pa.array([other for _, (_, other) in near.values()], pa.string())],
                                  names=["word", "n_near", "form_n", "form"])


def _letters_of_group(word: Column, group: int) -> Column:
    """How many letters of a word belong to a group of the alphabet."""
    letters = "".join(chr(x) for x in LETTERS if x % LETTER_GROUPS == group)
    return F.length(word) - F.length(F.translate(word, letters, ""))


def _block_steps() -> list[tuple[int, ...]]:
    """Ways from a block to itself and to the ten neighbours in which its words are guests."""
    unit = np.eye(LETTER_GROUPS, dtype=int)
    steps = [0 * unit[0], *unit, *(unit[j] - unit[i] for j in range(LETTER_GROUPS) for i in range(j))]
    return [tuple(step.tolist()) for step in steps]


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, form_n, form) of the ``words`` (word, n) that have near words.

    ``form`` is the commonest near word, of equals the first in code-point order.  A block
    of over ``BLOCK_WORDS`` words is dealt to parts; each word visits the parts after its own.
    """
    groups = F.array(*[_letters_of_group(F.col("word"), g) for g in range(LETTER_GROUPS)])
    placed = words.select("word", "n", groups.alias("own"))
    sizes = placed.groupBy(F.col("own").alias("block")).agg(
        F.ceil(F.count("*") / BLOCK_WORDS).cast("int").alias("parts"))
    steps = F.array(*[F.array(*[F.lit(x) for x in step]) for step in _block_steps()])
    visits = (placed.withColumn("step", F.explode(steps))
              .select("word", "n", "own", F.zip_with("own", "step", lambda a, b: a + b).alias("block"))
              .join(sizes, "block"))
    home = F.when(F.col("own") == F.col("block"), F.pmod(F.xxhash64("word"), F.col("parts")).cast("int"))
    seats = (visits.withColumn("home", home)
             .withColumn("part", F.explode(F.sequence(F.coalesce("home", F.lit(0)), F.col("parts") - 1)))
             .select(F.array_join("block", ",").alias("block"), "part",
                     F.coalesce(F.col("part") != F.col("home"), F.lit(True)).alias("guest"), "word", "n"))
    found = (seats.repartition("block", "part").sortWithinPartitions("block", "part", "guest")
             .mapInArrow(_search_blocks, "word string, n_near long, form_n long, form string"))
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
            .select("word", "n_near", (-F.col("best.less")).alias("form_n"), "best.form"))


def with_roots(words: DataFrame, store: RunStore) -> DataFrame:
    """``words`` (word, form) with ``root``, where following the forms ends; the word itself without a form.

    Each turn doubles the way looked ahead, and a form is at least twice as common as its
    word, so a handful of turns is enough.
    """
    ahead = store.write("ahead-0", words.filter("form is not null").select("word", F.col("form").alias("root")))
    turn, moved = 0, True
    while moved:
        turn += 1
        following = ahead.select(F.col("word").alias("root"), F.col("root").alias("further"))
        step = store.write(f"ahead-{turn}", ahead.join(following, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        moved, ahead = not step.filter("moved").isEmpty(), step.select("word", "root")
    return words.join(ahead, "word", "left").withColumn("root", F.coalesce("root", "word"))


def group_variants(docs: DataFrame) -> DataFrame:
    """The words of ``docs`` (doc_id, text) with the commoner words that they are variants of.

    Words are runs of Latin letters, A-Z in lower case, some with a slip of one letter; those
    of at least five letters that occur three times count.  A word's ``form`` is its commonest
    near word if that is at least twice as common, and ``root`` the end of the way from form to
    form.  Null and empty texts have no words, a null doc_id counts as empty text, repeated rows
    count each, and other columns are ignored.
    """
    store = RunStore.fresh(docs.sparkSession, "spelling")
    words = store.write("words", docs.select("doc_id", "text").mapInArrow(_count_words, "word string, n long")
                        .groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= LEAST_OCCURRENCES))
    common = F.col("form_n") >= FORM_RATIO * F.col("n")
    formed = store.write("forms", words.join(near_words(words), "word", "left").select(
        "word", F.when(common, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, F.col("form_n")).alias("form_n")))
    return with_roots(formed, store).select("word", "form", "root", "n", "n_near", "form_n")


def run_group_variants(spark: SparkSession, root: str) -> DataFrame:
    """Spelling variants in all documents of a folder of tables."""
    return group_variants(read_table(spark, root, "documents"))
