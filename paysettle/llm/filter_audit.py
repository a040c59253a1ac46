"""How document filters interact, in every order in which they could be applied.

Which filters a document fails is a mask of five bits.  A mask decides what each step of
each of the 120 orders does with the document, so it stands for one wide integer with a
field for each of the 600 steps.  Adding the integers of a part of the corpus counts all
steps at once; a field is wide enough for any number of documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysettle.llm.words import WHITE_SPACE, byte_table, slices, split_words
from paysettle.sources.store import RunStore
from paysettle.sources.tables import read_table

FILTERS = "ABCDE"
ORDERS = ["".join(order) for order in permutations(FILTERS)]
LEAST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 2
MARKUP = b"#$%&*|"
REPEATED = 1 << FILTERS.index("E")
# A field is two unsigned 64-bit counters: documents removed in the step, and documents
# that fail its filter but were removed earlier.
COUNTERS = 2
_TABLE = byte_table(WHITE_SPACE, lower=False)
_IS_MARKUP = np.isin(np.arange(256), list(MARKUP))


def text_failures(texts: pa.Array) -> np.ndarray:
    """Bits of the filters A to D that each text fails; a null text is empty."""
    words = split_words(texts, _TABLE)
    ends = np.cumsum(words.lengths)
    starts = ends - words.lengths

    def per_text(marks: np.ndarray) -> np.ndarray:
        running = np.concatenate([[0], np.cumsum(marks)])
        return running[ends] - running[starts]

    hashes = words.hashes()
    n_words = np.diff(words.first)
    distinct = np.array([len(np.unique(hashes[a:b])) for a, b in zip(words.first[:-1], words.first[1:])], dtype=np.int64)
    characters = words.lengths - per_text((words.data & 0xC0) == 0x80)
    capitals = per_text((words.data >= 65) & (words.data <= 90))
    fails = [n_words < LEAST_WORDS,
             100 * distinct < LEAST_DISTINCT_PERCENT * n_words,
             100 * capitals > MOST_CAPITALS_PERCENT * characters,
             per_text(_IS_MARKUP[words.data]) > 0]
    return sum(failed.astype(np.int32) << i for i, failed in enumerate(fails))


def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            digests = [hashlib.blake2b((text or "").encode(), digest_size=16).digest()
                       for text in part.column("text").to_pylist()]
            yield pa.record_batch([part.column("doc_id"), part.column("part"),
                                   pa.array(text_failures(part.column("text")), pa.int32()),
                                   pa.array(digests, pa.binary())], names=["doc_id", "part", "fails", "digest"])


@cache
def step_counters(mask: int) -> int:
    """What every step of every order does with a document that fails the filters of ``mask``."""
    fields = np.zeros((len(ORDERS), len(FILTERS), COUNTERS), dtype="<u8")
    for i, order in enumerate(ORDERS):
        failed = [step for step, name in enumerate(order) if mask >> FILTERS.index(name) & 1]
        fields[i, failed[:1], 0] = 1
        fields[i, failed[1:], 1] = 1
    return int.from_bytes(fields.tobytes(), "little")


def unpack(total: int) -> np.ndarray:
    """The counters of a sum, by order, step and kind."""
    raw = total.to_bytes(len(ORDERS) * len(FILTERS) * COUNTERS * 8, "little")
    return np.frombuffer(raw, dtype="<u8").reshape(len(ORDERS), len(FILTERS), COUNTERS).astype(np.int64)


SCHEMA = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
          "good_lost long, toxic_lost long, shapley long")


def _report(masks: pd.DataFrame) -> pd.DataFrame:
    """All steps of one part from its number of documents by mask and label, 128 rows at most."""

    def total(rows: pd.DataFrame) -> np.ndarray:
        return unpack(sum(step_counters(mask) * n for mask, n in zip(rows["fails"].tolist(), rows["n"].tolist())))

    everything = total(masks)
    removed, redundant = everything[..., 0], everything[..., 1]
    name = np.array([[FILTERS.index(f) for f in order] for order in ORDERS])
    shapley = np.bincount(name.ravel(), weights=removed.ravel(), minlength=len(FILTERS)).astype(np.int64)
    # What the last step of an order still removes fails no other filter.
    unique = np.zeros(len(FILTERS), dtype=np.int64)
    unique[name[:, -1]] = removed[:, -1]
    return pd.DataFrame({
        "part": masks["part"].iloc[0],
        "filter_order": np.repeat(ORDERS, len(FILTERS)),
        "step": np.tile(np.arange(1, len(FILTERS) + 1, dtype=np.int32), len(ORDERS)),
        "kept": (int(masks["n"].sum()) - removed.cumsum(axis=1)).ravel(),
        "removed": removed.ravel(), "redundant": redundant.ravel(), "unique_fails": unique[name].ravel(),
        "good_lost": total(masks[masks["good"]])[..., 0].ravel(),
        "toxic_lost": total(masks[masks["toxic"]])[..., 0].ravel(),
        "shapley": shapley[name].ravel()})


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes from ``docs`` (doc_id, text, source) in each order and step.

    A text fails A with under 200 words, B if under half of its words are distinct, C if
    over 2 percent of its characters are capitals A-Z, D if it holds any of ``#$%&*|`` and
    E if a document of smaller doc_id has the same text.  One row per source, order and
    step, with zeros; null sources count as the empty string, null texts as empty ones.
    Documents without an id never fail E and make no other fail it; repeated rows count
    each.  A document without labels is neither good nor toxic; one with several rows of
    ``labels`` (doc_id, quality, toxic) has any label that one of them gives.  Other
    columns are ignored, and no documents give no rows.
    """
    store = RunStore.fresh(docs.sparkSession, "filter-audit")
    known = (labels.filter("doc_id is not null").groupBy("doc_id")
             .agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")))
    marked = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("source", F.lit("")).alias("part"), "text")
              .mapInArrow(_mark, "doc_id long, part string, fails int, digest binary"))
    rows = store.write("documents", marked.join(known, "doc_id", "left").select(
        "doc_id", "part", "fails", "digest", F.coalesce("good", F.lit(False)).alias("good"),
        F.coalesce("toxic", F.lit(False)).alias("toxic")))

    # Of equal texts, those of the smallest id are originals; a repeated row may name several parts.
    kind = ["fails", "good", "toxic"]
    by_id = (rows.filter("doc_id is not null").groupBy("digest", "doc_id", "part", *kind).agg(F.count("*").alias("n"))
             .groupBy("digest", "doc_id", *kind).agg(F.sort_array(F.collect_list(F.struct("part", "n"))).alias("parts")))
    originals = (by_id.groupBy("digest").agg(F.min(F.struct("doc_id", *kind, "parts")).alias("first"))
                 .select("first.*").select(*kind, F.inline("parts"))
                 .union(rows.filter("doc_id is null").select(*kind, "part", F.lit(1).cast("long"))))
    as_copy = F.col("fails").bitwiseOR(F.lit(REPEATED)).alias("fails")
    counts = (rows.select("part", as_copy, "good", "toxic", F.lit(1).cast("long").alias("n"))
              .union(originals.select("part", as_copy, "good", "toxic", -F.col("n")))
              .union(originals.select("part", *kind, "n"))
              .groupBy("part", *kind).agg(F.sum("n").alias("n")))
    return counts.groupBy("part").applyInPandas(_report, SCHEMA)


def run_audit_filters(spark: SparkSession, root: str) -> DataFrame:
    """The audit of all documents of a folder of tables."""
    return audit_filters(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
