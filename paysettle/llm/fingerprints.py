"""Bottom-k fingerprints of documents.

A fingerprint keeps the k smallest hashes of a text's five-word shingles, and says
whether these are all of them.  Fingerprints of parts merge into that of the whole, and
two of them estimate resemblance, containment and the number of distinct shingles.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysettle.llm.words import WHITE_SPACE, byte_table, shingles, slices, split_words
from paysettle.sources.tables import read_table

SHINGLE = 5
SKETCH = 128
DOCUMENTS_PER_BLOCK = 4096
MOST_BLOCKS = 4096
_TABLE = byte_table(WHITE_SPACE, lower=False)


def sketches(texts: pa.Array, k: int = SKETCH) -> list[np.ndarray]:
    """The k smallest distinct shingle hashes of each text, ascending; one more if there are more."""
    return [hashes[:k + 1] for hashes in shingles(split_words(texts, _TABLE), SHINGLE)]


def encode(sketch: np.ndarray) -> str:
    return base64.b64encode(sketch.astype("<u8").tobytes()).decode()


def decode(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), dtype="<u8")


def merge(a: np.ndarray, b: np.ndarray, k: int = SKETCH) -> np.ndarray:
    """The sketch of two parts together."""
    return np.union1d(a, b)[:k + 1]


def distinct_shingles(sketch: np.ndarray, k: int = SKETCH) -> float:
    """Number of distinct shingles: exact up to k, else estimated from the k-th smallest hash."""
    if len(sketch) <= k:
        return float(len(sketch))
    return (k - 1) / (float(sketch[k - 1]) / 2.0 ** 64)


def resemblance(a: np.ndarray, b: np.ndarray, k: int = SKETCH) -> float:
    """Shared part of all shingles of two texts: 1 for equal sketches, empty ones included."""
    if np.array_equal(a, b):
        return 1.0
    union = merge(a, b, k)[:k]
    shared = np.isin(union, a, assume_unique=True) & np.isin(union, b, assume_unique=True)
    return float(shared.sum() / len(union))


def containment(a: np.ndarray, b: np.ndarray, k: int = SKETCH) -> float:
    """Part of the first text's shingles that the second has too; 1 if the first has none."""
    if not len(a):
        return 1.0
    both = resemblance(a, b, k) * distinct_shingles(merge(a, b, k), k)
    return min(1.0, both / distinct_shingles(a, k))


def fingerprint_documents(docs: DataFrame, k: int = SKETCH) -> DataFrame:
    """``docs`` with ``fingerprint``; null and empty texts have the empty string."""

    @F.pandas_udf("string")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([encode(s) for s in sketches(pa.Array.from_pandas(texts, type=pa.string()), k)])

    return docs.withColumn("fingerprint", fingerprint(F.col("text").cast("string")))


def merge_fingerprints(parts: DataFrame, keys: list[str], k: int = SKETCH) -> DataFrame:
    """One fingerprint per group of ``keys``: that of all its parts together.

    Parts merge within each Arrow batch first, so a large group reaches its last task as
    one row per batch.
    """

    def union(fingerprints: pd.Series) -> str:
        merged = decode("")
        for fingerprint in fingerprints.dropna():
            merged = merge(merged, decode(fingerprint), k)
        return encode(merged)

    def in_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.groupby(keys, dropna=False, as_index=False)["fingerprint"].agg(union)

    def whole(group: pd.DataFrame) -> pd.DataFrame:
        return group[:1].assign(fingerprint=union(group["fingerprint"]))

    parts = parts.select(*keys, "fingerprint")
    return parts.mapInPandas(in_batch, parts.schema).groupBy(*keys).applyInPandas(whole, parts.schema)


def with_next_document(docs: DataFrame) -> DataFrame:
    """Lay ``docs`` (doc_id, text) out so that each row's next one follows it in its partition.

    The order is descending by doc_id, null ids last, equal ids by text; after the last
    comes the first.  Ids are cut into blocks of about ``DOCUMENTS_PER_BLOCK`` rows, one
    partition each.  The first rows of the block that follows are added as guests, so
    that no partition has to look into another.
    """
    lowest = F.lit(-(1 << 63))
    docs = docs.select("doc_id", "text", F.coalesce("doc_id", lowest).alias("_order"))
    blocks = min(MOST_BLOCKS, -(-docs.count() // DOCUMENTS_PER_BLOCK))
    cuts = docs.select(F.percentile_approx("_order", [i / blocks for i in range(1, blocks)], 100 * MOST_BLOCKS)
                       ).first()[0] if blocks > 1 else []
    bounds = F.array(*[F.lit(x) for x in sorted(set(cuts))]).cast("array<long>")
    block = F.size(F.filter(bounds, lambda b: b >= F.col("_order")))
    placed = docs.withColumn("_block", block)
    heads = sorted((r._block, r.head) for r in placed.groupBy("_block").agg(F.max("_order").alias("head")).collect())
    before = {head: heads[i - 1][0] for i, (_, head) in enumerate(heads)}
    host = F.lit(None).cast("int")
    if before:
        pairs = [(F.lit(head).cast("long"), F.lit(block)) for head, block in before.items()]
        host = F.create_map(*[x for pair in pairs for x in pair])[F.col("_order")]
    places = F.array_compact(F.array(
        F.struct(F.col("_block").alias("block"), F.lit(False).alias("guest")),
        F.when(host.isNotNull(), F.struct(host.alias("block"), F.lit(True).alias("guest")))))
    return (placed.withColumn("_place", F.explode(places))
            .select("doc_id", "text", "_order", F.col("_place.block").alias("block"), F.col("_place.guest").alias("guest"))
            .repartitionById(len(cuts) + 1, F.col("block"))
            .sortWithinPartitions("block", "guest", F.desc("_order"), "text")
            .select("doc_id", "text", "block", "guest"))


SCHEMA = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double, n_shingles double")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited copy of it, and compare them.

    In the edited copy the last third of the code points is replaced by as many from the
    start of the next document in descending order of doc_id.  ``near_edited`` and
    ``near_next`` are the resemblance to the edited text and to the next document,
    ``n_shingles`` is the estimated number of distinct shingles.  Null texts are empty;
    repeated rows each have a result; other columns are ignored.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            for part in slices(batch, "text"):
                rows = list(zip(part.column("block").to_pylist(), part.column("guest").to_pylist(),
                                part.column("doc_id").to_pylist(), (t or "" for t in part.column("text").to_pylist()),
                                sketches(part.column("text"))))
                rows = [last, *rows] if last else rows
                last = rows[-1]
                yield _compared([(a, b) for a, b in zip(rows, rows[1:]) if a[0] == b[0] and not a[1]])

    return with_next_document(docs).mapInArrow(compare, SCHEMA)


def _compared(pairs: list[tuple[tuple, tuple]]) -> pa.RecordBatch:
    edited = []
    for (*_, text, _), (*_, following, _) in pairs:
        third = len(text) // 3
        edited.append(text[:len(text) - third] + following[:third])
    of_edited = sketches(pa.array(edited, pa.string()))
    columns = [
        pa.array([a[2] for a, _ in pairs], pa.int64()),
        pa.array([len(a[3]) for a, _ in pairs], pa.int64()),
        pa.array([hashlib.sha256(text.encode()).hexdigest() for text in edited], pa.string()),
        pa.array([encode(a[4]) for a, _ in pairs], pa.string()),
        pa.array([encode(s) for s in of_edited], pa.string()),
        pa.array([resemblance(a[4], s) for (a, _), s in zip(pairs, of_edited)], pa.float64()),
        pa.array([resemblance(a[4], b[4]) for a, b in pairs], pa.float64()),
        pa.array([distinct_shingles(a[4]) for a, _ in pairs], pa.float64()),
    ]
    return pa.record_batch(columns, names=[c.split()[0] for c in SCHEMA.split(", ")])


def run_compare_with_edits(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents of a folder of tables."""
    return compare_with_edits(read_table(spark, root, "documents"))
