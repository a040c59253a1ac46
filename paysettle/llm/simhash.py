"""Near-duplicates by SimHash: documents whose 64-bit fingerprints differ in at most three bits.

Three bits lie in at most three of eight bytes, so two linked fingerprints share at least
five bytes in place.  An inverted index lists the fingerprints by bytes and positions.
Lists of single bytes would each hold a 256th of the corpus; instead an entry names four
positions, chosen so that any five shared bytes include the four of one entry.  Within a
list the shared bytes of each pair are counted, and pairs with five or more are verified.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysettle.llm import runs
from paysettle.llm.components import connected_components
from paysettle.llm.words import slices
from paysettle.sources.store import RunStore
from paysettle.sources.tables import read_table

SHINGLE = 3
SEED = 42
MOST_BITS = 3
LEAST_BYTES = 8 - MOST_BITS
# Longer lists are split by a fifth byte, which leaves 24 bits free: 2**24 fingerprints at most.
LIST_LENGTH = 8192


def _entries() -> list[tuple[int, ...]]:
    """Fourteen sets of four positions: any five of the eight positions hold one of them.

    Numbered in binary, four positions form a set if they cancel out bit by bit.
    """
    return [(a, b, c, a ^ b ^ c) for a in range(8) for b in range(a + 1, 8) for c in range(b + 1, 8) if a ^ b ^ c > c]


def _mask(positions: tuple[int, ...]) -> int:
    """The bytes at these positions as a signed 64-bit mask."""
    mask = sum(0xFF << 8 * p for p in positions)
    return mask - (1 << 64) if mask >> 63 else mask


ENTRIES = _entries()


def fingerprint(text: str | None) -> int:
    """The SimHash of a text's hashed three-word shingles; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    last = ends[SHINGLE - 1:] or ends[-1:]
    hashes = array("Q", [xxhash.xxh64_intdigest(joined[a:b - 1], SEED) for a, b in zip([0, *ends], last)])
    bits = np.unpackbits(np.frombuffer(hashes, dtype=np.uint8).reshape(-1, 8), axis=1)
    return int(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)).view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            found = np.array([fingerprint(text) for text in part.column("text").to_pylist()], dtype=np.uint64)
            yield pa.record_batch([part.column("doc_id"), pa.array(found.view(np.int64))], names=["doc_id", "node"])


def spanning_links(fingerprints: np.ndarray) -> list[tuple[int, int]]:
    """Links that hold together each group of near fingerprints, one less than its members."""
    links, left = [], fingerprints
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            own = reached.pop()
            differing = left ^ own
            shared = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
            near = np.flatnonzero(shared >= LEAST_BYTES)
            near = near[np.bitwise_count(differing[near]) <= MOST_BITS]
            if len(near):
                links += [(own, other) for other in left[near]]
                reached += list(left[near])
                left = np.delete(left, near)
    return links


def _search_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    links = []

    def rows() -> pa.RecordBatch:
        a, b = np.array(links, dtype=np.uint64).reshape(-1, 2).view(np.int64).T
        return pa.record_batch([pa.array(a), pa.array(b)], names=["a", "b"])

    for _, columns in runs.whole(batches, "entry", "extra", "shared"):
        links += spanning_links(columns["node"].view(np.uint64))
        if len(links) > 1 << 16:
            yield rows()
            links = []
    yield rows()


def near_fingerprints(nodes: DataFrame) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints ``node`` with at most three differing bits."""
    places = F.array(*[F.struct(F.lit(i).alias("entry"), F.lit(_mask(p)).alias("mask")) for i, p in enumerate(ENTRIES)])
    listed = (nodes.select("node", F.inline(places))
              .select("node", "entry", "mask", F.col("node").bitwiseAND(F.col("mask")).alias("shared")))
    lengths = listed.groupBy("entry", "shared").agg(F.count("*").alias("length")).filter("length > 1")
    # Of the four positions that an entry leaves open, a linked pair shares one more.
    extra = F.array(*[F.lit(_mask((p,))) for p in range(8)])
    finer = F.filter(extra, lambda byte: byte.bitwiseAND(F.col("mask")) == 0)
    none = F.array(F.lit(0).cast("long"))
    return (listed.join(lengths, ["entry", "shared"])
            .withColumn("extra", F.explode(F.when(F.col("length") > LIST_LENGTH, finer).otherwise(none)))
            .select("entry", "extra", F.col("node").bitwiseAND(F.col("mask").bitwiseOR(F.col("extra"))).alias("shared"), "node")
            .repartition("entry", "extra", "shared").sortWithinPartitions("entry", "extra", "shared")
            .mapInArrow(_search_lists, "a long, b long"))


def link_near_duplicates(docs: DataFrame) -> DataFrame:
    """Fingerprint the rows of ``docs`` (doc_id, text) and group them by links.

    Words are lower-cased in A-Z only.  Returns doc_id, ``fingerprint`` as 16 hexadecimal
    digits and ``component_id``, the smallest doc_id reachable by links.  A text of one or two
    words is one shingle.  Null and empty texts have fingerprint zero and link like any other.
    Rows without a doc_id have a fingerprint, but link nothing and have no component.  Repeated
    rows are all returned; other columns are ignored.
    """
    store = RunStore.fresh(docs.sparkSession, "simhash")
    prints = store.write("fingerprints", docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                         .mapInArrow(_fingerprints, "doc_id long, node long"))
    nodes = store.write("nodes", prints.filter("doc_id is not null").groupBy("node").agg(F.min("doc_id").alias("first")))
    links = store.write("links", near_fingerprints(nodes.select("node")).distinct())
    grouped = nodes.join(connected_components(links, store), "node", "left").withColumn("root", F.coalesce("root", "node"))
    groups = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    component = grouped.join(groups, "root").select("node", "component_id")
    return (prints.join(component, "node", "left")
            .select("doc_id", F.lower(F.lpad(F.hex("node"), 16, "0")).alias("fingerprint"),
                    F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")))


def run_link_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicates among all documents of a folder of tables."""
    return link_near_duplicates(read_table(spark, root, "documents"))
