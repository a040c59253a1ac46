"""Packing documents into fixed-length training sequences by Karmarkar-Karp differencing.

A task packs the documents it reads, a bounded group at a time, so nothing is shuffled.
Whole windows are cut off long documents first.  What is left is spread over the fewest
windows that can hold it: differencing starts with one partial partition per piece and
merges the two most uneven ones with their imbalances opposed, which ends in windows of
nearly equal length.  If one is too long, the number of windows rises.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from paysettle.llm.tokens import word_encoder
from paysettle.llm.words import slices
from paysettle.sources.tables import read_table

WINDOW = 4096
GROUP_WINDOWS = 64
# A group is filled a little below its capacity, since windows are only nearly equal.
GROUP_ROOM = 1 / 256
MOST_PADDING = 0.02
MOST_CUTS = 48
END_OF_DOCUMENT = 2
Piece = tuple[int, int, int]
SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")
_ARROW = pa.schema([(name.split()[0], pa.int64()) for name in SCHEMA.split(", ")])


def differencing(sizes: list[int], windows: int) -> list[list[int]]:
    """Split items into ``windows`` groups of nearly equal total; returns item numbers."""
    if not sizes:
        return [[] for _ in range(windows)]
    # A partition is (minus its spread, tie break, windows from fullest to emptiest).
    heap = [(-size, i, [(size, (i, None))] + [(0, None)] * (windows - 1)) for i, size in enumerate(sizes)]
    if windows == 1:
        return [list(range(len(sizes)))]
    heapq.heapify(heap)
    tie = len(sizes)
    while len(heap) > 1:
        left, right = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        merged = []
        for (a, items_a), (b, items_b) in zip(left, reversed(right)):
            items = items_b if items_a is None else items_a if items_b is None else (items_a, items_b)
            merged.append((a + b, items))
        merged.sort(key=itemgetter(0), reverse=True)
        heapq.heappush(heap, (merged[-1][0] - merged[0][0], tie, merged))
        tie += 1
    return [_items(tree) for _, tree in heap[0][2]]


def _items(tree: tuple | None) -> list[int]:
    """The item numbers in a tree of merged windows."""
    found, stack = [], [tree] if tree is not None else []
    while stack:
        left, right = stack.pop()
        if right is None:
            found.append(left)
        else:
            stack += [left, right]
    return found


def level(pieces: list[Piece], capacity: int) -> list[list[Piece]]:
    """Pack pieces (document, start, length) into windows of at most ``capacity``.

    The number of windows starts at the fewest possible and rises while one of them exceeds
    the capacity.  Where another window would leave more than ``MOST_PADDING`` of the space
    empty, the excess is first cut off and takes part in the next differencing as a piece.
    """
    total = sum(length for _, _, length in pieces)
    count, cuts = -(-total // capacity), 0
    while True:
        groups = [[pieces[i] for i in group] for group in differencing([length for _, _, length in pieces], count)]
        if all(sum(length for _, _, length in group) <= capacity for group in groups):
            return [_joined(group) for group in groups if group]
        if (count + 1) * capacity * (1 - MOST_PADDING) <= total or cuts == MOST_CUTS:
            count += 1
        else:
            cuts += 1
            pieces = [piece for group in groups for piece in _without_excess(group, capacity)]


def _without_excess(window: list[Piece], capacity: int) -> list[Piece]:
    """The pieces of a window, the longest one cut so that the others would fit."""
    excess = sum(length for _, _, length in window) - capacity
    if excess <= 0:
        return window
    doc, start, length = longest = max(window, key=lambda piece: piece[2])
    kept = length - excess if excess < length else length // 2
    return [*(piece for piece in window if piece is not longest), (doc, start, kept), (doc, start + kept, length - kept)]


def _joined(window: list[Piece]) -> list[Piece]:
    """The pieces of a window in order, those that follow each other in a document as one."""
    joined = []
    for doc, start, length in sorted(window):
        if joined and joined[-1][0] == doc and sum(joined[-1][1:]) == start:
            joined[-1] = (doc, joined[-1][1], joined[-1][2] + length)
        else:
            joined.append((doc, start, length))
    return joined


class _Packer:
    """Collects pieces until a group of windows is full and numbers the sequences of one task."""

    def __init__(self, capacity: int, next_sequence: int):
        self.capacity, self.next_sequence = capacity, next_sequence
        self.group = int(GROUP_WINDOWS * capacity * (1 - GROUP_ROOM))
        self.documents: list[tuple[int | None, bytes]] = []
        self.pieces: list[Piece] = []
        self.waiting = 0

    def add(self, doc_id: int | None, ids: bytes) -> Iterator[tuple]:
        total, start = len(ids) // 4, 0
        while total - start >= self.capacity:
            yield from self._sequence([(doc_id, ids, start, self.capacity)])
            start += self.capacity
        while start < total:
            fits = min(total - start, self.group - self.waiting)
            self.documents.append((doc_id, ids))
            self.pieces.append((len(self.documents) - 1, start, fits))
            self.waiting += fits
            start += fits
            if self.waiting == self.group:
                yield from self.flush()

    def flush(self) -> Iterator[tuple]:
        if self.pieces:
            for window in level(self.pieces, self.capacity):
                yield from self._sequence([(*self.documents[doc], start, length) for doc, start, length in window])
        self.documents, self.pieces, self.waiting = [], [], 0

    def _sequence(self, parts: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc_id, ids, start, length in parts:
            crc = zlib.crc32(memoryview(ids)[4 * start:4 * (start + length)])
            yield doc_id, start, length, crc, len(ids) // 4, self.next_sequence, offset
            offset += length
        self.next_sequence += 1


def pack_documents(docs: DataFrame, tokenizer: str | None = None, window: int = WINDOW) -> DataFrame:
    """Pack every document of ``docs`` (doc_id, text) into sequences of at most ``window`` ids.

    A document is its token ids and an end-of-document id; an empty or null text is the
    end id alone, a null doc_id stays null and repeated rows are packed each on their
    own.  Other columns are ignored.  One row per piece: the document, the piece's start
    in it, length and CRC-32, the document's length, and the piece's place in its
    sequence.  Sequence ids are unique but not dense.  A full group aims
    at ``MOST_PADDING`` of empty space at most; many pieces of one length can leave a little
    more, as can the last group of a task.
    """
    end = END_OF_DOCUMENT.to_bytes(4, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        packer = _Packer(window, TaskContext.get().partitionId() << 40)
        for batch in batches:
            for part in slices(batch, "text"):
                texts = [text or "" for text in part.column("text").to_pylist()]
                rows = [row for doc_id, ids in zip(part.column("doc_id").to_pylist(), encoder.encode(texts))
                        for row in packer.add(doc_id, ids + end)]
                yield _batch(rows)
        yield _batch(list(packer.flush()))
        encoder.forget()

    return docs.select("doc_id", "text").mapInArrow(pack, SCHEMA)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(_ARROW)
    return pa.record_batch([pa.array(column, pa.int64()) for column in columns], schema=_ARROW)


def run_pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents of a folder of tables, packed."""
    return pack_documents(read_table(spark, root, "documents"))
