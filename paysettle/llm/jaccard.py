"""Exact Jaccard join of documents on word n-grams, and the groups that its links form.

The shingles of a document are hashed into groups.  The group counts are a point: two
documents share at most the sum of the smaller counts, and a document shares with any in a
box of points at most the sum of the smaller of its counts and the box's upper corner.
This bound prunes a tree whose leaves are boxes; what survives is verified on the full
shingle sets.

A tree over unrelated documents would be searched in vain, so documents first have to meet.
A set that differs from another in at most d shingles has, among more than d hash ranges,
one with exactly the same content.  Each range's content is a key.  Sets that share a key
and that their counts allow to be linked are joined into families, so every link lies within
one.  The full sets of a family travel once, to one task.

Equal sets are one node throughout, so copies are never paired.  The search follows links
from set to set and returns one link less than a group has members.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysettle.llm import runs
from paysettle.llm.components import connected_components
from paysettle.llm.words import WHITE_SPACE, byte_table, mix, shingles, slices, split_words
from paysettle.sources.store import RunStore
from paysettle.sources.tables import read_table

SHINGLE = 4
PERCENT = 85
CLASS_RATIO = 1.6
# Node ids sent to every task at once, 16 bytes each; a larger table is joined by shuffle.
BROADCAST_NODES = 1_000_000
LEAF = 32
# Shingle sets that one task searches at once; a larger family is dealt to several parts.
PART_BYTES = 1 << 24
LANDMARKS = 64
# Sets of one key whose counts are compared; more are taken for one family as they are.
MEETING_SETS = 1 << 17
VERIFIED_HASHES = 1 << 19
JOINED = -1  # in place of a set size: the sets are one family without a look at their counts
_TABLE = byte_table(WHITE_SPACE, lower=True)


def _class_edges() -> np.ndarray:
    """Lower ends of the size classes, each about ``CLASS_RATIO`` times the one before."""
    edges = [1]
    while edges[-1] < 1 << 40:
        edges.append(max(edges[-1] + 1, int(edges[-1] * CLASS_RATIO)))
    return np.array(edges)


_EDGES = _class_edges()


def _classes(n: int, percent: int) -> list[int]:
    """Size classes in which a set of ``n`` meets partners: its own, and the next if one is in reach."""
    own = int(np.searchsorted(_EDGES, n, side="right")) - 1
    reach = 100 * n // percent
    return [own, *(c for c in range(own + 1, len(_EDGES)) if _EDGES[c] <= reach)] if reach > n else [own]


def _ranges(size_class: int, percent: int) -> tuple[int, int]:
    """Most shingles in which two linked sets of a class can differ, and its number of hash ranges."""
    largest = int(_EDGES[size_class + 1]) - 1
    differ = 2 * largest * (100 - percent) // (100 + percent)
    return differ, differ + 1 + (1 + differ // 16 if differ > 3 else 0)


def node_of(hashes: np.ndarray) -> int:
    """The id of a shingle set, a signed 64-bit hash of its members; 0 for the empty set."""
    return int(mix(hashes).sum().astype(np.uint64).view(np.int64)) if len(hashes) else 0


def meeting_keys(hashes: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Keys of which two linked, different sets have at least one in common."""
    running = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(mix(hashes), out=running[1:])
    keys = [np.empty(0, dtype=np.uint64)]
    for size_class in _classes(len(hashes), percent) if len(hashes) else []:
        differ, ranges = _ranges(size_class, percent)
        if not differ:
            continue  # linked sets of this class are equal
        at = _cuts(hashes, ranges)
        content = running[at[1:]] - running[at[:-1]]
        own = mix(content + mix(np.arange(ranges, dtype=np.uint64) + np.uint64(size_class << 32)))
        filled = at[1:] > at[:-1]
        # An empty range counts only if all ranges that are sure to agree could be empty.
        keys.append(own[filled] if ranges - filled.sum() < ranges - differ else own)
    return np.concatenate(keys)


def _cuts(hashes: np.ndarray, ranges: int) -> np.ndarray:
    """Positions that cut ascending hashes into equal ranges of the hash space."""
    inner = (np.arange(1, ranges) * (2.0 ** 64 / ranges)).astype(np.uint64)
    return np.concatenate([[0], np.searchsorted(hashes, inner), [len(hashes)]])


def _each_set(batches: Iterator[pa.RecordBatch], shingle: int, *columns: str) -> Iterator[list[tuple]]:
    """Slices of the input as rows of the given columns and the text's shingle hashes."""
    for batch in batches:
        for part in slices(batch, "text"):
            yield list(zip(*(part.column(c).to_pylist() for c in columns),
                           shingles(split_words(part.column("text"), _TABLE), shingle)))


def group_counts(hashes: np.ndarray, shingles_per_group: int) -> np.ndarray:
    """The point of a shingle set: how many of its shingles fall into each range of hashes.

    The number of groups is a power of two that follows the size of the set.  Texts have
    under 2**31 bytes, so no group holds more than a two-byte number.
    """
    bits = min(12, max(3, (len(hashes) // shingles_per_group).bit_length()))
    return np.bincount((hashes >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits).astype("<u2")


def same_groups(counts: list[np.ndarray]) -> np.ndarray:
    """Points over the same groups, those of the coarsest one: neighbouring groups are added up."""
    groups = min(map(len, counts))
    return np.array([c if len(c) == groups else c.reshape(groups, -1).sum(axis=1, dtype=c.dtype) for c in counts])


def _count_sets(shingle: int) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _each_set(batches, shingle, "doc_id"):
            yield pa.record_batch(
                [pa.array([r[0] for r in rows], pa.int64()), pa.array([len(r[1]) for r in rows], pa.int64()),
                 pa.array([node_of(r[1]) for r in rows], pa.int64()),
                 pa.array([group_counts(r[1], 4).tobytes() for r in rows], pa.binary())],
                names=["doc_id", "n_shingles", "node", "counts"])
    return count


def _post_keys(percent: int, shingle: int) -> Callable:
    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()  # a copy adds nothing; the ids of one task's documents fit its memory
        for rows in _each_set(batches, shingle):
            keys, nodes, sizes = [np.empty(0, dtype=np.uint64)], [np.empty(0, dtype=np.int64)], [np.empty(0, dtype=np.int64)]
            for (hashes,) in rows:
                if (node := node_of(hashes)) not in seen:
                    seen.add(node)
                    keys.append(meeting_keys(hashes, percent))
                    nodes.append(np.full(len(keys[-1]), node))
                    sizes.append(np.full(len(keys[-1]), len(hashes)))
            yield pa.record_batch([pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(nodes)),
                                   pa.array(np.concatenate(sizes))], names=["key", "node", "n"])
    return post


def _keep_sets(shingle: int) -> Callable:
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _each_set(batches, shingle, "node", "family"):
            rows = [r for r in rows if node_of(r[2]) == r[0]]  # another text may have the same doc_id
            yield pa.record_batch([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()),
                                   pa.array([r[2].tobytes() for r in rows], pa.binary())], names=["node", "family", "hashes"])
    return keep


def _meetings(percent: int) -> Callable:
    """The different sets of each key that are near in size, as rows (meeting, node, n).

    Near copies meet under many keys, but the same sets are one meeting, named by its members.
    """

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, long_key = np.empty((3, 0), dtype=np.int64), None
        for batch in _with_end(batches):
            if batch is not None:
                waiting = np.concatenate([waiting, [batch.column(c).to_numpy() for c in ("key", "n", "node")]], axis=1)
            if not waiting.shape[1]:
                continue
            new = np.concatenate([[True], (waiting[:, 1:] != waiting[:, :-1]).any(axis=0)])
            rows = waiting[:, new]
            key = rows[0]
            # The last key may go on in the next batch; a very long one is joined up as it comes.
            end = len(key) if batch is None else int(np.searchsorted(key == key[-1], True))
            waiting = rows[:, end:]
            if waiting.shape[1] > MEETING_SETS:
                yield _joined_rows(waiting[2])
                waiting, long_key = waiting[:, -1:], key[-1]
            rows, rest = rows[:, :end][:, key[:end] != long_key], rows[2, :end][key[:end] == long_key]
            yield _joined_rows(rest)
            if not rows.shape[1]:
                continue
            key, n, node = rows
            starts = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (100 * n[:-1] < percent * n[1:])]))
            sizes = np.diff(np.append(starts, len(key)))
            names = mix(np.add.reduceat(mix(node.view(np.uint64)), starts))
            first = np.zeros(len(names), dtype=bool)
            first[np.unique(names, return_index=True)[1]] = True
            chosen = np.repeat(first & (sizes > 1), sizes)
            yield _meeting_rows(np.repeat(names, sizes)[chosen], node[chosen], n[chosen])
    return meet


def _joined_rows(node: np.ndarray) -> pa.RecordBatch:
    """Each set with the next one, as meetings of two that need no look at their counts."""
    pairs = np.column_stack([node[:-1], node[1:]]).astype(np.int64)
    names = mix(mix(pairs.view(np.uint64)).sum(axis=1, dtype=np.uint64) + np.uint64(1))
    return _meeting_rows(np.repeat(names, 2), pairs.ravel(), np.full(pairs.size, JOINED))


def _meeting_rows(names: np.ndarray, node: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array(names.view(np.int64)), pa.array(node), pa.array(n)], names=["meeting", "node", "n"])


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from (batch for batch in batches if batch.num_rows)
    yield None


def _related(percent: int) -> Callable:
    """Pairs that join all sets of a meeting that may be linked by their counts."""

    def relate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = []
        for _, rows in runs.whole(batches, "meeting"):
            nodes, n = rows["node"], rows["n"]
            if n[0] == JOINED:
                pairs += zip(nodes[:-1], nodes[1:])
            else:
                counts = same_groups([np.frombuffer(c, dtype="<u2") for c in rows["counts"]])
                pairs += spanning_pairs(nodes, CountTree(n, counts, percent))
            if len(pairs) > 1 << 16:
                yield _pair_rows(pairs)
                pairs = []
        yield _pair_rows(pairs)
    return relate


def _pair_rows(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = np.array(pairs, dtype=np.int64).reshape(-1, 2).T
    return pa.record_batch([pa.array(a), pa.array(b)], names=["a", "b"])


class CountTree:
    """Points of group counts, ascending by set size, in leaves of ``LEAF`` points.

    With the shingle ``sets`` themselves, pairs within the bound are verified.
    """

    def __init__(self, n: np.ndarray, counts: np.ndarray, percent: int, sets: list[np.ndarray] | None = None):
        self.n, self.counts, self.percent, self.sets = n, counts, percent, sets
        leaves = np.arange(0, len(n), LEAF)
        self.least, self.corner = n[leaves], np.maximum.reduceat(counts, leaves, axis=0)

    def _may_link(self, i: int, n: np.ndarray, counts: np.ndarray) -> np.ndarray:
        common = np.minimum(self.counts[i], counts).sum(axis=1, dtype=np.int64)
        return common * (100 + self.percent) >= self.percent * (self.n[i] + n)

    def linked(self, i: int, open_points: np.ndarray) -> np.ndarray:
        """Which of the open points, a mask, are linked with point ``i``."""
        points = np.flatnonzero(open_points)
        if len(points) > LEAF:
            leaves = np.unique(points // LEAF)
            leaves = leaves[self._may_link(i, self.least[leaves], self.corner[leaves])]
            points = points[np.isin(points // LEAF, leaves)]
        points = points[self._may_link(i, self.n[points], self.counts[points])]
        if self.sets is None or not len(points):
            return points
        slices = np.split(points, np.flatnonzero(np.diff(np.cumsum(self.n[points]) // VERIFIED_HASHES)) + 1)
        return np.concatenate([self._verified(i, some) for some in slices])

    def _verified(self, i: int, points: np.ndarray) -> np.ndarray:
        others, own = np.concatenate([self.sets[p] for p in points]), self.sets[i]
        found = own[np.minimum(np.searchsorted(own, others), len(own) - 1)] == others
        shared = np.add.reduceat(found, np.cumsum(self.n[points]) - self.n[points], dtype=np.int64)
        return points[100 * shared >= self.percent * (self.n[i] + self.n[points] - shared)]


def spanning_pairs(nodes: np.ndarray, tree: CountTree) -> list[tuple[int, int]]:
    """Pairs that hold together each group of linked points, one less than its members."""
    links, is_open = [], np.ones(len(nodes), dtype=bool)
    for start in range(len(nodes)):
        reached = [start] if is_open[start] else []
        is_open[start] = False
        while reached:
            i = reached.pop()
            near = tree.linked(i, is_open)
            is_open[near] = False
            links += [(nodes[i], nodes[j]) for j in near]
            reached += near.tolist()
    return links


def _search_parts(percent: int) -> Callable:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in runs.whole(batches, "family", "part"):
            first = np.unique(rows["node"], return_index=True)[1]
            order = first[np.argsort([len(rows["hashes"][i]) for i in first], kind="stable")]
            sets = [np.frombuffer(rows["hashes"][i], dtype="<u8") for i in order]
            counts = same_groups([group_counts(s, 1) for s in sets])
            tree = CountTree(np.array([len(s) for s in sets]), counts, percent, sets)
            yield _pair_rows(spanning_pairs(rows["node"][order], tree))
    return search


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) within each part of each family."""
    return (sets.select("family", "part", "node", "hashes").repartition("family", "part")
            .sortWithinPartitions("family", "part").mapInArrow(_search_parts(percent), "a long, b long"))


def _links_of_large_families(sets: DataFrame, percent: int, store: RunStore) -> DataFrame:
    """Links of the families (family, parts, node, n, hashes) that are too large for one task.

    The sets are dealt to parts, and some landmarks of the family are in every part, so that a
    large group of near copies joins up at once.  Only sets outside the family's largest group
    then visit all parts.
    """
    def own(parts: str, turn: int) -> Column:
        return F.pmod(F.xxhash64("node", F.lit(turn)), F.col(parts))

    def every(parts: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(parts) - 1))

    is_landmark = F.pmod(F.xxhash64("node", F.lit(2)), F.ceil(F.col("members") / LANDMARKS)) == 0
    first = store.write("links-dealt", _links(sets.withColumn("part", own("parts", 0)).union(
        sets.filter(is_landmark).withColumn("part", every("parts"))), percent))
    groups = (sets.drop("hashes").join(connected_components(first, store, "dealt"), "node", "left")
              .withColumn("root", F.coalesce("root", "node")))
    largest = (groups.groupBy("family", "root").agg(F.count("*").alias("size")).groupBy("family")
               .agg(F.max(F.struct("size", "root")).alias("largest")))
    outside = store.write("outside", groups.join(largest, "family").filter("root != largest.root").select("family", "node", "n"))
    visits = outside.groupBy("family").agg(F.ceil(F.sum("n") * 8 / PART_BYTES).alias("turns"))
    sets = sets.join(visits, "family")
    # A part number names both a part of all sets and a part of the visitors.
    staying = sets.withColumn("visit", every("turns")).withColumn("part", own("parts", 0) * F.col("turns") + F.col("visit"))
    visiting = (sets.join(outside.select("node"), "node", "left_semi").select(*sets.columns)
                .withColumn("visit", every("parts")).withColumn("part", F.col("visit") * F.col("turns") + own("turns", 1)))
    return first.union(_links(staying.union(visiting), percent))


def link_documents(docs: DataFrame, percent: int = PERCENT, shingle: int = SHINGLE) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) whose shingle sets overlap by ``percent`` or more.

    A set holds the distinct shingles of ``shingle`` words of the whole text, A-Z in lower
    case; a shorter text is one shingle.  Returns doc_id, ``n_shingles`` and ``component_id``, the
    smallest doc_id reachable by links.  Null and empty texts have no shingles and are
    their own component.  Rows without a doc_id link nothing and have none.  Repeated
    rows are all returned; other columns are ignored.
    """
    spark = docs.sparkSession
    store = RunStore.fresh(spark, "jaccard")
    docs = docs.select("doc_id", "text")
    counted = store.write("documents", docs.mapInArrow(_count_sets(shingle), "doc_id long, n_shingles long, node long, counts binary"))
    in_use = docs.filter("doc_id is not null and text is not null")

    keys = in_use.select("text").mapInArrow(_post_keys(percent, shingle), "key long, node long, n long")
    meetings = store.write("meetings", keys.repartition("key").sortWithinPartitions("key", "n", "node").mapInArrow(
        _meetings(percent), "meeting long, node long, n long").distinct())
    points = counted.join(meetings.select("node").distinct(), "node", "left_semi").groupBy("node").agg(
        F.first("counts").alias("counts"))
    related = (meetings.join(points, "node").select("meeting", "node", "n", "counts")
               .repartition("meeting").sortWithinPartitions("meeting", "n").mapInArrow(_related(percent), "a long, b long"))
    families = connected_components(related, store, "families").withColumnRenamed("root", "family")
    holders = (counted.filter("doc_id is not null").groupBy("node")
               .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n")).join(families, "node"))
    size = holders.groupBy("family").agg(F.ceil(F.sum("n") * 8 / PART_BYTES).alias("parts"), F.count("*").alias("members"))
    holders = store.write("holders", holders.join(size, "family"))

    def sets_of(nodes: DataFrame) -> DataFrame:
        nodes = nodes.select("doc_id", "node", "family")
        return in_use.join(F.broadcast(nodes) if few else nodes, "doc_id").select("node", "family", "text").mapInArrow(
            _keep_sets(shingle), "node long, family long, hashes binary")

    few = holders.count() <= BROADCAST_NODES
    links = _links(sets_of(holders.filter("parts = 1")).withColumn("part", F.lit(0)), percent)
    large = holders.filter("parts > 1").drop("doc_id")
    if not large.isEmpty():
        sets = store.write("large-sets", sets_of(holders.filter("parts > 1")).dropDuplicates(["node"])
                           .join(large.drop("family"), "node"))
        links = links.union(_links_of_large_families(sets, percent, store))
    roots = connected_components(links, store, "groups")

    smallest = (counted.filter("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
                .join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
    component = smallest.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    by_node = smallest.join(component, "root").select("node", "component_id")
    own = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (counted.join(by_node, "node", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), own).alias("component_id")))


def keep_one_per_group(docs: DataFrame, percent: int = PERCENT, shingle: int = SHINGLE) -> DataFrame:
    """``docs`` with only the document of smallest doc_id of each group; rows without an id stay.

    Of repeated rows one stays.  Different texts under one doc_id stay if any of them would.
    """
    first = (link_documents(docs, percent, shingle).filter("doc_id is not null").groupBy("doc_id")
             .agg(F.bool_or(F.col("doc_id") == F.col("component_id")).alias("stays"), (F.count("*") > 1).alias("repeated"))
             .filter("stays"))
    once, repeated = (docs.join(first.filter(rows).select("doc_id"), "doc_id", "left_semi") for rows in ("not repeated", "repeated"))
    return once.unionByName(repeated.dropDuplicates(["doc_id", "text"])).unionByName(docs.filter("doc_id is null"))


def run_link_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-equal documents in a folder of tables."""
    return link_documents(read_table(spark, root, "documents"))
