"""Mixing sources to target weights in equal-sized blocks of words.

The blocks of the whole mix go to the sources one by one, always to the source with the
highest quotient of its target and the odd number 2 * blocks + 1 (Sainte-Laguë), which
gives whole quotas without favouring large or small sources.  A quota is then taken from
all documents of the source in seeded order, starting at a seeded block and going round,
so that at most two documents of a source are cut and no word is taken more than one time
oftener than another.

Documents are dealt to shards by a hash and placed in their shard; the sizes of the shards
before it then give each shard its place among the words of a source.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysettle.sources.tables import read_table

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST_COPIES = 2
BLOCK_WORDS = 64
SHARD_DOCUMENTS = 8192
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: dict[str | None, int], weights: Sequence[float] = WEIGHTS,
                   share: float = SHARE) -> dict[str | None, float]:
    """Words to take from each source.

    Sources in code-point order, null last, get ``weights`` in turn and share ``share``
    times all words by them; what exceeds ``MOST_COPIES`` times a source's size goes to
    the others by weight until none is above.
    """
    order = sorted((s for s in sizes if sizes[s]), key=lambda s: (s is None, s or ""))
    ranks = {s: i for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    weight = {s: weights[ranks[s] % len(weights)] for s in order}
    targets = dict.fromkeys(sizes, 0.0)
    left, open_sources = share * sum(sizes.values()), order
    while open_sources:
        per_weight = left / sum(weight[s] for s in open_sources)
        full = [s for s in open_sources if weight[s] * per_weight > MOST_COPIES * sizes[s]]
        if not full:
            return targets | {s: weight[s] * per_weight for s in open_sources}
        for s in full:
            targets[s] = float(MOST_COPIES * sizes[s])
            left -= targets[s]
        open_sources = [s for s in open_sources if s not in full]
    return targets


def sainte_lague(wanted: Sequence[float], blocks: int) -> list[int]:
    """Deal ``blocks`` seats by highest quotients wanted / (2 * seats + 1); ties to the first."""
    # Seats above a quotient that is too high to deal all of them are dealt at once.
    sure = max(0, blocks - len(wanted)) / (sum(wanted) or 1)
    seats = [int(w * sure + 0.5) for w in wanted]
    heap = [(-w / (2 * n + 1), i) for i, (w, n) in enumerate(zip(wanted, seats)) if w > 0]
    heapq.heapify(heap)
    for _ in range(blocks - sum(seats) if heap else 0):
        i = heap[0][1]
        seats[i] += 1
        heapq.heapreplace(heap, (-wanted[i] / (2 * seats[i] + 1), i))
    return seats


def source_quotas(sizes: dict[str | None, int], targets: dict[str | None, float]) -> dict[str | None, int]:
    """Words to take from each source in whole blocks; one that is wanted ``MOST_COPIES`` times is taken whole."""
    quotas = {s: MOST_COPIES * n for s, n in sizes.items()}
    dealt = sorted((s for s in sizes if targets[s] < quotas[s]), key=lambda s: (s is None, s or ""))
    wanted = [targets[s] for s in dealt]
    for source, blocks in zip(dealt, sainte_lague(wanted, round(sum(wanted) / BLOCK_WORDS))):
        quotas[source] = min(blocks * BLOCK_WORDS, quotas[source])
    return quotas


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                seed: int = 17) -> DataFrame:
    """Decide how many words the mix takes from every row of ``docs`` (doc_id, text, source).

    Adds ``size`` (words of the text, 0 for null), ``source_size``, ``target`` (the
    source's), ``copies`` (how often the whole text is taken), ``parts`` (further taken
    ranges of words, from and to) and ``taken`` (words in all).  Every row is kept, and no
    copy is taken of a text without words;
    repeated rows count each on their own and a null source is a source.  Columns of
    ``docs`` with one of these names are replaced.

    One row per source reaches the caller's process: sources are the categories that
    weights are set for, not keys that grow with the documents.
    """
    added = ("size", "source_size", "target", "copies", "parts", "taken")
    kept = [c for c in docs.columns if c not in added]
    # Columns that the mix does not use get names that cannot clash with its own.
    names = {c: c if c in ("doc_id", "text", "source") else f"kept_{i}" for i, c in enumerate(kept)}
    docs = docs.select(*[F.col(f"`{c}`").alias(name) for c, name in names.items()])
    sized = docs.withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))
    spark = docs.sparkSession
    per_source = sized.groupBy("source").agg(F.sum("size").alias("n"), F.count("*").alias("docs")).collect()
    shards = max(1, -(-sum(r.docs for r in per_source) // SHARD_DOCUMENTS))
    sizes = {r.source: r.n for r in per_source}
    targets = source_targets(sizes, weights, share)
    quotas = source_quotas(sizes, targets)
    sources = spark.createDataFrame(
        [(s, n, targets[s], *divmod(quotas[s], max(n, 1))) for s, n in sizes.items()],
        "_source string, source_size long, target double, _whole long, _rest long").withColumn(
        "_from", BLOCK_WORDS * F.pmod(F.xxhash64("_source", F.lit(seed)), F.greatest(
            F.lit(1), F.floor(F.col("source_size") / BLOCK_WORDS))))
    order = F.xxhash64("doc_id", "size", F.lit(seed))
    sized = sized.withColumn("_order", order).withColumn("_shard", F.pmod(F.col("_order"), F.lit(shards)))

    earlier = Window.partitionBy("source").orderBy("_shard").rowsBetween(Window.unboundedPreceding, -1)
    places = (sized.groupBy("_shard", "source").agg(F.sum("size").alias("_n"))
              .withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
              .join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("_source")))
              .select(F.col("_shard").alias("_s"), "_source", "_before", "source_size", "target", "_whole", "_rest",
                      "_from"))

    line = Window.partitionBy("_shard", "source").orderBy("_order", "doc_id", "size")
    placed = sized.withColumn("_in_shard", F.sum("size").over(line.rowsBetween(Window.unboundedPreceding, 0)))
    joined = (placed.join(places, (F.col("_shard") == F.col("_s")) & F.col("source").eqNullSafe(F.col("_source")))
              .withColumn("_end", F.col("_before") + F.col("_in_shard")))
    start = F.col("_end") - F.col("size")
    stop = F.col("_from") + F.col("_rest")

    def overlap(low, high):
        a = F.greatest(low, start) - start
        return F.struct(a.alias("from"), (F.least(high, F.col("_end")) - start).alias("to"))

    ranges = F.array(overlap(F.col("_from"), F.least(stop, F.col("source_size"))),
                     overlap(F.lit(0), stop - F.col("source_size")))
    return (joined.withColumn("copies", F.when(F.col("size") > 0, F.col("_whole")).otherwise(0).cast("long"))
            .withColumn("parts", F.filter(ranges, lambda r: r["to"] > r["from"]))
            .withColumn("taken", F.col("copies") * F.col("size") + F.aggregate(
                "parts", F.lit(0).cast("long"), lambda total, r: total + r["to"] - r["from"]))
            .select(*[F.col(name).alias(c) for c, name in names.items()], "size", "source_size", "target", "copies", "parts",
                    "taken"))


def mixed_texts(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: a row of ``docs`` for every taken copy, and one for every taken part.

    Whole copies keep their text; a part holds its words with blanks between them, and
    its ``n_chars``, where ``docs`` has that column, is the length of the part.
    """
    words = F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != "")
    plan = mix_sources(docs, **options)
    pieces = F.concat(
        F.array_repeat(F.col("text"), F.col("copies").cast("int")),
        F.transform("parts", lambda r: F.when(r["to"] - r["from"] == F.col("size"), F.col("text")).otherwise(
            F.array_join(F.slice(words, (r["from"] + 1).cast("int"), (r["to"] - r["from"]).cast("int")), " "))))
    out = plan.withColumn("text", F.explode(pieces))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)


def run_mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """How the documents of a folder of tables enter the mix."""
    return mix_sources(read_table(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "parts")
