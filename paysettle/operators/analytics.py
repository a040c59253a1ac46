"""Analytics over statement payments and card requests.

Sketches and approximate aggregates are mergeable, so they are computed with map-side
partial aggregation; the near-duplicate search uses MinHash bands so that only files
sharing a band are compared, and every reported pair is verified exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysettle.functions.money import MONEY

# HyperLogLog sketch size (log2 of buckets): relative standard error about 0.8%, and
# exact counts at low cardinalities, where the sketch still lists its coupons.
HLL_LG_K = 14
# Rank accuracy of the percentile sketch: error at most n / accuracy ranks.
PERCENTILE_ACCURACY = 10_000


def approx_distinct_payers(payments: DataFrame) -> DataFrame:
    """Estimated distinct customers per (source, pay_month) of identified payments."""
    return (payments.filter(F.col("customer_id").isNotNull())
            .groupBy("source", "pay_month")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", HLL_LG_K)).alias("payers")))


def payment_amount_percentiles(payments: DataFrame) -> DataFrame:
    """Exact count and approximate 50th, 90th and 99th percentile of amounts per source."""
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return (payments.groupBy("source")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("source", "n", F.col("_q")[0].cast(MONEY).alias("p50"),
                    F.col("_q")[1].cast(MONEY).alias("p90"), F.col("_q")[2].cast(MONEY).alias("p99")))


# MinHash banding: BANDS bands of ROWS hashes each.  A pair of similarity s becomes a
# candidate with probability 1 - (1 - s**ROWS)**BANDS: above 0.999 for s >= 0.9.
BANDS = 20
ROWS = 5
MIN_TUPLES = 5


def near_duplicate_files(payments: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """Pairs of files whose distinct payment tuples have a Jaccard similarity of at least
    ``min_similarity``, found by MinHash banding and verified exactly.

    ``payments`` carries ``path``, ``custcode``, ``phone_number`` and ``amount``.
    """
    tuples = (payments.select("path", F.concat_ws("\u0001", F.coalesce("custcode", F.lit("")),
                                                  F.coalesce("phone_number", F.lit("")),
                                                  F.coalesce(F.col("amount").cast("string"), F.lit("")))
                              .alias("t"))
              .distinct())
    sizes = tuples.groupBy("path").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= MIN_TUPLES)
    tuples = tuples.join(sizes.select("path"), "path", "left_semi")
    seeds = F.sequence(F.lit(0), F.lit(BANDS * ROWS - 1))
    hashed = tuples.select("path", F.posexplode(F.transform(seeds, lambda i: F.xxhash64(i, F.col("t"))))
                           .alias("h", "v"))
    mins = hashed.groupBy("path", "h").agg(F.min("v").alias("v"))
    bands = (mins.withColumn("band", (F.col("h") / ROWS).cast("int"))
             .groupBy("path", "band")
             .agg(F.xxhash64(F.array_sort(F.collect_list(F.struct("h", "v")))).alias("sig")))
    a = bands.select(F.col("path").alias("path_a"), "band", "sig")
    b = bands.select(F.col("path").alias("path_b"), "band", "sig")
    candidates = (a.join(b, ["band", "sig"]).filter(F.col("path_a") < F.col("path_b"))
                  .select("path_a", "path_b").distinct())
    ta = tuples.select(F.col("path").alias("path_a"), "t")
    tb = tuples.select(F.col("path").alias("path_b"), "t")
    shared = (candidates.join(ta, "path_a").join(tb, ["path_b", "t"])
              .groupBy("path_a", "path_b").agg(F.count(F.lit(1)).alias("shared")))
    na = sizes.select(F.col("path").alias("path_a"), F.col("n").alias("na"))
    nb = sizes.select(F.col("path").alias("path_b"), F.col("n").alias("nb"))
    sim = F.col("shared") / (F.col("na") + F.col("nb") - F.col("shared"))
    return (shared.join(na, "path_a").join(nb, "path_b")
            .select("path_a", "path_b", sim.cast("double").alias("similarity"))
            .filter(F.col("similarity") >= min_similarity))
