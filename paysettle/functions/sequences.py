"""Ordered computations that stay distributed when one key holds most of the rows.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to one task.
Here the ordered axis is cut into blocks of bounded size: each block is scanned locally,
a small table of block totals is scanned per key, and the two are joined back.  The
per-key scan then touches one row per block instead of one row per input row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of one key inside one block of the ordered axis are at most this many when the
# axis is a unique id; the per-key block table is at most (id range / width) rows.
DEFAULT_ID_BLOCK = 1 << 20


def id_block(order_col: str, width: int | None = None) -> Column:
    """Block number of a unique, increasing id."""
    width = DEFAULT_ID_BLOCK if width is None else width
    return F.floor(F.col(order_col) / F.lit(width)).cast("bigint")


def running_total(df: DataFrame, keys: Sequence[str], order_col: str, value_col: str,
                  out_col: str, block: Column | None = None) -> DataFrame:
    """Add ``out_col``: the sum of ``value_col`` over earlier rows of the same keys.

    Rows are ordered by ``order_col``, which must be unique within the keys; ``block``
    must be non-decreasing in that order (the default cuts the id into fixed ranges).
    """
    keys = list(keys)
    block = id_block(order_col) if block is None else block
    with_block = df.withColumn("_blk", block)
    local_w = (Window.partitionBy(*keys, "_blk").orderBy(order_col)
               .rowsBetween(Window.unboundedPreceding, -1))
    local = with_block.withColumn("_local", F.sum(value_col).over(local_w))
    totals = with_block.groupBy(*keys, "_blk").agg(F.sum(value_col).alias("_bsum"))
    block_w = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_blk", F.sum("_bsum").over(block_w).alias("_boff"))
    zero = F.lit(0).cast("decimal(18,2)")
    return (local.join(offsets, [*keys, "_blk"])
            .withColumn(out_col, F.coalesce(F.col("_local"), zero) + F.coalesce(F.col("_boff"), zero))
            .drop("_blk", "_local", "_boff"))


def carry_forward(df: DataFrame, keys: Sequence[str], order_col: str, block_col: str,
                  cols: Sequence[str]) -> DataFrame:
    """Replace each column in ``cols`` by its last non-null value at or before the row.

    Rows with an equal ``order_col`` see each other.  ``block_col`` must be
    non-decreasing in ``order_col`` and bound the rows of a key in one block.
    """
    keys = list(keys)
    local_w = (Window.partitionBy(*keys, block_col).orderBy(order_col)
               .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    local = df
    for c in cols:
        local = local.withColumn(f"_cf_{c}", F.last(c, ignorenulls=True).over(local_w))
    last_in_block = df.groupBy(*keys, block_col).agg(*[
        F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order_col))).alias(f"_bl_{c}")
        for c in cols])
    block_w = Window.partitionBy(*keys).orderBy(block_col).rowsBetween(Window.unboundedPreceding, -1)
    earlier = last_in_block.select(*keys, block_col, *[
        F.last(f"_bl_{c}", ignorenulls=True).over(block_w).alias(f"_pb_{c}") for c in cols])
    out = local.join(earlier, [*keys, block_col])
    for c in cols:
        out = out.withColumn(c, F.coalesce(F.col(f"_cf_{c}"), F.col(f"_pb_{c}"))).drop(f"_cf_{c}", f"_pb_{c}")
    return out


def number_rows(df: DataFrame, order_cols: Sequence[str], out_col: str,
                start: int = 1, base: DataFrame | None = None) -> DataFrame:
    """Number rows ``start``, ``start`` + 1, ... in the global order of ``order_cols``.

    ``base`` is an optional one-row, one-column frame (an aggregate without grouping,
    such as the highest stored id) added to every number.

    The order must be a unique key.  Rows are range-partitioned and sorted, saved with
    a reliable checkpoint so that every partition keeps its content, and numbered by
    their partition's offset (a table with one row per partition) plus their position
    inside it.  No task sees more than one partition.
    """
    order = [F.col(c) for c in order_cols]
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint(eager=True)
    tagged = ranged.withColumn("_mid", F.monotonically_increasing_id())
    tagged = (tagged.withColumn("_part", F.shiftright(F.col("_mid"), 33))
              .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))))
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the offsets table is bounded by the partition count.
    offsets = sizes.select("_part", F.coalesce(
        F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_off"))
    numbered = tagged.join(F.broadcast(offsets), "_part")
    first = F.lit(start).cast("bigint")
    if base is not None:
        one_row = base.select(F.coalesce(F.col(base.columns[0]).cast("bigint"), F.lit(0)).alias("_base"))
        numbered = numbered.crossJoin(F.broadcast(one_row))
        first = first + F.col("_base")
    return (numbered.withColumn(out_col, (first + F.col("_off") + F.col("_pos")).cast("bigint"))
            .drop("_mid", "_part", "_pos", "_off", "_base"))


def number_in_blocks(df: DataFrame, blocks: Sequence[Column], order_cols: Sequence[str], out_col: str,
                     start: int = 1, base: DataFrame | None = None) -> DataFrame:
    """Number rows ``start``, ``start`` + 1, ... in the order of ``blocks`` then ``order_cols``.

    ``blocks`` are coarse, non-decreasing functions of the order (for example the
    product and the customer id divided by a block width); rows of one block are
    numbered by a window over that block alone and shifted by the number of rows in
    earlier blocks, taken from a table with one row per block.
    """
    with_block = df.withColumn("_blk", F.struct(*blocks))
    counts = with_block.groupBy("_blk").agg(F.count(F.lit(1)).alias("_n"))
    # One row per block: the block table is (key range / block width) rows.
    offsets = counts.select("_blk", F.coalesce(
        F.sum("_n").over(Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_off"))
    local = with_block.withColumn(
        "_pos", F.row_number().over(Window.partitionBy("_blk").orderBy(*order_cols)) - 1)
    numbered = local.join(offsets, "_blk")
    first = F.lit(start).cast("bigint")
    if base is not None:
        one_row = base.select(F.coalesce(F.col(base.columns[0]).cast("bigint"), F.lit(0)).alias("_base"))
        numbered = numbered.crossJoin(F.broadcast(one_row))
        first = first + F.col("_base")
    return (numbered.withColumn(out_col, (first + F.col("_off") + F.col("_pos")).cast("bigint"))
            .drop("_blk", "_pos", "_off", "_base"))


# Width of a customer-id block when numbering request lines, and of a line-number
# block when numbering receipts of one file.
CUSTOMER_BLOCK = 1 << 16
LINE_BLOCK = 1 << 16
