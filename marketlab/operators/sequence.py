"""Ordered work within a key without putting a whole key into one task.

Many jobs look at neighbouring rows of one feed or symbol in arrival order
(votes over the next nine lines, the previous accepted tick, a running maximum).
A plain ``Window.partitionBy(key)`` sends each key to a single task, and one
feed may hold a third of all rows.  Instead:

1. ``number_rows`` range-partitions on ``(key, order)`` and counts rows per
   partition, so every row gets its dense position within its key from a small
   table of per-partition offsets.
2. ``framed`` cuts each key into fixed-size blocks of positions and copies the
   few rows a window needs from the neighbouring blocks ("halo" rows), so window
   functions can run per ``(key, block)``.
3. ``last_before`` carries the latest qualifying value across blocks through a
   table with one row per block.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlab.session import work_dir
from marketlab.tables import fits_broadcast

# Rows per block of positions.  A window task holds one block plus its halo
# (spilling past Spark's window buffer threshold), and the per-block carry
# tables have one row per block: a feed of 10^12 lines gives about a million.
BLOCK_ROWS = 1 << 20


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    partitions: int | None = None,
    range_on: Sequence[str] | None = None,
    derive: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add ``pos`` (0-based position within the key in ``order``) and ``n`` (rows of the key).

    ``keys + order`` must identify a row, so the numbering is the same on every
    run.  The range-partitioned, numbered rows are checkpointed to the shared
    work folder: that pins the numbering and cuts the lineage, so a lost
    executor does not force the range shuffle to run again.

    ``range_on`` (default ``keys + order``) are the columns the range shuffle
    uses, and ``derive`` adds columns after it.  Ranging on cheap stored columns
    and deriving costly ones (such as a parse that yields a key) afterwards keeps
    the range sampling pass from computing them too.  A range on ``(k, o)``
    serves keys ``(k, d)`` and order ``o`` for any derived ``d``.
    """
    keys = list(keys)
    work_dir(df.sparkSession)
    n_parts = _partitions(df, partitions)
    sort_cols = [F.col(k) for k in keys] + [F.col(c) if isinstance(c, str) else c for c in order]
    range_cols = [F.col(c) for c in range_on] if range_on else sort_cols
    shuffled = df.repartitionByRange(n_parts, *range_cols)
    if derive is not None:
        shuffled = derive(shuffled)
    ranged = (
        shuffled.sortWithinPartitions(*sort_cols)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint()
    )
    runs = ranged.groupBy(*keys, "_part").agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_mid").alias("_first")
    )
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        *keys,
        "_part",
        "_first",
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"),
        F.sum("_cnt").over(Window.partitionBy(*keys)).alias("n"),
    ).checkpoint()
    # One row per (key, range partition): at most partitions + keys rows.
    if fits_broadcast(runs):
        runs = F.broadcast(runs)
    return (
        ranged.join(runs, [*keys, "_part"])
        .withColumn("pos", F.col("_off") + F.col("_mid") - F.col("_first"))
        .drop("_part", "_mid", "_first", "_off")
    )


def framed(
    numbered: DataFrame,
    before: int,
    after: int,
    block_rows: int | None = None,
) -> DataFrame:
    """Assign blocks of ``block_rows`` positions and add halo copies of boundary rows.

    Adds ``_blk`` and ``_home``.  Home rows appear once, in their own block; a
    row among the last ``before`` of a block is copied into the next block, and a
    row among the first ``after`` into the previous block, with ``_home`` false.
    Windows over ``(key, _blk)`` ordered by ``pos`` then see every neighbour up to
    ``before`` rows back and ``after`` rows ahead; keep only home rows afterwards.
    """
    block_rows = block_rows or BLOCK_ROWS
    if before > block_rows or after > block_rows:
        raise ValueError("halo wider than a block")
    blk = F.floor(F.col("pos") / F.lit(block_rows))
    rem = F.col("pos") - blk * F.lit(block_rows)
    copies = F.array(
        F.struct(blk.alias("b"), F.lit(True).alias("h")),
        F.when(rem >= block_rows - before, F.struct((blk + 1).alias("b"), F.lit(False).alias("h"))),
        F.when(rem < after, F.struct((blk - 1).alias("b"), F.lit(False).alias("h"))),
    )
    return (
        numbered.withColumn("_c", F.explode(F.filter(copies, lambda c: c.isNotNull())))
        .withColumn("_blk", F.col("_c.b"))
        .withColumn("_home", F.col("_c.h"))
        .drop("_c")
    )


def blocked(numbered: DataFrame, block_rows: int | None = None) -> DataFrame:
    """Assign ``_blk`` without halo rows."""
    block_rows = block_rows or BLOCK_ROWS
    return numbered.withColumn("_blk", F.floor(F.col("pos") / F.lit(block_rows)))


def last_before(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    cond: Column,
    name: str,
) -> DataFrame:
    """Add ``name``: ``value`` of the latest earlier row (by ``pos``) of the key where ``cond`` holds.

    ``df`` carries ``pos`` and ``_blk`` and holds home rows only.  Within a block
    a window supplies the value; the first rows of a block take it from a table
    with one row per block, filled forward over earlier blocks.
    """
    keys = list(keys)
    inside = Window.partitionBy(*keys, "_blk").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    tagged = df.withColumn("_v", F.when(cond, value)).withColumn(
        "_in", F.last("_v", ignorenulls=True).over(inside)
    )
    per_block = tagged.groupBy(*keys, "_blk").agg(
        F.max_by("_v", F.when(F.col("_v").isNotNull(), F.col("pos"))).alias("_bl")
    )
    earlier = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.select(*keys, "_blk", F.last("_bl", ignorenulls=True).over(earlier).alias("_carry"))
    return (
        tagged.join(carry, [*keys, "_blk"], "left")
        .withColumn(name, F.coalesce(F.col("_in"), F.col("_carry")))
        .drop("_v", "_in", "_carry")
    )
