"""Spreading an order over the day by the volume pattern of earlier days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlab.functions.ticks import utc_date

SLOT_US = 30 * 60 * 1_000_000
SLOTS = 48


def slot_volumes(prints: DataFrame) -> DataFrame:
    """Per symbol, UTC day and half hour: volume, and price times volume."""
    t = F.unix_micros(F.col("ts").cast("timestamp"))
    slot = F.floor(F.pmod(t, F.lit(SLOTS * SLOT_US)) / SLOT_US).cast("int")
    return prints.groupBy("symbol", utc_date(t).alias("trade_date"), slot.alias("slot")).agg(
        F.sum("volume").alias("slot_volume"), F.sum(F.col("price") * F.col("volume")).alias("slot_value")
    )


def expected_shares(slots: DataFrame) -> DataFrame:
    """Every half hour of each day with volume: its share of the day's volume, averaged over earlier such days.

    ``past_days`` counts those days; the first day of a symbol has none and is left out.
    The day's own volume and value stand beside the share, null for a half hour without prints.
    """
    days = slots.groupBy("symbol", "trade_date").agg(F.sum("slot_volume").alias("day_volume"), F.sum("slot_value").alias("day_value")).filter("day_volume > 0")
    grid = days.withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(SLOTS - 1))))
    full = grid.join(slots, ["symbol", "trade_date", "slot"], "left")
    share = F.coalesce(F.col("slot_volume") / F.col("day_volume"), F.lit(0.0))
    earlier = Window.partitionBy("symbol", "slot").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, -1)
    return full.withColumn("past_days", F.count("*").over(earlier)).withColumn("share", F.avg(share).over(earlier)).filter("past_days > 0")


def execution_prices(shares: DataFrame) -> DataFrame:
    """Per symbol and day: the price of an order filled by ``share`` at each half hour's VWAP, against the day's VWAP."""
    filled = F.when(F.col("slot_volume") > 0, F.col("share"))
    cost = F.sum(filled * F.try_divide("slot_value", "slot_volume"))
    done = shares.groupBy("symbol", "trade_date").agg(
        F.max("past_days").alias("past_days"),
        F.when(F.sum(filled) > 0, cost / F.sum(filled)).alias("exec_price"),
        F.max(F.col("day_value") / F.col("day_volume")).alias("day_vwap"),
    )
    return done.withColumn("slippage_bps", F.round(10000 * (F.col("exec_price") / F.col("day_vwap") - 1), 4))
