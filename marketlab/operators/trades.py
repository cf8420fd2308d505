"""Trade print validation and per-print statistics."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlab.functions.smoothing import decayed_sums, keep_factor
from marketlab.functions.ticks import utc_date
from marketlab.operators import sequence
from marketlab.tables import small

PRINT_COLUMNS = ["symbol", "seq", "ts", "price", "volume"]
DAY_US = 86_400_000_000
TRADING_DAYS = 10


def print_order() -> Column:
    """One number that orders prints by ``(ts, seq)``; unlike a struct it fits hash aggregation."""
    wide = F.unix_micros(F.col("ts").cast("timestamp")).cast("decimal(19,0)") * F.lit(Decimal(10**19))
    return (wide + F.col("seq").cast("decimal(19,0)")).cast("decimal(38,0)")


def dedup_prints(trades: DataFrame) -> DataFrame:
    """One row per symbol and ``seq``: a repeated print is the same print delivered again."""
    return trades.select(*PRINT_COLUMNS).dropDuplicates(["symbol", "seq"])


def validate_prints(trades: DataFrame, symbols: DataFrame, days: int = TRADING_DAYS) -> DataFrame:
    """Deduplicated prints with ``reason``, as given by :func:`rate_prints`."""
    return rate_prints(dedup_prints(trades), symbols, days)


def rate_prints(prints: DataFrame, symbols: DataFrame, days: int = TRADING_DAYS) -> DataFrame:
    """Prints with ``reason``: null for a valid print, else why it is set aside.

    Invalid: price null or not positive, volume null or negative, or a time missing or
    outside ``[start_date, start_date + days)`` of its symbol, whose start must be
    known (``start_missing``) and which must be listed (``unknown_symbol``).
    Volume 0 is valid.
    """
    windows = small(symbols.select("symbol", F.unix_micros("start_date").alias("_start"), F.lit(True).alias("_listed")))
    t = F.unix_micros("ts")
    reason = (
        F.when(F.col("price").isNull(), F.lit("price_missing"))
        .when(F.col("price") <= 0, F.lit("price_not_positive"))
        .when(F.col("volume").isNull(), F.lit("volume_missing"))
        .when(F.col("volume") < 0, F.lit("volume_negative"))
        .when(F.col("_listed").isNull(), F.lit("unknown_symbol"))
        .when(F.col("_start").isNull(), F.lit("start_missing"))
        .when(t.isNull(), F.lit("time_missing"))
        .when((t < F.col("_start")) | (t >= F.col("_start") + F.lit(days * DAY_US)), F.lit("outside_window"))
    )
    return prints.join(windows, "symbol", "left").withColumn("reason", reason).drop("_start", "_listed")


def clean_prints(trades: DataFrame, symbols: DataFrame) -> DataFrame:
    """Valid, deduplicated prints: symbol, seq, ts, price, volume."""
    return validate_prints(trades, symbols).filter(F.col("reason").isNull()).select(*PRINT_COLUMNS)


def daily_vwap(prints: DataFrame, key: str = "symbol") -> DataFrame:
    """Per key and UTC trade date: prints, volume, VWAP, open, high, low, close.

    One partial aggregation; open and close are the prices of the first and
    last print by ``(ts, seq)``.
    """
    order = print_order()
    volume = F.sum("volume")
    return (
        prints.withColumn("trade_date", utc_date(F.unix_micros(F.col("ts").cast("timestamp"))))
        .groupBy(key, "trade_date")
        .agg(
            F.count(F.lit(1)).alias("prints"),
            volume.alias("volume"),
            F.sum(F.col("price") * F.col("volume")).alias("_pv"),
            F.min_by("price", order).alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max_by("price", order).alias("close"),
        )
        .withColumn("vwap", F.when(F.col("volume") != 0, F.col("_pv") / F.col("volume")))
        .select(key, "trade_date", "prints", "volume", "vwap", "open", "high", "low", "close")
    )


def price_ema(prints: DataFrame, alpha: float = 0.95, key: str = "symbol") -> DataFrame:
    """Exponential moving average of price per print, in ``(ts, seq)`` order, seeded with the first price.

    Prints are numbered within the key and averaged per block of positions; a table with
    one row per block carries the average across blocks, for any ``alpha`` in (0, 1].
    """
    keep, size = keep_factor(alpha), sequence.BLOCK_ROWS
    numbered = sequence.number_rows(prints.select(key, "seq", "ts", "price"), [key], ["ts", "seq"])
    rows = sequence.blocked(numbered, size).withColumn("_step", F.col("pos") % F.lit(size))
    weight = F.when(F.col("pos") == 0, F.lit(1.0)).otherwise(F.lit(alpha))
    inside = decayed_sums(rows, [key, "_blk"], "_step", keep, {"_in": weight * F.col("price")})
    ends = inside.groupBy(key, "_blk").agg(F.max_by("_in", "_step").alias("_end"))
    # All blocks but a key's last are full, so the sum decays by the same factor from each to the next.
    carry = decayed_sums(ends, [key], "_blk", keep**size, {"_carry": F.col("_end")}).select(key, (F.col("_blk") + 1).alias("_blk"), "_carry")
    before = F.coalesce(F.col("_carry") * F.pow(F.lit(keep), F.col("_step") + 1), F.lit(0.0))
    return inside.join(carry, [key, "_blk"], "left").select(key, "seq", "ts", (F.col("_in") + before).alias("ema_price"))


def late_prints(trades: DataFrame) -> DataFrame:
    """Prints that arrived after a print of the same symbol with a later trade time.

    ``lag_us`` is the greatest ``ts`` among the symbol's earlier-arriving prints
    minus this print's ``ts``.  The running maximum is taken per block of
    arrival positions and carried across blocks through a per-block table.
    """
    t = F.unix_micros("ts")
    numbered = sequence.blocked(sequence.number_rows(dedup_prints(trades).withColumn("_t", t), ["symbol"], ["seq"]))
    inside = Window.partitionBy("symbol", "_blk").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    per_block = numbered.groupBy("symbol", "_blk").agg(F.max("_t").alias("_bmax"))
    earlier = Window.partitionBy("symbol").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.select("symbol", "_blk", F.max("_bmax").over(earlier).alias("_carry"))
    out = (
        numbered.withColumn("_in", F.max("_t").over(inside))
        .join(carry, ["symbol", "_blk"], "left")
        .withColumn("_prev", F.greatest("_in", "_carry"))
    )
    return out.filter(F.col("_prev") > F.col("_t")).select(
        "symbol", "seq", "ts", (F.col("_prev") - F.col("_t")).alias("lag_us")
    )


# Check SQL (DuckDB, over the stored tables as views) for the print jobs.
CLEAN_PRINTS_SQL = """
SELECT d.symbol, d.seq, d.ts, d.price, d.volume
FROM (SELECT DISTINCT symbol, seq, ts, price, volume FROM trades) d
JOIN symbols s ON d.symbol = s.symbol
WHERE d.price > 0 AND d.volume >= 0
  AND epoch_us(d.ts) >= epoch_us(s.start_date)
  AND epoch_us(d.ts) < epoch_us(s.start_date) + 864000000000
"""

DAILY_VWAP_SQL = f"""
WITH c AS ({CLEAN_PRINTS_SQL})
SELECT symbol,
       DATE '1970-01-01' + CAST(epoch_us(ts) // 86400000000 AS INTEGER) AS trade_date,
       count(*) AS prints,
       sum(volume) AS volume,
       CASE WHEN sum(volume) <> 0 THEN sum(price * volume) / sum(volume) END AS vwap,
       arg_min(price, [epoch_us(ts), seq]) AS open,
       max(price) AS high,
       min(price) AS low,
       arg_max(price, [epoch_us(ts), seq]) AS close
FROM c GROUP BY 1, 2
"""

LATE_PRINTS_SQL = """
WITH d AS (SELECT DISTINCT symbol, seq, ts FROM trades),
w AS (
  SELECT symbol, seq, ts,
         max(epoch_us(ts)) OVER (PARTITION BY symbol ORDER BY seq
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM d)
SELECT symbol, seq, ts, prev_max - epoch_us(ts) AS lag_us FROM w WHERE prev_max > epoch_us(ts)
"""
