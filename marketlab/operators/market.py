"""Reports over clean prints of many symbols: return correlations, and liquidity per day."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlab.functions.ticks import utc_date
from marketlab.operators.sequence import framed, last_before, number_rows
from marketlab.operators.trades import print_order


def clock_returns(prints: DataFrame, interval_us: int = 300_000_000) -> DataFrame:
    """symbol, slot, ret: log return of the as-of price between neighbouring multiples of the interval.

    ``slot`` numbers the multiples on the UTC clock.  Prints shrink to the last one before
    each grid time first, so windows run over grid times only.
    """
    t = F.unix_micros("ts")
    slot = F.floor((t + interval_us - 1) / F.lit(interval_us))
    last = prints.groupBy("symbol", slot.alias("slot")).agg(F.max_by("price", print_order()).alias("price"), F.max(t).alias("_t"))
    last = last.checkpoint()
    # The grid ends at the last multiple that some print of the symbol has reached.
    spans = last.groupBy("symbol").agg(F.min("slot").alias("lo"), F.floor(F.max("_t") / F.lit(interval_us)).alias("hi"))
    grid = spans.filter("lo <= hi").select("symbol", F.explode(F.sequence("lo", "hi")).alias("slot"))
    w = Window.partitionBy("symbol").orderBy("slot")
    asof = F.last("price", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    priced = grid.join(last, ["symbol", "slot"], "left").select("symbol", "slot", asof.alias("price"))
    return priced.select("symbol", "slot", F.log(F.col("price") / F.lag("price").over(w)).alias("ret")).filter(F.col("ret").isNotNull())


# Symbols and grid times that one matrix holds.
SYMBOLS, SLOTS = 256, 4096
SUMS = ("n", "x", "y", "xx", "yy", "xy")


def _pair_sums(rows: pd.DataFrame) -> pd.DataFrame:
    """Sums over shared slots for every two symbols of a tile, by matrix products.

    ``rows`` has symbol, ret, slot and ``side``: 0 for the symbols of the tile's rows, 1 for those of its columns.
    """
    slots, slot = np.unique(rows["slot"], return_inverse=True)
    sides = []
    for side in (0, 1):
        own = (rows["side"] == side).to_numpy()
        names, column = np.unique(rows["symbol"][own].to_numpy(str), return_inverse=True)
        values, there = np.zeros((2, len(slots), len(names)))
        values[slot[own], column], there[slot[own], column] = rows["ret"][own], 1
        sides.append((names, values, there))
    (a, x, has_x), (b, y, has_y) = sides
    sums = [has_x.T @ has_y, x.T @ has_y, has_x.T @ y, (x * x).T @ has_y, has_x.T @ (y * y), x.T @ y]
    i, j = np.nonzero((sums[0] > 0) & (a[:, None] != b))
    return pd.DataFrame({"a": a[i], "b": b[j], **{c: s[i, j] for c, s in zip(SUMS, sums)}})


def return_correlations(returns: DataFrame, symbols: int = SYMBOLS, slots: int = SLOTS) -> DataFrame:
    """symbol_a, symbol_b, n, corr of every two symbols that share a slot; null for n < 3 or constant returns.

    Symbols are dealt to groups of about ``symbols``.  Each two groups and stretch of ``slots`` grid
    times form a tile, whose sums for all pairs come from a few matrix products, so no row is made
    for a pair and grid time.
    """
    groups = -(-returns.select("symbol").distinct().count() // symbols) or 1
    own = F.pmod(F.xxhash64("symbol"), F.lit(groups)).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("other")
    dealt = returns.select("symbol", "slot", "ret", own.alias("own"), other)
    # Within a tile of one group with itself, every symbol stands on both sides.
    sides = F.when(F.col("own") == F.col("other"), F.array(F.lit(0), F.lit(1))).otherwise(F.array((F.col("own") > F.col("other")).cast("int")))
    tiles = dealt.select("symbol", "slot", "ret", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), F.explode(sides).alias("side"))
    schema = "a string, b string, " + ", ".join(f"{c} double" for c in SUMS)
    parts = tiles.groupBy("i", "j", F.floor(F.col("slot") / slots).alias("stretch")).applyInPandas(lambda rows: _pair_sums(rows), schema)
    turned = F.col("a") > F.col("b")
    # A tile of two groups has each pair once, one of a single group has it both ways round.
    swap = lambda c, d: F.when(turned, F.col(d)).otherwise(F.col(c))
    ordered = parts.select(swap("a", "b").alias("symbol_a"), swap("b", "a").alias("symbol_b"), turned.alias("turned"), "n", swap("x", "y").alias("x"), swap("y", "x").alias("y"), swap("xx", "yy").alias("xx"), swap("yy", "xx").alias("yy"), "xy")
    total = ordered.groupBy("symbol_a", "symbol_b", "turned").agg(*(F.sum(c).alias(c) for c in SUMS)).dropDuplicates(["symbol_a", "symbol_b"])
    spread = lambda c: F.col(f"{c}{c}") - F.col(c) * F.col(c) / F.col("n")
    varied = (F.col("n") >= 3) & (spread("x") > 1e-12 * F.col("xx")) & (spread("y") > 1e-12 * F.col("yy"))
    corr = (F.col("xy") - F.col("x") * F.col("y") / F.col("n")) / F.sqrt(spread("x") * spread("y"))
    return total.select("symbol_a", "symbol_b", F.col("n").cast("long").alias("n"), F.when(varied, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), corr))).alias("corr"))


def liquidity(prints: DataFrame) -> DataFrame:
    """Per symbol and UTC day: prints, volume by side, imbalance, implied spread and price impact.

    A print above the previous price is a buy, below it a sell; at an equal price it keeps the
    side before.  The spread is ``2 * sqrt(-c)`` with ``c`` the covariance of neighbouring price
    changes within the day: prices that bounce between bid and ask change back and forth.
    """
    day = utc_date(F.unix_micros("ts"))
    numbered = number_rows(prints.select("symbol", "seq", "ts", "price", "volume"), ["symbol"], ["ts", "seq"])
    w = Window.partitionBy("symbol", "_blk").orderBy("pos")
    rows = framed(numbered.withColumn("trade_date", day), before=2, after=0).withColumns(
        {"_p1": F.lag("price", 1).over(w), "_p2": F.lag("price", 2).over(w), "_d2": F.lag("trade_date", 2).over(w)}
    )
    change = F.col("price") - F.col("_p1")
    paired = F.col("_d2") == F.col("trade_date")
    steps = rows.filter("_home").select(
        "symbol", "trade_date", "pos", "_blk", "price", "volume",
        F.when(change > 0, 1).when(change < 0, -1).alias("_turn"),
        F.when(paired, F.col("_p1") - F.col("_p2")).alias("_x"),
        F.when(paired, change).alias("_y"),
    ).checkpoint()
    sided = last_before(steps, ["symbol"], F.col("_turn"), F.col("_turn").isNotNull(), "_before")
    side = F.coalesce("_turn", "_before")
    day_rows = sided.groupBy("symbol", "trade_date").agg(
        F.count(F.lit(1)).alias("prints"),
        F.coalesce(F.sum(F.when(side == 1, F.col("volume"))), F.lit(0)).alias("buy_volume"),
        F.coalesce(F.sum(F.when(side == -1, F.col("volume"))), F.lit(0)).alias("sell_volume"),
        F.count("_x").alias("_pairs"),
        F.covar_pop("_x", "_y").alias("_c"),
        F.abs(F.log(F.max_by("price", "pos") / F.min_by("price", "pos"))).alias("_move"),
        F.sum(F.col("price") * F.col("volume")).alias("_value"),
    )
    bought, sold = F.col("buy_volume"), F.col("sell_volume")
    spread = F.when(F.col("_c") < 0, F.round(2 * F.sqrt(-F.col("_c")), 6)).otherwise(F.lit(0.0))
    return day_rows.select(
        "symbol", "trade_date", "prints", "buy_volume", "sell_volume",
        F.try_divide(bought - sold, bought + sold).alias("imbalance"),
        F.when(F.col("_pairs") >= 2, spread).alias("spread"),
        F.try_divide("_move", "_value").alias("illiquidity"),
    )
