"""Daily returns: from closing prices, between wide and long layouts, and joined to mentions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlab.tables import small


def daily_returns(prices: DataFrame, inverse: bool = False) -> DataFrame:
    """trade_date, symbol, ret = adj_close / previous remaining adj_close - 1 (null for the first day).

    Repeated (date, symbol) rows count once and null prices are dropped first,
    so a missing day makes the return span the gap.  One window per symbol over
    its trading days.  ``inverse`` gives ``previous / current - 1`` instead.
    """
    clean = prices.filter(F.col("adj_close").isNotNull()).dropDuplicates(["trade_date", "symbol"])
    w = Window.partitionBy("symbol").orderBy("trade_date")
    prev = F.lag("adj_close").over(w)
    ratio = F.try_divide(prev, F.col("adj_close")) if inverse else F.try_divide(F.col("adj_close"), prev)
    return clean.select("trade_date", "symbol", (ratio - 1).alias("ret"))


def return_matrix(returns: DataFrame, tickers: Sequence[str]) -> DataFrame:
    """One row per trade_date, one double column per ticker (null where there is no return)."""
    return (
        returns.groupBy("trade_date")
        .pivot("symbol", list(tickers))
        .agg(F.first("ret"))
        .select("trade_date", *[F.col(t).cast("double").alias(t) for t in tickers])
    )


def unpivot_returns(wide: DataFrame, companies: DataFrame) -> DataFrame:
    """Wide date-by-ticker returns to trade_date, stock_id, ret.

    Ticker columns match ``companies.symbol`` ignoring case; other columns and
    null cells give no rows, and the date text becomes a date.
    """
    tickers = [c for c in wide.columns if c != "trade_date"]
    long = wide.unpivot("trade_date", tickers, "ticker", "ret").filter(F.col("ret").isNotNull())
    names = small(companies.select(F.upper("symbol").alias("_sym"), "stock_id"))
    return long.join(names, F.upper(F.col("ticker")) == F.col("_sym")).select(
        F.try_to_date(F.col("trade_date").cast("string"), "yyyy-MM-dd").alias("trade_date"),
        "stock_id",
        F.col("ret").cast("double").alias("ret"),
    ).filter(F.col("trade_date").isNotNull())


def shift_returns(returns: DataFrame, horizon: int) -> DataFrame:
    """Each row takes the return ``horizon`` rows later for its stock (null when none)."""
    if horizon == 0:
        return returns
    w = Window.partitionBy("stock_id").orderBy("trade_date")
    return returns.withColumn("ret", F.lead("ret", horizon).over(w))


def label_mentions(mentions: DataFrame, returns: DataFrame, horizon: int = 0) -> DataFrame:
    """Mentions with the stock's return on the post's date, or ``horizon`` trading rows later.

    Only mentions whose date has a return row and whose (shifted) return is
    present are kept: post_id, post_date, stock_id, ret, text.
    """
    shifted = shift_returns(returns, horizon).filter(F.col("ret").isNotNull())
    table = small(shifted.withColumnRenamed("trade_date", "post_date"))
    return mentions.join(table, ["post_date", "stock_id"]).select(
        "post_id", "post_date", "stock_id", "ret", "text"
    )


# Check SQL (DuckDB) for the return-table jobs.
DAILY_RETURNS_SQL = """
WITH p AS (SELECT DISTINCT trade_date, symbol, adj_close FROM daily_prices WHERE adj_close IS NOT NULL)
SELECT trade_date, symbol, adj_close / lag(adj_close) OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS ret
FROM p
"""

RETURNS_UNPIVOT_SQL = """
WITH u AS (UNPIVOT return_matrix ON COLUMNS(* EXCLUDE (trade_date)) INTO NAME ticker VALUE ret)
SELECT CAST(u.trade_date AS DATE) AS trade_date, c.stock_id, u.ret
FROM u JOIN companies c ON upper(u.ticker) = upper(c.symbol)
WHERE u.ret IS NOT NULL
"""
