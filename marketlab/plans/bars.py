"""Bar and trade jobs over a folder holding the ``trades`` and ``symbols`` tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from marketlab import schemas
from marketlab.operators import bars as B
from marketlab.operators import market as M
from marketlab.operators import schedule as S
from marketlab.operators import trades as T
from marketlab.session import fresh_path, work_dir
from marketlab.sources.csv_files import scan_symbol_file, scan_trade_files, write_csv_by_symbol, write_trade_files
from marketlab.tables import read_declared


def load_trades(spark: SparkSession, folder: str) -> DataFrame:
    return read_declared(spark, folder, "trades", schemas.TRADES)


def load_symbols(spark: SparkSession, folder: str) -> DataFrame:
    return read_declared(spark, folder, "symbols", schemas.SYMBOLS)


def clean_once(spark: SparkSession, folder: str) -> DataFrame:
    """Valid, deduplicated prints, for jobs that read them once."""
    return T.clean_prints(load_trades(spark, folder), load_symbols(spark, folder))


def clean(spark: SparkSession, folder: str) -> DataFrame:
    """Valid, deduplicated prints, checkpointed: the grid, the buckets and the spans all read them,
    and one stored copy replaces three deduplicating shuffles of the trade table."""
    return clean_once(spark, folder).checkpoint()


def trade_clean(spark: SparkSession, folder: str, quarantine_dir: str | None = None) -> DataFrame:
    """Valid, deduplicated prints; invalid ones are written with their reason to ``quarantine_dir``.

    Prints are validated once (checkpointed); the quarantine table and the
    returned valid prints both come from that single pass.
    """
    trades, symbols = load_trades(spark, folder), load_symbols(spark, folder)
    checked = T.validate_prints(trades, symbols).checkpoint()
    checked.filter(F.col("reason").isNotNull()).write.mode("overwrite").parquet(
        quarantine_dir or fresh_path(spark, "quarantine")
    )
    return checked.filter(F.col("reason").isNull()).select(*T.PRINT_COLUMNS)


def trade_time_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Five-minute grid per symbol from its first print; a symbol with N = 0 has no rows."""
    spans = B.key_spans(clean(spark, folder), "symbol", B.FIVE_MINUTES_US)
    return B.grid(spans, "symbol", B.FIVE_MINUTES_US).select("symbol", "bar", "bar_ts")


def _frame(spark: SparkSession, folder: str) -> DataFrame:
    return B.bar_frame(clean(spark, folder), "symbol", B.FIVE_MINUTES_US)


def trade_asof_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Each grid time with the last print at or before it and that print's index."""
    return _frame(spark, folder).select("symbol", "bar", "bar_ts", "idx", "seq", "ts", "price", "volume")


def bar_trade_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Prints since the previous grid time."""
    return _frame(spark, folder).select("symbol", "bar", "cnt")


def bar_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Volume from each grid time's as-of print up to the next bar's, zero for empty bars."""
    return _frame(spark, folder).select("symbol", "bar", "volbar")


def bar_volume_aligned(spark: SparkSession, folder: str) -> DataFrame:
    """Volume over ``(g_(k-1), g_k]``: no look-ahead."""
    return _frame(spark, folder).select("symbol", "bar", F.col("volbar_aligned").alias("volbar"))


def trade_price_ema(spark: SparkSession, folder: str) -> DataFrame:
    """Smoothed price per print (alpha 0.95 on the newest price)."""
    return T.price_ema(clean_once(spark, folder))


def trade_daily_vwap(spark: SparkSession, folder: str) -> DataFrame:
    """Daily VWAP, volume, range and print count per symbol."""
    return T.daily_vwap(clean_once(spark, folder))


def trade_late_prints(spark: SparkSession, folder: str) -> DataFrame:
    """Prints that arrived after a later-stamped print of the same symbol."""
    return T.late_prints(load_trades(spark, folder))


def bars_of(prints: DataFrame) -> DataFrame:
    return B.vwap_bars(prints, "symbol", B.FIVE_MINUTES_US, B.ALPHA)


def vwap_bar_run(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Whole bar job: validate prints, build bars, write prints and bars as CSV per symbol.

    Writes ``<out_dir>/prints``, ``<out_dir>/bars`` (one folder per symbol, with a
    header, overwriting) and ``<out_dir>/quarantine``.  The bar table is
    checkpointed once and both written and returned from the checkpoint.
    """
    out_dir = out_dir or fresh_path(spark, "vwap-bars")
    trades, symbols = load_trades(spark, folder), load_symbols(spark, folder)
    checked = T.validate_prints(trades, symbols).checkpoint()
    checked.filter(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    prints = checked.filter(F.col("reason").isNull()).select(*T.PRINT_COLUMNS)
    write_trade_files(prints, f"{out_dir}/prints")
    bars = bars_of(prints).checkpoint()
    write_csv_by_symbol(bars, f"{out_dir}/bars")
    return bars


def bar_return_normality(spark: SparkSession, folder: str) -> DataFrame:
    """Anderson-Darling report per symbol of five-minute bar log returns (empty bars give 0)."""
    from marketlab.operators import normality as N

    rets = B.bar_log_returns(bars_of(clean(spark, folder))).checkpoint()
    return N.normality_report(rets, "ret", ["bar"], keys=["symbol"])


def bar_realized_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Daily realized variance and volatility per symbol from five-minute bar log returns."""
    bars = bars_of(clean(spark, folder)).checkpoint()
    return B.realized_volatility(bars).select("symbol", "trade_date", "returns", "realized_var", "realized_vol")


def bar_vwap_deviation(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol and bar: the as-of price minus the smoothed VWAP, in basis points of the VWAP."""
    return B.vwap_deviation(bars_of(clean(spark, folder)))


def vwap_schedule_run(spark: SparkSession, folder: str, shares_dir: str | None = None) -> DataFrame:
    """Backtest of orders spread over the day by the volume pattern of earlier days.

    The expected share of each symbol, day and half hour is written to ``shares_dir``.
    """
    prints = T.clean_prints(load_trades(spark, folder), load_symbols(spark, folder))
    shares = S.expected_shares(S.slot_volumes(prints).checkpoint()).checkpoint()
    out = shares_dir or fresh_path(spark, "volume-shares")
    shares.select("symbol", "trade_date", "slot", "share").write.mode("overwrite").parquet(out)
    return S.execution_prices(shares)


def price_correlation_run(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of five-minute returns, on the UTC clock, between every two symbols."""
    work_dir(spark)
    return M.return_correlations(M.clock_returns(clean_once(spark, folder)).checkpoint())


def trade_liquidity_run(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol and day: buying against selling volume, implied spread and price impact."""
    return M.liquidity(clean_once(spark, folder))


def bars_from_files(
    spark: SparkSession,
    symbol_file: str,
    trade_folder: str,
    out_dir: str | None = None,
    trading_days: int = T.TRADING_DAYS,
    intervals_min: Sequence[int] = (5, 15, 60),
    alpha: float = B.ALPHA,
) -> DataFrame:
    """Whole bar job on files: a symbol file and one CSV file of prints per symbol to bars at several intervals.

    Lines of a symbol that agree in time, price and volume are one print.  Writes
    ``<out_dir>/quarantine`` (invalid prints with the reason), ``<out_dir>/rejected_symbols`` (the number of
    unreadable symbol lines) and ``<out_dir>/bars/<minutes>`` (CSV per symbol), overwriting.
    """
    work_dir(spark)
    symbols, rejected = scan_symbol_file(spark, symbol_file)
    lines = scan_trade_files(spark, trade_folder)
    out_dir = out_dir or fresh_path(spark, "file-bars")
    spark.range(1).select(F.lit(rejected).alias("lines")).write.mode("overwrite").json(f"{out_dir}/rejected_symbols")
    trades = lines.groupBy("symbol", "ts", "price", "volume").agg(F.min("line_no").alias("seq"))
    checked = T.validate_prints(trades, symbols, trading_days).checkpoint()
    checked.filter(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    prints = checked.filter(F.col("reason").isNull()).select(*T.PRINT_COLUMNS)
    scales = []
    for minutes in intervals_min:
        bars = B.vwap_bars(prints, "symbol", minutes * 60_000_000, alpha).checkpoint()
        write_csv_by_symbol(bars, f"{out_dir}/bars/{minutes}")
        scales.append(bars.select(F.lit(minutes).alias("interval_min"), "*"))
    return reduce(DataFrame.unionByName, scales)


def store_bars(prints: DataFrame, store: str) -> None:
    """Write clean prints and their bars to ``store``, one partition per symbol."""
    prints = prints.checkpoint()
    prints.write.mode("overwrite").partitionBy("symbol").parquet(f"{store}/prints")
    bars_of(prints).write.mode("overwrite").partitionBy("symbol").parquet(f"{store}/bars")


def read_bars(spark: SparkSession, store: str) -> DataFrame:
    """The stored bar table, its symbols as text."""
    bars = spark.read.parquet(f"{store}/bars").drop("symbol")
    schema = StructType([*bars.schema, StructField("symbol", StringType())])
    return spark.read.schema(schema).parquet(f"{store}/bars")


def merge_prints(spark: SparkSession, batch: DataFrame, symbols: DataFrame, store: str) -> None:
    """Merge a batch of raw prints into a stored bar table.

    Only symbols the batch touches are recomputed, from their stored prints plus
    the batch (deduplicated by seq), and only their partitions are replaced; a
    changed first or last print can move every bar of a symbol.  Merging the
    same batch again changes nothing.
    """
    fresh = T.clean_prints(batch, symbols)
    touched = fresh.select("symbol").distinct()
    stored = spark.read.schema(schemas.TRADES).parquet(f"{store}/prints").join(touched, "symbol", "left_semi")
    merged = stored.select(*T.PRINT_COLUMNS).unionByName(fresh).dropDuplicates(["seq"]).checkpoint()
    bars = bars_of(merged).checkpoint()
    dynamic = {"partitionOverwriteMode": "dynamic"}
    merged.write.mode("overwrite").options(**dynamic).partitionBy("symbol").parquet(f"{store}/prints")
    bars.write.mode("overwrite").options(**dynamic).partitionBy("symbol").parquet(f"{store}/bars")


def bar_table_upsert(spark: SparkSession, folder: str, cut: int | None = None, store: str | None = None) -> DataFrame:
    """Store bars of the prints before ``cut`` (by seq), merge the rest in twice, return the stored bars.

    Without ``cut`` the median print number is used.
    """
    trades, symbols = load_trades(spark, folder), load_symbols(spark, folder)
    if cut is None:
        cut = int(trades.agg(F.percentile_approx("seq", 0.5)).first()[0])
    store = store or fresh_path(spark, "bar-store")
    store_bars(T.clean_prints(trades.filter(F.col("seq") < cut), symbols), store)
    batch = trades.filter(F.col("seq") >= cut)
    merge_prints(spark, batch, symbols, store)
    merge_prints(spark, batch, symbols, store)
    return read_bars(spark, store).select(
        "symbol", "bar", "bar_ts", "price", "volume", "cnt", "volbar", "ema_price", "vwap"
    )
