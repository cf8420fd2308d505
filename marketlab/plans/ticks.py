"""Tick-quality jobs over a folder holding the ``tick_lines`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlab import schemas
from marketlab.operators import bars as B
from marketlab.operators import normality as N
from marketlab.operators import ticks as K
from marketlab.session import fresh_path
from marketlab.sources.tick_files import write_signal_noise
from marketlab.tables import read_declared

RETURN_TIEBREAK = ["feed", "seq"]


def load_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_declared(spark, folder, "tick_lines", schemas.TICK_LINES)


def parsed(spark: SparkSession, folder: str) -> DataFrame:
    return K.parse_ticks(load_lines(spark, folder))


def scrubbed(spark: SparkSession, folder: str, raw: bool = False) -> DataFrame:
    """Judged lines, with their text only if ``raw``."""
    return K.scrub_ticks(parsed(spark, folder), raw=raw)


def returns(spark: SparkSession, folder: str, reused: bool = False) -> DataFrame:
    """Tick returns; checkpointed when several aggregates read them.

    Pairing signal ticks reads the judged lines twice, so they are stored first.
    """
    out = K.tick_returns(scrubbed(spark, folder).checkpoint())
    return out.checkpoint() if reused else out


def tick_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Typed time, price and volume per line, with status malformed, valid or out_of_range."""
    return parsed(spark, folder).select("seq", "feed", "ts", "trade_date", "price", "volume", "status")


def tick_range_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Which of the exclusive price and volume bounds each well-formed line meets."""
    return K.range_flags(parsed(spark, folder))


def tick_neighbour_vote(spark: SparkSession, folder: str) -> DataFrame:
    """Close neighbours ahead and behind in arrival order, and the resulting time vote."""
    return K.neighbour_vote(parsed(spark, folder)).select(
        "seq", "feed", F.col("ahead").cast("int"), F.col("behind").cast("int"), "vote"
    )


def tick_scrub_run(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Verdict per line; signal, noise and malformed lines written per feed in arrival order."""
    out_dir = out_dir or fresh_path(spark, "scrub")
    judged = scrubbed(spark, folder, raw=True).checkpoint()
    write_signal_noise(judged, out_dir)
    return judged.select("seq", "feed", "verdict")


def tick_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Time-scaled returns between consecutive signal ticks of a feed."""
    return returns(spark, folder)


def tick_return_moments(spark: SparkSession, folder: str) -> DataFrame:
    """Pooled count, mean and population standard deviation of the returns."""
    return N.moments(returns(spark, folder), "ret")


def tick_anderson_darling(spark: SparkSession, folder: str) -> DataFrame:
    """Pooled Anderson-Darling statistic with small-sample correction."""
    return N.anderson_darling(returns(spark, folder, reused=True), "ret", RETURN_TIEBREAK).select("n", "ad_stat")


def tick_normal_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each return standardised against pooled moments, with Phi and both log tails."""
    return N.normal_scores(returns(spark, folder, reused=True), "ret").select(
        "feed", "seq", "z", "phi", "log_phi", "log_upper"
    )


def tick_return_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Gap-free ascending rank of every return over all feeds."""
    return N.ranks(returns(spark, folder), "ret", RETURN_TIEBREAK).select("feed", "seq", "ret", "rank")


def tick_normality_by_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Normality report per feed."""
    return N.normality_report(returns(spark, folder, reused=True), "ret", ["seq"], keys=["feed"])


def input_bytes(lines: DataFrame) -> DataFrame:
    """Characters of all raw lines plus one terminator per line."""
    return lines.agg(F.sum(F.length("raw") + 1).alias("bytes"))


def tick_return_sample(
    spark: SparkSession, folder: str, budget: float = 1e9, size: float | None = None
) -> DataFrame:
    """Returns thinned to ``budget / input size`` by a hash of ``seq``: repeatable and nested."""
    if size is None:
        size = input_bytes(load_lines(spark, folder)).first()["bytes"] or 0
    fraction = 1.0 if size <= 0 else min(budget / float(size), 1.0)
    return N.keep_fraction(returns(spark, folder, reused=True), "seq", fraction)


def tick_return_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Seven approximate quantiles of the returns of each feed."""
    return N.approx_quantiles(returns(spark, folder), "ret", "feed")


def tick_noise_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Data-quality counts per feed and trade date."""
    p = parsed(spark, folder)
    return K.noise_summary(p, K.scrub_ticks(p, raw=False))


def tick_gap_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed and day: gaps between consecutive signal ticks and their median, 90th and 99th percentiles."""
    return K.gap_profile(scrubbed(spark, folder).checkpoint())


def tick_daily_ohlcv(spark: SparkSession, folder: str) -> DataFrame:
    """Daily open, high, low, close, volume and tick count per feed from signal ticks."""
    return K.daily_ohlcv(scrubbed(spark, folder)).select(
        "feed", "trade_date", "open", "high", "low", "close", "volume", "ticks"
    )


def tick_signal_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Five-minute bars with smoothed price and VWAP per feed, from the signal ticks."""
    prints = (
        scrubbed(spark, folder)
        .filter(F.col("verdict") == "signal")
        .select("feed", "seq", F.timestamp_micros("_t").alias("ts"), "price", "volume")
    )
    return B.vwap_bars(prints, key="feed")


def tick_quality_run(spark: SparkSession, folder: str, out_dir: str | None = None, most_returns: int | None = None) -> DataFrame:
    """Whole job: scrub, write signal/noise/malformed per feed, pooled normality report of the returns.

    With ``most_returns`` the report rests on a repeatable sample of exactly that many
    returns where there are more; the written lines are always complete.
    """
    out_dir = out_dir or fresh_path(spark, "tick-quality")
    judged = scrubbed(spark, folder, raw=True).checkpoint()
    write_signal_noise(judged, f"{out_dir}/lines")
    rets = K.tick_returns(judged).checkpoint()
    if most_returns is not None:
        rets = N.sample_rows(rets, RETURN_TIEBREAK, most_returns)
    report = N.normality_report(rets, "ret", RETURN_TIEBREAK).checkpoint()
    report.write.mode("overwrite").parquet(f"{out_dir}/report")
    return report
