"""Regular time bars from prints: grid, as-of print, counts, bar volume, smoothed price and VWAP.

For one key (a symbol, or a tick feed) with prints numbered 0, 1, ... in
``(ts, seq)`` order and interval ``D``:

* ``N = round((t_last - t_first) / D)`` (halves up); bars ``k = 0..N-1`` sit at
  ``g_k = t_first + k * D``, not aligned to the clock;
* ``i_k`` is the last print with ``ts <= g_k``; the bar's price and volume are
  that print's, and ``cnt_k = i_k - i_(k-1)`` (``cnt_0 = i_0``);
* ``volbar_k`` is the volume of prints ``i_k .. i_(k+1) - 1``, the last bar running
  to the final print.  This looks forward from the grid time on purpose; the
  ``aligned`` volume sums ``(g_(k-1), g_k]`` instead;
* ``ema_price`` and ``vwap = E(price * volbar) / E(volbar)`` use
  ``E_k = alpha * y_k + (1 - alpha) * E_(k-1)``, ``E_0 = y_0``.

No window runs over raw prints.  Each print falls in bucket
``ceil((ts - t_first) / D)``, i.e. between two grid times, and one partial
aggregation reduces the prints to per-bucket counts, volumes and last print.
Every bar quantity above is then a running sum or fill over that small table,
whose size is set by the time span, not by the number of prints:
``i_k = C_k - 1`` with ``C_k`` the prints up to ``g_k``, and
``volbar_k = V_(k+1) - V_k + vol(i_k) - vol(i_(k+1))`` with ``V_k`` the volume up to ``g_k``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlab.functions.smoothing import decayed_sums, keep_factor
from marketlab.operators.trades import print_order
from marketlab.session import work_dir
from marketlab.tables import small

FIVE_MINUTES_US = 300_000_000
ALPHA = 0.95


def _micros(c: str = "ts"):
    return F.unix_micros(F.col(c).cast("timestamp"))


def key_spans(prints: DataFrame, key: str, interval_us: int) -> DataFrame:
    """Per key: first and last print time, number of bars, total volume.

    The table has one row per key.  It is stored, and marked for broadcast if its size allows.
    """
    t = _micros()
    spans = prints.groupBy(key).agg(
        F.min(t).alias("first_us"),
        F.max(t).alias("last_us"),
        F.sum("volume").alias("total_volume"),
    )
    spans = spans.withColumn(
        "n_bars",
        F.floor((2 * (F.col("last_us") - F.col("first_us")) + interval_us) / F.lit(2 * interval_us)).cast("long"),
    )
    work_dir(prints.sparkSession)
    return small(spans.checkpoint())


def bucket_table(prints: DataFrame, key: str, spans: DataFrame, interval_us: int) -> DataFrame:
    """Per key and bucket ``ceil((ts - t_first) / D)``: prints, volume and the last print."""
    t = _micros()
    with_b = prints.join(spans.select(key, "first_us"), key).withColumn(
        "b", F.floor((t - F.col("first_us") + F.lit(interval_us - 1)) / F.lit(interval_us)).cast("long")
    )
    return with_b.groupBy(key, "b").agg(
        F.count(F.lit(1)).alias("b_prints"),
        F.sum("volume").alias("b_volume"),
        F.struct(*[F.max_by(c, print_order()).alias(c) for c in ("seq", "ts", "price", "volume")]).alias("b_last"),
    )


def grid(spans: DataFrame, key: str, interval_us: int) -> DataFrame:
    """One row per key and bar: ``bar`` and ``bar_ts``; keys with ``N = 0`` have none."""
    return (
        spans.filter(F.col("n_bars") > 0)
        .select(
            key,
            "first_us",
            "n_bars",
            "total_volume",
            F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_bars") - 1)).alias("bar"),
        )
        .withColumn("bar_ts", F.timestamp_micros(F.col("first_us") + F.col("bar") * F.lit(interval_us)))
    )


def bar_frame(
    prints: DataFrame,
    key: str = "symbol",
    interval_us: int = FIVE_MINUTES_US,
) -> DataFrame:
    """Grid rows with the as-of print, running counts and both bar volumes.

    Columns: key, bar, bar_ts, idx, seq, ts, price, volume, cnt, volbar,
    volbar_aligned, n_bars.
    """
    spans = key_spans(prints, key, interval_us)
    buckets = bucket_table(prints, key, spans, interval_us)
    g = grid(spans, key, interval_us)
    joined = g.join(
        buckets.withColumnRenamed("b", "bar"), [key, "bar"], "left"
    )
    w = Window.partitionBy(key).orderBy("bar")
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    framed = (
        joined.withColumn("c_k", F.sum(F.coalesce("b_prints", F.lit(0))).over(running))
        .withColumn("v_k", F.sum(F.coalesce("b_volume", F.lit(0))).over(running))
        .withColumn("asof", F.last("b_last", ignorenulls=True).over(running))
        .withColumn("idx", F.col("c_k") - 1)
    )
    nxt_v = F.lead("v_k").over(w)
    nxt_vol = F.lead("asof.volume").over(w)
    volbar = F.when(
        F.col("bar") < F.col("n_bars") - 1,
        nxt_v - F.col("v_k") + F.col("asof.volume") - nxt_vol,
    ).otherwise(F.col("total_volume") - F.col("v_k") + F.col("asof.volume"))
    return framed.select(
        key,
        "bar",
        "bar_ts",
        "idx",
        F.col("asof.seq").alias("seq"),
        F.col("asof.ts").alias("ts"),
        F.col("asof.price").alias("price"),
        F.col("asof.volume").alias("volume"),
        (F.col("idx") - F.coalesce(F.lag("idx").over(w), F.lit(0))).alias("cnt"),
        volbar.alias("volbar"),
        F.coalesce("b_volume", F.lit(0)).alias("volbar_aligned"),
        "n_bars",
    )


def smooth_bars(frame: DataFrame, key: str = "symbol", alpha: float = ALPHA) -> DataFrame:
    """Add ``ema_price`` and ``vwap`` to a bar frame, for any ``alpha`` in (0, 1].

    ``vwap`` is formed at non-empty bars and carried forward over empty ones: the ratio
    of the two averages does not change while no volume trades (though both sums may
    shrink to nothing), and is null until some volume has traded.
    """
    weight = F.when(F.col("bar") == 0, F.lit(1.0)).otherwise(F.lit(alpha))
    volume = weight * F.col("volbar")
    sums = {"ema_price": weight * F.col("price"), "_traded": volume * F.col("price"), "_volume": volume}
    so_far = Window.partitionBy(key).orderBy("bar").rowsBetween(Window.unboundedPreceding, 0)
    ratio = F.when(F.col("volbar") > 0, F.col("_traded") / F.col("_volume"))
    return (
        decayed_sums(frame, [key], "bar", keep_factor(alpha), sums)
        .withColumn("vwap", F.last(ratio, ignorenulls=True).over(so_far))
        .drop("_traded", "_volume")
    )


def vwap_bars(
    prints: DataFrame,
    key: str = "symbol",
    interval_us: int = FIVE_MINUTES_US,
    alpha: float = ALPHA,
) -> DataFrame:
    """The full bar table: key, bar, bar_ts, price, volume, cnt, volbar, ema_price, vwap."""
    frame = bar_frame(prints, key, interval_us)
    return smooth_bars(frame, key, alpha).select(
        key, "bar", "bar_ts", "price", "volume", "cnt", "volbar", "ema_price", "vwap"
    )


def bar_log_returns(bars: DataFrame, key: str = "symbol") -> DataFrame:
    """``ln(price_k / price_(k-1))`` for bars ``k >= 1``; empty bars repeat the price and give 0.

    One window per key over its bars, whose number is set by the key's time span.
    """
    w = Window.partitionBy(key).orderBy("bar")
    return bars.select(
        key, "bar", F.log(F.col("price") / F.lag("price").over(w)).alias("ret")
    ).filter(F.col("bar") >= 1)


# Check SQL (DuckDB) for the five-minute grid jobs, over clean prints.
def _with_clean(body: str) -> str:
    from marketlab.operators.trades import CLEAN_PRINTS_SQL

    return f"""
WITH c AS ({CLEAN_PRINTS_SQL}),
n AS (SELECT *, epoch_us(ts) AS t,
             row_number() OVER (PARTITION BY symbol ORDER BY epoch_us(ts), seq) - 1 AS idx FROM c),
s AS (SELECT symbol, min(t) AS f, max(t) AS l, sum(volume) AS total FROM n GROUP BY symbol),
g AS (SELECT symbol, f, total, nb, unnest(range(0, nb)) AS bar
      FROM (SELECT symbol, f, total, CAST(floor((2 * (l - f) + 300000000) / 600000000.0) AS BIGINT) AS nb FROM s)),
gt AS (SELECT symbol, bar, nb, total, f + bar * 300000000 AS gt FROM g),
last_at AS (SELECT symbol, t, max(idx) AS idx FROM n GROUP BY symbol, t),
a AS (SELECT gt.symbol, gt.bar, gt.nb, gt.total, gt.gt, l.idx
      FROM gt ASOF JOIN last_at l ON gt.symbol = l.symbol AND gt.gt >= l.t)
{body}
"""


TIME_GRID_SQL = _with_clean("SELECT symbol, bar, make_timestamp(gt) AS bar_ts FROM gt")

ASOF_GRID_SQL = _with_clean(
    """SELECT a.symbol, a.bar, make_timestamp(a.gt) AS bar_ts, a.idx, n.seq, n.ts, n.price, n.volume
FROM a JOIN n ON a.symbol = n.symbol AND a.idx = n.idx"""
)

BAR_TRADE_COUNTS_SQL = _with_clean(
    """SELECT symbol, bar, idx - coalesce(lag(idx) OVER (PARTITION BY symbol ORDER BY bar), 0) AS cnt FROM a"""
)

BAR_VOLUME_SQL = _with_clean(
    """, cv AS (SELECT symbol, idx, sum(volume) OVER (PARTITION BY symbol ORDER BY idx) AS upto FROM n),
k AS (SELECT symbol, bar, nb, total, idx, lead(idx) OVER (PARTITION BY symbol ORDER BY bar) AS nxt FROM a)
SELECT k.symbol, k.bar,
       CASE WHEN k.nxt IS NULL THEN k.total ELSE coalesce(e.upto, 0) END - coalesce(b.upto, 0) AS volbar
FROM k
LEFT JOIN cv b ON b.symbol = k.symbol AND b.idx = k.idx - 1
LEFT JOIN cv e ON e.symbol = k.symbol AND e.idx = k.nxt - 1"""
)

BAR_VOLUME_ALIGNED_SQL = _with_clean(
    """, b AS (SELECT n.symbol, CAST(ceil((n.t - s.f) / 300000000.0) AS BIGINT) AS bar, sum(n.volume) AS v
      FROM n JOIN s ON n.symbol = s.symbol GROUP BY 1, 2)
SELECT gt.symbol, gt.bar, coalesce(b.v, 0) AS volbar
FROM gt LEFT JOIN b ON gt.symbol = b.symbol AND gt.bar = b.bar"""
)


def realized_volatility(bars: DataFrame, key: str = "symbol") -> DataFrame:
    """Per key and UTC day of the bar: bar returns, realized variance and volatility.

    Uses the five-minute log returns of consecutive bars (an empty bar repeats
    the price and contributes 0); realized variance is their sum of squares.
    """
    from marketlab.functions.ticks import utc_date

    rets = bar_log_returns(bars.select(key, "bar", "bar_ts", "price"), key)
    dated = rets.join(bars.select(key, "bar", "bar_ts"), [key, "bar"])
    return (
        dated.withColumn("trade_date", utc_date(F.unix_micros("bar_ts")))
        .groupBy(key, "trade_date")
        .agg(F.count("ret").alias("returns"), F.sum(F.col("ret") * F.col("ret")).alias("realized_var"))
        .withColumn("realized_vol", F.sqrt("realized_var"))
    )


def vwap_deviation(bars: DataFrame, key: str = "symbol") -> DataFrame:
    """Per key and bar: the as-of price against the smoothed VWAP, in basis points.

    ``deviation_bp = (price - vwap) / vwap * 10000``; null while no volume has
    traded (the VWAP is null then).
    """
    return bars.select(
        key,
        "bar",
        "bar_ts",
        "price",
        "vwap",
        (F.try_divide(F.col("price") - F.col("vwap"), F.col("vwap")) * F.lit(10_000.0)).alias("deviation_bp"),
    )
