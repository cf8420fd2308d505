"""Bars against the recurrence they are defined by, plus a small case worked by hand."""

import math
import random

import numpy as np

import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketlab.operators import bars as B
from marketlab.operators import sequence
from marketlab.operators import trades as T
from marketlab.plans import bars as plans
from tests import rules

SCHEMA = "symbol string, seq long, ts timestamp, price double, volume long"


def _prints(spark, rows):
    base = pd.Timestamp("2014-03-03 10:00:00")
    data = [("XYZ", i, (base + pd.Timedelta(seconds=s)).to_pydatetime(), p, v) for i, (s, p, v) in enumerate(rows)]
    return spark.createDataFrame(data, SCHEMA)


def test_hand_worked_bars(spark):
    rows = [(0, 10.0, 1), (100, 11.0, 2), (300, 12.0, 4), (400, 13.0, 8), (1000, 14.0, 16), (1300, 15.0, 32)]
    got = B.vwap_bars(_prints(spark, rows)).orderBy("bar").toPandas()
    assert list(got.price) == [10, 12, 13, 13]
    assert list(got.cnt) == [0, 2, 1, 0]
    assert list(got.volbar) == [3, 4, 0, 56]
    assert list(got.ema_price) == pytest.approx([10, 11.9, 12.945, 12.99725])
    assert list(got.vwap) == pytest.approx([10, 11.924051, 11.924051, 12.999800], abs=1e-6)
    aligned = B.bar_frame(_prints(spark, rows)).orderBy("bar").toPandas()
    assert list(aligned.volbar_aligned) == [1, 6, 8, 0]


def test_short_span_has_no_bars(spark):
    """A span under half an interval rounds to zero bars."""
    assert B.vwap_bars(_prints(spark, [(0, 10.0, 1), (149, 11.0, 1)])).count() == 0
    assert B.vwap_bars(_prints(spark, [(0, 10.0, 1), (150, 11.0, 1)])).count() == 1


def test_vwap_survives_long_quiet_runs(spark):
    """Hundreds of empty bars keep the last VWAP instead of decaying to 0/0."""
    rows = [(0, 10.0, 5), (10, 11.0, 5), (300 * 600, 12.0, 5)]
    got = B.vwap_bars(_prints(spark, rows)).orderBy("bar").toPandas()
    # Bar 0 trades 5 at 10; bars 1-598 are empty; the last bar trades 10 at the as-of price 11.
    # A plain recurrence underflows to 0/0 here; the exact ratio stays at 10, then moves to 11.
    assert len(got) == 600
    assert list(got.vwap) == pytest.approx([10.0] * 599 + [11.0], rel=1e-12)


@pytest.mark.parametrize("which", ["small_tables", "odd_tables"])
def test_bars_match_recurrence(spark, request, which):
    folder = request.getfixturevalue(which)
    clean = plans.clean(spark, folder).toPandas()
    got = plans.bars_of(plans.clean(spark, folder)).toPandas().set_index(["symbol", "bar"])
    total = 0
    for sym, g in clean.groupby("symbol"):
        prints = [(s, int(t.value // 1000), p, v) for s, t, p, v in g[["seq", "ts", "price", "volume"]].itertuples(index=False)]
        for bar, idx, price, vol, cnt, volbar, ema, vwap in rules.bars(prints):
            row = got.loc[(sym, bar)]
            assert row.price == price and row.volume == vol and row.cnt == cnt and row.volbar == volbar
            assert row.ema_price == pytest.approx(ema, rel=1e-12)
            if vwap is None:
                assert pd.isna(row.vwap)
            else:
                assert row.vwap == pytest.approx(vwap, rel=1e-9)
            total += 1
    assert total == len(got)


def test_bar_volume_sums_to_traded_volume(spark, odd_tables):
    bars = plans.bar_volume(spark, odd_tables).groupBy("symbol").sum("volbar").toPandas()
    clean = plans.clean(spark, odd_tables).groupBy("symbol").sum("volume").toPandas()
    merged = bars.merge(clean, on="symbol")
    assert (merged["sum(volbar)"] == merged["sum(volume)"]).all()


def test_price_ema_matches_recurrence(spark, odd_tables, monkeypatch):
    monkeypatch.setattr(sequence, "BLOCK_ROWS", 32)
    got = plans.trade_price_ema(spark, odd_tables).toPandas().set_index("seq")
    clean = plans.clean(spark, odd_tables).toPandas()
    clean["t"] = clean.ts.map(lambda t: t.value)
    for _, g in clean.sort_values(["t", "seq"]).groupby("symbol"):
        e = None
        for seq, p in zip(g.seq, g.price):
            e = p if e is None else 0.95 * p + 0.05 * e
            assert got.loc[seq, "ema_price"] == pytest.approx(e, rel=1e-12)


def test_clean_quarantines_with_reason(spark, odd_tables):
    trades = plans.load_trades(spark, odd_tables)
    symbols = plans.load_symbols(spark, odd_tables)
    checked = T.validate_prints(trades, symbols).toPandas()
    assert checked.seq.is_unique
    bad = checked[checked.reason.notna()]
    assert set(bad.reason) <= {"price_missing", "price_not_positive", "volume_missing", "volume_negative", "unknown_symbol", "start_missing", "outside_window"}
    assert (bad.reason == "price_missing").sum() == checked.price.isna().sum()


def test_upsert_equals_full_run(spark, small_tables):
    full = plans.bars_of(plans.clean(spark, small_tables)).toPandas()
    merged = plans.bar_table_upsert(spark, small_tables).toPandas()
    key = ["symbol", "bar"]
    a = full.sort_values(key).reset_index(drop=True)
    b = merged[full.columns].sort_values(key).reset_index(drop=True)
    assert len(a) == len(b)
    assert (a[key + ["cnt", "volbar", "volume"]].values == b[key + ["cnt", "volbar", "volume"]].values).all()
    assert all(math.isclose(x, y, rel_tol=1e-12) for x, y in zip(a.ema_price, b.ema_price))


def test_realized_volatility_matches_direct_sum(spark, small_tables):
    got = plans.bar_realized_volatility(spark, small_tables).toPandas()
    bars = plans.bars_of(plans.clean(spark, small_tables)).toPandas().sort_values(["symbol", "bar"])
    bars["ret"] = bars.groupby("symbol").price.transform(lambda p: np.log(p / p.shift()))
    bars["trade_date"] = bars.bar_ts.dt.date
    want = bars.dropna(subset=["ret"]).groupby(["symbol", "trade_date"]).ret.agg(
        returns="size", realized_var=lambda r: float((r * r).sum())
    ).reset_index()
    m = got.merge(want, on=["symbol", "trade_date"], suffixes=("", "_w"))
    assert len(m) == len(got) == len(want)
    assert (m.returns == m.returns_w).all()
    assert np.allclose(m.realized_var, m.realized_var_w, rtol=1e-12, atol=0)
    assert np.allclose(m.realized_vol, np.sqrt(m.realized_var_w), rtol=1e-12, atol=0)


def test_vwap_deviation(spark, small_tables):
    got = plans.bar_vwap_deviation(spark, small_tables).toPandas()
    bars = plans.bars_of(plans.clean(spark, small_tables)).toPandas()
    m = got.merge(bars, on=["symbol", "bar"], suffixes=("", "_b"))
    assert len(m) == len(bars) == len(got)
    want = (m.price_b - m.vwap_b) / m.vwap_b * 1e4
    assert np.allclose(m.deviation_bp.astype(float), want.astype(float), rtol=1e-12, equal_nan=True)


@pytest.mark.parametrize("alpha", [0.95, 0.01, 1e-5, 1.0])
def test_averages_keep_all_history(spark, monkeypatch, alpha):
    """Smoothing over prints (in tiny blocks) and over bars equals the recurrence for any factor."""
    monkeypatch.setattr(sequence, "BLOCK_ROWS", 64)
    rng = random.Random(7)
    base = 1_400_000_000_000_000
    rows = [(i, base + i * 100_000_000, 10.0 + 90 * rng.random(), rng.choice([0, 5, 900])) for i in range(2_000)]
    prints = spark.createDataFrame([("A", s, t, p, v) for s, t, p, v in rows], "symbol string, seq long, t long, price double, volume long")
    prints = prints.select("symbol", "seq", F.timestamp_micros("t").alias("ts"), "price", "volume")
    got = [r.ema_price for r in T.price_ema(prints, alpha).orderBy("seq").collect()]
    want, e = [], None
    for _, _, price, _ in rows:
        e = price if e is None else alpha * price + (1 - alpha) * e
        want.append(e)
    assert got == pytest.approx(want, rel=1e-12)
    bars = [(r.ema_price, r.vwap) for r in B.vwap_bars(prints, alpha=alpha).orderBy("bar").collect()]
    expected = [(ema, vwap) for *_, ema, vwap in rules.bars(rows, alpha=alpha)]
    assert [b[0] for b in bars] == pytest.approx([x[0] for x in expected], rel=1e-12)
    assert [b[1] for b in bars if b[1]] == pytest.approx([x[1] for x in expected if x[1]], rel=1e-12)
