"""Correlations, liquidity and repost cascades against direct pandas calculations."""

import math
import re

import numpy as np
import pandas as pd
import pytest

from marketlab.operators import market
from marketlab.plans import bars as plans
from marketlab.plans import sentiment
from tests.compare import duck
from marketlab.operators.trades import CLEAN_PRINTS_SQL


def _clean(folder):
    prints = duck(folder, CLEAN_PRINTS_SQL)
    prints["t"] = prints.ts.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]").astype("int64")
    return prints.sort_values(["symbol", "t", "seq"])


def test_price_correlations(spark, odd_tables):
    step, series = 300_000_000, {}
    for symbol, rows in _clean(odd_tables).groupby("symbol"):
        t, price = rows.t.to_numpy(), rows.price.to_numpy()
        slots = np.arange(-(-t[0] // step), t[-1] // step + 1)
        if len(slots) > 1:
            asof = price[np.searchsorted(t, slots * step, side="right") - 1]
            series[symbol] = pd.Series(np.log(asof[1:] / asof[:-1]), slots[1:])
    want = {}
    for a in series:
        for b in series:
            both = pd.concat([series[a], series[b]], axis=1, join="inner")
            if a < b and len(both):
                varied = len(both) >= 3 and (both.nunique() > 1).all()
                want[a, b] = len(both), both[0].corr(both[1]) if varied else None
    got = {(r.symbol_a, r.symbol_b): (r.n, r["corr"]) for r in plans.price_correlation_run(spark, odd_tables).collect()}
    assert got.keys() == want.keys() and got
    for pair, (n, corr) in want.items():
        assert got[pair][0] == n
        assert got[pair][1] == (corr if corr is None else pytest.approx(corr, abs=1e-9))


def test_correlations_do_not_depend_on_tiles(spark):
    """Made-up returns of nine symbols with gaps, a constant one and one that meets others only twice."""
    rng = np.random.default_rng(3)
    rows = [(f"s{k}", t, 0.01 if k == 4 else float(rng.normal())) for k in range(9) for t in range(60) if rng.random() < 0.7 and (k != 8 or t < 2)]
    returns = spark.createDataFrame(rows, "symbol string, slot long, ret double")
    frame = pd.DataFrame(rows, columns=["symbol", "slot", "ret"]).pivot(index="slot", columns="symbol", values="ret")
    for symbols, slots in ((100, 1000), (3, 7)):
        got = {(r.symbol_a, r.symbol_b): (r.n, r["corr"]) for r in market.return_correlations(returns, symbols, slots).collect()}
        pairs = [(a, b) for a in frame for b in frame if a < b and frame[[a, b]].dropna().size]
        assert got.keys() == set(pairs)
        for a, b in pairs:
            both = frame[[a, b]].dropna()
            assert got[a, b] == (len(both), None if len(both) < 3 or "s4" in (a, b) else pytest.approx(both[a].corr(both[b]), abs=1e-12))


def test_liquidity(spark, odd_tables):
    want = {}
    for symbol, rows in _clean(odd_tables).groupby("symbol"):
        side = np.sign(rows.price.diff()).replace(0, np.nan).ffill()
        for day, d in rows.assign(side=side).groupby(rows.t // 86_400_000_000):
            change = d.price.diff().to_numpy()[1:]
            x, y = change[:-1], change[1:]
            c = ((x - x.mean()) * (y - y.mean())).mean() if len(x) >= 2 else None
            value = (d.price * d.volume).sum()
            want[symbol, pd.Timestamp(day, unit="D").date()] = (
                len(d), d.volume[d.side == 1].sum(), d.volume[d.side == -1].sum(),
                None if c is None else 2 * math.sqrt(max(-c, 0)),
                abs(math.log(d.price.iloc[-1] / d.price.iloc[0])) / value if value else None,
            )
    got = {(r.symbol, r.trade_date): r for r in plans.trade_liquidity_run(spark, odd_tables).collect()}
    assert got.keys() == want.keys()
    for key, (prints, bought, sold, spread, illiquidity) in want.items():
        r = got[key]
        assert (r.prints, r.buy_volume, r.sell_volume) == (prints, bought, sold)
        assert r.spread == (spread if spread is None else pytest.approx(spread, abs=2e-6))
        assert r.illiquidity == (illiquidity if illiquidity is None else pytest.approx(illiquidity, rel=1e-9))
        assert r.imbalance == (pytest.approx((bought - sold) / (bought + sold)) if bought + sold else None)


def test_repost_cascades(spark, small_tables):
    posts = pd.read_parquet(f"{small_tables}/posts.parquet").drop_duplicates("post_id")
    want = {}
    for post_id, text in zip(posts.post_id, posts.text):
        depth = 0
        while (cut := re.match(r"RT @[^ :]+: ", text)):
            text, depth = text[cut.end():], depth + 1
        want.setdefault(text, []).append((depth, post_id))
    want = {root: found for root, found in want.items() if max(found)[0]}
    got = {r.root_text: r for r in sentiment.repost_cascades(spark, small_tables).collect()}
    assert got.keys() == want.keys() and got
    for root, found in want.items():
        firsts = [post_id for depth, post_id in found if depth == 0]
        r = got[root]
        assert (r.originals, r.reposts, r.max_depth) == (len(firsts), len(found) - len(firsts), max(found)[0])
        assert r.first_post_id == min(firsts, default=None)
