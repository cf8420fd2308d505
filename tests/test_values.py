"""Values of jobs whose parts are tested elsewhere, against direct calculations over small tables."""

import datetime as dt
import math
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from marketlab.plans import bars, sentiment, ticks
from marketlab.sources import posts
from tests import rules


@pytest.fixture(scope="module")
def scrubbed(small_tables):
    lines = pd.read_parquet(f"{small_tables}/tick_lines.parquet")
    verdicts, _, rets = rules.scrub(lines[["seq", "feed", "raw"]].itertuples(index=False))
    return lines, verdicts, pd.DataFrame(rets, columns=["feed", "seq", "ret"])


def check_report(row, values):
    """A normality report against the direct sum; small or constant samples have no statistic."""
    assert row["n"] == len(values)
    assert (row["mean"], row["sd"]) == (pytest.approx(np.mean(values), rel=1e-9, abs=1e-15), pytest.approx(np.std(values), rel=1e-9, abs=1e-15))
    if len(values) >= 4 and np.ptp(values) > 0 and np.abs(values - np.mean(values)).max() > 37 * np.std(values):
        assert row["reject"]  # further out than the direct sum can go
    elif len(values) >= 4 and np.ptp(values) > 0:
        assert row["ad_stat"] == pytest.approx(rules.anderson_darling(values), rel=1e-7)
        assert row["reject"] == (row["ad_stat"] > 0.787)
    else:
        assert row["ad_stat"] is None and row["reject"] is None


def test_moments_and_scores_of_returns(spark, small_tables, scrubbed):
    xs = scrubbed[2].ret.to_numpy()
    assert tuple(ticks.tick_return_moments(spark, small_tables).first()) == (len(xs), pytest.approx(xs.mean()), pytest.approx(xs.std()))
    got = ticks.tick_normal_scores(spark, small_tables).toPandas().merge(scrubbed[2], on=["feed", "seq"])
    assert len(got) == len(xs)
    z = (got.ret - xs.mean()) / xs.std()
    upper = np.array([0.5 * math.erfc(v / math.sqrt(2)) for v in z])
    assert np.allclose(got.z, z) and np.allclose(got.phi, 1 - upper) and np.allclose(got.log_upper, np.log(upper))
    assert np.allclose(got.log_phi, [math.log(0.5 * math.erfc(-v / math.sqrt(2))) for v in z])


def test_normality_by_feed(spark, small_tables, scrubbed):
    rows = ticks.tick_normality_by_feed(spark, small_tables).collect()
    by_feed = {f: g.ret.to_numpy() for f, g in scrubbed[2].groupby("feed")}
    assert {r.feed for r in rows} == set(by_feed)
    for r in rows:
        check_report(r, by_feed[r.feed])


def test_quality_job_writes_every_line_and_reports(spark, small_tables, scrubbed, tmp_path):
    lines, verdicts, rets = scrubbed
    check_report(ticks.tick_quality_run(spark, small_tables, str(tmp_path)).first(), rets.ret.to_numpy())
    want = defaultdict(list)
    for seq, feed, raw in lines.sort_values("seq")[["seq", "feed", "raw"]].itertuples(index=False):
        want[verdicts.get(seq, "malformed"), feed].append(raw)
    written = spark.read.text(str(tmp_path / "lines"), lineSep="\n").selectExpr("verdict", "feed", "value", "_metadata.file_name AS f", "_metadata.file_block_start AS s", "monotonically_increasing_id() AS i")
    got = defaultdict(list)
    for r in written.orderBy("f", "s", "i").collect():
        got[r.verdict, r.feed].append(r.value)
    assert got == want


def test_bar_returns_by_symbol(spark, small_tables):
    table = bars.bars_of(bars.clean(spark, small_tables)).toPandas().sort_values(["symbol", "bar"])
    rows = {r.symbol: r for r in bars.bar_return_normality(spark, small_tables).collect()}
    want = {s: np.diff(np.log(g.price.to_numpy())) for s, g in table.groupby("symbol") if len(g) > 1}
    assert set(rows) == set(want)
    for symbol, values in want.items():
        check_report(rows[symbol], values)


def test_labels_and_predictions_of_mentions(spark, small_tables):
    returns = {(r.stock_id, r.trade_date): r.ret for r in sentiment.returns_unpivot(spark, small_tables).collect()}
    tags = sentiment.company_tags(spark, small_tables).collect()
    days = {s: sorted(d for i, d in returns if i == s) for s in range(9)}
    same = Counter((t.post_id, t.stock_id, returns[t.stock_id, t.post_date]) for t in tags if (t.stock_id, t.post_date) in returns)
    assert Counter((r.post_id, r.stock_id, r.ret) for r in sentiment.mention_returns(spark, small_tables).collect()) == same
    following = Counter()
    for t in tags:
        later = [d for d in days[t.stock_id] if t.post_date and d > t.post_date]
        if (t.stock_id, t.post_date) in returns and later:
            following[t.post_id, t.stock_id, returns[t.stock_id, later[0]]] += 1
    assert Counter((r.post_id, r.stock_id, r.ret) for r in sentiment.mention_returns_next_day(spark, small_tables).collect()) == following

    rows = sentiment.sentiment_features(spark, small_tables).collect()
    x, y = (np.array([r[c] for r in rows]) for c in ("features", "label"))
    w = np.linalg.lstsq(x, y, rcond=None)[0]
    assert tuple(sentiment.training_mse(spark, small_tables).first()) == (len(y), pytest.approx(np.mean((y - x @ w) ** 2)))
    want = {(r.post_id, r.stock_id): (r.label, pytest.approx(p, abs=1e-12)) for r, p in zip(rows, x @ w)}
    assert {(r.post_id, r.stock_id): (r.label, r.prediction) for r in sentiment.return_predict(spark, small_tables).collect()} == want


def test_post_files_with_broken_lines(spark, odd_tables, tmp_path):
    stored = sentiment.load_posts(spark, odd_tables)
    posts.write_posts(stored, str(tmp_path / "posts"))
    broken = ['{"post_id": 1, "text": "cut', "no json", "[1"]  # made up
    spark.createDataFrame([(b,) for b in broken], "value string").write.mode("append").text(str(tmp_path / "posts"))
    good, bad = posts.scan_posts(spark, str(tmp_path / "posts"), str(tmp_path / "rejects"))
    assert bad == 3 and sorted(r.value for r in spark.read.text(str(tmp_path / "rejects")).collect()) == sorted(broken)
    assert Counter(map(tuple, good.collect())) == Counter(map(tuple, stored.collect()))


def test_bars_from_files_at_two_scales(spark, tmp_path):
    """Made-up prints of one symbol, one of them repeated and one before trading starts."""
    rng = np.random.default_rng(1)
    start = pd.Timestamp("2014-03-04 09:00:00")
    seconds = np.cumsum(rng.integers(1, 400, 300))
    prints = [(start + pd.Timedelta(int(s), "s"), round(50 + float(rng.normal()), 2), int(rng.integers(1, 90))) for s in seconds]
    lines = [f"{t:%Y-%m-%d %H:%M:%S}.000000,{p},{v}" for t, p, v in prints]
    (tmp_path / "trades/symbol=AA").mkdir(parents=True)
    (tmp_path / "trades/symbol=AA/x.csv").write_text("\n".join(["TIME,price,volume", "2013-03-04 09:00:00.000000,1,1", *lines, lines[5]]) + "\n")
    (tmp_path / "symbols.csv").write_text("SYMBOL,drift,sigma,intensity,start_date,price\nAA,0.1,0.2,100,2014.3.4T09:00:00,50\n")
    got = bars.bars_from_files(spark, str(tmp_path / "symbols.csv"), str(tmp_path / "trades"), str(tmp_path / "out"), intervals_min=(5, 60)).toPandas()
    for minutes in (5, 60):
        want = rules.bars([(i, int(t.value // 1000), p, v) for i, (t, p, v) in enumerate(prints)], minutes * 60_000_000)
        rows = got[got.interval_min == minutes].sort_values("bar")
        assert len(rows) == len(want) > 5
        for r, (bar, _, price, _, cnt, volbar, ema, vwap) in zip(rows.itertuples(), want):
            assert (r.bar, r.price, r.cnt, r.volbar) == (bar, price, cnt, volbar)
            assert (r.ema_price, r.vwap) == (pytest.approx(ema), pytest.approx(vwap))
    assert spark.read.parquet(str(tmp_path / "out/quarantine")).count() == 1
