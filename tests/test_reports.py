"""Report queries against direct pandas computations over the same rows."""

import math

import numpy as np
import pandas as pd
import pytest
from marketlab.plans import sentiment, ticks
from tests import rules


@pytest.fixture(scope="module")
def scrub_rows(spark, small_tables):
    lines = pd.read_parquet(f"{small_tables}/tick_lines.parquet")
    verdicts, _, rets = rules.scrub(lines[["seq", "feed", "raw"]].itertuples(index=False))
    parsed = {s: rules.parse_line(r) for s, r in zip(lines.seq, lines.raw)}
    return lines, verdicts, rets, parsed


def test_signal_bars_match_recurrence(spark, small_tables, scrub_rows):
    lines, verdicts, _, parsed = scrub_rows
    got = ticks.tick_signal_bars(spark, small_tables).toPandas().set_index(["feed", "bar"])
    count = 0
    for feed, g in lines.groupby("feed"):
        prints = [(s, parsed[s][0], parsed[s][1], parsed[s][2]) for s in g.seq if verdicts[s] == "signal"]
        if not prints:
            continue
        for bar, _, price, vol, cnt, volbar, ema, vwap in rules.bars(prints):
            row = got.loc[(feed, bar)]
            assert row.price == price and row.cnt == cnt
            assert row.volbar == pytest.approx(volbar, rel=1e-12)
            assert row.ema_price == pytest.approx(ema, rel=1e-12)
            assert row.vwap == pytest.approx(vwap, rel=1e-9)
            count += 1
    assert count == len(got)


def test_daily_ohlcv(spark, small_tables, scrub_rows):
    lines, verdicts, _, parsed = scrub_rows
    rows = []
    for s, f in zip(lines.seq, lines.feed):
        if verdicts[s] == "signal":
            t, p, v, _ = parsed[s]
            rows.append((f, s, t, p, v, pd.Timestamp(t, unit="us").date()))
    df = pd.DataFrame(rows, columns=["feed", "seq", "t", "price", "volume", "trade_date"]).sort_values(["t", "seq"])
    want = df.groupby(["feed", "trade_date"]).agg(
        open=("price", "first"), high=("price", "max"), low=("price", "min"), close=("price", "last"),
        volume=("volume", "sum"), ticks=("seq", "size"),
    ).reset_index()
    got = ticks.tick_daily_ohlcv(spark, small_tables).toPandas()
    m = got.merge(want, on=["feed", "trade_date"], suffixes=("", "_w"))
    assert len(m) == len(got) == len(want)
    for c in ["open", "high", "low", "close", "volume", "ticks"]:
        assert np.allclose(m[c], m[c + "_w"], rtol=1e-12), c


def test_quantiles_within_rank_error(spark, small_tables, scrub_rows):
    _, _, rets, _ = scrub_rows
    got = ticks.tick_return_quantiles_approx(spark, small_tables).toPandas()
    by_feed = pd.DataFrame(rets, columns=["feed", "seq", "ret"]).groupby("feed").ret
    assert len(got) == 7 * by_feed.ngroups
    for feed, q, value in got.itertuples(index=False):
        xs = np.sort(by_feed.get_group(feed).to_numpy())
        n = len(xs)
        ranks = np.flatnonzero(xs == value) + 1
        assert len(ranks) > 0
        target = math.ceil(q * n)
        assert np.min(np.abs(ranks - target)) <= 0.01 * n + 1


def test_sample_is_nested_and_sized(spark, small_tables):
    full = ticks.tick_return_sample(spark, small_tables).toPandas()
    n = len(full)
    size = 1000.0
    for f in (0.2, 0.5):
        part = ticks.tick_return_sample(spark, small_tables, budget=f * size, size=size).toPandas()
        assert abs(len(part) - n * f) <= 3 * math.sqrt(n * f * (1 - f)) + 1
        assert set(part.seq) <= set(full.seq)
    small = set(ticks.tick_return_sample(spark, small_tables, budget=200, size=size).toPandas().seq)
    large = set(ticks.tick_return_sample(spark, small_tables, budget=500, size=size).toPandas().seq)
    assert small <= large


def test_distinct_posts_estimate_within_bound(spark, small_tables):
    posts = pd.read_parquet(f"{small_tables}/posts.parquet")
    comp = pd.read_parquet(f"{small_tables}/companies.parquet")
    exact = {}
    for pid, text in zip(posts.post_id, posts.text):
        toks = set(text.lower().split(" "))
        for name, sid in zip(comp.name, comp.stock_id):
            if name in toks:
                exact.setdefault(sid, set()).add(pid)
    got = sentiment.mention_distinct_posts_approx(spark, small_tables).toPandas()
    assert set(got.stock_id) == set(exact)
    for sid, est in zip(got.stock_id, got.posts_est):
        e = len(exact[sid])
        assert abs(est - e) <= 0.05 * e + 1


def test_daily_sentiment_and_correlation(spark, odd_tables):
    tags = sentiment.company_tags(spark, odd_tables).toPandas()
    lex = dict(sentiment.lexicon(spark, odd_tables).toPandas().itertuples(index=False))
    rows = []
    for pid, d, sid, text in tags[["post_id", "post_date", "stock_id", "text"]].itertuples(index=False):
        toks = text.lower().split(" ")
        n = len(toks) + 1
        rows.append((d, sid, sum(lex.get(t) == 1 for t in toks) / n, sum(lex.get(t) == -1 for t in toks) / n))
    df = pd.DataFrame(rows, columns=["post_date", "stock_id", "pos", "neg"]).dropna(subset=["post_date"])
    want = df.groupby(["post_date", "stock_id"]).agg(mentions=("pos", "size"), pos_ratio=("pos", "mean"), neg_ratio=("neg", "mean")).reset_index()
    got = sentiment.company_daily_sentiment(spark, odd_tables).toPandas()
    m = got.merge(want, on=["post_date", "stock_id"], suffixes=("", "_w"))
    assert len(m) == len(got) == len(want)
    assert (m.mentions == m.mentions_w).all()
    assert np.allclose(m.pos_ratio, m.pos_ratio_w) and np.allclose(m.net, m.pos_ratio_w - m.neg_ratio_w)

    rets = sentiment.returns_unpivot(spark, odd_tables).toPandas().rename(columns={"trade_date": "post_date"})
    j = got.merge(rets, on=["post_date", "stock_id"])
    corr = sentiment.sentiment_return_correlation(spark, odd_tables).toPandas().set_index("stock_id")
    for sid, g in j.groupby("stock_id"):
        assert corr.loc[sid, "days"] == len(g)
        if len(g) >= 3 and g.net.var() > 0 and g.ret.var() > 0:
            assert corr.loc[sid, "corr"] == pytest.approx(np.corrcoef(g.net, g.ret)[0, 1], rel=1e-9)
        else:
            assert pd.isna(corr.loc[sid, "corr"])


def test_top_words(spark, small_tables):
    tags = sentiment.company_tags(spark, small_tables).toPandas()
    lex = dict(sentiment.lexicon(spark, small_tables).toPandas().itertuples(index=False))
    counts = {}
    for sid, text in zip(tags.stock_id, tags.text):
        for t in text.lower().split(" "):
            if t in lex:
                counts[(sid, lex[t], t)] = counts.get((sid, lex[t], t), 0) + 1
    want = []
    for (sid, pol), grp in pd.Series(counts).groupby(level=[0, 1]):
        items = sorted(((w, c) for (_, _, w), c in grp.items()), key=lambda x: (-x[1], x[0]))[:5]
        want += [(sid, pol, r + 1, w, c) for r, (w, c) in enumerate(items)]
    got = sentiment.company_top_sentiment_words(spark, small_tables).toPandas()
    assert sorted(map(tuple, got[["stock_id", "polarity", "rank", "word", "uses"]].values.tolist())) == sorted(want)


def test_gap_profile(spark, small_tables, scrub_rows):
    lines, verdicts, _, parsed = scrub_rows
    gaps = {}
    for feed, g in lines.sort_values("seq").groupby("feed"):
        prev = None
        for s in g.seq:
            if verdicts[s] != "signal":
                continue
            t = parsed[s][0]
            if prev is not None:
                day = pd.Timestamp(t, unit="us").date()
                gaps.setdefault((feed, day), []).append(abs(t - prev))
            prev = t
    got = ticks.tick_gap_profile(spark, small_tables).toPandas()
    assert len(got) == len(gaps)
    for feed, day, n, p50, p90, p99, mx in got.itertuples(index=False):
        xs = np.sort(np.array(gaps[(feed, day)]))
        assert n == len(xs) and mx == xs[-1]
        for q, v in ((0.5, p50), (0.9, p90), (0.99, p99)):
            ranks = np.flatnonzero(xs == v) + 1
            assert len(ranks) and np.min(np.abs(ranks - math.ceil(q * len(xs)))) <= 0.01 * len(xs) + 1
