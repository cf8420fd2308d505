"""Tick parsing, voting, scrubbing and returns against a plain-Python statement of the rules."""

import random

import pandas as pd
import pytest
from pyspark.sql import Row

from marketlab.operators import sequence, tick_chains
from marketlab.operators import ticks as K
from marketlab.plans import ticks as plans
from tests import rules


def _lines(spark, rows):
    return spark.createDataFrame([Row(seq=s, feed=f, raw=r) for s, f, r in rows], "seq long, feed string, raw string")


def _stamp(i_us: int) -> str:
    """A tick time stamp ``i_us`` microseconds after 2014-08-04 10:00:00."""
    base = pd.Timestamp("2014-08-04 10:00:00")
    t = base + pd.Timedelta(microseconds=i_us)
    return t.strftime("%Y%m%d:%H:%M:%S.") + f"{t.microsecond:06d}"


def test_parse_statuses(spark):
    rows = [
        (1, "f", "20140804:11:42:48.999642,220.71,93834"),
        (2, "f", "20140804:11:42:52.9254,221.23,243446"),  # four fraction digits
        (3, "f", "20140804:11:42:52.9254,221.23,243446,B,extra"),  # extra fields ignored
        (4, "f", ""),
        (5, "f", "20140804"),
        (6, "f", "20140231:11:42:48.999642,220.71,93834"),  # no February 31
        (7, "f", "20140804:25:42:48.999642,220.71,93834"),  # hour 25
        (8, "f", "20140804:11:42:48.9996421,220.71,93834"),  # seven fraction digits
        (9, "f", "20140804:11:42:48,220.71,93834"),  # no point
        (10, "f", "20140804:11:42:48.5,x259.31,11587x"),  # not plain numbers
        (11, "f", "20140804:11:42:48.5,0,100"),  # price 0 fails
        (12, "f", "20140804:11:42:48.5,20000,100"),  # price 20000 fails
        (13, "f", "20140804:11:42:48.5,100,10000000"),  # volume 10^7 fails
        (14, "f", "20140804:11:42:48.5,100,0"),  # volume 0 fails
        (15, "f", "20140804:11:42:48.5,19999.99,9999999\r"),  # carriage return trimmed
        (16, "f", "20000101:00:00:00.5,1,1"),  # year before 2001
        (17, "f", "20140804:11:42:48.5,100"),  # missing volume
    ]
    got = plans.K.parse_ticks(_lines(spark, rows)).toPandas().set_index("seq")
    for seq, _, raw in rows:
        t, p, v, status = rules.parse_line(raw)
        assert got.loc[seq, "status"] == status, raw
        if status != "malformed":
            assert got.loc[seq, "_t"] == t
    assert got.loc[1, "ts"] == pd.Timestamp("2014-08-04 11:42:48.999642")
    assert got.loc[2, "trade_date"].isoformat() == "2014-08-04"


def test_return_gap_bounds(spark):
    """Gaps of exactly 50 ms and 1 s give a return; one microsecond outside does not."""
    rows = []
    seq = 0
    for gap in (50_000, 1_000_000, 49_999, 1_000_001):
        feed = f"gap{gap}"
        t = 0
        for i in range(12):  # a dense run so every line is voted in
            seq += 1
            rows.append((seq, feed, f"{_stamp(t)},100,10"))
            t += 10_000
        seq += 1
        rows.append((seq, feed, f"{_stamp(t - 10_000 + gap)},101,10"))
    rets = K.tick_returns(K.scrub_ticks(K.parse_ticks(_lines(spark, rows)))).toPandas()
    last = rets.groupby("feed").seq.max()
    assert set(last.index) >= {"gap50000", "gap1000000"}
    want = rules.scrub(rows)[2]
    assert sorted((f, s) for f, s, _ in want) == sorted(zip(rets.feed, rets.seq))


def test_price_change_uses_time_order(spark):
    """Price 100 then 101 stamped 250 ms apart gives 2e-5 whichever arrives first."""
    base = [(i + 1, "a", f"{_stamp(i * 1000)},100,10") for i in range(12)]
    later_first = base + [(13, "a", f"{_stamp(11_000 + 250_000)},101,10"), (14, "a", f"{_stamp(11_000)},100,10")]
    rets = K.tick_returns(K.scrub_ticks(K.parse_ticks(_lines(spark, later_first)))).toPandas()
    r = rets.set_index("seq").ret
    assert abs(r[13] - 2e-5) < 1e-15
    assert abs(r[14] - 2e-5) < 1e-15


@pytest.mark.parametrize("which", ["small_tables", "odd_tables"])
@pytest.mark.parametrize("block_rows", [16, None])
def test_scrub_matches_rules(spark, request, monkeypatch, which, block_rows):
    """Verdicts, votes and returns equal the sequential rules, with tiny blocks or the default."""
    if block_rows:
        monkeypatch.setattr(sequence, "BLOCK_ROWS", block_rows)
    folder = request.getfixturevalue(which)
    lines = pd.read_parquet(f"{folder}/tick_lines.parquet")
    verdicts, votes, rets = rules.scrub(lines[["seq", "feed", "raw"]].itertuples(index=False))
    scrubbed = plans.scrubbed(spark, folder).checkpoint()
    got = scrubbed.select("seq", "verdict").toPandas()
    assert len(got) == len(lines)
    assert dict(zip(got.seq, got.verdict)) == verdicts
    vote = plans.tick_neighbour_vote(spark, folder).toPandas()
    assert {s: (a, b, v) for s, a, b, v in vote[["seq", "ahead", "behind", "vote"]].itertuples(index=False)} == votes
    got_rets = K.tick_returns(scrubbed).toPandas()
    want = {s: r for _, s, r in rets}
    assert len(got_rets) == len(want)
    for s, r in zip(got_rets.seq, got_rets.ret):
        assert r == pytest.approx(want[s], rel=1e-12)


def test_scrub_independent_of_partitioning(spark, small_tables):
    lines = plans.load_lines(spark, small_tables)
    one = K.scrub_ticks(K.parse_ticks(lines.repartition(1))).select("seq", "verdict").toPandas()
    many = K.scrub_ticks(K.parse_ticks(lines.repartition(13))).select("seq", "verdict").toPandas()
    assert dict(zip(one.seq, one.verdict)) == dict(zip(many.seq, many.verdict))


def test_noise_summary_adds_up(spark, odd_tables):
    s = plans.tick_noise_summary(spark, odd_tables).toPandas()
    assert (s.lines == s.signal + s.noise_range + s.noise_time + s.malformed).all()
    lines = pd.read_parquet(f"{odd_tables}/tick_lines.parquet").sort_values(["feed", "seq"])
    repeats = (lines.raw == lines.groupby("feed").raw.shift()).sum()
    assert s.repeats.sum() == repeats
    assert s.lines.sum() == len(lines)


def test_range_flags(spark, odd_tables):
    lines = pd.read_parquet(f"{odd_tables}/tick_lines.parquet")
    got = plans.tick_range_flags(spark, odd_tables).toPandas().set_index("seq")
    want = {}
    for seq, raw in zip(lines.seq, lines.raw):
        t, p, v, status = rules.parse_line(raw)
        if status != "malformed":
            pok = p is not None and 0 < p < 20000
            vok = v is not None and 0 < v < 1e7
            want[seq] = (pok, vok, pok and vok)
    assert len(got) == len(want)
    for seq, flags in want.items():
        assert tuple(got.loc[seq, ["price_ok", "volume_ok", "in_range"]]) == flags


def _judge(spark, rows):
    out = K.scrub_ticks(K.parse_ticks(_lines(spark, rows))).select("seq", "verdict").collect()
    return {r.seq: r.verdict for r in out}


def test_hour_early_tick_is_noise_and_next_is_signal(spark):
    # A dense feed: a tick every 100 ms; line 15 is stamped an hour early.
    rows = []
    for i in range(30):
        t = i * 100_000 - (3_600_000_000 if i == 15 else 0)
        rows.append((i + 1, "f", f"{_stamp(t + 3_600_000_000)},100,10"))
    got = _judge(spark, rows)
    assert got[16] == "noise" and got[17] == "signal"
    assert sum(v == "signal" for v in got.values()) == 29


@pytest.mark.parametrize("close,verdict", [(7, "signal"), (6, "noise")])
def test_first_tick_of_a_new_day(spark, close, verdict):
    # Yesterday's dense run, then a new day whose first tick has `close` of its next nine within 2 s.
    day = 86_400_000_000
    rows = [(i + 1, "f", f"{_stamp(i * 100_000)},100,10") for i in range(12)]
    first = 12 + 1
    rows.append((first, "f", f"{_stamp(day)},100,10"))
    for k in range(1, 10):
        t = day + k * 100_000 if k <= close else day + 10_000_000 + k * 3_000_000
        rows.append((first + k, "f", f"{_stamp(t)},100,10"))
    for k in range(10, 20):
        rows.append((first + k, "f", f"{_stamp(day + 10_000_000 + k * 3_000_000)},100,10"))
    got = _judge(spark, rows)
    want, _, _ = rules.scrub(rows)
    assert got == want
    assert got[first] == verdict


def test_feed_without_votes_is_judged_in_blocks(spark, monkeypatch):
    """A feed that opens densely, then ticks every 1.9 s with late and lone lines: blocks agree with one pass."""
    monkeypatch.setattr(sequence, "BLOCK_ROWS", 16)
    rng = random.Random(5)
    t, rows = 0, []
    for i in range(600):
        t += 10_000 if i < 12 else rng.choice([1_900_000] * 12 + [2_000_000, 2_000_001, 3_900_000, -1_500_000])
        rows.append((i + 1, "slow", f"{_stamp(t)},{0 if rng.random() < 0.05 else 100},10"))
    got = _judge(spark, rows)
    assert got == rules.scrub(rows)[0]
    assert {"signal", "noise"} == set(got.values())


def test_outcomes_of_a_block_for_every_entry():
    rng = random.Random(3)
    for _ in range(200):
        times = [rng.randrange(60) for _ in range(rng.randrange(12))]
        found = tick_chains.outcomes(times, 4)
        for entry in range(-10, 70):
            leaves = next((out for lo, hi, out in found if lo <= entry <= hi), entry)
            assert leaves == tick_chains._accept(times, entry, 4)


def test_combined_steps_equal_single_ones():
    rng = random.Random(4)
    for _ in range(200):
        blocks = [[rng.randrange(60) for _ in range(rng.randrange(5))] for _ in range(4)]
        found = tick_chains.combine(tick_chains.outcomes(b, 4) for b in blocks)
        assert found == tick_chains.outcomes([t for b in blocks for t in b], 4)


def test_sparse_feed_leaves_little_to_follow(spark, monkeypatch):
    """Made-up feeds with a tick every 10 s, one of them with dense spells: the tables that are followed stay small."""
    monkeypatch.setattr(sequence, "BLOCK_ROWS", 16)
    monkeypatch.setattr(tick_chains, "FAN", 4)
    tables = []
    monkeypatch.setattr(tick_chains, "follow_blocks", lambda steps, seeds, fan, f=tick_chains.follow_blocks: tables.append(steps) or f(steps, seeds, fan))
    rng = random.Random(6)
    rows, t = [], 0
    for i in range(3000):
        dense = i % 600 < 20
        t += 100_000 if dense else 10_000_000 + rng.choice([0, 0, 0, -8_500_000, -12_000_000])
        rows.append((2 * i + 1, "spells", f"{_stamp(t)},100,10"))
        rows.append((2 * i + 2, "sparse", f"{_stamp(i * 10_000_000)},100,10"))
    assert _judge(spark, rows) == rules.scrub(rows)[0]
    blocks = tables[0].groupBy("feed", "_blk").count()
    assert blocks.count() > 370 and tables[0].filter("feed = 'sparse' AND lo <= hi").count() == 0
    assert tables[0].count() < 2 * blocks.count() and len(tables) > 1


def test_returns_take_votes_once(spark, small_tables):
    plan = plans.tick_returns(spark, small_tables)._jdf.queryExecution().optimizedPlan().toString()
    assert "ahead" not in plan and "MapInPandas" not in plan
