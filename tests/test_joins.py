"""The as-of join against the bar job's own as-of print and hand-made cases."""

import pandas as pd

from marketlab.operators import joins, sequence
from marketlab.operators import bars as B
from marketlab.plans import bars as plans


def test_asof_matches_bar_grid(spark, odd_tables, monkeypatch):
    monkeypatch.setattr(sequence, "BLOCK_ROWS", 64)
    prints = plans.clean(spark, odd_tables)
    spans = B.key_spans(prints, "symbol", B.FIVE_MINUTES_US)
    grid = B.grid(spans, "symbol", B.FIVE_MINUTES_US).select("symbol", "bar", "bar_ts")
    got = joins.asof_join(grid, prints, ["symbol"], "bar_ts", "ts", "bar", "seq").toPandas()
    want = plans.trade_asof_grid(spark, odd_tables).toPandas()
    m = got.merge(want, on=["symbol", "bar"])
    assert len(m) == len(want) == len(got)
    assert (m.match_seq == m.seq).all() and (m.match_price == m.price).all()


def test_asof_edges(spark):
    left = spark.createDataFrame(
        [("a", 1, pd.Timestamp("2020-01-01 00:00:05").to_pydatetime()), ("a", 2, pd.Timestamp("2020-01-01 00:00:00").to_pydatetime()),
         ("b", 3, pd.Timestamp("2020-01-01 00:00:10").to_pydatetime())],
        "k string, id long, t timestamp",
    )
    right = spark.createDataFrame(
        [("a", 10, pd.Timestamp("2020-01-01 00:00:05").to_pydatetime(), 1.0), ("a", 11, pd.Timestamp("2020-01-01 00:00:05").to_pydatetime(), 2.0),
         ("a", 12, pd.Timestamp("2020-01-01 00:00:06").to_pydatetime(), 3.0), ("b", 13, pd.Timestamp("2020-01-01 00:00:11").to_pydatetime(), 4.0)],
        "k string, seq long, t timestamp, v double",
    )
    got = {r.id: (r.match_seq, r.match_v) for r in joins.asof_join(left, right, ["k"], "t", "t", "id", "seq").collect()}
    # Equal times count, the later seq wins a tie, nothing earlier gives nulls.
    assert got == {1: (11, 2.0), 2: (None, None), 3: (None, None)}
