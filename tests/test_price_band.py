"""The price check on streams against a loop over all earlier prints."""

import random

import numpy as np
import pytest

from marketlab.operators.trades import clean_prints
from marketlab.streaming import price_band


def test_sums_of_earlier_rows_in_a_span():
    rng = np.random.default_rng(2)
    for n in (0, 1, 2, 7, 64, 100):
        times, values = rng.integers(0, 40, n), rng.integers(1, 9, n)
        count, total = price_band.earlier_in_span(times, values, 10)
        for i in range(n):
            near = [values[j] for j in range(i) if times[i] - 10 <= times[j] <= times[i]]
            assert (count[i], total[i]) == (len(near), sum(near))


@pytest.mark.parametrize("name", ["small_tables", "odd_tables"])
def test_any_batches_and_restarts_equal_a_loop(spark, name, request, tmp_path):
    folder = request.getfixturevalue(name)
    trades, symbols = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("trades", "symbols"))
    busy = [r.symbol for r in trades.groupBy("symbol").count().orderBy("count", ascending=False).limit(4).collect()]
    trades = trades.filter(trades.symbol.isin(busy))
    rows = clean_prints(trades, symbols).toPandas().sort_values("seq")
    rows["us"] = rows.ts.astype("datetime64[us]").astype("int64")
    want = {}
    for _, one in rows.groupby("symbol"):
        for k, r in enumerate(one.itertuples()):
            near = one.iloc[:k]
            near = near[(near.us >= r.us - 3_600_000_000) & (near.us <= r.us)].price
            if len(near) and abs(r.price / near.mean() - 1) > 0.01:
                want[r.seq] = (r.symbol, r.price, pytest.approx(near.mean(), rel=1e-9))
    assert want
    seqs, rng = sorted(r.seq for r in trades.select("seq").distinct().collect()), random.Random(7)
    for run, pieces in enumerate((1, 5)):
        cuts = [seqs[0], *sorted(rng.sample(seqs[1:], pieces - 1)), seqs[-1] + 1]
        base = tmp_path / str(run)
        for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
            # Made-up trouble: each file also repeats prints of the file before.
            trades.filter(f"seq >= {a - 50 * i} AND seq < {b}").coalesce(1).write.parquet(str(base / f"source/f{i}"))
            if i % 2 == 0 or b == cuts[-1]:  # the query stops in between and starts again
                price_band.run_price_band_stream(spark, str(base / "source/*"), symbols, str(base / "sink"), str(base / "checkpoint"), 1)
        got = price_band.read_stray_prints(spark, str(base / "sink")).collect()
        assert len(got) == len(want) and {r.seq: (r.symbol, r.price, r.ref) for r in got} == want
