"""The order schedule against a day-by-day calculation."""

from collections import defaultdict

import pytest

from marketlab.plans import bars


def test_schedule_equals_a_direct_calculation(spark, odd_tables):
    volume, value = defaultdict(lambda: [0] * 48), defaultdict(lambda: [0.0] * 48)
    prints = bars.clean(spark, odd_tables).selectExpr("symbol", "unix_micros(ts) AS t", "price", "volume").collect()
    for r in prints:
        day, slot = r.t // 86_400_000_000, r.t // 1_800_000_000 % 48
        volume[r.symbol, day][slot] += r.volume
        value[r.symbol, day][slot] += r.price * r.volume
    want = {}
    for symbol, day in volume:
        past = [v for (s, d), v in volume.items() if s == symbol and d < day and sum(v)]
        v, p = volume[symbol, day], value[symbol, day]
        if not past or not sum(v):
            continue
        share = [sum(x[i] / sum(x) for x in past) / len(past) for i in range(48)]
        filled = [i for i in range(48) if v[i]]
        total = sum(share[i] for i in filled)
        price = sum(share[i] * p[i] / v[i] for i in filled) / total if total else None
        want[symbol, day] = (len(past), price, sum(p) / sum(v))
    rows = bars.vwap_schedule_run(spark, odd_tables).selectExpr("*", "unix_date(trade_date) AS day").collect()
    assert {(r.symbol, r.day) for r in rows} == set(want) and len(rows) == len(want) > 0
    for r in rows:
        days, price, vwap = want[r.symbol, r.day]
        assert r.past_days == days and r.exec_price == pytest.approx(price) and r.day_vwap == pytest.approx(vwap)
        assert r.slippage_bps == (None if price is None else pytest.approx(10000 * (price / vwap - 1), abs=1e-3))
