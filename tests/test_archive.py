"""The tick archive after changed, new and removed files, and the wide return file with a missing ticker."""

import os

import pytest

from marketlab import schemas
from marketlab.plans import returns


def _lines(n: int, start: int = 0) -> str:
    """Made-up ticks 100 ms apart, every seventh with an impossible price and one broken line."""
    ticks = [f"20140804:09:30:{i // 10:02d}.{i % 10}00000,{0 if i % 7 == 0 else 100 + i},10" for i in range(start, start + n)]
    return "\n".join([*ticks, "broken"]) + "\n"


def test_a_ticker_without_prices_keeps_its_column(spark, small_tables, tmp_path):
    prices = spark.read.parquet(f"{small_tables}/daily_prices.parquet")
    prices.filter("symbol <> 'QNTR'").write.parquet(str(tmp_path / "daily_prices.parquet"))
    wide = returns.daily_return_matrix_run(spark, str(tmp_path), str(tmp_path / "out"))
    assert wide.columns == ["trade_date", *schemas.RETURN_TICKERS]
    want = {(r.trade_date, r.symbol): r.ret for r in returns.daily_returns(spark, str(tmp_path)).collect()}
    got = {(r.trade_date, t): r[t] for r in wide.collect() for t in schemas.RETURN_TICKERS}
    assert {k: v for k, v in got.items() if v is not None} == pytest.approx({k: v for k, v in want.items() if v is not None})
    assert all(v is None for (_, t), v in got.items() if t == "QNTR")
