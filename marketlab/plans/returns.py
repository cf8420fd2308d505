"""Daily-return jobs over a folder holding daily_prices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from marketlab import schemas
from marketlab.operators import daily_returns as R
from marketlab.session import fresh_path
from marketlab.sources.text_files import write_return_file
from marketlab.tables import read_declared


def daily_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Day-on-day return of adjusted close per ticker (current over previous, minus one)."""
    prices = read_declared(spark, folder, "daily_prices", schemas.DAILY_PRICES)
    return R.daily_returns(prices)


def daily_return_matrix_run(spark: SparkSession, folder: str, out_path: str | None = None, tickers: Sequence[str] = schemas.RETURN_TICKERS) -> DataFrame:
    """Price table to a wide date-by-ticker return table, also written as one CSV file.

    ``tickers`` fixes the columns and their order, so that files of different days fit together: a
    ticker without prices keeps its column, empty, and one that isn't listed has none.
    """
    wide = R.return_matrix(daily_returns(spark, folder), tickers).checkpoint()
    write_return_file(wide, out_path or fresh_path(spark, "return-matrix"))
    return wide
