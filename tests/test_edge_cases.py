"""Cases that ordinary tables seldom hold: sizes far apart, numeric tickers, odd names, changed inputs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlab.operators import model, trades
from marketlab.plans import bars, sentiment
from marketlab.sources import csv_files


def test_small_company_keeps_its_weights():
    xtx = np.diag([1e5, 1e5, 1e-11, 0.0])
    xtx[0, 1] = xtx[1, 0] = 5e4
    weights = np.array([2.0, -1.0, 3.0, 0.0])
    assert model.least_squares(model.Gram(xtx, xtx @ weights, 10)) == pytest.approx(weights)


def test_written_prints_read_back_to_the_microsecond(spark, small_tables, tmp_path):
    out = str(tmp_path / "run")
    made = bars.vwap_bar_run(spark, small_tables, out)
    prints = bars.clean(spark, small_tables)
    back = csv_files.scan_trade_files(spark, f"{out}/prints")
    key = ["symbol", "ts", "price", "volume"]
    assert back.count() == prints.count()
    assert back.select(key).exceptAll(prints.select(key)).isEmpty()
    stored = spark.read.schema("bar long, bar_ts timestamp").option("header", True).option("timestampFormat", csv_files.TIME_FORMAT).csv(f"{out}/bars")
    assert stored.count() == made.count()


def test_upsert_keeps_numeric_tickers(spark, small_tables, tmp_path):
    """The tables are those of the jobs with two symbols renamed for the test."""
    names = [r[0] for r in spark.read.parquet(f"{small_tables}/symbols.parquet").orderBy("symbol").limit(2).collect()]
    renamed = F.when(F.col("symbol") == names[0], "0700").when(F.col("symbol") == names[1], "0005")
    for table in ("trades", "symbols"):
        rows = spark.read.parquet(f"{small_tables}/{table}.parquet")
        rows.withColumn("symbol", renamed).filter("symbol IS NOT NULL").write.parquet(str(tmp_path / f"{table}.parquet"))
    columns = ["symbol", "bar", "bar_ts", "price", "volume", "cnt", "volbar"]
    merged = bars.bar_table_upsert(spark, str(tmp_path)).select(columns)
    whole = bars.vwap_bar_run(spark, str(tmp_path)).select(columns)
    assert {r[0] for r in merged.select("symbol").distinct().collect()} == {"0700", "0005"}
    assert merged.exceptAll(whole).isEmpty() and whole.exceptAll(merged).isEmpty()


def test_listed_symbol_without_start_has_its_own_reason(spark):
    prints = spark.sql("SELECT s AS symbol, id AS seq, timestamp'2014-01-02' AS ts, 1D AS price, 1L AS volume FROM VALUES ('A', 1L), ('B', 2L), ('C', 3L) v(s, id)")
    symbols = spark.sql("SELECT * FROM VALUES ('A', timestamp'2014-01-01'), ('B', null) v(symbol, start_date)")
    got = {r.symbol: r.reason for r in trades.validate_prints(prints, symbols).collect()}
    assert got == {"A": None, "B": "start_missing", "C": "unknown_symbol"}


def test_training_in_the_same_folder_follows_new_tables(spark, small_tables, odd_tables, tmp_path):
    def weights(folder, work):
        return [r.weight for r in sentiment.sentiment_train_run(spark, folder, work).orderBy("feature_idx").collect()]

    work = str(tmp_path / "work")
    first = weights(small_tables, work)
    second = weights(odd_tables, work)
    assert second == pytest.approx(weights(odd_tables, str(tmp_path / "other")))
    assert weights(small_tables, work) == pytest.approx(first)
