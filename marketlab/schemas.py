"""Declared schemas of every table and file layout the jobs read."""

from pyspark.sql import types as T

TICK_LINES = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("feed", T.StringType()),
        T.StructField("raw", T.StringType()),
    ]
)

TRADES = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("volume", T.LongType()),
    ]
)

SYMBOLS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("drift", T.DoubleType()),
        T.StructField("sigma", T.DoubleType()),
        T.StructField("intensity", T.IntegerType()),
        T.StructField("start_date", T.TimestampType()),
        T.StructField("price", T.DoubleType()),
    ]
)

POSTS = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("text", T.StringType()),
    ]
)

COMPANIES = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("stock_id", T.IntegerType()),
        T.StructField("symbol", T.StringType()),
    ]
)

DAILY_PRICES = T.StructType(
    [
        T.StructField("trade_date", T.DateType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("adj_close", T.DoubleType()),
    ]
)

MASTER_WORDS = T.StructType(
    [
        T.StructField("word", T.StringType()),
        T.StructField("seq_num", T.LongType()),
        T.StructField("word_count", T.LongType()),
        T.StructField("positive", T.StringType()),
        T.StructField("negative", T.StringType()),
        T.StructField("uncertainty", T.StringType()),
    ]
)

LEXICON = T.StructType(
    [
        T.StructField("word", T.StringType()),
        T.StructField("polarity", T.IntegerType()),
    ]
)

WEIGHTS = T.StructType(
    [
        T.StructField("feature_idx", T.IntegerType()),
        T.StructField("weight", T.DoubleType()),
    ]
)

# Columns of the wide return file: the tracked companies by stock id, then the other tickers.
RETURN_TICKERS = ("NRVN", "KLTX", "AMBY", "DSKW", "ORVN", "PLMK", "QNTR", "SMMT", "TMSN", "BRQX", "CVLN", "IDXA")
