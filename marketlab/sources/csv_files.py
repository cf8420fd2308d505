"""CSV layouts: per-symbol trade files, the symbol parameter file and bar output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlab.sources.positions import with_line_numbers


# Time stamps in written files: UTC, to the microsecond.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def write_csv_by_symbol(df: DataFrame, path: str, key: str = "symbol", order: str = "bar", drop: tuple[str, ...] = ()) -> None:
    """One CSV folder per symbol (``<path>/<key>=<value>/``) with a header, overwriting.

    Rows are dealt out by ranges of ``key`` and ``order``: a folder gets few files, in
    that order, and a busy symbol still has several writers.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = df.repartitionByRange(n, key, order).sortWithinPartitions(key, order)
    rows.drop(*drop).write.mode("overwrite").partitionBy(key).option("header", True).option("timestampFormat", TIME_FORMAT).option("timeZone", "UTC").csv(path)


def write_trade_files(prints: DataFrame, path: str) -> None:
    """Prints as per-symbol files ``TIME,price,volume`` in order of arrival, as ``scan_trade_files`` reads them."""
    rows = prints.select("symbol", "seq", F.col("ts").alias("TIME"), "price", "volume")
    write_csv_by_symbol(rows, path, order="seq", drop=("seq",))


def require_path(spark: SparkSession, path: str, what: str) -> None:
    """Fail with a clear message when ``path`` does not exist."""
    try:
        spark.read.format("binaryFile").load(path).schema
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise FileNotFoundError(f"{what} not found: {path}") from exc
        raise


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system the session reads."""
    try:
        spark.read.format("binaryFile").load(path).schema
        return True
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return False
        raise


# Layout of the TIME column of a trade file and of a symbol file's start_date, both UTC.
TRADE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSSZ"
SYMBOL_START_FORMAT = "yyyy.M.d'T'HH:mm:ssZ"


def utc_stamp(text, fmt: str):
    """A UTC time stamp from text in ``fmt`` (whose last letter is the appended zero offset)."""
    return F.try_to_timestamp(F.concat(text, F.lit("+0000")), F.lit(fmt))


def scan_trade_files(spark: SparkSession, folder: str) -> DataFrame:
    """symbol, line_no, ts, price, volume from per-symbol CSV files with header ``TIME,price,volume``.

    The symbol comes from the file's folder (``symbol=XYZ``) or else its name
    (``XYZ.csv``); line_no counts data lines from 1 within each file.  Empty
    cells come back null.  A missing folder is a clear error.
    """
    require_path(spark, folder, "trade folder")
    schema = T.StructType(
        [
            T.StructField("TIME", T.StringType()),
            T.StructField("price", T.DoubleType()),
            T.StructField("volume", T.LongType()),
        ]
    )
    rows = (
        spark.read.schema(schema)
        .option("header", True)
        .option("recursiveFileLookup", "true")
        .csv(folder)
    )
    numbered = with_line_numbers(rows)
    from_dir = F.regexp_extract(F.col("_path"), r"symbol=([^/]+)/[^/]*$", 1)
    from_name = F.regexp_extract(F.col("_path"), r"([^/]+?)(\.[^./]*)?$", 1)
    symbol = F.when(from_dir != "", from_dir).otherwise(from_name)
    return numbered.select(
        symbol.alias("symbol"),
        "line_no",
        utc_stamp(F.col("TIME"), TRADE_TIME_FORMAT).alias("ts"),
        "price",
        "volume",
    )


def scan_symbol_file_checked(spark: SparkSession, path: str) -> DataFrame:
    """Symbol file rows with typed fields and ``parsed`` (false when some field does not parse)."""
    require_path(spark, path, "symbol file")
    names = ["SYMBOL", "drift", "sigma", "intensity", "start_date", "price"]
    raw = spark.read.schema(T.StructType([T.StructField(n, T.StringType()) for n in names])).option("header", True).csv(path)
    typed = raw.select(
        F.col("SYMBOL").alias("symbol"),
        F.col("drift").try_cast("double").alias("drift"),
        F.col("sigma").try_cast("double").alias("sigma"),
        F.col("intensity").try_cast("int").alias("intensity"),
        utc_stamp(F.col("start_date"), SYMBOL_START_FORMAT).alias("start_date"),
        F.col("price").try_cast("double").alias("price"),
        *[F.col(n).alias(f"_raw_{n}") for n in names],
    )
    ok = F.lit(True)
    for field, raw_name in [
        ("symbol", "SYMBOL"),
        ("drift", "drift"),
        ("sigma", "sigma"),
        ("intensity", "intensity"),
        ("start_date", "start_date"),
        ("price", "price"),
    ]:
        ok = ok & (F.col(f"_raw_{raw_name}").isNull() | F.col(field).isNotNull())
    return typed.withColumn("parsed", ok & F.col("symbol").isNotNull())


def scan_symbol_file(spark: SparkSession, path: str) -> tuple[DataFrame, int]:
    """Parsed symbol rows and the number of rejected lines."""
    checked = scan_symbol_file_checked(spark, path).checkpoint()
    rejected = checked.filter(~F.col("parsed")).count()
    good = checked.filter(F.col("parsed")).select("symbol", "drift", "sigma", "intensity", "start_date", "price")
    return good, rejected
