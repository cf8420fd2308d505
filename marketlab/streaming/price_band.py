"""A live check of print prices against the mean price of the hour before.

Prints are grouped by symbol and clock hour; each print also joins the next hour's group, so a
group holds every print that the means of its hour need.  A busy symbol thus spreads over as many
groups as hours are traded, and a late print still finds the hour it belongs to.  A group's prints
are kept in the query's state, which lies in its checkpoint folder: a stopped query goes on from
there, and repeated deliveries are known by their ``seq``.  The state grows with the prints of the
trading window, since a late print may ask for any hour of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from marketlab import schemas
from marketlab.operators.trades import PRINT_COLUMNS, rate_prints

HOUR_US = 3_600_000_000
# Prices are added up as whole numbers of this many parts, so that no order of adding changes a mean.
PARTS = 1_000_000
LIMIT = 0.01
REPORT = "symbol string, seq long, us long, price double, ref double"


def earlier_in_span(times: np.ndarray, values: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """For each row, count and sum of ``values`` of the rows before it with a time in ``[time - span, time]``.

    Rows are compared half against half: in each round the rows of every second block look up those
    of the block before by time, and blocks double until one is left.
    """
    n = len(times)
    count, total = np.zeros(n, np.int64), np.zeros(n, np.int64)
    ordered = np.sort(times)
    place, low, high = np.searchsorted(ordered, times), np.searchsorted(ordered, times - span), np.searchsorted(ordered, times, "right")
    size = 1
    while size < n:
        block = np.arange(n) // size
        pair, ask = block // 2 * (n + 1), np.flatnonzero(block % 2)
        first = np.flatnonzero(block % 2 == 0)
        first = first[np.argsort(pair[first] + place[first], kind="stable")]
        keys, sums = pair[first] + place[first], np.append(0, np.cumsum(values[first]))
        a, b = (np.searchsorted(keys, pair[ask] + bound[ask]) for bound in (low, high))
        count[ask] += b - a
        total[ask] += sums[b] - sums[a]
        size *= 2
    return count, total


def check_hour(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Report the new prints of a symbol and hour that stray from their mean, and keep them all."""
    times, prices, seqs = (np.frombuffer(x, np.int64) for x in (state.get if state.exists else (b"", b"", b"")))
    new = pd.concat(batches).drop_duplicates("seq").sort_values("seq")
    new = new[~new["seq"].isin(seqs)]
    us, parts = new["us"].to_numpy(np.int64), np.rint(new["price"].to_numpy() * PARTS).astype(np.int64)
    count, total = earlier_in_span(us, parts, HOUR_US)
    # What is kept is in order of time.
    sums = np.append(0, np.cumsum(prices))
    a, b = np.searchsorted(times, us - HOUR_US), np.searchsorted(times, us, "right")
    count, total = count + b - a, total + sums[b] - sums[a]
    times, prices, seqs = (np.concatenate(x) for x in ((times, us), (prices, parts), (seqs, new["seq"].to_numpy(np.int64))))
    order = np.argsort(times, kind="stable")
    state.update(tuple(x[order].tobytes() for x in (times, prices, seqs)))
    asked = new["own"].to_numpy(bool) & (count > 0)
    ref = total[asked] / (count[asked] * PARTS)
    out = new[asked].assign(symbol=key[0], ref=ref)[["symbol", "seq", "us", "price", "ref"]]
    out = out[(out["price"] / out["ref"] - 1).abs() > LIMIT]
    if len(out):
        yield out


def stray_prints(prints: DataFrame, symbols: DataFrame) -> DataFrame:
    """symbol, seq, ts, price, ref of streamed prints more than 1% off the mean of the hour before.

    ``ref`` is the mean price of the symbol's valid prints with a smaller ``seq`` and a time from one
    hour before the print's up to its own.  A print without any has no row.
    """
    valid = rate_prints(prints.select(*PRINT_COLUMNS), symbols).filter("reason IS NULL").withColumn("us", F.unix_micros("ts"))
    hour = F.floor(F.col("us") / HOUR_US)
    groups = F.explode(F.array(F.struct(hour.alias("hour"), F.lit(True).alias("own")), F.struct((hour + 1).alias("hour"), F.lit(False).alias("own"))))
    rows = valid.select("symbol", "seq", "us", "price", groups.alias("g")).select("symbol", "g.hour", "g.own", "seq", "us", "price")
    found = rows.groupBy("symbol", "hour").applyInPandasWithState(check_hour, REPORT, "times binary, prices binary, seqs binary", "append", GroupStateTimeout.NoTimeout)
    return found.select("symbol", "seq", F.timestamp_micros("us").alias("ts"), "price", "ref")


def run_price_band_stream(spark: SparkSession, source: str, symbols: DataFrame, sink: str, checkpoint: str, files_per_batch: int | None = None) -> None:
    """Check every print file now in ``source`` and stop; a later call resumes from ``checkpoint``.

    Files must arrive in order of ``seq``.  The file sink keeps a log of its batches, so each report
    is there once even if a batch is repeated.
    """
    reader = spark.readStream.schema(schemas.TRADES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    reports = stray_prints(reader.parquet(source), symbols)
    query = reports.writeStream.format("parquet").outputMode("append").option("path", sink).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def read_stray_prints(spark: SparkSession, sink: str) -> DataFrame:
    """All reports so far: symbol, seq, ts, price, ref."""
    return spark.read.schema("symbol string, seq long, ts timestamp, price double, ref double").parquet(sink)
