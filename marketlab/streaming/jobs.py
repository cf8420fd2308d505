"""Continuously maintained bar volumes and mention counts.

Both jobs are Structured Streaming queries over folders of parquet files that
keep growing.  Deduplication (a print or post delivered twice counts once, even
across micro-batches) and the running aggregates live in the query's state
store, which is kept in its checkpoint folder: a stopped query restarts from
there and reaches the same final result.  There is no watermark, because late
prints and posts must still update their rows; the state therefore grows with
the number of distinct prints or posts, which the state store keeps on disk.

Results go through ``foreachBatch`` to an upsert sink: each micro-batch's updated
rows are written under ``batch=<id>`` (overwritten if the batch is replayed), and
reading the sink keeps the latest row per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlab import schemas
from marketlab.operators import sentiment as S
from marketlab.operators import trades as T


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Bytes of source files in a micro-batch, unless a number of files is asked for.
BATCH_BYTES = 512 << 20


class UpsertSink:
    """A keyed table kept as a log of micro-batch updates, latest update per key wins."""

    def __init__(self, path: str, keys: Sequence[str]):
        self.path = path.rstrip("/")
        self.keys = list(keys)

    def __call__(self, updates: DataFrame, batch_id: int) -> None:
        updates.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        log = spark.read.parquet(self.path)
        values = [c for c in log.columns if c not in self.keys and c != "batch"]
        latest = log.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "batch").alias("_v"))
        return latest.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def _run(stream: DataFrame, sink: UpsertSink, checkpoint: str) -> None:
    conf = stream.sparkSession.conf
    before = conf.get(STATE_STORE)
    conf.set(STATE_STORE, ROCKSDB)
    try:
        query = (
            stream.writeStream.outputMode("update")
            .foreachBatch(sink)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    finally:
        conf.set(STATE_STORE, before)


def _source(spark: SparkSession, folder: str, schema, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    return reader.parquet(folder)


BAR_KEYS = ("symbol", "window_start")


def bar_volume_updates(prints: DataFrame, symbols: DataFrame, minutes: int = 5) -> DataFrame:
    """Valid, deduplicated prints aggregated per symbol and clock-aligned window."""
    valid = T.validate_prints(prints, symbols).filter(F.col("reason").isNull())
    return valid.groupBy("symbol", F.window("ts", f"{minutes} minutes").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("prints"),
        F.sum("volume").alias("volume"),
        F.sum(F.col("price") * F.col("volume")).alias("pv"),
    )


def run_bar_volume_stream(
    spark: SparkSession,
    source: str,
    symbols: DataFrame,
    sink: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> None:
    """Process every print file now in ``source`` and stop; a later call resumes from ``checkpoint``."""
    prints = _source(spark, source, schemas.TRADES, files_per_batch)
    _run(bar_volume_updates(prints, symbols), UpsertSink(sink, BAR_KEYS), checkpoint)


def read_bar_volume(spark: SparkSession, sink: str) -> DataFrame:
    """symbol, window_start, prints, volume, vwap (null when volume is 0)."""
    rows = UpsertSink(sink, BAR_KEYS).read(spark)
    return rows.select(
        "symbol",
        "window_start",
        "prints",
        "volume",
        F.when(F.col("volume") != 0, F.col("pv") / F.col("volume")).alias("vwap"),
    )


MENTION_KEYS = ("post_date", "stock_id")


def mention_count_updates(posts: DataFrame, companies: DataFrame) -> DataFrame:
    """Distinct English posts per day and named company."""
    tagged = S.tag_companies(S.with_dates(S.english(posts)), companies)
    return tagged.groupBy("post_date", "stock_id").agg(F.count(F.lit(1)).alias("mentions"))


def run_mention_stream(
    spark: SparkSession,
    source: str,
    companies: DataFrame,
    sink: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> None:
    """Process every post file now in ``source`` and stop; a later call resumes from ``checkpoint``."""
    posts = _source(spark, source, schemas.POSTS, files_per_batch)
    _run(mention_count_updates(posts, companies), UpsertSink(sink, MENTION_KEYS), checkpoint)


def read_mention_counts(spark: SparkSession, sink: str) -> DataFrame:
    """post_date, stock_id, mentions."""
    return UpsertSink(sink, MENTION_KEYS).read(spark).select("post_date", "stock_id", "mentions")
