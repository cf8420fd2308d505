"""Cutting a table into shards of bounded size by extendible hashing.

Every row has a 64-bit code.  A shard holds the rows whose codes begin with the same
bits.  Only shards that are too large are split on a further bit, so their number
follows the bytes, and a heavy region of codes never enlarges the rest.
"""

from __future__ import annotations

from functools import reduce
from math import ceil, log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlab.llm.frames import broadcast_if_small, stored
from marketlab.session import fresh_path
from marketlab.tables import table

SHARD_BYTES = 64 << 20
# Low bits of a code that tell apart rows which are equal in every hashed column.
ROW_BITS = 20
# Bits looked at beyond those that shards of equal size would need.
SPARE_BITS = 5
DEEPEST = 63
# The pinned rows and the shards are on disk together; Spark's default codec takes far more room for texts.
CODEC = "zstd"


def row_code(columns: list[str]) -> Column:
    """A hash of ``columns`` whose lowest bits number the rows, so that equal rows can part."""
    low = (1 << ROW_BITS) - 1
    return F.xxhash64(*columns).bitwiseAND(F.lit(~low)).bitwiseOR(F.xxhash64(F.monotonically_increasing_id()).bitwiseAND(F.lit(low)))


def prefix(code: Column, bits: int) -> Column:
    """The first ``bits`` bits of a code, behind a leading 1 that marks their number."""
    return F.lit(1) if bits == 0 else F.shiftrightunsigned(code, 64 - bits).bitwiseOR(F.lit(1 << bits))


def shard_directory(rows: DataFrame, max_bytes: int = SHARD_BYTES) -> list[tuple[int, DataFrame]]:
    """Pages of the directory for ``rows`` (code, bytes): the number of bits read so far, and a table.

    A page's table maps a ``slot`` (the prefix of that many bits) to its ``shard``, the
    shortest prefix whose rows fit ``max_bytes`` or are a single row.  Slots that still hold
    too much have no shard there and are continued on the next page.
    """
    total = rows.agg(F.coalesce(F.sum("bytes"), F.lit(0))).first()[0]
    above, depth = 0, min(DEEPEST, ceil(log2(max(1, total / max_bytes))) + SPARE_BITS)
    pages: list[tuple[int, DataFrame]] = []
    while True:
        slots = stored(rows.groupBy(prefix(F.col("code"), depth).alias("slot")).agg(F.sum("bytes").alias("bytes"), F.count("*").alias("n")))
        # Sums of every shorter prefix, from the slots alone.
        levels = F.explode(F.array(*(F.struct(F.lit(d).alias("bits"), F.shiftrightunsigned("slot", depth - d).alias("shard")) for d in range(above, depth + 1))))
        sums = slots.select(levels.alias("at"), "bytes", "n").groupBy("at").agg(F.sum("bytes").alias("bytes"), F.sum("n").alias("n"))
        fit = sums.filter((F.col("bytes") <= max_bytes) | (F.col("n") == 1) | F.lit(depth == DEEPEST) & (F.col("at.bits") == depth)).select("at")
        page = slots.select("slot", levels.alias("at")).join(fit, "at").groupBy("slot").agg(F.min("at").alias("at"))
        page = stored(page.select("slot", F.col("at.shard").alias("shard")))
        pages.append((depth, page))
        over = slots.join(page, "slot", "left_anti").select("slot")
        if depth == DEEPEST or over.isEmpty():
            return pages
        rows = rows.join(broadcast_if_small(stored(over)), prefix(F.col("code"), depth) == F.col("slot"), "left_semi")
        above, depth = depth, min(DEEPEST, depth + 8)


def assign_shards(rows: DataFrame, pages: list[tuple[int, DataFrame]], code: str = "code", shard: str = "shard") -> DataFrame:
    """``rows`` with the number of the shard of each: a 1 followed by the bits its codes share."""
    found = []
    for i, (depth, page) in enumerate(pages):
        named = page.select(F.col("slot").alias(f"__slot{i}"), F.col("shard").alias(f"__shard{i}"))
        rows = rows.join(broadcast_if_small(named), prefix(F.col(code), depth) == F.col(f"__slot{i}"), "left")
        found.append(f"__shard{i}")
    number = reduce(lambda a, b: F.coalesce(a, b), map(F.col, found))
    return rows.withColumn(shard, number).drop(*found, *(f"__slot{i}" for i in range(len(pages))))


def shard_documents(docs: DataFrame, max_bytes: int = SHARD_BYTES, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with the UTF-8 ``bytes`` of each text and the number of its ``shard``.

    The texts of a shard take at most ``max_bytes``; only a single text that is larger by
    itself makes a larger shard.  A null text takes no bytes.  Equal rows may part.  Columns
    of ``docs`` that bear an added name are replaced.
    """
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    # Pinned once, since the codes of equal rows depend on how the input was read; as Parquet, so that
    # the directory is built without reading the texts.
    path = fresh_path(docs.sparkSession, "sharded")
    docs.drop("shard").withColumn("bytes", size).withColumn("__code", row_code([doc_id, text])).write.parquet(path, compression=CODEC)
    rows = docs.sparkSession.read.parquet(path)
    pages = shard_directory(rows.select("bytes", F.col("__code").alias("code")), max_bytes)
    return assign_shards(rows, pages, "__code").drop("__code")


def write_shards(docs: DataFrame, path: str, max_bytes: int = SHARD_BYTES, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Write ``docs`` as one Parquet folder ``shard=<number>`` per shard below the new folder ``path``, and return them as read from there.

    All rows of a shard are written by one task, as a single file, since their size is bounded.
    An empty table leaves a folder without shards.
    """
    done = shard_documents(docs, max_bytes, text, doc_id)
    done.repartition("shard").write.partitionBy("shard").parquet(path, compression=CODEC)
    return docs.sparkSession.read.schema(done.schema).parquet(path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard that every document was written to, and how many bits of the code it is chosen by."""
    done = write_shards(table(spark, folder, "documents"), fresh_path(spark, "document-shards"))
    return done.select("doc_id", "bytes", "shard", (F.length(F.bin("shard")) - 1).alias("bits"))
