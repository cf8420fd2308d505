"""Mixing document sources to target weights by repeating and thinning documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlab.llm.frames import broadcast_if_small, stored
from marketlab.tables import table

# A source is repeated this many times at most.
MOST_REPEATS = 3


def word_count(text: str = "text") -> Column:
    """Number of words, cut at ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(docs: DataFrame, text: str = "text", source: str = "source", most: float = MOST_REPEATS) -> DataFrame:
    """One row per source: its size in words, the words the mix takes from it, and their ratio ``rate``.

    Sources in code-point order, null last, weigh 1, 2, 3 and so on in turn, and share the
    words of all documents.  No target exceeds ``most`` times its source: what is over is
    shared anew by weight.  With a common level L the targets are min(most x size, L x weight);
    L is the largest level met when sources reach their limit one after another.
    """
    sizes = stored(docs.groupBy(F.col(source).alias("source")).agg(F.sum(word_count(text)).alias("source_size")))
    total = sizes.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0]
    # From here on there is one narrow row per source.
    weighed = sizes.withColumn("weight", (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % 3 + 1)
    limit = most * F.col("source_size")
    full = Window.orderBy(limit / F.col("weight"), F.asc_nulls_last("source"))
    before = full.rowsBetween(Window.unboundedPreceding, -1)
    left = F.lit(float(total)) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    weights = F.sum("weight").over(full.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = F.max("level").over(Window.partitionBy())
    target = F.least(limit, F.col("weight") * level).cast("double")
    return weighed.withColumn("level", left / weights).select(
        "source", "source_size", target.alias("target"), F.when(F.col("source_size") > 0, target / F.col("source_size")).otherwise(0.0).alias("rate")
    )


def mix_copies(docs: DataFrame, text: str = "text", source: str = "source", doc_id: str = "doc_id", seed: int = 0, mix: str = "mix") -> DataFrame:
    """``docs`` with the struct ``mix``: source_size, target, rate, and how many ``copies`` the mix takes.

    A document is taken floor(rate) times, and once more with the rest as probability.
    A hash of its id, text and ``seed`` decides, so reruns agree.  Documents of the null
    source form a source of their own.  A column of that name is replaced.
    """
    targets = broadcast_if_small(stored(source_targets(docs, text, source).select(F.struct("*").alias(mix))))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text)), 11) * 2.0**-53
    joined = docs.drop(mix).join(targets, F.col(source).eqNullSafe(F.col(f"{mix}.source")))
    rate = F.col(f"{mix}.rate")
    copies = (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("long")
    return joined.withColumn(mix, F.col(mix).withField("copies", copies).dropFields("source"))


def mix_sources(docs: DataFrame, text: str = "text", source: str = "source", doc_id: str = "doc_id", seed: int = 0) -> DataFrame:
    """The mix itself: each document as many times as it is taken, with its columns unchanged."""
    done = mix_copies(docs, text, source, doc_id, seed, "__mix").filter("__mix.copies > 0")
    return done.select(*(F.col(f"`{c}`") for c in docs.columns), F.explode(F.array_repeat(F.lit(0), F.col("__mix.copies").cast("int"))).alias("__copy")).drop("__copy")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its size in words, its source's size and target, and the words the mix takes of it."""
    done = mix_copies(table(spark, folder, "documents").select("doc_id", "text", "source")).withColumn("size", word_count())
    return done.select("doc_id", "size", "mix.source_size", "mix.target", (F.col("size") * F.col("mix.copies")).alias("taken"))
