"""Prepares a document table for training: filter, deduplicate, mask, mix and tokenise.

Each stage takes the documents its predecessor kept and is written as Parquet before the
next one reads it, so a stopped run can go on from the last complete stage.

Each stage says what it does with null texts and repeated rows.  An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlab.llm.bpe import encode_texts
from marketlab.llm.credentials import mask_secrets
from marketlab.llm.mixing import mix_sources
from marketlab.llm.ngram_join import keep_one_per_class
from marketlab.llm.toxicity import drop_toxic
from marketlab.session import fresh_path
from marketlab.tables import table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier learned from ``labels`` doesn't reject.

    Null and empty texts stay, and repeated rows stay or go together.
    """
    return drop_toxic(docs, table(spark, sf_dir, "labels"))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar texts; of repeated rows one stays.

    A null or very short text is similar only to the same text.
    """
    return keep_one_per_class(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts masked and ``n_chars``, if there, brought up to date.

    Null texts stay null, and repeated rows are masked alike.
    """
    masked = mask_secrets(docs)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or thinned so that sources come near their target weights.

    A null source counts as a source of its own; each repeated row is drawn for alike.
    """
    return mix_sources(docs)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with the packed ids of their tokens, and how many there are; none for null texts."""
    return encode_texts(docs).withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_copies", remove_near_copies),
    ("secrets", hide_secrets),
    ("mixing", balance_sources),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder of tables."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
