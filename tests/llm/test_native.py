"""Mixing and sharding against direct calculations."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from marketlab.llm import mixing, sharding


def level_targets(sizes: list[int], most: float = 3) -> list[float]:
    """Shares by weight, with what exceeds a limit shared anew until nothing does."""
    weights = [i % 3 + 1 for i in range(len(sizes))]
    target, full = [0.0] * len(sizes), set()
    while True:
        rest = sum(sizes) - sum(most * sizes[i] for i in full)
        free = sum(w for i, w in enumerate(weights) if i not in full)
        target = [most * s if i in full else rest * weights[i] / free for i, s in enumerate(sizes)]
        over = {i for i, s in enumerate(sizes) if i not in full and target[i] > most * s}
        if not over:
            return target
        full |= over


@pytest.mark.parametrize("sizes", [[100, 5, 7, 0, 300, 2], [1, 1, 1000], [40, 50, 60, 70]])
def test_targets(spark, sizes):
    names = ["", "B", "a", "é", "\U0001f600", None][: len(sizes)]
    docs = spark.createDataFrame([(n, "w " * s) for n, s in zip(names, sizes)], "source string, text string")
    got = {r.source: r.target for r in mixing.source_targets(docs).collect()}
    assert [got[n] for n in names] == pytest.approx(level_targets(sizes))


def test_mix_comes_near_its_targets(spark):
    docs = spark.range(20000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "big").when(F.col("id") % 9 > 0, "small").alias("source"), F.repeat(F.lit("w "), (F.col("id") % 7).cast("int")).alias("text"), F.lit(1).alias("mix"))
    counted = mixing.mix_copies(docs).withColumn("size", mixing.word_count()).collect()
    taken, target = defaultdict(int), {}
    for r in counted:
        assert r.mix.copies <= 3
        taken[r.source] += r.size * r.mix.copies
        target[r.source] = r.mix.target
    assert all(abs(taken[s] - target[s]) < 0.05 * target[s] for s in target)
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns
    assert mixed.filter("mix = 1").count() == sum(r.mix.copies for r in counted)
    again = {r.doc_id: r.mix.copies for r in mixing.mix_copies(docs.repartition(3)).collect()}
    assert again == {r.doc_id: r.mix.copies for r in counted}


def test_mix_of_odd_tables(spark):
    docs = spark.createDataFrame([(None, None, None), (1, "", "a"), (2, "x y", None), (2, "x y", None)], "doc_id long, text string, source string")
    assert mixing.mix_copies(docs).count() == 4
    assert mixing.mix_copies(docs.limit(0)).count() == 0
    assert mixing.mix_sources(docs.filter("text = ''")).count() == 0


def test_shards_fit_and_split_only_where_needed(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), F.when(F.col("id") == 5, 5000).otherwise(F.col("id") % 50).cast("int")).alias("text"))
    rows = sharding.shard_documents(docs, max_bytes=2000).collect()
    assert sorted(r.doc_id for r in rows) == list(range(3000))
    size, number = defaultdict(int), defaultdict(int)
    for r in rows:
        size[r.shard] += r.bytes
        number[r.shard] += 1
    assert all(s <= 2000 or number[k] == 1 for k, s in size.items())
    # No shard lies inside another, and the two halves of a split would not fit together.
    for k in size:
        assert not any(k >> d in size for d in range(1, k.bit_length()))
        half = k ^ 1
        if k > 1 and half in size:
            assert size[k] + size[half] > 2000


def test_written_shards_hold_every_row_once(spark, tmp_path):
    docs = spark.range(500).select((F.col("id") % 490).alias("doc_id"), F.repeat(F.lit("é"), (F.col("id") % 40).cast("int")).alias("text"), F.col("id").alias("row"), F.lit("x").alias("shard"))
    back = sharding.write_shards(docs, str(tmp_path / "out"), max_bytes=3000)
    assert back.columns == ["doc_id", "text", "row", "bytes", "shard"]
    assert sorted(r.row for r in back.collect()) == list(range(500))
    folders = list((tmp_path / "out").glob("shard=*"))
    assert len(folders) >= 20000 // 3000
    for shard in folders:
        rows = spark.read.parquet(str(shard))
        assert len(list(shard.glob("*.parquet"))) == 1
        assert rows.agg(F.sum(F.octet_length("text"))).first()[0] <= 3000
    assert sharding.write_shards(docs.limit(0), str(tmp_path / "none")).count() == 0


def test_shards_and_pinned_rows_take_less_room_than_by_default(spark, tmp_path):
    # Made-up texts of hexadecimal digits, which hold half as many bits as they take.
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.sha2(F.col("id").cast("string"), 512).alias("text"))
    docs.write.parquet(str(tmp_path / "default"))
    sharding.write_shards(docs, str(tmp_path / "out"))
    pinned = {f.removeprefix("file:") for f in sharding.shard_documents(docs).inputFiles()}
    bytes_of = lambda files: sum(os.path.getsize(f) for f in files)
    default = bytes_of((tmp_path / "default").glob("*.parquet"))
    assert bytes_of((tmp_path / "out").rglob("*.parquet")) < 0.8 * default
    assert 0 < bytes_of(f for f in pinned if "/sharded-" in f) < 0.8 * default


def test_equal_rows_part(spark):
    docs = spark.range(400).select(F.lit(7).alias("doc_id"), F.repeat(F.lit("x"), F.lit(100)).alias("text"), F.lit("a").alias("shard"))
    size = defaultdict(int)
    for r in sharding.shard_documents(docs, max_bytes=1000).collect():
        size[r.shard] += r.bytes
    assert sum(size.values()) == 40000 and max(size.values()) <= 1000
    odd = spark.createDataFrame([(None, None), (1, ""), (1, "")], "doc_id long, text string")
    assert {r.shard for r in sharding.shard_documents(odd).collect()} == {1}
    assert sharding.shard_documents(odd.limit(0)).count() == 0
