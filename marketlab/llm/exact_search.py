"""Exact top-k search by inner product, as tiled matrix products."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlab.llm.vectors import best_per_row, merge_tops, packed_vectors, unpacked
from marketlab.tables import table

# Vectors in a tile: about 64 shards, but within these bounds; and queries in a tile.
SMALLEST_SHARD, LARGEST_SHARD, QUERY_TILE = 1024, 65536, 4096


def exact_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products of integers; in doubles where these are exact, in whole numbers otherwise."""
    most = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * max(1, vectors.shape[1])
    if most < 2**53:
        return queries @ vectors.T
    whole = lambda m: np.array([[int(x) for x in row] for row in m], object)
    return whole(queries) @ whole(vectors).T


def search_exact(vectors: DataFrame, is_query: Column, k: int, shard: int | None = None) -> DataFrame:
    """The ``k`` highest inner products of each query with all other vectors.

    ``vectors`` is a stored table (vec_id, v) of packed whole numbers; ``is_query`` says which
    rows ask.  Queries and vectors are cut into blocks, every pair of blocks is one matrix
    product, and only its best ``k`` per query leave the task.  Returns query_id, rank, vec_id
    and score; equal scores go to smaller ids.
    """
    count = vectors.agg(F.count("*"), F.count(F.when(is_query, 1))).first()
    shard = shard or min(LARGEST_SHARD, max(SMALLEST_SHARD, count[0] // 64))
    shards, tiles = max(1, -(-count[0] // shard)), max(1, -(-count[1] // QUERY_TILE))
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = vectors.filter(is_query).select("vec_id", "v", block(tiles).alias("tile"), every(shards).alias("shard"))
    stock = vectors.select(F.col("vec_id").alias("id"), F.col("v").alias("w"), block(shards).alias("shard"), every(tiles).alias("tile"))

    def best(q: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
        if q.empty or c.empty:
            return pd.DataFrame({"query_id": [], "part": [], "vec_id": [], "score": []}).astype("int64")
        scores = exact_products(unpacked(q["v"]), unpacked(c["w"]))
        own = q["vec_id"].to_numpy()[:, None] == c["id"].to_numpy()[None, :]
        scores = np.where(own, -np.inf, scores)
        row, col = best_per_row(scores, c["id"].to_numpy(), k)
        return pd.DataFrame({"query_id": q["vec_id"].to_numpy()[row], "part": int(c["shard"].iloc[0]), "vec_id": c["id"].to_numpy()[col], "score": scores[row, col].astype(np.int64)})

    tops = asked.groupBy("shard", "tile").cogroup(stock.groupBy("shard", "tile")).applyInPandas(best, "query_id long, part int, vec_id long, score long")
    return merge_tops(tops, k, shards)


def whole_steps(v: np.ndarray) -> np.ndarray:
    """Each component in steps of 1/1024, rounded down."""
    return np.floor(1024 * v)


def embedding_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """For every hundredth vector id, the ten other embeddings with the highest inner product in whole steps."""
    vectors = packed_vectors(table(spark, folder, "embeddings"), "vec_id", "embedding", whole_steps)
    return search_exact(vectors, F.col("vec_id") % 100 == 0, k=10)
