"""Vectors as packed rows, and the steps that exact and approximate search share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlab.llm.frames import stored


def packed_vectors(df: DataFrame, vec_id: str, embedding: str, change: Callable[[np.ndarray], np.ndarray] | None = None, zeros: bool = True) -> DataFrame:
    """A stored table (vec_id, v) with each vector as packed doubles, after ``change``.

    Rows without id, null vectors and vectors with null or non-finite components are left
    out, and without ``zeros`` so are zero vectors.  Of rows that share an id one stays.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, vectors = [], []
            for i, v in zip(batch.column(0).to_pylist(), batch.column(1)):
                x = v.values.to_numpy(zero_copy_only=False).astype(np.float64) if v.is_valid else np.array([np.nan])
                if i is not None and len(x) and np.isfinite(x).all() and (zeros or x.any()):
                    ids.append(i)
                    vectors.append((change(x) if change else x).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(vectors, pa.binary())], names=["vec_id", "v"])

    rows = df.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).alias("v")).mapInArrow(pack, "vec_id long, v binary")
    return stored(rows.groupBy("vec_id").agg(F.min("v").alias("v")))


def unpacked(column) -> np.ndarray:
    """Packed vectors of one length as the rows of a matrix."""
    return np.frombuffer(b"".join(column), np.float64).reshape(len(column), -1)


def best_per_row(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column numbers of the ``k`` highest finite scores of each row, ties to smaller ids."""
    if scores.shape[1] > k:
        least = np.partition(scores, scores.shape[1] - k, axis=1)[:, scores.shape[1] - k]
        row, col = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
    else:
        row, col = np.nonzero(scores > -np.inf)
    order = np.lexsort((ids[col], -scores[row, col], row))
    row, col = row[order], col[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < k], col[place < k]


def merge_tops(tops: DataFrame, k: int, parts: int, fan_in: int = 16) -> DataFrame:
    """The ``k`` best of each query from the tops of many parts, merged in a tree.

    ``tops`` has query_id, part (0 to ``parts`` - 1), vec_id and score.  At each level at most
    ``fan_in`` lists of ``k`` meet, so no task ever holds more.  Ranks start at 1.
    """
    best = lambda rows: F.slice(F.array_sort(F.collect_list(rows)), 1, k)
    entry = F.struct((-F.col("score")).alias("away"), "vec_id")
    lists = tops.groupBy("query_id", F.floor(F.col("part") / fan_in).alias("part")).agg(best(entry).alias("top"))
    parts = -(-parts // fan_in)
    while parts > 1:
        rows = lists.select("query_id", F.floor(F.col("part") / fan_in).alias("part"), F.explode("top").alias("entry"))
        lists = rows.groupBy("query_id", "part").agg(best(F.col("entry")).alias("top"))
        parts = -(-parts // fan_in)
    rows = lists.select("query_id", F.posexplode("top").alias("rank", "entry"))
    return rows.select("query_id", (F.col("rank") + 1).alias("rank"), "entry.vec_id", (-F.col("entry.away")).alias("score"))
