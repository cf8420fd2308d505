"""Approximate nearest neighbours with an inverted multi-index.

Vectors are cut in two halves, and each half is quantised by its own codebook.  A pair of
centroids names a cell.  A query visits cells in the order of their summed distance, read
off a heap, until they hold enough vectors; these are then rated exactly.
"""

from __future__ import annotations

from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlab.llm.frames import stored
from marketlab.llm.vectors import best_per_row, merge_tops, packed_vectors, unpacked
from marketlab.tables import table

# Centroids per half, vectors that they are fitted on, and the share of all vectors that a query rates.
CENTROIDS, TRAINING_VECTORS, VISITED = 16, 20000, 0.75
# Vectors rated together, for about 32 blocks, but within these bounds; and queries rated at a time.
SMALLEST_BLOCK, LARGEST_BLOCK, QUERIES = 512, 65536, 64


def fit_centroids(points: np.ndarray, k: int, rounds: int = 12, seed: int = 0) -> np.ndarray:
    """Centres of ``k`` clusters by Lloyd's method; fewer if there are fewer points."""
    centres = points[np.random.default_rng(seed).permutation(len(points))[:k]].copy()
    for _ in range(rounds):
        near = nearest(points, centres)
        count = np.bincount(near, minlength=len(centres))
        sums = np.stack([np.bincount(near, x, len(centres)) for x in points.T], axis=1)
        centres[count > 0] = sums[count > 0] / count[count > 0, None]
    return centres


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Number of the closest centre of each point."""
    return ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)


@dataclass
class MultiIndex:
    """Two codebooks, and how many vectors each cell holds."""

    first: np.ndarray
    second: np.ndarray
    sizes: np.ndarray | None = None

    @property
    def cut(self) -> int:
        return self.first.shape[1]

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """The cell of each vector."""
        return nearest(vectors[:, : self.cut], self.first) * len(self.second) + nearest(vectors[:, self.cut :], self.second)

    def visit(self, query: np.ndarray, wanted: int) -> list[int]:
        """Non-empty cells by growing summed distance until they hold ``wanted`` vectors.

        Distance is the negative inner product with a centroid.  The heap holds the next
        pair of each row of the (sorted first half) x (sorted second half) grid.
        """
        a, b = -self.first @ query[: self.cut], -self.second @ query[self.cut :]
        rows, cols = np.argsort(a, kind="stable"), np.argsort(b, kind="stable")
        a, b = a[rows], b[cols]
        heap, cells, held = [(a[0] + b[0], 0, 0)], [], 0
        while heap and held < wanted:
            _, i, j = heappop(heap)
            if j == 0 and i + 1 < len(a):
                heappush(heap, (a[i + 1] + b[0], i + 1, 0))
            if j + 1 < len(b):
                heappush(heap, (a[i] + b[j + 1], i, j + 1))
            cell = int(rows[i] * len(b) + cols[j])
            if self.sizes[cell]:
                cells.append(cell)
                held += int(self.sizes[cell])
        return cells


def fit_index(vectors: DataFrame, centroids: int = CENTROIDS, sample: int = TRAINING_VECTORS) -> MultiIndex:
    """Codebooks fitted on at most ``sample`` vectors, chosen by a hash of their ids."""
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).toPandas()
    points = unpacked(rows["v"]) if len(rows) else np.zeros((1, 2))
    cut = points.shape[1] // 2
    return MultiIndex(fit_centroids(points[:, :cut], centroids), fit_centroids(points[:, cut:], centroids))


def search_index(vectors: DataFrame, is_query: Column, k: int, visited: float = VISITED, centroids: int = CENTROIDS) -> DataFrame:
    """About the ``k`` nearest other vectors of each query, by inner product.

    ``vectors`` is a stored table (vec_id, v) of packed doubles; all rows are indexed, and
    ``is_query`` says which ask.  A query rates the share ``visited`` of all vectors, and at
    least ``k`` others.  Scores are exact; equal scores go to smaller ids.  Returns query_id,
    rank, vec_id and score.
    """
    index = fit_index(vectors, centroids)

    def add_cell(batches):
        for b in batches:
            if len(b):
                yield b.assign(cell=index.cells(unpacked(b["v"])))

    placed = stored(vectors.mapInPandas(add_cell, "vec_id long, v binary, cell long"))
    sizes = dict(placed.groupBy("cell").count().collect())  # at most centroids squared rows
    width = len(index.second)
    index.sizes = np.array([sizes.get(c, 0) for c in range(len(index.first) * width)])
    total = int(index.sizes.sum())
    wanted = max(k + 1, int(np.ceil(visited * total)))
    # Cells with the same first centroid lie together, cut into blocks of bounded size.
    block = min(LARGEST_BLOCK, max(SMALLEST_BLOCK, total // 32))
    blocks = -(-index.sizes.reshape(-1, width).sum(axis=1) // block)

    def routes(batches):
        for b in batches:
            rows = []
            for i, v, q in zip(b["vec_id"], b["v"], unpacked(b["v"]) if len(b) else ()):
                first, second = np.divmod(np.array(index.visit(q, wanted)), width)
                rows += [(i, v, int(f), j, second[first == f].tolist()) for f in np.unique(first) for j in range(blocks[f])]
            yield pd.DataFrame(rows, columns=["vec_id", "v", "half", "block", "visits"])

    def places(batches):
        for b in batches:
            half, second = np.divmod(b["cell"].to_numpy(), width)
            yield pd.DataFrame({"id": b["vec_id"], "w": b["v"], "half": half, "block": b["h"].to_numpy() % np.maximum(blocks[half], 1), "second": second})

    asked = placed.filter(is_query).select("vec_id", "v").mapInPandas(routes, "vec_id long, v binary, half int, block int, visits array<int>")
    stock = placed.select("vec_id", "v", "cell", F.xxhash64("vec_id").alias("h")).mapInPandas(places, "id long, w binary, half int, block int, second int")

    def best(q: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"query_id": [], "part": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "part": "int64", "vec_id": "int64"})]
        for start in range(0, len(q) if len(c) else 0, QUERIES):
            some = q.iloc[start : start + QUERIES]
            visits = np.zeros((len(some), width), bool)
            for row, seconds in zip(visits, some["visits"]):
                row[seconds] = True
            asks, ids = some["vec_id"].to_numpy(), c["id"].to_numpy()
            allowed = visits[:, c["second"].to_numpy()] & (asks[:, None] != ids[None, :])
            row, col, score = best_products(unpacked(some["v"]), unpacked(c["w"]), ids, allowed, k)
            part = (int(c["half"].iloc[0]) + 16 * int(c["block"].iloc[0])) % 256
            out.append(pd.DataFrame({"query_id": asks[row], "part": part, "vec_id": ids[col], "score": score}))
        return pd.concat(out)

    tops = asked.groupBy("half", "block").cogroup(stock.groupBy("half", "block")).applyInPandas(best, "query_id long, part int, vec_id long, score double")
    return merge_tops(tops, k, 256)


def best_products(asks: np.ndarray, has: np.ndarray, ids: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and score of the ``k`` highest allowed inner products of each row of ``asks``.

    A matrix product finds the candidates.  Their scores are then summed one by one, always in
    the same order, so that equal vectors get equal scores wherever they stand.
    """
    rough = np.where(allowed, asks @ has.T, -np.inf)
    slack = 1e-12 * has.shape[1] * np.abs(asks).max(axis=1, keepdims=True) * np.abs(has).max()
    least = np.partition(rough, -k, axis=1)[:, -k, None] if rough.shape[1] > k else -np.inf
    row, col = np.nonzero(allowed & (rough >= least - slack))
    exact = np.full(rough.shape, -np.inf)
    exact[row, col] = (asks[row] * has[col]).sum(axis=1)
    row, col = best_per_row(exact, ids, k)
    return row, col, exact[row, col]


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """For every twentieth vector id, its 20 nearest other embeddings by inner product."""
    vectors = packed_vectors(table(spark, folder, "embeddings"), "vec_id", "embedding", zeros=False)
    return search_index(vectors, F.col("vec_id") % 20 == 0, k=20)
