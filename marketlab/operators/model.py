"""Linear return model without intercept: fit, fixed-step gradient fit, scoring and error.

Every fit reads the training instances once: one aggregate forms ``X'X``, ``X'y``
and the count (each instance contributes its outer products, combined map-side), and
the solve runs on that ``d x d`` summary.  Summaries add up, so one read also serves
fits over growing stretches of time.  The least-squares weights are the
minimum-norm solution of the normal equations, so a feature that is zero in
every row gets weight 0.  The fixed-step gradient fit applies its 100 full-batch
steps ``w -= (0.1 / sqrt(t)) * (X'X w - X'y) / n`` to the same summary, which is
the same arithmetic as summing the per-row gradients.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlab import schemas


@dataclass(frozen=True)
class Gram:
    xtx: np.ndarray
    xty: np.ndarray
    n: int


def _terms(width: int) -> Column:
    """What an instance adds to ``X'X``, ``X'y`` and the count, as (place, value) of the entries that aren't 0."""
    filled = F.filter(F.transform("features", lambda x, i: F.struct(i.alias("i"), x.alias("x"))), lambda e: e["x"] != 0)
    entry = lambda place, value: F.struct(place.cast("int").alias("i"), value.cast("double").alias("v"))
    squares = F.flatten(F.transform(filled, lambda a: F.transform(filled, lambda b: entry(a["i"] * width + b["i"], a["x"] * b["x"]))))
    cross = F.transform(filled, lambda a: entry(a["i"] + width * width, a["x"] * F.col("label")))
    return F.concat(squares, cross, F.array(entry(F.lit(width * width + width), F.lit(1))))


def grams(instances: DataFrame, width: int, by: str) -> dict[object, Gram]:
    """The sums of the (label, features) instances of each value of ``by``, from one read of them.

    Only entries that aren't 0 are summed, map-side first, so an instance costs what its few
    filled features cost.  The driver gets one small matrix for each value of ``by``.
    """
    entries = instances.select(F.col(by).alias("key"), F.explode(_terms(width)).alias("e"))
    sums: dict[object, np.ndarray] = {}
    for row in entries.groupBy("key", "e.i").agg(F.sum("e.v").alias("s")).collect():
        sums.setdefault(row["key"], np.zeros(width * width + width + 1))[row["i"]] = row["s"]
    square = width * width
    return {k: Gram(v[:square].reshape(width, width), v[square:-1], int(v[-1])) for k, v in sums.items()}


def gram(instances: DataFrame, width: int) -> Gram:
    """``X'X``, ``X'y`` and the row count of (label, features) instances."""
    found = grams(instances.select("label", "features", F.lit(0).alias("all")), width, "all")
    return found.get(0) or Gram(np.zeros((width, width)), np.zeros(width), 0)


def before_each(found: dict[object, Gram]) -> dict[object, Gram]:
    """For each key but the first, the sums over all smaller keys."""
    out, total = {}, None
    for key in sorted(found):
        if total:
            out[key] = total
        g = found[key]
        total = Gram(total.xtx + g.xtx, total.xty + g.xty, total.n + g.n) if total else g
    return out


def least_squares(g: Gram) -> np.ndarray:
    """Minimum-norm weights minimising the squared error.

    Features that never occur together form separate problems.  Each is solved by
    itself, so a small company keeps its weights however large another one is.
    """
    w = np.zeros(len(g.xty))
    if g.n == 0:
        return w
    left = set(range(len(w)))
    while left:
        block, fresh = set(), {min(left)}
        while fresh:
            block |= fresh
            fresh = set(np.flatnonzero(g.xtx[sorted(fresh)].any(axis=0)).tolist()) - block
        left -= block
        at = sorted(block)
        w[at] = np.linalg.lstsq(g.xtx[np.ix_(at, at)], g.xty[at], rcond=None)[0]
    return w


def gradient_steps(g: Gram, iterations: int = 100, step: float = 0.1) -> np.ndarray:
    """Full-batch gradient descent from zero with step ``step / sqrt(t)`` on the mean squared error."""
    w = np.zeros(len(g.xty))
    if g.n == 0:
        return w
    for t in range(1, iterations + 1):
        grad = (g.xtx @ w - g.xty) / g.n
        w = w - (step / np.sqrt(t)) * grad
    return w


def weights_frame(spark: SparkSession, w: np.ndarray) -> DataFrame:
    """feature_idx, weight."""
    return spark.createDataFrame([(i, float(v)) for i, v in enumerate(w)], schemas.WEIGHTS)


def weights_array(weights: DataFrame) -> list[float]:
    """The weights in feature order (a model is a handful of numbers)."""
    rows = weights.orderBy("feature_idx").collect()
    return [float(r["weight"]) for r in rows]


def dot(features: Column, w: list[float]) -> Column:
    """Sum over positions of features times the literal weights."""
    lits = F.array(*[F.lit(float(v)) for v in w])
    return F.aggregate(F.zip_with(features, lits, lambda x, y: x * y), F.lit(0.0), lambda a, b: a + b)


def predict(instances: DataFrame, w: list[float]) -> DataFrame:
    """Instances with ``prediction``."""
    return instances.withColumn("prediction", dot(F.col("features"), w))


def mse(instances: DataFrame, w: list[float]) -> DataFrame:
    """One row: n and the mean squared error of the predictions (null when n = 0)."""
    scored = predict(instances, w)
    return scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.pow(F.col("label") - F.col("prediction"), 2)).alias("mse"),
    )
