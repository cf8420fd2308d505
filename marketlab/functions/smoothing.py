"""Sums over all earlier rows whose weight falls by a constant factor per step.

``S_k`` is the sum of ``keep^(step_k - step_j) * value_j`` over the rows up to ``k``, the form
behind exponential averages.  Steps are cut into chunks just short enough that the scaled terms
``keep^-r * value`` (``r`` counted from the chunk's start) stay within a double, so a running sum
per chunk gives the part inside it.  A chunk's length makes everything before the previous chunk
smaller than rounding, so the sum at that chunk's end supplies the rest.  No history is cut
short, whatever the factor.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Natural logarithm of the largest scale of a term: about 10^200.
SCALE_LOG = 460.0


def keep_factor(alpha: float) -> float:
    """The factor by which the weight of a value falls per step."""
    if not 0 < alpha <= 1:
        raise ValueError("alpha must lie in (0, 1]")
    return 1.0 - alpha


def decayed_sums(rows: DataFrame, keys: Sequence[str], step: str, keep: float, values: dict[str, Column]) -> DataFrame:
    """Add one decayed sum per entry of ``values``; ``step`` is a whole number that orders each key's rows.

    Null values count as 0.
    """
    terms = {name: F.coalesce(value.cast("double"), F.lit(0.0)) for name, value in values.items()}
    if keep == 0:
        return rows.withColumns(terms)
    length = max(1, int(SCALE_LOG / -math.log(keep))) if keep < 1 else 1 << 62
    offset = F.col(step) % F.lit(length)
    inside = Window.partitionBy(*keys, "_chunk").orderBy(step).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*keys).orderBy("_chunk").rangeBetween(-1, -1)
    chunks = rows.withColumn("_chunk", F.floor(F.col(step) / F.lit(length)).cast("long"))
    near = chunks.withColumns({f"_in_{n}": F.pow(F.lit(keep), offset) * F.sum(v * F.pow(F.lit(keep), -offset)).over(inside) for n, v in terms.items()})
    ends = near.withColumn("_end", F.max(F.struct(step, *[f"_in_{n}" for n in terms])).over(before))
    since = F.pow(F.lit(keep), (F.col(step) - F.col(f"_end.{step}")).cast("double"))
    sums = {n: F.col(f"_in_{n}") + F.coalesce(since * F.col(f"_end._in_{n}"), F.lit(0.0)) for n in terms}
    return ends.withColumns(sums).drop("_chunk", "_end", *[f"_in_{n}" for n in terms])
