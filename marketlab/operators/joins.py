"""As-of join: each left row with the latest right row of its key at or before its time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlab.operators.sequence import blocked, last_before, number_rows


def asof_join(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    left_time: str,
    right_time: str,
    left_id: str,
    right_id: str,
    prefix: str = "match_",
) -> DataFrame:
    """Left rows with the columns of the latest right row of the same key whose time is <= theirs.

    Right rows are ordered by ``(right_time, right_id)``; a right row at exactly the
    left time counts.  Both sides are numbered together per key in time order
    (right before left at equal times), and the latest right row is carried
    forward through blocks of positions, so a key with a third of all rows is
    spread over many tasks.  Right columns come back with ``prefix``; a left row
    with no earlier right row gets nulls.
    """
    by = list(by)
    right_cols = [c for c in right.columns if c not in by]
    lt = F.unix_micros(F.col(left_time).cast("timestamp"))
    rt = F.unix_micros(F.col(right_time).cast("timestamp"))
    lrows = left.select(
        *by,
        lt.alias("_t"),
        F.lit(1).alias("_side"),
        F.col(left_id).cast("string").alias("_k"),
        F.struct(*[c for c in left.columns if c not in by]).alias("_l"),
        F.lit(None).alias("_r"),
    )
    rrows = right.select(
        *by,
        rt.alias("_t"),
        F.lit(0).alias("_side"),
        F.lpad(F.col(right_id).cast("string"), 20, "0").alias("_k"),
        F.lit(None).alias("_l"),
        F.struct(*right_cols).alias("_r"),
    )
    both = lrows.unionByName(rrows, allowMissingColumns=True)
    numbered = blocked(number_rows(both, by, ["_t", "_side", "_k"]))
    carried = last_before(numbered, by, F.col("_r"), F.col("_side") == 0, "_match")
    out = carried.filter(F.col("_side") == 1)
    return out.select(
        *by,
        "_l.*",
        *[F.col(f"_match.{c}").alias(f"{prefix}{c}") for c in right_cols],
    )
