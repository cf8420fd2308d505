"""Reading the stored tables the jobs start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest table, in bytes of its values, that a job will ship whole to every executor.
BROADCAST_BYTES = 64 << 20


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder of parquet tables, ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def fits_broadcast(df: DataFrame, limit: int = BROADCAST_BYTES) -> bool:
    """Whether the values of ``df`` take at most ``limit`` bytes, 16 a row included for its frame."""
    widths = [F.coalesce(F.octet_length(F.col(f"`{c}`")), F.lit(0)) if t in ("string", "binary") else F.lit(8) for c, t in df.dtypes]
    return (df.agg(F.sum(sum(widths, F.lit(16)))).first()[0] or 0) <= limit


def small(df: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast after checking that it really is small.

    Lookup tables (symbols, companies, lexicon) are measured first; above
    the limit they are returned unmarked and the join falls back to a shuffle.
    """
    return F.broadcast(df) if fits_broadcast(df, limit) else df


def read_declared(spark: SparkSession, folder: str, name: str, schema) -> DataFrame:
    """A stored table read with a declared schema; a missing table is a clear error."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    try:
        df = spark.read.schema(schema).parquet(path)
        df.schema  # resolves the path now rather than at the first action
    except Exception as exc:  # AnalysisException carries the PATH_NOT_FOUND condition
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise FileNotFoundError(f"table {name!r} not found at {path}") from exc
        raise
    return df
