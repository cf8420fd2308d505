"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from marketlab.session import work_dir

# Rows handed back to Spark at a time, so that long texts never pile up in one Arrow batch.
ROWS_PER_SLICE = 512


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read from there.

    This pins the rows (later steps see the same ones after an executor is lost)
    and cuts the lineage.
    """
    work_dir(df.sparkSession)
    return df.checkpoint()


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Mark a stored table of narrow rows for broadcast once its count shows that it is small."""
    return F.broadcast(df) if df.count() <= max_rows else df


def add_columns(
    df: DataFrame, inputs: list[str], fields: list[StructField], make: Callable[[], Callable[..., tuple]], drop: tuple[str, ...] = ()
) -> DataFrame:
    """``df`` with columns computed in Python from the columns ``inputs``.

    ``make`` runs once per task and returns a function that takes the values of
    one row's ``inputs`` and returns one value for each of ``fields``.  An input
    column that already bears an added name is replaced, and those in ``drop`` don't return.
    """
    names = [f.name for f in fields]
    taken = {c.lower() for c in (*names, *drop)}
    kept = [f for f in df.schema.fields if f.name.lower() not in taken]
    ports = [f"__in{i}" for i in range(len(inputs))]
    source = df.select(*(F.col(f"`{f.name}`") for f in kept), *(F.col(c).alias(p) for c, p in zip(inputs, ports)))
    schema = StructType(kept + fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        row = make()
        types = [to_arrow_type(f.dataType) for f in fields]
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_PER_SLICE):
                part = batch.slice(start, ROWS_PER_SLICE)
                values = (part.column(len(kept) + i).to_pylist() for i in range(len(ports)))
                made = list(zip(*(row(*v) for v in zip(*values))))
                arrays = [pa.array(v, type=t) for v, t in zip(made, types)]
                yield pa.RecordBatch.from_arrays(part.columns[: len(kept)] + arrays, names=schema.names)

    return source.mapInArrow(run, schema)
