"""Stage tables as tab-separated text without quotes or escapes, the text of a post last.

The layout can't mark where a text ends: a text may hold tabs, and a newline in it starts a line
that is no row.  The reader therefore takes everything behind the last expected tab as text, and
sets lines aside that don't begin with the expected fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlab.session import work_dir
from marketlab.sources.csv_files import require_path

MENTIONS = T.StructType([T.StructField("post_date", T.DateType()), T.StructField("stock_id", T.IntegerType()), T.StructField("text", T.StringType())])
LABELLED = T.StructType([*MENTIONS.fields[:2], T.StructField("ret", T.DoubleType()), MENTIONS.fields[2]])


def write_stage_text(rows: DataFrame, columns: list[str], path: str) -> None:
    """One line per row: ``columns`` joined by tabs as they are, empty where null."""
    cells = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns]
    rows.select(F.concat_ws("\t", *cells).alias("value")).write.mode("overwrite").text(path, lineSep="\n")


def _read_cell(cell: Column, kind: T.DataType) -> Column:
    """A cell as ``kind``, null if it isn't written as one."""
    if isinstance(kind, T.DateType):
        return F.when(cell.rlike(r"^\d{4}-\d\d-\d\d$"), F.try_to_date(cell, "yyyy-MM-dd"))
    if isinstance(kind, T.IntegerType):
        return F.when(cell.rlike(r"^-?\d+$"), cell.try_cast("int"))
    return cell.try_cast(kind)


def read_stage_text(spark: SparkSession, path: str, schema: T.StructType, stocks: int, rejects_dir: str | None = None) -> tuple[DataFrame, int]:
    """Rows of a tab-separated stage file, and the number of other lines, set aside in ``rejects_dir``.

    The last field of ``schema`` is the text, with any further tabs.  A line is a row if it has all
    fields, the others can be read, and ``stock_id`` lies between 0 and ``stocks`` - 1.  Only a
    newline ends a line.  The files are read once.
    """
    require_path(spark, path, "stage files")
    work_dir(spark)
    cells = F.split("value", "\t", len(schema.fields))
    *fields, text = schema.fields
    lines = spark.read.text(path, lineSep="\n").select("value", cells.alias("cells"))
    read = lines.select("value", *(_read_cell(F.get("cells", F.lit(i)), f.dataType).alias(f.name) for i, f in enumerate(fields)), F.get("cells", F.lit(len(fields))).alias(text.name))
    whole = F.col(text.name).isNotNull() & F.col("stock_id").between(0, stocks - 1)
    for f in fields:
        whole &= F.col(f.name).isNotNull()
    checked = read.withColumn("whole", F.coalesce(whole, F.lit(False))).checkpoint()
    bad = checked.filter("NOT whole").select("value")
    if rejects_dir:
        bad.write.mode("overwrite").text(rejects_dir, lineSep="\n")
    return checked.filter("whole").select(*schema.fieldNames()), bad.count()
