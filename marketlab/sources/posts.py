"""Post feeds as JSON lines (plain or gzip-compressed)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlab import schemas
from marketlab.session import work_dir
from marketlab.sources.csv_files import require_path

CORRUPT = "_corrupt_record"


def scan_posts_checked(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the feed with the declared fields and ``_corrupt_record`` (null for valid JSON).

    ``.json.gz`` files are decompressed by the reader; a line that is not a JSON
    object keeps its text in ``_corrupt_record`` and has null fields.
    """
    require_path(spark, folder, "post folder")
    schema = T.StructType(list(schemas.POSTS.fields) + [T.StructField(CORRUPT, T.StringType())])
    return (
        spark.read.schema(schema)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .option("recursiveFileLookup", "true")
        .json(folder)
    )


def scan_posts(spark: SparkSession, folder: str, rejects_dir: str | None = None) -> tuple[DataFrame, int]:
    """Valid posts (post_id, created_at, lang, text) and the number of invalid lines, set aside in ``rejects_dir``.

    The checked scan is checkpointed once, so the rejects, their number and the valid
    rows come from a single read of the feed.
    """
    work_dir(spark)
    checked = scan_posts_checked(spark, folder).checkpoint()
    bad = checked.filter(F.col(CORRUPT).isNotNull()).select(F.col(CORRUPT).alias("line"))
    if rejects_dir:
        bad.write.mode("overwrite").text(rejects_dir)
    return checked.filter(F.col(CORRUPT).isNull()).select(*schemas.POSTS.fieldNames()), bad.count()


def write_posts(posts: DataFrame, folder: str) -> None:
    """Posts as gzip-compressed JSON lines, nulls written as JSON null."""
    posts.write.mode("overwrite").option("compression", "gzip").option("ignoreNullFields", "false").json(folder)
