"""Binary files written and read through Spark, on whatever file system it is given."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_blobs(blobs: DataFrame, path: str, last_byte: int) -> None:
    """Write each ``content`` as a file of its own under ``path``.

    Spark's text writer puts a text's bytes out as they are and ends every row with a separator.
    Each content must end with ``last_byte``, which is cut off here and written as that separator.
    """
    body = F.substring(F.col("content"), F.lit(1), F.octet_length("content") - 1)
    (blobs.select(body.cast("string").alias("value")).write.option("maxRecordsPerFile", 1)
     .option("encoding", "ISO-8859-1").option("lineSep", chr(last_byte)).text(path))


def read_blobs(spark: SparkSession, path: str) -> DataFrame:
    """``(path, content)`` of the files that ``write_blobs`` wrote."""
    return spark.read.format("binaryFile").load(path).filter("length > 0").select("path", "content")
