"""Read whole text files as rows, using the same schema as landed downloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloft.functions.dates import EPOCH, midnight
from tallyloft.sources.downloads import HTTP_OK


def read_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file under ``folder`` into a single row.

    Returns ``file_id``, ``url``, ``fetched_at``, ``http_status`` and ``body``, as input for jobs
    that validate CSV or JSON files individually. ``fetched_at`` is the modification time in UTC,
    and ``body`` is null unless it is valid UTF-8. Each file must fit in one row; use ``csv_files``
    to stream larger CSV files.
    """
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    modified_at = F.timestamp_add(
        "MILLISECOND", F.unix_millis("modificationTime"), midnight(EPOCH)
    )
    return files_df.select(
        F.xxhash64("path").alias("file_id"),
        F.col("path").alias("url"),
        modified_at.alias("fetched_at"),
        F.lit(HTTP_OK).alias("http_status"),
        F.try_validate_utf8(F.col("content").cast("string")).alias("body"),
    )
