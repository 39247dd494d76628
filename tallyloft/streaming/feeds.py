"""Streaming sources."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from itertools import pairwise
from math import inf

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyloft import storage
from tallyloft.functions.dates import utc_instant
from tallyloft.session import get_shuffle_partitions
from tallyloft.streaming.flows import Flow

REPLAY_BATCHES = 3


def read_file_stream(
    spark: SparkSession,
    folder: str,
    columns: StructType | str,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Stream Parquet files as they arrive in ``folder`` or its subdirectories.

    The file age limit is effectively disabled. By default, Spark would skip a file that is moved in
    with a modification time more than a week older than the latest file's.
    """
    return (
        spark.readStream.schema(columns)
        .options(
            maxFilesPerTrigger=files_per_batch,
            maxFileAge="36500d",
            recursiveFileLookup=True,
        )
        .parquet(folder)
    )


def stream_in_arrival_order(
    df: DataFrame, arrival_col: str, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a static DataFrame as ``num_batches`` micro-batches, ordered by ``arrival_col``."""
    spark = df.sparkSession
    seconds = F.coalesce(F.unix_seconds(utc_instant(arrival_col)), F.lit(0))
    probabilities = [index / num_batches for index in range(1, num_batches)]
    boundaries = df.select(seconds.alias("seconds")).approxQuantile(
        "seconds", probabilities, 0.001
    )
    input_dir = storage.work_folder(spark, "inbox")
    num_files = get_shuffle_partitions(spark)
    for start, end in pairwise([-inf, *boundaries, inf]):
        batch_rows = df.filter((seconds >= start) & (seconds < end))
        batch_rows.repartition(num_files).write.mode("append").parquet(input_dir)
    return read_file_stream(spark, input_dir, df.schema, files_per_batch=num_files)


def replay(job: Callable[..., Flow], **tables: DataFrame) -> None:
    """Replay static ``tables`` through a streaming ``job``, passing each as a stream by keyword.

    Rows arrive in arbitrary order over several micro-batches. The flow publishes and stops after
    the first, then resumes from its checkpoint to process the rest. Use this to backtest a job
    against historical data.
    """
    streams, pending_moves = {}, []
    for name, df in tables.items():
        spark = df.sparkSession
        staging_dir = storage.work_folder(spark, "replay")
        input_dir = storage.work_folder(spark, "inbox")
        batched_rows = df.withColumn(
            "delivery", F.monotonically_increasing_id() % REPLAY_BATCHES
        )
        batched_rows.write.partitionBy("delivery").parquet(staging_dir)
        initial_files = storage.list_data_entries(spark, f"{staging_dir}/delivery=0")
        storage.make_folder(spark, input_dir)
        if initial_files:
            storage.move(spark, f"{staging_dir}/delivery=0", f"{input_dir}/delivery=0")
        streams[name] = read_file_stream(
            spark, input_dir, df.schema, max(len(initial_files), 1)
        )
        pending_moves.append(partial(storage.hand_over, spark, staging_dir, input_dir))

    flow = job(**streams)
    flow.catch_up()
    for move_files in pending_moves:
        move_files()
    flow.catch_up()
