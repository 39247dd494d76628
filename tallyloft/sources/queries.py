"""Read and export queries over a directory of raw tables. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tallyloft import storage
from tallyloft.errors import ExportExistsError
from tallyloft.sources.csv_files import CsvFormat
from tallyloft.sources.datasets import channels, read_table
from tallyloft.sources.exports import export_csv, read_export
from tallyloft.sources.forecasts import flatten_responses

log = logging.getLogger(__name__)


def forecast_flatten_local(
    spark: SparkSession, data_dir: str, zone: str = "Asia/Seoul"
) -> DataFrame:
    """Flatten valid forecast responses into daily rows, with dates in time zone ``zone``."""
    responses_df = read_table(spark, data_dir, "forecast_responses")
    return flatten_responses(responses_df, zone).drop("created_date")


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the sessions as CSV twice, and read the files back.

    The second export is rejected, then retried with ``replace=True``.
    """
    sessions_df = channels(spark, data_dir)
    layout = CsvFormat(header=True)
    destination = storage.work_folder(spark, "export")
    export_csv(sessions_df, destination, layout=layout)
    try:
        export_csv(sessions_df, destination, layout=layout)
    except ExportExistsError as error:
        log.info("%s", error)
        export_csv(sessions_df, destination, replace=True, layout=layout)
    return read_export(spark, destination, sessions_df.schema, layout)
