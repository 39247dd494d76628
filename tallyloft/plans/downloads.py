"""Land raw downloads in a table before they are parsed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloft.operators.rows import filter_not_null
from tallyloft.sources.downloads import OUTCOME_COLUMNS, Fetcher, fetch_urls
from tallyloft.warehouse.tables import Table

RESPONSE_COLUMNS = f"response_id BIGINT, location_id BIGINT, {OUTCOME_COLUMNS}"
LOCATION_PLACEHOLDER = "{location_id}"


def read_url_lists(spark: SparkSession, path: str) -> DataFrame:
    """Read text files with one URL per line into distinct (``file_id``, ``url``) rows."""
    urls = (
        spark.read.text(path)
        .select(F.trim("value").alias("url"))
        .filter(F.col("url") != "")
    )
    return urls.distinct().select(F.xxhash64("url").alias("file_id"), "url")


def land_downloads(
    requests: DataFrame, target: Table, fetcher: Fetcher = Fetcher()
) -> None:
    """Fetch each row's ``url`` and overwrite ``target`` with the rows and their fetch results."""
    target.publish(fetch_urls(requests, fetcher))


def poll_forecasts(
    locations: DataFrame, target: Table, url_template: str, fetcher: Fetcher = Fetcher()
) -> None:
    """Call the weather API once per ``location_id`` and append the responses to ``target``.

    ``url_template`` must contain ``{location_id}`` and end where the fetcher appends its API key.
    Failed requests are also stored, with their status or error. The forecast jobs read the table
    directly.
    """
    if LOCATION_PLACEHOLDER not in url_template:
        raise ValueError(f"the URL must contain {LOCATION_PLACEHOLDER}")
    url = F.replace(
        F.lit(url_template),
        F.lit(LOCATION_PLACEHOLDER),
        F.col("location_id").cast("string"),
    )
    location_ids = (
        filter_not_null(locations, "location_id").select("location_id").distinct()
    )
    responses = fetch_urls(location_ids.withColumn("url", url), fetcher)

    target.create_if_missing(RESPONSE_COLUMNS)
    (max_id,) = target.read().agg(F.max("response_id")).first()
    # Each partition has its own ID range, so IDs stay unique when a task is retried.
    response_id = (max_id or 0) + 1 + F.monotonically_increasing_id()
    target.append(responses.withColumn("response_id", response_id))
