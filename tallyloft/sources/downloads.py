"""Download the URLs in a DataFrame on the executors."""

from __future__ import annotations

import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import UTC, datetime
from http.client import HTTPException
from typing import BinaryIO

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyloft.session import get_shuffle_partitions

HTTP_OK = 200
OUTCOME_COLUMNS = "fetched_at TIMESTAMP_NTZ, http_status INT, body STRING, error STRING"

_OUTCOME_TYPES = (pa.timestamp("us"), pa.int32(), pa.string(), pa.string())
# Number of response bodies a task buffers per connection before yielding a batch.
_BODIES_PER_CONNECTION = 4
_BYTES_PER_READ = 1 << 16

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class Fetcher:
    """A configurable client for fetching URLs.

    ``key`` is appended to each URL inside the task, so it never appears in plans, tables or
    messages. ``timeout`` is the per-request limit in seconds. URLs come from input data, so only
    ``schemes`` are allowed: by default, a row cannot make an executor read its local files.
    """

    key: str = field(default="", repr=False)
    timeout: float = 30.0
    schemes: tuple[str, ...] = ("https", "http")
    connections_per_task: int = 4

    def fetch(
        self, url: str | None
    ) -> tuple[datetime, int | None, str | None, str | None]:
        """Send a GET request and return its UTC start time, status, body and error."""
        started_at = datetime.now(UTC).replace(tzinfo=None)
        if (url or "").partition(":")[0].lower() not in self.schemes:
            return (
                started_at,
                None,
                None,
                f"the URL's scheme is not one of {self.schemes}",
            )
        deadline = time.monotonic() + self.timeout
        request_url = url + urllib.parse.quote(self.key, safe="")
        try:
            with urllib.request.urlopen(request_url, timeout=self.timeout) as response:
                status = response.status or HTTP_OK
                if status != HTTP_OK:
                    return started_at, status, None, f"HTTP status {status}"
                return (
                    started_at,
                    status,
                    _read_with_deadline(response, deadline).decode("utf-8"),
                    None,
                )
        except urllib.error.HTTPError as http_error:
            http_error.close()
            return started_at, http_error.code, None, f"HTTP status {http_error.code}"
        except (OSError, HTTPException, ValueError) as error:
            # Record only the exception type: the message may contain the URL and its API key.
            cause = getattr(error, "reason", None)
            error_type = type(cause if isinstance(cause, Exception) else error)
            return started_at, None, None, error_type.__name__


def fetch_urls(
    requests_df: DataFrame, fetcher: Fetcher = Fetcher(), num_tasks: int | None = None
) -> DataFrame:
    """Fetch each row's ``url`` and append the result columns to ``requests_df``.

    A failed request gets a null ``body`` and an ``error`` without affecting other rows. At most
    ``num_tasks * fetcher.connections_per_task`` connections are open at once. Every action on the
    result repeats the requests, so materialize it before parsing.
    """
    schema = StructType([*requests_df.schema, *StructType.fromDDL(OUTCOME_COLUMNS)])
    names = schema.fieldNames()
    chunk_size = _BODIES_PER_CONNECTION * fetcher.connections_per_task

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(fetcher.connections_per_task) as pool:
            for batch in batches:
                for start in range(0, batch.num_rows, chunk_size):
                    chunk = batch.slice(start, chunk_size)
                    result_columns = zip(
                        *pool.map(fetcher.fetch, chunk["url"].to_pylist())
                    )
                    result_arrays = map(pa.array, result_columns, _OUTCOME_TYPES)
                    yield pa.RecordBatch.from_arrays(
                        [*chunk.columns, *result_arrays], names=names
                    )

    # Use round-robin partitioning so that a frequent URL or host does not cause skew.
    partitioned_df = requests_df.repartition(
        num_tasks or get_shuffle_partitions(requests_df.sparkSession)
    )
    return partitioned_df.mapInArrow(fetch_partition, schema)


def successful_body() -> Column:
    """Return a download's ``body`` if its ``http_status`` is 200, otherwise null."""
    return F.when(F.col("http_status") == HTTP_OK, F.col("body"))


def _read_with_deadline(response: BinaryIO, deadline: float) -> bytes:
    """Read the full body by ``deadline``. A socket timeout alone does not limit total read time."""
    chunks = []
    while chunk := response.read1(_BYTES_PER_READ):
        if time.monotonic() > deadline:
            raise TimeoutError
        chunks.append(chunk)
    if getattr(response, "length", None):
        raise ConnectionResetError
    return b"".join(chunks)
