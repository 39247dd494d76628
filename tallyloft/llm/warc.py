"""Read and write indexed web archives (WARC 1.1).

By convention each record is a separate gzip member, so any indexed byte range can be decompressed
independently. Readers filter the index by URL, digest or type, and only the matching ranges are
fetched, with adjacent ranges coalesced into a single read.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloft import storage
from tallyloft.llm import record_files, tasks
from tallyloft.llm.record_files import FILE_BYTES, DamagedRecord, RecordWriter
from tallyloft.operators.joins import lookup_join

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_GZIP_WBITS = zlib.MAX_WBITS | 16
_INVALID_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")

_PAGE_COLUMNS = (
    "page_id BIGINT, url STRING, record_type STRING, refers_to BIGINT, payload_bytes BIGINT, "
    "payload_digest STRING"
)
_PAGE_TYPES = [
    pa.int64(),
    pa.string(),
    pa.string(),
    pa.int64(),
    pa.int64(),
    pa.string(),
]
_PAGE_NAMES = [column.split()[0] for column in _PAGE_COLUMNS.split(",")]


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    revisit_bytes: int = 100,
    compression_level: int = 1,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) in a new folder, and return its index.

    Identical payloads of at least ``revisit_bytes`` are deduplicated: the smallest page id gets a
    response record and the rest get revisit records that refer to it. The index has ``page_id``,
    ``url``, ``record_type``, ``refers_to``, ``payload_bytes``, ``payload_digest`` (SHA-256),
    ``file``, ``offset`` and ``length``. ``captured_at`` defaults to the current time.

    Null html becomes an empty payload, and long pages are never truncated. Null URLs, spaces and
    line breaks are invalid in URI headers and are replaced there; the index keeps the original URL.
    Rows with a null id are dropped; duplicate ids keep the maximum ``(html, url)``. Other columns
    are ignored, and empty input produces an empty index and no archive files.
    """
    folder = record_files.prepare_output_folder(pages.sparkSession, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    builder = _WarcRecordBuilder(folder, date, compression_level)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with RecordWriter(
            folder, ".warc.gz", file_bytes, builder.info_record
        ) as writer:
            for batch in batches:
                for chunk in tasks.text_chunk_slices(batch["payload"]):
                    records = (
                        builder.page_record(**page) for page in batch[chunk].to_pylist()
                    )
                    entries = [
                        (*entry, *writer.add(record)) for entry, record in records
                    ]
                    yield _to_record_batch(
                        entries, file=pa.string(), offset=pa.int64(), length=pa.int64()
                    )

    sorted_pages = _with_originals(pages, revisit_bytes).sortWithinPartitions("page_id")
    schema = f"{_PAGE_COLUMNS}, file STRING, offset BIGINT, length BIGINT"
    index = tasks.map_partitions(sorted_pages, write_partition, schema)
    return storage.write_and_reread(index, record_files.index_path(folder))


def read_archives(entries: DataFrame, folder: str) -> DataFrame:
    """Read the page columns and ``payload`` for the given index ``entries``.

    Every column except the URL comes from the archives. Revisit records have a null payload; read
    the referenced page to get it. Raises if a record is truncated, corrupt or does not match the
    index.
    """
    locations = entries.select("url", "payload_digest", "file", "offset", "length")
    return record_files.read_records(
        record_files.partition_by_storage_order(locations),
        folder,
        _decode,
        f"{_PAGE_COLUMNS}, payload BINARY",
    )


def _with_originals(pages: DataFrame, revisit_bytes: int) -> DataFrame:
    """Add the original page's id and URL to pages with a duplicate payload.

    Grouping by digest keeps the payloads out of that shuffle.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload")
    content = F.struct(payload, F.col("url").cast("string").alias("url")).alias(
        "content"
    )
    unique_pages = (
        pages.select(F.col("page_id").cast("long"), content)
        .filter(F.col("page_id").isNotNull())
        .repartition("page_id")
        .groupBy("page_id")
        .agg(F.max("content").alias("content"))
        .select("page_id", "content.*")
    )
    digests = unique_pages.filter(F.octet_length("payload") >= revisit_bytes).select(
        "page_id", "url", F.unhex(F.sha2("payload", 256)).alias("digest")
    )
    originals = (
        digests.groupBy("digest")
        .agg(
            F.min("page_id").alias("original_id"),
            F.min_by("url", "page_id").alias("original_url"),
            F.count("*").alias("copies"),
        )
        .filter(F.col("copies") > 1)
    )
    revisits = lookup_join(digests.drop("url"), originals, "digest").filter(
        "page_id > original_id"
    )
    return unique_pages.join(
        revisits.select("page_id", "original_id", "original_url"), "page_id", "left"
    )


@dataclass(frozen=True)
class _WarcRecordBuilder:
    """Builds the WARC records for one folder. The same page always produces the same bytes."""

    folder: str
    date: str
    compression_level: int

    def info_record(self, filename: str) -> bytes:
        headers = {"WARC-Filename": filename, "Content-Type": "application/warc-fields"}
        block = b"software: tallyloft\r\nformat: WARC File Format 1.1\r\n"
        return self._record("warcinfo", filename, headers, block)

    def page_record(
        self,
        page_id: int,
        url: str | None,
        payload: bytes,
        original_id: int | None,
        original_url: str | None,
    ) -> tuple[tuple, bytes]:
        """Return a page's index entry and its compressed WARC record."""
        digest = hashlib.sha256(payload).hexdigest()
        headers = {
            "WARC-Target-URI": _target_uri(page_id, url),
            "WARC-Payload-Digest": f"sha256:{digest}",
            "Page-ID": page_id,
            "Content-Type": "application/http;msgtype=response",
        }
        block = (
            b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            b"Content-Length: %d\r\n\r\n" % len(payload)
        )
        if original_id is None:
            record_type, block = "response", block + payload
        else:
            record_type = "revisit"
            headers |= {
                "WARC-Profile": REVISIT_PROFILE,
                "WARC-Refers-To": self._record_id(original_id),
                "WARC-Refers-To-Target-URI": _target_uri(original_id, original_url),
                "WARC-Refers-To-Date": self.date,
                "Refers-To-Page-ID": original_id,
            }
        entry = page_id, url, record_type, original_id, len(payload), digest
        return entry, self._record(record_type, page_id, headers, block)

    def _record(
        self, record_type: str, key: int | str, headers: dict, block: bytes
    ) -> bytes:
        base_headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": self._record_id(key),
        }
        headers = (
            base_headers
            | {"WARC-Date": self.date}
            | headers
            | {"Content-Length": len(block)}
        )
        header_text = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
        record = b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header_text.encode(), block)
        return zlib.compress(record, self.compression_level, _GZIP_WBITS)

    def _record_id(self, key: int | str) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{self.folder}#{key}').urn}>"


def _target_uri(page_id: int, url: str | None) -> str:
    return _INVALID_HEADER_CHARS.sub(
        lambda match: quote(match[0]), url or f"urn:page:{page_id}"
    )


def _decode(entries: pa.RecordBatch, records: list[memoryview]) -> pa.RecordBatch:
    pages = [
        _parse_page(entry, record)
        for entry, record in zip(entries.to_pylist(), records)
    ]
    return _to_record_batch(pages, payload=pa.binary())


def _parse_page(entry: dict, record: memoryview) -> tuple:
    location = f"{entry['file']} at {entry['offset']}"
    try:
        warc_header, _, body = zlib.decompress(record, _GZIP_WBITS).partition(
            b"\r\n\r\n"
        )
    except zlib.error as error:
        raise DamagedRecord(f"{location}: {error}") from error
    headers = _parse_headers(warc_header)
    http_header, _, payload = body[: int(headers["Content-Length"])].partition(
        b"\r\n\r\n"
    )
    if headers["WARC-Type"] == "revisit":
        original_id = int(headers["Refers-To-Page-ID"])
        size = _parse_headers(http_header)["Content-Length"]
        payload = None
        digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
    else:
        original_id = None
        size = len(payload)
        digest = hashlib.sha256(payload).hexdigest()
    if digest != entry["payload_digest"]:
        raise DamagedRecord(
            f"{location}: the payload's digest is not that of the index"
        )
    page_id = int(headers["Page-ID"])
    return (
        page_id,
        entry["url"],
        headers["WARC-Type"],
        original_id,
        int(size),
        digest,
        payload,
    )


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in raw_headers.decode().split("\r\n")[1:])


def _to_record_batch(pages: list[tuple], **extra_fields: pa.DataType) -> pa.RecordBatch:
    schema = pa.schema([*zip(_PAGE_NAMES, _PAGE_TYPES), *extra_fields.items()])
    return pa.record_batch([list(column) for column in zip(*pages)], schema=schema)
