"""Store token ids as length-delimited binary records, with an index for random access.

All numbers are little-endian. A record is framed like a TFRecord, but with zlib's CRC-32::

    uint64 length | uint32 masked CRC of the length | payload | uint32 masked CRC of the payload

The payload is ``int64 doc_id | uint8 bytes per id | ids``, with two bytes per id if the vocabulary
fits and four otherwise. Files contain only records, and file names sort in document order.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloft import storage
from tallyloft.llm import arrays, record_files, tasks
from tallyloft.llm.encoding import Encoder, shared_encoder
from tallyloft.llm.record_files import FILE_BYTES, DamagedRecord, RecordWriter

# The constant that TFRecord and LevelDB add to a rotated checksum to mask it.
MASK_DELTA = 0xA282EAD8

_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_SEQUENCE = struct.Struct("<qB")
_HEADER_BYTES = _LENGTH.size + _CHECKSUM.size

_ENTRY_COLUMNS = (
    "doc_id BIGINT, n_tokens BIGINT, file STRING, offset BIGINT, length BIGINT"
)


def write_token_records(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int = 0,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write each document's token ids plus ``end_id`` to a new folder, in ``doc_id`` order.

    Returns an index with ``doc_id``, ``start`` (the global token offset), ``n_tokens``, ``file``,
    ``offset`` and ``length``. ``tokenizer_file`` only needs to exist on the driver.

    Null or empty text produces only ``end_id``, and long texts are never truncated. Rows with the
    same id each get a record, ordered by text, which preserves repeats in a dataset mix. Rows with
    a null id are dropped. Other columns are ignored, and empty input returns an empty index.
    """
    spark = docs.sparkSession
    tokenizer_broadcast = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    folder = record_files.prepare_output_folder(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with RecordWriter(folder, ".tokens", file_bytes, lambda name: b"") as writer:
            for batch in batches:
                records = _encode_records(
                    batch, shared_encoder(tokenizer_broadcast.value), end_id
                )
                entries = [(*entry, *writer.add(record)) for *entry, record in records]
                names = ["doc_id", "n_tokens", "file", "offset", "length"]
                yield pa.record_batch(
                    [pa.array(column) for column in zip(*entries)], names=names
                )

    partitioned_docs = tasks.select_id_and_text(docs).repartitionByRange("doc_id")
    sorted_docs = partitioned_docs.sortWithinPartitions("doc_id", "text")
    index = tasks.map_partitions(sorted_docs, write_partition, _ENTRY_COLUMNS)
    with storage.materialized(index, "token-entries") as entries:
        return storage.write_and_reread(
            _with_start_offsets(entries), record_files.index_path(folder)
        )


def read_token_records(
    entries: DataFrame,
    folder: str,
    shuffle_seed: int | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read ``doc_id``, ``start`` and ``ids`` for the given index ``entries``, verifying checksums.

    If ``shuffle_seed`` is set, rows are returned in a random order determined only by the seed;
    only the index is shuffled. ``ids`` is an array or, if ``packed``, a buffer of little-endian
    uint32 values that a data loader can use directly.
    """
    locations = entries.select("start", "file", "offset", "length")
    if shuffle_seed is None:
        locations = record_files.partition_by_storage_order(locations)
    else:
        locations = locations.orderBy(F.xxhash64(F.lit(shuffle_seed), "start"), "start")
    schema = f"doc_id BIGINT, start BIGINT, ids {'BINARY' if packed else 'ARRAY<INT>'}"
    return record_files.read_records(
        locations, folder, partial(_decode, packed=packed), schema
    )


def frame(payload: bytes) -> bytes:
    """Wrap ``payload`` in a record with a length prefix and checksums."""
    length = _LENGTH.pack(len(payload))
    return length + _masked_checksum(length) + payload + _masked_checksum(payload)


def unframe(record: bytes | memoryview) -> bytes | memoryview:
    """Validate a complete record's length and both checksums, and return its payload."""
    length = record[: _LENGTH.size]
    payload = record[_HEADER_BYTES : -_CHECKSUM.size]
    if record[_LENGTH.size : _HEADER_BYTES] != _masked_checksum(length):
        raise DamagedRecord("a record's length does not match its checksum")
    if _LENGTH.unpack(length)[0] != len(payload):
        raise DamagedRecord("a record is not as long as it says")
    if record[-_CHECKSUM.size :] != _masked_checksum(payload):
        raise DamagedRecord("a record's payload does not match its checksum")
    return payload


def _encode_records(
    docs: pa.RecordBatch, encoder: Encoder, end_id: int
) -> Iterator[tuple]:
    """Yield ``(doc_id, n_tokens, record)`` for each document."""
    dtype = np.dtype("<u2" if max(encoder.greatest_id, end_id) < 1 << 16 else "<u4")
    end_token = np.array([end_id], dtype).tobytes()
    for chunk in tasks.text_chunk_slices(docs["text"]):
        encoded = encoder.encode(docs["text"][chunk])
        for doc_id, ids in zip(docs["doc_id"][chunk].to_pylist(), encoded):
            header = _SEQUENCE.pack(doc_id, dtype.itemsize)
            yield doc_id, len(ids) + 1, frame(
                header + ids.astype(dtype).tobytes() + end_token
            )


def _masked_checksum(content: bytes | memoryview) -> bytes:
    """Compute a CRC-32, rotated and offset so it stays robust on data with embedded CRCs."""
    crc = zlib.crc32(content)
    return _CHECKSUM.pack(((crc >> 15 | crc << 17) + MASK_DELTA) & 0xFFFFFFFF)


def _with_start_offsets(entries: DataFrame) -> DataFrame:
    """Add ``start``: the token offset within the file plus the token count of all earlier files."""
    n_tokens = F.col("n_tokens")
    file_totals = entries.groupBy("file").agg(F.sum(n_tokens).alias("n_tokens"))
    file_start = F.sum(n_tokens).over(Window.orderBy("file")) - n_tokens
    offset_in_file = (
        F.sum(n_tokens).over(Window.partitionBy("file").orderBy("offset")) - n_tokens
    )
    return (
        entries.join(
            file_totals.select("file", file_start.alias("before_file")), "file"
        )
        .withColumn("start", F.col("before_file") + offset_in_file)
        .select("doc_id", "start", "n_tokens", "file", "offset", "length")
    )


def _decode(
    entries: pa.RecordBatch, records: list[memoryview], packed: bool
) -> pa.RecordBatch:
    doc_ids, sequences = [], []
    for payload in map(unframe, records):
        doc_id, bytes_per_id = _SEQUENCE.unpack_from(payload)
        doc_ids.append(doc_id)
        sequences.append(
            np.frombuffer(payload, f"<u{bytes_per_id}", offset=_SEQUENCE.size)
        )
    if packed:
        ids = tasks.pack_arrays(sequence.astype("<u4") for sequence in sequences)
    else:
        offsets = arrays.counts_to_offsets(
            [len(sequence) for sequence in sequences]
        ).astype(np.int32)
        ids = pa.ListArray.from_arrays(
            offsets, np.concatenate(sequences).astype(np.int32)
        )
    return pa.record_batch({"doc_id": doc_ids, "start": entries["start"], "ids": ids})
