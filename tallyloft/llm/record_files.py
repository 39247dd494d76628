"""Binary record files that tasks write directly and read back by byte range.

An output folder holds data files under ``records`` and a Parquet table under ``index`` with each
record's ``file``, ``offset`` and ``length``. Spark commits the index last, so a folder without one
is incomplete. Each task writes hidden temporary files and renames them on success. Retries are
therefore idempotent, provided they receive the same rows in the same order.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloft import storage
from tallyloft.llm import tasks
from tallyloft.session import get_shuffle_partitions

FILE_BYTES = 1 << 30
READ_BYTES = 4 << 20
GAP_BYTES = 64 << 10


class DamagedRecord(ValueError):
    """A stored record does not match its checksums or its entry in the index."""


class RecordWriter:
    """Write one task's files, starting each with ``header`` and rolling over at ``file_bytes``."""

    def __init__(
        self, folder: str, suffix: str, file_bytes: int, header: Callable[[str], bytes]
    ):
        self._store, self._path = _records_path(folder)
        self._suffix = suffix
        self._file_bytes = file_bytes
        self._header = header
        self._attempt = uuid.uuid4().hex
        self._names: list[str] = []
        self._stream = None

    def __enter__(self) -> RecordWriter:
        return self

    def __exit__(self, exc_type, *_) -> None:
        self._close()
        if exc_type is None:
            for name in self._names:
                self._store.move(self._hidden(name), f"{self._path}/{name}")

    def add(self, record: bytes) -> tuple[str, int, int]:
        """Append ``record``, and return its file, offset and length."""
        if self._stream is None:
            partition_id = TaskContext.get().partitionId()
            self._names.append(
                f"part-{partition_id:07d}-{len(self._names):05d}{self._suffix}"
            )
            self._stream = self._store.open_output_stream(
                self._hidden(self._names[-1]), compression=None, buffer_size=READ_BYTES
            )
            self._stream.write(self._header(self._names[-1]))
        offset = self._stream.tell()
        self._stream.write(record)
        if offset + len(record) >= self._file_bytes:
            self._close()
        return self._names[-1], offset, len(record)

    def _close(self) -> None:
        if self._stream is not None:
            self._stream.close()
        self._stream = None

    def _hidden(self, name: str) -> str:
        return f"{self._path}/.{name}.{self._attempt}"


def prepare_output_folder(spark: SparkSession, folder: str) -> str:
    """Prepare ``folder``, which must be empty, and return its qualified path for use in tasks."""
    if storage.entries(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    storage.make_folder(spark, f"{folder}/records")
    return storage.qualify_path(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index of a completed folder. Filter it to select which records to read."""
    return spark.read.parquet(index_path(folder))


def index_path(folder: str) -> str:
    """Return the path of the index table in ``folder``."""
    return f"{folder}/index"


def partition_by_storage_order(entries: DataFrame) -> DataFrame:
    """Repartition and sort index entries so that one task reads adjacent records in order."""
    offset_bucket = F.floor(F.col("offset") / READ_BYTES)
    partitioned = entries.repartition(
        get_shuffle_partitions(entries.sparkSession), "file", offset_bucket
    )
    return partitioned.sortWithinPartitions("file", "offset")


def read_records(
    entries: DataFrame,
    folder: str,
    decode: Callable[[pa.RecordBatch, list[memoryview]], pa.RecordBatch],
    columns: str,
) -> DataFrame:
    """Fetch the records for the index ``entries`` and apply ``decode``, preserving entry order."""
    folder = storage.qualify_path(entries.sparkSession, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = _records_path(folder)
        for batch in batches:
            for chunk in tasks.chunk_slices(batch["length"].to_numpy(), READ_BYTES):
                yield decode(
                    batch[chunk], _fetch_records(filesystem, path, batch[chunk])
                )

    return tasks.map_partitions(entries, read_partition, columns)


def coalesce(
    offsets: np.ndarray, lengths: np.ndarray, gap: int = GAP_BYTES
) -> list[slice]:
    """Group sorted byte ranges at most ``gap`` bytes apart, returning one slice per read."""
    exceeds_gap = offsets[1:] - (offsets + lengths)[:-1] > gap
    return tasks.run_slices(np.cumsum(np.append(False, exceeds_gap))[: len(offsets)])


def _fetch_records(
    filesystem: fs.FileSystem, path: str, entries: pa.RecordBatch
) -> list[memoryview]:
    order = pc.sort_indices(entries, [("file", "ascending"), ("offset", "ascending")])
    files, offsets, lengths = (
        entries[name].take(order).to_numpy(zero_copy_only=False)
        for name in ("file", "offset", "length")
    )
    records = []
    for file_slice in tasks.run_slices(files):
        with filesystem.open_input_file(f"{path}/{files[file_slice.start]}") as source:
            for run in coalesce(offsets[file_slice], lengths[file_slice]):
                starts = offsets[file_slice][run]
                ends = starts + lengths[file_slice][run]
                content = memoryview(source.read_at(ends[-1] - starts[0], starts[0]))
                records += (
                    content[a:b] for a, b in zip(starts - starts[0], ends - starts[0])
                )
    return [records[i] for i in np.argsort(order)]


def _records_path(folder: str) -> tuple[fs.FileSystem, str]:
    scheme, _, path = f"{folder}/records".partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    escaped = path.replace("%", "%25").replace(" ", "%20")
    return fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{escaped}")
