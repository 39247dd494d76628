"""Helpers for running this package's NumPy code in Spark tasks on size-bounded input chunks."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import tallyloft
from tallyloft import storage

CHUNK_BYTES = 1 << 20
BATCH_BYTES = 4 << 20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping rows with a null id as they cannot be referenced."""
    selected = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return selected.filter(F.col("doc_id").isNotNull())


def map_partitions(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    columns: str,
) -> DataFrame:
    """Call ``mapInArrow`` after making this library available on the workers."""
    prepare_workers(rows.sparkSession)
    return rows.mapInArrow(func, columns)


def map_texts(
    rows: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], columns: str
) -> DataFrame:
    """Apply ``func`` to chunks of ``rows`` containing about :data:`CHUNK_BYTES` of ``text``."""

    def map_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunk_slices(batch["text"]):
                yield func(batch[chunk])

    return map_partitions(rows, map_chunks, columns)


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], kind: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF with return type ``kind`` that applies ``func`` to chunks of texts."""

    def map_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in text_chunk_slices(texts)]
        )

    prepare_workers(spark)
    return F.arrow_udf(map_chunks, kind)


def text_chunk_slices(texts: pa.Array) -> list[slice]:
    """Return :func:`chunk_slices` by byte length, without splitting individual texts."""
    return chunk_slices(pc.binary_length(texts).fill_null(0).to_numpy(), CHUNK_BYTES)


def chunk_slices(lengths: np.ndarray, size: int) -> list[slice]:
    """Return slices whose ``lengths``, excluding the last in each, sum to less than ``size``."""
    return run_slices((np.cumsum(lengths, dtype=np.int64) - lengths) // size)


def run_slices(keys: np.ndarray) -> list[slice]:
    """Return one slice for each run of consecutive equal ``keys``."""
    bounds = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
    return [slice(start, end) for start, end in pairwise(bounds) if end > start]


def pack_arrays(arrays: Iterable[np.ndarray]) -> pa.Array:
    """Pack each array into a binary value, far faster for Spark to move than a row per element."""
    return pa.array([array.tobytes() for array in arrays], pa.binary())


def unpack_arrays(values: pa.Array | pa.ChunkedArray, kind: type) -> np.ndarray:
    """Deserialize the output of :func:`pack_arrays` into one flat array of dtype ``kind``."""
    return np.frombuffer(b"".join(values.to_pylist()), kind)


def prepare_workers(spark: SparkSession) -> None:
    """Distribute this library to workers and set a small Arrow batch size if none is configured."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, BATCH_BYTES)
    _distribute_library(spark)


def _distribute_library(spark: SparkSession) -> None:
    """Ship the library source to workers once per context, unless it was loaded from an archive."""
    context = spark.sparkContext
    package_dir = Path(tallyloft.__file__).parent
    if context in _contexts_with_library or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                str(source.relative_to(package_dir.parent)), source.read_bytes()
            )
    zip_path = (
        f"{storage.new_folder(storage.shared_root(spark), 'tallyloft-source')}.zip"
    )
    context.addPyFile(storage.write_file(spark, zip_path, buffer.getvalue()))
    _contexts_with_library.add(context)
