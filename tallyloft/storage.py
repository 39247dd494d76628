"""Utilities for directories on the file system shared by all executors.

This is the only module that deletes data, and it only deletes paths that it created in the current
process. Data written by earlier runs or other applications is never deleted.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, closing, contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tallyloft.session import defaults

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_FREE_SHUFFLE_FILES = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_RENAMING_SCHEMES = ("file", "hdfs", "abfs", "abfss", "ofs")

_owned_folders: set[str] = set()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_root(spark: SparkSession) -> str:
    """Return the shared directory for intermediate data. Must be configured outside local mode."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyloft-"))
    return sc.getCheckpointDir()


def new_folder(parent_dir: str, label: str) -> str:
    """Return a unique path under ``parent_dir`` that this process may later :func:`discard`."""
    folder = f"{parent_dir.rstrip('/')}/{label}-{uuid.uuid4().hex[:16]}"
    _owned_folders.add(folder)
    return folder


def work_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory for intermediate data."""
    return new_folder(_work_root(spark), label)


def discard_work_folders(spark: SparkSession) -> None:
    """Delete this process's intermediate data. Call only when no DataFrame still depends on it."""
    root = _work_root(spark)
    for folder in [
        folder for folder in _owned_folders if folder.rpartition("/")[0] == root
    ]:
        discard(spark, folder)


def discard(spark: SparkSession, folder: str) -> bool:
    """Delete ``folder`` if this process owns it, and return whether it was deleted."""
    if folder not in _owned_folders:
        return False
    fs, path = _get_filesystem_and_path(spark, folder)
    fs.delete(path, True)
    _owned_folders.remove(folder)
    return True


def is_owned_path(path: str) -> bool:
    """Return whether this process created ``path`` and may therefore :func:`discard` it."""
    return path in _owned_folders


def hand_over(
    spark: SparkSession, folder: str, destination: str, prefix: str = ""
) -> None:
    """Move the data in ``folder``, which this process must own, to ``destination``.

    Each name is prefixed with ``prefix``. If a move fails, completed moves are rolled back.
    ``folder`` is deleted in either case.
    """
    if not is_owned_path(folder):
        raise ValueError(f"{folder} was not made by this process")
    try:
        names = list_data_entries(spark, folder)
        with moved(spark, names, folder, destination, prefix):
            _owned_folders.update(f"{destination}/{prefix}{name}" for name in names)
    finally:
        discard(spark, folder)


@contextmanager
def moved(
    spark: SparkSession,
    names: Sequence[str],
    source: str,
    target: str,
    prefix: str = "",
) -> Iterator[None]:
    """Move ``names`` from ``source`` to ``target``, rolling back if a move or the block fails."""
    if names:
        make_folder(spark, target)
    with ExitStack() as rollback:
        for name in names:
            move(spark, f"{source}/{name}", f"{target}/{prefix}{name}")
            rollback.callback(
                move, spark, f"{target}/{prefix}{name}", f"{source}/{name}"
            )
        yield
        rollback.pop_all()


def moves_folders_at_once(spark: SparkSession, folder: str) -> bool:
    """Return whether directory renames are atomic for ``folder``. On object stores they are not."""
    return qualify_path(spark, folder).partition(":")[0] in _RENAMING_SCHEMES


def is_mounted(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is accessible through the local file system.

    A path without a scheme resolves to the default file system.
    """
    return _get_filesystem_and_path(spark, location)[0].getUri().getScheme() == "file"


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not exist."""
    fs, path = _get_filesystem_and_path(spark, source)
    if not fs.rename(path, _get_filesystem_and_path(spark, target)[1]):
        raise OSError(f"{source} could not be moved to {target}")


def uri_to_path(uri: str) -> str:
    """Percent-decode a URI reported by Spark so it can be passed back as a path."""
    return unquote(uri)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path of an existing ``location``, resolving mount points."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.resolvePath(path).toString()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` and its parents if they do not exist."""
    fs, path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(path)


def write_file(spark: SparkSession, location: str, content: bytes) -> str:
    """Write ``content`` to a new file at ``location`` and return its fully qualified URI."""
    fs, path = _get_filesystem_and_path(spark, location)
    with closing(fs.create(path, False)) as stream:
        stream.write(content)
    _owned_folders.add(location)
    return fs.resolvePath(path).toUri().toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.exists(path)


def read_lines(spark: SparkSession, location: str) -> list[str]:
    """Read a small text file on the driver and return its lines."""
    fs, path = _get_filesystem_and_path(spark, location)
    with closing(fs.open(path)) as stream:
        return stream.readAllBytes().decode().splitlines()


@contextmanager
def local_copy(spark: SparkSession, location: str, local_dir: str) -> Iterator[str]:
    """Copy a file from any file system to ``local_dir``, yield its path, and delete it on exit."""
    fs, path = _get_filesystem_and_path(spark, location)
    copy_uri = new_folder(f"file:{local_dir}", "copy")
    try:
        fs.copyToLocalFile(path, _get_filesystem_and_path(spark, copy_uri)[1])
        yield copy_uri.removeprefix("file:")
    finally:
        discard(spark, copy_uri)


def entries(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly under ``folder``, or an empty list if it does not exist."""
    fs, path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def list_data_entries(spark: SparkSession, folder: str) -> list[str]:
    """Return :func:`entries`, excluding the marker and hidden files that Spark ignores."""
    return [name for name in entries(spark, folder) if not name.startswith(("_", "."))]


def write_and_reread(rows: DataFrame, folder: str) -> DataFrame:
    """Write ``rows`` as Parquet to a new ``folder`` and return a DataFrame that reads it back.

    The upstream shuffle files are not needed after the write, so Spark may delete them immediately.
    """
    with defaults(rows.sparkSession, _FREE_SHUFFLE_FILES):
        rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage. The result survives executor loss."""
    return write_and_reread(rows, work_folder(rows.sparkSession, label))


@contextmanager
def materialized(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Context manager version of :func:`materialize` that deletes the data on exit."""
    folder = work_folder(rows.sparkSession, label)
    try:
        yield write_and_reread(rows, folder)
    finally:
        discard(rows.sparkSession, folder)


def _work_root(spark: SparkSession) -> str:
    return f"{shared_root(spark).rstrip('/')}/tallyloft"


def _get_filesystem_and_path(spark: SparkSession, folder: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
