"""CSV exports with overwrite protection.

The current export's files are stored directly in the destination, so CSV readers see only those.
Files are first written to a hidden staging directory, and a failed overwrite preserves the previous
export. The ``_SUCCESS`` marker is absent while files are being swapped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyloft import storage
from tallyloft.errors import ExportExistsError
from tallyloft.sources.csv_files import CsvFormat, read_csv, write_csv

_PREFIX = "export-"
_SUCCESS_MARKER = "_SUCCESS"


def export_csv(
    df: DataFrame,
    destination: str,
    *,
    replace: bool = False,
    layout: CsvFormat = CsvFormat(),
) -> list[str]:
    """Export ``df`` to ``destination`` and return the hidden directories left by other runs.

    A non-empty destination raises an error and is left unchanged, unless ``replace`` is set and it
    contains only an export. An export from this process is then deleted. One from another run is
    moved to a ``_superseded-*`` directory that readers ignore; cleanup is left to the caller.
    """
    spark, destination = df.sparkSession, destination.rstrip("/")
    if not replace and storage.entries(spark, destination):
        raise ExportExistsError(
            f"{destination} is not empty, and replacing is switched off"
        )
    existing_files = storage.list_data_entries(spark, destination)
    if not all(name.startswith(_PREFIX) for name in existing_files):
        raise ExportExistsError(f"{destination} holds files that are not an export")
    if storage.exists(spark, f"{destination}/{_SUCCESS_MARKER}"):
        existing_files.insert(0, _SUCCESS_MARKER)
    owned_files = [
        name
        for name in existing_files
        if storage.is_owned_path(f"{destination}/{name}")
    ]
    unowned_files = [name for name in existing_files if name not in owned_files]

    staging_dir, backup_dir = (
        storage.new_folder(destination, label) for label in ("_new", "_replaced")
    )
    try:
        write_csv(df, staging_dir, layout)
        with (
            storage.moved(
                spark,
                unowned_files,
                destination,
                f"{destination}/_superseded-{uuid.uuid4()}",
            ),
            storage.moved(spark, owned_files, destination, backup_dir),
        ):
            storage.hand_over(spark, staging_dir, destination, _PREFIX)
    finally:
        storage.discard(spark, staging_dir)
    storage.write_file(spark, f"{destination}/{_SUCCESS_MARKER}", b"")
    storage.discard(spark, backup_dir)
    hidden_entries = (
        name for name in storage.entries(spark, destination) if name.startswith("_")
    )
    return [
        f"{destination}/{name}" for name in hidden_entries if name != _SUCCESS_MARKER
    ]


def read_export(
    spark: SparkSession,
    destination: str,
    columns: StructType,
    layout: CsvFormat = CsvFormat(),
) -> DataFrame:
    """Read the export in ``destination``, preserving values exactly as written."""
    if not storage.exists(spark, f"{destination}/{_SUCCESS_MARKER}"):
        raise FileNotFoundError(f"{destination} holds no complete export")
    return read_csv(spark, destination, columns, layout, own=True)
