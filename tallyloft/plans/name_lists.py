"""Daily full refresh of the name and gender table from downloaded CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallyloft.operators.rows import filter_not_null
from tallyloft.sources.csv_bodies import (
    Dialect,
    Header,
    filter_invalid_lines,
    csv_body_source,
    parse_lines,
)
from tallyloft.sources.downloads import successful_body
from tallyloft.warehouse.loader import LoadReport, bulk_load
from tallyloft.warehouse.tables import Table

NAME_COLUMNS = "name VARCHAR(32), gender VARCHAR(8)"


def refresh_names(
    downloads: DataFrame, target: Table, header: Header = "always"
) -> LoadReport:
    """Overwrite ``target`` with the rows of all valid downloads, creating the table if missing.

    ``downloads`` has ``file_id``, ``http_status`` and ``body``. Error pages and files with any line
    that violates the table schema are rejected in full and reported. CSV quoting is disabled.
    """
    target.create_if_missing(NAME_COLUMNS)
    source = csv_body_source(_select_bodies(downloads), Dialect(header, quoting=False))
    return bulk_load(source, target, "replace", for_analysts=False)


def find_invalid_lines(downloads: DataFrame, header: Header = "detect") -> DataFrame:
    """Return each line that would make :func:`refresh_names` reject its file, with the reason."""
    files = filter_not_null(_select_bodies(downloads), "body")
    schema = StructType.fromDDL(NAME_COLUMNS)
    return filter_invalid_lines(
        parse_lines(files, schema, Dialect(header, quoting=False))
    )


def _select_bodies(downloads: DataFrame) -> DataFrame:
    return downloads.select("file_id", successful_body().alias("body"))
