"""Read and write directories of delimited files so that values round-trip unchanged.

Null is an empty field and the empty string is ``""``. Embedded quotes are escaped by doubling.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tallyloft.functions.text import named
from tallyloft.sources.batch import Batch, Source

# Multiline CSV files are not splittable across tasks, so keep them small.
ROWS_PER_FILE = 2_000_000

# Without the second option, the parser treats NUL as an escape character and drops it.
_DOUBLED_QUOTES = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

# Nulls in single-column files need an explicit marker because Spark skips empty lines.
SINGLE_COLUMN_NULL_MARKER = r"\N"


@dataclass(frozen=True)
class CsvFormat:
    """Format settings for delimited files. ``options`` holds additional Spark CSV options.

    Lines are written with LF, or with CRLF if ``crlf`` is set. Both are accepted on read.
    """

    delimiter: str = ","
    header: bool = False
    crlf: bool = False
    options: Mapping[str, str] = field(default_factory=dict)


def write_csv(df: DataFrame, folder: str, layout: CsvFormat = CsvFormat()) -> None:
    """Write ``df`` in parallel to ``folder``, which must not exist.

    For single-column data, a value equal to :data:`SINGLE_COLUMN_NULL_MARKER` fails the job. Set
    the ``nullValue`` option to a different marker in that case.
    """
    if len(df.columns) == 1 and "nullValue" not in layout.options:
        name = df.columns[0]
        message = f"a lone {SINGLE_COLUMN_NULL_MARKER} would be read as null"
        marker_check = F.when(
            named(name).cast("string") == SINGLE_COLUMN_NULL_MARKER,
            F.raise_error(message),
        )
        df = df.select(marker_check.otherwise(named(name)).alias(name))
        layout = replace(
            layout, options={**layout.options, "nullValue": SINGLE_COLUMN_NULL_MARKER}
        )
    df.write.options(
        sep=layout.delimiter,
        header=layout.header,
        **_DOUBLED_QUOTES,
        lineSep="\r\n" if layout.crlf else "\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        timestampFormat="yyyy-MM-dd HH:mm:ss.SSSSSSXXXXX",
        maxRecordsPerFile=ROWS_PER_FILE,
    ).options(**layout.options).csv(folder)


def read_csv(
    spark: SparkSession,
    folder: str,
    columns: StructType,
    layout: CsvFormat = CsvFormat(),
    own: bool = False,
) -> DataFrame:
    """Read the files in ``folder``, mapping fields to ``columns`` by position.

    A wrong field count or a type mismatch fails the job. Line endings are detected per file and
    normalized to LF inside values. Set ``own`` for files written by this library: with LF line
    endings, this skips normalization so that values round-trip exactly.
    """
    reader = spark.read.schema(columns).options(
        sep=layout.delimiter,
        header=layout.header,
        **_DOUBLED_QUOTES,
        mode="FAILFAST",
        multiLine=any(isinstance(column.dataType, StringType) for column in columns),
        # Spark reads "" as null if the null marker is empty. An unquoted empty field is null with
        # any marker, so a marker absent from the data distinguishes empty strings from nulls.
        nullValue=(
            SINGLE_COLUMN_NULL_MARKER if own and len(columns) == 1 else uuid.uuid4().hex
        ),
    )
    if own and not layout.crlf:
        reader = reader.option("lineSep", "\n")
    return reader.options(**layout.options).csv(folder)


def csv_folder_source(
    spark: SparkSession, folder: str, layout: CsvFormat = CsvFormat(), own: bool = False
) -> Source:
    """Return a loader source that reads the delimited files in ``folder``."""
    return lambda columns: Batch(read_csv(spark, folder, columns, layout, own))
