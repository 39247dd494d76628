"""Parquet tables with atomic overwrites.

Spark's built-in overwrite deletes the old files before writing the new ones, so a failed job leaves
the table empty. Here every table is an external catalog table, and each load writes a new version
to its own folder. The version is validated, then a single catalog command points the table at it.
Readers see either the old or the new rows, a query can read the table it overwrites, and partial
output from an aborted run is never read. Each table is expected to have one writer at a time.

Partitioned tables are swapped per partition, so a load can leave most partitions untouched.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyloft import storage
from tallyloft.errors import CheckFailedError, LoadError, MissingTableError
from tallyloft.functions.text import named, quote_name
from tallyloft.operators.conform import (
    rename_by_position,
    columns_to_ddl,
    conform_to_schema,
    select_fields,
)
from tallyloft.operators.latest import keep_latest, merge_latest
from tallyloft.quality.gates import QualityCheck
from tallyloft.session import defaults
from tallyloft.warehouse import partitions

# Makes a table read its subfolders, so that a single rename can append a whole batch.
_RECURSIVE_LOOKUP_OPTION = "recursiveFileLookup"
# Table properties set by the latest load of a partitioned table.
_LABEL = "tallyloft.label"
_UNIQUE_KEY = "tallyloft.unique_by"
# Per-file overhead dominates with many small partitions, so avoid coalescing them into one task.
_PARALLEL_WRITE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"
}


class BucketSpec(NamedTuple):
    """A table layout that hashes rows by ``key`` into ``count`` bucket files.

    Bucket a large table by its primary key so that an upsert shuffles only the incoming rows.
    """

    key: Sequence[str]
    count: int

    def distribute(self, rows: DataFrame) -> DataFrame:
        """Repartition by bucket. Spark skips the shuffle if the partitioning already matches."""
        return rows.repartition(self.count, *map(named, self.key))


@dataclass(frozen=True)
class Schema:
    """A catalog database."""

    spark: SparkSession
    name: str

    @classmethod
    def open(
        cls, spark: SparkSession, name: str, location: str | None = None
    ) -> Schema:
        """Return the schema, creating it at ``location`` or in Spark's warehouse if missing."""
        statement = f"CREATE DATABASE IF NOT EXISTS {quote_name(name)}"
        if location is None:
            spark.sql(statement)
        else:
            spark.sql(f"{statement} LOCATION :folder", args={"folder": location})
        return cls(spark, name)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Schema:
        """Create an empty schema in the cluster's folder for intermediate data."""
        name = f"scratch_{uuid.uuid4().hex[:16]}"
        return cls.open(spark, name, storage.work_folder(spark, "schema"))

    def location(self) -> str:
        """Return the folder that holds the schema's tables."""
        return storage.uri_to_path(
            self.spark.catalog.getDatabase(quote_name(self.name)).locationUri
        )

    def table(self, name: str) -> Table:
        """Return a handle to the table ``name``, which need not exist yet."""
        return Table(self, name)


@dataclass(frozen=True)
class Table:
    """A table in a schema. A failed load raises and leaves the table unchanged."""

    schema: Schema
    name: str

    def __str__(self) -> str:
        return f"{self.schema.name}.{self.name}"

    @property
    def spark(self) -> SparkSession:
        return self.schema.spark

    @property
    def sql_name(self) -> str:
        return f"{quote_name(self.schema.name)}.{quote_name(self.name)}"

    def companion(self, suffix: str) -> Table:
        """Return the table ``<name>_<suffix>`` in the same schema."""
        return self.schema.table(f"{self.name}_{suffix}")

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.sql_name)

    def read(self) -> DataFrame:
        """Read the current version. The DataFrame stays pinned to it if the table is replaced."""
        self._require()
        # The session may have a stale file listing if another process has replaced the table.
        self.spark.catalog.refreshTable(self.sql_name)
        return self.spark.table(self.sql_name)

    def columns(self) -> StructType:
        """Return the table schema, with column lengths and defaults as metadata."""
        self._require()
        return self.spark.table(self.sql_name).schema

    def details(self) -> dict:
        """Return the table's catalog metadata, such as its ``location`` and ``type``."""
        self._require()
        details_df = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.sql_name} AS JSON")
        return json.loads(details_df.collect()[0][0])

    def buckets(self) -> BucketSpec | None:
        """Return the bucket spec, or None if the table is not bucketed."""
        return _parse_bucket_spec(self.details())

    def partition_column(self) -> str | None:
        """Return the partition column, or None if the table is not partitioned."""
        columns = self.details().get("partition_columns", [])
        if len(columns) > 1:
            raise LoadError(f"{self} is partitioned by more than one column")
        return columns[0] if columns else None

    def label(self) -> str:
        """Return the version label set by the latest load."""
        details = self.details()
        if details.get("partition_columns"):
            return details.get("table_properties", {}).get(_LABEL, "")
        return details["location"].rpartition("/")[2].rpartition("-")[0]

    def folder(self, suffix: str = "versions") -> str:
        """Return the folder that stores the table's versions or other associated files."""
        return f"{self.schema.location()}/{self.name.lower()}.{suffix}"

    def create(
        self,
        columns: str,
        partitioned_by: str | None = None,
        buckets: BucketSpec | None = None,
    ) -> None:
        """Create an empty table, replacing any existing one.

        ``columns`` is a DDL string such as ``channel VARCHAR(32), note STRING DEFAULT 'none'``.
        """
        layout = f" OPTIONS ({_RECURSIVE_LOOKUP_OPTION} 'true')"
        if partitioned_by:
            layout = f" PARTITIONED BY ({quote_name(partitioned_by)})"
        if buckets:
            bucket_columns = ", ".join(map(quote_name, buckets.key))
            layout += f" CLUSTERED BY ({bucket_columns}) INTO {buckets.count:d} BUCKETS"
        with self.new_version() as folder:
            storage.make_folder(self.spark, folder)
        self._declare(f"({columns}) USING parquet{layout}", folder)

    def create_if_missing(
        self,
        columns: str,
        partitioned_by: str | None = None,
        buckets: BucketSpec | None = None,
    ) -> None:
        """Like :meth:`create`, but leave an existing table unchanged."""
        if not self.exists():
            self.create(columns, partitioned_by, buckets)

    def publish(self, rows: DataFrame, checks: Sequence[QualityCheck] = ()) -> None:
        """Create or replace the table with the data and schema of ``rows``."""
        if (
            self.exists()
            and self.columns().simpleString() == rows.schema.simpleString()
        ):
            self.replace(rows, checks)
        else:
            definition = f"({columns_to_ddl(rows.schema)}) USING parquet OPTIONS ({_RECURSIVE_LOOKUP_OPTION} 'true')"
            self._declare(definition, self._write_version(rows, checks))

    def replace(
        self, rows: DataFrame, checks: Sequence[QualityCheck] = (), label: str = "v"
    ) -> str:
        """Overwrite all rows, keeping the table schema, and return the new version's folder.

        The :meth:`label` is updated atomically with the data, or just after it if partitioned.
        """
        folder = self.stage(rows, checks, label)
        if self.partition_column():
            self._swap_partitions(folder, partitions.partition_values(self), label)
        else:
            self.spark.sql(
                f"ALTER TABLE {self.sql_name} SET LOCATION :to", args={"to": folder}
            )
        return folder

    def replace_partitions(
        self,
        rows: DataFrame,
        drop_if_empty: Sequence[str | None] = (),
        label: str = "v",
    ) -> list[str | None]:
        """Overwrite the partitions present in ``rows`` and return their values as strings.

        Partitions in ``drop_if_empty`` are dropped if they have no incoming rows. All other
        partitions are neither read nor rewritten.
        """
        if not self.partition_column():
            raise LoadError(f"{self} is not partitioned")
        return self._swap_partitions(
            self.stage(rows, label=label), drop_if_empty, label
        )

    def stage(
        self, rows: DataFrame, checks: Sequence[QualityCheck] = (), label: str = "v"
    ) -> str:
        """Write and validate ``rows`` in a staging folder that is not yet visible to readers."""
        details = self.details()
        if details.get("provider", "").lower() != "parquet":
            raise LoadError(f"{self} is not a Parquet table")
        layout = _parse_bucket_spec(details), details.get("partition_columns")
        return self._write_version(
            conform_to_schema(rows, self.columns()), checks, label, *layout
        )

    def append(self, rows: DataFrame, checks: Sequence[QualityCheck] = ()) -> None:
        """Atomically append ``rows`` by column name, so retrying a killed job adds them only once.

        The commit renames the staged folder into the table location. Where that is not possible
        (object stores, partitioned tables or tables created elsewhere), the table is rewritten.
        """
        details = self.details()
        batch_folder = self.stage(rows, checks, "batch")
        options = {
            key.lower(): value
            for key, value in details.get("storage_properties", {}).items()
        }
        try:
            is_recursive = options.get(_RECURSIVE_LOOKUP_OPTION.lower()) == "true"
            if is_recursive and storage.moves_folders_at_once(self.spark, batch_folder):
                storage.move(
                    self.spark,
                    batch_folder,
                    f"{details['location']}/{batch_folder.rpartition('/')[2]}",
                )
                self.spark.catalog.refreshTable(self.sql_name)
            else:
                staged_df = self.spark.read.schema(
                    columns_to_ddl(self.columns())
                ).parquet(batch_folder)
                self.replace(self.read().unionByName(staged_df))
        finally:
            storage.discard(self.spark, batch_folder)

    def insert(
        self, rows: DataFrame | Sequence[Sequence], checks: Sequence[QualityCheck] = ()
    ) -> None:
        """:meth:`append` a DataFrame or literal rows, matching columns by position, not by name.

        Literal values are cast from their string form. Omitted trailing columns take their
        defaults. Raises and inserts nothing if there are too many columns or a cast fails.
        """
        if not isinstance(rows, DataFrame):
            if not rows:
                return self._require()
            string_rows = [
                [None if value is None else str(value) for value in row] for row in rows
            ]
            columns = [
                pa.array(column, pa.string())
                for column in zip(*string_rows, strict=True)
            ]
            names = [f"value{index}" for index in range(len(columns))]
            rows = self.spark.createDataFrame(pa.table(columns, names))
        self.append(rename_by_position(rows, self.columns()), checks)

    def upsert(
        self,
        rows: DataFrame,
        primary_key: Sequence[str],
        order_key: Sequence[str],
        checks: Sequence[QualityCheck] = (),
        incoming_wins_ties: bool = True,
        label: str = "v",
    ) -> str:
        """Overwrite the table with the result of :meth:`merged_with` and return the new folder.

        If the partition column is part of the primary key, only partitions with incoming rows are
        read and rewritten. The first upsert after any other kind of load rewrites all partitions,
        since the existing rows must be deduplicated too.
        """
        key_columns, _ = self.upsert_keys(primary_key, order_key)
        merged_df = self.merged_with(rows, primary_key, order_key, incoming_wins_ties)
        column = self.partition_column()
        unique_key = json.dumps(sorted(key_columns))
        if column not in key_columns:
            return self.replace(merged_df, checks, label)
        if self.details().get("table_properties", {}).get(_UNIQUE_KEY) == unique_key:
            affected_partitions = (
                conform_to_schema(rows, self.columns())
                .select(named(column))
                .distinct()
                .collect()
            )
            merged_df = merged_df.filter(
                partitions.null_safe_isin(
                    named(column), [row[0] for row in affected_partitions]
                )
            )
        folder = self.stage(merged_df, checks, label)
        self._swap_partitions(folder, (), label, unique_key)
        return folder

    def merged_with(
        self,
        rows: DataFrame,
        primary_key: Sequence[str],
        order_key: Sequence[str],
        incoming_wins_ties: bool = True,
    ) -> DataFrame:
        """Return the latest record by ``order_key`` per ``primary_key`` in the table and ``rows``.

        Existing rows are deduplicated too, and stale incoming rows are discarded. Remaining ties
        are broken by the other columns.
        """
        key_columns, order_columns = self.upsert_keys(primary_key, order_key)
        existing_df = self.read()
        incoming_df = conform_to_schema(rows, existing_df.schema)
        buckets = self.buckets()
        if buckets and set(buckets.key) <= set(key_columns):
            incoming_df = buckets.distribute(
                keep_latest(incoming_df, key_columns, order_columns)
            )
        return merge_latest(
            existing_df, incoming_df, key_columns, order_columns, incoming_wins_ties
        )

    def upsert_keys(
        self, primary_key: Sequence[str], order_key: Sequence[str]
    ) -> tuple[list[str], list[str]]:
        """Resolve both keys to the table's column names. Raise on an empty key or unknown column."""
        if not primary_key or not order_key:
            raise ValueError(
                f"an upsert into {self} needs a primary key and an order key"
            )
        columns = self.columns()
        return (
            select_fields(columns, primary_key).names,
            select_fields(columns, order_key).names,
        )

    def delete_all(self) -> None:
        """Truncate the table, keeping its schema."""
        self.replace(self.read().limit(0))

    def clone_to(self, target: Table) -> None:
        """Copy the columns, lengths, defaults and rows to ``target``, replacing it if it exists."""
        if self.details().get("partition_columns"):
            raise LoadError(
                f"{self} is partitioned; publish its rows instead of cloning it"
            )
        folder = target._write_version(self.read(), buckets=self.buckets())
        target._declare(f"LIKE {self.sql_name} USING parquet", folder)

    @contextmanager
    def new_version(self, label: str = "v") -> Iterator[str]:
        """Yield a folder for a new version, and delete it if the block raises."""
        folder = storage.new_folder(self.folder(), label)
        try:
            yield folder
        except BaseException:
            storage.discard(self.spark, folder)
            raise

    def _require(self) -> None:
        if not self.exists():
            raise MissingTableError(f"the table {self} does not exist")

    def _swap_partitions(
        self,
        folder: str,
        drop_if_empty: Sequence[str | None],
        label: str,
        unique_key: str = "",
    ) -> list[str | None]:
        if not unique_key:
            self._note(_UNIQUE_KEY, "")
        written_partitions = partitions.swap_partitions(self, folder, drop_if_empty)
        self._note(_UNIQUE_KEY, unique_key)
        self._note(_LABEL, label)
        return written_partitions

    def _note(self, name: str, value: str) -> None:
        statement = f"ALTER TABLE {self.sql_name} SET TBLPROPERTIES ('{name}' = :value)"
        self.spark.sql(statement, args={"value": value})

    def _write_version(
        self,
        rows: DataFrame,
        checks: Sequence[QualityCheck] = (),
        label: str = "v",
        buckets: BucketSpec | None = None,
        partitioned_by: Sequence[str] | None = None,
    ) -> str:
        if buckets and partitioned_by:
            raise LoadError(f"{self} cannot be both bucketed and partitioned")
        with self.new_version(label) as folder:
            if buckets:
                self._write_buckets(rows, buckets, folder)
            elif partitioned_by:
                # Rebalance to avoid small files while still splitting large partitions across tasks.
                rebalanced_df = rows.hint("rebalance", *map(named, partitioned_by))
                with defaults(self.spark, _PARALLEL_WRITE_SETTINGS):
                    rebalanced_df.write.partitionBy(*partitioned_by).parquet(folder)
            else:
                rows.write.parquet(folder)
            for check in checks:
                if error := check(self.spark.read.schema(rows.schema).parquet(folder)):
                    raise CheckFailedError(f"{self} was not published: {error}")
        return folder

    def _write_buckets(self, rows: DataFrame, buckets: BucketSpec, folder: str) -> None:
        # Spark only writes buckets through a table. Dropping an external table keeps its files.
        temp_table = self._temporary("new")
        writer = buckets.distribute(rows).write.bucketBy(buckets.count, *buckets.key)
        writer.saveAsTable(temp_table.sql_name, format="parquet", path=folder)
        self.spark.sql(f"DROP TABLE {temp_table.sql_name}")

    def _temporary(self, role: str) -> Table:
        return self.companion(f"{role}_{uuid.uuid4().hex[:8]}")

    def _declare(self, definition: str, folder: str) -> None:
        """Create or replace the table's definition in the catalog.

        The catalog cannot replace a definition atomically, so an existing table is renamed to a
        backup and restored if the swap fails.
        """
        table_exists = self.exists()
        if table_exists and self.details()["type"] != "EXTERNAL":
            raise LoadError(
                f"{self} is a view or a managed table, and dropping it would lose it"
            )
        new_table = self._temporary("new") if table_exists else self
        self.spark.sql(
            f"CREATE TABLE {new_table.sql_name} {definition} LOCATION :folder",
            args={"folder": folder},
        )
        if table_exists:
            backup_table = self._temporary("old")
            self._rename(backup_table)
            try:
                new_table._rename(self)
            except BaseException:
                backup_table._rename(self)
                raise
            self.spark.sql(f"DROP TABLE {backup_table.sql_name}")

    def _rename(self, target: Table) -> None:
        self.spark.sql(f"ALTER TABLE {self.sql_name} RENAME TO {target.sql_name}")


def _parse_bucket_spec(details: dict) -> BucketSpec | None:
    if "num_buckets" not in details:
        return None
    return BucketSpec(details["bucket_columns"], int(details["num_buckets"]))
