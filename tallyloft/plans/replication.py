"""Replicate a source table into the warehouse through staged CSV files."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from datetime import date
from itertools import groupby, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyloft import storage
from tallyloft.errors import ExportExistsError, LoadError
from tallyloft.functions.dates import date_range, in_date_range
from tallyloft.functions.text import named
from tallyloft.operators.conform import conform_to_schema
from tallyloft.quality.consistency import replica_drift
from tallyloft.sources.csv_files import CsvFormat, csv_folder_source, write_csv
from tallyloft.sources.databases import DatabaseTable
from tallyloft.warehouse.loader import LoadReport, Mode, bulk_load
from tallyloft.warehouse.partitions import null_safe_isin
from tallyloft.warehouse.tables import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Replication:
    """Keep the existing table ``target`` in sync with ``source``.

    Each load writes CSV in the ``layout`` format to its own directory under ``staging`` (next to
    the target by default) and deletes it afterwards. Files orphaned by a killed run are never
    loaded or deleted: they are reported if ``allow_leftovers`` is set and raise an error otherwise.

    ``time_column`` determines a row's date for daily runs. A partitioned target must use a
    separate partition column that holds this date.
    """

    source: DataFrame | DatabaseTable
    target: Table
    primary_key: Sequence[str] = ("id",)
    order_key: Sequence[str] = ("created_at",)
    time_column: str = "created_at"
    personal_data: Sequence[str] = ()
    staging: str | None = None
    allow_leftovers: bool = True
    layout: CsvFormat = CsvFormat()

    def snapshot(self, mode: Mode = "replace") -> LoadReport:
        """Load the full source. The default mode overwrites the replica, propagating deletes."""
        return self._load(self._all_rows(), mode)

    def days(self, start_date: date, end_date: date | None = None) -> LoadReport:
        """Upsert the rows created on ``start_date``, or from then through ``end_date``."""
        if isinstance(self.source, DatabaseTable):
            rows = self.source.between(
                self.time_column, start_date, end_date or start_date
            )
        else:
            rows = self.source.filter(
                in_date_range(self.time_column, start_date, end_date)
            )
        return self._load(rows, "upsert")

    def repair(self, run_date: date) -> list[date | None]:
        """Reload out-of-sync partitions before ``run_date`` and return their dates.

        This picks up late-arriving rows, updates and deletes that daily loads miss. Null timestamps
        map to the date None. The target must be partitioned so that other dates are not rewritten.
        """
        if not self.target.partition_column():
            raise LoadError(f"{self.target} must be partitioned by day to be repaired")
        schema = source_columns(self.target)
        row_date = named(self.time_column).cast("date")
        in_scope = row_date.isNull() | (row_date < run_date)
        source = conform_to_schema(self._all_rows(), schema).filter(in_scope)
        if isinstance(self.source, DatabaseTable):
            # Materialize so the comparison and reload see the same rows from one database read.
            source = storage.materialize(source, "extract")
        replica = conform_to_schema(self.target.read(), schema).filter(in_scope)
        drift = replica_drift(source, replica, self.time_column).filter("NOT in_sync")
        dates = [row.ymd for row in drift.orderBy("ymd").collect()]
        if dates:
            partitions = [day and day.isoformat() for day in dates]
            self.target.replace_partitions(
                self._dated(source.filter(null_safe_isin(row_date, dates))), partitions
            )
        log.info(
            "%s: reloaded %d days %s",
            self.target,
            len(dates),
            ", ".join(map(str, dates)),
        )
        return dates

    def backfill(
        self,
        start_date: date,
        end_date: date,
        days_per_load: int = 92,
        max_loads: int | None = None,
    ) -> list[date]:
        """Backfill from ``start_date`` through ``end_date`` and return the dates still pending.

        Upserts rewrite the table and are order-independent, so consecutive dates are batched.
        Each completed load is checkpointed in ``<target>_finished_dates``, and a restart resumes
        with the remaining dates. Use ``max_loads`` to stop early and fit a maintenance window.
        """
        checkpoint = self.target.companion("finished_dates")
        checkpoint.create_if_missing("run_date DATE")
        checkpoint_df = checkpoint.read().filter(
            F.col("run_date").between(start_date, end_date)
        )
        completed = {row.run_date for row in checkpoint_df.collect()}
        pending = [
            day for day in date_range(start_date, end_date) if day not in completed
        ]
        for start, end in islice(
            _contiguous_date_ranges(pending, days_per_load), max_loads
        ):
            self.days(start, end)
            loaded_dates = F.explode(F.sequence(F.lit(start), F.lit(end))).alias(
                "run_date"
            )
            checkpoint.append(
                checkpoint.spark.range(0, 1, numPartitions=1).select(loaded_dates)
            )
            completed.update(date_range(start, end))
            log.info("%s is loaded from %s to %s", self.target, start, end)
        return [day for day in pending if day not in completed]

    def _all_rows(self) -> DataFrame:
        return (
            self.source.snapshot()
            if isinstance(self.source, DatabaseTable)
            else self.source
        )

    def _dated(self, rows: DataFrame) -> DataFrame:
        column = self.target.partition_column()
        return (
            rows.withColumn(column, named(self.time_column).cast("date"))
            if column
            else rows
        )

    def _load(self, rows: DataFrame, mode: Mode) -> LoadReport:
        spark = self.target.spark
        staging_dir = self.staging or self.target.folder("staging")
        rows = conform_to_schema(self._dated(rows), self.target.columns())
        orphans = tuple(
            f"{staging_dir}/{name}" for name in storage.entries(spark, staging_dir)
        )
        if orphans and not self.allow_leftovers:
            raise ExportExistsError(f"{staging_dir} still holds staged files")
        if orphans:
            log.warning("passing over what earlier runs left: %s", ", ".join(orphans))
        batch_dir = storage.new_folder(staging_dir, "staged")
        try:
            write_csv(rows, batch_dir, self.layout)
            report = bulk_load(
                csv_folder_source(spark, batch_dir, self.layout, own=True),
                self.target,
                mode,
                primary_key=self.primary_key,
                order_key=self.order_key,
                personal_data=self.personal_data,
            )
        finally:
            storage.discard(spark, batch_dir)
        return replace(report, leftovers=orphans)


def source_columns(target: Table) -> StructType:
    """Return the schema of ``target`` without its derived date partition column."""
    partition_column = target.partition_column()
    return StructType(
        [field for field in target.columns() if field.name != partition_column]
    )


def _contiguous_date_ranges(
    days: Sequence[date], max_days: int
) -> Iterator[tuple[date, date]]:
    """Split sorted ``days`` into contiguous, inclusive (start, end) ranges up to ``max_days``."""
    for _, group in groupby(
        enumerate(days), key=lambda item: item[1].toordinal() - item[0]
    ):
        consecutive_days = [day for _, day in group]
        for offset in range(0, len(consecutive_days), max_days):
            chunk = consecutive_days[offset : offset + max_days]
            yield chunk[0], chunk[-1]
