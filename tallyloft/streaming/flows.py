"""Flows: streaming queries that write to a warehouse table.

A flow writes its changes through Spark's Parquet sink, which commits each micro-batch to a change
log exactly once. Publishing applies the pending batches from that log to the table. This decouples
ingestion from publishing, so a backlog of many micro-batches needs only one table update.

Each update is labelled with the query ID and the number of batches applied so far. The label is
committed atomically with the data, so a restart can neither skip a change nor apply it twice.
Publishing reads only the batches after the label, regardless of the stream's age.
"""

from __future__ import annotations

import json
import re
import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloft import storage
from tallyloft.errors import LoadError
from tallyloft.operators.rows import empty_dataframe, union_all
from tallyloft.session import defaults, get_shuffle_partitions
from tallyloft.warehouse.partitions import partition_location, replace_partitions
from tallyloft.warehouse.tables import Table

# The state needed for exact results outgrows the heap, so default to the on-disk RocksDB store.
# Session settings take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Disable sink log compaction, which would merge the per-batch file lists into one cumulative list.
LOG_SETTINGS = {"spark.sql.streaming.fileSink.log.compactInterval": str(2**31 - 1)}
BATCHES_PER_UPDATE = 200
# Number of published versions that a running flow retains for in-flight queries.
RETAINED_VERSIONS = 3


class Flow(ABC):
    """Writes the ``changes`` stream to a change log and incrementally applies it to ``target``.

    Logged rows get a ``batch`` column with their micro-batch ID. The log and the checkpoint are
    stored next to the table, so a new flow on the same table resumes where the last one stopped.

    A flow that derives its table solely from the stream raises if the table contains rows from
    another source. Pass ``rebuild`` to overwrite them.
    """

    def __init__(self, changes: DataFrame, target: Table) -> None:
        self.target = target
        self._changes = changes
        self._log = target.folder("log")
        self._stream, self._rebuild = "", False

    def catch_up(self, interval_seconds: float = 300, rebuild: bool = False) -> None:
        """Ingest and publish all data that has arrived since the last run, then stop."""
        self._run({"availableNow": True}, interval_seconds, threading.Event(), rebuild)

    def follow(
        self,
        interval_seconds: float,
        stop_event: threading.Event | None = None,
        rebuild: bool = False,
    ) -> None:
        """Ingest and publish every ``interval_seconds`` until ``stop_event`` is set or it fails."""
        trigger = {"processingTime": f"{int(interval_seconds * 1000)} milliseconds"}
        self._run(trigger, interval_seconds, stop_event or threading.Event(), rebuild)

    @abstractmethod
    def _covered(self) -> int:
        """Return the number of this stream's batches already applied to the table."""

    @abstractmethod
    def _apply(self, new: DataFrame, batch_ids: range) -> None:
        """Apply ``new``, the rows from ``batch_ids``, to the table."""

    def _run(
        self,
        trigger: dict,
        interval_seconds: float,
        stop_event: threading.Event,
        rebuild: bool,
    ) -> None:
        spark = self.target.spark
        shuffle_settings = {
            "spark.sql.shuffle.partitions": str(get_shuffle_partitions(spark))
        }
        # A streaming query copies the session configuration when it starts.
        with defaults(spark, STATE_SETTINGS | LOG_SETTINGS | shuffle_settings):
            query = self._changes.writeStream.trigger(**trigger).start(
                self._log,
                format="parquet",
                checkpointLocation=self.target.folder("checkpoint"),
            )
        self._stream, self._rebuild = query.id.replace("-", ""), rebuild
        try:
            while not stop_event.is_set() and not query.awaitTermination(
                interval_seconds
            ):
                self._publish()
        finally:
            query.stop()
        self._publish()

    def _publish(self) -> None:
        start_id = self._covered()
        while True:
            batches = []
            while len(batches) < BATCHES_PER_UPDATE and self._is_logged(
                start_id + len(batches)
            ):
                batches.append(self._read(start_id + len(batches)))
            if batches:
                self._apply(
                    union_all(batches), range(start_id, start_id + len(batches))
                )
            if len(batches) < BATCHES_PER_UPDATE:
                return
            start_id += len(batches)

    def _is_logged(self, batch_id: int) -> bool:
        if storage.exists(self.target.spark, f"{self._record(batch_id)}.compact"):
            raise LoadError(
                f"{self._log} was written without the settings {LOG_SETTINGS}"
            )
        return storage.exists(self.target.spark, self._record(batch_id))

    def _read(self, batch_id: int) -> DataFrame:
        """Read the files the sink committed for a batch, ignoring those from failed attempts."""
        spark = self.target.spark
        schema = self._changes.schema
        _, *entries = storage.read_lines(spark, self._record(batch_id))
        paths = [storage.uri_to_path(json.loads(entry)["path"]) for entry in entries]
        df = (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_dataframe(spark, schema)
        )
        return df.withColumn("batch", F.lit(batch_id).cast("long"))

    def _record(self, batch_id: int) -> str:
        return f"{self._log}/_spark_metadata/{batch_id}"

    def _label(self, batch_ids: range) -> str:
        return f"covers_{self._stream}_{batch_ids.stop}"

    def _labelled(self, text: str) -> int:
        match = re.search(rf"covers_{self._stream}_(\d+)", text)
        return int(match[1]) if match else 0

    def _refuse_other_rows(self) -> None:
        if (
            not self._rebuild
            and self.target.exists()
            and not self.target.read().isEmpty()
        ):
            raise LoadError(
                f"{self.target} holds other rows, which only a rebuild may replace"
            )


class MergeFlow(Flow):
    """Overwrites an existing ``target`` with ``merge(existing_rows, new_rows)``.

    If the table lacks this stream's label, as on the first run or after another job wrote to it,
    the whole log is replayed: into the existing rows if ``merge`` is idempotent (``repeatable``),
    otherwise into an empty DataFrame.
    """

    def __init__(
        self,
        changes: DataFrame,
        target: Table,
        merge: Callable[[DataFrame, DataFrame], DataFrame],
        repeatable: bool = False,
    ) -> None:
        super().__init__(changes, target)
        self._merge, self._repeatable = merge, repeatable
        self._is_partitioned = target.partition_column() is not None
        if self._is_partitioned and not repeatable:
            raise LoadError(
                f"{target} is partitioned, so its sums cannot change in one step"
            )
        self._versions: list[str] = []

    def _covered(self) -> int:
        return self._labelled(self.target.label())

    def _apply(self, new: DataFrame, batch_ids: range) -> None:
        version_dir = self._write(new, batch_ids)
        # Older version directories of a partitioned table still hold its unchanged partitions.
        if not self._is_partitioned:
            self._versions.append(version_dir)
        if len(self._versions) > RETAINED_VERSIONS:
            storage.discard(self.target.spark, self._versions.pop(0))

    def _write(self, new: DataFrame, batch_ids: range) -> str:
        existing_rows = self.target.read()
        if batch_ids.start == 0 and not self._repeatable:
            self._refuse_other_rows()
            existing_rows = existing_rows.limit(0)
        return self.target.replace(
            self._merge(existing_rows, new), label=self._label(batch_ids)
        )


class UpsertFlow(MergeFlow):
    """Upserts ``transform(new_rows)``, rewriting only the affected partitions where possible.

    Ties are broken by row values rather than arrival order, so the upsert is idempotent.
    """

    def __init__(
        self,
        changes: DataFrame,
        target: Table,
        transform: Callable[[DataFrame], DataFrame],
        primary_key: Sequence[str],
        order_key: Sequence[str],
    ) -> None:
        super().__init__(
            changes, target, lambda _, new: transform(new), repeatable=True
        )
        self._keys = target.upsert_keys(primary_key, order_key)

    def _write(self, new: DataFrame, batch_ids: range) -> str:
        updates = self._merge(self.target.read(), new)
        label = self._label(batch_ids)
        return self.target.upsert(
            updates, *self._keys, incoming_wins_ties=False, label=label
        )


class AppendFlow(Flow):
    """Appends ``transform(new_rows, first_batch_id)`` to ``target`` as one ``batch`` partition.

    Existing rows are never rewritten. The flow creates the table on its first run. The ``then``
    callback runs after each update and after a restart, to refresh downstream tables.
    """

    def __init__(
        self,
        changes: DataFrame,
        target: Table,
        columns: str,
        transform: Callable[[DataFrame, int], DataFrame],
        then: Callable[[], object] = lambda: None,
    ) -> None:
        super().__init__(changes, target)
        self._columns = columns
        self._derive = transform
        self._then = then
        self._reached: int | None = None
        self._passed_on: int | None = None

    def _run(self, *args) -> None:
        self._reached = self._passed_on = None
        super()._run(*args)

    def _publish(self) -> None:
        super()._publish()
        if self._passed_on != self._reached:
            self._then()
            self._passed_on = self._reached

    def _covered(self) -> int:
        if self._reached is None:
            self._reached = self._labelled(self._newest_update())
            if not self._reached:
                self._refuse_other_rows()
                self.target.create(
                    f"{self._columns}, batch BIGINT", partitioned_by="batch"
                )
        return self._reached

    def _apply(self, new: DataFrame, batch_ids: range) -> None:
        output_rows = self._derive(new, batch_ids.start).withColumn(
            "batch", F.lit(batch_ids[-1])
        )
        replace_partitions(self.target, output_rows, "batch", self._label(batch_ids))
        self._reached = batch_ids.stop

    def _newest_update(self) -> str:
        if not self.target.exists() or self.target.partition_column() != "batch":
            return ""
        partitions = self.target.spark.sql(f"SHOW PARTITIONS {self.target.sql_name}")
        (latest_id,) = partitions.agg(
            F.max(F.substring_index("partition", "=", -1).cast("long"))
        ).first()
        return (
            ""
            if latest_id is None
            else partition_location(self.target, "batch", str(latest_id))
        )
