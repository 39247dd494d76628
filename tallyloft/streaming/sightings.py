"""Streaming deduplication."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(
    df: DataFrame, watermark: tuple[str, str] | None = None
) -> DataFrame:
    """Drop duplicate rows from a stream. A ``watermark`` (column, delay) expires old state.

    Spark shuffles rows to the stateful operator without map-side aggregation, so all duplicates of
    a hot key would land in one task. To limit this skew, each Arrow batch is deduplicated first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from grouped.aggregate([]).cast(batch.schema).to_batches()

    pre_deduped = df.mapInArrow(deduplicate_batches, df.schema)
    return (
        pre_deduped.withWatermark(*watermark) if watermark else pre_deduped
    ).dropDuplicates()
