"""Partition a corpus into task-sized blocks for multi-pass processing.

A block contains the same documents in the same order on every pass, so later passes can recompute
intermediate results instead of storing them. Within a query, Spark shuffles the texts once and
all passes reuse that shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloft.llm import tasks
from tallyloft.session import get_shuffle_partitions

BLOCK_BYTES = 4 << 20
BLOCKS_PER_TASK = 32
ROW_BYTES = 32


@dataclass(frozen=True)
class Block:
    """The documents in one block, sorted by ascending id."""

    number: int
    ids: np.ndarray
    texts: pa.Array

    @classmethod
    def of(cls, table: pa.Table) -> Block:
        table = table.sort_by("doc_id")
        ids = table["doc_id"].to_numpy()
        texts = table["text"].combine_chunks()
        return cls(table["block"][0].as_py(), ids, texts)


@dataclass(frozen=True)
class BlockedCorpus:
    """A corpus partitioned into blocks. Larger corpora get more blocks, not larger ones."""

    rows: DataFrame
    count: int
    partitions: int

    @classmethod
    def of(cls, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> BlockedCorpus:
        """Hash-partition ``docs`` by id, which spreads each source or duplicate group evenly.

        Rows with a null id are dropped. The rest are deduplicated by id, keeping the maximum text.
        """
        tasks.prepare_workers(docs.sparkSession)
        docs = tasks.select_id_and_text(docs)
        n_rows, text_bytes = docs.agg(
            F.count("*"), F.sum(F.octet_length("text"))
        ).first()
        n_blocks = (n_rows * ROW_BYTES + (text_bytes or 0)) // block_bytes + 1
        n_partitions = max(
            min(n_blocks, get_shuffle_partitions(docs.sparkSession)),
            n_blocks // BLOCKS_PER_TASK,
        )
        partitioned = (
            docs.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks)))
            .repartition(n_partitions, "block")
            .groupBy("block", "doc_id")
            .agg(F.max("text").alias("text"))
        )
        return cls(partitioned, n_blocks, n_partitions)

    def apply(self, func: Callable[[Block], pa.Table], columns: str) -> DataFrame:
        """Apply ``func`` to each block. ``columns`` is the output schema."""
        return self.rows.groupBy("block").applyInArrow(
            lambda docs: func(Block.of(docs)), columns
        )

    def apply_with(
        self,
        side_input: DataFrame,
        func: Callable[[Block, pa.Table], pa.Table],
        columns: str,
    ) -> DataFrame:
        """Apply ``func`` to each block and its ``side_input`` rows, cogrouped on ``block``."""
        by_block = side_input.repartition(self.partitions, "block").groupBy("block")
        return (
            self.rows.groupBy("block")
            .cogroup(by_block)
            .applyInArrow(
                lambda docs, side_rows: func(Block.of(docs), side_rows), columns
            )
        )
