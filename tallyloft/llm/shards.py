"""Corpus-wide hash lookups: each block sends its hashes to the shards that own them.

A block's entries for one shard are packed into a single row, and the reply holds one byte per entry
in the same order. This avoids shuffling ids or positions along with the hashes.

With very many shards those rows would be tiny, so each sender's fan-out is capped at
:data:`MOST_RECEIVERS`. Beyond that, intermediate relays each merge one hash range from a group of
senders and forward it. One level of relays is enough for about 200 TB of text.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloft.llm import arrays, tasks
from tallyloft.llm.blocks import Block, BlockedCorpus

BLOCKS_PER_SHARD = 3
MOST_RECEIVERS = 4_096

_REPLY_COLUMNS = "block BIGINT, shard BIGINT, reply BINARY"

Entries = dict[str, np.ndarray]


@dataclass(frozen=True)
class ShardQuery:
    """The schema of the entry sent for each hash, and the function a shard applies to its entries.

    ``fields`` gives the dtypes of an entry's ``values`` and of the keys that identify it. A relay
    uses ``merge(values, groups)`` to aggregate entries with equal keys into one value, and
    ``refine(answers, values, merged values)`` to derive each entry's answer from its group's.
    """

    fields: Mapping[str, type]
    answer: Callable[[Entries], np.ndarray]
    merge: Callable[[np.ndarray, np.ndarray], np.ndarray]
    refine: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Shards:
    """``fan_out ** (relays + 1)`` shards serving one query. The count scales with corpus size."""

    question: ShardQuery
    fan_out: int
    relays: int
    partitions: int

    @classmethod
    def of(cls, corpus: BlockedCorpus, query: ShardQuery) -> Shards:
        target_shards = corpus.count // BLOCKS_PER_SHARD + 1
        hops = max(math.ceil(math.log(target_shards, MOST_RECEIVERS)), 1)
        return cls(
            query, math.ceil(target_shards ** (1 / hops)), hops - 1, corpus.partitions
        )

    @property
    def message_columns(self) -> str:
        packed_columns = ", ".join(
            f"{name} BINARY" for name in [*self.question.fields, "routes"]
        )
        return f"block BIGINT, shard BIGINT, entries BIGINT, {packed_columns}"

    def messages(
        self, block: Block, hashes: np.ndarray, **entries: np.ndarray
    ) -> pa.Table:
        """Pack a block's ``entries``, one per hash, into message rows. ``hashes`` must be sorted."""
        routes = arrays.hash_buckets(hashes, self.fan_out ** (self.relays + 1))
        return self._pack(block.number, entries | {"routes": routes}, self.relays)

    def replies(self, messages: DataFrame) -> DataFrame:
        """Run the query and return each block's reply rows, to be decoded with :func:`answers`."""
        return self._replies(messages, self.relays)

    def _replies(self, messages: DataFrame, relay_levels: int) -> DataFrame:
        if not relay_levels:
            return (
                messages.repartition(self.partitions, "shard")
                .groupBy("shard")
                .applyInArrow(
                    lambda incoming: _build_replies(
                        incoming, self.question.answer(self._unpack(incoming))
                    ),
                    _REPLY_COLUMNS,
                )
            )

        def forward_messages(incoming: pa.Table) -> pa.Table:
            merged, _ = self._merge(self._unpack(incoming))
            return self._pack(incoming["relay"][0].as_py(), merged, relay_levels - 1)

        def propagate_replies(incoming: pa.Table, replies: pa.Table) -> pa.Table:
            entries = self._unpack(incoming)
            merged, groups = self._merge(entries)
            refine_args = (
                answers(replies)[groups],
                entries["values"],
                merged["values"][groups],
            )
            return _build_replies(incoming, self.question.refine(*refine_args))

        grouped_messages = (
            messages.withColumn("relay", F.expr(f"block div {self.fan_out}"))
            .repartition(self.partitions, "relay", "shard")
            .groupBy("relay", "shard")
        )
        grouped_replies = (
            self._replies(
                grouped_messages.applyInArrow(forward_messages, self.message_columns),
                relay_levels - 1,
            )
            .withColumn("range", F.expr(f"shard div {self.fan_out}"))
            .repartition(self.partitions, "block", "range")
            .groupBy("block", "range")
        )
        return grouped_messages.cogroup(grouped_replies).applyInArrow(
            propagate_replies, _REPLY_COLUMNS
        )

    def _pack(self, sender: int, entries: Entries, relay_levels: int) -> pa.Table:
        """Pack entries into one row per receiver. Routes (target shards) are only sent to relays."""
        receivers = entries["routes"].astype(np.int64) // self.fan_out**relay_levels
        runs = tasks.run_slices(receivers)
        columns = {
            "block": np.full(len(runs), sender),
            "shard": np.array([receivers[run.start] for run in runs], np.int64),
            "entries": np.array([run.stop - run.start for run in runs], np.int64),
        }
        payload = {
            name: entries[name].astype(dtype)
            for name, dtype in self.question.fields.items()
        }
        payload["routes"] = (
            entries["routes"].astype(np.uint32)
            if relay_levels
            else np.empty(0, np.uint32)
        )
        for name, values in payload.items():
            columns[name] = tasks.pack_arrays(values[run] for run in runs)
        return pa.table(columns)

    def _unpack(self, messages: pa.Table) -> Entries:
        fields = {**self.question.fields, "routes": np.uint32}
        return {
            name: tasks.unpack_arrays(messages[name], dtype)
            for name, dtype in fields.items()
        }

    def _merge(self, entries: Entries) -> tuple[Entries, np.ndarray]:
        """Return the entries merged by key and sorted by route, and each input's group index."""
        keys = ["routes", *(name for name in self.question.fields if name != "values")]
        unique_indices, groups = arrays.factorize_keys(
            *(entries[name] for name in keys)
        )
        merged = {name: entries[name][unique_indices] for name in keys}
        return (
            merged | {"values": self.question.merge(entries["values"], groups)},
            groups,
        )


def answers(replies: pa.Table) -> np.ndarray:
    """Unpack one sender's replies into one byte per entry, in the order the entries were sent."""
    return tasks.unpack_arrays(replies.sort_by("shard")["reply"], np.uint8)


def _build_replies(messages: pa.Table, results: np.ndarray) -> pa.Table:
    split_offsets = np.cumsum(messages["entries"].to_numpy())[:-1]
    replies = tasks.pack_arrays(np.split(results.astype(np.uint8), split_offsets))
    return messages.select(["block", "shard"]).append_column("reply", replies)
