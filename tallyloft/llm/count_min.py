"""A distributed count-min sketch that scales with the corpus and is never collected on one node.

See Cormode and Muthukrishnan, "An improved data stream summary" (2005). The high bits of a hash
select a shard of the sketch, and its low 32 bits (the address) select one counter in each row of
that shard. A block's local sketch is sparse, so it is shuffled as a list of addresses and counts.
Each shard merges the sketches of all blocks and returns the estimates for each block's addresses.

A hot key costs at most one entry per block. Nothing is broadcast, and about 1% of counts are
overestimated regardless of corpus size.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyloft.llm import arrays
from tallyloft.llm.blocks import Block, BlockedCorpus
from tallyloft.llm.shards import Entries, ShardQuery, Shards, answers

SKETCH_DEPTH = 3
COUNTERS_PER_ENTRY = 4
# Each count is shuffled as one byte, which is enough to identify repeated and frequent hashes.
MAX_SENT_COUNT = 255


def estimate_counts(
    corpus: BlockedCorpus, hash_func: Callable[[Block], np.ndarray]
) -> DataFrame:
    """Estimate corpus-wide hash counts and return shard replies for :func:`lookup_magnitudes`."""
    query = ShardQuery(
        fields={"addresses": np.uint32, "values": np.uint8},
        answer=_merged_magnitudes,
        merge=lambda counts, groups: np.minimum(
            np.bincount(groups, counts), MAX_SENT_COUNT
        ),
        refine=lambda estimates, counts, merged: estimates,
    )
    shards = Shards.of(corpus, query)

    def build_local_sketch(block: Block) -> pa.Table:
        unique_hashes, counts = np.unique(hash_func(block), return_counts=True)
        saturated = np.minimum(counts, MAX_SENT_COUNT)
        return shards.messages(
            block, unique_hashes, addresses=unique_hashes, values=saturated
        )

    return shards.replies(corpus.apply(build_local_sketch, shards.message_columns))


def lookup_magnitudes(hashes: np.ndarray, replies: pa.Table) -> np.ndarray:
    """Return the bit length of the estimated count for each of a block's ``hashes``.

    The result is 1 only if the hash occurs once in the corpus, and is consistent across blocks.
    """
    return answers(replies)[arrays.factorize_keys(hashes)[1]]


def _merged_magnitudes(sketches: Entries) -> np.ndarray:
    addresses = sketches["addresses"].astype(np.uint64)
    counts = sketches["values"].astype(np.float32)
    width = COUNTERS_PER_ENTRY * len(addresses)
    min_counts = np.full(len(addresses), np.inf, np.float32)
    for row in range(SKETCH_DEPTH):
        buckets = arrays.hash_buckets(
            arrays.mix64(addresses + np.uint64(row + 1 << 32)), width
        )
        # Float counters saturate, whereas integers would overflow and wrap to a small count.
        counters = np.zeros(width, np.float32)
        np.add.at(counters, buckets, counts)
        np.minimum(min_counts, counters[buckets], out=min_counts)
    return np.frexp(min_counts)[1]
