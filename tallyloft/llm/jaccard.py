"""Group near-duplicate documents with an exact Jaccard similarity join on word shingles.

1. Compute a parity sketch of each shingle set for its size band (:mod:`parity`). Similar sets must
   match on one of their rarest segments, so those are the join keys. Most documents share no key
   and need no further processing.
2. Deduplicate identical sets. Cluster the remaining join candidates into families by their most
   frequent keys, and partition large families into cells of bounded size.
3. Within each cell, prune most pairs by the Hamming distance of their sketches and verify the rest
   exactly. Already connected pairs are skipped, so only spanning edges are produced.
4. Replicate sets to other cells where they share a segment with a set they are not yet connected
   to or compared with. This ensures no edge that would merge two groups is missed.

A few members of each large family are sampled as probe sets and replicated to all its cells. Near
duplicates connect through them in step 3, so their cost is linear rather than quadratic. The
members closest to the probes' common shingles form the family's core. Every pair in the core meets
the similarity threshold, so those edges are counted without pairwise comparison.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloft.functions.text import named
from tallyloft.llm import arrays, count_min
from tallyloft.llm.blocks import BLOCK_BYTES, Block, BlockedCorpus
from tallyloft.llm.parity import Segments, ShingleSets
from tallyloft.operators.components import connected_components
from tallyloft.operators.joins import lookup_join
from tallyloft.storage import materialize, materialized

MAX_SETS_PER_CELL = 512
SHINGLES_PER_SET = 2_000
NUM_PROBE_SETS = 8

_SKETCHED_COLUMNS = "doc_id BIGINT, n_shingles BIGINT, digest BINARY, signatures ARRAY<BIGINT>, text STRING"


def near_duplicate_groups(
    docs: DataFrame,
    shingle_size: int = 5,
    threshold_pct: int = 75,
    block_bytes: int = BLOCK_BYTES,
    cell_sets: int = MAX_SETS_PER_CELL,
    count_links: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the component.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least
    ``threshold_pct`` percent. Letters A to Z are lowercased, and a text shorter than
    ``shingle_size`` words forms a single shingle. Shingles are compared by 64-bit hashes.

    ``count_links`` adds ``n_links``, the number of directly linked documents. The cost is linear
    for highly similar documents. A less similar one is compared with its whole candidate family,
    with the work distributed across tasks.

    Null or blank texts have no shingles and no links. Texts are never truncated. Rows with a null
    id are dropped, and duplicate ids are deduplicated by keeping the greatest text. Other columns
    are ignored, and empty input returns no rows.
    """
    if shingle_size < 1 or not 50 < threshold_pct <= 100:
        raise ValueError(
            "a shingle needs a word, and the similarity must be 51 to 100 percent"
        )
    shingle_fn = partial(ShingleSets.of, width=shingle_size)

    def label_cell_with_core(cell: pa.Table) -> pa.Table:
        sets = shingle_fn(cell["text"])
        probe_indices = np.flatnonzero(~cell["local"].to_numpy())
        is_core = pa.array(sets.near_centre(probe_indices, threshold_pct))
        return _label_cell_components(cell, sets, threshold_pct).append_column(
            "core", is_core
        )

    def label_components_with_core(members: DataFrame) -> DataFrame:
        schema = members.withColumn("core", F.lit(False)).schema
        return members.groupBy("cell").applyInArrow(label_cell_with_core, schema)

    def label_components(members: DataFrame) -> DataFrame:
        return members.groupBy("cell").applyInArrow(
            lambda cell: _label_cell_components(
                cell, shingle_fn(cell["text"]), threshold_pct
            ),
            members.schema,
        )

    corpus = BlockedCorpus.of(docs, block_bytes)
    frequencies = count_min.estimate_counts(
        corpus,
        lambda block: Segments.of(shingle_fn(block.texts), threshold_pct).signatures,
    )
    sketch_plan = corpus.apply_with(
        frequencies,
        lambda block, counts: _sketch(
            block, shingle_fn(block.texts), counts, threshold_pct
        ),
        _SKETCHED_COLUMNS,
    )
    with (
        materialized(sketch_plan, "sketched") as sketches,
        materialized(_distinct_sets(sketches), "sets") as sets,
        materialized(
            label_components_with_core(_cell_members(sets, cell_sets)), "cells"
        ) as cells,
    ):
        home_members = cells.filter("at_home")
        # Probe labels sort first, so most members of a large family are not replicated.
        cross_cell_labels = label_components(
            _visits(
                home_members,
                _trips(home_members, F.struct("local", "label")),
                cell_sets,
            )
        )
        edges = cells.select("doc_id", "label").union(
            cross_cell_labels.select("doc_id", "label")
        )
        set_components = _with_components(sets, connected_components(edges))
        if count_links:
            link_counts = _link_counts(
                home_members, shingle_fn, threshold_pct, cell_sets
            )
            n_links = F.col("copies") - 1 + F.coalesce("n_links", F.lit(0))
            set_components = set_components.join(
                link_counts, "doc_id", "left"
            ).withColumn("n_links", n_links)
        return materialize(
            _expand_to_documents(sketches, set_components.drop("doc_id", "copies")),
            "groups",
        )


def without_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Deduplicate ``docs``, keeping the smallest id's row per :func:`near_duplicate_groups` group.

    If several rows share that id, keep the one with the greatest text; other columns break ties.
    """
    representatives = near_duplicate_groups(docs, **options).filter(
        F.col("doc_id") == F.col("component_id")
    )
    row_struct = F.struct(*map(named, docs.columns)).alias("row")
    sort_key = F.struct("row.text", F.col("row").dropFields("text").cast("string"))
    return (
        docs.select(F.col("doc_id").cast("long"), row_struct)
        .repartition("doc_id")
        .join(representatives, "doc_id", "semi")
        .groupBy("doc_id")
        .agg(F.max_by("row", sort_key).alias("row"))
        .select("row.*")
    )


def _sketch(
    block: Block, sets: ShingleSets, counts: pa.Table, threshold_pct: int
) -> pa.Table:
    """Build one sketch row per document. Text and digest are null if it has no join keys."""
    segments = Segments.of(sets, threshold_pct)
    doc_indices, signatures = segments.rarest_shared(
        count_min.lookup_magnitudes(segments.signatures, counts)
    )
    key_counts = np.bincount(doc_indices, minlength=len(block.ids))
    digests = [
        xxhash.xxh3_128_digest(sets[i]) if count else None
        for i, count in enumerate(key_counts)
    ]
    key_offsets = arrays.counts_to_offsets(key_counts).astype(np.int32)
    columns = {
        "doc_id": block.ids,
        "n_shingles": sets.sizes,
        "digest": pa.array(digests, pa.binary()),
        "signatures": pa.ListArray.from_arrays(key_offsets, signatures.view(np.int64)),
        "text": pc.if_else(key_counts > 0, block.texts, None),
    }
    return pa.table(columns)


def _distinct_sets(sketches: DataFrame) -> DataFrame:
    first_doc_aggs = (
        F.min_by(name, "doc_id").alias(name) for name in ("signatures", "text")
    )
    return (
        sketches.filter(F.col("digest").isNotNull())
        .groupBy("digest", "n_shingles")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
            *first_doc_aggs,
        )
    )


def _cell_members(sets: DataFrame, cell_sets: int) -> DataFrame:
    """Assign each set with a shared join key to a home cell, replicating probes across the family.

    A set's leader is the smallest id with its most frequent key, so rare keys shared with earlier
    documents do not fragment a large group. The family id is the smallest id that shares a key
    with that leader, which merges the few leaders of one group.
    """
    weight = (F.col("n_shingles") / SHINGLES_PER_SET).cast("int") + 1
    postings = sets.select(
        "doc_id", weight.alias("weight"), F.explode("signatures").alias("key")
    )
    buckets = (
        postings.groupBy("key")
        .agg(F.min("doc_id").alias("first"), F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    leader = F.min(F.struct(-F.col("holders"), "first"))["first"].alias("leader")
    # A set's keys span many partitions, so map-side aggregation would only add a needless sort.
    leader_assignments = materialize(
        lookup_join(postings, buckets, "key")
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(leader, F.min("first").alias("family"), F.max("weight").alias("weight")),
        "followers",
    )
    leaders = leader_assignments.select(F.col("doc_id").alias("leader"), "family")
    family_members = lookup_join(leader_assignments.drop("family"), leaders, "leader")
    family_sizes = family_members.groupBy("family").agg(
        F.count("*").alias("members"),
        F.ceil(F.sum("weight") / cell_sets).alias("parts"),
    )
    is_probe = (F.col("parts") > 1) & (
        F.pmod(F.xxhash64("family", "doc_id"), "members") < NUM_PROBE_SETS
    )
    home_partition = F.pmod(F.xxhash64("doc_id"), "parts")
    target_partitions = F.when(
        is_probe, F.sequence(F.lit(0), F.col("parts") - 1)
    ).otherwise(F.array(home_partition))
    return (
        lookup_join(family_members, family_sizes, "family")
        .join(sets, "doc_id")
        .withColumn("part", F.explode(target_partitions))
        .select(
            F.xxhash64("family", "part").alias("cell"),
            (F.col("part") == home_partition).alias("at_home"),
            (~is_probe).alias("local"),
            F.col("doc_id").alias("label"),
            *("family", "members", "parts", "part"),
            *("weight", "doc_id", "copies", "text", "signatures"),
        )
    )


def _trips(home_members: DataFrame, rank: Column) -> DataFrame:
    """Pair each set with the other cells that may still contain a match.

    When two sets share a key, the one whose ``rank`` sorts later is replicated; on a tie neither
    is. Each key maps to one range of cells per family, which is a target only for sets that sort
    after that range's minimum rank.
    """
    postings = home_members.select(
        "*", rank.alias("rank"), F.explode("signatures").alias("key")
    )
    cell_ranges = postings.groupBy("key", "family").agg(
        F.min("rank").alias("offer"),
        F.min("part").alias("first"),
        F.max("part").alias("last"),
    )
    cell_count = F.sum(F.col("last") - F.col("first") + 1).alias("cells")
    multi_cell_keys = (
        cell_ranges.groupBy("key")
        .agg(F.min("offer").alias("best"), cell_count)
        .filter("cells > 1")
    )
    candidates = lookup_join(postings.drop("family"), multi_cell_keys, "key").filter(
        "rank > best"
    )
    return (
        lookup_join(candidates, cell_ranges, "key")
        .filter("rank > offer")
        .groupBy("doc_id", "weight", F.col("cell").alias("home"), "family")
        .agg(F.sequence(F.min("first"), F.max("last")).alias("parts"))
        .withColumn("part", F.explode("parts"))
        .withColumn("cell", F.xxhash64("family", "part"))
        .filter("cell != home")
        .select("doc_id", "weight", "cell")
    )


def _expand_to_sibling_cells(home_members: DataFrame) -> DataFrame:
    """Pair each set with every other cell in its family."""
    return (
        home_members.withColumn(
            "other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
        )
        .filter("other != part")
        .select("doc_id", "weight", F.xxhash64("family", "other").alias("cell"))
    )


def _visits(home_members: DataFrame, trips: DataFrame, cell_sets: int) -> DataFrame:
    """Split the sets in ``trips`` into bounded batches, each with a copy of its target cell."""
    trips = materialize(trips, "trips")
    batch_counts = trips.groupBy("cell").agg(
        F.ceil(F.sum("weight") / cell_sets).alias("parties")
    )
    members = home_members.select(
        "cell",
        "at_home",
        "local",
        "label",
        "family",
        "core",
        "doc_id",
        "copies",
        "text",
    )
    batch_ids = F.explode(F.sequence(F.lit(0), F.col("parties") - 1))
    target_members = members.join(batch_counts, "cell").withColumn("party", batch_ids)
    incoming_members = (
        lookup_join(trips.drop("weight"), batch_counts, "cell")
        .join(members.drop("cell"), "doc_id")
        .withColumns(
            {"at_home": F.lit(False), "party": F.pmod(F.hash("doc_id"), "parties")}
        )
    )
    batches = target_members.unionByName(incoming_members).withColumn(
        "cell", F.xxhash64("cell", "party")
    )
    return batches.select(members.columns)


def _label_cell_components(
    cell: pa.Table, sets: ShingleSets, threshold_pct: int
) -> pa.Table:
    """Compare each row with the cell's home members and give each component its lowest label."""
    is_local, labels, is_home = (
        cell[name].to_numpy() for name in ("local", "label", "at_home")
    )
    label_indices, ranks = arrays.factorize_keys(is_local, labels)
    home_indices = np.flatnonzero(is_home)
    for i in range(len(ranks)):
        candidates = home_indices[home_indices < i] if is_home[i] else home_indices
        candidates = sets.within_reach(
            i, candidates[ranks[candidates] != ranks[i]], threshold_pct
        )
        while len(candidates):
            candidate = candidates[0]
            candidates = candidates[1:]
            if sets.are_similar(i, candidate, threshold_pct):
                min_rank, max_rank = sorted((ranks[i], ranks[candidate]))
                ranks[ranks == max_rank] = min_rank
                candidates = candidates[ranks[candidates] != min_rank]
    relabelled = {
        "local": is_local[label_indices[ranks]],
        "label": labels[label_indices[ranks]],
    }
    return pa.table(
        {name: relabelled.get(name, cell[name]) for name in cell.column_names}
    )


def _link_counts(
    home_members: DataFrame,
    shingle_fn: Callable[[pa.Array], ShingleSets],
    threshold_pct: int,
    cell_sets: int,
) -> DataFrame:
    """Count the documents linked to each set, excluding its own exact duplicates.

    Link counts within a core are derived from its size. Every other candidate pair is compared
    once. Within a family, each non-core set is compared with the core and with sets that have
    smaller ids. The key join applies only across families and replicates the smaller one, so a
    large group of near duplicates is not copied for every neighbouring family.
    """

    def count_cell_links(cell: pa.Table) -> pa.Table:
        ids, copies, families = (
            cell[name].to_numpy() for name in ("doc_id", "copies", "family")
        )
        is_home, is_core, is_query = (
            cell[name].to_numpy() for name in ("at_home", "core", "guest")
        )
        sets = shingle_fn(cell["text"])
        link_counts = np.zeros(len(ids), np.int64)
        for query_idx in np.flatnonzero(is_query):
            is_target = is_home & (
                is_core | (ids < ids[query_idx]) | (families != families[query_idx])
            )
            candidates = sets.within_reach(
                query_idx, np.flatnonzero(is_target), threshold_pct
            )
            matches = sets.similar_among(query_idx, candidates, threshold_pct)
            link_counts[query_idx] += copies[matches].sum()
            link_counts[matches] += copies[query_idx]
        return pa.table({"doc_id": ids, "n_links": link_counts})

    cross_family_targets = _trips(home_members, F.struct(-F.col("members"), "family"))
    cross_cell_rows = _visits(
        home_members,
        cross_family_targets.union(
            _expand_to_sibling_cells(home_members.filter("NOT core"))
        ),
        cell_sets,
    )
    home_cell_rows = home_members.filter("members > 1").select(
        *cross_cell_rows.columns, (~F.col("core")).alias("guest")
    )
    comparison_rows = cross_cell_rows.withColumn("guest", ~F.col("at_home")).union(
        home_cell_rows
    )
    pairwise_counts = comparison_rows.groupBy("cell").applyInArrow(
        count_cell_links, "doc_id BIGINT, n_links BIGINT"
    )

    core_members = home_members.filter("core")
    core_sizes = core_members.groupBy("family").agg(F.sum("copies").alias("size"))
    core_counts = lookup_join(core_members, core_sizes, "family").select(
        "doc_id", F.col("size") - F.col("copies")
    )
    return (
        pairwise_counts.union(core_counts)
        .groupBy("doc_id")
        .agg(F.sum("n_links").alias("n_links"))
    )


def _with_components(sets: DataFrame, components: DataFrame) -> DataFrame:
    return sets.join(components, F.col("doc_id") == F.col("node"), "left").select(
        "digest",
        "doc_id",
        "copies",
        F.coalesce("component", "doc_id").alias("component_id"),
    )


def _expand_to_documents(sketches: DataFrame, set_components: DataFrame) -> DataFrame:
    doc_sizes = sketches.select("doc_id", "n_shingles", "digest")
    singletons = doc_sizes.filter(F.col("digest").isNull()).withColumn(
        "component_id", F.col("doc_id")
    )
    joined = lookup_join(
        doc_sizes.filter(F.col("digest").isNotNull()), set_components, "digest"
    )
    return (
        joined.unionByName(singletons, allowMissingColumns=True)
        .drop("digest")
        .fillna(0)
    )
