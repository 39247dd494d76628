"""Find near-duplicate vectors by cosine similarity using an inverted multi-index.

Identical vectors are deduplicated first. Each distinct vector is indexed in one cell of a product
grid (:mod:`multi_index`) that scales with the vector count, and probes its nearest cells as a
query. Exact cosines are computed against indexed vectors with a greater id, so each pair is counted
at most once.

Cells are packed into tiles of bounded size. A large cell spans several tiles, and its queries are
replicated to each. A tile emits a link count and one spanning edge per vector, never all pairs.

Each large near-duplicate cluster gets a dedicated cell outside the grid (:mod:`cores`). Its members
are all linked, so they are counted without comparison. They do not probe the grid; instead, any
vector within range probes their cell.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloft.llm import arrays, tasks
from tallyloft.llm.cores import Cores
from tallyloft.llm.multi_index import MultiIndex, row_chunks, l2_normalize
from tallyloft.operators.components import connected_components
from tallyloft.operators.joins import lookup_join
from tallyloft.operators.rows import union_all
from tallyloft.storage import materialize, materialized

VECTORS_PER_CELL = 16
# With this many centroids per half, the broadcast tables take 32 MB.
MAX_CENTROIDS = 2_048

_LINK_COLUMNS = "vec_id BIGINT, links BIGINT, root BIGINT"


@dataclass(frozen=True)
class SearchConfig:
    """Settings for the near-duplicate search.

    ``threshold`` is the minimum cosine similarity for a link. The target ``recall`` applies even
    to pairs exactly at the threshold. The codebooks, cores and probe count are fitted on at most
    ``sample_rows`` vectors. A task holds about ``tile_rows`` indexed vectors at a time.
    """

    threshold: float = 0.9
    recall: float = 0.98
    sample_rows: int = 20_000
    tile_rows: int = 2_048

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.recall <= 1):
            raise ValueError("the threshold and the recall must lie between 0 and 1")


def near_duplicate_vectors(
    vectors: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Group rows with near-duplicate ``embedding`` values into connected components.

    Returns ``vec_id``, ``n_links``, ``component_id`` and ``kept``. ``n_links`` counts directly
    linked vectors. ``component_id`` is the smallest id in the component, and that vector is the
    one kept. Pairs below the threshold are never linked.

    A vector that is null, empty or zero, or has a null or non-finite element, is never linked.
    Each dimensionality has its own index, so vectors of different lengths never link. Rows with a
    null id are dropped; the rest are deduplicated by id, keeping the maximum vector. Other columns
    are ignored, and empty input returns no rows.
    """
    hashed = _with_digests(vectors)
    distinct = (
        hashed.filter(F.col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("vec_id"),
            F.count("*").alias("copies"),
            F.first("vector").alias("vector"),
        )
    )
    with materialized(distinct, "vectors") as distinct:
        exact_duplicate_links = distinct.select(
            "vec_id",
            (F.col("copies") - 1).alias("links"),
            F.col("vec_id").alias("root"),
        )
        dim_counts = distinct.groupBy(F.size("vector")).count().collect()
        near_duplicate_links = (
            _find_links(
                distinct.filter(F.size("vector") == dim).drop("digest"),
                n_vectors,
                config,
            )
            for dim, n_vectors in dim_counts
        )
        links = union_all([exact_duplicate_links, *near_duplicate_links])
        return materialize(_labelled(hashed, distinct, links), "vector-groups")


def _with_digests(vectors: DataFrame) -> DataFrame:
    """Deduplicate by id and add a ``digest``, which is null if the vector cannot be normalized."""
    vector = F.col("vector")
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    digest = F.struct(F.xxhash64(vector), F.xxhash64(F.lit(1), vector))
    return (
        vectors.select(F.col("vec_id").cast("long"), F.col("embedding").alias("vector"))
        .filter(F.col("vec_id").isNotNull())
        .groupBy("vec_id")
        .agg(F.max(vector).alias("vector"))
        .withColumn(
            "digest", F.when(is_finite & F.exists(vector, lambda x: x != 0), digest)
        )
    )


def _find_links(vectors: DataFrame, n_vectors: int, config: SearchConfig) -> DataFrame:
    """Link ``n_vectors`` distinct vectors of equal length, returning :data:`_LINK_COLUMNS`."""
    id_hash = F.xxhash64("vec_id")
    sample = vectors.filter(F.pmod(id_hash, F.lit(n_vectors)) < config.sample_rows)
    sample = (
        sample.orderBy(id_hash).limit(config.sample_rows).select("vector").toArrow()
    )
    sample = _to_unit_vectors(sample["vector"].combine_chunks())
    n_centroids = min(math.isqrt(n_vectors // VECTORS_PER_CELL) + 1, MAX_CENTROIDS)
    grid, n_probes = MultiIndex.calibrated(
        sample, n_centroids, config.threshold, config.recall
    )
    cores = Cores.fit(sample, config.threshold)

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit_vectors = _to_unit_vectors(batch["vector"])
            core = cores.holding(unit_vectors)
            cells = np.where(
                core < len(cores), grid.cells + core, grid.home_cells(unit_vectors)
            )
            yield batch.append_column("cell", pa.array(cells))

    schema = vectors.schema.toDDL()
    with_cells = tasks.map_partitions(vectors, assign_cells, f"{schema}, cell BIGINT")
    with materialized(with_cells, "indexed") as indexed:
        cell_counts = indexed.groupBy("cell").count().toArrow()
        cell_sizes = np.zeros(grid.cells + len(cores), np.int64)
        cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
        layout = _TileLayout(
            grid,
            cores,
            n_probes,
            arrays.counts_to_offsets(cell_sizes),
            config.tile_rows,
        )
        broadcast_layout = vectors.sparkSession.sparkContext.broadcast(layout)
        tiled = tasks.map_partitions(
            indexed,
            lambda batches: broadcast_layout.value.deal(batches),
            f"{schema}, tile BIGINT, visitor BOOLEAN, cells ARRAY<INT>",
        )
        by_tile = tiled.repartition("tile").sortWithinPartitions("tile", "visitor")
        search_func = partial(
            _search_tiles, threshold=config.threshold, first_core=grid.cells
        )
        tile_links = tasks.map_partitions(by_tile, search_func, _LINK_COLUMNS)
        core_links = _intra_core_links(indexed.filter(F.col("cell") >= grid.cells))
        return materialize(tile_links.unionByName(core_links), "vector-links")


def _intra_core_links(members: DataFrame) -> DataFrame:
    cores = members.groupBy("cell").agg(
        F.sum("copies").alias("all"), F.min("vec_id").alias("root")
    )
    n_links = F.col("all") - F.col("copies")
    return lookup_join(members, cores, "cell").select(
        "vec_id", n_links.alias("links"), "root"
    )


@dataclass(frozen=True)
class _TileLayout:
    """A mapping from index cells to tiles of about ``tile_rows`` indexed vectors each.

    Cell ``c`` starts at row offset ``seats[c]``. Cells for ``cores`` follow those of the ``grid``.
    """

    grid: MultiIndex
    cores: Cores
    probes: int
    seats: np.ndarray
    tile_rows: int

    def deal(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit each vector once as an indexed row, and as a query (``visitor``) per probed tile."""
        for batch in batches:
            for chunk in row_chunks(len(batch), self.probes * self.grid.first.shape[1]):
                yield self._residents(batch[chunk])
                yield from self._visitors(batch[chunk])

    def _residents(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        cells = batch["cell"].to_numpy()
        rows = np.arange(len(batch))
        id_hashes = arrays.mix64(batch["vec_id"].to_numpy().view(np.uint64)).view(
            np.int64
        )
        offsets = self.seats[cells] + id_hashes % (
            self.seats[cells + 1] - self.seats[cells]
        )
        return _assign_to_tiles(
            batch, rows, offsets // self.tile_rows, cells, visitor=False
        )

    def _visitors(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        rows, cells = self._trips(batch)
        start = self.seats[cells]
        end = self.seats[cells + 1]
        first_tiles = start // self.tile_rows
        tile_counts = np.where(
            end > start, (end - 1) // self.tile_rows - first_tiles + 1, 0
        )
        for chunk in tasks.chunk_slices(tile_counts, 2 * len(cells)):
            probe_ids = chunk.start + arrays.counts_to_group_ids(tile_counts[chunk])
            tiles = arrays.concat_ranges(first_tiles[chunk], tile_counts[chunk])
            yield _assign_to_tiles(
                batch, rows[probe_ids], tiles, cells[probe_ids], visitor=True
            )

    def _trips(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and the cells they probe. Core members only probe earlier cores."""
        unit_vectors = _to_unit_vectors(batch["vector"])
        assigned_cells = batch["cell"].to_numpy()
        in_grid = assigned_cells < self.grid.cells
        grid_cells = self.grid.nearest_cells(unit_vectors[in_grid], self.probes)
        nearby, cores = self.cores.within_reach(unit_vectors)
        core_cells = self.grid.cells + cores
        should_probe = in_grid[nearby] | (core_cells < assigned_cells[nearby])
        rows = np.append(
            np.repeat(np.flatnonzero(in_grid), self.probes), nearby[should_probe]
        )
        return rows, np.append(grid_cells, core_cells[should_probe])


def _assign_to_tiles(
    batch: pa.RecordBatch,
    rows: np.ndarray,
    tiles: np.ndarray,
    cells: np.ndarray,
    visitor: bool,
) -> pa.RecordBatch:
    """Return one row per distinct (row, tile) pair, with its ``cells`` collected into a list."""
    order = np.lexsort((tiles, rows))
    rows = rows[order]
    tiles = tiles[order]
    cells = cells[order].astype(np.int32)
    run_starts = np.flatnonzero(arrays.run_start_mask(rows, tiles))
    cell_lists = pa.ListArray.from_arrays(
        np.append(run_starts, len(rows)).astype(np.int32), cells
    )
    return (
        batch.drop_columns("cell")
        .take(rows[run_starts])
        .append_column("tile", pa.array(tiles[run_starts]))
        .append_column("visitor", pa.array(np.full(len(run_starts), visitor)))
        .append_column("cells", cell_lists)
    )


def _search_tiles(
    batches: Iterator[pa.RecordBatch], threshold: float, first_core: int
) -> Iterator[pa.RecordBatch]:
    """Buffer each tile's indexed rows, which sort first, and stream its queries against them."""
    tile, buffer = None, []
    for batch in batches:
        tiles = batch["tile"].to_numpy()
        is_query = batch["visitor"].to_numpy(zero_copy_only=False)
        for run in tasks.run_slices(2 * tiles + is_query):
            if tiles[run.start] != tile:
                tile, buffer = tiles[run.start], []
            if not is_query[run.start]:
                buffer.append(batch[run])
            elif buffer:
                yield _verify_candidates(
                    pa.concat_batches([*buffer, batch[run]]), threshold, first_core
                )


def _verify_candidates(
    batch: pa.RecordBatch, threshold: float, first_core: int
) -> pa.RecordBatch:
    """Compare the query vectors in ``batch`` with the indexed vectors, cell by cell.

    Core cells are probed in one direction only, so their pairs count regardless of id order.
    """
    ids = batch["vec_id"].to_numpy()
    copies = batch["copies"].to_numpy()
    vectors = _to_unit_vectors(batch["vector"])
    is_query = batch["visitor"].to_numpy(zero_copy_only=False)
    cells = batch["cells"].flatten().to_numpy()
    by_cell = np.argsort(cells)
    rows = arrays.counts_to_group_ids(pc.list_value_length(batch["cells"]).to_numpy())[
        by_cell
    ]
    link_counts = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    for cell_slice in tasks.run_slices(cells[by_cell]):
        members = rows[cell_slice]
        indexed = members[~is_query[members]]
        queries = members[is_query[members]]
        for chunk in row_chunks(len(queries), len(indexed)):
            query_chunk = queries[chunk]
            linked = vectors[query_chunk] @ vectors[indexed].T >= threshold
            if cells[by_cell[cell_slice.start]] < first_core:
                linked &= ids[query_chunk, None] < ids[indexed]
            if linked.any():
                link_counts[query_chunk] += linked @ copies[indexed]
                link_counts[indexed] += copies[query_chunk] @ linked
                query_pos, indexed_pos = np.nonzero(linked)
                roots = _merge_components(
                    roots, query_chunk[query_pos], indexed[indexed_pos]
                )
    linked = link_counts > 0
    columns = {
        "vec_id": ids[linked],
        "links": link_counts[linked],
        "root": ids[roots[linked]],
    }
    return pa.record_batch(columns)


def _merge_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Union the components joined by each ``src``-``dst`` edge and return the updated ``roots``."""
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _to_unit_vectors(vectors: pa.Array) -> np.ndarray:
    return l2_normalize(vectors.flatten().to_numpy().reshape(len(vectors), -1))


def _labelled(hashed: DataFrame, distinct: DataFrame, links: DataFrame) -> DataFrame:
    components = connected_components(links.select("vec_id", "root"))
    labels = (
        links.groupBy("vec_id")
        .agg(F.sum("links").alias("n_links"))
        .join(distinct, "vec_id")
        .join(components, F.col("vec_id") == F.col("node"), "left")
        .select(
            "digest", "n_links", F.coalesce("component", "vec_id").alias("component")
        )
    )
    component = F.coalesce("component", "vec_id")
    return lookup_join(hashed.drop("vector"), labels, "digest", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"),
    )
