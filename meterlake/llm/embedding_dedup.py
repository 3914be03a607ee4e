"""Find near-duplicate embeddings with a subspace similarity join.

Unit vectors with cosine similarity at least t are within a squared distance of 2 - 2t. A rotation
preserves that distance and spreads it over all dimensions. The dimensions are split into blocks,
each with a proportional share of the distance bound. By the pigeonhole principle, every similar
pair is within the bound in at least one block.

Each block is therefore range-joined independently. Its space is partitioned into cells of bounded
size, and a vector is replicated to another cell only if that cell is within the block's bound.
Candidates are verified locally, and each pair is counted in the first block where it is within the
bound. There are no false negatives.

The number of cells in range grows with the table, especially at lower thresholds and for uniformly
distributed vectors. Task size stays bounded, but the task count then grows superlinearly with the
table size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    crc32,
    exists,
    forall,
    isnotnull,
    lit,
    lpad,
    size,
    unhex,
    when,
    xxhash64,
)

from meterlake.llm.batches import lengths_to_offsets
from meterlake.llm.components import (
    EDGE_SUMMARY_SCHEMA,
    EdgeAggregator,
    assign_duplicate_clusters,
)
from meterlake.workspace import materialize

_MIN_CELLS = 4
_VALUES_PER_BATCH = 1 << 20
# Added to the distance bounds so that rounding errors cannot drop a matching pair.
_FLOAT64_TOLERANCE = 1e-12
_FLOAT32_TOLERANCE = 1e-5


@dataclass(frozen=True)
class _Subspaces:
    """Rotates vectors and splits them into blocks, each with a squared distance bound."""

    threshold: float
    blocks: int
    seed: int

    def split(self, vectors: np.ndarray) -> list[tuple[np.ndarray, float]]:
        """Return each block's slice of the rotated unit vectors and its squared distance bound."""
        dims = vectors.shape[1]
        # Random sign flips and a Hartley transform rotate the vectors without building a matrix.
        signs = np.random.RandomState(self.seed).choice([-1.0, 1.0], dims)
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        spectrum = np.fft.fft(unit_vectors * signs, norm="ortho")
        blocks = np.array_split(
            spectrum.real - spectrum.imag, min(self.blocks, dims), axis=1
        )
        sq_dist_per_dim = (2 - 2 * self.threshold) / dims
        return [
            (block, sq_dist_per_dim * block.shape[1] + _FLOAT64_TOLERANCE)
            for block in blocks
        ]


@dataclass(frozen=True)
class _Grid:
    """K-d tree leaves covering a block's space. Oversized leaves are hash-partitioned into cells."""

    lower: np.ndarray
    upper: np.ndarray
    cells: np.ndarray

    @staticmethod
    def fit(points: np.ndarray, points_per_cell: float) -> _Grid:
        """Split `points` at the median of the highest-variance axis until leaves are small enough."""

        def build_leaves(
            subset: np.ndarray, lower: np.ndarray, upper: np.ndarray
        ) -> Iterator[tuple]:
            if len(subset) > max(points_per_cell, 16):
                axis = subset.var(axis=0).argmax()
                median = np.median(subset[:, axis])
                if (is_below := subset[:, axis] < median).any():
                    axis_mask = np.arange(len(lower)) == axis
                    yield from build_leaves(
                        subset[is_below], lower, np.where(axis_mask, median, upper)
                    )
                    yield from build_leaves(
                        subset[~is_below], np.where(axis_mask, median, lower), upper
                    )
                    return
            yield lower, upper, max(1, math.ceil(len(subset) / points_per_cell))

        unbounded = np.full(points.shape[1], np.inf)
        return _Grid(*map(np.array, zip(*build_leaves(points, -unbounded, unbounded))))

    def visits(
        self, points: np.ndarray, max_sq_dist: float, hashes: np.ndarray
    ) -> Iterator[tuple]:
        """Yield arrays of point index, home cell and probed cell for all cells in a point's range."""
        cell_offsets = lengths_to_offsets(self.cells)
        batch_size = max(
            1, _VALUES_PER_BATCH // (16 * cell_offsets[-1] * points.shape[1])
        )
        for start in range(0, len(points), batch_size):
            batch = points[start : start + batch_size, None, :]
            leaf = (
                ((self.lower <= batch) & (batch < self.upper))
                .all(axis=2)
                .argmax(axis=1)
            )
            home_cell = (
                cell_offsets[leaf]
                + hashes[start : start + batch_size] % self.cells[leaf]
            )
            sq_dists = np.square(batch - batch.clip(self.lower, self.upper)).sum(axis=2)
            point_idx, probed_cell = np.nonzero(
                np.repeat(
                    sq_dists <= max_sq_dist + _FLOAT64_TOLERANCE, self.cells, axis=1
                )
            )
            yield start + point_idx, home_cell[point_idx], probed_cell


def _to_scaled_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Stack equal-length vectors as float64, scaled by powers of two so squares cannot overflow."""
    values = np.asarray(pc.list_flatten(rows["vector"]), np.float64).reshape(
        len(rows), -1
    )
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _group_by_dimension(rows: pa.Table | pa.RecordBatch) -> Iterator[tuple]:
    for dims in pc.unique(rows["dims"]).to_pylist():
        yield dims, rows.filter(pc.equal(rows["dims"], dims))


def _fit_grids(
    vectors: DataFrame, subspaces: _Subspaces, cell_rows: int, sample_rows: int
) -> dict:
    """Fit a grid per dimensionality and block. Sampling affects partitioning, never the result."""
    row_count = max(vectors.count(), 1)
    stride = math.ceil(row_count / sample_rows)
    sample = (
        vectors.filter(col("draw") % stride == 0).select("dims", "vector").toArrow()
    )
    points_per_cell = min(cell_rows, math.ceil(row_count / _MIN_CELLS)) / stride
    return {
        (dims, block): _Grid.fit(points, 1.1 * points_per_cell)
        for dims, rows in _group_by_dimension(sample)
        for block, (points, _) in enumerate(subspaces.split(_to_scaled_matrix(rows)))
    }


def _replicate_to_tiles(
    vectors: DataFrame, subspaces: _Subspaces, grids: dict
) -> DataFrame:
    """Replicate each vector to every tile that needs it. A tile is a pair of cells in one block."""

    def replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for dims, rows in (
            group for batch in batches for group in _group_by_dimension(batch)
        ):
            for block, (points, max_sq_dist) in enumerate(
                subspaces.split(_to_scaled_matrix(rows))
            ):
                grid = grids.get((dims, block)) or _Grid.fit(points[:0], 1)
                for row_idx, home_cell, probed_cell in grid.visits(
                    points, max_sq_dist, rows["draw"].to_numpy()
                ):
                    yield (
                        rows.take(row_idx)
                        .append_column("block", pa.array(np.full(len(row_idx), block)))
                        .append_column(
                            "low", pa.array(np.minimum(home_cell, probed_cell))
                        )
                        .append_column(
                            "high", pa.array(np.maximum(home_cell, probed_cell))
                        )
                        .append_column("is_low", pa.array(home_cell <= probed_cell))
                    )

    schema = (
        f"{vectors.schema.toDDL()}, block long, low long, high long, is_low boolean"
    )
    return vectors.mapInArrow(replicate, schema).drop("draw")


def _find_pairs_in_range(
    points: np.ndarray, max_sq_dist: float, left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of `left` and `right` points within squared distance `max_sq_dist`.

    `points` must be sorted by first coordinate. A self-join (`left is right`) yields each pair once.
    """
    bias = np.square(points).sum(axis=1) / 2 - (max_sq_dist + _FLOAT32_TOLERANCE) / 4
    # Append two columns so that the dot product is non-negative exactly when the pair is in range.
    probes = np.column_stack([points, -bias, -np.ones(len(points))])[left].astype(
        np.float32
    )
    targets = np.column_stack([points, np.ones(len(points)), bias])[right].astype(
        np.float32
    )
    radius = math.sqrt(max_sq_dist + _FLOAT32_TOLERANCE)
    sort_keys = points[right, 0]
    batch_size = max(1, _VALUES_PER_BATCH // max(1, len(right)))
    for start, stop in pairwise([*range(0, len(left), batch_size), len(left)]):
        right_start = (
            start
            if left is right
            else sort_keys.searchsorted(points[left[start], 0] - radius)
        )
        right_stop = sort_keys.searchsorted(points[left[stop - 1], 0] + radius, "right")
        matches = np.flatnonzero(
            probes[start:stop] @ targets[right_start:right_stop].T >= 0
        )
        row, column = np.divmod(matches, max(1, right_stop - right_start))
        src = left[start + row]
        dst = right[right_start + column]
        yield (src[src < dst], dst[src < dst]) if left is right else (src, dst)


def _dot_products(vectors: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Compute dot products for the index pairs, using matrix multiplication if pairs are dense."""
    unique_src, inverse = np.unique(src, return_inverse=True)
    if 32 * len(src) > len(unique_src) * len(vectors):
        return (vectors[unique_src] @ vectors.T)[inverse, dst]
    return np.einsum("ij,ij->i", vectors[src], vectors[dst])


def _join_tile(tile: pa.Table, subspaces: _Subspaces) -> pa.Table:
    block = tile["block"][0].as_py()
    vectors = _to_scaled_matrix(tile)
    *prior_blocks, (points, max_sq_dist) = subspaces.split(vectors)[: block + 1]
    norms = np.linalg.norm(vectors, axis=1)
    prior_blocks = [
        (coords, np.square(coords).sum(axis=1), bound) for coords, bound in prior_blocks
    ]

    order = points[:, 0].argsort()
    is_low = tile["is_low"].to_numpy()[order]
    left = np.flatnonzero(is_low)
    right = left if tile["low"][0] == tile["high"][0] else np.flatnonzero(~is_low)

    aggregator = EdgeAggregator(tile)
    for pair in _find_pairs_in_range(points[order], max_sq_dist, left, right):
        src, dst = order[pair[0]], order[pair[1]]
        mask = (
            _dot_products(vectors, src, dst) / (norms[src] * norms[dst])
            >= subspaces.threshold
        )
        for coords, sq_norms, bound in prior_blocks:
            if not mask.any():
                break
            src, dst = src[mask], dst[mask]
            mask = (
                sq_norms[src] + sq_norms[dst] - 2 * _dot_products(coords, src, dst)
                > bound
            )
        aggregator.add(src[mask], dst[mask])
    return aggregator.table()


def _digest(vector: Column) -> Column:
    """Return a 128-bit hash of `vector`, or null unless it is finite and non-zero."""
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    hex_hashes = [lpad(F.hex(xxhash64(lit(salt), vector)), 16, "0") for salt in (0, 1)]
    is_nonzero = exists(vector, lambda x: x != 0)
    return when(is_finite & is_nonzero, unhex(concat(*hex_hashes)))


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    *,
    blocks: int = 8,
    cell_rows: int = 16_384,
    sample_rows: int = 20_000,
    seed: int = 0,
) -> DataFrame:
    """Cluster near duplicates, returning `vec_id`, `n_links`, `component_id` and `kept` per row.

    Two rows match if their double-precision cosine similarity is at least `threshold`.
    `component_id` is the minimum id in the connected component, and `kept` flags the rows with that
    id. Cells of about `cell_rows` vectors are fitted on a sample of about `sample_rows` vectors.
    The keyword-only arguments affect performance, not the result.

    A row never matches if its id is null, or if its vector is null, empty, zero or has a null or
    non-finite element. Vectors of different dimensionality never match. Duplicate rows are each
    returned and counted in `n_links`. Other columns are ignored; empty input gives empty output.
    """
    subspaces = _Subspaces(threshold, blocks, seed)
    vectors = embeddings.select(
        col("vec_id").cast("long").alias("id"),
        when(isnotnull("vec_id"), _digest(col("embedding"))).alias("digest"),
        col("embedding").alias("vector"),
    )
    vectors = materialize(vectors)
    digest_groups = materialize(
        vectors.filter(isnotnull("digest"))
        .groupBy("digest", "vector")
        .agg(F.min("id").alias("id"), count("*").alias("copies"))
        .withColumns({"dims": size("vector"), "draw": crc32("digest")})
    )
    grids = _fit_grids(digest_groups, subspaces, cell_rows, sample_rows)
    edge_summaries = (
        _replicate_to_tiles(digest_groups, subspaces, grids)
        .groupBy("dims", "block", "low", "high")
        .applyInArrow(lambda tile: _join_tile(tile, subspaces), EDGE_SUMMARY_SCHEMA)
    )
    clusters = assign_duplicate_clusters(
        vectors.drop("vector"), digest_groups, materialize(edge_summaries)
    )
    return clusters.withColumnRenamed("id", "vec_id")
