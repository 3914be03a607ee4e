"""Trip segmentation using k-means on log duration and log amount.

Lloyd's algorithm needs dozens of iterations and several initializations, so these run on a grid
summary of the trips. Passes over the full data then only confirm or refine the best centres,
which normally takes a single pass.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    floor,
    least,
    lit,
    log,
    sqrt,
    struct,
    var_pop,
    when,
)

from meterlake.functions.numbers import clamp
from meterlake.models.features import filter_plausible_trips
from meterlake.schema import AMOUNT, Schema
from meterlake.session import create_small_df

SEGMENTS_SCHEMA: Schema = {
    "segment": "int",
    "log_minutes": "double",
    "log_amount": "double",
    "trip_count": "bigint",
}

# The 161 x 161 grid is centred on the mean and scaled by the spread of the data, so it has the
# same relative resolution for any input. Its outermost cells are unbounded.
CELLS_PER_SPREAD = 20
GRID_RADIUS_CELLS = 80
NUM_INITIALIZATIONS = 10
# Centres have converged once each is within this distance of the mean of its assigned trips.
CONVERGENCE_TOLERANCE = 0.01


def _grid_summary(points: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean point and trip count of each non-empty grid cell."""
    spread = sqrt(var_pop("x") + var_pop("y"))
    *means, cell_width = points.select(
        avg("x"), avg("y"), spread / CELLS_PER_SPREAD
    ).first()
    offsets = [
        (col(axis) - mean) / (cell_width or 1) for axis, mean in zip("xy", means)
    ]
    cells = (
        points.groupBy(
            *(floor(clamp(n, -GRID_RADIUS_CELLS, GRID_RADIUS_CELLS)) for n in offsets)
        )
        .agg(avg("x").alias("x"), avg("y").alias("y"), count("*").alias("trips"))
        .toArrow()
    )
    return np.column_stack([cells["x"], cells["y"]]), cells["trips"].to_numpy()


def _squared_distances(cells: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (cells[:, 0] - centres[:, :1]) ** 2 + (cells[:, 1] - centres[:, 1:]) ** 2


def _cluster_cells(
    cells: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means once with k-means++ initialization and return its cost and centres."""
    centres = np.empty((0, 2))
    sampling_weights = weights
    for _ in range(k):
        centres = np.vstack(
            [centres, rng.choice(cells, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * _squared_distances(cells, centres).min(axis=0)

    cost = np.inf
    while True:
        distances = _squared_distances(cells, centres)
        previous_cost = cost
        cost = weights @ distances.min(axis=0)
        if cost >= previous_cost:
            return cost, centres
        labels = distances.argmin(axis=0)
        sizes = np.bincount(labels, weights, k)
        sums = np.column_stack(
            [np.bincount(labels, weights * axis, k) for axis in cells.T]
        )
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]


def _assign_nearest_centre(points: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add the `nearest` centre's index and squared `distance`. Ties go to the lowest index."""
    distances = {}
    for index, (x, y) in enumerate(centres.tolist()):
        dx, dy = col("x") - x, col("y") - y
        distances[f"to_{index}"] = dx * dx + dy * dy
    matches = [
        when(col(name) == col("distance"), i) for i, name in enumerate(distances)
    ]
    return (
        points.withColumns(distances)
        .withColumn("distance", least(lit(np.inf), *distances))
        .withColumn("nearest", coalesce(*matches))
    )


def _refine_centres(points: DataFrame, centres: np.ndarray, k: int) -> list[tuple]:
    """Run Lloyd's algorithm on all trips until convergence and return one row per segment."""
    while True:
        centres = centres[np.lexsort(centres.T)]
        assigned = _assign_nearest_centre(points, centres)
        is_splittable = (F.min("x") < F.max("x")) | (F.min("y") < F.max("y"))
        stats = assigned.groupBy("nearest").agg(
            avg("x"), avg("y"), count("*"), is_splittable
        )
        clusters = sorted(stats.collect())
        means = np.array([(x, y) for _, x, y, _, _ in clusters])
        splittable_ids = [index for index, *_, can_split in clusters if can_split]
        if len(clusters) < k and splittable_ids:
            # Initialize a missing centre at the point farthest from its assigned centre.
            candidates = assigned.filter(col("nearest").isin(splittable_ids))
            _, *farthest_point = candidates.select(
                F.max(struct("distance", "x", "y"))
            ).first()[0]
            centres = np.vstack([means, farthest_point])
        elif (
            len(clusters) < len(centres)
            or np.hypot(*(means - centres).T).max() > CONVERGENCE_TOLERANCE
        ):
            centres = means
        else:
            return [
                (index + 1, *centres[index], size) for index, _, _, size, _ in clusters
            ]


def segment_trips(trips: DataFrame, k: int = 5, seed: int = 0) -> DataFrame:
    """Return `k` cluster centres with their trip counts, numbered by ascending amount.

    Fewer are returned only if there are fewer than `k` distinct points.
    """
    points = (
        filter_plausible_trips(trips, AMOUNT)
        .select(log("minutes"), log(AMOUNT))
        .toDF("x", "y")
    )
    cells, weights = _grid_summary(points)
    if len(cells) == 0:
        return create_small_df(trips.sparkSession, [], SEGMENTS_SCHEMA)

    sort_order = np.lexsort(cells.round(9).T)
    cells, weights = cells[sort_order], weights[sort_order]
    rng = np.random.default_rng(seed)
    runs = [
        _cluster_cells(cells, weights, min(k, len(cells)), rng)
        for _ in range(NUM_INITIALIZATIONS)
    ]
    _, centres = min(runs, key=lambda run: run[0])
    return create_small_df(
        trips.sparkSession, _refine_centres(points, centres, k), SEGMENTS_SCHEMA
    )
