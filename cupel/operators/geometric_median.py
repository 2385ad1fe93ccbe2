"""Geometric median per key: the position that minimizes the total distance to the key's points.

Iterating over the raw points would take dozens of scans. Instead, Spark aggregates them into the cells of a
polar grid centred on an initial estimate. Cell size grows with distance from the estimate, so the cell count
per key is bounded regardless of the number of points, and the solver iterates over the cells within a task.
The cells also give lower and upper bounds on the true total distance. Keys whose bounds are too far apart are
re-aggregated on a finer grid centred on the updated estimate.
"""

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.operators.joins import salted_join
from cupel.runtime import materialize, materialize_with_metrics, union_all

# 64 sectors and at most about 230 rings between the minimum radius and the size of the globe.
_INITIAL_CELL_ANGLE = 2 * math.pi / 64
_MIN_RADIUS = 1e-7
_TOLERANCE_PER_POINT = 5e-7
_MAX_GRIDS = 5
_SOLVER_GAP = 5e-4
_MAX_SOLVER_STEPS = 50_000

# Pickle the solver by value so that executors need numpy and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def geometric_medians(
    points: DataFrame, key: str, tolerance: float = 0.004
) -> DataFrame:
    """Return the geometric median of each key as ``key, n_points, lat, lng``.

    Expects non-null ``key, lat, lng`` rows and treats degrees as planar coordinates. The total distance at
    each returned position is guaranteed to be within the relative ``tolerance`` of the minimum.
    """
    estimates = points.groupBy(key).agg(
        *(F.percentile_approx(axis, 0.5, 100).alias(axis) for axis in ("lat", "lng"))
    )
    estimates = materialize(estimates)
    is_converged = F.col("at_most") <= (1 + tolerance) * F.col(
        "at_least"
    ) + _TOLERANCE_PER_POINT * F.col("n_points")
    converged_dfs = []
    for refinement in range(_MAX_GRIDS):
        solutions = _solve_on_grid(
            points, key, estimates, _INITIAL_CELL_ANGLE * 0.7**refinement
        )
        solutions, metrics = materialize_with_metrics(
            solutions, F.count_if(~is_converged).alias("unproven")
        )
        converged_dfs.append(
            solutions.filter(is_converged).select(key, "n_points", "lat", "lng")
        )
        if not metrics["unproven"]:
            return union_all(converged_dfs)
        estimates = solutions.filter(~is_converged).select(key, "lat", "lng")
    raise ArithmeticError(
        f"{metrics['unproven']} medians could not be proven to within {tolerance}"
    )


def _solve_on_grid(
    points: DataFrame, key: str, estimates: DataFrame, cell_angle: float
) -> DataFrame:
    group_cols = [key, "guess_lat", "guess_lng"]
    offsets = salted_join(points, estimates.toDF(*group_cols), [key], "inner").select(
        *group_cols,
        (F.col("lat") - F.col("guess_lat")).alias("x"),
        (F.col("lng") - F.col("guess_lng")).alias("y"),
    )
    ring = F.floor(
        F.log(F.greatest(F.hypot("x", "y"), F.lit(_MIN_RADIUS))) / cell_angle
    )
    sector = F.floor(F.atan2("y", "x") / cell_angle)
    cells = offsets.groupBy(*group_cols, ring, sector).agg(
        F.count("*").alias("n"),
        F.mean("x").alias("x"),
        F.mean("y").alias("y"),
        (F.var_pop("x") + F.var_pop("y")).alias("variance"),
    )
    grids = cells.groupBy(*group_cols).agg(
        F.sum("n").alias("n_points"),
        F.collect_list(F.struct("n", "x", "y", "variance")).alias("cells"),
    )
    solve_udf = F.arrow_udf(
        _solve_cells, "x double, y double, at_least double, at_most double"
    )
    return grids.withColumn("best", solve_udf("cells")).select(
        key,
        "n_points",
        (F.col("guess_lat") + F.col("best.x")).alias("lat"),
        (F.col("guess_lng") + F.col("best.y")).alias("lng"),
        "best.at_least",
        "best.at_most",
    )


def _solve_cells(grids: pa.Array) -> pa.Array:
    """Run Weiszfeld's algorithm on a batch of keys, removing each key from the active set once it converges.

    Each step's weights are a feasible solution of the dual problem, which gives the lower bound ``at_least``.
    By convexity, the mean distance to a cell's points is at least the distance to its centroid and at most
    their root mean square distance, which gives the upper bound ``at_most``.
    """
    n, x, y, variance = (
        field.to_numpy().astype(float) for field in grids.flatten().flatten()
    )
    centroids = x + 1j * y
    grid_sizes = grids.value_lengths().to_numpy()
    grid_ids = np.repeat(np.arange(len(grids)), grid_sizes)

    def compute_upper_bound(candidates: np.ndarray) -> np.ndarray:
        return np.bincount(
            grid_ids,
            n * np.sqrt(np.abs(centroids - candidates[grid_ids]) ** 2 + variance),
        )

    starts = np.cumsum(grid_sizes) - grid_sizes
    medians = np.add.reduceat(n * centroids, starts) / np.add.reduceat(n, starts)
    lower = np.zeros(len(grids))
    active = np.arange(len(grids))
    weights = n
    coords = centroids
    for _ in range(_MAX_SOLVER_STEPS):
        n_cells = grid_sizes[active]
        starts = np.cumsum(n_cells) - n_cells
        dist = np.maximum(
            np.abs(coords - np.repeat(medians[active], n_cells)), _MIN_RADIUS / 100
        )
        medians[active] = np.add.reduceat(
            weights / dist * coords, starts
        ) / np.add.reduceat(weights / dist, starts)
        new_dist = np.abs(coords - np.repeat(medians[active], n_cells))
        dual_scale = np.maximum(np.maximum.reduceat(new_dist / dist, starts), 1.0)
        lower[active] = np.maximum(
            lower[active],
            np.add.reduceat(weights * new_dist**2 / dist, starts) / dual_scale,
        )
        is_active = (
            np.add.reduceat(weights * (new_dist - _MIN_RADIUS), starts)
            > (1 + _SOLVER_GAP) * lower[active]
        )
        if not is_active.any():
            break
        cell_mask = np.repeat(is_active, n_cells)
        active = active[is_active]
        weights = weights[cell_mask]
        coords = coords[cell_mask]

    # The grid is finest at its origin (the previous estimate), so the upper bound can be tighter there.
    medians[
        compute_upper_bound(np.zeros_like(medians)) < compute_upper_bound(medians)
    ] = 0
    result = {
        "x": medians.real,
        "y": medians.imag,
        "at_least": lower,
        "at_most": compute_upper_bound(medians),
    }
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in result.values()], list(result)
    )
