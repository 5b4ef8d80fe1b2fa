"""Spherical k-means with caller-supplied initial centres, which Spark's DataFrame k-means does not support."""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tiermap.functions.geo import EARTH_RADIUS_M, chord_length, unit_vector
from tiermap.operators.cells import to_sites
from tiermap.operators.proximity import nearest_candidates
from tiermap.operators.ranking import first_per_key
from tiermap.sources.scratch import materialize_scratch_table

_DISTANCES_PER_BATCH = 1_000_000
_TOTAL_COLUMNS = ("x", "y", "z", "point_count", "covered_count")
_LAT_LON_EXPRS = {
    "lat": "degrees(atan2(z, hypot(x, y)))",
    "lon": "degrees(atan2(y, x))",
}


def _compute_cluster_totals(
    sites: DataFrame, centers: np.ndarray, chord_radius: float
) -> np.ndarray:
    """Assign each site to its nearest centre and sum the `_TOTAL_COLUMNS` per centre. Ties go to the first centre."""
    chunk_size = max(1, _DISTANCES_PER_BATCH // len(centers))

    def aggregate_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros((len(centers), len(_TOTAL_COLUMNS)))
        for batch in batches:
            for chunk in np.split(
                batch.to_numpy(float), range(chunk_size, len(batch), chunk_size)
            ):
                vectors, weights = chunk[:, :3], chunk[:, 3]
                squared_distances = sum(
                    (vectors[:, [axis]] - centers[:, axis]) ** 2 for axis in range(3)
                )
                is_covered = (
                    squared_distances.min(axis=1) <= chord_radius * chord_radius
                )
                contributions = np.column_stack(
                    [vectors * weights[:, None], weights, weights * is_covered]
                )
                np.add.at(totals, squared_distances.argmin(axis=1), contributions)
        yield pd.DataFrame(totals, columns=_TOTAL_COLUMNS).reset_index(
            names="center"
        ).query("point_count > 0")

    schema = "center bigint, " + ", ".join(f"{name} double" for name in _TOTAL_COLUMNS)
    partial_totals = sites.select(*"xyz", "count").mapInPandas(
        aggregate_partition, schema
    )
    totals = np.zeros((len(centers), len(_TOTAL_COLUMNS)))
    for center_index, *sums in (
        partial_totals.groupBy("center").sum(*_TOTAL_COLUMNS).collect()
    ):
        totals[center_index] = sums
    return totals


def _fit_with_broadcast(
    sites: DataFrame, centers: list[Row], iterations: int, cover_radius_m: float
) -> DataFrame:
    """Fit by broadcasting the centres to every task, so that each iteration shuffles only per-cluster totals."""
    vectors = np.array([(row.x, row.y, row.z) for row in centers])
    totals = _compute_cluster_totals(sites, vectors, chord_length(cover_radius_m))
    for _ in range(iterations):
        norms = np.linalg.norm(totals[:, :3], axis=1, keepdims=True)
        updated_vectors = np.divide(
            totals[:, :3], norms, out=vectors.copy(), where=norms > 0
        )
        if np.array_equal(updated_vectors, vectors):
            break
        vectors = updated_vectors
        totals = _compute_cluster_totals(sites, vectors, chord_length(cover_radius_m))
    columns = {
        "center_id": [row.center_id for row in centers],
        **dict(zip(_TOTAL_COLUMNS, [*vectors.T, *totals.T[3:]])),
    }
    fitted_centers = sites.sparkSession.createDataFrame(pa.table(columns))
    return fitted_centers.withColumns(
        {name: F.expr(expr) for name, expr in _LAT_LON_EXPRS.items()}
    )


def _fit_with_join(
    sites: DataFrame, centers: DataFrame, iterations: int, cover_radius_m: float
) -> DataFrame:
    """Fit by keeping the centres in a table and assigning sites to them with a nearest-neighbour join."""
    sum_exprs = [
        *(f"sum({axis} * count) AS {axis}" for axis in "xyz"),
        "sum(count) AS point_count",
        f"sum(if(distance_m <= {cover_radius_m}, count, 0)) AS covered_count",
    ]

    def with_totals(current_centers: DataFrame) -> DataFrame:
        targets = to_sites(current_centers.withColumn("layer", F.lit(0)))
        candidates = nearest_candidates(
            sites, targets, 1, radius_m=math.pi * EARTH_RADIUS_M, tolerance_m=0
        )
        flattened = candidates.select("asker.*", "target.center_id", "distance_m")
        totals = (
            first_per_key(flattened, ["site"], ["distance_m", "center_id"])
            .groupBy("center_id")
            .agg(*map(F.expr, sum_exprs))
        )
        return current_centers.join(totals, "center_id", "left")

    # Normalize the coordinates so that a centre that is never updated also has a longitude from -180 to 180.
    lat_lon_cols = [f"{expr} AS {name}" for name, expr in _LAT_LON_EXPRS.items()]
    centers = centers.withColumns(unit_vector()).selectExpr("center_id", *lat_lon_cols)
    update_exprs = [
        f"if(x * x + y * y + z * z > 0, {expr}, {name}) AS {name}"
        for name, expr in _LAT_LON_EXPRS.items()
    ]
    for _ in range(iterations):
        centers = materialize_scratch_table(
            with_totals(centers).selectExpr("center_id", *update_exprs), "centers"
        )
    return with_totals(centers)


def spherical_kmeans(
    points: DataFrame,
    centers: DataFrame,
    iterations: int,
    cover_radius_m: float,
    max_broadcast: int = 10_000,
) -> DataFrame:
    """Run `iterations` rounds of k-means, moving each centre to the mean direction of its assigned points.

    Both inputs have `lat` and `lon`, and `centers` also has a `center_id`; ties go to the smallest id.
    The centre of an empty cluster is left unchanged. The result has the final centres, each with its
    `point_count` and the `covered_count` of those points within the radius. Up to `max_broadcast` centres
    are broadcast; larger sets use a join.
    """
    centers = centers.select("center_id", "lat", "lon")
    sites = to_sites(points.groupBy("lat", "lon").count().withColumn("layer", F.lit(0)))
    center_rows = sorted(centers.withColumns(unit_vector()).take(max_broadcast + 1))
    if 0 < len(center_rows) <= max_broadcast:
        fitted_centers = _fit_with_broadcast(
            sites, center_rows, iterations, cover_radius_m
        )
    else:
        fitted_centers = _fit_with_join(
            sites, centers, iterations if center_rows else 0, cover_radius_m
        )
    count_exprs = [
        f"bigint(coalesce({name}, 0)) AS {name}"
        for name in ("point_count", "covered_count")
    ]
    return fitted_centers.selectExpr("center_id", "lat", "lon", *count_exprs)
