"""Exact distance joins on the sphere: k-nearest-neighbour joins, and radius joins against landmarks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiermap.functions.geo import (
    EARTH_RADIUS_M,
    chord_length,
    geo_distance_m,
    unit_vector,
)
from tiermap.operators.cells import (
    MARGIN,
    SQUARED_DISTANCE,
    CellPairs,
    RefinementLimits,
    cell_id_sql,
    with_neighbour_cells,
)
from tiermap.operators.joins import join_skewed
from tiermap.sources.scratch import checkpoint

# The diameter of the unit sphere, and the maximum number of times it is halved (to about 50 metres on Earth).
_DIAMETER = 2.0
_FINEST_LEVEL = 18


def nearest_candidates(
    queries: DataFrame,
    targets: DataFrame,
    k: int,
    radius_m: float,
    tolerance_m: float,
    effort: RefinementLimits = RefinementLimits(),
) -> DataFrame:
    """Join each query site to its nearest-neighbour candidates, as structs `asker` and `target`, with `distance_m`.

    The candidates include the `k` nearest targets within the radius, and every target that is at most
    `tolerance_m` farther than the last of these, so the caller can round distances and break ties.
    """
    chord_tolerance = chord_length(tolerance_m) + MARGIN
    chord_radius = chord_length(radius_m) + chord_tolerance

    def add_tolerance(squared_distance: str) -> str:
        return f"pow(sqrt({squared_distance}) + {chord_tolerance}D, 2)"

    def prune(pairs: DataFrame) -> DataFrame:
        # Limit each cell's search to the distance within which all of its query sites have at least `k` targets.
        return (
            pairs.selectExpr("*", "a.cell AS cell")
            .selectExpr(
                "*", "sum(b.size) OVER (PARTITION BY cell ORDER BY span) AS reached"
            )
            .selectExpr(
                "*",
                f"min(if(reached >= {k}, span, NULL)) OVER (PARTITION BY cell) AS enough",
            )
            .selectExpr(
                "a",
                "b",
                "gap",
                f"least(bound, {add_tolerance('enough')}) AS bound",
                "false AS whole",
            )
            .filter("gap <= bound")
        )

    cell_pairs = CellPairs(queries, targets, chord_radius, effort, prune, first_level=0)
    # Sorting all compared pairs would dominate the cost. Hashing the targets into `k` buckets and
    # taking the nearest in each gives every query site a tight bound from a hash aggregation instead.
    bucketed_targets = targets.withColumn("pile", F.expr(f"pmod(hash(site), {k})"))
    nearest_by_bucket = [
        f"min(if(b.pile = {bucket}, {SQUARED_DISTANCE}, {chord_radius**2}D))"
        for bucket in range(k)
    ]
    bound_expr = add_tolerance(f"array_max(array({', '.join(nearest_by_bucket)}))")
    bounds = (
        cell_pairs.compare(queries, bucketed_targets)
        .groupBy("a.site")
        .agg(F.expr(f"{bound_expr} AS own_bound"))
    )
    candidates = cell_pairs.compare(
        checkpoint(queries.join(bounds, "site")), targets, "own_bound"
    ).select(
        F.struct(*(f"a.{name}" for name in queries.columns)).alias("asker"),
        F.struct(*(f"b.{name}" for name in targets.columns)).alias("target"),
    )
    # The checkpoint prevents the caller's filters and trigonometry from being pushed down into the pairwise join.
    return checkpoint(candidates).withColumn(
        "distance_m", geo_distance_m(F.col("asker"), F.col("target"))
    )


def landmark_candidates(
    points: DataFrame, landmarks: DataFrame, radius_m: Column
) -> DataFrame:
    """Pair `point` and `landmark` structs in neighbouring cells, with vectors `a` and `b` and the chord radius `reach`.

    Grid levels repeatedly halve the sphere's diameter, and each landmark uses the finest level whose cells are at least as
    wide as its radius. Points are replicated to every level in use, so a large radius adds pairs only for that landmark.
    """

    def with_struct_and_vector(df: DataFrame, struct_col: str) -> DataFrame:
        return df.withColumns(
            {struct_col: F.struct(*df.columns), "layer": F.lit(0), **unit_vector()}
        )

    chord_radius = 2 * F.sin(F.least(radius_m / EARTH_RADIUS_M, F.pi()) / 2) + MARGIN
    level = F.expr(
        f"int(greatest(least(floor(log2({_DIAMETER}D / reach)), {_FINEST_LEVEL}), 0))"
    )
    landmarks_with_level = (
        with_struct_and_vector(landmarks, "landmark")
        .withColumn("reach", chord_radius)
        .withColumn("level", level)
    )
    levels = sorted(
        row.level for row in landmarks_with_level.select("level").distinct().collect()
    ) or [0]

    cell_expr = f"{cell_id_sql(_DIAMETER, 'level')} AS cell"
    replicated_points = with_struct_and_vector(points, "point").withColumn(
        "level", F.explode(F.lit(levels))
    )
    landmark_cells = with_neighbour_cells(
        landmarks_with_level.selectExpr(
            "landmark", "reach", "struct(x, y, z) AS b", cell_expr
        ),
        "cell",
    )
    return join_skewed(
        replicated_points.selectExpr("point", "struct(x, y, z) AS a", cell_expr),
        landmark_cells.selectExpr("landmark", "reach", "b", "near AS cell"),
        ["cell"],
    )


def join_landmarks(
    points: DataFrame, landmarks: DataFrame, radius_m: float | Column
) -> DataFrame:
    """Join each point to every landmark within the radius, as structs `point` and `landmark`, with `distance_m`.

    The radius may be a column of `landmarks`. This plain grid join is intended for landmarks whose density does not grow
    with the data, such as city centres. Each point then has a bounded number of candidates, regardless of point density.
    """
    return (
        landmark_candidates(points, landmarks, F.lit(radius_m))
        .filter(f"{SQUARED_DISTANCE} <= reach * reach")
        .select(
            "point",
            "landmark",
            geo_distance_m(F.col("point"), F.col("landmark")).alias("distance_m"),
        )
    )
