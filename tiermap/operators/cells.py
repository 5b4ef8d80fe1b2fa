"""Spatial neighbour search on the sphere that avoids enumerating all pairs in dense areas.

A *site* is a row with a bigint `site` id, a `layer` and the x, y and z of `geo.unit_vector`; only
sites in the same layer are paired. Space is divided into cubic cells, and pairs of nearby cells are classified
by the bounding boxes of their sites (Gray and Moore, "N-Body Problems in Statistical Learning", 2000):

* boxes that are too far apart are pruned;
* boxes that lie entirely within the search radius of each other can be resolved from per-cell aggregates;
* two small cells are compared site by site;
* any other pair is subdivided into the pairs of its half-size child cells.

A group of comparisons therefore never exceeds `RefinementLimits`, and a site is compared only with
sites near the boundary of its search radius, not with all sites inside it. Distances here are chord lengths
between unit vectors, which give exactly the same ordering as great-circle distances.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiermap.functions.geo import unit_vector
from tiermap.operators.joins import join_skewed
from tiermap.session import shuffle_partitions
from tiermap.sources.scratch import checkpoint

_AXES = "xyz"
_MAX_LEVEL = 30

# Exceeds the floating-point error of a distance. Cells are this much wider than the search radius.
MARGIN = 1e-12


def _sum_of_squares(terms: Iterable[str]) -> str:
    return " + ".join(f"({term}) * ({term})" for term in terms)


SQUARED_DISTANCE = _sum_of_squares(f"a.{axis} - b.{axis}" for axis in _AXES)


@dataclass(frozen=True)
class RefinementLimits:
    """Thresholds, in pairwise site comparisons, at which cell subdivision stops. They never affect results."""

    per_cell_pair: int = 1 << 16
    # Another level takes several shuffles, which costs more than running this many comparisons across all pairs.
    remaining: int = 50_000_000


def to_sites(points: DataFrame) -> DataFrame:
    """Convert rows with `layer`, `lat` and `lon` to sites. Merge rows with the same coordinates beforehand."""
    return checkpoint(
        points.withColumns({"site": F.monotonically_increasing_id(), **unit_vector()})
    )


def cell_id_sql(chord_radius: float, level: int | str) -> str:
    """Return SQL for a site's cell id. Level 0 cells are `chord_radius` wide, and each level halves the width."""
    cell_coords = ", ".join(
        f"floor({axis} / {chord_radius + MARGIN}D * pow(2, {level})) AS {axis}"
        for axis in _AXES
    )
    return f"struct(layer, {level} AS level, {cell_coords})"


def parent_cell_sql(cell_col: str, level: int | str) -> str:
    """Return SQL for the id of a cell's ancestor at a coarser level."""
    cell_coords = ", ".join(
        f"shiftright({cell_col}.{axis}, {cell_col}.level - ({level})) AS {axis}"
        for axis in _AXES
    )
    return f"struct({cell_col}.layer, {level} AS level, {cell_coords})"


def with_neighbour_cells(df: DataFrame, cell_col: str) -> DataFrame:
    """Explode each row over the 27 cells of its 3x3x3 neighbourhood, with the cell id in `near`."""
    for axis in _AXES:
        df = df.selectExpr(
            "*",
            f"explode(sequence({cell_col}.{axis} - 1, {cell_col}.{axis} + 1)) AS near_{axis}",
        )
    cell_coords = ", ".join(f"near_{axis} AS {axis}" for axis in _AXES)
    neighbour_expr = (
        f"struct({cell_col}.layer, {cell_col}.level, {cell_coords}) AS near"
    )
    return df.selectExpr("* EXCEPT (near_x, near_y, near_z)", neighbour_expr)


def _subdivide_cells(pairs: DataFrame, child_boxes: DataFrame, side: str) -> DataFrame:
    """Replace the cell in column `side` of each pair with the bounding boxes of its child cells."""
    children = child_boxes.withColumn(
        "parent", F.expr(parent_cell_sql(f"{side}.cell", f"{side}.cell.level - 1"))
    )
    return join_skewed(
        pairs.withColumnRenamed(side, "parent"), children, ["parent"]
    ).drop("parent")


def _with_distance_bounds(pairs: DataFrame) -> DataFrame:
    """Add the minimum (`gap`) and maximum (`span`) squared distance between two bounding boxes."""
    min_deltas = [
        f"greatest(0D, a.low_{axis} - b.high_{axis}, b.low_{axis} - a.high_{axis})"
        for axis in _AXES
    ]
    max_deltas = [
        f"greatest(a.high_{axis} - b.low_{axis}, b.high_{axis} - a.low_{axis})"
        for axis in _AXES
    ]
    return pairs.selectExpr(
        "*",
        f"{_sum_of_squares(min_deltas)} AS gap",
        f"{_sum_of_squares(max_deltas)} AS span",
    )


class CellPairs:
    """Cell pairs that cover each pair of a left and a right site within `chord_radius` exactly once.

    At every level, `prune` receives the pairs of bounding boxes `a` and `b` (structs of the `cell`, its `size`
    and the aggregates in `figures`) with their `gap` and `span`. It may drop pairs, tighten the
    `bound` on the squared distance, or set `whole` to false to prevent resolving a pair from aggregates.

    By default the initial cells are four times as wide as the radius. In sparse areas, few sites
    are then close enough to another cell to be replicated to it.
    """

    def __init__(
        self,
        left: DataFrame,
        right: DataFrame,
        chord_radius: float,
        effort: RefinementLimits,
        prune: Callable[[DataFrame], DataFrame] = lambda pairs: pairs,
        figures: Sequence[str] = (),
        first_level: int = -2,
    ):
        self._reach = chord_radius
        self._figures = figures
        self._first_level = first_level
        self._pairs, self._last_level = self._descend(left, right, effort, prune)

    def compare(
        self, left: DataFrame, right: DataFrame, site_bound_col: str | None = None
    ) -> DataFrame:
        """Return the site pairs `a` and `b` from the small cell pairs that are within the cell pair's bound.

        The inputs are subsets of the sites used to build the cells, and may have additional columns.
        `site_bound_col` names a column of `left` that tightens the bound per site.
        """
        # Cost depends on the number of comparisons, not on data size, so Spark must not coalesce these partitions.
        num_partitions = shuffle_partitions(left.sparkSession)

        def prepare_join_side(
            sites: DataFrame, side: str, other_side: str, bound_expr: str
        ) -> DataFrame:
            small_pairs = self._pairs.filter("NOT whole").selectExpr(
                "pair", "bound", f"{side}.cell", f"{other_side} AS box"
            )
            min_deltas = [
                f"greatest(0D, box.low_{axis} - {axis}, {axis} - box.high_{axis})"
                for axis in _AXES
            ]
            return (
                join_skewed(small_pairs, self._members(sites, "cell"), ["cell"])
                .withColumn("bound", F.expr(bound_expr))
                .filter(f"{_sum_of_squares(min_deltas)} <= bound")
                .drop("cell", "box")
                .repartition(num_partitions, "pair")
                .alias(side)
            )

        a = prepare_join_side(
            left,
            "a",
            "b",
            f"least(bound, {site_bound_col})" if site_bound_col else "bound",
        )
        b = prepare_join_side(right, "b", "a", "bound")
        return a.join(
            b.hint("merge"),
            F.expr(f"a.pair = b.pair AND {SQUARED_DISTANCE} <= a.bound"),
        )

    def neighbours(
        self, left: DataFrame, right: DataFrame, by: Sequence[str], sums: Sequence[str]
    ) -> DataFrame:
        """Join each row of `left` to partial aggregates of the `right` sites within the search radius.

        Partial aggregates are grouped by the `by` columns and sum the `sums` columns; both get the
        prefix `near_`. Each neighbour of a site contributes to exactly one of its partial aggregates.
        """

        def aggregate_by_cell(df: DataFrame, cell_col: str) -> DataFrame:
            sum_exprs = [F.sum(name).alias(name) for name in sums]
            return (
                df.groupBy(cell_col, *by).agg(*sum_exprs)
                if sum_exprs
                else df.select(cell_col, *by).distinct()
            )

        neighbour_cols = [f"b.{name} AS near_{name}" for name in (*by, *sums)]
        cell_totals = aggregate_by_cell(self._members(right, "b"), "b")
        in_range = join_skewed(
            self._pairs.filter("whole").selectExpr("a.cell", "b.cell AS b"),
            cell_totals,
            ["b"],
        )
        neighbour_totals = (
            aggregate_by_cell(in_range, "cell")
            .alias("b")
            .selectExpr("cell", *neighbour_cols)
        )
        cell_matches = join_skewed(
            self._members(left, "cell"), neighbour_totals, ["cell"]
        ).drop("cell")
        site_matches = self.compare(left, right).selectExpr(
            *(f"a.{name}" for name in left.columns), *neighbour_cols
        )
        return site_matches.unionByName(cell_matches)

    def _members(self, sites: DataFrame, output_col: str) -> DataFrame:
        """Explode each site into one row per level, with its cell id in `output_col`."""
        exploded = sites.selectExpr(
            "*", f"explode(sequence({self._first_level}, {self._last_level})) AS level"
        )
        return exploded.selectExpr(
            "* EXCEPT (level)", f"{cell_id_sql(self._reach, 'level')} AS {output_col}"
        )

    def _boxes(self, sites: DataFrame, level: int, output_col: str) -> DataFrame:
        extents = [
            f"min({axis}) AS low_{axis}, max({axis}) AS high_{axis}" for axis in _AXES
        ]
        box_expr = f"struct(cell, count(*) AS size, {', '.join([*extents, *self._figures])}) AS {output_col}"
        sites_with_cell = sites.withColumn(
            "cell", F.expr(cell_id_sql(self._reach, level))
        )
        return sites_with_cell.groupBy("cell").agg(F.expr(box_expr)).select(output_col)

    def _descend(
        self,
        left: DataFrame,
        right: DataFrame,
        effort: RefinementLimits,
        prune: Callable[[DataFrame], DataFrame],
    ) -> tuple[DataFrame, int]:
        """Refine cell pairs level by level. Return the resolved pairs of all levels and the last level reached."""
        levels = range(self._first_level, _MAX_LEVEL + 1)
        pairs = (
            with_neighbour_cells(self._boxes(left, levels[0], "a"), "a.cell")
            .join(self._boxes(right, levels[0], "b"), F.expr("near = b.cell"))
            .selectExpr("a", "b", f"{self._reach**2}D AS bound")
        )
        cost_expr = "double(a.size) * b.size"
        needs_refinement = F.expr(f"NOT whole AND {cost_expr} > {effort.per_cell_pair}")
        resolved = []
        for level in levels:
            in_range = (
                _with_distance_bounds(pairs)
                .filter("gap <= bound")
                .selectExpr("*", "span <= bound AS whole")
            )
            pair_id_expr = (
                f"monotonically_increasing_id() * {len(levels)} + {level} AS pair"
            )
            level_pairs = checkpoint(
                prune(in_range).selectExpr(pair_id_expr, "a", "b", "whole", "bound")
            )
            remaining_cost = (
                level_pairs.filter(needs_refinement)
                .selectExpr(f"coalesce(sum({cost_expr}), 0)")
                .first()[0]
            )
            if remaining_cost <= effort.remaining or level == levels[-1]:
                break
            resolved.append(level_pairs.filter(~needs_refinement))
            pairs = level_pairs.filter(needs_refinement).selectExpr(
                "a.cell AS a", "b.cell AS b", "bound"
            )
            for side, sites in (("a", left), ("b", right)):
                pairs = _subdivide_cells(
                    pairs, self._boxes(sites, level + 1, side), side
                )
        return reduce(DataFrame.union, resolved, level_pairs), level
