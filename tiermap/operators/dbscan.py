"""Exact DBSCAN (Ester et al., 1996) on the sphere, with deterministic assignment of border points.

Rows with the same coordinates are merged into a weighted site. The sites in a cell half the radius wide, a
*clique*, are all neighbours of each other (Gan and Tao, "DBSCAN Revisited", 2015). A clique with at least
`min_points` points is *full*: its sites are core without counting neighbours, and one pair within the radius
is enough to link two full cliques. The cluster graph has one node per clique, so the cost of a dense area
is linear in its size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiermap.functions.geo import chord_length
from tiermap.operators.cells import (
    CellPairs,
    RefinementLimits,
    to_sites,
    cell_id_sql,
    parent_cell_sql,
)
from tiermap.operators.components import connected_components
from tiermap.operators.joins import join_skewed
from tiermap.sources.scratch import checkpoint

_CLIQUE_LEVEL = 1


def _build_sites(
    points: DataFrame, key: str, chord_radius: float, min_points: int
) -> DataFrame:
    """Build one site per distinct point, with its `weight`, smallest key, `clique` and the clique's `is_full` flag."""
    merged = points.groupBy("lat", "lon").agg(
        F.expr("count(*) AS weight"), F.min(key).alias("first_key")
    )
    sites = to_sites(merged.withColumn("layer", F.lit(0))).withColumn(
        "clique", F.expr(cell_id_sql(chord_radius, _CLIQUE_LEVEL))
    )
    cliques = sites.groupBy("clique").agg(
        F.expr(f"sum(weight) >= {min_points} AS is_full")
    )
    return checkpoint(join_skewed(sites, cliques, ["clique"]))


def _drop_linked_cliques(pairs: DataFrame) -> DataFrame:
    """Stop refining two full cliques once any of their cell pairs lies entirely within the radius."""
    clique_exprs = [
        parent_cell_sql(f"{side}.cell", f"least({side}.cell.level, {_CLIQUE_LEVEL})")
        for side in "ab"
    ]
    return pairs.selectExpr(
        "*", f"any(whole) OVER (PARTITION BY {', '.join(clique_exprs)}) AS is_linked"
    ).filter(
        f"whole OR NOT (is_linked AND a.is_full AND b.is_full AND a.cell.level >= {_CLIQUE_LEVEL})"
    )


def _mark_cores(sites: DataFrame, cell_pairs: CellPairs, min_points: int) -> DataFrame:
    """Add `node`: the smallest core key in the clique for core sites, and null for all other sites."""
    neighbour_counts = (
        cell_pairs.neighbours(
            sites.filter("NOT is_full"), sites, by=[], sums=["weight"]
        )
        .groupBy("site")
        .agg(F.sum("near_weight").alias("crowd"))
    )
    is_core = F.expr(f"is_full OR crowd >= {min_points}")
    marked = checkpoint(
        sites.join(neighbour_counts, "site", "left").withColumn(
            "clique", F.when(is_core, F.col("clique"))
        )
    )
    nodes = marked.groupBy("clique").agg(F.min("first_key").alias("node"))
    return checkpoint(
        join_skewed(marked, nodes, ["clique"], "left").drop(
            "clique", "crowd", "first_key"
        )
    )


def _members(sites: DataFrame, cell_pairs: CellPairs) -> DataFrame:
    """Return the sites that belong to a cluster, with their `kind` and `cluster`."""
    core_sites = sites.filter("node IS NOT NULL")
    adjacency = checkpoint(
        cell_pairs.neighbours(sites, core_sites, by=["node"], sums=[])
        .selectExpr("node", "if(node IS NULL, site, NULL) AS site", "near_node")
        .distinct()
    )
    components = connected_components(
        adjacency.filter("node IS NOT NULL").select("node", "near_node")
    )

    def with_cluster(df: DataFrame) -> DataFrame:
        return join_skewed(df, components, ["node"], "left").withColumn(
            "cluster", F.coalesce("component", "node")
        )

    border_sites = (
        with_cluster(
            adjacency.filter("node IS NULL").selectExpr("site", "near_node AS node")
        )
        .groupBy("site")
        .agg(F.min("cluster").alias("cluster"))
        .join(sites, "site")
    )
    output_cols = [
        "lat",
        "lon",
        "weight",
        "cluster",
        "if(node IS NULL, 'border', 'core') AS kind",
    ]
    return checkpoint(
        with_cluster(core_sites)
        .selectExpr(*output_cols)
        .union(border_sites.selectExpr(*output_cols))
    )


def dbscan(
    points: DataFrame,
    key: str,
    radius_m: float,
    min_points: int,
    effort: RefinementLimits = RefinementLimits(),
) -> DataFrame:
    """Cluster rows with `lat`, `lon` and a unique `key`. Return the key, `kind`, `cluster` and `cluster_size`.

    A 'core' point has at least `min_points` points within the radius, itself included, and a cluster's id is
    its smallest core key. A 'border' point is assigned to the neighbouring cluster with the smallest id.
    All other points are 'noise' and have a null cluster.
    """
    points = checkpoint(points.select(key, "lat", "lon"))
    chord_radius = chord_length(radius_m)
    sites = _build_sites(points, key, chord_radius, min_points)
    cell_pairs = CellPairs(
        sites,
        sites,
        chord_radius,
        effort,
        _drop_linked_cliques,
        figures=["every(is_full) AS is_full"],
    )
    members = _members(_mark_cores(sites, cell_pairs, min_points), cell_pairs)
    cluster_sizes = members.groupBy("cluster").agg(
        F.sum("weight").alias("cluster_size")
    )
    return join_skewed(
        points, join_skewed(members, cluster_sizes, ["cluster"]), ["lat", "lon"], "left"
    ).selectExpr(key, "coalesce(kind, 'noise') AS kind", "cluster", "cluster_size")
