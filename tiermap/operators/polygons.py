"""Point-in-polygon lookup, treating edges as straight lines in the longitude-latitude plane."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiermap.operators.joins import join_skewed

# The grid is kept coarse enough for the widest polygon to span at most this many cells per axis.
_MAX_CELLS_ACROSS = 256

# Edges are oriented south to north, so the side test gives the same result for two polygons that share an edge.
_EDGES = """transform(
    zip_with(boundary, slice(boundary || boundary, 2, size(boundary)), (p, q) ->
        sort_array(array(struct(p.lat AS lat, p.lon AS lon), struct(q.lat AS lat, q.lon AS lon)))),
    ends -> struct(ends[0].lon AS x0, ends[0].lat AS y0, ends[1].lon AS x1, ends[1].lat AS y1)
)"""
_SIDE = "(e.x1 - e.x0) * (lat - e.y0) - (_x - e.x0) * (e.y1 - e.y0)"
_CROSSES_RAY = f"e.y0 <= lat AND lat < e.y1 AND {_SIDE} > 0"
_TOUCHES = f"e.y0 <= lat AND lat <= e.y1 AND {_SIDE} = 0 AND least(e.x0, e.x1) <= _x AND _x <= greatest(e.x0, e.x1)"
_CONTAINS = f"size(filter(area.edges, e -> {_CROSSES_RAY})) % 2 = 1 OR exists(area.edges, e -> {_TOUCHES})"


def build_polygon_index(polygons: DataFrame, key: str) -> tuple[DataFrame, float]:
    """Return a grid index of the candidate polygons (`_areas`) for each cell, and the cell size in degrees.

    Each entry has its polygon's `key` and only the `edges` in the cell's latitude band, since no others can cross a
    ray cast from that cell. A cell that overlaps no edge's bounding box is classified up front by testing its centre,
    and gets null edges if it lies inside the polygon.
    """
    with_bounds = polygons.filter("size(boundary) > 0").selectExpr(
        f"{key} AS key",
        f"{_EDGES} AS edges",
        *(
            f"array_{agg}(boundary.{axis}) AS {agg}_{axis}"
            for agg in ("min", "max")
            for axis in ("lon", "lat")
        ),
    )
    extent = "greatest(max_lon - min_lon, max_lat - min_lat)"
    cell_size = (
        with_bounds.selectExpr(
            f"greatest(avg({extent}) / 4, max({extent}) / {_MAX_CELLS_ACROSS})"
        ).first()[0]
        or 1.0
    )

    def explode_cells_sql(axis: str) -> str:
        return f"explode(sequence(floor(min_{axis} / {cell_size}D), floor(max_{axis} / {cell_size}D))) AS _cell_{axis}"

    overlaps_lat = (
        f"_cell_lat BETWEEN floor(e.y0 / {cell_size}D) AND floor(e.y1 / {cell_size}D)"
    )
    overlaps_lon = f"_cell_lon BETWEEN floor(least(e.x0, e.x1) / {cell_size}D) AND floor(greatest(e.x0, e.x1) / {cell_size}D)"
    index = (
        with_bounds.selectExpr("*", explode_cells_sql("lat"))
        .withColumn(
            "area", F.expr(f"struct(key, filter(edges, e -> {overlaps_lat}) AS edges)")
        )
        .selectExpr("area", "_cell_lat", explode_cells_sql("lon"))
        .selectExpr(
            "*",
            f"(_cell_lat + 0.5D) * {cell_size}D AS lat",
            f"(_cell_lon + 0.5D) * {cell_size}D AS _x",
        )
        .withColumn("is_border", F.expr(f"exists(area.edges, e -> {overlaps_lon})"))
        .filter(f"is_border OR {_CONTAINS}")
        .groupBy("_cell_lon", "_cell_lat")
        .agg(
            F.expr(
                "collect_list(struct(area.key, if(is_border, area.edges, NULL) AS edges)) AS _areas"
            )
        )
    )
    return index, cell_size


def with_containing_polygon(
    points: DataFrame, polygons: DataFrame, key: str, name: str
) -> DataFrame:
    """Add the column `name`: the smallest `key` among the polygons whose `boundary` contains the point, or null.

    Points on an edge count as inside, polygons may be concave and longitudes wrap. Each grid cell lists
    its candidate polygons, so a point joins to at most one index row and needs no aggregation afterwards.
    """
    index, cell_size = build_polygon_index(polygons, key)
    gridded = points.selectExpr(
        "*",
        "if(lon >= -180 AND lon < 180, lon, pmod(lon % 360 + 180, 360) - 180) AS _x",
    )
    gridded = gridded.selectExpr(
        "*",
        f"floor(_x / {cell_size}D) AS _cell_lon",
        f"floor(lat / {cell_size}D) AS _cell_lat",
    )
    return join_skewed(gridded, index, ["_cell_lon", "_cell_lat"], "left").selectExpr(
        *points.columns,
        f"array_min(filter(_areas, area -> area.edges IS NULL OR {_CONTAINS}).key) AS {name}",
    )
