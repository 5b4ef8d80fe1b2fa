"""Test spatial jobs against brute-force results, covering dense clusters, a pole and the antimeridian."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, frame, miles_between, collect_rows
from tiermap.errors import DataQualityError
from tiermap.functions.geo import chord_length
from tiermap.operators.cells import CellPairs, RefinementLimits, to_sites
from tiermap.operators.kmeans import spherical_kmeans
from tiermap.operators.polygons import build_polygon_index, with_containing_polygon
from tiermap.operators.proximity import join_landmarks, landmark_candidates
from tiermap.plans.directory.queries import provider_geo
from tiermap.plans.geo import neighbours, queries
from tiermap.plans.geo.markets import export_market_directories
from tiermap.sources.lake import Lake
from tiermap.sources.tables import read_table

PROVIDER_SCHEMA = {
    "provider_id": "string",
    "category": "string",
    "tier": "string",
    "rating": "double",
    "lat": "double",
    "lon": "double",
}

# Low enough for a few hundred points to be refined over several levels.
SMALL_BUDGET = RefinementLimits(per_cell_pair=150, remaining=0)


@pytest.fixture(scope="module")
def providers():
    rng = random.Random(5)
    # (center lat, center lon, lat spread, lon spread, provider count), with spreads in degrees.
    clusters = [
        (45, -93, 0, 0, 40),
        (45, -93, 0.002, 0.003, 150),
        (45.0037, -93, 0.0003, 0.0003, 60),
        (45, -93, 0.015, 0.02, 200),
        (45, -93, 0.8, 0.8, 40),
        (10, 180, 0.004, 0.004, 50),
        (89.997, 0, 0.003, 180, 50),
    ]
    points = [
        (
            lat + rng.uniform(-lat_spread, lat_spread),
            lon + rng.uniform(-lon_spread, lon_spread),
        )
        for lat, lon, lat_spread, lon_spread, count in clusters
        for _ in range(count)
    ]
    rng.shuffle(points)
    attribute_choices = (
        ["yoga", "yoga", "yoga", "diet"],
        ["Gold", "Silver", "Bronze"],
        [None, 3.0, 4.0, 4.5],
    )
    return [
        (f"p{i}", *map(rng.choice, attribute_choices), *point)
        for i, point in enumerate(points)
    ]


def filter_within_radius(providers, center, radius_miles):
    return [
        other
        for other in providers
        if miles_between(center[4:], other[4:]) <= radius_miles
    ]


def test_competitors(spark, providers):
    expected = []
    for row in providers:
        competitors = [
            other
            for other in filter_within_radius(providers, row, 0.5)
            if other[1] == row[1] and other is not row
        ]
        higher_rated = [
            other
            for other in competitors
            if None not in (row[3], other[3]) and other[3] > row[3]
        ]
        expected.append(
            (
                *row[:2],
                len(competitors),
                sum(other[2] == "Gold" for other in competitors),
                len(higher_rated),
            )
        )
    assert_rows(
        neighbours.nearby_competitors(
            frame(spark, PROVIDER_SCHEMA, providers), effort=SMALL_BUDGET
        ),
        expected,
    )


def test_nearest_gold(spark, providers):
    expected = []
    for row in (provider for provider in providers if provider[2] != "Gold"):
        gold_providers = [
            other
            for other in filter_within_radius(providers, row, 35)
            if other[1:3] == (row[1], "Gold")
        ]
        ranked = sorted(
            (round(miles_between(row[4:], other[4:]), 6), other[0])
            for other in gold_providers
        )
        expected += [
            (row[0], rank, gold_id, miles)
            for rank, (miles, gold_id) in enumerate(ranked[:3], 1)
        ]
    assert_rows(
        neighbours.nearest_gold_providers(
            frame(spark, PROVIDER_SCHEMA, providers), effort=SMALL_BUDGET
        ),
        expected,
    )


def test_hotspots(spark, providers):
    adjacency = {
        row[0]: {other[0] for other in filter_within_radius(providers, row, 0.1)}
        for row in providers
    }
    core_ids = {
        node for node, neighbour_ids in adjacency.items() if len(neighbour_ids) >= 5
    }
    labels = {}
    for seed_id in sorted(core_ids):
        stack = [seed_id]
        while stack:
            node = stack.pop()
            if node not in labels:
                labels[node] = seed_id
                stack += adjacency[node] if node in core_ids else []
    sizes = Counter(labels.values())
    roles = (
        dict.fromkeys(adjacency, "noise")
        | dict.fromkeys(labels, "border")
        | dict.fromkeys(core_ids, "core")
    )
    assert len(sizes) > 2 and len(set(roles.values())) == 3

    expected = [
        (node, role, labels.get(node), sizes.get(labels.get(node)))
        for node, role in roles.items()
    ]
    assert_rows(
        neighbours.provider_hotspots(
            frame(spark, PROVIDER_SCHEMA, providers), effort=SMALL_BUDGET
        ),
        expected,
    )


def test_dense_cluster_is_counted_without_pairwise_comparison(spark):
    cluster_df = spark.range(20_000).selectExpr(
        "0 AS layer", "45 + id / 1e8 AS lat", "-93D AS lon", "1 AS weight"
    )
    sites_df = to_sites(cluster_df)
    neighbours_df = CellPairs(
        sites_df, sites_df, chord_length(100), RefinementLimits()
    ).neighbours(sites_df, sites_df, by=[], sums=["weight"])
    row_count, pair_count = neighbours_df.selectExpr(
        "count(*)", "sum(near_weight)"
    ).first()
    assert (row_count, pair_count) == (20_000, 20_000**2)


def test_point_in_polygon_includes_boundaries_and_excludes_concavities(spark):
    polygons = {
        "notched": [(0, 0), (4, 0), (4, 4), (2, 2), (0, 4)],
        "east": [(4, 0), (4, 4), (6, 4), (6, 0)],
        "west": [(-180, 0), (-170, 0), (-180, 5)],
    }
    areas = [
        {
            "postal_code": name,
            "boundary": [{"lon": lon, "lat": lat} for lon, lat in vertices],
        }
        for name, vertices in polygons.items()
    ]
    cases = {
        (1.0, 2.0): "notched",
        (2.0, 2.0): "notched",
        (3.0, 3.0): "notched",
        (2.0, 0.0): "notched",
        (361.0, 1.0): "notched",
        (2.0, 3.0): None,
        (-1.0, 4.0): None,
        (-1.0, 0.0): None,
        (4.0, 1.0): "east",
        (5.0, 4.0): "east",
        (180.0, 1.0): "west",
    }
    points_df = frame(spark, {"lon": "double", "lat": "double"}, cases)
    result_df = with_containing_polygon(
        points_df, frame(spark, "postal_areas", areas), "postal_code", "area"
    )
    assert_rows(result_df, [(*point, area) for point, area in cases.items()])


def unit(lat, lon):
    lat, lon = math.radians(lat), math.radians(lon)
    return np.array(
        [math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)]
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_center_placement(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    points = [
        row[1:3] for row in collect_rows(provider_geo(spark, data_dir)) if row[3] <= 300
    ]
    centers = {
        row[0]: row[2:4]
        for row in sorted(collect_rows(read_table(spark, data_dir, "market_centers")))
    }

    def assign_clusters():
        members = {center: [] for center in centers}
        for point in points:
            members[
                min(centers, key=lambda center: miles_between(point, centers[center]))
            ].append(point)
        return members

    for _ in range(10):
        for center, members in assign_clusters().items():
            if members:
                x, y, z = sum(unit(*point) for point in members)
                centers[center] = math.degrees(
                    math.atan2(z, math.hypot(x, y))
                ), math.degrees(math.atan2(y, x))
    expected = []
    for center, members in assign_clusters().items():
        covered = [
            point
            for point in members
            if miles_between(point, centers[center]) * 1.609344 <= 50
        ]
        expected.append((center, *centers[center], len(members), len(covered)))
    assert_rows(queries.search_center_placement(spark, data_dir), expected)


def test_kmeans_results_match_with_and_without_broadcast(spark, providers):
    points_df = frame(spark, PROVIDER_SCHEMA, providers)
    initial_centers = [
        (4, 45.5, -93.0),
        (3, 45.5, -93.0),
        (2, 44.0, -93.0),
        (1, 20.0, -170.0),
        (0, -80.0, 270.0),
    ]
    centers_df = frame(
        spark,
        {"center_id": "bigint", "lat": "double", "lon": "double"},
        initial_centers,
    )
    non_broadcast_df = spherical_kmeans(
        points_df, centers_df, 2, 50_000, max_broadcast=4
    )
    assert_rows(
        non_broadcast_df,
        collect_rows(spherical_kmeans(points_df, centers_df, 2, 50_000)),
    )


def test_large_radius_market_adds_only_its_own_candidate_pairs(spark):
    rng = random.Random(8)
    schema = {"lat": "double", "lon": "double", "radius_m": "double"}
    coords = [(rng.uniform(30, 48), rng.uniform(-120, -75)) for _ in range(1100)]
    points_df = frame(spark, schema, coords[100:])
    radius = F.col("radius_m")
    small_markets = [
        (*coord, rng.choice([1, 30_000, 56_000])) for coord in coords[:100]
    ]
    markets = [*small_markets, (45.0, -93.0, 2_400_000), (-45.0, 87.0, 1e8)]
    before, after = (
        landmark_candidates(points_df, frame(spark, schema, rows), radius).count()
        for rows in (small_markets, markets)
    )
    assert before < 1000 and after <= before + 2 * 1000

    expected = [
        (a[0], b[0])
        for a in coords[100:]
        for b in markets
        if miles_between(a, b[:2]) * 1609.344 <= b[2]
    ]
    joined_df = join_landmarks(points_df, frame(spark, schema, markets), radius)
    assert_rows(joined_df.select("point.lat", "landmark.lat"), expected)


def test_polygon_index_stores_only_band_edges_and_none_for_interior_cells(spark):
    ring = [
        {"lon": math.cos(step * math.tau / 400), "lat": math.sin(step * math.tau / 400)}
        for step in range(400)
    ]
    index_df, _ = build_polygon_index(
        frame(spark, "postal_areas", [{"postal_code": "ring", "boundary": ring}]),
        "postal_code",
    )
    edges_per_cell = [row._areas[0].edges for row in index_df.collect()]
    assert (
        edges_per_cell.count(None) == 4
        and max(len(edges or []) for edges in edges_per_cell) < 140
    )


def test_market_export_removes_stale_partitions(spark, tmp_path, configure):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    lake = Lake(str(tmp_path))
    for rows in ([(1, "p1"), (2, "p1")], [(2, "p2")]):
        export_market_directories(
            frame(spark, {"center_id": "bigint", "provider_id": "string"}, rows), lake
        )
    files = {path.parent.name: path.read_text() for path in tmp_path.rglob("*.csv")}
    assert files == {"center_id=2": "provider_id\np2\n"}


def test_strict_geo_fails_on_invalid_coordinates(spark, awkward_dir):
    with pytest.raises(DataQualityError, match="swapped"):
        provider_geo(spark, awkward_dir, strict=True)
