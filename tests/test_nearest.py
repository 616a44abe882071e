"""Tests comparing nearest-neighbour searches with brute-force results."""

from __future__ import annotations

import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from hexmeter.features import distances
from hexmeter.functions.geo import geodesic_km, haversine_km
from hexmeter.operators import box_search
from hexmeter.operators.lattice import find_nearest_in_parent
from hexmeter.operators.nearest import with_nearest_distances
from hexmeter.operators.site_index import SearchStrategy
from hexmeter.queries import geography
from tests.compare import assert_rows_equal, to_tuples
from tests.plain_python import vincenty_km, sphere_km

INVALID_POSITIONS = [(None, 0.0), (0.0, float("nan")), (90.5, 0.0), (0.0, -181.0)]


def generate_positions(count, seed, spread=0.2):
    """Generate random positions worldwide, in a dense cluster, across the antimeridian and near the North Pole."""
    rng = random.Random(seed)
    positions = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(count)]
    positions += [(rng.gauss(-2, spread), rng.gauss(-79, spread)) for _ in range(count)]
    positions += [
        (rng.gauss(-16, spread), rng.gauss(0, spread) % 360 - 180) for _ in range(count)
    ]
    return positions + [
        (90 - abs(rng.gauss(0, spread)), rng.uniform(-180, 180)) for _ in range(count)
    ]


def read_valid_positions(source):
    positions = {}
    for category, lat, lon in to_tuples(
        pq.read_table(f"{source}/poi_coordinates.parquet")
    ):
        if None not in (lat, lon) and abs(lat) <= 90 and abs(lon) <= 180:
            positions.setdefault(category, []).append((lat, lon))
    return positions


def read_cell_centres(source):
    return {
        hex_id: (lat, lon)
        for hex_id, lat, lon, _, _ in to_tuples(
            pq.read_table(f"{source}/hex_cells.parquet")
        )
    }


def test_known_distances(table):
    pairs = table(
        "a double, b double, c double, d double",
        (0.0, 0.0, 90.0, 0.0),
        (0.0, 179.5, 0.0, -179.5),
        (5.0, 5.0, 5.0, 5.0),
        (0.0, 0.0, 0.0, 180.0),
    )
    haversine, geodesic = zip(
        *pairs.select(haversine_km(*"abcd"), geodesic_km(*"abcd")).collect()
    )
    assert haversine == pytest.approx((10007.543398, 111.194927, 0, 20015.086796))
    assert geodesic[:3] == pytest.approx((10001.965729, 111.319491, 0), rel=1e-6)
    assert geodesic[3] == pytest.approx(20003.931, rel=0.002)


def test_nearest_distances_match_brute_force(table, any_limits):
    groups = {
        "many": generate_positions(150, 1) + [(1.0, 1.0)] * 300,
        "one": [(-89.0, 3.0)],
        "unusable": [],
    }
    sites = [
        (group, *position)
        for group, positions in groups.items()
        for position in positions + INVALID_POSITIONS
    ]
    valid = generate_positions(60, 2) + [(1.0, 1.0)] * 200 + [(90.0, 0.0), (0.0, 180.0)]
    points = table(
        "id int, lat double, lon double",
        *[
            (point_id, *point)
            for point_id, point in enumerate(valid + INVALID_POSITIONS)
        ],
    )
    actual = with_nearest_distances(
        points,
        table("group string, lat double, lon double", *sites),
        {name: name for name in groups},
    )
    expected = [
        [
            min((sphere_km(point, site) for site in group), default=None)
            for group in groups.values()
        ]
        for point in valid
    ]
    assert_rows_equal(
        actual.drop("lat", "lon"),
        [
            (point_id, *row)
            for point_id, row in enumerate(
                expected + [[None] * 3] * len(INVALID_POSITIONS)
            )
        ],
    )


def test_ellipsoid_search_finds_nearest_site_by_geodesic_distance(table, any_limits):
    rng = random.Random(3)
    # The site nearest the origin is the eastern one on a sphere, but the northern one on the ellipsoid.
    sites = [(10.03, 0.0), (0.0, 10.0)] + [
        (rng.uniform(20, 70), rng.uniform(-70, 70)) for _ in range(200)
    ]
    points = [(0.0, 0.0), (0.0, 10.0)] + [
        (rng.uniform(-60, 80), rng.uniform(-60, 60)) for _ in range(60)
    ]
    candidates = table(
        "group string, lat double, lon double", *[("g", *site) for site in sites]
    )
    actual = with_nearest_distances(
        table("lat double, lon double", *points),
        candidates,
        {"g": "km"},
        how=SearchStrategy(ellipsoid=True),
    )
    for lat, lon, km in actual.collect():
        assert km == pytest.approx(
            min(vincenty_km((lat, lon), site) for site in sites), rel=2e-5, abs=0
        )


def test_box_search_is_exact_when_no_box_can_be_pruned():
    angles = np.linspace(0, 2 * np.pi, 3000, endpoint=False)
    ring = np.array([np.cos(angles), np.sin(angles)])
    points = np.random.default_rng(0).normal(0, 1e-6, (2, 200))
    nearest, _, _ = box_search.search(
        box_search.build_levels(ring), points, box_search.squared_length
    )
    assert (
        nearest
        == box_search.squared_length(points[:, :, None], ring[:, None, :]).argmin(
            axis=1
        )
    ).all()


def test_lattice_search_matches_brute_force(table, any_limits):
    rng = random.Random(6)
    parents = ["86big"] * 400 + ["86sparse"] * 5 + ["86alone"]
    cells = [
        (f"{rng.random()}", parent, rng.randint(-15, 15), rng.randint(-15, 15))
        for parent in parents
    ]
    cells += [(f"stack{index}", "86big", 40, 40) for index in range(4)]
    expected = []
    for hex_id, parent, i, j in cells:
        candidates = [
            (
                max(abs(i - other_i), abs(j - other_j), abs(i - other_i - j + other_j)),
                other_id,
            )
            for other_id, other_parent, other_i, other_j in cells
            if other_parent == parent and other_id != hex_id
        ]
        expected += [(hex_id, parent, *min(candidates))] if candidates else []
    cells_df = table("hex_id string, parent string, grid_i int, grid_j int", *cells)
    assert_rows_equal(find_nearest_in_parent(cells_df, cells_df), expected)


def test_geodesic_nearest_poi(spark, small_source):
    centres = read_cell_centres(small_source)
    positions = read_valid_positions(small_source)
    actual = to_tuples(geography.geodesic_nearest_poi(spark, small_source))
    assert len(actual) == 8 * len({hex_id for hex_id, _, _ in actual}) > 0
    for hex_id, category, km in actual:
        expected_km = min(
            (vincenty_km(centres[hex_id], poi) for poi in positions.get(category, ())),
            default=999999,
        )
        assert abs(km - expected_km) <= 0.0051 + 1e-5 * expected_km


def test_approx_nearest_poi(spark, source, any_limits):
    centres = read_cell_centres(source)
    positions = read_valid_positions(source)
    actual = to_tuples(geography.approx_nearest_poi(spark, source))
    assert len(actual) == 8 * len({row[0] for row in actual}) > 0
    for hex_id, category, lat, lon, km in actual:
        assert (lat, lon) in positions[category]
        assert km == pytest.approx(sphere_km(centres[hex_id], (lat, lon)), abs=1e-9)
        assert (
            km
            <= 1.05
            * min(sphere_km(centres[hex_id], poi) for poi in positions[category])
            + 0.1
        )


def test_parent_centre_distance(spark, source):
    centres = read_cell_centres(source)
    actual = to_tuples(geography.parent_centre_distance(spark, source))
    assert sorted(row[0] for row in actual) == sorted(
        hex_id for hex_id in centres if hex_id.startswith("88")
    )
    for hex_id, parent, km in actual:
        assert parent == f"83{hex_id[2:6]}fffffffff"
        assert km == (
            pytest.approx(vincenty_km(centres[hex_id], centres[parent]), rel=1e-5)
            if parent in centres
            else None
        )


def test_large_parent_groups_are_distributed_across_partitions(spark):
    cells = spark.range(20_000).selectExpr(
        "string(id) AS hex_id",
        "'83' || id % 200 AS parent",
        "int(id % 997) AS grid_i",
        "int(id % 89) AS grid_j",
    )
    num_partitions = (
        find_nearest_in_parent(cells, cells)
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
    )
    assert num_partitions > spark.sparkContext.defaultParallelism / 2


def test_job_count_does_not_grow_with_category_count(spark, table):
    cells = table(
        "hex_id string, lat double, lon double", ("a", 0.0, 0.0), ("b", None, 1.0)
    )
    job_counts = []
    for count in (20, 2000):
        pois = spark.range(count).selectExpr(
            "'Kind ' || id AS category", "id / 20 AS poi_lat", "0D AS poi_lon"
        )
        spark.sparkContext.setJobGroup(f"{count} categories", "")
        actual = to_tuples(distances.distances_by_category(cells, pois))
        job_counts.append(
            len(
                spark.sparkContext.statusTracker().getJobIdsForGroup(
                    f"{count} categories"
                )
            )
        )
        expected = []
        for index in range(count):
            names = (f"Kind {index}", f"dist_to_kind_{index}")
            km = round(sphere_km((0, 0), (index / 20, 0)), 2)
            expected += [
                ("a", *names, km if index <= 1800 else 999999.0),
                ("b", *names, 999999.0),
            ]
        assert_rows_equal(actual, expected)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert job_counts[1] <= job_counts[0]


def test_distances_by_category_shuffle_scales_linearly(spark, configure, shuffled):
    configure({"spark.hexmeter.rowsPerTask": 20_000})

    def run_search(count):
        cells = spark.range(count).selectExpr(
            "string(id) AS hex_id", "rand(1) AS lat", "rand(2) AS lon"
        )
        pois = spark.range(count).selectExpr(
            "string(id % 3) AS category", "rand(3) AS poi_lat", "rand(4) AS poi_lon"
        )
        assert (
            distances.distances_by_category(cells, pois)
            .filter("distance_km < 20")
            .count()
            == 3 * count
        )

    assert (
        0
        < shuffled(lambda: run_search(18_000))
        < 4.5 * shuffled(lambda: run_search(4_500))
    )
