"""Map point queries: cell assignment, categories, landmark groups and cost zones."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexmeter.features import places
from hexmeter.features.distances import with_distance_summary, with_rounded_distances
from hexmeter.operators.hex_grid import with_cell_id
from hexmeter.queries.geography import CELLS_SQL, HAVERSINE_SQL
from hexmeter.queries.workspace import placed_cells
from hexmeter.session import checkpoint_and_measure
from hexmeter.sources.tables import read_table, read_tables

log = logging.getLogger(__name__)


def _points(spark: SparkSession, source: str) -> DataFrame:
    return places.with_position(read_table(spark, source, "map_points"))


def _load_points_with_cost_zone(
    spark: SparkSession, source: str, kept: str
) -> DataFrame:
    points = _points(spark, source).select(kept, "lat", "lon")
    return places.with_cost_zone(
        points, *read_tables(spark, source, "hex_cells", "train_cells")
    ).drop("lat", "lon")


POSITIONED_POINTS_SQL = """
    SELECT point_id, amenity, shop, name, if(valid, y, NULL) AS lat, if(valid, x, NULL) AS lon
    FROM (SELECT *, geometry.coordinates[1] AS x, geometry.coordinates[2] AS y, abs(y) <= 90 AND abs(x) <= 180 AS valid
          FROM map_points)
"""


def point_cell_assignment(spark: SparkSession, source: str) -> DataFrame:
    """Return each map point with its coordinates and the cell with the nearest centre, if within 0.55 km."""
    lookup = places.cell_lookup(read_table(spark, source, "hex_cells"))
    return lookup.assign(_points(spark, source).select("point_id", "lat", "lon"))


POINT_CELL_ASSIGNMENT_SQL = f"""
    WITH points AS ({POSITIONED_POINTS_SQL}),
    found AS (
        SELECT point_id, hex_id FROM points a, hex_cells b
        WHERE b.lat BETWEEN a.lat - 0.005 AND a.lat + 0.005 AND hex_id LIKE '88%' AND {HAVERSINE_SQL} <= 0.55
        QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY {HAVERSINE_SQL}, hex_id) = 1)
    SELECT point_id, lat, lon, hex_id FROM points LEFT JOIN found USING (point_id)
"""


def point_to_hex_index(spark: SparkSession, source: str) -> DataFrame:
    """Compute each map point's resolution-8 cell ID on the public hexagon grid, without a cell lookup table."""
    return with_cell_id(_points(spark, source).select("point_id", "lat", "lon"))


def public_grid_place_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count places in the 13 categories for each cell of the public hexagon grid that contains a map point."""
    return places.category_counts(
        with_cell_id(_points(spark, source).select("amenity", "shop", "lat", "lon"))
    )


def point_cost_zones(spark: SparkSession, source: str) -> DataFrame:
    """Classify each map point by its cell's cost zone: high-cost (1), low-cost (2) or unlabelled (0)."""
    return _load_points_with_cost_zone(spark, source, "point_id")


POINT_COST_ZONES_SQL = f"""
    SELECT point_id, hex_id,
           CASE WHEN hex_id IN (SELECT hex_id FROM train_cells
                                WHERE cost_of_living > 0.5 AND NOT isnan(cost_of_living)) THEN 1
                WHEN hex_id IN (SELECT hex_id FROM train_cells WHERE cost_of_living <= 0.5) THEN 2
                ELSE 0 END AS cost_zone
    FROM ({POINT_CELL_ASSIGNMENT_SQL})
"""


def cost_zone_amenity_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count each amenity type by cost zone to show which amenities indicate high-cost or low-cost cells."""
    count_exprs = [expr.alias(name) for name, expr in places.zone_tallies().items()]
    return (
        _load_points_with_cost_zone(spark, source, "amenity")
        .groupBy("amenity")
        .agg(*count_exprs)
    )


COST_ZONE_AMENITY_COUNTS_SQL = f"""
    SELECT amenity, count(*) FILTER (cost_zone = 1) AS high_points, count(*) FILTER (cost_zone = 2) AS low_points,
           count(*) FILTER (cost_zone = 0) AS unknown_points
    FROM ({POINT_COST_ZONES_SQL}) JOIN map_points USING (point_id) GROUP BY amenity
"""


def point_category_flags(spark: SparkSession, source: str) -> DataFrame:
    """Return each map point with a 0/1 flag for each of the 13 shop and amenity categories."""
    flagged = places.with_category_flags(read_table(spark, source, "map_points"))
    return flagged.selectExpr("point_id", *places.CATEGORY_COLUMNS)


POINT_CATEGORY_FLAGS_SQL = "SELECT point_id, {} FROM map_points".format(
    ", ".join(
        f"if({tag} IN {list(values)}, 1, 0) AS {name}"
        for tag, categories in places.PLACE_CATEGORIES.items()
        for name, values in categories.items()
    )
)


def point_group_coordinates(spark: SparkSession, source: str) -> DataFrame:
    """Return the landmark coordinates for the six groups, such as supermarkets and transport hubs."""
    landmarks = places.landmarks(_points(spark, source)).select(
        "poi_group", "point_id", "lat", "lon"
    )
    count_exprs = {
        group: F.expr(f"count_if(poi_group = '{group}')")
        for group in places.LANDMARK_GROUPS
    }
    landmarks, group_counts = checkpoint_and_measure(landmarks, **count_exprs)
    log.info("landmarks per group: %s", group_counts)
    return landmarks


POINT_GROUP_COORDINATES_SQL = f"""
    FROM (SELECT unnest([
                if(amenity IN ('waste_disposal', 'prison'), 'negative_points', NULL),
                if(regexp_matches(translate(name, 'SUPERMAXIG', 'supermaxig'), '(super|mega)maxi'),
                   'supermaxi_points', NULL),
                if(shop IN ('car_parts', 'tyres'), 'car_points', NULL),
                if(amenity IN ('university', 'kindergarten'), 'education_points', NULL),
                if(amenity IN ('bus_station', 'parking', 'taxi'), 'transport_points', NULL),
                if(amenity = 'fire_station', 'security_points', NULL)]) AS poi_group, point_id, lat, lon
          FROM ({POSITIONED_POINTS_SQL}))
    WHERE poi_group IS NOT NULL AND lat IS NOT NULL
"""


def point_group_distances(spark: SparkSession, source: str) -> DataFrame:
    """Compute each cell's distance in km to the nearest landmark of each group, plus the mean and minimum."""
    landmarks = places.landmarks(_points(spark, source)).withColumnRenamed(
        "poi_group", "group"
    )
    distances = with_rounded_distances(
        placed_cells(spark, source, "left"), landmarks, list(places.LANDMARK_GROUPS)
    )
    return with_distance_summary(distances.drop("lat", "lon"))


POINT_GROUP_DISTANCES_SQL = f"""
    WITH nearest AS (
        SELECT hex_id, poi_group, round_even(min({HAVERSINE_SQL}), 2) AS km
        FROM (FROM hex_cells WHERE abs(lat) <= 90 AND abs(lon) <= 180) a, ({POINT_GROUP_COORDINATES_SQL}) b
        GROUP BY ALL)
    SELECT hex_id,
           {", ".join(f"min(km) FILTER (poi_group = '{name}') AS dis_to_{name}" for name in places.LANDMARK_GROUPS)},
           avg(km) AS avg_distance_to_poi, min(km) AS min_distance_to_poi
    FROM ({CELLS_SQL}) LEFT JOIN nearest USING (hex_id) GROUP BY hex_id
"""


def square_grid_cells(spark: SparkSession, source: str) -> DataFrame:
    """Count map points on a latitude-longitude grid, for areas without a cell lookup table."""
    return places.square_grid_counts(_points(spark, source))


SQUARE_GRID_CELLS_SQL = f"""
    SELECT grid_x, grid_y, point_count,
           (grid_y + 0.5::double) / 32768 * 180 - 90 AS centre_lat,
           (grid_x + 0.5::double) / 32768 * 360 - 180 AS centre_lon,
           grid_x // 32 AS parent_x, grid_y // 32 AS parent_y,
           greatest(abs(grid_x - first(grid_x) OVER busiest), abs(grid_y - first(grid_y) OVER busiest))
               AS steps_to_busiest
    FROM (SELECT least(floor((lon + 180) / 360 * 32768), 32767)::int AS grid_x,
                 least(floor((lat + 90) / 180 * 32768), 32767)::int AS grid_y, count(*) AS point_count
          FROM ({POSITIONED_POINTS_SQL}) WHERE lat IS NOT NULL GROUP BY ALL)
    WINDOW busiest AS (PARTITION BY grid_x // 32, grid_y // 32 ORDER BY point_count DESC, grid_x, grid_y)
"""
