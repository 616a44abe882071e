"""Geospatial queries for cell distances, parents and neighbours."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexmeter.features import distances, neighbours, regions
from hexmeter.features.activity import aggregate_activity_by_cell
from hexmeter.functions.hex_ids import is_well_formed, parent_centre_cell
from hexmeter.operators.hex_grid import grid_distance, with_cell_centre
from hexmeter.operators.site_index import SearchStrategy
from hexmeter.queries.workspace import load_all_cells, placed_cells
from hexmeter.schemas import STANDARD_CATEGORIES
from hexmeter.session import checkpoint_and_measure
from hexmeter.sources.tables import read_table

log = logging.getLogger(__name__)


def _load_lattice_cells(spark: SparkSession, source: str) -> DataFrame:
    return neighbours.join_grid_coordinates(
        load_all_cells(spark, source), read_table(spark, source, "hex_cells")
    )


CELLS_SQL = "FROM (SELECT hex_id FROM train_cells UNION SELECT hex_id FROM test_cells) WHERE hex_id IS NOT NULL"
WELL_FORMED_SQL = "regexp_full_match(hex_id, '88[0-9a-f]{13}')"
VALID_POI_SQL = (
    "abs(poi_lat) <= 90 AND abs(poi_lon) <= 180 AND NOT isnan(poi_lat + poi_lon)"
)

# Haversine distance in km between the coordinates of the tables aliased a and b.
HAVERSINE_SQL = """
    2 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))))
"""
NEAREST_POI_KM_SQL = f"""
    SELECT hex_id, category, min({HAVERSINE_SQL}) AS km
    FROM (FROM hex_cells WHERE hex_id IN ({CELLS_SQL}) AND abs(lat) <= 90 AND abs(lon) <= 180) a,
         (SELECT category, poi_lat AS lat, poi_lon AS lon FROM poi_coordinates WHERE {VALID_POI_SQL}) b
    GROUP BY ALL
"""
LATTICE_CELLS_SQL = f"""
    SELECT hex_id, grid_i AS i, grid_j AS j, try_cast('0x' || hex_id AS bigint) AS number
    FROM hex_cells WHERE hex_id IN ({CELLS_SQL}) AND {WELL_FORMED_SQL}
"""
LATTICE_STEPS_SQL = (
    "greatest(abs(a.i - b.i), abs(a.j - b.j), abs(a.i - b.i - a.j + b.j))"
)
REGION_PARENT_SQL = f"if({WELL_FORMED_SQL}, '83' || hex_id[3:6] || 'fffffffff', NULL)"
REGION_FLAGS_SQL = ", ".join(
    f"if({REGION_PARENT_SQL} IN {list(parents)}, 1, 0) AS is_{name}"
    for name, parents in regions.REGIONS.items()
)


def distance_feature_view(spark: SparkSession, source: str) -> DataFrame:
    """Return each cell's centre and great-circle distance (km) to the nearest POI in each standard category."""
    cells, metrics = checkpoint_and_measure(
        placed_cells(spark, source, "left"), unplaced=F.count_if(F.isnull("lat"))
    )
    log.info("%d ids have no centre and get no distances", metrics["unplaced"])
    return distances.with_poi_distances(
        cells, read_table(spark, source, "poi_coordinates")
    )


DISTANCE_FEATURE_VIEW_SQL = f"""
    SELECT hex_id, lat, lon,
           {", ".join(f"min(km) FILTER (category = '{name}') AS dist_to_{name}" for name in STANDARD_CATEGORIES)}
    FROM ({CELLS_SQL}) LEFT JOIN hex_cells USING (hex_id) LEFT JOIN ({NEAREST_POI_KM_SQL}) USING (hex_id)
    GROUP BY ALL
"""


def nearest_poi_by_category(spark: SparkSession, source: str) -> DataFrame:
    """Compute each cell's distance (km, to two decimals) to the nearest POI in every category present in the data."""
    return distances.distances_by_category(
        placed_cells(spark, source), read_table(spark, source, "poi_coordinates")
    )


NEAREST_POI_BY_CATEGORY_SQL = f"""
    SELECT hex_id, category, 'dist_to_' || replace(lower(category), ' ', '_') AS feature_name,
           coalesce(round_even(km, 2), 999999) AS distance_km
    FROM (FROM (SELECT hex_id FROM hex_cells WHERE hex_id IN ({CELLS_SQL})),
               (SELECT DISTINCT category FROM poi_coordinates WHERE category IS NOT NULL))
    LEFT JOIN ({NEAREST_POI_KM_SQL}) USING (hex_id, category)
"""


def geodesic_nearest_poi(spark: SparkSession, source: str) -> DataFrame:
    """Compute each cell's WGS-84 geodesic distance (km) to the nearest POI in each standard category."""
    cells = placed_cells(spark, source)
    pois = read_table(spark, source, "poi_coordinates")
    poi_distances = distances.distances_by_category(
        cells, pois, STANDARD_CATEGORIES, SearchStrategy(ellipsoid=True)
    )
    return poi_distances.drop("feature_name")


def approx_nearest_poi(spark: SparkSession, source: str) -> DataFrame:
    """Find a POI for each cell and standard category that is at most 5% plus 100 m farther than the nearest."""
    return distances.find_approx_nearest_pois(
        placed_cells(spark, source), read_table(spark, source, "poi_coordinates")
    )


def poi_category_inventory(spark: SparkSession, source: str) -> DataFrame:
    """Rank POI categories by row count, with their valid and distinct coordinate counts and cumulative share."""
    return distances.summarise_categories(read_table(spark, source, "poi_coordinates"))


POI_CATEGORY_INVENTORY_SQL = f"""
    SELECT category, count(*) AS poi_rows, count(*) FILTER (valid) AS valid_rows,
           count(DISTINCT (poi_lat, poi_lon)) FILTER (valid) AS distinct_positions,
           (row_number() OVER by_size)::int AS size_rank,
           sum(count(*)) OVER by_size / sum(count(*)) OVER () AS cumulative_share
    FROM (SELECT *, {VALID_POI_SQL} AS valid FROM poi_coordinates)
    GROUP BY category WINDOW by_size AS (ORDER BY count(*) DESC, category NULLS LAST)
"""


def parent_centre_distance(spark: SparkSession, source: str) -> DataFrame:
    """Compute the geodesic distance (km) from each cell to the centre of its resolution-3 parent."""
    return regions.parent_centre_distances(read_table(spark, source, "hex_cells"))


def hex_index_to_centre(spark: SparkSession, source: str) -> DataFrame:
    """Decode each cell's centre from its H3 index and compute its grid distance to its region's centre cell.

    The region is the resolution-3 parent. For an invalid H3 index, every column except ``hex_id`` is null.
    """
    cells = load_all_cells(spark, source).withColumn(
        "middle", parent_centre_cell("hex_id", regions.REGION_RESOLUTION)
    )
    centres = with_cell_centre(cells, hex_id="middle").selectExpr(
        "hex_id", "middle", "on_face AS middle_on_face"
    )
    return with_cell_centre(centres).select(
        "hex_id",
        "lat",
        "lon",
        "grid_i",
        "grid_j",
        F.when(F.col("on_face").isNotNull(), F.col("middle")).alias("middle_hex_id"),
        grid_distance("on_face", "middle_on_face").alias("steps_to_middle"),
    )


def cell_parents_and_regions(spark: SparkSession, source: str) -> DataFrame:
    """Return each cell's parents at resolutions 7, 5 and 3, with its coast, highland and lowland flags."""
    cells = load_all_cells(spark, source).withColumn(
        "well_formed", is_well_formed("hex_id")
    )
    return regions.with_region_flags(regions.with_parents(cells, (7, 5, 3)))


CELL_PARENTS_AND_REGIONS_SQL = f"""
    SELECT hex_id, well_formed,
           '87' || printf('%x', number | 16777215)[3:] AS h_7,
           '85' || printf('%x', number | 1073741823)[3:] AS h_5,
           {REGION_PARENT_SQL} AS h_3, {REGION_FLAGS_SQL}
    FROM (SELECT hex_id, {WELL_FORMED_SQL} AS well_formed,
                 if(well_formed, try_cast('0x' || hex_id AS bigint), NULL) AS number FROM ({CELLS_SQL}))
"""


def nearest_cell_in_parent(spark: SparkSession, source: str) -> DataFrame:
    """Find each cell's nearest neighbour by grid distance within its resolution-6 parent."""
    return neighbours.nearest_neighbours(
        _load_lattice_cells(spark, source), resolution=6
    )


NEAREST_CELL_IN_PARENT_SQL = f"""
    WITH cells AS ({LATTICE_CELLS_SQL})
    SELECT a.hex_id, '86' || printf('%x', a.number | 134217727)[3:] AS h_6,
           b.hex_id AS nearest_hex_id, {LATTICE_STEPS_SQL} AS grid_steps
    FROM cells a LEFT JOIN cells b ON a.number >> 27 = b.number >> 27 AND a.hex_id <> b.hex_id
    QUALIFY row_number() OVER (PARTITION BY a.hex_id ORDER BY grid_steps, b.hex_id) = 1
"""


def neighbour_activity_fill(spark: SparkSession, source: str) -> DataFrame:
    """Return device hours per cell, imputing cells without reports from the nearest active cell in a shared parent."""
    hours = aggregate_activity_by_cell(
        read_table(spark, source, "summary_hours"), ["total_hours"]
    )
    return neighbours.fill_from_neighbours(_load_lattice_cells(spark, source), hours)


NEIGHBOUR_ACTIVITY_FILL_SQL = f"""
    WITH cells AS ({LATTICE_CELLS_SQL}),
    donors AS (
        FROM cells JOIN (SELECT hex_id, coalesce(sum(if(isnan(total_hours), NULL, total_hours)), 0) AS total_hours
                         FROM summary_hours GROUP BY ALL) USING (hex_id)),
    offers AS (
        SELECT a.hex_id, b.hex_id AS donor_hex_id, resolution::int AS found_at_resolution, total_hours
        FROM cells a, range(3, 9) levels(resolution), donors b
        WHERE a.number >> 36 = b.number >> 36 AND (resolution < 8 OR a.hex_id = b.hex_id)
          AND a.number >> 3 * (15 - resolution) = b.number >> 3 * (15 - resolution)
        QUALIFY row_number() OVER (PARTITION BY a.hex_id ORDER BY resolution DESC, {LATTICE_STEPS_SQL}, b.hex_id) = 1)
    FROM (SELECT hex_id FROM cells) LEFT JOIN offers USING (hex_id)
"""
