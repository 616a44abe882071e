"""Incrementally maintained feature views. Each micro-batch upserts only the affected rows.

Every view function returns the view's table and the job that maintains it. Results don't depend on arrival
order, batching or restarts, so there are no watermarks: late rows are processed like any others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from hexmeter.features.activity import (
    aggregate_activity_by_cell,
    aggregate_activity_by_week,
)
from hexmeter.features.distances import distance_name, with_poi_distances
from hexmeter.features.places import (
    CATEGORY_COLUMNS,
    category_counts,
    cell_lookup,
    with_position,
)
from hexmeter.features.snapshots import HISTORY_ORDER, get_latest_records
from hexmeter.functions.geo import haversine_km, is_valid_position
from hexmeter.functions.square_grid import grid_cell, z_order
from hexmeter.operators.joins import lookup_join
from hexmeter.schemas import ACTIVITY_COLUMNS, STANDARD_CATEGORIES, to_ddl, quoted
from hexmeter.session import checkpoint, checkpoint_and_measure, scratch_folder
from hexmeter.sources.stored import KeyedTable, MinTable, SumTable
from hexmeter.streaming.arrivals import foreach_new_batch

StreamingView = tuple[KeyedTable, DataStreamWriter]

# Square grid levels: a tile is at most 20 km wide, and the globe is divided into 1,024 areas.
_TILE_LEVEL = 11
_AREA_LEVEL = 5

_ROUNDING_KM = 0.001


def activity_view(reports: DataFrame, folder: str) -> StreamingView:
    """Build a view of each cell's total activity, ``report_count`` and ``last_loaded_at``.

    Spark's state store holds one row per cell, and reports are partially aggregated before the shuffle.
    """
    report_aggs = F.count("*").alias("report_count"), F.max("loaded_at").alias(
        "last_loaded_at"
    )
    totals_df = aggregate_activity_by_cell(reports, ACTIVITY_COLUMNS, *report_aggs)
    table = KeyedTable(
        reports.sparkSession, folder, ["hex_id"], schema=totals_df.schema
    )
    return table, foreach_new_batch(totals_df, table, table.upsert).outputMode("update")


def weekly_activity_view(reports: DataFrame, folder: str) -> StreamingView:
    """Build a view of activity per cell and week. A late report updates the week in which it was observed.

    Weeks are never finalised, so streaming state would be unbounded. The table sums per-batch aggregates instead.
    """
    schema = aggregate_activity_by_week(reports).schema
    table = SumTable(
        reports.sparkSession, folder, ["hex_id", "week_start"], schema=schema
    )
    return table, foreach_new_batch(
        reports,
        table,
        lambda df, batch: table.upsert(aggregate_activity_by_week(df), batch),
    )


def latest_features_view(refreshes: DataFrame, folder: str) -> StreamingView:
    """Build a view of each cell's latest features. The table deduplicates by refresh order, so the job is stateless."""
    table = KeyedTable(
        refreshes.sparkSession, folder, ["hex_id"], HISTORY_ORDER, refreshes.schema
    )
    return table, foreach_new_batch(
        refreshes, table, lambda df, batch: table.upsert(get_latest_records(df), batch)
    )


def place_count_view(
    places: DataFrame, centres: DataFrame, folder: str
) -> StreamingView:
    """Build a view of place counts per cell for each of the thirteen categories."""
    schema = to_ddl({"hex_id": "string", **dict.fromkeys(CATEGORY_COLUMNS, "bigint")})
    table = SumTable(places.sparkSession, folder, ["hex_id"], schema=schema)
    lookup = cell_lookup(centres, reused=True)

    def upsert_counts(batch_df: DataFrame, batch: str) -> None:
        table.upsert(category_counts(lookup.assign(batch_df)), batch)

    return table, foreach_new_batch(
        with_position(places).select("amenity", "shop", "lat", "lon"),
        table,
        upsert_counts,
    )


def _partition_cells_by_tile(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the cells with their ``tile``, partitioned by ``area``, and each tile's centroid and bounding ``radius``."""
    spark = cells.sparkSession
    is_valid = is_valid_position("lat", "lon")
    grid_cols = {
        name: F.when(is_valid, z_order(*grid_cell("lat", "lon", level))).otherwise(-1)
        for name, level in (("tile", _TILE_LEVEL), ("area", _AREA_LEVEL))
    }
    tiled_df = cells.withColumns(grid_cols)
    location = scratch_folder(spark, "cells")
    tiled_df.hint("rebalance", "area").write.partitionBy("area").parquet(location)
    partitioned_df = spark.read.schema(tiled_df.schema).parquet(location)
    centroids_df = partitioned_df.groupBy("tile").agg(
        F.avg("lat").alias("tile_lat"), F.avg("lon").alias("tile_lon")
    )
    tile_groups = lookup_join(partitioned_df, centroids_df, ["tile"]).groupBy(
        "area", "tile", "tile_lat", "tile_lon"
    )
    return partitioned_df, checkpoint(
        tile_groups.agg(
            F.max(haversine_km("lat", "lon", "tile_lat", "tile_lon")).alias("radius")
        )
    )


def distance_view(
    pois: DataFrame,
    cells: DataFrame,
    folder: str,
    categories: Sequence[str] = STANDARD_CATEGORIES,
) -> StreamingView:
    """Build a view of the distance from each of ``cells`` (``hex_id``, ``lat``, ``lon``) to the nearest POI per category.

    The view keeps the minimum distance written so far, so a batch never needs to read it. A small auxiliary table
    stores the same distances for each tile's centroid, which bound those of all cells in the tile. Each batch uses
    these bounds to prune tiles, then reads and upserts only the cells in tiles where a new POI could be closer.
    """
    spark = pois.sparkSession
    distance_names = list(map(distance_name, categories))
    distance_types = dict.fromkeys(distance_names, "double")
    table = MinTable(
        spark, folder, ["hex_id"], schema=to_ddl({"hex_id": "string"} | distance_types)
    )
    bounds_table = MinTable(
        spark,
        f"{folder}/_tiles",
        ["tile"],
        schema=to_ddl({"tile": "long"} | distance_types),
    )
    (cells, tiles_df), distance_cols = _partition_cells_by_tile(cells), list(
        map(quoted, distance_names)
    )
    margin_expr = f"2 * radius + {_ROUNDING_KM}D"
    candidate_filters = [
        f"{name} - ({margin_expr}) < nvl(stored.{name}, double('inf'))"
        for name in distance_cols
    ]

    def upsert_distances(batch_df: DataFrame, batch: str) -> None:
        batch_df = checkpoint(batch_df)
        bounds_df = bounds_table.read().selectExpr(
            "tile", f"struct({', '.join(distance_cols)}) AS stored"
        )
        tile_distances_df = with_poi_distances(
            tiles_df, batch_df, categories, "tile_lat", "tile_lon"
        ).join(bounds_df, "tile", "left")
        candidate_tiles_df, metrics = checkpoint_and_measure(
            tile_distances_df.filter(
                " OR ".join(["stored IS NULL", *candidate_filters])
            ),
            areas=F.collect_set("area"),
        )
        candidate_cells_df = lookup_join(
            cells.filter(F.col("area").isin(metrics["areas"])),
            candidate_tiles_df.select("tile"),
            ["tile"],
            "inner",
        )
        table.upsert(
            with_poi_distances(candidate_cells_df, batch_df, categories).select(
                "hex_id", *distance_cols
            ),
            batch,
        )
        # If the job stops before this upsert, the stale bounds are looser but still valid.
        bounds_table.upsert(candidate_tiles_df.select("tile", *distance_cols), batch)

    return table, foreach_new_batch(pois, table, upsert_distances)
