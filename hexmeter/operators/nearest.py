"""Find the nearest site in each group for every point on the globe, with no distance limit and no cross join.

The strategy depends on the number of distinct sites. If they fit the broadcast limit, they are indexed and broadcast,
and the points are not shuffled. Otherwise the sites are sorted along a space-filling curve and partitioned into tiles
of equal row count, so dense areas produce more tiles rather than larger ones. A size-bounded directory routes each
distinct position to the few tiles that could contain its nearest sites, and the best matches across those tiles are
joined back to the points.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from hexmeter.functions.geo import (
    EARTH_RADIUS_KM,
    is_valid_position,
    reduced_latitude,
    unit_vector,
)
from hexmeter.functions.square_grid import FINEST_LEVEL, grid_cell, z_order
from hexmeter.limits import BROADCAST_ROWS, ROWS_PER_TASK, is_small_input
from hexmeter.operators.box_search import build_levels, search
from hexmeter.operators.joins import lookup_join, salt_hot_keys
from hexmeter.operators.site_index import (
    EXACT_SEARCH,
    SearchStrategy,
    to_list_array,
    split_by_group,
)
from hexmeter.session import checkpoint, checkpoint_and_count, get_task_slots

_AXES = ("x", "y", "z")
_POSITION_COLUMNS = ("_lat", "_lon")

# Use several small tiles per task to balance the load.
_TILES_PER_TASK = 16

# Target number of patches per tile and group, reduced if the directory would exceed its size limit.
_PATCHES_PER_TILE = 64
_DIRECTORY_PATCHES = 500_000

# Target number of groups that a task searches at once when the group count is unbounded.
_GROUPS_PER_PAGE = 32

# Tolerance for last-digit differences between JVM and NumPy sines, and for the ellipsoid's slope within a box.
_ROUTING_MARGIN = 1.0001


def _build_hits_type(sites: DataFrame) -> ArrayType:
    return ArrayType(
        StructType(
            [
                StructField("distance_km", DoubleType()),
                *sites.drop("_group").schema.toNullable(),
            ]
        )
    )


def _search_broadcast(
    points: DataFrame,
    sites: pa.Table,
    hits_type: ArrayType,
    n_groups: int,
    how: SearchStrategy,
) -> DataFrame:
    if not len(sites):
        return points.withColumn("nearest", F.lit(None).cast(hits_type))
    broadcast_index = points.sparkSession.sparkContext.broadcast(how.index(sites))

    @F.arrow_udf(hits_type)
    def nearest_sites(lat: pa.Array, lon: pa.Array) -> pa.Array:
        return how.nearest(
            broadcast_index.value,
            lat,
            lon,
            np.asarray(lat.is_valid())[:, None].repeat(n_groups, axis=1),
        )

    return points.withColumn("nearest", nearest_sites(*_POSITION_COLUMNS))


def _partition_into_tiles(sites: DataFrame, n_sites: int, n_groups: int) -> DataFrame:
    """Assign each site a ``_tile`` and a ``_patch`` within it. Both are contiguous ranges of the Z-order curve."""
    sites_per_task = ROWS_PER_TASK.of(sites)
    sites_per_tile = sites_per_task / _TILES_PER_TASK
    sites_per_patch = math.ceil(
        max(sites_per_tile / _PATCHES_PER_TILE, n_sites * n_groups / _DIRECTORY_PATCHES)
    )
    sort_keys = "_curve", "lat", "lon"
    with_z_order = sites.withColumn(
        "_curve", z_order(*grid_cell("lat", "lon", FINEST_LEVEL))
    )
    partitioned = with_z_order.repartitionByRange(
        max(n_sites // sites_per_task, get_task_slots(sites.sparkSession)), *sort_keys
    )
    numbered = checkpoint(
        partitioned.sortWithinPartitions(*sort_keys).withColumn(
            "_place", F.monotonically_increasing_id()
        )
    )
    patches = numbered.withColumn(
        "_patch", F.expr(f"_place div {sites_per_patch}")
    ).drop("_curve", "_place")
    return patches.withColumn(
        "_tile", F.expr(f"_patch div {math.ceil(sites_per_tile / sites_per_patch)}")
    )


def _build_patch_directory(tiles: DataFrame, how: SearchStrategy) -> pa.Table:
    """Collect the tile, bounding box and a representative site for each patch and group."""
    vector = unit_vector(
        F.degrees(reduced_latitude("lat")) if how.ellipsoid else "lat", "lon"
    )
    bounds = [
        F.expr(f"{agg}({axis}) AS {agg}_{axis}")
        for agg in ("min", "max")
        for axis in _AXES
    ]
    patches = tiles.withColumns(dict(zip(_AXES, vector))).groupBy(
        "_group", "_tile", "_patch"
    )
    return (
        patches.agg(*bounds, F.min(F.struct(*_AXES)).alias("spot"))
        .select("*", "spot.*")
        .drop("spot")
        .toArrow()
    )


def _route_to_tiles(
    positions: DataFrame, directory: pa.Table, n_groups: int, how: SearchStrategy
) -> DataFrame:
    """Pair each position with every tile that could contain a nearest site. ``_wanted`` flags the groups to search."""
    indexes = {}
    for group, patches in split_by_group(directory):
        coords, low, high = (
            np.array([patches[prefix + axis] for axis in _AXES])
            for prefix in ("", "min_", "max_")
        )
        indexes[group] = np.asarray(patches["_tile"]), build_levels(coords, low, high)
    broadcast_indexes = positions.sparkSession.sparkContext.broadcast(indexes)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, routes = how.vectors(*batch.columns), []
            for group, (tiles, levels) in broadcast_indexes.value.items():
                nearest_patch, point_idx, patch_idx = search(
                    levels, vectors, how.norm, lambda dist: dist * _ROUTING_MARGIN
                )
                point_idx = np.append(np.arange(len(nearest_patch)), point_idx)
                patch_idx = np.append(nearest_patch, patch_idx)
                routes.append(
                    (point_idx, tiles[patch_idx], np.full(len(point_idx), group))
                )
            point_idx, tile, group = map(np.concatenate, zip(*routes))
            tiles, tile = np.unique(tile, return_inverse=True)
            pair_keys, pair_idx = np.unique(
                tile * len(batch) + point_idx, return_inverse=True
            )
            group_mask = np.zeros((len(pair_keys), n_groups), bool)
            group_mask[pair_idx, group] = True
            queries = batch.take(pair_keys % len(batch)).append_column(
                "_tile", pa.array(tiles[pair_keys // len(batch)])
            )
            yield queries.append_column(
                "_wanted",
                to_list_array(pa.array(group_mask.ravel()), *group_mask.shape),
            )

    return checkpoint(
        positions.mapInArrow(
            route, "_lat double, _lon double, _tile bigint, _wanted array<boolean>"
        )
    )


def _search_tiles(
    points: DataFrame,
    sites: DataFrame,
    n_sites: int,
    n_groups: int,
    how: SearchStrategy,
) -> DataFrame:
    points = checkpoint(points)
    tiles = _partition_into_tiles(sites, n_sites, n_groups)
    site_columns = sites.columns
    routed = _route_to_tiles(
        points.select(*_POSITION_COLUMNS).dropna().distinct(),
        _build_patch_directory(tiles, how),
        n_groups,
        how,
    )
    routed, tiles, keys = salt_hot_keys(
        routed, tiles, ["_tile"], math.ceil(ROWS_PER_TASK.of(points) / n_groups)
    )

    def search_tile(queries: pa.Table, tile: pa.Table) -> pa.Table:
        if not len(queries):
            return pa.table({})
        group_mask = np.asarray(queries["_wanted"].combine_chunks().flatten()).reshape(
            -1, n_groups
        )
        hits = how.nearest(
            how.index(tile.select(site_columns)),
            queries["_lat"],
            queries["_lon"],
            group_mask,
        )
        return queries.select(_POSITION_COLUMNS).append_column("hits", hits)

    schema = StructType(list(routed.select(*_POSITION_COLUMNS).schema)).add(
        "hits", _build_hits_type(sites)
    )
    tile_hits = (
        routed.groupBy(*keys)
        .cogroup(tiles.groupBy(*keys))
        .applyInArrow(search_tile, schema)
    )
    min_exprs = ", ".join(f"min(hits[{group}])" for group in range(n_groups))
    return lookup_join(
        points,
        tile_hits.groupBy(*_POSITION_COLUMNS).agg(
            F.expr(f"array({min_exprs}) AS nearest")
        ),
        _POSITION_COLUMNS,
    )


def with_nearest_sites(
    points: DataFrame,
    sites: DataFrame,
    groups: Sequence[str],
    lat: str = "lat",
    lon: str = "lon",
    how: SearchStrategy = EXACT_SEARCH,
) -> DataFrame:
    """Add a ``nearest`` array with ``distance_km`` and the nearest site's columns for each of ``groups``, in order.

    ``sites`` has ``group``, ``lat``, ``lon`` and any other columns; ties go to the row that sorts first. Invalid
    positions on either side never match. An entry, or the whole array, is null where there is no match.
    """
    group_idx = (
        F.array_position(
            F.lit(list(groups)).cast("array<string>"), F.col("group")
        ).cast("int")
        - 1
    )
    valid_sites = sites.filter(
        F.col("group").isin(*groups) & is_valid_position("lat", "lon")
    )
    sites = valid_sites.withColumn("_group", group_idx).drop("group")
    position = [
        F.when(is_valid_position(lat, lon), F.col(name).cast("double"))
        for name in (lat, lon)
    ]
    queries = points.withColumns(dict(zip(_POSITION_COLUMNS, position)))

    broadcast_limit = BROADCAST_ROWS.of(sites)
    collected_sites = (
        sites.limit(broadcast_limit + 1).toArrow() if is_small_input(sites) else None
    )
    if collected_sites is None or len(collected_sites) > broadcast_limit:
        sites, n_sites = checkpoint_and_count(sites.distinct())
        if n_sites > broadcast_limit:
            return _search_tiles(queries, sites, n_sites, len(groups), how).drop(
                *_POSITION_COLUMNS
            )
        collected_sites = sites.toArrow()
    return _search_broadcast(
        queries, collected_sites, _build_hits_type(sites), len(groups), how
    ).drop(*_POSITION_COLUMNS)


def with_nearest_distances(
    points: DataFrame,
    sites: DataFrame,
    columns_by_group: Mapping[str, str],
    lat: str = "lat",
    lon: str = "lon",
    how: SearchStrategy = EXACT_SEARCH,
) -> DataFrame:
    """Add the distance in km to each group's nearest site, using the column names in ``columns_by_group``."""
    matches = with_nearest_sites(
        points,
        sites.select("group", "lat", "lon"),
        list(columns_by_group),
        lat,
        lon,
        how,
    )
    distances = {
        name: F.expr(f"nearest[{index}].distance_km")
        for index, name in enumerate(columns_by_group.values())
    }
    return matches.withColumns(distances).drop("nearest")


def find_nearest_sites(
    points: DataFrame,
    sites: DataFrame,
    groups: Sequence[str],
    how: SearchStrategy = EXACT_SEARCH,
) -> DataFrame:
    """Return one row per point and ``group``, with the ``nearest`` site as a struct, or null if there is none."""
    group_names = F.lit(list(groups)).cast("array<string>")
    exploded = with_nearest_sites(points, sites, groups, how=how).select(
        "*", F.posexplode(group_names).alias("_index", "group")
    )
    return exploded.withColumn("nearest", F.get("nearest", "_index")).drop("_index")


def _search_pages(
    points: DataFrame, sites: DataFrame, n_pages: int, how: SearchStrategy
) -> DataFrame:
    """Hash groups into pages small enough for one task to index, and search each page for every shard of the points.

    A shard may be as large as a page, so site replication grows no faster than point replication. Each task yields
    its results one group at a time.
    """
    points, n_points = checkpoint_and_count(points)
    n_shards = math.ceil(
        max(
            get_task_slots(points.sparkSession) / n_pages,
            n_points / ROWS_PER_TASK.of(points),
        )
    )
    passthrough = points.drop("lat", "lon")
    passthrough_columns = passthrough.columns
    keys = ["_page", "_share"]

    def search_page(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        queries = table.filter(table["group"].is_null())
        page = table.filter(table["group"].is_valid())
        lat = queries["lat"]
        lon = queries["lon"]
        valid_mask = np.asarray(queries["lat"].is_valid())[:, None]
        if not len(queries):
            return
        for group, group_sites in split_by_group(
            page.select(["lat", "lon"]).append_column("_group", page["group"])
        ):
            index = how.index(
                group_sites.append_column(
                    "_group", pa.repeat(0, len(group_sites))
                ).drop_null()
            )
            distance_km = (
                how.nearest(index, lat, lon, valid_mask).flatten().flatten()[0]
                if index
                else pa.nulls(len(lat), "double")
            )
            result = queries.select(passthrough_columns).append_column(
                "group", pa.repeat(group, len(queries))
            )
            yield from result.append_column("distance_km", distance_km).to_batches()

    def bucket_and_replicate(
        df: DataFrame, bucket_key: str, hash_columns: Sequence[str], replica_key: str
    ) -> DataFrame:
        bucket_counts = dict(zip(keys, (n_pages, n_shards)))
        validated = df.withColumn(
            "lat", F.when(is_valid_position("lat", "lon"), F.col("lat"))
        )
        bucketed = validated.withColumn(
            bucket_key, F.pmod(F.hash(*hash_columns), F.lit(bucket_counts[bucket_key]))
        )
        return bucketed.withColumn(
            replica_key,
            F.explode(F.sequence(F.lit(0), F.lit(bucket_counts[replica_key] - 1))),
        )

    schema = (
        StructType([*passthrough.schema])
        .add("group", "string")
        .add("distance_km", "double")
    )
    paged_sites = bucket_and_replicate(sites, "_page", ["group"], "_share")
    combined = bucket_and_replicate(
        points, "_share", passthrough_columns, "_page"
    ).unionByName(paged_sites, allowMissingColumns=True)
    # Over-partition so that two of these large (page, shard) groups rarely hash to the same partition.
    return (
        combined.repartition(4 * n_pages * n_shards, *keys)
        .groupBy(*keys)
        .applyInArrow(search_page, schema)
    )


def compute_distances_to_all_groups(
    points: DataFrame, sites: DataFrame, how: SearchStrategy = EXACT_SEARCH
) -> DataFrame:
    """Return one row per point and distinct ``group``, with ``distance_km`` to its nearest site, or null if it has none.

    The points' ``lat`` and ``lon`` are dropped. The output is in long format, so the number of groups is unbounded.
    Only groups too large for one task have their names collected and use :func:`find_nearest_sites`; their number is
    at most the site count divided by the rows per task.
    """
    sites = checkpoint(
        sites.select("group", "lat", "lon").filter("`group` IS NOT NULL").distinct()
    )
    is_large = F.col("count") > ROWS_PER_TASK.of(sites)
    aggregates = (
        F.collect_list(F.when(is_large, F.col("group"))),
        F.count("*"),
        F.sum(F.when(~is_large, F.col("count"))),
    )
    large_groups, n_groups, n_small_group_sites = (
        sites.groupBy("group").count().agg(*aggregates).first()
    )
    n_pages = (
        max(
            n_groups // _GROUPS_PER_PAGE,
            (n_small_group_sites or 0) // ROWS_PER_TASK.of(sites),
        )
        + 1
    )
    small_group_distances = _search_pages(
        points, sites.filter(~F.col("group").isin(large_groups)), n_pages, how
    )
    if not large_groups:
        return small_group_distances
    large_group_distances = find_nearest_sites(
        points, sites, large_groups, how
    ).withColumn("distance_km", F.col("nearest.distance_km"))
    return small_group_distances.union(
        large_group_distances.select(*small_group_distances.columns)
    )


def downsample_sites(sites: DataFrame, tolerance_km: float) -> DataFrame:
    """Keep one site per group and voxel, so that every dropped site is within ``tolerance_km`` of a retained one."""
    voxel_size = 2 * math.sin(tolerance_km / EARTH_RADIUS_KM / 2) / math.sqrt(3)
    voxel = F.array(*[F.floor(axis / voxel_size) for axis in unit_vector("lat", "lon")])
    downsampled = (
        sites.filter(is_valid_position("lat", "lon"))
        .groupBy("group", voxel)
        .agg(F.expr("min((lat, lon)) AS site"))
    )
    return downsampled.select("group", "site.*")
