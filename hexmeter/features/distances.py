"""Distances from cells, or any rows with coordinates, to points of interest (POIs)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexmeter.functions.geo import is_valid_position
from hexmeter.functions.numeric import row_mean, row_min
from hexmeter.operators.columns import get_columns_with_prefix
from hexmeter.operators.nearest import (
    compute_distances_to_all_groups,
    find_nearest_sites,
    downsample_sites,
    with_nearest_distances,
)
from hexmeter.operators.ordered import with_running_totals
from hexmeter.operators.site_index import EXACT_SEARCH, SearchStrategy
from hexmeter.schemas import STANDARD_CATEGORIES, quoted
from hexmeter.session import checkpoint

# Sentinel distance used in long-format tables for a category with no valid coordinates.
NO_POI_KM = 999999.0

# Column prefixes for exact distances and for the model study's distances, which are rounded to two decimals.
DISTANCE_PREFIX = "dist_to_"
ROUNDED_PREFIX = "dis_to_"


def _round_km_expr(km: str) -> str:
    # Round half to even without ``bround``, whose decimal string conversion would cost more than the search itself.
    return f"rint({km} * 100) / 100"


def pois_to_sites(pois: DataFrame) -> DataFrame:
    return pois.selectExpr("category AS `group`", "poi_lat AS lat", "poi_lon AS lon")


def distance_name(category: str) -> str:
    return DISTANCE_PREFIX + category.lower().replace(" ", "_")


def with_poi_distances(
    df: DataFrame,
    pois: DataFrame,
    categories: Sequence[str] = STANDARD_CATEGORIES,
    lat: str = "lat",
    lon: str = "lon",
) -> DataFrame:
    """Add ``dist_to_<category>``, the great-circle distance in km to the nearest POI of each category.

    The distance is null if the row has no coordinates or the category has no POI.
    """
    return with_nearest_distances(
        df,
        pois_to_sites(pois),
        {name: distance_name(name) for name in categories},
        lat,
        lon,
    )


def with_rounded_distances(
    df: DataFrame, sites: DataFrame, groups: Sequence[str]
) -> DataFrame:
    """Add ``dis_to_<group>``, the great-circle distance in km to the nearest site of each group.

    ``sites`` has columns ``group``, ``lat`` and ``lon``. Distances are rounded half to even to two decimals, and are
    null if the row has no coordinates or the group has no site.
    """
    columns = {group: ROUNDED_PREFIX + group for group in groups}
    rounded = {name: F.expr(_round_km_expr(quoted(name))) for name in columns.values()}
    return with_nearest_distances(df, sites, columns).withColumns(rounded)


def with_distance_summary(df: DataFrame) -> DataFrame:
    """Add the row-wise mean and minimum of the ``dis_to_`` columns."""
    distance_columns = [
        quoted(name) for name in get_columns_with_prefix(df, ROUNDED_PREFIX)
    ]
    return df.withColumns(
        {
            "avg_distance_to_poi": row_mean(distance_columns),
            "min_distance_to_poi": row_min(distance_columns),
        }
    )


def distances_by_category(
    cells: DataFrame,
    pois: DataFrame,
    categories: Sequence[str] | None = None,
    strategy: SearchStrategy = EXACT_SEARCH,
) -> DataFrame:
    """Return one row per cell and ``category`` (all by default), with ``distance_km`` rounded to two decimals."""
    if categories is None:
        distances = compute_distances_to_all_groups(
            cells, pois_to_sites(pois), strategy
        )
    else:
        distances = find_nearest_sites(
            cells, pois_to_sites(pois), categories, strategy
        ).select("*", "nearest.distance_km")
    return distances.selectExpr(
        "hex_id",
        "`group` AS category",
        f"'{DISTANCE_PREFIX}' || replace(lower(`group`), ' ', '_') AS feature_name",
        f"coalesce({_round_km_expr('distance_km')}, {NO_POI_KM}D) AS distance_km",
    )


def find_approx_nearest_pois(
    cells: DataFrame,
    pois: DataFrame,
    categories: Sequence[str] = STANDARD_CATEGORIES,
    rel_tol: float = 0.05,
    abs_tol_km: float = 0.1,
) -> DataFrame:
    """For each cell and category, find a POI within ``1 + rel_tol`` times the nearest distance, plus ``abs_tol_km``.

    Dense POIs are downsampled before the shuffle, so the search scales with the area covered, not the POI count.
    """
    sites = downsample_sites(
        pois_to_sites(pois.filter(F.col("category").isin(*categories))),
        abs_tol_km / (1 + rel_tol),
    )
    return find_nearest_sites(
        cells, checkpoint(sites), categories, SearchStrategy(slack=rel_tol)
    ).selectExpr(
        "hex_id",
        "`group` AS category",
        "nearest.lat AS poi_lat",
        "nearest.lon AS poi_lon",
        "nearest.distance_km",
    )


def summarise_categories(pois: DataFrame) -> DataFrame:
    """Count rows, valid rows and distinct positions per category, and add its size rank and cumulative row share."""
    is_valid = is_valid_position("poi_lat", "poi_lon")
    position_counts = pois.groupBy(
        "category", F.when(is_valid, F.struct("poi_lat", "poi_lon")).alias("position")
    ).count()
    category_counts = position_counts.groupBy("category").agg(
        F.sum("count").alias("poi_rows"),
        F.expr("sum(if(position IS NULL, 0, count)) AS valid_rows"),
        F.count("position").alias("distinct_positions"),
    )
    with_sort_keys = category_counts.selectExpr(
        "*", "-poi_rows AS _smaller", "category IS NULL AS _unnamed"
    )
    totals = {"size_rank": F.lit(1), "_through": "poi_rows"}
    ranked = with_running_totals(
        with_sort_keys, [], ["_smaller", "_unnamed", "category"], totals
    )
    share = F.col("_through") / F.col("_through_overall")
    return ranked.select(
        *category_counts.columns,
        F.col("size_rank").cast("int"),
        share.alias("cumulative_share"),
    )
