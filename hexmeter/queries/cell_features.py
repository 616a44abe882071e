"""Activity, density and calendar features, feature views and feature sets."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexmeter.features import activity
from hexmeter.features.cells import CellSources, source_coverage
from hexmeter.features.selection import report_selection, select_features
from hexmeter.features.store import FeatureStore
from hexmeter.features.tables import engineered_features, model_matrix
from hexmeter.functions.times import ALL_PARTS, calendar_parts, parse_instant
from hexmeter.operators.columns import replace_nan_with_null
from hexmeter.operators.statistics import with_group_statistics
from hexmeter.plans.feature_service import FeatureSetRequest, run_feature_service
from hexmeter.plans.feature_store_setup import (
    CELL_ENTITY,
    HOURLY_VIEW,
    VIEW_DESCRIPTIONS,
    set_up_feature_store,
)
from hexmeter.queries import geography
from hexmeter.queries.workspace import SNAPSHOT_DATE, load_all_cells, create_namespace
from hexmeter.schemas import ACTIVITY_TYPES, COUNT_COLUMNS, LABEL, STANDARD_CATEGORIES
from hexmeter.session import (
    checkpoint,
    map_concurrently,
    scratch_folder,
    create_small_dataframe,
)
from hexmeter.sources.tables import read_table

ACTIVITY_SUMS_SQL = ", ".join(
    f"coalesce(sum({name}) FILTER (NOT isnan({name})), 0)::{data_type} AS {name}"
    for name, data_type in ACTIVITY_TYPES.items()
)
ACTIVITY_BUCKETS_SQL = """
    work_h1 + wn_h1 AS early_morning, work_h2 + wn_h2 AS morning,
    work_h3 + wn_h3 AS afternoon, work_h4 + wn_h4 AS evening,
    work_h1 + work_h2 + work_h3 + work_h4 AS weekday_activity, wn_h1 + wn_h2 + wn_h3 + wn_h4 AS weekend_activity,
    morning + afternoon AS daytime_activity, early_morning + evening AS nighttime_activity
"""
ACTIVITY_SHARES_SQL = f"""
    {", ".join(f"{name} / (coalesce(total_hours, 0) + 1e-5) AS {ratio}" for name, ratio in activity.RATIOS.items())},
    greatest(early_morning, morning, afternoon, evening) AS peak_activity,
    coalesce(list_var_samp([early_morning, morning, afternoon, evening]), 0) AS activity_variance
"""
FILLED_COUNTS_SQL = ", ".join(
    f"coalesce({name}, 0) AS {name}" for name in COUNT_COLUMNS
)
POI_DENSITY_SQL = f"""
    coalesce(list_sum([{", ".join(COUNT_COLUMNS)}]), 0)::bigint AS total_poi,
    total_poi / nullif(coalesce(total_hours, 1) + 1, 0) AS poi_density
"""

# The six default calendar features, extracted from the UTC timestamp column t.
CALENDAR_PARTS_SQL = """
    hour(t)::int AS hour, isodow(t)::int - 1 AS day_of_week, month(t)::int AS month,
    if(isodow(t) >= 6, 1, 0) AS is_weekend, quarter(t)::int AS quarter, day(t)::int AS day_of_month
"""


def hourly_activity_view(spark: SparkSession, source: str) -> DataFrame:
    """Sum the device activity reports by cell."""
    return activity.aggregate_activity_by_cell(
        read_table(spark, source, "summary_hours")
    )


HOURLY_ACTIVITY_VIEW_SQL = f"""
    SELECT hex_id, {ACTIVITY_SUMS_SQL} FROM summary_hours WHERE hex_id IS NOT NULL GROUP BY hex_id
"""


def activity_profile(spark: SparkSession, source: str) -> DataFrame:
    """Compute each cell's device hours by time of day and weekday/weekend, with their ratios, peak and variance."""
    hours = activity.aggregate_activity_by_cell(
        read_table(spark, source, "summary_hours"), activity.HOUR_COLUMNS
    )
    buckets = activity.with_activity_buckets(
        load_all_cells(spark, source).join(hours, "hex_id", "left")
    )
    return activity.with_activity_ratios(
        buckets.selectExpr("hex_id", "has_activity", "total_hours", *activity.BUCKETS)
    )


ACTIVITY_PROFILE_SQL = f"""
    SELECT hex_id, (total_hours IS NOT NULL)::int AS has_activity, coalesce(total_hours, 0) + 1e-5 AS total_hours,
           {ACTIVITY_BUCKETS_SQL}, {ACTIVITY_SHARES_SQL}
    FROM ({geography.CELLS_SQL}) LEFT JOIN ({HOURLY_ACTIVITY_VIEW_SQL}) USING (hex_id)
"""


def poi_density_features(spark: SparkSession, source: str) -> DataFrame:
    """Return each cell's POI counts, total POI count and POIs per device hour."""
    hours = activity.aggregate_activity_by_cell(
        read_table(spark, source, "summary_hours"), ["total_hours"]
    )
    cells = load_all_cells(spark, source).join(hours, "hex_id", "left")
    features = activity.with_poi_density(
        cells.join(read_table(spark, source, "poi_counts"), "hex_id", "left")
    )
    return features.selectExpr(
        "hex_id", "missing_external", *COUNT_COLUMNS, "total_poi", "poi_density"
    )


POI_DENSITY_FEATURES_SQL = f"""
    SELECT hex_id, (bank IS NULL)::int AS missing_external, {FILLED_COUNTS_SQL}, {POI_DENSITY_SQL}
    FROM ({geography.CELLS_SQL}) LEFT JOIN poi_counts USING (hex_id)
    LEFT JOIN ({HOURLY_ACTIVITY_VIEW_SQL}) USING (hex_id)
"""


def _build_engineered_features(
    spark: SparkSession, source: str, with_test: bool = True
) -> DataFrame:
    sources = CellSources.read(spark, source)
    selected_sources = (
        sources if with_test else replace(sources, test=sources.train.limit(0))
    )
    return engineered_features(
        selected_sources, read_table(spark, source, "poi_coordinates")
    )


def cell_feature_engineering(spark: SparkSession, source: str) -> DataFrame:
    """Build the model study's activity, distance, density and region features for every train and test row."""
    return _build_engineered_features(spark, source)


CELL_FEATURE_ENGINEERING_SQL = f"""
    SELECT dataset, hex_id, if(isnan(cost_of_living), NULL, cost_of_living) AS cost_of_living,
           {", ".join(activity.HOUR_COLUMNS)},
           (total_hours IS NOT NULL)::int AS has_activity, 1 - has_activity AS missing, {ACTIVITY_BUCKETS_SQL},
           {", ".join(f"round_even(dist_to_{name}, 2) AS dis_to_{name}" for name in STANDARD_CATEGORIES)},
           {FILLED_COUNTS_SQL}, (bank IS NULL)::int AS missing_external, {POI_DENSITY_SQL}, {geography.REGION_FLAGS_SQL}
    FROM (SELECT 'train' AS dataset, * FROM train_cells UNION ALL SELECT 'test', * FROM test_cells)
    LEFT JOIN ({HOURLY_ACTIVITY_VIEW_SQL}) USING (hex_id)
    LEFT JOIN ({geography.DISTANCE_FEATURE_VIEW_SQL}) USING (hex_id)
    LEFT JOIN poi_counts USING (hex_id)
"""


def model_matrix_preprocessing(spark: SparkSession, source: str) -> DataFrame:
    """Build the model matrix: engineered features plus ratios and distance aggregates, imputed with train medians."""
    return model_matrix(_build_engineered_features(spark, source))[0]


MODEL_MATRIX_PREPROCESSING_SQL = f"""
    WITH derived AS (
        SELECT * REPLACE (coalesce(total_hours, 0) + 1e-5 AS total_hours), {ACTIVITY_SHARES_SQL},
               list_avg([*COLUMNS('^dis_to_')]) AS avg_distance_to_poi,
               list_min([*COLUMNS('^dis_to_')]) AS min_distance_to_poi
        FROM ({CELL_FEATURE_ENGINEERING_SQL}))
    SELECT dataset, hex_id, cost_of_living,
           coalesce(COLUMNS(* EXCLUDE (dataset, hex_id, cost_of_living))::double,
                    median(COLUMNS(* EXCLUDE (dataset, hex_id, cost_of_living))) FILTER (dataset = 'train') OVER ())
    FROM derived
"""


def feature_selection(spark: SparkSession, source: str) -> DataFrame:
    """Select model matrix features by variance and label correlation, and rank them by correlation."""
    matrix, medians = model_matrix(
        _build_engineered_features(spark, source, with_test=False)
    )
    selection = checkpoint(select_features(matrix, list(medians), LABEL))
    report_selection(selection)
    return selection


FEATURE_SELECTION_SQL = f"""
    WITH profile AS (
        SELECT feature, var_samp(value) AS variance,
               if(variance >= 1e-6 AND min(label) < max(label), corr(value, label), NULL) AS correlation
        FROM (SELECT * EXCLUDE (dataset, hex_id) RENAME (cost_of_living AS label)
              FROM ({MODEL_MATRIX_PREPROCESSING_SQL}) WHERE dataset = 'train' AND cost_of_living IS NOT NULL
              UNION ALL BY NAME SELECT NULL AS label)
        UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE label))) GROUP BY feature),
    ranked AS (
        SELECT *, coalesce(abs(correlation) > 0, false) AS passes,
               count(*) FILTER (abs(correlation) > 0) OVER () < 5 AS fallback,
               row_number() OVER (ORDER BY round(correlation, 9) DESC NULLS LAST, feature) AS place FROM profile)
    SELECT feature, variance, correlation, if(correlation IS NULL, NULL, place::int) AS correlation_rank,
           if(fallback, feature IN {[*activity.HOUR_COLUMNS, *activity.BUCKETS]}
                        OR feature IN ('has_activity', 'missing', 'dis_to_supermarket'), passes) AS selected, fallback
    FROM ranked
"""


def cell_source_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Count each dataset's rows, invalid ids and cells missing a centre, activity or POI counts before a refresh."""
    return source_coverage(CellSources.read(spark, source))


CELL_SOURCE_COVERAGE_SQL = " UNION ALL ".join(f"""
    SELECT '{dataset}' AS dataset, count(*) AS row_count, count(*) - count(hex_id) AS null_id_rows,
           count(if(isnan(cost_of_living), NULL, cost_of_living)) AS labelled_rows, count(DISTINCT hex_id) AS cells,
           count(DISTINCT hex_id) FILTER (copies > 1) AS repeated_cells,
           count(DISTINCT hex_id) FILTER (NOT {geography.WELL_FORMED_SQL}) AS malformed_cells,
           cells - count(DISTINCT hex_id) FILTER (hex_id IN (SELECT hex_id FROM hex_cells)) AS without_centre,
           cells - count(DISTINCT hex_id) FILTER (hex_id IN (SELECT hex_id FROM summary_hours)) AS without_activity,
           cells - count(DISTINCT hex_id) FILTER (hex_id IN (SELECT hex_id FROM poi_counts)) AS without_counts,
           count(DISTINCT hex_id) FILTER (hex_id IN (SELECT hex_id FROM {other}_cells)) AS in_both
    FROM (SELECT *, count(*) OVER (PARTITION BY hex_id) AS copies FROM {dataset}_cells)
    """ for dataset, other in (("train", "test"), ("test", "train")))


def temporal_parts(spark: SparkSession, source: str) -> DataFrame:
    """Extract all nine calendar features from each activity report's timestamp."""
    reports = read_table(spark, source, "summary_hours").select(
        "row_index", "observed_at"
    )
    return reports.withColumns(calendar_parts("observed_at", ALL_PARTS))


TEMPORAL_PARTS_SQL = f"""
    SELECT row_index, observed_at, {CALENDAR_PARTS_SQL}, week(t)::int AS week_of_year,
           if(day(t) = 1, 1, 0) AS is_month_start, if(t::date = last_day(t), 1, 0) AS is_month_end
    FROM (SELECT *, make_timestamp(epoch_us(observed_at)) AS t FROM summary_hours)
"""


def text_timestamp_parts(spark: SparkSession, source: str) -> DataFrame:
    """Parse each map point's last-edit time from mixed-format strings and add the six default calendar features."""
    edits = read_table(spark, source, "map_points").select(
        "point_id", parse_instant("edited").alias("edited_at")
    )
    return edits.withColumns(calendar_parts("edited_at"))


TEXT_TIMESTAMP_PARTS_SQL = rf"""
    SELECT point_id, t AT TIME ZONE 'UTC' AS edited_at, {CALENDAR_PARTS_SQL}
    FROM (SELECT point_id, CASE
            WHEN regexp_full_match(edited, '\d\d\d\d-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]\d\d:\d\d)?)?')
            THEN try_cast(edited[1:19] AS timestamp) - to_minutes(if(length(edited) < 25, 0,
                 if(edited[20] = '-', -1, 1) * (try_cast(edited[21:22] AS int) * 60 + try_cast(edited[24:25] AS int))))
          END AS t FROM map_points)
"""


def group_statistics(spark: SparkSession, source: str) -> DataFrame:
    """Add the per-cell mean, standard deviation, min, max and count of ``total_hours`` to each activity report."""
    reports = replace_nan_with_null(
        read_table(spark, source, "summary_hours").select(
            "row_index", "hex_id", "total_hours"
        )
    )
    return with_group_statistics(reports, ["hex_id"], "total_hours")


GROUP_STATISTICS_SQL = """
    WITH reports AS (
        SELECT row_index, hex_id, if(isnan(total_hours), NULL, total_hours) AS total_hours FROM summary_hours)
    FROM reports LEFT JOIN (
        SELECT hex_id, avg(total_hours) AS total_hours_mean_by_hex_id,
               stddev_samp(total_hours) AS total_hours_std_by_hex_id, min(total_hours) AS total_hours_min_by_hex_id,
               max(total_hours) AS total_hours_max_by_hex_id, count(total_hours) AS total_hours_count_by_hex_id
        FROM reports GROUP BY hex_id) USING (hex_id)
"""


def feature_view_versions(spark: SparkSession, source: str) -> DataFrame:
    """Publish the hourly view as of the snapshot date (v1) and in full (v2), and read both back from the store."""
    reports = read_table(spark, source, "summary_hours")
    store = FeatureStore(spark, scratch_folder(spark, "store"))
    versions = {
        "v1": reports.filter(F.col("loaded_at") <= SNAPSHOT_DATE),
        "v2": reports,
    }
    store.register_entity(CELL_ENTITY, ["hex_id"])

    def publish_version(version: str) -> DataFrame:
        cell_activity = activity.aggregate_activity_by_cell(versions[version])
        store.register_view(
            HOURLY_VIEW,
            version,
            CELL_ENTITY,
            cell_activity,
            VIEW_DESCRIPTIONS[HOURLY_VIEW],
        )
        return store.read_view(HOURLY_VIEW, version).selectExpr(
            f"'{version}' AS view_version", "*"
        )

    v1_df, v2_df = map_concurrently(spark, publish_version, versions)
    return v1_df.union(v2_df)


FEATURE_VIEW_VERSIONS_SQL = f"""
    SELECT 'v1' AS view_version, hex_id, {ACTIVITY_SUMS_SQL}
    FROM summary_hours WHERE hex_id IS NOT NULL AND loaded_at <= '{SNAPSHOT_DATE}' GROUP BY hex_id
    UNION ALL SELECT 'v2', * FROM ({HOURLY_ACTIVITY_VIEW_SQL})
"""


def feature_store_setup(spark: SparkSession, source: str) -> DataFrame:
    """Register the cell entity and its three views in a new store, and return the labelled dataset built from them."""
    store = FeatureStore(spark, scratch_folder(spark, "store"))
    return set_up_feature_store(
        store,
        CellSources.read(spark, source),
        read_table(spark, source, "poi_coordinates"),
    )


FEATURE_STORE_SETUP_SQL = f"""
    FROM (SELECT hex_id, if(isnan(cost_of_living), NULL, cost_of_living) AS cost_of_living FROM train_cells)
    LEFT JOIN ({geography.DISTANCE_FEATURE_VIEW_SQL}) USING (hex_id)
    LEFT JOIN ({HOURLY_ACTIVITY_VIEW_SQL}) USING (hex_id)
    LEFT JOIN poi_counts USING (hex_id)
"""

_HISTORY_FEATURES = FeatureSetRequest(
    source_table="feature_history",
    output_table="feature_set",
    features=("total_hours", "bank", "hour", "dist_to_hospital"),
    target=LABEL,
    time_column="refreshed_at",
    lat_column="lat",
    lon_column="lon",
)


def feature_service_run(spark: SparkSession, source: str) -> DataFrame:
    """Build a zero-filled feature set from the history: calendar features, two POI distances and two measures."""
    distance_columns = "dist_to_hospital", "dist_to_bus_station"
    features = (
        "row_id",
        *_HISTORY_FEATURES.time_parts,
        *distance_columns,
        "TOTAL_HOURS",
        "Bank",
        "floor_area",
    )
    request = replace(
        _HISTORY_FEATURES, features=features, poi_categories=("hospital", "bus station")
    )
    output = create_namespace(spark, "feature_sets")
    report = run_feature_service(source, output, request)
    if report.errors:
        raise RuntimeError("; ".join(report.errors))
    return output.read(request.output_table)


FEATURE_SERVICE_RUN_SQL = f"""
    WITH nearest AS (
        SELECT row_id, min({geography.HAVERSINE_SQL}) FILTER (category = 'hospital') AS hospital,
               min({geography.HAVERSINE_SQL}) FILTER (category = 'bus station') AS bus_station
        FROM feature_history a, (SELECT category, poi_lat AS lat, poi_lon AS lon FROM poi_coordinates) b
        WHERE category IN ('hospital', 'bus station')
          AND abs(a.lat) <= 90 AND abs(a.lon) <= 180 AND abs(b.lat) <= 90 AND abs(b.lon) <= 180
        GROUP BY row_id)
    SELECT row_id, {CALENDAR_PARTS_SQL}, coalesce(hospital, 0) AS dist_to_hospital,
           coalesce(bus_station, 0) AS dist_to_bus_station,
           coalesce(if(isnan(total_hours), NULL, total_hours), 0) AS total_hours,
           coalesce(bank, 0) AS bank, now() AS created_at, if(isnan(cost_of_living), NULL, cost_of_living) AS _target
    FROM (SELECT *, make_timestamp(epoch_us(refreshed_at)) AS t FROM feature_history) LEFT JOIN nearest USING (row_id)
"""


def feature_service_status(spark: SparkSession, source: str) -> DataFrame:
    """Return the status of five feature-set requests: full, minimal, and three with an unknown column or table."""
    overrides = {
        "full": {},
        "plain": {"time_column": None, "lat_column": None, "lon_column": None},
        "bad_time": {"time_column": "unknown_time"},
        "bad_position": {"lat_column": "unknown_lat"},
        "bad_source": {"source_table": "unknown_table"},
    }
    output = create_namespace(spark, "feature_sets")

    def run_request(name: str) -> tuple:
        report = run_feature_service(
            source,
            output,
            replace(_HISTORY_FEATURES, output_table=name, **overrides[name]),
        )
        return (
            name,
            report.status,
            report.steps_completed,
            len(report.errors),
            report.feature_count,
            report.row_count,
        )

    schema = """
        request string, status string, steps_completed array<string>,
        error_count int, feature_count int, row_count bigint
    """
    return create_small_dataframe(
        spark, map_concurrently(spark, run_request, overrides), schema
    )
