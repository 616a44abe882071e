"""Streaming queries. Each backfills from a full source table and returns its output table once caught up."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from hexmeter import folders
from hexmeter.learning.examples import TrainingDataset
from hexmeter.learning.learners import RANDOM_FOREST
from hexmeter.learning.models import Model
from hexmeter.queries import cell_features, geography, history, places
from hexmeter.queries.workspace import (
    SNAPSHOT_DATE,
    create_stage,
    placed_cells,
    save_and_reload_model,
    load_snapshot_cells,
)
from hexmeter.schemas import CSV_FOLDER_TYPES, MEASURE_COLUMNS
from hexmeter.session import scratch_folder
from hexmeter.sources.stored import StoredTable
from hexmeter.sources.tables import read_table
from hexmeter.streaming import appends, views
from hexmeter.streaming.arrivals import (
    FILES_PER_BATCH,
    REPLAY_BATCHES,
    run_available_now,
    replay_as_stream,
)


def _replay_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    return replay_as_stream(spark, source, table, scratch_folder(spark, "inbox"))


def _run_and_read(table: StoredTable, job: DataStreamWriter) -> DataFrame:
    run_available_now(job)
    return table.read()


def stream_activity_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Incrementally update the per-cell activity view as reports arrive."""
    return _run_and_read(
        *views.activity_view(
            _replay_table(spark, source, "summary_hours"),
            scratch_folder(spark, "activity"),
        )
    )


STREAM_ACTIVITY_ROLLUP_SQL = f"""
    SELECT hex_id, {cell_features.ACTIVITY_SUMS_SQL}, count(*) AS report_count, max(loaded_at) AS last_loaded_at
    FROM summary_hours WHERE hex_id IS NOT NULL GROUP BY hex_id
"""


def stream_weekly_activity(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate weekly activity per cell, updating earlier weeks with late-arriving reports."""
    reports = _replay_table(spark, source, "summary_hours")
    return _run_and_read(
        *views.weekly_activity_view(reports, scratch_folder(spark, "weeks"))
    )


STREAM_WEEKLY_ACTIVITY_SQL = f"""
    SELECT hex_id, week_start, report_count, total_hours, work_h1 + work_h2 + work_h3 + work_h4 AS weekday_activity,
           wn_h1 + wn_h2 + wn_h3 + wn_h4 AS weekend_activity
    FROM (SELECT hex_id, date_trunc('week', observed_at AT TIME ZONE 'UTC')::timestamp AT TIME ZONE 'UTC' AS week_start,
                 count(*) AS report_count, {cell_features.ACTIVITY_SUMS_SQL}
          FROM summary_hours WHERE hex_id IS NOT NULL AND observed_at IS NOT NULL GROUP BY 1, 2)
"""


def stream_latest_features(spark: SparkSession, source: str) -> DataFrame:
    """Maintain the latest feature row for each cell, handling out-of-order refreshes."""
    refreshes = _replay_table(spark, source, "feature_history")
    return _run_and_read(
        *views.latest_features_view(refreshes, scratch_folder(spark, "latest"))
    )


STREAM_LATEST_FEATURES_SQL = f"""
    FROM ({history.HISTORY_WITHOUT_NAN_SQL}) WHERE hex_id IS NOT NULL QUALIFY {history.NEWEST_ROW_SQL}
"""


def stream_point_counts(spark: SparkSession, source: str) -> DataFrame:
    """Incrementally update each cell's place counts for the 13 categories as map points arrive."""
    points = _replay_table(spark, source, "map_points")
    centres = read_table(spark, source, "hex_cells")
    return _run_and_read(
        *views.place_count_view(points, centres, scratch_folder(spark, "place_counts"))
    )


STREAM_POINT_COUNTS_SQL = f"""
    SELECT hex_id, sum(COLUMNS(* EXCLUDE (point_id, lat, lon, hex_id)))::bigint
    FROM (FROM ({places.POINT_CELL_ASSIGNMENT_SQL}) JOIN ({places.POINT_CATEGORY_FLAGS_SQL}) USING (point_id))
    WHERE hex_id IS NOT NULL GROUP BY hex_id
"""


def stream_nearest_poi(spark: SparkSession, source: str) -> DataFrame:
    """Incrementally update the nearest-POI distance view as new POIs arrive."""
    pois = _replay_table(spark, source, "poi_coordinates")
    cells = placed_cells(spark, source)
    return _run_and_read(
        *views.distance_view(pois, cells, scratch_folder(spark, "distances"))
    )


STREAM_NEAREST_POI_SQL = f"""
    SELECT * EXCLUDE (lat, lon) FROM ({geography.DISTANCE_FEATURE_VIEW_SQL}) WHERE lat IS NOT NULL
"""


def stream_stage_load(spark: SparkSession, source: str) -> DataFrame:
    """Load each staged label file into the raw training table exactly once, as it arrives."""
    stage = create_stage(spark, source, "train")
    file_count = max(folders.count_files(spark, stage.folder), 1)
    files_per_batch = min(math.ceil(file_count / REPLAY_BATCHES), FILES_PER_BATCH)
    folder = scratch_folder(spark, "train")
    table, _, job = appends.build_stage_load_job(
        stage, "train", CSV_FOLDER_TYPES["train"], folder, files_per_batch
    )
    return _run_and_read(table, job)


def stream_cell_scoring(spark: SparkSession, source: str) -> DataFrame:
    """Score feature rows refreshed after the snapshot date as they arrive, using a forest trained on that snapshot."""
    model = save_and_reload_model(
        spark,
        Model.train(
            TrainingDataset(load_snapshot_cells(spark, source), MEASURE_COLUMNS),
            RANDOM_FOREST,
        ),
    )
    refreshes = _replay_table(spark, source, "feature_history").filter(
        F.col("refreshed_at") > SNAPSHOT_DATE
    )
    return _run_and_read(
        *appends.build_scoring_job(refreshes, model, scratch_folder(spark, "scores"))
    )
