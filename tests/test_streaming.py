"""Tests that streams recover with exactly-once results from failures just before and just after a commit."""

from __future__ import annotations

from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from hexmeter import folders
from hexmeter.queries import streams
from hexmeter.queries.workspace import placed_cells
from hexmeter.sources.tables import read_table
from hexmeter.streaming import views
from hexmeter.streaming.arrivals import (
    run_available_now,
    read_file_stream,
    replay_as_stream,
)
from tests.compare import assert_rows_equal, assert_tables_equal, run_sql, to_tuples


@pytest.fixture
def interrupted(monkeypatch):
    """Provide a runner that builds and runs a job three times, failing the first two, and returns its tables."""
    original_write_json = folders.write_json
    call_counter = count(1)

    def flaky_write_json(*args):
        call_number = next(call_counter)
        if call_number != 2:
            original_write_json(*args)
        if call_number in (2, 3):
            raise OSError("stopped")

    def run_with_restarts(build_job):
        monkeypatch.setattr(folders, "write_json", flaky_write_json)
        for _ in range(2):
            with pytest.raises(StreamingQueryException, match="stopped"):
                run_available_now(build_job()[-1])
        *tables, job = build_job()
        run_available_now(job)
        return [table.read() for table in tables]

    return run_with_restarts


@pytest.fixture
def arriving(spark, small_source, tmp_path):
    return lambda name: replay_as_stream(
        spark, small_source, name, str(tmp_path / "inbox")
    )


@pytest.mark.parametrize(
    ("name", "view", "standing", "sql"),
    [
        (
            "summary_hours",
            views.activity_view,
            None,
            streams.STREAM_ACTIVITY_ROLLUP_SQL,
        ),
        (
            "summary_hours",
            views.weekly_activity_view,
            None,
            streams.STREAM_WEEKLY_ACTIVITY_SQL,
        ),
        (
            "feature_history",
            views.latest_features_view,
            None,
            streams.STREAM_LATEST_FEATURES_SQL,
        ),
        (
            "map_points",
            views.place_count_view,
            lambda *args: read_table(*args, "hex_cells"),
            streams.STREAM_POINT_COUNTS_SQL,
        ),
        (
            "poi_coordinates",
            views.distance_view,
            placed_cells,
            streams.STREAM_NEAREST_POI_SQL,
        ),
    ],
    ids=["activity", "weekly", "latest", "places", "distances"],
)
def test_views_recover_after_restarts(
    spark, small_source, tmp_path, arriving, interrupted, name, view, standing, sql
):
    inputs = [arriving(name), *([standing(spark, small_source)] if standing else [])]
    (actual,) = interrupted(lambda: view(*inputs, str(tmp_path / "view")))
    assert_tables_equal(actual, run_sql(sql, small_source))
    assert len(list(tmp_path.glob("view/_writes/[0-9]*"))) == 3


def test_single_poi_update_prunes_distant_partitions(
    spark, table, source_rows, tmp_path, monkeypatch
):
    cell_rows = ("near", 0.0, 0.0), ("far", 50.0, 90.0), ("lost", None, None)
    cells = table("hex_id string, lat double, lon double", *cell_rows)
    monkeypatch.setattr(views, "scratch_folder", lambda *_: str(tmp_path / "cells"))
    (tmp_path / "inbox").mkdir()
    poi_stream = read_file_stream(spark, f"{tmp_path}/inbox", "poi_coordinates")
    view, job = views.distance_view(poi_stream, cells, f"{tmp_path}/view")

    def ingest_pois(*positions):
        pois = [
            {"category": "bank", "poi_lat": lat, "poi_lon": lon}
            for lat, lon in positions
        ]
        source_rows("poi_coordinates", *pois).write.parquet(
            f"{tmp_path}/inbox", mode="append"
        )
        run_available_now(job)

    ingest_pois((1.0, 0.0), (50.0, 90.0))
    # Corrupt the distant cell's partition so that reading it again would fail.
    area = spark.read.parquet(f"{tmp_path}/cells").filter("hex_id = 'far'").first().area
    next(tmp_path.glob(f"cells/area={area}/*.parquet")).write_bytes(
        b"spoilt on purpose"
    )
    ingest_pois((0.0, 0.0))
    assert_rows_equal(
        view.read().select("hex_id", "dist_to_bank"),
        [("near", 0.0), ("far", 0.0), ("lost", None)],
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/view/*-batch_1").select("hex_id"), [("near",)]
    )


def test_table_directory_is_listed_once_per_batch(tmp_path, arriving, monkeypatch):
    list_calls = []
    list_names = folders.names_backwards
    monkeypatch.setattr(
        folders,
        "names_backwards",
        lambda *args: list_calls.append(args) or list_names(*args),
    )
    run_available_now(
        views.latest_features_view(arriving("feature_history"), str(tmp_path / "view"))[
            1
        ]
    )
    assert len(list_calls) == 3


def test_multi_file_table_is_replayed_in_place(spark, small_source, tmp_path):
    read_table(spark, small_source, "feature_history").repartition(6).write.parquet(
        f"{tmp_path}/feature_history.parquet"
    )
    feature_stream = replay_as_stream(
        spark, str(tmp_path), "feature_history", f"{tmp_path}/inbox"
    )
    table, job = views.latest_features_view(feature_stream, f"{tmp_path}/view")
    run_available_now(job)
    assert_tables_equal(
        table.read(), run_sql(streams.STREAM_LATEST_FEATURES_SQL, small_source)
    )
    assert table.has_batch("batch_2") and not (tmp_path / "inbox").exists()
