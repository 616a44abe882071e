"""Tests for batch job reports, side outputs and the job CLI."""

from __future__ import annotations

import json
import shutil
from dataclasses import replace
from datetime import date

import pytest

from hexmeter.cli import main
from hexmeter.plans.feature_service import FeatureSetRequest, run_feature_service
from hexmeter.queries.cell_features import feature_service_status
from hexmeter.queries.workspace import create_stage
from hexmeter.sources.tables import read_table
from tests.compare import assert_rows_equal, to_tuples


def run_job(job, **options):
    main(
        [
            job,
            *[f"--{name.replace('_', '-')}={value}" for name, value in options.items()],
        ]
    )


def test_feature_service_statuses(spark, small_source):
    row_count = read_table(spark, small_source, "feature_history").count()
    load, temporal, distance, *final_steps = (
        "data_loading",
        "temporal_features",
        "distance_features",
        "prepare_features",
        "save",
    )
    assert_rows_equal(
        feature_service_status(spark, small_source),
        [
            (
                "full",
                "completed",
                [load, temporal, distance, *final_steps],
                0,
                4,
                row_count,
            ),
            ("plain", "completed", [load, *final_steps], 0, 2, row_count),
            (
                "bad_time",
                "completed_with_errors",
                [load, distance, *final_steps],
                1,
                3,
                row_count,
            ),
            (
                "bad_position",
                "completed_with_errors",
                [load, temporal, *final_steps],
                1,
                3,
                row_count,
            ),
            ("bad_source", "failed", [], 1, None, None),
        ],
    )


def test_feature_service_reports_failed_step_and_saves_remaining_features(
    table, namespace
):
    database = namespace()
    database.replace(
        "visits",
        table(
            "Day date, text string, size double",
            (date(2026, 3, 1), "soon", float("nan")),
        ),
    )
    request = FeatureSetRequest(
        "visits", "saved", ["SIZE", "hour", "month"], time_column="text"
    )
    failed_report = run_feature_service(
        database.name, database, replace(request, target="absent")
    )
    assert (failed_report.status, database.tables()) == ("failed", ["visits"])
    report = run_feature_service(database.name, database, request)
    assert report.errors[0].startswith(
        "temporal_features failed"
    ) and report.unknown_features == ["hour", "month"]
    assert (
        run_feature_service(
            database.name, database, replace(request, time_column="DAY")
        ).status
        == "completed"
    )
    assert_rows_equal(database.read("saved").drop("created_at"), [(0.0, 0, 3)])


def test_cli_runs_end_to_end_from_ingestion_to_scoring(
    spark, small_source, namespace, tmp_path
):
    features_db = namespace().name
    registry = tmp_path / "registry"
    store = tmp_path / "store"
    run_job(
        "ingest-and-refresh",
        source=small_source,
        stage=create_stage(spark, small_source).folder,
        raw=namespace().name,
        features=features_db,
    )
    run_job("feature-store", source=small_source, store=store)
    request = {
        "snapshot_date": "2026-03-04T00:00:00",
        "model_name": "m",
        "feature_view_name": "train_ds",
    }
    request |= {
        "target_column": "cost_of_living",
        "hyperparameters": {"n_estimators": 3},
    }
    run_job(
        "train",
        source=store,
        dataset_version="v1",
        request=json.dumps(request),
        registry=registry,
    )
    view_request = json.dumps(
        request | {"feature_view_name": "training_features", "model_name": "other"}
    )
    run_job(
        "train",
        source=store,
        view_version="v1",
        request=view_request,
        registry=registry,
    )
    run_job("promote", registry=registry)
    run_job(
        "score",
        source=features_db,
        table="test_features",
        registry=registry,
        model="m",
        output=tmp_path / "scores",
    )
    scores_df = spark.read.csv(f"{tmp_path}/scores/*", header=True)
    assert (
        scores_df.filter("cost_of_living IS NOT NULL").count()
        == spark.table(f"{features_db}.test_features").count()
        > 0
    )
    with pytest.raises(SystemExit, match="unknown query"):
        run_job("query", name="absent", source=small_source)
