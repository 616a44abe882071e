from __future__ import annotations

import json
from dataclasses import replace
from datetime import UTC, datetime

import pytest

from hexmeter.features.store import FeatureStore
from hexmeter.learning.learners import RANDOM_FOREST
from hexmeter.plans.training_run import run_training, train_from_view
from hexmeter.registry.requests import TrainingRequest, validate_requests
from hexmeter.registry.training_log import TrainingLog
from hexmeter.schemas import MEASURE_COLUMNS
from hexmeter.sources.tables import read_table
from tests.compare import assert_rows_equal, to_tuples

REQUEST = TrainingRequest(
    datetime(2026, 3, 4),
    "a/model",
    target_column="COST_OF_LIVING",
    hyperparameters={"n_estimators": 4},
)


def january_timestamp(day):
    return datetime(2026, 1, day, tzinfo=UTC)


@pytest.fixture
def training_log(spark, tmp_path):
    return TrainingLog(spark, str(tmp_path / "log"))


@pytest.mark.parametrize(
    "broken",
    [
        {"snapshot_date": "2026-02-30T00:00:00", "model_name": 7},
        {"test_size": 1.5, "random_state": 4.0, "target_column": None},
        {"test_size": "0.2", "random_state": True, "enable_hyperparameter_tuning": 1},
    ],
)
def test_single_and_logged_requests_report_same_invalid_fields(source_rows, broken):
    request_json = json.dumps(json.loads(REQUEST.to_json()) | broken)
    log_df = source_rows("model_training_log", {"training_parameters": request_json})
    assert validate_requests(log_df).first().invalid_fields == sorted(broken)
    with pytest.raises(ValueError) as exc_info:
        TrainingRequest.from_json(request_json)
    assert str(sorted(broken)) in str(exc_info.value)
    assert TrainingRequest.from_json(REQUEST.to_json()) == REQUEST


def test_training_log_entries_are_immutable(training_log, source_rows):
    training_log.append(
        source_rows(
            "model_training_log",
            {"uuid": "a", "metrics": '{"rmse": 1}'},
            {"uuid": "b", "metrics": "cut {"},
        )
    )
    training_log.append(
        source_rows(
            "model_training_log",
            {"uuid": "a", "metrics": '{"rmse": 2}'},
            {"uuid": "c"},
            {"uuid": "c"},
        )
    )
    assert dict(training_log.read().dtypes)["metrics"] == "variant"
    assert_rows_equal(
        training_log.read().selectExpr("uuid", "to_json(metrics)"),
        [("a", '{"rmse":1}'), ("b", '"cut {"'), ("c", None)],
    )
