"""Scheduled training: fit a random forest on a feature snapshot, compare it with the champion, register and log it."""

from __future__ import annotations

import fnmatch
import json
import logging
import math
import time
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, Row

from hexmeter import folders
from hexmeter.evaluation.metrics import overall_metrics
from hexmeter.features.distances import DISTANCE_PREFIX
from hexmeter.features.snapshots import get_snapshot_as_of
from hexmeter.features.store import FeatureStore
from hexmeter.learning.examples import HOLDOUT, NEVER_HELD_OUT, TrainingDataset
from hexmeter.learning.learners import (
    FOREST_DEFAULTS,
    FOREST_GRID,
    RANDOM_FOREST,
    Learner,
)
from hexmeter.learning.models import Model
from hexmeter.learning.splits import NUM_FOLDS
from hexmeter.learning.tuning import DEFAULT_SCORING, Run, grid_search, run_records
from hexmeter.operators.columns import (
    drop_columns,
    lower_case_columns,
    get_numeric_columns,
    require_column,
)
from hexmeter.registry.comparison import compare_metrics
from hexmeter.registry.requests import TrainingRequest
from hexmeter.registry.store import ModelRegistry
from hexmeter.registry.training_log import TrainingLog
from hexmeter.session import run_concurrently, create_small_dataframe
from hexmeter.sources.tables import format_current_timestamp

log = logging.getLogger(__name__)

# Glob patterns for numeric columns that identify or locate a cell and are excluded from the features.
INFORMATIONAL_COLUMNS = ("row_id", "lat", "lon", f"{DISTANCE_PREFIX}*")


@dataclass(frozen=True)
class TrainingRun:
    """The metadata and metrics of a training run; ``decision`` is the result of :func:`compare_metrics`."""

    uuid: str
    run_name: str
    version_name: str
    champion_version: str | None
    learner: Learner
    features: list[str]
    labelled_rows: int
    holdout_rows: int
    metrics: dict[str, float | None]
    champion_metrics: dict[str, float]
    decision: dict[str, Any]
    seconds: float
    reused: bool = False


def _make_version_name(run_id: uuid.UUID) -> str:
    return f"v_{run_id.hex[:12]}"


def _get_finite_fields(champion: Row | None, struct_name: str) -> dict[str, float]:
    values = (
        champion[struct_name].asDict() if champion and champion[struct_name] else {}
    )
    return {
        key: value
        for key, value in values.items()
        if value is not None and math.isfinite(value)
    }


def _choose_learner(
    request: TrainingRequest, champion: Row | None, dataset: TrainingDataset
) -> Learner:
    """Build a learner from the request's hyperparameters, falling back to the champion's, then the defaults.

    If tuning is enabled, the best grid search parameters override them.
    """
    params = request.hyperparameters or _get_finite_fields(champion, "params")
    non_null_params = {
        name: value for name, value in params.items() if value is not None
    }
    learner = replace(RANDOM_FOREST, seed=request.random_state).with_params(
        non_null_params
    )
    if not request.enable_hyperparameter_tuning:
        return learner
    tuning_config = {
        "cv": NUM_FOLDS,
        "scoring": DEFAULT_SCORING,
        "grid": FOREST_GRID,
    } | (request.tuning_params or {})
    train_df = dataset.rows_of(NEVER_HELD_OUT)
    cv_dataset = TrainingDataset.with_folds(
        train_df,
        dataset.features,
        tuning_config["cv"],
        request.random_state,
        label=dataset.label,
    )
    return learner.with_params(
        grid_search(
            cv_dataset, learner, tuning_config["grid"], tuning_config["scoring"]
        )[0].params
    )


def _train(
    request: TrainingRequest,
    view_df: DataFrame,
    registry: ModelRegistry,
    run_id: uuid.UUID,
    exclude_patterns: Sequence[str],
) -> TrainingRun:
    """Fit, save, evaluate and compare the model, without registering or logging anything."""
    spark = view_df.sparkSession
    start_time = time.monotonic()
    version_name = _make_version_name(run_id)
    view_df = lower_case_columns(view_df)
    target_col = require_column(view_df, request.target_column)
    snapshot_df = (
        get_snapshot_as_of(view_df, request.snapshot_date)
        if "refreshed_at" in view_df.columns
        else view_df
    )
    excluded_cols = [
        name
        for pattern in exclude_patterns
        for name in fnmatch.filter(snapshot_df.columns, pattern)
    ]
    feature_cols = get_numeric_columns(
        drop_columns(snapshot_df, [target_col, *excluded_cols])
    )

    def find_champion() -> tuple[str | None, Row | None]:
        version = registry.alias_target(request.model_name)
        return version, registry.registration(request.model_name, version)

    def prepare_dataset() -> TrainingDataset:
        return TrainingDataset.with_holdout(
            snapshot_df,
            feature_cols,
            request.test_size,
            request.random_state,
            label=target_col,
        )

    dataset, (champion_version, champion) = run_concurrently(
        spark, prepare_dataset, find_champion
    )
    if not dataset.count(HOLDOUT):
        raise ValueError(
            "no cell is held out, so the model couldn't be scored; raise test_size"
        )
    if Model.is_saved(
        spark, model_path := registry.model_folder(request.model_name, version_name)
    ):
        model = Model.load(spark, model_path)
    else:
        model = Model.train(
            dataset, _choose_learner(request, champion, dataset), held_out=HOLDOUT
        )
        model.save(model_path)
    metrics = overall_metrics(model.predict(dataset.rows_of(HOLDOUT)), target_col)
    champion_metrics = _get_finite_fields(champion, "metrics")
    return TrainingRun(
        uuid=str(run_id),
        run_name=f"{request.model_name}_{format_current_timestamp()}",
        version_name=version_name,
        champion_version=champion_version,
        learner=model.learner,
        features=model.features,
        labelled_rows=dataset.count(),
        holdout_rows=dataset.count(HOLDOUT),
        metrics=metrics,
        champion_metrics=champion_metrics,
        decision=compare_metrics(spark, metrics, champion_metrics),
        seconds=time.monotonic() - start_time,
    )


def _publish(
    run: TrainingRun,
    request: TrainingRequest,
    registry: ModelRegistry,
    training_log: TrainingLog,
    comment: str,
) -> None:
    """Track, register and log a run. Each step is idempotent, and the log entry is written last."""
    tracked_run = Run(
        0, {name: getattr(run.learner, name) for name in FOREST_DEFAULTS}, run.metrics
    )
    run_df = run_records(
        registry.spark, request.model_name, {run.run_name: tracked_run}
    )
    run_concurrently(
        registry.spark,
        lambda: registry.runs.append(run_df, batch=run.uuid),
        lambda: registry.register_saved(
            run.learner, request.model_name, run.version_name, run.metrics
        ),
    )
    if request.tags:
        registry.set_tags(request.model_name, request.tags)
    entry = {
        "uuid": run.uuid,
        "model_name": request.model_name,
        "version_name": run.version_name,
        "metrics": json.dumps(run.metrics),
        "training_parameters": request.to_json(),
        "champion_version_name": run.champion_version,
        "champion_metrics": json.dumps(run.champion_metrics),
        "comparison_metrics": json.dumps(run.decision),
        "potential_challenger_promoted": json.dumps(run.decision["promote"]),
        "comment": comment,
    }
    training_log.append(
        create_small_dataframe(
            registry.spark,
            [entry.values()],
            ", ".join(f"{name} string" for name in entry),
        )
    )


def run_training(
    request: TrainingRequest,
    view_df: DataFrame,
    registry: ModelRegistry,
    training_log: TrainingLog,
    attempt_id: str = "",
    comment: str = "scheduled training run",
    exclude_patterns: Sequence[str] = INFORMATIONAL_COLUMNS,
) -> TrainingRun:
    """Train on ``view_df`` as of the request's snapshot date, leaving the champion alias unchanged.

    A run is identified by its request and ``attempt_id``. An interrupted run resumes from its saved state, and is
    tracked, registered and logged exactly once. A completed run is returned as stored, marked ``reused``, even if
    ``view_df`` has since changed; pass a different ``attempt_id`` to retrain with the same request.
    """
    spark = view_df.sparkSession
    run_id = uuid.uuid5(uuid.NAMESPACE_OID, request.to_json() + attempt_id)
    run_path = f"{registry.model_folder(request.model_name, _make_version_name(run_id))}/run.json"
    if not (is_resumed := folders.exists(spark, run_path)):
        folders.write_json(
            spark,
            run_path,
            asdict(_train(request, view_df, registry, run_id, exclude_patterns)),
        )
    stored_run = folders.read_json(spark, run_path)
    run = TrainingRun(**stored_run | {"learner": Learner(**stored_run["learner"])})
    if is_resumed and training_log.has_entry(run.uuid):
        log.warning(
            "run %s had already finished, so nothing was trained; give another attempt to train anew",
            run.uuid,
        )
        return replace(run, reused=True)
    _publish(run, request, registry, training_log, comment)
    log.info(
        "registered %s as %s with %s: %s",
        run.run_name,
        run.version_name,
        run.metrics,
        run.decision,
    )
    return run


def train_from_view(
    request: TrainingRequest,
    store: FeatureStore,
    version: str,
    registry: ModelRegistry,
    training_log: TrainingLog,
    attempt_id: str = "",
) -> TrainingRun:
    """Call :func:`run_training` on a stored ``version`` of the request's feature view. Each version is a separate run."""
    view_df = store.read_view(request.feature_view_name, version)
    comment = f"{request.feature_view_name} {version}"
    return run_training(
        request,
        view_df,
        registry,
        training_log,
        f"view {version.lower()} {attempt_id}",
        comment,
    )
