"""Splitting, training, tuning and scoring queries. Models use the snapshot's activity and count columns as features."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hexmeter.evaluation.metrics import (
    METRICS,
    overall_metrics,
    regression_metrics,
    summarise_folds,
)
from hexmeter.features.cells import CellSources, filter_labelled
from hexmeter.features.distances import ROUNDED_PREFIX
from hexmeter.features.places import LANDMARK_GROUPS
from hexmeter.features.store import FeatureStore
from hexmeter.learning import tuning, validation
from hexmeter.learning.examples import HOLDOUT, TrainingDataset
from hexmeter.learning.learners import (
    CANDIDATES,
    FOREST_DEFAULTS,
    FOREST_GRID,
    GRADIENT_BOOSTING,
    RANDOM_FOREST,
    SEARCH_SPACES,
    Learner,
)
from hexmeter.learning.models import Model
from hexmeter.learning.splits import assign_fold, is_held_out, split_name
from hexmeter.operators.quantiles import exact_medians
from hexmeter.plans.external_features import (
    read_landmarks,
    read_place_counts,
    run_external_features,
)
from hexmeter.plans.feature_store_setup import (
    TRAINING_VIEW,
    register_training_view,
    set_up_feature_store,
)
from hexmeter.plans.model_study import Study, run_model_study, study_own_places
from hexmeter.plans.scoring import rescore, write_submission
from hexmeter.plans.training_run import run_training, train_from_view
from hexmeter.queries.workspace import (
    SNAPSHOT_DATE,
    load_feature_snapshot,
    create_stage,
    save_and_reload_model,
    load_snapshot_cells,
)
from hexmeter.registry.events import CHAMPION
from hexmeter.registry.requests import TrainingRequest
from hexmeter.registry.store import ModelRegistry
from hexmeter.registry.training_log import TrainingLog
from hexmeter.schemas import LABEL, MAP_FOLDER, MEASURE_COLUMNS
from hexmeter.session import (
    checkpoint,
    checkpoint_and_count,
    map_concurrently,
    scratch_folder,
    run_concurrently,
    create_small_dataframe,
)
from hexmeter.sources.stored import StoredTable
from hexmeter.sources.tables import read_table

log = logging.getLogger(__name__)

MODEL_NAME = "cost_model"
LEADING_FEATURES = 15
ABSENT_FEATURES = ("work_h3", "bank")


def holdout_split(spark: SparkSession, source: str) -> DataFrame:
    """Return the labelled rows, with a deterministic 20% of the cells marked as the holdout set."""
    return filter_labelled(read_table(spark, source, "train_cells")).select(
        "*", split_name(is_held_out())
    )


def fold_assignment(spark: SparkSession, source: str) -> DataFrame:
    """Return the labelled rows, with each cell deterministically assigned to one of five folds."""
    return filter_labelled(read_table(spark, source, "train_cells")).select(
        "*", assign_fold()
    )


def _save_and_predict(
    model: Model, cells: DataFrame, model_folder: str | None
) -> DataFrame:
    """Score ``cells`` while concurrently saving the model to ``model_folder`` (default: a new scratch folder)."""
    model_folder = model_folder or scratch_folder(model.spark, "model")
    # Building the prediction plan sets the pipeline stages' parameters, so it must finish before save() reads them.
    lazy_df = model.predict(cells)
    _, predictions = run_concurrently(
        model.spark, lambda: model.save(model_folder), lambda: checkpoint(lazy_df)
    )
    log.info("the model is saved in %s", model_folder)
    return predictions


def _fit_with_holdout(
    spark: SparkSession, source: str, learner: Learner, model_folder: str | None
) -> DataFrame:
    dataset = TrainingDataset.with_holdout(
        load_snapshot_cells(spark, source), MEASURE_COLUMNS
    )
    predictions = _save_and_predict(
        Model.train(dataset, learner, held_out=HOLDOUT), dataset.rows, model_folder
    )
    return predictions.select("hex_id", LABEL, split_name(is_held_out()), "prediction")


def forest_holdout_fit(
    spark: SparkSession, source: str, model_folder: str | None = None
) -> DataFrame:
    """Train a random forest on 80% of the labelled cells, save it, and score all labelled cells."""
    return _fit_with_holdout(spark, source, RANDOM_FOREST, model_folder)


def boosted_holdout_fit(
    spark: SparkSession, source: str, model_folder: str | None = None
) -> DataFrame:
    """Train a gradient-boosted tree model on 80% of the labelled cells, save it, and score all labelled cells."""
    return _fit_with_holdout(spark, source, GRADIENT_BOOSTING, model_folder)


def out_of_fold_predictions(spark: SparkSession, source: str) -> DataFrame:
    """Score each labelled cell with a random forest trained on the other four folds."""
    dataset = TrainingDataset.with_folds(
        load_snapshot_cells(spark, source), MEASURE_COLUMNS
    )
    predictions = checkpoint(
        validation.held_out_predictions(dataset, [RANDOM_FOREST]).drop("candidate")
    )
    log.info(
        "over the folds: %s",
        summarise_folds(regression_metrics(predictions, ["fold"]), []).first().asDict(),
    )
    return predictions


def feature_importance(spark: SparkSession, source: str) -> DataFrame:
    """Rank a random forest's features by their share of the total reduction in squared error."""
    dataset = TrainingDataset(load_snapshot_cells(spark, source), MEASURE_COLUMNS)
    top_n_expr = f"importance_rank <= {LEADING_FEATURES} AS in_top_{LEADING_FEATURES}"
    importances = Model.train(dataset, RANDOM_FOREST).importances()
    return importances.selectExpr(
        "*", top_n_expr, f"{dataset.count()}L AS labelled_rows"
    )


def model_comparison(spark: SparkSession, source: str) -> DataFrame:
    """Rank a random forest and three boosted tree variants using five-fold cross-validation."""
    return validation.compare_models(
        TrainingDataset.with_folds(load_snapshot_cells(spark, source), MEASURE_COLUMNS),
        CANDIDATES,
    )


def forest_grid_search(
    spark: SparkSession, source: str, model_folder: str | None = None
) -> DataFrame:
    """Cross-validate all 108 forest configurations on 80% of the cells; refit the best and evaluate it on the rest."""
    cells, count = checkpoint_and_count(
        filter_labelled(load_snapshot_cells(spark, source))
    )
    dataset = TrainingDataset.with_folds(cells.filter(~is_held_out()), MEASURE_COLUMNS)
    trials = tuning.grid_search(dataset, RANDOM_FOREST, FOREST_GRID)
    best = trials[0]
    model = Model.train(dataset, RANDOM_FOREST.with_params(best.params))
    metrics = overall_metrics(
        _save_and_predict(model, cells.filter(is_held_out()), model_folder)
    )
    log.info("%s scores %s on the cells set aside", best.params, metrics)
    rows = [
        (
            *trial.params.values(),
            trial.fold_losses,
            trial.mean_loss,
            count,
            trial is best,
        )
        for trial in trials
    ]
    schema = """
        n_estimators int, max_depth int, min_samples_split int, min_samples_leaf int,
        fold_mse array<double>, mean_mse double, labelled_rows bigint, is_best boolean
    """
    return create_small_dataframe(spark, rows, schema)


def boosted_random_search(
    spark: SparkSession, source: str, output_folder: str | None = None
) -> DataFrame:
    """Evaluate 20 gradient boosting configurations on a holdout set, log each run, and refit the best on all cells.

    The ``runs`` table and the ``model`` are written to ``output_folder`` (default: a new scratch folder).
    """
    algorithm = "gradient_boosting"
    output_folder = output_folder or scratch_folder(spark, "search")
    dataset = TrainingDataset.with_holdout(
        load_snapshot_cells(spark, source), MEASURE_COLUMNS
    )
    learner = Learner(boosted=True)
    runs = tuning.random_search(dataset, learner, SEARCH_SPACES[algorithm])
    best = tuning.best_run(runs)
    StoredTable(spark, f"{output_folder}/runs").append(
        tuning.search_records(spark, MODEL_NAME, algorithm, runs)
    )
    Model.train(dataset, learner.with_params(best.params)).save(
        f"{output_folder}/model"
    )
    log.info(
        "the runs and the model refitted with %s are in %s", best.params, output_folder
    )
    sizes = dataset.count(), dataset.count(HOLDOUT)
    rows = [
        (
            run.number,
            *run.params.values(),
            *sizes,
            *map((run.metrics or {}).get, METRICS),
            run is best,
        )
        for run in runs
    ]
    schema = """
        run_number int, n_estimators int, learning_rate double, max_depth int, min_samples_split int,
        labelled_rows bigint, holdout_rows bigint, rmse double, mae double, r2_score double, is_best boolean
    """
    return create_small_dataframe(spark, rows, schema)


def _prepare_champion_and_unlabelled(
    spark: SparkSession, source: str
) -> tuple[Model, DataFrame]:
    """Return a random forest loaded by its champion alias, and the unlabelled cells to score.

    The model is trained on all labelled cells and uses their medians to impute missing values.
    """
    cells = checkpoint(load_feature_snapshot(spark, source))
    dataset = TrainingDataset(
        cells,
        MEASURE_COLUMNS,
        fills=exact_medians(filter_labelled(cells), MEASURE_COLUMNS),
    )
    registry = ModelRegistry(spark, scratch_folder(spark, "registry"))
    registry.set_alias(
        MODEL_NAME,
        CHAMPION,
        registry.register(Model.train(dataset, RANDOM_FOREST), MODEL_NAME),
    )
    return registry.load(MODEL_NAME, CHAMPION), cells.filter(F.isnull(LABEL))


def champion_batch_scoring(spark: SparkSession, source: str) -> DataFrame:
    """Register a forest trained on all labelled cells as champion, load it by alias, and score the unlabelled cells."""
    return write_submission(
        *_prepare_champion_and_unlabelled(spark, source),
        scratch_folder(spark, "scores"),
        MODEL_NAME,
    ).cells


def absent_feature_scoring(spark: SparkSession, source: str) -> DataFrame:
    """Score the unlabelled cells twice: with all features, and with two dropped and imputed from training medians."""
    champion, cells = _prepare_champion_and_unlabelled(spark, source)
    tables = {
        "complete": cells,
        "partial": cells.select(*reversed(cells.drop(*ABSENT_FEATURES).columns)),
    }
    folder = scratch_folder(spark, "scores")

    def score_table(name: str) -> DataFrame:
        scored = write_submission(
            champion, tables[name], folder, name, shown=ABSENT_FEATURES
        ).cells
        return scored.select(F.lit(name).alias("input_table"), "*")

    return DataFrame.union(*map_concurrently(spark, score_table, tables))


def champion_rescoring(spark: SparkSession, source: str) -> DataFrame:
    """Score the same holdout cells with last week's and this week's forests, neither of which was trained on them."""
    dataset = TrainingDataset.with_holdout(
        load_snapshot_cells(spark, source), MEASURE_COLUMNS
    )
    last_week = load_snapshot_cells(spark, source, weeks_back=1).filter(~is_held_out())
    champion, challenger = run_concurrently(
        spark,
        lambda: save_and_reload_model(
            spark,
            Model.train(TrainingDataset(last_week, MEASURE_COLUMNS), RANDOM_FOREST),
        ),
        lambda: Model.train(dataset, RANDOM_FOREST, held_out=HOLDOUT),
    )
    predictions = rescore(champion, challenger, dataset.rows_of(HOLDOUT)).predictions
    return dataset.rows.select("hex_id", LABEL, split_name(is_held_out())).join(
        predictions, "hex_id", "left"
    )


def _create_registry_and_log(
    spark: SparkSession, source: str
) -> tuple[ModelRegistry, TrainingLog]:
    """Create a registry seeded with the source's events, and an empty training log."""
    registry = ModelRegistry(spark, scratch_folder(spark, "registry"))
    registry.record(read_table(spark, source, "registry_events"))
    return registry, TrainingLog(spark, scratch_folder(spark, "training_log"))


def scheduled_training_run(spark: SparkSession, source: str) -> DataFrame:
    """Run weekly training for the cost model against copies of the registry events and the training log."""
    registry, training_log = _create_registry_and_log(spark, source)
    training_log.append(read_table(spark, source, "model_training_log"))
    request = TrainingRequest(
        SNAPSHOT_DATE,
        MODEL_NAME,
        feature_view_name="feature_history",
        target_column=LABEL,
    )
    run = run_training(
        request,
        read_table(spark, source, request.feature_view_name),
        registry,
        training_log,
    )
    row = (
        MODEL_NAME,
        run.champion_version,
        *[getattr(run.learner, name) for name in FOREST_DEFAULTS],
        run.labelled_rows,
        run.holdout_rows,
        *run.metrics.values(),
        *[
            run.decision[name]
            for name in ("metrics_compared", "challenger_wins", "promote")
        ],
        training_log.read().count(),
    )
    schema = """
        model_name string, champion_version string, n_estimators int, max_depth int, min_samples_split int,
        min_samples_leaf int, labelled_rows bigint, holdout_rows bigint, rmse double, mae double, r2_score double,
        metrics_compared int, challenger_wins int, promote boolean, log_rows bigint
    """
    return create_small_dataframe(spark, [row], schema)


def feature_view_training_run(spark: SparkSession, source: str) -> DataFrame:
    """Run weekly training on the first of two stored feature view versions.

    Return the view's rows with their predictions and the tracked run's parameters and metrics.
    """
    store = FeatureStore(spark, scratch_folder(spark, "store"))
    sources = CellSources.read(spark, source)
    snapshot_sources = replace(
        sources, activity=sources.activity.filter(F.col("loaded_at") <= SNAPSHOT_DATE)
    )
    for version, tables in {"v1": snapshot_sources, "v2": sources}.items():
        set_up_feature_store(
            store, tables, read_table(spark, source, "poi_coordinates"), version
        )
        register_training_view(store, version)
    registry, training_log = _create_registry_and_log(spark, source)
    request = TrainingRequest(
        SNAPSHOT_DATE, MODEL_NAME, feature_view_name=TRAINING_VIEW, target_column=LABEL
    )
    run = train_from_view(request, store, "v1", registry, training_log)

    run_row = registry.runs.read().filter(F.col("run_name") == run.run_name).first()
    view = store.read_view(TRAINING_VIEW, "v1").select("*", split_name(is_held_out()))
    predictions = registry.load(MODEL_NAME, run.version_name).predict(view)
    params = {name: F.lit(run_row.params.toPython()[name]) for name in FOREST_DEFAULTS}
    return predictions.withColumns(
        params | {name: F.lit(run_row.metrics[name]).cast("double") for name in METRICS}
    )


def _select_study_predictions(study: Study, *shown: Column | str) -> DataFrame:
    """Return one row per labelled train cell and test cell, with ``shown`` columns and the best model's prediction."""
    features = study.engineered.filter(
        f"hex_id IS NOT NULL AND (dataset = 'test' OR {LABEL} IS NOT NULL)"
    )
    held_out = study.holdout.selectExpr(
        "'train' AS dataset", "hex_id", "true AS held_out", "prediction"
    ).distinct()
    predictions = held_out.union(
        study.submission.cells.selectExpr("'test'", "hex_id", "false", LABEL)
    )
    cells = (
        features.select("dataset", "hex_id", *shown)
        .distinct()
        .join(predictions, ["dataset", "hex_id"], "left")
    )
    return cells.fillna({"held_out": False}).withColumn("model", F.lit(study.winner))


def cost_model_submission(spark: SparkSession, source: str) -> DataFrame:
    """Run the full model study and return the best model's predictions for the holdout and test cells."""
    sources = CellSources.read(spark, source)
    pois = read_table(spark, source, "poi_coordinates")
    return _select_study_predictions(
        run_model_study(sources, pois, scratch_folder(spark, "study"))
    )


def map_extract_cost_study(spark: SparkSession, source: str) -> DataFrame:
    """Run the model study on landmarks and place counts from the staged map extracts.

    Return the predictions along with each cell's map-derived features.
    """
    sources = CellSources.read(spark, source)
    folder = scratch_folder(spark, "study")
    outputs = run_external_features(
        create_stage(spark, source, MAP_FOLDER), sources.centres, sources.train, folder
    )
    counts = read_place_counts(spark, outputs.counts_csv)
    study = study_own_places(
        sources, read_landmarks(spark, outputs.landmarks_csv), counts, folder
    )
    distances = [
        (
            name
            if name in study.engineered.columns
            else F.lit(None).cast("double").alias(name)
        )
        for name in (ROUNDED_PREFIX + group for group in LANDMARK_GROUPS)
    ]
    return _select_study_predictions(
        study,
        *distances,
        *counts.drop("hex_id").columns,
        "missing_external",
        "total_poi",
    )
