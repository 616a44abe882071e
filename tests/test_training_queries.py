"""Tests for the model queries. They have no reference SQL, so they are validated by accuracy on held-out cells."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

import numpy as np
import pytest
from hexmeter.learning.learners import CANDIDATES, FOREST_DEFAULTS, Learner
from hexmeter.queries import (
    cell_features,
    history,
    loading,
    model_records,
    streams,
    training,
)
from hexmeter.schemas import LABEL, MEASURE_COLUMNS
from tests.compare import run_sql


@pytest.fixture(scope="module")
def snapshot(source):
    return (
        run_sql(history.SNAPSHOT_READ_SQL, source)
        .to_pandas()
        .set_index("hex_id")
        .sort_index()
    )


@pytest.fixture(scope="module")
def labels(snapshot):
    return snapshot[LABEL].dropna()


@pytest.fixture
def run(spark, source):
    def run_query(query, *index_cols):
        return (
            query(spark, source)
            .toArrow()
            .to_pandas()
            .set_index(list(index_cols), verify_integrity=True)
            .sort_index()
        )

    return run_query


@pytest.fixture
def fewer_trees(request, monkeypatch):
    """Unless ``--full-searches`` is given, fit a 25th of the trees, in larger steps: a full search takes minutes."""
    original_parts = Learner.parts

    def patched_parts(learner):
        return original_parts(
            replace(
                learner,
                n_estimators=learner.n_estimators // 25,
                learning_rate=3 * learner.learning_rate,
            )
        )

    if not request.config.getoption("--full-searches"):
        monkeypatch.setattr(Learner, "parts", patched_parts)


def relative_rmse(actual, predicted):
    return np.sqrt(((actual - predicted) ** 2).mean(skipna=False)) / actual.std()


@pytest.mark.parametrize(
    "query", [training.forest_holdout_fit, training.boosted_holdout_fit]
)
def test_holdout_fits(run, labels, query):
    cells = run(query, "hex_id")
    holdout = cells[cells.split == "holdout"]
    assert cells[LABEL].equals(labels) and cells.prediction.notna().all()
    assert 0.15 < len(holdout) / len(cells) < 0.25
    assert relative_rmse(holdout[LABEL], holdout.prediction) < 0.8


def test_out_of_fold_predictions(run, labels, reports):
    cells = run(training.out_of_fold_predictions, "hex_id")
    assert (
        cells[LABEL].equals(labels)
        and cells.fold.value_counts(normalize=True).between(0.15, 0.25).all()
    )
    assert relative_rmse(labels, cells.prediction) < 0.8
    fold_rmse = np.sqrt(((labels - cells.prediction) ** 2).groupby(cells.fold).mean())
    reported = reports("over the folds")
    assert (reported["rmse"], reported["rmse_std"]) == pytest.approx(
        (fold_rmse.mean(), fold_rmse.std(ddof=0))
    )


def test_feature_importance(run):
    ranked = run(training.feature_importance, "importance_rank")
    assert (
        sorted(ranked.feature) == sorted(MEASURE_COLUMNS)
        and ranked.in_top_15.sum() == 15
    )
    assert (
        ranked.importance.is_monotonic_decreasing
        and ranked.cumulative_share.iloc[-1] == 1
    )
    assert np.allclose(ranked.importance.cumsum(), ranked.cumulative_share)


def test_model_comparison(run, labels, fewer_trees):
    models = run(training.model_comparison, "model_rank")
    assert set(models.model) == set(CANDIDATES) and set(models.labelled_rows) == {
        len(labels)
    }
    assert models.rmse.is_monotonic_increasing and (models.r2_score > 0.35).all()
    fold_rmse = np.stack(models.fold_rmse)
    assert fold_rmse.shape == (4, 5)
    assert np.allclose(
        [fold_rmse.mean(axis=1), fold_rmse.std(axis=1)], [models.rmse, models.rmse_std]
    )


def test_forest_grid_search(run, labels, fewer_trees, reports):
    grid = run(training.forest_grid_search, *FOREST_DEFAULTS)
    assert len(grid) == 108 and list(grid.index[grid.is_best]) == [
        grid.mean_mse.idxmin()
    ]
    assert np.allclose(np.stack(grid.fold_mse).mean(axis=1), grid.mean_mse)
    assert grid.mean_mse.min() < 0.65 * labels.var()
    assert tuple(reports("cells set aside")[0].values()) == grid.mean_mse.idxmin()


def test_champion_batch_scoring(run, snapshot, labels):
    scores = run(training.champion_batch_scoring, "hex_id")[LABEL]
    assert (
        scores.index.equals(snapshot.index.difference(labels.index))
        and scores.between(0, 1).all()
    )
    assert (
        abs(scores.mean() - labels.mean()) < 0.03
        and 0.5 < scores.std() / labels.std() < 1
    )


def test_champion_rescoring(run, labels):
    cells = run(training.champion_rescoring, "hex_id")
    is_holdout = cells.split == "holdout"
    assert cells[LABEL].equals(labels) and not cells.champion_prediction.equals(
        cells.challenger_prediction
    )
    for predicted in (cells.champion_prediction, cells.challenger_prediction):
        assert (
            predicted.notna().equals(is_holdout)
            and relative_rmse(labels[is_holdout], predicted[is_holdout]) < 0.8
        )


def test_scheduled_training_run(run, source, labels):
    result = run(training.scheduled_training_run, "model_name").loc["cost_model"]
    sql = f"FROM ({model_records.MODEL_VERSION_LOOKUP_SQL}) WHERE model_name = 'cost_model' AND ref_name = 'champion'"
    (champion,) = run_sql(sql, source).to_pylist()
    assert result.champion_version == champion["version_name"]
    assert all(
        result[name] == (champion[name] or default)
        for name, default in FOREST_DEFAULTS.items()
    )
    wins = sum(
        [
            result.rmse < champion["rmse"],
            result.mae < champion["mae"],
            result.r2_score > champion["r2_score"],
        ]
    )
    assert (result.metrics_compared, result.challenger_wins, result.promote) == (
        3,
        wins,
        wins >= 2,
    )
    assert (result.labelled_rows, result.log_rows) == (
        len(labels),
        len(run_sql("FROM model_training_log", source)) + 1,
    )
    assert result.r2_score > 0.35


def test_stream_cell_scoring(run, source):
    new_rows = run_sql(
        "FROM feature_history WHERE refreshed_at > '2026-03-04' ORDER BY row_id", source
    ).to_pandas()
    actual = new_rows.set_index("row_id")[LABEL]
    predicted = run(streams.stream_cell_scoring, "row_id").prediction
    assert predicted.index.equals(actual.index) and predicted.between(0, 1).all()
    assert relative_rmse(actual.dropna(), predicted[actual.notna()]) < 0.8


def test_absent_feature_scoring(run, snapshot, labels):
    scores = run(training.absent_feature_scoring, "input_table", "hex_id")
    complete_df = scores.loc["complete"]
    partial_df = scores.loc["partial"]
    feature_cols = ["work_h3", "bank"]
    medians = snapshot.loc[labels.index, feature_cols].median()
    assert complete_df[feature_cols].equals(
        snapshot.drop(labels.index)[feature_cols].astype(float).fillna(medians)
    )
    assert partial_df.index.equals(complete_df.index) and np.allclose(
        partial_df[feature_cols], medians
    )
    is_unchanged = (complete_df[feature_cols] == partial_df[feature_cols]).all(axis=1)
    assert complete_df[LABEL][is_unchanged].equals(
        partial_df[LABEL][is_unchanged]
    ) and not complete_df.equals(partial_df)
    for predicted in (complete_df[LABEL], partial_df[LABEL]):
        assert (
            abs(predicted.mean() - labels.mean()) < 0.1
            and 0.2 < predicted.std() / labels.std() < 1.2
        )


def test_feature_view_training_run(run, source):
    cells = run(training.feature_view_training_run, "hex_id")
    rows_as_of_cutoff = run_sql(
        "FROM summary_hours WHERE loaded_at <= '2026-03-04'", source
    )
    dataset = run_sql(
        cell_features.FEATURE_STORE_SETUP_SQL, source, summary_hours=rows_as_of_cutoff
    ).to_pandas()
    expected = dataset.dropna(subset=["hex_id", LABEL]).groupby("hex_id").mean()
    assert cells.index.equals(expected.index) and list(
        cells.columns[: expected.shape[1]]
    ) == list(expected.columns)
    assert np.allclose(cells[expected.columns].astype(float), expected, equal_nan=True)
    holdout = cells[cells.split == "holdout"]
    errors = holdout[LABEL] - holdout.prediction
    assert (
        0.15 < len(holdout) / len(cells) < 0.25
        and cells.prediction.notna().all()
        and cells.r2_score.min() > 0.25
    )
    assert np.allclose(cells.rmse, np.sqrt((errors**2).mean())) and np.allclose(
        cells.mae, errors.abs().mean()
    )


@pytest.mark.parametrize(
    ("query", "column", "shares"),
    [
        (training.holdout_split, "split", {"train": 0.8, "holdout": 0.2}),
        (training.fold_assignment, "fold", dict.fromkeys(range(5), 0.2)),
    ],
)
def test_splits_preserve_labelled_rows_and_group_by_cell(
    spark, source, query, column, shares
):
    rows = query(spark, source).toArrow().to_pandas()
    expected = run_sql("FROM train_cells", source).to_pandas().dropna()
    assert sorted(zip(rows.hex_id, rows[LABEL])) == sorted(
        zip(expected.hex_id, expected[LABEL])
    )
    cells = rows[["hex_id", column]].drop_duplicates()
    assert cells.hex_id.is_unique and set(cells[column]) == set(shares)
    for split, cell_count in cells[column].value_counts().items():
        assert abs(cell_count - shares[split] * len(cells)) <= 1 + 2 * np.sqrt(
            len(cells)
        )


def test_cost_model_submission(run, source, fewer_trees):
    assert_study_results(
        run(training.cost_model_submission, "dataset", "hex_id"), source
    )


def test_map_extract_cost_study(run, source, fewer_trees):
    cells = run(training.map_extract_cost_study, "dataset", "hex_id")
    counts = run(loading.external_features_run, "hex_id")
    assert_study_results(cells, source)
    expected = counts.reindex(cells.index.get_level_values("hex_id"))
    assert np.array_equal(cells[counts.columns], expected.fillna(0))
    assert np.array_equal(cells.missing_external, expected.sea.isna())
    assert np.array_equal(cells.total_poi, expected.sum(axis=1))
    poi_groups = ["negative", "supermaxi", "car", "education", "transport", "security"]
    assert list(cells.columns[:6]) == [f"dis_to_{group}_points" for group in poi_groups]
    assert (cells.iloc[:, :6].notna().mean() > 0.9).all()


def assert_study_results(cells, source):
    train = cells.loc["train"]
    test = cells.loc["test"]
    assert set(test.index) == set(
        run_sql("SELECT hex_id FROM test_cells", source)[0].to_pylist()
    ) - {None}
    assert (
        test.prediction.between(0, 1).all()
        and not test.held_out.any()
        and cells.model.nunique() == 1
    )
    assert (
        train.prediction.notna().equals(train.held_out)
        and 0.15 < train.held_out.mean() < 0.25
    )
    holdout = (
        run_sql("FROM train_cells", source)
        .to_pandas()
        .join(train, on="hex_id")
        .dropna()
    )
    assert relative_rmse(holdout[LABEL], holdout.prediction) < 0.85
