from __future__ import annotations

from dataclasses import replace

import pytest
from hexmeter.learning.examples import TrainingDataset
from hexmeter.learning.learners import Learner
from hexmeter.learning.splits import assign_fold, is_held_out
from hexmeter.session import checkpoint
from tests.compare import to_tuples

FEATURES = ["step", "slope", "noise", "flat", "absent"]
FOREST = Learner(n_estimators=6, max_depth=9, min_samples_split=5, min_samples_leaf=2)
BOOSTER = Learner(
    True,
    n_estimators=6,
    max_depth=3,
    learning_rate=0.5,
    subsample=0.8,
    column_share=0.8,
    max_leaves=5,
)


@pytest.fixture(scope="module")
def cells(spark):
    """Return training data whose label is a step function of one feature and linear in another.

    The random features are all null in a third of the rows.
    """
    features_df = spark.range(0, 900, 1, 3).selectExpr(
        "string(id) AS hex_id",
        *[
            f"if(id % 3 = 0, NULL, rand({seed})) AS {name}"
            for seed, name in enumerate(FEATURES[:3])
        ],
        "1 AS flat",
        "double('NaN') AS absent",
    )
    return checkpoint(
        features_df.selectExpr(
            "*",
            "coalesce(int(step > 0.5) + slope, 1) / 2.5 + rand(9) / 20 AS cost_of_living",
        )
    )


def predictions(model, df):
    return dict(to_tuples(model.predict(df).select("hex_id", "prediction")))


def test_training_partition_count_grows_sublinearly_until_partition_size_limit(
    cells, configure
):
    configure({"spark.hexmeter.trainingRowsPerTask": 25})
    partition_counts = [
        TrainingDataset(cells.limit(n_rows), FEATURES).vectors.rdd.getNumPartitions()
        for n_rows in (25, 100, 900)
    ]
    assert partition_counts == [1, 4, 12]
    configure({"spark.hexmeter.rowsPerTask": 25})
    assert TrainingDataset(cells, FEATURES).vectors.rdd.getNumPartitions() == 18


def test_unsupported_hyperparameters_are_logged(caplog):
    learner = FOREST.with_params(
        {"max_depth": 99, "learning_rate": 0.5, "n_jobs": -1, "max_leaves": 9}
    )
    assert [part.estimator().getMaxDepth() for part in learner.parts()] == [30]
    for name in (
        "max_depth",
        "learning_rate",
        "n_jobs",
        "max_leaves",
        "min_samples_split",
    ):
        assert name in caplog.text
    assert (
        Learner(
            max_depth=3, max_leaves=8, min_samples_split=4, min_samples_leaf=2
        ).unhonoured()
        == {}
    )


def test_holdout_and_fold_splits_are_balanced_deterministic_and_independent(spark):
    ids_df = spark.range(20_000).selectExpr("string(id % 10000) AS hex_id")
    split_dfs = [
        df.select("hex_id", is_held_out().alias("out"), assign_fold())
        for df in (ids_df, ids_df.repartition(7))
    ]
    sizes = {
        (held_out, fold): size
        for held_out, fold, size in split_dfs[0]
        .union(split_dfs[1])
        .distinct()
        .groupBy("out", "fold")
        .count()
        .collect()
    }
    assert sum(sizes.values()) == 10_000
    assert all(
        abs(size - (400 if held_out else 1600)) < 120
        for (held_out, _), size in sizes.items()
    )
    with pytest.raises(ValueError, match="from 0 to 1"):
        is_held_out(1.5)
