"""Tree ensemble hyperparameters, and the candidate models and search spaces for model selection."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, fields, replace

from pyspark.ml.regression import GBTRegressor, RandomForestRegressor

log = logging.getLogger(__name__)

DEFAULT_SEED = 42

# Maximum tree depth supported by MLlib.
MAX_TREE_DEPTH = 30

# A forest is fitted in parallel as subforests of this many trees. Forests that differ only in size share subforests.
TREES_PER_SUBFOREST = 25

# MLlib adds the partition index to the seed, so subforest seeds are spaced far apart.
_SEED_STEP = 1_000_003

# Histogram memory limit for each task of a fit.
_HISTOGRAM_MB = 32

# The four forest hyperparameters set by a training request or a registered model version.
FOREST_DEFAULTS = {
    "n_estimators": 150,
    "max_depth": 20,
    "min_samples_split": 5,
    "min_samples_leaf": 2,
}
PARAM_MINIMUMS = {
    "n_estimators": 1,
    "max_depth": 1,
    "min_samples_split": 2,
    "min_samples_leaf": 1,
}


@dataclass(frozen=True)
class Learner:
    """Hyperparameters for a random forest or, if ``boosted``, gradient-boosted trees with squared error loss.

    Each forest tree is trained on a bootstrap sample. Each boosted tree is trained on a ``subsample`` fraction of the
    rows and shrunk by ``learning_rate``. ``column_share`` is the fraction of features considered at a split. MLlib has
    no equivalent of ``min_samples_split``, ``max_leaves`` or ``min_gain``: they are recorded and reported as unsupported.
    """

    boosted: bool = False
    n_estimators: int = 100
    max_depth: int = 20
    min_samples_split: int = 2
    min_samples_leaf: int = 1
    learning_rate: float = 0.1
    subsample: float = 1.0
    column_share: float = 1.0
    max_leaves: int | None = None
    min_gain: float = 0.0
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        minimums = (
            PARAM_MINIMUMS
            if self.max_leaves is None
            else {**PARAM_MINIMUMS, "max_leaves": 2}
        )
        for name, minimum in minimums.items():
            value = getattr(self, name)
            if type(value) is not int or value < minimum:
                raise ValueError(
                    f"{name} must be an integer of at least {minimum}, not {value!r}"
                )
        for name in ("learning_rate", "subsample", "column_share"):
            if not 0 < getattr(self, name) <= 1:
                raise ValueError(
                    f"{name} must be above 0 and at most 1, not {getattr(self, name)!r}"
                )
        if self.min_gain < 0:
            raise ValueError("min_gain can't be negative")

    def unhonoured(self) -> dict[str, object]:
        """Return the hyperparameters that MLlib can't enforce and that the others don't already imply."""
        checks = {
            "max_depth": self.max_depth > MAX_TREE_DEPTH,
            "min_samples_split": self.min_samples_split > 2 * self.min_samples_leaf,
            "max_leaves": self.max_leaves is not None
            and self.max_leaves.bit_length() <= self.max_depth,
            "min_gain": self.min_gain > 0,
        }
        return {
            name: getattr(self, name)
            for name, is_unsupported in checks.items()
            if is_unsupported
        }

    def parts(self) -> dict[Learner, float]:
        """Return the sub-ensembles for MLlib to fit, with their prediction weights. Equal ones give equal models."""
        if unsupported := self.unhonoured():
            log.warning("the learner can't honour %s", unsupported)
        depth = min(self.max_depth, MAX_TREE_DEPTH)
        normalized = replace(
            self, max_depth=depth, min_samples_split=2, max_leaves=None, min_gain=0.0
        )
        step = self.n_estimators if self.boosted else TREES_PER_SUBFOREST
        weights = {}
        for start in range(0, self.n_estimators, step):
            num_trees = min(step, self.n_estimators - start)
            seed = (self.seed + start * _SEED_STEP) % (1 << 63)
            weights[replace(normalized, n_estimators=num_trees, seed=seed)] = (
                num_trees / self.n_estimators
            )
        return weights

    def estimator(self) -> GBTRegressor | RandomForestRegressor:
        """Build the MLlib estimator for one of the :meth:`parts`, predicting ``_label`` from ``_features``."""
        common_params = {
            "featuresCol": "_features",
            "labelCol": "_label",
            "maxDepth": self.max_depth,
            "minInstancesPerNode": self.min_samples_leaf,
            "featureSubsetStrategy": (
                "all" if self.column_share == 1 else str(self.column_share)
            ),
            "maxMemoryInMB": _HISTOGRAM_MB,
            "seed": self.seed,
        }
        if self.boosted:
            return GBTRegressor(
                maxIter=self.n_estimators,
                stepSize=self.learning_rate,
                subsamplingRate=self.subsample,
                **common_params,
            )
        # Cache node IDs to avoid sending the deep trees to every task on every pass.
        return RandomForestRegressor(
            numTrees=self.n_estimators, cacheNodeIds=True, **common_params
        )

    def with_params(self, params: Mapping[str, object]) -> Learner:
        """Return a copy with ``params`` applied, logging a warning if any don't apply to this type of learner."""
        excluded_names = (
            {"boosted"} if self.boosted else {"boosted", "learning_rate", "subsample"}
        )
        valid_names = {field.name for field in fields(self)} - excluded_names
        valid_params = {
            name: value for name, value in params.items() if name in valid_names
        }
        if valid_params != params:
            log.warning(
                "the learner can't honour all of %s and uses %s",
                dict(params),
                valid_params,
            )
        return replace(self, **valid_params)


RANDOM_FOREST = Learner(**FOREST_DEFAULTS)
_BOOSTER = Learner(
    boosted=True, n_estimators=300, learning_rate=0.08, max_depth=7, subsample=0.9
)
GRADIENT_BOOSTING = replace(_BOOSTER, min_samples_split=5)

# The models compared during model selection.
CANDIDATES = {
    "random_forest": RANDOM_FOREST,
    "gradient_boosting": GRADIENT_BOOSTING,
    "column_sampled_boosting": replace(_BOOSTER, column_share=0.9),
    "leaf_limited_boosting": replace(
        _BOOSTER, max_depth=8, max_leaves=40, min_samples_leaf=5
    ),
}

# The random search space for each candidate.
SEARCH_SPACES = {
    "random_forest": {
        "n_estimators": (150, 200, 300, 500),
        "max_depth": (15, 20, 25, 30),
        "min_samples_split": (2, 5, 10, 20),
        "min_samples_leaf": (1, 2, 4, 8),
    },
    "gradient_boosting": {
        "n_estimators": (100, 150, 200),
        "learning_rate": (0.05, 0.1, 0.15),
        "max_depth": (4, 6, 8),
        "min_samples_split": (2, 5),
    },
    "column_sampled_boosting": {
        "n_estimators": (100, 150, 200, 250),
        "learning_rate": (0.05, 0.1, 0.15),
        "max_depth": (4, 6, 8, 10),
        "subsample": (0.7, 0.8, 0.9),
        "column_share": (0.7, 0.8, 0.9),
        "min_gain": (0.0, 0.1, 0.5),
    },
    "leaf_limited_boosting": {
        "n_estimators": (100, 150, 200, 250),
        "learning_rate": (0.05, 0.1, 0.15),
        "max_leaves": (20, 31, 50),
        "max_depth": (4, 6, 8),
        "min_samples_leaf": (5, 10, 20),
    },
}

# The parameter grid that a training run searches exhaustively when tuning is enabled.
FOREST_GRID = {
    "n_estimators": (50, 100, 200),
    "max_depth": (5, 10, 15, 20),
    "min_samples_split": (2, 5, 10),
    "min_samples_leaf": (1, 2, 4),
}
