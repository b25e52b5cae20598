"""Hyperparameters and search spaces for the three model families."""

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from itertools import islice
from typing import Any, ClassVar

import numpy as np
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import Column
from pyspark.sql.functions import array, col, element_at, lit

from strikemood.models import trees
from strikemood.models.budget import Budget
from strikemood.models.tree_regressor import TreeRegressor

ACTIVATIONS = ("relu", "tanh", "sigmoid", "elu", "selu")
OPTIMIZERS = ("adam", "adamw", "sgd")
TRIAL_EPOCHS = 40
# MLlib uses 32-bit integers for tree node IDs, so larger depths are capped at this value.
MAX_TREE_DEPTH = 30


@dataclass(frozen=True)
class Forest:
    """Hyperparameters for a random forest (Breiman, 2001). ``max_features`` is ``sqrt`` or ``log2``.

    Split candidates are the boundaries between each feature's ``max_bins`` quantile bins.
    """

    family: ClassVar[str] = "forest"

    n_trees: int = 100
    max_depth: int = 12
    min_leaf_rows: int = 2
    max_features: str = "sqrt"
    bootstrap: bool = True
    max_bins: int = 128

    def __post_init__(self) -> None:
        sizes = self.n_trees, self.max_depth, self.min_leaf_rows, self.max_bins
        if min(sizes) < 1 or self.max_features not in ("sqrt", "log2"):
            raise ValueError(
                f"sizes must be at least 1 and max_features 'sqrt' or 'log2': {self}"
            )

    @classmethod
    def draw(cls, rng: np.random.Generator, budget: Budget) -> "Forest":
        """Sample hyperparameters from the study's search space."""
        return cls(
            n_trees=budget.draw("forest_trees", rng),
            max_depth=budget.draw("forest_depth", rng),
            min_leaf_rows=int(rng.integers(1, 10, endpoint=True)),
            max_features=str(rng.choice(["sqrt", "log2"])),
            bootstrap=bool(rng.integers(2)),
        )

    def parameters(self) -> dict[str, Any]:
        """Return the hyperparameters keyed by MLlib parameter name."""
        params = {
            "numTrees": self.n_trees,
            "featureSubsetStrategy": self.max_features,
            "bootstrap": self.bootstrap,
        }
        return _build_mllib_params(self) | params

    def grow(self, x: np.ndarray, y: np.ndarray, seed: int) -> Iterator[np.ndarray]:
        """Yield trees trained on data that fits in a single task."""
        return (
            step.tree
            for step in self.steps(trees.binned([(x, y)], self.max_bins), seed)
        )

    def steps(self, binned: trees.Binned, seed: int) -> Iterator[trees.TrainingStep]:
        """Train on pre-binned data, yielding one training step per tree."""
        features_per_split = (math.sqrt if self.max_features == "sqrt" else math.log2)(
            len(binned.bins)
        )
        return trees.forest(
            binned,
            _build_tree_params(self, features_per_split),
            self.n_trees,
            self.bootstrap,
            seed % 2**64,
        )

    def estimator(self, seed: int) -> TreeRegressor:
        return TreeRegressor(partial(self.grow, seed=seed), self.distributed(seed))

    def distributed(self, seed: int) -> RandomForestRegressor:
        return RandomForestRegressor(seed=seed, **self.parameters())


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters for gradient-boosted trees with squared error loss (Friedman, 2002).

    ``feature_share`` is the fraction of features sampled at each node. Early stopping applies after
    ``patience`` consecutive rounds without an improvement in training error.
    """

    family: ClassVar[str] = "boosting"

    n_rounds: int = 500
    max_depth: int = 3
    learning_rate: float = 0.1
    row_share: float = 0.9
    feature_share: float = 1.0
    min_leaf_rows: int = 2
    patience: int = 50
    max_bins: int = 128

    def __post_init__(self) -> None:
        if (
            min(
                self.n_rounds,
                self.max_depth,
                self.min_leaf_rows,
                self.patience,
                self.max_bins,
            )
            < 1
        ):
            raise ValueError(f"sizes must be at least 1: {self}")
        if not all(
            0 < fraction <= 1
            for fraction in (self.row_share, self.feature_share, self.learning_rate / 2)
        ):
            raise ValueError(
                f"shares must lie in (0, 1] and the learning rate in (0, 2]: {self}"
            )

    @classmethod
    def draw(cls, rng: np.random.Generator, budget: Budget) -> "Boosting":
        """Sample hyperparameters from the study's search space."""
        return cls(
            n_rounds=budget.draw("boosting_rounds", rng),
            max_depth=budget.draw("boosting_depth", rng),
            learning_rate=rng.uniform(0.01, 0.3),
            row_share=rng.uniform(0.5, 1),
            feature_share=rng.uniform(0.5, 1),
            min_leaf_rows=int(rng.integers(1, 20, endpoint=True)),
        )

    def parameters(self) -> dict[str, Any]:
        """Return the MLlib parameters. MLlib fits twice the residual, so ``stepSize`` is half the learning rate."""
        return _build_mllib_params(self) | {
            "maxIter": self.n_rounds,
            "stepSize": self.learning_rate / 2,
            "subsamplingRate": self.row_share,
            "featureSubsetStrategy": str(float(self.feature_share)),
        }

    def grow(self, x: np.ndarray, y: np.ndarray, seed: int) -> Iterator[np.ndarray]:
        """Yield trees trained on data that fits in a single task. Boosting rounds run lazily."""
        return (
            step.tree
            for step in self.steps(trees.binned([(x, y)], self.max_bins), seed)
        )

    def steps(self, binned: trees.Binned, seed: int) -> Iterator[trees.TrainingStep]:
        """Train on pre-binned data, yielding one training step per boosting round."""
        params = _build_tree_params(self, self.feature_share * len(binned.bins))
        return islice(
            trees.grow_boosted_trees(
                binned, params, self.learning_rate, self.row_share, seed % 2**64
            ),
            self.n_rounds,
        )

    def estimator(self, seed: int) -> TreeRegressor:
        return TreeRegressor(partial(self.grow, seed=seed), self.distributed(seed))

    def distributed(self, seed: int) -> GBTRegressor:
        return GBTRegressor(seed=seed, **self.parameters())

    def last_round(self, train_errors: Sequence[float]) -> int:
        """Return the number of rounds run under early stopping, given the per-round training errors."""
        best_index = 0
        for index, error in enumerate(train_errors):
            best_index = index if error < train_errors[best_index] else best_index
            if index - best_index == self.patience:
                return index + 1
        return len(train_errors)


@dataclass(frozen=True)
class Network:
    """Hyperparameters for a dense network with one activation for all hidden layers and a single linear output.

    The loss is the squared error of the standardized price, so the same learning rate range works for options
    priced from cents to hundreds of dollars. Each group is trained on shards of up to roughly ``shard_rows``
    rows, with parameter averaging across shards every ``sync_steps`` steps.
    """

    family: ClassVar[str] = "network"

    layer_widths: Sequence[int] = (64, 64)
    activation: str = "relu"
    optimizer: str = "adam"
    learning_rate: float = 0.003
    batch_size: int = 32
    n_epochs: int = 50
    sync_steps: int = 32
    shard_rows: int = 4096

    def __post_init__(self) -> None:
        if self.activation not in ACTIVATIONS or self.optimizer not in OPTIMIZERS:
            raise ValueError(
                f"choose an activation from {list(ACTIVATIONS)} and an optimizer from {list(OPTIMIZERS)}"
            )
        if min(self.batch_size, self.n_epochs, self.sync_steps, self.shard_rows) < 1:
            raise ValueError(f"sizes must be at least 1: {self}")
        object.__setattr__(self, "layer_widths", tuple(self.layer_widths))

    @classmethod
    def draw(cls, rng: np.random.Generator, budget: Budget) -> "Network":
        """Sample hyperparameters from the study's search space."""
        n_layers = budget.draw("network_layers", rng)
        return cls(
            layer_widths=tuple(
                rng.spawn(1)[0].integers(2, 128, n_layers, endpoint=True).tolist()
            ),
            activation=str(rng.choice(ACTIVATIONS)),
            optimizer=str(rng.choice(OPTIMIZERS)),
            learning_rate=10 ** rng.uniform(-5, -2),
            batch_size=int(rng.choice([32, 64, 128])),
            n_epochs=min(TRIAL_EPOCHS, budget.network_epochs),
        )


Learner = Forest | Boosting | Network
FAMILIES = {
    learner_cls.family: learner_cls for learner_cls in (Forest, Boosting, Network)
}


def settings_to_json(learner: Learner) -> str:
    """Serialize the learner's hyperparameters to JSON for reporting and storage."""
    return json.dumps(asdict(learner))


def trial_setting_column(trials: Sequence[Learner], setting_name: str) -> Column:
    """Return a column that looks up one hyperparameter by the row's 1-based ``trial_no``."""
    values = (getattr(trial, setting_name) for trial in trials)
    literals = (
        lit(list(value) if isinstance(value, tuple) else value) for value in values
    )
    return element_at(array(*literals), col("trial_no"))


def trial_json_column(trials: Sequence[Learner]) -> Column:
    """Return a JSON column with all hyperparameters for the row's 1-based ``trial_no``."""
    return element_at(
        lit([settings_to_json(trial) for trial in trials]), col("trial_no")
    )


def _build_tree_params(
    learner: Forest | Boosting, features_per_split: float
) -> trees.TreeParams:
    depth = min(learner.max_depth, MAX_TREE_DEPTH)
    return trees.TreeParams(
        depth,
        learner.min_leaf_rows,
        learner.max_bins,
        max(math.ceil(features_per_split), 1),
    )


def _build_mllib_params(learner: Forest | Boosting) -> dict[str, Any]:
    depth = min(learner.max_depth, MAX_TREE_DEPTH)
    return {
        "maxDepth": depth,
        "minInstancesPerNode": learner.min_leaf_rows,
        "maxBins": learner.max_bins,
    }
