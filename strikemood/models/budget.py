"""Compute budgets for hyperparameter search."""

import math
from dataclasses import asdict, dataclass, replace

import numpy as np

# Per model size parameter: the study's lower and upper sampling bounds, and the smallest value worth fitting.
_SIZE_RANGES = {
    "forest_trees": (100, 800, 4),
    "forest_depth": (5, 50, 5),
    "boosting_rounds": (100, 800, 8),
    "boosting_depth": (3, 12, 3),
    "network_layers": (2, 10, 2),
}


@dataclass(frozen=True)
class Budget:
    """The number of trials and the upper limits on sampled model sizes.

    The defaults match the study. Lowering a limit scales down that parameter's whole range, so trials still vary
    in size. Every budget tries the same learning rates, leaf sizes and activations.
    """

    n_trials: int = 10
    forest_trees: int = 800
    forest_depth: int = 50
    boosting_rounds: int = 800
    boosting_depth: int = 12
    network_layers: int = 10
    network_epochs: int = 50

    def __post_init__(self) -> None:
        for name, value in asdict(self).items():
            if value < 1:
                raise ValueError(f"{name} must be at least 1, not {value}")

    def draw(self, param_name: str, rng: np.random.Generator) -> int:
        """Sample the named size parameter uniformly from its scaled range."""
        study_low, study_high, min_size = _SIZE_RANGES[param_name]
        high = getattr(self, param_name)
        low = min(max(math.ceil(study_low * high / study_high), min_size), high)
        return low + int(rng.random() * (high - low + 1))


STUDY_BUDGET = Budget()
# All ten trials, with trees small enough for a daily run.
TUNING_BUDGET = Budget(
    forest_trees=24, forest_depth=14, boosting_rounds=24, boosting_depth=4
)
# An ablation repeats the search for 16 subsets. This screens them with fewer, smaller models.
SCREENING_BUDGET = Budget(
    n_trials=2,
    forest_trees=8,
    forest_depth=8,
    boosting_rounds=4,
    boosting_depth=3,
    network_layers=3,
    network_epochs=15,
)
BUDGETS = {
    "study": STUDY_BUDGET,
    "tuning": TUNING_BUDGET,
    "screening": SCREENING_BUDGET,
}


def parse_budget(text: str) -> Budget:
    """Parse a budget name with optional overrides, such as ``study`` or ``screening,n_trials=5``."""
    name, *overrides = text.split(",")
    if name not in BUDGETS:
        raise ValueError(f"unknown budget {name!r}; choose from {', '.join(BUDGETS)}")
    return replace(
        BUDGETS[name],
        **{
            key: int(value)
            for key, value in (override.split("=") for override in overrides)
        },
    )
