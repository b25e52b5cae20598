"""Tests for per-group tree model selection and persistence, using synthetic samples and small models."""

import numpy as np
import pytest

from strikemood.models import selection
from strikemood.models.budget import Budget
from tests.helpers import collect_sorted_tuples

SMALL_BUDGET = Budget(
    n_trials=2, forest_trees=4, forest_depth=3, boosting_rounds=2, boosting_depth=1
)


def test_tie_break_prefers_earliest_trial_and_forest(spark):
    scores_df = spark.range(6).selectExpr(
        *(
            "'AA' AS ticker",
            "'put' AS option_type",
            "if(id < 3, 'boosting', 'forest') AS model_name",
        ),
        *(
            "int(id % 3 + 1) AS trial_no",
            "100 AS size",
            "if(id % 3 = 0, 2D, 1D) AS cv_mse",
        ),
    )
    actual = collect_sorted_tuples(
        selection._select_best_trials(scores_df),
        "model_name",
        "best_trial",
        "is_chosen",
    )
    assert actual == [("boosting", 2, False), ("forest", 2, True)]
