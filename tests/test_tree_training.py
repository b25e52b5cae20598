"""Tests for in-task tree training on synthetic data: exhaustive search and distributed fit comparisons, job counts."""

import threading

import numpy as np
import pytest
from strikemood.models import tree_training, trees
from strikemood.models.budget import Budget
from strikemood.models.learners import Boosting
from strikemood.plans import features
from strikemood.session import materialize
from strikemood.study import FEATURES, LABEL
from tests.helpers import collect_column, collect_sorted_tuples
from tests.work import get_shuffle_write_bytes

ONE_TRIAL_BUDGET = Budget(n_trials=1, boosting_rounds=2, boosting_depth=1)
N_GROUPS = 20


def exact_split_predictions(x, y, depth, min_leaf_rows):
    """Return the in-sample predictions of a tree built by exhaustive split search at each node."""
    split_masks = (
        column <= threshold for column in x.T for threshold in np.unique(column)
    )
    split_masks = [
        left_mask
        for left_mask in split_masks
        if min(left_mask.sum(), (~left_mask).sum()) >= min_leaf_rows
    ]
    predictions = np.full(len(y), y.mean())
    if depth and split_masks:
        left_mask = min(
            split_masks,
            key=lambda left_mask: sum(
                y[mask].var() * mask.sum() for mask in (left_mask, ~left_mask)
            ),
        )
        for mask in (left_mask, ~left_mask):
            predictions[mask] = exact_split_predictions(
                x[mask], y[mask], depth - 1, min_leaf_rows
            )
    return predictions


@pytest.mark.parametrize(
    ("depth", "min_leaf_rows"), [(1, 1), (4, 7), (30, 2), (3, 200)]
)
def test_tree_selects_best_split_at_every_node(depth, min_leaf_rows):
    rng = np.random.default_rng(1)
    x = rng.integers(40, size=(300, 3)).astype(np.float32)
    y = rng.normal(size=300)
    (tree,) = Boosting(1, depth, row_share=1.0, min_leaf_rows=min_leaf_rows).grow(
        x, y, 1
    )
    assert trees.predict(tree, x) == pytest.approx(
        exact_split_predictions(x, y, depth, min_leaf_rows)
    )


def test_training_rows_serialize_without_shuffle_and_deserialize_in_order_with_duplicate_ids(
    spark,
):
    random_exprs = (
        f"rand({seed}) AS {name}" for seed, name in enumerate((*FEATURES, LABEL))
    )
    train_df = materialize(
        spark.range(0, 30_000, 1, 3).selectExpr(
            "id % 2 AS month", "id % 1000 AS sample_id", *random_exprs
        )
    )
    cases_df = spark.range(2).selectExpr("id AS month", "'none' AS signals")
    shuffle_bytes_before = get_shuffle_write_bytes(spark)
    packets = (
        tree_training.split_cases_by_size(train_df, cases_df, ["month"], materialize)
        .packets.filter("month = 1")
        .toArrow()
    )
    assert get_shuffle_write_bytes(spark) - shuffle_bytes_before < 30_000
    expected = train_df.filter("month = 1").orderBy("sample_id", LABEL).toPandas()
    deserialized = tree_training._deserialize_packets(
        packets, list(range(packets.num_rows))
    )
    assert deserialized.labels.tolist() == expected[LABEL].tolist()
    assert (
        deserialized.x.tolist()
        == expected[list(FEATURES)].to_numpy(np.float32).tolist()
    )
