"""Tests that batched fits sharing computation exactly match individual fits, using synthetic data."""

import tracemalloc
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pytest

from strikemood.models import tree_training, trees
from strikemood.models.learners import Boosting, Forest
from strikemood.study import SIGNAL_SUBSETS


def make_synthetic_groups():
    """Return (features, prices) pairs for groups with widely varying row counts and price scales."""
    rng = np.random.default_rng(1)
    feature_matrices = [
        rng.normal(size=(n_rows, 9)).astype(np.float32) for n_rows in (400, 5, 60)
    ]
    return [
        (x, (scale * np.exp(x[:, 0] + x[:, 7])).astype(float))
        for x, scale in zip(feature_matrices, (1e6, 0, 0.01))
    ]


def test_batched_forests_match_individual_fits():
    groups = make_synthetic_groups()
    forest = Forest(4)
    batched_forests = zip(
        *(
            step.by_fit()
            for step in forest.steps(trees.binned(groups, forest.max_bins), 1)
        )
    )
    for (x, y), group_trees in zip(groups, batched_forests, strict=True):
        assert [tree.tobytes() for tree in group_trees] == [
            tree.tobytes() for tree in forest.grow(x, y, 1)
        ]


def test_batched_boosting_applies_early_stopping_per_fit():
    boosting = Boosting(12, row_share=1.0, patience=3)
    binned_rows = trees.binned(make_synthetic_groups(), 128)
    fit_keys = [{"month": month} for month in range(3)]
    tree_rows = tree_training._iter_boosting_rows(
        fit_keys, binned_rows, boosting.steps(binned_rows, 1), boosting.patience
    )
    assert Counter(row["month"] for row in tree_rows) == {0: 12, 1: 4, 2: 12}


def test_batched_predictions_match_individual_predictions():
    groups = make_synthetic_groups()
    boosting = Boosting(5, 4, row_share=0.6, feature_share=0.6)
    binned_rows = trees.binned(groups, boosting.max_bins)
    inputs = np.concatenate([-x for x, _ in groups])
    roots = np.arange(len(groups)).repeat(binned_rows.sizes)
    batched_predictions = sum(
        trees.predict(step.tree, inputs, roots)
        for step in boosting.steps(binned_rows, 1)
    )
    individual_predictions = [
        sum(trees.predict(tree, -x) for tree in boosting.grow(x, y, 1))
        for x, y in groups
    ]
    assert (
        batched_predictions.tolist() == np.concatenate(individual_predictions).tolist()
    )


def test_small_folds_are_batched_together_and_large_fold_separately(monkeypatch):
    monkeypatch.setattr(tree_training, "_BATCH_ROWS", 100)
    batches = tree_training._batch_fits(
        tree_training._FitData({}, x, y) for x, y in make_synthetic_groups()
    )
    assert [[len(fit.y) for fit in batch] for batch in batches] == [[400], [5, 60]]


def test_rows_are_binned_once_for_all_subsets_and_trials(monkeypatch):
    monkeypatch.setattr(trees, "binned", Mock(wraps=trees.binned))
    batch = [tree_training._FitData({}, x, y) for x, y in make_synthetic_groups()]
    cases = [
        {"signals": signals, "trial_no": trial_no}
        for signals in SIGNAL_SUBSETS
        for trial_no in (1, 2)
    ]
    assert (
        len(
            list(
                tree_training._iter_binned_cases(
                    batch, cases, [Boosting(2), Boosting(3)]
                )
            )
        )
        == 32
    )
    assert trees.binned.call_count == 1


def test_forest_from_shared_bins_matches_direct_fit_on_feature_subset():
    (x, y), *_ = make_synthetic_groups()
    cases = [{"signals": signals, "trial_no": 1} for signals in ("GS", "VIX+PCR")]
    binned_cases = tree_training._iter_binned_cases(
        [tree_training._FitData({}, x, y)], cases, [Forest(3)]
    )
    for (_, forest, binned_rows), signals in zip(
        binned_cases, ([5], [7, 8]), strict=True
    ):
        expected_trees = forest.grow(x[:, [*range(5), *signals]], y, 1)
        assert [step.tree.tobytes() for step in forest.steps(binned_rows, 1)] == [
            tree.tobytes() for tree in expected_trees
        ]


def test_boosting_round_aggregates_only_sampled_rows_but_updates_all_predictions(
    monkeypatch,
):
    monkeypatch.setattr(trees, "_summed_in_table", Mock(wraps=trees._summed_in_table))
    (x, y), *_ = make_synthetic_groups()
    for step in Boosting(3, row_share=0.5).steps(trees.binned([(x, y)], 128), 1):
        assert step.added.tolist() == trees.predict(step.tree, x).tolist()
    assert max(
        len(call.args[1].numbers) for call in trees._summed_in_table.call_args_list
    ) < 0.6 * len(y)


@pytest.mark.parametrize("max_bins", [128, 256, 300])
def test_deep_forest_avoids_row_sorts_and_matches_dense_histogram_fit(
    monkeypatch, max_bins
):
    forest = Forest(3, 30, 1, max_bins=max_bins)
    binned_rows = trees.binned(make_synthetic_groups(), max_bins)
    monkeypatch.setattr(np, "sort", Mock(wraps=np.sort))
    baseline_trees = [step.tree.tobytes() for step in forest.steps(binned_rows, 1)]
    assert all(
        call.args[0].shape[-1] <= len(binned_rows.bins)
        for call in np.sort.call_args_list
    )
    for sparse_threshold in (0, np.inf):
        monkeypatch.setattr(trees, "_SPARSE_BINS", sparse_threshold)
        assert [
            step.tree.tobytes() for step in forest.steps(binned_rows, 1)
        ] == baseline_trees
