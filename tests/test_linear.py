"""Tests for feature preprocessing, plus NumPy reference implementations of ridge regression."""

from itertools import groupby

import numpy as np
import pytest

from strikemood.models.preparation import ModellingSet, feature_names
from strikemood.plans import preparation
from strikemood.plans.inputs import load_samples
from strikemood.study import LABEL, SIGNAL_SUBSETS
from tests.helpers import assert_same_rows, collect_column, collect_sorted_tuples
from tests.samples import load_model_groups, make_synthetic_samples, rmse


def to_matrix(pdf, signals):
    return pdf[[*feature_names(signals), LABEL]].to_numpy(float)


def ridge_errors(train, test, penalty):
    mean = train.mean(axis=0)
    std = train.std(axis=0)[:-1]
    scale = np.where(std >= 1e-9, std, np.inf)
    x, x_test = (
        np.nan_to_num((split - mean)[:, :-1] / scale) for split in (train, test)
    )
    weights = np.linalg.solve(
        x.T @ x + penalty * len(x) * np.eye(x.shape[1]), x.T @ (train - mean)[:, -1]
    )
    return mean[-1] + x_test @ weights - test[:, -1]


def fold_errors(train, penalty):
    folds = np.array_split(np.arange(len(train)), 5)
    errors = [
        ridge_errors(np.delete(train, fold, axis=0), train[fold], penalty)
        for fold in folds
    ]
    return [(len(residuals), rmse(residuals) ** 2) for residuals in errors]


def expected_ablation(data_dir):
    for key, (train, test) in load_model_groups(data_dir).items():
        for signals in SIGNAL_SUBSETS:
            errors = ridge_errors(
                to_matrix(train, signals), to_matrix(test, signals), 0.01
            )
            nrmse = rmse(errors) / test[LABEL].mean() if test[LABEL].mean() else None
            yield (
                *key,
                signals,
                len(train),
                len(test),
                np.abs(errors).mean(),
                rmse(errors),
                nrmse,
            )


@pytest.fixture(params=["landed", "awkward"])
def samples_dir(request, data_dir, landing):
    """Return the path to the landed samples or to edge cases (signals null in a split, constant, or varying in one fold)."""
    if request.param == "landed":
        return data_dir
    null_signals = [
        {**row, "gs": 0.1, "sc" if row["split_name"] == "train" else "pcr": None}
        for row in make_synthetic_samples(42)
    ]
    varies_in_one_fold = [
        {**row, "gs": 0.3 + (row["sample_id"] == 101)}
        for row in make_synthetic_samples(36, "BB", 100)
    ]
    zero_labels = [
        {**row, LABEL: 0.0} for row in make_synthetic_samples(7, "FREE", 200)
    ]
    null_labels = [
        {**row, LABEL: None} for row in make_synthetic_samples(9, "UNPRICED", 300)
    ]
    return landing.add(
        "pricing_samples",
        *null_signals,
        *varies_in_one_fold,
        *zero_labels,
        *null_labels,
        *make_synthetic_samples(5, "THIN", 400)
    ).path


def test_imputes_and_scales_varying_constant_and_null_columns(spark, landing):
    def make_sample(sample_id, strike, split_name="train", option_type="call"):
        key = {
            "sample_id": sample_id,
            "ticker": "AA",
            "option_type": option_type,
            "split_name": split_name,
        }
        return {**key, "strike": strike, "gs": 0.1}

    test_rows = [make_sample(4, None, "test"), make_sample(5, 8.0, "test", "put")]
    landing.add(
        "pricing_samples",
        make_sample(1, 1.0),
        make_sample(2, None),
        make_sample(3, 3.0),
        *test_rows
    )
    columns = ("sample_id", "strike", "gs", "sc")
    z = 1.5**0.5

    imputed = collect_sorted_tuples(
        preparation.impute_means(spark, landing.path), "sample_id", "strike", "n_filled"
    )
    assert imputed == [(1, 1.0, 0), (2, 2.0, 1), (3, 3.0, 0), (4, 8.0, 1), (5, 8.0, 0)]
    scaled_per_split = collect_sorted_tuples(
        preparation.standardize_features(spark, landing.path), *columns
    )
    assert_same_rows(
        scaled_per_split,
        [(n, strike, 0, None) for n, strike in enumerate((-z, 0, z, 0, 0), start=1)],
    )
    scaled_by_train = collect_sorted_tuples(
        preparation.prepare_with_train_statistics(spark, landing.path), *columns
    )
    assert_same_rows(
        scaled_by_train,
        [(n, strike, 0, 0) for n, strike in enumerate((-z, 0, z, 0), start=1)],
    )


def test_scales_test_rows_with_train_statistics_unless_per_split(spark, landing):
    rows = [
        {**row, "spot": row["spot"] + 10 * (row["split_name"] == "test")}
        for row in make_synthetic_samples(30)
    ]
    dataset = ModellingSet(
        load_samples(spark, landing.add("pricing_samples", *rows).path)
    )
    assert min(collect_column(dataset.test(), "spot")) > 10
    scaled_per_split = collect_column(dataset.test(per_split=True), "spot")
    assert (np.mean(scaled_per_split), np.std(scaled_per_split)) == pytest.approx(
        (0, 1), abs=1e-9
    )
