"""Tests for per-case MLlib models: cross-validation vs. separate fits, early stopping, learning curves, importance."""

from dataclasses import replace

import numpy as np
import pytest

from strikemood.models import estimators, explanation
from strikemood.models.cases import expand_cases
from strikemood.models.learners import Boosting, Forest
from strikemood.models.preparation import ModellingSet, with_folds
from strikemood.plans.inputs import load_samples
from strikemood.study import ALL_SIGNALS, FEATURES, GROUP_KEY, LABEL
from tests.helpers import collect_sorted_tuples
from tests.samples import make_synthetic_samples


def prepare_training_inputs(spark, landing, rows, signals=ALL_SIGNALS):
    dataset = ModellingSet(
        load_samples(spark, landing.add("pricing_samples", *rows).path)
    )
    return with_folds(dataset.train()), expand_cases(dataset.groups, [signals])


def test_large_group_fit_spans_multiple_partitions_and_is_deterministic(
    spark, landing, monkeypatch
):
    monkeypatch.setattr(estimators, "ROWS_PER_PARTITION", 100)
    train_df, cases_df = prepare_training_inputs(
        spark, landing, make_synthetic_samples(500)
    )
    model_dumps = []
    for df in (train_df, train_df.repartition(7)):
        with estimators.case_data(df, cases_df, GROUP_KEY) as (case,):
            assert (case.train.count(), case.train.rdd.getNumPartitions()) == (400, 4)
            model_dumps.append(
                estimators.fit_tree_model(
                    Forest(3, 3), case.train, 1
                ).toDebugString.partition("\n")[2]
            )
    assert model_dumps[0] == model_dumps[1]


def test_early_stopping_counts_rounds_since_last_strict_improvement():
    assert Boosting(patience=3).last_round([5, 4, 4, 6, 3, 3, 3, 3, 1]) == 8
    assert Boosting(patience=3).last_round([5, 4, 4, 6, 3]) == 5


def test_each_permutation_shuffles_one_feature_across_its_group(
    spark, landing, many_slices
):
    landing.add(
        "pricing_samples",
        *make_synthetic_samples(60),
        *make_synthetic_samples(20, "BB", 500)
    )
    samples_df = load_samples(spark, landing.path)
    original = samples_df.toPandas().set_index("sample_id")
    orderings = set()
    permutations = (
        explanation.permute_features(samples_df, 2, 42)
        .toPandas()
        .groupby(["ticker", "permutation", "feature_name"])
    )
    for (ticker, _, feature), permuted in permutations:
        baseline = original[original.ticker == ticker].sort_index()
        permuted = permuted.set_index("sample_id").sort_index()
        other_columns = [column for column in (*FEATURES, LABEL) if column != feature]
        assert permuted[other_columns].equals(baseline[other_columns]) and sorted(
            permuted[feature]
        ) == sorted(baseline[feature])
        assert (permuted[feature] != baseline[feature]).mean() > 0.7
        orderings.add(tuple(permuted[feature]))
    assert len(orderings) == 2 * 2 * len(FEATURES)
