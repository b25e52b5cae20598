"""Fit one MLlib model per case, for arbitrary regressors and for tree models on groups too large for one task.

MLlib does not support grouped training, so the rows are written once, partitioned by group, and each case runs as
an ordinary distributed fit over its group's partitions. Cases are independent, and callers run them concurrently.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any, NamedTuple

from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, RandomForestRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    greatest,
    least,
    lit,
    sort_array,
    xxhash64,
)

from strikemood.models.cases import feature_array
from strikemood.models.learners import Boosting, Forest
from strikemood.models.preparation import feature_names
from strikemood.models.shards import with_default_fold
from strikemood.session import Materializer, enable_checkpoints, scratch_tables
from strikemood.study import FEATURES, LABEL

ROWS_PER_PARTITION = 200_000


class CaseData(NamedTuple):
    """A case's keys and ``signals`` by name, its group's training rows in MLlib format, and their price range."""

    labels: dict[str, Any]
    train: DataFrame
    price_range: tuple[float, float]


def store_by_group(
    df: DataFrame, keys: Sequence[str], store: Materializer
) -> Callable[[Mapping[str, Any]], DataFrame]:
    """Materialize ``df`` partitioned by group. Return a function that reads only the files for the given key values."""
    partitioned = store(df.withColumn("group", xxhash64(*keys)), "group")

    def read_group(key_values: Mapping[str, Any]) -> DataFrame:
        key_literals = (
            lit(key_values[key]).cast(df.schema[key].dataType) for key in keys
        )
        return partitioned.filter(col("group") == xxhash64(*key_literals)).drop("group")

    return read_group


@contextmanager
def case_data(
    train: DataFrame, cases: DataFrame, keys: Sequence[str]
) -> Iterator[Iterator[CaseData]]:
    """Provide an iterator of ``CaseData`` for the cases whose group has training rows.

    The data is valid only inside the ``with`` block. Cases in the same group share one copy.
    """
    enable_checkpoints(train.sparkSession)
    train = with_default_fold(train).select(
        *keys, "sample_id", "fold_no", *FEATURES, LABEL
    )
    group_stats = train.groupBy(*keys).agg(count("*"), F.min(LABEL), F.max(LABEL))
    subsets = cases.groupBy(*keys).agg(sort_array(collect_set("signals")))

    def iter_cases(
        read_group: Callable[[Mapping[str, Any]], DataFrame], groups: DataFrame
    ) -> Iterator[CaseData]:
        for (
            *key,
            n_rows,
            min_price,
            max_price,
            signal_subsets,
        ) in groups.toLocalIterator():
            key_values = dict(zip(keys, key))
            # MLlib samples per partition, so reproducible results require deterministic partitioning and row order.
            group_df = read_group(key_values).repartition(
                math.ceil(n_rows / ROWS_PER_PARTITION), "sample_id"
            )
            group_df = group_df.sortWithinPartitions("sample_id").checkpoint()
            label = col(LABEL).cast("float").cast("double").alias("label")
            for signals in signal_subsets:
                case_df = with_feature_vector(group_df, signals).select(
                    "features", label, "fold_no"
                )
                yield CaseData(
                    key_values | {"signals": signals}, case_df, (min_price, max_price)
                )

    with scratch_tables(train.sparkSession) as store:
        yield iter_cases(
            store_by_group(train, keys, store),
            store(group_stats.join(subsets, list(keys))),
        )


def with_feature_vector(df: DataFrame, signals: str) -> DataFrame:
    """Add a ``features`` vector column containing the base features and the subset's signals."""
    return df.withColumn(
        "features", array_to_vector(feature_array(feature_names(signals)))
    )


def fit_tree_model(learner: Forest | Boosting, train: DataFrame, seed: int) -> Model:
    """Fit the learner on a case's training rows, with early stopping for boosted models."""
    return apply_early_stopping(
        learner.distributed(seed).fit(train), learner, train, seed
    )


def apply_early_stopping(
    model: Model, learner: Forest | Boosting, train: DataFrame, seed: int
) -> Model:
    """Truncate a boosted model at its early-stopping round. Other models are returned unchanged.

    MLlib has no patience-based stopping and cannot truncate a model, so the model is refitted with fewer rounds
    and the same seed, which produces the same trees.
    """
    if isinstance(learner, Forest) or learner.n_rounds <= learner.patience + 1:
        return model
    n_rounds = learner.last_round(compute_rmse_by_round(model, train))
    return (
        model
        if n_rounds == learner.n_rounds
        else learner.distributed(seed).setMaxIter(n_rounds).fit(train)
    )


def compute_rmse_by_round(model: GBTRegressionModel, df: DataFrame) -> list[float]:
    """Compute the RMSE after each boosting round in a single pass over ``df`` (``features, label``)."""
    return [math.sqrt(mse) for mse in model.evaluateEachIteration(df, "squared")]


def with_predictions(
    model: Model, df: DataFrame, signals: str, price_range: tuple[float, float]
) -> DataFrame:
    """Add ``predicted_price``. Random forest predictions are clipped to the training price range."""
    price = col("prediction")
    if isinstance(model, RandomForestRegressionModel):
        # In a tiny group, a tree's bootstrap sample can be empty, in which case it predicts 0.
        price = least(greatest(price, lit(price_range[0])), lit(price_range[1]))
    return model.transform(with_feature_vector(df, signals)).select(
        *df.columns, price.alias("predicted_price")
    )
