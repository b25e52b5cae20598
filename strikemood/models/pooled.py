"""A single MLlib model trained across all tickers and both option types.

Prices are only comparable across stocks in relative terms, so the model adds log-moneyness as a
feature and predicts the option price as a fraction of spot or strike.
"""

import math
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, log, when

from strikemood.functions.black_scholes import payoff_sign
from strikemood.models.preparation import price_unit
from strikemood.study import FEATURES, LABEL

INPUT_COLUMNS = ("side", "log_moneyness", *FEATURES)
ROWS_PER_PARTITION = 500_000
MIN_PARTITIONS = 8


def _with_derived_features(samples_df: DataFrame) -> DataFrame:
    spot, strike = (when(col(name) > 0, col(name)) for name in ("spot", "strike"))
    return samples_df.withColumns(
        {
            "side": payoff_sign(),
            "log_moneyness": payoff_sign() * log(spot / strike),
            "unit": price_unit(),
        }
    )


@dataclass(frozen=True)
class PooledSettings:
    """Hyperparameters for the pooled model. ``family`` is ``forest`` or ``boosting``."""

    family: str = "forest"
    n_trees: int = 20
    max_depth: int = 7

    def regressor(self, seed: int) -> RandomForestRegressor | GBTRegressor:
        """Build the MLlib estimator for these hyperparameters."""
        params = {
            "labelCol": "relative_price",
            "maxDepth": self.max_depth,
            "minInstancesPerNode": 3,
            "seed": seed,
        }
        if self.family == "forest":
            return RandomForestRegressor(
                numTrees=self.n_trees, featureSubsetStrategy="0.6", **params
            )
        if self.family == "boosting":
            return GBTRegressor(maxIter=self.n_trees, stepSize=0.2, **params)
        raise ValueError(
            f"a pooled model is a 'forest' or 'boosting', not {self.family!r}"
        )


def fit_pooled(
    train_df: DataFrame, settings: PooledSettings, seed: int
) -> PipelineModel:
    """Fit a pipeline that imputes missing values with the training means and predicts the relative price."""
    df = _with_derived_features(train_df.dropna(subset=LABEL)).withColumn(
        "relative_price", col(LABEL) / col("unit")
    )
    non_null_counts = df.agg(
        *(count(name).alias(name) for name in (LABEL, *INPUT_COLUMNS))
    ).first()
    if not non_null_counts[LABEL]:
        raise ValueError(
            "there is no train row with a price to fit the pooled model on"
        )
    feature_cols = [name for name in INPUT_COLUMNS if non_null_counts[name]]
    imputed_cols = [f"{name}_filled" for name in feature_cols]
    stages = [
        Imputer(inputCols=feature_cols, outputCols=imputed_cols),
        VectorAssembler(inputCols=imputed_cols, outputCol="features"),
        settings.regressor(seed),
    ]
    # MLlib samples per partition, so reproducible fits need deterministic partitioning and row order.
    n_partitions = max(
        MIN_PARTITIONS, math.ceil(non_null_counts[LABEL] / ROWS_PER_PARTITION)
    )
    partitioned_df = df.repartition(n_partitions, "sample_id").sortWithinPartitions(
        "sample_id"
    )
    input_df = partitioned_df.select(*feature_cols, "relative_price").persist()
    try:
        return Pipeline(stages=stages).fit(input_df)
    finally:
        input_df.unpersist()


def predict_pooled(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add a ``predicted_price`` column using the pooled model."""
    predicted_price = (col("prediction") * col("unit")).alias("predicted_price")
    return model.transform(_with_derived_features(df)).select(
        *df.columns, predicted_price
    )
