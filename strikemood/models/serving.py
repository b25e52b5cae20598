"""Model persistence and batch inference on quotes from another period.

Stock prices drift between periods, and trees can't extrapolate. These models therefore use
moneyness (strike / spot) in place of the strike, and predict a relative price.
"""

import uuid
from functools import reduce

from pyspark.ml.regression import GBTRegressionModel, RandomForestRegressionModel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide

from strikemood.concurrency import map_concurrently, map_to_table
from strikemood.models import tree_training
from strikemood.models.cases import expand_cases, expand_trials
from strikemood.models.estimators import (
    CaseData,
    case_data,
    fit_tree_model,
    store_by_group,
    with_predictions,
)
from strikemood.models.learners import Boosting, Forest, settings_to_json
from strikemood.models.preparation import (
    ModellingSet,
    impute_nulls,
    is_train,
    price_unit,
)
from strikemood.operators.sizing import broadcast_or_salt_join
from strikemood.session import materialize, scratch_tables
from strikemood.sources.outputs import Workspace
from strikemood.study import ALL_SIGNALS, FEATURES, GROUP_KEY, LABEL

# Tables with one row per model, tree and group, respectively. Large groups are saved as MLlib models in ``folder``.
MODELS = "models"
TREES = "model_trees"
STATISTICS = "model_statistics"
_MODEL_SCHEMA = """ticker string, option_type string, family string, settings string,
    min_price double, max_price double, folder string"""
MODEL_TYPES = {
    Forest.family: RandomForestRegressionModel,
    Boosting.family: GBTRegressionModel,
}


def _build_relative_inputs(imputed_df: DataFrame) -> DataFrame:
    """Add the price scale ``unit`` and replace strike with moneyness. A null or zero spot counts as at the money."""
    moneyness = coalesce(try_divide("strike", "spot"), lit(1.0))
    return imputed_df.withColumns({"unit": price_unit(), "strike": moneyness}).fillna(
        0.0, list(FEATURES)
    )


def save_models(
    dataset: ModellingSet, learner: Forest | Boosting, seed: int, workspace: Workspace
) -> None:
    """Fit one model per group and save it with the statistics needed for imputation at inference time."""

    def fit_and_save(case: CaseData) -> tuple:
        # Use a relative path so that the workspace can be moved.
        model_dir = f"saved_models/{uuid.uuid4().hex}"
        fit_tree_model(learner, case.train, seed).save(f"{workspace.path}/{model_dir}")
        return (
            *(case.labels[name] for name in GROUP_KEY),
            learner.family,
            settings_to_json(learner),
            *case.price_range,
            model_dir,
        )

    train_df = _build_relative_inputs(dataset.rows.filter(is_train())).withColumn(
        LABEL, col(LABEL) / col("unit")
    )
    with scratch_tables(workspace.spark) as materializer:
        groups = tree_training.split_cases_by_size(
            train_df,
            expand_cases(dataset.groups, [ALL_SIGNALS]),
            GROUP_KEY,
            materializer,
        )
        workspace.table(TREES).write(
            tree_training.fit_cases(
                groups, expand_trials(groups.cases, 1), [learner], seed
            )
        )
        small_groups_df = broadcast_or_salt_join(
            train_df, groups.cases, GROUP_KEY, "left_semi"
        )
        models_df = small_groups_df.groupBy(*GROUP_KEY).agg(
            lit(learner.family).alias("family"),
            lit(settings_to_json(learner)).alias("settings"),
            F.min(LABEL).alias("min_price"),
            F.max(LABEL).alias("max_price"),
            lit(None).cast("string").alias("folder"),
        )
        if groups.large_cases is not None:
            with case_data(train_df, groups.large_cases, GROUP_KEY) as cases:
                model_rows = list(
                    map_concurrently(workspace.spark, fit_and_save, cases)
                )
            models_df = models_df.union(
                workspace.spark.createDataFrame(model_rows, _MODEL_SCHEMA)
            )
        workspace.table(MODELS).write(models_df)
    workspace.table(STATISTICS).write(dataset.train_statistics)


def price_with_saved_models(quotes_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Return each quote with ``has_model`` and the ``predicted_price`` from its group's saved model, if any."""
    stats_df = workspace.table(STATISTICS).read()
    output_cols = ("row_id", *GROUP_KEY, LABEL)
    quotes_df = materialize(quotes_df.select(*output_cols, *FEATURES))
    unmatched_df = broadcast_or_salt_join(
        quotes_df, stats_df.select(*GROUP_KEY), list(GROUP_KEY), "left_anti"
    ).selectExpr(*output_cols, "false AS has_model", "double(NULL) AS predicted_price")

    def convert_to_dollars(relative_df: DataFrame) -> DataFrame:
        return relative_df.selectExpr(
            *output_cols,
            "true AS has_model",
            "predicted_price * unit AS predicted_price",
        )

    def predict_group(model_row: Row) -> DataFrame:
        price_range = model_row.min_price, model_row.max_price
        model = MODEL_TYPES[model_row.family].load(
            f"{workspace.path}/{model_row.folder}"
        )
        return convert_to_dollars(
            with_predictions(
                model, read_group(model_row.asDict()), ALL_SIGNALS, price_range
            )
        )

    result_dfs = [unmatched_df]
    mllib_models_df = workspace.table(MODELS).read().dropna(subset="folder")
    input_df = _build_relative_inputs(
        impute_nulls(quotes_df, stats_df, ["ticker"], FEATURES)
    )
    with scratch_tables(workspace.spark) as materializer:
        if workspace.table(TREES).exists():
            relative_df = tree_training.predict_cases(
                workspace.table(TREES).read(), input_df, GROUP_KEY, materializer
            )
            result_dfs.append(materialize(convert_to_dollars(relative_df)))
        if not mllib_models_df.isEmpty():
            read_group = store_by_group(input_df, GROUP_KEY, materializer)
            result_dfs.append(
                map_to_table(
                    workspace.spark,
                    predict_group,
                    mllib_models_df.toLocalIterator(),
                    unmatched_df.schema,
                )
            )
    return reduce(DataFrame.union, result_dfs)
