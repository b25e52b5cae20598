"""Per-group selection between tuned random forests and gradient boosting, cross-validated on training data only."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql.functions import (
    array_min,
    array_position,
    col,
    collect_list,
    lit,
    row_number,
    sort_array,
    struct,
)

from strikemood.concurrency import map_concurrently, map_to_table
from strikemood.functions.errors import error_metrics
from strikemood.models.budget import Budget
from strikemood.models.cases import expand_cases
from strikemood.models.estimators import (
    CaseData,
    case_data,
    fit_tree_model,
    store_by_group,
    with_predictions,
)
from strikemood.models.learners import (
    Boosting,
    Forest,
    settings_to_json,
    trial_json_column,
    trial_setting_column,
)
from strikemood.models.preparation import ModellingSet, prepare_features, with_folds
from strikemood.models.search import draw_trials, score_trials
from strikemood.models.serving import MODEL_TYPES
from strikemood.operators.sizing import broadcast_or_salt_join
from strikemood.session import materialize, scratch_tables
from strikemood.sources.outputs import Table, Workspace
from strikemood.study import ALL_SIGNALS, GROUP_KEY, LABEL

REPORT = "selection_report"
MODELS = "selected_models"
STATISTICS = "selected_statistics"
# The hyperparameter that sets the number of trees for each model family.
SIZE_SETTINGS = {Forest.family: "n_trees", Boosting.family: "n_rounds"}
# Trials per checkpointed batch. An interruption loses at most one batch, but each batch costs one extra fit.
TRIALS_PER_STEP = 2
_WINNER_COLUMNS = (*GROUP_KEY, "model_name", "best_trial", "is_chosen")
_REFIT_SCHEMA = """ticker string, option_type string, model_name string, best_params string, folder string,
    min_price double, max_price double, mae double, rmse double, nrmse double"""

Trials = Sequence[Forest | Boosting]


def select_models(
    dataset: ModellingSet,
    budget: Budget,
    seed: int,
    workspace: Workspace,
    input_fingerprint: str,
) -> DataFrame:
    """Tune both model families, refit and test the best trial of each, save the better model, and return the report.

    Trials already in ``<family>_selection_trials`` for the same ``input_fingerprint``, budget and seed are skipped.
    """
    trials = {family: draw_trials(family, budget, seed) for family in SIZE_SETTINGS}
    train_df = materialize(with_folds(dataset.train()))
    fingerprint = f"{input_fingerprint}; {budget}; seed {seed}"

    def tune_family(family: str) -> DataFrame:
        table = workspace.table(f"{family}_selection_trials")
        return _load_or_score_trials(
            train_df,
            dataset.groups.select(*GROUP_KEY),
            trials[family],
            seed,
            table,
            fingerprint,
        )

    best_df = materialize(
        _select_best_trials(
            DataFrame.union(*map_concurrently(workspace.spark, tune_family, trials))
        )
    )
    report_df = best_df.join(
        _refit_best_trials(train_df, dataset.test(), best_df, trials, seed, workspace),
        [*GROUP_KEY, "model_name"],
    )
    selected_df = report_df.filter("is_chosen").select(
        *GROUP_KEY, "model_name", "best_params", "folder", "min_price", "max_price"
    )
    workspace.table(STATISTICS).write(dataset.train_statistics)
    workspace.table(MODELS).write(selected_df)
    tuning_cols = (
        "model_name",
        "n_train",
        "trial_sizes",
        "trial_mses",
        "best_trial",
        "best_params",
    )
    report_df = dataset.with_sizes(report_df).select(
        *GROUP_KEY, *tuning_cols, "mae", "rmse", "nrmse", "is_chosen"
    )
    return workspace.save(REPORT, report_df)


def price_with_selected_models(
    samples_df: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return ``sample_id, predicted_price`` for groups with a saved model, imputing nulls with training means."""

    def predict_group(model_row: Row) -> DataFrame:
        model = MODEL_TYPES[model_row.model_name].load(
            f"{workspace.path}/{model_row.folder}"
        )
        predictions_df = with_predictions(
            model,
            read_group(model_row.asDict()),
            ALL_SIGNALS,
            (model_row.min_price, model_row.max_price),
        )
        return predictions_df.select("sample_id", "predicted_price")

    with scratch_tables(workspace.spark) as materializer:
        read_group = store_by_group(
            prepare_features(
                samples_df, workspace.table(STATISTICS).read(), ["ticker"]
            ),
            GROUP_KEY,
            materializer,
        )
        model_rows = workspace.table(MODELS).read().toLocalIterator()
        return map_to_table(
            workspace.spark,
            predict_group,
            model_rows,
            "sample_id long, predicted_price double",
        )


def _load_or_score_trials(
    train_df: DataFrame,
    groups_df: DataFrame,
    trials: Trials,
    seed: int,
    table: Table,
    fingerprint: str,
) -> DataFrame:
    """Score and save trials missing from the table, then return each group's trial settings and fold errors."""
    family = trials[0].family
    for offset in range(0, len(trials), TRIALS_PER_STEP):
        pending_df = groups_df
        is_resumed = table.mark() == fingerprint
        if is_resumed:
            pending_df = groups_df.join(
                table.read().filter(col("trial_no") == offset + 1),
                list(GROUP_KEY),
                "left_anti",
            )
            if pending_df.isEmpty():
                continue
        scores_df = score_trials(
            train_df,
            expand_cases(pending_df, [ALL_SIGNALS]),
            trials[offset : offset + TRIALS_PER_STEP],
            seed,
        )
        scores_df = scores_df.withColumn("trial_no", col("trial_no") + offset).select(
            *GROUP_KEY,
            lit(family).alias("model_name"),
            "trial_no",
            trial_setting_column(trials, SIZE_SETTINGS[family]).alias("size"),
            trial_json_column(trials).alias("settings"),
            "fold_mses",
            col("objective").alias("cv_mse"),
        )
        (table.append if is_resumed else table.write)(scores_df, fingerprint)
    return table.read().join(groups_df, list(GROUP_KEY), "left_semi")


def _select_best_trials(scores_df: DataFrame) -> DataFrame:
    """Collect the ordered trials per group and family, pick the lowest MSE, and flag each group's best family.

    Ties go to the earliest trial within a family, and to the random forest between families.
    """
    sorted_trials = sort_array(
        collect_list(struct("trial_no", "size", "cv_mse"))
    ).alias("trials")
    min_mse = array_min("trials.cv_mse")
    rank_window = Window.partitionBy(*GROUP_KEY).orderBy(
        min_mse, col("model_name") != Forest.family
    )
    return (
        scores_df.groupBy(*GROUP_KEY, "model_name")
        .agg(sorted_trials)
        .select(
            *GROUP_KEY,
            "model_name",
            col("trials.size").alias("trial_sizes"),
            col("trials.cv_mse").alias("trial_mses"),
            array_position("trials.cv_mse", min_mse).cast("int").alias("best_trial"),
            (row_number().over(rank_window) == 1).alias("is_chosen"),
        )
    )


def _refit_best_trials(
    train_df: DataFrame,
    test_df: DataFrame,
    best_df: DataFrame,
    trials: dict[str, Trials],
    seed: int,
    workspace: Workspace,
) -> DataFrame:
    """Refit each best trial on all training rows and return test metrics. Selected models are saved to ``folder``."""

    def refit(case: CaseData) -> DataFrame:
        learner = trials[case.labels["model_name"]][case.labels["best_trial"] - 1]
        model = fit_tree_model(learner, case.train, seed)
        model_dir = ""
        if case.labels["is_chosen"]:
            model_dir = f"saved_models/{uuid.uuid4().hex}"
            model.save(f"{workspace.path}/{model_dir}")
        metadata = case.labels | dict(zip(("min_price", "max_price"), case.price_range))
        metadata |= {"best_params": settings_to_json(learner), "folder": model_dir}
        predictions_df = with_predictions(
            model, read_test_group(case.labels), ALL_SIGNALS, case.price_range
        )
        return predictions_df.agg(*error_metrics()).withColumns(
            {name: lit(value) for name, value in metadata.items()}
        )

    cases_df = expand_cases(best_df.select(*_WINNER_COLUMNS), [ALL_SIGNALS])
    train_df = broadcast_or_salt_join(
        train_df, best_df.select(*_WINNER_COLUMNS), list(GROUP_KEY)
    )
    with scratch_tables(workspace.spark) as materializer, case_data(
        train_df, cases_df, _WINNER_COLUMNS
    ) as cases:
        read_test_group = store_by_group(test_df, GROUP_KEY, materializer)
        return map_to_table(workspace.spark, refit, cases, _REFIT_SCHEMA)
