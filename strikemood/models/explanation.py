"""Diagnostics for fitted tree models: boosting learning curves and permutation feature importance."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    expr,
    lit,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from strikemood.concurrency import map_to_table
from strikemood.functions.errors import root_mean_square
from strikemood.models import estimators, tree_training
from strikemood.models.cases import expand_cases, expand_trials
from strikemood.models.estimators import CaseData
from strikemood.models.evaluation import predict_large_cases
from strikemood.models.learners import Boosting, Forest
from strikemood.models.preparation import ModellingSet
from strikemood.operators.ordering import with_position
from strikemood.session import materialize, scratch_tables
from strikemood.study import ALL_SIGNALS, FEATURES, GROUP_KEY, LABEL

N_PERMUTATIONS = 5
# Importances are rounded to this many decimals for ranking, with ties broken by feature name.
RANKING_DECIMALS = 6
_CURVE_SCHEMA = "ticker string, option_type string, round_no int, train_rmse double, test_rmse double, is_best boolean"


def compute_learning_curves(
    dataset: ModellingSet, learner: Boosting, seed: int
) -> DataFrame:
    """Compute train and test RMSE per group after each completed round. ``is_best`` marks the last improving round."""
    with scratch_tables(dataset.rows.sparkSession) as store:
        groups = tree_training.split_cases_by_size(
            dataset.train(),
            expand_cases(dataset.groups, [ALL_SIGNALS]),
            GROUP_KEY,
            store,
        )
        models = store(
            tree_training.fit_cases(
                groups, expand_trials(groups.cases, 1), [learner], seed
            )
        )
        is_best = (
            row_number().over(
                Window.partitionBy(*GROUP_KEY).orderBy("train_rmse", "tree_no")
            )
            == 1
        )
        curve_columns = (
            col("tree_no").alias("round_no"),
            "train_rmse",
            "test_rmse",
            is_best.alias("is_best"),
        )
        curves = materialize(
            tree_training.compute_errors_by_round(
                models, dataset.test(), GROUP_KEY, store
            ).select(*GROUP_KEY, *curve_columns)
        )
        if groups.large_cases is None:
            return curves
        return curves.union(
            _compute_large_group_curves(dataset, groups.large_cases, learner, seed)
        )


def _compute_large_group_curves(
    dataset: ModellingSet, cases: DataFrame, learner: Boosting, seed: int
) -> DataFrame:
    spark = dataset.rows.sparkSession

    def compute_curve(case: CaseData) -> DataFrame:
        model = estimators.fit_tree_model(learner, case.train, seed)
        test = estimators.with_feature_vector(
            read_test_group(case.labels), ALL_SIGNALS
        ).withColumnRenamed(LABEL, "label")
        train_rmse, test_rmse = (
            estimators.compute_rmse_by_round(model, df) for df in (case.train, test)
        )
        key = [case.labels[name] for name in GROUP_KEY]
        best_index = train_rmse.index(min(train_rmse))
        rows = [
            (*key, i + 1, *errors, i == best_index)
            for i, errors in enumerate(zip(train_rmse, test_rmse))
        ]
        return spark.createDataFrame(rows, _CURVE_SCHEMA).coalesce(1)

    with scratch_tables(spark) as store, estimators.case_data(
        dataset.train(), cases, GROUP_KEY
    ) as case_iter:
        read_test_group = estimators.store_by_group(dataset.test(), GROUP_KEY, store)
        return map_to_table(spark, compute_curve, case_iter, _CURVE_SCHEMA)


def permute_features(df: DataFrame, n_permutations: int, seed: int) -> DataFrame:
    """Replicate each row per permutation and ``feature_name``, with that feature permuted within the row's group."""
    permuted_columns = {
        name: expr(f"if(feature_name = '{name}', donor.{name}, {name})")
        for name in FEATURES
    }
    exploded = _with_donor_features(df, n_permutations, seed).withColumn(
        "feature_name", explode(lit(list(FEATURES)))
    )
    return exploded.withColumns(permuted_columns).drop("donor")


def _with_donor_features(df: DataFrame, n_permutations: int, seed: int) -> DataFrame:
    """Replicate each row per permutation, adding the features of a randomly paired row in its group as ``donor``.

    Each permutation joins the rows' positions in id order to their positions in a seeded random order. Both are
    computed in slices, so a group of any size is permuted as a whole while the work is spread across tasks.
    """
    permutation_ids = explode(sequence(lit(1), lit(n_permutations)))
    df = df.select("sample_id", *GROUP_KEY, *FEATURES, LABEL)
    donor_features = df.select(
        "sample_id",
        *GROUP_KEY,
        struct(*FEATURES).alias("donor"),
        permutation_ids.alias("permutation"),
    )
    sort_key = xxhash64(lit(seed), "permutation", "sample_id")
    donors = with_position(
        donor_features, [*GROUP_KEY, "permutation"], [sort_key, "sample_id"]
    ).drop("sample_id", "position_total")
    recipients = with_position(df, GROUP_KEY, ["sample_id"]).withColumn(
        "permutation", permutation_ids
    )
    paired = recipients.join(donors, [*GROUP_KEY, "permutation", "position"])
    return paired.select(*df.columns, "permutation", "donor")


def _compute_permutation_errors(
    dataset: ModellingSet, learner: Forest | Boosting, n_permutations: int, seed: int
) -> DataFrame:
    """Compute test RMSE as ``error`` per group, permutation and ``feature_name`` (null for the unpermuted baseline)."""

    def aggregate_rmse(predictions: DataFrame) -> DataFrame:
        rmse = root_mean_square(col("predicted_price") - col(LABEL))
        return predictions.groupBy(*GROUP_KEY, "feature_name", "permutation").agg(
            rmse.alias("error")
        )

    with scratch_tables(dataset.rows.sparkSession) as store:
        train = dataset.train()
        test = store(dataset.test().drop("split_name"))
        groups = tree_training.split_cases_by_size(
            train, expand_cases(dataset.groups, [ALL_SIGNALS]), GROUP_KEY, store
        )
        models = store(
            tree_training.fit_cases(
                groups, expand_trials(groups.cases, 1), [learner], seed
            )
        )
        paired = _with_donor_features(test, n_permutations, seed)
        errors = materialize(
            tree_training.compute_permutation_errors(
                models, paired, GROUP_KEY, store
            ).drop("signals")
        )
        if groups.large_cases is None:
            return errors
        eval_df = permute_features(test, n_permutations, seed).unionByName(
            test, allowMissingColumns=True
        )
        return errors.unionByName(
            predict_large_cases(
                train,
                eval_df,
                groups.large_cases,
                GROUP_KEY,
                learner,
                seed,
                aggregate_rmse,
            )
        )


def compute_permutation_importance(
    dataset: ModellingSet, learner: Forest | Boosting, n_permutations: int, seed: int
) -> DataFrame:
    """Compute the mean increase in test RMSE per group when each feature is permuted (Breiman, 2001)."""
    errors = _compute_permutation_errors(dataset, learner, n_permutations, seed)
    group_window = Window.partitionBy(*GROUP_KEY)
    rank_window = group_window.orderBy(
        F.round("importance", RANKING_DECIMALS).desc(), "feature_name"
    )
    return (
        errors.groupBy(*GROUP_KEY, "feature_name")
        .agg(avg("error").alias("shuffled_rmse"))
        .withColumn(
            "rmse",
            F.max(when(col("feature_name").isNull(), col("shuffled_rmse"))).over(
                group_window
            ),
        )
        .dropna(subset="feature_name")
        .withColumn("importance", col("shuffled_rmse") - col("rmse"))
        .withColumn("feature_rank", row_number().over(rank_window))
    )
