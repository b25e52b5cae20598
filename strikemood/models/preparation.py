"""Imputation, scaling, cross-validation folds and feature vectors.

MLlib's ``Imputer`` and ``StandardScaler`` don't support grouping, so statistics are kept in DataFrames:
one aggregation computes them for all groups, and a join applies them.
"""

from collections.abc import Iterable, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, greatest, isnotnull, lit, when

from strikemood.operators.ordering import with_position
from strikemood.operators.sizing import broadcast_or_salt_join
from strikemood.session import materialize
from strikemood.study import BASE_FEATURES, FEATURES, GROUP_KEY, LABEL, SIGNAL_SUBSETS

SAMPLE_KEY = ("sample_id", *GROUP_KEY, "split_name")
NUMERIC_COLUMNS = (*FEATURES, LABEL)
TICKER_SPLIT = ("ticker", "split_name")
N_FOLDS = 5
# Every fold needs at least one row.
MIN_TRAIN_ROWS = N_FOLDS
# A standard deviation below this is floating-point noise, so the column is treated as constant.
MIN_STDDEV = 1e-9


def is_train() -> Column:
    return col("split_name") == "train"


def is_test() -> Column:
    return col("split_name") == "test"


def price_unit() -> Column:
    """Return the scale factor that normalizes prices across stocks and periods.

    An option's price is bounded by the larger of spot and strike. The one-dollar floor prevents an
    invalid near-zero spot from producing a relative price outlier that would distort the fit.
    """
    return greatest("spot", "strike", lit(1.0))


def _keys_with_option_type(pool_keys: Sequence[str]) -> list[str]:
    return list(dict.fromkeys([*pool_keys, "option_type"]))


def fit_statistics(
    samples_df: DataFrame,
    pool_keys: Sequence[str],
    columns: Sequence[str] = NUMERIC_COLUMNS,
) -> DataFrame:
    """Compute ``n_rows`` and three statistics per column, grouped by ``pool_keys`` and option type.

    ``<column>_fill`` is the imputation value: the mean pooled over both option types. ``<column>_mean`` and
    ``<column>_std`` are the mean and population standard deviation per option type after imputation.
    They are derived from the moments of the non-null values, so the samples are scanned only once.
    """
    agg_sql = ", ".join(
        f"count({c}) AS {c}_n, sum({c}) AS {c}_sum, var_pop({c}) AS {c}_var"
        for c in columns
    )
    moments_df = samples_df.groupBy(_keys_with_option_type(pool_keys)).agg(
        expr(f"struct(count(*) AS n_rows, {agg_sql}) AS sums")
    )
    pool_window = f"OVER (PARTITION BY {', '.join(pool_keys)})"
    fill_exprs = (
        f"try_divide(sum({c}_sum) {pool_window}, sum({c}_n) {pool_window}) AS {c}_fill"
        for c in columns
    )

    def build_imputed_stats_sql(c: str) -> list[str]:
        non_null_ratio = f"({c}_n / n_rows)"
        mean_diff = f"(if({c}_n > 0, {c}_sum / {c}_n, 0) - {c}_fill)"
        variance = f"{non_null_ratio} * (coalesce({c}_var, 0) + (1 - {non_null_ratio}) * pow({mean_diff}, 2))"
        return [
            f"{c}_fill",
            f"{c}_fill + {non_null_ratio} * {mean_diff} AS {c}_mean",
            f"sqrt({variance}) AS {c}_std",
        ]

    return (
        moments_df.select(*_keys_with_option_type(pool_keys), "sums.*")
        .selectExpr("*", *fill_exprs)
        .selectExpr(
            *_keys_with_option_type(pool_keys),
            "n_rows",
            *chain.from_iterable(map(build_imputed_stats_sql, columns)),
        )
    )


def _apply_statistics(
    df: DataFrame,
    stats_df: DataFrame,
    pool_keys: Sequence[str],
    expressions: dict[str, str],
) -> DataFrame:
    """Join the statistics and set columns from SQL expressions. Rows without matching statistics are dropped."""
    join_keys = _keys_with_option_type(pool_keys)
    stat_cols = [
        name for name in stats_df.columns if name.endswith(("_fill", "_mean", "_std"))
    ]
    joined_df = broadcast_or_salt_join(
        df, stats_df.selectExpr(*join_keys, *stat_cols), join_keys
    )
    output_exprs = {name: name for name in df.columns} | expressions
    return joined_df.selectExpr(
        *(f"{expression} AS {name}" for name, expression in output_exprs.items())
    )


def _impute_sql(column: str) -> str:
    return f"coalesce({column}, {column}_fill)"


def _z_score_sql(value_sql: str, column: str) -> str:
    return f"if({column}_std < {MIN_STDDEV}, 0, ({value_sql} - {column}_mean) / {column}_std)"


def impute_nulls(
    df: DataFrame,
    stats_df: DataFrame,
    pool_keys: Sequence[str],
    columns: Sequence[str] = NUMERIC_COLUMNS,
) -> DataFrame:
    """Replace nulls with ``<column>_fill``. Rows without matching statistics are dropped."""
    return _apply_statistics(
        df, stats_df, pool_keys, {name: _impute_sql(name) for name in columns}
    )


def standardize(
    df: DataFrame, stats_df: DataFrame, pool_keys: Sequence[str]
) -> DataFrame:
    """Impute features and label, then z-score the features. Constant features become 0; all-null ones stay null."""
    z_scores = {name: _z_score_sql(_impute_sql(name), name) for name in FEATURES}
    return _apply_statistics(
        df, stats_df, pool_keys, {**z_scores, LABEL: _impute_sql(LABEL)}
    )


def prepare_features(
    df: DataFrame, stats_df: DataFrame, pool_keys: Sequence[str], fill: bool = True
) -> DataFrame:
    """Convert features to z-scores, imputing first if ``fill`` is set. Any remaining null z-scores become 0."""
    z_scores = {
        name: _z_score_sql(_impute_sql(name) if fill else name, name)
        for name in FEATURES
    }
    return _apply_statistics(
        df,
        stats_df,
        pool_keys,
        {name: f"coalesce({z_score}, 0)" for name, z_score in z_scores.items()},
    )


def impute_per_split(
    samples_df: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS
) -> DataFrame:
    """Impute nulls with the mean per ticker and split, and count each row's imputed values in ``n_filled``."""
    n_filled_sql = " + ".join(
        f"int({name} IS NULL AND {name}_fill IS NOT NULL)" for name in columns
    )
    expressions = {name: _impute_sql(name) for name in columns} | {
        "n_filled": n_filled_sql
    }
    return _apply_statistics(
        samples_df,
        fit_statistics(samples_df, TICKER_SPLIT, columns),
        TICKER_SPLIT,
        expressions,
    )


def with_folds(train_df: DataFrame) -> DataFrame:
    """Add ``fold_no`` by splitting each group into contiguous folds in ``sample_id`` order, larger folds first."""
    index = col("position") - 1
    n_rows = col("position_total")
    base_size = floor(n_rows / N_FOLDS)
    remainder = n_rows % N_FOLDS
    fold = when(index < remainder * (base_size + 1), index / (base_size + 1)).otherwise(
        (index - remainder) / base_size
    )
    return with_position(train_df, GROUP_KEY, ["sample_id"]).select(
        *train_df.columns, (fold.cast("int") + 1).alias("fold_no")
    )


def feature_names(signal_subset: str) -> list[str]:
    """Return the base feature names followed by those in the given signal subset."""
    if signal_subset not in SIGNAL_SUBSETS:
        raise ValueError(
            f"unknown signal subset {signal_subset!r}; choose from {', '.join(SIGNAL_SUBSETS)}"
        )
    return [*BASE_FEATURES, *SIGNAL_SUBSETS[signal_subset]]


def expand_by_signal_subset(
    df: DataFrame, subsets: Iterable[str] = tuple(SIGNAL_SUBSETS)
) -> DataFrame:
    """Explode each row by signal subset, replacing the feature columns with ``signals`` and ``features``."""
    struct_exprs = (
        f"struct('{name}' AS signals, array({', '.join(feature_names(name))}) AS features)"
        for name in subsets
    )
    passthrough_cols = (name for name in df.columns if name not in FEATURES)
    return df.selectExpr(*passthrough_cols, f"inline(array({', '.join(struct_exprs)}))")


class ModellingSet:
    """The dataset used to train and evaluate models.

    Nulls are imputed with the mean per ticker and split, and rows that still have no price are dropped. A
    (ticker, option type) group is kept if it has enough training rows and at least one test row. ``sides``
    filters the groups by option type, but imputation means are still pooled over both types.
    """

    def __init__(self, samples_df: DataFrame, sides: Sequence[str] | None = None):
        def count_labelled_rows(split_filter: Column) -> Column:
            n_rows = when(
                split_filter & isnotnull(f"{LABEL}_fill"), col("n_rows")
            ).otherwise(0)
            return F.sum(n_rows).over(Window.partitionBy(*GROUP_KEY))

        split_counts = {
            "n_train": count_labelled_rows(is_train()),
            "n_test": count_labelled_rows(is_test()),
        }
        stats_df = materialize(
            fit_statistics(samples_df, TICKER_SPLIT).withColumns(split_counts)
        )
        if sides is not None:
            stats_df = stats_df.filter(col("option_type").isin(*sides))
        has_enough_rows = (col("n_train") >= MIN_TRAIN_ROWS) & (col("n_test") > 0)

        self.statistics = stats_df.filter(has_enough_rows)
        self.train_statistics = self.statistics.filter(is_train()).drop("split_name")
        self.groups = self.train_statistics.select(*GROUP_KEY, *split_counts)
        self.skipped_groups = (
            stats_df.filter(~has_enough_rows)
            .select(*GROUP_KEY, *split_counts)
            .distinct()
        )
        self.rows = impute_nulls(
            samples_df.select(*SAMPLE_KEY, *NUMERIC_COLUMNS),
            self.statistics,
            TICKER_SPLIT,
        )

    def standardized(self, df: DataFrame, per_split: bool = False) -> DataFrame:
        """Convert the features of a subset of this dataset's rows to non-null z-scores.

        Both splits are scaled with the training statistics by default. With ``per_split``, each uses its own.
        """
        stats_df, pool_keys = (
            (self.statistics, TICKER_SPLIT)
            if per_split
            else (self.train_statistics, ["ticker"])
        )
        return prepare_features(df, stats_df, pool_keys, fill=False)

    def train(self) -> DataFrame:
        """Return the standardized training rows."""
        return self.standardized(self.rows.filter(is_train()))

    def test(self, per_split: bool = False) -> DataFrame:
        """Return the standardized test rows."""
        return self.standardized(self.rows.filter(is_test()), per_split)

    def with_sizes(self, results_df: DataFrame) -> DataFrame:
        """Join each group's ``n_train`` and ``n_test`` row counts onto the results."""
        return broadcast_or_salt_join(results_df, self.groups, list(GROUP_KEY))
