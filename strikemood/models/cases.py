"""Helpers for building cases. A case is one model to fit: a row of group keys and the ``signals`` to train on."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr, lit, sequence


def expand_cases(groups: DataFrame, subsets: Sequence[str]) -> DataFrame:
    """Explode each group into one row per signal subset."""
    return groups.withColumn("signals", explode(lit(list(subsets))))


def expand_trials(cases: DataFrame, n_trials: int) -> DataFrame:
    """Explode each case into one row per trial, with a 1-based ``trial_no``."""
    return cases.withColumn("trial_no", explode(sequence(lit(1), lit(n_trials))))


def feature_array(names: Sequence[str]) -> Column:
    """Build a single-precision array of the named features, rounding away summation-order noise in their means."""
    return expr(f"array({', '.join(f'float({name})' for name in names)})")
