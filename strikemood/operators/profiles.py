"""Exact and approximate profiling of numeric columns and keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    stddev_samp,
    struct,
    xxhash64,
)

from strikemood.operators.ordering import compute_exact_quantiles
from strikemood.operators.ratios import level_columns
from strikemood.study import TRADE_KEY

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8 percent.
SKETCH_BITS = 14


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's count, mean, sample standard deviation, min, max and exact quartiles, ignoring nulls."""
    summaries = (
        struct(
            lit(name).alias("column_name"),
            count(name).alias("n_values"),
            avg(name).alias("mean_value"),
            stddev_samp(name).alias("std_value"),
            F.min(name).alias("min_value"),
            F.max(name).alias("max_value"),
        )
        for name in columns
    )
    stats = df.agg(array(*summaries).alias("summaries")).select(inline("summaries"))
    unpivoted = df.unpivot([], list(columns), "column_name", "value")
    quartiles = compute_exact_quantiles(unpivoted, ["column_name"], "value", QUARTILES)
    return stats.join(quartiles, "column_name", "left").select(
        "column_name",
        "n_values",
        "mean_value",
        "std_value",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def sketch_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return the exact count, min and max, and quantiles from a mergeable sketch, per group and non-empty column."""
    sketches = (
        struct(
            lit(name).alias("column_name"),
            count(name).alias("n_values"),
            F.min(name).alias("min_value"),
            percentile_approx(name, list(quantiles.values()), QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
            F.max(name).alias("max_value"),
        )
        for name in columns
    )
    quantile_cols = (
        col("quantiles")[index].alias(name) for index, name in enumerate(quantiles)
    )
    return (
        df.groupBy(*keys)
        .agg(array(*sketches).alias("sketches"))
        .select(*keys, inline("sketches"))
        .filter(col("n_values") > 0)
        .select(
            *keys, "column_name", "n_values", "min_value", *quantile_cols, "max_value"
        )
    )


def sketch_distinct_trades(snapshots: DataFrame) -> DataFrame:
    """Estimate distinct contract and trade counts per ticker, per sector and overall.

    HyperLogLog sketches are built once per ticker, then merged for the sector and market rollups.
    """
    ticker_sketches = (
        snapshots.dropna(subset=list(TRADE_KEY))
        .groupBy("ticker", "sector")
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg(xxhash64("contract_symbol"), SKETCH_BITS).alias(
                "approx_contracts"
            ),
            hll_sketch_agg(xxhash64(*TRADE_KEY), SKETCH_BITS).alias("approx_trades"),
        )
    )
    sketch_cols = ("approx_contracts", "approx_trades")
    estimates = (
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in sketch_cols
    )
    return (
        ticker_sketches.groupingSets([["ticker"], ["sector"], []], "ticker", "sector")
        .agg(*level_columns(), F.sum("n_rows").alias("n_rows"), *estimates)
        .drop("ticker", "sector")
    )
