"""Tests for order-dependent operators and size-aware joins, using brute-force references and skewed keys."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from strikemood.operators import sizing
from strikemood.operators.ordering import (
    compute_exact_quantiles,
    with_running_totals,
    with_position,
)
from strikemood.operators.profiles import describe
from tests.helpers import assert_same_rows, physical_plan, collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("many_slices")


def test_running_totals_span_partitions_and_handle_null_keys(spark):
    rows = [
        ("hot" if n % 3 else (None if n % 2 else "cold"), n, n % 7 - 3)
        for n in range(600)
    ]
    df = spark.createDataFrame(rows[::-1], "key string, n int, amount int")
    expected = [
        (
            key,
            n,
            amount,
            sum(a for k, m, a in rows if k == key and m <= n),
            sum(a for k, _, a in rows if k == key),
        )
        for key, n, amount in rows
    ]
    assert_same_rows(
        collect_sorted_tuples(
            with_running_totals(df, ["key"], ["n"], {"sum": col("amount")})
        ),
        expected,
    )


def test_hot_key_is_ranked_across_multiple_tasks(spark):
    ranked = with_position(
        spark.range(4000).withColumn("key", lit("hot")), ["key"], ["id"]
    )
    assert ranked.filter(col("position") != col("id") + 1).isEmpty()
    assert max(spark.read.parquet(path).count() for path in ranked.inputFiles()) < 1500


def test_exact_quantiles_interpolate_like_numpy(spark):
    groups = {
        "ties": [1.0] * 40 + [2.0, 9.0],
        "one": [5.0],
        "many": np.random.default_rng(1).normal(size=203).tolist(),
    }
    rows = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ] + [("empty", None)]
    probabilities = {"low": 0.0, "p25": 0.25, "p50": 0.5, "p98": 0.98, "high": 1.0}
    actual = compute_exact_quantiles(
        spark.createDataFrame(rows, "key string, x double"), ["key"], "x", probabilities
    )
    expected = [
        (key, *np.quantile(values, list(probabilities.values())).tolist())
        for key, values in groups.items()
    ]
    assert_same_rows(collect_sorted_tuples(actual), expected)


def test_describe_handles_all_null_and_single_value_columns(spark):
    df = spark.createDataFrame(
        [(None, 3.0), (None, None)], "empty double, single double"
    )
    assert collect_sorted_tuples(describe(df, ["empty", "single"])) == [
        ("empty", 0, None, None, None, None, None, None, None),
        ("single", 1, 3.0, None, 3.0, 3.0, 3.0, 3.0, 3.0),
    ]


@pytest.mark.parametrize(("n_rows", "is_broadcast"), [(10, True), (11, False)])
def test_lookup_is_broadcast_only_within_row_limit(
    spark, monkeypatch, n_rows, is_broadcast
):
    monkeypatch.setattr(sizing, "SMALL_SOURCE_BYTES", 0)
    monkeypatch.setattr(sizing, "BROADCAST_ROWS", 10)
    lookup = sizing.broadcast_if_small(spark.range(n_rows))
    assert (
        "broadcast" in lookup._jdf.queryExecution().analyzed().toString()
    ) is is_broadcast
    assert spark.range(100).join(lookup, "id").count() == n_rows


def test_hot_keys_beyond_broadcast_limit_are_still_joined(spark, monkeypatch):
    monkeypatch.setattr(sizing, "HOT_KEY_ROWS", 2)
    monkeypatch.setattr(sizing, "HOT_KEYS", 1)
    keys = [None] * 9 + ["warm"] * 5 + ["cold"]
    df = spark.createDataFrame(
        [(key, n) for n, key in enumerate(keys)], "key string, n int"
    )
    joined = sizing.join_key_summary(df, df.groupBy("key").count(), ["key"], "count")
    assert "Broadcast" in physical_plan(joined)
    assert_same_rows(
        collect_sorted_tuples(joined),
        [(key, n, keys.count(key)) for n, key in enumerate(keys)],
    )
