"""Tests for large-table query plans, triggered on small inputs by lowering the size thresholds."""

import pytest
from pyspark.sql.functions import col, explode, lit, sequence, when

from strikemood.operators import sizing
from strikemood.plans import features
from strikemood.session import materialize, scratch_tables
from tests.helpers import physical_plan, collect_sorted_tuples


@pytest.fixture
def nothing_is_small(monkeypatch):
    for name in (
        "SMALL_SOURCE_BYTES",
        "BROADCAST_BYTES",
        "SPREAD_BYTES",
        "SPREAD_BY_KEY_BYTES",
    ):
        monkeypatch.setattr(sizing, name, 0)
    monkeypatch.setattr(sizing, "HOT_KEY_ROWS", 20)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_hot_join_key_is_salted(spark, nothing_is_small, how):
    skewed_df = spark.range(900).withColumn(
        "key", when(col("id") % 3 == 0, 0).when(col("id") % 7 > 0, col("id") % 200)
    )
    lookup = spark.range(100).selectExpr("id AS key", "-id AS value")
    joined = sizing.broadcast_or_salt_join(skewed_df, lookup, "key", how)
    assert "_salt" in physical_plan(joined) and collect_sorted_tuples(
        joined
    ) == collect_sorted_tuples(skewed_df.join(lookup, "key", how))


def test_broadcast_decision_uses_row_count_after_explode(spark, monkeypatch):
    monkeypatch.setattr(sizing, "BROADCAST_ROWS", 100)

    def has_broadcast_hint(n_rows):
        lookup = sizing.broadcast_if_small(
            spark.range(1).select(explode(sequence(lit(1), lit(n_rows))))
        )
        return "broadcast" in lookup._jdf.queryExecution().analyzed().toString()

    assert has_broadcast_hint(100) and not has_broadcast_hint(101)


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with scratch_tables(spark) as write_scratch:
        scratch_df = write_scratch(spark.range(3))
        materialized_df = materialize(scratch_df)
    assert materialized_df.count() == 3
    with pytest.raises(Exception, match="FILE_NOT_EXIST"):
        scratch_df.collect()
