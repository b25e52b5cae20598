"""Tests for the bounded thread pool that submits independent Spark jobs."""

import threading
import time
from itertools import count

import pytest

from strikemood.concurrency import CONCURRENCY_SETTING, map_concurrently, map_to_table
from strikemood.session import default_settings
from tests.helpers import collect_column


@pytest.fixture
def three_at_once(spark):
    with default_settings(spark, {CONCURRENCY_SETTING: "3"}):
        yield


def test_uses_configured_concurrency_and_preserves_order(spark, three_at_once):
    barrier = threading.Barrier(3, timeout=60)
    thread_ids = set()

    def run_task(number):
        thread_ids.add(threading.get_ident())
        barrier.wait()
        return -number

    assert list(map_concurrently(spark, run_task, range(30))) == [
        -number for number in range(30)
    ]
    assert len(thread_ids) == 3


def test_failure_propagates_and_stops_consuming_infinite_input(spark, three_at_once):
    numbers = count()
    with pytest.raises(ZeroDivisionError):
        list(map_concurrently(spark, lambda number: 1 / (number - 4), numbers))
    assert next(numbers) < 15


def test_map_to_table_unions_results_and_handles_empty_input(spark):
    assert collect_column(
        map_to_table(spark, spark.range, [2, 0, 3], "id long"), "id"
    ) == [0, 0, 1, 1, 2]
    assert map_to_table(spark, spark.range, [], "id long").count() == 0


def test_default_setting_persists_until_last_overlapping_context_exits(spark):
    first, second = (
        default_settings(spark, {"spark.sql.pivotMaxValues": "3"}) for _ in range(2)
    )
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get("spark.sql.pivotMaxValues") == "3"
    assert spark.conf.get("spark.sql.pivotMaxValues") == "10000"
