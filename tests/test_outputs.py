"""Tests for output tables: round trips, partition overwrites and table state after a failed write."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from strikemood.session import default_settings, materialize, get_shared_dir
from strikemood.sources.outputs import Workspace
from tests.helpers import collect_column, collect_sorted_tuples, parse_utc

MONDAY = date(2025, 10, 6)
TUESDAY = date(2025, 10, 7)


@pytest.fixture
def workspace(spark, output_dir):
    return Workspace(spark, output_dir)


def test_csv_round_trip_preserves_edge_case_values(spark, workspace):
    texts = [
        None,
        "",
        " padded ",
        'say "x", y',
        "two\nlines",
        "cr\r\nlf",
        "back\\slash",
        "été 舟",
        "#hash",
    ]
    rows = [
        (text, "Real Estate", 1e-05 * n, parse_utc(f"1970-01-01 00:00:0{n}.000123"))
        for n, text in enumerate(texts)
    ]
    rows.append((None, "007", None, None))
    df = spark.createDataFrame(rows, "text string, part string, x double, at timestamp")
    assert collect_sorted_tuples(
        workspace.save("odd", df, partition_by=["part"], file_format="csv")
    ) == collect_sorted_tuples(df)


def test_replace_overwrites_or_clears_only_listed_partitions(spark, workspace):
    table = workspace.table("days", ["day"])
    schema = "day date, n int"
    table.write(spark.createDataFrame([(MONDAY, 1), (TUESDAY, 2), (None, 3)], schema))
    table.replace(spark.createDataFrame([(None, 4)], schema), [TUESDAY, None])
    assert collect_sorted_tuples(table.read()) == [(None, 4), (MONDAY, 1)]
    assert collect_sorted_tuples(table.read_last_write()) == [(None, 4)]
    assert collect_sorted_tuples(table.read([TUESDAY])) == []
    assert table.read([TUESDAY]).dtypes == [("day", "date"), ("n", "int")]


def test_writes_are_atomic_and_never_delete_files(spark, workspace):
    table = workspace.table("numbers")
    table.write(spark.range(2), mark=0)
    initial_files = set(Path(table.path).rglob("*"))
    with pytest.raises(Exception, match="made-up failure"):
        table.append(
            spark.range(1).select(
                raise_error("made-up failure").cast("long").alias("id")
            ),
            mark=1,
        )
    assert (
        collect_column(table.read(), "id"),
        table.has_batch(0),
        table.has_batch(1),
    ) == ([0, 1], True, False)

    table.write(spark.range(5, 6))
    assert collect_column(table.read(), "id") == [5]
    assert initial_files <= set(Path(table.path).rglob("*"))


def test_stage_is_rebuilt_only_when_inputs_change(spark, workspace):
    assert workspace.stage("stage", "a", lambda: spark.range(1)).count() == 1
    assert workspace.stage("stage", "a", lambda: spark.range(2)).count() == 1
    assert workspace.stage("stage", "b", lambda: spark.range(3)).count() == 3


def test_reading_uncommitted_table_raises(workspace):
    with pytest.raises(FileNotFoundError):
        workspace.table("absent").read()


def test_materialize_writes_to_shared_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        get_shared_dir(spark).removeprefix("file:") in path for path in files
    )


def test_default_settings_respect_session_config_and_reset_on_exit(spark):
    with default_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "spark.sql.pivotMaxValues": "3"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
        assert spark.conf.get("spark.sql.pivotMaxValues") == "3"
    assert spark.conf.get("spark.sql.pivotMaxValues") == "10000"
