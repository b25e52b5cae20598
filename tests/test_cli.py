"""Tests for the command-line interface."""

from datetime import date

import pytest

from strikemood import cli
from strikemood.sources.outputs import Table
from tests.helpers import collect_column, make_snapshot_row, parse_utc


def test_every_job_has_a_help_page(capsys):
    parser = cli.build_parser()
    for name in cli.discover_jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "data_dir" in capsys.readouterr().out


def test_options_are_parsed_as_job_parameter_types():
    arguments = [
        "--lookback-anchor",
        "2025-10-01",
        "--lookback-days",
        "7",
        "--no-lookback-skip-weekends",
    ]
    options = cli.build_parser().parse_args(["build_news_sentiment", "in", *arguments])
    assert (options.lookback_anchor, options.lookback_days) == (date(2025, 10, 1), 7)
    assert (options.lookback_skip_weekends, options.tickers) == (False, None)


def test_job_applies_options_and_writes_result(spark, landing, output_dir):
    landing.list_tickers("AA", "BB").add(
        "option_snapshots",
        make_snapshot_row(1),
        make_snapshot_row(2, last_trade_ts=parse_utc("2025-10-20 15:00")),
        make_snapshot_row(3, last_trade_ts=parse_utc("2025-10-21 15:00"), ticker="BB"),
    )
    options = [
        "--tickers",
        "AA",
        "--window-start",
        "2025-10-15",
        "--result",
        output_dir,
        "--result-format",
        "csv",
    ]
    cli.main(["prepare_study_quotes", landing.path, *options], spark)
    assert collect_column(Table(spark, output_dir).read(), "row_id") == [2]
