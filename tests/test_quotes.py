"""Tests for quote deduplication, validation, ratios, signals and train/test splits on small edge-case tables."""

from datetime import date

import numpy as np
import pytest
from strikemood.plans import features, quotes
from tests.helpers import (
    collect_column,
    physical_plan,
    collect_dicts,
    make_snapshot_row,
    collect_sorted_tuples,
    parse_utc,
    read_output,
)


def test_dedupe_keeps_earliest_snapshot_and_treats_null_keys_as_equal(spark, landing):
    landing.add(
        "option_snapshots",
        make_snapshot_row(1, snapshot_date=date(2025, 10, 3), implied_vol=0.5),
        make_snapshot_row(3, implied_vol=0.75),
        *[make_snapshot_row(2, last_price=None)] * 2,
        make_snapshot_row(4, contract_symbol="aa251121c00100000"),
        make_snapshot_row(6, contract_symbol=None, last_trade_ts=None),
        make_snapshot_row(
            5, contract_symbol=None, last_trade_ts=None, implied_vol=None, ticker="BB"
        ),
    )
    assert collect_sorted_tuples(
        quotes.dedupe_quotes(spark, landing.path), "row_id", "last_price"
    ) == [(2, None), (4, 4.0), (5, 4.0)]
    assert collect_sorted_tuples(
        quotes.find_duplicate_quotes(spark, landing.path),
        "row_id",
        "n_copies",
        "vol_drift",
    ) == [
        (1, 4, 0.25),
        (2, 4, 0.0),
        (2, 4, 0.0),
        (3, 4, 0.5),
        (5, 2, None),
        (6, 2, None),
    ]
    assert collect_column(
        quotes.dedupe_quotes(spark, landing.path, keys=["ticker"]), "row_id"
    ) == [2, 5]
    counts = collect_sorted_tuples(
        quotes.audit_row_counts(spark, landing.path),
        "ticker",
        "n_rows",
        "n_duplicated",
        "n_quotes",
    )
    assert counts == [("AA", 6, 5, 2), ("BB", 1, 1, 1)]


def test_duplicate_report_is_written_in_sorted_order(spark, data_dir):
    report_df = quotes.find_duplicate_quotes(spark, data_dir)
    rows = [
        row
        for path in sorted(report_df.inputFiles())
        for row in collect_dicts(spark.read.parquet(path))
    ]
    sort_keys = [
        [
            (row[name] is None, row[name] or 0)
            for name in ("last_trade_ts", "contract_symbol")
        ]
        for row in rows
    ]
    assert sort_keys and sort_keys == sorted(sort_keys)


def test_study_window_is_inclusive_in_utc_and_maturity_filter_drops_only_zero(
    spark, landing
):
    landing.list_tickers("AA").add(
        "option_snapshots",
        make_snapshot_row(1, last_trade_ts=parse_utc("2025-09-11 23:59:59.999999")),
        make_snapshot_row(2, last_trade_ts=parse_utc("2025-09-12 00:00")),
        make_snapshot_row(3, last_trade_ts=parse_utc("2025-12-12 23:59:59.999999")),
        make_snapshot_row(4, last_trade_ts=parse_utc("2025-12-13 00:00")),
        make_snapshot_row(5, last_trade_ts=parse_utc("2025-11-21 15:00")),
        make_snapshot_row(
            6, last_trade_ts=parse_utc("2025-11-21 15:00"), expiration=date(2026, 1, 16)
        ),
        make_snapshot_row(7, ticker="UNLISTED"),
        make_snapshot_row(8, expiration=None),
        make_snapshot_row(9, last_trade_ts=None),
    )
    actual = collect_sorted_tuples(
        quotes.prepare_study_quotes(spark, landing.path), "row_id", "time_to_maturity"
    )
    assert actual == [(2, 70 / 365.25), (3, -21 / 365.25), (8, None)]


def test_each_validation_rule_flags_its_violation(spark, landing, output_dir):
    overrides_by_rule = {
        "bad_price": {"last_price": 0.0},
        "bad_vol": {"implied_vol": 0.00001},
        "crossed": {"bid": 5.0},
        "expired": {
            "last_trade_ts": parse_utc("2025-11-22 00:00"),
            "snapshot_date": date(2025, 11, 24),
        },
        "future_trade": {"last_trade_ts": parse_utc("2025-10-03 00:00")},
        "missing_key": {"contract_symbol": None},
        "missing_terms": {"strike": None},
        "symbol_mismatch": {
            "strike": 100_000.0,
            "contract_symbol": "AA251121C10000000",
        },
    }
    invalid_rows = [
        make_snapshot_row(row_id, **overrides)
        for row_id, overrides in enumerate(overrides_by_rule.values())
    ]
    landing.add(
        "option_snapshots", *[*invalid_rows, make_snapshot_row(99, ask=None)] * 2
    )
    violations_df = quotes.validate_quotes(spark, landing.path, output_dir=output_dir)
    assert collect_sorted_tuples(violations_df, "row_id", "rule_name") == list(
        enumerate(overrides_by_rule)
    )
    assert collect_column(read_output(spark, output_dir, "clean_quotes"), "row_id") == [
        99
    ]


def test_type_column_can_match_both_call_and_put_or_neither(spark, landing):
    type_labels = ["CALL", "puts", "call/put", "other", None]
    landing.add(
        "option_snapshots",
        *(
            make_snapshot_row(row_id, currency=label)
            for row_id, label in enumerate(type_labels)
        ),
    )
    split_df = quotes.split_calls_puts(spark, landing.path, type_column="currency")
    assert collect_sorted_tuples(split_df, "row_id", "side_name") == [
        (0, "call"),
        (1, "put"),
        (2, "call"),
        (2, "put"),
    ]


def test_put_call_ratio_treats_missing_side_as_null_and_null_volume_as_zero(
    spark, landing
):
    trades = [
        (1, "call", 4.0),
        (2, "call", 4.0),
        (2, "put", None),
        (3, "call", None),
        (3, "put", 2.0),
    ]
    rows = (
        make_snapshot_row(
            n,
            last_trade_ts=parse_utc(f"2025-10-0{day} 15:0{n}"),
            option_type=option_type,
            volume=volume,
        )
        for n, (day, option_type, volume) in enumerate(trades)
    )
    landing.list_tickers("AA").add("option_snapshots", *rows)
    actual = [
        row[1:]
        for row in collect_sorted_tuples(quotes.put_call_ratio(spark, landing.path))
    ]
    assert actual == [(4, None, None), (4, 0, 0.0), (0, 2, None)]


def test_read_signal_tables_averages_distinct_values_and_skips_invalid_cells(
    spark, landing
):
    first_csv = "date,GS_A_B,SC_AA,note\r\n9/2/2025,10,5e-05,1\r\n09/02/2025,10,<1\r\n2/30/2025,7,7\r\nAverage,7,7\r\n"
    landing.add(
        "signal_files",
        {"file_text": first_csv},
        {"file_text": "date,gs_AA,GS_A_B\n9/2/2025,1,40,9\n9/3/2025,,"},
    )
    assert collect_sorted_tuples(features.read_signal_tables(spark, landing.path)) == [
        ("gs", "A_B", date(2025, 9, 2), 25.0),
        ("sc", "AA", date(2025, 9, 2), 5e-05),
    ]


def test_features_join_on_exact_date_without_adding_or_dropping_quotes(
    spark, landing, output_dir
):
    days = [date(2025, 10, 1), date(2025, 10, 2), date(2025, 12, 12)]
    closes = [
        {"symbol": symbol, "close_date": day, "close_value": value}
        for day in (days[0], days[2])
        for symbol, value in (("AA", 101.0), ("^VIX", 17.0), ("^IRX", 4.0))
    ]
    landing.list_tickers("AA").add("market_closes", *closes * 2)
    landing.add(
        "signal_files", {"file_text": "date,GS_AA,SC_AA,GS_BB\n10/1/2025,50,0.25,99"}
    )
    landing.add(
        "option_snapshots",
        *[
            make_snapshot_row(n, last_trade_ts=parse_utc(f"{day} 15:00"))
            for n, day in enumerate(days)
        ]
        * 2,
    )
    features_df = features.build_feature_table(
        spark, landing.path, output_dir=output_dir
    )
    assert collect_sorted_tuples(
        features_df,
        "row_id",
        "spot",
        "vix",
        "risk_free_rate",
        "gs",
        "sc",
        "implied_vol_scaled",
    ) == [
        (0, 101.0, 17.0, 0.04, 50.0, 0.25, 0.0025),
        (1, None, None, None, None, None, 0.0025),
        (2, None, None, None, None, None, 0.0025),
    ]
    assert collect_sorted_tuples(read_output(spark, output_dir, "row_counts")) == [
        ("AA", 6, 3)
    ]


def test_expiry_day_trades_are_counted_but_excluded_from_ratio_and_split(
    spark, landing, output_dir
):
    calls = [make_snapshot_row(n, contract_symbol=f"C{n}") for n in range(4)]
    put = make_snapshot_row(
        4, contract_symbol="P4", option_type="put", volume=20.0, expiration=None
    )
    expiring_put = make_snapshot_row(
        5,
        contract_symbol="P5",
        option_type="put",
        volume=999.0,
        expiration=date(2025, 10, 1),
    )
    landing.list_tickers("AA").add(
        "option_snapshots", *calls, put, expiring_put, expiring_put
    )
    features_df = features.build_feature_table(
        spark, landing.path, output_dir=output_dir
    )
    assert (
        collect_sorted_tuples(features_df, "split_name", "pcr")
        == [("test", 0.5)] + [("train", 0.5)] * 4
    )
    assert collect_sorted_tuples(read_output(spark, output_dir, "row_counts")) == [
        ("AA", 7, 6)
    ]


def test_dedupe_uses_predicate_pushdown_and_partial_aggregation(spark, data_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    plan = physical_plan(quotes.put_call_ratio(spark, data_dir))
    assert "GreaterThanOrEqual(last_trade_ts" in plan and "partial_min_by" in plan
    assert "implied_vol" not in plan and "Python" not in plan


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir, duck):
    columns = "last_price, implied_vol, volume, open_interest"
    exact_sql = f"""SELECT ticker, option_type, name, list(cell ORDER BY cell)
        FROM option_snapshots UNPIVOT (cell FOR name IN ({columns})) GROUP BY ALL"""
    values_by_group = {
        tuple(key): values for *key, values in duck.sql(exact_sql).fetchall()
    }
    actual = collect_dicts(quotes.approx_quote_quantiles(spark, data_dir))
    assert len(actual) == len(values_by_group)
    for row in actual:
        values = values_by_group[row["ticker"], row["option_type"], row["column_name"]]
        assert (row["n_values"], row["min_value"], row["max_value"]) == (
            len(values),
            values[0],
            values[-1],
        )
        for percentile in (25, 50, 75, 99):
            assert (
                np.searchsorted(values, row[f"p{percentile}"], "left")
                <= (percentile + 0.5) / 100 * len(values) + 1
            )
            assert (
                np.searchsorted(values, row[f"p{percentile}"], "right")
                >= (percentile - 0.5) / 100 * len(values) - 1
            )


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir, duck):
    exact_sql = """
        SELECT level, member, count(*), count(DISTINCT contract_symbol),
            count(DISTINCT (contract_symbol, last_trade_ts))
        FROM (
            SELECT *, unnest(['ticker', 'sector', 'market']) AS level, unnest([ticker, sector, 'ALL']) AS member
            FROM option_snapshots WHERE contract_symbol IS NOT NULL AND last_trade_ts IS NOT NULL
        ) GROUP BY ALL"""
    actual = collect_sorted_tuples(quotes.approx_distinct_quotes(spark, data_dir))
    expected = sorted(duck.sql(exact_sql).fetchall())
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    for approx_row, exact_row in zip(actual, expected):
        assert approx_row[3:] == pytest.approx(exact_row[3:], rel=0.05, abs=2)
