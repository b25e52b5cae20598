"""Tests for Black-Scholes pricing, lattice pricing and implied volatility against scalar reference implementations."""

import math
from collections import defaultdict
from datetime import date
from statistics import fmean

import pytest
from hypothesis import strategies as st
from strikemood.operators import volatility
from strikemood.operators.valuation import with_converged_value
from strikemood.plans import pricing
from strikemood.plans.features_sql import ENRICHED_QUOTES
from tests.helpers import (
    assert_same_rows,
    physical_plan,
    make_snapshot_row,
    collect_sorted_tuples,
)
from tests.scalar_pricing import scalar_black_scholes, scalar_lattice

PRICING_COLUMNS = "option_type, spot, strike, time_to_maturity, risk_free_rate"
SCHEMA = """option_type string, spot double, strike double, time_to_maturity double, risk_free_rate double,
    implied_vol double"""
TEXTBOOK_CASES = [(side, 100.0, 100.0, 1.0, 0.05, 0.2) for side in ("call", "put")]


def test_volatility_read_as_percentage_reduces_price_to_forward_intrinsic_value(
    spark, landing
):
    closes = {"AA": 100.0, "^IRX": 5.0}
    date_field = {"close_date": date(2025, 10, 1)}
    landing.add(
        "market_closes",
        *(
            {"symbol": symbol, "close_value": value, **date_field}
            for symbol, value in closes.items()
        ),
    )
    landing.list_tickers("AA").add(
        "option_snapshots",
        make_snapshot_row(1),
        make_snapshot_row(2, option_type="put", contract_symbol="P"),
    )
    actual = collect_sorted_tuples(
        pricing.price_european(spark, landing.path, volatility_divisor=100),
        "row_id",
        "model_price",
    )
    assert_same_rows(actual, [(1, 100 - 100 * math.exp(-0.05 * 51 / 365.25)), (2, 0.0)])


prices = st.floats(1, 500)
pricing_inputs = st.tuples(
    prices, prices, st.floats(0.01, 3), st.floats(0, 0.1), st.floats(0.05, 2)
)


def test_lattice_refinement_stops_at_first_converged_or_null_value(spark):
    options = [
        ("put", spot, spot * 1.03, 1.5, 0.04, 0.6)
        for spot in (0.5, 5.0, 15.0, 40.0, 3000.0)
    ]
    overflowing_at_fifty_steps = ("put", 100.0, 100.0, 1.0, 0.05, 70.0)
    expected = [(*overflowing_at_fifty_steps, "unpriced", None, None, None)]
    for option in options:
        for steps in (50, 100, 200):
            value = scalar_lattice(*option, steps)
            if (change := abs(value - scalar_lattice(*option, steps // 2))) < 0.01:
                break
        expected.append(
            (*option, "converged" if change < 0.01 else "open", steps, value, change)
        )
    df = spark.createDataFrame([*options, overflowing_at_fifty_steps], SCHEMA)
    assert_same_rows(
        collect_sorted_tuples(with_converged_value(df, (25, 50, 100, 200), 0.01)),
        expected,
    )
    assert {row[6] for row in expected} == {"converged", "open", "unpriced"}


def test_lattices_converged_at_fifty_steps_match_american_price(spark, data_dir):
    american_prices = dict(
        collect_sorted_tuples(
            pricing.price_american(spark, data_dir), "sample_id", "american_price"
        )
    )
    actual = collect_sorted_tuples(
        pricing.lattice_convergence(spark, data_dir),
        "sample_id",
        "n_steps",
        "american_price",
    )
    assert sorted(row[0] for row in actual) == sorted(american_prices)
    assert all(
        value == pytest.approx(american_prices[sample_id])
        for sample_id, steps, value in actual
        if steps == 50
    )


def test_implied_volatility_reproduces_each_trade_price(spark, data_dir, duck):
    enriched = duck.sql(
        f"SELECT row_id, last_price, {PRICING_COLUMNS} FROM ({ENRICHED_QUOTES})"
    ).fetchall()
    quotes = {row[0]: row[1:] for row in enriched}
    actual = collect_sorted_tuples(
        pricing.solve_implied_volatility(spark, data_dir),
        "row_id",
        "outcome",
        "solved_vol",
    )
    assert len(actual) == len(quotes)
    for row_id, outcome, vol in actual:
        price, *inputs = quotes[row_id]
        if None in (price, *inputs) or min(inputs[1:4]) <= 0:
            assert (outcome, vol) == ("bad_input", None)
        elif price <= scalar_black_scholes(*inputs, 0.01) + 0.0001:
            assert (outcome, vol) == ("too_low", None)
        elif price >= scalar_black_scholes(*inputs, 5) - 0.0001:
            assert (outcome, vol) == ("too_high", None)
        else:
            assert outcome == "solved" and scalar_black_scholes(
                *inputs, vol - 1e-9
            ) < price < scalar_black_scholes(*inputs, vol + 1e-9)


def test_daily_volatility_reproduces_daily_mean_price(spark, data_dir, duck):
    daily_options = defaultdict(list)
    samples = duck.sql(
        f"SELECT ticker, trade_date, last_price, {PRICING_COLUMNS} FROM pricing_samples"
    ).fetchall()
    for ticker, day, *option in samples:
        if None not in option and min(option[2:5]) > 0:
            daily_options[ticker, day].append(option)

    def mean_pricing_error(options, vol):
        return fmean(
            scalar_black_scholes(*inputs, vol) - price for price, *inputs in options
        )

    actual = collect_sorted_tuples(pricing.calibrate_daily_volatility(spark, data_dir))
    assert {(ticker, day): n for ticker, day, n, _ in actual} == {
        key: len(options) for key, options in daily_options.items()
    }
    for ticker, day, _, vol in actual:
        options = daily_options[ticker, day]
        if (
            mean_pricing_error(options, 0.01) < -0.0001
            and mean_pricing_error(options, 5) > 0.0001
        ):
            assert (
                mean_pricing_error(options, vol - 1e-9)
                < 0
                < mean_pricing_error(options, vol + 1e-9)
            )
        else:
            assert vol is None


def test_daily_volatility_handles_low_vega_and_unattainable_prices(spark):
    options = {
        "far": (("call", 100.0, 180.0, 0.02, 0.04), 1.1),
        "wild": (("put", 100.0, 90.0, 2.0, 0.04), 4.9),
    }
    rows = [
        (name, 1, *inputs, scalar_black_scholes(*inputs, vol))
        for name, (inputs, vol) in options.items()
    ]
    rows += [
        ("free", 1, *TEXTBOOK_CASES[0][:5], 0.0),
        ("dear", 1, *TEXTBOOK_CASES[0][:5], 100.0),
    ]
    df = spark.createDataFrame(
        rows, f"ticker, trade_date, {PRICING_COLUMNS}, last_price".split(", ")
    )
    actual = dict(
        collect_sorted_tuples(
            volatility.fit_daily_volatility(df), "ticker", "fitted_vol"
        )
    )
    assert actual == pytest.approx(
        {"far": 1.1, "wild": 4.9, "free": None, "dear": None}, abs=1e-9
    )


def test_european_pricing_uses_no_python_udfs(spark, data_dir):
    assert "Python" not in physical_plan(pricing.price_european(spark, data_dir))
