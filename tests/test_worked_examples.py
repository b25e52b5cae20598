"""Tests that check reports against hand-calculated results on small synthetic datasets."""

import math
from datetime import date

import numpy as np
import pytest

from strikemood.plans import features, news, preparation, pricing, quotes
from tests.helpers import (
    LEXICON,
    article,
    assert_same_rows,
    collect_column,
    make_snapshot_row,
    collect_sorted_tuples,
    parse_utc,
    read_output,
)
from tests.samples import rmse
from tests.scalar_pricing import scalar_black_scholes, scalar_lattice

FIRST = date(2025, 10, 1)
SECOND = date(2025, 10, 2)
EXPIRY = date(2025, 11, 21)
YEARS_TO_MATURITY = 51 / 365.25
PUT = {"option_type": "put", "contract_symbol": "AA251121P00100000"}
# Textbook Black-Scholes inputs: the call is worth 10.4506 and the put 5.5735.
PRICING_INPUTS = {
    "spot": 100.0,
    "strike": 100.0,
    "time_to_maturity": 1.0,
    "risk_free_rate": 0.05,
    "implied_vol": 0.2,
}


def make_close_rows(close_date, **closes):
    index_symbols = {"irx": "^IRX", "vix": "^VIX"}
    return [
        {
            "symbol": index_symbols.get(name, name),
            "close_date": close_date,
            "close_value": value,
        }
        for name, value in closes.items()
    ]


def write_samples(landing, *rows):
    defaults = {
        "ticker": "AA",
        "option_type": "call",
        "split_name": "test",
        "trade_date": FIRST,
    }
    return landing.add(
        "pricing_samples",
        *({**defaults, **row, "sample_id": n} for n, row in enumerate(rows))
    )


@pytest.fixture
def market(landing):
    """Seed market data: AA has a call and a put on day 1 and a call on day 2; BB has one put. Day 2 has no closes."""
    return (
        landing.list_tickers("BB", AA=["Acme"])
        .add("market_closes", *make_close_rows(FIRST, AA=100, irx=4, vix=17) * 2)
        .add(
            "signal_files",
            {"file_path": "gs.csv", "file_text": "date,GS_AA\n10/2/2025,61\n"},
        )
        .add(
            "option_snapshots",
            make_snapshot_row(1),
            make_snapshot_row(2, volume=999.0),
            make_snapshot_row(3, volume=4.0, implied_vol=0.35, last_price=6.0, **PUT),
            make_snapshot_row(
                4,
                last_trade_ts=parse_utc("2025-10-02 15:00"),
                volume=None,
                implied_vol=0.00001,
            ),
            make_snapshot_row(
                5, ticker="BB", option_type="put", contract_symbol="BB", volume=11.0
            ),
            make_snapshot_row(
                6, ticker="UNLISTED", contract_symbol="U", last_trade_ts=None
            ),
        )
    )


def test_black_scholes_evaluation_uses_test_rows_imputed_with_test_means(
    spark, landing
):
    write_samples(
        landing.list_tickers("AA", "UNTRAINED"),
        {**PRICING_INPUTS, "split_name": "train", "spot": 500.0},
        {**PRICING_INPUTS, "last_price": 13.4506},
        {**PRICING_INPUTS, "last_price": 6.4506, "spot": None},
        {**PRICING_INPUTS, "last_price": 9.0, "implied_vol": 0.0},
        {**PRICING_INPUTS, "last_price": 7.5735, "option_type": "put"},
        {**PRICING_INPUTS, "last_price": 1.0, "ticker": "UNTRAINED"},
    )
    call_metrics, put_metrics = collect_sorted_tuples(
        pricing.evaluate_black_scholes(spark, landing.path)
    )
    forward_value = 100 - 100 * math.exp(-0.05)
    assert call_metrics[2:] == pytest.approx(
        (3, 2, math.sqrt(12.5), rmse(np.array([13.4506, 6.4506]) - forward_value)),
        abs=1e-4,
    )
    assert put_metrics[2:] == pytest.approx((1, 1, 2.0, 7.5735), abs=1e-4)


def test_splits_are_audited_for_leakage_and_skip_tickers_without_training_rows(
    spark, landing, output_dir
):
    train_rows = [
        {"split_name": "train", "contract_symbol": symbol, "trade_date": day}
        for symbol, day in (("X", FIRST), (None, SECOND))
    ]
    test_rows = [
        {"contract_symbol": symbol, "trade_date": day}
        for symbol, day in (("X", FIRST), ("X", SECOND), (None, SECOND), ("x", EXPIRY))
    ]
    other_ticker_rows = [
        {"ticker": "BB"},
        {"ticker": "CC", "split_name": "train"},
        {"ticker": "UNLISTED", "split_name": "train"},
    ]
    write_samples(
        landing.list_tickers("AA", "BB", "CC"),
        *train_rows,
        train_rows[0],
        *test_rows,
        *other_ticker_rows
    )
    assert collect_sorted_tuples(preparation.audit_splits(spark, landing.path)) == [
        ("AA", "ok", 3, 4, 2, 3, 1),
        ("BB", "missing_train", 0, 1, 0, 0, 0),
        ("CC", "missing_test", 1, 0, 0, 0, 0),
    ]
    assert collect_column(
        preparation.read_splits(spark, landing.path, output_dir=output_dir), "sample_id"
    ) == [*range(7), 8]
    assert collect_column(
        read_output(spark, output_dir, "skipped_tickers"), "ticker"
    ) == ["BB"]


def test_missing_inputs_are_counted_by_quote_and_day(spark, market):
    report = {
        row[1]: row[2:]
        for row in collect_sorted_tuples(
            features.audit_signal_coverage(spark, market.path)
        )
        if row[0] == "AA"
    }
    assert report == {
        "gs": (3, 2, 1, FIRST, FIRST),
        "sc": (3, 3, 2, FIRST, SECOND),
        **dict.fromkeys(
            ("vix", "pcr", "spot", "risk_free_rate"), (3, 1, 1, SECOND, SECOND)
        ),
    }


def test_put_call_ratio_by_ticker_sector_and_market(spark, market):
    assert collect_sorted_tuples(
        quotes.put_call_ratio_by_level(spark, market.path)
    ) == [
        (FIRST, "market", "ALL", 3, 10, 15, 1.5),
        (FIRST, "sector", "Tech", 3, 10, 15, 1.5),
        (FIRST, "ticker", "AA", 2, 10, 4, 0.4),
        (FIRST, "ticker", "BB", 1, None, 11, None),
        *(
            (SECOND, *level, 1, 0, None, None)
            for level in (("market", "ALL"), ("sector", "Tech"), ("ticker", "AA"))
        ),
    ]


def test_daily_panel_joins_signals_for_each_ticker_and_day_with_quotes(spark, market):
    headlines = (
        article(1, "Acme good"),
        article(2, "Acme"),
        article(3, "Acme bad", "20251003T120000Z"),
    )
    market.add("sentiment_lexicon", *LEXICON).add("news_articles", *headlines)
    expected = [
        ("AA", FIRST, 2, 0.3, 0.4, 1.5, None, 100.0, 17.0, 2, 0.2294),
        ("AA", SECOND, 1, None, None, None, 61.0, None, None, 0, None),
        ("BB", FIRST, 1, 0.25, None, 1.5, None, None, 17.0, 0, None),
    ]
    assert_same_rows(
        collect_sorted_tuples(features.daily_signal_panel(spark, market.path)), expected
    )


def test_staleness_measures_spot_change_between_trade_and_snapshot(spark, market):
    market.add("market_closes", *make_close_rows(SECOND, AA=95)).add(
        "option_snapshots",
        make_snapshot_row(7, last_trade_ts=parse_utc("2025-10-03 00:00")),
        make_snapshot_row(8, last_trade_ts=parse_utc("2025-09-01 23:59")),
    )
    expected = [
        ("AA", "1-3", 2, 2, 0.05, 0.05),
        ("AA", "same_day", 1, 1, 0.0, 0.0),
        *(
            (*bucket_key, 1, 0, None, None)
            for bucket_key in (
                ("AA", "future"),
                ("AA", "older"),
                ("BB", "1-3"),
                ("UNLISTED", "unknown"),
            )
        ),
    ]
    assert_same_rows(
        collect_sorted_tuples(quotes.quote_staleness(spark, market.path)), expected
    )


def test_parity_gaps_pair_first_valid_call_and_put_per_strike(spark, landing):
    quote_specs = [
        (100.0, "call", 5.0, 7.0),
        (100.0, "call", 50.0, 70.0),
        (100.0, "put", 3.0, 2.0),
        (100.0, "put", 1.0, 2.0),
    ]
    quote_specs += [
        (110.0, "call", 1.0, 1.0),
        (110.0, "put", 9.0, 11.0),
        (120.0, "call", 1.0, 2.0),
    ]
    rows = (
        make_snapshot_row(n, strike=strike, option_type=option_type, bid=bid, ask=ask)
        for n, (strike, option_type, bid, ask) in enumerate(quote_specs)
    )
    landing.add("option_snapshots", *rows).add(
        "market_closes", *make_close_rows(SECOND, AA=103, irx=4)
    )
    discount_factor = math.exp(-0.04 * 50 / 365.25)
    gaps = 6 - 1.5 - 103 + 100 * discount_factor, 1 - 10 - 103 + 110 * discount_factor
    assert_same_rows(
        collect_sorted_tuples(pricing.put_call_parity_gaps(spark, landing.path)),
        [("AA", SECOND, EXPIRY, 2, sum(gaps) / 2, -gaps[1])],
    )


def test_pricing_errors_are_bucketed_by_moneyness_and_maturity(spark, market):
    near_atm_call = make_snapshot_row(
        7, contract_symbol="near", strike=105.0, implied_vol=0.45
    )
    market.add(
        "option_snapshots",
        near_atm_call,
        make_snapshot_row(
            8, contract_symbol="far", strike=123.0, expiration=date(2025, 10, 8)
        ),
    )
    call_errors = (
        np.array(
            [
                scalar_black_scholes("call", 100, 100, YEARS_TO_MATURITY, 0.04, 0.25),
                scalar_black_scholes("call", 100, 105, YEARS_TO_MATURITY, 0.04, 0.45),
            ]
        )
        - 4
    )
    otm_error = scalar_black_scholes("call", 100, 123, 7 / 365.25, 0.04, 0.25) - 4
    put_error = scalar_black_scholes("put", 100, 100, YEARS_TO_MATURITY, 0.04, 0.35) - 6
    expected = [
        (
            "AA",
            "call",
            2,
            2,
            2,
            call_errors.mean(),
            abs(call_errors).mean(),
            rmse(call_errors),
            0.35,
        ),
        ("AA", "call", 4, 0, 1, otm_error, abs(otm_error), abs(otm_error), 0.25),
        ("AA", "put", 2, 2, 1, put_error, abs(put_error), abs(put_error), 0.35),
    ]
    assert_same_rows(
        collect_sorted_tuples(pricing.pricing_error_by_bucket(spark, market.path)),
        expected,
    )


def test_only_put_has_early_exercise_premium(spark, market):
    up_factor = math.exp(0.35 * math.sqrt(YEARS_TO_MATURITY / 50))
    growth_factor = math.exp(0.04 * YEARS_TO_MATURITY / 50)
    up_prob = (growth_factor - 1 / up_factor) / (up_factor - 1 / up_factor)
    weighted_payoffs = (
        math.comb(50, n)
        * up_prob**n
        * (1 - up_prob) ** (50 - n)
        * max(100 - 100 * up_factor ** (2 * n - 50), 0)
        for n in range(51)
    )
    pricing_args = "put", 100, 100, YEARS_TO_MATURITY, 0.04, 0.35
    premium = (
        scalar_lattice(*pricing_args, 50) - sum(weighted_payoffs) / growth_factor**50
    )
    call_metrics, put_metrics = collect_sorted_tuples(
        pricing.early_exercise_premium(spark, market.path)
    )
    assert call_metrics[2:5] == pytest.approx((1, 0, 0), abs=1e-9) and premium > 0.01
    assert put_metrics[2:] == pytest.approx(
        (
            1,
            premium,
            premium,
            6 - scalar_lattice(*pricing_args, 50),
            6 - scalar_black_scholes(*pricing_args),
        )
    )


def test_signal_residual_correlation_requires_three_pairs_and_nonzero_variance(
    spark, landing
):
    model_price = scalar_black_scholes("call", *PRICING_INPUTS.values())
    rows = [
        {
            **PRICING_INPUTS,
            "last_price": model_price + n,
            "gs": 10.0 - 2 * n,
            "vix": 15.0,
            "pcr": (1.0, 3.0, 2.0)[n],
        }
        for n in range(3)
    ]
    write_samples(landing, {**rows[0], "sc": 0.5}, *rows[1:], {**rows[0], "spot": None})
    expected = [
        ("gs", 3, -1.0, -0.005),
        ("pcr", 3, 0.5, 0.005),
        ("sc", 1, None, None),
        ("vix", 3, None, None),
    ]
    assert_same_rows(
        [
            row[2:]
            for row in collect_sorted_tuples(
                pricing.signal_error_correlations(spark, landing.path)
            )
        ],
        expected,
    )


def test_words_are_ranked_by_absolute_sentiment_contribution(spark, landing):
    titles = (
        "Acme good good",
        "Acme not good",
        "Acme okay but very bad",
        "bad elsewhere",
    )
    landing.list_tickers(AA=["Acme"]).add("sentiment_lexicon", *LEXICON).add(
        "news_articles", *map(article, range(4), titles)
    )
    expected = [
        ("AA", "bad", 1, 1, 1, (-2.5 - 0.293) * 1.5),
        ("AA", "good", 2, 3, 2, 4 - 2 * 0.74),
    ]
    assert_same_rows(
        collect_sorted_tuples(
            news.sentiment_word_drivers(spark, landing.path, limit=2)
        ),
        expected,
    )
