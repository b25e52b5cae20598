"""Tests that each pipeline stage reads the previous stage's output. All quotes and headlines are synthetic."""

import json
from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from strikemood.plans import features, news, preparation, pricing
from tests.helpers import (
    LEXICON,
    assert_same_rows,
    collect_column,
    collect_sorted_tuples,
    parse_utc,
    read_output,
)
from tests.samples import rmse
from tests.scalar_pricing import scalar_black_scholes

DAYS = [
    day for day in pd.bdate_range("2025-09-16", "2025-11-07").date if day.weekday() > 0
]


def write_study_inputs(
    landing, days, chains_table="option_chains", responses_table="news_responses"
):
    """Write each day's option chain, news response and closes, with much higher option prices on positive news."""
    fetches, responses, closes = [], [], []
    for day in days:
        is_positive, common_fields = np.random.default_rng(
            day.toordinal()
        ).random() < 0.5, {"ticker": "AA", "attempt_no": 1}
        chain = {
            side: [
                {
                    "contract_symbol": f"{side}{strike}",
                    "last_trade_ts": parse_utc(f"{day} 15:00"),
                    "strike": float(strike),
                    "last_price": strike / 50 + 20 * is_positive,
                    "implied_vol": 0.3,
                    "volume": 5.0,
                }
                for strike in (90, 100, 110)
            ]
            for side in ("calls", "puts")
        }
        fetches.append(
            {
                **common_fields,
                **chain,
                "fetch_id": day.toordinal(),
                "snapshot_date": day,
                "expiration": day + timedelta(30),
            }
        )
        article = {
            "title": "good" if is_positive else "bad",
            "seendate": f"{day:%Y%m%d}T120000Z",
            "language": "English",
        }
        metadata = {
            "response_id": day.toordinal(),
            "request_id": day.toordinal(),
            "window_start": day - timedelta(1),
            "window_end": day,
        }
        responses.append(
            {
                **common_fields,
                **metadata,
                "http_status": 200,
                "response_body": json.dumps({"articles": [article]}),
            }
        )
        closes += [
            {"symbol": symbol, "close_date": day, "close_value": value}
            for symbol, value in (("AA", 100), ("^IRX", 4))
        ]
    landing.add(chains_table, *fetches).add(responses_table, *responses).add(
        "market_closes", *closes
    )


@pytest.fixture
def study(landing):
    stale_csv = "date,GS_AA,SC_AA\n" + "".join(
        f"{day:%m/%d/%Y},50,0.123\n" for day in DAYS
    )
    landing.add("signal_files", {"file_path": "sheet.csv", "file_text": stale_csv})
    return landing.list_tickers("AA", "A").add("sentiment_lexicon", *LEXICON)


def test_split_csvs_map_columns_by_header_and_feed_pricing_jobs(
    spark, landing, tmp_path, output_dir
):
    header = "optionType,underlyingLastPrice,strike,timeToMaturity,riskFreeRate,impliedVolatility,lastPrice"
    files = {
        "AA_train.csv": "\ufeff,GS_A,note,GS_AA,lastTradeDate,date\r\n"
        '7,1,"a, ""b""",2.5,2025-03-12 09:30:00.5-04:00,2025-03-12\r\n',
        "AA_test.csv": f",{header}\n8,put,100,90,0.5,0.04,0.3,1e1\n8,put,100,90,0.5,0.04,0.3,1e1\n",
        "A_test.csv": ",strike\n1,1\n",
        "BB_train.csv": ",strike\n9,\n",
        "UNLISTED_train.csv": ",strike\n2,2\n",
        "AA_train.csv.tmp": ",strike\n3,3\n",
    }
    (tmp_path / "plain").mkdir()
    for name, text in files.items():
        (tmp_path / "plain" / name).write_text(text)
    options = {
        "data_dir": landing.list_tickers("A", "AA", "BB").path,
        "splits_dir": str(tmp_path / "plain"),
    }

    samples = preparation.import_split_files(spark, **options, output_dir=output_dir)
    assert collect_sorted_tuples(
        samples,
        "sample_id",
        "source_file",
        "gs",
        "last_trade_ts",
        "trade_date",
        "last_price",
    ) == [
        (
            7,
            "AA_train.csv",
            2.5,
            parse_utc("2025-03-12 13:30:00.5"),
            date(2025, 3, 12),
            None,
        ),
        *[(8, "AA_test.csv", None, None, None, 10.0)] * 2,
        (9, "BB_train.csv", None, None, None, None),
    ]
    assert collect_column(
        read_output(spark, output_dir, "skipped_tickers"), "ticker"
    ) == ["A"]
    errors = collect_sorted_tuples(
        pricing.evaluate_black_scholes(spark, **options), "ticker", "n_test", "rmse"
    )
    assert_same_rows(
        errors, [("AA", 2, 10 - scalar_black_scholes("put", 100, 90, 0.5, 0.04, 0.3))]
    )
