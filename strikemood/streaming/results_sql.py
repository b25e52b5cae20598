"""DuckDB reference queries for the streaming jobs' final results, run against views named after the input tables."""

from strikemood.plans.news_sql import TICKER_SCORES
from strikemood.plans.pricing_sql import TWO_SIDED_QUOTES, with_european_value
from strikemood.plans.quotes_sql import DAILY_VOLUMES, PUT_CALL_RATIO_EXPR
from strikemood.plans.snapshots_sql import FILE_QUOTES

INGESTED_DOWNLOADS = f"""
SELECT ticker, snapshot_date, option_type, count(DISTINCT file_path) AS n_files, count(*) AS n_rows,
    count(DISTINCT contract_symbol) AS n_contracts, coalesce(sum(volume), 0)::BIGINT AS total_volume,
    max(last_trade_ts) AS latest_trade_ts
FROM ({FILE_QUOTES}) GROUP BY ALL
"""

CURRENT_CHAIN = """
SELECT contract_symbol, row_id, ticker, option_type, snapshot_date,
    min(snapshot_date) OVER (PARTITION BY contract_symbol) AS first_snapshot_date,
    last_trade_ts, last_price, bid, ask, implied_vol, open_interest::BIGINT AS open_interest
FROM option_snapshots WHERE contract_symbol IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY contract_symbol ORDER BY snapshot_date DESC, row_id DESC) = 1
"""

RUNNING_RATIO = f"SELECT *, {PUT_CALL_RATIO_EXPR} FROM ({DAILY_VOLUMES})"

ALERTS = f"""
SELECT DISTINCT row_id, ticker, contract_symbol, snapshot_date, bid, ask, model_price,
    CASE WHEN model_price > 1.2 * ask + 0.05 THEN 'cheap'
        WHEN model_price < 0.8 * bid - 0.05 THEN 'rich' END AS alert_kind
FROM ({with_european_value(TWO_SIDED_QUOTES)}) WHERE implied_vol >= 0.0001 AND alert_kind IS NOT NULL
"""

WINDOW_SENTIMENT = f"""
SELECT ticker, window_end, count(*) AS n_articles, count(*) FILTER (sentiment_label = 'positive') AS n_positive,
    count(*) FILTER (sentiment_label = 'negative') AS n_negative, avg(sentiment) AS sentiment_mean
FROM (SELECT *, unnest([seen_date, seen_date + 1]) AS window_end FROM ({TICKER_SCORES})) GROUP BY ALL
"""
