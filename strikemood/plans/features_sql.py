"""DuckDB SQL equivalents of the feature jobs, run against views named after the input tables."""

from strikemood.plans.news_sql import CORPUS_SENTIMENT, SEARCH_SENTIMENT
from strikemood.plans.quotes_sql import (
    IN_WINDOW_PREDICATE,
    MATURITY_COLUMNS,
    PUT_CALL_RATIO_EXPR,
    PARTITION_BY_TRADE,
    STUDY_QUOTES,
    TRADE_DATE_EXPR,
    VOLUME_AGGREGATES,
)
from strikemood.plans.snapshots_sql import (
    QUOTES_WITH_SECTOR,
    NUMBER_PATTERN,
    NUMBERED_FILE_QUOTES,
    TEXT_LINES,
)

SIGNAL_VALUES = f"""
WITH sheet_rows AS (
    SELECT string_split(lines[1], ',') AS names, string_split(unnest(lines[2:]), ',') AS fields
    FROM (SELECT {TEXT_LINES} AS lines FROM signal_files)
),
cells AS (
    SELECT try_strptime(fields[1], '%m/%d/%Y')::DATE AS signal_date, unnest(names) AS heading, unnest(fields) AS cell
    FROM sheet_rows WHERE regexp_full_match(fields[1], '[0-9]+/[0-9]+/[0-9]{{4}}')
)
SELECT lower(heading[:2]) AS signal_name, heading[4:] AS ticker, signal_date, avg(DISTINCT cell::DOUBLE) AS signal_value
FROM cells WHERE heading[:3] IN ('GS_', 'SC_') AND signal_date IS NOT NULL AND regexp_full_match(cell, '{NUMBER_PATTERN}')
GROUP BY ALL
"""

_PIVOTED_SIGNALS = f"""
SELECT ticker, signal_date AS trade_date, max(signal_value) FILTER (signal_name = 'gs') AS gs,
    max(signal_value) FILTER (signal_name = 'sc') AS sc
FROM ({SIGNAL_VALUES}) GROUP BY ALL
"""

_STUDY_CLOSES = """
SELECT DISTINCT * FROM market_closes WHERE close_date >= DATE '2025-09-12' AND close_date < DATE '2025-12-12'
"""

SNAPSHOT_SIGNALS = f"""
SELECT * FROM (SELECT row_id, ticker, {TRADE_DATE_EXPR} AS trade_date FROM option_snapshots)
LEFT JOIN ({_PIVOTED_SIGNALS}) USING (ticker, trade_date)
"""

REQUIRED_CLOSES = f"""
SELECT * FROM ({_STUDY_CLOSES}) WHERE symbol IN ('^VIX', '^IRX') OR symbol IN (SELECT ticker FROM option_snapshots)
"""

_MODEL_COLUMNS = """
ticker, option_type, contract_symbol, snapshot_date, trade_date, last_trade_ts, strike, implied_vol, implied_vol_scaled,
time_to_maturity, risk_free_rate, spot, gs, sc, vix, pcr, last_price
"""


def _with_features(quotes_sql: str) -> str:
    """Return a query that adds all model inputs and the train/test split to the study quotes."""
    return f"""
    WITH quotes AS ({quotes_sql}),
    closes AS (SELECT symbol AS ticker, close_date AS trade_date, close_value FROM ({_STUDY_CLOSES}))
    SELECT *, implied_vol / 100 AS implied_vol_scaled,
        if(row_number() OVER (PARTITION BY ticker
            ORDER BY md5(concat_ws(':', 42, contract_symbol, epoch_us(last_trade_ts))))
            <= ceil(count(*) OVER (PARTITION BY ticker) / 5), 'test', 'train') AS split_name
    FROM quotes
    LEFT JOIN (SELECT trade_date, {PUT_CALL_RATIO_EXPR} FROM (SELECT trade_date, {VOLUME_AGGREGATES} FROM quotes GROUP BY ALL))
        USING (trade_date)
    LEFT JOIN ({_PIVOTED_SIGNALS}) USING (ticker, trade_date)
    LEFT JOIN (SELECT ticker, trade_date, close_value AS spot FROM closes) USING (ticker, trade_date)
    LEFT JOIN (SELECT trade_date, close_value AS vix FROM closes WHERE ticker = '^VIX') USING (trade_date)
    LEFT JOIN (SELECT trade_date, close_value / 100 AS risk_free_rate FROM closes WHERE ticker = '^IRX')
        USING (trade_date)
    """


ENRICHED_QUOTES = _with_features(STUDY_QUOTES)

QUOTE_RATIOS = f"SELECT row_id, ticker, trade_date, pcr FROM ({ENRICHED_QUOTES})"

QUOTE_SEARCH_INTEREST = (
    f"SELECT row_id, ticker, trade_date, gs FROM ({ENRICHED_QUOTES})"
)

QUOTE_NEWS_SCORES = f"SELECT row_id, ticker, trade_date, sc FROM ({ENRICHED_QUOTES})"

QUOTE_MARKET_DATA = f"SELECT row_id, ticker, trade_date, spot, vix, risk_free_rate FROM ({ENRICHED_QUOTES})"

QUOTE_UNITS = f"""
SELECT row_id, trade_date, risk_free_rate, vix, implied_vol, implied_vol_scaled FROM ({ENRICHED_QUOTES})
"""

QUOTE_SPLITS = f"SELECT row_id, ticker, split_name FROM ({ENRICHED_QUOTES})"

MODEL_INPUTS = f"SELECT row_id, {_MODEL_COLUMNS} FROM ({ENRICHED_QUOTES})"

MODELLING_TABLE = (
    f"SELECT row_id, {_MODEL_COLUMNS}, split_name FROM ({ENRICHED_QUOTES})"
)

SPLIT_INVENTORY = f"""
SELECT ticker, split_name, count(*) AS n_rows, min(trade_date) AS first_date, max(trade_date) AS last_date
FROM ({ENRICHED_QUOTES}) GROUP BY ALL
"""

_FILE_STUDY_QUOTES = f"""
SELECT *, {MATURITY_COLUMNS} FROM (
    SELECT * FROM ({NUMBERED_FILE_QUOTES}) SEMI JOIN underlyings USING (ticker, sector)
    QUALIFY row_number() OVER ({PARTITION_BY_TRADE} ORDER BY snapshot_date NULLS LAST, file_path, line_no) = 1
) WHERE {IN_WINDOW_PREDICATE} AND time_to_maturity IS DISTINCT FROM 0
"""

FILE_MODELLING_TABLE = f"SELECT file_path, {_MODEL_COLUMNS}, split_name FROM ({_with_features(_FILE_STUDY_QUOTES)})"

_COLLECTED_STUDY_QUOTES = f"""
SELECT *, {MATURITY_COLUMNS} FROM (
    WITH option_chains AS (FROM study_chains) SELECT * FROM ({QUOTES_WITH_SECTOR})
    QUALIFY row_number() OVER ({PARTITION_BY_TRADE}
        ORDER BY snapshot_date, ticker, option_type, expiration, strike, last_price, implied_vol, volume) = 1
) WHERE {IN_WINDOW_PREDICATE} AND time_to_maturity IS DISTINCT FROM 0
"""

FRESH_MODELLING_TABLE = f"""
SELECT {_MODEL_COLUMNS}, split_name
FROM (SELECT * EXCLUDE (sc) FROM ({_with_features(_COLLECTED_STUDY_QUOTES)}))
LEFT JOIN (
    WITH news_responses AS (FROM study_responses)
    SELECT ticker, seen_date AS trade_date, sentiment_mean AS sc FROM ({SEARCH_SENTIMENT})
) USING (ticker, trade_date)
"""

COLUMN_SUMMARIES = f"""
WITH enriched AS ({ENRICHED_QUOTES}),
cells AS (
    SELECT column_name, cell FROM enriched UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (strike, implied_vol, time_to_maturity,
            risk_free_rate, spot, gs, sc, vix, pcr, last_price)
    )
    UNION ALL SELECT 'daily_pcr', max(pcr) FROM enriched GROUP BY trade_date
)
SELECT column_name, count(cell) AS n_values, avg(cell) AS mean_value, stddev_samp(cell) AS std_value,
    min(cell) AS min_value, quantile_cont(cell, 0.25) AS p25, quantile_cont(cell, 0.5) AS p50,
    quantile_cont(cell, 0.75) AS p75, max(cell) AS max_value
FROM cells GROUP BY ALL
"""

MISSING_INPUTS = f"""
SELECT ticker, input_name, count(*) AS n_quotes, count(gap) AS n_missing, count(DISTINCT gap) AS n_missing_days,
    min(gap) AS first_missing, max(gap) AS last_missing
FROM (
    SELECT *, if(cell IS NULL, trade_date, NULL) AS gap
    FROM ({ENRICHED_QUOTES}) UNPIVOT INCLUDE NULLS (cell FOR input_name IN (gs, sc, vix, pcr, spot, risk_free_rate))
) GROUP BY ALL
"""

SIGNAL_PANEL = f"""
WITH days AS (
    SELECT ticker, trade_date, pcr, gs, spot, vix, {VOLUME_AGGREGATES},
        avg(implied_vol) FILTER (implied_vol >= 0.0001) AS mean_implied_vol
    FROM ({ENRICHED_QUOTES}) GROUP BY ALL
)
SELECT days.ticker, trade_date, n_quotes, mean_implied_vol, put_volume / nullif(call_volume, 0) AS ticker_pcr, pcr, gs,
    spot, vix, coalesce(n_articles, 0) AS n_articles, sentiment_mean
FROM days LEFT JOIN ({CORPUS_SENTIMENT}) news ON news.ticker = days.ticker AND seen_date = trade_date
"""
