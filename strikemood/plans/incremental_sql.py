"""DuckDB SQL equivalents of the incremental jobs' final tables, run against views named after the input tables."""

from strikemood.plans.features_sql import ENRICHED_QUOTES
from strikemood.plans.news_sql import SENTIMENT_AGGREGATES, TICKER_SCORES
from strikemood.plans.quotes_sql import (
    QUOTE_SELECT_LIST,
    PUT_CALL_RATIO_EXPR,
    PARTITION_BY_TRADE,
    TRADE_DATE_EXPR,
    VOLUME_AGGREGATES,
)


def _batch_number_sql(arrival_column: str) -> str:
    cutoffs = ("2025-11-15", "2025-12-01", "2025-12-15")
    return " + ".join(
        f"({arrival_column} >= TIMESTAMPTZ '{cutoff} 00:00:00+00')::INT"
        for cutoff in cutoffs
    )


_BATCHED_SNAPSHOTS = (
    f"SELECT *, {_batch_number_sql('loaded_at')} AS batch FROM option_snapshots"
)

MERGED_TRADES = f"""
SELECT {QUOTE_SELECT_LIST}, min(batch) OVER ({PARTITION_BY_TRADE}) AS first_batch, batch AS winning_batch,
    max(snapshot_date) OVER ({PARTITION_BY_TRADE}) AS last_snapshot_date
FROM ({_BATCHED_SNAPSHOTS}) QUALIFY row_number() OVER ({PARTITION_BY_TRADE} ORDER BY snapshot_date, row_id) = 1
"""

REFRESHED_FEATURES = f"""
WITH after_each_batch AS (
    SELECT *, {TRADE_DATE_EXPR} AS trade_date
    FROM (SELECT *, unnest(range(batch, 4)) AS as_of FROM ({_BATCHED_SNAPSHOTS}) SEMI JOIN underlyings USING (ticker))
    QUALIFY row_number() OVER ({PARTITION_BY_TRADE}, as_of ORDER BY snapshot_date, row_id) = 1
),
ratios AS (
    SELECT as_of AS batch, trade_date, {PUT_CALL_RATIO_EXPR}
    FROM (SELECT as_of, trade_date, {VOLUME_AGGREGATES}
        FROM after_each_batch WHERE trade_date IS DISTINCT FROM expiration GROUP BY ALL)
)
SELECT row_id, ticker, option_type, trade_date, strike, implied_vol,
    time_to_maturity, risk_free_rate, spot, gs, sc, vix,
    q.pcr, last_price, batch AS winning_batch, ratios.pcr AS first_pcr
FROM ({ENRICHED_QUOTES}) q
JOIN (SELECT DISTINCT row_id, batch FROM ({_BATCHED_SNAPSHOTS})) USING (row_id) JOIN ratios USING (batch, trade_date)
"""

REFRESHED_SENTIMENT = f"""
SELECT ticker, seen_date, {SENTIMENT_AGGREGATES}, min(batch) AS first_batch, max(batch) AS last_batch
FROM ({TICKER_SCORES}) JOIN (SELECT DISTINCT article_id, {_batch_number_sql("landed_at")} AS batch FROM news_articles)
    USING (article_id)
GROUP BY ALL
"""
