"""DuckDB SQL reference queries for the quote jobs, run against views named after the input tables."""

TRADE_DATE_EXPR = "make_timestamp(epoch_us(last_trade_ts))::DATE"
IN_WINDOW_PREDICATE = (
    f"{TRADE_DATE_EXPR} BETWEEN DATE '2025-09-12' AND DATE '2025-12-12'"
)
MATURITY_COLUMNS = f"{TRADE_DATE_EXPR} AS trade_date, (expiration - trade_date) / 365.25::DOUBLE AS time_to_maturity"
PARTITION_BY_TRADE = "PARTITION BY contract_symbol, last_trade_ts"
IS_FIRST_OBSERVATION = (
    f"row_number() OVER ({PARTITION_BY_TRADE} ORDER BY snapshot_date, row_id) = 1"
)
QUOTE_SELECT_LIST = """
row_id, ticker, option_type, contract_symbol, last_trade_ts, snapshot_date, expiration, strike, last_price,
implied_vol, volume::BIGINT AS volume
"""
VOLUME_AGGREGATES = """
count(*) AS n_quotes,
sum(coalesce(volume, 0)) FILTER (option_type = 'call')::BIGINT AS call_volume,
sum(coalesce(volume, 0)) FILTER (option_type = 'put')::BIGINT AS put_volume
"""
PUT_CALL_RATIO_EXPR = "put_volume / nullif(call_volume, 0) AS pcr"

RULE_VIOLATIONS = f"""
SELECT DISTINCT * FROM (
    SELECT row_id, unnest([
        if(contract_symbol IS NULL OR last_trade_ts IS NULL, 'missing_key', NULL),
        if(strike IS NULL OR expiration IS NULL, 'missing_terms', NULL),
        if(contract_symbol <> ticker || strftime(expiration, '%y%m%d') || upper(option_type[1])
            || printf('%08d', round(strike * 1000)::BIGINT), 'symbol_mismatch', NULL),
        if(coalesce(last_price, 0) <= 0, 'bad_price', NULL),
        if(coalesce(implied_vol, 0) < 0.0001, 'bad_vol', NULL),
        if(bid > ask, 'crossed', NULL),
        if(expiration < {TRADE_DATE_EXPR}, 'expired', NULL),
        if({TRADE_DATE_EXPR} > snapshot_date, 'future_trade', NULL)
    ]) AS rule_name, ticker, source_file
    FROM option_snapshots
) WHERE rule_name IS NOT NULL
"""

ROW_COUNTS = f"""
SELECT ticker, count(DISTINCT source_file) AS n_files, count(*) AS n_rows, count(*) FILTER (copies > 1) AS n_duplicated,
    count(*) FILTER (kept) AS n_quotes, count(*) FILTER (NOT kept) AS n_removed,
    count(*) FILTER (kept AND option_type = 'call') AS n_calls, count(*) FILTER (kept AND option_type = 'put') AS n_puts
FROM (SELECT *, count(*) OVER ({PARTITION_BY_TRADE}) AS copies, {IS_FIRST_OBSERVATION} AS kept FROM option_snapshots) GROUP BY ALL
"""

DEDUPLICATED_QUOTES = (
    f"SELECT {QUOTE_SELECT_LIST} FROM option_snapshots QUALIFY {IS_FIRST_OBSERVATION}"
)

DUPLICATE_QUOTES = f"""
SELECT row_id, contract_symbol, last_trade_ts, ticker, source_file, snapshot_date, last_price, implied_vol,
    count(*) OVER ({PARTITION_BY_TRADE}) AS n_copies,
    implied_vol - first_value(implied_vol) OVER ({PARTITION_BY_TRADE} ORDER BY snapshot_date, row_id) AS vol_drift
FROM option_snapshots QUALIFY n_copies > 1
"""

QUOTES_BY_SIDE = """
SELECT * FROM (
    SELECT unnest(['call', 'put']) AS side_name, row_id, lower(source_file) AS type_text,
        ticker, contract_symbol, last_price
    FROM option_snapshots
) WHERE contains(type_text, side_name)
"""

_DATE_COLUMNS = (
    "row_id, ticker, expiration, contract_symbol, last_trade_ts, snapshot_date"
)

TRADE_DATES = (
    f"SELECT {_DATE_COLUMNS}, {TRADE_DATE_EXPR} AS trade_date FROM option_snapshots"
)

QUOTES_IN_WINDOW = (
    f"SELECT {QUOTE_SELECT_LIST} FROM option_snapshots WHERE {IN_WINDOW_PREDICATE}"
)

MATURITIES = f"SELECT {_DATE_COLUMNS}, {MATURITY_COLUMNS} FROM option_snapshots WHERE time_to_maturity IS DISTINCT FROM 0"

STUDY_QUOTES = f"""
SELECT *, {MATURITY_COLUMNS}
FROM (SELECT {QUOTE_SELECT_LIST} FROM option_snapshots SEMI JOIN underlyings USING (ticker) QUALIFY {IS_FIRST_OBSERVATION})
WHERE {IN_WINDOW_PREDICATE} AND time_to_maturity IS DISTINCT FROM 0
"""

DAILY_VOLUMES = (
    f"SELECT trade_date, {VOLUME_AGGREGATES} FROM ({STUDY_QUOTES}) GROUP BY ALL"
)

DAILY_RATIO = (
    f"SELECT * EXCLUDE (n_quotes), {PUT_CALL_RATIO_EXPR} FROM ({DAILY_VOLUMES})"
)

RATIO_BY_LEVEL = f"""
WITH members AS (
    SELECT *, unnest(['ticker', 'sector', 'market']) AS level_name, unnest([ticker, sector, 'ALL']) AS member_name
    FROM ({STUDY_QUOTES}) JOIN underlyings USING (ticker)
)
SELECT *, {PUT_CALL_RATIO_EXPR} FROM (SELECT trade_date, level_name, member_name, {VOLUME_AGGREGATES} FROM members GROUP BY ALL)
"""

STALENESS = f"""
WITH quotes AS (
    SELECT ticker, snapshot_date - {TRADE_DATE_EXPR} AS days,
        (SELECT max(close_value) FROM market_closes WHERE symbol = ticker AND close_date = snapshot_date) AS later,
        (SELECT max(close_value) FROM market_closes WHERE symbol = ticker AND close_date = {TRADE_DATE_EXPR}) AS earlier
    FROM ({DEDUPLICATED_QUOTES})
)
SELECT ticker,
    CASE WHEN days IS NULL THEN 'unknown' WHEN days < 0 THEN 'future' WHEN days = 0 THEN 'same_day'
        WHEN days < 4 THEN '1-3' WHEN days < 31 THEN '4-30' ELSE 'older' END AS age_band,
    count(*) AS n_quotes, count(change) AS n_moves, avg(change) AS mean_move, max(change) AS max_move
FROM (SELECT *, if(later > 0 AND earlier > 0, abs(later / earlier - 1), NULL) AS change FROM quotes) GROUP BY ALL
"""
