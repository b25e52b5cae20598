"""DuckDB SQL reference queries for the preparation jobs, run against views named after the input tables."""

from strikemood.study import BASE_FEATURES, FEATURES, LABEL

_SAMPLE_KEY = "sample_id, ticker, option_type, split_name"
_NUMERIC_COLUMNS = (*FEATURES, LABEL)


def _format_per_column(
    template: str, columns: tuple[str, ...] = FEATURES, separator: str = ", "
) -> str:
    return separator.join(template.format(c=name) for name in columns)


SAMPLES_WITH_TRAIN_SPLIT = """
SELECT * FROM pricing_samples SEMI JOIN underlyings USING (ticker)
QUALIFY bool_or(split_name = 'train') OVER (PARTITION BY ticker)
"""

SPLIT_REPORT = """
WITH train AS (SELECT * FROM pricing_samples WHERE split_name = 'train'),
flagged AS (
    SELECT ticker, split_name = 'test' AS test,
        EXISTS (FROM train t WHERE t.ticker = s.ticker AND t.contract_symbol = s.contract_symbol) AS same_contract,
        EXISTS (FROM train t WHERE t.ticker = s.ticker AND t.trade_date = s.trade_date) AS same_day,
        EXISTS (FROM train t WHERE t.ticker = s.ticker AND t.contract_symbol = s.contract_symbol
            AND t.trade_date = s.trade_date) AS same_both
    FROM pricing_samples s
),
counts AS (
    SELECT ticker, count(*) FILTER (NOT test) AS n_train, count(*) FILTER (test) AS n_test,
        count(*) FILTER (test AND same_contract) AS n_seen_contract, count(*) FILTER (test AND same_day) AS n_seen_day,
        count(*) FILTER (test AND same_both) AS n_seen_contract_day
    FROM underlyings LEFT JOIN flagged USING (ticker) GROUP BY ALL
)
SELECT ticker, CASE WHEN n_train = 0 THEN 'missing_train'
    WHEN n_test = 0 THEN 'missing_test' ELSE 'ok' END AS split_status,
    * EXCLUDE (ticker)
FROM counts
"""

IMPUTED_SAMPLES = f"""
SELECT {_SAMPLE_KEY}, {_format_per_column("coalesce(s.{c}, avg(s.{c}) OVER pool) AS {c}", _NUMERIC_COLUMNS)},
    {_format_per_column("(s.{c} IS NULL AND count(s.{c}) OVER pool > 0)::INT", _NUMERIC_COLUMNS, " + ")} AS n_filled
FROM pricing_samples s WINDOW pool AS (PARTITION BY ticker, split_name)
"""

STANDARDIZED_SAMPLES = f"""
SELECT {_SAMPLE_KEY},
    {_format_per_column("if(stddev_pop({c}) OVER own < 1e-9, 0, ({c} - avg({c}) OVER own) / stddev_pop({c}) OVER own) AS {c}")},
    last_price
FROM ({IMPUTED_SAMPLES}) WINDOW own AS (PARTITION BY ticker, option_type, split_name)
"""

TRAIN_SCALED_SAMPLES = f"""
WITH filled AS (
    SELECT {_SAMPLE_KEY}, last_price,
        {_format_per_column("coalesce({c}, avg({c}) FILTER (split_name = 'train') OVER (PARTITION BY ticker)) AS {c}")}
    FROM pricing_samples
),
scales AS (
    SELECT ticker, option_type, {_format_per_column("avg({c}) AS {c}_mean, stddev_pop({c}) AS {c}_std")}
    FROM filled WHERE split_name = 'train' GROUP BY ALL
)
SELECT {_SAMPLE_KEY}, {_format_per_column("if({c}_std >= 1e-9, ({c} - {c}_mean) / {c}_std, 0) AS {c}")}, last_price
FROM filled JOIN scales USING (ticker, option_type)
"""

FEATURE_VECTORS = f"SELECT {_SAMPLE_KEY}, [{_format_per_column('{c}')}] AS features, last_price FROM pricing_samples"

SUBSET_VECTORS = f"""
WITH masked AS (
    SELECT *, [mask & 1 > 0, mask & 2 > 0, mask & 4 > 0, mask & 8 > 0] AS chosen
    FROM (SELECT *, unnest(range(16)) AS mask FROM pricing_samples)
)
SELECT {_SAMPLE_KEY}, if(mask = 0, 'none', array_to_string(list_where(['GS', 'SC', 'VIX', 'PCR'], chosen), '+')) AS signals,
    [{_format_per_column("{c}", BASE_FEATURES)}] || list_where([gs, sc, vix, pcr], chosen) AS features, last_price
FROM masked
"""
