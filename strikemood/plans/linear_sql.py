"""DuckDB SQL equivalent of the baseline job, run against views named after the input tables."""

from strikemood.plans.preparation_sql import IMPUTED_SAMPLES

BASELINE_ERRORS = f"""
WITH priced AS (SELECT * FROM ({IMPUTED_SAMPLES}) WHERE last_price IS NOT NULL),
means AS (
    SELECT ticker, option_type, count(*) AS n_train, avg(last_price) AS mean_price
    FROM priced WHERE split_name = 'train' GROUP BY ALL HAVING n_train >= 5
)
SELECT ticker, option_type, n_train, count(*) AS n_test, avg(abs(last_price - mean_price)) AS mae,
    sqrt(avg((last_price - mean_price) ^ 2)) AS rmse, rmse / nullif(avg(last_price), 0) AS nrmse
FROM priced JOIN means USING (ticker, option_type) WHERE split_name = 'test' GROUP BY ticker, option_type, n_train
"""
