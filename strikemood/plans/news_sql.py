"""DuckDB SQL reference queries for the news jobs, run against views named after the input tables."""

from strikemood.plans.quotes_sql import STUDY_QUOTES

_SEEN_TS = r"""
if(regexp_full_match(seendate, '\d{8}T\d{6}Z'), try_strptime(seendate, '%Y%m%dT%H%M%SZ'), NULL) AT TIME ZONE 'UTC'
"""
_SEEN_DATE = "(seen_ts AT TIME ZONE 'UTC')::DATE"
_CLEAN_TITLE = r"""
trim(regexp_replace(regexp_replace(regexp_replace(lower(coalesce(title, '')),
    '(http|www)[^\s\v\x{85}\p{Z}]+', '', 'g'), '\$[\p{L}\p{N}_]+', '', 'g'), '[^a-z]+', ' ', 'g'))
"""
_IN_LOOKBACK = """
window_end BETWEEN DATE '2025-09-14' AND DATE '2025-12-12' AND isodow(window_start) < 6 AND isodow(window_end) < 6
"""
SENTIMENT_AGGREGATES = """
count(*) AS n_articles, 100 * avg((sentiment_label = 'positive')::INT) AS pct_positive,
100 * avg((sentiment_label = 'negative')::INT) AS pct_negative, avg(sentiment) AS sentiment_mean,
min(sentiment) AS sentiment_min, max(sentiment) AS sentiment_max, median(sentiment) AS sentiment_median,
stddev_samp(sentiment) AS sentiment_std
"""


def _token_scores_sql(titles_sql: str, key: str) -> str:
    """Build a query that scores each lexicon word in the titles, adjusting for modifiers and contrastive "but"."""
    modifier_exprs = ", ".join(
        f"""CASE kind{lag} WHEN 'booster' THEN v{lag - 1} + sign(v{lag - 1}) * 0.293::DOUBLE * {weight}
            WHEN 'dampener' THEN v{lag - 1} - sign(v{lag - 1}) * 0.293::DOUBLE * {weight}
            WHEN 'negator' THEN v{lag - 1} * -0.74 ELSE v{lag - 1} END AS v{lag}"""
        for lag, weight in ((1, 1), (2, 0.95), (3, 0.9))
    )
    return f"""
    WITH lists AS (
        SELECT {key}, list_filter(string_split({_CLEAN_TITLE}, ' '), lambda t: length(t) > 1) AS tokens FROM ({titles_sql})
    ),
    tokens AS (SELECT {key}, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM lists),
    contexts AS (
        SELECT *, valence AS v0, lag(token_kind, 1) OVER title AS kind1, lag(token_kind, 2) OVER title AS kind2,
            lag(token_kind, 3) OVER title AS kind3, min(place) FILTER (token = 'but') OVER (PARTITION BY {key}) AS but
        FROM tokens LEFT JOIN sentiment_lexicon USING (token) WINDOW title AS (PARTITION BY {key} ORDER BY place)
    )
    SELECT {key}, token, v3 * CASE WHEN place < but THEN 0.5 WHEN place > but THEN 1.5 ELSE 1 END AS word_value
    FROM (SELECT *, {modifier_exprs} FROM contexts WHERE token_kind = 'word' AND valence <> 0)
    """


def _title_scores_sql(titles_sql: str, key: str) -> str:
    """Build a query that adds a sentiment score and label to each title."""
    return f"""
    SELECT t.*, coalesce(round(s / sqrt(s * s + 15), 4), 0) AS sentiment,
        CASE WHEN sentiment > 0.05 THEN 'positive'
            WHEN sentiment < -0.05 THEN 'negative' ELSE 'neutral' END AS sentiment_label
    FROM ({titles_sql}) t
    LEFT JOIN (SELECT {key}, sum(word_value) AS s FROM ({_token_scores_sql(titles_sql, key)}) GROUP BY ALL) USING ({key})
    """


def _normalize_words_sql(text_expr: str) -> str:
    return rf"' ' || lower(array_to_string(regexp_extract_all({text_expr}, '[\p{{L}}\p{{N}}]+'), ' ')) || ' '"


_SUCCESSFUL_RESPONSES = """
SELECT *, coalesce(try(json_extract(response_body, '$.articles[*]')), []) AS articles FROM news_responses
WHERE http_status = 200 AND try(json_type(response_body)) = 'OBJECT'
"""

SEARCH_HITS = f"""
WITH firsts AS (SELECT DISTINCT ON (request_id) * FROM ({_SUCCESSFUL_RESPONSES}) ORDER BY request_id, attempt_no, response_id),
hits AS (SELECT *, unnest(articles) AS hit, generate_subscripts(articles, 1)::INT AS article_no FROM firsts)
SELECT request_id, article_no, ticker, window_start, window_end, hit ->> 'url' AS url, hit ->> 'title' AS title,
    hit ->> 'language' AS lang, {_SEEN_TS} AS seen_ts
FROM (SELECT *, hit ->> 'seendate' AS seendate FROM hits)
"""

REQUEST_REPORT = f"""
WITH firsts AS (
    SELECT DISTINCT ON (ticker, request_id) ticker, request_id, attempt_no, len(articles) AS n
    FROM ({_SUCCESSFUL_RESPONSES}) ORDER BY ticker, request_id, attempt_no, response_id
),
requests AS (SELECT ticker, request_id, count(DISTINCT response_id) AS attempts FROM news_responses GROUP BY ALL)
SELECT ticker, sum(attempts)::BIGINT AS n_attempts, count(*) AS n_requests, count(*) - count(n) AS n_failed,
    count(*) FILTER (attempt_no > 1) AS n_retried, count(*) FILTER (n = 0) AS n_empty,
    count(*) FILTER (n >= 100) AS n_capped, coalesce(sum(n), 0)::BIGINT AS n_articles
FROM requests LEFT JOIN firsts USING (ticker, request_id) GROUP BY ALL
"""

_ENGLISH_HITS = f"""
SELECT *, {_SEEN_DATE} AS seen_date FROM ({SEARCH_HITS}) SEMI JOIN underlyings USING (ticker)
WHERE {_IN_LOOKBACK} AND lang = 'English'
"""

TITLED_HIT_SCORES = f"""
SELECT request_id, article_no, ticker, url, title, {_CLEAN_TITLE} AS clean_title, seen_ts, seen_date,
    sentiment, sentiment_label
FROM ({_title_scores_sql(_ENGLISH_HITS, "request_id, article_no")})
"""

_USABLE_HITS = f"{_ENGLISH_HITS} AND seen_ts IS NOT NULL"
_SCORED_HITS = f"""
SELECT *, url IS NULL OR row_number() OVER (PARTITION BY ticker, seen_date,
    url ORDER BY request_id, article_no) = 1 AS is_new
FROM ({_title_scores_sql(_USABLE_HITS, "request_id, article_no")})
"""

SEARCH_SENTIMENT = f"SELECT ticker, seen_date, {SENTIMENT_AGGREGATES} FROM ({_SCORED_HITS}) GROUP BY ALL"

DISTINCT_SEARCH_SENTIMENT = f"SELECT ticker, seen_date, {SENTIMENT_AGGREGATES} FROM ({_SCORED_HITS}) WHERE is_new GROUP BY ALL"

SCORE_SHEET = f"""
WITH days AS (
    SELECT seen_date, map_from_entries(list((ticker, sentiment_mean))) AS cells, count(*)::INT AS n_scored,
        (SELECT list(ticker ORDER BY ticker) FROM underlyings) AS tickers
    FROM ({SEARCH_SENTIMENT}) GROUP BY seen_date
)
SELECT seen_date, strftime(seen_date, '%-m/%-d/%Y') AS date_text,
    list_transform(tickers, lambda t: cells[t]) AS scores, n_scored
FROM days
"""

OVERLAP_BIAS = f"""
SELECT ticker, seen_date, count(*) AS n_hits, count(*) FILTER (is_new) AS n_unique, avg(sentiment) AS mean_all,
    avg(sentiment) FILTER (is_new) AS mean_unique, mean_all - mean_unique AS bias
FROM ({_SCORED_HITS}) GROUP BY ticker, seen_date
"""

_ARTICLES = f"SELECT DISTINCT article_id, title, {_SEEN_TS} AS seen_ts, {_SEEN_DATE} AS seen_date FROM news_articles"

ENGLISH_ARTICLES = f"{_ARTICLES} WHERE lang = 'English'"

CLEAN_HEADLINES = f"SELECT article_id, seen_ts, seen_date, {_CLEAN_TITLE} AS clean_title FROM ({ENGLISH_ARTICLES})"

HEADLINE_SCORES = f"SELECT * EXCLUDE (title, seen_ts) FROM ({_title_scores_sql(ENGLISH_ARTICLES, 'article_id')})"

DAILY_LABELS = f"""
SELECT seen_date, sentiment_label, count(*) AS n_articles, min(sentiment) AS sentiment_min,
    max(sentiment) AS sentiment_max
FROM ({HEADLINE_SCORES}) GROUP BY ALL
"""

DAILY_SENTIMENT = f"SELECT seen_date, {SENTIMENT_AGGREGATES} FROM ({HEADLINE_SCORES}) WHERE seen_date IS NOT NULL GROUP BY ALL"

TICKER_MATCHES = f"""
WITH phrases AS (
    SELECT DISTINCT ticker, {_normalize_words_sql("keyword")} AS phrase
    FROM (SELECT ticker, unnest(keywords) AS keyword FROM underlyings)
),
titles AS (SELECT DISTINCT article_id, {_normalize_words_sql("title")} AS words FROM news_articles)
SELECT article_id, ticker, count(*)::INT AS n_keywords
FROM titles JOIN phrases ON contains(words, phrase) WHERE trim(phrase) <> '' GROUP BY ALL
"""

LOOKBACK_ARTICLES = f"""
SELECT ticker, window_end, article_id, seen_ts FROM (
    SELECT *, unnest([seen_date - 1, seen_date]) AS window_start, unnest([seen_date, seen_date + 1]) AS window_end
    FROM ({_ARTICLES}) JOIN ({TICKER_MATCHES}) USING (article_id)
) WHERE {_IN_LOOKBACK}
"""

LATEST_ARTICLES = f"""
SELECT *, row_number() OVER (PARTITION BY ticker, window_end ORDER BY seen_ts DESC, article_id)::INT AS recency_rank
FROM ({LOOKBACK_ARTICLES}) QUALIFY recency_rank <= 100
"""

TICKER_SCORES = f"""
SELECT * FROM ({_title_scores_sql(ENGLISH_ARTICLES, "article_id")}) JOIN ({TICKER_MATCHES}) USING (article_id)
WHERE seen_date IS NOT NULL
"""

CORPUS_SENTIMENT = f"SELECT ticker, seen_date, {SENTIMENT_AGGREGATES} FROM ({TICKER_SCORES}) GROUP BY ALL"

TOP_SENTIMENT_WORDS = f"""
SELECT ticker, token, row_number() OVER (PARTITION BY ticker
    ORDER BY round(abs(sum(word_value)), 6) DESC, token)::INT AS word_rank,
    count(*) AS n_uses, count(DISTINCT article_id) AS n_articles, sum(word_value) AS total_value
FROM ({_token_scores_sql(ENGLISH_ARTICLES, "article_id")}) JOIN ({TICKER_MATCHES}) USING (article_id)
GROUP BY ticker, token QUALIFY word_rank <= 10
"""

PRIOR_SENTIMENT = f"""
SELECT row_id, q.ticker, last_trade_ts, count(sentiment) AS n_articles, avg(sentiment) AS prior_sentiment
FROM ({STUDY_QUOTES}) q LEFT JOIN ({TICKER_SCORES}) a
    ON a.ticker = q.ticker AND seen_ts >= last_trade_ts - INTERVAL 24 HOURS AND seen_ts < last_trade_ts
GROUP BY ALL
"""
