"""Replicate a news search over a full corpus: keyword matching, date windows and a result limit."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    date_add,
    date_sub,
    desc,
    explode,
    get,
    posexplode_outer,
    row_number,
    size,
)

from strikemood.functions.dates import is_weekday, utc_date
from strikemood.functions.text import tokenize_for_search
from strikemood.operators.sizing import broadcast_if_small
from strikemood.study import Lookback


def match_tickers(articles: DataFrame, underlyings: DataFrame) -> DataFrame:
    """Return one row per article and matching ``ticker``, adding ``n_keywords`` and dropping ``title``.

    A keyword matches if its tokens occur consecutively in the title, ignoring case and separators.
    Title tokens are joined on each keyword's first token, and only those candidates get a full phrase comparison.
    """
    phrases = (
        underlyings.select("ticker", explode("keywords").alias("keyword"))
        .select("ticker", tokenize_for_search(col("keyword")).alias("phrase"))
        .withColumn("word", get("phrase", 0))
    )
    passthrough_cols = [name for name in articles.columns if name != "title"]
    return (
        articles.select(
            *passthrough_cols, tokenize_for_search(col("title")).alias("words")
        )
        .select("*", posexplode_outer("words").alias("at", "word"))
        .join(broadcast_if_small(phrases), "word")
        .filter(F.slice("words", col("at") + 1, size("phrase")) == col("phrase"))
        .groupBy(*passthrough_cols, "ticker")
        .agg(count_distinct("phrase").cast("int").alias("n_keywords"))
    )


def is_in_lookback(
    window_start: Column, window_end: Column, lookback: Lookback
) -> Column:
    """Check that a search window ends within the lookback and, if weekends are skipped, starts and ends on weekdays."""
    in_range = window_end.between(lookback.first_end, lookback.anchor)
    return (
        in_range & is_weekday(window_start) & is_weekday(window_end)
        if lookback.skip_weekends
        else in_range
    )


def with_two_day_windows(articles: DataFrame) -> DataFrame:
    """Explode each timestamped article into two rows, with ``window_end`` set to its UTC date and the next day."""
    seen_date = utc_date("seen_ts")
    return articles.dropna(subset="seen_ts").withColumn(
        "window_end", explode(array(seen_date, date_add(seen_date, 1)))
    )


def assign_lookback_windows(articles: DataFrame, lookback: Lookback) -> DataFrame:
    """Return one row per article and lookback window that contains it."""
    window_end = col("window_end")
    return with_two_day_windows(articles).filter(
        is_in_lookback(date_sub(window_end, 1), window_end, lookback)
    )


def get_latest_per_window(articles: DataFrame, limit: int) -> DataFrame:
    """Return the latest ``limit`` articles per ticker and window, with their ``recency_rank``.

    Spark applies the limit in each input partition before the shuffle, so a single task never
    receives all the rows of a skewed window.
    """
    recency_window = Window.partitionBy("ticker", "window_end").orderBy(
        desc("seen_ts"), "article_id"
    )
    return articles.withColumn(
        "recency_rank", row_number().over(recency_window)
    ).filter(col("recency_rank") <= limit)
