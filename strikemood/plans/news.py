"""Jobs that score headlines and aggregate them into daily sentiment.

Headlines come from two sources: the raw responses of per-ticker searches, and a full corpus whose
articles these jobs match to tickers.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from strikemood.functions.text import clean_title
from strikemood.operators import headlines, news_search, sentiment
from strikemood.operators.quotes import filter_listed_tickers
from strikemood.operators.sizing import broadcast_if_small, repartition_small_input
from strikemood.plans.inputs import (
    SCORE_SHEET,
    Tickers,
    load_english_articles,
    load_responses,
    load_study_quotes,
    load_ticker_scores,
    load_underlyings,
)
from strikemood.sources import news_responses, signal_sheets
from strikemood.sources.outputs import Workspace
from strikemood.sources.tables import read_table
from strikemood.study import Lookback, StudyWindow

RESPONSES_TABLE = "news_responses"


def _export_daily(scored: DataFrame, workspace: Workspace) -> DataFrame:
    daily_stats = sentiment.daily_statistics(scored)
    return workspace.save(
        "daily_sentiment", daily_stats, partition_by=["ticker"], file_format="csv"
    )


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(
        read_table(spark, data_dir, "news_responses"), "request_id"
    )


def _load_responses_and_hits(
    spark: SparkSession,
    data_dir: str,
    tickers: Tickers,
    lookback: Lookback,
    table: str = RESPONSES_TABLE,
) -> tuple[DataFrame, DataFrame]:
    """Load the search responses and their English hits for the listed tickers within the lookback period."""
    underlyings = load_underlyings(spark, data_dir, tickers)
    in_lookback = news_search.is_in_lookback(
        col("window_start"), col("window_end"), lookback
    )
    responses = load_responses(spark, data_dir, tickers, lookback, table)
    hits = filter_listed_tickers(
        news_responses.search_hits(responses).filter(in_lookback), underlyings
    )
    return responses, headlines.filter_english(hits).select(
        "request_id", "article_no", "ticker", "url", "seen_ts", "title"
    )


def _score_hits(spark: SparkSession, data_dir: str, hits: DataFrame) -> DataFrame:
    return headlines.with_seen_date(
        headlines.score_titles(hits, read_table(spark, data_dir, "sentiment_lexicon"))
    )


def _load_scored_hits(
    spark: SparkSession,
    data_dir: str,
    tickers: Tickers,
    lookback: Lookback,
    table: str = RESPONSES_TABLE,
) -> DataFrame:
    """Score the listed tickers' English search hits within the lookback period, dropping null timestamps."""
    _, hits = _load_responses_and_hits(spark, data_dir, tickers, lookback, table)
    return _score_hits(spark, data_dir, hits.dropna(subset="seen_ts"))


def _with_titles_and_scores(
    spark: SparkSession, data_dir: str, hits: DataFrame
) -> DataFrame:
    scored = _score_hits(spark, data_dir, hits.withColumn("headline", col("title")))
    title_columns = col("headline").alias("title"), clean_title(col("headline")).alias(
        "clean_title"
    )
    return scored.select(
        "request_id",
        "article_no",
        "ticker",
        "url",
        *title_columns,
        "seen_ts",
        "seen_date",
        "sentiment",
        "sentiment_label",
    )


def _match_articles(
    spark: SparkSession, data_dir: str, tickers: Tickers, delivered: DataFrame
) -> DataFrame:
    return news_search.match_tickers(
        headlines.deduplicate_articles(delivered),
        load_underlyings(spark, data_dir, tickers),
    )


def read_articles(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Explode each news search's first successful response into one row per hit.

    Bodies that are not a complete JSON object are quarantined in ``malformed_responses``.
    """
    responses = _read_responses(spark, data_dir)
    Workspace(spark, output_dir).table("malformed_responses").write(
        news_responses.malformed_responses(responses)
    )
    return news_responses.search_hits(responses)


def audit_news_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the news searches per ticker that failed, were retried, returned no hits or reached the article limit."""
    return news_responses.request_report(_read_responses(spark, data_dir))


def build_news_sentiment(
    spark: SparkSession,
    data_dir: str,
    *,
    tickers: Tickers = None,
    lookback: Lookback = Lookback(),
    count_once: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Score the hits in the stored news search responses and aggregate them per ticker and day.

    Search windows overlap, so an article is counted each time it was returned; set ``count_once`` to
    deduplicate. Writes ``scored_articles``, ``daily_sentiment`` (CSV partitioned by ticker) and ``failed_requests``.
    """
    workspace = Workspace(spark, output_dir)
    responses, hits = _load_responses_and_hits(spark, data_dir, tickers, lookback)
    scored = workspace.save(
        "scored_articles", _with_titles_and_scores(spark, data_dir, hits)
    )
    # A request with a hit must have succeeded, so only the few remaining requests are checked for failures.
    responses_without_hits = responses.join(
        broadcast_if_small(scored.select("request_id").distinct()),
        "request_id",
        "left_anti",
    )
    workspace.table("failed_requests").write(
        news_responses.failed_requests(responses_without_hits)
    )
    dated_hits = scored.dropna(subset="seen_ts")
    return _export_daily(
        sentiment.distinct_hits(dated_hits) if count_once else dated_hits, workspace
    )


def export_scored_articles(
    spark: SparkSession,
    data_dir: str,
    *,
    tickers: Tickers = None,
    lookback: Lookback = Lookback(),
    output_dir: str | None = None,
) -> DataFrame:
    """Write the scored hits with raw and cleaned headlines to ``scored_articles``, partitioned by ticker.

    Duplicate articles and articles without a valid timestamp are retained.
    """
    scored = _with_titles_and_scores(
        spark, data_dir, _load_responses_and_hits(spark, data_dir, tickers, lookback)[1]
    )
    return Workspace(spark, output_dir).save(
        "scored_articles", scored, partition_by=["ticker"]
    )


def write_daily_sentiment(
    spark: SparkSession,
    data_dir: str,
    *,
    lookback: Lookback = Lookback(),
    output_dir: str | None = None,
) -> DataFrame:
    """Export daily sentiment from the deduplicated news search hits as CSV partitioned by ticker."""
    return build_news_sentiment(
        spark, data_dir, lookback=lookback, count_once=True, output_dir=output_dir
    )


def pivot_news_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    tickers: Tickers = None,
    lookback: Lookback = Lookback(),
    responses_table: str = RESPONSES_TABLE,
    output_dir: str | None = None,
) -> DataFrame:
    """Write mean daily sentiment to ``news_score_sheet`` in the wide format that preprocessing expects."""
    daily_stats = sentiment.daily_statistics(
        _load_scored_hits(spark, data_dir, tickers, lookback, responses_table)
    )
    sheet = signal_sheets.pivot_daily_sentiment(
        daily_stats, load_underlyings(spark, data_dir, tickers)
    )
    return signal_sheets.sheet_to_cell_arrays(
        Workspace(spark, output_dir).save(SCORE_SHEET, sheet, file_format="csv")
    )


def window_overlap_bias(
    spark: SparkSession,
    data_dir: str,
    *,
    tickers: Tickers = None,
    lookback: Lookback = Lookback(),
) -> DataFrame:
    """Measure the bias in each daily news score caused by duplicate articles from overlapping search windows."""
    return sentiment.overlap_bias(_load_scored_hits(spark, data_dir, tickers, lookback))


def filter_english_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated English corpus articles with their raw title and parsed timestamp and date."""
    return headlines.with_seen_date(load_english_articles(spark, data_dir))


def clean_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each English headline to the lowercase words used for scoring."""
    articles = filter_english_articles(spark, data_dir)
    return articles.select(
        "article_id",
        "seen_ts",
        "seen_date",
        clean_title(col("title")).alias("clean_title"),
    )


def score_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each English headline from -1 to 1 using the lexicon, and label it positive, negative or neutral."""
    lexicon = read_table(spark, data_dir, "sentiment_lexicon")
    return headlines.score_titles(
        filter_english_articles(spark, data_dir).drop("seen_ts"), lexicon
    )


def label_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline count and the minimum and maximum score per day and sentiment label."""
    return (
        score_headlines(spark, data_dir)
        .groupBy("seen_date", "sentiment_label")
        .agg(
            count("*").alias("n_articles"),
            F.min("sentiment").alias("sentiment_min"),
            F.max("sentiment").alias("sentiment_max"),
        )
    )


def daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the scores of all English headlines per day."""
    return sentiment.daily_statistics(score_headlines(spark, data_dir), ["seen_date"])


def match_articles_to_tickers(
    spark: SparkSession, data_dir: str, *, tickers: Tickers = None
) -> DataFrame:
    """Match each article to every ticker with a keyword or phrase that appears in the article's title."""
    return _match_articles(
        spark, data_dir, tickers, read_table(spark, data_dir, "news_articles")
    ).drop("seen_ts")


def select_lookback_articles(
    spark: SparkSession,
    data_dir: str,
    *,
    tickers: Tickers = None,
    lookback: Lookback = Lookback(),
) -> DataFrame:
    """Return the matching articles for each ticker and two-day window in the lookback period."""
    start_date = lookback.first_end - timedelta(1)
    raw_articles = headlines.filter_by_seen_date(
        read_table(spark, data_dir, "news_articles"), start_date, lookback.anchor
    )
    windowed = news_search.assign_lookback_windows(
        _match_articles(spark, data_dir, tickers, raw_articles), lookback
    )
    return windowed.select("ticker", "window_end", "article_id", "seen_ts")


def cap_articles_per_window(
    spark: SparkSession,
    data_dir: str,
    *,
    tickers: Tickers = None,
    lookback: Lookback = Lookback(),
    limit: int = news_responses.ARTICLE_LIMIT,
) -> DataFrame:
    """Keep the latest ``limit`` articles per ticker and two-day window, defaulting to the news search limit."""
    windowed = select_lookback_articles(
        spark, data_dir, tickers=tickers, lookback=lookback
    )
    return news_search.get_latest_per_window(windowed, limit)


def build_corpus_sentiment(
    spark: SparkSession,
    data_dir: str,
    *,
    tickers: Tickers = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Aggregate the full corpus per ticker and day, and write ``daily_sentiment`` as CSV partitioned by ticker.

    Unlike the searches, this has no article limit, no skipped weekends and no overlapping windows.
    """
    return _export_daily(
        load_ticker_scores(spark, data_dir, tickers), Workspace(spark, output_dir)
    )


def approx_sentiment_median(
    spark: SparkSession, data_dir: str, *, tickers: Tickers = None
) -> DataFrame:
    """Compute the approximate median corpus sentiment per ticker and day in a single aggregation."""
    return sentiment.sketched_daily_median(load_ticker_scores(spark, data_dir, tickers))


def sentiment_word_drivers(
    spark: SparkSession, data_dir: str, *, tickers: Tickers = None, limit: int = 10
) -> DataFrame:
    """Return the lexicon words with the largest positive or negative contribution to each ticker's news score."""
    underlyings = load_underlyings(spark, data_dir, tickers)
    lexicon = read_table(spark, data_dir, "sentiment_lexicon")
    return sentiment.weightiest_words(
        load_english_articles(spark, data_dir), underlyings, lexicon, limit
    )


def join_prior_news(
    spark: SparkSession,
    data_dir: str,
    *,
    window: StudyWindow = StudyWindow(),
    hours: float = 24.0,
) -> DataFrame:
    """Enrich each trade with the mean score of its ticker's headlines over the preceding ``hours``.

    This point-in-time score avoids the look-ahead bias of a daily score, which includes news from after the trade.
    """
    quotes = load_study_quotes(spark, data_dir, window, columns=[])
    return sentiment.prior_sentiment(
        quotes, load_ticker_scores(spark, data_dir), timedelta(hours=hours)
    )
