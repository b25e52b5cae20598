"""Streaming job for headline sentiment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trunc

from strikemood.operators.headlines import deduplicate_articles, filter_english
from strikemood.operators.sentiment import mean_score, ticker_scores, window_sums
from strikemood.sources.outputs import Workspace
from strikemood.sources.tables import read_table, stream_table
from strikemood.streaming import merges
from strikemood.streaming.runner import TriggerConfig, run_stream, deduplicate_stream


def stream_ticker_sentiment(
    spark: SparkSession,
    data_dir: str,
    *,
    pace: TriggerConfig = TriggerConfig(),
    output_dir: str | None = None
) -> DataFrame:
    """Score incoming headlines and maintain per-ticker sentiment over sliding two-day windows.

    Each article is scored once, on first arrival. ``window_sentiment`` stores integer sums,
    so the result is independent of update order. Each run processes the files that have landed
    since the last run with the same ``output_dir``.
    """
    window_sentiment = Workspace(spark, output_dir).table("window_sentiment", ["month"])
    underlyings = read_table(spark, data_dir, "underlyings")
    lexicon = read_table(spark, data_dir, "sentiment_lexicon")
    articles = filter_english(
        stream_table(spark, data_dir, "news_articles", pace.files_per_batch)
    )

    def write_batch(batch_df: DataFrame, batch_no: int) -> None:
        sums = window_sums(
            ticker_scores(deduplicate_articles(batch_df), underlyings, lexicon)
        )
        sums_with_month = sums.withColumn("month", trunc("window_end", "month"))
        merges.upsert_sums(
            window_sentiment,
            sums_with_month,
            ["ticker", "window_end", "month"],
            batch_no,
        )

    run_stream(
        deduplicate_stream(
            articles.select("article_id", "title", "seendate"), ["article_id"]
        ),
        window_sentiment,
        pace,
        write_batch,
    )
    return (
        window_sentiment.read()
        .withColumn("sentiment_mean", mean_score("ticks", "n_articles"))
        .drop("month", "ticks")
    )
