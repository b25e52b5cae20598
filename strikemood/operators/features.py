"""Build the modelling table: study quotes with market data, the four signals and a train-test split."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, try_divide, when

from strikemood.operators.market import PERCENT_DIVISOR, with_market_data
from strikemood.operators.quality import MIN_QUOTED_VOLATILITY
from strikemood.operators.quotes import is_off_expiry
from strikemood.operators.ratios import (
    side_volume_aggregates,
    put_call_volume_ratio,
    with_daily_ratio,
)
from strikemood.operators.sizing import broadcast_or_salt_join
from strikemood.operators.splits import lot_bucket, split_cutoffs, with_split
from strikemood.session import materialize
from strikemood.study import LABEL, SIGNALS

MODEL_COLUMNS = (
    "ticker",
    "option_type",
    "contract_symbol",
    "snapshot_date",
    "trade_date",
    "last_trade_ts",
    "strike",
    "implied_vol",
    "implied_vol_scaled",
    "time_to_maturity",
    "risk_free_rate",
    "spot",
    *SIGNALS,
    LABEL,
)
SHEET_SIGNALS = ("gs", "sc")


def _pivot_ticker_signals(signal_values: DataFrame, names: Sequence[str]) -> DataFrame:
    """Pivot to one row per ticker and trade date, with a column for each named signal."""
    columns = (
        F.max(when(col("signal_name") == name, col("signal_value"))).alias(name)
        for name in names
    )
    return (
        signal_values.filter(col("signal_name").isin(*names))
        .groupBy("ticker", col("signal_date").alias("trade_date"))
        .agg(*columns)
    )


def with_ticker_signals(
    rows: DataFrame, signal_values: DataFrame, names: Sequence[str] = SHEET_SIGNALS
) -> DataFrame:
    """Left join the signals on ticker and exact trade date. Missing signals are null."""
    return broadcast_or_salt_join(
        rows,
        _pivot_ticker_signals(signal_values, names),
        ["ticker", "trade_date"],
        "left",
    )


def with_scaled_volatility(quotes: DataFrame) -> DataFrame:
    """Add ``implied_vol_scaled``, which treats the quoted fraction as a percentage to match older exports."""
    return quotes.withColumn("implied_vol_scaled", col("implied_vol") / PERCENT_DIVISOR)


def summarize_trades(trades: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Materialize one trade summary shared by the daily ratio, the split and any extra aggregates.

    Trades must already have their lots (sampling keys for the split). The result has ``n_quotes`` and ``volume``
    per ticker, trade date, option type, lot bucket and ``is_off_expiry``.
    """
    keys = (
        "ticker",
        "trade_date",
        "option_type",
        lot_bucket(),
        is_off_expiry().alias("is_off_expiry"),
    )
    totals = count("*").alias("n_quotes"), F.sum("volume").alias("volume")
    return materialize(trades.groupBy(*keys).agg(*totals, *extra_aggregates))


def with_features(
    quotes: DataFrame,
    closes: DataFrame,
    signal_values: DataFrame,
    trade_summary: DataFrame | None = None,
) -> DataFrame:
    """Add all model features. Quotes are never shuffled, and are scanned twice, or once if given ``trade_summary``."""
    return (
        quotes.transform(with_daily_ratio, trade_summary)
        .transform(with_ticker_signals, signal_values)
        .transform(with_market_data, closes)
        .transform(with_scaled_volatility)
    )


def build_modelling_table(
    quotes: DataFrame,
    trade_summary: DataFrame,
    closes: DataFrame,
    signal_values: DataFrame,
    *lineage_columns: str
) -> DataFrame:
    """Add all features and the split to study quotes that already have sampling keys. Lineage columns come first."""
    trade_summary = trade_summary.filter("is_off_expiry")
    table = with_split(
        with_features(quotes, closes, signal_values, trade_summary),
        split_cutoffs(quotes, tallies=trade_summary),
    )
    return table.select(*lineage_columns, *MODEL_COLUMNS, "split_name")


def build_signal_panel(
    quotes: DataFrame,
    closes: DataFrame,
    signal_values: DataFrame,
    daily_news: DataFrame,
) -> DataFrame:
    """Join option activity, news, search interest and closing prices for each ticker and day with quotes."""
    quoted_vol = when(col("implied_vol") >= MIN_QUOTED_VOLATILITY, col("implied_vol"))
    day_window = Window.partitionBy("trade_date")
    activity = (
        quotes.groupBy("ticker", "trade_date")
        .agg(*side_volume_aggregates(), avg(quoted_vol).alias("mean_implied_vol"))
        .withColumn("ticker_pcr", put_call_volume_ratio())
        .withColumn(
            "pcr",
            try_divide(
                F.sum("put_volume").over(day_window),
                F.sum("call_volume").over(day_window),
            ),
        )
    )
    news = daily_news.select(
        "ticker", col("seen_date").alias("trade_date"), "n_articles", "sentiment_mean"
    )
    return (
        with_market_data(with_ticker_signals(activity, signal_values, ["gs"]), closes)
        .join(news, ["ticker", "trade_date"], "left")
        .fillna(0, "n_articles")
        .select(
            *(
                "ticker",
                "trade_date",
                "n_quotes",
                "mean_implied_vol",
                "ticker_pcr",
                "pcr",
            ),
            *("gs", "spot", "vix", "n_articles", "sentiment_mean"),
        )
    )
