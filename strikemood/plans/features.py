"""Jobs that build and inspect the modelling table, end to end or one feature source at a time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull

from strikemood.operators import features, market, profiles, quality, ratios
from strikemood.operators.quotes import (
    QUOTE_COLUMNS,
    DEDUP_ORDER,
    deduplicate_trades,
    order_by_values,
    build_study_quotes,
    filter_study_snapshots,
    with_maturity,
    with_trade_date,
)
from strikemood.operators.sentiment import daily_statistics
from strikemood.operators.sizing import broadcast_if_small
from strikemood.operators.splits import split_cutoffs, with_lot, with_split
from strikemood.plans import inputs
from strikemood.plans.inputs import SPLIT_PARTITION_COLUMNS, SPLITS, Tickers
from strikemood.plans.snapshots import set_aside_faults
from strikemood.session import materialize
from strikemood.sources.exports import export_csv
from strikemood.sources.outputs import Workspace
from strikemood.sources.tables import read_table
from strikemood.study import FEATURES, LABEL, SEED, SIGNALS, StudyWindow


def read_signal_tables(
    spark: SparkSession, data_dir: str, *, sheets_root: str | None = None
) -> DataFrame:
    """Unpivot the search-interest and news-score sheets into one row per signal, ticker and date."""
    return inputs.load_signal_values(spark, data_dir, sheets_root)


def select_ticker_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the values from the wide signal sheets to each snapshot row on ticker and trade date."""
    snapshots = with_trade_date(inputs.load_snapshots(spark, data_dir, ["ticker"]))
    joined = features.with_ticker_signals(
        snapshots, inputs.load_signal_values(spark, data_dir)
    )
    return joined.select("row_id", "ticker", "trade_date", *features.SHEET_SIGNALS)


def read_market_closes(
    spark: SparkSession,
    data_dir: str,
    *,
    symbols: Sequence[str] | None = None,
    window: StudyWindow = StudyWindow(),
) -> DataFrame:
    """Return one close per symbol and day in the study window, excluding its last day.

    ``symbols`` defaults to the tickers in the snapshots plus the two indices.
    """
    closes = inputs.filter_by_values(
        inputs.load_study_closes(spark, data_dir, window), "symbol", symbols
    ).distinct()
    if symbols is not None:
        return closes
    return market.select_closes_for_quotes(
        closes, read_table(spark, data_dir, "option_snapshots")
    )


def join_put_call_ratio(
    spark: SparkSession, data_dir: str, *, window: StudyWindow = StudyWindow()
) -> DataFrame:
    """Join the market-wide put-call ratio to each study quote on trade date."""
    quotes = materialize(
        inputs.load_study_quotes(spark, data_dir, window, ["option_type", "volume"])
    )
    return ratios.with_daily_ratio(quotes).select(
        "row_id", "ticker", "trade_date", "pcr"
    )


def _load_quotes_with_signal(
    spark: SparkSession, data_dir: str, window: StudyWindow, signal: str
) -> DataFrame:
    quotes = inputs.load_study_quotes(spark, data_dir, window, columns=[])
    joined = features.with_ticker_signals(
        quotes, inputs.load_signal_values(spark, data_dir), [signal]
    )
    return joined.select("row_id", "ticker", "trade_date", signal)


def join_search_trends(
    spark: SparkSession, data_dir: str, *, window: StudyWindow = StudyWindow()
) -> DataFrame:
    """Join search interest to each study quote on ticker and trade date."""
    return _load_quotes_with_signal(spark, data_dir, window, "gs")


def join_news_scores(
    spark: SparkSession, data_dir: str, *, window: StudyWindow = StudyWindow()
) -> DataFrame:
    """Join the news score to each study quote on ticker and trade date."""
    return _load_quotes_with_signal(spark, data_dir, window, "sc")


def join_market_data(
    spark: SparkSession, data_dir: str, *, window: StudyWindow = StudyWindow()
) -> DataFrame:
    """Enrich each study quote with the stock's close, volatility index and interest rate for its trade date."""
    quotes = inputs.load_study_quotes(spark, data_dir, window, columns=[])
    joined = market.with_market_data(
        quotes, inputs.load_study_closes(spark, data_dir, window)
    )
    return joined.select(
        "row_id", "ticker", "trade_date", "spot", "vix", "risk_free_rate"
    )


def normalize_units(
    spark: SparkSession, data_dir: str, *, window: StudyWindow = StudyWindow()
) -> DataFrame:
    """Return each study quote's interest rate as a fraction and its implied volatility, raw and divided by 100."""
    quotes = features.with_scaled_volatility(
        inputs.load_study_quotes(spark, data_dir, window, ["implied_vol"])
    )
    joined = market.with_indices(
        quotes, inputs.load_study_closes(spark, data_dir, window)
    )
    return joined.select(
        "row_id",
        "trade_date",
        "risk_free_rate",
        "vix",
        "implied_vol",
        "implied_vol_scaled",
    )


def project_model_columns(
    spark: SparkSession,
    data_dir: str,
    *,
    tickers: Tickers = None,
    window: StudyWindow = StudyWindow(),
) -> DataFrame:
    """Return the five base features, four signals and label for each study quote, without a train/test split."""
    quotes = materialize(
        inputs.load_study_quotes(spark, data_dir, window, tickers=tickers)
    )
    closes = inputs.load_study_closes(spark, data_dir, window)
    signals = inputs.load_signal_values(spark, data_dir)
    return features.with_features(quotes, closes, signals).select(
        "row_id", *features.MODEL_COLUMNS
    )


def split_train_test(
    spark: SparkSession,
    data_dir: str,
    *,
    window: StudyWindow = StudyWindow(),
    seed: int = SEED,
) -> DataFrame:
    """Assign a seeded 20% sample of each ticker's study quotes, rounded up, to the test set."""
    quotes = materialize(
        with_lot(inputs.load_study_quotes(spark, data_dir, window, columns=[]), seed)
    )
    return with_split(quotes, split_cutoffs(quotes)).select(
        "row_id", "ticker", "split_name"
    )


def build_feature_table(
    spark: SparkSession,
    data_dir: str,
    *,
    tickers: Tickers = None,
    window: StudyWindow = StudyWindow(),
    seed: int = SEED,
    snapshots_dir: str | None = None,
    sheets_root: str | None = None,
    scores_dir: str | None = None,
    file_format: str = "parquet",
    output_dir: str | None = None,
) -> DataFrame:
    """Build the modelling table and write it to ``splits``, partitioned by ticker and train/test split.

    Set ``snapshots_dir`` and ``scores_dir`` to read the quotes and news scores from upstream job outputs.
    ``row_counts`` records each ticker's row count in the window before and after deduplication.
    The quotes are shuffled twice: once for deduplication and once for the partitioned write.
    """
    workspace = Workspace(spark, output_dir)
    underlyings = inputs.load_underlyings(spark, data_dir, tickers)
    if snapshots_dir:
        saved_snapshots = inputs.read_saved_table(
            spark, snapshots_dir, inputs.SNAPSHOTS
        )
        snapshots = saved_snapshots.select(*QUOTE_COLUMNS[1:])
        dedup_order = order_by_values()
        lineage_columns = []
    else:
        snapshots = inputs.load_snapshots(spark, data_dir)
        dedup_order = DEDUP_ORDER
        lineage_columns = ["row_id"]
    study_snapshots = filter_study_snapshots(snapshots, underlyings, window)
    trades = materialize(
        with_lot(
            with_trade_date(
                deduplicate_trades(study_snapshots, dedup_order, n_sightings=count("*"))
            ),
            seed,
        )
    )
    trade_summary = features.summarize_trades(
        trades, F.sum("n_sightings").alias("n_rows")
    )
    row_counts = trade_summary.groupBy("ticker").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_quotes").alias("n_trades")
    )
    workspace.table("row_counts").write(row_counts)

    closes = inputs.load_study_closes(spark, data_dir, window)
    signals = inputs.load_signal_values(spark, data_dir, sheets_root, scores_dir)
    table = features.build_modelling_table(
        with_maturity(trades), trade_summary, closes, signals, *lineage_columns
    )
    return workspace.save(
        SPLITS, table, partition_by=SPLIT_PARTITION_COLUMNS, file_format=file_format
    )


def write_splits(
    spark: SparkSession,
    data_dir: str,
    *,
    tickers: Tickers = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the modelling table to ``split_export`` as train and test CSV per ticker, and summarise each split.

    The export is plain CSV that any tool can read directly. Reruns are idempotent, but a new output directory is
    required if previously exported rows have changed.
    """
    output_path = Workspace(spark, output_dir).path
    table = build_feature_table(
        spark, data_dir, tickers=tickers, output_dir=output_path
    )
    exported = export_csv(table, f"{output_path}/split_export", SPLIT_PARTITION_COLUMNS)
    return exported.groupBy(*SPLIT_PARTITION_COLUMNS).agg(
        count("*").alias("n_rows"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
    )


def process_snapshot_folders(
    spark: SparkSession,
    data_dir: str,
    *,
    input_root: str | None = None,
    sheets_root: str | None = None,
    window: StudyWindow = StudyWindow(),
    seed: int = SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Preprocess raw snapshot files end to end and write train and test CSV per ticker to ``splits``.

    Files outside their ticker's sector directory are ignored. Malformed lines are quarantined in ``bad_lines``
    and unusable files are listed in ``skipped_files``.
    """
    workspace = Workspace(spark, output_dir)
    underlyings = inputs.load_underlyings(spark, data_dir)
    valid_lines = set_aside_faults(
        inputs.load_snapshot_lines(spark, data_dir, input_root), workspace
    )
    sectors = broadcast_if_small(underlyings.select("ticker", "sector"))
    matched_lines = valid_lines.join(sectors, ["ticker", "sector"], "left_semi")
    snapshots = matched_lines.select(
        "file_path", "line_no", *(name for name in QUOTE_COLUMNS if name != "row_id")
    )
    dedup_order = [isnull("snapshot_date"), "snapshot_date", "file_path", "line_no"]
    quotes = materialize(
        with_lot(build_study_quotes(snapshots, underlyings, window, dedup_order), seed)
    )

    closes = inputs.load_study_closes(spark, data_dir, window)
    signals = inputs.load_signal_values(spark, data_dir, sheets_root)
    table = features.build_modelling_table(
        quotes, features.summarize_trades(quotes), closes, signals, "file_path"
    )
    return workspace.save(
        SPLITS, table, partition_by=SPLIT_PARTITION_COLUMNS, file_format="csv"
    )


def describe_columns(
    spark: SparkSession, data_dir: str, *, window: StudyWindow = StudyWindow()
) -> DataFrame:
    """Compute exact summary statistics for the modelling table's numeric columns and the daily put-call ratio."""
    table = project_model_columns(spark, data_dir, window=window)
    per_quote = materialize(table.select("trade_date", *FEATURES, LABEL))
    per_day = per_quote.select("trade_date", col("pcr").alias("daily_pcr")).distinct()
    values = per_quote.unionByName(per_day, allowMissingColumns=True)
    return profiles.describe(values, [*FEATURES, LABEL, "daily_pcr"])


def audit_signal_coverage(
    spark: SparkSession, data_dir: str, *, window: StudyWindow = StudyWindow()
) -> DataFrame:
    """Count the quotes and days per ticker where a signal or market input is missing and would be imputed."""
    table = project_model_columns(spark, data_dir, window=window)
    return quality.build_missing_input_report(
        table, [*SIGNALS, "spot", "risk_free_rate"]
    )


def daily_signal_panel(
    spark: SparkSession, data_dir: str, *, window: StudyWindow = StudyWindow()
) -> DataFrame:
    """Join option activity, recomputed headline sentiment, search interest and closes per ticker and day."""
    return features.build_signal_panel(
        inputs.load_study_quotes(
            spark, data_dir, window, ["option_type", "volume", "implied_vol"]
        ),
        inputs.load_study_closes(spark, data_dir, window),
        inputs.load_signal_values(spark, data_dir),
        daily_statistics(inputs.load_ticker_scores(spark, data_dir)),
    )
