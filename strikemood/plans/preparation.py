"""Jobs that load, impute, scale and assemble the train and test rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array

from strikemood.models import preparation
from strikemood.models.preparation import (
    NUMERIC_COLUMNS,
    SAMPLE_KEY,
    TICKER_SPLIT,
    is_train,
)
from strikemood.operators.quality import build_split_report
from strikemood.operators.quotes import filter_listed_tickers
from strikemood.plans.inputs import Tickers, load_samples, load_underlyings
from strikemood.sources import split_csv
from strikemood.sources.outputs import Workspace
from strikemood.study import ALL_SIGNALS, FEATURES, LABEL


def _load_numeric_samples(
    spark: SparkSession, data_dir: str, splits_dir: str | None
) -> DataFrame:
    return load_samples(spark, data_dir, splits_dir=splits_dir).select(
        *SAMPLE_KEY, *NUMERIC_COLUMNS
    )


def read_splits(
    spark: SparkSession,
    data_dir: str,
    *,
    tickers: Tickers = None,
    splits_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Load both splits for listed tickers that have training rows, and write the rest to ``skipped_tickers``."""
    samples = load_samples(spark, data_dir, tickers, splits_dir)
    listed_tickers = load_underlyings(spark, data_dir, tickers).select("ticker")
    train_tickers = samples.filter(is_train()).select("ticker").distinct()
    skipped_tickers = Workspace(spark, output_dir).save(
        "skipped_tickers", listed_tickers.join(train_tickers, "ticker", "left_anti")
    )
    return filter_listed_tickers(
        samples, listed_tickers.join(skipped_tickers, "ticker", "left_anti")
    )


def import_split_files(
    spark: SparkSession,
    data_dir: str,
    *,
    splits_dir: str | None = None,
    tickers: Tickers = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Load plain ``<ticker>_train.csv`` and ``<ticker>_test.csv`` files as typed samples.

    Files are read from ``splits_dir``, which defaults to ``<data_dir>/split_files``. Listed tickers without a
    training file are skipped and written to ``skipped_tickers``. Nothing is imputed, rescaled or deduplicated.
    """
    source_dir = splits_dir or f"{data_dir}/split_files"
    listed_tickers = load_underlyings(spark, data_dir, tickers).select("ticker")
    files = split_csv.list_split_files(spark, source_dir, listed_tickers)
    Workspace(spark, output_dir).table("skipped_tickers").write(
        listed_tickers.join(files, "ticker", "left_anti")
    )
    return split_csv.read_split_files(spark, source_dir, files)


def audit_splits(
    spark: SparkSession, data_dir: str, *, splits_dir: str | None = None
) -> DataFrame:
    """Report missing splits and train/test leakage of contracts and trade dates for each listed ticker."""
    return build_split_report(
        load_samples(spark, data_dir, splits_dir=splits_dir),
        load_underlyings(spark, data_dir),
    )


def impute_means(
    spark: SparkSession, data_dir: str, *, splits_dir: str | None = None
) -> DataFrame:
    """Impute missing features and prices with the mean per ticker and split, and count the imputed values."""
    return preparation.impute_per_split(
        _load_numeric_samples(spark, data_dir, splits_dir)
    )


def standardize_features(
    spark: SparkSession, data_dir: str, *, splits_dir: str | None = None
) -> DataFrame:
    """Impute missing values, then standardize features to z-scores per ticker, option type and split."""
    samples = _load_numeric_samples(spark, data_dir, splits_dir)
    return preparation.standardize(
        samples, preparation.fit_statistics(samples, TICKER_SPLIT), TICKER_SPLIT
    )


def prepare_with_train_statistics(
    spark: SparkSession,
    data_dir: str,
    *,
    splits_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Impute and scale both splits using only training statistics to avoid test set leakage.

    The statistics are saved to ``train_statistics`` so that later quotes can be preprocessed the same way.
    """
    samples = _load_numeric_samples(spark, data_dir, splits_dir)
    train_stats = preparation.fit_statistics(
        samples.filter(is_train()), ["ticker"], FEATURES
    )
    saved_stats = Workspace(spark, output_dir).save("train_statistics", train_stats)
    return preparation.prepare_features(samples, saved_stats, ["ticker"])


def assemble_features(
    spark: SparkSession,
    data_dir: str,
    *,
    signals: str = ALL_SIGNALS,
    splits_dir: str | None = None,
) -> DataFrame:
    """Return each sample's label and a feature vector of the base features and selected signals."""
    samples = _load_numeric_samples(spark, data_dir, splits_dir)
    return samples.select(
        *SAMPLE_KEY, array(preparation.feature_names(signals)).alias("features"), LABEL
    )


def expand_signal_subsets(
    spark: SparkSession, data_dir: str, *, splits_dir: str | None = None
) -> DataFrame:
    """Build one feature vector per sample for each of the 16 signal subsets."""
    expanded = preparation.expand_by_signal_subset(
        _load_numeric_samples(spark, data_dir, splits_dir)
    )
    return expanded.select(*SAMPLE_KEY, "signals", "features", LABEL)
