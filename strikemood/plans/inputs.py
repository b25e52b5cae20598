"""Shared loaders that read job inputs from a directory of input tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, lower, xxhash64

from strikemood.operators.headlines import deduplicate_articles, filter_english
from strikemood.operators.market import select_closes
from strikemood.operators.news_search import is_in_lookback
from strikemood.operators.quotes import (
    QUOTE_COLUMNS,
    DEDUP_ORDER,
    filter_listed_tickers,
    build_study_quotes,
)
from strikemood.operators.sentiment import ticker_scores
from strikemood.operators.sizing import broadcast_if_small, repartition_small_input
from strikemood.session import materialize, scratch_tables
from strikemood.sources.file_trees import (
    fingerprint_files,
    find_skipped_files,
    read_file_tree,
    scan_lines,
)
from strikemood.sources.outputs import Table, Workspace
from strikemood.sources.signal_sheets import parse_signal_sheets
from strikemood.sources.snapshot_csv import parse_lines, parse_scanned_lines
from strikemood.sources.split_csv import read_split_files, list_split_files
from strikemood.sources.tables import read_table, table_path, cast_counts_to_integers
from strikemood.study import TRADE_KEY, Lookback, StudyWindow

# Tickers to include, or None for all tickers.
Tickers = Sequence[str] | None

# Intermediate tables passed between pipeline stages.
SNAPSHOTS = "snapshots"
SCORE_SHEET = "news_score_sheet"
SPLITS = "splits"
SPLIT_PARTITION_COLUMNS = ("ticker", "split_name")
# Raw files up to this size are read as a single row and parsed in the scan stage. Larger files are split across tasks.
WHOLE_FILE_BYTES = 8 * 2**20


def filter_by_values(df: DataFrame, column: str, values: Sequence | None) -> DataFrame:
    """Return the rows where ``column`` is in ``values``, or all rows if ``values`` is None."""
    return df if values is None else df.filter(col(column).isin(*values))


def fingerprint_tables(spark: SparkSession, data_dir: str, *table_names: str) -> str:
    """Return a fingerprint of the given input tables, used to detect stale results on restart."""
    return fingerprint_files(
        spark, *(table_path(data_dir, name) for name in table_names)
    )


def load_underlyings(
    spark: SparkSession, data_dir: str, tickers: Tickers = None
) -> DataFrame:
    """Load the underlyings table, optionally filtered to ``tickers``."""
    return filter_by_values(
        read_table(spark, data_dir, "underlyings"), "ticker", tickers
    )


def load_snapshots(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = QUOTE_COLUMNS
) -> DataFrame:
    """Load the snapshots with the given columns plus those required for deduplication."""
    selected_columns = dict.fromkeys([*columns, *TRADE_KEY, *DEDUP_ORDER])
    return cast_counts_to_integers(
        read_table(spark, data_dir, "option_snapshots").select(*selected_columns)
    )


def load_study_quotes(
    spark: SparkSession,
    data_dir: str,
    window: StudyWindow,
    columns: Sequence[str] = QUOTE_COLUMNS,
    tickers: Tickers = None,
) -> DataFrame:
    """Load the study quotes, pruning to the requested and required columns before the deduplication shuffle."""
    snapshots = load_snapshots(spark, data_dir, [*columns, "ticker", "expiration"])
    return build_study_quotes(
        snapshots, load_underlyings(spark, data_dir, tickers), window
    )


def load_study_closes(
    spark: SparkSession, data_dir: str, window: StudyWindow
) -> DataFrame:
    """Load the market closes for the study window."""
    return select_closes(
        read_table(spark, data_dir, "market_closes"), window.start, window.closes_end
    )


def find_table(spark: SparkSession, path: str, name: str) -> Table | None:
    """Return a saved table, or None if not found. ``path`` is the job's output directory or the table directory."""
    return next(
        (
            table
            for table in (Workspace(spark, path).table(name), Table(spark, path))
            if table.exists()
        ),
        None,
    )


def read_saved_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a saved table located by ``find_table``. The table must exist."""
    return (find_table(spark, path, name) or Workspace(spark, path).table(name)).read()


def load_signal_values(
    spark: SparkSession,
    data_dir: str,
    sheets_root: str | None = None,
    scores_dir: str | None = None,
) -> DataFrame:
    """Load the signals in long format from the ``signal_files`` table or the files under ``sheets_root``.

    If ``scores_dir`` is set, news scores come only from the sheet that a news job saved there.
    """
    signals = parse_signal_sheets(
        read_file_tree(spark, sheets_root)
        if sheets_root
        else read_table(spark, data_dir, "signal_files")
    )
    if scores_dir is None:
        return signals
    sheet = spark.read.text(
        read_saved_table(spark, scores_dir, SCORE_SHEET).inputFiles(), wholetext=True
    ).toDF("file_text")
    return signals.filter(col("signal_name") != "sc").unionByName(
        parse_signal_sheets(sheet)
    )


def load_snapshot_lines(
    spark: SparkSession,
    data_dir: str,
    input_root: str | None = None,
    sector: str | None = None,
    keyword: str | None = None,
) -> DataFrame:
    """Parse the lines of the raw snapshot files in the ``snapshot_files`` table or under ``input_root``.

    Each file is read and parsed once. ``sector`` filters by top-level directory, and ``keyword`` by a
    case-insensitive substring of the path.
    """

    def filter_by_path(files: DataFrame) -> DataFrame:
        files = (
            files.filter(col("file_path").startswith(f"{sector}/")) if sector else files
        )
        return (
            files.filter(lower("file_path").contains(keyword.lower()))
            if keyword
            else files
        )

    if not input_root:
        return materialize(
            parse_lines(
                filter_by_path(
                    repartition_small_input(
                        read_table(spark, data_dir, "snapshot_files")
                    )
                )
            )
        )
    with scratch_tables(spark) as store:
        lines = parse_lines(
            filter_by_path(read_file_tree(spark, input_root, sector, WHOLE_FILE_BYTES))
        )
        large_file_lines = filter_by_path(
            scan_lines(spark, input_root, sector, WHOLE_FILE_BYTES + 1)
        )
        lines = materialize(
            lines
            if large_file_lines.isEmpty()
            else lines.unionByName(parse_scanned_lines(large_file_lines, store))
        )
    return lines.unionByName(
        materialize(
            parse_lines(
                filter_by_path(find_skipped_files(spark, input_root, lines, sector))
            )
        )
    )


def load_responses(
    spark: SparkSession,
    data_dir: str,
    tickers: Tickers,
    lookback: Lookback,
    table_name: str,
) -> DataFrame:
    """Load the search responses for the listed tickers within the lookback period.

    Requests are filtered on their metadata columns first, so only matching response bodies are parsed.
    """
    responses = read_table(spark, data_dir, table_name)
    lookback_responses = filter_by_values(responses, "ticker", tickers).filter(
        is_in_lookback(col("window_start"), col("window_end"), lookback)
    )
    request_ids = (
        filter_listed_tickers(
            lookback_responses, load_underlyings(spark, data_dir, tickers)
        )
        .select("request_id")
        .distinct()
    )
    return repartition_small_input(responses, "request_id").join(
        broadcast_if_small(request_ids), "request_id"
    )


def load_english_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deduplicated English articles from the corpus."""
    return deduplicate_articles(
        filter_english(read_table(spark, data_dir, "news_articles"))
    )


def load_ticker_scores(
    spark: SparkSession, data_dir: str, tickers: Tickers = None
) -> DataFrame:
    """Score the English articles that have a valid date, returning one row per article and mentioned ticker."""
    underlyings = load_underlyings(spark, data_dir, tickers)
    lexicon = read_table(spark, data_dir, "sentiment_lexicon")
    return ticker_scores(load_english_articles(spark, data_dir), underlyings, lexicon)


def to_samples(splits: DataFrame) -> DataFrame:
    """Add ``sample_id``, a hash of the trade key that gives the split modelling table a pseudorandom order."""
    return splits.withColumn("sample_id", xxhash64(*TRADE_KEY))


def load_samples(
    spark: SparkSession,
    data_dir: str,
    tickers: Tickers = None,
    splits_dir: str | None = None,
) -> DataFrame:
    """Load the train and test samples from the ``pricing_samples`` table, or from ``splits_dir`` if set.

    ``splits_dir`` is a preprocessing job's output directory or a directory of plain train and test CSV per ticker.
    """
    if not splits_dir:
        return filter_by_values(
            read_table(spark, data_dir, "pricing_samples"), "ticker", tickers
        )
    if table := find_table(spark, splits_dir, SPLITS):
        return filter_by_values(to_samples(table.read()), "ticker", tickers)
    files = list_split_files(
        spark, splits_dir, load_underlyings(spark, data_dir, tickers)
    )
    samples = read_split_files(spark, splits_dir, files)
    column_defaults = {
        "sample_id": coalesce("sample_id", xxhash64("*")),
        "contract_symbol": lit(None).cast("string"),
    }
    return materialize(samples.withColumns(column_defaults))


def fingerprint_samples(
    spark: SparkSession, data_dir: str, splits_dir: str | None
) -> str:
    """Return a fingerprint of the files that ``load_samples`` reads."""
    if not splits_dir:
        return fingerprint_tables(spark, data_dir, "pricing_samples")
    table = find_table(spark, splits_dir, SPLITS)
    return fingerprint_files(spark, table.path if table else splits_dir)
