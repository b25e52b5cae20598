"""Schemas and readers for the raw input tables at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

# The fields of one quote in a downloaded option chain. Counts arrive as floating-point numbers.
QUOTE_FIELDS = {
    "contract_symbol": "string",
    "last_trade_ts": "timestamp",
    "strike": "double",
    "last_price": "double",
    "bid": "double",
    "ask": "double",
    "price_change": "double",
    "percent_change": "double",
    "volume": "double",
    "open_interest": "double",
    "implied_vol": "double",
    "in_the_money": "boolean",
    "contract_size": "string",
    "currency": "string",
}
COUNT_FIELDS = ("volume", "open_interest")

_QUOTE_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in QUOTE_FIELDS.items()
)

SCHEMAS = {
    "option_snapshots": f"""
        row_id bigint, ticker string, option_type string, sector string, snapshot_date date,
        source_file string, loaded_at timestamp, {_QUOTE_SCHEMA}, expiration date""",
    "option_chains": f"""
        fetch_id bigint, ticker string, snapshot_date date, expiration date, landed_at timestamp,
        fetch_error string, calls array<struct<{_QUOTE_SCHEMA}>>, puts array<struct<{_QUOTE_SCHEMA}>>""",
    "snapshot_files": "file_path string, modified_at timestamp, file_text string",
    "pricing_samples": """
        sample_id bigint, ticker string, option_type string, split_name string, contract_symbol string,
        trade_date date, last_trade_ts timestamp, strike double, implied_vol double,
        time_to_maturity double, risk_free_rate double, spot double, gs double, sc double, vix double,
        pcr double, last_price double""",
    "news_articles": """
        article_id bigint, url string, title string, seendate string, lang string, source_domain string,
        source_country string, landed_at timestamp""",
    "news_responses": """
        response_id bigint, request_id bigint, ticker string, window_start date, window_end date,
        attempt_no int, landed_at timestamp, http_status int, response_body string""",
    "market_closes": "symbol string, close_date date, close_value double",
    "signal_files": "file_path string, file_text string",
    "underlyings": "ticker string, sector string, company_name string, keywords array<string>",
    "sentiment_lexicon": "token string, token_kind string, valence double",
}
# Option chains and news search responses for a single study, covering the same tickers and dates.
SCHEMAS |= {
    "study_chains": SCHEMAS["option_chains"],
    "study_responses": SCHEMAS["news_responses"],
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from a single Parquet file or a directory of Parquet files."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def file_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int | None
) -> DataStreamReader:
    """Create a streaming reader that ingests all files, regardless of modification time."""
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream of incoming files."""
    # The streaming file source rejects a path to a single file; a glob matches either a file or a directory.
    return file_stream_reader(spark, SCHEMAS[name], files_per_batch).parquet(
        table_path(data_dir, "{" + name + "}")
    )


def cast_counts_to_integers(quotes: DataFrame) -> DataFrame:
    """Cast any count columns present in ``quotes`` to integers."""
    return quotes.withColumns(
        {
            name: quotes[name].try_cast("long")
            for name in COUNT_FIELDS
            if name in quotes.columns
        }
    )
