"""Read samples from a directory of ``<ticker>_train.csv`` and ``<ticker>_test.csv`` files.

Signal column names vary by ticker, but Spark's CSV source applies a single schema by position. The files are
therefore read as text, which splits large files across tasks, and each line is parsed using its file's header.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    format_string,
    from_csv,
    get,
    inline,
    lit,
    ltrim,
    min_by,
    monotonically_increasing_id,
    regexp_extract,
    size,
    split,
    transform,
)

from strikemood.functions.parsing import (
    parse_iso_date,
    parse_number,
    parse_precise_time,
)
from strikemood.operators.quotes import filter_listed_tickers
from strikemood.operators.sizing import join_lookup
from strikemood.session import materialize
from strikemood.sources.file_trees import list_file_tree, relative_path

# Maps each output column to (CSV header name, parser). %s is a placeholder for the file's ticker.
COLUMN_PARSERS = {
    "sample_id": ("", lambda text: text.try_cast("long")),
    "option_type": ("optionType", lambda text: text),
    "trade_date": ("date", parse_iso_date),
    "last_trade_ts": ("lastTradeDate", parse_precise_time),
    "strike": ("strike", parse_number),
    "implied_vol": ("impliedVolatility", parse_number),
    "time_to_maturity": ("timeToMaturity", parse_number),
    "risk_free_rate": ("riskFreeRate", parse_number),
    "spot": ("underlyingLastPrice", parse_number),
    "gs": ("GS_%s", parse_number),
    "sc": ("SC_%s", parse_number),
    "vix": ("VIX", parse_number),
    "pcr": ("PCR", parse_number),
    "last_price": ("lastPrice", parse_number),
}
_FILE_NAME_PATTERN = r"\A([^/]+)_(train|test)\.csv\z"


def list_split_files(
    spark: SparkSession, input_dir: str, underlyings: DataFrame
) -> DataFrame:
    """List files as ``file_path, ticker, split_name`` for the tickers in ``underlyings`` that have a train file."""
    path_columns = {
        name: regexp_extract("file_path", _FILE_NAME_PATTERN, n)
        for n, name in ((1, "ticker"), (2, "split_name"))
    }
    files = (
        list_file_tree(spark, input_dir)
        .drop("length")
        .filter(col("file_path").rlike(_FILE_NAME_PATTERN))
        .withColumns(path_columns)
    )
    train_tickers = (
        filter_listed_tickers(files, underlyings)
        .filter(col("split_name") == "train")
        .select("ticker")
    )
    return files.join(train_tickers, "ticker", "left_semi")


def read_split_files(
    spark: SparkSession, input_dir: str, files: DataFrame
) -> DataFrame:
    """Read one sample per data line. Missing columns and unparseable values are null; extra columns are ignored."""
    scan = spark.read.text(input_dir, pathGlobFilter="*_{train,test}.csv")
    lines = scan.select(
        relative_path(spark, input_dir), "value", "_metadata.file_block_start"
    )
    lines = lines.filter(col("value") != "")
    first_block_lines = lines.filter(col("file_block_start") == 0).withColumn(
        "order", monotonically_increasing_id()
    )
    headers = first_block_lines.groupBy("file_path").agg(
        min_by("value", "order").alias("header")
    )
    headers = materialize(headers.join(files, "file_path"))
    max_fields = headers.agg(F.max(size(split("header", ",")))).first()[0] or 1

    def parse_fields(df: DataFrame, line: Column) -> DataFrame:
        fields = [f"field_{index}" for index in range(max_fields)]
        parsed = from_csv(
            line, ", ".join(f"{field} string" for field in fields), {"escape": '"'}
        )
        # Parse inside the inline() generator so Spark does not re-parse the line for each field.
        return df.select("*", inline(array(parsed))).withColumn(
            "fields", array(*fields)
        )

    header_names = transform("fields", lambda name: coalesce(name, lit("")))
    column_indices = (
        (array_position(header_names, format_string(template, "ticker")) - 1)
        .cast("int")
        .alias(f"{column}_at")
        for column, (template, _) in COLUMN_PARSERS.items()
    )
    column_mappings = parse_fields(headers, ltrim("header", lit("\ufeff"))).select(
        *headers.columns, *column_indices
    )
    data_lines = join_lookup(lines, column_mappings, ["file_path"]).filter(
        col("value") != col("header")
    )
    sample_id, *value_columns = (
        parse(get("fields", f"{name}_at")).alias(name)
        for name, (_, parse) in COLUMN_PARSERS.items()
    )
    metadata_columns = col("file_path").alias("source_file"), "ticker", "split_name"
    return parse_fields(data_lines, col("value")).select(
        sample_id, *metadata_columns, *value_columns
    )
