"""Wide-format daily signal sheets: a date column, then one ``GS_<ticker>`` or ``SC_<ticker>`` column per ticker.

Internally, signals use long format so that new tickers add rows instead of columns.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_zip,
    avg,
    coalesce,
    col,
    date_format,
    explode,
    get,
    inline,
    instr,
    size,
    split,
    substr,
    when,
)

from strikemood.functions.parsing import (
    SHEET_DATE_FORMAT,
    parse_number,
    parse_sheet_date,
    split_nonblank_lines,
)

# Column prefixes for the search interest and news score signals.
SIGNAL_PREFIXES = {"gs": "GS_", "sc": "SC_"}
# Approximate column limit of spreadsheet applications and Spark's CSV reader.
MAX_SHEET_TICKERS = 16_000


def parse_signal_sheets(sheets: DataFrame) -> DataFrame:
    """Parse and unpivot the sheets in ``file_text`` into one row per signal, ticker and date.

    Lines with invalid dates and non-numeric cells are skipped. Multiple values for the same key are
    deduplicated and then averaged.
    """
    dated_lines = (
        sheets.select(split_nonblank_lines(col("file_text")).alias("lines"))
        .withColumn("header", split(get("lines", 0), ","))
        .select("header", explode(F.slice("lines", 2, size("lines"))).alias("line"))
        .select("header", split("line", ",").alias("cell"))
        .withColumn("signal_date", parse_sheet_date(get("cell", 0)))
    )
    cells = dated_lines.select("signal_date", inline(arrays_zip("header", "cell")))
    name_exprs = (
        when(col("header").startswith(prefix), name)
        for name, prefix in SIGNAL_PREFIXES.items()
    )
    signals = cells.select(
        coalesce(*name_exprs).alias("signal_name"),
        substr("header", instr("header", "_") + 1).alias("ticker"),
        "signal_date",
        parse_number(col("cell")).alias("signal_value"),
    )
    return (
        signals.distinct()
        .groupBy("signal_name", "ticker", "signal_date")
        .agg(avg("signal_value").alias("signal_value"))
        .dropna()
    )


def pivot_daily_sentiment(
    daily_sentiment: DataFrame, underlyings: DataFrame
) -> DataFrame:
    """Pivot mean daily sentiment into a date-sorted sheet with one column per ticker in ``underlyings``.

    A single partition is enough because there is one row per calendar day, regardless of article count.
    """
    tickers = sorted(
        ticker for (ticker,) in underlyings.select("ticker").take(MAX_SHEET_TICKERS + 1)
    )
    if len(tickers) > MAX_SHEET_TICKERS:
        raise ValueError(
            f"a sheet holds at most {MAX_SHEET_TICKERS} tickers; export them in several"
        )
    return (
        daily_sentiment.groupBy("seen_date")
        .pivot("ticker", tickers)
        .max("sentiment_mean")
        .toDF("date", *(SIGNAL_PREFIXES["sc"] + ticker for ticker in tickers))
        .repartition(1)
        .sortWithinPartitions("date")
        .withColumn("date", date_format("date", SHEET_DATE_FORMAT))
    )


def sheet_to_cell_arrays(sheet: DataFrame) -> DataFrame:
    """Combine the score columns of a typed sheet into one array per row, preserving column order."""
    scores = array(*(f"`{name}`" for name in sheet.columns[1:])).cast("array<double>")
    return sheet.select(
        parse_sheet_date(col("date")).alias("seen_date"),
        col("date").alias("date_text"),
        scores.alias("scores"),
    ).withColumn("n_scored", size(array_compact("scores")))
