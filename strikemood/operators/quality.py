"""Data quality checks and reconciliation reports for quotes, modelling tables and train/test splits."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    avg,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    date_format,
    datediff,
    floor,
    greatest,
    grouping,
    isnull,
    length,
    lit,
    lpad,
    when,
)

from strikemood.functions.dates import utc_date
from strikemood.operators.market import with_spot
from strikemood.operators.quotes import DEDUP_ORDER, deduplicate_trades, with_trade_date
from strikemood.study import TRADE_KEY

# The feed writes 0.00001 for missing volatility; values below this threshold are treated as placeholders.
MIN_QUOTED_VOLATILITY = 0.0001


def _expected_symbol() -> Column:
    """Build the expected contract symbol from the ticker, expiry, option type code and strike in thousandths."""
    type_code = when(col("option_type") == "call", "C").otherwise("P")
    strike_digits = floor(col("strike") * 1000 + 0.5).cast("string")
    strike_code = lpad(strike_digits, greatest(length(strike_digits), lit(8)), "0")
    return concat("ticker", date_format("expiration", "yyMMdd"), type_code, strike_code)


def with_rule_violations(snapshots: DataFrame) -> DataFrame:
    """Add ``broken_rules``, the names of the rules a row violates. A null comparison is not a violation."""
    trade_date = utc_date("last_trade_ts")
    rules = {
        "missing_key": isnull("contract_symbol") | isnull("last_trade_ts"),
        "missing_terms": isnull("strike") | isnull("expiration"),
        "symbol_mismatch": col("contract_symbol") != _expected_symbol(),
        "bad_price": isnull("last_price") | (col("last_price") <= 0),
        "bad_vol": isnull("implied_vol") | (col("implied_vol") < MIN_QUOTED_VOLATILITY),
        "crossed": col("bid") > col("ask"),
        "expired": col("expiration") < trade_date,
        "future_trade": trade_date > col("snapshot_date"),
    }
    violations = array(
        *(when(is_violated, name).otherwise("") for name, is_violated in rules.items())
    )
    return snapshots.withColumn("broken_rules", array_remove(violations, ""))


def build_row_count_report(snapshots: DataFrame) -> DataFrame:
    """Count files, rows, rows of duplicated trades, and deduplicated calls and puts per ticker.

    The duplicate count is the total row count minus the number of trades that occur exactly once,
    which avoids joining per-trade counts back to the snapshots.
    """
    raw_counts = snapshots.groupBy("ticker").agg(
        count_distinct("source_file").alias("n_files"), count("*").alias("n_rows")
    )
    trade_records = snapshots.select(*TRADE_KEY, *DEDUP_ORDER, "ticker", "option_type")
    deduplicated_counts = (
        deduplicate_trades(trade_records, n_copies=count("*"))
        .groupBy("ticker")
        .agg(
            count("*").alias("n_quotes"),
            count_if(col("n_copies") == 1).alias("n_single"),
            count_if(col("option_type") == "call").alias("n_calls"),
            count_if(col("option_type") == "put").alias("n_puts"),
        )
    )
    return (
        raw_counts.join(deduplicated_counts, "ticker", "left")
        .fillna(0)
        .select(
            "ticker",
            "n_files",
            "n_rows",
            (col("n_rows") - col("n_single")).alias("n_duplicated"),
            "n_quotes",
            (col("n_rows") - col("n_quotes")).alias("n_removed"),
            "n_calls",
            "n_puts",
        )
    )


def build_staleness_report(quotes: DataFrame, closes: DataFrame) -> DataFrame:
    """Summarize the stock's absolute return from trade date to first snapshot date, by ticker and quote age."""
    priced = with_spot(with_trade_date(quotes), closes, "trade_date", "close_then")
    priced = with_spot(priced, closes, "snapshot_date", "close_now")
    age_days = datediff("snapshot_date", "trade_date")
    age_band = (
        when(age_days.isNull(), "unknown")
        .when(age_days < 0, "future")
        .when(age_days == 0, "same_day")
        .when(age_days <= 3, "1-3")
        .when(age_days <= 30, "4-30")
        .otherwise("older")
    )
    trade_close = col("close_then")
    snapshot_close = col("close_now")
    abs_return = when(
        (trade_close > 0) & (snapshot_close > 0),
        F.abs(snapshot_close / trade_close - 1),
    )
    return priced.groupBy("ticker", age_band.alias("age_band")).agg(
        count("*").alias("n_quotes"),
        count(abs_return).alias("n_moves"),
        avg(abs_return).alias("mean_move"),
        F.max(abs_return).alias("max_move"),
    )


def build_missing_input_report(
    features: DataFrame, input_cols: Sequence[str]
) -> DataFrame:
    """Report the quotes and trade dates with null values, per ticker and input column."""
    daily_counts = features.groupBy("ticker", "trade_date").agg(
        count("*").alias("n_quotes"),
        *(count_if(isnull(name)).alias(name) for name in input_cols)
    )
    missing_date = when(col("n_missing") > 0, col("trade_date"))
    return (
        daily_counts.unpivot(
            ["ticker", "trade_date", "n_quotes"],
            list(input_cols),
            "input_name",
            "n_missing",
        )
        .groupBy("ticker", "input_name")
        .agg(
            F.sum("n_quotes").alias("n_quotes"),
            F.sum("n_missing").alias("n_missing"),
            count(missing_date).alias("n_missing_days"),
            F.min(missing_date).alias("first_missing"),
            F.max(missing_date).alias("last_missing"),
        )
    )


def build_split_report(samples: DataFrame, underlyings: DataFrame) -> DataFrame:
    """Report split sizes and leakage (test rows whose contract or date is also in train) per listed ticker."""
    contract_col = "contract_symbol"
    date_col = "trade_date"
    by_contract = grouping(contract_col) == 0
    by_day = grouping(date_col) == 0
    counts = samples.groupingSets(
        [
            ["ticker", contract_col],
            ["ticker", date_col],
            ["ticker", contract_col, date_col],
        ],
        "ticker",
        contract_col,
        date_col,
    ).agg(
        when(by_contract & by_day, "contract_day")
        .when(by_contract, "contract")
        .otherwise("day")
        .alias("level"),
        count_if(col("split_name") == "train").alias("n_train"),
        count_if(col("split_name") == "test").alias("n_test"),
    )

    def sum_at_level(column: str, level: str, condition: Column) -> Column:
        return F.sum(when((col("level") == level) & condition, col(column)))

    in_train = col("n_train") > 0
    has_symbol = col(contract_col).isNotNull()
    totals = counts.groupBy("ticker").agg(
        sum_at_level("n_train", "day", lit(True)).alias("n_train"),
        sum_at_level("n_test", "day", lit(True)).alias("n_test"),
        sum_at_level("n_test", "contract", in_train & has_symbol).alias(
            "n_seen_contract"
        ),
        sum_at_level("n_test", "day", in_train).alias("n_seen_day"),
        sum_at_level("n_test", "contract_day", in_train & has_symbol).alias(
            "n_seen_contract_day"
        ),
    )
    status = (
        when(col("n_train") == 0, "missing_train")
        .when(col("n_test") == 0, "missing_test")
        .otherwise("ok")
    )
    return (
        underlyings.select("ticker")
        .join(totals, "ticker", "left")
        .fillna(0)
        .select("ticker", status.alias("split_status"), *totals.columns[1:])
    )
