"""Jobs that price quote tables with the Black-Scholes formula or a binomial lattice."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from strikemood.functions.lattice import DEFAULT_STEPS, lattice_value
from strikemood.models.preparation import impute_per_split, is_test
from strikemood.operators import valuation, volatility
from strikemood.operators.market import with_market_data
from strikemood.operators.sizing import repartition_small_input
from strikemood.operators.splits import split_cutoffs, with_lot, with_split
from strikemood.plans.inputs import (
    Tickers,
    load_samples,
    load_study_closes,
    load_study_quotes,
)
from strikemood.plans.preparation import read_splits
from strikemood.session import materialize
from strikemood.sources.outputs import Workspace
from strikemood.sources.tables import read_table
from strikemood.study import BASE_FEATURES, GROUP_KEY, LABEL, SEED, StudyWindow

PRICING_COLUMNS = ("option_type", "strike", "implied_vol", "last_price")


def _load_pricing_inputs(
    spark: SparkSession, data_dir: str, window: StudyWindow
) -> DataFrame:
    quotes = load_study_quotes(spark, data_dir, window, PRICING_COLUMNS)
    return with_market_data(quotes, load_study_closes(spark, data_dir, window))


def price_european(
    spark: SparkSession,
    data_dir: str,
    *,
    window: StudyWindow = StudyWindow(),
    volatility_divisor: float = 1.0,
) -> DataFrame:
    """Compute each study quote's Black-Scholes price at its quoted volatility and compare it to the traded price.

    Set ``volatility_divisor`` to 100 to interpret the quoted volatility as a percentage.
    """
    quotes = _load_pricing_inputs(spark, data_dir, window)
    priced_quotes = valuation.with_price_error(
        quotes.withColumn("implied_vol", quotes["implied_vol"] / volatility_divisor)
    )
    return priced_quotes.select(
        "row_id", *GROUP_KEY, "trade_date", "last_price", "model_price", "price_error"
    )


def price_american(
    spark: SparkSession,
    data_dir: str,
    *,
    steps: int = DEFAULT_STEPS,
    splits_dir: str | None = None,
) -> DataFrame:
    """Price each sample on a binomial lattice that allows early exercise at every step."""
    samples = repartition_small_input(
        load_samples(spark, data_dir, splits_dir=splits_dir)
    )
    return samples.select(
        "sample_id", *GROUP_KEY, lattice_value(steps).alias("american_price")
    )


def lattice_convergence(
    spark: SparkSession,
    data_dir: str,
    *,
    step_counts: Sequence[int] = (25, 50, 100, 200),
    tolerance: float = 0.01,
    splits_dir: str | None = None,
) -> DataFrame:
    """Increase each sample's lattice step count until its American price changes by less than ``tolerance``."""
    samples = repartition_small_input(
        load_samples(spark, data_dir, splits_dir=splits_dir)
    )
    convergence = valuation.with_converged_value(samples, step_counts, tolerance)
    return convergence.select(
        "sample_id", "outcome", "n_steps", "american_price", "last_change"
    )


def early_exercise_premium(
    spark: SparkSession,
    data_dir: str,
    *,
    window: StudyWindow = StudyWindow(),
    steps: int = DEFAULT_STEPS,
) -> DataFrame:
    """Compute the early exercise premium and the American and Black-Scholes RMSEs per ticker and option type."""
    return valuation.compute_exercise_premiums(
        _load_pricing_inputs(spark, data_dir, window), steps
    )


def evaluate_black_scholes(
    spark: SparkSession,
    data_dir: str,
    *,
    tickers: Tickers = None,
    splits_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the Black-Scholes RMSE on imputed test rows, per ticker and option type, to ``black_scholes_errors``.

    ``rmse_scaled`` is the RMSE when the quoted volatility is misinterpreted as a percentage. Listed
    tickers without training rows are excluded and written to ``skipped_tickers``.
    """
    workspace = Workspace(spark, output_dir)
    samples = read_splits(
        spark,
        data_dir,
        tickers=tickers,
        splits_dir=splits_dir,
        output_dir=workspace.path,
    )
    errors = valuation.compute_black_scholes_errors(
        impute_per_split(samples.filter(is_test()), [*BASE_FEATURES, LABEL])
    )
    return workspace.save("black_scholes_errors", errors)


def pricing_error_by_group(
    spark: SparkSession,
    data_dir: str,
    *,
    window: StudyWindow = StudyWindow(),
    seed: int = SEED,
) -> DataFrame:
    """Build an imputed test split from raw snapshots and compute the Black-Scholes RMSE per ticker and option type."""
    quotes = materialize(with_lot(_load_pricing_inputs(spark, data_dir, window), seed))
    test_rows = with_split(quotes, materialize(split_cutoffs(quotes))).filter(is_test())
    return valuation.compute_black_scholes_errors(
        impute_per_split(test_rows, [*BASE_FEATURES, LABEL])
    )


def pricing_error_by_bucket(
    spark: SparkSession, data_dir: str, *, window: StudyWindow = StudyWindow()
) -> DataFrame:
    """Aggregate Black-Scholes errors and quoted volatility by ticker, option type, moneyness and maturity."""
    return valuation.compute_errors_by_bucket(
        _load_pricing_inputs(spark, data_dir, window)
    )


def solve_implied_volatility(
    spark: SparkSession, data_dir: str, *, window: StudyWindow = StudyWindow()
) -> DataFrame:
    """Solve for implied volatility from each trade price; the quoted volatility is as of the snapshot date."""
    solved = volatility.with_solved_volatility(
        _load_pricing_inputs(spark, data_dir, window)
    )
    return solved.select("row_id", "ticker", "outcome", "implied_vol", "solved_vol")


def calibrate_daily_volatility(
    spark: SparkSession, data_dir: str, *, splits_dir: str | None = None
) -> DataFrame:
    """Calibrate one volatility per ticker and day so that Black-Scholes reproduces the mean traded price."""
    return volatility.fit_daily_volatility(
        repartition_small_input(load_samples(spark, data_dir, splits_dir=splits_dir))
    )


def put_call_parity_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure deviations from put-call parity per snapshot and expiry to detect inconsistent option chains."""
    snapshots = read_table(spark, data_dir, "option_snapshots")
    closes = read_table(spark, data_dir, "market_closes")
    return valuation.compute_parity_gaps(snapshots, closes)


def signal_error_correlations(
    spark: SparkSession, data_dir: str, *, splits_dir: str | None = None
) -> DataFrame:
    """Screen the four signals by their correlation with the Black-Scholes residuals."""
    return valuation.compute_residual_correlations(
        load_samples(spark, data_dir, splits_dir=splits_dir)
    )
