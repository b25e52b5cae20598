"""Aggregate expressions for prediction error metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, sqrt, try_divide


def root_mean_square(error: Column) -> Column:
    """Return the root mean square of the errors, ignoring nulls."""
    return sqrt(avg(error * error))


def error_metrics(
    predicted: str = "predicted_price", actual: str = "last_price"
) -> list[Column]:
    """Return ``mae``, ``rmse`` and ``nrmse`` (RMSE divided by the mean actual value, or null if that mean is zero)."""
    error = col(predicted) - col(actual)
    rmse = root_mean_square(error)
    return [
        avg(F.abs(error)).alias("mae"),
        rmse.alias("rmse"),
        try_divide(rmse, avg(actual)).alias("nrmse"),
    ]
