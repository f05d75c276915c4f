"""Forecast error metrics. Relative errors are fractions, and a null input gives a null error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, greatest, lit, sqrt, when


def abs_error(actual: Column, predicted: Column) -> Column:
    """Return the absolute error between the predicted and actual values."""
    return F.abs(predicted - actual)


def pct_error(actual: Column, predicted: Column) -> Column:
    """Return the relative error shown on dashboards; null unless the actual is positive."""
    return when(actual > 0, abs_error(actual, predicted) / actual)


def floored_pct_error(actual: Column, predicted: Column, floor: float = 1.0) -> Column:
    """Return the relative error used to compare models, also defined for non-positive actuals."""
    return abs_error(actual, predicted) / greatest(F.abs(actual), lit(floor))


def mape(actual: Column, predicted: Column, floor: float = 1.0) -> Column:
    """Return an aggregate expression for the mean of ``floored_pct_error``."""
    return avg(floored_pct_error(actual, predicted, floor))


def rmse(actual: Column, predicted: Column) -> Column:
    """Return an aggregate expression for the root mean squared error."""
    error = predicted - actual
    return sqrt(avg(error * error))


def clip_at_zero(value: Column) -> Column:
    """Clip negative values to zero. Unlike ``greatest``, this preserves nulls."""
    return when(value < 0, 0.0).otherwise(value)
