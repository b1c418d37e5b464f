"""Column expressions for prices, returns and trends."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnull, struct, try_divide, when

from quotemart.schemas import BAR_VALUES, DOWNTREND, NO_TREND, UPTREND

SESSIONS_PER_YEAR = 252

# In unadjusted prices, a move of this size or more is treated as a stock split or a data error.
OUTLIER_RETURN_THRESHOLD = 0.5


def fractional_change(before: Column, after: Column) -> Column:
    """Return the change relative to ``before``, or null if it is zero or either input is null.

    The subtraction is exact; only the division uses doubles.
    """
    return try_divide((after - before).cast("double"), before.cast("double"))


def is_valid_return(daily_return: Column | str) -> Column:
    """Check whether the absolute return is below the outlier threshold."""
    return F.abs(daily_return) < OUTLIER_RETURN_THRESHOLD


def trend_label(is_uptrend: Column) -> Column:
    """Map the trend flag to a label. A null flag (warm-up period) maps to ``NO_TREND``."""
    return when(is_uptrend, UPTREND).when(~is_uptrend, DOWNTREND).otherwise(NO_TREND)


def bar_values() -> Column:
    """Return a bar's prices and volume as a struct, whose fields compare with null-safe equality."""
    return struct(*BAR_VALUES)


def bar_error_conditions(today: Column) -> dict[str, Column]:
    """Return named row-level error conditions for a typed bar. A null result is not an error."""
    low = col("low_price")
    high = col("high_price")
    return {
        "missing_value": greatest(*(isnull(name) for name in BAR_VALUES)),
        "high_below_low": high < low,
        "close_out_of_range": ~col("close_price").between(low, high),
        "open_out_of_range": ~col("open_price").between(low, high),
        "negative_volume": col("volume") < 0,
        "future_date": col("trade_date") > today,
    }
