"""Cross-ticker forecasting models for next month's volatility and trend reversals.

Features come from trailing windows only. A model is trained on the examples whose outcome was
known before the split date, and applied to the examples from that date on.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    greatest,
    isnotnull,
    last,
    lead,
    least,
    lit,
    rint,
    sqrt,
    stddev_samp,
    tanh,
    try_divide,
    when,
)

from quotemart.functions.prices import SESSIONS_PER_YEAR, is_valid_return
from quotemart.functions.windows import (
    ticker_window,
    cumulative_window,
    trailing_window,
)
from quotemart.operators.metrics import DAILY_TREND
from quotemart.quality.suite import IMPLAUSIBLE_VOLATILITY
from quotemart.schemas import BAR_KEY, MA_30, MA_50, TREND_FLAG, VOLATILITY
from quotemart.sources.scratch import materialize

log = logging.getLogger(__name__)

_RIDGE = 1e-4
_MIN_VOLATILITY = 0.01
_MEMORY_SESSIONS = (5, 15, 60)
_MAX_MARGIN = 6.0
# Log-volatility residuals above this threshold are penalised linearly instead of quadratically.
_HUBER_DELTA = 0.1
_IRLS_ITERATIONS = 4


def forecast_volatility(
    rolling: DataFrame, split: date, horizon: int = 30
) -> DataFrame:
    """Forecast volatility ``horizon`` sessions ahead for rows on or after the split date.

    Returns the current, predicted and realised volatility. A regression on log volatility over
    short, medium and long lookback windows learns the rate of mean reversion. Its Huber loss
    approximates the median, which suits absolute error and limits the influence of outliers caused
    by bad prices without dropping them. If the training set is empty, logs a warning and falls
    back to the current volatility.
    """
    squared_return = when(is_valid_return("daily_return"), col("daily_return") ** 2)

    def log_volatility(window: WindowSpec) -> Column:
        mean_square = avg(squared_return).over(window)
        volatility = coalesce(sqrt(mean_square * SESSIONS_PER_YEAR), col(VOLATILITY))
        return F.log(_floor_volatility(volatility))

    features = [
        log_volatility(trailing_window(ticker_window(), size))
        for size in _MEMORY_SESSIONS
    ]
    features.append(log_volatility(cumulative_window(ticker_window())))
    examples_df = _examples(rolling, VOLATILITY, features, horizon)

    label = F.log(_floor_volatility(col("outcome")))
    train_df = _filter_training_examples(examples_df, split).withColumn("label", label)
    if train_df.isEmpty():
        log.warning(
            "no volatility model is fitted: no outcome is known before %s", split
        )
        predicted = col("current")
    else:
        estimator = LinearRegression(
            solver="normal", regParam=_RIDGE, weightCol="weight"
        )
        score = col("inputs")[len(features) - 1]
        for _ in range(_IRLS_ITERATIONS):
            weight = 1 / greatest(F.abs(col("label") - score), lit(_HUBER_DELTA))
            score = _fit_linear_score(estimator, train_df.withColumn("weight", weight))
        predicted = exp(score)
    return examples_df.where(col("trade_date") >= split).select(
        *BAR_KEY,
        col("current").alias("current_volatility"),
        predicted.alias("predicted_volatility"),
        col("outcome").alias("realised_volatility"),
    )


def compute_volatility_mae(forecasts_df: DataFrame) -> DataFrame:
    """Compute the MAE of the model and of a no-change baseline, excluding implausible rows."""
    current = col("current_volatility")
    realised = col("realised_volatility")
    is_plausible = (current < IMPLAUSIBLE_VOLATILITY) & (
        realised < IMPLAUSIBLE_VOLATILITY
    )
    return forecasts_df.where(is_plausible).agg(
        count("*").alias("scored_rows"),
        avg(F.abs(col("predicted_volatility") - realised)).alias("model_error"),
        avg(F.abs(current - realised)).alias("no_change_error"),
    )


def forecast_trend_flips(
    rolling: DataFrame,
    split: date,
    horizon: int = 5,
    coming_step: float = 0.02,
    present_step: float = 0.25,
) -> DataFrame:
    """Predict the probability that the trend flag has flipped ``horizon`` sessions ahead.

    Scores rows on or after the split date. The closes about to drop out of both moving averages
    are known, so the main feature is the projected gap between the averages at a constant price,
    scaled by the typical daily move and signed so that positive means the trend continues.

    The projected and current gaps are quantised to ``coming_step`` and ``present_step``, so the
    solver iterates over weighted bins (at most 60,000 by default) regardless of the input size.
    If the training set lacks either class, logs a warning and derives the log-odds directly from
    the projected gap.
    """
    close = col("close_price").cast("double")
    last_price = last(close, ignorenulls=True).over(cumulative_window(ticker_window()))

    def project_moving_average(column: str) -> Column:
        length = DAILY_TREND.averages[column]
        retained_rows = max(length - horizon, 1)
        retained_avg = avg(close).over(trailing_window(ticker_window(), retained_rows))
        return (
            retained_avg * retained_rows + last_price * (length - retained_rows)
        ) / length

    valid_return = when(is_valid_return("daily_return"), col("daily_return"))
    stddev = stddev_samp(valid_return).over(
        trailing_window(ticker_window(), DAILY_TREND.volatility_length)
    )
    volatility = _floor_volatility(stddev * SESSIONS_PER_YEAR**0.5)
    daily_move = F.abs(last_price) * volatility / SESSIONS_PER_YEAR**0.5
    direction = when(col(TREND_FLAG), 1.0).otherwise(-1.0)

    def quantise_gap(gap: Column, step: float) -> Column:
        scaled_gap = coalesce(try_divide(direction * gap, daily_move), lit(0.0))
        return rint(_clamp(scaled_gap, -_MAX_MARGIN, _MAX_MARGIN) / step) * step

    projected_gap = quantise_gap(
        project_moving_average(MA_30) - project_moving_average(MA_50), coming_step
    )
    current_gap = quantise_gap((col(MA_30) - col(MA_50)).cast("double"), present_step)
    examples_df = _examples(
        rolling,
        TREND_FLAG,
        [projected_gap, tanh(5 * projected_gap), current_gap],
        horizon,
    )

    flipped = col("outcome") != col("current")
    bins = _filter_training_examples(examples_df, split).groupBy(
        "inputs", flipped.cast("double").alias("label")
    )
    train_df = materialize(bins.count(), "training-cells")
    if train_df.select("label").distinct().count() < 2:
        log.warning(
            "no flip model is fitted: both outcomes must occur before %s", split
        )
        log_odds = -col("inputs")[0]
    else:
        estimator = LogisticRegression(weightCol="count", regParam=_RIDGE, maxIter=25)
        log_odds = _fit_linear_score(estimator, train_df)
    return examples_df.where(col("trade_date") >= split).select(
        *BAR_KEY,
        col("current").alias(TREND_FLAG),
        (1 / (1 + exp(-log_odds))).alias("flip_probability"),
        flipped.alias("flipped"),
    )


def compute_flip_auc(forecasts_df: DataFrame, decimals: int = 6) -> DataFrame:
    """Compute ROC AUC: the probability that a flip outranks a non-flip, with ties counting half.

    Probabilities are rounded to ``decimals`` places to bound the size of the unpartitioned window.
    """
    flipped = col("flipped")
    counts_df = forecasts_df.groupBy(
        F.round("flip_probability", decimals).alias("level")
    ).agg(count_if(flipped).alias("flips"), count_if(~flipped).alias("holds"))
    negatives_below = F.sum("holds").over(Window.orderBy("level")) - col("holds") / 2
    num_pairs = F.sum("flips").cast("double") * F.sum("holds")
    return counts_df.withColumn("wins", col("flips") * negatives_below).agg(
        F.sum("flips").alias("flips"),
        F.sum("holds").alias("holds"),
        try_divide(F.sum("wins"), num_pairs).alias("area_under_roc"),
    )


def _clamp(value: Column, lower: float, upper: float) -> Column:
    return least(greatest(value, lit(lower)), lit(upper))


def _floor_volatility(volatility: Column) -> Column:
    return greatest(volatility, lit(_MIN_VOLATILITY))


def _examples(
    rolling: DataFrame, target_col: str, features: Sequence[Column], horizon: int
) -> DataFrame:
    """Return rows with a non-null target, adding its value and date ``horizon`` rows ahead."""
    examples_df = rolling.select(
        *BAR_KEY,
        col(target_col).alias("current"),
        array(*features).alias("inputs"),
        lead(target_col, horizon).over(ticker_window()).alias("outcome"),
        lead("trade_date", horizon).over(ticker_window()).alias("outcome_date"),
    )
    return materialize(examples_df.where(isnotnull("current")), "examples")


def _filter_training_examples(examples_df: DataFrame, split: date) -> DataFrame:
    return examples_df.where((col("outcome_date") < split) & isnotnull("outcome"))


def _fit_linear_score(
    estimator: LinearRegression | LogisticRegression, train_df: DataFrame
) -> Column:
    """Fit a linear model of ``label`` on ``inputs`` and return its score as a column expression.

    Coefficients are rounded because their trailing digits depend on task completion order.
    """
    model = estimator.fit(train_df.withColumn("features", array_to_vector("inputs")))
    weights = model.coefficients.toArray().round(5).tolist()
    terms = (weight * col("inputs")[i] for i, weight in enumerate(weights))
    return sum(terms, lit(round(model.intercept, 5)))
