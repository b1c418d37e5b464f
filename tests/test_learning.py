import math
import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from quotemart.learning import forecasts
from quotemart.learning.anomalies import score_bars
from quotemart.learning.clusters import FEATURES, cluster_by_risk
from quotemart.learning.factor import compute_pca_loadings
from quotemart.learning.garch import fit_garch
from quotemart.learning.sectors import (
    compute_holdout_accuracy,
    get_latest_descriptions,
    predict_sectors,
)
from quotemart.operators.metrics import rolling_windows
from quotemart.queries import common, fitting
from quotemart.schemas import SECTORS
from quotemart.sources.inputs import literal_rows
from quotemart.sources.scratch import materialize
from tests.builders import (
    utc_datetime,
    make_bars_df,
    make_companies_df,
    price_history,
    price_row,
    profile_row,
    make_raw_profiles_df,
    make_series_df,
    to_sorted_tuples,
    weekdays,
)


@pytest.mark.parametrize("dates", [90, 1_600])
def test_pca_loadings_match_first_principal_component(spark, dates):
    rng = np.random.default_rng(2)
    matrix = np.outer(rng.normal(0.5, 1, 30), rng.normal(0, 0.02, dates))
    matrix += rng.normal(0, 0.01, matrix.shape)
    matrix[rng.random(matrix.shape) < 0.1] = np.nan
    returns = {f"T{n:02}": row for n, row in enumerate(matrix)}
    ineligible = {"FLAT": np.full(90, 0.01), "SHORT": rng.normal(0, 0.01, 59)}

    centred = matrix - np.nanmean(matrix, axis=1, keepdims=True)
    z_scores = np.nan_to_num(centred / np.nanstd(matrix, axis=1, ddof=1, keepdims=True))
    left_vectors, singular_values, _ = np.linalg.svd(z_scores)
    loadings_df = compute_pca_loadings(make_series_df(spark, returns | ineligible))
    tickers, _, loadings, variance_ratios = zip(*to_sorted_tuples(loadings_df))
    assert list(tickers) == list(returns)
    assert loadings == pytest.approx(
        left_vectors[:, 0] * np.sign(left_vectors[:, 0].sum()), abs=1e-8
    )
    assert variance_ratios == pytest.approx(
        [singular_values[0] ** 2 / (singular_values**2).sum()] * 30
    )


def compute_expected_garch(
    returns: np.ndarray, alpha: float, beta: float
) -> tuple[float, float]:
    long_run_variance = variance = float(np.mean(returns**2))
    log_likelihood = 0.0
    for value in returns:
        log_likelihood -= (math.log(2 * math.pi * variance) + value**2 / variance) / 2
        variance = (
            long_run_variance * (1 - alpha - beta) + alpha * value**2 + beta * variance
        )
    return log_likelihood, math.sqrt(252 * variance)


def test_garch_fit_is_at_least_as_good_as_grid_search(spark):
    rng = np.random.default_rng(4)
    returns = {
        "CALM": rng.normal(0, 0.01, 100),
        "SPELLS": rng.normal(0, 0.01, 400) * np.repeat(rng.choice([1, 4], 10), 40),
        "ONE_MOVE": np.where(np.arange(150) == 3, 0.2, 0.0),
    }
    ineligible = {"ZERO": np.zeros(200), "SHORT": rng.normal(0, 0.01, 99)}
    fits = to_sorted_tuples(
        fit_garch(make_series_df(spark, returns | ineligible).coalesce(1))
    )
    assert [fit[0] for fit in fits] == sorted(returns)
    for ticker, count, _, alpha, beta, log_likelihood, volatility in fits:
        series = returns[ticker]
        assert count == len(series) and min(alpha, beta) >= 0 and alpha + beta <= 0.999
        assert (log_likelihood, volatility) == pytest.approx(
            compute_expected_garch(series, alpha, beta), rel=1e-10
        )
        grid_scores = [
            compute_expected_garch(series, a / 20, b / 20)[0]
            for a in range(20)
            for b in range(20 - a)
        ]
        assert log_likelihood >= max(grid_scores) - 1e-9
    assert (
        to_sorted_tuples(fit_garch(make_series_df(spark, {"CALM": returns["CALM"]})))
        == fits[:1]
    )


POINT_DATASETS = {
    "scattered": np.random.default_rng(6).normal(size=(400, 3)) * [1, 0.01, 100],
    "mostly_equal": np.array(
        [[0, 0, 1]] * 500 + [[n, 0, 1] for n in (1e-3, 2e-3, 1, 1e3, 1e6)]
    ),
    "three_points": np.array([[0, 3, 1], [0, 1, 1], [0, 2, 1]] * 4),
    "one_ticker": np.ones((1, 3)),
}


@pytest.mark.parametrize("case", POINT_DATASETS)
def test_clusters_are_converged_ordered_and_deterministic(spark, case):
    points = POINT_DATASETS[case].astype(float)
    rows = [(f"T{n:03}", *point) for n, point in enumerate(points)] + [
        ("NO_BETA", 1.0, 1.0, None)
    ]
    profiles_df = literal_rows(
        spark, rows, f"ticker string, {' double, '.join(FEATURES)} double"
    )
    assignments = to_sorted_tuples(cluster_by_risk(profiles_df), "ticker", "cluster")
    assert (
        to_sorted_tuples(
            cluster_by_risk(profiles_df.repartition(5)), "ticker", "cluster"
        )
        == assignments
    )

    labels = np.array([cluster for _, cluster in assignments])
    cluster_ids = range(1, min(5, len(np.unique(points, axis=0))) + 1)
    assert set(labels) == set(cluster_ids)
    scaled = points / np.where(points.std(axis=0) > 0, points.std(axis=0), 1)
    centroids = np.array(
        [scaled[labels == cluster_id].mean(axis=0) for cluster_id in cluster_ids]
    )
    assert list(centroids[:, 1]) == sorted(centroids[:, 1])
    nearest = (
        np.linalg.norm(scaled[:, np.newaxis] - centroids, axis=2).argmin(axis=1) + 1
    )
    assert np.mean(nearest == labels) >= 0.99


def test_sector_prediction_uses_latest_description(spark):
    texts = {
        "ENERGY": "Drills wells, refines oil.",
        "UTILITIES": "Pipes WATER to homes.",
    }
    rows = [
        profile_row(f"{sector}{n}", Sector=sector, Description=text)
        for sector, text in texts.items()
        for n in range(20)
    ]
    rows += [
        profile_row("NEW", utc_datetime("2026-01-01"), Description="oil"),
        profile_row("NEW", utc_datetime("2026-02-01"), Description="water"),
        profile_row("NEW", utc_datetime("2026-03-01"), Sector="Energy"),
        profile_row("SILENT", Sector=None),
    ]

    def predict(rows):
        descriptions_df = get_latest_descriptions(make_raw_profiles_df(spark, rows))
        return predict_sectors(make_companies_df(spark, rows), descriptions_df)

    predictions_df = predict(rows)
    assert compute_holdout_accuracy(predictions_df).first().accuracy == 1
    new_row, silent_row = to_sorted_tuples(
        predictions_df.where("role = 'unlabelled'"), "ticker", "suggested_sector"
    )
    assert new_row == ("NEW", "UTILITIES") and silent_row[1] in texts
    assert to_sorted_tuples(predict(rows[-1:]), "suggested_sector") == [(SECTORS[0],)]
    assert set(to_sorted_tuples(predict(rows[20:]), "suggested_sector")) == {
        ("UTILITIES",)
    }


def test_sector_predictions_meet_holdout_accuracy_threshold(spark, data_dir):
    predictions_df = fitting.sector_suggestions(spark, str(data_dir / "sf0.1"))
    assert compute_holdout_accuracy(predictions_df).first().accuracy >= 0.7


@pytest.fixture(scope="module")
def sample_bars(spark, data_dir):
    return materialize(common.read_staged_bars(spark, str(data_dir / "sf0.01")), "bars")


def test_volatility_forecast_beats_no_change_baseline(sample_bars):
    predictions_df = forecasts.forecast_volatility(
        rolling_windows(sample_bars), fitting.SPLIT_DATE
    )
    errors = forecasts.compute_volatility_mae(predictions_df).first()
    assert (
        errors.scored_rows > 2_000 and errors.model_error < 0.9 * errors.no_change_error
    )


def test_trend_flip_auc_is_high_and_matches_pairwise_calculation(sample_bars):
    predictions_df = forecasts.forecast_trend_flips(
        rolling_windows(sample_bars), fitting.SPLIT_DATE
    )
    labelled = predictions_df.where("flipped IS NOT NULL").toPandas()
    positives, negatives = (
        labelled.flip_probability[labelled.flipped == x].to_numpy()
        for x in (True, False)
    )
    pairwise_auc = (np.sign(positives[:, np.newaxis] - negatives).mean() + 1) / 2
    assert pairwise_auc > 0.95
    reported_auc = forecasts.compute_flip_auc(predictions_df).first().area_under_roc
    assert reported_auc == pytest.approx(pairwise_auc, abs=2e-3)


@pytest.mark.parametrize(
    "forecast", [forecasts.forecast_volatility, forecasts.forecast_trend_flips]
)
def test_forecasts_are_independent_of_future_bars_and_partitioning(
    sample_bars, forecast
):
    before_cutoff = col("trade_date") < fitting.SPLIT_DATE + timedelta(days=10)

    def collect_forecasts(bars_df):
        predictions_df = forecast(rolling_windows(bars_df), fitting.SPLIT_DATE).where(
            before_cutoff
        )
        return to_sorted_tuples(predictions_df, *predictions_df.columns[:-1])

    expected = collect_forecasts(sample_bars)
    assert expected
    assert (
        collect_forecasts(sample_bars.where(before_cutoff).repartition(5, "ticker"))
        == expected
    )


@pytest.mark.parametrize("split", [0, 110])
def test_forecasts_handle_degenerate_histories_and_empty_training_set(spark, split):
    closes = {
        "FLAT": [5] * 160,
        "HOLES": [None, 3, 4, 0, -2, 700] * 27,
        "ZERO": [0] * 160,
    }
    rows = [
        row
        for symbol, prices in closes.items()
        for row in price_history(symbol, prices)
    ]
    rolling_df = rolling_windows(make_bars_df(spark, rows))
    split_date = weekdays(160)[split]
    volatility = to_sorted_tuples(
        forecasts.forecast_volatility(rolling_df, split_date), "predicted_volatility"
    )
    flip_probs = to_sorted_tuples(
        forecasts.forecast_trend_flips(rolling_df, split_date), "flip_probability"
    )
    assert volatility and all(0 <= value < math.inf for (value,) in volatility)
    assert flip_probs and all(0 <= value <= 1 for (value,) in flip_probs)


@pytest.mark.parametrize("training_rows", [1, 49, 50])
def test_model_fits_and_forecasts_high_volatility_for_any_training_set_size(
    spark, training_rows
):
    closes = [100, 117] * 70
    rolling_df = rolling_windows(make_bars_df(spark, price_history("WILD", closes)))
    predictions_df = forecasts.forecast_volatility(
        rolling_df, weekdays(140)[60 + training_rows]
    )
    for current, forecast in to_sorted_tuples(
        predictions_df, "current_volatility", "predicted_volatility"
    ):
        assert forecast != current and forecast == pytest.approx(2.54, abs=0.05)


def test_zero_price_bars_rank_first_even_for_a_full_week(spark):
    closes = {
        "ONCE": [50] * 30 + [0] + [50] * 30,
        "WEEK": [50] * 30 + [0] * 5 + [50] * 30,
    }
    closes["SPLIT"] = [50] * 30 + [25] * 30
    rows = [
        row
        for symbol, prices in closes.items()
        for row in price_history(symbol, prices)
    ]
    anomalies_df = score_bars(make_bars_df(spark, rows)).where("score > 0")
    assert (
        to_sorted_tuples(anomalies_df, "close_price", "rank", "reason")
        == [(0, 1, "price_not_positive")] * 6
    )


def test_injected_errors_rank_above_stock_split(spark):
    rng, dates = random.Random(8), weekdays(120)
    # Synthetic errors, given as per-field multipliers that keep each bar internally consistent.
    injected_errors = {
        ("A", dates[30], "price_level"): dict.fromkeys(
            ("open", "high", "low", "close"), 100
        ),
        ("B", dates[50], "day_range"): {"high": 10},
        ("C", dates[70], "volume_level"): {"volume": 100_000},
    }
    multipliers_by_bar = {
        key[:2]: multipliers for key, multipliers in injected_errors.items()
    }
    rows = [
        price_row("ODD", dates[0], None),
        price_row("ODD", dates[1], 0, volume="-1"),
    ]
    for symbol in "ABCDE":
        price = rng.uniform(10, 100)
        for date in dates:
            open_price = price / (4 if (symbol, date) == ("D", dates[60]) else 1)
            price = open_price * (1 + rng.gauss(0, 0.02))
            low, high = sorted((open_price, price))
            bar = {"open": open_price, "high": high, "low": low, "close": price}
            bar["volume"] = rng.randrange(1_000, 3_000)
            multipliers = multipliers_by_bar.get((symbol, date), {})
            raw_fields = {
                name: str(value * multipliers.get(name, 1))
                for name, value in bar.items()
            }
            rows.append(price_row(symbol, date, None) | raw_fields)
    scored_df = score_bars(make_bars_df(spark, rows))
    assert scored_df.where("score >= 0").count() == len(rows)
    assert to_sorted_tuples(scored_df.where("rank = 1"), "ticker", "close_price") == [
        ("ODD", 0)
    ]
    top_anomalies_df = scored_df.where("rank BETWEEN 2 AND 4 AND NOT breaks_fixed_rule")
    assert to_sorted_tuples(top_anomalies_df, "ticker", "trade_date", "reason") == list(
        injected_errors
    )
