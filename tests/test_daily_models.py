"""Tests for the daily time series models, using brute-force fits and held-out days."""

import math
from datetime import date

import numpy as np
import pytest

from tests.comparison import run_sql, collect_tuples, run_reference_query
from tests.shops import make_edge_case_tables, make_click, make_item, make_sale
from tillcast.models import daily
from tillcast.models.baselines import smoothed_demand_forecast
from tillcast.models.cold_start import cold_start_neighbours
from tillcast.models.daily import (
    median_demand_regression,
    per_type_demand_models,
    sale_probability_model,
)
from tillcast.models.elasticity import sku_price_elasticity, type_price_elasticity


@pytest.fixture(params=["awkward_shop", "small_shop"])
def source(request):
    return request.getfixturevalue(request.param)


def load_panel(source):
    panel = (
        run_reference_query(source, "sku_day_panel")
        .to_pandas()
        .sort_values(["sku", "snapshot_date"])
    )
    items = (
        run_reference_query(source, "sellable_items").to_pandas().sort_values("item_id")
    )
    return panel.join(items.groupby("sku").type_id.first(), on="sku")


def test_exponential_smoothing_matches_reference_grid_search(spark, source):
    def fit(units, alpha):
        level, total_error = units[0], 0.0
        for value in units[1:]:
            total_error += abs(value - level)
            level = alpha * value + (1 - alpha) * level
        return alpha, total_error / (len(units) - 1), level

    expected = []
    for sku, sku_days in load_panel(source).groupby("sku"):
        fits = [fit(sku_days.units.tolist(), tenths / 10) for tenths in range(1, 10)]
        min_mae = min(mae for _, mae, _ in fits)
        best_fit = next(
            candidate for candidate in fits if candidate[1] <= min_mae + 1e-9
        )
        expected.append(pytest.approx((sku, *best_fit), abs=1e-9))
    assert collect_tuples(smoothed_demand_forecast(spark, source)) == expected


def test_sku_elasticity_matches_least_squares_fit(spark, source):
    expected = []
    for sku, sku_days in (
        load_panel(source).query("web_price > 0 and units >= 0").groupby("sku")
    ):
        x = np.log(sku_days.web_price)
        y = np.log1p(sku_days.units)
        if np.ptp(sku_days.web_price) <= 1e-6:
            ols_fit = None, None, None
        elif sku_days.units.nunique() == 1:
            ols_fit = 0, y.iloc[0], None
        else:
            ols_fit = *np.polyfit(x, y, 1), x.corr(y) ** 2
        expected.append(pytest.approx((sku, len(sku_days), *ols_fit), abs=1e-6))
    assert collect_tuples(sku_price_elasticity(spark, source)) == expected


def test_type_elasticity_matches_maximum_likelihood_grid_search(spark, source):
    grid = np.linspace(-10, 10, 40_001)

    def compute_log_likelihood(sku_days):
        price_stats = sku_days.groupby("web_price").units.agg(["size", "sum"])
        log_rates = np.outer(grid, np.log(price_stats.index))
        log_normaliser = np.logaddexp.reduce(
            log_rates + np.log(price_stats["size"].to_numpy()), axis=1
        )
        return (log_rates - log_normaliser[:, None]) @ price_stats["sum"].to_numpy()

    eligible_rows = (
        load_panel(source)
        .query("web_price > 0 and units >= 0")
        .groupby("sku")
        .filter(
            lambda sku_days: sku_days.units.sum() > 0
            and np.ptp(sku_days.web_price) > 1e-6
        )
    )
    actual = collect_tuples(type_price_elasticity(spark, source))
    for (*counts, elasticity), (type_id, rows) in zip(
        actual, eligible_rows.groupby("type_id"), strict=True
    ):
        log_likelihoods = sum(
            compute_log_likelihood(sku_days) for _, sku_days in rows.groupby("sku")
        )
        assert counts == [type_id, rows.sku.nunique(), len(rows)]
        assert (
            np.abs(
                grid[log_likelihoods >= log_likelihoods.max() - 1e-10] - elasticity
            ).min()
            < 1e-3
        )


def test_median_regression_mae_is_correct_and_near_optimal(spark, source):
    series = [
        sku_days.reset_index() for _, sku_days in load_panel(source).groupby("sku")
    ]
    units, views, carts = (
        np.array([sku_days[name] for sku_days in series])
        for name in ("units", "views_qty", "cart_qty")
    )

    def rolling_sum(counts, start, end):
        return np.ravel(
            [counts[:, day + start : day + end].sum(axis=1) for day in range(28, 55)]
        )

    y = rolling_sum(units, 0, 7)
    lag_features = [
        rolling_sum(units, -7, 0),
        rolling_sum(units, -28, 0),
        rolling_sum(views, -7, 0),
        rolling_sum(carts, -7, 0),
    ]
    x = np.column_stack([np.ones(len(y)), *lag_features])
    residuals = np.ones(len(y))
    for _ in range(500):
        sqrt_weights = np.maximum(residuals, 1e-7) ** -0.5
        residuals = abs(
            y
            - x
            @ np.linalg.lstsq(x * sqrt_weights[:, None], y * sqrt_weights, rcond=None)[
                0
            ]
        )

    case_count, *coefficients, mae = median_demand_regression(spark, source).first()
    assert case_count == len(y)
    assert mae == pytest.approx(abs(y - x @ coefficients).mean())
    assert mae <= 1.005 * residuals.mean()


def test_sale_probability_auc_and_calibration_on_held_out_week(spark, medium_shop):
    predictions = sale_probability_model(spark, medium_shop).toArrow().to_pandas()
    n_positive = predictions.sold.sum()
    n_negative = (~predictions.sold).sum()
    u_statistic = (
        predictions.sale_probability.rank()[predictions.sold].sum()
        - n_positive * (n_positive + 1) / 2
    )
    assert predictions.snapshot_date.min() == date(2024, 6, 24)
    assert u_statistic / (n_positive * n_negative) > 0.8
    assert predictions.sale_probability.mean() == pytest.approx(
        predictions.sold.mean(), abs=0.03
    )


def test_sale_probability_has_no_same_day_leakage(spark, shop, awkward_shop):
    tables = make_edge_case_tables(seed=7)
    tables["order_event"] += [
        make_sale(-n, n, "2024-06-30 12:00", qty=500) for n in range(1, 40)
    ]
    tables["click_event"] += [
        make_click(str(sku), "2024-06-30 11:00") for sku in range(100, 130)
    ]
    before, after = (
        collect_tuples(sale_probability_model(spark, source).drop("sold"))
        for source in (awkward_shop, shop(**tables))
    )
    assert [row[2] for row in after] == pytest.approx(
        [row[2] for row in before], abs=1e-6
    )


def test_models_handle_empty_sales_history(spark, shop):
    source = shop(catalog_item=[make_item(1, 10)])
    assert (
        collect_tuples(sale_probability_model(spark, source), "sale_probability")
        == [(0.0,)] * 7
    )
    assert collect_tuples(per_type_demand_models(spark, source)) == [
        (1, 54, 7, 0.0, 0.0)
    ]


def test_empty_catalogue_returns_no_sale_probabilities(spark, shop):
    assert sale_probability_model(spark, shop()).isEmpty()


def test_per_type_models_cover_all_types_and_beat_mean_baseline_overall(
    spark, medium_shop
):
    metrics = (
        per_type_demand_models(spark, medium_shop)
        .toArrow()
        .to_pandas()
        .set_index("type_id")
    )
    sku_counts = load_panel(medium_shop).groupby("type_id").sku.nunique()
    assert metrics.train_rows.to_dict() == (54 * sku_counts).to_dict()
    assert metrics.mae @ metrics.test_rows < 0.8 * (
        metrics.constant_mae @ metrics.test_rows
    )


def test_cold_start_items_get_nearest_neighbours_of_same_type(spark, medium_shop):
    items = run_sql(
        medium_shop,
        """SELECT item_id, type_id, [ln(start_price), ln(volume_liter)] AS spot, units
        FROM catalog_item JOIN prices USING (item_id)
        LEFT JOIN (SELECT item_id, sum(qty) AS units FROM sales WHERE qty > 0 GROUP BY ALL)
            USING (item_id)
        WHERE snapshot_date = DATE '2024-06-30'
            AND type_id IS NOT NULL AND start_price > 0 AND volume_liter > 0
        ORDER BY item_id""",
        prices=run_reference_query(medium_shop, "item_day_prices"),
        sales=run_reference_query(medium_shop, "sale_events"),
    ).to_pylist()
    expected = []
    for cold_item in (item for item in items if item["units"] is None):
        neighbours = sorted(
            (
                math.dist(cold_item["spot"], neighbour["spot"]),
                neighbour["item_id"],
                neighbour["units"],
            )
            for neighbour in items
            if neighbour["units"] and neighbour["type_id"] == cold_item["type_id"]
        )
        for rank, (distance, *neighbour) in enumerate(neighbours[:5], start=1):
            expected.append(
                (
                    cold_item["item_id"],
                    rank,
                    *neighbour,
                    pytest.approx(distance, abs=1e-9),
                )
            )
    assert collect_tuples(cold_start_neighbours(spark, medium_shop)) == expected


def test_classifier_partition_count_scales_with_training_rows(spark, shop, monkeypatch):
    original_fit = daily.LogisticRegression.fit
    partition_sizes = []

    def spy_fit(estimator, train_df):
        partition_counts_df = (
            train_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
        partition_sizes.extend(row["count"] for row in partition_counts_df.collect())
        return original_fit(estimator, train_df)

    monkeypatch.setattr(daily.LogisticRegression, "fit", spy_fit)
    monkeypatch.setattr(daily, "CASES_PER_TASK", 100)
    sale_probability_model(
        spark, shop(catalog_item=[make_item(n, n) for n in range(30)])
    )
    assert sum(partition_sizes) == 30 * 54
    assert max(partition_sizes) <= 200
