"""Tests for price sweeps and price optimisers, checked against exhaustive search."""

import random
import re
from datetime import date
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.comparison import (
    assert_same_rows,
    physical_plan,
    run_sql,
    collect_tuples,
    run_reference_query,
)
from tests.shops import make_item, make_sale, make_price_record
from tillcast.features.registry import Recipe
from tillcast.functions.literals import create_local_df
from tillcast.models.demand import ForestSettings
from tillcast.models.training import train_model
from tillcast.pricing.audit import (
    summarise_curve_shapes,
    flat_share,
    price_curve_audit,
    price_recommendation_backtest,
)
from tillcast.pricing.elastic import elastic_optimal_price, stock_limited_prices
from tillcast.pricing.formula import formula_price_sweep
from tillcast.pricing.joint import (
    PriceConvergenceError,
    joint_category_pricing,
    optimise_joint_prices,
)
from tillcast.pricing.optimal import (
    absolute_error_price_table,
    optimal_price_table,
    price_sweep,
)
from tillcast.pricing.volume import (
    optimise_with_volume_floor,
    volume_constrained_prices,
)
from tillcast.snapshots import DEFAULT_RUN_DAY


@pytest.fixture(scope="module")
def sweep(spark, medium_shop, model):
    return price_sweep(spark, medium_shop, model=model)


@pytest.mark.parametrize("step", [0, 37, 100])
def test_sweep_step_matches_predictions_at_adjusted_price(
    spark, medium_shop, model, sweep, step
):
    scoring_df = spark.createDataFrame(
        run_reference_query(medium_shop, "scoring_feature_matrix")
    ).drop("sales")
    repriced_df = scoring_df.withColumn(
        "web_price", col("web_price") * (1 + step / 100)
    )
    expected = model.predict(repriced_df).selectExpr(
        *scoring_df.columns,
        "floor(prediction) AS predicted_sales",
        "floor(prediction) * (web_price - base_price) AS profit",
    )
    assert sweep.count() == 101 * scoring_df.count()
    assert_same_rows(sweep.where(col("step") == step).drop("step"), expected)


def test_optimal_price_selects_most_profitable_sweep_row(
    spark, medium_shop, model, sweep, tmp_path
):
    model.save(spark, str(tmp_path), DEFAULT_RUN_DAY)
    expected = run_sql(
        medium_shop,
        """SELECT sku, step, base_price, web_price, predicted_sales, profit,
            max(profit) FILTER (step = 0) OVER own AS current_profit,
            count(*) OVER own AS candidate_count
        FROM sweep WHERE profit IS NOT NULL
        WINDOW own AS (PARTITION BY sku)
        QUALIFY row_number() OVER (own ORDER BY profit DESC, step, web_price, base_price) = 1""",
        sweep=sweep.toArrow(),
    )
    assert_same_rows(
        optimal_price_table(spark, medium_shop, model=str(tmp_path)), expected
    )


def test_absolute_error_forest_prices_all_skus_with_web_and_base_price(
    spark, small_shop
):
    scoring_pdf = run_reference_query(small_shop, "scoring_feature_matrix").to_pandas()
    priced_pdf = scoring_pdf.dropna(subset=["web_price", "base_price"])
    result_pdf = (
        absolute_error_price_table(spark, small_shop, max_depth=3).toArrow().to_pandas()
    )
    assert sorted(result_pdf.sku) == sorted(set(priced_pdf.sku))
    margins = result_pdf.web_price - result_pdf.base_price
    assert np.allclose(result_pdf.profit, result_pdf.predicted_sales * margins)
    assert (
        (result_pdf.profit > result_pdf.current_profit) == (result_pdf.step > 0)
    ).all()


def test_formula_sweep_floors_demand_without_floating_point_error(spark, shop):
    source = shop(
        catalog_item=[make_item(1, 10)],
        scoring_sku=[{"sku": 10}] * 2,
        item_history=[make_price_record(1, 1, "2024-01-01", 10.0)],
        order_event=[
            make_sale(1, 1, "2024-06-01", qty=121),
            make_sale(2, 1, "2024-07-01"),
        ],
    )
    demand = dict(
        collect_tuples(formula_price_sweep(spark, source), "step", "predicted_sales")
    )
    assert (len(demand), demand[0], demand[10], demand[100]) == (101, 121, 100, 30)


def assert_near_optimal(result_pdf, sweep_pdf, keep_percent):
    """Assert that the result meets the volume floor and is near-optimal in profit.

    The optimum is found by dynamic programming over total units. The tolerance is the
    largest profit range of any single item.
    """
    best_by_units = {0: 0.0}
    for _, candidates in sweep_pdf.groupby("item_id"):
        next_best = {}
        for units, profit in candidates.groupby("predicted_sales").profit.max().items():
            for total, acc_profit in best_by_units.items():
                next_best[total + units] = max(
                    next_best.get(total + units, -np.inf), acc_profit + profit
                )
        best_by_units = next_best
    scaled_floor = keep_percent * sweep_pdf[sweep_pdf.step == 0].predicted_sales.sum()
    optimal_profit = max(
        profit for units, profit in best_by_units.items() if 100 * units >= scaled_floor
    )
    assert sorted(result_pdf.item_id) == sorted(set(sweep_pdf.item_id))
    assert len(
        result_pdf.merge(sweep_pdf, on=["item_id", "step", "predicted_sales"])
    ) == len(result_pdf)
    assert 100 * result_pdf.predicted_sales.sum() >= scaled_floor
    assert (
        result_pdf.profit.sum()
        >= optimal_profit - sweep_pdf.groupby("item_id").profit.agg(np.ptp).max()
    )


@pytest.mark.parametrize("keep_percent", [0, 90, 100])
def test_volume_floor_is_near_optimal_on_noisy_and_duplicate_curves(
    spark, keep_percent
):
    rng = random.Random(5)
    curves = [
        [
            (12 - step - rng.randint(0, 3), rng.uniform(-5, 5) + step)
            for step in range(9)
        ]
        for _ in range(40)
    ]
    rows = [
        (item_id, step, 1.0, units, profit)
        for item_id, curve in enumerate(curves + [curves[0]] * 30)
        for step, (units, profit) in enumerate(curve)
    ]
    schema = "item_id bigint, step int, web_price double, predicted_sales bigint, profit double"
    sweep_df = create_local_df(spark, rows, schema)
    assert_near_optimal(
        optimise_with_volume_floor(sweep_df, keep_percent).toPandas(),
        sweep_df.toPandas(),
        keep_percent,
    )


def test_volume_constrained_prices_retain_90_percent_of_units(spark, awkward_shop):
    result_pdf = volume_constrained_prices(spark, awkward_shop).toPandas()
    assert_near_optimal(
        result_pdf,
        run_reference_query(awkward_shop, "formula_price_sweep").to_pandas(),
        90,
    )
    assert (result_pdf[result_pdf.current_sales == 0].step == 0).all()


def test_two_competing_skus_converge_to_joint_optimum(spark):
    steps = np.arange(101)
    price = 10 * (1 + steps / 100)
    units = 120.0 - steps
    costs = {1: 4.0, 2: 6.0, 3: 4.0}
    curves_df = create_local_df(
        spark,
        [
            (sku, step, costs[sku], price[step], units[step])
            for sku in costs
            for step in steps
        ],
        "sku bigint, step int, base_price double, web_price double, expected_sales double",
    )
    listings_df = create_local_df(
        spark, [(1, 7), (2, 7), (3, 8)], "sku bigint, nav_category_id bigint"
    )
    first, second, standalone = (
        optimise_joint_prices(curves_df, listings_df, 0.3, 10).orderBy("sku").collect()
    )

    adjusted_units = np.outer(units, 1 + 0.3 * (1 - units / units[0]))
    total_profit = adjusted_units * (price - costs[1])[:, None] + adjusted_units.T * (
        price - costs[2]
    )
    assert total_profit[first.step, second.step] == pytest.approx(
        total_profit.max(), rel=1e-4
    )
    assert first.profit + second.profit == pytest.approx(
        total_profit[first.step, second.step]
    )
    assert first.step > first.solo_step == standalone.solo_step == standalone.step


def test_joint_pricing_is_more_profitable_than_independent_pricing(
    spark, medium_shop, model, sweep
):
    result_pdf = joint_category_pricing(spark, medium_shop, model=model).toPandas()
    priced_pdf = sweep.dropna(subset=["profit"]).where("web_price > 0").toPandas()
    assert sorted(result_pdf.sku) == sorted(set(priced_pdf.sku))
    assert set(
        result_pdf.merge(priced_pdf, on=["sku", "step", "base_price", "web_price"]).sku
    ) == set(result_pdf.sku)
    assert result_pdf.profit.sum() > result_pdf.solo_profit.sum()


def test_joint_pricing_converges_with_sequential_updates_after_overshoot(spark, caplog):
    caplog.set_level("INFO", "tillcast")
    curves_df = create_local_df(
        spark,
        [
            (sku, *candidate)
            for sku in (1, 2)
            for candidate in ((0, 0.0, 1.0, 100.0), (1, 0.0, 2.0, 20.0))
        ],
        "sku bigint, step int, base_price double, web_price double, expected_sales double",
    )
    listings_df = create_local_df(
        spark, [(1, 7), (2, 7)], "sku bigint, nav_category_id bigint"
    )
    assert collect_tuples(
        optimise_joint_prices(curves_df, listings_df, 1.0, 20), "step", "profit"
    ) == [(0, 180), (1, 40)]
    assert "from 200.00 to 144.00" in caplog.text
    with pytest.raises(PriceConvergenceError):
        optimise_joint_prices(curves_df, listings_df, 1.0, 1)


def test_outlier_order_skews_mean_forest_but_not_median_forest(spark, shop):
    source = shop(
        catalog_item=[make_item(n, n) for n in range(40)],
        scoring_sku=[{"sku": 1}],
        item_history=[make_price_record(n, n, "2024-01-01", 10.0) for n in range(40)],
        order_event=[
            make_sale(n, n, "2024-06-10 12:00", qty=3 if n else 4_000)
            for n in range(40)
        ],
    )
    assert collect_tuples(
        absolute_error_price_table(spark, source), "predicted_sales"
    ) == [(3,)]
    assert optimal_price_table(spark, source).first().predicted_sales > 30


def test_known_elasticity_yields_expected_optimal_prices(spark, shop):
    """Doubling the price cuts demand from 8 to 1, so the optimal price is 1.5 times the cost."""
    days = [
        f"2024-{month}-{day:02} 12:00" for month in ("05", "06") for day in range(1, 31)
    ]
    source = shop(
        catalog_item=[
            make_item(1, 10, free_qty=40),
            make_item(2, 20, free_qty=-3, type_id=None),
        ],
        scoring_sku=[{"sku": 10}, {"sku": 10}, {"sku": 20}, {"sku": 30}],
        item_history=[
            make_price_record(1, 1, "2024-05-01", 20.0, base_price=9.0),
            make_price_record(2, 1, "2024-05-31", None),
            make_price_record(3, 1, "2024-06-01", 10.0, base_price=9.0),
            make_price_record(4, 2, "2024-06-01", 10.0, base_price=6.0),
        ],
        order_event=[
            make_sale(n, 1, day, qty=1 if n < 30 else 8) for n, day in enumerate(days)
        ],
    )
    model = train_model(
        spark, source, offsets=range(2, 20), forest=ForestSettings(1, 1)
    )
    estimated_row, fallback_row = collect_tuples(
        elastic_optimal_price(spark, source, model=model)
    )
    assert estimated_row == pytest.approx(
        (10, 10, 9, -3, 8, 35, 13.5, 8 / 1.35**3, 36 / 1.35**3), rel=1e-4
    )
    assert fallback_row[:7] == (20, 10, 6, -2, 8, 20, 12)
    stock_limited_df = stock_limited_prices(spark, source, model=model)
    assert collect_tuples(
        stock_limited_df, "sku", "free_stock", "step", "predicted_sales"
    ) == [(10, 40, 81, 40), (20, 0, 0, 0)]


def test_classifies_demand_curves_by_shape(spark):
    curves = [(0, 0, 0), (2, 2, 2), (3, 3, 1), (0, 1, 2), (1, 5, 1)]
    rows = [
        (sku, step, units, 0.0)
        for sku, curve in enumerate(curves)
        for step, units in enumerate(curve)
    ]
    schema = "sku bigint, step int, predicted_sales bigint, profit double"
    shapes_df = summarise_curve_shapes(
        create_local_df(
            spark, [*rows, *rows[3:6], (1, 0, 9, None), (9, 0, 1, None)], schema
        )
    )
    assert collect_tuples(shapes_df) == [
        (0, 3, 0, 0, 0, 0, "no_sales"),
        (1, 6, 4, 4, 0, 0, "flat"),
        (2, 3, 3, 1, 0, 1, "falling"),
        (3, 3, 0, 2, 2, 0, "rising"),
        (4, 3, 1, 1, 1, 1, "mixed"),
    ]
    assert flat_share(shapes_df) == 0.4


def test_audit_reports_higher_flat_curve_share_for_forest_than_formula(
    spark, medium_shop, model, sweep
):
    audit_df = price_curve_audit(spark, medium_shop, model=model)
    (_, forest_share), (_, formula_share) = collect_tuples(
        audit_df.select("sweep_name", "flat_share").distinct()
    )
    assert forest_share > formula_share
    forest_df = audit_df.where("sweep_name = 'forest'").drop("sweep_name", "flat_share")
    assert_same_rows(forest_df, summarise_curve_shapes(sweep))


def test_backtest_evaluates_price_increases_with_model_trained_on_earlier_data(
    spark, shop
):
    prices = {
        "05-01": 10.0,
        "06-10": 12.05,
        "06-14": 9.0,
        "06-20": 9.01,
        "06-25": 30.0,
        "06-30": 33.0,
    }
    orders = [make_sale(day, 1, f"2024-05-{day} 12:00", qty=5) for day in range(10, 20)]
    source = shop(
        catalog_item=[make_item(1, 10)],
        item_history=[
            make_price_record(n, 1, f"2024-{day}", prices[day])
            for n, day in enumerate(prices)
        ],
        order_event=[
            *orders,
            make_sale(1, 1, "2024-06-13 23:00", qty=2),
            make_sale(2, 1, "2024-06-14", qty=90),
        ],
    )
    assert collect_tuples(
        price_recommendation_backtest(spark, source, forest=ForestSettings(1, 2))
    ) == [
        (10, date(2024, 6, 10), 10.0, 12.05, 21, 4, 0.5, 5.0, 5.0, 5, 4.5),
        (10, date(2024, 6, 30), 30.0, 33.0, 10, 1, 0.0, 5.0, 5.0, 5, 5.0),
    ]


def test_backtest_detects_increases_in_one_pass_and_joins_features_on_sku(
    spark, shop, monkeypatch
):
    stub_model = SimpleNamespace(
        recipe=Recipe(),
        predict=lambda df: df.withColumn("prediction", 30 - col("web_price")),
    )
    monkeypatch.setattr("tillcast.pricing.audit.train_on_past", lambda *_: stub_model)
    monkeypatch.setattr("tillcast.pricing.audit.as_table", lambda df: df)
    prices = {"05-01": 10.0, "06-10": 15.0, "06-12": 10.0, "06-27": 20.0}
    source = shop(
        catalog_item=[make_item(1, 10)],
        item_history=[
            make_price_record(n, 1, f"2024-{day}", prices[day])
            for n, day in enumerate(prices)
        ],
        order_event=[make_sale(1, 1, "2024-06-11 12:00", qty=6)],
    )
    backtest_df = price_recommendation_backtest(spark, source)
    plan = physical_plan(backtest_df)
    assert not re.search(r"(Left|Right) keys .*snapshot_date", plan)
    assert "currentrow$(), unboundedfollowing$()" not in plan
    assert collect_tuples(
        backtest_df,
        "step",
        "held_days",
        "actual_sales",
        "demand_before",
        "demand_after",
    ) == [
        (50, 2, 3.0, 20.0, 15.0),
        (100, 4, 0.0, 20.0, 10.0),
    ]
