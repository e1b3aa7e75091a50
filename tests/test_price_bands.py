"""Tests that a forest price sweep predicts once per price band and matches a per-step sweep."""

from types import SimpleNamespace

import pytest

from tillcast.features.registry import Recipe
from tillcast.functions.literals import create_local_df
from tillcast.models.demand import FOREST_CLASSES, DemandModel, ForestSettings
from tillcast.pricing.sweep import sweep_prices


@pytest.mark.parametrize("split_rule", FOREST_CLASSES)
def test_steps_between_two_thresholds_share_one_prediction(spark, split_rule):
    train_df = spark.range(800).selectExpr(
        "date '2024-06-01' AS snapshot_date",
        "id AS sku",
        "id % 40 - 10D AS web_price",
        "40 - id % 40 AS sales",
    )
    model = DemandModel.fit(
        train_df, {"web_price": 9.5}, Recipe(), ForestSettings(2, 3, split_rule), 0
    )
    thresholds = model.thresholds("web_price")
    scored_row_counts = []
    prices = [
        None,
        0.0,
        -4.0,
        0.01,
        1e9,
        *thresholds,
        *(threshold / 2 for threshold in thresholds),
    ]
    scoring_df = create_local_df(
        spark,
        [(sku, price, 1.0) for sku, price in enumerate(prices)],
        "sku bigint, web_price double, base_price double",
    )

    def spy_predict(steps_df):
        scored_row_counts.append(steps_df.count())
        return model.predict(steps_df)

    per_band_df = sweep_prices(
        scoring_df, SimpleNamespace(predict=spy_predict), thresholds=thresholds
    )
    per_step_df = sweep_prices(scoring_df, model)
    assert per_band_df.dtypes == per_step_df.dtypes
    assert (
        per_band_df.orderBy("sku", "step").collect()
        == per_step_df.orderBy("sku", "step").collect()
    )
    assert len(prices) < sum(scored_row_counts) < 10 * len(prices)
    assert model.thresholds("base_price") == []
