"""Tests that sketch-based reports match exact results within their stated error bounds."""

import numpy as np

from tests.comparison import run_sql, run_reference_query
from tillcast.datasets.imputation import MEDIAN_ACCURACY, approx_feature_medians
from tillcast.features.registry import INPUT_COLUMNS
from tillcast.operators.medians import approx_value_counts
from tillcast.reports.competition import (
    QUANTILE_ACCURACY,
    QUANTILES,
    approx_competitor_quantiles,
)
from tillcast.reports.interest import approx_category_reach


def assert_near_quantile(estimate, values, quantile, accuracy):
    values = np.asarray(values)
    rank_tolerance = len(values) / accuracy + 1
    assert estimate in values
    assert (values < estimate).sum() <= quantile * len(values) + rank_tolerance
    assert (values > estimate).sum() <= (1 - quantile) * len(values) + rank_tolerance


def test_feature_medians(spark, medium_shop):
    history = run_reference_query(medium_shop, "feature_history").to_pandas()
    train_rows = history[history.snapshot_date < history.snapshot_date.max()]
    estimates = approx_feature_medians(spark, medium_shop).collect()
    assert tuple(row.feature_name for row in estimates) == INPUT_COLUMNS
    for name, non_null_count, estimate in estimates:
        assert non_null_count == train_rows[name].count()
        assert_near_quantile(estimate, train_rows[name].dropna(), 0.5, MEDIAN_ACCURACY)


def test_competitor_quantiles(spark, medium_shop):
    groups = run_sql(
        medium_shop,
        """SELECT type_id, date_trunc('week', price_time)::DATE AS week, list(price) AS prices
        FROM competitor_price JOIN catalog_item USING (item_id)
        WHERE price > 0 AND price_time IS NOT NULL GROUP BY ALL""",
    )
    prices_by_group = {
        (row["type_id"], row["week"]): row["prices"] for row in groups.to_pylist()
    }
    estimates = approx_competitor_quantiles(spark, medium_shop).collect()
    assert len(estimates) == len(prices_by_group)
    for row in estimates:
        quoted_prices = prices_by_group[row.type_id, row.week_start]
        assert row.quote_count == len(quoted_prices)
        for name, quantile in QUANTILES.items():
            assert_near_quantile(row[name], quoted_prices, quantile, QUANTILE_ACCURACY)


def test_category_reach(spark, medium_shop):
    distinct_counts = run_sql(
        medium_shop,
        """SELECT nav_category_id AS category, date_trunc('week', event_date)::DATE AS week,
            count(DISTINCT page_view_id) AS reach
        FROM clicks JOIN nav_category USING (sku)
        WHERE page_view_id IS NOT NULL AND nav_category_id IS NOT NULL
        GROUP BY category, ROLLUP (week)""",
        clicks=run_reference_query(medium_shop, "keyed_clicks"),
    )
    exact_reach = {
        (row["category"], row["week"]): row["reach"]
        for row in distinct_counts.to_pylist()
    }
    estimates = approx_category_reach(spark, medium_shop).collect()
    assert len(estimates) == len(exact_reach)
    for category, week, estimate in estimates:
        assert abs(estimate - exact_reach[category, week]) <= max(
            1, 0.05 * exact_reach[category, week]
        )


def test_sketch_preserves_total_count_with_bounded_size_and_rank_error(
    spark, monkeypatch
):
    monkeypatch.setattr("tillcast.operators.medians.CHUNK_ROWS", 10_000)
    df = spark.range(0, 70_000, numPartitions=3).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 5 > 0 THEN id END AS price",
        "double(NULL) AS empty",
    )
    values = np.sort(df.toArrow()["price"].drop_null())
    sketch = (
        approx_value_counts(df, ["price", "empty"], 100).toPandas().sort_values("value")
    )
    assert set(sketch.feature_name) == {"price"} and sketch.value.isin(values).all()
    assert len(sketch) < 1_000 and sketch["count"].sum() == len(values)
    approx_values = np.repeat(sketch.value.to_numpy(), sketch["count"])
    rank_errors = values.searchsorted(values, "right") - approx_values.searchsorted(
        values, "right"
    )
    assert np.abs(rank_errors).max() <= len(values) / 100
