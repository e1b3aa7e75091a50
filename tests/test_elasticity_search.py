"""Tests that the per-type elasticity search aggregates its gradients map-side."""

import pytest

from tests.comparison import physical_plan, collect_tuples
from tests.shops import make_item, make_sale, make_price_record
from tillcast.models import elasticity
from tillcast.storage.workspace import as_table


def test_recovers_known_elasticity_across_sku_batches(
    spark, shop, monkeypatch, session_settings
):
    plans = []

    def spy_as_table(df):
        plans.append(physical_plan(df))
        return as_table(df)

    monkeypatch.setattr(elasticity, "as_table", spy_as_table)
    session_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    # Total sales fall from 180 to 45 units when prices double, giving an elasticity of -2.
    source = shop(
        catalog_item=[make_item(n, n) for n in range(1, 10)],
        item_history=[
            make_price_record(100 * day + n, n, f"2024-06-{day}", price * n)
            for n in range(1, 10)
            for day, price in ((29, 10.0), (30, 20.0))
        ],
        order_event=[
            make_sale(100 * day + n, n, f"2024-06-{day} 12:00", qty=units)
            for n in range(1, 10)
            for day, units in ((29, 20), (30, n))
        ],
    )
    result_df = elasticity.type_price_elasticity(spark, source, days=2)
    assert collect_tuples(result_df, "sku_count", "day_count") == [(9, 18)]
    assert result_df.first().elasticity == pytest.approx(-2, abs=1e-4)
    assert all("MapInArrow" in plan for plan in plans[1:])
