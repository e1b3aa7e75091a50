"""Tests that each joint pricing iteration scans the demand curves once."""

from tests.comparison import collect_tuples
from tillcast.functions.literals import create_local_df
from tillcast.pricing import joint
from tillcast.storage.workspace import as_table


def test_price_change_is_evaluated_without_rescanning_curves(spark, monkeypatch):
    materialized_dfs, curve_scans = [], []

    def spy_as_table(df):
        if materialized_dfs and set(df.inputFiles()) & set(
            materialized_dfs[0].inputFiles()
        ):
            curve_scans.append(df)
        materialized_dfs.append(as_table(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(joint, "as_table", spy_as_table)
    # Raising SKU 1's price cuts its profit by 2 but diverts 3 units to SKU 2, at a margin of 10.
    curves_df = create_local_df(
        spark,
        [(1, 0, 1.0, 2.0, 10.0), (1, 1, 1.0, 3.0, 4.0), (2, 0, 1.0, 11.0, 8.0)],
        "sku bigint, step int, base_price double, web_price double, expected_sales double",
    )
    listings_df = create_local_df(
        spark, [(1, 7), (2, 7)], "sku bigint, nav_category_id bigint"
    )
    prices_df = joint.optimise_joint_prices(curves_df, listings_df, 0.5, 5)
    assert collect_tuples(prices_df, "sku", "solo_step", "step", "profit") == [
        (1, 0, 1, 8),
        (2, 0, 0, 110),
    ]
    assert ["gain" in df.columns for df in curve_scans] == [False, False, True, True]
