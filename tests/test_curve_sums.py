"""Tests that demand curves are aggregated map-side, without sorting their steps."""

from tests.comparison import collect_tuples
from tillcast.functions.literals import create_local_df
from tillcast.pricing.audit import summarise_curve_shapes


def test_summarises_curves_with_missing_and_duplicate_steps_without_sorting(
    spark, capsys
):
    rows = [
        (1, 100, 4, 1.0),
        (1, 0, 2, 1.0),
        (1, 0, 3, 1.0),
        (1, 7, 9, 1.0),
        (1, 8, 50, None),
    ]
    rows += [(None, 3, 0, 0.0), (None, 40, 0, 0.0), (2, 0, 1, None)]
    schema = "sku bigint, step int, predicted_sales bigint, profit double"
    shapes_df = summarise_curve_shapes(create_local_df(spark, rows, schema))
    shapes_df.explain()
    plan = capsys.readouterr().out
    assert "Aggregate" in plan and "Sort" not in plan
    assert collect_tuples(shapes_df.fillna({"sku": 0})) == [
        (0, 2, 0, 0, 0, 0, "no_sales"),
        (1, 4, 5, 4, 1, 1, "mixed"),
    ]
