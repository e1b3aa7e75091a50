"""Tests for the nightly run: restarts, changed arguments and invalid sources."""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparison import collect_tuples
from tests.shops import make_item, make_sale, make_price_record
from tillcast.models.demand import ForestSettings
from tillcast.plans import nightly
from tillcast.plans.nightly import (
    FlatCurves,
    nightly_repricing_run,
    warehouse_result_publish,
)
from tillcast.sources.schemas import SchemaError


def test_invalid_source_schema_fails_run_before_any_write(spark, shop, tmp_path):
    source = shop()
    pq.write_table(pa.table({"code": [1]}), f"{source}/scoring_sku.parquet")
    with pytest.raises(SchemaError, match="scoring_sku.sku"):
        nightly_repricing_run(spark, source, output=str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_only_successful_runs_overwrite_catalog_tables(spark, shop, tmp_path):
    source = shop(
        catalog_item=[make_item(1, 10), make_item(2, 20)],
        scoring_sku=[{"sku": 10}, {"sku": 20}],
        item_history=[
            make_price_record(1, 1, "2024-06-01", 2.0),
            make_price_record(2, 2, "2024-06-30", 4.0),
        ],
        order_event=[
            make_sale(day, 1, f"2024-06-{day} 12:00", qty=day) for day in range(27, 31)
        ],
    )
    spark.sql("CREATE DATABASE two_nights")
    options = {
        "forest": ForestSettings(1, 1),
        "output": str(tmp_path),
        "destination": "catalog:two_nights",
    }
    first_day = date(2024, 6, 30)
    second_day = date(2024, 7, 1)
    assert collect_tuples(
        warehouse_result_publish(spark, source, days=4, **options)
    ) == [
        (first_day, "elasticity", 202, 2, pytest.approx(151.5 * 2)),
        (first_day, "error", 2, 2, 29),
        (first_day, "optimal", 1, 1, 101),
        (second_day, "elasticity", 202, 2, pytest.approx(151.5 * 6)),
        (second_day, "error", 2, 2, 30),
        (second_day, "optimal", 2, 2, 202),
    ]
    with pytest.raises(FlatCurves, match="100%"):
        nightly_repricing_run(
            spark,
            source,
            run_day=first_day,
            offsets=[2, 3],
            max_flat_share=0.9,
            **options,
        )
    assert collect_tuples(
        spark.sql("SELECT sum(sales) AS sales FROM two_nights.sku_error")
    ) == [(30,)]
    with pytest.raises(ValueError, match="run day"):
        nightly_repricing_run(spark, source, **options)
