"""Tests that incremental loads match a full rebuild regardless of batching or reruns."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_same_rows, collect_tuples, run_reference_query
from tests.shops import (
    at,
    make_edge_case_tables,
    make_click,
    make_item,
    make_sale,
    make_price_record,
)
from tillcast.incremental.click_load import click_key_cleaning
from tillcast.incremental.history import BackfillError, feature_history
from tillcast.incremental.late_sales import late_sales_merge
from tillcast.incremental.price_intervals import price_interval_merge
from tillcast.session import get_partition_count
from tillcast.storage.partitioned import PartitionedTable


def test_failed_backfill_keeps_completed_partitions_and_resumes(
    spark, small_shop, tmp_path, interrupt
):
    interrupt(PartitionedTable, "replace", call=2, after=True)
    with pytest.raises(BackfillError, match="2024-06-01 to 2024-06-30"):
        feature_history(spark, small_shop, output=str(tmp_path))
    may_files = set(tmp_path.glob("feature_history/snapshot_date=2024-05-*/*.parquet"))
    assert len(may_files) >= 31

    expected = run_reference_query(small_shop, "feature_history")
    assert_same_rows(feature_history(spark, small_shop, output=str(tmp_path)), expected)
    rebuilt_df = feature_history(
        spark, small_shop, offsets=[3], output=str(tmp_path), rebuild=True
    )
    assert_same_rows(rebuilt_df, expected)
    assert all(path.exists() for path in may_files)
    for overrides in ({"span": 7}, {"features": ["prices"]}, {"calendar_days": True}):
        with pytest.raises(ValueError, match="another span"):
            feature_history(
                spark, small_shop, offsets=[3], output=str(tmp_path), **overrides
            )


def test_each_order_batch_is_merged_exactly_once(spark, shop, tmp_path):
    orders = [
        make_sale(1, 1, "2024-06-10 09:00", qty=1),
        make_sale(2, 1, "2024-06-10 10:00", qty=2, loaded_at=at("2024-06-25")),
        make_sale(3, 2, "2024-06-10 11:00", qty=4, loaded_at=at("2024-06-26")),
        make_sale(4, 2, "2024-06-11 00:00", qty=8, loaded_at=at("2024-06-26")),
        make_sale(1, 1, "2024-06-10 09:00", qty=1),
    ]

    def merge_orders(order_count, span=1):
        source = shop(
            catalog_item=[make_item(1, 10), make_item(2, 20)],
            order_event=orders[:order_count],
        )
        merged_df = late_sales_merge(
            spark, source, offsets=[21], span=span, output=str(tmp_path)
        )
        return collect_tuples(merged_df, "sku", "sales", "merge_action")

    assert merge_orders(1) == [(10, 1, "unchanged")]
    assert merge_orders(2) == merge_orders(2) == [(10, 3, "updated")]
    assert merge_orders(3) == [(10, 3, "unchanged"), (20, 4, "inserted")]
    assert merge_orders(4) == [(10, 3, "unchanged"), (20, 12, "updated")]
    assert merge_orders(5) == [(10, 4, "updated"), (20, 12, "unchanged")]
    with pytest.raises(ValueError, match="another span"):
        merge_orders(3, span=2)


def test_late_arriving_sale_rewrites_only_affected_partitions(spark, shop, tmp_path):
    tables = make_edge_case_tables(seed=7)
    late_sales_merge(spark, shop(**tables), output=str(tmp_path))
    existing_files = set(tmp_path.glob("*/snapshot_date=*/*.parquet"))
    tables["order_event"].append(make_sale(9_999, 1, "2024-05-20 00:00", qty=3))
    merged_df = late_sales_merge(
        spark, updated_source := shop(**tables), output=str(tmp_path)
    )
    assert_same_rows(
        merged_df.drop("merge_action"),
        run_reference_query(updated_source, "late_sales_merge").drop("merge_action"),
    )
    new_files = set(tmp_path.glob("*/snapshot_date=*/*.parquet")) - existing_files
    assert {path.parent.name[-5:] for path in new_files} == {
        f"05-{day}" for day in range(19, 26)
    }


def test_new_price_record_writes_intervals_only_for_affected_item(
    spark, shop, tmp_path
):
    history = [make_price_record(n, n, "2024-06-01", 5.0) for n in range(2_000)]
    price_interval_merge(
        spark, shop(item_history=history), batches=1, output=str(tmp_path)
    )
    existing_files = set(tmp_path.rglob("part-*.parquet"))
    updated_source = shop(
        item_history=[*history, make_price_record(2_000, 7, "2024-06-02", 6.0)]
    )
    assert (
        price_interval_merge(spark, updated_source, output=str(tmp_path)).count()
        == 2_001
    )
    new_files = set(tmp_path.rglob("part-*.parquet")) - existing_files
    assert sum(pq.read_metadata(path).num_rows for path in new_files) == 3


def test_late_arriving_price_records_split_and_merge_intervals(spark, shop, tmp_path):
    history = [
        make_price_record(1, 1, "2024-06-01", 5.0),
        make_price_record(2, 1, "2024-06-09", 5.0),
        make_price_record(3, 1, "2024-06-05", 8.0),
        make_price_record(4, 1, "2024-06-05", 5.0),
    ]

    def merge_intervals(record_count):
        source = shop(item_history=history[:record_count])
        intervals_df = price_interval_merge(
            spark, source, batches=1, output=str(tmp_path)
        )
        return collect_tuples(
            intervals_df.selectExpr("day(valid_from) a", "day(valid_to) b", "web_price")
        )

    assert merge_intervals(2) == [(1, None, 5.0)]
    assert (
        merge_intervals(3)
        == merge_intervals(3)
        == [(1, 5, 5.0), (5, 9, 8.0), (9, None, 5.0)]
    )
    assert merge_intervals(4) == [(1, None, 5.0)]


def test_reloading_corrected_clicks_overwrites_date_partition_in_both_tables(
    spark, shop, tmp_path
):
    initial_clicks = [
        make_click("7", "2024-06-01"),
        make_click("7", "2024-06-02"),
        make_click("seven", "2024-06-02"),
    ]
    click_key_cleaning(spark, shop(click_event=initial_clicks), output=str(tmp_path))
    corrected_source = shop(click_event=[make_click("7", "2024-06-02")] * 2)
    result_df = click_key_cleaning(
        spark, corrected_source, dates=[date(2024, 6, 2)], output=str(tmp_path)
    )
    assert collect_tuples(result_df) == [("7", "ok", 7, 3)]


def test_feature_history_is_written_without_repartitioning(spark, shop, tmp_path):
    source = shop(catalog_item=[make_item(n, n) for n in range(50)])
    options = {"offsets": [1], "features": ["sales"], "output": str(tmp_path)}
    assert collect_tuples(feature_history(spark, source, **options), "sku") == [
        (n,) for n in range(50)
    ]
    part_files = list(tmp_path.glob("feature_history/snapshot_date=2024-06-30/part-*"))
    assert len(part_files) == get_partition_count(spark)
