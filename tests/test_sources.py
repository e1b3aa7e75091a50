"""Tests for schema validation, catalog sources and the database extract."""

from datetime import date

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_same_rows, collect_tuples, run_reference_query
from tests.shops import make_click
from tillcast.features.matrix import build_feature_matrix
from tillcast.features.prices import web_price_history
from tillcast.snapshots import Snapshots
from tillcast.sources.dated import DatePartitionedExtract
from tillcast.sources.schemas import SchemaError
from tillcast.sources.tables import Sources
from tillcast.sources.validation import source_validation


def test_schema_error_lists_all_missing_and_mistyped_columns(spark, shop):
    source = shop()
    pq.write_table(
        pa.table({"sku": ["7"], "extra": [1]}), f"{source}/nav_category.parquet"
    )
    expected_message = "nav_category.sku is string, not bigint; nav_category.nav_category_id is missing"
    with pytest.raises(SchemaError, match=expected_message):
        source_validation(spark, source)


def test_validation_reports_zero_counts_for_empty_tables(spark, shop):
    report_df = source_validation(spark, shop()).filter("table_name <> 'item_type'")
    assert [row[2:] for row in report_df.collect()] == [(0, 0, 0, 0)] * 8


def test_jobs_can_read_catalog_tables(spark, small_shop):
    spark.read.parquet(f"{small_shop}/item_history.parquet").createGlobalTempView(
        "item_history"
    )
    result_df = web_price_history(spark, Sources.from_catalog(spark, "global_temp"))
    assert_same_rows(result_df, run_reference_query(small_shop, "web_price_history"))


def test_date_partitioned_extract_yields_same_features_as_source(
    spark, awkward_shop, tmp_path, interrupt
):
    extract = DatePartitionedExtract(
        Sources.from_folder(spark, awkward_shop), str(tmp_path)
    )
    interrupt(DatePartitionedExtract, "_pull_events", call=2, after=True)
    with pytest.raises(InterruptedError):
        extract.pull(Snapshots(offsets=[2]))
    extracted = extract.pull(Snapshots(offsets=[3]))
    snapshots = Snapshots(offsets=[2, 3])
    expected = run_reference_query(awkward_shop, "feature_history").filter(
        pc.field("snapshot_date").isin(snapshots.dates)
    )
    assert_same_rows(build_feature_matrix(spark, extracted, snapshots), expected)
    assert collect_tuples(extracted["click_event"].select("event_date").distinct()) == [
        (day,) for day in snapshots.dates
    ]


def test_reextracting_a_date_adds_late_arriving_rows_once(spark, shop, tmp_path):
    clicks = [make_click("10", "2024-06-30 08:00")] * 2 + [
        make_click("10", "2024-06-29")
    ]
    for count in (1, 3):
        sources = Sources.from_folder(spark, shop(click_event=clicks[:count]))
        extracted = DatePartitionedExtract(sources, str(tmp_path)).pull(
            Snapshots(offsets=[1])
        )
    assert (
        collect_tuples(extracted["click_event"], "event_date")
        == [(date(2024, 6, 30),)] * 2
    )
    assert extracted["order_event"].isEmpty()
