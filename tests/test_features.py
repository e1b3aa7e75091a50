"""Tests for feature logic on hand-built data and for feature matrix options."""

import re
import re
from datetime import date

import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.comparison import (
    assert_same_rows,
    physical_plan,
    collect_tuples,
    run_reference_query,
)
from tests.shops import make_click, make_item, make_sale, make_price_record
from tillcast.features import matrix
from tillcast.features.clicks import click_feature_matrix
from tillcast.features.matrix import (
    build_feature_matrix,
    scoring_feature_matrix,
    selected_feature_matrix,
    warehouse_feature_matrix,
)
from tillcast.features.narrow import build_feature_table
from tillcast.features.prices import (
    price_asof,
    trailing_avg_discount,
    web_price_history,
)
from tillcast.features.registry import FEATURE_SCHEMA
from tillcast.features.sales import SALES_COLUMNS
from tillcast.snapshots import Snapshots


@pytest.mark.parametrize(
    ("closed", "sums"), [(True, (6, 48, 112, 112, 240)), (False, (4, 32, 96, 96, 224))]
)
def test_sales_window_boundaries_across_leap_day(spark, shop, closed, sums):
    timestamps = [
        "2024-03-04 00:00:00.000001",
        "2024-03-04 00:00",
        "2024-03-03 00:00",
        "2024-03-02 00:00:00.000001",
        "2024-03-02 00:00",
        "2024-02-29 00:00",
        "2024-02-28 23:59:59.999999",
        "2024-02-23 00:00",
        "2024-02-22 23:59:59.999999",
    ]
    orders = [make_sale(n, 1, ts, qty=2**n) for n, ts in enumerate(timestamps)]
    source = shop(catalog_item=[make_item(1, 10)], order_event=orders)
    snapshots = Snapshots(date(2024, 3, 5), [2], span=2, closed_days=closed)
    features_df = build_feature_matrix(spark, source, snapshots, SALES_COLUMNS)
    assert collect_tuples(features_df) == [(date(2024, 3, 3), 10, *sums)]


def test_web_price_applies_discount_and_special_price_rules(spark, shop):
    cases = [
        ({"item_discount": 10.0, "virtual_discount": 50.0}, 90.0),
        ({"item_discount": 0.0, "virtual_discount": 50.0}, 50.0),
        ({"special_price": 0.0}, 100.0),
        (
            {
                "special_price": 80.0,
                "discount_on_special_price": 0,
                "item_discount": 10.0,
            },
            80.0,
        ),
        (
            {
                "special_price": 80.0,
                "discount_on_special_price": 1,
                "item_discount": 10.0,
            },
            72.0,
        ),
        ({"special_price": 80.0}, None),
    ]
    history = [
        make_price_record(n, 1, "2024-06-01", 100.0, **case)
        for n, (case, _) in enumerate(cases)
    ]
    prices = collect_tuples(
        web_price_history(spark, shop(item_history=history)), "history_id", "web_price"
    )
    assert prices == [(n, expected) for n, (_, expected) in enumerate(cases)]


def test_price_asof_applies_corrections_and_deduplicates_prices_per_sku(spark, shop):
    history = [
        make_price_record(1, 1, "2020-01-01", 5.0),
        make_price_record(2, 2, "2024-06-28", 9.0),
        make_price_record(3, 2, "2024-06-28", 5.0),
        make_price_record(4, 2, "2024-06-29 00:00:00.000001", 7.0),
    ]
    source = shop(
        catalog_item=[make_item(1, 10), make_item(2, 10)], item_history=history
    )
    prices = collect_tuples(
        price_asof(spark, source, offsets=[1, 2]), "snapshot_date", "web_price"
    )
    assert prices == [
        (date(2024, 6, 29), 5.0),
        (date(2024, 6, 30), 5.0),
        (date(2024, 6, 30), 7.0),
    ]


def test_trailing_avg_discount_is_time_weighted(spark, shop):
    history = [
        make_price_record(1, 1, "2024-06-27 12:00", 5.0, item_discount=10.0),
        make_price_record(2, 1, "2024-06-28 12:00", 5.0, item_discount=40.0),
    ]
    discounts_df = trailing_avg_discount(
        spark, shop(item_history=history), offsets=[1], span=3
    )
    assert collect_tuples(discounts_df) == [(date(2024, 6, 30), 1, 1.5, 20.0)]


def test_click_features_preserve_key_precision_and_handle_empty_dates(spark, shop):
    # Synthetic tracker object IDs: valid integer formats first, then invalid values.
    valid_keys = [
        "12",
        " +012\n",
        "0" * 30 + "12",
        str(2**53 + 1),
        str(2**63 - 2),
        str(-(2**63)),
    ]
    invalid_keys = [
        None,
        "",
        "12.0",
        "1e3",
        "１２",
        "12 ",
        "12\x0b",
        str(2**63 - 1),
        str(2**63),
    ]
    source = shop(
        click_event=[
            make_click(raw_key, "2024-06-30") for raw_key in valid_keys + invalid_keys
        ]
    )
    views = collect_tuples(click_feature_matrix(spark, source), "sku", "views_qty")
    assert views == [(-(2**63), 1), (12, 3), (2**53 + 1, 1), (2**63 - 2, 1)]
    assert click_feature_matrix(spark, source, dates=[date(2024, 6, 1)]).isEmpty()


@pytest.mark.parametrize("items_per_lane", [1, matrix.ITEMS_PER_LANE])
def test_non_contiguous_snapshots_match_full_history(
    spark, awkward_shop, monkeypatch, items_per_lane
):
    monkeypatch.setattr(matrix, "ITEMS_PER_LANE", items_per_lane)
    snapshots = Snapshots(offsets=[40, 2, 5, 5, 6])
    history = run_reference_query(awkward_shop, "feature_history")
    features_df = build_feature_matrix(spark, awkward_shop, snapshots)
    assert features_df.schema.simpleString() == FEATURE_SCHEMA.simpleString()
    assert_same_rows(
        features_df, history.filter(pc.field("snapshot_date").isin(snapshots.dates))
    )


def test_skewed_sku_is_spread_across_partitions_without_shuffling_on_date(
    spark, shop, session_settings
):
    session_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "16",
        }
    )
    source = shop(
        catalog_item=[
            make_item(n, 10 if n else 20, width_cm=float(n % 50)) for n in range(1001)
        ],
        item_history=[
            make_price_record(n, n, "2024-01-01", 1.0 + n) for n in range(41)
        ],
    )
    features_df = build_feature_matrix(
        spark, source, Snapshots(offsets=[1]), ["prices", "sizes"]
    )
    assert not re.search(
        r"hashpartitioning\([^)]*snapshot_date", physical_plan(features_df)
    )
    partition_counts_df = features_df.groupBy("sku", spark_partition_id()).count()
    *skewed, unskewed = collect_tuples(partition_counts_df, "sku", "count")
    assert unskewed == (20, 1)
    assert (
        sum(count for _, count in skewed)
        == 50 * 40
        > 2 * max(count for _, count in skewed)
    )


def test_sku_without_events_is_retained(spark, shop):
    source = shop(
        catalog_item=[make_item(1, 10), make_item(2, 20, free_qty=0)],
        scoring_sku=[{"sku": 30}],
    )
    (row,) = warehouse_feature_matrix(
        spark, source, run_day=date(2024, 7, 7), offset=3
    ).collect()
    assert {name: v for name, v in row.asDict().items() if v is not None} == {
        "sku": 10,
        "day_of_week": 7,
    }
    assert collect_tuples(scoring_feature_matrix(spark, source), "sku") == [(30,)]
    assert collect_tuples(
        scoring_feature_matrix(spark, source, base="training"), "sku"
    ) == [(10,)]


def test_feature_selection_skips_unused_sources_and_preserves_column_order(
    spark, small_shop
):
    features_df = selected_feature_matrix(
        spark, small_shop, features=["cart_qty", "sales_2n"]
    )
    assert features_df.columns == ["sku", "sales_2n", "cart_qty"]
    assert not any("item_history" in path for path in features_df.inputFiles())


def test_event_tables_are_scanned_once_with_date_predicate_pushdown(spark, small_shop):
    plan = physical_plan(build_feature_matrix(spark, small_shop, Snapshots()))
    pushed_filters = re.findall(r"PushedFilters: .*", plan)
    for time_col in ("event_time", "moment", "price_time", "event_date"):
        assert (
            sum(f"LessThanOrEqual({time_col}," in filters for filters in pushed_filters)
            == 1
        )
    assert "loaded_at" not in plan


def test_single_feature_table_matches_reference(spark, small_shop):
    prices_df = build_feature_table(spark, small_shop, "prices", Snapshots())
    assert_same_rows(prices_df, run_reference_query(small_shop, "price_asof"))


def test_rejects_unknown_features_and_bases(spark, small_shop):
    with pytest.raises(ValueError, match="colour"):
        selected_feature_matrix(spark, small_shop, features=["sales", "colour"])
    with pytest.raises(ValueError, match="colour"):
        build_feature_table(spark, small_shop, "colour", Snapshots())
    with pytest.raises(ValueError, match="everything"):
        scoring_feature_matrix(spark, small_shop, base="everything")


@pytest.mark.parametrize(
    "options", [{"offsets": []}, {"offsets": [-1, 3]}, {"span": 0}]
)
def test_rejects_invalid_snapshot_options(options):
    with pytest.raises(ValueError):
        Snapshots(**options)


def test_dates_are_exploded_after_joins_and_unpriced_dates_are_retained(spark, shop):
    source = shop(
        catalog_item=[make_item(1, 10), make_item(2, 10), make_item(3, 20)],
        item_history=[
            make_price_record(1, 1, "2024-06-29", 5.0),
            make_price_record(2, 2, "2024-06-30", 7.0),
        ],
        order_event=[
            make_sale(1, 1, "2024-06-28 12:00", qty=2),
            make_sale(2, 2, "2024-06-30 12:00"),
        ],
    )
    features_df = build_feature_matrix(
        spark, source, Snapshots(offsets=[1, 2, 3]), ["sales", "prices", "sizes"]
    )
    assert not re.search(
        "Join|Sort|Exchange", physical_plan(features_df).partition("Generate")[0]
    )
    assert collect_tuples(
        features_df.selectExpr("sku", "day(snapshot_date) AS day", "web_price", "sales")
    ) == [
        (10, 28, None, 2),
        (10, 29, 5.0, None),
        (10, 30, 5.0, 1),
        (10, 30, 7.0, 1),
        *((20, day, None, None) for day in (28, 29, 30)),
    ]
