"""Tests for negative downsampling, CSV export and imputation."""

import math
from datetime import date

import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name

from tests.comparison import assert_same_rows, collect_tuples, run_reference_query
from tests.shops import make_item, make_sale
from tillcast.datasets.balance import (
    InsufficientNegativesError,
    downsample_negatives,
    balanced_training_set,
    build_sampled_features,
)
from tillcast.datasets.imputation import (
    impute_inputs,
    impute_with_modes,
    compute_medians_by_group,
)
from tillcast.datasets.quality import feature_drift
from tillcast.datasets.splits import train_test_export
from tillcast.features.registry import FEATURE_SCHEMA
from tillcast.functions.literals import create_local_df
from tillcast.snapshots import Snapshots
from tillcast.sources.tables import open_sources


def make_feature_rows(spark, sales_by_day):
    """Build a feature DataFrame for June with only the date, SKU and sales populated."""
    rows = [
        (date(2024, 6, day), sku, sales)
        for day, daily_sales in sales_by_day.items()
        for sku, sales in enumerate(daily_sales)
    ]
    sales_df = create_local_df(
        spark, rows, "snapshot_date date, sku bigint, sales bigint"
    )
    return sales_df.to(FEATURE_SCHEMA)


def test_downsampling_balances_classes_per_date_and_reports_shortfalls(spark, caplog):
    features_df = make_feature_rows(
        spark,
        {
            1: [3] * 700 + [None] * 9000 + [0, -1],
            2: [1, 1, 1, None],
            3: [None, 0],
            4: [2],
        },
    )
    counts_df = (
        downsample_negatives(features_df)
        .groupBy(F.day("snapshot_date").alias("day"), "sales")
        .count()
    )
    assert collect_tuples(counts_df) == [
        (1, None, 700),
        (1, 3, 700),
        (2, None, 1),
        (2, 1, 3),
        (4, 2, 1),
    ]
    assert (
        "2024-06-02 has 1 for 3 sellers, 2024-06-04 has 0 for 1 sellers" in caplog.text
    )
    with pytest.raises(InsufficientNegativesError):
        downsample_negatives(features_df, strict=True)


def test_downsampling_is_uniform_independent_by_date_and_deterministic(spark):
    features_df = make_feature_rows(
        spark, dict.fromkeys([1, 2], [None] * 4000 + [1] * 1000)
    )

    def sample_negative_skus(df, seed):
        negatives = collect_tuples(
            downsample_negatives(df, seed).filter("sales IS NULL"),
            "snapshot_date",
            "sku",
        )
        return [
            {sku for snapshot_date, sku in negatives if snapshot_date.day == day}
            for day in (1, 2)
        ]

    day1_skus, day2_skus = sample_negative_skus(features_df, seed=1)
    assert [day1_skus, day2_skus] == sample_negative_skus(
        features_df.repartition(7, "sku"), seed=1
    )
    assert sum(sku < 2000 for sku in day1_skus) == pytest.approx(
        500, abs=4 * math.sqrt(500)
    )
    for other_skus in (day2_skus, sample_negative_skus(features_df, seed=2)[0]):
        assert len(day1_skus & other_skus) == pytest.approx(250, abs=4 * math.sqrt(250))


def test_exported_splits_match_feature_history_and_balanced_sample(
    spark, awkward_shop, tmp_path
):
    train_test_export(spark, awkward_shop, offsets=[2, 3], seed=1, output=str(tmp_path))
    exported_df = train_test_export(spark, awkward_shop, output=str(tmp_path))
    train_df, test_df = (
        exported_df.filter(col("split_name") == name).drop("split_name")
        for name in ("train", "test")
    )
    history = run_reference_query(awkward_shop, "feature_history")
    is_test = pc.field(0) == date(2024, 6, 30)
    assert_same_rows(test_df, history.filter(is_test))
    assert_same_rows(
        train_df.filter("sales > 0"), history.filter(~is_test & (pc.field("sales") > 0))
    )
    assert_same_rows(train_df, balanced_training_set(spark, awkward_shop))
    part_file = next(tmp_path.glob("2024-07-01train.csv/part-*"))
    assert part_file.read_text().splitlines()[0] == ",".join(FEATURE_SCHEMA.names)


def test_rejects_training_offsets_that_include_test_day(spark, small_shop):
    with pytest.raises(ValueError, match="test day"):
        train_test_export(spark, small_shop, offsets=[1, 2])


def test_imputation_preserves_fractional_medians_and_all_null_columns(spark):
    features_df = make_feature_rows(spark, {1: [1, 2, None]}).withColumn(
        "cart_qty", col("sales")
    )
    medians = compute_medians_by_group(features_df, "snapshot_date")[date(2024, 6, 1)]
    imputed = collect_tuples(
        impute_inputs(features_df, medians), "cart_qty", "views_qty"
    )
    assert imputed == [(1.0, None), (1.5, None), (2.0, None)]


def test_mode_imputation_breaks_ties_by_smallest_value(spark):
    df = create_local_df(
        spark, [("b", None), ("Z", None), (None, None)], "name string, empty string"
    )
    assert collect_tuples(impute_with_modes(df, df.columns)) == [
        ("Z", None),
        ("Z", None),
        ("b", None),
    ]


def test_drift_reports_every_feature_for_empty_input(spark, shop):
    drift_df = feature_drift(spark, shop()).drop("feature_name")
    assert collect_tuples(drift_df) == [(0, 0, None, None, None)] * 21


def test_training_date_can_also_be_returned_unsampled(spark, shop):
    source = shop(
        catalog_item=[make_item(n, n) for n in range(20)],
        order_event=[make_sale(1, 1, "2024-06-29 12:00")],
    )
    sources = open_sources(spark, source)
    train_snapshots = Snapshots(offsets=[2, 3])
    sampled_df, unsampled_df = build_sampled_features(
        sources, ["sales"], train_snapshots, seed=1, whole_offsets=[2]
    )
    assert sampled_df.count() == 2
    assert collect_tuples(unsampled_df, "snapshot_date", "sku") == [
        (date(2024, 6, 29), n) for n in range(20)
    ]


def test_stores_test_day_separately_from_sampled_rows(spark, shop):
    orders = [make_sale(n, n, f"2024-06-{28 + n % 3} 12:00") for n in range(9)]
    source = shop(catalog_item=[make_item(n, n) for n in range(20)], order_event=orders)
    sources = open_sources(spark, source)
    train_snapshots = Snapshots(offsets=[2, 3])
    sampled_df, unsampled_df = build_sampled_features(
        sources, ["sales"], train_snapshots, seed=1, whole_offsets=[1]
    )
    files = [
        path for (path,) in unsampled_df.select(input_file_name()).distinct().collect()
    ]
    assert spark.read.parquet(*files).count() == unsampled_df.count() == 20
    assert sampled_df.count() == 12
