"""Tests for demand forests: holdout accuracy, split selection and model persistence."""

from datetime import date

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, getbit, lit

from tests.comparison import collect_tuples, run_reference_query
from tests.shops import make_item, make_sale
from tillcast.datasets.imputation import impute_target
from tillcast.datasets.splits import Splits
from tillcast.features.registry import Recipe
from tillcast.functions.literals import create_local_df
from tillcast.models import median_forest
from tillcast.models.calibration import demand_calibration
from tillcast.models.demand import DemandModel, ForestSettings
from tillcast.models.median_forest import (
    MedianForest,
    find_best_split,
    label_histograms,
)
from tillcast.models.training import (
    Trial,
    absolute_error_forest,
    demand_model_train,
    selected_feature_training,
    sku_error_table,
)
from tillcast.models.validation import (
    demand_model_backtest,
    demand_model_tuning,
    feature_importance,
)
from tillcast.pricing.optimal import price_sweep
from tillcast.snapshots import DEFAULT_RUN_DAY


def test_training_with_empty_offsets_is_noop(spark, small_shop, tmp_path):
    assert demand_model_train(
        spark, small_shop, offsets=[], output=str(tmp_path)
    ).isEmpty()
    assert not list(tmp_path.iterdir())


def test_training_without_sales_raises(spark, shop):
    with pytest.raises(ValueError, match="nothing sold"):
        sku_error_table(spark, shop(catalog_item=[make_item(1, 10)]))


def test_drops_feature_that_is_all_null_in_test_set(trial):
    null_views_df = trial.splits.test.withColumn("views_qty", lit(None).cast("long"))
    fitted_model = Trial.prepare(Splits(trial.splits.train, null_views_df)).fit(
        ForestSettings(1, 1), 0
    )
    assert len(fitted_model.medians) == 19
    assert "views_qty" not in fitted_model.medians


def test_error_table_reports_mae_per_test_sku(spark, medium_shop, trial, model):
    pdf = trial.predict_test(model).toArrow().to_pandas()
    expected = (pdf.sales - pdf.prediction).abs().groupby(pdf.sku).mean().to_dict()
    errors_df = sku_error_table(spark, medium_shop)
    assert dict(collect_tuples(errors_df, "sku", "mae")) == pytest.approx(expected)


def test_backtest_folds_train_only_on_earlier_dates(spark, medium_shop, trial):
    folds = demand_model_backtest(spark, medium_shop, test_offsets=[22, 1]).collect()
    assert [fold.test_date for fold in folds] == [date(2024, 6, 9), date(2024, 6, 30)]
    for fold in folds:
        train_df = trial.splits.train.where(col("snapshot_date") < fold.test_date)
        assert fold.train_rows == train_df.count()
        assert fold.mae < 0.7 * fold.constant_mae


def test_tuning_selects_lowest_validation_error(spark, medium_shop, trial):
    results = demand_model_tuning(
        spark, medium_shop, depths=[1, 6], tree_counts=[5]
    ).collect()
    (best,) = (row for row in results if row.is_best)
    assert best.mae == min(row.mae for row in results) < best.constant_mae
    assert (
        best.train_rows
        == trial.splits.train.where("snapshot_date <= '2024-06-22'").count()
    )


def test_permutation_importance_is_positive_for_clicks_and_zero_for_constants(
    spark, medium_shop, trial
):
    rows = feature_importance(spark, medium_shop).collect()
    mae_increase = {row.feature_name: row.mae_increase for row in rows}
    assert [row.row_count for row in rows] == [trial.splits.test.count()] * 20
    assert mae_increase["day_of_week"] == 0
    assert mae_increase["views_qty"] + mae_increase["cart_qty"] > 0.05


def absolute_deviation(values):
    return np.abs(values - np.median(values)).sum() if len(values) else 0


BINS = st.integers(0, 3)


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(BINS, BINS, st.sampled_from([-2, 0, 1, 2, 90])), min_size=1))
def test_histogram_split_matches_brute_force_optimum(samples):
    *bins, sales = np.array(samples).T
    labels, label_index = np.unique(sales, return_inverse=True)
    counts = np.zeros((2, 4, len(labels)), dtype=int)
    for feature, column in enumerate(bins):
        np.add.at(counts[feature], (column, label_index), 1)

    def split_sales(feature, threshold):
        return sales[bins[feature] <= threshold], sales[bins[feature] > threshold]

    min_loss = min(
        sum(map(absolute_deviation, split_sales(feature, threshold)))
        for feature in (0, 1)
        for threshold in range(4)
    )
    node = find_best_split(labels, counts)
    leaves = split_sales(node["input"], node["bin"]) if "input" in node else [sales]
    assert sum(map(absolute_deviation, leaves)) == min_loss
    assert node.get("side_medians", [node["median"]]) == [
        np.median(leaf) for leaf in leaves
    ]


def test_median_forest_is_robust_to_outliers_before_and_after_reload(spark, tmp_path):
    def get_typical_sales(x, y):
        return 5 * (x > 2) + 2 * (y > 0)

    grid = [(x, y) for x in range(6) for y in range(2)]
    rows = [
        (n, [float(x), 7.0, float(y)], 500 if n % 11 == 0 else get_typical_sales(x, y))
        for n, (x, y) in enumerate(grid * 60)
    ]
    train_df = create_local_df(
        spark, rows, "case_id bigint, inputs array<double>, label bigint"
    )
    fitted_forest = MedianForest.fit(train_df, tree_count=4, max_depth=4, seed=0)
    fitted_forest.save(spark, str(tmp_path))
    for forest in (fitted_forest, MedianForest.load(spark, str(tmp_path))):
        predictions_df = (
            forest.predict(train_df).select("inputs", "prediction").distinct()
        )
        assert collect_tuples(predictions_df) == [
            ([x, 7, y], get_typical_sales(x, y)) for x, y in grid
        ]


def test_absolute_error_forest_beats_mean_baseline_on_test_set(
    spark, medium_shop, trial
):
    pdf = absolute_error_forest(spark, medium_shop).toArrow().to_pandas()
    mean_sales, max_sales = (
        impute_target(trial.splits.train).agg(avg("sales"), F.max("sales")).first()
    )
    doubled_tree_sums = 2 * pdf.tree_count * pdf.predicted_sales
    assert len(pdf) == trial.splits.test.count()
    assert pdf.predicted_sales.between(0, max_sales).all()
    assert np.allclose(doubled_tree_sums, doubled_tree_sums.round())
    assert (pdf.sales - pdf.predicted_sales).abs().mean() < 0.5 * (
        pdf.sales - mean_sales
    ).abs().mean()


def test_deep_trees_with_high_cardinality_labels_build_one_histogram_per_label(
    spark, monkeypatch
):
    root_rows = []

    def spy_label_histograms(df, forest, thresholds, first_open):
        histograms_df = label_histograms(df, forest, thresholds, first_open)
        if first_open == 0:
            root_rows.extend(collect_tuples(histograms_df, "node", "label"))
        return histograms_df

    monkeypatch.setattr(median_forest, "label_histograms", spy_label_histograms)
    monkeypatch.setattr(median_forest, "_HISTOGRAMS_IN_MEMORY", 100)
    label = col("id") % 1_500
    bits = array(*(getbit(label, lit(bit)).cast("double") for bit in range(11)))
    train_df = spark.range(0, 30_000, numPartitions=5).select(
        col("id").alias("case_id"), bits.alias("inputs"), label.alias("label")
    )
    forest = MedianForest.fit(train_df, tree_count=1, max_depth=12, seed=0)
    assert root_rows == [(0, value) for value in range(1_500)]
    assert forest.predict(train_df).where("prediction != label").isEmpty()


def test_backtest_reports_fold_without_prior_sales(spark, shop):
    source = shop(
        catalog_item=[make_item(1, 10), make_item(2, 20)],
        order_event=[make_sale(1, 1, "2024-06-27 12:00", qty=4)],
    )
    folds_df = demand_model_backtest(
        spark, source, offsets=range(2, 9), test_offsets=[4, 1]
    )
    untrained_fold, trained_fold = collect_tuples(folds_df)
    assert untrained_fold == (date(2024, 6, 27), 0, 2, None, None, 2.0)
    assert (trained_fold[1], trained_fold[4], trained_fold[5]) == (2, 2.0, 0.5)


def test_training_rows_are_deduplicated_per_feature_set(spark, small_shop, tmp_path):
    options = {"forest": ForestSettings(2, 2), "output": str(tmp_path)}
    report_df = selected_feature_training(
        spark, small_shop, feature_sets=["price_size"], **options
    )
    feature_config = Recipe(["prices", "sizes"])
    reference_pdf = (
        run_reference_query(small_shop, "feature_history")
        .select(feature_config.schema.names)
        .to_pandas()
        .drop_duplicates()
    )
    *train_groups, (_, test_sales) = reference_pdf.groupby("snapshot_date").sales
    sampled_count = sum(
        (sales > 0).sum() + min((sales > 0).sum(), sales.isna().sum())
        for _, sales in train_groups
    )
    assert collect_tuples(
        report_df, "segment", "input_count", "train_rows", "row_count"
    ) == [
        ("positive", 8, sampled_count, (test_sales > 0).sum()),
        ("zero", 8, sampled_count, (test_sales.fillna(0) == 0).sum()),
    ]
    assert (
        Splits.read_csv(
            spark, f"{tmp_path}/price_size", DEFAULT_RUN_DAY, feature_config
        ).train.count()
        == sampled_count
    )
    with pytest.raises(ValueError, match="colour"):
        selected_feature_training(spark, small_shop, feature_sets=["sizes+colour"])


def test_scoring_uses_feature_config_of_saved_model(spark, shop, tmp_path):
    orders = [make_sale(day, 1, f"2024-06-{day}") for day in range(20, 31)]
    source = shop(
        catalog_item=[make_item(1, 10), make_item(2, 20)],
        order_event=orders,
        scoring_sku=[{"sku": 10}],
    )
    options = {"features": ["sales_n"], "span": 3, "calendar_days": True}
    demand_model_train(spark, source, offsets=[2, 3], output=str(tmp_path), **options)
    assert DemandModel.load(spark, str(tmp_path), DEFAULT_RUN_DAY).recipe == Recipe(
        **options
    )
    sweep_df = price_sweep(spark, source, model=str(tmp_path))
    assert "views_qty" not in sweep_df.columns
    assert set(collect_tuples(sweep_df, "sales_n")) == {(3,)}


def test_calibration_matches_isotonic_regression_and_is_saved(
    spark, small_shop, tmp_path
):
    result_df = demand_calibration(
        spark, small_shop, forest=ForestSettings(3, 4), output=str(tmp_path)
    )
    pdf = result_df.toPandas().sort_values("raw_sales")
    assert pdf.snapshot_date.nunique() == 8 and pdf.notna().all(axis=None)
    assert pdf.calibrated_sales.is_monotonic_increasing
    fit_pdf = pdf[pdf.snapshot_date < date(2024, 6, 30)]
    pools = []
    for _, sales in fit_pdf.groupby(fit_pdf.raw_sales.round(10)).sales:
        pools.append(sales.to_numpy())
        while len(pools) > 1 and pools[-2].mean() > pools[-1].mean():
            pools[-2:] = [np.concatenate(pools[-2:])]
    min_sse = sum(len(pool) * pool.var() for pool in pools)
    assert ((fit_pdf.sales - fit_pdf.calibrated_sales) ** 2).sum() == pytest.approx(
        min_sse
    )
    assert fit_pdf.calibrated_sales.sum() == pytest.approx(fit_pdf.sales.sum())
    saved_calibration = DemandModel.load(
        spark, str(tmp_path), DEFAULT_RUN_DAY
    ).calibration
    assert result_df.where(
        saved_calibration(col("raw_sales")) != col("calibrated_sales")
    ).isEmpty()


def test_median_forest_is_independent_of_partitioning_and_block_size(
    spark, monkeypatch
):
    train_df = spark.range(2_000).selectExpr(
        "id AS case_id",
        "array(id % 7 / 3, id % 101 / 9) AS inputs",
        "id % 7 + id % 101 AS label",
    )
    single_block_forest = MedianForest.fit(
        train_df.coalesce(1), tree_count=2, max_depth=3, seed=1
    )
    monkeypatch.setattr(median_forest, "BLOCK_ROWS", 100)
    multi_block_forest = MedianForest.fit(
        train_df.repartition(7), tree_count=2, max_depth=3, seed=1
    )
    assert len(single_block_forest.median) == 30
    np.testing.assert_equal(vars(multi_block_forest), vars(single_block_forest))
