"""Models trained on daily per-SKU time series."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    datediff,
    exp,
    greatest,
    lag,
    least,
    lit,
    log,
    log1p,
    weekday,
    zeroifnull,
)

from tillcast.features.panel import PANEL_KEY, Panel
from tillcast.functions.literals import create_local_df
from tillcast.functions.prices import is_cheaper
from tillcast.operators.regression import (
    fit_least_absolute_error,
    fit_ridge_by_group,
    linear_prediction,
)
from tillcast.operators.skew import salted_join
from tillcast.session import with_setting
from tillcast.snapshots import DEFAULT_RUN_DAY, HISTORY_DAYS
from tillcast.sources.tables import Source
from tillcast.storage.workspace import as_table

WEEK, MONTH = 7, 28

# Keeps the regression solvable for product types with few or constant rows; negligible otherwise.
RIDGE_PENALTY = 1.0

CASES_PER_TASK = 1_000_000


def median_demand_regression(
    spark: SparkSession,
    source: Source,
    *,
    run_day: date = DEFAULT_RUN_DAY,
    days: int = HISTORY_DAYS,
) -> DataFrame:
    """Fit a linear model of next week's units that minimises the mean absolute error.

    Features are a SKU's units in the past week and month, and its views and cart additions in the
    past week. Each day with a full month of history and a full target week is a training example.
    """
    panel = Panel(spark, source, run_day, days)
    features = {
        "week": _trailing_sum("units", WEEK),
        "month": _trailing_sum("units", MONTH),
        "views": _trailing_sum("views_qty", WEEK),
        "cart": _trailing_sum("cart_qty", WEEK),
    }
    next_week_units = F.sum("units").over(
        _sku_date_window().rowsBetween(Window.currentRow, WEEK - 1)
    )
    is_fully_observed = col("snapshot_date").between(
        panel.snapshots.first + timedelta(MONTH),
        panel.snapshots.last - timedelta(WEEK - 1),
    )
    # Most examples are repeated small counts, so deduplicate them and keep their frequency.
    examples_df = as_table(
        _with_running_totals(
            panel.grid(panel.units(), panel.clicks()), "units", "views_qty", "cart_qty"
        )
        .withColumns({**features, "next_week": next_week_units})
        .filter(is_fully_observed)
        .groupBy(*features, "next_week")
        .count()
    )
    example_count = examples_df.agg(zeroifnull(F.sum("count"))).first()[0]
    weights, mae = [None] * (1 + len(features)), None
    if example_count:
        weights, mae = fit_least_absolute_error(
            examples_df, list(features), "next_week"
        )
    weight_columns = ", ".join(f"{name}_weight double" for name in features)
    schema = f"case_count bigint, intercept double, {weight_columns}, mae double"
    return create_local_df(spark, [(example_count, *weights, mae)], schema)


def sale_probability_model(
    spark: SparkSession,
    source: Source,
    *,
    run_day: date = DEFAULT_RUN_DAY,
    days: int = HISTORY_DAYS,
    test_days: int = WEEK,
) -> DataFrame:
    """Predict each SKU's daily probability of a sale from features known at the start of the day.

    Trains a logistic regression on the earlier days and scores the last `test_days`.
    """
    panel = Panel(spark, source, run_day, days)
    features = _start_of_day_features(panel)
    features_df = (
        _build_daily_rows(panel)
        .withColumns(features)
        .select(*PANEL_KEY, "sold", *features)
    )
    examples_df = as_table(features_df, maxRecordsPerFile=str(CASES_PER_TASK))
    is_test = col("snapshot_date") > panel.snapshots.last - timedelta(test_days)
    log_odds = linear_prediction(
        _fit_logistic_regression(examples_df.filter(~is_test), list(features)), features
    )
    return examples_df.filter(is_test).select(
        *PANEL_KEY,
        col("sold").cast("boolean"),
        (1 / (1 + exp(-log_odds))).alias("sale_probability"),
    )


def per_type_demand_models(
    spark: SparkSession,
    source: Source,
    *,
    run_day: date = DEFAULT_RUN_DAY,
    days: int = HISTORY_DAYS,
    test_days: int = WEEK,
) -> DataFrame:
    """Fit a separate regression of daily units for each product type, and report its error.

    All types are fitted in a single pass regardless of skew, and forecasts are clipped at zero.
    MAE on the last `test_days` is reported alongside a baseline: the type's mean training units.
    """
    panel = Panel(spark, source, run_day, days)
    elapsed_days = _elapsed_days(panel)
    features = {
        "views": col("views_qty"),
        "carts": col("cart_qty"),
        "week_rate": _trailing_sum("units", WEEK) / least(elapsed_days, lit(WEEK)),
        "overall_rate": col("units_so_far") / elapsed_days,
    }
    features_df = _with_running_totals(
        panel.grid(panel.units(), panel.clicks()), "units"
    ).withColumns(features)
    examples_df = as_table(
        features_df.select(*PANEL_KEY, "units", *features).join(panel.skus(), "sku")
    )
    is_test = col("snapshot_date") > panel.snapshots.last - timedelta(test_days)
    models_df = fit_ridge_by_group(
        examples_df.filter(~is_test), "type_id", list(features), "units", RIDGE_PENALTY
    )
    forecast = greatest(linear_prediction(col("weights"), features), lit(0.0))
    return (
        salted_join(examples_df.filter(is_test), models_df, ["type_id"])
        .groupBy("type_id")
        .agg(
            F.max("case_count").alias("train_rows"),
            F.count("*").alias("test_rows"),
            avg(F.abs(col("units") - forecast)).alias("mae"),
            avg(F.abs(col("units") - col("mean_target"))).alias("constant_mae"),
        )
    )


def _fit_logistic_regression(
    train_df: DataFrame, feature_cols: list[str]
) -> list[float]:
    """Return the intercept and coefficients for the log odds of `sold`; zeros for empty input."""
    spark = train_df.sparkSession
    row_count = train_df.count()
    if row_count == 0:
        return [0.0] * (1 + len(feature_cols))
    vectors_df = train_df.withColumn("features", array_to_vector(array(*feature_cols)))
    # Rows are much larger in memory than on disk, so partition the scan by row count.
    num_partitions = max(
        row_count // CASES_PER_TASK + 1, spark.sparkContext.defaultParallelism
    )
    with with_setting(spark, "spark.sql.files.minPartitionNum", str(num_partitions)):
        model = LogisticRegression(labelCol="sold", regParam=1e-4, tol=1e-4).fit(
            vectors_df
        )
    return [model.intercept, *model.coefficients.toArray().tolist()]


def _build_daily_rows(panel: Panel) -> DataFrame:
    labelled_df = panel.whole().withColumn("sold", (col("units") > 0).cast("int"))
    return _with_running_totals(labelled_df, "sold", "views_qty", "cart_qty")


def _start_of_day_features(panel: Panel) -> dict[str, Column]:
    """Build features using only prior days, plus the current day's price and weekday.

    Rates are smoothed with pseudocounts for a typical SKU to avoid extreme values on early days.
    """
    elapsed_days = _elapsed_days(panel)
    log_price = log("web_price")
    is_undercut = is_cheaper(col("min_competitor_price"), col("web_price")).cast("int")
    features = {
        "selling_share": log((col("sold_so_far") + 0.5) / (elapsed_days + 5)),
        "view_rate": log((col("views_qty_so_far") + 1) / (elapsed_days + 2)),
        "cart_rate": log((col("cart_qty_so_far") + 1) / (elapsed_days + 5)),
        "week_views": log1p(_trailing_sum("views_qty", WEEK)),
        "price_move": log_price - avg(log_price).over(_sku_date_window()),
        "below_cost": is_cheaper(col("web_price"), col("base_price")),
        "was_undercut": lag(is_undercut).over(_sku_date_window()),
        "weekend": weekday("snapshot_date") >= 5,
    }
    return {name: zeroifnull(value.cast("double")) for name, value in features.items()}


def _sku_date_window() -> WindowSpec:
    """Return a per-SKU window ordered by date. With one row per SKU and day, there is no skew."""
    return Window.partitionBy("sku").orderBy("snapshot_date")


def _with_running_totals(df: DataFrame, *count_cols: str) -> DataFrame:
    """Add `NAME_so_far` for each column: its per-SKU running total, excluding the current day."""
    totals = {
        f"{name}_so_far": F.sum(name).over(_sku_date_window()) - col(name)
        for name in count_cols
    }
    return df.withColumns(totals)


def _trailing_sum(count: str, days: int) -> Column:
    """Sum over the preceding `days` by differencing the totals from `_with_running_totals`."""
    return col(f"{count}_so_far") - lag(f"{count}_so_far", days, 0).over(
        _sku_date_window()
    )


def _elapsed_days(panel: Panel) -> Column:
    return greatest(datediff("snapshot_date", lit(panel.snapshots.first)), lit(1))
