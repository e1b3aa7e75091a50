"""Pricing with a closed-form demand formula, which gives exact curves and needs no training."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, when

from tillcast.features.competitors import count_quoted_prices, compute_median_prices
from tillcast.features.prices import get_prices_as_of
from tillcast.features.sales import sum_units_by_item
from tillcast.functions.dates import within_days
from tillcast.operators.skew import hash_repartition
from tillcast.pricing.sweep import OUTCOME_COLUMNS, select_best_step, sweep_prices
from tillcast.snapshots import DEFAULT_RUN_DAY, YESTERDAY, Snapshots
from tillcast.sources.tables import Source, Sources, open_sources

# Lookback window before the run day for baseline demand and median competitor prices.
RECENT_DAYS = 30

# Tolerance for floating-point error when comparing a price with its cap.
CAP_TOLERANCE = 1e-8


class InverseSquareDemand:
    """Demand with a constant elasticity of -2: `recent_units` divided by the squared price ratio."""

    def predict(self, df: DataFrame) -> DataFrame:
        # Use integer division, as a floating-point power can fall just below an integer.
        units = expr("(recent_units * 100 * 100) div ((100 + step) * (100 + step))")
        return df.withColumn("prediction", units)


def get_priced_items(sources: Sources, run_day: date) -> DataFrame:
    """Return listed items with a web price and cost as of yesterday.

    Includes each item's `recent_units`, clamped to a minimum of 0.
    """
    listed_df = sources["catalog_item"].join(
        sources["scoring_sku"].distinct(), "sku", "left_semi"
    )
    yesterday = run_day - timedelta(YESTERDAY)
    prices = get_prices_as_of(
        sources["item_history"], yesterday, ["base_price", "web_price"]
    ).dropna()
    recent_sales = sum_units_by_item(
        sources["order_event"].filter(_is_recent("event_time", run_day))
    )
    return (
        listed_df.select("item_id", "sku")
        .join(prices, "item_id")
        .join(recent_sales, "item_id", "left")
        .withColumn("recent_units", greatest("units", lit(0)))
        .drop("units")
    )


def build_formula_sweep(items: DataFrame) -> DataFrame:
    """Build a price sweep from the output of `get_priced_items`, partitioned by item."""
    return sweep_prices(hash_repartition(items, "item_id"), InverseSquareDemand())


def formula_price_sweep(
    spark: SparkSession, source: Source, *, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Sweep each listed item's price from +0% to +100% under the inverse-square demand formula.

    Baseline demand at the current price is the item's unit sales over the last 30 days.
    """
    sweep = build_formula_sweep(get_priced_items(open_sources(spark, source), run_day))
    return sweep.select("item_id", "step", "sku", "base_price", *OUTCOME_COLUMNS)


def formula_optimal_price(
    spark: SparkSession, source: Source, *, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Select each listed item's most profitable price under the formula; ties go to the lowest."""
    current_profit = _item_max(when(col("step") == 0, col("profit")))
    sweep = formula_price_sweep(spark, source, run_day=run_day)
    best_steps = select_best_step(
        sweep.withColumn("current_profit", current_profit), "item_id"
    )
    return best_steps.select(
        "item_id", "sku", "step", "base_price", *OUTCOME_COLUMNS, "current_profit"
    )


def competitor_capped_price(
    spark: SparkSession, source: Source, *, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Select each listed item's most profitable price, subject to a competitor price cap.

    The cap is the median quote of the last 30 days, and the current price is always allowed.
    `forgone_profit` is the profit lost relative to the uncapped optimum.
    """
    sources = open_sources(spark, source)
    quotes = sources["competitor_price"].filter(_is_recent("price_time", run_day))
    caps = compute_median_prices(count_quoted_prices(quotes)).withColumnRenamed(
        "median_price", "price_cap"
    )
    sweep = build_formula_sweep(
        get_priced_items(sources, run_day).join(caps, "item_id", "left")
    )
    cap = col("price_cap")
    is_allowed = (
        (col("step") == 0) | cap.isNull() | (col("web_price") <= cap + CAP_TOLERANCE)
    )
    forgone_profit = _item_max(col("profit")) - col("profit")
    best_steps = select_best_step(
        sweep.withColumn("forgone_profit", forgone_profit).filter(is_allowed), "item_id"
    )
    return best_steps.select(
        "item_id", "price_cap", "step", *OUTCOME_COLUMNS, "forgone_profit"
    )


def _is_recent(timestamp_col: str, run_day: date) -> Column:
    lookback = Snapshots.last_days(run_day, RECENT_DAYS)
    return within_days(col(timestamp_col), lookback.first, lookback.last)


def _item_max(value: Column) -> Column:
    return F.max(value).over(Window.partitionBy("item_id"))
