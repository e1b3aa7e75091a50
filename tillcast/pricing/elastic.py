"""Pricing from demand curves that combine the forest's baseline demand with observed elasticity.

The forest's same-day view and cart features leave little variance for price to explain, so its own
curves are nearly flat. The price response comes from the product type's elasticity instead.
"""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, floor, least, min_by

from tillcast.features.catalog import free_stock, listed_items
from tillcast.features.prices import get_prices_as_of
from tillcast.models.elasticity import type_price_elasticity
from tillcast.models.training import ModelSpec, resolve_model, build_scoring_rows
from tillcast.operators.skew import salted_join, hash_repartition
from tillcast.pricing.sweep import OUTCOME_COLUMNS, select_best_step, sweep_prices
from tillcast.session import map_concurrently
from tillcast.snapshots import DEFAULT_RUN_DAY, YESTERDAY
from tillcast.sources.tables import Source, Sources, open_sources
from tillcast.storage.results import ResultTables
from tillcast.storage.workspace import as_table

ELASTIC_PRICE_TABLE = "elastic_price"

# Product types whose elasticity is missing or implausibly weak fall back to the default.
DEFAULT_ELASTICITY = -2.0
WEAKEST_ELASTICITY = -0.1

_CURVE_COLUMNS = ("sku", "current_price", "base_price", "elasticity", "current_demand")


class ElasticDemand:
    """Constant-elasticity daily demand: `current_demand` * price ratio ** `elasticity`."""

    def predict(self, df: DataFrame) -> DataFrame:
        return df.withColumn("prediction", col("current_demand") * _demand_multiplier())


@dataclass(frozen=True)
class StockLimitedDemand:
    """Whole-unit demand over a period: `period_demand` capped at `free_stock`."""

    days: int

    def predict(self, df: DataFrame) -> DataFrame:
        # Add an epsilon before flooring, as a floating-point power can fall just below an integer.
        period_demand = floor(
            self.days * col("current_demand") * _demand_multiplier() + 1e-9
        )
        return df.withColumns(
            {
                "period_demand": period_demand,
                "prediction": least(period_demand, "free_stock"),
            }
        )


def elastic_optimal_price(
    spark: SparkSession,
    source: Source,
    *,
    model: ModelSpec = None,
    run_day: date = DEFAULT_RUN_DAY,
    output: str | None = None,
) -> DataFrame:
    """Publish each listed SKU's most profitable price on a downward-sloping demand curve.

    A SKU needs an item with a positive web price and a non-null cost. Its prices and product type
    come from the qualifying item with the lowest `item_id`. Demand is not rounded, so slow-moving
    SKUs also get a meaningful price.
    """
    best_steps = select_best_step(
        build_elastic_curves(open_sources(spark, source), model, run_day), "sku"
    )
    prices = best_steps.select(*_CURVE_COLUMNS, "step", *OUTCOME_COLUMNS)
    return ResultTables(spark, output).save(prices, "other", ELASTIC_PRICE_TABLE)


def stock_limited_prices(
    spark: SparkSession,
    source: Source,
    *,
    model: ModelSpec = None,
    run_day: date = DEFAULT_RUN_DAY,
    selling_days: int = 30,
) -> DataFrame:
    """Select each listed SKU's most profitable price with sales capped at its free stock.

    Uses the same demand curves as `elastic_optimal_price`. Assumes no restocking within
    `selling_days` and no cost for unsold stock. Out-of-stock SKUs keep their current price.
    """
    sources = open_sources(spark, source)
    curve_params = hash_repartition(
        _curve_parameters(sources, model, run_day).join(free_stock(sources), "sku"),
        "sku",
    )
    best_steps = select_best_step(
        sweep_prices(curve_params, StockLimitedDemand(selling_days)), "sku"
    )
    outcome_columns = ("web_price", "period_demand", "predicted_sales", "profit")
    return best_steps.select(*_CURVE_COLUMNS, "free_stock", "step", *outcome_columns)


def build_elastic_curves(
    sources: Sources, model: ModelSpec, run_day: date
) -> DataFrame:
    """Build an unrounded price sweep for listed SKUs with valid prices, partitioned by SKU."""
    curve_params = hash_repartition(_curve_parameters(sources, model, run_day), "sku")
    return sweep_prices(curve_params, ElasticDemand(), whole_units=False)


def _demand_multiplier() -> Column:
    return F.pow(1 + col("step") / 100, "elasticity")


def _curve_parameters(sources: Sources, model: ModelSpec, run_day: date) -> DataFrame:
    def get_sku_prices() -> DataFrame:
        current_prices = get_prices_as_of(
            sources["item_history"], run_day - timedelta(YESTERDAY)
        )
        valid_prices = current_prices.filter(
            (col("web_price") > 0) & col("base_price").isNotNull()
        )
        agg_exprs = (
            min_by(name, "item_id").alias(name)
            for name in ("web_price", "base_price", "type_id")
        )
        return (
            listed_items(sources)
            .join(valid_prices, "item_id")
            .groupBy("sku")
            .agg(*agg_exprs)
        )

    def predict_baseline_demand() -> DataFrame:
        forest = resolve_model(sources, model, run_day)
        predictions = forest.predict(build_scoring_rows(sources, forest, run_day))
        return predictions.groupBy("sku").agg(avg("prediction").alias("current_demand"))

    def estimate_elasticities() -> DataFrame:
        estimates = type_price_elasticity(sources.spark, sources, run_day=run_day)
        return estimates.filter(col("elasticity") <= WEAKEST_ELASTICITY).select(
            "type_id", "elasticity"
        )

    prices, demand, elasticities = map_concurrently(
        sources.spark,
        lambda task: as_table(task()),
        (get_sku_prices, predict_baseline_demand, estimate_elasticities),
    )
    joined_df = salted_join(prices, elasticities, ["type_id"], "left").fillna(
        {"elasticity": DEFAULT_ELASTICITY}
    )
    return joined_df.join(demand, "sku").withColumn("current_price", col("web_price"))
