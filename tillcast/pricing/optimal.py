"""Elasticity and optimal price tables built from the trained demand model."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from tillcast.features.registry import VARIANT_COLUMNS, get_input_columns
from tillcast.models.demand import ForestSettings
from tillcast.models.training import (
    ModelSpec,
    resolve_model,
    build_scoring_rows,
    train_model,
)
from tillcast.operators.skew import hash_repartition
from tillcast.pricing.sweep import OUTCOME_COLUMNS, sweep_prices
from tillcast.snapshots import DEFAULT_RUN_DAY
from tillcast.sources.tables import Source, Sources, open_sources
from tillcast.storage.results import ResultTables


def build_model_sweep(sources: Sources, model: ModelSpec, run_day: date) -> DataFrame:
    """Build a price sweep from yesterday's feature rows for the listed SKUs."""
    model = resolve_model(sources, model, run_day)
    scoring_df = build_scoring_rows(sources, model, run_day)
    variant_columns = (name for name in VARIANT_COLUMNS if name in scoring_df.columns)
    thresholds = model.thresholds("web_price")
    return sweep_prices(
        hash_repartition(scoring_df, "sku", *variant_columns),
        model,
        thresholds=thresholds,
    )


def build_elasticity_table(sweep: DataFrame) -> DataFrame:
    return sweep.select(
        "sku", "step", *get_input_columns(sweep), "predicted_sales", "profit"
    )


def select_best_prices(sweep: DataFrame) -> DataFrame:
    """Select each SKU's most profitable row, breaking ties by lowest step, web price, then cost."""
    output_columns = ["step", "base_price", *OUTCOME_COLUMNS]
    negated_profit = (-col("profit")).alias("loss")
    sort_key = struct(
        negated_profit, "step", "web_price", "base_price", "predicted_sales", "profit"
    )
    return (
        sweep.filter(col("profit").isNotNull())
        .groupBy("sku")
        .agg(
            F.min(sort_key).alias("best"),
            F.max(when(col("step") == 0, col("profit"))).alias("current_profit"),
            count("*").alias("candidate_count"),
        )
        .select(
            "sku",
            *(f"best.{name}" for name in output_columns),
            "current_profit",
            "candidate_count",
        )
    )


def price_sweep(
    spark: SparkSession,
    source: Source,
    *,
    model: ModelSpec = None,
    run_day: date = DEFAULT_RUN_DAY,
    output: str | None = None,
) -> DataFrame:
    """Publish the elasticity table: each listed SKU's predicted demand and profit at +0% to +100%.

    Nulls are imputed with the model's training medians for prediction, but stay null in the table.
    """
    sweep = build_model_sweep(open_sources(spark, source), model, run_day)
    return ResultTables(spark, output).save(build_elasticity_table(sweep), "elasticity")


def optimal_price_table(
    spark: SparkSession,
    source: Source,
    *,
    model: ModelSpec = None,
    run_day: date = DEFAULT_RUN_DAY,
    output: str | None = None,
) -> DataFrame:
    """Select and publish each listed SKU's most profitable price from the model's sweep.

    SKUs missing a web price or cost have a null profit and are excluded.
    """
    sweep = build_model_sweep(open_sources(spark, source), model, run_day)
    return ResultTables(spark, output).save(select_best_prices(sweep), "optimal")


def absolute_error_price_table(
    spark: SparkSession,
    source: Source,
    *,
    run_day: date = DEFAULT_RUN_DAY,
    tree_count: int = 10,
    max_depth: int = 6,
    output: str | None = None,
) -> DataFrame:
    """Publish the optimal price table from a forest that minimises absolute error.

    Prices then reflect median daily demand rather than a mean skewed by a few bulk orders.
    """
    sources = open_sources(spark, source)
    forest = ForestSettings(tree_count, max_depth, "absolute_error")
    model = train_model(spark, sources, run_day=run_day, forest=forest)
    return optimal_price_table(
        spark, sources, model=model, run_day=run_day, output=output
    )
