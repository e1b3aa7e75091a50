"""Whether swept demand can be believed: the shapes of its curves, and real price rises."""

from collections.abc import Callable
from datetime import date
from operator import gt, lt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_position,
    avg,
    col,
    collect_list,
    count,
    datediff,
    expr,
    flatten,
    floor,
    get,
    lag,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from tillcast.datasets.balance import DEFAULT_SEED
from tillcast.features.matrix import build_feature_matrix
from tillcast.features.panel import Panel
from tillcast.functions.prices import is_same_price
from tillcast.models.demand import DEFAULT_FOREST_SETTINGS, ForestSettings
from tillcast.models.training import ModelSpec, train_on_past
from tillcast.pricing.formula import formula_price_sweep
from tillcast.pricing.optimal import build_model_sweep
from tillcast.pricing.sweep import LAST_STEP
from tillcast.snapshots import DEFAULT_RUN_DAY, HISTORY_DAYS, YESTERDAY
from tillcast.sources.tables import Source, open_sources
from tillcast.storage.workspace import as_table

STEPS_PER_ROW = 13


def summarise_curve_shapes(sweep: DataFrame) -> DataFrame:
    """Describe each SKU's curve: its summed `predicted_sales` by step, over rows with a profit.

    Neighbouring steps are summed side by side, so that a few rows per SKU are shuffled.
    """
    sums = (
        expr(f"sum(if(step % {STEPS_PER_ROW} = {place}, predicted_sales, NULL))")
        for place in range(STEPS_PER_ROW)
    )
    in_order = sort_array(collect_list(struct("stretch", "units")))["units"]
    curves = (
        sweep.filter(col("profit").isNotNull())
        .groupBy("sku", expr(f"step div {STEPS_PER_ROW}").alias("stretch"))
        .agg(count("*").alias("rows"), array(*sums).alias("units"))
        .groupBy("sku")
        .agg(
            F.sum("rows").alias("row_count"),
            array_compact(flatten(in_order)).alias("curve"),
        )
    )

    def changes(test: Callable[[Column, Column], Column]) -> Column:
        return size(
            F.filter("curve", lambda units, at: test(units, get("curve", at - 1)))
        )

    rises = col("rise_count")
    falls = col("fall_count")
    shape = (
        when((rises + falls == 0) & (col("first_sales") == 0), "no_sales")
        .when(rises + falls == 0, "flat")
        .when(rises == 0, "falling")
        .when(falls == 0, "rising")
        .otherwise("mixed")
    )
    return curves.select(
        "sku",
        "row_count",
        get("curve", 0).alias("first_sales"),
        get("curve", size("curve") - 1).alias("last_sales"),
        changes(gt).alias("rise_count"),
        changes(lt).alias("fall_count"),
    ).withColumn("curve_shape", shape)


def flat_share(shapes: DataFrame) -> float | None:
    """The share of the `curve_shapes` that ignore the price; None if there are none."""
    return shapes.agg(
        avg(col("curve_shape").isin("no_sales", "flat").cast("int"))
    ).first()[0]


def price_curve_audit(
    spark: SparkSession,
    source: Source,
    *,
    model: ModelSpec = None,
    run_day: date = DEFAULT_RUN_DAY,
) -> DataFrame:
    """Show which SKUs' swept demand ignores the price or rises with it, by forest and by formula.

    On a flat curve the best price is always the highest tried, so a high `flat_share` is a warning.
    """
    sources = open_sources(spark, source)

    def audit(name: str, sweep: DataFrame) -> DataFrame:
        shapes = as_table(summarise_curve_shapes(sweep))
        share = lit(flat_share(shapes)).cast("double").alias("flat_share")
        return shapes.select(lit(name).alias("sweep_name"), "*", share)

    by_formula = audit("formula", formula_price_sweep(spark, sources, run_day=run_day))
    return audit("forest", build_model_sweep(sources, model, run_day)).unionByName(
        by_formula
    )


def price_recommendation_backtest(
    spark: SparkSession,
    source: Source,
    *,
    run_day: date = DEFAULT_RUN_DAY,
    days: int = HISTORY_DAYS,
    test_days: int = 30,
    seed: int = DEFAULT_SEED,
    forest: ForestSettings = DEFAULT_FOREST_SETTINGS,
) -> DataFrame:
    """Compare the sweep's demand at a price with the units sold after the shop really went there.

    The forest learns from the days before the last `test_days`. For each rise of 1% to 100% within
    those, it is shown the SKU's rows of the day before, at the old price and at the nearest step.
    """
    sources = open_sources(spark, source)
    model = train_on_past(
        sources, run_day, range(test_days + 1, days + 1), forest, seed
    )
    rises = _find_price_increases(Panel(spark, sources, run_day, test_days))
    eves = model.recipe.snapshots(run_day, range(YESTERDAY + 1, test_days + 1))
    # Joined on the SKU alone, the feature rows stay in the tasks that generate them.
    rows = (
        build_feature_matrix(spark, sources, eves)
        .join(as_table(rises).hint("shuffle_hash"), "sku")
        .filter(datediff("change_date", "snapshot_date") == 1)
        .filter(is_same_price(col("web_price"), col("old_price")))
    )
    before = model.predict(rows).withColumnRenamed("prediction", "before")
    after = model.predict(
        before.withColumn("web_price", col("web_price") * (1 + col("step") / 100))
    )
    units = floor(avg("prediction"))
    return after.groupBy(rises.columns).agg(
        avg("before").alias("demand_before"),
        avg("prediction").alias("demand_after"),
        units.alias("predicted_sales"),
        (units - col("actual_sales")).alias("sales_error"),
    )


def _find_price_increases(panel: Panel) -> DataFrame:
    """Each rise that a sweep step matches, with how long the new price held and what sold then."""
    old, new = col("old_price"), col("new_price")
    in_order = Window.partitionBy("sku").orderBy("snapshot_date")
    all_days = in_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # A rise of exactly half a step rounds up, whatever the noise in the ratio.
    step = floor(100 * (try_divide(new, old) - 1) + 0.500001)

    def differs(price: Column) -> Column:
        return ~is_same_price(price, new)

    held_days = (
        array_position(array_append(transform("later.web_price", differs), True), True)
        - 1
    )
    units = aggregate(
        F.slice("later.units", 1, "held_days"), lit(0.0), lambda sum_, day: sum_ + day
    )
    return (
        panel.with_prices(panel.grid(panel.units()))
        .select(
            "sku",
            col("snapshot_date").alias("change_date"),
            lag("web_price").over(in_order).alias("old_price"),
            col("web_price").alias("new_price"),
            collect_list(struct("web_price", "units")).over(all_days).alias("days"),
            row_number().over(in_order).alias("place"),
        )
        .filter((old > 0) & (new > 0) & step.between(1, LAST_STEP))
        .withColumn("later", F.slice("days", "place", size("days")))
        .withColumns({"step": step.cast("int"), "held_days": held_days.cast("int")})
        .withColumn("actual_sales", units / col("held_days"))
        .drop("days", "place", "later")
    )
