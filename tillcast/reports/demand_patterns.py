"""Reports on the distribution of demand across SKUs, days and product types."""

from collections import Counter
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    dayofweek,
    desc,
    explode,
    greatest,
    lag,
    lit,
    sequence,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from tillcast.features.panel import Panel
from tillcast.features.sales import sum_units_by_item, sum_units_by_sku
from tillcast.operators.graphs import ancestor_closure
from tillcast.operators.running import global_running_totals
from tillcast.snapshots import DEFAULT_RUN_DAY, HISTORY_DAYS
from tillcast.sources.tables import Source, open_sources

# A SKU gets the first class whose threshold exceeds the percentage of units in higher-ranked SKUs.
ABC_THRESHOLDS = {"A": 80, "B": 95, "C": 100}


def sku_abc_classes(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all SKUs by units sold and assign ABC classes to identify repricing candidates.

    Class A makes up the first 80% of all units, and class B the next 15%.
    """
    sku_units = sum_units_by_sku(open_sources(spark, source)).withColumn("skus", lit(1))
    before = col("units_before")
    total = col("units_total")
    classes = (
        when(100 * before < limit * total, name)
        for name, limit in ABC_THRESHOLDS.items()
    )
    return global_running_totals(
        sku_units, [desc("units"), "sku"], ["units", "skus"]
    ).select(
        "sku",
        "units",
        (col("skus_before") + 1).alias("sales_rank"),
        ((before + col("units")) / total).alias("cumulative_share"),
        coalesce(*classes).alias("abc_class"),
    )


def demand_intermittency(
    spark: SparkSession,
    source: Source,
    *,
    run_day: date = DEFAULT_RUN_DAY,
    days: int = HISTORY_DAYS,
) -> DataFrame:
    """Measure demand intermittency and variability to identify SKUs suited to daily forecasting.

    Returns the mean gap between selling days, the mean and squared coefficient of variation of
    units sold on those days, and the longest run of days without a sale.
    """
    panel = Panel(spark, source, run_day, days)
    day = col("day")
    previous_day = lag(day, default=-1).over(Window.partitionBy("sku").orderBy(day))
    demand_stats = (
        panel.units()
        .filter(col("units") > 0)
        .withColumn("day", datediff("snapshot_date", lit(panel.snapshots.first)))
        .withColumn("dry_before", day - previous_day - 1)
        .groupBy("sku")
        .agg(
            count("*").cast("int").alias("selling_days"),
            try_divide(F.max(day) - F.min(day), count("*") - 1).alias("mean_gap_days"),
            avg("units").alias("mean_units"),
            (var_pop("units") / avg("units") ** 2).alias("units_cv2"),
            greatest(F.max("dry_before"), days - 1 - F.max(day)).alias(
                "longest_dry_days"
            ),
        )
    )
    no_sales_defaults = {"selling_days": 0, "longest_dry_days": days}
    return (
        panel.skus()
        .select("sku")
        .join(demand_stats, "sku", "left")
        .fillna(no_sales_defaults)
    )


def weekday_demand_index(
    spark: SparkSession,
    source: Source,
    *,
    run_day: date = DEFAULT_RUN_DAY,
    days: int = HISTORY_DAYS,
) -> DataFrame:
    """Compute a demand index per product type and day of the week (Sunday = 1).

    The index is a weekday's units per SKU-day divided by the type's overall units per SKU-day.
    """
    panel = Panel(spark, source, run_day, days)
    skus = panel.skus()
    weekday = dayofweek("snapshot_date").alias("day_of_week")
    units_with_type = panel.units().join(skus, "sku")
    weekday_units = units_with_type.groupBy("type_id", weekday).agg(
        F.sum("units").alias("units")
    )
    occurrences = Counter(day.isoweekday() % 7 for day in panel.snapshots.dates)
    weekday_count = lit([occurrences[i] for i in range(7)])[col("day_of_week") - 1]
    type_units = F.sum("units").over(Window.partitionBy("type_id"))
    demand_index = try_divide("units", weekday_count) / (col("type_units") / days)
    return (
        skus.groupBy("type_id")
        .count()
        .withColumn("day_of_week", explode(sequence(lit(1), lit(7))))
        .join(weekday_units, ["type_id", "day_of_week"], "left")
        .fillna({"units": 0})
        .withColumn("type_units", type_units)
        .select(
            "type_id",
            "day_of_week",
            (col("count") * weekday_count).alias("sku_days"),
            "units",
            when(col("type_units") > 0, demand_index).alias("demand_index"),
        )
    )


def type_hierarchy_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up item counts and units sold through a product type hierarchy of any depth.

    Traversal stops at an unknown parent, and each type in a cycle is counted once.
    """
    sources = open_sources(spark, source)
    direct_totals = (
        sources["catalog_item"]
        .join(sum_units_by_item(sources["order_event"]), "item_id", "left")
        .groupBy(col("type_id").alias("node"))
        .agg(count("*").alias("items"), F.sum("units").alias("units"))
    )
    tree = sources["item_type"].selectExpr(
        "type_id AS node", "parent_type_id AS parent"
    )
    closure = ancestor_closure(tree)
    depths = closure.groupBy(col("node").alias("type_id")).agg(
        (count("*") - 1).cast("int").alias("ancestor_count")
    )
    subtree_totals = (
        closure.join(direct_totals, "node", "left")
        .groupBy(col("ancestor").alias("type_id"))
        .agg(
            count("*").alias("subtree_types"),
            zeroifnull(F.sum("items")).alias("item_count"),
            zeroifnull(F.sum("units")).alias("units"),
        )
    )
    return depths.join(subtree_totals, "type_id")
