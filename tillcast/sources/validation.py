"""Data quality checks for the raw tables, to run before downstream jobs."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, zeroifnull

from tillcast.functions.tracker import parse_sku
from tillcast.sources.tables import Source, Sources, open_sources

# Maps each foreign key to the column it references.
FOREIGN_KEYS = {
    "catalog_item.brand_id": "brand.brand_id",
    "catalog_item.type_id": "item_type.type_id",
    "item_type.parent_type_id": "item_type.type_id",
    "order_event.item_id": "catalog_item.item_id",
    "item_history.item_id": "catalog_item.item_id",
    "competitor_price.item_id": "catalog_item.item_id",
    "nav_category.sku": "catalog_item.sku",
    "scoring_sku.sku": "catalog_item.sku",
    "click_event.action_object": "catalog_item.sku",
}


def source_validation(spark: SparkSession, source: Source) -> DataFrame:
    """Validate source schemas, then count duplicate rows, null foreign keys and orphaned rows.

    Missing or mistyped columns fail the job and are listed in the error. Invalid values are only
    counted.
    """
    sources = open_sources(spark, source)
    sources.check_schemas()
    reports = (
        _check_foreign_key(sources, fk, target) for fk, target in FOREIGN_KEYS.items()
    )
    return reduce(DataFrame.unionByName, reports)


def _check_foreign_key(sources: Sources, foreign_key: str, target: str) -> DataFrame:
    table, column = foreign_key.split(".")
    target_table, target_column = target.split(".")
    df, raw_key = sources[table], col(column)
    join_key = parse_sku(raw_key) if column == "action_object" else raw_key
    key_counts = (
        df.groupBy(df.columns)
        .count()
        .groupBy(raw_key.isNull().alias("is_null"), join_key.alias("key"))
        .agg(F.sum("count").alias("rows"), count("*").alias("distinct_rows"))
    )
    lookup = (
        sources[target_table]
        .selectExpr(f"{target_column} AS key", "true AS known")
        .distinct()
    )
    metrics = {
        "row_count": col("rows"),
        "repeated_rows": col("rows") - col("distinct_rows"),
        "null_rows": when(col("is_null"), col("rows")),
        "unknown_rows": when(~col("is_null") & col("known").isNull(), col("rows")),
    }
    return key_counts.join(lookup, "key", "left").agg(
        lit(table).alias("table_name"),
        lit(column).alias("column_name"),
        *(zeroifnull(F.sum(expr)).alias(name) for name, expr in metrics.items()),
    )
