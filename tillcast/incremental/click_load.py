"""Load the tracker log into a clean table keyed by SKU, quarantining rows with invalid keys."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from tillcast.features.clicks import with_sku
from tillcast.functions.tracker import rejection_reason
from tillcast.sources.tables import Source, open_sources
from tillcast.storage import files
from tillcast.storage.outputs import replacing_together
from tillcast.storage.workspace import resolve_output_folder


def click_key_cleaning(
    spark: SparkSession,
    source: Source,
    *,
    dates: Sequence[date] | None = None,
    output: str | None = None,
) -> DataFrame:
    """Split the tracker log into rows with a valid SKU and quarantined rows.

    The log is read and parsed once, then written to `keyed_clicks/event_date=DATE/verdict=clean` and
    `verdict=quarantine`. Reloading a date overwrites both partitions. `dates` defaults to all dates
    in the log. Returns each distinct stored `action_object` with its status and row count.
    """
    clicks_df = open_sources(spark, source)["click_event"]
    has_valid_sku = col("sku").isNotNull()
    if dates is not None:
        clicks_df = clicks_df.filter(col("event_date").isin(list(dates)))
    key_status = when(has_valid_sku, "ok").otherwise(
        rejection_reason(col("action_object"))
    )
    verdict = when(has_valid_sku, "clean").otherwise("quarantine")
    keyed_df = with_sku(clicks_df).withColumns(
        {"key_status": key_status, "verdict": verdict}
    )
    table_path = f"{resolve_output_folder(spark, output)}/keyed_clicks"
    with replacing_together(spark, table_path) as staging_path:
        writer = keyed_df.hint("rebalance", "event_date").write
        writer.parquet(staging_path, partitionBy=["event_date", "verdict"])
        for day in dates or ():
            files.make_folder(spark, f"{staging_path}/event_date={day}")
    stored_df = spark.read.schema(keyed_df.schema).parquet(table_path)
    return stored_df.groupBy("action_object", "key_status", "sku").agg(
        count("*").alias("row_count")
    )
