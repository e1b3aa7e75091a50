"""As-of joins and point-in-time lookups on versioned records."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_sub, greatest, lead, lit, struct

from tillcast.functions.dates import (
    HOUR_MICROS,
    epoch_micros,
    floor_to,
    timestamp_literal,
    ceil_to_date,
)
from tillcast.operators.skew import Lanes, hash_repartition


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by `order`.

    Uses an aggregation so that hot keys are reduced map-side before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *order)]
    latest_df = df.groupBy(*keys).agg(
        F.max(struct(*order, *value_cols)).alias("_latest")
    )
    return latest_df.select(*keys, "_latest.*")


def build_daily_spans(
    versions_df: DataFrame,
    key: str,
    order: Sequence[str],
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Return the versions in effect at the start of any day from `start_date` to `end_date`.

    Adds an inclusive validity range, `first_date` to `last_date`. `order` lists the effective
    timestamp column, followed by any tie-breakers. Versions are deduplicated to one per key and day
    before sorting, so each window partition has at most one row per day.
    """
    effective_at = col(order[0])
    dated_df = versions_df.filter(
        col(key).isNotNull() & (effective_at <= timestamp_literal(end_date))
    ).withColumn("first_date", greatest(ceil_to_date(effective_at), lit(start_date)))
    latest_df = get_latest_per_key(dated_df, [key, "first_date"], order)
    if start_date == end_date:
        return latest_df.withColumn("last_date", col("first_date"))
    next_first_date = lead("first_date").over(
        Window.partitionBy(key).orderBy("first_date")
    )
    last_date = coalesce(date_sub(next_first_date, 1), lit(end_date))
    return hash_repartition(latest_df, key).withColumn("last_date", last_date)


def asof_join(
    events_df: DataFrame,
    versions_df: DataFrame,
    key: str,
    event_time: str,
    order: Sequence[str],
) -> DataFrame:
    """Left join each event to the latest version of its key at or before the event time.

    Events and versions are unioned and sorted rather than joined pairwise. To spread hot keys over
    tasks, rows are partitioned by key and hour, and each hour is seeded with the version in effect
    at its start. Hours that are still skewed, e.g. by a batch sharing one timestamp, are salted.
    """
    version_cols = [name for name in versions_df.columns if name != key]
    hour = floor_to(col("_at"), HOUR_MICROS)
    version = struct(*order, *(name for name in version_cols if name not in order))
    changes_df = (
        versions_df.dropna(subset=[key, order[0]])
        .groupBy(key, epoch_micros(col(order[0])).alias("_at"))
        .agg(F.max(version).alias("_version"))
        .withColumn("_hour", hour)
    )
    bucketed_events_df = events_df.withColumn(
        "_at", epoch_micros(col(event_time))
    ).withColumn("_hour", hour)
    salting = Lanes.between(bucketed_events_df, changes_df, [key, "_hour"])
    seeded_changes_df = changes_df.unionByName(
        _versions_at_hour_start(bucketed_events_df, changes_df, key)
    )
    running_window = Window.partitionBy(key, "_hour", "_lane").orderBy("_at")
    return (
        salting.deal(bucketed_events_df)
        .unionByName(salting.copy(seeded_changes_df), allowMissingColumns=True)
        .withColumn("_in_force", F.max("_version").over(running_window))
        .filter(col("_version").isNull())
        .select(*events_df.columns, *(f"_in_force.{name}" for name in version_cols))
    )


def _versions_at_hour_start(
    events_df: DataFrame, changes_df: DataFrame, key: str
) -> DataFrame:
    """Return the version in effect at the start of each hour in which a key has events."""
    ceil_hour = floor_to(col("_at") + (HOUR_MICROS - 1), HOUR_MICROS).alias("_hour")
    latest_version = F.max("_version").over(Window.partitionBy(key).orderBy("_hour"))
    return (
        events_df.select(key, "_hour", lit(True).alias("_needed"))
        .unionByName(
            changes_df.select(key, ceil_hour, "_version"), allowMissingColumns=True
        )
        .groupBy(key, "_hour")
        .agg(F.max("_version").alias("_version"), F.max("_needed").alias("_needed"))
        .withColumns({"_version": latest_version, "_at": col("_hour")})
        .filter(col("_needed") & col("_version").isNotNull())
        .drop("_needed")
    )
