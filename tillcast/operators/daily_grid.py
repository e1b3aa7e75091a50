"""Densify sparse metrics to one row per key and day without shuffling the full grid.

Slowly changing data is stored as spans: rows that are valid from `first_date` to `last_date`
inclusive, or on every date if those columns are absent.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    date_add,
    date_sub,
    explode,
    expr,
    greatest,
    lead,
    lit,
    map_from_entries,
    struct,
)

from tillcast.operators.skew import hash_repartition
from tillcast.snapshots import Snapshots

SPAN_COLUMNS = ("first_date", "last_date")


def build_daily_grid(
    keys_df: DataFrame, sparse_dfs: Sequence[DataFrame], snapshots: Snapshots
) -> DataFrame:
    """Return one row per key and `snapshot_date` with all input columns, null where missing.

    `keys_df` has one column, and each of `sparse_dfs` has at most one row per key and date. Only
    the sparse inputs are shuffled, in a single exchange; missing days are generated afterwards. The
    result is partitioned by key, so joins and windows on the key need no further shuffle.
    """
    (key,) = keys_df.columns
    # A sentinel row on the day before the first snapshot starts each key's date sequence.
    sentinel_date = date_sub(lit(snapshots.first), 1)
    union_df = keys_df.withColumns(
        {"snapshot_date": sentinel_date, "_wanted": lit(True)}
    )
    for sparse_df in sparse_dfs:
        union_df = union_df.unionByName(sparse_df, allowMissingColumns=True)
    metric_cols = [
        name
        for name in union_df.columns
        if name not in (key, "snapshot_date", "_wanted")
    ]
    date_window = Window.partitionBy(key).orderBy("_day")
    merged_df = (
        hash_repartition(union_df, key)
        .groupBy(key, col("snapshot_date").alias("_day"))
        .agg(*(expr(f"max({name}) AS {name}") for name in ("_wanted", *metric_cols)))
        .withColumns(
            {
                "_wanted": F.max("_wanted").over(date_window),
                "_next": lead("_day").over(date_window),
            }
        )
        .filter("_wanted")
    )
    dense_df = snapshots.on_dates_between(merged_df, col("_day"), date_sub("_next", 1))
    metric_exprs = (
        f"if(snapshot_date = _day, {name}, NULL) AS {name}" for name in metric_cols
    )
    return dense_df.selectExpr(key, "snapshot_date", *metric_exprs)


def collect_date_map(df: DataFrame, key: str, output_col: str) -> DataFrame:
    """Return one row per key, with `output_col` mapping each `snapshot_date` to its metrics."""
    metrics = struct(*df.drop(key, "snapshot_date").columns)
    entries_df = hash_repartition(
        df.select(key, struct("snapshot_date", metrics).alias("day")), key
    )
    return entries_df.groupBy(key).agg(
        map_from_entries(collect_list("day")).alias(output_col)
    )


def fill_span_gaps(
    keys_df: DataFrame, spans_df: DataFrame, snapshots: Snapshots
) -> DataFrame:
    """Fill gaps with null-valued spans, so each key in `keys_df` covers every snapshot date."""
    (key,) = keys_df.columns
    # A sentinel row on the day after the last snapshot closes each key's trailing gap.
    sentinel_df = keys_df.withColumn("first_date", date_add(lit(snapshots.last), 1))
    preceding = (
        Window.partitionBy(key)
        .orderBy(*SPAN_COLUMNS)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_start = coalesce(
        date_add(F.max("last_date").over(preceding), 1), lit(snapshots.first)
    )
    return (
        hash_repartition(
            spans_df.unionByName(sentinel_df, allowMissingColumns=True), key
        )
        .withColumn("_uncovered", gap_start)
        .withColumn("_is_gap", explode(lit([True, False])))
        .selectExpr(
            key,
            "if(_is_gap, _uncovered, first_date) AS first_date",
            "if(_is_gap, date_sub(first_date, 1), last_date) AS last_date",
            *(
                f"if(_is_gap, NULL, {name}) AS {name}"
                for name in spans_df.drop(key, *SPAN_COLUMNS).columns
            ),
        )
        .filter(col("first_date") <= col("last_date"))
    )


def join_spans(grid_df: DataFrame, spans_df: DataFrame, *join_keys: str) -> DataFrame:
    """Left-join each grid row to the spans that match its join keys and cover its date."""
    if "first_date" not in spans_df.columns:
        return grid_df.join(spans_df, list(join_keys), "left")
    aliases = {key: f"_span_{key}" for key in join_keys}
    conditions = [col(key) == col(aliases[key]) for key in join_keys]
    conditions.append(col("snapshot_date").between(*map(col, SPAN_COLUMNS)))
    return grid_df.join(spans_df.withColumnsRenamed(aliases), conditions, "left").drop(
        *aliases.values(), *SPAN_COLUMNS
    )


def explode_spans(spans_df: DataFrame, snapshots: Snapshots) -> DataFrame:
    """Explode each span into one row per `snapshot_date` it covers."""
    bounds = (
        col(name) if name in spans_df.columns else lit(None) for name in SPAN_COLUMNS
    )
    return snapshots.on_dates_between(spans_df, *bounds).drop(*SPAN_COLUMNS)


def trim_span_overlaps(spans_df: DataFrame) -> DataFrame:
    """Trim overlapping spans that match on all other columns, so each day is covered once."""
    value_cols = [name for name in spans_df.columns if name not in SPAN_COLUMNS]
    preceding = (
        Window.partitionBy(value_cols)
        .orderBy(*SPAN_COLUMNS)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_uncovered = greatest(
        "first_date", date_add(F.max("last_date").over(preceding), 1)
    )
    trimmed_df = hash_repartition(spans_df.distinct(), *value_cols).withColumn(
        "first_date", first_uncovered
    )
    return trimmed_df.filter(col("first_date") <= col("last_date"))
