"""Skew-resistant `lag` and `lead` that avoid sorting a key's full history in one task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc, col, desc, lag, lead, when


def with_previous(
    df: DataFrame, key: str, time_col: str, output_col: str, value: Column
) -> DataFrame:
    """Add `value` from the key's previous row as `output_col`. Times must be unique per key."""
    return _with_adjacent(df, key, time_col, asc(time_col), output_col, value)


def with_next(
    df: DataFrame, key: str, time_col: str, output_col: str, value: Column
) -> DataFrame:
    """Add `value` from the key's next row as `output_col`. Times must be unique per key."""
    return _with_adjacent(df, key, time_col, desc(time_col), output_col, value)


def _with_adjacent(
    df: DataFrame,
    key: str,
    time_col: str,
    order: Column,
    output_col: str,
    value: Column,
) -> DataFrame:
    """Apply `lag` within each day, then across days using only each day's first and last rows."""
    day = col(time_col).cast("date")
    day_window = Window.partitionBy(key, day).orderBy(order)
    flagged_df = df.withColumns(
        {
            output_col: lag(value).over(day_window),
            "_opens_day": lag(time_col).over(day_window).isNull(),
            "_closes_day": lead(time_col).over(day_window).isNull(),
        }
    )
    interior_row_day = when(~col("_opens_day") & ~col("_closes_day"), day)
    cross_day_lag = lag(value).over(
        Window.partitionBy(key, interior_row_day).orderBy(order)
    )
    return flagged_df.withColumn(
        output_col, when(col("_opens_day"), cross_day_lag).otherwise(col(output_col))
    ).drop("_opens_day", "_closes_day")
