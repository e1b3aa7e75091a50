"""Change detection using partition fingerprints to avoid a full row-by-row comparison."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, isnull, xxhash64

from tillcast.storage.workspace import as_table


def compute_fingerprints(df: DataFrame, partition_col: Column) -> DataFrame:
    """Compute a per-partition `fingerprint` that ignores row order but counts duplicates."""
    # xxhash64 skips nulls, so include null flags to make the hash sensitive to their positions.
    row_hash = xxhash64(*df.columns, *map(isnull, df.columns)).cast("decimal(19)")
    fingerprint = concat_ws(" ", count("*"), F.sum(row_hash))
    return df.groupBy(partition_col.alias("part")).agg(fingerprint.alias("fingerprint"))


def find_added_rows(
    new_df: DataFrame, old_df: DataFrame, partition_col: Column
) -> DataFrame:
    """Return `new_df.exceptAll(old_df)`, shuffling only partitions whose fingerprints differ."""
    changed_partitions_df = as_table(
        compute_fingerprints(new_df, partition_col)
        .subtract(compute_fingerprints(old_df, partition_col))
        .select("part")
    )
    pruned_new_df, pruned_old_df = (
        df.join(changed_partitions_df, partition_col.eqNullSafe(col("part")), "semi")
        for df in (new_df, old_df)
    )
    return pruned_new_df.exceptAll(pruned_old_df)
