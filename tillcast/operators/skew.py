"""Repartitioning and key salting to mitigate data skew."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from tillcast.session import get_partition_count

# Any key outside the HOT_KEYS most frequent accounts for less than 1 / HOT_KEYS of the rows.
HOT_KEYS = 10_000
ROWS_PER_LANE = 20_000
MAX_SALT_BUCKETS = 4_096


def hash_repartition(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition rows across all tasks before a row-exploding or compute-heavy step.

    The partition count is explicit because adaptive query execution sizes tasks by input bytes
    and would coalesce these rows into too few partitions.
    """
    return df.repartition(get_partition_count(df.sparkSession), *keys)


class Lanes:
    """Salts hot keys with buckets (lanes) in proportion to their row counts. Other keys get one.

    `deal` assigns each row to one salt bucket of its key, and `copy` replicates a row to all of
    them, so a salted row matches the same replicated rows in any bucket. Both add the salt column
    `_lane`.
    """

    def __init__(
        self, sizes_df: DataFrame, keys: Sequence[str], buckets_needed: Column
    ) -> None:
        # `least` ignores nulls, which would give a key without rows the maximum bucket count.
        num_buckets = least(zeroifnull(ceil(buckets_needed)), lit(MAX_SALT_BUCKETS))
        hot_key_cols = [f"_hot_{key}" for key in keys]
        self._is_hot = [
            col(key).eqNullSafe(col(hot_col))
            for key, hot_col in zip(keys, hot_key_cols)
        ]
        self._hot = broadcast(
            sizes_df.select(*keys, num_buckets)
            .toDF(*hot_key_cols, "_lanes")
            .filter(col("_lanes") > 1)
            .orderBy(desc("_lanes"), *hot_key_cols)
            .limit(HOT_KEYS)
        )

    @classmethod
    def between(
        cls, salted_df: DataFrame, replicated_df: DataFrame, keys: Sequence[str]
    ) -> "Lanes":
        """Size buckets for skew on both sides, so replicas never greatly outnumber salted rows."""
        union_df = salted_df.select(*keys, lit(True).alias("_dealt")).unionByName(
            replicated_df.select(*keys, lit(False).alias("_dealt"))
        )
        rows_per_bucket = greatest(count_if(~col("_dealt")), lit(ROWS_PER_LANE))
        sizes_df = union_df.groupBy(*keys).agg(
            (count_if("_dealt") / rows_per_bucket).alias("_needed")
        )
        return cls(sizes_df, keys, col("_needed"))

    def deal(self, df: DataFrame, hash_cols: Sequence[str] = ()) -> DataFrame:
        """Assign each row to a salt bucket by hashing `hash_cols`, or all columns by default.

        The hashed columns must be deterministic across task retries. The partition ID is hashed
        as well, which spreads out exact duplicates and is stable on retry.
        """
        salt = xxhash64(spark_partition_id(), *(hash_cols or df.columns))
        return self._with_lane(df, pmod(salt, col("_lanes")))

    def copy(self, df: DataFrame) -> DataFrame:
        return self._with_lane(df, explode(sequence(lit(0), col("_lanes") - 1)))

    def _with_lane(self, df: DataFrame, bucket: Column) -> DataFrame:
        return self._counted(df).select(*df.columns, bucket.alias("_lane"))

    def _counted(self, df: DataFrame) -> DataFrame:
        return df.join(self._hot, self._is_hot, "left").fillna({"_lanes": 1})


class HotKeySalter(Lanes):
    """Salts a single key column, collecting its hot values eagerly and inlining them in the plan.

    This avoids a join on every use. Bucket counts are rounded up to powers of two, with one set
    lookup per count. If there are no hot values, `copy` and `tile` add no `_lane`, and
    `partitioning` is just the key.
    """

    def __init__(self, sizes_df: DataFrame, key: str, buckets_needed: Column) -> None:
        super().__init__(sizes_df, [key], buckets_needed)
        hot_values = defaultdict(list)
        for value, num_buckets in self._hot.collect():
            hot_values[1 << (num_buckets - 1).bit_length()].append(value)
        branches = (
            when(col(key).isin(values), num_buckets)
            for num_buckets, values in hot_values.items()
        )
        self._count = coalesce(*branches, lit(1))
        self._any_hot = bool(hot_values)
        self.partitioning = [key, "_lane"] if hot_values else [key]

    def copy(self, df: DataFrame) -> DataFrame:
        return super().copy(df) if self._any_hot else df

    def tile(self, df: DataFrame, across: bool) -> DataFrame:
        """Replicate each record to one row (if `across`) or column of its key's salt bucket grid.

        Two records with the same key, tiled in different directions, share exactly one bucket.
        """
        if not self._any_hot:
            return df
        width = expr("shiftleft(1, int(bit_count(_lanes - 1) / 2))")
        axis_index = floor(col("_lane") / width) if across else col("_lane") % width
        axis_size = floor(col("_lanes") / width) if across else width
        is_assigned = axis_index == pmod(xxhash64(*df.columns), axis_size)
        return self._counted(self.copy(df)).filter(is_assigned).drop("_lanes")

    def _counted(self, df: DataFrame) -> DataFrame:
        return df.withColumn("_lanes", self._count)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    *,
    size: str | None = None,
    deal_by: Sequence[str] = (),
) -> DataFrame:
    """Perform an inner, left or semi join, salting hot keys to spread them over several tasks.

    Spark cannot split a skewed join whose other side is an aggregate on the join key, as is the
    case when joining group totals back to their rows.

    Args:
        size: An optional column of `lookup_df` with the precomputed row count of each key.
        deal_by: The columns to hash for the salt. Set this when other columns are floating-point
            sums, which can differ between task retries.
    """
    sizes_df = lookup_df if size else df.groupBy(*join_keys).count()
    salter = Lanes(sizes_df, join_keys, col(size or "count") / ROWS_PER_LANE)
    return (
        salter.deal(df, deal_by)
        .join(salter.copy(lookup_df), [*join_keys, "_lane"], how)
        .drop("_lane")
    )
